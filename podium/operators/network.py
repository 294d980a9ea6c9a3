"""The question-and-answer network: who answers whom, users' authority and core groups.

Both measures are found in rounds.  A round is one join and one aggregate over the
edges; its result, one row per user, is written under the checkpoint directory and
read back, so plans stay short and a lost executor costs no more than the current
round.  Only a sum and a maximum reach the driver: the joins of a round are merge joins,
since a broadcast would gather all users there, round after round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.posts import ANSWER_TYPE, QUESTION_TYPE
from podium.session import new_run_dir
from podium.sources.sinks import write_table

DAMPING = 0.85
MOST_ROUNDS = 1000


class NoConvergence(RuntimeError):
    """Raised when the rounds do not settle."""


def answers_between_users(posts: DataFrame) -> DataFrame:
    """How often one user answered another: ``asker, answerer, answers``.

    Takes ``posts(post_id, post_type_id, parent_id, owner_user_id)``.  Only answers to
    existing questions count, and only between two different known owners.
    """
    questions = posts.where(F.col("post_type_id") == QUESTION_TYPE).select(
        F.col("post_id").alias("parent_id"), F.col("owner_user_id").alias("asker"))
    answers = posts.where(F.col("post_type_id") == ANSWER_TYPE).select("parent_id", F.col("owner_user_id").alias("answerer"))
    return answers.join(questions, "parent_id").where("asker <> answerer").groupBy("asker", "answerer").agg(
        F.count("*").alias("answers"))


def _with_values(edges: DataFrame, users: DataFrame, user: str, *values: str) -> DataFrame:
    """``edges`` with the values of the user whom their column ``user`` names."""
    return edges.join(users.select(F.col("user_id").alias(user), *values).hint("merge"), user)


def user_authority(between: DataFrame, precision: float = 1e-6) -> DataFrame:
    """``user_id, authority``: high for users who answer users of high authority.

    ``between`` is the result of :func:`answers_between_users`.  A user passes 85 % of
    their authority on to those who answered them, by number of answers; the rest, and
    all of it from users whom nobody answered, is shared equally.  Authorities add up to 1.

    A round changes every authority by less than ``precision`` of the least share
    anybody can have before the search ends.  The change then bounds the relative error
    of every user: the network passes on changes just as it passes on those shares.
    """
    spark = between.sparkSession
    save = lambda df: write_table(df, new_run_dir(spark, "authority"))
    asked = between.groupBy("asker").agg(F.sum("answers").alias("all_answers"))
    edges = save(between.join(asked, "asker").select(
        "asker", "answerer", (F.col("answers") / F.col("all_answers")).alias("share")))
    users = save(edges.select(F.col("asker").alias("user_id"), F.lit(True).alias("asks"))
                 .union(edges.select("answerer", F.lit(False))).groupBy("user_id").agg(F.max("asks").alias("asks")))
    count = users.count()
    if not count:
        return users.select("user_id", F.lit(0.0).alias("authority"))
    state, unanswered = users.withColumn("authority", F.lit(1.0 / count)), users.where("not asks").count() / count
    for _ in range(MOST_ROUNDS):
        passed = _with_values(edges, state, "asker", "authority").groupBy(
            F.col("answerer").alias("user_id")).agg(F.sum(F.col("authority") * F.col("share")).alias("passed"))
        everyone = (1 - DAMPING + DAMPING * unanswered) / count
        authority = F.coalesce("passed", F.lit(0.0)) * DAMPING + everyone
        state = save(state.join(passed.hint("merge"), "user_id", "left").select(
            "user_id", "asks", authority.alias("authority"), F.abs(authority - F.col("authority")).alias("change")))
        unanswered, change = state.agg(
            F.sum(F.when(F.col("asks"), 0.0).otherwise(F.col("authority"))), F.max("change")).first()
        if change <= precision / 2 * (1 - DAMPING) / count:
            return state.select("user_id", "authority")
    raise NoConvergence(f"authorities still changed after {MOST_ROUNDS} rounds")


def network_cores(between: DataFrame) -> DataFrame:
    """``user_id, links, core``: how many users each is linked to, and how closely knit the closest group around them is.

    Two users are linked if either answered the other.  ``core`` is the largest k for
    which the user belongs to a group whose members are each linked to k others in it.

    Every user starts with their number of links as an estimate, and each round lowers
    it to the largest k such that k linked users have an estimate of k or more.  Linked
    users are counted per estimate first, so a user linked to millions is never gathered
    in one place.
    """
    spark = between.sparkSession
    save = lambda df: write_table(df, new_run_dir(spark, "cores"))
    links = save(between.select(F.col("asker").alias("user_id"), F.col("answerer").alias("other"))
                 .union(between.select("answerer", "asker")).distinct())
    degrees = save(links.groupBy("user_id").agg(F.count("*").alias("links")))
    state = degrees.select("user_id", F.col("links").alias("core"))
    total = state.agg(F.sum("core")).first()[0]
    downwards = Window.partitionBy("user_id").orderBy(F.desc("core"))
    while total is not None:
        levels = _with_values(links, state, "other", "core").groupBy("user_id", "core").agg(
            F.count("*").alias("others"))
        reached = levels.select("user_id", F.least("core", F.sum("others").over(downwards)).alias("core"))
        state = save(reached.groupBy("user_id").agg(F.max("core").alias("core")))
        before, total = total, state.agg(F.sum("core")).first()[0]
        if total == before:
            break
    return degrees.join(state, "user_id")
