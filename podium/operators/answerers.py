"""Who could answer an open question: the users who did best in one of its tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.posts import ANSWER_TYPE, QUESTION_TYPE

COMMUNITY_ACCOUNT = -1
SUGGESTIONS = 5


def suggest_answerers(posts: DataFrame, members: DataFrame, most: int = SUGGESTIONS) -> DataFrame:
    """The ``most`` best candidates per open question: ``question_id, rank, user_id, strength, tag``.

    A user's points in a tag are the summed scores of their answers to questions with
    that tag; their strength for a question is the most points in any of its tags.
    Open questions are neither closed nor answered.  Candidates have an account,
    points above zero, and did not ask the question.

    Popular tags have many answerers and many open questions, so the two are never
    joined in full.  Whoever is behind ``most + 1`` users in a tag is behind ``most``
    candidates for every question with it, even if one of them asked it; only the
    first ``most + 1`` users of each tag take part.
    """
    tag = F.explode(F.array_distinct(F.filter(F.regexp_extract_all("tags", F.lit("<([^>]*)>")), lambda t: t != "")))
    questions = posts.where(F.col("post_type_id") == QUESTION_TYPE).select(
        F.col("post_id").alias("question_id"), "owner_user_id", "closed_date", "tags")
    answers = posts.where(F.col("post_type_id") == ANSWER_TYPE).select(
        F.col("parent_id").alias("question_id"), F.col("owner_user_id").alias("user_id"), "score")
    tagged = questions.select("question_id", tag.alias("tag"))
    known = members.where(F.col("user_id") != COMMUNITY_ACCOUNT).select("user_id").distinct()
    points = answers.join(tagged, "question_id").groupBy("user_id", "tag").agg(
        F.sum("score").cast("bigint").alias("points")).where("points > 0").join(known, "user_id", "left_semi")
    best_first = Window.partitionBy("tag").orderBy(F.desc("points"), "user_id")
    leaders = points.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= most + 1)

    unanswered = questions.where("closed_date is null").join(answers.select("question_id"), "question_id", "left_anti")
    candidates = unanswered.select("question_id", "owner_user_id", tag.alias("tag")).join(
        leaders, "tag").where(~F.col("owner_user_id").eqNullSafe(F.col("user_id")))
    strongest = candidates.groupBy("question_id", "user_id").agg(
        F.min(F.struct((-F.col("points")).alias("behind"), "tag")).alias("best"))
    order = Window.partitionBy("question_id").orderBy("best.behind", "user_id")
    return strongest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        "question_id", "rank", "user_id", (-F.col("best.behind")).alias("strength"), F.col("best.tag").alias("tag"))
