"""Sessions of activity per user, kept current from streams of posts and awards.

Activities of a user belong to one session as long as each follows the one before
by at most 30 days.  Rows may arrive in any order, however late: a late row can
lengthen a session or join two into one, and the table then holds the new session
in their place.

A micro-batch first combines the activities of each user and day.  What it merges
with a user's saved sessions is thus at most one row per day, however much an
account wrote.  The table has one row per user with the list of all their sessions,
of which there are no more than a dozen a year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from podium.streaming.batch_tables import BatchTable, keep_current

LONGEST_PAUSE = "interval 720 hours"
SESSION_FIELDS = "started: timestamp, ended: timestamp, posts: bigint, awards: bigint"


def sessions_table(spark: SparkSession, root: str) -> BatchTable:
    return BatchTable(spark, root, ["user_id"], f"user_id bigint, sessions array<struct<{SESSION_FIELDS}>>")


def read_sessions(spark: SparkSession, root: str) -> DataFrame:
    """One row per session: ``user_id, started, ended, posts, awards``."""
    return sessions_table(spark, root).read().select("user_id", F.inline("sessions"))


def merged_sessions(parts: DataFrame) -> DataFrame:
    """Join ``parts(user_id, started, ended, posts, awards)`` with pauses of at most 30 days between them."""
    in_time = Window.partitionBy("user_id").orderBy("started", "ended")
    reached = F.max("ended").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("started") <= reached + F.expr(LONGEST_PAUSE), 0).otherwise(1)
    numbered = parts.withColumn("opens", opens).withColumn("session", F.sum("opens").over(
        in_time.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "session").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"),
        F.sum("posts").alias("posts"), F.sum("awards").alias("awards")).drop("session")


def start_activity_sessions(
    posts: DataFrame, awards: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep every user's sessions current in the table at ``output``.

    Takes streams ``posts(owner_user_id, creation_date)`` and ``awards(award_id,
    user_id, date)``; an award that arrives again counts once.
    """
    wrote = posts.where("owner_user_id is not null").select(
        F.col("owner_user_id").alias("user_id"), F.col("creation_date").alias("at"), F.lit(1).alias("posts"), F.lit(0).alias("awards"))
    given = awards.select("award_id", "user_id", "date").dropDuplicates(["award_id"]).select(
        "user_id", F.col("date").alias("at"), F.lit(0).alias("posts"), F.lit(1).alias("awards"))
    table = sessions_table(posts.sparkSession, output)

    def changed(batch: DataFrame, batch_id: int) -> DataFrame:
        days = batch.groupBy("user_id", F.to_date("at").alias("day")).agg(
            F.min("at").alias("started"), F.max("at").alias("ended"),
            F.sum("posts").alias("posts"), F.sum("awards").alias("awards")).drop("day")
        saved = table.read(before=batch_id).join(days.select("user_id").distinct(), "user_id", "left_semi")
        sessions = merged_sessions(days.unionByName(saved.select("user_id", F.inline("sessions"))))
        return sessions.groupBy("user_id").agg(
            F.sort_array(F.collect_list(F.struct("started", "ended", "posts", "awards"))).alias("sessions"))

    return keep_current(table, wrote.unionByName(given), checkpoint, available_now, "activity_sessions", "append", changed)
