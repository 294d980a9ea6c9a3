"""What a user had done by the time of an award.

A plain as-of join puts a user's whole history in one task, and one account may
own a tenth of all posts.  Here time is cut into hours.  Posts of the same user
and moment are combined first; running totals are then taken twice, within each
(user, hour) over its moments and across a user's hours over one row per hour.
No task holds more than one hour of a user's events, or one row per hour of the
calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _latest(moment: str, post: str) -> Column:
    """The later of two posts wins, ties by the higher id."""
    return F.struct(F.col(moment).alias("at"), F.col(post).alias("post_id"))


def posts_at_award(awards: DataFrame, posts: DataFrame) -> DataFrame:
    """Posts the receiver had written when each award was given.

    Takes ``awards(award_id, user_id, date)``, copies of an award included, and
    ``posts(post_id, owner_user_id, creation_date)``.  Returns one row per award
    with ``posts_before``, the receiver's posts up to and including the award's
    date, and ``last_post_id``, the latest of these, null if there is none.
    """
    wrote = (
        posts.where("owner_user_id is not null and creation_date is not null")
        .groupBy(F.col("owner_user_id").alias("user_id"), F.col("creation_date").alias("at"))
        .agg(F.count("*").alias("posts"), F.max("post_id").alias("post_id"))
        .select("user_id", "at", "posts", _latest("at", "post_id").alias("last"), F.lit(None).cast("bigint").alias("award_id"))
    )
    given = awards.select("award_id", "user_id", "date").distinct().select(
        "user_id", F.col("date").alias("at"), F.lit(0).cast("bigint").alias("posts"),
        F.lit(None).cast(wrote.schema["last"].dataType).alias("last"), "award_id")
    events = wrote.unionByName(given).withColumn("hour", F.date_trunc("hour", "at"))

    earlier_hours = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = events.groupBy("user_id", "hour").agg(F.sum("posts").alias("posts"), F.max("last").alias("last")).select(
        "user_id", "hour", F.coalesce(F.sum("posts").over(earlier_hours), F.lit(0)).alias("posts_before_hour"),
        F.max("last").over(earlier_hours).alias("last_before_hour"))

    same_hour = Window.partitionBy("user_id", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    so_far = events.select(
        "award_id", "user_id", "hour", "at", F.sum("posts").over(same_hour).alias("posts"), F.max("last").over(same_hour).alias("last"))
    return so_far.where("award_id is not null").join(before, ["user_id", "hour"]).select(
        "award_id", "user_id", F.col("at").alias("date"),
        (F.col("posts") + F.col("posts_before_hour")).alias("posts_before"),
        F.coalesce("last.post_id", "last_before_hour.post_id").alias("last_post_id"))
