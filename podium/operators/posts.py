"""Posts per owner.

A partial-plus-final hash aggregate: the community account that owns a tenth of
all posts is combined map-side, so the shuffle carries one row per owner per
task, never the posts themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def post_counts(posts: DataFrame) -> DataFrame:
    """One row per non-null owner: ``user_id, post_count``.  Every post type counts."""
    owned = posts.filter(F.col("owner_user_id").isNotNull())
    return owned.groupBy(F.col("owner_user_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("post_count")
    )


# Post kinds counted on their own; every other value, null included, is "other".
QUESTION_TYPE = 1
ANSWER_TYPE = 2


def post_counts_by_type(posts: DataFrame) -> DataFrame:
    """One row per non-null owner: ``user_id, questions, answers, other_posts, post_count``.

    ``post_count`` is the sum of the three and equals ``post_counts``; the kinds
    are conditional counts inside the same hash aggregate, so splitting them
    costs no extra pass or shuffle.
    """
    kind = F.col("post_type_id")
    owned = posts.filter(F.col("owner_user_id").isNotNull())
    return owned.groupBy(F.col("owner_user_id").alias("user_id")).agg(
        F.count_if(kind == QUESTION_TYPE).alias("questions"),
        F.count_if(kind == ANSWER_TYPE).alias("answers"),
        F.count_if(kind.isNull() | ~kind.isin(QUESTION_TYPE, ANSWER_TYPE)).alias("other_posts"),
        F.count(F.lit(1)).alias("post_count"),
    )


def unowned_post_count(posts: DataFrame) -> DataFrame:
    """One row: ``unowned_posts``, the posts whose owner is null."""
    return posts.agg(F.count_if(F.col("owner_user_id").isNull()).alias("unowned_posts"))
