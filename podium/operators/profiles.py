"""User profiles: users joined with their badge counters and post counts.

Both joins are inner equi-joins on ``user_id``.  Their inputs are already hash
partitioned by ``user_id`` (the de-duplication of members and the two
aggregates), so the sort-merge joins add no further exchange, and each side has
one row per user, so no join key is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions import truncated_div
from podium.operators.badges import COUNTER_COLUMNS, badge_tier_counts
from podium.operators.posts import post_counts

USER_COLUMNS = ["user_id", "reputation", "up_votes", "down_votes"]
PROFILE_COLUMNS = USER_COLUMNS + COUNTER_COLUMNS + ["post_count", "post_ratio"]


def users_with_badge_counts(users: DataFrame, badge_counts: DataFrame) -> DataFrame:
    """Users holding a scoring badge, with their six counters."""
    return users.select(*USER_COLUMNS).join(badge_counts, on="user_id", how="inner").select(
        *USER_COLUMNS, *COUNTER_COLUMNS
    )


def users_with_post_counts(user_badges: DataFrame, counts: DataFrame) -> DataFrame:
    """Users with badges that also posted, with ``post_count`` added."""
    return user_badges.join(counts, on="user_id", how="inner").select(
        *USER_COLUMNS, *COUNTER_COLUMNS, "post_count"
    )


def with_post_ratio(df: DataFrame) -> DataFrame:
    """Add ``post_ratio``: reputation divided by post count, truncated toward zero."""
    return df.withColumn("post_ratio", truncated_div("reputation", "post_count"))


def reputation_per_post(users: DataFrame, counts: DataFrame) -> DataFrame:
    """``user_id, reputation, post_count, post_ratio`` for every user who posted."""
    joined = users.select("user_id", "reputation").join(counts, on="user_id", how="inner")
    return with_post_ratio(joined).select("user_id", "reputation", "post_count", "post_ratio")


def join_profiles(users: DataFrame, badge_counts: DataFrame, counts: DataFrame) -> DataFrame:
    """Profiles from already computed badge counters and post counts."""
    joined = users_with_post_counts(users_with_badge_counts(users, badge_counts), counts)
    return with_post_ratio(joined).select(*PROFILE_COLUMNS)


def build_profiles(
    users: DataFrame, posts: DataFrame, awards: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Profiles from the typed tables, as one lazy plan.

    Counting happens before joining (Catalyst does not push an aggregate below a
    join), so each join sees one row per user per side.
    """
    return join_profiles(users, badge_tier_counts(awards, catalog), post_counts(posts))
