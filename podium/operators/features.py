"""Clustering features derived from profiles, and the readable profile line.

All features are 64-bit integers and every division truncates toward zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions import truncated_div

FEATURE_COLUMNS = ["vote_ratio", "post_ratio", "question_ratio", "answer_ratio"]

DESCRIPTION_FORMAT = (
    "UserId=%d, Reputation=%d PostCount=%d PostRatio=%d UpVotes=%d DownVotes=%d "
    "Questions={Bronze=%d Silver=%d Gold=%d} Answers={Bronze=%d Silver=%d Gold=%d}"
)


def vote_ratio() -> F.Column:
    """Up votes minus down votes; named a ratio by the jobs, it can be negative."""
    return F.col("up_votes") - F.col("down_votes")


def weighted_badge_ratio(prefix: str) -> F.Column:
    """``(bronze + 2*silver + 3*gold) div 6`` for the ``q`` or ``a`` counters."""
    weighted = (
        F.col(f"{prefix}_bronze") + 2 * F.col(f"{prefix}_silver") + 3 * F.col(f"{prefix}_gold")
    )
    return truncated_div(weighted, 6)


def vote_difference(users: DataFrame) -> DataFrame:
    """``user_id, vote_ratio`` per user."""
    return users.select("user_id", vote_ratio().alias("vote_ratio"))


def badge_ratios(badge_counts: DataFrame) -> DataFrame:
    """``user_id, question_ratio, answer_ratio`` per badge-counter row."""
    return badge_counts.select(
        "user_id",
        weighted_badge_ratio("q").alias("question_ratio"),
        weighted_badge_ratio("a").alias("answer_ratio"),
    )


def user_features(profiles: DataFrame) -> DataFrame:
    """The four clustering features of each profile and their sum, ``score``."""
    feats = profiles.select(
        "user_id",
        vote_ratio().alias("vote_ratio"),
        F.col("post_ratio"),
        weighted_badge_ratio("q").alias("question_ratio"),
        weighted_badge_ratio("a").alias("answer_ratio"),
    )
    return feats.withColumn(
        "score", F.col("vote_ratio") + F.col("post_ratio") + F.col("question_ratio")
        + F.col("answer_ratio")
    )


def description() -> F.Column:
    """The one-line description the clustering report prints for a profile."""
    return F.format_string(
        DESCRIPTION_FORMAT,
        *[
            F.col(c)
            for c in [
                "user_id", "reputation", "post_count", "post_ratio", "up_votes", "down_votes",
                "q_bronze", "q_silver", "q_gold", "a_bronze", "a_silver", "a_gold",
            ]
        ],
    )


def profile_descriptions(profiles: DataFrame) -> DataFrame:
    """``user_id, description`` per profile."""
    return profiles.select("user_id", description().alias("description"))
