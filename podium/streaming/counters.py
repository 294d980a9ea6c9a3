"""Streaming badge counters, post counts and profiles.

Each ``start_*`` function takes streaming DataFrames (``spark.readStream``
over any source) and starts a query that keeps a result table current.
Catalogue lookups are stream-static broadcast joins; scoring awards are
filtered before ``dropDuplicates('award_id')``, so the de-duplication state
holds only awards that count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from podium.operators import badges
from podium.operators.badges import COUNTER_COLUMNS
from podium.operators.profiles import PROFILE_COLUMNS
from podium.functions import truncated_div
from podium.streaming.batch_tables import BatchTable, keep_current

BADGE_COUNTS_SCHEMA = "user_id bigint, " + ", ".join(f"{c} bigint" for c in COUNTER_COLUMNS)
POST_COUNTS_SCHEMA = "user_id bigint, post_count bigint"
PROFILES_SCHEMA = ", ".join(f"{c} bigint" for c in PROFILE_COLUMNS)


def distinct_scoring_awards(awards: DataFrame, catalog: DataFrame) -> DataFrame:
    """Streaming distinct scoring awards with ``category`` and ``tier``."""
    return badges.classify_records(awards, catalog).dropDuplicates(["award_id"])


def badge_counts_table(spark, root: str) -> BatchTable:
    return BatchTable(spark, root, ["user_id"], BADGE_COUNTS_SCHEMA)


def start_badge_counts(
    awards: DataFrame, catalog: DataFrame, output: str, checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep six badge counters per user current in the table at ``output``."""
    counts = badges.tier_counters(distinct_scoring_awards(awards, catalog))
    table = badge_counts_table(awards.sparkSession, output)
    return keep_current(table, counts, checkpoint, available_now, "badge_counts")


def post_counts_table(spark, root: str) -> BatchTable:
    return BatchTable(spark, root, ["user_id"], POST_COUNTS_SCHEMA)


def start_post_counts(
    posts: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep each owner's post count current; late posts count like any other."""
    counts = posts.filter(F.col("owner_user_id").isNotNull()).groupBy(
        F.col("owner_user_id").alias("user_id")
    ).agg(F.count(F.lit(1)).alias("post_count"))
    return keep_current(post_counts_table(posts.sparkSession, output), counts, checkpoint,
                        available_now, "post_counts")


def profiles_table(spark, root: str) -> BatchTable:
    return BatchTable(spark, root, ["user_id"], PROFILES_SCHEMA)


def start_profiles(
    members: DataFrame, posts: DataFrame, awards: DataFrame, catalog: DataFrame,
    output: str, checkpoint: str, available_now: bool = True,
) -> StreamingQuery:
    """Keep profiles current from three streams.

    The streams are unioned into one stream of per-user contributions (a member
    row, a distinct scoring award, or a post) and aggregated per user.  A
    profile appears once the user has a member row, a scoring award and a post.
    """
    nothing = F.lit(None).cast("bigint")
    zero = F.lit(0).cast("bigint")
    member_rows = members.select(
        "user_id", "reputation", "up_votes", "down_votes"
    ).dropDuplicates(["user_id"]).select(
        "user_id", "reputation", "up_votes", "down_votes",
        *[zero.alias(c) for c in COUNTER_COLUMNS], zero.alias("posts"),
    )
    scored = distinct_scoring_awards(awards, catalog)
    award_rows = scored.select(
        "user_id", nothing.alias("reputation"), nothing.alias("up_votes"),
        nothing.alias("down_votes"),
        *[
            ((F.col("category") == category) & (F.col("tier") == tier)).cast("bigint").alias(
                f"{prefix}_{label}"
            )
            for category, prefix in badges.CATEGORY_PREFIX.items()
            for tier, label in badges.TIERS.items()
        ],
        zero.alias("posts"),
    )
    post_rows = posts.filter(F.col("owner_user_id").isNotNull()).select(
        F.col("owner_user_id").alias("user_id"), nothing.alias("reputation"),
        nothing.alias("up_votes"), nothing.alias("down_votes"),
        *[zero.alias(c) for c in COUNTER_COLUMNS], F.lit(1).cast("bigint").alias("posts"),
    )
    per_user = member_rows.unionByName(award_rows).unionByName(post_rows).groupBy("user_id").agg(
        F.max("reputation").alias("reputation"), F.max("up_votes").alias("up_votes"),
        F.max("down_votes").alias("down_votes"),
        *[F.sum(c).alias(c) for c in COUNTER_COLUMNS], F.sum("posts").alias("post_count"),
    )
    scoring = sum((F.col(c) for c in COUNTER_COLUMNS), F.lit(0))
    profiles = per_user.filter(
        F.col("reputation").isNotNull() & (scoring > 0) & (F.col("post_count") > 0)
    ).withColumn("post_ratio", truncated_div("reputation", "post_count")).select(*PROFILE_COLUMNS)
    return keep_current(profiles_table(members.sparkSession, output), profiles, checkpoint,
                        available_now, "profiles")
