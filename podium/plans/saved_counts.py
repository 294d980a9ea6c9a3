"""Badge and post counts kept current from changes alone.

The saved counts hold one row per user: the six badge tier counters and the post
count.  A change is an award that was granted or revoked, or a new post.  Changes
become signed differences, are summed per user and added to the saved row, so
awards and posts that did not change are never read again.

Changes may arrive in any order and in portions of any size, and some may be
delivered more than once.  Every version of the counts keeps the ids of the
changes it took in; a change whose id an earlier version names is left out.
Counts and ids are published together, so a run that stops half-way changes
nothing and can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.badges import CATEGORY_PREFIX, COUNTER_COLUMNS, TIERS, scoring_catalog
from podium.sources import versions
from podium.sources.sinks import write_table

GRANTED, REVOKED, POSTED = "granted", "revoked", "posted"

#: ``what`` is one of the three kinds above; ``name`` is the badge's name, null for posts.
CHANGE_SCHEMA = "change_id string, what string, user_id bigint, name string"
MEASURES = [*COUNTER_COLUMNS, "post_count"]


def differences(changes: DataFrame, catalog: DataFrame) -> DataFrame:
    """What ``changes`` add to each user's counts: ``user_id`` and a signed sum per measure.

    Awards whose badge does not score and posts without an owner change nothing.
    """
    sign = F.when(F.col("what") == REVOKED, -1).otherwise(1)
    posted = F.col("what") == POSTED
    looked_up = changes.join(scoring_catalog(catalog), "name", "left")
    sums = [
        F.sum(F.when(~posted & (F.col("category") == category) & (F.col("tier") == tier), sign).otherwise(0))
        .alias(f"{prefix}_{label}")
        for category, prefix in CATEGORY_PREFIX.items() for tier, label in TIERS.items()
    ]
    return looked_up.where((posted | F.col("tier").isNotNull()) & F.col("user_id").isNotNull()).groupBy("user_id").agg(
        *sums, F.sum(posted.cast("int")).alias("post_count"))


def _added_up(parts: DataFrame) -> DataFrame:
    total = parts.groupBy("user_id").agg(*[F.sum(c).alias(c) for c in MEASURES])
    return total.where(" or ".join(f"{c} <> 0" for c in MEASURES))


def save_counts(badge_counts: DataFrame, post_counts: DataFrame, root: str) -> None:
    """Start the saved counts under ``root`` from full counts of all awards and posts so far."""
    spark = badge_counts.sparkSession
    if versions.published_paths(spark, root):
        raise ValueError(f"{root} already holds saved counts; bring them up to date with apply_changes")
    missing = lambda names: {c: F.lit(0).cast("bigint") for c in names}
    both = badge_counts.withColumns(missing(["post_count"])).unionByName(
        post_counts.withColumns(missing(COUNTER_COLUMNS)))
    _publish(_added_up(both), spark.createDataFrame([], "change_id string"), root)


def _publish(counts: DataFrame, change_ids: DataFrame, root: str) -> None:
    path = versions.new_version_path(root)
    write_table(change_ids, f"{path}/changes")
    write_table(counts, f"{path}/counts")
    versions.publish(counts.sparkSession, root, path)


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    """The newest saved counts: ``user_id``, six badge counters and ``post_count``, never null.

    Users without a scoring award or a post have no row.
    """
    paths = versions.published_paths(spark, root)
    if not paths:
        raise ValueError(f"{root} holds no saved counts yet")
    return spark.read.parquet(f"{paths[-1]}/counts")


def apply_changes(changes: DataFrame, catalog: DataFrame, root: str) -> DataFrame:
    """Bring the counts saved under ``root`` up to date with ``changes`` and return them.

    ``changes`` has the columns of ``CHANGE_SCHEMA``.  Rows with the same
    ``change_id`` are one change, also across calls.
    """
    spark = changes.sparkSession
    saved = read_counts(spark, root)
    applied = spark.read.parquet(*[f"{path}/changes" for path in versions.published_paths(spark, root)])
    new = changes.dropDuplicates(["change_id"]).join(applied, "change_id", "left_anti")
    _publish(_added_up(saved.unionByName(differences(new, catalog))), new.select("change_id"), root)
    return read_counts(spark, root)
