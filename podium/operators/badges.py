"""Badge catalogue lookup and per-user badge counters.

An award scores when its name equals a catalogue name exactly (binary string
comparison: case, white space and code points all count) and that name's
counting entry, the one with the highest ``catalog_id``, has tier 1, 2 or 3
(bronze, silver, gold).  Badge type 0 makes it a question badge and any other
type an answer badge.

Plan shape: the catalogue is resolved once and joined, by broadcast as long as
Spark finds it small, awards are filtered before anything is shuffled,
copies of an award are removed by a shuffle keyed by the award (uniform, so a
user holding a third of all awards does not make one task hot), and the
per-user counters are a partial-plus-final hash aggregate.

Exported award rows that share an ``award_id`` are exact copies, so copies are
removed with ``distinct()`` over the columns in use: with every column in the
grouping key the de-duplication stays a hash aggregate, where keeping one row
per id with string payloads would need a sort-based aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

TIERS = {1: "bronze", 2: "silver", 3: "gold"}
CATEGORY_PREFIX = {"question": "q", "answer": "a"}
TOP_BADGES = 3
COUNTER_COLUMNS = ["q_bronze", "q_silver", "q_gold", "a_bronze", "a_silver", "a_gold"]


def resolve_catalog(catalog: DataFrame) -> DataFrame:
    """One entry per badge name: the one with the highest ``catalog_id``.

    Columns: ``name, catalog_id, category, tier, scoring``.
    """
    latest = catalog.groupBy("name").agg(
        F.max_by(F.struct("catalog_id", "badge_type", "tier"), F.col("catalog_id")).alias("e")
    )
    return latest.select(
        "name",
        F.col("e.catalog_id").alias("catalog_id"),
        F.when(F.col("e.badge_type") == 0, F.lit("question")).otherwise(F.lit("answer")).alias(
            "category"
        ),
        F.col("e.tier").alias("tier"),
        F.col("e.tier").isin(*TIERS).alias("scoring"),
    )


def scoring_catalog(catalog: DataFrame) -> DataFrame:
    """Resolved entries that score: ``name, category, tier``."""
    return resolve_catalog(catalog).filter("scoring").select("name", "category", "tier")


def classify_records(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep the records whose badge scores, adding ``category`` and ``tier``.

    Every record counts; no copies are removed.  Used for raw dump records, where
    repeated lines count as separate awards.
    """
    return records.join(scoring_catalog(catalog), on="name", how="inner")


def classify_awards(awards: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per distinct scoring award: ``award_id, user_id, name, category, tier``."""
    scored = classify_records(awards, catalog)
    return scored.select("award_id", "user_id", "name", "category", "tier").distinct()


def distinct_scoring(awards: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct scoring awards with only what the counters need."""
    scored = classify_records(awards, catalog)
    return scored.select("award_id", "user_id", "category", "tier").distinct()


def _indicator(category: str, tier: int) -> F.Column:
    return ((F.col("category") == category) & (F.col("tier") == tier)).cast("int")


def award_indicators(awards: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each distinct scoring award with six 0/1 columns, one per category and tier."""
    scored = distinct_scoring(awards, catalog)
    return scored.select(
        "award_id",
        "user_id",
        *[
            _indicator(category, tier).alias(f"{prefix}_{label}")
            for category, prefix in CATEGORY_PREFIX.items()
            for tier, label in TIERS.items()
        ],
    )


def tier_counters(scored: DataFrame, swap_categories: bool = False) -> DataFrame:
    """Sum classified rows into the six counters per ``user_id``.

    With ``swap_categories`` the question counters hold the answer counts and the
    other way round, which is how the live badge job writes them.
    """
    prefixes = dict(CATEGORY_PREFIX)
    if swap_categories:
        prefixes = {"question": "a", "answer": "q"}
    counters = [
        F.count_if((F.col("category") == category) & (F.col("tier") == tier)).alias(
            f"{prefixes[category]}_{label}"
        )
        for category in CATEGORY_PREFIX
        for tier, label in TIERS.items()
    ]
    return scored.groupBy("user_id").agg(*counters).select("user_id", *COUNTER_COLUMNS)


def badge_tier_counts(
    awards: DataFrame, catalog: DataFrame, swap_categories: bool = False
) -> DataFrame:
    """Six counters per user with at least one distinct scoring award."""
    return tier_counters(distinct_scoring(awards, catalog), swap_categories)


def user_badge_counts(awards: DataFrame) -> DataFrame:
    """Distinct awards per ``(user_id, name)``, listed in the catalogue or not."""
    distinct = awards.select("award_id", "user_id", "name").distinct()
    return distinct.groupBy("user_id", "name").agg(F.count(F.lit(1)).alias("award_count"))


def top_badges_per_user(awards: DataFrame, catalog: DataFrame, k: int = TOP_BADGES) -> DataFrame:
    """Each user's ``k`` most frequent scoring badge names: ``user_id, rank, name, award_count``.

    Distinct scoring awards are counted per ``(user_id, name)`` first, so the
    ranking window sees at most one row per scoring catalogue name for each
    user, however many awards a user holds.  Ties go to the smaller name
    (binary order); ranks are 1 to ``k`` without gaps.  The ``rank <= k``
    filter lets Spark keep a partial top ``k`` per user before the window's
    shuffle.
    """
    per_name = classify_awards(awards, catalog).groupBy("user_id", "name").agg(
        F.count(F.lit(1)).alias("award_count")
    )
    order = Window.partitionBy("user_id").orderBy(F.col("award_count").desc(), F.col("name"))
    ranked = per_name.withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select("user_id", "rank", "name", "award_count")


def unscored_awards(awards: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per badge name, the distinct awards that score nothing, and whether it is listed."""
    entries = resolve_catalog(catalog).select("name", "scoring")
    looked_up = awards.join(entries, on="name", how="left")
    unscored = looked_up.filter(F.col("scoring").isNull() | ~F.col("scoring"))
    distinct = unscored.select("award_id", "name", "scoring").distinct()
    return distinct.groupBy("name").agg(
        F.count(F.lit(1)).alias("award_count"),
        F.max(F.col("scoring").isNotNull()).alias("listed"),
    )
