"""Seeded, reproducible samples and the two-means starting users.

Rows are ordered by the MD5 digest of ``'<seed>:<user_id>'`` (ties by id) and
the first ``n`` kept.  ``orderBy(...).limit(n)`` plans as a take-ordered
operator: each task keeps its own top ``n`` and only those reach the final
merge, so the sample never gathers a whole table in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions import sample_key

PREVIEW_SEED = 33
PREVIEW_ROWS = 100
SEED_DRAWS = (50, 100)


class NoDistinctSeeds(ValueError):
    """Raised when two starting users with different scores cannot be drawn."""


def sample_rows(
    df: DataFrame, key: str = "user_id", n: int = PREVIEW_ROWS, seed: int = PREVIEW_SEED
) -> DataFrame:
    """The ``n`` rows first by ``md5('<seed>:<key>')``, or all rows if fewer."""
    return df.orderBy(sample_key(seed, key), F.col(key)).limit(n)


@dataclass(frozen=True)
class Seeds:
    """The two starting users of the two-means and their scores."""

    user_1: int
    score_1: int
    user_2: int
    score_2: int


def seed_candidates(features: DataFrame, draws: tuple[int, int] = SEED_DRAWS) -> DataFrame:
    """Per distinct score, the first user of each draw: ``score, first_1, first_2``.

    ``first_k`` is the smallest ``(md5('<draws[k]>:id'), id)`` among the users
    with that score.  The seeds are read off this table, which is a partial
    aggregate of the features and no larger than the number of distinct scores.
    """
    def first(draw: int) -> F.Column:
        return F.min(F.struct(sample_key(draw, "user_id").alias("key"), F.col("user_id")))

    return features.groupBy("score").agg(
        first(draws[0]).alias("first_1"), first(draws[1]).alias("first_2")
    )


def seeds_from_candidates(candidates: DataFrame) -> Seeds:
    """Seed 1 is the first of draw 1 overall; seed 2 the first of draw 2 among
    the users whose score differs from seed 1's."""

    def first_of(df: DataFrame, column: str):
        best = df.select(
            F.min(F.struct(f"{column}.key", f"{column}.user_id", "score")).alias("m")
        ).first()["m"]
        return best

    one = first_of(candidates, "first_1")
    if one is None:
        raise NoDistinctSeeds("no profiled users to draw the two-means seeds from")
    two = first_of(candidates.filter(F.col("score") != F.lit(one["score"])), "first_2")
    if two is None:
        raise NoDistinctSeeds(
            f"every profiled user has score {one['score']}; two distinct seeds cannot be drawn"
        )
    return Seeds(one["user_id"], one["score"], two["user_id"], two["score"])


def pick_seeds(features: DataFrame, draws: tuple[int, int] = SEED_DRAWS) -> Seeds:
    """Draw seed 1 by ``md5('<draws[0]>:id')``, then seed 2 by ``md5('<draws[1]>:id')``
    among the users whose score differs from seed 1's (ties by id).

    Raises ``NoDistinctSeeds`` if there are no candidates or all share one score.
    """
    candidates = seed_candidates(features, draws).persist()
    try:
        return seeds_from_candidates(candidates)
    finally:
        candidates.unpersist()


def seeds_frame(spark, seeds: Seeds) -> DataFrame:
    """The seeds as a two-row DataFrame: ``seed, user_id, score``."""
    return spark.createDataFrame(
        [(1, seeds.user_1, seeds.score_1), (2, seeds.user_2, seeds.score_2)],
        "seed int, user_id bigint, score bigint",
    )
