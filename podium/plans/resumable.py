"""Jobs that can be stopped and rerun without redoing finished work.

``build_profiles_in_stages`` writes the badge counts, the post counts and the
profiles as committed stages of a ``StageStore``; a rerun reuses the committed
ones and redoes only what had not been committed.  ``fit_two_means_resumable``
saves every round of the two-means and continues from the latest saved round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium import tables
from podium.operators import badges, features, posts, profiles, two_means
from podium.sources.round_log import TableRoundLog
from podium.sources.stages import StageStore

PROFILE_STAGES = ("badge_counts", "post_counts", "profiles")


class StoppedAfterStage(RuntimeError):
    def __init__(self, stage: str):
        super().__init__(f"stopped after stage {stage}")
        self.stage = stage


def build_profiles_in_stages(
    spark: SparkSession, folder: str, store: StageStore, stop_after: str | None = None
) -> DataFrame:
    """Profiles of the tables in ``folder``, built through committed stages.

    ``stop_after`` names a stage after which the run ends (raising
    ``StoppedAfterStage``), for work split over several sessions.
    """
    awards = tables.read_awards(spark, folder)
    catalog = tables.read_award_catalog(spark, folder)
    counts = store.reuse_or_write("badge_counts", lambda: badges.badge_tier_counts(awards, catalog))
    if stop_after == "badge_counts":
        raise StoppedAfterStage("badge_counts")
    post_counts = store.reuse_or_write(
        "post_counts", lambda: posts.post_counts(tables.read_posts(spark, folder))
    )
    if stop_after == "post_counts":
        raise StoppedAfterStage("post_counts")
    return store.reuse_or_write(
        "profiles",
        lambda: profiles.join_profiles(tables.read_members(spark, folder), counts, post_counts),
    )


def fit_two_means_resumable(
    spark: SparkSession, profile_df: DataFrame, log_dir: str,
    stop_after_round: int | None = None, max_iter: int = two_means.DEFAULT_ROUNDS,
) -> two_means.TwoMeansFit:
    """The two-means over ``profile_df``, saving each round under ``log_dir``.

    A run whose log already holds rounds continues from the latest of them.
    """
    return two_means.fit_two_means(
        features.user_features(profile_df),
        max_iter=max_iter,
        round_log=TableRoundLog(spark, log_dir),
        stop_after_round=stop_after_round,
    )
