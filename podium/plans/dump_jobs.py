"""The community's four batch jobs, run from raw dump lines.

* ``badge_count_job``            - badge counters per user, counters exchanged
  as the live job writes them; saved as a stage.
* ``badge_count_alt_job``        - the same counters with catalogue categories,
  saved in the plain-words text layout.
* ``user_badge_name_count_job``  - awards per user and badge name, saved as text.
* ``post_count_job``             - posts per owner, saved as a stage, with the
  number of unowned posts and a seeded preview.
* ``profile_join_job``           - users joined with the saved badge and post
  counts, reputation per post added, saved with a preview.
* ``kmeans_report_job``          - the integer two-means over saved profiles
  and its report.

Every record of the raw badges dump counts, repeated lines included.  Outputs
are written with ``errorifexists``: a job never replaces an earlier output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.session import new_run_dir
from podium.operators import badges, features, profiles, sampling, two_means
from podium.sources import dumps, keyed_text, sinks


def _award_records(lines: DataFrame) -> DataFrame:
    return dumps.load_award_dump(lines)


def badge_counts_from_dump(lines: DataFrame, catalog: DataFrame, swap: bool) -> DataFrame:
    scored = badges.classify_records(_award_records(lines), catalog)
    return badges.tier_counters(scored, swap_categories=swap)


def badge_count_job(
    spark: SparkSession, lines: DataFrame, catalog: DataFrame, output: str
) -> DataFrame:
    """Count scoring badge records per user, question and answer exchanged; save."""
    return sinks.write_table(badge_counts_from_dump(lines, catalog, swap=True), output)


def badge_count_alt_job(
    spark: SparkSession, lines: DataFrame, catalog: DataFrame, output: str
) -> DataFrame:
    """Count scoring badge records per user by catalogue category; save as words.

    Returns the counters read back from the written text.
    """
    counts = badge_counts_from_dump(lines, catalog, swap=False)
    saved = sinks.write_text_lines(keyed_text.badge_count_word_lines(counts), output)
    return keyed_text.parse_badge_counts(saved)


def user_badge_name_count_job(spark: SparkSession, lines: DataFrame, output: str) -> DataFrame:
    """Count badge records per user and name, listed or not; save as keyed text."""
    counts = sinks.write_table(
        _award_records(lines).groupBy("user_id", "name").agg(F.count(F.lit(1)).alias("award_count")),
        new_run_dir(spark, "user-badge-counts-table"),
    )
    sinks.write_text_lines(keyed_text.user_badge_count_lines(counts), output)
    return counts


@dataclass
class PostCountRun:
    counts: DataFrame
    unowned_posts: int
    preview: DataFrame

    def report(self) -> list[str]:
        return [f"posts without an owner: {self.unowned_posts}"] + [
            f"{r['user_id']} {r['post_count']}" for r in self.preview.collect()
        ]


def post_count_job(spark: SparkSession, lines: DataFrame, output: str) -> PostCountRun:
    """Count posts per owner in the raw posts dump and save them.

    One aggregate groups by the nullable owner; its null group is the number of
    unowned posts and the rest is the saved stage.
    """
    by_owner = (
        dumps.load_post_dump(lines).groupBy("owner_user_id").agg(F.count(F.lit(1)).alias("n"))
    ).persist()
    try:
        counts = sinks.write_table(
            by_owner.filter(F.col("owner_user_id").isNotNull()).select(
                F.col("owner_user_id").alias("user_id"), F.col("n").alias("post_count")
            ),
            output,
        )
        unowned = by_owner.filter(F.col("owner_user_id").isNull()).collect()
    finally:
        by_owner.unpersist()
    run = PostCountRun(counts, unowned[0]["n"] if unowned else 0, sampling.sample_rows(counts))
    print(*run.report(), sep="\n")
    return run


@dataclass
class ProfileJoinRun:
    profiles: DataFrame
    preview: DataFrame


def users_from_dump(lines: DataFrame) -> DataFrame:
    """One row per user id of the raw users dump, its earliest usable record."""
    return dumps.first_user_rows(dumps.load_member_dump(lines))


def profile_join_job(
    spark: SparkSession, lines: DataFrame, badge_counts_path: str, post_counts_path: str,
    output: str,
) -> ProfileJoinRun:
    """Join dump users with saved badge and post counts, add ``post_ratio``; save."""
    joined = profiles.join_profiles(
        users_from_dump(lines),
        spark.read.parquet(badge_counts_path),
        spark.read.parquet(post_counts_path),
    )
    saved = sinks.write_table(joined, output)
    preview = sampling.sample_rows(saved)
    preview.show(sampling.PREVIEW_ROWS, truncate=False)
    return ProfileJoinRun(saved, preview)


REPORT_SCHEMA = (
    "cluster int, vote_ratio bigint, post_ratio bigint, question_ratio bigint, "
    "answer_ratio bigint, size bigint, exemplar_user_id bigint"
)


@dataclass
class KMeansReport:
    fit: two_means.TwoMeansFit
    rows: DataFrame
    lines: list[str]


def kmeans_report_job(spark: SparkSession, profiles_path: str) -> KMeansReport:
    """Two-means over saved profiles; report centres, sizes and one member each."""
    saved = spark.read.parquet(profiles_path)
    result = two_means.fit_two_means(features.user_features(saved))
    firsts = result.assignments().groupBy("cluster").agg(F.min("user_id").alias("user_id")).collect()
    exemplars = {r["cluster"]: r["user_id"] for r in firsts}
    described = features.profile_descriptions(saved.filter(F.col("user_id").isin(*exemplars.values())))
    descriptions = {r["user_id"]: r["description"] for r in described.collect()}
    lines = [descriptions[exemplars[c]] for c in (1, 2) if c in exemplars]
    rows = []
    for cluster in (1, 2):
        c = result.centres[cluster]
        size = result.sizes.get(cluster, 0)
        lines.append(f"{c.vote_ratio} {c.post_ratio} {c.question_ratio} {c.answer_ratio}")
        lines.append(f"There are {size} users in group {cluster}")
        rows.append((cluster, c.vote_ratio, c.post_ratio, c.question_ratio, c.answer_ratio,
                     size, exemplars.get(cluster)))
    print(*lines, sep="\n")
    return KMeansReport(result, spark.createDataFrame(rows, REPORT_SCHEMA), lines)


def segment_from_profiles(result: two_means.TwoMeansFit) -> DataFrame:
    """``user_id, cluster, label`` for every user of a fitted two-means."""
    return result.assign(result.features).select(
        "user_id", "cluster", result.label_column().alias("label")
    )


@dataclass
class DumpSegmentation:
    badge_counts: DataFrame
    post_counts: PostCountRun
    profiles: ProfileJoinRun
    fit: two_means.TwoMeansFit
    segments: DataFrame


def segment_users_from_dumps(
    spark: SparkSession, lines: DataFrame, catalog: DataFrame, work_dir: str
) -> DumpSegmentation:
    """Chain the badge, posts, users and clustering jobs over raw dump lines.

    Stage outputs go to ``work_dir``: ``badge_counts``, ``post_counts`` and
    ``profiles``.  Exchanged counters change no cluster, since both badge
    categories weigh alike in the features.
    """
    root = work_dir.rstrip("/")
    counts = badge_count_job(spark, lines, catalog, f"{root}/badge_counts")
    post_run = post_count_job(spark, lines, f"{root}/post_counts")
    profile_run = profile_join_job(
        spark, lines, f"{root}/badge_counts", f"{root}/post_counts", f"{root}/profiles"
    )
    result = two_means.fit_two_means(features.user_features(profile_run.profiles))
    return DumpSegmentation(counts, post_run, profile_run, result, segment_from_profiles(result))
