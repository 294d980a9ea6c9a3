"""Reports over a folder holding raw dump lines and the badge catalogue.

Every function takes a Spark session and a folder with ``dump_lines`` and
``award_catalog`` as Parquet.  Jobs write their outputs under a fresh folder in
the session's checkpoint directory and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium import tables
from podium.plans import dump_jobs
from podium.session import new_run_dir
from podium.sources import dumps


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    return dumps.read_dump_lines(spark, tables.table_path(folder, "dump_lines"))


def split_dump_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank piece of every dump line, numbered within its line."""
    return dumps.split_records(read_lines(spark, folder))


def load_member_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Usable user records of the raw users dump."""
    return dumps.load_member_dump(read_lines(spark, folder))


def load_post_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Usable post records of the raw posts dump, with their owner or null."""
    return dumps.load_post_dump(read_lines(spark, folder))


def load_award_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Usable award records of the raw badges dump, names as written."""
    return dumps.load_award_dump(read_lines(spark, folder))


def quarantine_dump_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece that is not a usable row, with the reason."""
    return dumps.quarantine_rejects(read_lines(spark, folder))


def ingest_dump_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed tables and the quarantine; return the counts per dump."""
    return dumps.ingest_counts(dumps.ingest(read_lines(spark, folder), new_run_dir(spark, "ingest")).records)


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_award_catalog(spark, folder)


def badge_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """The live badge job; returns the saved counters."""
    return dump_jobs.badge_count_job(
        spark, read_lines(spark, folder), _catalog(spark, folder), new_run_dir(spark, "badge-counts")
    )


def badge_count_alt_job(spark: SparkSession, folder: str) -> DataFrame:
    """The alternative badge job; returns the counters read back from its text."""
    return dump_jobs.badge_count_alt_job(
        spark, read_lines(spark, folder), _catalog(spark, folder),
        new_run_dir(spark, "badge-counts-words"),
    )


def user_badge_name_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Badge records per user and name; returns the counts it saved as text."""
    return dump_jobs.user_badge_name_count_job(
        spark, read_lines(spark, folder), new_run_dir(spark, "user-badge-counts")
    )


def post_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """The posts job; returns the saved post counts."""
    return dump_jobs.post_count_job(
        spark, read_lines(spark, folder), new_run_dir(spark, "post-counts")
    ).counts


def _chain(spark: SparkSession, folder: str) -> dump_jobs.DumpSegmentation:
    return dump_jobs.segment_users_from_dumps(
        spark, read_lines(spark, folder), _catalog(spark, folder), new_run_dir(spark, "dump-jobs")
    )


def _saved_profiles(spark: SparkSession, folder: str) -> str:
    """Run the badge, posts and users jobs; return where the profiles were saved."""
    root = new_run_dir(spark, "dump-profiles")
    lines = read_lines(spark, folder)
    dump_jobs.badge_count_job(spark, lines, _catalog(spark, folder), f"{root}/badge_counts")
    dump_jobs.post_count_job(spark, lines, f"{root}/post_counts")
    dump_jobs.profile_join_job(
        spark, lines, f"{root}/badge_counts", f"{root}/post_counts", f"{root}/profiles"
    )
    return f"{root}/profiles"


def profile_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """The users job, after the badge and posts jobs; returns the saved profiles."""
    return spark.read.parquet(_saved_profiles(spark, folder))


def kmeans_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The clustering job over the profiles the users job saved."""
    return dump_jobs.kmeans_report_job(spark, _saved_profiles(spark, folder)).rows


def segment_users_from_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Good and Bad labels straight from the raw dumps, through all four jobs."""
    return _chain(spark, folder).segments
