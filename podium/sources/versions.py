"""A saved table that is replaced as a whole, one version after the other.

Each version lies in its own folder and counts once the log names it, so
readers see the old rows or the new ones, never a mix, and a run that stops
half-way changes nothing.  Older versions stay until an operator removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from podium.sources.logs import append_record, read_if_present
from podium.sources.sinks import write_table

VERSION_SCHEMA = "path string, published_at bigint"


def read_newest(spark: SparkSession, root: str) -> DataFrame | None:
    """The rows of the newest version under ``root``, or None before the first one."""
    newest = read_if_present(spark, f"{root}/versions", VERSION_SCHEMA).orderBy("published_at", ascending=False).first()
    return spark.read.parquet(newest["path"]) if newest else None


def published_paths(spark: SparkSession, root: str) -> list[str]:
    """Where the versions under ``root`` lie, oldest first."""
    log = read_if_present(spark, f"{root}/versions", VERSION_SCHEMA).orderBy("published_at")
    return [r["path"] for r in log.collect()]


def new_version_path(root: str) -> str:
    """A fresh folder for a version that readers do not see yet."""
    return f"{root}/version-{uuid.uuid4().hex}"


def stage_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as a version that readers do not see yet; return its path."""
    path = new_version_path(root)
    write_table(df, path)
    return path


def publish(spark: SparkSession, root: str, path: str) -> None:
    """Make the version at ``path`` the one that readers see."""
    append_record(spark, f"{root}/versions", VERSION_SCHEMA, (path, time.time_ns()))
