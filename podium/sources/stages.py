"""Write-once stage outputs that a stopped job can reuse.

A job made of stages (badge counts, post counts, profiles, ...) records each
stage it finishes in a commit log, a small JSON table under the store's root.
A stage's data goes to a fresh attempt folder and is committed only after the
write has succeeded, so a stage that was half written when a job stopped has
no commit and is simply written again in a new attempt folder; the partial
folder is left untouched and never read.  Committed stages are never
rewritten.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.sources.logs import append_record, read_if_present

COMMIT_SCHEMA = "stage string, path string, attempt string, committed_at bigint"


class StageExists(RuntimeError):
    """Raised when a stage that is already committed would be written again."""


class StageStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def commit_log(self) -> str:
        return f"{self.root}/commits"

    def committed_path(self, stage: str) -> str | None:
        """Where the output of ``stage`` that was committed first lies, or None."""
        log = read_if_present(self.spark, self.commit_log, COMMIT_SCHEMA)
        first = log.filter(F.col("stage") == stage).orderBy("committed_at", "attempt").limit(1)
        rows = first.collect()
        return rows[0]["path"] if rows else None

    def read(self, stage: str) -> DataFrame | None:
        path = self.committed_path(stage)
        return self.spark.read.parquet(path) if path else None

    def attempt_path(self, stage: str) -> tuple[str, str]:
        attempt = uuid.uuid4().hex
        return attempt, f"{self.root}/{stage}/attempt-{attempt}"

    def write(self, stage: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the output of ``stage`` and commit it; refuse if committed."""
        if self.committed_path(stage) is not None:
            raise StageExists(f"stage {stage!r} is already committed under {self.root}")
        attempt, path = self.attempt_path(stage)
        df.write.mode("errorifexists").parquet(path)
        append_record(
            self.spark, self.commit_log, COMMIT_SCHEMA, (stage, path, attempt, time.time_ns())
        )
        return self.spark.read.parquet(path)

    def reuse_or_write(self, stage: str, build) -> DataFrame:
        """The committed output of ``stage``, or ``build()`` written and committed."""
        saved = self.read(stage)
        if saved is not None:
            return saved
        return self.write(stage, build())
