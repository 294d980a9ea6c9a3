"""Keyed result tables that ``foreachBatch`` keeps current.

Every micro-batch has a Parquet folder of its own, named after the query and the
batch, with the rows it changed; a reader takes each key's row from the newest
batch.  A query that stops after a batch was written but before it was marked done
runs that batch again, from the same input and state.  The repeated rows are equal
to those already there and change nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from podium.sources.logs import read_if_present


class ForeignCheckpoint(RuntimeError):
    """Raised when a query with another checkpoint would write to an existing table."""


class BatchTable:
    """A keyed table whose rows each micro-batch replaces."""

    def __init__(self, spark: SparkSession, root: str, key: list[str], schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.schema = schema

    def _rows(self) -> DataFrame:
        return read_if_present(self.spark, self.root, f"{self.schema}, query_id string, batch_id bigint", "parquet")

    def read(self, before: int | None = None) -> DataFrame:
        """One row per key, the current one or that from before the batch numbered ``before``."""
        rows = self._rows()
        if before is not None:
            rows = rows.where(F.col("batch_id") < before)
        values = [c for c in rows.columns if c not in (*self.key, "query_id", "batch_id")]
        newest = rows.groupBy(*self.key).agg(F.max_by(F.struct(*values), "batch_id").alias("row"))
        return newest.select(*self.key, "row.*")

    def check_owner(self, query_id: str) -> None:
        """Refuse a query other than the one that wrote the table.

        A query's id lives in its checkpoint.  With a new checkpoint the batch
        numbers start again and the totals begin at nothing, so its rows must not
        mix with those already here.
        """
        if not self._rows().where(F.col("query_id") != query_id).isEmpty():
            raise ForeignCheckpoint(
                f"{self.root} was written by a query with another checkpoint; "
                "restore that checkpoint or start a new table"
            )

    def write(self, batch: DataFrame, query_id: str, batch_id: int) -> None:
        """Add the current rows of the keys that a micro-batch changed."""
        batch.write.mode("append").parquet(f"{self.root}/query_id={query_id}/batch_id={batch_id}")


def keep_current(
    table: BatchTable, frame: DataFrame, checkpoint: str, available_now: bool, name: str,
    output_mode: str = "update", changed_rows: Callable[[DataFrame, int], DataFrame] = lambda batch, batch_id: batch,
) -> StreamingQuery:
    """Start a query that writes every micro-batch of ``frame`` to ``table``.

    ``changed_rows`` turns a batch into the table's rows; by default they are the same.
    """
    started = Future()  # the query's id, known only once it runs
    checked = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = started.result()
        if not checked:
            table.check_owner(query_id)
            checked.append(query_id)
        table.write(changed_rows(batch, batch_id), query_id, batch_id)

    writer = frame.writeStream.outputMode(output_mode).foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    started.set_result(query.id)
    return query
