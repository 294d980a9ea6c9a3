"""Streaming ingest of raw dump lines into typed tables and a quarantine.

Lines are stateless to parse, so the stream is split and parsed with the same
expressions as the batch loaders and written once by Spark's own file sink,
whose log makes restarts neither skip nor repeat a line.  One folder holds all
tables, partitioned by ``table``: ``users``, ``posts``, ``awards``,
``quarantine``, and ``blank_lines`` for lines that hold no record at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from podium.sources import dumps


def start_dump_ingest(
    lines: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append dump lines, parsed, to the tables at ``output`` as they arrive."""
    writer = dumps.filed_records(lines).writeStream.format("parquet").partitionBy("table").option(
        "path", output
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute"
    )
    return writer.queryName("dump_ingest").start()
