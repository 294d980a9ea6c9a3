"""Loading a dump that lies on a path as one or many text files.

A dump may be one large file or a folder of parts whose names sort in file
order.  Records are numbered from 1 through the whole dump, without gaps,
however the text is divided into files and however Spark splits those files.

Reading gives every record its split (file and byte offset) and its place among
the records of the task that read it.  The parsed records are written once; a
table with one small row per split then says how many records come before it,
and that number is added as the typed table and the quarantine are written.
Numbering therefore neither sorts nor shuffles the records themselves.

A line ends at a newline or at a carriage return plus newline, which are not
part of it; any other carriage return is an ordinary character.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.session import new_run_dir
from podium.sources import dumps
from podium.sources.sinks import write_table

#: The typed table that each dump fills, and its columns beside ``record_no`` and ``record``.
TABLES = {
    dumps.USERS: ("users", ["user_id", "reputation", "up_votes", "down_votes"]),
    dumps.POSTS: ("posts", ["owner_user_id"]),
    dumps.BADGES: ("awards", ["user_id", "name"]),
}
QUARANTINE = "quarantine"
LOADED = "loaded"


def read_pieces(spark: SparkSession, path: str, dump: str) -> DataFrame:
    """Every record of the text files at ``path``: ``file, split, place, dump, record``.

    ``place`` rises by one from record to record within a split.
    """
    line = F.regexp_replace("value", r"\r\z", "")
    pieces = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.lit(dump).alias("dump"),
        F.explode(dumps.kept_pieces(F.lit(dump), line)).alias("record"),
    )
    return pieces.select("file", "split", F.monotonically_increasing_id().alias("place"), "dump", "record")


def numbered(pieces: DataFrame) -> DataFrame:
    """Replace ``file, split, place`` by ``record_no``, counted from 1 in the order of files and splits."""
    earlier = Window.orderBy("file", "split").rowsBetween(Window.unboundedPreceding, -1)
    splits = pieces.groupBy("file", "split").agg(F.min("place").alias("first"), F.count("*").alias("records"))
    starts = splits.select(
        "file", "split", (F.coalesce(F.sum("records").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return pieces.join(starts, ["file", "split"]).select(
        (F.col("place") + F.col("shift")).alias("record_no"),
        *[c for c in pieces.columns if c not in ("file", "split", "place")])


def ingest_dump(spark: SparkSession, path: str, dump: str, output: str) -> None:
    """Load the dump named ``dump`` (``Users``, ``Posts`` or ``Badges``) from the text files at ``path``.

    Usable rows go to the typed table ``users``, ``posts`` or ``awards`` under
    ``output``, every other record to ``quarantine`` with its reason.  Both keep
    the record as written.  A dump that is already loaded there is refused.
    """
    if dump not in TABLES:
        raise ValueError(f"not a dump: {dump!r}; known are {', '.join(TABLES)}")
    parsed = write_table(dumps.parse_records(read_pieces(spark, path, dump)), new_run_dir(spark, f"{dump}-records"))
    records = numbered(parsed)
    name, columns = TABLES[dump]
    root = output.rstrip("/")
    write_table(records.where("reason is null").select("record_no", *columns, "record"), f"{root}/{name}")
    write_table(records.where("reason is not null").select("record_no", "record", "reason"),
                f"{root}/{QUARANTINE}/dump={dump}")


def ingested_records(spark: SparkSession, output: str, dump_names: tuple[str, ...] = dumps.DUMPS) -> DataFrame:
    """What became of every record: ``dump, record_no, record, status``, the status ``loaded`` or a reason."""
    root = output.rstrip("/")
    parts = [
        rows.select(F.lit(dump).alias("dump"), "record_no", "record", status.alias("status"))
        for dump in dump_names
        for rows, status in (
            (spark.read.parquet(f"{root}/{TABLES[dump][0]}"), F.lit(LOADED)),
            (spark.read.parquet(f"{root}/{QUARANTINE}/dump={dump}"), F.col("reason")),
        )
    ]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole
