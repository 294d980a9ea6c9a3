"""Loading raw XML dump lines into typed tables, with a quarantine of rejects.

Input is a DataFrame of dump lines ``line_id, dump, line`` where ``dump`` is
``Users``, ``Posts`` or ``Badges`` and ``line_id`` orders lines within the file.
Spark's XML reader is not used: the dumps hold unclosed tags, several rows on
one line and rows with stray attributes, and a line-based text job splits and
parses them with built-in expressions, in parallel over any number of files.

Cutting.  A Users or Posts line is cut at every ``/>``, a Badges line at every
``>``.  Pieces that are empty or only white space are dropped; the kept pieces
of a line are numbered from 1, left to right, and kept exactly as written.

Rows.  A piece is a row if it contains ``<row``.  Attributes are read by name
(``podium.functions.text``), so their order does not matter.  Users rows need
numeric ``Id``, ``Reputation``, ``UpVotes`` and ``DownVotes``; Posts rows need
``OwnerUserId`` to be numeric when present (a post without it is unowned);
Badges rows need a numeric ``UserId`` and a ``Name``.  Every other piece goes to
the quarantine with reason ``not_a_row`` or ``bad_attribute``, so the loaded
rows and the rejects together are exactly the kept pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions import attribute_value, has_attribute, is_blank, parse_long

USERS, POSTS, BADGES = "Users", "Posts", "Badges"
DUMPS = (USERS, POSTS, BADGES)

NOT_A_ROW = "not_a_row"
BAD_ATTRIBUTE = "bad_attribute"

LINE_SCHEMA = "line_id bigint, dump string, line string"

#: The ingest tables and their columns.
TABLE_COLUMNS = {
    "users": ["line_id", "record_no", "user_id", "reputation", "up_votes", "down_votes"],
    "posts": ["line_id", "record_no", "owner_user_id"],
    "awards": ["line_id", "record_no", "user_id", "name"],
    "quarantine": ["line_id", "record_no", "dump", "record", "reason"],
}


def read_dump_lines(spark: SparkSession, path: str) -> DataFrame:
    """Dump lines stored as a table ``line_id, dump, line``."""
    return spark.read.parquet(path).select("line_id", "dump", "line")


def read_dump_text(spark: SparkSession, path: str, dump: str) -> DataFrame:
    """The lines of one raw dump file, such as ``Users.xml``, as ``line_id, dump, line``.

    A large file is read in splits, in parallel.  A line's id is the byte offset of
    its split plus its place in the split; since every line takes at least a byte,
    ids are unique and rise through the file, though with gaps.  The file must be
    plain text or, being then read as one split, gzip.  A path that holds several
    files is refused, since their ids would clash; ``podium.sources.dump_files``
    numbers records across files.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    if len(text.inputFiles()) > 1:
        raise ValueError(f"{path} holds several files; load them with podium.sources.dump_files")
    offset = F.col("_metadata.file_block_start")
    place = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1))  # row number in the task
    return text.select(
        (offset + place + (offset > 0).cast("bigint")).alias("line_id"),
        F.lit(dump).alias("dump"), F.col("value").alias("line"),
    )


def kept_pieces(dump: Column, line: Column) -> Column:
    """The pieces of a line as an array, without those that are only white space."""
    pieces = F.when(dump == BADGES, F.split(line, ">", -1)).otherwise(F.split(line, "/>", -1))
    return F.filter(pieces, lambda piece: ~is_blank(piece))


def split_records(lines: DataFrame, keep_blank_lines: bool = False) -> DataFrame:
    """One row per kept piece: ``line_id, dump, record_no, record``.

    With ``keep_blank_lines`` a line without any piece gives one row whose
    ``record_no`` and ``record`` are null.
    """
    kept = kept_pieces(F.col("dump"), F.col("line"))
    explode = F.posexplode_outer if keep_blank_lines else F.posexplode
    exploded = lines.select("line_id", "dump", explode(kept).alias("pos", "record"))
    return exploded.select(
        "line_id", "dump", (F.col("pos") + 1).cast("int").alias("record_no"), "record"
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse every piece once: typed values for its dump and, for rejects, a reason.

    Needs ``dump`` and ``record``; all columns stay, followed by ``user_id,
    reputation, up_votes, down_votes, owner_user_id, name, reason`` (``reason`` null
    for usable rows).
    Attribute regexes are evaluated only for the piece's own dump.
    """
    record = F.col("record")
    dump = F.col("dump")
    is_users, is_posts, is_badges = dump == USERS, dump == POSTS, dump == BADGES

    def users_attr(name: str) -> F.Column:
        return F.when(is_users, parse_long(attribute_value(record, name)))

    parsed = records.select(
        "*",
        record.contains("<row").alias("is_row"),
        F.when(is_users, parse_long(attribute_value(record, "Id")))
        .when(is_badges, parse_long(attribute_value(record, "UserId")))
        .alias("user_id"),
        users_attr("Reputation").alias("reputation"),
        users_attr("UpVotes").alias("up_votes"),
        users_attr("DownVotes").alias("down_votes"),
        F.when(is_posts, has_attribute(record, "OwnerUserId")).alias("has_owner"),
        F.when(is_posts, parse_long(attribute_value(record, "OwnerUserId"))).alias(
            "owner_user_id"
        ),
        F.when(is_badges, attribute_value(record, "Name")).alias("name"),
    )
    usable = (
        F.when(is_users, F.col("user_id").isNotNull() & F.col("reputation").isNotNull()
               & F.col("up_votes").isNotNull() & F.col("down_votes").isNotNull())
        .when(is_posts, ~F.col("has_owner") | F.col("owner_user_id").isNotNull())
        .when(is_badges, F.col("user_id").isNotNull() & F.col("name").isNotNull())
        .otherwise(F.lit(False))
    )
    reason = F.when(~F.col("is_row"), F.lit(NOT_A_ROW)).when(~usable, F.lit(BAD_ATTRIBUTE))
    return parsed.withColumn("reason", reason).drop("is_row", "has_owner")


def users_from(parsed: DataFrame) -> DataFrame:
    """Usable Users rows: ``line_id, record_no, user_id, reputation, up_votes, down_votes``."""
    return parsed.filter((F.col("dump") == USERS) & F.col("reason").isNull()).select(
        *TABLE_COLUMNS["users"]
    )


def posts_from(parsed: DataFrame) -> DataFrame:
    """Usable Posts rows: ``line_id, record_no, owner_user_id`` (owner nullable)."""
    return parsed.filter((F.col("dump") == POSTS) & F.col("reason").isNull()).select(
        *TABLE_COLUMNS["posts"]
    )


def awards_from(parsed: DataFrame) -> DataFrame:
    """Usable Badges rows: ``line_id, record_no, user_id, name`` (name as written)."""
    return parsed.filter((F.col("dump") == BADGES) & F.col("reason").isNull()).select(
        *TABLE_COLUMNS["awards"]
    )


def rejects_from(parsed: DataFrame) -> DataFrame:
    """Every kept piece that is not a usable row: ``line_id, record_no, dump, record, reason``."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        *TABLE_COLUMNS["quarantine"]
    )


def load_member_dump(lines: DataFrame) -> DataFrame:
    return users_from(parse_records(split_records(lines.filter(F.col("dump") == USERS))))


def load_post_dump(lines: DataFrame) -> DataFrame:
    return posts_from(parse_records(split_records(lines.filter(F.col("dump") == POSTS))))


def load_award_dump(lines: DataFrame) -> DataFrame:
    return awards_from(parse_records(split_records(lines.filter(F.col("dump") == BADGES))))


def quarantine_rejects(lines: DataFrame) -> DataFrame:
    return rejects_from(parse_records(split_records(lines)))


def ingest_counts(parsed: DataFrame) -> DataFrame:
    """Per dump: ``pieces``, ``loaded``, ``not_a_row`` and ``bad_attribute`` counts.

    Rows without a ``record_no`` stand for blank lines, so a dump of nothing else
    still gets its zeros.
    """
    piece, reason = F.col("record_no").isNotNull(), F.col("reason")
    return parsed.groupBy("dump").agg(
        F.count_if(piece).alias("pieces"),
        F.count_if(piece & reason.isNull()).alias("loaded"),
        F.count_if(piece & (reason == NOT_A_ROW)).alias("not_a_row"),
        F.count_if(piece & (reason == BAD_ATTRIBUTE)).alias("bad_attribute"),
    )


def first_user_rows(users: DataFrame) -> DataFrame:
    """One row per user id: the usable record with the lowest ``line_id``, then
    the earliest in its line.  A partial-plus-final aggregate, so an id repeated
    many times does not gather its rows in one task."""
    earliest = users.groupBy("user_id").agg(
        F.min_by(
            F.struct("reputation", "up_votes", "down_votes"), F.struct("line_id", "record_no")
        ).alias("u")
    )
    return earliest.select(
        "user_id", F.col("u.reputation").alias("reputation"),
        F.col("u.up_votes").alias("up_votes"), F.col("u.down_votes").alias("down_votes"),
    )


#: The folder that holds all ingest tables, partitioned by ``table``.
RECORD_SCHEMA = (
    "line_id bigint, dump string, record_no int, record string, user_id bigint, "
    "reputation bigint, up_votes bigint, down_votes bigint, owner_user_id bigint, "
    "name string, reason string, table string"
)


def filed_records(lines: DataFrame) -> DataFrame:
    """Parse every line once and name the table each record belongs in, as column ``table``.

    Tables are those of ``TABLE_COLUMNS`` and ``blank_lines`` for lines that hold no
    record at all.  Only rejects keep the record as written.
    """
    parsed = parse_records(split_records(lines, keep_blank_lines=True))
    dump, rejected = F.col("dump"), F.col("reason").isNotNull()
    table = (
        F.when(F.col("record_no").isNull(), "blank_lines")
        .when(rejected, "quarantine")
        .when(dump == USERS, "users")
        .when(dump == POSTS, "posts")
        .otherwise("awards")
    )
    return parsed.withColumns({"record": F.when(rejected, F.col("record")), "table": table})


class IngestTables:
    """The typed tables and the quarantine that an ingest wrote under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.records = spark.read.schema(RECORD_SCHEMA).parquet(root)

    def read(self, name: str) -> DataFrame:
        return self.records.filter(F.col("table") == name).select(*TABLE_COLUMNS[name])


def ingest(lines: DataFrame, output: str) -> IngestTables:
    """Parse the lines once and write all tables under ``output`` in one pass."""
    filed_records(lines).write.mode("errorifexists").partitionBy("table").parquet(output)
    return IngestTables(lines.sparkSession, output)
