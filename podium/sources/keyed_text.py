"""The keyed text layouts the community jobs write and read back.

Every layout is one line per key, in parentheses, with the user id first:

* badge counts, quoted:
  ``(UserId="1",Questions={Bronze="3" Silver="1" Gold="0"} Answers={Bronze="1" Silver="0" Gold="0"})``
* badge counts, unquoted (written for users with a single scoring award):
  ``(UserId="3",Questions={Bronze=1 Silver=0 Gold=0} Answers={Bronze=0 Silver=0 Gold=0})``
* badge counts, plain words:
  ``(UserId="1",Questions Bronze 3 Questions Silver 1 Questions Gold 0 Answers Bronze 1 Answers Silver 0 Answers Gold 0)``
* post counts: ``(UserId="1",PostCount="3")``; unowned posts were once written
  as ``(AccountId Missing,PostCount="5")``, which loading skips
* awards per user and badge name: ``(UserId="1" Name="Nice Question" ,2)``
* profiles:
  ``(UserId="1",Reputation="101" UpVotes="10" DownVotes="2" Questions={Bronze="3" Silver="1" Gold="0"} Answers={Bronze="1" Silver="0" Gold="0"} PostCount="3" PostRatio="33")``

Rendering uses ``format_string`` and parsing ``regexp_extract_all``; both run
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.badges import COUNTER_COLUMNS
from podium.operators.profiles import PROFILE_COLUMNS
from podium.sources.sinks import read_text_lines

BADGE_COUNTS_QUOTED = (
    '(UserId="%d",Questions={Bronze="%d" Silver="%d" Gold="%d"} '
    'Answers={Bronze="%d" Silver="%d" Gold="%d"})'
)
BADGE_COUNTS_UNQUOTED = (
    '(UserId="%d",Questions={Bronze=%d Silver=%d Gold=%d} '
    "Answers={Bronze=%d Silver=%d Gold=%d})"
)
BADGE_COUNTS_WORDS = (
    '(UserId="%d",Questions Bronze %d Questions Silver %d Questions Gold %d '
    "Answers Bronze %d Answers Silver %d Answers Gold %d)"
)
POST_COUNTS = '(UserId="%d",PostCount="%d")'
USER_BADGE_COUNTS = '(UserId="%d" Name="%s" ,%d)'
PROFILE = (
    '(UserId="%d",Reputation="%d" UpVotes="%d" DownVotes="%d" '
    'Questions={Bronze="%d" Silver="%d" Gold="%d"} Answers={Bronze="%d" Silver="%d" Gold="%d"} '
    'PostCount="%d" PostRatio="%d")'
)

INTEGER = r"-?[0-9]+"
USER_KEY = r'^\(UserId="(-?[0-9]+)",'


def _lines(df: DataFrame, fmt: str, columns: list[str]) -> DataFrame:
    return df.select(F.format_string(fmt, *[F.col(c) for c in columns]).alias("line"))


def badge_count_lines(counts: DataFrame) -> DataFrame:
    """Quoted badge-count lines, the layout later jobs read back."""
    return _lines(counts, BADGE_COUNTS_QUOTED, ["user_id", *COUNTER_COLUMNS])


def badge_count_live_lines(counts: DataFrame) -> DataFrame:
    """Badge-count lines as the live job spells them: unquoted for a single award."""
    values = [F.col(c) for c in ["user_id", *COUNTER_COLUMNS]]
    total = sum((F.col(c) for c in COUNTER_COLUMNS), F.lit(0))
    return counts.select(
        F.when(total == 1, F.format_string(BADGE_COUNTS_UNQUOTED, *values))
        .otherwise(F.format_string(BADGE_COUNTS_QUOTED, *values))
        .alias("line")
    )


def badge_count_word_lines(counts: DataFrame) -> DataFrame:
    """Badge-count lines in the plain-words layout."""
    return _lines(counts, BADGE_COUNTS_WORDS, ["user_id", *COUNTER_COLUMNS])


def post_count_lines(counts: DataFrame) -> DataFrame:
    return _lines(counts, POST_COUNTS, ["user_id", "post_count"])


def user_badge_count_lines(counts: DataFrame) -> DataFrame:
    """Award counts per user and name; the name is written exactly as stored."""
    return _lines(counts, USER_BADGE_COUNTS, ["user_id", "name", "award_count"])


def profile_lines(profiles: DataFrame) -> DataFrame:
    return _lines(profiles, PROFILE, PROFILE_COLUMNS)


def _integers(line: F.Column) -> F.Column:
    return F.regexp_extract_all(line, F.lit(INTEGER), 0)


def parse_badge_counts(lines: DataFrame) -> DataFrame:
    """Badge-count lines in any of the three spellings, back to typed counters.

    Lines whose key is not ``UserId="<number>"`` or that do not hold six counters
    after the key are skipped.
    """
    line = F.col("line")
    key = F.regexp_extract(line, USER_KEY, 1)
    rest = F.regexp_replace(line, USER_KEY, "")
    parsed = lines.select(
        F.when(key != "", key.try_cast("bigint")).alias("user_id"),
        _integers(rest).alias("v"),
    ).filter(F.col("user_id").isNotNull() & (F.size("v") == 6))
    return parsed.select(
        "user_id", *[F.col("v")[i].try_cast("bigint").alias(c) for i, c in enumerate(COUNTER_COLUMNS)]
    ).filter(F.greatest(*[F.col(c).isNull() for c in COUNTER_COLUMNS]) == F.lit(False))


def parse_post_counts(lines: DataFrame) -> DataFrame:
    """Post-count lines back to ``user_id, post_count``; other lines are skipped."""
    pattern = r'^\(UserId="(-?[0-9]+)",PostCount="(-?[0-9]+)"\)$'
    line = F.col("line")
    parsed = lines.select(
        F.regexp_extract(line, pattern, 1).alias("k"), F.regexp_extract(line, pattern, 2).alias("n")
    ).filter(F.col("k") != "")
    return parsed.select(
        F.col("k").try_cast("bigint").alias("user_id"), F.col("n").try_cast("bigint").alias("post_count")
    ).filter(F.col("user_id").isNotNull() & F.col("post_count").isNotNull())


def parse_profiles(lines: DataFrame) -> DataFrame:
    """Profile lines back to the twelve profile integers, in the order written.

    A line that does not hold exactly twelve integers is skipped.
    """
    parsed = lines.select(_integers(F.col("line")).alias("v")).filter(F.size("v") == 12)
    typed = parsed.select(
        *[F.col("v")[i].try_cast("bigint").alias(c) for i, c in enumerate(PROFILE_COLUMNS)]
    )
    return typed.filter(F.greatest(*[F.col(c).isNull() for c in PROFILE_COLUMNS]) == F.lit(False))


def read_badge_counts(spark, path: str) -> DataFrame:
    """Load saved badge-count text (any spelling) from a file or folder."""
    return parse_badge_counts(read_text_lines(spark, path))


def read_post_counts(spark, path: str) -> DataFrame:
    """Load saved post-count text from a file or folder."""
    return parse_post_counts(read_text_lines(spark, path))


def read_profiles(spark, path: str) -> DataFrame:
    """Load saved profile text from a file or folder."""
    return parse_profiles(read_text_lines(spark, path))
