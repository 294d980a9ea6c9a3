"""Reading attributes out of raw XML dump records with built-in regexes.

Records are fragments such as ``<row Id="1" Reputation="101" ... />``.  An
attribute's value is the text inside the quotes of its first ``NAME="..."``
that is preceded by white space, so ``AccountId="9"`` is never read as ``Id``
and ``LastEditorUserId`` never as ``UserId``.  Values are returned as written:
entities stay encoded and white space is kept.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number is an optional minus sign followed by ASCII digits.
NUMBER_PATTERN = r"\A-?[0-9]+\z"
# White space as Java regular expressions define it.
BLANK_PATTERN = r"^\s*$"

_NAME = re.compile(r"^[A-Za-z][A-Za-z0-9]*$")


def _attribute_match(record: Column, name: str) -> Column:
    if not _NAME.match(name):
        raise ValueError(f"not an attribute name: {name!r}")
    return F.regexp_extract(record, rf'\s{name}="[^"]*"', 0)


def has_attribute(record: Column, name: str) -> Column:
    """True if the record carries ``name="..."`` preceded by white space."""
    return _attribute_match(record, name) != ""


def attribute_value(record: Column, name: str) -> Column:
    """The value of the first ``name="..."`` preceded by white space, else null."""
    match = _attribute_match(record, name)
    start = len(name) + 3  # one white-space character, the name, '="'
    return F.when(
        match != "", match.substr(F.lit(start + 1), F.length(match) - F.lit(start + 1))
    )


def parse_long(value: Column) -> Column:
    """The value as a 64-bit integer if it is an optional minus and digits, else null."""
    return F.when(value.rlike(NUMBER_PATTERN), value.try_cast("bigint"))


def is_blank(text: Column) -> Column:
    """True for empty text or text made only of white space."""
    return text.rlike(BLANK_PATTERN)
