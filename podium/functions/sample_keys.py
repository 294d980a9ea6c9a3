"""Reproducible sample order independent of partitioning and input order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sample_key(seed: int | str, key: Column | str) -> Column:
    """Lowercase hex MD5 of ``'<seed>:<key>'`` with the key in decimal.

    Rows sorted by this digest (ties by the key itself) form a seeded shuffle
    that every engine computes alike, so samples can be checked and repeated.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), key_col.cast("string")))
