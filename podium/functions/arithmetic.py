"""Integer arithmetic with the community jobs' rounding rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_column(value: Column | str | int) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(value)


def truncated_div(numerator: Column | str, denominator: Column | str | int) -> Column:
    """Integer division truncated toward zero, as ``div`` (``-35 div 2`` is ``-17``).

    Flooring (``floor(a / b)``) would give -18, which is why plain ``/`` is never
    used for the integer ratios.
    """
    return F.call_function("div", _as_column(numerator), _as_column(denominator))
