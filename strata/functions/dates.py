"""Date rules: integer yyyyMMdd numbers and clock-relative checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_to_date(c: Column | str, strict: bool = True) -> Column:
    """Read a yyyyMMdd number as a date.

    NULL when the number is NULL, 0, or its decimal text (sign included) is
    not 8 characters. Otherwise parsed; an 8-character number that is no
    calendar date raises when ``strict`` (the load rule as written) and gives
    NULL otherwise.
    """
    col = F.col(c) if isinstance(c, str) else c
    text = col.cast("string")
    parsed = F.to_date(text, "yyyyMMdd") if strict else F.try_to_date(text, "yyyyMMdd")
    return F.when(col.isNull() | (col == 0) | (F.length(text) != 8), F.lit(None).cast("date")).otherwise(parsed)


def null_if_after(c: Column | str, as_of) -> Column:
    """NULL for dates after ``as_of``; earlier dates are kept."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col <= F.lit(as_of), col)
