"""Keep the newest row per key.

Written as a grouped ``min`` over a struct rather than a ranking window: the
aggregate combines partially on the map side, so a key holding a third of
all rows still reaches the shuffle as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType


def _descending_nulls_last(df: DataFrame, name: str):
    """Struct fields that sort the newest value first and NULL last under ``min``."""
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, DateType):
        magnitude = F.unix_date(col).cast("bigint")
    elif isinstance(dtype, (TimestampType, TimestampNTZType)):
        magnitude = F.unix_micros(col.cast("timestamp"))
    else:
        magnitude = col.cast("bigint")
    return [col.isNull().alias("_newest_null"), (-magnitude).alias("_newest_neg")]


def keep_latest(df: DataFrame, key: str, newest_by: str, tie_break: list[str]) -> DataFrame:
    """One row per non-NULL ``key``: the row with the latest ``newest_by``.

    A NULL ``newest_by`` loses to any value. Ties go to the row whose
    ``tie_break`` columns are smallest in binary order, NULL first. Rows equal
    in all of those are interchangeable copies.
    """
    cols = df.columns
    rank = F.struct(*_descending_nulls_last(df, newest_by),
                    *[F.col(c).alias(f"_tie{i}") for i, c in enumerate(tie_break)],
                    F.struct(*[F.col(c) for c in cols]).alias("_row"))
    return (df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.min(rank).alias("_best"))
            .select(*[F.col(f"_best._row.{c}").alias(c) for c in cols]))
