"""Close each version's validity the day before the next version starts.

A window over every row of a product key would put all copies of a
repeated row into one task. Rows are therefore first reduced to distinct
rows with their copy counts (a map-side combined group-by), each distinct
row finds the next one of its key with :func:`sequence_within_key` (which
also spreads a key with many distinct versions over several tasks), and
the copies are expanded back: all copies
but the last end the day before their own start (the next row is a copy
with the same start), the last ends the day before the next distinct
row's start. Large copy counts expand in chunks spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.copies import DEFAULT_CHUNK_ROWS, expand_copies
from strata.operators.sequence import sequence_within_key


def next_start_end(partition_key: Column, start: str, tie_break: str) -> Column:
    """End date from a plain window: one day before the next row's start date.

    Kept for inputs without repeated rows; :func:`close_validity` gives the
    same result and stays balanced when one row repeats many times.
    """
    w = Window.partitionBy(partition_key).orderBy(F.col(start).asc_nulls_first(),
                                                  F.col(tie_break).asc_nulls_first())
    return F.date_sub(F.lead(F.col(start)).over(w).cast("date"), 1)


def close_validity(df: DataFrame, partition_key: Column, start: str, tie_break: str, name: str,
                   chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``name``: the day before the next version's start, NULL for the last version.

    Versions sharing ``partition_key`` are ordered by ``start`` then
    ``tie_break`` (NULL first); rows equal on both are in no fixed order.
    One output row per input row.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    order = [F.col(start).asc_nulls_first(), F.col(tie_break).asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in cols if c not in (start, tie_break)]
    keyed = counted.withColumn("_cv_key", partition_key)
    own_end = F.date_sub(F.col(start).cast("date"), 1)
    ordered = (sequence_within_key(keyed, "_cv_key", order, start)
               .withColumn("_next_end", F.date_sub(F.col("_next").cast("date"), 1)))
    pieces = ordered.select(*cols, F.inline(F.array(
        F.struct((F.col("_copies") - 1).alias("_n"), own_end.alias(name)),
        F.struct(F.lit(1).cast("bigint").alias("_n"), F.col("_next_end").alias(name)))))
    return expand_copies(pieces.where(F.col("_n") > 0), "_n", chunk_rows)


def current_rows(df: DataFrame, end: str) -> DataFrame:
    """Versions still open: those whose end date is NULL."""
    return df.where(F.col(end).isNull())
