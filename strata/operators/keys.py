"""Dense surrogate keys 1..N without a single-partition window.

A global ``row_number`` moves the whole table into one task. Instead,
identical rows are collapsed to (row, copies) by a map-side combined
group-by, the distinct rows are range-partitioned on the ordering followed
by every other column (a total, data-determined order, so one heavy
ordering value still spans partitions), sorted inside each partition and
checkpointed. A distinct row's first key is the number of rows before it:
copies of the rows earlier in its partition plus the totals of all earlier
partitions (one row per partition, so broadcasting them is bounded by the
partition count). Its copies then take consecutive keys.

Keys depend only on the data, so a rerun or a retried task gives the same
keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.copies import DEFAULT_CHUNK_ROWS, expand_copies
from strata.session import checkpoint_root

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def dense_key(df: DataFrame, order_by: list[Column], name: str, partitions: int | None = None,
              chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``name``: 1..N with no gaps, ascending by ``order_by``.

    Rows equal on ``order_by`` are ordered by their remaining columns
    (ascending, NULL first); identical rows take consecutive keys.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_dk_copies"))
    total_order = list(order_by) + [F.col(c).asc_nulls_first() for c in cols]
    ordered = (counted.repartitionByRange(n, *total_order)
               .sortWithinPartitions(*total_order)
               .withColumn("_dk_pos", F.monotonically_increasing_id())
               .withColumn("_dk_part", F.shiftright(F.col("_dk_pos"), _POSITION_BITS))
               .checkpoint(eager=True))
    totals = ordered.groupBy("_dk_part").agg(F.sum("_dk_copies").alias("_dk_rows"))
    earlier = Window.orderBy("_dk_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_dk_part", F.coalesce(F.sum("_dk_rows").over(earlier), F.lit(0)).alias("_dk_offset"))
    inside = Window.partitionBy("_dk_part").orderBy("_dk_pos").rowsBetween(Window.unboundedPreceding, -1)
    first = (ordered.join(F.broadcast(offsets), "_dk_part")
             .select(*cols, "_dk_copies", (F.col("_dk_offset") + F.coalesce(F.sum("_dk_copies").over(inside), F.lit(0))
                                           + 1).alias("_dk_first")))
    # The distinct rows are materialized, so checking for copies is a cheap scan of them.
    if (ordered.agg(F.max("_dk_copies")).first()[0] or 0) <= 1:
        return first.select(F.col("_dk_first").cast("bigint").alias(name), *cols)
    keyed = expand_copies(first, "_dk_copies", chunk_rows, ordinal="_dk_i")
    return keyed.select((F.col("_dk_first") + F.col("_dk_i")).cast("bigint").alias(name), *cols)
