"""Position and successor of each row within its key, without one task per key.

A window partitioned by key puts every row of a key into one task, so a key
holding a large share of the rows stalls the stage. Here the rows are
range-partitioned on the key followed by the ordering and every other
column, so a heavy key spans several range partitions. Rows are numbered
inside each (range partition, key) piece, a window bounded by the
partition size. Each piece then needs only two numbers from other
partitions: how many rows of its key sit in earlier partitions, and the
first row of its key in the next partition. Both come from a small table
with one row per piece, where a key has at most one row per partition.

Range bounds come from a sample, so a plan that dealt the rows out twice could
cut them at different places and lose rows between the two. The dealt rows are
therefore checkpointed once and read by both sides. Rows equal in every column
are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_root


def sequence_within_key(df: DataFrame, key: str, order_by: list[Column], value: str,
                        partitions: int | None = None) -> DataFrame:
    """Add ``_seq`` (1-based position in the key), ``_next`` and ``_last``.

    Rows sharing ``key`` (NULL counts as one key) are ordered by ``order_by``
    and then by their remaining columns (ascending, NULL first). ``_next``
    is ``value`` of the following row of the same key (NULL for the last
    row); ``_last`` marks the last row of each key. Rows equal in every
    column are in no fixed order among themselves.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = df.columns
    row_order = list(order_by) + [F.col(c).asc_nulls_first() for c in cols]
    # The key is wrapped in a struct so that a NULL key is an ordinary, equal-to-itself join key.
    ranged = (df.repartitionByRange(n, F.col(key).asc_nulls_first(), *row_order)
              .select(*cols, F.spark_partition_id().alias("_sq_part"), F.struct(F.col(key)).alias("_sq_key"))
              .checkpoint(eager=True))
    # Rows of one key inside one range partition: bounded by the partition size.
    inside = Window.partitionBy("_sq_part", "_sq_key").orderBy(*row_order)
    piece_ends = F.lead(F.lit(1)).over(inside).isNull()
    numbered = ranged.select(
        "*", F.row_number().over(inside).alias("_sq_rn"), piece_ends.alias("_sq_piece_ends"),
        F.lead(F.col(value)).over(inside).alias("_sq_lead"))
    pieces = numbered.groupBy("_sq_part", "_sq_key").agg(
        F.count(F.lit(1)).alias("_sq_rows"), F.min_by(F.col(value), F.col("_sq_rn")).alias("_sq_first"))
    # One row per partition a key reaches, so these windows hold at most the partition count per key.
    by_key = Window.partitionBy("_sq_key").orderBy("_sq_part")
    pieces = pieces.select(
        "_sq_part", "_sq_key",
        F.coalesce(F.sum("_sq_rows").over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_sq_before"),
        F.lead("_sq_first").over(by_key).alias("_sq_next_first"),
        F.lead(F.lit(1)).over(by_key).isNull().alias("_sq_key_ends"))
    joined = numbered.join(pieces, ["_sq_part", "_sq_key"])
    return joined.select(
        *cols,
        (F.col("_sq_before") + F.col("_sq_rn")).cast("bigint").alias("_seq"),
        F.when(F.col("_sq_piece_ends"), F.col("_sq_next_first")).otherwise(F.col("_sq_lead")).alias("_next"),
        (F.col("_sq_piece_ends") & F.col("_sq_key_ends")).alias("_last"))
