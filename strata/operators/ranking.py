"""Rank counts without a global window.

``rank_counts`` tells each row how many rows have a strictly smaller value
and how many share its value. Rows are first reduced to one row per
distinct value (a partially aggregated group-by), the distinct values are
range-partitioned and checkpointed, running sums are taken inside each
range and shifted by the totals of the earlier ranges (one row per range,
so broadcasting them is bounded by the partition count). The counts then
join back to the rows on the value, splitting heavy values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.joins import skew_left_join
from strata.session import checkpoint_root

_POSITION_BITS = 33


def rank_counts(df: DataFrame, value: str, prefix: str, partitions: int | None = None, **skew) -> DataFrame:
    """Add ``{prefix}_below`` (rows with a smaller ``value``) and ``{prefix}_equal``.

    NULL values get NULL counts and are not counted for others.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_rc_equal"))
    ordered = (counts.repartitionByRange(n, F.col(value).asc())
               .sortWithinPartitions(value)
               .withColumn("_rc_pos", F.monotonically_increasing_id())
               .withColumn("_rc_part", F.shiftright(F.col("_rc_pos"), _POSITION_BITS))
               .checkpoint(eager=True))
    totals = ordered.groupBy("_rc_part").agg(F.sum("_rc_equal").alias("_rc_total"))
    earlier = Window.orderBy("_rc_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_rc_part", F.coalesce(F.sum("_rc_total").over(earlier), F.lit(0)).alias("_rc_offset"))
    inside = Window.partitionBy("_rc_part").orderBy("_rc_pos").rowsBetween(Window.unboundedPreceding, -1)
    table = (ordered.join(F.broadcast(offsets), "_rc_part")
             .select(F.col(value).alias("_rc_value"),
                     (F.col("_rc_offset") + F.coalesce(F.sum("_rc_equal").over(inside), F.lit(0)))
                     .alias(f"{prefix}_below"),
                     F.col("_rc_equal").alias(f"{prefix}_equal")))
    return skew_left_join(df, table, F.col(value), F.col("_rc_value"), hot_side="left", **skew).drop("_rc_value")


def rank_counts_many(df: DataFrame, key: str, values: list[str], partitions: int | None = None,
                     **skew) -> DataFrame:
    """``rank_counts`` for several value columns in one pass.

    Adds ``{v}_below`` and ``{v}_equal`` for every column ``v`` of ``values``
    (integral columns). ``key`` must identify rows uniquely. The values are
    stacked into (metric, value) rows, counted once, ranked in one
    range-partitioned table and pivoted back per key, so k metrics cost one
    set of shuffles instead of k.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    long = df.select(key, F.inline(F.array(*[
        F.struct(F.lit(v).alias("_rc_metric"), F.col(v).cast("bigint").alias("_rc_value")) for v in values])))
    counts = (long.where(F.col("_rc_value").isNotNull()).groupBy("_rc_metric", "_rc_value")
              .agg(F.count(F.lit(1)).alias("_rc_equal")))
    ordered = (counts.repartitionByRange(n, "_rc_metric", "_rc_value")
               .sortWithinPartitions("_rc_metric", "_rc_value")
               .withColumn("_rc_pos", F.monotonically_increasing_id())
               .withColumn("_rc_part", F.shiftright(F.col("_rc_pos"), _POSITION_BITS))
               .checkpoint(eager=True))
    # One row per (partition, metric): bounded by partitions x metrics, safe to broadcast.
    totals = ordered.groupBy("_rc_metric", "_rc_part").agg(F.sum("_rc_equal").alias("_rc_total"))
    earlier = Window.partitionBy("_rc_metric").orderBy("_rc_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_rc_metric", "_rc_part",
                            F.coalesce(F.sum("_rc_total").over(earlier), F.lit(0)).alias("_rc_offset"))
    inside = (Window.partitionBy("_rc_part", "_rc_metric").orderBy("_rc_pos")
              .rowsBetween(Window.unboundedPreceding, -1))
    table = (ordered.join(F.broadcast(offsets), ["_rc_metric", "_rc_part"])
             .select(F.struct("_rc_metric", "_rc_value").alias("_rc_k"),
                     (F.col("_rc_offset") + F.coalesce(F.sum("_rc_equal").over(inside), F.lit(0))).alias("_rc_below"),
                     "_rc_equal"))
    joined = skew_left_join(long.withColumn("_rc_lk", F.struct("_rc_metric", "_rc_value")), table,
                            F.col("_rc_lk"), F.col("_rc_k"), hot_side="left", **skew)
    pivot = joined.groupBy(key).agg(*[
        agg for v in values for agg in (
            F.max(F.when(F.col("_rc_metric") == v, F.col("_rc_below"))).alias(f"{v}_below"),
            F.max(F.when(F.col("_rc_metric") == v, F.col("_rc_equal"))).alias(f"{v}_equal"))])
    return df.join(pivot, key, "left")
