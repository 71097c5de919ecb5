"""Running maximum in a stored order, without a single-partition window.

Rows are range-partitioned on their position and checkpointed, so each
range is fixed. A window inside each range gives the maximum of the rows
before a row in its range; the maxima of earlier ranges (one row per
range, bounded by the partition count) are broadcast and combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_root


def prefix_max(df: DataFrame, order_by: list[Column], value: str, name: str,
               partitions: int | None = None) -> DataFrame:
    """Add ``name``: the maximum ``value`` over all rows strictly before each row.

    ``order_by`` must give every row a distinct position. NULL values are
    ignored; ``name`` is NULL when no earlier row has a value.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
               .withColumn("_pm_part", F.spark_partition_id())
               .checkpoint(eager=True))
    part_max = ordered.groupBy("_pm_part").agg(F.max(value).alias("_pm_max"))
    earlier = Window.orderBy("_pm_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_max.select("_pm_part", F.max("_pm_max").over(earlier).alias("_pm_before"))
    inside = Window.partitionBy("_pm_part").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    return (ordered.join(F.broadcast(offsets), "_pm_part")
            .withColumn(name, F.greatest(F.max(value).over(inside), F.col("_pm_before")))
            .drop("_pm_part", "_pm_before"))
