"""As-of join: each row takes the newest value that was valid by its date.

Pairing every row with every earlier version of its key multiplies rows. Here both
sides are first reduced to one row per key and date. Sorted by date, the latest version is
carried forward to the dates that follow it. However many rows or versions
a key has, its window holds no more rows than there are dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(rows: DataFrame, versions: DataFrame, key: str, date: str, version_key: str, valid_from: str,
              version: str) -> DataFrame:
    """Add ``version`` to ``rows``: the highest one of the latest ``valid_from`` not after ``date``.

    A version without ``valid_from`` holds until the first dated one begins.
    Rows without a key or date, or before all versions, get NULL. Every row comes back once.
    """
    starts = (versions.where(F.col(version_key).isNotNull())
              .groupBy(F.col(version_key).alias("_key"), F.col(valid_from).alias("_date")).agg(F.max(version).alias("_version")))
    asked = rows.where(F.col(key).isNotNull() & F.col(date).isNotNull()).select(
        F.col(key).alias("_key"), F.col(date).alias("_date")).distinct()
    timeline = starts.withColumn("_asked", F.lit(False)).unionByName(
        asked.select("_key", "_date", F.lit(None).cast(starts.schema["_version"].dataType).alias("_version"),
                     F.lit(True).alias("_asked")))
    # Versions that begin on a date come before the rows of that date.
    until_now = Window.partitionBy("_key").orderBy(F.col("_date").asc_nulls_first(), "_asked")
    carried = timeline.select("_key", "_date", "_asked", F.last("_version", ignorenulls=True).over(until_now).alias(version))
    answers = carried.where(F.col("_asked") & F.col(version).isNotNull()).drop("_asked")
    # The date is part of the join key, so the rows of a busy key spread over its dates.
    return rows.join(answers, (F.col(key) == F.col("_key")) & (F.col(date) == F.col("_date")), "left").drop("_key", "_date")
