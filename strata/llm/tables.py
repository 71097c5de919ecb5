"""Reading corpus tables, saving intermediate ones and joining past heavy keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import scratch_path

# Rows sent to a Python worker at a time.
TEXTS_AT_A_TIME = 1_000
# A key is heavy when it holds more than one row in so many; there are at most as many heavy keys.
HEAVY_SHARE = 1_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``folder/name.parquet``, a file or a folder of part files."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def send_few_texts(spark: SparkSession) -> None:
    """Let Python workers get ``TEXTS_AT_A_TIME`` rows at a time from now on.

    Spark's default of 10,000 suits numbers. Whole texts of that many rows fill a worker's memory,
    which it keeps for later jobs.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_A_TIME)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back.

    Later jobs read the files instead of recomputing the plan, and a lost
    executor costs nothing that was saved.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def among_smallest(draw: Column, wanted: int, rows: Column) -> Column:
    """True for hashes ``draw`` that may be among the ``wanted`` smallest of ``rows`` ones.

    Filters before an ordered draw, so that what all tasks send does not grow with their number.
    Three times as many pass on average, and all if there are no more than that.
    """
    share = F.least(F.lit(1.0), 3.0 * wanted / F.greatest(rows, F.lit(1)))
    return draw.cast("double") <= share * 2.0 ** 64 - 2.0 ** 63


def join_groups(rows: DataFrame, groups: DataFrame, key: str, count: str, spread_by: str) -> DataFrame:
    """Left join each row to its group's summary, also when a few groups hold most rows.

    ``groups`` has one row per non-null ``key``, with the group's number of
    rows in ``count``. Groups above one row in ``HEAVY_SHARE`` number at most
    ``HEAVY_SHARE``, so they are broadcast. Their rows take a salt from
    ``spread_by`` in the shuffled join with all other groups, where they match
    nothing, and so spread over all tasks. Null keys are spread alike.
    """
    total = groups.agg(F.sum(count)).first()[0] or 0
    values = [c for c in groups.columns if c != key]
    heavy = F.col(count) * HEAVY_SHARE > total
    hot = groups.where(heavy).select(F.col(key).alias("_hot_key"), F.struct(*values).alias("_hot"))
    cold = groups.where(~heavy).select(F.col(key).alias("_cold_key"), F.lit(0).alias("_cold_salt"),
                                       F.struct(*values).alias("_cold"))
    joined = rows.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left")
    salted = F.col("_hot_key").isNotNull() | F.col(key).isNull()
    joined = joined.withColumn("_salt", F.when(salted, F.hash(spread_by)).otherwise(0))
    joined = joined.join(cold, (F.col(key) == F.col("_cold_key")) & (F.col("_salt") == F.col("_cold_salt")), "left")
    found = F.coalesce("_hot", "_cold")
    return joined.select(*rows.columns, *[found[c].alias(c) for c in values])
