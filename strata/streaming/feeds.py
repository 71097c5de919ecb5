"""Streaming jobs over arriving feed files.

Every job reads a folder with the file stream source, whose checkpoint
records which files each micro-batch took, so a restart neither skips nor
repeats a file. Sinks are either Spark's exactly-once file sink or a
``foreachBatch`` writer that puts batch ``N`` under ``batch=N``, so a
retried batch rewrites only its own output.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strata.functions.dates import int_to_date
from strata.operators.latest import keep_latest
from strata.operators.scan import prefix_max
from strata.plans.silver import CUSTOMER_TIE_BREAK, load_stamp, sales_columns, standardize_customer
from strata.schemas import BRONZE, columns
from strata.session import run_clock
from strata.sources.feeds import FEED_OPTIONS

LATE_AFTER_DAYS = 30
UPSERT_BUCKETS = 64


def read_stream(spark: SparkSession, folder: str, schema: StructType, fmt: str = "parquet",
                glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the files in ``folder`` (oldest first), with the file metadata column."""
    reader = spark.readStream.schema(schema)
    if fmt == "csv":
        reader = reader.options(**FEED_OPTIONS).option("mode", "FAILFAST")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.format(fmt).load(folder).select("*", "_metadata")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _earlier_batches(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """What earlier batches wrote under ``root``; None before the first. Other read errors are raised."""
    try:
        return spark.read.parquet(root).where(F.col("batch") < batch_id)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


# --- exact-repeat removal -----------------------------------------------------------------------

def ingest_dedup(spark: SparkSession, source: DataFrame, sink: str, checkpoint: str) -> None:
    """Append every line not equal in all columns to an earlier line.

    The seen lines are streaming state, kept across restarts in the
    checkpoint; no watermark, because a repeat may arrive arbitrarily late.
    """
    cols = columns(BRONZE["crm_sales_details"])
    deduped = source.select(*cols).dropDuplicates(cols)
    _run(deduped.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())


# --- running daily revenue ----------------------------------------------------------------------

def daily_revenue_stream(spark: SparkSession, source: DataFrame, sink: str, checkpoint: str) -> None:
    """Keep revenue and line counts per order date current as lines arrive.

    The per-day totals are streaming state (one row per day), updated by
    every line whatever its lateness. Each micro-batch writes the complete
    table under ``batch=N``; the newest batch is the current result.
    """
    clean = source.select(*sales_columns(False)).where(F.col("sls_order_dt").isNotNull())
    daily = clean.groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("bigint").alias("revenue"), F.count(F.lit(1)).alias("lines"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(sink, batch_id))

    _run(daily.writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def latest_batch(spark: SparkSession, sink: str) -> DataFrame:
    """The rows of the newest ``batch=N`` folder of a complete-mode sink."""
    all_batches = spark.read.parquet(sink)
    newest = all_batches.agg(F.max("batch").alias("batch"))
    return all_batches.join(F.broadcast(newest), "batch").drop("batch")


# --- late lines -----------------------------------------------------------------------------------

def _position(file_rank: Column) -> list[Column]:
    return [file_rank.asc(), F.col("_metadata.row_index").asc()]


def late_lines_stream(spark: SparkSession, source: DataFrame, sink: str, checkpoint: str,
                      late_after_days: int = LATE_AFTER_DAYS) -> None:
    """Flag lines whose order date is more than ``late_after_days`` behind the newest seen.

    Lines are ordered by the arrival of their file, as the stream takes files,
    then by its path and by row position in it. Inside a
    batch the newest earlier date comes from a distributed running maximum;
    across batches each batch appends its own maximum under ``seen/``, and
    the next batch starts from the maximum of those rows. So the flags
    depend only on stored order, never on batch sizes.
    """
    seen_root = f"{sink.rstrip('/')}/seen"
    late_root = f"{sink.rstrip('/')}/late"

    def write(batch: DataFrame, batch_id: int) -> None:
        dated = batch.select("sls_ord_num", "sls_prd_key", "sls_cust_id",
                             int_to_date("sls_order_dt", True).alias("order_date"),
                             F.col("_metadata.file_modification_time").alias("_arrived"),
                             F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
        seen = _earlier_batches(spark, seen_root, batch_id)
        before = (spark.createDataFrame([(None,)], "_carried date") if seen is None
                  else seen.agg(F.max("max_date").alias("_carried")))
        ranked = prefix_max(dated, [F.col("_arrived").asc(), F.col("_file").asc(), F.col("_row").asc()],
                            "order_date", "_in_batch")
        flagged = (ranked.crossJoin(F.broadcast(before))
                   .withColumn("max_seen_date", F.greatest("_in_batch", "_carried"))
                   .where(F.col("order_date").isNotNull() & F.col("max_seen_date").isNotNull())
                   .withColumn("lag_days", F.datediff("max_seen_date", "order_date"))
                   .where(F.col("lag_days") > late_after_days)
                   .select("sls_ord_num", "sls_prd_key", "sls_cust_id", "order_date", "max_seen_date", "lag_days"))
        flagged.write.mode("overwrite").parquet(_batch_path(late_root, batch_id))
        dated.agg(F.max("order_date").alias("max_date")).write.mode("overwrite").parquet(
            _batch_path(seen_root, batch_id))

    _run(source.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())


def late_lines_result(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(f"{sink.rstrip('/')}/late").drop("batch")


# --- customer upsert ------------------------------------------------------------------------------

def customer_upsert_stream(spark: SparkSession, source: DataFrame, table: str, checkpoint: str,
                           buckets: int = UPSERT_BUCKETS) -> None:
    """Merge arriving customer records into a current-customer table keyed by id.

    The table stores each id's winning raw record, bucketed by id hash. A
    batch keeps its own winners, reads the current rows of the buckets it
    touches, and writes the winners of both under ``batch=N/bucket=B``. The
    newest batch of a bucket is its current state, so nothing that readers use
    is ever overwritten: a batch that stopped half-way is written again from
    the batches before it.
    """
    cols = columns(BRONZE["crm_cust_info"])
    bucket = F.pmod(F.xxhash64("cst_id"), F.lit(buckets)).cast("int")

    def write(batch: DataFrame, batch_id: int) -> None:
        new = keep_latest(batch.select(*cols), "cst_id", "cst_create_date", CUSTOMER_TIE_BREAK)
        stored = _earlier_batches(spark, table, batch_id)
        if stored is not None:
            touched = new.select(bucket.alias("bucket")).distinct()  # at most one row per bucket
            current = _newest_buckets(stored).join(F.broadcast(touched), "bucket", "left_semi")
            new = keep_latest(current.select(*cols).unionByName(new), "cst_id", "cst_create_date", CUSTOMER_TIE_BREAK)
        new.withColumn("bucket", bucket).write.mode("overwrite").partitionBy("bucket").parquet(
            _batch_path(table, batch_id))

    _run(source.where(F.col("cst_id").isNotNull()).writeStream.foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _newest_buckets(stored: DataFrame) -> DataFrame:
    """Rows of each bucket's newest batch."""
    newest = stored.groupBy("bucket").agg(F.max("batch").alias("batch"))
    return stored.join(F.broadcast(newest), ["bucket", "batch"], "left_semi")


def current_customers(spark: SparkSession, table: str) -> DataFrame:
    stored = _newest_buckets(spark.read.parquet(table)).drop("bucket", "batch")
    return stored.select(*standardize_customer(stored))


# --- incremental sales load -----------------------------------------------------------------------

def sales_increment_stream(spark: SparkSession, source: DataFrame, bronze: str, silver: str, checkpoint: str) -> None:
    """Append each arriving sales file to bronze and, cleaned, to silver sales."""
    cols = columns(BRONZE["crm_sales_details"])

    def write(batch: DataFrame, batch_id: int) -> None:
        raw = batch.select(*cols)
        raw.write.mode("overwrite").parquet(_batch_path(bronze, batch_id))
        raw.select(*sales_columns(False), load_stamp(run_clock())).write.mode("overwrite").parquet(
            _batch_path(silver, batch_id))

    _run(source.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
