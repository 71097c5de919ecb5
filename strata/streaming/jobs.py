"""The streaming jobs run over the raw tables of a folder.

Each reads a raw table as a file stream (every file once, oldest first),
runs to the end of the available input and returns the final result.
Sinks and checkpoints go to a fresh folder under the session's checkpoint
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from strata.schemas import BRONZE
from strata.session import apply_conf, scratch_path
from strata.sources.tables import read_raw
from strata.streaming import feeds


def _stream(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    apply_conf(spark)
    schema = read_raw(spark, source_dir, table).schema
    path = f"{source_dir.rstrip('/')}/{table}.parquet"
    files = spark.read.parquet(path).inputFiles()
    if files and files[0].endswith(f"/{table}.parquet"):  # one file: streams read folders, so pick it by name
        return feeds.read_stream(spark, source_dir, schema, glob=f"{table}.parquet")
    return feeds.read_stream(spark, path, schema)


def stream_sales_dedup_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream sales lines into bronze, dropping exact repeats of earlier lines."""
    root = scratch_path(spark, "sales-dedup")
    feeds.ingest_dedup(spark, _stream(spark, source_dir, "crm_sales_details"), f"{root}/bronze", f"{root}/checkpoint")
    return spark.read.schema(BRONZE["crm_sales_details"]).parquet(f"{root}/bronze")


def stream_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue and line counts kept current as sales lines stream in."""
    root = scratch_path(spark, "daily-revenue")
    feeds.daily_revenue_stream(spark, _stream(spark, source_dir, "crm_sales_details"), f"{root}/daily",
                               f"{root}/checkpoint")
    return feeds.latest_batch(spark, f"{root}/daily")


def stream_late_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines arriving more than 30 days behind the newest order date seen."""
    root = scratch_path(spark, "late-lines")
    feeds.late_lines_stream(spark, _stream(spark, source_dir, "crm_sales_details"), f"{root}/out",
                            f"{root}/checkpoint")
    return feeds.late_lines_result(spark, f"{root}/out")


def stream_customer_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current-customer table maintained by upserting streamed CRM records."""
    root = scratch_path(spark, "customer-upsert")
    feeds.customer_upsert_stream(spark, _stream(spark, source_dir, "crm_cust_info"), f"{root}/table",
                                 f"{root}/checkpoint")
    return feeds.current_customers(spark, f"{root}/table")


# Reference SQL (DuckDB dialect) for the final results of the streams: s_* are the cleaned tables, g_* the gold ones.

STREAM_SALES_DEDUP_INGEST_SQL = "SELECT DISTINCT * FROM crm_sales_details"
STREAM_DAILY_REVENUE_SQL = (
    "SELECT sls_order_dt AS order_date, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue, count(*) AS lines "
    "FROM s_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1")
STREAM_CUSTOMER_UPSERT_SQL = "SELECT * FROM s_customers"
