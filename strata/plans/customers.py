"""Customers across sources, loads and time: one record each, lasting keys, and facts by version."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import norm
from strata.operators.asof import asof_join
from strata.operators.keys import dense_key
from strata.plans.profiling import record_history
from strata.plans.star import Layers
from strata.schemas import SILVER, columns
from strata.sources.catalog import Warehouse, full_refresh, publish_versions, run_warehouse, write_version, written

UNKNOWN = "n/a"
CUSTOMER_COLUMNS = columns(SILVER["crm_cust_info"], drop=("dwh_create_date",))
KEYED_CUSTOMERS = "customers"


def _known(c: str) -> Column:
    return F.nullif(F.col(c), F.lit(UNKNOWN))


def erp_facts(demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """What the ERP knows of each customer number: one row per ``number``, in upper case without trailing spaces.

    For birthdates, countries and genders the smallest and the largest known value are
    kept (``_lo`` and ``_hi``). They are equal when there is one value, and differ when
    rows contradict each other, so no list of values is gathered.
    """
    rows = demographics.select(norm("cid").alias("number"), "bdate", _known("gen").alias("gen"),
                               F.lit(None).cast("string").alias("cntry")).unionByName(
        locations.select(norm("cid").alias("number"), F.lit(None).cast("date").alias("bdate"),
                         F.lit(None).cast("string").alias("gen"), _known("cntry").alias("cntry")))
    country = F.upper("cntry")
    return rows.where(F.col("number").isNotNull()).groupBy("number").agg(
        F.min("bdate").alias("birthdate_lo"), F.max("bdate").alias("birthdate_hi"), F.min("gen").alias("gender_lo"),
        F.max("gen").alias("gender_hi"), F.min(country).alias("country_lo"), F.max(country).alias("country_hi"),
        F.min("cntry").alias("spelling"))


def with_erp_facts(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``gender``, ``birthdate``, ``country`` and ``conflicts`` to customer rows; each row comes back once.

    A birthdate or country is the only known value, or NULL when there is none or several. The
    gender is the customer's own if known, else the only one the ERP knows, else 'n/a'.
    ``conflicts`` names the attributes with several known values.
    """
    joined = customers.join(erp_facts(demographics, locations), norm("cst_key") == F.col("number"), "left")
    one = {x: F.col(f"{x}_lo") == F.col(f"{x}_hi") for x in ("birthdate", "country", "gender")}
    own = _known("cst_gndr")
    several = {"birthdate": ~one["birthdate"], "country": ~one["country"],
               "gender": ~one["gender"] | (own != F.col("gender_lo")) | (own != F.col("gender_hi"))}
    conflicts = F.array(*[F.when(F.coalesce(several[x], F.lit(False)), F.lit(x)) for x in several])
    return joined.select(
        *customers.columns, F.coalesce(own, F.when(one["gender"], F.col("gender_lo")), F.lit(UNKNOWN)).alias("gender"),
        F.when(one["birthdate"], F.col("birthdate_lo")).alias("birthdate"),
        F.when(one["country"], F.col("spelling")).alias("country"), F.array_compact(conflicts).alias("conflicts"))


def golden_records(lay: Layers) -> DataFrame:
    """One record per silver customer, merged with the ERP, and the attributes on which the sources contradict each other."""
    merged = with_erp_facts(lay.silver("crm_cust_info"), lay.silver("erp_cust_az12"), lay.silver("erp_loc_a101"))
    return merged.select(
        F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"), F.col("cst_lastname").alias("last_name"),
        F.col("cst_marital_status").alias("marital_status"), "gender", "birthdate", "country", "conflicts")


def customer_golden_record(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per customer, merged from CRM and ERP, with the attributes on which they contradict each other."""
    return written(golden_records(Layers(spark, source_dir)), "gold", "customer_golden_record")


# --- customers as they were ------------------------------------------------------------------------

def customer_versions(lay: Layers) -> DataFrame:
    """Every version of every customer with merged ERP attributes, keyed 1..N by customer id, then version."""
    merged = with_erp_facts(record_history(lay), lay.silver("erp_cust_az12"), lay.silver("erp_loc_a101"))
    rows = merged.select(
        F.col("cst_id").alias("customer_id"), "version", F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"), F.col("cst_lastname").alias("last_name"), "country",
        F.col("cst_marital_status").alias("marital_status"), "gender", "birthdate", "valid_from", "valid_to", "is_current")
    return dense_key(rows, [F.col("customer_id").asc(), F.col("version").asc()], "customer_version_key")


def sales_by_version(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Sales lines with the customer version valid on each order date; ``versions`` as :func:`customer_versions` gives them."""
    numbered = versions.select("customer_id", "valid_from", F.struct("version", "customer_version_key").alias("_valid"))
    joined = asof_join(sales, numbered, "sls_cust_id", "sls_order_dt", "customer_id", "valid_from", "_valid")
    return joined.select(
        F.col("sls_ord_num").alias("order_number"), F.col("sls_prd_key").alias("product_number"),
        F.col("sls_cust_id").alias("customer_id"), "_valid.customer_version_key",
        F.col("_valid.version").alias("customer_version"), F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"), F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"), F.col("sls_quantity").alias("quantity"), F.col("sls_price").alias("price"))


def fact_sales_customer_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact keyed to the customer version valid on each order date, published with that dimension."""
    lay, wh, version = Layers(spark, source_dir), run_warehouse(spark, "sales-by-version"), uuid.uuid4().hex
    dimension = write_version(wh, "gold", "dim_customers_history", customer_versions(lay), version)
    stored = wh.table("gold", dimension.parts[0][0])
    fact = write_version(wh, "gold", "fact_sales_customer_versions",
                         sales_by_version(lay.silver("crm_sales_details"), stored), version)
    publish_versions(wh, [dimension, fact])
    return wh.table("gold", "fact_sales_customer_versions")


# --- lasting keys ----------------------------------------------------------------------------------

def load_customers(wh: Warehouse, delivery: DataFrame, run_id: str | None = None) -> DataFrame:
    """Bring ``gold.customers`` up to date from cleansed customers, one row per ``cst_id``.

    A customer keeps its ``customer_key`` for good, also while it is missing from
    deliveries. New ones are numbered on from the largest key, by ascending id.
    ``change`` compares the delivery with the one before: added, removed, changed or
    unchanged. The table changes all at once, so a load that stops can be run again
    and gives the same keys.
    """
    wh.init_layers()
    delivery = delivery.select(*CUSTOMER_COLUMNS)
    new = delivery
    if wh.exists("gold", KEYED_CUSTOMERS):
        known = wh.table("gold", KEYED_CUSTOMERS)
        new = delivery.join(known, "cst_id", "left_anti")
        last = known.agg(F.max("customer_key")).first()[0] or 0
    else:
        known, last = None, 0
    added = dense_key(new, [F.col("cst_id").asc()], "customer_key").select(
        (F.col("customer_key") + last).alias("customer_key"), *CUSTOMER_COLUMNS, F.lit("added").alias("change"))
    if known is not None:
        old, now = F.struct(*[F.col(f"old.{c}") for c in CUSTOMER_COLUMNS]), F.struct(*[F.col(f"now.{c}") for c in CUSTOMER_COLUMNS])
        gone = F.col("now.cst_id").isNull()
        change = (F.when(gone, "removed").when(F.col("old.change") == "removed", "added")
                  .when(old.eqNullSafe(now), "unchanged").otherwise("changed"))
        row = F.when(gone, old).otherwise(now)
        kept = known.alias("old").join(delivery.alias("now"), F.col("old.cst_id") == F.col("now.cst_id"), "left")
        added = kept.select("old.customer_key", row.alias("row"), change.alias("change")).select(
            "customer_key", "row.*", "change").unionByName(added)
    full_refresh(wh, "gold", KEYED_CUSTOMERS, added, run_id)
    return wh.table("gold", KEYED_CUSTOMERS)
