"""Data-quality checks over the silver and gold layers, and the quality report.

The first nineteen mirror the checks a person reads after each load; the
rest cover what those leave out (natural-key multiplication, ERP id repeats,
orphan category ids, trailing spaces, unparseable raw dates). Assertions
pass when they return no rows; profiles list values.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import leading_space_visible, norm, untrimmed
from strata.operators.checks import check_key, profile_values
from strata.operators.joins import left_join_small
from strata.plans import gold
from strata.plans.star import Layers
from strata.schemas import SILVER_ORDER
from strata.sources.catalog import run_warehouse, written

OLDEST_PLAUSIBLE_BIRTHDATE = _dt.date(1924, 1, 1)
# Plausible range of yyyyMMdd numbers in the raw sales feed.
RAW_DATE_MIN, RAW_DATE_MAX = 19000101, 20500101


# --- checks on silver customers ---------------------------------------------------------------

def customer_id_keys(lay: Layers) -> DataFrame:
    """Silver customer ids that are NULL or held by several rows, with their row counts."""
    return check_key(lay.silver("crm_cust_info"), "cst_id")


def customer_key_spaces(lay: Layers) -> DataFrame:
    """Silver customer keys with a leading space (how a comparison ignoring trailing spaces sees padding)."""
    c = lay.silver("crm_cust_info")
    return c.where(leading_space_visible("cst_key")).select("cst_key")


def marital_status_profile(lay: Layers) -> DataFrame:
    """Distinct marital status labels of silver customers."""
    return profile_values(lay.silver("crm_cust_info"), "cst_marital_status")


# --- checks on silver products ----------------------------------------------------------------

def product_id_keys(lay: Layers) -> DataFrame:
    """Silver product version ids that are NULL or held by several rows, with their row counts."""
    return check_key(lay.silver("crm_prd_info"), "prd_id")


def product_name_spaces(lay: Layers) -> DataFrame:
    """Silver product names with a leading space."""
    return lay.silver("crm_prd_info").where(leading_space_visible("prd_nm")).select("prd_nm")


def product_cost_range(lay: Layers) -> DataFrame:
    """Silver product costs that are negative or NULL."""
    p = lay.silver("crm_prd_info")
    return p.where((F.col("prd_cost") < 0) | F.col("prd_cost").isNull()).select("prd_cost")


def product_line_profile(lay: Layers) -> DataFrame:
    """Distinct product line labels of silver products."""
    return profile_values(lay.silver("crm_prd_info"), "prd_line")


def product_dates_order(lay: Layers) -> DataFrame:
    """Silver product versions that end before they start."""
    p = lay.silver_plain("crm_prd_info")
    return p.where(F.col("prd_end_dt") < F.col("prd_start_dt"))


# --- checks on sales ----------------------------------------------------------------------------

def bronze_due_dates(lay: Layers) -> DataFrame:
    """Raw due-date numbers that are not plausible yyyyMMdd dates (0 shown as NULL)."""
    due = F.col("sls_due_dt")
    bad = (due <= 0) | (F.length(due.cast("string")) != 8) | (due > RAW_DATE_MAX) | (due < RAW_DATE_MIN)
    return lay.raw("crm_sales_details").where(bad).select(F.nullif(due, F.lit(0)).alias("sls_due_dt"))


def sales_date_order(lay: Layers) -> DataFrame:
    """Silver sales lines ordered after they ship or fall due."""
    s = lay.silver_plain("crm_sales_details")
    return s.where((F.col("sls_order_dt") > F.col("sls_ship_dt")) | (F.col("sls_order_dt") > F.col("sls_due_dt")))


def sales_arithmetic(lay: Layers) -> DataFrame:
    """Distinct (amount, quantity, price) triples that do not multiply out or are missing or non-positive."""
    s = lay.silver("crm_sales_details")
    sales, qty, price = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    product = qty.cast("bigint") * price.cast("bigint")
    bad = ((sales.cast("bigint") != product) | sales.isNull() | qty.isNull() | price.isNull()
           | (sales <= 0) | (qty <= 0) | (price <= 0))
    return s.where(bad).select("sls_sales", "sls_quantity", "sls_price").distinct()


# --- checks on ERP tables -----------------------------------------------------------------------

def birthdates(lay: Layers) -> DataFrame:
    """Distinct silver birthdates before 1924 or after the run's date."""
    d = lay.silver("erp_cust_az12")
    b = F.col("bdate")
    return d.where((b < F.lit(OLDEST_PLAUSIBLE_BIRTHDATE)) | (b > F.lit(lay.as_of))).select("bdate").distinct()


def erp_gender_profile(lay: Layers) -> DataFrame:
    """Distinct gender labels of silver demographics."""
    return profile_values(lay.silver("erp_cust_az12"), "gen")


def country_profile(lay: Layers) -> DataFrame:
    """Distinct country values of silver locations."""
    return profile_values(lay.silver("erp_loc_a101"), "cntry")


def category_spaces(lay: Layers) -> DataFrame:
    """Category rows whose category, subcategory or flag starts with a space."""
    c = lay.silver("erp_px_cat_g1v2")
    bad = leading_space_visible("cat") | leading_space_visible("subcat") | leading_space_visible("maintenance")
    return c.where(bad).select("id", "cat", "subcat", "maintenance")


def maintenance_profile(lay: Layers) -> DataFrame:
    """Distinct maintenance flags of silver categories."""
    return profile_values(lay.silver("erp_px_cat_g1v2"), "maintenance")


# --- checks on gold -----------------------------------------------------------------------------

def gold_customer_keys(lay: Layers) -> DataFrame:
    """Customer surrogate keys held by more than one dimension row."""
    return check_key(lay.dim_customers(), "customer_key", "duplicate_count", null_fails=False)


def gold_product_keys(lay: Layers) -> DataFrame:
    """Product surrogate keys held by more than one dimension row."""
    return check_key(lay.dim_products(), "product_key", "duplicate_count", null_fails=False)


def orphans(lay: Layers) -> DataFrame:
    """Fact rows missing a customer or a product, with the matched side's natural key.

    Without a fact, the natural keys travel with its dimension join. A fact that
    is built already is not joined anew: only its orphans look up their other key.
    """
    if lay.built("fact_sales"):
        lost = lay.fact_sales().where(F.col("customer_key").isNull() | F.col("product_key").isNull())
        customers = lay.dim_customers().select(F.col("customer_key").alias("_c_key"), "customer_id")
        products = lay.dim_products().select(F.col("product_key").alias("_p_key"), "product_number")
        lost = left_join_small(lost, customers, F.col("customer_key"), F.col("_c_key"), **lay.skew)
        lost = left_join_small(lost, products, F.col("product_key"), F.col("_p_key"), **lay.skew)
        return lost.drop("_c_key", "_p_key")
    j = gold.sales_star(lay.silver("crm_sales_details"), lay.dim_products(), lay.dim_customers(),
                        ["product_key", "product_number"], ["customer_key", "customer_id"], **lay.skew)
    j = j.where(F.col("customer_key").isNull() | F.col("product_key").isNull())
    return j.select(
        F.col("sls_ord_num").alias("order_number"), "product_key", "customer_key",
        F.col("sls_order_dt").alias("order_date"), F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"), F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"), F.col("sls_price").alias("price"),
        "customer_id", "product_number")


# --- further checks: natural keys, ERP repeats, category links, spaces, raw dates ---------------

def dim_natural_keys(lay: Layers) -> DataFrame:
    """Natural keys found on several dimension rows because ERP or category rows multiplied them."""
    cust = (lay.customer_rows().groupBy("customer_id").agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1)
            .select(F.lit("customers").alias("dimension"), F.col("customer_id").cast("string").alias("natural_key"),
                    "row_count"))
    prod = (lay.product_rows().groupBy(norm("product_number").alias("_k"))
            .agg(F.min("product_number").alias("natural_key"), F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1)
            .select(F.lit("products").alias("dimension"), "natural_key", "row_count"))
    return cust.unionByName(prod)


def erp_id_uniqueness(lay: Layers) -> DataFrame:
    """ERP customer ids delivered more than once in demographics or locations."""
    def repeats(df: DataFrame, source: str, cols: list[str]) -> DataFrame:
        return (df.groupBy(norm("cid").alias("_k"))
                .agg(F.min("cid").alias("cid"), F.count(F.lit(1)).alias("row_count"),
                     F.count_distinct(F.struct(*cols)).alias("distinct_rows"))
                .where(F.col("row_count") > 1)
                .select(F.lit(source).alias("source"), "cid", "row_count", "distinct_rows"))
    return (repeats(lay.silver("erp_cust_az12"), "demographics", ["cid", "bdate", "gen"])
            .unionByName(repeats(lay.silver("erp_loc_a101"), "locations", ["cid", "cntry"])))


def product_category_links(lay: Layers) -> DataFrame:
    """Category ids of current products that match no row of the category lookup."""
    current = lay.silver("crm_prd_info").where(F.col("prd_end_dt").isNull())
    ids = lay.silver("erp_px_cat_g1v2").select(norm("id").alias("_cat")).where(F.col("_cat").isNotNull()).distinct()
    missing = current.join(ids, norm("cat_id") == F.col("_cat"), "left_anti")
    return (missing.groupBy(norm("cat_id").alias("_k"))
            .agg(F.min("cat_id").alias("cat_id"), F.count(F.lit(1)).alias("product_count"))
            .select("cat_id", "product_count"))


def untrimmed_text(lay: Layers) -> DataFrame:
    """Customer keys, product names and category fields with a leading or trailing space."""
    parts = [("crm_cust_info", "cst_key"), ("crm_prd_info", "prd_nm"), ("erp_px_cat_g1v2", "cat"),
             ("erp_px_cat_g1v2", "subcat"), ("erp_px_cat_g1v2", "maintenance")]
    out = None
    for table, column in parts:
        df = lay.silver(table).where(untrimmed(column)).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.col(column).alias("value"))
        out = df if out is None else out.unionByName(df)
    return out


def bronze_sales_dates(lay: Layers) -> DataFrame:
    """Every raw order, ship and due number that is not a valid yyyyMMdd date, with the reason."""
    raw = lay.raw("crm_sales_details")
    long = raw.select("sls_ord_num", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
        for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")])))
    v = F.col("value")
    text = v.cast("string")
    reason = (F.when(v == 0, F.lit("zero"))
              .when(F.length(text) != 8, F.lit("length"))
              .when(F.try_to_date(text, "yyyyMMdd").isNull(), F.lit("invalid"))
              .when((v < RAW_DATE_MIN) | (v > RAW_DATE_MAX), F.lit("range")))
    return (long.where(v.isNotNull()).withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("sls_ord_num", "column_name", "value", "reason"))


# --- the report ---------------------------------------------------------------------------------

# (check name, table it reads, builder) for the nineteen checks a load is read against.
SOURCE_CHECKS = [
    ("check_customer_id_keys", "crm_cust_info", customer_id_keys),
    ("check_customer_key_spaces", "crm_cust_info", customer_key_spaces),
    ("profile_marital_status", "crm_cust_info", marital_status_profile),
    ("check_product_id_keys", "crm_prd_info", product_id_keys),
    ("check_product_name_spaces", "crm_prd_info", product_name_spaces),
    ("check_product_cost", "crm_prd_info", product_cost_range),
    ("profile_product_line", "crm_prd_info", product_line_profile),
    ("check_product_dates_order", "crm_prd_info", product_dates_order),
    ("check_bronze_due_dates", "crm_sales_details", bronze_due_dates),
    ("check_sales_date_order", "crm_sales_details", sales_date_order),
    ("check_sales_arithmetic", "crm_sales_details", sales_arithmetic),
    ("check_birthdates", "erp_cust_az12", birthdates),
    ("profile_erp_gender", "erp_cust_az12", erp_gender_profile),
    ("profile_countries", "erp_loc_a101", country_profile),
    ("check_category_spaces", "erp_px_cat_g1v2", category_spaces),
    ("profile_maintenance", "erp_px_cat_g1v2", maintenance_profile),
    ("check_gold_customer_keys", "dim_customers", gold_customer_keys),
    ("check_gold_product_keys", "dim_products", gold_product_keys),
    ("fact_orphans", "fact_sales", orphans),
]


def report(lay: Layers) -> DataFrame:
    """One row per check: rows found and, for assertions, whether it passed.

    Built as one union of single-row counts, so Spark runs every check in
    one job instead of one action per check.
    """
    out = None
    for name, table, build in SOURCE_CHECKS:
        kind = "profile" if name.startswith("profile_") else "assertion"
        n = F.count(F.lit(1))
        passed = F.lit(None).cast("boolean") if kind == "profile" else (n == 0)
        row = build(lay).agg(F.lit(name).alias("check_name"), F.lit(table).alias("table_name"),
                             F.lit(kind).alias("kind"), n.alias("n_rows"), passed.alias("passed"))
        out = row if out is None else out.unionByName(row)
    return out


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows found by every quality check and whether it passed, written as a gold table.

    The silver tables and dimensions are written first, so the checks read
    the columns they need instead of each building its table again.
    """
    lay = Layers(spark, source_dir)
    wh = run_warehouse(spark, "quality-report")
    for feed in SILVER_ORDER:
        lay.use("silver:" + feed, written(lay.silver(feed), "silver", feed, wh))
    lay.use("dim_customers", written(lay.dim_customers(), "gold", "dim_customers", wh))
    lay.use("dim_products", written(lay.dim_products(), "gold", "dim_products", wh))
    return written(report(lay), "gold", "quality_report", wh)


def _run(build):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return build(Layers(spark, source_dir))
    job.__doc__ = build.__doc__
    return job


check_customer_id_keys = _run(customer_id_keys)
check_customer_key_spaces = _run(customer_key_spaces)
profile_marital_status = _run(marital_status_profile)
check_product_id_keys = _run(product_id_keys)
check_product_name_spaces = _run(product_name_spaces)
check_product_cost = _run(product_cost_range)
profile_product_line = _run(product_line_profile)
check_product_dates_order = _run(product_dates_order)
check_bronze_due_dates = _run(bronze_due_dates)
check_sales_date_order = _run(sales_date_order)
check_sales_arithmetic = _run(sales_arithmetic)
check_birthdates = _run(birthdates)
profile_erp_gender = _run(erp_gender_profile)
profile_countries = _run(country_profile)
check_category_spaces = _run(category_spaces)
profile_maintenance = _run(maintenance_profile)
check_gold_customer_keys = _run(gold_customer_keys)
check_gold_product_keys = _run(gold_product_keys)
fact_orphans = _run(orphans)
check_dim_natural_keys = _run(dim_natural_keys)
check_erp_id_uniqueness = _run(erp_id_uniqueness)
check_product_category_links = _run(product_category_links)
check_untrimmed_text_corrected = _run(untrimmed_text)
check_bronze_sales_dates = _run(bronze_sales_dates)


# Reference SQL (DuckDB dialect) for the further checks: s_* are the cleaned tables, g_* the gold ones.
PRODUCT_CATEGORY_LINKS_SQL = (
    "SELECT min(cat_id) AS cat_id, count(*) AS product_count FROM s_products p WHERE prd_end_dt IS NULL AND NOT EXISTS "
    "(SELECT 1 FROM s_categories c WHERE upper(rtrim(c.id, ' ')) = upper(rtrim(p.cat_id, ' '))) "
    "GROUP BY upper(rtrim(cat_id, ' '))")
UNTRIMMED_TEXT_SQL = (
    "SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, cst_key AS value FROM s_customers "
    "WHERE cst_key != trim(cst_key, ' ') UNION ALL "
    "SELECT 'crm_prd_info', 'prd_nm', prd_nm FROM s_products WHERE prd_nm != trim(prd_nm, ' ') UNION ALL "
    "SELECT 'erp_px_cat_g1v2', 'cat', cat FROM s_categories WHERE cat != trim(cat, ' ') UNION ALL "
    "SELECT 'erp_px_cat_g1v2', 'subcat', subcat FROM s_categories WHERE subcat != trim(subcat, ' ') UNION ALL "
    "SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance FROM s_categories WHERE maintenance != trim(maintenance, ' ')")
DIM_NATURAL_KEYS_SQL = (
    "SELECT 'customers' AS dimension, CAST(customer_id AS VARCHAR) AS natural_key, count(*) AS row_count "
    "FROM g_customer_rows GROUP BY customer_id HAVING count(*) > 1 UNION ALL "
    "SELECT 'products', min(product_number), count(*) FROM g_product_rows "
    "GROUP BY upper(rtrim(product_number, ' ')) HAVING count(*) > 1")
ERP_ID_UNIQUENESS_SQL = (
    "SELECT 'demographics' AS source, min(cid) AS cid, count(*) AS row_count, "
    "count(DISTINCT (cid, bdate, gen)) AS distinct_rows FROM s_demographics GROUP BY upper(rtrim(cid, ' ')) "
    "HAVING count(*) > 1 UNION ALL SELECT 'locations', min(cid), count(*), count(DISTINCT (cid, cntry)) "
    "FROM s_locations GROUP BY upper(rtrim(cid, ' ')) HAVING count(*) > 1")
BRONZE_SALES_DATES_SQL = (
    "SELECT sls_ord_num, column_name, value, CASE WHEN value = 0 THEN 'zero' "
    " WHEN length(CAST(value AS VARCHAR)) != 8 THEN 'length' "
    " WHEN try_strptime(CAST(value AS VARCHAR), '%Y%m%d') IS NULL THEN 'invalid' "
    " WHEN value < 19000101 OR value > 20500101 THEN 'range' END AS reason "
    "FROM (UNPIVOT (SELECT sls_ord_num, sls_order_dt, sls_ship_dt, sls_due_dt FROM crm_sales_details) "
    " ON sls_order_dt, sls_ship_dt, sls_due_dt INTO NAME column_name VALUE value) u "
    "WHERE value IS NOT NULL AND (value = 0 OR length(CAST(value AS VARCHAR)) != 8 "
    " OR try_strptime(CAST(value AS VARCHAR), '%Y%m%d') IS NULL OR value < 19000101 OR value > 20500101)")
