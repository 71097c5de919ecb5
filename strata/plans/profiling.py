"""Profiles, reconciliations and lineage reports over the warehouse layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strata.functions.dates import int_to_date
from strata.functions.text import norm
from strata.operators.joins import left_join_small, skew_left_join, with_scan_salt
from strata.operators.sequence import sequence_within_key
from strata.plans import gold
from strata.plans.silver import CUSTOMER_TIE_BREAK, standardize_customer
from strata.plans.star import Layers
from strata.schemas import BRONZE, FEED_ORDER, columns
from strata.sources.catalog import full_refresh, run_warehouse, written


def _count() -> Column:
    return F.count(F.lit(1))


# --- raw feed profiles ----------------------------------------------------------------------------

def column_profile(lay: Layers) -> DataFrame:
    """Per raw table and column: rows, NULLs, exact distinct values, text lengths, padded values.

    One aggregate per table computes every column's statistics in a single
    pass; the row is then unpivoted to one row per column.
    """
    out = None
    for table in FEED_ORDER:
        df = lay.raw(table)
        aggs, structs = [_count().alias("_rows")], []
        for i, field in enumerate(df.schema.fields):
            c = F.col(field.name)
            text = isinstance(field.dataType, StringType)
            aggs += [F.count(c).alias(f"_nn{i}"), F.count_distinct(c).alias(f"_d{i}")]
            if text:
                aggs += [F.min(F.length(c)).alias(f"_lo{i}"), F.max(F.length(c)).alias(f"_hi{i}"),
                         F.count_if(c.startswith(" ") | c.endswith(" ")).alias(f"_p{i}")]
                lo, hi, pad = F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_p{i}")
            else:
                lo = hi = F.lit(None).cast("int")
                pad = F.lit(0).cast("bigint")
            structs.append(F.struct(F.lit(table).alias("table_name"), F.lit(field.name).alias("column_name"),
                                    F.col("_rows").alias("row_count"),
                                    (F.col("_rows") - F.col(f"_nn{i}")).alias("null_count"),
                                    F.col(f"_d{i}").alias("distinct_count"), lo.alias("min_length"),
                                    hi.alias("max_length"), pad.alias("padded_count")))
        rows = df.agg(*aggs).select(F.inline(F.array(*structs)))
        out = rows if out is None else out.unionByName(rows)
    return out


def duplicate_rows(lay: Layers) -> DataFrame:
    """Per raw table: rows, distinct rows, repeated groups and surplus copies.

    Grouping on every column combines partially on the map side, so a group
    of copies holding a large share of a table stays one row per task.
    """
    out = None
    for table in FEED_ORDER:
        df = lay.raw(table)
        groups = df.groupBy(*df.columns).agg(_count().alias("_n"))
        row = groups.agg(F.lit(table).alias("table_name"), F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint")
                         .alias("row_count"), _count().alias("distinct_rows"),
                         F.count_if(F.col("_n") > 1).alias("repeated_groups"))
        row = row.withColumn("surplus_rows", F.col("row_count") - F.col("distinct_rows"))
        out = row if out is None else out.unionByName(row)
    return out


# --- referential integrity ------------------------------------------------------------------------

def _link(name: str, refs: DataFrame, ref: Column, targets: DataFrame, target: Column, from_scan: bool = False,
          **skew) -> DataFrame:
    """Count referencing rows, NULL references, misses and references with several targets.

    Targets are reduced to one row per key with their multiplicity, so the
    join never multiplies the referencing rows.
    """
    per_key = targets.where(target.isNotNull()).groupBy(target.alias("_tk")).agg(_count().alias("_targets"))
    r = refs.select(ref.alias("_ref"))
    if from_scan:
        j = skew_left_join(with_scan_salt(r, 31), per_key, F.col("_ref"), F.col("_tk"), hot_side="left",
                           salt_source="_rnd", **skew)
    else:
        j = skew_left_join(r, per_key, F.col("_ref"), F.col("_tk"), hot_side="left", **skew)
    return j.agg(F.lit(name).alias("link"), _count().alias("rows"),
                 F.count_if(F.col("_ref").isNull()).alias("null_refs"),
                 F.count_if(F.col("_ref").isNotNull() & F.col("_targets").isNull()).alias("missing"),
                 F.count_if(F.col("_targets") > 1).alias("multiple"))


def referential_integrity(lay: Layers) -> DataFrame:
    """Per link of the warehouse model: referencing rows, NULL references, misses and multiple targets."""
    sales, cust = lay.silver("crm_sales_details"), lay.silver("crm_cust_info")
    current = lay.silver("crm_prd_info").where(F.col("prd_end_dt").isNull())
    cats, demo, loc = lay.silver("erp_px_cat_g1v2"), lay.silver("erp_cust_az12"), lay.silver("erp_loc_a101")
    s = lay.skew
    parts = [
        _link("sales_customer", sales, F.col("sls_cust_id"), cust, F.col("cst_id"), from_scan=True, **s),
        _link("sales_product", sales, norm("sls_prd_key"), current, norm("prd_key"), from_scan=True, **s),
        _link("product_category", current, norm("cat_id"), cats, norm("id"), **s),
        _link("demographics_customer", demo, norm("cid"), cust, norm("cst_key"), **s),
        _link("location_customer", loc, norm("cid"), cust, norm("cst_key"), **s),
        _link("customer_demographics", cust, norm("cst_key"), demo, norm("cid"), **s),
        _link("customer_location", cust, norm("cst_key"), loc, norm("cid"), **s),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- layer reconciliation -------------------------------------------------------------------------

def reconciliation(lay: Layers) -> DataFrame:
    """Row counts per flow from raw to silver to gold, with every drop and multiplication explained."""
    raw_c = lay.raw("crm_cust_info").agg(_count().alias("raw_rows"),
                                          F.count_if(F.col("cst_id").isNull()).alias("null_key_dropped"))
    silver_c = lay.silver("crm_cust_info").agg(_count().alias("silver_rows"))
    gold_c = lay.customer_rows().agg(_count().alias("gold_rows"))
    customers = (raw_c.crossJoin(silver_c).crossJoin(gold_c)
                 .select(F.lit("customers").alias("flow"), "raw_rows", "silver_rows", "gold_rows", "null_key_dropped",
                         (F.col("raw_rows") - F.col("null_key_dropped") - F.col("silver_rows")).alias("superseded_dropped"),
                         F.lit(0).cast("bigint").alias("history_dropped"),
                         (F.col("gold_rows") - F.col("silver_rows")).alias("multiplied")))
    raw_p = lay.raw("crm_prd_info").agg(_count().alias("raw_rows"))
    silver_p = lay.silver("crm_prd_info").agg(_count().alias("silver_rows"),
                                              F.count_if(F.col("prd_end_dt").isNotNull()).alias("history_dropped"))
    gold_p = lay.product_rows().agg(_count().alias("gold_rows"))
    products = (raw_p.crossJoin(silver_p).crossJoin(gold_p)
                .select(F.lit("products").alias("flow"), "raw_rows", "silver_rows", "gold_rows",
                        F.lit(0).cast("bigint").alias("null_key_dropped"),
                        F.lit(0).cast("bigint").alias("superseded_dropped"), "history_dropped",
                        (F.col("gold_rows") - (F.col("silver_rows") - F.col("history_dropped"))).alias("multiplied")))
    raw_s = lay.raw("crm_sales_details").agg(_count().alias("raw_rows"))
    silver_s = lay.silver("crm_sales_details").agg(_count().alias("silver_rows"))
    gold_s = lay.sales_with([], []).agg(_count().alias("gold_rows"))
    sales = (raw_s.crossJoin(silver_s).crossJoin(gold_s)
             .select(F.lit("sales").alias("flow"), "raw_rows", "silver_rows", "gold_rows",
                     F.lit(0).cast("bigint").alias("null_key_dropped"),
                     F.lit(0).cast("bigint").alias("superseded_dropped"),
                     F.lit(0).cast("bigint").alias("history_dropped"),
                     (F.col("gold_rows") - F.col("silver_rows")).alias("multiplied")))
    return customers.unionByName(products).unionByName(sales)


# --- customer history and identity ----------------------------------------------------------------

def record_history(lay: Layers) -> DataFrame:
    """Every distinct record of each customer with its validity, oldest first.

    Exact copies collapse first; versions are numbered by
    :func:`sequence_within_key`, so a customer with very many distinct
    records still spreads over several tasks.
    """
    raw = lay.raw("crm_cust_info").where(F.col("cst_id").isNotNull()).distinct()
    order = [F.col("cst_create_date").asc_nulls_first()] + [F.col(c).desc_nulls_last() for c in CUSTOMER_TIE_BREAK]
    seq = sequence_within_key(raw, "cst_id", order, "cst_create_date")
    versioned = seq.select(*columns(BRONZE["crm_cust_info"]), F.col("_seq").cast("int").alias("version"), "_next",
                           F.col("_last").alias("is_current"))
    std = dict(zip(columns(BRONZE["crm_cust_info"]), standardize_customer(versioned)))
    return versioned.select(
        "cst_id", "version", "cst_key", std["cst_firstname"], std["cst_lastname"], std["cst_marital_status"],
        std["cst_gndr"], F.col("cst_create_date").alias("valid_from"),
        F.date_sub(F.col("_next"), 1).alias("valid_to"), "is_current")


def customer_history_dimension(lay: Layers) -> DataFrame:
    """Customer dimension with one row per record version, so facts can be read against past attributes."""
    return gold.dim_customers_history(record_history(lay), lay.silver("erp_cust_az12"), lay.silver("erp_loc_a101"),
                                      **lay.skew)


def identity_crosswalk(lay: Layers) -> DataFrame:
    """Each CRM customer's ERP matches, plus ERP ids that match no customer."""
    cust = lay.silver("crm_cust_info").select("cst_id", "cst_key")
    erp = (lay.silver("erp_cust_az12").select("cid", F.lit(1).alias("_d"), F.lit(0).alias("_l"))
           .unionByName(lay.silver("erp_loc_a101").select("cid", F.lit(0).alias("_d"), F.lit(1).alias("_l"))))
    per_id = erp.groupBy(norm("cid").alias("_k")).agg(
        F.min("cid").alias("_cid"), F.sum("_d").cast("bigint").alias("demographics_rows"),
        F.sum("_l").cast("bigint").alias("location_rows"))
    matched = cust.join(per_id, norm("cst_key") == F.col("_k"), "left")
    d = F.coalesce(F.col("demographics_rows"), F.lit(0)).cast("bigint")
    loc = F.coalesce(F.col("location_rows"), F.lit(0)).cast("bigint")
    status = (F.when((d > 0) & (loc > 0), "complete").when((d == 0) & (loc == 0), "crm_only")
              .when(d == 0, "no_demographics").otherwise("no_location"))
    customers = matched.select("cst_id", "cst_key", d.alias("demographics_rows"), loc.alias("location_rows"),
                               status.alias("status"))
    keys = cust.select(norm("cst_key").alias("_ck")).where(F.col("_ck").isNotNull()).distinct()
    orphans = per_id.join(keys, F.col("_k") == F.col("_ck"), "left_anti").select(
        F.lit(None).cast("bigint").alias("cst_id"), F.col("_cid").alias("cst_key"), "demographics_rows",
        "location_rows", F.lit("erp_only").alias("status"))
    return customers.unionByName(orphans)


# --- point-in-time fact ---------------------------------------------------------------------------

def point_in_time(lay: Layers) -> DataFrame:
    """Each sales line matched to the product version valid on its order date.

    The equality part of the match is the join key, so heavy products are
    split across salt buckets; the date range is checked inside the join.
    """
    sales = with_scan_salt(lay.silver("crm_sales_details").select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_sales", "sls_quantity"), 29)
    versions = lay.silver("crm_prd_info").select(
        F.col("prd_key").alias("_v_key"), "prd_id", "cat_id", "prd_cost",
        F.col("prd_start_dt").alias("_v_start"), F.col("prd_end_dt").alias("_v_end"))
    j = skew_left_join(sales, versions, norm("sls_prd_key"), norm("_v_key"), hot_side="left", salt_source="_rnd",
                       extra=lambda l_, r_: (F.col(f"{r_}._v_start") <= F.col(f"{l_}.sls_order_dt"))
                       & (F.col(f"{l_}.sls_order_dt") <= F.coalesce(F.col(f"{r_}._v_end"), F.col(f"{l_}.sls_order_dt"))),
                       **lay.skew)
    margin = F.col("sls_sales").cast("bigint") - F.col("sls_quantity").cast("bigint") * F.col("prd_cost").cast("bigint")
    return j.select(F.col("sls_ord_num").alias("order_number"), F.col("sls_prd_key").alias("product_number"),
                    F.col("sls_cust_id").alias("customer_id"), F.col("sls_order_dt").alias("order_date"),
                    F.col("sls_sales").alias("sales_amount"), F.col("sls_quantity").alias("quantity"),
                    "prd_id", "cat_id", F.col("prd_cost").alias("unit_cost"), margin.alias("margin"))


# --- sales validation -----------------------------------------------------------------------------

SALES_RULES = ["order_number", "customer", "product", "order_date", "date_order", "quantity", "amount"]


def sales_validation(lay: Layers) -> tuple[DataFrame, DataFrame]:
    """Split raw sales into accepted lines and quarantined lines with every broken rule."""
    raw = lay.raw("crm_sales_details")
    cols = raw.columns
    ids = lay.silver("crm_cust_info").select(F.col("cst_id").alias("_cid"), F.lit(True).alias("_known_customer"))
    keys = (lay.silver("crm_prd_info").select(norm("prd_key").alias("_pk")).where(F.col("_pk").isNotNull())
            .distinct().withColumn("_known_product", F.lit(True)))
    salted = with_scan_salt(raw, 23)
    j = skew_left_join(salted, ids, F.col("sls_cust_id"), F.col("_cid"), hot_side="left", salt_source="_rnd",
                       **lay.skew)
    j = left_join_small(j, keys, norm("sls_prd_key"), F.col("_pk"), salt_source="_rnd",
                        heavy_source=(raw, norm("sls_prd_key")), **lay.skew)
    order_dt = int_to_date("sls_order_dt", strict=False)
    ship_dt, due_dt = int_to_date("sls_ship_dt", strict=False), int_to_date("sls_due_dt", strict=False)
    sales, qty, price = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    checks = {
        "order_number": F.col("sls_ord_num").isNull(),
        "customer": F.col("_known_customer").isNull(),
        "product": F.col("_known_product").isNull(),
        "order_date": order_dt.isNull(),
        "date_order": F.coalesce(order_dt > ship_dt, F.lit(False)) | F.coalesce(order_dt > due_dt, F.lit(False)),
        "quantity": qty.isNull() | (qty <= 0),
        "amount": F.coalesce(sales.isNull() | price.isNull() | (sales <= 0) | (price <= 0)
                             | (sales.cast("bigint") != qty.cast("bigint") * price.cast("bigint")), F.lit(False)),
    }
    reasons = F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in SALES_RULES]))
    tagged = j.select(*cols, reasons.alias("reasons"))
    accepted = tagged.where(F.size("reasons") == 0).select(*cols)
    quarantined = tagged.where(F.size("reasons") > 0)
    return accepted, quarantined


def _run(build):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return build(Layers(spark, source_dir))
    job.__doc__ = build.__doc__
    return job


column_profile_all_feeds = _run(column_profile)
duplicate_row_report = _run(duplicate_rows)
referential_integrity_report = _run(referential_integrity)
layer_row_reconciliation = _run(reconciliation)
dim_customers_history = _run(customer_history_dimension)
customer_identity_crosswalk = _run(identity_crosswalk)
fact_sales_point_in_time = _run(point_in_time)


def customer_record_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every CRM customer record with its validity, written as a silver table."""
    return written(record_history(Layers(spark, source_dir)), "silver", "customer_record_history")


def sales_validation_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales lines breaking at least one validation rule, with every rule they break.

    Accepted and quarantined lines are written as two silver tables; the second is returned.
    """
    accepted, quarantined = sales_validation(Layers(spark, source_dir))
    wh = run_warehouse(spark, "sales-validation")
    full_refresh(wh, "silver", "sales_accepted", accepted)
    full_refresh(wh, "silver", "sales_quarantine", quarantined)
    return wh.table("silver", "sales_quarantine")


# Reference SQL (DuckDB dialect) for the reports above: s_* are the cleaned tables, g_* the gold ones.

def _column_profile_select() -> str:
    parts = []
    for table in FEED_ORDER:
        for field in BRONZE[table].fields:
            c = field.name
            if isinstance(field.dataType, StringType):
                lengths = (f"CAST(min(length({c})) AS INTEGER) AS min_length, "
                           f"CAST(max(length({c})) AS INTEGER) AS max_length, "
                           f"count(*) FILTER (WHERE starts_with({c}, ' ') OR ends_with({c}, ' ')) AS padded_count")
            else:
                lengths = ("CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length, "
                           "CAST(0 AS BIGINT) AS padded_count")
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
                         f"count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count, {lengths} "
                         f"FROM {table}")
    return " UNION ALL ".join(parts)


COLUMN_PROFILE_SQL = _column_profile_select()
DUPLICATE_ROWS_SQL = (" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count, count(*) AS distinct_rows, "
    f"count(*) FILTER (WHERE n > 1) AS repeated_groups, CAST(coalesce(sum(n), 0) AS BIGINT) - count(*) AS surplus_rows "
    f"FROM (SELECT count(*) AS n FROM {t} GROUP BY {', '.join(columns(BRONZE[t]))}) g" for t in FEED_ORDER))


def _link_sql(name: str, refs: str, ref: str, targets: str, target: str) -> str:
    return (f"SELECT '{name}' AS link, count(*) AS rows, count(*) FILTER (WHERE r IS NULL) AS null_refs, "
            f"count(*) FILTER (WHERE r IS NOT NULL AND n IS NULL) AS missing, count(*) FILTER (WHERE n > 1) AS multiple "
            f"FROM (SELECT {ref} AS r FROM {refs}) a LEFT JOIN (SELECT {target} AS k, count(*) AS n FROM {targets} "
            f"WHERE {target} IS NOT NULL GROUP BY 1) b ON a.r = b.k")


def _n(c: str) -> str:
    return f"upper(rtrim({c}, ' '))"


_CURRENT = "(SELECT * FROM s_products WHERE prd_end_dt IS NULL) cur"
REFERENTIAL_INTEGRITY_SQL = (" UNION ALL ".join([
    _link_sql("sales_customer", "s_sales", "sls_cust_id", "s_customers", "cst_id"),
    _link_sql("sales_product", "s_sales", _n("sls_prd_key"), _CURRENT, _n("prd_key")),
    _link_sql("product_category", _CURRENT, _n("cat_id"), "s_categories", _n("id")),
    _link_sql("demographics_customer", "s_demographics", _n("cid"), "s_customers", _n("cst_key")),
    _link_sql("location_customer", "s_locations", _n("cid"), "s_customers", _n("cst_key")),
    _link_sql("customer_demographics", "s_customers", _n("cst_key"), "s_demographics", _n("cid")),
    _link_sql("customer_location", "s_customers", _n("cst_key"), "s_locations", _n("cid")),
]))
LAYER_ROW_RECONCILIATION_SQL = (
    "SELECT 'customers' AS flow, (SELECT count(*) FROM crm_cust_info) AS raw_rows, "
    "(SELECT count(*) FROM s_customers) AS silver_rows, (SELECT count(*) FROM g_customer_rows) AS gold_rows, "
    "(SELECT count(*) FROM crm_cust_info WHERE cst_id IS NULL) AS null_key_dropped, "
    "(SELECT count(*) FROM crm_cust_info WHERE cst_id IS NOT NULL) - (SELECT count(*) FROM s_customers) "
    "AS superseded_dropped, CAST(0 AS BIGINT) AS history_dropped, "
    "(SELECT count(*) FROM g_customer_rows) - (SELECT count(*) FROM s_customers) AS multiplied "
    "UNION ALL SELECT 'products', (SELECT count(*) FROM crm_prd_info), (SELECT count(*) FROM s_products), "
    "(SELECT count(*) FROM g_product_rows), 0, 0, (SELECT count(*) FROM s_products WHERE prd_end_dt IS NOT NULL), "
    "(SELECT count(*) FROM g_product_rows) - (SELECT count(*) FROM s_products WHERE prd_end_dt IS NULL) "
    "UNION ALL SELECT 'sales', (SELECT count(*) FROM crm_sales_details), (SELECT count(*) FROM s_sales), "
    "(SELECT count(*) FROM g_star), 0, 0, 0, (SELECT count(*) FROM g_star) - (SELECT count(*) FROM s_sales)")
_RECORD_HISTORY_SELECT = (
    "WITH r AS (SELECT DISTINCT * FROM crm_cust_info WHERE cst_id IS NOT NULL), "
    "v AS (SELECT *, row_number() OVER w AS version, lead(cst_create_date) OVER w AS next_date, "
    " lead(1) OVER w IS NULL AS is_current FROM r WINDOW w AS (PARTITION BY cst_id ORDER BY cst_create_date "
    " ASC NULLS FIRST, cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST, cst_lastname DESC NULLS LAST, "
    " cst_marital_status DESC NULLS LAST, cst_gndr DESC NULLS LAST)) "
    "SELECT cst_id, CAST(version AS INTEGER) AS version, cst_key, trim(cst_firstname, ' ') AS cst_firstname, "
    "trim(cst_lastname, ' ') AS cst_lastname, "
    "CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END "
    "AS cst_marital_status, CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' "
    "ELSE 'n/a' END AS cst_gndr, cst_create_date AS valid_from, next_date - 1 AS valid_to, is_current FROM v")
CUSTOMER_RECORD_HISTORY_SQL = _RECORD_HISTORY_SELECT
_HISTORY_ROW_COLUMNS = ["customer_id", "version", "customer_number", "first_name", "last_name", "country",
                        "marital_status", "gender", "birthdate", "valid_from", "valid_to", "is_current"]
DIM_CUSTOMERS_HISTORY_SQL = (
    f"WITH h AS ({_RECORD_HISTORY_SELECT}), "
    "x AS (SELECT h.cst_id AS customer_id, h.version, h.cst_key AS customer_number, h.cst_firstname AS first_name, "
    " h.cst_lastname AS last_name, l.cntry AS country, h.cst_marital_status AS marital_status, "
    " coalesce(nullif(h.cst_gndr, 'n/a'), d.gen, 'n/a') AS gender, d.bdate AS birthdate, h.valid_from, "
    " h.valid_to, h.is_current FROM h "
    " LEFT JOIN s_demographics d ON upper(rtrim(h.cst_key, ' ')) = upper(rtrim(d.cid, ' ')) "
    " LEFT JOIN s_locations l ON upper(rtrim(h.cst_key, ' ')) = upper(rtrim(l.cid, ' '))) "
    "SELECT row_number() OVER (ORDER BY customer_id NULLS FIRST, version NULLS FIRST, "
    + ", ".join(f"{c} NULLS FIRST" for c in _HISTORY_ROW_COLUMNS) + ") AS customer_version_key, * FROM x")
CUSTOMER_IDENTITY_CROSSWALK_SQL = (
    "WITH e AS (SELECT cid, 1 AS d, 0 AS l FROM s_demographics UNION ALL SELECT cid, 0, 1 FROM s_locations), "
    "k AS (SELECT upper(rtrim(cid, ' ')) AS k, min(cid) AS cid, CAST(sum(d) AS BIGINT) AS dr, "
    " CAST(sum(l) AS BIGINT) AS lr FROM e GROUP BY 1) "
    "SELECT c.cst_id, c.cst_key, coalesce(k.dr, 0) AS demographics_rows, coalesce(k.lr, 0) AS location_rows, "
    "CASE WHEN coalesce(k.dr, 0) > 0 AND coalesce(k.lr, 0) > 0 THEN 'complete' "
    " WHEN coalesce(k.dr, 0) = 0 AND coalesce(k.lr, 0) = 0 THEN 'crm_only' "
    " WHEN coalesce(k.dr, 0) = 0 THEN 'no_demographics' ELSE 'no_location' END AS status "
    "FROM s_customers c LEFT JOIN k ON upper(rtrim(c.cst_key, ' ')) = k.k "
    "UNION ALL SELECT CAST(NULL AS BIGINT), cid, dr, lr, 'erp_only' FROM k "
    "WHERE k.k IS NULL OR k.k NOT IN (SELECT upper(rtrim(cst_key, ' ')) FROM s_customers WHERE cst_key IS NOT NULL)")
FACT_SALES_POINT_IN_TIME_SQL = (
    "SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number, s.sls_cust_id AS customer_id, "
    "s.sls_order_dt AS order_date, s.sls_sales AS sales_amount, s.sls_quantity AS quantity, p.prd_id, p.cat_id, "
    "p.prd_cost AS unit_cost, CAST(s.sls_sales AS BIGINT) - CAST(s.sls_quantity AS BIGINT) * p.prd_cost AS margin "
    "FROM s_sales s LEFT JOIN s_products p ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.prd_key, ' ')) "
    "AND p.prd_start_dt <= s.sls_order_dt AND s.sls_order_dt <= coalesce(p.prd_end_dt, s.sls_order_dt)")


def _raw_date(c: str) -> str:
    return (f"CASE WHEN {c} = 0 OR length(CAST({c} AS VARCHAR)) != 8 THEN NULL "
            f"ELSE CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END")


SALES_VALIDATION_QUARANTINE_SQL = (
    "WITH t AS (SELECT r.*, list_filter([CASE WHEN sls_ord_num IS NULL THEN 'order_number' END, "
    " CASE WHEN sls_cust_id IS NULL OR sls_cust_id NOT IN (SELECT cst_id FROM s_customers) THEN 'customer' END, "
    " CASE WHEN sls_prd_key IS NULL OR upper(rtrim(sls_prd_key, ' ')) NOT IN "
    "  (SELECT upper(rtrim(prd_key, ' ')) FROM s_products WHERE prd_key IS NOT NULL) THEN 'product' END, "
    f" CASE WHEN ({_raw_date('sls_order_dt')}) IS NULL THEN 'order_date' END, "
    f" CASE WHEN coalesce(({_raw_date('sls_order_dt')}) > ({_raw_date('sls_ship_dt')}), false) "
    f"  OR coalesce(({_raw_date('sls_order_dt')}) > ({_raw_date('sls_due_dt')}), false) THEN 'date_order' END, "
    " CASE WHEN sls_quantity IS NULL OR sls_quantity <= 0 THEN 'quantity' END, "
    " CASE WHEN coalesce(sls_sales IS NULL OR sls_price IS NULL OR sls_sales <= 0 OR sls_price <= 0 "
    "  OR CAST(sls_sales AS BIGINT) != CAST(sls_quantity AS BIGINT) * sls_price, false) THEN 'amount' END], "
    " lambda x: x IS NOT NULL) AS reasons FROM crm_sales_details r) "
    "SELECT * FROM t WHERE len(reasons) > 0")
