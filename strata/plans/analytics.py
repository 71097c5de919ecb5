"""Sales reports over the cleaned sales and the star schema.

Reports that read dimension attributes join sales to the unkeyed dimension
rows: the rows equal the fact joined back to its dimensions on surrogate
keys, without numbering the dimensions first. Per-customer reports
aggregate sales per customer before joining, so a wholesale account with a
large share of all lines is reduced map-side to one row per task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import norm
from strata.operators.ranking import rank_counts_many
from strata.plans.profiling import point_in_time
from strata.plans.silver import DEFAULT_AS_OF
from strata.plans.star import Layers
from strata.session import checkpoint_root

PIVOT_YEARS = [2019, 2020, 2021, 2022, 2023, 2024]
TOP_N = 10
# Age bands by whole years at the order date: (label, lowest age, highest age).
AGE_BANDS = [("<25", 0, 24), ("25-34", 25, 34), ("35-44", 35, 44), ("45-54", 45, 54), ("55-64", 55, 64),
             ("65+", 65, None)]


def _month(c: str) -> Column:
    return F.trunc(F.col(c), "month")


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def _scalar(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """A one-row DataFrame holding an aggregate, for a broadcast cross join."""
    return F.broadcast(df.agg(expr.alias(name)))


def _per_customer(lay: Layers, lines: DataFrame, aggs: list[Column]) -> DataFrame:
    """Aggregate lines per customer id, then keep ids that are silver customers.

    Aggregating first leaves one row per id before the join, so a heavy
    customer never meets the join as many rows. An inner join with distinct
    ids keeps that order; Spark moves a semi join below the aggregation, where
    all lines of a customer would go to one task.
    """
    ids = lay.silver("crm_cust_info").select(F.col("cst_id").alias("sls_cust_id")).distinct()
    per = lines.where(F.col("sls_cust_id").isNotNull()).groupBy("sls_cust_id").agg(*aggs)
    return per.join(ids, "sls_cust_id")


# --- star reports -------------------------------------------------------------------------------

def by_category_month(lay: Layers) -> DataFrame:
    """Revenue, units, lines and orders per product category and order month."""
    s = lay.sales_with(["category"], [])
    return (s.groupBy("category", _month("sls_order_dt").alias("order_month"))
            .agg(F.sum("sls_sales").cast("bigint").alias("revenue"), F.sum("sls_quantity").cast("bigint").alias("units"),
                 F.count(F.lit(1)).alias("lines"), F.count_distinct("sls_ord_num").alias("orders")))


def by_country_year(lay: Layers) -> DataFrame:
    """Revenue, orders and buying customers per customer country and order year."""
    s = lay.sales_with([], ["country", "customer_id"])
    grouped = (s.groupBy(norm("country").alias("_k"), F.year("sls_order_dt").alias("order_year"))
               .agg(F.min("country").alias("_spelling"), F.sum("sls_sales").cast("bigint").alias("revenue"),
                    F.count_distinct("sls_ord_num").alias("orders"),
                    F.count_distinct("customer_id").alias("customers")))
    every_year = Window.partitionBy("_k")
    return grouped.select(F.min("_spelling").over(every_year).alias("country"), "order_year", "revenue", "orders",
                          "customers")


def top_products(lay: Layers) -> DataFrame:
    """The ten best-selling products by revenue in each category."""
    s = lay.sales_with(["category", "product_number", "product_name"], []).where(F.col("_product_hit"))
    per = (s.groupBy("category", "product_number")
           .agg(_sum0("sls_sales").alias("revenue"), F.min("product_name").alias("product_name")))
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_number").asc())
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= TOP_N)
            .select("category", "rank", "product_number", "product_name", "revenue"))


def gender_age_band(lay: Layers) -> DataFrame:
    """Revenue, lines and customers per gender and age band at the order date."""
    s = lay.sales_with([], ["gender", "birthdate", "customer_id"]).where(F.col("_customer_hit"))
    o, b = F.col("sls_order_dt"), F.col("birthdate")
    before_birthday = (F.month(o) < F.month(b)) | ((F.month(o) == F.month(b)) & (F.dayofmonth(o) < F.dayofmonth(b)))
    age = F.year(o) - F.year(b) - F.when(before_birthday, 1).otherwise(0)
    band = F.when(o.isNull() | b.isNull() | (age < 0), F.lit("unknown"))
    for label, lo, hi in AGE_BANDS:
        band = band.when(age <= hi, F.lit(label)) if hi is not None else band.otherwise(F.lit(label))
    return (s.withColumn("age_band", band).groupBy("gender", "age_band")
            .agg(_sum0("sls_sales").alias("revenue"), F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("customer_id").alias("customers")))


def category_growth(lay: Layers) -> DataFrame:
    """Yearly revenue per category with the previous year's revenue and the growth rate."""
    s = lay.sales_with(["category"], []).where(F.col("sls_order_dt").isNotNull())
    yearly = s.groupBy("category", F.year("sls_order_dt").alias("order_year")).agg(_sum0("sls_sales").alias("revenue"))
    w = Window.partitionBy("category").orderBy("order_year")
    prev_year, prev_rev = F.lag("order_year").over(w), F.lag("revenue").over(w)
    out = yearly.select("category", "order_year", "revenue",
                        F.when(prev_year == F.col("order_year") - 1, prev_rev).alias("prev_revenue"))
    growth = F.when(F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
                    (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue"))
    return out.withColumn("growth", growth.cast("double"))


def year_pivot(lay: Layers) -> DataFrame:
    """Revenue per category with one column per order year."""
    s = lay.sales_with(["category"], []).withColumn("_year", F.year("sls_order_dt"))
    pivot = s.groupBy("category").pivot("_year", PIVOT_YEARS).agg(F.sum("sls_sales").cast("bigint"))
    return pivot.select("category", *[F.col(str(y)).alias(f"revenue_{y}") for y in PIVOT_YEARS])


def subcategory_rollup(lay: Layers) -> DataFrame:
    """Revenue and lines per subcategory, per category and in total."""
    s = lay.sales_with(["category", "subcategory"], [])
    r = s.rollup("category", "subcategory").agg(_sum0("sls_sales").alias("revenue"), F.count(F.lit(1)).alias("lines"),
                                                F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, "subcategory").when(F.col("_gid") == 1, "category").otherwise("total")
    return r.select(level.alias("level"), "category", "subcategory", "revenue", "lines")


# --- cleaned-sales reports ----------------------------------------------------------------------

def lifetime_value(lay: Layers) -> DataFrame:
    """Per customer: first and last order, orders, lines, units, revenue and average line value."""
    per = _per_customer(lay, lay.silver("crm_sales_details"), [
        F.min("sls_order_dt").alias("first_order_date"), F.max("sls_order_dt").alias("last_order_date"),
        F.count_distinct("sls_ord_num").alias("orders"), F.count(F.lit(1)).alias("lines"),
        F.sum("sls_quantity").cast("bigint").alias("units"), F.sum("sls_sales").cast("bigint").alias("revenue"),
        F.count("sls_sales").alias("_priced")])
    return per.select(F.col("sls_cust_id").alias("customer_id"), "first_order_date", "last_order_date", "orders",
                      "lines", "units", "revenue", (F.col("revenue") / F.col("_priced")).cast("double")
                      .alias("avg_line_value"))


def rfm_base(lay: Layers, as_of: _dt.date) -> DataFrame:
    """Recency, frequency and monetary value of every customer buying up to ``as_of``."""
    lines = lay.silver("crm_sales_details").where(F.col("sls_order_dt") <= F.lit(as_of))
    per = _per_customer(lay, lines, [F.max("sls_order_dt").alias("_last"),
                                     F.count_distinct("sls_ord_num").alias("frequency"),
                                     F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("bigint").alias("monetary")])
    return per.select(F.col("sls_cust_id").alias("customer_id"),
                      F.datediff(F.lit(as_of), F.col("_last")).alias("recency_days"), "frequency", "monetary")


def rfm_scores(lay: Layers, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Quintile-style scores: 1 + floor(5 x customers ranked below / all customers).

    The per-customer table (one row per customer, far smaller than the
    sales) is checkpointed once; the three rank counts then run together
    over its stacked (metric, value) rows.
    """
    checkpoint_root(lay.spark)
    base = rfm_base(lay, as_of).checkpoint(eager=True)
    ranked = rank_counts_many(base, "customer_id", ["recency_days", "frequency", "monetary"], **lay.skew)
    ranked = ranked.crossJoin(_scalar(base, F.count(F.lit(1)), "_n"))

    def score(count: Column) -> Column:
        return (F.lit(1) + (count * 5 / F.col("_n")).cast("int")).cast("int")

    larger_recency = F.col("_n") - F.col("recency_days_below") - F.col("recency_days_equal")
    return ranked.select("customer_id", "recency_days", "frequency", "monetary",
                         score(larger_recency).alias("r_score"), score(F.col("frequency_below")).alias("f_score"),
                         score(F.col("monetary_below")).alias("m_score"))


def _customer_months(lay: Layers) -> DataFrame:
    """(customer, month, revenue) with each customer's first month attached."""
    lines = lay.silver("crm_sales_details").where(F.col("sls_order_dt").isNotNull())
    months = (lines.where(F.col("sls_cust_id").isNotNull())
              .groupBy("sls_cust_id", _month("sls_order_dt").alias("order_month"))
              .agg(_sum0("sls_sales").alias("revenue")))
    ids = lay.silver("crm_cust_info").select(F.col("cst_id").alias("sls_cust_id"))
    months = months.join(ids, "sls_cust_id", "left_semi")
    first = months.groupBy("sls_cust_id").agg(F.min("order_month").alias("cohort_month"))
    return months.join(first, "sls_cust_id")


def cohort_retention(lay: Layers) -> DataFrame:
    """Customers grouped by first-order month and the share buying again in each later month."""
    m = _customer_months(lay)
    m = m.withColumn("month_offset", F.months_between("order_month", "cohort_month").cast("int"))
    active = m.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_customers"))
    size = active.where(F.col("month_offset") == 0).select("cohort_month", F.col("active_customers").alias("cohort_size"))
    return (active.join(size, "cohort_month")
            .select("cohort_month", "month_offset", "cohort_size", "active_customers",
                    (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention")))


def new_vs_returning(lay: Layers) -> DataFrame:
    """Per order month: first-time and returning buyers and the revenue of each group."""
    m = _customer_months(lay)
    new = F.col("order_month") == F.col("cohort_month")
    return (m.groupBy("order_month")
            .agg(F.count_if(new).alias("new_customers"), F.count_if(~new).alias("returning_customers"),
                 F.coalesce(F.sum(F.when(new, F.col("revenue"))), F.lit(0)).cast("bigint").alias("new_revenue"),
                 F.coalesce(F.sum(F.when(~new, F.col("revenue"))), F.lit(0)).cast("bigint").alias("returning_revenue")))


def purchase_intervals(lay: Layers) -> DataFrame:
    """Per repeat customer: buying days and the mean, shortest and longest gap between them."""
    lines = lay.silver("crm_sales_details").where(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
    days = lines.select("sls_cust_id", "sls_order_dt").distinct()
    ids = lay.silver("crm_cust_info").select(F.col("cst_id").alias("sls_cust_id"))
    days = days.join(ids, "sls_cust_id", "left_semi")
    w = Window.partitionBy("sls_cust_id").orderBy("sls_order_dt")
    gaps = days.withColumn("_gap", F.datediff("sls_order_dt", F.lag("sls_order_dt").over(w)))
    return (gaps.groupBy("sls_cust_id")
            .agg(F.count(F.lit(1)).alias("order_days"), F.avg("_gap").cast("double").alias("mean_gap_days"),
                 F.min("_gap").alias("min_gap_days"), F.max("_gap").alias("max_gap_days"))
            .where(F.col("order_days") >= 2)
            .select(F.col("sls_cust_id").alias("customer_id"), "order_days", "mean_gap_days", "min_gap_days",
                    "max_gap_days"))


def lead_times(lay: Layers) -> DataFrame:
    """Per order month: ship times in days and lines shipping late or before their order date."""
    s = lay.silver("crm_sales_details").where(F.col("sls_order_dt").isNotNull())
    ship_days = F.datediff("sls_ship_dt", "sls_order_dt")
    return (s.groupBy(_month("sls_order_dt").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count("sls_ship_dt").alias("shipped_lines"),
                 F.avg(ship_days).cast("double").alias("avg_ship_days"), F.max(ship_days).alias("max_ship_days"),
                 F.count_if(F.col("sls_ship_dt") > F.col("sls_due_dt")).alias("late_lines"),
                 F.count_if(F.col("sls_ship_dt") < F.col("sls_order_dt")).alias("early_lines")))


def orders(lay: Layers) -> DataFrame:
    """One row per order: customer, date, lines, units, amount and distinct products."""
    s = lay.silver("crm_sales_details").where(F.col("sls_ord_num").isNotNull())
    return (s.groupBy(norm("sls_ord_num").alias("_k"))
            .agg(F.min("sls_ord_num").alias("order_number"), F.min("sls_cust_id").alias("customer_id"),
                 F.min("sls_order_dt").alias("order_date"), F.count(F.lit(1)).alias("lines"),
                 F.sum("sls_quantity").cast("bigint").alias("units"), F.sum("sls_sales").cast("bigint").alias("amount"),
                 F.count_distinct(norm("sls_prd_key")).alias("products"))
            .drop("_k"))


def order_products(lay: Layers) -> DataFrame:
    """Distinct (order, product) pairs: orders grouped ignoring case and trailing spaces."""
    s = lay.silver("crm_sales_details").where(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull())
    return s.select(norm("sls_ord_num").alias("order_key"), norm("sls_prd_key").alias("product")).distinct()


def pairs_bought_together(lay: Layers, min_orders: int = 2) -> DataFrame:
    """Product pairs bought in the same orders, with order counts and support.

    Each order's distinct products become a sorted array and its pairs are
    generated JVM-side. An order holds one to six lines, so an order yields at
    most fifteen pairs; products in fewer than ``min_orders`` orders are
    dropped first since no pair with them can qualify.
    """
    op = order_products(lay)
    # A pair can reach min_orders only if both products are in that many orders, so rarer
    # products are dropped before baskets form.
    frequent = op.groupBy("product").agg(F.count(F.lit(1)).alias("_orders")).where(F.col("_orders") >= min_orders)
    baskets = (op.join(frequent.select("product"), "product", "left_semi")
               .groupBy("order_key").agg(F.array_sort(F.collect_list("product")).alias("items")))
    pairs = baskets.select(F.explode(F.expr(
        "flatten(transform(items, (a, i) -> transform(slice(items, i + 2, greatest(size(items) - i - 1, 0)),"
        " b -> named_struct('product_a', a, 'product_b', b))))")).alias("p")).select("p.*")
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    total = _scalar(op, F.count_distinct("order_key"), "_orders")
    return (counted.where(F.col("orders_together") >= min_orders).crossJoin(total)
            .select("product_a", "product_b", "orders_together",
                    (F.col("orders_together") / F.col("_orders")).cast("double").alias("support")))


def daily_running(lay: Layers) -> DataFrame:
    """Daily revenue with its year-to-date total and seven-day moving average."""
    s = lay.silver("crm_sales_details").where(F.col("sls_order_dt").isNotNull())
    daily = s.groupBy(F.col("sls_order_dt").alias("order_date")).agg(_sum0("sls_sales").alias("revenue"),
                                                                    F.count(F.lit(1)).alias("lines"))
    ytd = Window.partitionBy(F.year("order_date")).orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    # One row per calendar day with sales, so this window is bounded by the number of days.
    week = Window.orderBy(F.unix_date("order_date")).rangeBetween(-6, 0)
    return daily.select("order_date", "revenue", "lines", F.sum("revenue").over(ytd).cast("bigint").alias("ytd_revenue"),
                        (F.sum("revenue").over(week) / 7).cast("double").alias("avg_7d"))


def margin_by_category_month(lay: Layers) -> DataFrame:
    """Revenue, cost and margin per product category and order month, at the cost valid on each order date.

    Rows are the point-in-time matches of sales lines to product versions
    (a line matching two versions counts for each, as in the point-in-time
    fact); lines with no order date or no matching version carry no
    category and are left out. Cost is quantity times the version's unit
    cost; margin and the margin rate only count lines where sales,
    quantity and cost are all known. Rows are aggregated per category id
    and month before the category name is attached, so the name lookup
    meets one row per group, not one per line.
    """
    # A matched version always has a category id (it is cut from the matched product key).
    matched = point_in_time(lay).where(F.col("cat_id").isNotNull() & F.col("order_date").isNotNull())
    known = F.col("margin").isNotNull()
    per = (matched.groupBy("cat_id", _month("order_date").alias("order_month"))
           .agg(F.count(F.lit(1)).alias("lines"), _sum0("quantity").alias("units"),
                _sum0("sales_amount").alias("revenue"),
                F.coalesce(F.sum(F.col("quantity").cast("bigint") * F.col("unit_cost")), F.lit(0)).cast("bigint")
                .alias("cost"),
                _sum0("margin").alias("margin"),
                F.sum(F.when(known, F.col("sales_amount").cast("bigint"))).alias("_costed_revenue")))
    names = (lay.silver("erp_px_cat_g1v2").where(F.col("id").isNotNull())
             .groupBy(norm("id").alias("_cat")).agg(F.min("cat").alias("category")))
    rate = F.when(F.col("_costed_revenue") != 0, F.col("margin") / F.col("_costed_revenue"))
    return (per.join(names, norm("cat_id") == F.col("_cat"), "left")
            .select("cat_id", "category", "order_month", "lines", "units", "revenue", "cost", "margin",
                    rate.cast("double").alias("margin_rate")))


def _run(build):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return build(Layers(spark, source_dir))
    job.__doc__ = build.__doc__
    return job


sales_by_category_month = _run(by_category_month)
sales_by_country_year = _run(by_country_year)
top_products_by_category = _run(top_products)
sales_by_gender_age_band = _run(gender_age_band)
category_yoy_growth = _run(category_growth)
category_year_pivot = _run(year_pivot)
category_subcategory_rollup = _run(subcategory_rollup)
customer_lifetime_value = _run(lifetime_value)
customer_rfm_scores = _run(rfm_scores)
monthly_cohort_retention = _run(cohort_retention)
new_vs_returning_monthly = _run(new_vs_returning)
customer_purchase_intervals = _run(purchase_intervals)
shipping_lead_times = _run(lead_times)
order_summaries = _run(orders)
product_pairs_bought_together = _run(pairs_bought_together)
daily_revenue_running_totals = _run(daily_running)
product_margin_by_category_month = _run(margin_by_category_month)


# Reference SQL (DuckDB dialect) for the reports: s_* are the cleaned tables, g_* the gold ones.

_CUSTOMER_LINES = "s_sales WHERE sls_cust_id IN (SELECT cst_id FROM s_customers)"

SALES_BY_CATEGORY_MONTH_SQL = (
    "SELECT category, CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, "
    "CAST(sum(sls_sales) AS BIGINT) AS revenue, CAST(sum(sls_quantity) AS BIGINT) AS units, count(*) AS lines, "
    "count(DISTINCT sls_ord_num) AS orders FROM g_star GROUP BY ALL")
SALES_BY_COUNTRY_YEAR_SQL = (
    "SELECT min(min(country)) OVER (PARTITION BY upper(rtrim(country, ' '))) AS country, "
    "CAST(year(sls_order_dt) AS INTEGER) AS order_year, CAST(sum(sls_sales) AS BIGINT) AS revenue, "
    "count(DISTINCT sls_ord_num) AS orders, count(DISTINCT customer_id) AS customers "
    "FROM g_star GROUP BY upper(rtrim(country, ' ')), year(sls_order_dt)")
TOP_PRODUCTS_BY_CATEGORY_SQL = (
    "SELECT category, CAST(rank AS INTEGER) AS rank, product_number, product_name, revenue FROM ("
    " SELECT category, product_number, min(product_name) AS product_name,"
    " CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue, row_number() OVER (PARTITION BY category"
    " ORDER BY coalesce(sum(sls_sales), 0) DESC, product_number ASC) AS rank"
    " FROM g_star WHERE product_key IS NOT NULL GROUP BY category, product_number) t WHERE rank <= 10")
CUSTOMER_LIFETIME_VALUE_SQL = (
    "SELECT sls_cust_id AS customer_id, min(sls_order_dt) AS first_order_date, max(sls_order_dt) AS last_order_date, "
    "count(DISTINCT sls_ord_num) AS orders, count(*) AS lines, CAST(sum(sls_quantity) AS BIGINT) AS units, "
    "CAST(sum(sls_sales) AS BIGINT) AS revenue, CAST(sum(sls_sales) AS DOUBLE) / count(sls_sales) AS avg_line_value "
    f"FROM {_CUSTOMER_LINES} GROUP BY sls_cust_id")
CUSTOMER_RFM_SCORES_SQL = (
    "SELECT customer_id, recency_days, frequency, monetary, "
    "CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / count(*) OVER ()) AS INTEGER) AS r_score, "
    "CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / count(*) OVER ()) AS INTEGER) AS f_score, "
    "CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / count(*) OVER ()) AS INTEGER) AS m_score "
    "FROM (SELECT sls_cust_id AS customer_id, CAST(DATE '2025-01-01' - max(sls_order_dt) AS INTEGER) AS recency_days, "
    " count(DISTINCT sls_ord_num) AS frequency, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS monetary "
    f" FROM {_CUSTOMER_LINES} AND sls_order_dt <= DATE '2025-01-01' GROUP BY sls_cust_id) t")
MONTHLY_COHORT_RETENTION_SQL = (
    "WITH m AS (SELECT DISTINCT sls_cust_id, CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month "
    f" FROM {_CUSTOMER_LINES} AND sls_order_dt IS NOT NULL), "
    "c AS (SELECT sls_cust_id, min(order_month) AS cohort_month FROM m GROUP BY sls_cust_id), "
    "a AS (SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, m.order_month) AS INTEGER) AS month_offset, "
    " count(*) AS active_customers FROM m JOIN c USING (sls_cust_id) GROUP BY ALL), "
    "s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month) "
    "SELECT a.cohort_month, month_offset, cohort_size, active_customers, "
    "CAST(active_customers AS DOUBLE) / cohort_size AS retention FROM a JOIN s USING (cohort_month)")
SHIPPING_LEAD_TIMES_SQL = (
    "SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, count(*) AS lines, "
    "count(sls_ship_dt) AS shipped_lines, avg(sls_ship_dt - sls_order_dt) AS avg_ship_days, "
    "CAST(max(sls_ship_dt - sls_order_dt) AS INTEGER) AS max_ship_days, "
    "count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) AS late_lines, "
    "count(*) FILTER (WHERE sls_ship_dt < sls_order_dt) AS early_lines "
    "FROM s_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1")
ORDER_SUMMARIES_SQL = (
    "SELECT min(sls_ord_num) AS order_number, min(sls_cust_id) AS customer_id, min(sls_order_dt) AS order_date, "
    "count(*) AS lines, CAST(sum(sls_quantity) AS BIGINT) AS units, CAST(sum(sls_sales) AS BIGINT) AS amount, "
    "count(DISTINCT upper(rtrim(sls_prd_key, ' '))) AS products "
    "FROM s_sales WHERE sls_ord_num IS NOT NULL GROUP BY upper(rtrim(sls_ord_num, ' '))")
PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL = (
    "WITH op AS (SELECT DISTINCT upper(rtrim(sls_ord_num, ' ')) AS o, upper(rtrim(sls_prd_key, ' ')) AS p "
    " FROM s_sales WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL) "
    "SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders_together, "
    "CAST(count(*) AS DOUBLE) / (SELECT count(DISTINCT o) FROM op) AS support "
    "FROM op a JOIN op b ON a.o = b.o AND a.p < b.p GROUP BY 1, 2 HAVING count(*) >= 2")
SALES_BY_GENDER_AGE_BAND_SQL = (
    "SELECT gender, CASE WHEN sls_order_dt IS NULL OR birthdate IS NULL OR age < 0 THEN 'unknown' "
    " WHEN age <= 24 THEN '<25' WHEN age <= 34 THEN '25-34' WHEN age <= 44 THEN '35-44' WHEN age <= 54 THEN '45-54' "
    " WHEN age <= 64 THEN '55-64' ELSE '65+' END AS age_band, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue, "
    "count(*) AS lines, count(DISTINCT customer_id) AS customers "
    "FROM (SELECT *, year(sls_order_dt) - year(birthdate) - CASE WHEN month(sls_order_dt) < month(birthdate) "
    " OR (month(sls_order_dt) = month(birthdate) AND day(sls_order_dt) < day(birthdate)) THEN 1 ELSE 0 END AS age "
    " FROM g_star WHERE customer_key IS NOT NULL) t GROUP BY 1, 2")
DAILY_REVENUE_RUNNING_TOTALS_SQL = (
    "WITH d AS (SELECT sls_order_dt AS order_date, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue, "
    " count(*) AS lines FROM s_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1) "
    "SELECT order_date, revenue, lines, CAST(sum(revenue) OVER (PARTITION BY year(order_date) ORDER BY order_date) "
    "AS BIGINT) AS ytd_revenue, CAST(sum(revenue) OVER (ORDER BY order_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING "
    "AND CURRENT ROW) AS DOUBLE) / 7 AS avg_7d FROM d")
CATEGORY_YOY_GROWTH_SQL = (
    "WITH y AS (SELECT category, CAST(year(sls_order_dt) AS INTEGER) AS order_year, "
    " CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue FROM g_star WHERE sls_order_dt IS NOT NULL GROUP BY 1, 2) "
    "SELECT a.category, a.order_year, a.revenue, b.revenue AS prev_revenue, "
    "CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL "
    " ELSE CAST(a.revenue - b.revenue AS DOUBLE) / b.revenue END AS growth "
    "FROM y a LEFT JOIN y b ON a.category IS NOT DISTINCT FROM b.category AND b.order_year = a.order_year - 1")
CUSTOMER_PURCHASE_INTERVALS_SQL = (
    "WITH d AS (SELECT DISTINCT sls_cust_id, sls_order_dt FROM s_sales WHERE sls_order_dt IS NOT NULL "
    " AND sls_cust_id IN (SELECT cst_id FROM s_customers)), "
    "g AS (SELECT sls_cust_id, sls_order_dt - lag(sls_order_dt) OVER (PARTITION BY sls_cust_id "
    " ORDER BY sls_order_dt) AS gap FROM d) "
    "SELECT sls_cust_id AS customer_id, count(*) AS order_days, avg(gap) AS mean_gap_days, "
    "CAST(min(gap) AS INTEGER) AS min_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days "
    "FROM g GROUP BY 1 HAVING count(*) >= 2")
NEW_VS_RETURNING_MONTHLY_SQL = (
    "WITH m AS (SELECT sls_cust_id, CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, "
    " CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue "
    f" FROM {_CUSTOMER_LINES} AND sls_order_dt IS NOT NULL GROUP BY 1, 2), "
    "f AS (SELECT sls_cust_id, min(order_month) AS first_month FROM m GROUP BY 1) "
    "SELECT order_month, count(*) FILTER (WHERE order_month = first_month) AS new_customers, "
    "count(*) FILTER (WHERE order_month > first_month) AS returning_customers, "
    "CAST(coalesce(sum(revenue) FILTER (WHERE order_month = first_month), 0) AS BIGINT) AS new_revenue, "
    "CAST(coalesce(sum(revenue) FILTER (WHERE order_month > first_month), 0) AS BIGINT) AS returning_revenue "
    "FROM m JOIN f USING (sls_cust_id) GROUP BY 1")
CATEGORY_YEAR_PIVOT_SQL = (
    "SELECT category, " + ", ".join(
        f"CAST(sum(sls_sales) FILTER (WHERE year(sls_order_dt) = {y}) AS BIGINT) AS revenue_{y}" for y in PIVOT_YEARS)
    + " FROM g_star GROUP BY category")
CATEGORY_SUBCATEGORY_ROLLUP_SQL = (
    "SELECT CASE grouping(category, subcategory) WHEN 0 THEN 'subcategory' WHEN 1 THEN 'category' ELSE 'total' END "
    "AS level, category, subcategory, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue, count(*) AS lines "
    "FROM g_star GROUP BY ROLLUP (category, subcategory)")
PRODUCT_MARGIN_BY_CATEGORY_MONTH_SQL = (
    "WITH p AS (SELECT s.sls_order_dt, s.sls_sales, s.sls_quantity, v.cat_id, v.prd_cost, "
    " CAST(s.sls_sales AS BIGINT) - CAST(s.sls_quantity AS BIGINT) * v.prd_cost AS margin "
    " FROM s_sales s JOIN s_products v ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(v.prd_key, ' ')) "
    " AND v.prd_start_dt <= s.sls_order_dt AND s.sls_order_dt <= coalesce(v.prd_end_dt, s.sls_order_dt)), "
    "g AS (SELECT cat_id, CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, count(*) AS lines, CAST(coalesce(sum(sls_quantity), 0) AS BIGINT) AS units, "
    " CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue, "
    " CAST(coalesce(sum(CAST(sls_quantity AS BIGINT) * prd_cost), 0) AS BIGINT) AS cost, "
    " CAST(coalesce(sum(margin), 0) AS BIGINT) AS margin, "
    " sum(CAST(sls_sales AS BIGINT)) FILTER (WHERE margin IS NOT NULL) AS costed FROM p GROUP BY 1, 2), "
    "n AS (SELECT upper(rtrim(id, ' ')) AS k, min(cat) AS category FROM s_categories WHERE id IS NOT NULL GROUP BY 1) "
    "SELECT g.cat_id, n.category, g.order_month, g.lines, g.units, g.revenue, g.cost, g.margin, "
    "CASE WHEN g.costed != 0 THEN CAST(g.margin AS DOUBLE) / g.costed END AS margin_rate "
    "FROM g LEFT JOIN n ON upper(rtrim(g.cat_id, ' ')) = n.k")
