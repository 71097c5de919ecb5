"""Gold builders: the customer and product dimensions and the sales fact.

Dimension rows are first built without keys (``customer_rows``,
``product_rows``) so reports that only need attributes skip the global
ordering; ``dim_*`` adds the dense surrogate key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import first_known, norm
from strata.operators.joins import heavy_keys_of, join_lookup, left_join_small, skew_left_join, with_scan_salt
from strata.operators.keys import dense_key
from strata.operators.validity import current_rows
from strata.schemas import GOLD, columns

SALES_SEED = 11


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame, **skew) -> DataFrame:
    """Each silver customer with ERP birthdate, gender fallback and country.

    Both ERP joins match ``cst_key`` to ``cid`` ignoring case and trailing
    spaces; every match combination gives a row.
    """
    c = customers.select("cst_id", "cst_key", "cst_firstname", "cst_lastname",
                         "cst_marital_status", "cst_gndr", "cst_create_date")
    j = _with_erp(c, demographics, locations, **skew)
    return j.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        first_known("cst_gndr", "_erp_gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def _with_erp(customers: DataFrame, demographics: DataFrame, locations: DataFrame, **skew) -> DataFrame:
    """Customer rows left-joined to ERP demographics and locations on ``cst_key``.

    Adds ``bdate``, ``_erp_gen`` and ``cntry``. ERP ids repeated many times
    are split across salt buckets.
    """
    d = demographics.select(F.col("cid").alias("_d_cid"), "bdate", F.col("gen").alias("_erp_gen"))
    loc = locations.select(F.col("cid").alias("_l_cid"), "cntry")
    j = skew_left_join(customers, d, norm("cst_key"), norm("_d_cid"), hot_side="right", **skew)
    return skew_left_join(j, loc, norm("cst_key"), norm("_l_cid"), hot_side="right", **skew)


def product_rows(products: DataFrame, categories: DataFrame, history: bool = False) -> DataFrame:
    """Product versions (current only unless ``history``) with category attributes."""
    p = products if history else current_rows(products, "prd_end_dt")
    cats = categories.select(F.col("id").alias("_cat_id"), "cat", "subcat", "maintenance")
    j = join_lookup(p, cats, norm("cat_id") == norm("_cat_id"))
    out = [
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("product_cost"),
        F.col("prd_line").alias("product_line"),
    ]
    if history:
        out += [F.col("prd_start_dt").alias("valid_from"), F.col("prd_end_dt").alias("valid_to"),
                F.col("prd_end_dt").isNull().alias("is_current")]
    else:
        out.append(F.col("prd_start_dt").alias("product_start_date"))
    return j.select(*out)


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame, **skew) -> DataFrame:
    """Customer dimension keyed 1..N by ascending customer id."""
    rows = customer_rows(customers, demographics, locations, **skew)
    keyed = dense_key(rows, [F.col("customer_id").asc_nulls_first()], "customer_key")
    return keyed.select(*columns(GOLD["dim_customers"]))


def dim_customers_history(history: DataFrame, demographics: DataFrame, locations: DataFrame, **skew) -> DataFrame:
    """Every customer record version with ERP attributes, keyed 1..N by customer id, then version.

    ``history`` holds the versioned records (cst_id, version, standardized
    CRM attributes, valid_from, valid_to, is_current). Each version takes
    the same ERP birthdate, gender fallback and country as the current
    dimension; every ERP match combination gives a row.
    """
    j = _with_erp(history, demographics, locations, **skew)
    rows = j.select(
        F.col("cst_id").alias("customer_id"), "version",
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        first_known("cst_gndr", "_erp_gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        "valid_from", "valid_to", "is_current",
    )
    keyed = dense_key(rows, [F.col("customer_id").asc_nulls_first(), F.col("version").asc_nulls_first()],
                      "customer_version_key")
    return keyed.select("customer_version_key", *rows.columns)


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension of current versions keyed 1..N by start date, then product number."""
    rows = product_rows(products, categories)
    keyed = dense_key(rows, [F.col("product_start_date").asc_nulls_first(),
                             F.col("product_number").asc_nulls_first()], "product_key")
    return keyed.select(*columns(GOLD["dim_products"]))


def dim_products_history(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product version with category attributes, validity and a current flag."""
    rows = product_rows(products, categories, history=True)
    keyed = dense_key(rows, [F.col("product_number").asc_nulls_first(), F.col("valid_from").asc_nulls_first(),
                             F.col("product_id").asc_nulls_first()], "product_version_key")
    return keyed.select("product_version_key", "product_id", "product_number", "product_name", "category_id",
                        "category", "subcategory", "maintenance", "product_cost", "product_line",
                        "valid_from", "valid_to", "is_current")


def sales_star(sales: DataFrame, products: DataFrame, customers: DataFrame,
               product_cols: list[str], customer_cols: list[str], gather_by: dict[str, Column] | None = None,
               **skew) -> DataFrame:
    """Sales lines joined to customer rows and product rows.

    Products match ``sls_prd_key`` to ``product_number`` ignoring case and
    trailing spaces, customers ``sls_cust_id`` to ``customer_id``; every
    match combination gives a row, an unmatched side gives NULLs. Adds
    ``_product_hit`` and ``_customer_hit`` (true on a match). Heavy
    customers and best-selling products are split across salt buckets; the
    salt is drawn once from the sales scan so retries reuse it. Products come
    last: few enough to broadcast, they spare the widened lines another shuffle.

    ``gather_by`` adds named columns over the sales columns and brings the lines that
    share their values together, as a write partitioned by them wants.
    """
    tuning = {k: v for k, v in skew.items() if k in ("min_hot_rows", "rows_per_split")}
    heavy = heavy_keys_of(sales, {"product": norm("sls_prd_key"), "customer": F.col("sls_cust_id")}, **tuning)
    # Random salts hardly compress, so lines carry them only for heavy keys.
    s = with_scan_salt(sales, SALES_SEED) if any(heavy.values()) else sales
    c = customers.select(F.col("customer_id").alias("_c_id"), *customer_cols, F.lit(True).alias("_customer_hit"))
    j = skew_left_join(s, c, F.col("sls_cust_id"), F.col("_c_id"), hot_side="left", salt_source="_rnd",
                       heavy_keys=heavy["customer"], **skew).drop("_c_id").withColumns(gather_by or {})
    p = products.select(F.col("product_number").alias("_p_number"), *product_cols,
                        F.lit(True).alias("_product_hit"))
    j = left_join_small(j, p, norm("sls_prd_key"), norm("_p_number"), salt_source="_rnd", heavy_keys=heavy["product"],
                        gather_by=tuple(gather_by or ()), **skew).drop("_p_number", "_rnd")
    return j


def fact_sales(sales: DataFrame, dim_products_df: DataFrame, dim_customers_df: DataFrame, **skew) -> DataFrame:
    """Sales fact: every cleaned line with product and customer surrogate keys."""
    j = sales_star(sales, dim_products_df, dim_customers_df, ["product_key"], ["customer_key"], **skew)
    return j.select(
        F.col("sls_ord_num").alias("order_number"), "product_key", "customer_key",
        F.col("sls_order_dt").alias("order_date"), F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"), F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"), F.col("sls_price").alias("price"))
