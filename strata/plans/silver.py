"""Silver builders: cleanse each raw feed into its silver table.

Every builder is a single ``select`` over the raw columns, so each rule sees
raw values (a repaired amount never feeds the price rule, and the validity
window sees the full product key). Labels are arguments with the warehouse's
established spellings as defaults.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.amounts import repair_amount, repair_price
from strata.functions.dates import int_to_date, null_if_after
from strata.functions.text import decode, decode_country, norm, remove_chars, split_key, strip_prefix, trim_spaces
from strata.operators.latest import keep_latest
from strata.operators.validity import close_validity

DEFAULT_AS_OF = _dt.date(2025, 1, 1)

# Code-to-label mappings; labels keep their established spelling, mixed case included.
MARITAL_STATUS = {"Single": ["S"], "Married": ["M"]}
CRM_GENDER = {"Female": ["F"], "Male": ["M"]}
PRODUCT_LINE = {"MOUNTAIN": ["M"], "ROAD": ["R"], "Other Sales": ["S"], "Touring": ["T"]}
ERP_GENDER = {"Female": ["F", "FEMALE"], "Male": ["M", "MALE"]}
COUNTRY = {"GERMANY": ["DE"], "united states": ["US", "USA"]}

CUSTOMER_TIE_BREAK = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]


def load_stamp(load_time: _dt.datetime) -> Column:
    """The run's load time as a ``dwh_create_date`` column."""
    return F.lit(load_time.isoformat(sep=" ")).cast("timestamp_ntz").alias("dwh_create_date")


def standardize_customer(df: DataFrame) -> list[Column]:
    """Customer columns as silver stores them (names trimmed, codes decoded)."""
    return [
        F.col("cst_id"), F.col("cst_key"),
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        decode("cst_gndr", CRM_GENDER).alias("cst_gndr"),
        F.col("cst_create_date"),
    ]


def clean_customers(raw: DataFrame, load_time: _dt.datetime) -> DataFrame:
    """Newest record per non-NULL customer id, names trimmed and codes decoded."""
    latest = keep_latest(raw, "cst_id", "cst_create_date", CUSTOMER_TIE_BREAK)
    return latest.select(*standardize_customer(latest), load_stamp(load_time))


def clean_products(raw: DataFrame, load_time: _dt.datetime) -> DataFrame:
    """Split keys, default costs, decode lines and rebuild validity dates.

    Validity is rebuilt over the raw key and raw start time, before the key
    is split, and tolerates any number of repeated rows per key.
    """
    cat_id, number = split_key("prd_key")
    closed = close_validity(raw, norm("prd_key"), "prd_start_dt", "prd_id", "_prd_end")
    return closed.select(
        F.col("prd_id"),
        cat_id.alias("cat_id"),
        number.alias("prd_key"),
        F.col("prd_nm"),
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        decode("prd_line", PRODUCT_LINE).alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        F.col("_prd_end").alias("prd_end_dt"),
        load_stamp(load_time),
    )


def sales_columns(corrected: bool = False) -> list[Column]:
    """Cleaned sales columns computed from the raw sales columns."""
    sales, qty, price = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    strict = not corrected
    return [
        F.col("sls_ord_num"), F.col("sls_prd_key"), F.col("sls_cust_id"),
        int_to_date("sls_order_dt", strict).alias("sls_order_dt"),
        int_to_date("sls_ship_dt", strict).alias("sls_ship_dt"),
        int_to_date("sls_due_dt", strict).alias("sls_due_dt"),
        repair_amount(sales, qty, price, corrected).alias("sls_sales"),
        qty.alias("sls_quantity"),
        repair_price(sales, qty, price, corrected).alias("sls_price"),
    ]


def clean_sales(raw: DataFrame, load_time: _dt.datetime, corrected: bool = False) -> DataFrame:
    """Dates parsed and amounts repaired, one row per raw line."""
    return raw.select(*sales_columns(corrected), load_stamp(load_time))


def clean_demographics(raw: DataFrame, load_time: _dt.datetime, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Ids without the NAS prefix, future birthdates removed, gender decoded."""
    return raw.select(
        strip_prefix("cid", "NAS").alias("cid"),
        null_if_after("bdate", as_of).alias("bdate"),
        decode("gen", ERP_GENDER).alias("gen"),
        load_stamp(load_time),
    )


def clean_locations(raw: DataFrame, load_time: _dt.datetime) -> DataFrame:
    """Ids without hyphens, country codes expanded."""
    return raw.select(
        remove_chars("cid", "-").alias("cid"),
        decode_country("cntry", COUNTRY).alias("cntry"),
        load_stamp(load_time),
    )


def clean_categories(raw: DataFrame, load_time: _dt.datetime) -> DataFrame:
    """The category lookup unchanged, stamped with the load time."""
    return raw.select("id", "cat", "subcat", "maintenance", load_stamp(load_time))


BUILDERS = {
    "crm_cust_info": lambda raw, t, as_of, corrected: clean_customers(raw, t),
    "crm_prd_info": lambda raw, t, as_of, corrected: clean_products(raw, t),
    "crm_sales_details": lambda raw, t, as_of, corrected: clean_sales(raw, t, corrected),
    "erp_cust_az12": lambda raw, t, as_of, corrected: clean_demographics(raw, t, as_of),
    "erp_loc_a101": lambda raw, t, as_of, corrected: clean_locations(raw, t),
    "erp_px_cat_g1v2": lambda raw, t, as_of, corrected: clean_categories(raw, t),
}
