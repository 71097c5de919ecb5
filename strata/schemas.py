"""Declared schemas of the raw (bronze), cleansed (silver) and star (gold) layers.

Schemas are fixed and never inferred. Raw feeds keep every column nullable,
because keys are only checked after loading.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

_TYPES = {"BIGINT": LongType(), "INT": IntegerType(), "STRING": StringType(), "DATE": DateType(),
          "TIMESTAMP_NTZ": TimestampNTZType(), "BOOLEAN": BooleanType()}


def _schema(spec: str) -> StructType:
    """A nullable schema from "name TYPE, name TYPE" with the simple types above."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

# Raw feeds, in the column order the source files use.
BRONZE = {
    "crm_cust_info": _schema(
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE"),
    "crm_prd_info": _schema(
        "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, "
        "prd_start_dt TIMESTAMP_NTZ, prd_end_dt TIMESTAMP_NTZ"),
    "crm_sales_details": _schema(
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT, "
        "sls_ship_dt INT, sls_due_dt INT, sls_sales INT, sls_quantity INT, sls_price INT"),
    "erp_loc_a101": _schema("cid STRING, cntry STRING"),
    "erp_cust_az12": _schema("cid STRING, bdate DATE, gen STRING"),
    "erp_px_cat_g1v2": _schema("id STRING, cat STRING, subcat STRING, maintenance STRING"),
}

# Load order of the six feeds: customers, products, sales, locations, demographics, categories.
FEED_ORDER = ["crm_cust_info", "crm_prd_info", "crm_sales_details",
              "erp_loc_a101", "erp_cust_az12", "erp_px_cat_g1v2"]

# Rebuild order of the six silver tables.
SILVER_ORDER = ["crm_cust_info", "crm_prd_info", "crm_sales_details",
                "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"]

SILVER = {
    "crm_cust_info": _schema(
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE, dwh_create_date TIMESTAMP_NTZ"),
    "crm_prd_info": _schema(
        "prd_id BIGINT, cat_id STRING, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, "
        "prd_start_dt DATE, prd_end_dt DATE, dwh_create_date TIMESTAMP_NTZ"),
    "crm_sales_details": _schema(
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt DATE, "
        "sls_ship_dt DATE, sls_due_dt DATE, sls_sales INT, sls_quantity INT, sls_price INT, "
        "dwh_create_date TIMESTAMP_NTZ"),
    "erp_cust_az12": _schema("cid STRING, bdate DATE, gen STRING, dwh_create_date TIMESTAMP_NTZ"),
    "erp_loc_a101": _schema("cid STRING, cntry STRING, dwh_create_date TIMESTAMP_NTZ"),
    "erp_px_cat_g1v2": _schema(
        "id STRING, cat STRING, subcat STRING, maintenance STRING, dwh_create_date TIMESTAMP_NTZ"),
}

GOLD = {
    "dim_customers": _schema(
        "customer_key BIGINT, customer_id BIGINT, customer_number STRING, first_name STRING, "
        "last_name STRING, country STRING, marital_status STRING, gender STRING, birthdate DATE, "
        "create_date DATE"),
    "dim_products": _schema(
        "product_key BIGINT, product_id BIGINT, product_number STRING, product_name STRING, "
        "category_id STRING, category STRING, subcategory STRING, maintenance STRING, "
        "product_cost INT, product_line STRING, product_start_date DATE"),
    "fact_sales": _schema(
        "order_number STRING, product_key BIGINT, customer_key BIGINT, order_date DATE, "
        "shipping_date DATE, due_date DATE, sales_amount INT, quantity INT, price INT"),
}

# Declared columns of every table that the loads write, by layer and name.
DECLARED = {(layer, name): schema for layer, tables in (("bronze", BRONZE), ("silver", SILVER), ("gold", GOLD))
            for name, schema in tables.items()}
# The source systems store text in fields of so many characters; the raw and cleansed layers hold no longer text.
MAX_TEXT = 50


def columns(schema: StructType, drop: tuple[str, ...] = ()) -> list[str]:
    """Column names of a schema in declared order, minus ``drop``."""
    return [f.name for f in schema.fields if f.name not in drop]
