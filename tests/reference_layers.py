"""DuckDB with the raw tables and the library's own cleaned tables, for the reference SQL of the reports.

The cleaned tables themselves are tested on small rows in test_star.py.
"""

import duckdb

from strata.plans import gold
from strata.plans.star import Layers
from strata.schemas import BRONZE

SILVER_NAMES = {"crm_cust_info": "s_customers", "crm_prd_info": "s_products", "crm_sales_details": "s_sales",
                "erp_cust_az12": "s_demographics", "erp_loc_a101": "s_locations", "erp_px_cat_g1v2": "s_categories"}


def connect(spark, folder):
    con = duckdb.connect()
    for feed in BRONZE:
        con.execute(f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{folder}/{feed}.parquet')")
    lay = Layers(spark, folder)
    tables = {name: lay.silver_plain(feed) for feed, name in SILVER_NAMES.items()}
    tables |= {"g_customer_rows": lay.customer_rows(), "g_product_rows": lay.product_rows()}
    tables["g_star"] = gold.sales_star(
        lay.silver_plain("crm_sales_details"), lay.dim_products(), lay.dim_customers(),
        ["product_key", "product_number", "product_name", "category", "subcategory"],
        ["customer_key", "customer_id", "country", "gender", "birthdate"])
    for name, df in tables.items():
        con.register(f"_{name}", df.toArrow())
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM _{name}")
    return con
