"""Load jobs on small feeds written by the test: round trip, rerun, failure, quarantine, audit."""

import datetime as dt
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F
from strata.schemas import BRONZE
from strata.sources.catalog import Warehouse

# Made-up feed rows for the test, with padded text, NULLs and a repeated row.
ROWS = {
    "crm_cust_info": [(1, " CU001", " Ann ", "Lee", " s", "F", dt.date(2020, 1, 1)),
                      (1, "CU001", "Ann", "Lee", "M", "f", dt.date(2021, 1, 1)),
                      (None, "CU002", None, None, None, None, None),
                      (3, "CU003 ", "Bo", "Ng", "x", "Male", None)],
    "crm_prd_info": [(10, "CA-TN-QX-1-BK", "Tent ", 5, "m ", dt.datetime(2020, 1, 1), None),
                     (11, "CA-TN-QX-1-BK", "Tent", None, "R", dt.datetime(2021, 1, 1, 8, 30), dt.datetime(2019, 1, 1))],
    "crm_sales_details": [("SO1", "QX-1-BK", 1, 20210105, 20210107, 20210110, 10, 2, 5),
                          ("SO1", "QX-1-BK", 1, 20210105, 20210107, 20210110, 10, 2, 5),
                          ("SO2", "qx-1-bk", 99999, 0, None, 2021011, None, 1, 0)],
    "erp_loc_a101": [("CU-001", " DE"), ("CU-003", None)],
    "erp_cust_az12": [("NASCU001", dt.date(1980, 5, 5), "female "), ("CU003", dt.date(2030, 1, 1), None)],
    "erp_px_cat_g1v2": [("CA_TN", "Camping", " Tents", "Yes "), ("CA_TN", "Camping", "Tents", None)],
}


def fresh_warehouse(spark):
    location = tempfile.mkdtemp(prefix="strata-wh-test-")
    wh = Warehouse(spark, "t" + uuid.uuid4().hex[:8] + "_", location)
    wh.init_layers()
    return wh


def multiset(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_define_table_keeps_or_resets(spark):
    from strata.sources.catalog import define_table, full_refresh

    wh = fresh_warehouse(spark)
    define_table(wh, "bronze", "crm_cust_info", BRONZE["crm_cust_info"])
    assert wh.table("bronze", "crm_cust_info").schema == BRONZE["crm_cust_info"]
    assert wh.table("bronze", "crm_cust_info").count() == 0
    full_refresh(wh, "bronze", "crm_cust_info", spark.createDataFrame(ROWS["crm_cust_info"], BRONZE["crm_cust_info"]))
    define_table(wh, "bronze", "crm_cust_info", BRONZE["crm_cust_info"])
    assert wh.table("bronze", "crm_cust_info").count() == len(ROWS["crm_cust_info"])
    define_table(wh, "bronze", "crm_cust_info", BRONZE["crm_cust_info"], reset=True)
    assert wh.table("bronze", "crm_cust_info").count() == 0
