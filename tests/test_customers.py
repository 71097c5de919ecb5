"""Merged customers, lasting keys and facts by version, against plain computations on made-up rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from strata.operators.asof import asof_join
from strata.plans import customers
from strata.plans.star import Layers
from strata.schemas import BRONZE, SILVER
from tests.test_loads import fresh_warehouse

CRM = "cst_id long, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, cst_create_date date"


def test_merged_customers(spark):
    # Made-up customers and ERP rows: several numbers in other case, contradictions, unknown and missing values.
    crm = [(1, "CU1", "A", "a", "Single", "Female", None), (2, "CU2", "B", "b", "Single", "n/a", None),
           (3, "CU3", "C", "c", "n/a", "n/a", None), (4, None, "D", "d", "n/a", "Male", None), (5, "cu1 ", "E", "e", "n/a", "Male", None),
           (6, "CU6", "F", "f", "n/a", "n/a", None)]
    day, other = dt.date(1980, 1, 1), dt.date(1981, 1, 1)
    demographics = [("CU1", day, "Female"), ("CU1 ", day, "n/a"), ("cu2", day, "Male"), ("CU2", other, None), ("CU3", None, "Male"),
                    ("CU3", None, "Female"), (None, other, "Male")] * 3
    locations = [("CU1", "germany"), ("CU1", "GERMANY"), ("CU2", "France"), ("CU2", "Italy"), ("CU3", "n/a"), ("CU3", "Peru"), (None, "Chile")]
    lay = Layers(spark, "", prebuilt={
        "silver:crm_cust_info": spark.createDataFrame(crm, CRM),
        "silver:erp_cust_az12": spark.createDataFrame(demographics, "cid string, bdate date, gen string"),
        "silver:erp_loc_a101": spark.createDataFrame(locations, "cid string, cntry string")})
    got = {r.customer_id: (r.gender, r.birthdate, r.country, r.conflicts) for r in customers.golden_records(lay).collect()}
    assert got == {1: ("Female", day, "GERMANY", []), 2: ("Male", None, None, ["birthdate", "country"]), 3: ("n/a", None, "Peru", ["gender"]),
                   4: ("Male", None, None, []), 5: ("Male", day, "GERMANY", ["gender"]), 6: ("n/a", None, None, [])}


def test_versions_carried_forward(spark):
    draw = random.Random(5)
    days = [None, *(dt.date(2020, 1, 1) + dt.timedelta(k) for k in range(12))]
    versions = [(key, draw.choice(days), v) for key in (1, 2, 3, None) for v in range(4)]
    versions.sort(key=lambda v: (v[0] or 0, v[1] or dt.date.min))
    versions = [(key, day, place) for place, (key, day, _) in enumerate(versions)]
    rows = [(draw.choice([1, 2, 3, 4, None]), draw.choice(days), k // 2) for k in range(300)]

    def valid(key, day):
        return max((v for k, d, v in versions if None not in (key, day) and k == key and (d is None or d <= day)), default=None)

    got = asof_join(spark.createDataFrame(rows, "id long, day date, line int"),
                    spark.createDataFrame(versions, "key long, since date, version int"), "id", "day", "key", "since", "version")
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(repr((*r, valid(r[0], r[1]))) for r in rows)


def test_keys_last_over_deliveries(spark):
    def delivery(*rows):
        return spark.createDataFrame([(i, name, name, None, None, None, None, None) for i, name in rows], SILVER["crm_cust_info"])

    def table(df):
        return {r.cst_id: (r.customer_key, r.cst_key, r.change) for r in df.collect()}

    wh = fresh_warehouse(spark)
    first = table(customers.load_customers(wh, delivery((30, "c"), (10, "a"), (20, None))))
    assert first == {10: (1, "a", "added"), 20: (2, None, "added"), 30: (3, "c", "added")}
    second = delivery((5, "e"), (10, "A"), (20, None), (40, "d"))
    assert table(customers.load_customers(wh, second)) == {
        10: (1, "A", "changed"), 20: (2, None, "unchanged"), 30: (3, "c", "removed"), 5: (4, "e", "added"), 40: (5, "d", "added")}
    again = table(customers.load_customers(wh, second))
    assert {i: row[:2] for i, row in again.items()} == {10: (1, "A"), 20: (2, None), 30: (3, "c"), 5: (4, "e"), 40: (5, "d")}
    back = table(customers.load_customers(wh, delivery((30, "c"), (50, "f"))))
    assert back[30] == (3, "c", "added") and back[50][0] == 6 and back[10][2] == "removed"
    assert customers.load_customers(wh, delivery()).where(F.col("change") != "removed").isEmpty()


def test_stopped_load_gives_the_same_keys(spark, monkeypatch):
    wh = fresh_warehouse(spark)
    rows = spark.createDataFrame([(i, "x", None, None, None, None, None, None) for i in (3, 1, 2)], SILVER["crm_cust_info"])

    def stop(*args):
        raise KeyboardInterrupt

    from strata.sources import catalog
    customers.load_customers(wh, rows.where("cst_id = 3"))
    monkeypatch.setattr(catalog, "publish_versions", stop)
    try:
        customers.load_customers(wh, rows)
    except KeyboardInterrupt:
        monkeypatch.undo()
    assert wh.table("gold", "customers").count() == 1
    assert {r.cst_id: r.customer_key for r in customers.load_customers(wh, rows).collect()} == {3: 1, 1: 2, 2: 3}


def test_repeated_erp_rows_multiply_no_line(spark):
    raw = {"crm_cust_info": [(1, "CU1", "A", "a", "S", "F", dt.date(2020, 1, 1)), (1, "CU1", "A", "b", "M", "F", dt.date(2021, 1, 1))],
           "erp_cust_az12": [("CU1", None, "F")] * 3, "erp_loc_a101": [("CU1", "DE"), ("CU-1", "US")]}
    lay = Layers(spark, "", raw={n: spark.createDataFrame(rows, BRONZE[n]) for n, rows in raw.items()})
    sales = spark.createDataFrame([("SO1", "P", 1, dt.date(2020, 6, 1), None, None, 1, 1, 1, None)] * 2
                                  + [("SO2", "P", 1, dt.date(2022, 6, 1), None, None, 1, 1, 1, None)], SILVER["crm_sales_details"])
    got = customers.sales_by_version(sales, customers.customer_versions(lay)).collect()
    assert sorted((r.order_number, r.customer_version, r.customer_version_key) for r in got) == [("SO1", 1, 1)] * 2 + [("SO2", 2, 2)]
