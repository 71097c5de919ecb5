"""Invariants of the warehouse on the test tables."""

import pytest
from pyspark.sql import functions as F

from strata.functions.text import norm
from strata.plans import gold
from strata.plans.star import Layers


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_raw_product_key_has_one_open_version(spark, data_dir, folder):
    """One open version per raw key whose start dates are all known.

    A version followed by one with no start date also stays open (its end is one day before an
    unknown date), so keys with unknown starts may have more; the brute force counts those too.
    """
    lay = Layers(spark, f"{data_dir}/{folder}")
    groups = {}
    for r in lay.raw("crm_prd_info").select("prd_key", "prd_start_dt").collect():
        key = r["prd_key"].rstrip(" ").upper() if r["prd_key"] is not None else None
        groups.setdefault(key, []).append(r["prd_start_dt"])
    expected = 0
    for starts in groups.values():
        ordered = sorted(starts, key=lambda d: (d is not None, d))
        opened = sum(1 for i in range(len(ordered)) if i + 1 == len(ordered) or ordered[i + 1] is None)
        if all(d is not None for d in starts):
            assert opened == 1
        expected += opened
    silver = lay.silver("crm_prd_info")
    assert silver.count() == sum(len(v) for v in groups.values())
    assert silver.where(F.col("prd_end_dt").isNull()).count() == expected


def test_keys_do_not_depend_on_partition_count(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            lay = Layers(spark, path)
            results.append(sorted(repr(tuple(r)) for r in lay.dim_customers().collect()))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_fact_keeps_sales_rows_when_dimension_keys_are_unique(spark, data_dir):
    lay = Layers(spark, f"{data_dir}/sf0.01")
    products = lay.dim_products().dropDuplicates(["product_number"])
    customers = lay.dim_customers().dropDuplicates(["customer_id"])
    sales = lay.silver("crm_sales_details")
    # Natural keys compared ignoring case and trailing spaces must also be unique for the count to hold.
    products = products.withColumn("_k", norm("product_number")).dropDuplicates(["_k"]).drop("_k")
    fact = gold.fact_sales(sales, products, customers)
    assert fact.count() == sales.count()
