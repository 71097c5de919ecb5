"""Estimates and models against exact versions on built rows and on the test tables."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.plans import estimates
from strata.plans.star import Layers
from strata.schemas import BRONZE


def sales_layers(spark, rows):
    """Layers whose raw sales are ``rows`` (made up for the test)."""
    raw = spark.createDataFrame(rows, BRONZE["crm_sales_details"])
    return Layers(spark, "", raw={"crm_sales_details": raw})


def line(order, product, cust=1, day=20210105, sales=10, qty=1, price=10):
    return (order, product, cust, day, day, day, sales, qty, price)


def test_copurchase_rank_equals_power_iteration(spark):
    baskets = [["A", "B"], ["A", "B", "C"], ["c ", "D"], ["E"], ["A", "D", "B", "F"], ["G", "H"]]
    rows = [line(f"so{i}", p) for i, b in enumerate(baskets) for p in b] + [line("SO0", "a")]
    got = {r["product_key"]: r["score"] for r in estimates.copurchase_rank(sales_layers(spark, rows)).collect()}
    orders = {}
    for i, b in enumerate(baskets + [["A"]]):
        key = f"SO{i}" if i < len(baskets) else "SO0"
        orders.setdefault(key, set()).update(p.rstrip().upper() for p in b)
    names = sorted({p for o in orders.values() if len(o) > 1 for p in o})
    idx = {p: k for k, p in enumerate(names)}
    w = np.zeros((len(names), len(names)))
    for o in orders.values():
        for a in o:
            for b in o:
                if a != b:
                    w[idx[a], idx[b]] += 1
    p = w / w.sum(axis=1, keepdims=True)
    s = np.full(len(names), 1 / len(names))
    for _ in range(500):
        s = 0.15 / len(names) + 0.85 * p.T @ s
    assert sorted(got) == names
    for name in names:
        assert got[name] == pytest.approx(s[idx[name]], rel=1e-4)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-6)


def test_copurchase_rank_moves_values_of_products_not_order_lines(spark):
    """However often the same products are bought together, a pack holds each once."""
    baskets = spark.createDataFrame([(["A", "B", "C"],)] * 500 + [(["A", "D"],)] * 500, "products array<string>").coalesce(1)
    packs = estimates.pack_baskets(baskets, lines=10_000).collect()
    weights = {}
    for pack in packs:
        assert len(pack["products"]) == len(set(pack["products"])) <= 4
        for product, weight in zip(pack["products"], pack["weights"]):
            weights[product] = weights.get(product, 0) + weight
    assert len(packs) == 1 and weights == {"A": 1500, "B": 1000, "C": 1000, "D": 500}


def test_heavy_hitters_are_exact(spark):
    rows = [line(f"SO{i}", "A", cust=7) for i in range(40)] + [line(f"SO{i}", "A", cust=i) for i in range(100, 160)]
    rows += [line("SO1", "A", cust=None)] * 5
    got = {r["customer_id"]: r["estimated_lines"] for r in estimates.heavy_hitters(sales_layers(spark, rows),
                                                                                   share=0.05).collect()}
    assert got == {7: 40}


def test_quantiles_within_rank_error(spark, data_dir):
    lay = Layers(spark, f"{data_dir}/sf0.01")
    got = {r["category"]: r for r in estimates.order_value_quantiles(lay).collect()}
    values = lay.sales_with(["category"], []).where(F.col("sls_sales").isNotNull()).select(
        "category", "sls_sales").collect()
    by_cat = {}
    for r in values:
        by_cat.setdefault(r["category"], []).append(r["sls_sales"])
    for cat, vals in by_cat.items():
        vals.sort()
        n = len(vals)
        assert got[cat]["lines"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            rank = sum(1 for v in vals if v <= got[cat][col])
            exact = vals[max(0, int(np.ceil(q * n)) - 1)]
            assert abs(rank - q * n) <= 0.01 * n or abs(got[cat][col] - exact) <= 0.05 * abs(exact)


def test_distinct_estimate_within_five_percent(spark, data_dir):
    lay = Layers(spark, f"{data_dir}/sf0.01")
    got = {r["order_month"]: r["customers_estimate"] for r in estimates.distinct_customers_monthly(lay).collect()}
    exact = (lay.silver("crm_sales_details").where(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
             .groupBy(F.trunc("sls_order_dt", "month").alias("m")).agg(F.count_distinct("sls_cust_id").alias("n"))
             .collect())
    for r in exact:
        assert abs(got[r["m"]] - r["n"]) <= 0.05 * r["n"]


def test_sample_is_repeatable_and_within_bounds(spark, data_dir):
    lay = Layers(spark, f"{data_dir}/sf0.01")
    first = estimates.sample_by_category(lay)
    again = estimates.sample_by_category(lay)
    key = lambda r: repr(tuple(r))
    rows = sorted(map(key, first.collect()))
    assert rows == sorted(map(key, again.collect()))
    strata = {r["category"]: r["n"] for r in lay.sales_with(["category"], []).groupBy("category")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    picked = {r["category"]: r["n"] for r in first.groupBy("category").agg(F.count(F.lit(1)).alias("n")).collect()}
    f = estimates.SAMPLE_FRACTION
    for cat, n in strata.items():
        assert abs(picked.get(cat, 0) - n * f) <= 3 * np.sqrt(n * f * (1 - f)) + 1


def test_forecast_follows_a_linear_trend(spark):
    rows = []
    for m in range(12):
        day = dt.date(2022, 1 + m, 15).strftime("%Y%m%d")
        rows.append(line(f"SO{m}", "QX-1", day=int(day), sales=100 + 10 * m, price=100 + 10 * m))
    raw = {"crm_sales_details": spark.createDataFrame(rows, BRONZE["crm_sales_details"]),
           "crm_prd_info": spark.createDataFrame([(1, "CA-TN-QX-1", "Tent", 5, "M", dt.datetime(2020, 1, 1), None)],
                                                 BRONZE["crm_prd_info"]),
           "erp_px_cat_g1v2": spark.createDataFrame([("CA_TN", "Camping", "Tents", "Yes")], BRONZE["erp_px_cat_g1v2"])}
    got = estimates.revenue_forecast(Layers(spark, "", raw=raw)).orderBy("forecast_month").collect()
    assert [r["forecast_month"] for r in got] == [dt.date(2023, 1, 1), dt.date(2023, 2, 1), dt.date(2023, 3, 1)]
    assert [r["forecast_revenue"] for r in got] == pytest.approx([220.0, 230.0, 240.0])


def test_segments_cover_every_buyer_once_ordered_by_spend(spark, data_dir):
    from strata.plans.analytics import rfm_base

    lay = Layers(spark, f"{data_dir}/sf0.01")
    seg = estimates.customer_segments_model(lay).collect()
    base = rfm_base(lay, dt.date(2025, 1, 1)).collect()
    assert sorted(r["customer_id"] for r in seg) == sorted(r["customer_id"] for r in base)
    spend = {}
    for r in seg:
        spend.setdefault(r["segment"], []).append(r["monetary"])
    assert sorted(spend) == list(range(1, estimates.SEGMENTS + 1))
    means = [np.mean(spend[k]) for k in sorted(spend)]
    assert means == sorted(means, reverse=True)


def test_segments_read_the_sales_once(spark):
    """Clustering passes over the customers many times, over the sales only once."""
    rows = [line(f"SO{c}-{i}", "A", cust=c, sales=10 * c, price=10 * c) for c in range(1, 21) for i in range(c % 5 + 1)]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    schema = BRONZE["crm_sales_details"]
    raw = {"crm_sales_details": spark.createDataFrame(rows, schema).mapInArrow(counted, schema),
           "crm_cust_info": spark.createDataFrame([(c, f"CU{c}", "", "", "S", "F", None) for c in range(1, 21)],
                                                  BRONZE["crm_cust_info"])}
    assert len(estimates.customer_segments_model(Layers(spark, "", raw=raw)).collect()) == 20
    assert read.value == len(rows)
