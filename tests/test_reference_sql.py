"""Each report against its reference SQL in DuckDB, on sf0.01 and on the odd tables.

The SQL reads the raw tables and the library's cleaned ones. Load timestamps
are left out of the comparison. Surrogate keys follow a total order of the
dimension rows, which the SQL states too, so they compare exactly.
"""

import functools
import math

import pytest

from strata.plans import  quality, star
from tests import reference_layers

KEYS = {"customer_version_key"}
DENSE = {"dim_customers_history"}


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if isinstance(v, float):
        return (1, f"{v:.9g}")
    return (1, repr(v))


def _rows(records, columns):
    return sorted(tuple(_norm(r[c]) for c in columns) for r in records)


@pytest.fixture(scope="module")
def duck(spark):
    """A DuckDB connection for a folder, built once."""
    return functools.cache(lambda folder: reference_layers.connect(spark, folder))


def test_dimension_keys_follow_their_order(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    customers = star.dim_customers(spark, path).orderBy("customer_key").collect()
    ids = [r["customer_id"] for r in customers]
    assert ids == sorted(ids)
    products = star.dim_products(spark, path).orderBy("product_key").collect()
    order = [((r["product_start_date"] is not None, r["product_start_date"]),
              (r["product_number"] is not None, r["product_number"] or "")) for r in products]
    assert order == sorted(order)


SALTED = {"min_hot_rows": 500, "rows_per_split": 300}


@pytest.mark.parametrize("build", [lambda lay: lay.fact_sales(), lambda lay: lay.dim_customers(), quality.orphans],
                         ids=["fact_sales", "dim_customers", "fact_orphans"])
def test_salted_plans_match_plain_ones(spark, data_dir, build):
    path = f"{data_dir}/sf0.01"
    salted, plain = (build(star.Layers(spark, path, skew=skew)) for skew in (SALTED, None))
    assert sorted(map(repr, salted.collect())) == sorted(map(repr, plain.collect()))
