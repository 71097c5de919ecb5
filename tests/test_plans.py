"""Physical plans: no Python evaluation, pruned scans, pushed filters."""

import contextlib
import io

import pytest

from strata.jobs import registry
from strata.plans import analytics
from strata.plans.silver import DEFAULT_AS_OF
from strata.plans.star import Layers
from strata.schemas import SILVER_ORDER

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_no_python_in_table_builds(spark, data_dir):
    lay = Layers(spark, f"{data_dir}/sf0.001")
    for df in (*map(lay.silver, SILVER_ORDER), lay.dim_customers(), lay.dim_products(), lay.fact_sales()):
        assert not any(node in plan_text(df) for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, data_dir):
    text = plan_text(registry()["check_bronze_due_dates"](spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<sls_due_dt:int>" in text


def test_null_key_filter_reaches_the_scan(spark, data_dir):
    text = plan_text(Layers(spark, f"{data_dir}/sf0.001").silver("crm_cust_info"))
    assert "PushedFilters: [IsNotNull(cst_id)]" in text


def test_customers_are_joined_after_their_lines_are_aggregated(spark, data_dir):
    """Below the aggregation, the join would bring all lines of a heavy customer to one task."""
    text = plan_text(analytics.rfm_base(Layers(spark, f"{data_dir}/sf0.001"), DEFAULT_AS_OF))
    by_order = [part for part in text.split("Exchange")[1:] if "hashpartitioning(sls_cust_id" in part and "sls_ord_num" in
                part.split("hashpartitioning(")[1].split(")")[0]]
    assert by_order
