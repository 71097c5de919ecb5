"""Table versions: clean-up, restoring a run, starting from scratch, slices, and jobs that stop half-way."""

import tempfile

import pytest
from pyspark.sql import functions as F
from strata.schemas import BRONZE
from strata.sources import catalog
from tests.test_loads import fresh_warehouse


def stored_files(wh):
    """Data files of the three layers."""
    return {f for layer in ("bronze", "silver", "gold") for t in wh.spark.sql(f"SHOW TABLES IN {wh.namespace(layer)}").collect()
            if "__v" in t.tableName for f in wh.spark.table(f"{wh.namespace(layer)}.{t.tableName}").inputFiles()}


def customers(spark, *ids):
    return spark.createDataFrame([(i, f"CU{i}", None, None, None, None, None) for i in ids], BRONZE["crm_cust_info"])


def test_published_together_even_if_stopped(spark, monkeypatch):
    wh = fresh_warehouse(spark)
    for name in ("one", "two"):
        catalog.full_refresh(wh, "gold", name, customers(spark, 1))
    new = [catalog.write_version(wh, "gold", name, customers(spark, 1, 2), "next") for name in ("one", "two")]
    show = catalog.show_version

    def stop_at_second(wh, version):
        if version.table_name == "two":
            raise KeyboardInterrupt
        show(wh, version)

    monkeypatch.setattr(catalog, "show_version", stop_at_second)
    with pytest.raises(KeyboardInterrupt):
        catalog.publish_versions(wh, new)
    monkeypatch.undo()
    again = catalog.Warehouse(spark, wh.prefix, wh.location)
    again.init_layers()
    assert [again.table("gold", name).count() for name in ("one", "two")] == [2, 2]


def test_declared_types_hold_on_every_write(spark):
    wh = fresh_warehouse(spark)
    with pytest.raises(TypeError, match="cst_id"):
        catalog.full_refresh(wh, "bronze", "crm_cust_info", customers(spark, 1).withColumn("cst_id", F.lit("1")))
    with pytest.raises(Exception, match="over 50 characters"):
        catalog.full_refresh(wh, "bronze", "crm_cust_info", customers(spark, 1).withColumn("cst_key", F.lit("x" * 51)))
    assert not wh.exists("bronze", "crm_cust_info")
    catalog.full_refresh(wh, "bronze", "crm_cust_info", customers(spark, 1).withColumn("cst_key", F.lit("x" * 50)))
