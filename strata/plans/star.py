"""One warehouse run over a folder of raw tables.

``Layers`` builds each silver table, dimension and fact at most once per
run and shares them, so a fact's surrogate keys always come from the
dimension rows published with it. The module-level functions are the
warehouse's named queries; each takes a session and the folder holding the
raw tables, writes its result as a table and returns that table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession

from strata.plans import gold, silver
from strata.plans.silver import DEFAULT_AS_OF
from strata.schemas import BRONZE
from strata.session import apply_conf, run_clock
from strata.sources.catalog import run_warehouse, written
from strata.sources.tables import read_raw


class Layers:
    """Lazily built silver and gold DataFrames of one run."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of: _dt.date = DEFAULT_AS_OF,
                 corrected: bool = False, load_time: _dt.datetime | None = None,
                 raw: dict[str, DataFrame] | None = None, skew: dict | None = None,
                 prebuilt: dict[str, DataFrame] | None = None):
        apply_conf(spark)
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of
        self.corrected = corrected
        self.load_time = load_time or run_clock()
        self.skew = dict(skew or {})
        self._raw = dict(raw or {})
        # Tables already built, keyed "silver:<feed>", "dim_customers", "dim_products" or "fact_sales".
        self._memo: dict[str, DataFrame] = dict(prebuilt or {})

    def use(self, name: str, df: DataFrame) -> "Layers":
        """Take ``df`` as the table ``name`` of this run instead of building it.

        ``name`` is a raw feed name, ``silver:<feed>``, ``dim_customers``,
        ``dim_products`` or ``fact_sales``.
        """
        if name in BRONZE:
            self._raw[name] = df
        else:
            self._memo[name] = df
        return self

    def _once(self, name: str, build) -> DataFrame:
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    def built(self, name: str) -> bool:
        """True if the table ``name`` of this run exists already."""
        return name in self._memo

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_raw(self.spark, self.source_dir, name)
        return self._raw[name]

    def silver(self, name: str) -> DataFrame:
        return self._once("silver:" + name, lambda: silver.BUILDERS[name](
            self.raw(name), self.load_time, self.as_of, self.corrected))

    def silver_plain(self, name: str) -> DataFrame:
        """A silver table without its load timestamp."""
        return self.silver(name).drop("dwh_create_date")

    def customer_rows(self) -> DataFrame:
        return self._once("customer_rows", lambda: gold.customer_rows(
            self.silver("crm_cust_info"), self.silver("erp_cust_az12"), self.silver("erp_loc_a101"), **self.skew))

    def product_rows(self) -> DataFrame:
        return self._once("product_rows", lambda: gold.product_rows(
            self.silver("crm_prd_info"), self.silver("erp_px_cat_g1v2")))

    def dim_customers(self) -> DataFrame:
        return self._once("dim_customers", lambda: gold.dim_customers(
            self.silver("crm_cust_info"), self.silver("erp_cust_az12"), self.silver("erp_loc_a101"), **self.skew))

    def dim_products(self) -> DataFrame:
        return self._once("dim_products", lambda: gold.dim_products(
            self.silver("crm_prd_info"), self.silver("erp_px_cat_g1v2")))

    def fact_sales(self) -> DataFrame:
        return self._once("fact_sales", lambda: gold.fact_sales(
            self.silver("crm_sales_details"), self.dim_products(), self.dim_customers(), **self.skew))

    def sales_with(self, product_cols: list[str], customer_cols: list[str],
                   gather_by: dict[str, Column] | None = None) -> DataFrame:
        """Silver sales joined to unkeyed dimension rows, carrying the named attributes.

        The rows equal the fact joined back to its dimensions on the
        surrogate keys, without numbering the dimensions first. ``gather_by`` is
        that of :func:`strata.plans.gold.sales_star`.
        """
        return gold.sales_star(self.silver("crm_sales_details"), self.product_rows(), self.customer_rows(),
                               product_cols, customer_cols, gather_by, **self.skew)


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest record per CRM customer with standardized names and labels."""
    return written(Layers(spark, source_dir).silver("crm_cust_info"), "silver", "crm_cust_info")


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions with split keys, repaired cost and line, rebuilt validity."""
    return written(Layers(spark, source_dir).silver("crm_prd_info"), "silver", "crm_prd_info")


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines with parsed dates and repaired amounts, following the load rules as written."""
    return written(Layers(spark, source_dir).silver("crm_sales_details"), "silver", "crm_sales_details")


def silver_sales_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines with the repairs the quality checks imply."""
    return written(Layers(spark, source_dir, corrected=True).silver("crm_sales_details"), "silver", "crm_sales_details")


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP demographics: NAS prefix removed, future birthdates dropped, gender decoded."""
    return written(Layers(spark, source_dir).silver("erp_cust_az12"), "silver", "erp_cust_az12")


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP locations: hyphens removed from ids, countries standardized."""
    return written(Layers(spark, source_dir).silver("erp_loc_a101"), "silver", "erp_loc_a101")


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """The category lookup, stamped with the load time."""
    return written(Layers(spark, source_dir).silver("erp_px_cat_g1v2"), "silver", "erp_px_cat_g1v2")


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with a dense surrogate key."""
    return written(Layers(spark, source_dir).dim_customers(), "gold", "dim_customers")


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension of current versions with a dense surrogate key."""
    return written(Layers(spark, source_dir).dim_products(), "gold", "dim_products")


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact keyed to the dimensions of the same run, which are written first."""
    lay = Layers(spark, source_dir)
    wh = run_warehouse(spark, "sales-star")
    lay.use("dim_customers", written(lay.dim_customers(), "gold", "dim_customers", wh))
    lay.use("dim_products", written(lay.dim_products(), "gold", "dim_products", wh))
    return written(lay.fact_sales(), "gold", "fact_sales", wh)


def dim_products_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension with every version, validity dates and a current flag."""
    lay = Layers(spark, source_dir)
    history = gold.dim_products_history(lay.silver("crm_prd_info"), lay.silver("erp_px_cat_g1v2"))
    return written(history, "gold", "dim_products_history")
