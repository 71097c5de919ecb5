"""Estimates, samples and models over the sales history.

Sketches run inside Spark's aggregates (HyperLogLog++ for distinct counts,
Greenwald-Khanna summaries for quantiles), so each partition contributes
a small summary and nothing whole passes through one task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import norm
from strata.operators.joins import join_lookup, skew_left_join, with_scan_salt
from strata.plans import gold
from strata.plans.analytics import rfm_base
from strata.plans.silver import DEFAULT_AS_OF, sales_columns
from strata.plans.star import Layers
from strata.session import checkpoint_root
from strata.sources.tables import read_raw

DISTINCT_RSD = 0.01          # HyperLogLog++ relative standard deviation
QUANTILE_ACCURACY = 10_000   # rank error about 1 / accuracy
HEAVY_SHARE = 0.01
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42
DAMPING = 0.85
RANK_TOLERANCE = 1e-6        # largest relative change of a score at which the walk stops
PACKED_LINES = 2_000_000     # order lines that one task of the walk holds at a time
SEGMENTS = 4
FORECAST_MONTHS = 3


def distinct_customers_monthly(lay: Layers) -> DataFrame:
    """Estimated distinct buying customers per order month (HyperLogLog++, about 1% error)."""
    s = lay.silver("crm_sales_details").where(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
    return (s.groupBy(F.trunc("sls_order_dt", "month").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.approx_count_distinct("sls_cust_id", DISTINCT_RSD).cast("double").alias("customers_estimate")))


def order_value_quantiles(lay: Layers) -> DataFrame:
    """Estimated median, 90th and 99th percentile line amount per category."""
    s = lay.sales_with(["category"], []).where(F.col("sls_sales").isNotNull())
    q = F.percentile_approx("sls_sales", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (s.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("category", "lines", *[F.col("_q")[i].cast("double").alias(n)
                                           for i, n in enumerate(["p50", "p90", "p99"])]))


def heavy_hitters(lay: Layers, share: float = HEAVY_SHARE) -> DataFrame:
    """Customer ids holding at least ``share`` of all raw lines.

    Counting per id with map-side combining is exact and costs one shuffle
    of per-task partial counts, so the reported counts carry no error.
    """
    raw = lay.raw("crm_sales_details")
    total = F.broadcast(raw.agg(F.count(F.lit(1)).alias("_n")))
    per = raw.where(F.col("sls_cust_id").isNotNull()).groupBy("sls_cust_id").agg(F.count(F.lit(1)).alias("_lines"))
    return (per.crossJoin(total).where(F.col("_lines") >= F.col("_n") * F.lit(share))
            .select(F.col("sls_cust_id").alias("customer_id"), F.col("_lines").alias("estimated_lines")))


def sample_by_category(lay: Layers, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Keep each fact row independently with probability ``fraction``, per category stratum.

    The draw is a hash of the seed and the row's place in its file, however
    the files are split over tasks, so the same seed on the same files keeps
    the same rows. It is mixed with the matched keys, so the rows a line
    multiplies into are drawn separately.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    raw = read_raw(lay.spark, lay.source_dir, "crm_sales_details", place.alias("_draw"))
    sales = raw.select(*sales_columns(lay.corrected), "_draw")
    j = gold.sales_star(sales, lay.dim_products(), lay.dim_customers(), ["product_key", "category"],
                        ["customer_key"], **lay.skew)
    mixed = F.xxhash64(F.col("_draw"), F.col("product_key"), F.col("customer_key"))
    uniform = F.pmod(mixed, F.lit(1 << 30)).cast("double") / float(1 << 30)
    return j.where(uniform < F.lit(fraction)).select(
        "category", F.col("sls_ord_num").alias("order_number"), "product_key", "customer_key",
        F.col("sls_order_dt").alias("order_date"), F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"), F.col("sls_price").alias("price"))


def pack_baskets(baskets: DataFrame, lines: int = PACKED_LINES) -> DataFrame:
    """Pack orders, given as arrays ``products``, into rows of about ``lines`` order lines each.

    A row lists its distinct products with their total edge weights (for every order
    of a product, the other products in it), and the orders as two packed integer
    arrays: the place of each line's product in that list, and the lines of each order.
    """

    def packed(number: int, held: list[pa.Array]) -> pa.RecordBatch:
        orders = pa.concat_arrays(held)
        coded = orders.flatten().dictionary_encode()
        places = coded.indices.to_numpy().astype(np.int32)
        sizes = orders.value_lengths().to_numpy().astype(np.int32)
        weights = np.bincount(places, weights=np.repeat(sizes - 1, sizes), minlength=len(coded.dictionary))
        columns = [[number], [coded.dictionary], [weights], [places.tobytes()], [sizes.tobytes()]]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.list_(pa.string()), pa.list_(pa.float64()),
                                                      pa.binary(), pa.binary()))],
            ["pack", "products", "weights", "places", "sizes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, n = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            held.append(batch.column(0))
            n += len(held[-1].flatten())
            if n >= lines:
                yield packed(number, held)
                number, held, n = number + 1, [], 0
        if n:
            yield packed(number, held)

    return baskets.select("products").mapInArrow(
        run, "pack bigint, products array<string>, weights array<double>, places binary, sizes binary")


def _flow(pack: pd.DataFrame, shares: pd.DataFrame) -> pd.DataFrame:
    """What the products of one pack receive from the others in their orders."""
    products, places, sizes = pack.products[0], np.frombuffer(pack.places[0], np.int32), np.frombuffer(pack.sizes[0], np.int32)
    share = np.zeros(len(products))
    share[shares.place.to_numpy()] = shares.share.to_numpy()
    of_line = share[places]
    of_order = np.add.reduceat(of_line, np.cumsum(sizes) - sizes)
    received = np.bincount(places, weights=np.repeat(of_order, sizes) - of_line, minlength=len(products))
    return pd.DataFrame({"product": products, "flow": received})


def copurchase_rank(lay: Layers, damping: float = DAMPING, tolerance: float = RANK_TOLERANCE) -> DataFrame:
    """Damped random-walk (PageRank) score of products in the bought-together graph.

    The edge weight of two products is the number of orders holding both,
    and a product's total weight W is the sum over its orders of (products
    in the order - 1). The walk never materializes product pairs: with
    v(j) = score(j) / W(j) and S(o) the sum of v over order o, the flow into
    product i is the sum over its orders of S(o) - v(i). Whole orders are packed
    together once (:func:`pack_baskets`). In each iteration a pack gets one value for
    each of its products and returns one, so order lines are neither joined nor shuffled
    again, and a best seller is one row per pack.

    Scores are checkpointed each iteration; iteration stops
    when the largest relative change of a score falls below ``tolerance``
    (one scalar per iteration reaches the driver). Scores shrink as products
    grow in number, so only a relative change means the same at every size.
    A plain step shrinks the changes by ``damping`` at worst. Since the graph is
    undirected, Chebyshev acceleration applies: each step goes beyond the plain one, by
    a factor that depends on ``damping`` alone, which shrinks them by 0.56 instead of 0.85.
    """
    from strata.plans.analytics import order_products

    spark = lay.spark
    checkpoint_root(spark)
    baskets = (order_products(lay).groupBy("order_key").agg(F.collect_list("product").alias("products"))
               .where(F.size("products") >= 2))
    packs = pack_baskets(baskets).checkpoint(eager=True)
    nodes = (packs.select(F.explode(F.arrays_zip("products", "weights")).alias("p"))
             .groupBy(F.col("p.products").alias("product")).agg(F.sum("p.weights").alias("_weight"))
             .checkpoint(eager=True))
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "product_key string, score double")
    places = packs.select(F.col("pack").alias("in_pack"), F.posexplode("products").alias("place", "product"))
    orders = packs.select("pack", "products", "places", "sizes").groupBy("pack")
    scores = nodes.select("product", "_weight", F.lit(1.0 / n).alias("score"), F.lit(0.0).alias("_before"))
    change, stretch = None, 1.0
    while change is None or change >= tolerance:
        shares = places.join(scores.select("product", (F.col("score") / F.col("_weight")).alias("share")), "product")
        flows = (orders.cogroup(shares.select("in_pack", "place", "share").groupBy("in_pack"))
                 .applyInPandas(_flow, "product string, flow double")
                 .groupBy("product").agg(F.sum("flow").alias("_in")))
        plain = F.lit((1 - damping) / n) + F.lit(damping) * F.col("_in")
        score = F.lit(stretch) * plain + F.lit(1 - stretch) * F.col("_before")
        scores = (scores.join(flows, "product")
                  .select("product", "_weight", score.alias("_next"), F.col("score").alias("_before"))
                  .select("product", "_weight", F.col("_next").alias("score"), "_before")
                  .checkpoint(eager=True))
        change = scores.agg(F.max(F.abs(F.col("score") / F.col("_before") - 1))).first()[0]
        stretch = 1 / (1 - damping ** 2 * stretch / (2 if stretch == 1 else 4))
    return scores.select(F.col("product").alias("product_key"), "score")


def customer_segments_model(lay: Layers, k: int = SEGMENTS, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Cluster buying customers on log recency, frequency and spend with k-means.

    Features are standardized; clusters are numbered by descending mean
    spend so segment 1 is always the most valuable group. The sales are read
    once: fitting passes over the customers many times, so their table is
    checkpointed first.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    checkpoint_root(lay.spark)
    base = rfm_base(lay, as_of).checkpoint(eager=True)
    feats = base.select("customer_id", "recency_days", "frequency", "monetary",
                        F.log1p(F.greatest(F.col("recency_days"), F.lit(0))).alias("_r"),
                        F.log1p("frequency").alias("_f"), F.log1p(F.greatest(F.col("monetary"), F.lit(0))).alias("_m"))
    vec = VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw").transform(feats)
    scaled = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=7, featuresCol="_x", predictionCol="_cluster").fit(scaled)
    assigned = model.transform(scaled)
    ranks = (assigned.groupBy("_cluster").agg(F.avg("monetary").alias("_spend"))
             .select("_cluster", F.row_number().over(Window.orderBy(F.col("_spend").desc(), "_cluster"))
                     .alias("segment")))
    return (assigned.join(F.broadcast(ranks), "_cluster")
            .select("customer_id", "recency_days", "frequency", "monetary", F.col("segment").cast("int")))


def revenue_forecast(lay: Layers, horizon: int = FORECAST_MONTHS) -> DataFrame:
    """Next months' revenue per category from a least-squares trend on monthly revenue.

    Each category's slope and intercept come from sums (n, sum x, sum y,
    sum xy, sum x^2) aggregated in one pass; months without sales count as
    zero between a category's first and last month.
    """
    s = lay.silver("crm_sales_details").where(F.col("sls_order_dt").isNotNull())
    cat_of = lay.silver("crm_prd_info").where(F.col("prd_end_dt").isNull()).select(
        F.col("prd_key").alias("_k"), "cat_id")
    cats = lay.silver("erp_px_cat_g1v2").select(F.col("id").alias("_id"), "cat")
    products = join_lookup(cat_of, cats, norm("cat_id") == norm("_id")).select("_k", "cat")
    monthly = (skew_left_join(with_scan_salt(s, 37), products, norm("sls_prd_key"), norm("_k"), hot_side="left",
                              salt_source="_rnd", **lay.skew)
               .groupBy(F.col("cat").alias("category"), F.trunc("sls_order_dt", "month").alias("month"))
               .agg(F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("double").alias("revenue")))
    span = monthly.groupBy("category").agg(F.min("month").alias("_first"), F.max("month").alias("_last"))
    grid = span.select("category", "_first", "_last", F.explode(F.sequence("_first", "_last", F.expr("interval 1 month")))
                       .alias("month"))
    # Null-safe: sales without a category are a group of their own.
    same = F.col("g.category").eqNullSafe(F.col("m.category")) & (F.col("g.month") == F.col("m.month"))
    filled = (grid.alias("g").join(monthly.alias("m"), same, "left")
              .select("g.category", "_first", "_last", F.months_between("g.month", "_first").cast("double").alias("x"),
                      F.coalesce("revenue", F.lit(0.0)).alias("y")))
    fit = filled.groupBy("category", "_last", "_first").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"), F.sum(F.col("x") * F.col("x")).alias("sxx"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    x_next = F.months_between(F.add_months("_last", F.col("step")), "_first")
    return ahead.select("category", F.add_months("_last", F.col("step")).alias("forecast_month"),
                        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * x_next).alias("forecast_revenue"),
                        F.col("n").alias("history_months"))


def _run(build):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return build(Layers(spark, source_dir))
    job.__doc__ = build.__doc__
    return job


approx_distinct_customers_monthly = _run(distinct_customers_monthly)
approx_order_value_quantiles = _run(order_value_quantiles)
approx_heavy_hitter_customers = _run(heavy_hitters)
sales_sample_by_category = _run(sample_by_category)
product_copurchase_rank = _run(copurchase_rank)
customer_segments = _run(customer_segments_model)
monthly_revenue_forecast = _run(revenue_forecast)
