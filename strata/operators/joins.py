"""Joins that stay safe when one key holds a large share of the rows.

``skew_left_join`` first finds the heavy keys of one side with a partially
aggregated count. A heavy key holds at least one row in ``SMALLEST_SHARE``,
so the list holds at most that many keys at any size of the table, and may
be fetched and broadcast. With no heavy key the join is a plain left join;
otherwise each heavy key is spread over several salt buckets, the other
side's rows for that key copied into every bucket, while lighter keys join
unchanged. Rows without a key match nothing, but a shuffle would still put
them all in one task, so they are spread as well.

``join_lookup`` broadcasts a lookup only after counting it. ``left_join_small``
chooses between the two, so that a long table is not shuffled for a short one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from strata.operators.copies import content_hash, expand_copies

DEFAULT_MIN_HOT_ROWS = 2_000_000
DEFAULT_ROWS_PER_SPLIT = 500_000
SMALLEST_SHARE = 100_000
DEFAULT_LOOKUP_ROWS = 100_000
# So many rows of a few attributes take some 200 MB in each executor.
SMALL_TABLE_ROWS = 1_000_000


def join_lookup(base: DataFrame, lookup: DataFrame, on: Column, how: str = "left",
                max_rows: int = DEFAULT_LOOKUP_ROWS) -> DataFrame:
    """Join a small lookup table, broadcast only when its row count is at most ``max_rows``."""
    if lookup.count() <= max_rows:
        lookup = F.broadcast(lookup)
    return base.join(lookup, on, how)


def is_small(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> bool:
    """True if ``df`` has at most ``max_rows`` rows and may be broadcast."""
    return df.limit(max_rows + 1).count() <= max_rows


def left_join_small(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column,
                    max_rows: int = SMALL_TABLE_ROWS, gather_by: tuple[str, ...] = (), **skew) -> DataFrame:
    """Left join that leaves the rows of ``left`` where they are if ``right`` is small.

    Otherwise ``skew_left_join``, which takes ``skew`` and gives the same rows.
    Rows that share the values of ``gather_by``, columns of ``left``, end up in few
    tasks. They move before a small ``right`` widens them.
    """
    if is_small(right, max_rows):
        gathered = left.hint("rebalance", *gather_by) if gather_by else left
        return gathered.join(F.broadcast(right), left_key == right_key, "left")
    joined = skew_left_join(left, right, left_key, right_key, hot_side="left", **skew)
    return joined.hint("rebalance", *gather_by) if gather_by else joined


def heavy_keys_of(df: DataFrame, keys: dict[str, Column], min_hot_rows: int = DEFAULT_MIN_HOT_ROWS,
                  rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> dict[str, list]:
    """Heavy keys of several key columns of one table, found in one job and a single scan.

    Returns ``{name: [(key, splits), ...]}`` for ``skew_left_join``, heaviest
    first: the keys with at least ``min_hot_rows`` rows and one row in
    ``SMALLEST_SHARE``. NULL counts as a key.
    """
    names = list(keys)
    everything = (1 << len(names)) - 1  # grouping_id has a 1 bit for every column that is not in the set
    counted = (df.select(*[keys[n].alias(n) for n in names])
               .groupingSets([[], *([n] for n in names)], *names)
               .agg(F.count(F.lit(1)).alias("_rows"), F.grouping_id().alias("_set"))
               .where(F.col("_rows") >= max(min_hot_rows, 2)))
    # No more keys than this can hold such a share; the first row counts the whole table.
    top = counted.orderBy(F.col("_rows").desc(), F.col("_set").desc()).limit(1 + SMALLEST_SHARE * len(names)).collect()
    found: dict[str, list] = {n: [] for n in names}
    column_of = {everything - (1 << (len(names) - 1 - i)): n for i, n in enumerate(names)}
    for r in top[1:]:
        if r["_rows"] * SMALLEST_SHARE >= top[0]["_rows"]:
            name = column_of[r["_set"]]
            found[name].append((r[name], -(-r["_rows"] // rows_per_split)))
    return found


def with_scan_salt(df: DataFrame, seed: int, name: str = "_rnd") -> DataFrame:
    """Add a random non-negative integer column for ``skew_left_join(salt_source=...)``.

    Call it on rows read straight from files (before any shuffle): a retried
    task then reads the same rows in the same order and draws the same values.
    """
    return df.withColumn(name, (F.rand(seed) * F.lit(1 << 30)).cast("int"))


def skew_left_join(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column,
                   hot_side: str = "left", salt_source: str | None = None,
                   extra: Callable[[str, str], Column] | None = None,
                   heavy_source: tuple[DataFrame, Column] | None = None,
                   heavy_keys: list | None = None,
                   min_hot_rows: int = DEFAULT_MIN_HOT_ROWS,
                   rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Left outer equi-join of ``left`` and ``right`` on ``left_key == right_key``.

    Same rows as ``left.join(right, left_key == right_key, 'left')``: every
    match combination, NULL keys never matching. ``hot_side`` names the side
    whose heavy keys are split. Neither input may have columns named
    ``_jk``, ``_salt`` or ``_splits``.

    By default the heavy side's rows for heavy keys collapse to distinct rows
    with copy counts and take their bucket from a hash of their content, so
    the buckets are the same on any retry and a group of identical rows is
    one row until the final expansion. When the heavy side carries a random
    integer drawn right after its file scan, pass it as ``salt_source`` to
    skip the collapse: such a draw also repeats on retry.

    ``extra(left_alias, right_alias)`` adds a non-equi condition to the
    match (for example a date range); it is allowed with ``hot_side='left'``
    only, where every left row still meets all right rows of its key.

    ``heavy_source=(df, key)`` counts heavy keys on ``df`` instead of the
    heavy side itself: useful when that side is the output of an earlier
    join and the same keys can be counted on the table it came from.
    ``heavy_keys`` passes a list already found by :func:`heavy_keys_of`.
    """
    lk = left.withColumn("_jk", left_key)
    rk = right.withColumn("_jk", right_key)
    lcols = list(left.columns)
    rcols = list(right.columns)

    def pick(a: str, b: str) -> list[Column]:
        return [F.col(f"{a}.`{c}`").alias(c) for c in lcols] + [F.col(f"{b}.`{c}`").alias(c) for c in rcols]

    def on(a: str, b: str, salted: bool) -> Column:
        cond = F.col(f"{a}._jk") == F.col(f"{b}._jk")
        if salted:
            cond = cond & (F.col(f"{a}._salt") == F.col(f"{b}._salt"))
        return cond & extra(a, b) if extra is not None else cond

    if hot_side not in ("left", "right"):
        raise ValueError("hot_side must be 'left' or 'right'")
    if hot_side == "right" and extra is not None:
        raise ValueError("an extra join condition needs hot_side='left'")
    if heavy_keys is None:
        side = lk if hot_side == "left" else rk
        if heavy_source is not None:
            side = heavy_source[0].select(heavy_source[1].alias("_jk"))
        # The join is planned for the data at hand: a plain join when no key is heavy.
        heavy_keys = heavy_keys_of(side, {"_jk": F.col("_jk")}, min_hot_rows, rows_per_split)["_jk"]
    # Spark drops right rows without a key by itself.
    null_splits = max((n for k, n in heavy_keys if k is None), default=1) if hot_side == "left" else 1
    heavy_keys = [(k, n) for k, n in heavy_keys if k is not None]
    if not heavy_keys and null_splits == 1:
        a, b = lk.alias("pl"), rk.alias("pr")
        return a.join(b, on("pl", "pr", False), "left").select(*pick("pl", "pr"))
    key_type = lk.schema["_jk"].dataType
    hot = F.broadcast(lk.sparkSession.createDataFrame(
        heavy_keys, StructType([StructField("_jk", key_type), StructField("_splits", IntegerType())])))

    if hot_side == "left" and salt_source is not None:
        # Salts drawn at the scan: heavy rows spread without collapsing copies.
        splits = F.when(F.col("_jk").isNull(), F.lit(null_splits)).otherwise(F.coalesce("_splits", F.lit(1)))
        ls = lk.join(hot, "_jk", "left").withColumn(
            "_salt", F.pmod(F.col(salt_source), splits).cast("int")).drop("_splits").alias("sl")
        rs = rk.join(hot, "_jk", "left").withColumn(
            "_salt", F.explode(F.when(F.col("_splits").isNull(), F.array(F.lit(0)))
                               .otherwise(F.sequence(F.lit(0), F.col("_splits") - 1)))).drop("_splits").alias("sr")
        return ls.join(rs, on("sl", "sr", True), "left").select(*pick("sl", "sr"))

    # Keys below the threshold join unchanged; their rows never meet a heavy key.
    cl = lk.join(hot, "_jk", "left_anti").alias("cl")
    cr = rk.join(hot, "_jk", "left_anti").alias("cr")
    if null_splits > 1:
        keyless = lk.where(F.col("_jk").isNull()).select(
            *lcols, *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in rcols])
        cold = (cl.where(F.col("_jk").isNotNull()).join(cr, on("cl", "cr", False), "left").select(*pick("cl", "cr"))
                .unionByName(keyless))
    else:
        cold = cl.join(cr, on("cl", "cr", False), "left").select(*pick("cl", "cr"))
    # Heavy keys: the heavy side's rows collapse to (row, copies) and take a bucket from a hash of
    # their content, so a retried task puts every row in the same bucket; the other side's rows
    # are copied into every bucket. Results expand back by the copy counts.
    heavy_df, other_df = (lk, rk) if hot_side == "left" else (rk, lk)
    heavy_cols = [c for c in heavy_df.columns]
    collapsed = (heavy_df.join(hot, "_jk", "left_semi").groupBy(*heavy_cols).agg(F.count(F.lit(1)).alias("_copies"))
                 .join(hot, "_jk")
                 .withColumn("_salt", F.pmod(content_hash(heavy_cols), F.col("_splits")).cast("int"))
                 .drop("_splits"))
    copied = other_df.join(hot, "_jk").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_splits") - 1))).drop("_splits")
    if hot_side == "left":
        hl, hr = collapsed.alias("hl"), copied.alias("hr")
        joined = hl.join(hr, on("hl", "hr", True), "left")
    else:
        # A heavy key has right rows by definition, so every left row finds its matches in the
        # buckets and an inner join gives each left row every match once.
        hl, hr = copied.alias("hl"), collapsed.alias("hr")
        joined = hl.join(hr, on("hl", "hr", True), "inner")
    heavy_rows = expand_copies(joined.select(*pick("hl", "hr"), F.col("_copies")), "_copies")
    return cold.unionByName(heavy_rows)
