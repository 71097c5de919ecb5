"""Operators against brute-force versions on small built rows, heavy keys included."""

import random

from pyspark.sql import Window
import pytest
from pyspark.sql import functions as F

from strata.operators import joins
from strata.operators.joins import skew_left_join
from strata.operators.keys import dense_key
from strata.operators.latest import keep_latest
from strata.operators.ranking import rank_counts
from strata.operators.scan import prefix_max
from strata.operators.sequence import sequence_within_key


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is not None, v) for v in t))


def test_keep_latest_matches_ranking_window(spark):
    random.seed(3)
    data = [(random.choice([1, 2, 3, None]), random.choice(["a", "b", None]),
             random.choice([None, "2020-01-01", "2021-05-05"])) for _ in range(300)]
    data += [(1, "z", "2021-05-05")] * 50  # many copies of one key
    df = spark.createDataFrame(data, "k int, t string, d string").withColumn("d", F.to_date("d"))
    got = keep_latest(df, "k", "d", ["t"])
    w = Window.partitionBy("k").orderBy(F.col("d").desc_nulls_last(), F.col("t").asc_nulls_first())
    want = df.where(F.col("k").isNotNull()).withColumn("rn", F.row_number().over(w)).where("rn = 1").drop("rn")
    assert rows(got) == rows(want)


def test_dense_key_is_one_to_n_in_order(spark):
    random.seed(5)
    data = [(random.randint(0, 50), i) for i in range(2000)] + [(7, 10_000 + i) for i in range(1500)]
    df = spark.createDataFrame(data, "v int, id int").repartition(5)
    keyed = dense_key(df, [F.col("v").asc()], "key", partitions=6)
    got = keyed.orderBy("key").collect()
    assert [r["key"] for r in got] == list(range(1, len(data) + 1))
    values = [r["v"] for r in got]
    assert values == sorted(values)


def test_skew_left_join_equals_plain_join(spark):
    left = spark.createDataFrame([(k, i) for i, k in enumerate([1] * 400 + [2] * 30 + [3, 4, None])],
                                 "lk int, li int")
    right = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (5, "d"), (None, "n")], "rk int, rv string")
    want = rows(left.join(right, left["lk"] == right["rk"], "left"))
    got = skew_left_join(left, right, F.col("lk"), F.col("rk"), hot_side="left", min_hot_rows=10, rows_per_split=37)
    assert rows(got) == want
    # heavy keys on the right side
    big_right = spark.createDataFrame([(1, f"r{i}") for i in range(300)] + [(2, "x"), (None, "n")], "rk int, rv string")
    small_left = spark.createDataFrame([(1, 0), (1, 1), (2, 2), (3, 3), (None, 4)], "lk int, li int")
    want = rows(small_left.join(big_right, small_left["lk"] == big_right["rk"], "left"))
    got = skew_left_join(small_left, big_right, F.col("lk"), F.col("rk"), hot_side="right", min_hot_rows=10,
                         rows_per_split=23)
    assert rows(got) == want


def test_skew_left_join_with_range_condition(spark):
    left = spark.createDataFrame([(1, d) for d in range(200)] + [(2, 5), (3, 1)], "k int, d int")
    right = spark.createDataFrame([(1, 0, 99), (1, 100, None), (2, 10, 20)], "rk int, lo int, hi int")
    cond = (left["k"] == right["rk"]) & (right["lo"] <= left["d"]) & (left["d"] <= F.coalesce(right["hi"], left["d"]))
    want = rows(left.join(right, cond, "left"))
    got = skew_left_join(left, right, F.col("k"), F.col("rk"), hot_side="left", min_hot_rows=10, rows_per_split=17,
                         extra=lambda a, b: (F.col(f"{b}.lo") <= F.col(f"{a}.d"))
                         & (F.col(f"{a}.d") <= F.coalesce(F.col(f"{b}.hi"), F.col(f"{a}.d"))))
    assert rows(got) == want


def test_rank_counts_brute_force(spark):
    random.seed(9)
    vals = [random.choice([None, 1, 2, 2, 3, 5, 8]) for _ in range(500)] + [2] * 300
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v int")
    got = {r["id"]: (r["x_below"], r["x_equal"]) for r in rank_counts(df, "v", "x", partitions=4,
                                                                         min_hot_rows=10).collect()}
    present = [v for v in vals if v is not None]
    for i, v in enumerate(vals):
        want = (None, None) if v is None else (sum(1 for w in present if w < v), sum(1 for w in present if w == v))
        assert got[i] == want


def test_prefix_max_brute_force(spark):
    random.seed(11)
    vals = [random.choice([None, 1, 5, 3, 9, 2]) for _ in range(400)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "pos int, v int").repartition(3)
    got = {r["pos"]: r["m"] for r in prefix_max(df, [F.col("pos").asc()], "v", "m", partitions=5).collect()}
    best = None
    for i, v in enumerate(vals):
        assert got[i] == best
        if v is not None:
            best = v if best is None else max(best, v)


def test_close_validity_with_many_copies_matches_window(spark):
    import datetime as dt

    from strata.operators.validity import close_validity, next_start_end

    random.seed(13)
    data = [(random.choice(["a", "A ", "b", None]), random.choice([1, 2, None]),
             random.choice([None, dt.date(2020, 1, 1), dt.date(2021, 1, 1)]), random.choice(["x", "y"]))
            for _ in range(200)]
    data += [("a", 1, dt.date(2020, 1, 1), "x")] * 250  # one row repeated many times
    df = spark.createDataFrame(data, "k string, id int, s date, other string")
    got = close_validity(df, F.upper(F.rtrim("k")), "s", "id", "end", chunk_rows=7)
    want = df.select("*", next_start_end(F.upper(F.rtrim("k")), "s", "id").alias("end"))
    # Rows equal on key, start and tie-break may trade ends; compare per group as multisets of ends.
    def groups(frame):
        out = {}
        for r in frame.collect():
            out.setdefault((r["k"].rstrip().upper() if r["k"] else None, r["id"], r["s"]), []).append(r["end"])
        return {k: sorted(v, key=lambda d: (d is not None, d)) for k, v in out.items()}
    assert groups(got) == groups(want)
    assert got.count() == df.count()


def test_skew_join_with_groups_of_copies(spark):
    left = spark.createDataFrame([(1, "same")] * 300 + [(1, f"d{i}") for i in range(50)] + [(2, "x"), (None, "n")],
                                 "lk int, lv string")
    right = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "rk int, rv string")
    want = rows(left.join(right, left["lk"] == right["rk"], "left"))
    got = skew_left_join(left, right, F.col("lk"), F.col("rk"), hot_side="left", min_hot_rows=10, rows_per_split=20)
    assert rows(got) == want
    big_right = spark.createDataFrame([(1, "same")] * 300 + [(1, f"r{i}") for i in range(40)] + [(3, "z")],
                                      "rk int, rv string")
    small_left = spark.createDataFrame([(1, "p"), (1, "p"), (2, "q"), (None, "n")], "lk int, lv string")
    want = rows(small_left.join(big_right, small_left["lk"] == big_right["rk"], "left"))
    got = skew_left_join(small_left, big_right, F.col("lk"), F.col("rk"), hot_side="right", min_hot_rows=10,
                         rows_per_split=30)
    assert rows(got) == want


def test_dense_key_with_copies_is_deterministic(spark):
    data = [(5, "same")] * 700 + [(5, f"v{i}") for i in range(100)] + [(i % 7, "w") for i in range(300)]
    df = spark.createDataFrame(data, "v int, t string")
    first = dense_key(df.repartition(3), [F.col("v").asc()], "key", partitions=4, chunk_rows=64)
    again = dense_key(df.repartition(5), [F.col("v").asc()], "key", partitions=4, chunk_rows=64)
    a = sorted(tuple(r) for r in first.collect())
    assert [r[0] for r in a] == list(range(1, len(data) + 1))
    assert a == sorted(tuple(r) for r in again.collect())
    assert [r[1] for r in a] == sorted(r[0] for r in data)


def test_skew_join_with_scan_salt(spark):
    from strata.operators.joins import with_scan_salt

    left = spark.createDataFrame([(1, i % 5) for i in range(400)] + [(2, 0), (None, 1)], "lk int, lv int")
    right = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "rk int, rv string")
    want = rows(left.join(right, left["lk"] == right["rk"], "left"))
    got = skew_left_join(with_scan_salt(left, 3), right, F.col("lk"), F.col("rk"), hot_side="left",
                         salt_source="_rnd", min_hot_rows=10, rows_per_split=40).drop("_rnd")
    assert rows(got) == want


def test_heavy_keys_of_two_columns_in_one_scan(spark):
    from strata.operators.joins import heavy_keys_of

    df = spark.createDataFrame([("a", 1)] * 50 + [("b", 2)] * 5 + [("a", 3)] * 30 + [(None, None)] * 60,
                               "p string, c int")
    found = heavy_keys_of(df, {"p": F.col("p"), "c": F.col("c")}, min_hot_rows=20, rows_per_split=25)
    assert found == {"p": [("a", 4), (None, 3)], "c": [(None, 3), (1, 2), (3, 2)]}


def test_heavy_keys_of_an_empty_table(spark):
    from strata.operators.joins import heavy_keys_of

    assert heavy_keys_of(spark.createDataFrame([], "p string"), {"p": F.col("p")}, min_hot_rows=2) == {"p": []}


@pytest.mark.parametrize("salted", [True, False])
def test_rows_without_a_key_are_spread(spark, salted):
    from pyspark.sql.types import StringType

    from strata.operators.joins import with_scan_salt

    left = spark.createDataFrame([(None, i) for i in range(300)] + [(1, 1), (2, 2)], "lk int, lv int")
    right = spark.createDataFrame([(None, "n"), (1, "a"), (1, "b")], "rk int, rv string")
    want = rows(left.join(right, left["lk"] == right["rk"], "left"))
    side, source = (with_scan_salt(left, 3), "_rnd") if salted else (left, None)
    got = skew_left_join(side, right, F.col("lk"), F.col("rk"), salt_source=source, min_hot_rows=10, rows_per_split=40)
    assert got.schema["rv"].dataType == StringType()
    assert rows(got.drop("_rnd")) == want


def test_rank_counts_many_matches_single(spark):
    from strata.operators.ranking import rank_counts_many

    random.seed(21)
    data = [(i, random.choice([None, 1, 2, 3]), random.choice([5, 5, 6, None]), random.randint(0, 40))
            for i in range(400)]
    df = spark.createDataFrame(data, "id int, a int, b bigint, c int")
    got = {r["id"]: r for r in rank_counts_many(df, "id", ["a", "b", "c"], partitions=3, min_hot_rows=20,
                                                rows_per_split=15).collect()}
    for col in ("a", "b", "c"):
        present = [row[["a", "b", "c"].index(col) + 1] for row in data if row[["a", "b", "c"].index(col) + 1] is not None]
        for row in data:
            v = row[["a", "b", "c"].index(col) + 1]
            want = (None, None) if v is None else (sum(1 for w in present if w < v), sum(1 for w in present if w == v))
            assert (got[row[0]][f"{col}_below"], got[row[0]][f"{col}_equal"]) == want


def test_sequence_within_key_brute_force(spark):
    rnd = random.Random(7)
    # Key 1 holds most rows, so it spans every range partition; NULL keys, NULL values and tied dates included.
    rows = [(1 if rnd.random() < 0.7 else rnd.choice([2, 3, None]), rnd.choice([None] + list(range(40))), i)
            for i in range(600)]
    df = spark.createDataFrame(rows, "k int, d int, tag int")
    got = sequence_within_key(df, "k", [F.col("d").asc_nulls_first()], "d", partitions=6).collect()
    assert len(got) == len(rows)
    by_key = {}
    for k, d, tag in rows:
        by_key.setdefault(k, []).append((d is not None, d or 0, tag))
    want = {}
    for k, items in by_key.items():
        items.sort()
        for i, (_, _, tag) in enumerate(items):
            nxt = items[i + 1] if i + 1 < len(items) else None
            want[tag] = (i + 1, None if nxt is None or not nxt[0] else nxt[1], nxt is None)
    assert {r["tag"]: (r["_seq"], r["_next"], r["_last"]) for r in got} == want


def test_a_small_table_is_joined_without_shuffling_the_long_one(spark):
    lines = spark.createDataFrame([(k % 4 or None, k) for k in range(40)], "item int, line int").repartition(3)
    items = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "number int, name string")
    want = sorted(map(tuple, lines.join(items, F.col("item") == F.col("number"), "left").collect()), key=str)
    for max_rows in (3, 2):
        joined = joins.left_join_small(lines, items, F.col("item"), F.col("number"), max_rows=max_rows)
        assert sorted(map(tuple, joined.collect()), key=str) == want
    assert joins.is_small(items, 3) and not joins.is_small(items, 2)


def test_lines_are_gathered_before_a_small_table_widens_them(spark, capsys):
    lines = spark.createDataFrame([(k % 4 or None, k % 3) for k in range(60)], "item int, month int").repartition(5)
    items = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "number int, name string")
    want = sorted(map(tuple, lines.join(items, F.col("item") == F.col("number"), "left").collect()), key=str)
    for max_rows in (3, 2):
        joined = joins.left_join_small(lines, items, F.col("item"), F.col("number"), max_rows=max_rows, gather_by=("month",))
        assert sorted(map(tuple, joined.collect()), key=str) == want
        places = joined.select("month", F.spark_partition_id().alias("task")).distinct()
        assert places.count() == 3
        joined.explain()
        plan = capsys.readouterr().out
        # A plan lists the last step first.
        joined_last = plan.index("Join") < plan.index("REBALANCE_PARTITIONS_BY_COL")
        assert joined_last == joins.is_small(items, max_rows)
