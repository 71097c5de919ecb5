"""Streaming jobs over several small files: results equal a batch brute force."""

import datetime as dt
import random
import tempfile

from strata.operators.latest import keep_latest
from strata.plans.silver import CUSTOMER_TIE_BREAK, standardize_customer
from strata.schemas import BRONZE
from strata.streaming import feeds, jobs

SALES = BRONZE["crm_sales_details"]
CUSTOMERS = BRONZE["crm_cust_info"]


def write_parts(spark, rows, schema, parts):
    """Write rows as numbered Parquet files in order; returns the folder."""
    root = tempfile.mkdtemp(prefix="strata-stream-")
    size = max(1, (len(rows) + parts - 1) // parts)
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{root}/in/part{i:03d}")
    return root


def stream_of(spark, root, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(f"{root}/in").select("*", "_metadata"))


def sales_rows(n, seed):
    random.seed(seed)
    rows = []
    for i in range(n):
        day = dt.date(2020, 1, 1) + dt.timedelta(days=i // 3 - (90 if i % 17 == 0 else 0))
        rows.append((f"SO{i // 2}", random.choice(["A-1", "B-2", None]), random.choice([1, 2, 99999]),
                     int(day.strftime("%Y%m%d")) if i % 29 else 0, None, None, random.choice([5, None, -1]), 1, 5))
    rows += rows[:7]  # repeats arriving later
    return rows


def test_dedup_ingest_keeps_one_of_each_line(spark):
    rows = sales_rows(120, 1)
    root = write_parts(spark, rows, SALES, 5)
    feeds.ingest_dedup(spark, stream_of(spark, root, SALES), f"{root}/out", f"{root}/ck")
    got = sorted(repr(tuple(r)) for r in spark.read.schema(SALES).parquet(f"{root}/out").collect())
    assert got == sorted(repr(r) for r in set(rows))


def test_late_lines_match_stored_order(spark):
    rows = sales_rows(150, 2)
    root = write_parts(spark, rows, SALES, 6)
    feeds.late_lines_stream(spark, stream_of(spark, root, SALES), f"{root}/out", f"{root}/ck")
    got = sorted(repr((r["sls_ord_num"], r["order_date"], r["max_seen_date"], r["lag_days"]))
                 for r in feeds.late_lines_result(spark, f"{root}/out").collect())
    want, best = [], None
    for r in rows:
        d = dt.datetime.strptime(str(r[3]), "%Y%m%d").date() if r[3] else None
        if d is not None and best is not None and (best - d).days > 30:
            want.append(repr((r[0], d, best, (best - d).days)))
        if d is not None:
            best = d if best is None else max(best, d)
    assert got == sorted(want) and want


def test_customer_upsert_equals_batch_rule(spark):
    random.seed(4)
    rows = [(random.choice([1, 2, 3, 4, None]), random.choice(["CU1", " CU1", None]),
             random.choice(["Ann", " Bo"]), "Lee", random.choice(["S", "m", None]), "F",
             random.choice([None, dt.date(2020, 1, 1), dt.date(2021, 1, 1)])) for _ in range(80)]
    root = write_parts(spark, rows, CUSTOMERS, 4)
    feeds.customer_upsert_stream(spark, stream_of(spark, root, CUSTOMERS), f"{root}/table", f"{root}/ck", buckets=4)
    got = feeds.current_customers(spark, f"{root}/table")
    batch = keep_latest(spark.createDataFrame(rows, CUSTOMERS), "cst_id", "cst_create_date", CUSTOMER_TIE_BREAK)
    want = batch.select(*standardize_customer(batch))
    assert sorted(repr(tuple(r)) for r in got.collect()) == sorted(repr(tuple(r)) for r in want.collect())


def test_daily_revenue_equals_batch(spark):
    rows = sales_rows(90, 3)
    root = write_parts(spark, rows, SALES, 3)
    feeds.daily_revenue_stream(spark, stream_of(spark, root, SALES), f"{root}/daily", f"{root}/ck")
    got = {r["order_date"]: (r["revenue"], r["lines"]) for r in feeds.latest_batch(spark, f"{root}/daily").collect()}
    totals = {}
    for r in rows:
        if not r[3]:
            continue
        d = dt.datetime.strptime(str(r[3]), "%Y%m%d").date()
        amount = r[6] if (r[6] is not None and r[6] > 0 and r[6] == r[7] * abs(r[8])) else r[7] * abs(r[8])
        rev, n = totals.get(d, (0, 0))
        totals[d] = (rev + amount, n + 1)
    assert got == totals


def test_restart_neither_loses_nor_repeats(spark):
    rows = sales_rows(160, 5)
    root = write_parts(spark, rows[:80], SALES, 2)
    feeds.ingest_dedup(spark, stream_of(spark, root, SALES), f"{root}/out", f"{root}/ck")
    feeds.late_lines_stream(spark, stream_of(spark, root, SALES), f"{root}/late", f"{root}/ck-late")
    # More files arrive after the stop; the same checkpoints resume.
    size = 40
    for i, start in enumerate(range(80, len(rows), size)):
        spark.createDataFrame(rows[start:start + size], SALES).coalesce(1).write.parquet(f"{root}/in/part{10 + i:03d}")
    feeds.ingest_dedup(spark, stream_of(spark, root, SALES), f"{root}/out", f"{root}/ck")
    feeds.late_lines_stream(spark, stream_of(spark, root, SALES), f"{root}/late", f"{root}/ck-late")
    got = sorted(repr(tuple(r)) for r in spark.read.schema(SALES).parquet(f"{root}/out").collect())
    assert got == sorted(repr(r) for r in set(rows))
    late = feeds.late_lines_result(spark, f"{root}/late").count()
    best, want = None, 0
    for r in rows:
        d = dt.datetime.strptime(str(r[3]), "%Y%m%d").date() if r[3] else None
        if d is not None and best is not None and (best - d).days > 30:
            want += 1
        if d is not None:
            best = d if best is None else max(best, d)
    assert late == want


def test_late_lines_on_stored_table_order(spark, data_dir):
    import pyarrow.parquet as pq

    from strata.streaming.jobs import stream_late_lines

    path = f"{data_dir}/sf0.01"
    table = pq.read_table(f"{path}/crm_sales_details.parquet", columns=["sls_ord_num", "sls_order_dt"]).to_pylist()
    want, best = [], None
    for r in table:
        v = r["sls_order_dt"]
        d = None
        if v not in (None, 0) and len(str(v)) == 8:
            d = dt.datetime.strptime(str(v), "%Y%m%d").date()
        if d is not None and best is not None and (best - d).days > 30:
            want.append((r["sls_ord_num"], d, best, (best - d).days))
        if d is not None:
            best = d if best is None else max(best, d)
    got = [(r["sls_ord_num"], r["order_date"], r["max_seen_date"], r["lag_days"])
           for r in stream_late_lines(spark, path).collect()]
    key = lambda t: repr(t)
    assert sorted(map(key, got)) == sorted(map(key, want))
    assert want


def test_streams_read_a_table_stored_as_a_folder(spark, data_dir, tmp_path):
    sales = spark.read.parquet(f"{data_dir}/sf0.001/crm_sales_details.parquet")
    sales.repartition(3).write.parquet(str(tmp_path / "crm_sales_details.parquet"))
    found = jobs.stream_sales_dedup_ingest(spark, str(tmp_path))
    assert found.count() == sales.distinct().count()
