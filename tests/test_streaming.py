"""Streaming feed jobs: results equal the batch definition across restarts and batch replays."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from brickyard.plans.silver import sales_rules
from brickyard.sources.feed import classify_lines, loaded_lines
from brickyard.streaming import feed_stream

HEADER = "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"

# Made-up delivery files: a resent file, a late line, broken lines and a later correction of one line.
FILES = [
    ("sales_20260701_n00.csv", dt.datetime(2026, 7, 1, 5), [
        "SO1,PN-1,10,20260630,20260705,20260712,45,1,45\r", "SO1,PN-2,10,20260630,20260705,20260712,20,2,10\r",
        "SO2,PN-1,11,20260501,20260505,20260512,45,1,45\r", "SO2,PN-9,11,20260630\r"]),
    ("sales_20260701_n00_resend.csv", dt.datetime(2026, 7, 1, 9), [
        "SO1,PN-1,10,20260630,20260705,20260712,45,1,45\r", "SO1,PN-2,10,20260630,20260705,20260712,20,2,10\r"]),
    ("sales_20260702_n00.csv", dt.datetime(2026, 7, 2, 5), [
        "SO3,PN-3,12,20260701,20260705,20260712,30,3,10", "", " so1 ,PN-2,10,20260630,20260706,20260712,22,2,11",
        "SO4,PN-4,12,20260701,20260705,20260712,30,two,10"]),
    ("sales_20260703_n00.csv", dt.datetime(2026, 7, 3, 5), [
        "SO5,PN-5,13,20260702,20260705,20260712,,2,10", "SO3,PN-3,12,20260701,20260705,20260712,30,3,10"]),
]


def _land(folder, index):
    name, at, lines = FILES[index]
    rows = [(name, 1, at, HEADER)] + [(name, i + 2, at, line) for i, line in enumerate(lines)]
    table = pa.table({
        "file_name": [r[0] for r in rows], "line_no": pa.array([r[1] for r in rows], pa.int64()),
        "arrived_at": pa.array([r[2] for r in rows], pa.timestamp("us")), "line": [r[3] for r in rows]})
    path = os.path.join(folder, f"{index:04d}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + index, 1_700_000_000 + index))


def _all_rows(spark):
    rows = []
    for name, at, lines in FILES:
        rows.append((name, 1, at, HEADER))
        rows += [(name, i + 2, at, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, arrived_at timestamp_ntz, line string")


def _same(a, b):
    return sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def _run(query):
    queries = query if isinstance(query, tuple) else (query,)
    for q in queries:
        q.awaitTermination()
        assert q.exception() is None


def _forget_last_commit(checkpoint):
    # Simulates a crash after the sink wrote a batch but before the batch was committed.
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_feed_to_silver_exactly_once(spark, tmp_path):
    landing, out, cp = (str(tmp_path / n) for n in ("landing", "out", "cp"))
    os.makedirs(landing)
    _land(landing, 0)
    _land(landing, 1)
    _run(feed_stream.start_feed_to_silver(spark, landing, out, cp, files_per_batch=1))
    _forget_last_commit(os.path.join(cp, "lines"))
    _forget_last_commit(os.path.join(cp, "quarantine"))
    _land(landing, 2)
    _land(landing, 3)
    _run(feed_stream.start_feed_to_silver(spark, landing, out, cp, files_per_batch=1))
    expected = loaded_lines(classify_lines(_all_rows(spark))).select("file_name", "line_no", *sales_rules())
    assert _same(feed_stream.read_feed_silver(spark, out), expected)
    assert feed_stream.read_feed_quarantine(spark, out).count() == 3


def test_dedup_keeps_first_arrival_across_restarts(spark, tmp_path):
    landing, out, cp = (str(tmp_path / n) for n in ("landing", "out", "cp"))
    os.makedirs(landing)
    _land(landing, 0)
    _run(feed_stream.start_feed_dedup(spark, landing, out, cp, files_per_batch=1))
    _forget_last_commit(cp)
    for i in (1, 2, 3):
        _land(landing, i)
    _run(feed_stream.start_feed_dedup(spark, landing, out, cp, files_per_batch=2))
    kept = feed_stream.read_feed_dedup(spark, out).collect()
    got = {r.line: (r.file_name, r.line_no) for r in kept}
    assert got["SO1,PN-1,10,20260630,20260705,20260712,45,1,45"] == ("sales_20260701_n00.csv", 2)
    assert got["SO3,PN-3,12,20260701,20260705,20260712,30,3,10"] == ("sales_20260702_n00.csv", 2)
    assert len(kept) == len(got) == 8


def test_daily_totals_drop_late_lines_and_survive_restart(spark, tmp_path):
    landing, out, cp = (str(tmp_path / n) for n in ("landing", "out", "cp"))
    os.makedirs(landing)
    _land(landing, 0)
    _run(feed_stream.start_daily_totals(spark, landing, out, cp, files_per_batch=1))
    _forget_last_commit(os.path.join(cp, "totals"))
    for i in (1, 2, 3):
        _land(landing, i)
    _run(feed_stream.start_daily_totals(spark, landing, out, cp, files_per_batch=1))
    got = {r.order_date: (r.line_count, r.units, r.revenue) for r in
           feed_stream.read_daily_totals(spark, out).collect()}
    assert got == {dt.date(2026, 6, 30): (5, 8, 152), dt.date(2026, 7, 1): (2, 6, 60), dt.date(2026, 7, 2): (1, 2, 20)}
    late = spark.read.parquet(os.path.join(out, "too_late")).collect()
    assert [(r.file_name, r.line_no) for r in late] == [("sales_20260701_n00.csv", 4)]


def test_state_has_its_own_number_of_partitions(spark, tmp_path):
    landing, out, cp = (str(tmp_path / n) for n in ("landing", "out", "cp"))
    os.makedirs(landing)
    _land(landing, 0)
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "40")
    try:
        _run(feed_stream.start_daily_totals(spark, landing, out + "/totals", cp + "/totals"))
        _run(feed_stream.start_feed_dedup(spark, landing, out + "/lines", cp + "/lines"))
        assert spark.conf.get(setting) == "40"
    finally:
        spark.conf.set(setting, before)
    parts = [len([n for n in os.listdir(os.path.join(cp, *at, "state", "0")) if n.isdigit()]) for at in (("totals", "totals"), ("lines",))]
    assert parts == [feed_stream.TOTALS_PARTS, feed_stream.SEEN_PARTS]


def test_upsert_later_rows_win_and_replay_is_idempotent(spark, tmp_path):
    landing, out, cp = (str(tmp_path / n) for n in ("landing", "out", "cp"))
    os.makedirs(landing)
    for i in (0, 1, 2):
        _land(landing, i)
    _run(feed_stream.start_upsert(spark, landing, out, cp, files_per_batch=1))
    _forget_last_commit(cp)
    _land(landing, 3)
    _run(feed_stream.start_upsert(spark, landing, out, cp, files_per_batch=1))
    got = {(r.order_key, r.product_key): (r.sls_sales, r.file_name, r.line_no)
           for r in feed_stream.read_upsert(spark, out).collect()}
    assert got[("SO1", "PN-2")] == (22, "sales_20260702_n00.csv", 4)
    assert got[("SO3", "PN-3")] == (30, "sales_20260703_n00.csv", 3)
    assert got[("SO5", "PN-5")] == (20, "sales_20260703_n00.csv", 2)
    assert len(got) == 5


def test_upsert_rewrites_only_the_parts_that_a_batch_changes(spark, tmp_path):
    landing, out, cp = (str(tmp_path / n) for n in ("landing", "out", "cp"))
    os.makedirs(landing)
    _land(landing, 0)
    _run(feed_stream.start_upsert(spark, landing, out, cp, parts=1000))
    before = set(feed_stream.read_upsert(spark, out).inputFiles())
    _land(landing, 3)
    _run(feed_stream.start_upsert(spark, landing, out, cp, parts=1000))
    after = set(feed_stream.read_upsert(spark, out).inputFiles())
    assert len(before) == 3 and before < after and len(after) == 5
