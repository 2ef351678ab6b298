"""Operators against brute-force versions on small built rows, with a hot key and NULL keys."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from brickyard.operators.dimensional import assign_surrogate_key, derive_validity, keep_latest
from brickyard.operators.ordering import count_beyond, dense_row_numbers, key_sequence
from brickyard.operators.quality import check_date_order, check_int_date, check_padding, check_primary_key
from brickyard.operators import relational
from brickyard.operators.relational import distinct_counts, not_in, sort_rows, unmatched_rows


def _rows(seed=1, n=3000):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One key holds about a third of the rows; some keys are NULL.
        key = 0 if rnd.random() < 0.33 else (None if rnd.random() < 0.02 else rnd.randint(1, 200))
        rows.append((key, rnd.randint(0, 50), i, rnd.choice([None, 1, 2, 3, 5])))
    return rows


def test_dense_row_numbers_are_gap_free_and_ordered(spark):
    df = spark.createDataFrame(_rows(), "k int, o int, id int, v int")
    out = dense_row_numbers(df, [F.col("o").asc_nulls_first(), F.col("id").asc()], "rn", num_slices=7)
    got = sorted((r.rn, r.o, r.id) for r in out.collect())
    assert [g[0] for g in got] == list(range(1, len(got) + 1))
    assert [(g[1], g[2]) for g in got] == sorted((g[1], g[2]) for g in got)


def test_key_sequence_matches_window_functions(spark):
    df = spark.createDataFrame(_rows(), "k int, o int, id int, v int")
    out = key_sequence(df, ["k"], ["o", "id"], number="n", previous={"v": "pv"}, following={"o": "no"},
                       running={"v": "rv"}, num_slices=5)
    w = Window.partitionBy("k").orderBy("o", "id")
    brute = df.select(
        "id", F.row_number().over(w).alias("n"), F.lag("v").over(w).alias("pv"),
        F.lead("o").over(w).alias("no"),
        F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)).alias("rv"))
    got = {r.id: (r.n, r.pv, r.no, r.rv) for r in out.collect()}
    want = {r.id: (r.n, r.pv, r.no, r.rv) for r in brute.collect()}
    assert got == want


def test_key_over_many_slices_keeps_its_sequence(spark):
    rows = [(None if i % 40 == 1 else "b", "x" if i % 9 else None, i, i % 3) for i in range(900)]
    df = spark.createDataFrame([("a", "x", -1, 1), *rows, ("c", None, 5, 1)], "k string, l string, id int, v int")
    out = key_sequence(df, ["k", "l"], ["id"], number="n", previous={"id": "before"}, following={"id": "after"}, running={"v": "sum"}, num_slices=12)
    w = Window.partitionBy("k", "l").orderBy("id")
    brute = df.select("*", F.row_number().over(w), F.sum("v").over(w), F.lag("id").over(w), F.lead("id").over(w))
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(map(tuple, brute.collect()), key=repr)


def test_count_beyond_matches_rank(spark):
    df = spark.createDataFrame(_rows(), "k int, o int, id int, v int")
    out = count_beyond(df, "o", "below", num_slices=4)
    out = count_beyond(out, "o", "above", larger=True, num_slices=4)
    brute = df.select("id", (F.rank().over(Window.orderBy("o")) - 1).alias("below"),
                      (F.rank().over(Window.orderBy(F.col("o").desc())) - 1).alias("above"))
    assert {r.id: (r.below, r.above) for r in out.collect()} == \
        {r.id: (r.below, r.above) for r in brute.collect()}


def test_keep_latest_takes_whole_latest_record(spark):
    rows = [(1, "2024-01-01 09:00:00", "a"), (1, "2024-01-01 17:00:00", "b"), (1, None, "c"),
            (2, None, "x"), (None, "2024-01-01 00:00:00", "z")]
    df = spark.createDataFrame(rows, "id int, ts string, v string").withColumn("ts", F.col("ts").cast("timestamp"))
    got = {r.id: r.v for r in keep_latest(df.filter("id is not null"), ["id"], ["ts"]).collect()}
    assert got == {1: "b", 2: "x"}


def test_derive_validity_keeps_shared_suffixes_apart(spark):
    rows = [("AA-BB-X", "2020-01-01", 1), ("AA-BB-X", "2020-03-01", 2), ("CC-DD-X", "2020-02-01", 3),
            ("aa-bb-x ", "2020-05-01", 4)]
    df = spark.createDataFrame(rows, "k string, s string, id int").withColumn("s", F.to_date("s"))
    from brickyard.functions.cleanse import fold_key

    out = derive_validity(df, [fold_key("k")], "s", "end", tie_break=["id"])
    got = {r.id: r.end for r in out.collect()}
    import datetime as dt
    assert got == {1: dt.date(2020, 2, 29), 2: dt.date(2020, 4, 30), 3: None, 4: None}


def test_assign_surrogate_key_first_column(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (None, "n"), (2, "b")], "id int, v string")
    out = assign_surrogate_key(df, [F.col("id").asc_nulls_first()], "key")
    assert out.columns[0] == "key"
    assert [(r.key, r.v) for r in out.orderBy("key").collect()] == [(1, "n"), (2, "a"), (3, "b"), (4, "c")]


def test_not_in_has_sql_semantics(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    assert sorted(r.k for r in not_in(child, "k", spark.createDataFrame([(1,)], "p int"), "p").collect()) == [2]
    with_null = spark.createDataFrame([(1,), (None,)], "p int")
    assert not_in(child, "k", with_null, "p").count() == 0
    empty = spark.createDataFrame([], "p int")
    assert not_in(child, "k", empty, "p").count() == 3


def test_unmatched_rows_reports_null_keys(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    parent = spark.createDataFrame([(1,)], "k int")
    assert sorted((r.k for r in unmatched_rows(child, parent, "k").collect()), key=str) == [2, None]


def test_checks_flag_and_pass(spark):
    df = spark.createDataFrame([(" a", "x"), ("a ", "y"), (None, "z"), ("a", "w")], "s string, t string")
    assert check_padding(df, ["s"]).count() == 2
    assert check_padding(df, ["s"], side="leading").count() == 1
    keys = spark.createDataFrame([(1,), (1,), (None,), (2,)], "k int")
    assert sorted((r.k, r.row_count) for r in check_primary_key(keys, ["k"]).collect() if r.k) == [(1, 2)]
    dates = spark.createDataFrame([(2, None, 1), (1, 2, 3)], "o int, s int, d int")
    assert check_date_order(dates, ["o", "s", "d"]).count() == 1
    ints = spark.createDataFrame([(19000101,), (20500101,), (20230230,), (None,), (0,), (5489,), (20500102,)], "d int")
    got = [r.value for r in check_int_date(ints, ["d"]).collect()]
    assert sorted(got, key=lambda v: (v is None, v or 0)) == [5489, 20500102, None]


def test_sort_rows_by_position_nulls_first(spark):
    df = spark.createDataFrame([(2, "b"), (None, "n"), (1, "a")], "k int, v string")
    assert [r.v for r in sort_rows(df, [1]).collect()] == ["n", "a", "b"]


def test_preview_validity_for_chosen_keys(spark):
    import datetime as dt

    from brickyard.functions.cleanse import fold_key
    from brickyard.operators.quality import preview_validity

    rows = [("AA-BB-X", "2020-01-01 10:00:00", "2019-12-01 00:00:00", 1),
            ("AA-BB-X", "2020-03-01 00:00:00", None, 2), ("CC-DD-Y", "2020-02-01 00:00:00", None, 3)]
    df = spark.createDataFrame(rows, "k string, s string, e string, id int") \
        .withColumn("s", F.to_timestamp("s")).withColumn("e", F.to_timestamp("e"))
    out = preview_validity(df, [fold_key("k")], "s", "e", only=["aa-bb-x "], tie_break=["id"])
    got = {r.id: (r.s, r.e, r.derived_end_date) for r in out.collect()}
    assert got == {1: (dt.date(2020, 1, 1), dt.date(2019, 12, 1), dt.date(2020, 2, 29)),
                   2: (dt.date(2020, 3, 1), None, None)}


def test_conform_schema_refuses_over_long_text(spark):
    import pytest as _pytest

    from brickyard.operators.relational import conform_schema
    from brickyard.schemas import schema_of

    schema = schema_of("id bigint, name string")
    ok = conform_schema(spark.createDataFrame([(1, "short")], "id int, name string"), schema, max_text_length=50)
    assert ok.schema == schema and ok.collect()[0].name == "short"
    long_name = spark.createDataFrame([(1, "x" * 51)], "id int, name string")
    with _pytest.raises(Exception):
        conform_schema(long_name, schema, max_text_length=50).collect()


def test_distinct_counts_compare_parts_of_bounded_size(spark, monkeypatch):
    rows = _rows()
    df = spark.createDataFrame(rows, "k int, o int, id int, v int")
    monkeypatch.setattr(relational, "ROWS_PER_PART", 100)
    found = distinct_counts(df, "k", "v", "n")
    assert {r.k: r.n for r in found.collect()} == {k: len({r[3] for r in rows if r[0] == k} - {None}) for k in {r[0] for r in rows if r[3] is not None}}
    # Rows are dealt out before the first comparison, so no task compares all that it reads.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan[plan.rindex("HashAggregate"):] and "31)" in plan
