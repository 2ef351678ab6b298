"""Cleansing rules on hand-built rows, including the odd ones (padding, case, NULLs, impossible dates)."""

import datetime as dt

import pytest

from brickyard.functions import cleanse as C
from brickyard.functions.tsql import int_divide, sql_len
from brickyard.operators.quality import measure_inconsistent


def values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


# (amount, qty, price) -> (repaired amount, repaired price, passes the consistency check afterwards)
MEASURE_CASES = [
    ((50, 2, 25), (50, 25, True)),
    ((None, 2, 25), (50, 25, True)),
    ((0, 2, 25), (50, 25, True)),
    ((-50, 2, 25), (50, 25, True)),
    ((40, 2, 25), (50, 25, True)),
    ((50, 2, None), (50, 25, True)),
    ((50, 2, -25), (50, 25, True)),
    ((40, 2, -25), (50, 20, False)),
    ((50, 2, 0), (0, 25, False)),
    ((None, 2, -25), (50, None, False)),
    ((None, 2, None), (None, None, False)),
    ((7, 2, None), (7, 3, False)),
    ((-7, 2, None), (None, -3, False)),
    ((50, 0, None), (50, None, False)),
    ((50, 0, 25), (0, 25, False)),
    ((50, None, 25), (50, 25, False)),
]


def test_measure_repair_truth_table(spark):
    rows = [m for m, _ in MEASURE_CASES]
    df = spark.createDataFrame(rows, "a int, q int, p int").select(
        "a", "q", "p",
        C.repair_amount("a", "q", "p").alias("na"),
        C.repair_unit_price("a", "q", "p").alias("np"))
    df = df.withColumn("bad", measure_inconsistent("na", "q", "np"))
    got = {(r.a, r.q, r.p): (r.na, r.np, not r.bad) for r in df.collect()}
    for m, expected in MEASURE_CASES:
        assert got[m] == expected, (m, got[m], expected)


def test_code_lists(spark):
    crm = values(spark, [(" f",), ("Female",), ("",), (None,), ("m ",)], "g string",
                 C.decode_codes("g", C.CRM_GENDER))
    assert crm == ["Female", "n/a", "n/a", "n/a", "Male"]
    erp = values(spark, [(" male",), ("U",), (None,), ("FEMALE",)], "g string", C.decode_codes("g", C.ERP_GENDER))
    assert erp == ["Male", "n/a", "n/a", "Female"]
    lines = values(spark, [("r ",), ("S",), ("t",), ("x",), (None,)], "l string",
                   C.decode_codes("l", C.PRODUCT_LINE))
    assert lines == ["Road", "Other Sales", "Touring", "n/a", "n/a"]


def test_country_standardisation(spark):
    got = values(spark, [(" de",), ("USA",), (" ",), (None,), (" France ",), ("us",), ("\tUK",)], "c string",
                 C.standardize_values("c", C.COUNTRY_ALIASES))
    assert got == ["Germany", "United States", "n/a", "n/a", "France", "United States", "\tUK"]


def test_trim_keeps_tabs_and_no_break_spaces(spark):
    got = values(spark, [(" a\t ",), (" b ",), (None,)], "s string", C.trim_spaces("s"))
    assert got == ["a\t", " b", None]


def test_split_composite_key(spark):
    df = spark.createDataFrame([("AA-BB-XY-1",), ("AA",), (None,)], "prd_key string")
    got = [(r.cat_id, r.prd_key) for r in C.split_composite_key(df).collect()]
    assert got == [("AA_BB", "XY-1"), ("AA", ""), (None, None)]


def test_parse_int_date(spark):
    rows = [(20240229,), (20600101,), (0,), (5489,), (None,), (20230230,), (-1234567,)]
    got = values(spark, rows, "d int", C.parse_int_date("d"))
    assert got == [dt.date(2024, 2, 29), dt.date(2060, 1, 1), None, None, None, None, None]


def test_parse_int_date_strict_raises(spark):
    with pytest.raises(Exception):
        values(spark, [(20230230,)], "d int", C.parse_int_date("d", strict=True))


def test_strip_prefix_and_separators(spark):
    got = values(spark, [("NASCU1",), ("nasCU1",), ("CU1",), ("NASNAS1",), (None,)], "c string",
                 C.strip_prefix("c", "NAS"))
    assert got == ["CU1", "CU1", "CU1", "NAS1", None]
    assert values(spark, [("CU-00-1",)], "c string", C.remove_separators("c")) == ["CU001"]


def test_null_future_dates(spark):
    rows = [(dt.date(2025, 1, 2),), (dt.date(2025, 1, 1),), (dt.date(1900, 1, 1),)]
    got = values(spark, rows, "d date", C.null_future_dates("d", dt.datetime(2025, 1, 1, 12, 0)))
    assert got == [None, dt.date(2025, 1, 1), dt.date(1900, 1, 1)]


def test_prefer_source(spark):
    rows = [("Male", "Female"), ("n/a", "Female"), ("n/a", None), (None, "Male")]
    assert values(spark, rows, "a string, b string", C.prefer_source("a", "b")) == ["Male", "Female", "n/a", "Male"]


def test_fold_key_ignores_case_and_trailing_spaces(spark):
    got = values(spark, [("ab ",), ("AB",), (" ab",)], "k string", C.fold_key("k"))
    assert got == ["AB", "AB", " AB"]


def test_dialect_scalars(spark):
    assert values(spark, [(-7, 2), (7, -2), (7, 0)], "a int, b int", int_divide("a", "b")) == [-3, -3, None]
    assert values(spark, [("ab  ",), (" ab",)], "s string", sql_len("s")) == [2, 3]
    assert values(spark, [(12345678,)], "n int", sql_len("n")) == [8]
