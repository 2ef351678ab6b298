"""Helpers that compare Spark results with expected-result SQL run in DuckDB.

Statements about cleansed tables read these as Spark has stored them; the cleansing rules have tests of their own rows.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import tempfile
from collections import Counter

import duckdb

from brickyard.plans.silver import sales_rules, silver_table
from brickyard.sources.extracts import read_feed_lines
from brickyard.sources.feed import classify_lines

CLEANSED = {"s_customers": "crm_cust_info", "s_products": "crm_prd_info", "s_sales": "crm_sales_details",
            "s_demographics": "erp_cust_az12", "s_locations": "erp_loc_a101", "s_categories": "erp_px_cat_g1v2"}

_STORED: dict[str, str] = {}  # folder of the cleansed tables, by data folder


def cleansed_tables(spark, data_dir: str) -> str:
    """Store the cleansed tables of a data folder once per test run."""
    if data_dir not in _STORED:
        folder = tempfile.mkdtemp(prefix="cleansed-")
        for name, source in CLEANSED.items():
            silver_table(spark, data_dir, source).write.parquet(f"{folder}/{name}.parquet")
        lines = classify_lines(read_feed_lines(spark, data_dir)).filter("status = 'loaded'")
        lines.select("file_name", "line_no", "arrived_at", *sales_rules()).write.parquet(f"{folder}/s_feed.parquet")
        _STORED[data_dir] = folder
    return _STORED[data_dir]


def duckdb_rows(data_dir: str, sql: str, cleansed: str | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(f"{cleansed}/*.parquet") if cleansed else []:
        con.execute(f"CREATE VIEW {os.path.basename(path).removesuffix('.parquet')} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, data_dir: str, sql: str, ignore: tuple[str, ...] = ()):
    cleansed = cleansed_tables(spark_df.sparkSession, data_dir) if " s_" in sql else None
    cols, expected = duckdb_rows(data_dir, sql, cleansed)
    got_cols = spark_df.columns
    assert [c for c in got_cols if c not in ignore] == [c for c in cols if c not in ignore], (got_cols, cols)
    keep_got = [i for i, c in enumerate(got_cols) if c not in ignore]
    keep_exp = [i for i, c in enumerate(cols) if c not in ignore]
    got = Counter(tuple(_norm(r[i]) for i in keep_got) for r in spark_df.collect())
    exp = Counter(tuple(_norm(r[i]) for i in keep_exp) for r in expected)
    missing = exp - got
    extra = got - exp
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected rows; "
        f"missing sample {sorted(missing, key=_key)[:5]}, extra sample {sorted(extra, key=_key)[:5]}")
