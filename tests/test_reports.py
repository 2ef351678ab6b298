"""Reports over small tables made up for the tests, and the value forecast on a held-back year."""

import datetime as dt
import os
from collections import defaultdict

from pyspark.sql import functions as F

from brickyard.plans import customer_keys, reports
from brickyard.plans.loads import dim_products, silver_sales
from brickyard.schemas import BRONZE
from brickyard.sources.warehouse import Warehouse

NOTES = "crn_id bigint, crn_ord_num string, crn_prd_key string, crn_dt int, crn_quantity int, crn_amount int, crn_reason string"


def _write(spark, folder, name, rows, schema=None):
    spark.createDataFrame(rows, schema or BRONZE[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def _line(order="SO1", product="A", customer=1, date=20240110):
    return (order, product, customer, date, date, date, 10, 1, 10)


def test_credit_notes_reverse_lines_dated_before_them(spark, tmp_path):
    _write(spark, tmp_path, "crm_sales_details", [
        _line(), _line(" so1 ", "a "), _line("SO2"), _line("SO3", date=None), _line(None), _line("SO4", "B"), _line("SO5", None)])
    _write(spark, tmp_path, "erp_credit_notes", [
        (1, "so1", "A ", 20240111, -1, 0, None), (1, "so1", "A ", 20240111, -1, 0, None),  # repeated
        (2, "SO2", "A", 20240109, 1, 10, None),  # before the order
        (3, "SO3", "A", 20240109, None, 5, None),  # the order has no date
        (4, "SO4", "B", 20240111, 0, 0, None), (5, "SO4", "B", 20240111, None, None, None),  # cancelled
        (6, None, "A", 20240111, 1, 1, None)], NOTES)
    found = {tuple(r) for r in reports.product_return_rate(spark, str(tmp_path)).collect()}
    assert found == {("A", 5, 3, 0.6), ("B", 1, 0, 0.0)}


def test_customers_without_orders_come_newest_first(spark, tmp_path):
    def customer(i, day):
        return (i, f"CU{i}", "Ann", "Lee", "S", "F", day and dt.datetime(2024, 1, day))

    _write(spark, tmp_path, "crm_cust_info", [customer(1, 1), customer(2, None), customer(4, 3), customer(3, 3), customer(5, 9), customer(None, 9)])
    _write(spark, tmp_path, "crm_sales_details", [_line(customer=1), _line(customer=None), _line(customer=77)])
    assert [r.customer_id for r in reports.customers_without_orders(spark, str(tmp_path)).collect()] == [5, 3, 4, 2]


def test_product_report_counts_every_line_once(spark, sf_small, tmp_path):
    found = reports.report_products(spark, sf_small, str(tmp_path)).collect()
    assert [(-r.revenue, r.product_number) for r in found] == sorted((-r.revenue, r.product_number) for r in found)
    lines = defaultdict(list)
    for r in silver_sales(spark, sf_small).filter("sls_prd_key is not null").collect():
        lines[r.sls_prd_key.strip(" ").upper()].append(r)
    catalogue = defaultdict(set)
    for r in dim_products(spark, sf_small).filter("product_number is not null").collect():
        catalogue[r.product_number.strip(" ").upper()].add((r.product_name, r.category, r.product_line))
    assert {r.product_number for r in found} == lines.keys() | catalogue.keys() and len({r.product_number for r in found}) == len(found)
    for r in found:
        own = lines[r.product_number]
        dates = [x.sls_order_dt for x in own if x.sls_order_dt]
        assert (r.product_name, r.category, r.product_line) in (catalogue[r.product_number] or {(None, None, None)})
        assert (r.first_order_date, r.last_order_date) == (min(dates, default=None), max(dates, default=None))
        assert r.order_count == len({x.sls_ord_num.strip(" ").upper() for x in own if x.sls_ord_num is not None})
        assert r.customer_count == len({x.sls_cust_id for x in own} - {None})
        assert (r.line_count, r.units, r.revenue) == (len(own), sum(x.sls_quantity or 0 for x in own), sum(x.sls_sales or 0 for x in own))


def test_customers_keep_their_keys(spark, sf_small, tmp_path):
    found = {r.customer_id: (r.customer_key, r.refresh_no) for r in customer_keys.stable_customer_keys(spark, sf_small, str(tmp_path)).collect()}
    records = spark.read.parquet(os.path.join(sf_small, "crm_cust_info.parquet")).filter("cst_id is not null").collect()
    first = sorted({r.cst_id for r in records if r.cst_create_date and r.cst_create_date < dt.datetime(2026, 1, 1)})
    second = sorted({r.cst_id for r in records} - set(first))
    assert found == {i: (n, 1 if n <= len(first) else 2) for n, i in enumerate(first + second, 1)}
    # A later extract without most customers, and with a new one.
    extract = spark.createDataFrame([(first[0],), (10 ** 9,), (None,)], "cst_id bigint")
    later = customer_keys.refresh_customer_keys(extract, Warehouse(spark, str(tmp_path)), "later").collect()
    assert {r.customer_id: (r.customer_key, r.refresh_no) for r in later} == found | {10 ** 9: (len(found) + 1, 3)}


def test_expected_revenue_on_a_held_back_year(spark, data_root):
    folder, start = os.path.join(data_root, "sf0.01"), dt.date(2026, 1, 1)
    expected = reports.customer_lifetime_value(spark, folder, as_of=start)
    year = F.col("sls_order_dt").between(F.lit(start), F.lit(start + dt.timedelta(days=364)))
    true = silver_sales(spark, folder).filter(year).groupBy(F.col("sls_cust_id").alias("customer_id")).agg(F.sum("sls_sales").alias("true"))
    rows = expected.join(true, "customer_id", "left").fillna(0, ["true"]).collect()
    mean = sum(r.true for r in rows) / len(rows)
    assert len(rows) >= 1000 and abs(sum(r.expected_revenue for r in rows) / sum(r.true for r in rows) - 1) < 0.15
    assert sum((r.expected_revenue - r.true) ** 2 for r in rows) < 0.8 * sum((mean - r.true) ** 2 for r in rows)
    assert min(min(r.expected_orders, r.expected_order_value, r.expected_revenue) for r in rows) >= 0
