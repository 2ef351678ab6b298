"""Delivery-file parsing on made-up lines, including every kind of broken line."""

import datetime as dt

from brickyard.sources.feed import classify_lines, loaded_lines, rejected_lines

HEADER = "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"
AT = dt.datetime(2026, 7, 1, 5, 0, 0)

# Made-up delivery lines for the test.
LINES = [
    (1, HEADER + "\r"),
    (2, "SO1,PN-1,10,20260630,20260705,20260712,45,1,45\r"),
    (3, '"SO2", PN-2 , +11 ,20260630,,20260712,0,-1,  7 \r'),
    (4, ""),
    (5, "\r"),
    (6, "SO3,PN-3,12,20260630"),
    (7, "SO4,PN-4,13,20260630,20260705,20260712,45,two,45"),
    (8, "SO5,PN-5,13,20260630,20260705,20260712,45,1,25.50"),
    (9, "SO6,PN-6,99999999999,20260630,20260705,20260712,45,1,45"),
    (10, "SO7,PN-7,13,20260630,20260705,20260712,4500000000,1,45"),
    (11, "SO8,PN-8,13,20260630,20260705,20260712,45,1,45,extra"),
    (12, "SO9,PN-9,14,20260630,20260705,20260712,45,1,   "),
    (13, "SO10,PN-9,14,20260630,20260705,20260712,45,1,45\r\r"),
]


def test_classification_and_values(spark):
    rows = [("f.csv", n, AT, line) for n, line in LINES]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, arrived_at timestamp_ntz, line string")
    classified = classify_lines(lines)
    loaded = {r.line_no: r for r in loaded_lines(classified).collect()}
    rejected = {r.line_no: r.reason for r in rejected_lines(classified).collect()}
    assert set(loaded) == {2, 3, 9}
    assert rejected == {4: "blank", 5: "blank", 6: "field_count", 7: "bad_number", 8: "bad_number",
                        10: "bad_number", 11: "field_count", 12: "bad_number", 13: "bad_number"}
    r = loaded[3]
    assert (r.sls_ord_num, r.sls_prd_key, r.sls_cust_id) == ('"SO2"', " PN-2 ", 11)
    assert (r.sls_ship_dt, r.sls_sales, r.sls_quantity, r.sls_price) == (None, 0, -1, 7)
    assert loaded[9].sls_cust_id == 99999999999
    assert 1 not in loaded and 1 not in rejected


def test_filters_on_parsed_columns_split_each_line_once(spark):
    rows = [("f.csv", n, AT, line) for n, line in LINES]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, arrived_at timestamp_ntz, line string")
    for parsed in (loaded_lines(classify_lines(lines)).filter("sls_sales > 1"), rejected_lines(classify_lines(lines))):
        assert parsed._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
