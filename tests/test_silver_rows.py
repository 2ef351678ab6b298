"""Cleansed tables of a few made-up rows, with expected rows worked out by hand: NULLs, padding, codes, ties and repeats."""

import datetime as dt
import re

from brickyard.plans import analytics, reviews
from brickyard.plans.silver import BUILDERS
from brickyard.schemas import BRONZE

D, T = dt.date, dt.datetime
AS_OF = T(2027, 1, 1)


def cleansed(spark, name, rows):
    """The built table's rows without their load time, which must be the same everywhere."""
    found = BUILDERS[name](spark.createDataFrame(rows, BRONZE[name]), AS_OF).collect()
    assert {r.dwh_create_date for r in found} <= {AS_OF}
    return sorted((tuple(r)[:-1] for r in found), key=repr)


def test_customers_keep_their_latest_record(spark):
    assert cleansed(spark, "crm_cust_info", [
        (1, "CU1", " Ann ", "Lee\t", "s", " f", T(2024, 1, 1, 9)),
        (1, "CU1", "Anna", "Lee", "M", "F", T(2024, 1, 1, 8)),  # earlier on the same day
        (1, "CU1", "Undated", "Lee", "M", "F", None),
        (2, None, None, "x" * 60, "Single", "Female", None),
        (3, "CU3", " Bo", "", None, "m ", T(2025, 5, 5)), (3, "CU3", " Bo", "", None, "m ", T(2025, 5, 5)),
        (None, "CU4", "No", "Id", "S", "M", T(2026, 1, 1))]) == [
        (1, "CU1", "Ann", "Lee\t", "Single", "Female", D(2024, 1, 1)),
        (2, None, None, "x" * 60, "n/a", "n/a", None),
        (3, "CU3", " Bo", "", "n/a", "Male", D(2025, 5, 5))]


def test_of_records_tied_for_latest_one_is_kept_whole(spark):
    tied = [(1, key, name, name, "S", "F", T(2024, 1, 1)) for key, name in (("A", "Zoe"), ("B", "Amy"), ("C", None))]
    found, = cleansed(spark, "crm_cust_info", tied)
    assert found in {(1, key, name, name, "Single", "Female", D(2024, 1, 1)) for _, key, name, *_ in tied}


def test_product_versions_end_before_the_next_begins(spark):
    found = cleansed(spark, "crm_prd_info", [
        (1, "AC-HE-HL-01", "Helmet ", None, "r ", T(2020, 1, 1, 15), T(2019, 1, 1)),
        (2, "ac-he-hl-01 ", "Helmet", -1, "X", T(2021, 6, 1), None),
        (3, "AC-HE-HL-01", "Helmet", 5, None, None, None),  # no start: the first version
        (4, "BI-RB-HL-01", "Bike", 7, " S", T(2022, 1, 1), None),  # the same number in another category
        (5, "AC", None, 0, "", T(2022, 1, 1), T(2023, 1, 1)), (6, None, "No key", 1, "T", T(2022, 1, 1), None)])
    assert found == [
        (1, "AC_HE", "HL-01", "Helmet ", 0, "Road", D(2020, 1, 1), D(2021, 5, 31)),
        (2, "ac_he", "hl-01 ", "Helmet", -1, "n/a", D(2021, 6, 1), None),
        (3, "AC_HE", "HL-01", "Helmet", 5, "n/a", None, D(2019, 12, 31)),
        (4, "BI_RB", "HL-01", "Bike", 7, "Other Sales", D(2022, 1, 1), None),
        (5, "AC", "", None, 0, "n/a", D(2022, 1, 1), None),
        (6, None, None, "No key", 1, "Touring", D(2022, 1, 1), None)]


def test_order_lines_all_stay(spark):
    line = ("SO1 ", "hl-01", 1, 20240229, 20230229, 0, 0, 2, -25)
    assert cleansed(spark, "crm_sales_details", [line, line, (None, None, None, -5, 2024010, None, None, None, None)]) == [
        ("SO1 ", "hl-01", 1, D(2024, 2, 29), None, None, 50, 2, 0),
        ("SO1 ", "hl-01", 1, D(2024, 2, 29), None, None, 50, 2, 0),
        (None, None, None, None, None, None, None, None, None)]


def test_demographics_and_locations(spark):
    assert cleansed(spark, "erp_cust_az12", [
        ("NASCU1", D(1990, 1, 1), " male "), ("nasCU2 ", D(2030, 1, 1), "F"), ("CU3", D(2027, 1, 1), "U"), (None, None, None)]) == [
        ("CU1", D(1990, 1, 1), "Male"), ("CU2 ", None, "Female"), ("CU3", D(2027, 1, 1), "n/a"), (None, None, "n/a")]
    countries = {"DE": "Germany", " usa ": "United States", "us": "United States", "UK ": "UK", "": "n/a", "  ": "n/a", None: "n/a"}
    assert cleansed(spark, "erp_loc_a101", [("CU-0-1", c) for c in countries]) == sorted((("CU01", c) for c in countries.values()), key=repr)
    assert cleansed(spark, "erp_px_cat_g1v2", [("A ", None, " b", "yes")] * 2) == [("A ", None, " b", "yes")] * 2


def extract(spark, folder, name, rows):
    spark.createDataFrame(rows, BRONZE[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_customer_history(spark, tmp_path):
    record = (1, "CU1", "Ann ", "Lee", "S", "F", T(2024, 1, 1, 9))
    folder = extract(spark, tmp_path, "crm_cust_info", [
        record, record, (1, "CU1", "Ann", "Ray", "m", "F", T(2024, 3, 1)), (2, "CU2", None, "", "", "M", T(2020, 1, 1)),
        (2, "CU2", "Undated", "", "", "M", None), (None, "CU3", "No", "Id", "S", "M", T(2020, 1, 1))])
    assert sorted(map(tuple, analytics.customer_history_scd2(spark, folder).collect())) == [
        (1, 1, "CU1", "Ann", "Lee", "Single", "Female", D(2024, 1, 1), D(2024, 2, 29), False),
        (1, 2, "CU1", "Ann", "Ray", "Married", "Female", D(2024, 3, 1), None, True),
        (2, 1, "CU2", None, "", "n/a", "Male", D(2020, 1, 1), None, True)]


def test_previews(spark, tmp_path):
    folder = extract(spark, tmp_path, "erp_loc_a101", [("1", "DE"), ("2", "DE"), ("3", None), ("4", " France ")])
    assert set(map(tuple, reviews.preview_country_mapping(spark, folder).collect())) == {("DE", "Germany"), (None, "n/a"), (" France ", "France")}
    line = ("SO1", "P", 1, 0, 0, 0)
    extract(spark, tmp_path, "crm_sales_details", [(*line, 50, 2, 25), (*line, 40, 2, 25), (*line, 40, 2, 25), (*line, 50, 2, None)])
    assert set(map(tuple, reviews.preview_measure_repair(spark, folder).collect())) == {(40, 2, 25, 50, 25), (50, 2, None, 50, 25)}


def test_the_jvm_compiles_the_cleansing_of_filtered_lines(spark, tmp_path, capsys):
    spark.createDataFrame([("SO1", "P1", 1, 20240229, 20240301, 20240302, 5, 1, 5)], BRONZE["crm_sales_details"]).write.parquet(str(tmp_path / "lines"))
    lines = BUILDERS["crm_sales_details"](spark.read.schema(BRONZE["crm_sales_details"]).parquet(str(tmp_path / "lines")), AS_OF)
    dated = lines.filter("sls_order_dt is not null and sls_due_dt is not null and sls_order_dt <= '2027-01-01'")
    dated.selectExpr("*", "sls_ship_dt > sls_due_dt as late").explain("codegen")
    sizes = [int(x) for x in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # bytes; larger methods are interpreted
