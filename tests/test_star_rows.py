"""The star schema and the queries over it on a few made-up rows, with expected rows worked out by hand."""

import datetime as dt

import pytest

from brickyard.plans import analytics, checks, loads, reviews
from brickyard.schemas import BRONZE

D, T = dt.date, dt.datetime

# Made-up extracts: an older record of customer 1, two demographics rows for customer 2, a customer without id, an older
# product version, a product without category, and order lines with a lower-case, an unknown and a missing product.
EXTRACTS = {
    "crm_cust_info": [
        (1, "CU01", "Ann ", "Lee", "S", "F", T(2020, 1, 1)), (1, "CU01", "Anna", "Lee", "M", "F", T(2019, 1, 1)),
        (2, "CU02", "Bo", "Ray", "m ", "", T(2021, 1, 1)), (None, "CU03", "No", "Id", "S", "M", T(2021, 1, 1))],
    "crm_prd_info": [
        (9, "AC-HE-HL-01", "Old helmet", 10, "R ", T(2019, 1, 1), None), (10, "AC-HE-HL-01", "Helmet", 12, "R ", T(2020, 1, 1), None),
        (11, "BI-RB-FR-01", "Frame", None, "M ", T(2021, 1, 1), None)],
    "crm_sales_details": [
        ("SO1", "HL-01", 1, 20240105, 20240110, 20240112, 24, 2, 12), ("SO2", "hl-01 ", 2, 20240106, 20240110, 20240112, 12, 1, 12),
        ("SO3", "XX", 9, 20240107, 20240110, 20240112, 5, 1, 5), ("SO4", None, None, 0, 20240110, 20240112, 7, 1, 7)],
    "erp_cust_az12": [("NASCU01", D(1990, 5, 1), "Male"), ("CU02", D(1980, 1, 1), "M"), ("CU02", D(1981, 1, 1), "M")],
    "erp_loc_a101": [("CU-01", "DE"), ("CU-02", "US")],
    "erp_px_cat_g1v2": [("AC_HE", "Accessories", "Helmets", "Yes")],
}


@pytest.fixture(scope="module")
def extracts(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("extracts")
    for name, rows in EXTRACTS.items():
        spark.createDataFrame(rows, BRONZE[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=repr)


def test_customers(spark, extracts):
    found = loads.dim_customers(spark, extracts)
    assert rows(found, "customer_key", "customer_id", "first_name", "country", "marital_status", "gender", "birthdate") == [
        (1, 1, "Ann", "Germany", "Single", "Female", D(1990, 5, 1)),
        (2, 2, "Bo", "United States", "Married", "Male", D(1980, 1, 1)),
        (3, 2, "Bo", "United States", "Married", "Male", D(1981, 1, 1))]


def test_products(spark, extracts):
    found = loads.dim_products(spark, extracts)
    assert rows(found, "product_key", "product_id", "product_number", "category", "product_line", "cost") == [
        (1, 10, "HL-01", "Accessories", "Road", 12), (2, 11, "FR-01", None, "Mountain", 0)]


def test_fact(spark, extracts):
    found = loads.fact_sales(spark, extracts)
    assert rows(found, "order_number", "product_key", "customer_key", "order_date", "sales_amount") == [
        ("SO1", 1, 1, D(2024, 1, 5), 24), ("SO2", 1, 2, D(2024, 1, 6), 12), ("SO2", 1, 3, D(2024, 1, 6), 12),
        ("SO3", None, None, D(2024, 1, 7), 5), ("SO4", None, None, None, 7)]
    assert rows(spark.table("gold.fact_sales")) == rows(found)


def test_sales_by_country_and_category(spark, extracts):
    assert rows(analytics.sales_by_country_category(spark, extracts)) == sorted([
        ("country_category", "Germany", "Accessories", 1, 2, 24), ("country_category", "United States", "Accessories", 2, 2, 24),
        ("country_category", None, None, 2, 2, 12), ("country", "Germany", None, 1, 2, 24),
        ("country", "United States", None, 2, 2, 24), ("country", None, None, 2, 2, 12), ("total", None, None, 5, 6, 60)], key=repr)


def test_sales_by_age_band(spark, extracts):
    assert rows(analytics.sales_by_age_band(spark, extracts), "age_band", "line_count", "customer_count", "revenue") == [
        ("30-39", 1, 1, 24), ("40-49", 2, 2, 24), ("unknown", 2, 0, 12)]


def test_gender_sources(spark, extracts):
    assert rows(reviews.profile_gender_sources(spark, extracts), "crm_gender", "erp_gender", "gender") == [
        ("Female", "Male", "Female"), ("n/a", "Male", "Male")]


def test_fanout_and_orphans(spark, extracts):
    assert rows(checks.dq_dimension_fanout(spark, extracts)) == [("customers", "2", 2)]
    assert rows(checks.dq_fact_orphans(spark, extracts), "kind", "order_number") == [
        ("customer", "SO3"), ("customer", "SO4"), ("product", "SO3"), ("product", "SO4")]
    report = {r.check_name: (r.violations, r.passed) for r in loads.quality_report(spark, extracts).collect()}
    assert len(report) == 14
    assert report["dq_dimension_fanout"] == (1, False) and report["dq_fact_orphans"] == (4, False)
    assert report["dq_bad_costs"] == (1, False) and report["dq_birthdate_range"] == (0, True)
