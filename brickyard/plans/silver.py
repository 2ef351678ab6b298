"""Silver layer: each raw table cleansed by the rules of its source system.

Each builder is a pure ``DataFrame -> DataFrame`` function of one bronze table and
the load clock, so the six builds are independent and can run concurrently. Rows
are never dropped except customer records without an id and superseded customer
records.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.functions.cleanse import (
    COUNTRY_ALIASES,
    CRM_GENDER,
    ERP_GENDER,
    MARITAL_STATUS,
    PRODUCT_LINE,
    decode_codes,
    fill_missing,
    fold_key,
    null_future_dates,
    parse_int_date,
    remove_separators,
    repair_amount,
    repair_unit_price,
    split_composite_key,
    standardize_values,
    strip_prefix,
    trim_spaces,
    truncate_to_date,
)
from brickyard.operators.dimensional import derive_validity, keep_latest
from brickyard.operators.relational import conform_schema, drop_null_keys
from brickyard.plans.common import DEFAULT_AS_OF, bronze, load_time
from brickyard.schemas import BRONZE, LOAD_TIME_COLUMN, SILVER


def _conform(df: DataFrame, name: str) -> DataFrame:
    """Order and cast columns to the declared silver schema."""
    return conform_schema(df, SILVER[name])


def build_customers(raw: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One latest record per customer id, names trimmed, marital status and gender decoded."""
    latest = keep_latest(drop_null_keys(raw, ["cst_id"]), ["cst_id"], ["cst_create_date"])
    out = latest.select(
        "cst_id",
        "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode_codes("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        decode_codes("cst_gndr", CRM_GENDER).alias("cst_gndr"),
        truncate_to_date("cst_create_date").alias("cst_create_date"),
        load_time(as_of).alias(LOAD_TIME_COLUMN),
    )
    return _conform(out, "crm_cust_info")


def build_products(raw: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every product version: category split from the key, cost defaulted, line decoded.

    End dates are rebuilt from the next version's start, over versions sharing the
    full source key (ignoring case and trailing spaces); this runs before the key
    is shortened, since two categories may share a product number.
    """
    with_end = derive_validity(raw, [fold_key("prd_key")], "prd_start_dt", "_derived_end",
                               tie_break=["prd_id"])
    split = split_composite_key(with_end, "prd_key", "cat_id")
    out = split.select(
        "prd_id",
        "cat_id",
        "prd_key",
        "prd_nm",
        fill_missing("prd_cost", 0).alias("prd_cost"),
        decode_codes("prd_line", PRODUCT_LINE).alias("prd_line"),
        truncate_to_date("prd_start_dt").alias("prd_start_dt"),
        F.col("_derived_end").alias("prd_end_dt"),
        load_time(as_of).alias(LOAD_TIME_COLUMN),
    )
    return _conform(out, "crm_prd_info")


def sales_rules() -> list:
    """The order-line cleansing rules as output columns; both repairs read the original values."""
    return [
        F.col("sls_ord_num"),
        F.col("sls_prd_key"),
        F.col("sls_cust_id"),
        parse_int_date("sls_order_dt").alias("sls_order_dt"),
        parse_int_date("sls_ship_dt").alias("sls_ship_dt"),
        parse_int_date("sls_due_dt").alias("sls_due_dt"),
        repair_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        F.col("sls_quantity"),
        repair_unit_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
    ]


def cleanse_sales(raw: DataFrame, *others: str, dates_and_measures: Collection[str] = BRONZE["crm_sales_details"].names[3:]) -> DataFrame:
    """Order lines by :func:`sales_rules`, after the columns ``others``. Each line is cleansed once, whatever reads the results.

    Of the dates and measures, those left out of ``dates_and_measures`` are neither read nor computed.
    """
    rules = dict(zip(BRONZE["crm_sales_details"].names, sales_rules(), strict=True))
    keys = list(rules)[:3]  # as delivered, so that filters on them reach the files
    return raw.select(*others, *keys, F.inline(F.array(F.struct(*[rule for name, rule in rules.items() if name in dates_and_measures]))))


def build_sales(raw: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every order line: integer dates parsed, amount and unit price repaired from the original values."""
    return _conform(cleanse_sales(raw).withColumn(LOAD_TIME_COLUMN, load_time(as_of)), "crm_sales_details")


def build_demographics(raw: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every demographics row: legacy prefix removed, future birth dates cleared, gender decoded."""
    out = raw.select(
        strip_prefix("cid", "NAS").alias("cid"),
        null_future_dates("bdate", as_of).alias("bdate"),
        decode_codes("gen", ERP_GENDER).alias("gen"),
        load_time(as_of).alias(LOAD_TIME_COLUMN),
    )
    return _conform(out, "erp_cust_az12")


def build_locations(raw: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every location row: hyphens removed from the id, country standardised."""
    out = raw.select(
        remove_separators("cid", "-").alias("cid"),
        standardize_values("cntry", COUNTRY_ALIASES).alias("cntry"),
        load_time(as_of).alias(LOAD_TIME_COLUMN),
    )
    return _conform(out, "erp_loc_a101")


def build_categories(raw: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Categories exactly as delivered, with the load time."""
    return _conform(raw.withColumn(LOAD_TIME_COLUMN, load_time(as_of)), "erp_px_cat_g1v2")


BUILDERS = {
    "crm_cust_info": build_customers,
    "crm_prd_info": build_products,
    "crm_sales_details": build_sales,
    "erp_cust_az12": build_demographics,
    "erp_loc_a101": build_locations,
    "erp_px_cat_g1v2": build_categories,
}


def silver_table(spark: SparkSession, source_dir: str, name: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build the silver version of one raw extract."""
    return BUILDERS[name](bronze(spark, source_dir, name), as_of)
