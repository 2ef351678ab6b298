"""The scalar function families the cleansing rules use, applied to the raw extracts.

These queries show, on real columns, how each function behaves (trailing spaces,
one-based positions, truncating division, NULL handling, date parsing), so a
reviewer can see the building blocks of the silver rules in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.functions.cleanse import parse_int_date
from brickyard.functions.tsql import dateadd_days, int_divide, isnull_default, seconds_between, sql_len, substring1
from brickyard.plans.common import DEFAULT_AS_OF
from brickyard.plans.layers import Layers


def scalar_string(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Trim, upper-case, one-based substring, replace and trailing-space-blind length on product rows."""
    raw = Layers(spark, source_dir, as_of).bronze("crm_prd_info")
    return raw.select(
        "prd_id", "prd_key",
        F.trim("prd_nm").alias("name_trimmed"),
        F.upper(F.trim("prd_line")).alias("line_code"),
        substring1("prd_key", 1, 5).alias("key_prefix"),
        F.replace(substring1("prd_key", 1, 5), F.lit("-"), F.lit("_")).alias("category_id"),
        substring1("prd_key", 7).alias("key_rest"),
        sql_len("prd_nm").alias("name_length"),
        sql_len("prd_cost").alias("cost_digits"),
    )


def scalar_conditional(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Searched and simple CASE, NULL defaults, COALESCE and NULLIF on order lines."""
    raw = Layers(spark, source_dir, as_of).bronze("crm_sales_details")
    return raw.select(
        "sls_ord_num", "sls_prd_key",
        F.when(F.col("sls_price").isNull(), "missing").when(F.col("sls_price") <= 0, "not positive")
        .otherwise("ok").alias("price_state"),
        F.when(F.col("sls_quantity") == 1, "single").when(F.col("sls_quantity") == 2, "pair")
        .otherwise("other").alias("quantity_kind"),
        isnull_default("sls_sales", 0).alias("sales_or_zero"),
        F.coalesce("sls_ship_dt", "sls_due_dt").alias("ship_or_due"),
        F.nullif(F.col("sls_quantity"), F.lit(0)).alias("quantity_or_null"),
    )


def scalar_math(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Absolute value, integer product and truncating integer division on order-line measures."""
    raw = Layers(spark, source_dir, as_of).bronze("crm_sales_details")
    return raw.select(
        "sls_ord_num", "sls_prd_key", "sls_sales", "sls_quantity", "sls_price",
        F.abs(F.col("sls_price").cast("bigint")).alias("abs_price"),
        (F.col("sls_quantity").cast("bigint") * F.col("sls_price").cast("bigint")).alias("extended"),
        int_divide("sls_sales", "sls_quantity").alias("unit_amount"),
    )


def scalar_date(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Integer dates to dates, timestamps to dates, day shifts and elapsed seconds on product versions."""
    layers = Layers(spark, source_dir, as_of)
    raw = layers.bronze("crm_prd_info")
    return raw.select(
        "prd_id", "prd_key",
        F.col("prd_start_dt").cast("date").alias("start_date"),
        dateadd_days("prd_start_dt", -1).alias("day_before_start"),
        seconds_between("prd_start_dt", "prd_end_dt").alias("seconds_to_end"),
        parse_int_date(F.date_format("prd_start_dt", "yyyyMMdd").cast("int")).alias("start_via_int"),
    )
