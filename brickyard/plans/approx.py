"""Approximate dashboards and sampling over the order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.functions.cleanse import parse_int_date
from brickyard.operators.sketches import (
    approx_distinct_by_group,
    approx_quantiles_by_group,
    frequent_items,
    stratified_sample,
)
from brickyard.plans.analytics import month_start, product_number
from brickyard.plans.common import DEFAULT_AS_OF
from brickyard.plans.layers import Layers

DEFAULT_SAMPLE_FRACTION = 0.01
DEFAULT_SAMPLE_SEED = 42
HEAVY_HITTER_SHARE = 0.01


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Estimated distinct buying customers per order month (within 5%, exact for small months)."""
    sales = Layers(spark, source_dir, as_of).silver("crm_sales_details")
    lines = sales.filter(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull()).select(
        month_start("sls_order_dt").alias("month"), "sls_cust_id")
    return approx_distinct_by_group(lines, ["month"], "sls_cust_id", "customers")


def approx_price_quantiles(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Approximate median, 90th and 99th percentile unit price per order year, with exact line counts."""
    sales = Layers(spark, source_dir, as_of).silver("crm_sales_details")
    lines = sales.filter(F.col("sls_order_dt").isNotNull() & F.col("sls_price").isNotNull()).select(
        F.year("sls_order_dt").cast("int").alias("order_year"), "sls_price")
    return approx_quantiles_by_group(lines, ["order_year"], "sls_price", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def heavy_hitter_products(spark: SparkSession, source_dir: str, min_share: float = HEAVY_HITTER_SHARE,
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    """Products on at least ``min_share`` of all raw order lines, with line counts and shares."""
    raw = Layers(spark, source_dir, as_of).bronze("crm_sales_details").filter(F.col("sls_prd_key").isNotNull())
    hits = frequent_items(raw, product_number(), min_share, "product_number", "est_lines")
    return hits.select("product_number", F.col("est_lines").cast("bigint"), "share")


def sample_sales_by_year(spark: SparkSession, source_dir: str, fraction: float = DEFAULT_SAMPLE_FRACTION,
                         seed: int = DEFAULT_SAMPLE_SEED, as_of=DEFAULT_AS_OF) -> DataFrame:
    """A reproducible random sample of cleansed order lines, each order year sampled at ``fraction``."""
    raw = Layers(spark, source_dir, as_of).bronze("crm_sales_details")
    # Cleansing works row by row, so the raw rows can be sampled, which know their place in the files.
    place = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    sampled = stratified_sample(raw, F.year(parse_int_date("sls_order_dt")), fraction, seed, place)
    sales = Layers(spark, source_dir, as_of, bronze_tables={"crm_sales_details": sampled}).silver("crm_sales_details")
    return sales.drop("dwh_create_date")
