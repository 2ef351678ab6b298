"""Batch jobs over the daily sales delivery files: typed lines, quarantine and feed checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.functions.cleanse import parse_int_date
from brickyard.sources.extracts import read_feed_lines
from brickyard.sources.feed import classify_lines, loaded_lines, rejected_lines

DEFAULT_LATE_DAYS = 7


def bronze_sales_from_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid delivery-file lines parsed into typed order lines, with file name and line number."""
    return loaded_lines(classify_lines(read_feed_lines(spark, source_dir)))


def reject_sales_feed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery-file lines that cannot be loaded, as delivered, with the reason."""
    return rejected_lines(classify_lines(read_feed_lines(spark, source_dir)))


def file_summary(classified: DataFrame) -> DataFrame:
    """Per delivery file: arrival, line counts by outcome and the order-date range, from one aggregation."""
    order_date = parse_int_date("sls_order_dt")
    loaded = F.col("status") == "loaded"
    return classified.groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(loaded).alias("loaded_lines"),
        F.count_if(~F.col("status").isin("loaded", "header")).alias("rejected_lines"),
        F.min(F.when(loaded, order_date)).alias("min_order_date"),
        F.max(F.when(loaded, order_date)).alias("max_order_date"),
    )


def dq_feed_file_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery file: arrival, total, loaded and rejected lines, and the order dates it carried."""
    return file_summary(classify_lines(read_feed_lines(spark, source_dir)))


def late_lines(classified: DataFrame, late_days: int = DEFAULT_LATE_DAYS) -> DataFrame:
    """Loaded lines whose file arrived more than ``late_days`` after the line's order date."""
    rows = classified.filter(F.col("status") == "loaded").select(
        "file_name", "line_no", parse_int_date("sls_order_dt").alias("order_date"),
        F.col("arrived_at").cast("date").alias("arrival_date"))
    rows = rows.filter(F.col("order_date").isNotNull()).withColumn(
        "days_late", F.date_diff("arrival_date", "order_date").cast("int"))
    return rows.filter(F.col("days_late") > late_days)


def dq_feed_late_lines(spark: SparkSession, source_dir: str, late_days: int = DEFAULT_LATE_DAYS) -> DataFrame:
    """Delivered order lines that arrived long after their order date."""
    return late_lines(classify_lines(read_feed_lines(spark, source_dir)), late_days)
