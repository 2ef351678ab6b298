"""Reports that join the order lines with customers, products and credit notes, and the forecast of customer value."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.functions.cleanse import parse_int_date
from brickyard.operators.relational import distinct_counts, unmatched_rows
from brickyard.plans.analytics import order_key, product_number, revenue
from brickyard.plans.common import DEFAULT_AS_OF, as_of_date
from brickyard.plans.gold import product_rows
from brickyard.plans.layers import Layers
from brickyard.plans.loads import new_run_id
from brickyard.plans.silver import silver_table
from brickyard.session import checkpointed, scratch_path, staged
from brickyard.sources.extracts import read_extract
from brickyard.sources.warehouse import Warehouse, full_refresh

#: Orders that the average order value counts for, beside a customer's own orders.
PRIOR_ORDERS = 5


def customers_without_orders(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Registered customers without any order line, newest first, for a first-purchase campaign."""
    buyers = silver_table(spark, source_dir, "crm_sales_details", as_of).select(F.col("sls_cust_id").alias("cst_id")).distinct()
    found = unmatched_rows(silver_table(spark, source_dir, "crm_cust_info", as_of), buyers, "cst_id").select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cst_create_date").alias("create_date"),
    )
    return found.orderBy(F.col("create_date").desc_nulls_last(), "customer_id")


def product_return_rate(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of each product's order lines that a credit note reverses in quantity or amount.

    A note counts for all lines of its order and product, unless it is dated before the line's order. The notes of one
    order and product are first reduced to their latest date, so they never multiply lines.
    """
    notes = read_extract(spark, source_dir, "erp_credit_notes").filter("crn_quantity != 0 or crn_amount != 0")
    date = parse_int_date("crn_dt")
    notes = notes.groupBy(order_key("crn_ord_num").alias("order_key"), product_number("crn_prd_key").alias("product_number")).agg(
        F.max(date).alias("latest"), F.bool_or(date.isNull()).alias("undated"))
    lines = silver_table(spark, source_dir, "crm_sales_details", as_of).filter("sls_prd_key is not null").select(
        order_key().alias("order_key"), product_number().alias("product_number"), "sls_order_dt")
    reversed_ = F.col("undated") | (F.col("latest").isNotNull() & (F.col("sls_order_dt").isNull() | (F.col("latest") >= F.col("sls_order_dt"))))
    counts = lines.join(notes, ["order_key", "product_number"], "left").groupBy("product_number").agg(
        F.count(F.lit(1)).alias("line_count"), F.count_if(reversed_).alias("reversed_lines"))
    return counts.withColumn("return_rate", F.col("reversed_lines") / F.col("line_count"))


def report_products(spark: SparkSession, source_dir: str, root: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Lifetime sales of every product in the catalogue or the order lines, best sellers first.

    The report is stored as ``gold.report_products`` in the warehouse under ``root`` (a fresh one when not given).
    """
    silver = Layers(spark, source_dir, as_of).silver
    catalogue = product_rows(silver("crm_prd_info"), silver("erp_px_cat_g1v2"))
    catalogue = catalogue.groupBy(product_number("product_number").alias("product_number")).agg(
        F.max(F.struct("product_name", "category", "product_line")).alias("product"))
    lines = staged(silver("crm_sales_details").filter("sls_prd_key is not null").select(
        product_number().alias("product_number"), order_key().alias("order_key"), "sls_cust_id", "sls_order_dt", "sls_quantity", "sls_sales"), "product-lines")
    sales = lines.groupBy("product_number").agg(
        F.min("sls_order_dt").alias("first_order_date"),
        F.max("sls_order_dt").alias("last_order_date"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.col("sls_quantity").cast("bigint")).alias("units"),
        revenue().alias("revenue"),
    )
    for value, name in (("order_key", "order_count"), ("sls_cust_id", "customer_count")):
        sales = sales.join(distinct_counts(lines, "product_number", value, name), "product_number", "left")
    counts = ["order_count", "line_count", "customer_count", "units", "revenue"]
    report = catalogue.join(sales, "product_number", "full").filter("product_number is not null").select(
        "product_number", "product.*", "first_order_date", "last_order_date", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in counts])
    warehouse = Warehouse(spark, root or scratch_path(spark, "warehouse"))
    full_refresh(report, warehouse, "gold", "report_products", new_run_id(as_of))
    warehouse.register("gold", "report_products")
    return warehouse.read("gold", "report_products").orderBy(F.col("revenue").desc(), "product_number")


def customer_lifetime_value(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, history_days: int = 1095) -> DataFrame:
    """Orders and revenue to expect from every customer in the year from ``as_of``.

    Order counts of the last ``history_days`` are taken as Poisson draws from rates that differ between customers, so each
    customer's count is pulled towards the average by the share of the spread that chance explains. A customer's
    order value is pulled towards the average value in the same way, less so the more orders they made.
    """
    today = as_of_date(as_of)
    recent = F.col("sls_order_dt") >= F.lit(today - dt.timedelta(days=history_days))
    lines = silver_table(spark, source_dir, "crm_sales_details", as_of).filter((F.col("sls_order_dt") < F.lit(today)) & F.col("sls_cust_id").isNotNull())
    customers = checkpointed(lines.groupBy(F.col("sls_cust_id").alias("customer_id")).agg(
        F.count_distinct(F.when(recent, order_key())).alias("orders"),
        F.coalesce(F.sum(F.when(recent, F.col("sls_sales").cast("double"))), F.lit(0.0)).alias("revenue"),
        F.min(F.when(recent, F.col("sls_order_dt"))).alias("first_date"),
    ))
    total = customers.agg(F.avg("orders").alias("mean"), F.var_pop("orders").alias("spread"), F.sum("orders").alias("orders"),
                          F.sum("revenue").alias("revenue"), F.min("first_date").alias("first_date")).first()
    mean, spread = total["mean"] or 0.0, total["spread"] or 0.0
    own = max(spread - mean, 0.0) / spread if spread else 0.0
    years = max((today - (total["first_date"] or today)).days, 1) / 365
    value = max(total["revenue"] or 0.0, 0.0) / (total["orders"] or 1)
    orders = (F.lit(mean) + own * (F.col("orders") - mean)) / years
    order_value = (F.greatest("revenue", F.lit(0.0)) + PRIOR_ORDERS * value) / (F.col("orders") + PRIOR_ORDERS)
    return customers.select("customer_id", orders.alias("expected_orders"), order_value.alias("expected_order_value"),
                            (orders * order_value).alias("expected_revenue"))
