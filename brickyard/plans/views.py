"""The star schema as views over the stored silver tables, for reports that must never lag behind a load.

A dimension's surrogate keys number all its rows, which a plain window would do in a single task. The views count rows by a coarse and
a fine range of the sort order instead, and number only within a fine range.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.functions.cleanse import fold_key
from brickyard.plans.common import DEFAULT_AS_OF
from brickyard.plans.loads import bronze_load, silver_load, warehouse_table_definitions
from brickyard.session import scratch_path
from brickyard.sources.warehouse import Warehouse, publish_view

NAMESPACE = "gold_views"


@dataclass
class DimensionView:
    """A dimension's rows: a silver table, the tables that add to it, and what its columns are made of."""

    key: str
    table: str
    lookups: dict[str, tuple[str, str]]  # table: (its key, the key to match)
    columns: dict[str, str]
    order: list[str]
    ranges: tuple[str, str]  # coarse and fine ranges of the order
    only: str = "true"


DIMENSIONS = {
    "dim_customers": DimensionView(
        key="customer_key", table="crm_cust_info",
        lookups={"erp_cust_az12": ("cid", "cst_key"), "erp_loc_a101": ("cid", "cst_key")},
        columns={
            "customer_id": "cst_id", "customer_number": "cst_key", "first_name": "cst_firstname", "last_name": "cst_lastname",
            "country": "cntry", "marital_status": "cst_marital_status", "gender": "coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a')",
            "birthdate": "bdate", "create_date": "cst_create_date"},
        order=["customer_id"], ranges=("customer_id div 10000000", "customer_id div 10000")),
    "dim_products": DimensionView(
        key="product_key", table="crm_prd_info", lookups={"erp_px_cat_g1v2": ("id", "cat_id")},
        columns={
            "product_id": "prd_id", "product_number": "prd_key", "product_name": "prd_nm", "category_id": "cat_id", "category": "cat",
            "subcategory": "subcat", "maintenance": "maintenance", "cost": "prd_cost", "product_line": "prd_line", "start_date": "prd_start_dt"},
        order=["start_date", "product_number"], ranges=("start_date", "left(product_number, 8)"), only="prd_end_dt IS NULL"),
}

FACT_COLUMNS = {
    "order_number": "sls_ord_num", "product_key": "product_key", "customer_key": "customer_key", "order_date": "sls_order_dt",
    "shipping_date": "sls_ship_dt", "due_date": "sls_due_dt", "sales_amount": "sls_sales", "quantity": "sls_quantity", "price": "sls_price"}


def _folded(column: str) -> str:
    """A text key as it is compared: without trailing spaces, in upper case."""
    return f"upper(rtrim({column}))"


def _selected(columns: dict[str, str]) -> str:
    return ", ".join(f"{source} AS {name}" for name, source in columns.items())


def dimension_query(view: DimensionView) -> str:
    joins = " ".join(f"LEFT JOIN silver.{table} ON {_folded(f'{table}.{key}')} = {_folded(f'{view.table}.{own}')}"
                     for table, (key, own) in view.lookups.items())
    coarse, fine = view.ranges
    order = ", ".join([*view.order, *[c for c in view.columns if c not in view.order]])
    return f"""
WITH members AS (SELECT {_selected(view.columns)} FROM silver.{view.table} {joins} WHERE {view.only}),
fine AS (SELECT {coarse} AS coarse, {fine} AS fine, count(*) AS n FROM members GROUP BY ALL),
coarse AS (SELECT coarse, sum(sum(n)) OVER (ORDER BY coarse) - sum(n) AS earlier FROM fine GROUP BY coarse),
starts AS (SELECT fine.coarse, fine, earlier + sum(n) OVER (PARTITION BY fine.coarse ORDER BY fine) - n AS start
           FROM fine JOIN coarse ON fine.coarse <=> coarse.coarse)
SELECT start + row_number() OVER (PARTITION BY {coarse}, {fine} ORDER BY {order}) AS {view.key}, {", ".join(view.columns)}
FROM members JOIN starts ON {coarse} <=> starts.coarse AND {fine} <=> starts.fine"""


def fact_query() -> str:
    return f"""
SELECT {_selected(FACT_COLUMNS)} FROM silver.crm_sales_details
LEFT JOIN {NAMESPACE}.dim_products ON {_folded("product_number")} = {_folded("sls_prd_key")}
LEFT JOIN {NAMESPACE}.dim_customers ON customer_id = sls_cust_id"""


def define_gold_views(warehouse: Warehouse) -> None:
    """Define the three views over whatever silver tables are registered. Stored gold tables stay as they are."""
    for name, view in DIMENSIONS.items():
        publish_view(warehouse, NAMESPACE, name, dimension_query(view))
    publish_view(warehouse, NAMESPACE, "fact_sales", fact_query())


def gold_views(spark: SparkSession, source_dir: str, root: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Define the star as views over empty silver tables, load these, and list the views' columns with their number of business keys."""
    root = root or scratch_path(spark, "warehouse")
    warehouse_table_definitions(spark, source_dir, root)
    define_gold_views(Warehouse(spark, root))
    bronze_load(spark, source_dir, root, as_of)
    silver_load(spark, source_dir, root, as_of)
    rows = []
    for name, key in (("dim_customers", F.col("customer_id")), ("dim_products", fold_key("product_number")), ("fact_sales", F.col("order_number"))):
        view = spark.table(f"{NAMESPACE}.{name}")
        count = view.agg(F.count_distinct(key)).first()[0]
        rows += [(name, i, f.name, f.dataType.simpleString(), count) for i, f in enumerate(view.schema.fields, 1)]
    return spark.createDataFrame(rows, "view_name string, position int, column_name string, data_type string, key_count long")
