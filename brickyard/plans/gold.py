"""Gold layer: the star schema of two dimensions and one sales fact.

Dimensions are numbered with dense surrogate keys in a business order; the fact
replaces natural keys with those surrogate keys. String keys match ignoring
letter case and trailing spaces, as the source systems compare them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.functions.cleanse import prefer_source
from brickyard.operators.dimensional import assign_surrogate_key, lookup_surrogate_keys
from brickyard.operators.relational import current_versions, enrich_left
from brickyard.schemas import GOLD
from brickyard.session import staged


def customer_merge(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """CRM customers left-joined to ERP demographics and locations on the customer number."""
    return enrich_left(
        customers,
        [
            (demographics, "cst_key", "cid", {"gen": "_erp_gen", "bdate": "_erp_bdate"}),
            (locations, "cst_key", "cid", {"cntry": "_erp_cntry"}),
        ],
        fold_keys=True,
    )


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """The customer dimension without its surrogate key: CRM is the master for gender, ERP fills the gaps."""
    merged = customer_merge(customers, demographics, locations)
    return merged.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("_erp_cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_source("cst_gndr", "_erp_gen").alias("gender"),
        F.col("_erp_bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def build_dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension with dense surrogate keys."""
    # Sorting reads the rows twice, first to find where to cut them.
    rows = staged(customer_rows(customers, demographics, locations), "customer-rows")
    order = [F.col(c).asc_nulls_first() for c in rows.columns]
    keyed = assign_surrogate_key(rows, order, "customer_key")
    return keyed.select(*[F.col(f.name).cast(f.dataType) for f in GOLD["dim_customers"].fields])


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """The product dimension without its surrogate key: current versions with their category."""
    current = current_versions(products, "prd_end_dt")
    merged = enrich_left(
        current,
        [(categories, "cat_id", "id", {"cat": "_cat", "subcat": "_subcat", "maintenance": "_maint"})],
        fold_keys=True,
    )
    return merged.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("_cat").alias("category"),
        F.col("_subcat").alias("subcategory"),
        F.col("_maint").alias("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def build_dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension with dense surrogate keys."""
    rows = product_rows(products, categories)
    lead = ["start_date", "product_number"]
    order = [F.col(c).asc_nulls_first() for c in lead + [c for c in rows.columns if c not in lead]]
    keyed = assign_surrogate_key(rows, order, "product_key")
    return keyed.select(*[F.col(f.name).cast(f.dataType) for f in GOLD["dim_products"].fields])


def build_fact_sales(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame, lineage: Sequence[str] = ()) -> DataFrame:
    """Sales fact: order lines with product and customer surrogate keys, dates and measures, and columns that say where a line is from."""
    keyed = lookup_surrogate_keys(
        sales,
        [
            (dim_products, "sls_prd_key", "product_number", "product_key"),
            (dim_customers, "sls_cust_id", "customer_id", "customer_key"),
        ],
        fold_keys=[True, False],
    )
    return keyed.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *lineage,
    )


@dataclass
class Star:
    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame


def build_star(silver: dict[str, DataFrame]) -> Star:
    """All three gold tables from one set of silver tables."""
    customers = build_dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    products = build_dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    fact = build_fact_sales(silver["crm_sales_details"], products, customers)
    return Star(customers, products, fact)
