"""Declared schemas of the warehouse tables.

Bronze tables keep the column names and types of the raw extracts. Silver tables
narrow timestamps to dates where the business meaning is a date, add the derived
``cat_id`` to products, and end with the ``dwh_create_date`` load timestamp. Gold
tables hold business names and surrogate keys.
"""

from __future__ import annotations

from pyspark.sql import types as T

SOURCE_TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)

GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")

# Longest text the typed warehouse columns accept, in characters.
MAX_TEXT_LENGTH = 50

LOAD_TIME_COLUMN = "dwh_create_date"


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
}


def schema_of(spec: str) -> T.StructType:
    """Nullable columns from ``"name type, name type, ..."`` (no session needed at import time)."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


BRONZE = {
    "crm_cust_info": schema_of(
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date timestamp_ntz"
    ),
    "crm_prd_info": schema_of(
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz"
    ),
    "crm_sales_details": schema_of(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
        "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
    ),
    "erp_cust_az12": schema_of("cid string, bdate date, gen string"),
    "erp_loc_a101": schema_of("cid string, cntry string"),
    "erp_px_cat_g1v2": schema_of("id string, cat string, subcat string, maintenance string"),
}

SILVER = {
    "crm_cust_info": schema_of(
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date, "
        "dwh_create_date timestamp_ntz"
    ),
    "crm_prd_info": schema_of(
        "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, "
        "prd_line string, prd_start_dt date, prd_end_dt date, dwh_create_date timestamp_ntz"
    ),
    "crm_sales_details": schema_of(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
        "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, "
        "dwh_create_date timestamp_ntz"
    ),
    "erp_cust_az12": schema_of("cid string, bdate date, gen string, dwh_create_date timestamp_ntz"),
    "erp_loc_a101": schema_of("cid string, cntry string, dwh_create_date timestamp_ntz"),
    "erp_px_cat_g1v2": schema_of(
        "id string, cat string, subcat string, maintenance string, dwh_create_date timestamp_ntz"
    ),
}

GOLD = {
    "dim_customers": schema_of(
        "customer_key bigint, customer_id bigint, customer_number string, first_name string, "
        "last_name string, country string, marital_status string, gender string, "
        "birthdate date, create_date date"
    ),
    "dim_products": schema_of(
        "product_key bigint, product_id bigint, product_number string, product_name string, "
        "category_id string, category string, subcategory string, maintenance string, "
        "cost int, product_line string, start_date date"
    ),
    "fact_sales": schema_of(
        "order_number string, product_key bigint, customer_key bigint, order_date date, "
        "shipping_date date, due_date date, sales_amount int, quantity int, price int"
    ),
}

FEED_LINES = schema_of("file_name string, line_no bigint, arrived_at timestamp_ntz, line string")
