"""Surrogate keys of customers that stay the same across refreshes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.operators.ordering import dense_row_numbers
from brickyard.operators.relational import unmatched_rows
from brickyard.plans.common import DEFAULT_AS_OF, bronze, ntz_literal
from brickyard.plans.loads import new_run_id
from brickyard.session import scratch_path
from brickyard.sources.warehouse import Warehouse, full_refresh


def refresh_customer_keys(customers: DataFrame, warehouse: Warehouse, run_id: str) -> DataFrame:
    """Give keys to the customers that have none yet, and return the stored table ``gold.customer_keys``.

    Keys already given never change, also those of customers that are missing from ``customers``. New customers are
    numbered without gaps after the highest key, in ascending ``cst_id``. ``refresh_no`` is the refresh that gave the
    key, counted from 1.
    """
    ids = customers.select(F.col("cst_id").alias("customer_id")).filter("customer_id is not null").distinct()
    refresh_no = warehouse.commits().filter("layer = 'gold' and table_name = 'customer_keys'").count() + 1
    known = warehouse.read("gold", "customer_keys") if refresh_no > 1 else None
    last_key = known.agg(F.max("customer_key")).first()[0] or 0 if known else 0
    added = dense_row_numbers(unmatched_rows(ids, known, "customer_id") if known else ids, ["customer_id"], "customer_key").select(
        "customer_id", (F.col("customer_key") + last_key).cast("bigint").alias("customer_key"), F.lit(refresh_no).alias("refresh_no"))
    full_refresh(known.union(added) if known else added, warehouse, "gold", "customer_keys", run_id)
    warehouse.register("gold", "customer_keys")
    return warehouse.read("gold", "customer_keys")


def stable_customer_keys(spark: SparkSession, source_dir: str, root: str | None = None,
                         first_load=dt.datetime(2026, 1, 1), as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customer keys after two refreshes: one of the records created before ``first_load``, then one of all records."""
    warehouse = Warehouse(spark, root or scratch_path(spark, "warehouse"))
    records = bronze(spark, source_dir, "crm_cust_info")
    refresh_customer_keys(records.filter(F.col("cst_create_date") < ntz_literal(first_load)), warehouse, new_run_id(as_of))
    return refresh_customer_keys(records, warehouse, new_run_id(as_of))
