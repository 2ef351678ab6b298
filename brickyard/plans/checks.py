"""Data-quality checks of the warehouse, as queries, and the report that counts them.

Each ``*_check`` function takes one :class:`~brickyard.plans.layers.Layers`, so the
report can run all checks over one shared set of layer DataFrames. The ``dq_*``
functions are the same checks as standalone queries over raw extracts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.functions.cleanse import fold_key, parse_int_date, repair_amount, repair_unit_price
from brickyard.operators.quality import (
    check_conformed_keys,
    check_date_order,
    check_date_range,
    check_int_date,
    check_join_fanout,
    check_non_negative,
    check_primary_key,
    check_references,
    completeness_profile,
    count_violations,
    invalid_int_date,
    long_text,
    measure_inconsistent,
    out_of_order,
    padded_values,
    violation_counts,
)
from brickyard.plans.common import DEFAULT_AS_OF, as_of_date
from brickyard.plans.layers import Layers
from brickyard.schemas import MAX_TEXT_LENGTH, SOURCE_TABLES

# Text columns whose padding is checked in the raw extracts.
PADDED_TEXT_COLUMNS = {
    "crm_cust_info": ["cst_firstname", "cst_lastname"],
    "crm_prd_info": ["prd_nm"],
    "crm_sales_details": ["sls_ord_num"],
    "erp_px_cat_g1v2": ["cat", "subcat", "maintenance"],
}

SALES_DATE_COLUMNS = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]

# Plausible birth dates start here.
OLDEST_BIRTH_DATE = dt.date(1926, 1, 1)


def customer_id_keys_check(layers: Layers) -> DataFrame:
    return check_primary_key(layers.bronze("crm_cust_info"), ["cst_id"]).select("cst_id", "row_count")


def product_id_keys_check(layers: Layers) -> DataFrame:
    return check_primary_key(layers.bronze("crm_prd_info"), ["prd_id"]).select("prd_id", "row_count")


def duplicate_sales_lines_check(layers: Layers) -> DataFrame:
    raw = layers.bronze("crm_sales_details")
    return raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def padded_text_check(layers: Layers) -> DataFrame:
    parts = [padded_values(layers.bronze(t), t, cols) for t, cols in PADDED_TEXT_COLUMNS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bad_costs_check(layers: Layers) -> DataFrame:
    return check_non_negative(layers.bronze("crm_prd_info"), "prd_cost").select("prd_id", "prd_key", "prd_cost")


def product_date_order_check(layers: Layers) -> DataFrame:
    return check_date_order(layers.silver("crm_prd_info"), ["prd_start_dt", "prd_end_dt"]) \
        .select("prd_id", "prd_key", "prd_start_dt", "prd_end_dt")


def sales_date_order_check(layers: Layers) -> DataFrame:
    sales = layers.silver("crm_sales_details")
    return check_date_order(sales, SALES_DATE_COLUMNS).drop("dwh_create_date")


def invalid_int_dates_check(layers: Layers) -> DataFrame:
    return check_int_date(layers.bronze("crm_sales_details"), SALES_DATE_COLUMNS)


def birthdate_range_check(layers: Layers) -> DataFrame:
    return check_date_range(layers.bronze("erp_cust_az12"), "bdate", OLDEST_BIRTH_DATE, as_of_date(layers.as_of))


def measure_consistency_check(layers: Layers) -> DataFrame:
    """Failing triples of both layers from one scan: raw values and their cleansed repair side by side."""
    cols = ["sls_sales", "sls_quantity", "sls_price"]
    raw = layers.bronze("crm_sales_details").select(*cols).distinct()  # far fewer than lines
    repaired = {"sls_sales": repair_amount(*cols), "sls_quantity": F.col("sls_quantity"),
                "sls_price": repair_unit_price(*cols)}
    both = raw.select(F.explode(F.array(
        F.struct(F.lit("bronze").alias("layer"), *[F.col(c).alias(c) for c in cols]),
        F.struct(F.lit("silver").alias("layer"), *[repaired[c].alias(c) for c in cols]))).alias("t")).select("t.*")
    return both.filter(measure_inconsistent(*cols)).distinct()


def sales_orphans_check(layers: Layers) -> DataFrame:
    sales = layers.silver("crm_sales_details").select("sls_ord_num", "sls_prd_key", "sls_cust_id")
    return check_references(sales, {"product": ("sls_prd_key", layers.silver("crm_prd_info"), "prd_key", True),
                                    "customer": ("sls_cust_id", layers.silver("crm_cust_info"), "cst_id", False)})


def unmatched_erp_ids_check(layers: Layers) -> DataFrame:
    customers = layers.silver("crm_cust_info")
    parts = []
    for source, table in (("demographics", "erp_cust_az12"), ("locations", "erp_loc_a101")):
        rows = check_conformed_keys(layers.silver(table), F.col("cid"), customers, "cst_key")
        parts.append(rows.select(F.lit(source).alias("source"), "cid"))
    return parts[0].unionByName(parts[1])


def unmatched_product_categories_check(layers: Layers) -> DataFrame:
    rows = check_conformed_keys(layers.silver("crm_prd_info"), F.col("cat_id"),
                                layers.silver("erp_px_cat_g1v2"), "id")
    return rows.select("prd_id", "cat_id", "prd_key")


def dimension_fanout_check(layers: Layers) -> DataFrame:
    star = layers.star
    customers = check_join_fanout(star.dim_customers, F.col("customer_id").cast("string"))
    products = check_join_fanout(star.dim_products, fold_key("product_number"))
    return customers.select(F.lit("customers").alias("dimension"), "business_key", "row_count").unionByName(
        products.select(F.lit("products").alias("dimension"), "business_key", "row_count"))


def fact_orphans_check(layers: Layers) -> DataFrame:
    """One pass over the fact: each row yields a 'customer' and/or a 'product' finding."""
    fact = layers.star.fact_sales
    cols = ["order_number", "order_date", "sales_amount", "quantity", "price"]
    kinds = F.array(F.when(F.col("customer_key").isNull(), F.lit("customer")),
                    F.when(F.col("product_key").isNull(), F.lit("product")))
    return fact.select(F.explode(kinds).alias("kind"), *cols).filter(F.col("kind").isNotNull())


def text_length_check(layers: Layers) -> DataFrame:
    parts = [long_text(layers.silver(t), t, MAX_TEXT_LENGTH) for t in SOURCE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_profile(layers: Layers, extra: dict[str, DataFrame] | None = None) -> DataFrame:
    tables = {t: layers.bronze(t) for t in SOURCE_TABLES}
    tables.update(extra or {})
    parts = [completeness_profile(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# The checks counted by the quality report whose findings aren't single rows of one table.
GROUPED_CHECKS = {
    "dq_customer_id_keys": customer_id_keys_check,
    "dq_product_id_keys": product_id_keys_check,
    "dq_padded_text": padded_text_check,
    "dq_birthdate_range": birthdate_range_check,
    "dq_measure_consistency": measure_consistency_check,
    "dq_sales_orphans": sales_orphans_check,
    "dq_unmatched_erp_ids": unmatched_erp_ids_check,
    "dq_unmatched_product_categories": unmatched_product_categories_check,
    "dq_dimension_fanout": dimension_fanout_check,
}

REPORT_CHECKS = [*GROUPED_CHECKS, "dq_bad_costs", "dq_sales_date_order", "dq_invalid_int_dates", "dq_product_date_order", "dq_fact_orphans"]


def report(layers: Layers) -> DataFrame:
    """One row per check with its violation count and pass flag; each table is scanned once for all checks of its single rows."""
    dates = [F.col(c) for c in SALES_DATE_COLUMNS]
    counts = [
        count_violations(layers.bronze("crm_prd_info"), {"dq_bad_costs": [F.col("prd_cost").isNull(), F.col("prd_cost") < 0]}),
        count_violations(layers.bronze("crm_sales_details"), {
            "dq_sales_date_order": [out_of_order(list(map(parse_int_date, dates)))], "dq_invalid_int_dates": list(map(invalid_int_date, dates))}),
        count_violations(layers.silver("crm_prd_info"), {"dq_product_date_order": [F.col("prd_end_dt") < F.col("prd_start_dt")]}),
        count_violations(layers.star.fact_sales, {"dq_fact_orphans": [F.col("customer_key").isNull(), F.col("product_key").isNull()]}),
    ]
    counts += [check(layers).agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check_name"), "violations")
               for name, check in GROUPED_CHECKS.items()]
    return violation_counts(REPORT_CHECKS, counts)


def dq_customer_id_keys(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customer ids that are NULL or repeated in the raw CRM customer extract, with row counts."""
    return customer_id_keys_check(Layers(spark, source_dir, as_of))


def dq_product_id_keys(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Product version ids that are NULL or repeated in the raw CRM product extract."""
    return product_id_keys_check(Layers(spark, source_dir, as_of))


def dq_duplicate_sales_lines(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Raw order lines delivered more than once, identical in every column (NULLs equal), with copies."""
    return duplicate_sales_lines_check(Layers(spark, source_dir, as_of))


def dq_padded_text(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Raw text values with leading or trailing spaces, per column, with row counts."""
    return padded_text_check(Layers(spark, source_dir, as_of))


def dq_bad_costs(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Raw product versions whose cost is negative or missing."""
    return bad_costs_check(Layers(spark, source_dir, as_of))


def dq_product_date_order(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cleansed product versions that end before they start."""
    return product_date_order_check(Layers(spark, source_dir, as_of))


def dq_sales_date_order(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cleansed order lines whose order, ship and due dates are out of order."""
    return sales_date_order_check(Layers(spark, source_dir, as_of))


def dq_invalid_int_dates(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Raw integer dates that are zero, negative, the wrong length or outside 1900-2050."""
    return invalid_int_dates_check(Layers(spark, source_dir, as_of))


def dq_birthdate_range(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct raw birth dates that are implausibly old or in the future."""
    return birthdate_range_check(Layers(spark, source_dir, as_of))


def dq_measure_consistency(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct amount, quantity and price triples breaking amount = quantity x price, per layer."""
    return measure_consistency_check(Layers(spark, source_dir, as_of))


def dq_sales_orphans(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cleansed order lines whose product or customer is unknown to silver."""
    return sales_orphans_check(Layers(spark, source_dir, as_of))


def dq_unmatched_erp_ids(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """ERP customer ids that match no CRM customer number after normalisation."""
    return unmatched_erp_ids_check(Layers(spark, source_dir, as_of, stage=True))


def dq_unmatched_product_categories(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cleansed product versions whose category id matches no ERP category."""
    return unmatched_product_categories_check(Layers(spark, source_dir, as_of))


def dq_dimension_fanout(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Business keys repeated in a dimension after its joins (they would duplicate facts)."""
    return dimension_fanout_check(Layers(spark, source_dir, as_of))


def dq_fact_orphans(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Fact rows that found no customer or no product."""
    return fact_orphans_check(Layers(spark, source_dir, as_of))


def dq_text_length(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Silver text values longer than the warehouse's text limit."""
    return text_length_check(Layers(spark, source_dir, as_of))


def dq_null_profile(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Completeness profile of every raw column, delivery feed lines included."""
    from brickyard.sources.extracts import read_feed_lines

    return null_profile(Layers(spark, source_dir, as_of), {"sales_feed_lines": read_feed_lines(spark, source_dir)})
