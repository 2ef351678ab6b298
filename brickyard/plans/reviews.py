"""Profiles, previews and look-ups for a person reviewing the cleansing rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.functions.cleanse import COUNTRY_ALIASES, fold_key, prefer_source, standardize_values
from brickyard.operators.dimensional import derive_validity
from brickyard.operators.quality import preview_mapping, preview_measure_repair as repair_preview, profile_domain
from brickyard.operators.quality import profile_source_conflicts
from brickyard.operators.relational import escape_like, filter_in, filter_like
from brickyard.plans.common import DEFAULT_AS_OF
from brickyard.plans.gold import customer_merge
from brickyard.plans.layers import Layers

# Coded columns whose value domains are reviewed, per table.
CODED_COLUMNS = {
    "crm_cust_info": ["cst_marital_status", "cst_gndr"],
    "crm_prd_info": ["prd_line"],
    "erp_cust_az12": ["gen"],
    "erp_loc_a101": ["cntry"],
    "erp_px_cat_g1v2": ["id", "cat", "subcat", "maintenance"],
}


def value_domains(layers: Layers) -> DataFrame:
    parts = []
    for layer in ("bronze", "silver"):
        for table, cols in CODED_COLUMNS.items():
            df = layers.bronze(table) if layer == "bronze" else layers.silver(table)
            parts.append(profile_domain(df, table, cols).select(F.lit(layer).alias("layer"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_value_domains(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct values (with row counts) of every coded column, before and after cleansing."""
    return value_domains(Layers(spark, source_dir, as_of))


def profile_gender_sources(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct (CRM gender, ERP gender, resolved gender) combinations of the customer merge."""
    layers = Layers(spark, source_dir, as_of)
    merged = customer_merge(layers.silver("crm_cust_info"), layers.silver("erp_cust_az12"),
                            layers.silver("erp_loc_a101"))
    return profile_source_conflicts(merged, {"crm_gender": "cst_gndr", "erp_gender": "_erp_gen"},
                                    prefer_source("cst_gndr", "_erp_gen"), "gender")


def preview_country_mapping(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct raw country values beside their standardised value."""
    raw = Layers(spark, source_dir, as_of).bronze("erp_loc_a101")
    return preview_mapping(raw, "cntry", standardize_values("cntry", COUNTRY_ALIASES), "cntry_raw", "cntry")


def preview_measure_repair(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct failing amount, quantity and price triples beside their repaired amount and price."""
    raw = Layers(spark, source_dir, as_of).bronze("crm_sales_details")
    return repair_preview(raw, "sls_sales", "sls_quantity", "sls_price")


def preview_product_validity(spark: SparkSession, source_dir: str, keys: Sequence[str] | None = None,
                             as_of=DEFAULT_AS_OF) -> DataFrame:
    """Source end dates beside the rebuilt ones, for all products or the given full product keys."""
    raw = Layers(spark, source_dir, as_of).bronze("crm_prd_info")
    if keys is not None:  # validity depends on versions of the same key only
        raw = filter_in(raw, "prd_key", keys, fold=True)
    derived = derive_validity(raw, [fold_key("prd_key")], "prd_start_dt", "derived_end_date", tie_break=["prd_id"])
    return derived.select(
        "prd_id", "prd_key",
        F.col("prd_start_dt").cast("date").alias("start_date"),
        F.col("prd_end_dt").cast("date").alias("source_end_date"),
        "derived_end_date",
    )


def find_customers_by_key(spark: SparkSession, source_dir: str, pattern: str = "00001",
                          prefix: bool = False, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Raw CRM customer records whose customer number contains (or starts with) ``pattern``, any case."""
    if not pattern:
        raise ValueError("pattern must be a non-empty text")
    raw = Layers(spark, source_dir, as_of).bronze("crm_cust_info")
    like = escape_like(pattern) + "%" if prefix else "%" + escape_like(pattern) + "%"
    return filter_like(raw, "cst_key", like, ignore_case=True)
