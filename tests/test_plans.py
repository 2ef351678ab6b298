"""Physical plans: no row-at-a-time Python, no single-partition exchange of table-sized data,
filters and column pruning reach the Parquet scans."""

import re

import pytest

from brickyard.plans import analytics, checks, feed, reviews
from brickyard.plans.layers import Layers

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")



def cleansed_products(spark, folder):
    return Layers(spark, folder).silver("crm_prd_info")


def fact(spark, folder):
    return Layers(spark, folder).star.fact_sales


def report(spark, folder):
    return checks.report(Layers(spark, folder, stage=True))


QUERIES = [
    cleansed_products, fact, report, checks.dq_sales_orphans, analytics.monthly_sales_summary,
    analytics.sales_by_country_category, analytics.customer_order_gaps, analytics.rfm_scores,
    analytics.top_customers_by_revenue, analytics.basket_product_pairs, feed.bronze_sales_from_feed,
]


def _executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_and_bounded_single_partition_exchanges(spark, sf_small, query):
    plan = _executed_plan(query(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES)
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only bounded inputs are gathered: one partial aggregate row per partition, per-slice
            # summaries (one row per slice), or a top-k candidate set.
            below = "\n".join(lines[i:i + 6])
            partial_global = "HashAggregate(keys=[]" in lines[i + 1] and "partial_" in lines[i + 1]
            assert partial_global or "_slice" in below or "rank" in below or "TakeOrderedAndProject" in below, below


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = _executed_plan(analytics.monthly_sales_summary(spark, sf_small))
    columns = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert "sls_prd_key" not in columns and "sls_due_dt" not in columns and "sls_order_dt" in columns


def test_null_key_filter_is_pushed_to_the_scan(spark, sf_small):
    plan = _executed_plan(analytics.customer_order_summary(spark, sf_small))
    assert "PushedFilters: [IsNotNull(sls_cust_id)]" in plan


def test_fact_lookups_do_not_shuffle_the_fact(spark, sf_small):
    plan = _executed_plan(fact(spark, sf_small))
    assert plan.count("BroadcastHashJoin") >= 2
    scan = [l for l in plan.splitlines() if "crm_sales_details.parquet" in l]
    assert scan


def test_validity_of_chosen_products_equals_that_of_all(spark, sf_small):
    every = reviews.preview_product_validity(spark, sf_small).collect()
    keys = {r.prd_key for r in every[:5]}
    folded = {key.rstrip().upper() for key in keys}
    chosen = reviews.preview_product_validity(spark, sf_small, keys=sorted(keys)).collect()
    assert sorted(map(repr, chosen)) == sorted(repr(r) for r in every if r.prd_key and r.prd_key.rstrip().upper() in folded)
