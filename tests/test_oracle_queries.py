"""Every deterministic query against independently written expected-result SQL, on two data sets:
the smallest scale and a copy with NULLs, repeated rows and repeated keys."""

import os

import pytest

from brickyard.plans import analytics, checks, feed, loads, reviews, scalars
from brickyard.plans import (analytics_sql, checks_sql, feed_sql, loads_sql, reviews_sql, scalars_sql)
from tests.oracle import assert_same_rows

CASES = {
    "bronze_load": (loads.bronze_load, loads_sql.BRONZE_LOAD_SQL),
    "dq_customer_id_keys": (checks.dq_customer_id_keys, checks_sql.DQ_CUSTOMER_ID_KEYS_SQL),
    "dq_product_id_keys": (checks.dq_product_id_keys, checks_sql.DQ_PRODUCT_ID_KEYS_SQL),
    "dq_duplicate_sales_lines": (checks.dq_duplicate_sales_lines, checks_sql.DQ_DUPLICATE_SALES_LINES_SQL),
    "dq_padded_text": (checks.dq_padded_text, checks_sql.DQ_PADDED_TEXT_SQL),
    "dq_bad_costs": (checks.dq_bad_costs, checks_sql.DQ_BAD_COSTS_SQL),
    "dq_product_date_order": (checks.dq_product_date_order, checks_sql.DQ_PRODUCT_DATE_ORDER_SQL),
    "dq_sales_date_order": (checks.dq_sales_date_order, checks_sql.DQ_SALES_DATE_ORDER_SQL),
    "dq_invalid_int_dates": (checks.dq_invalid_int_dates, checks_sql.DQ_INVALID_INT_DATES_SQL),
    "dq_birthdate_range": (checks.dq_birthdate_range, checks_sql.DQ_BIRTHDATE_RANGE_SQL),
    "dq_measure_consistency": (checks.dq_measure_consistency, checks_sql.DQ_MEASURE_CONSISTENCY_SQL),
    "dq_sales_orphans": (checks.dq_sales_orphans, checks_sql.DQ_SALES_ORPHANS_SQL),
    "dq_unmatched_erp_ids": (checks.dq_unmatched_erp_ids, checks_sql.DQ_UNMATCHED_ERP_IDS_SQL),
    "dq_unmatched_product_categories": (checks.dq_unmatched_product_categories,
                                        checks_sql.DQ_UNMATCHED_PRODUCT_CATEGORIES_SQL),
    "dq_text_length": (checks.dq_text_length, checks_sql.DQ_TEXT_LENGTH_SQL),
    "dq_null_profile": (checks.dq_null_profile, checks_sql.DQ_NULL_PROFILE_SQL),
    "monthly_sales_summary": (analytics.monthly_sales_summary, analytics_sql.MONTHLY_SALES_SUMMARY_SQL),
    "top_products_by_year": (analytics.top_products_by_year, analytics_sql.TOP_PRODUCTS_BY_YEAR_SQL),
    "top_customers_by_revenue": (analytics.top_customers_by_revenue, analytics_sql.TOP_CUSTOMERS_BY_REVENUE_SQL),
    "customer_order_summary": (analytics.customer_order_summary, analytics_sql.CUSTOMER_ORDER_SUMMARY_SQL),
    "rfm_scores": (analytics.rfm_scores, analytics_sql.RFM_SCORES_SQL),
    "cohort_retention": (analytics.cohort_retention, analytics_sql.COHORT_RETENTION_SQL),
    "new_vs_returning_customers": (analytics.new_vs_returning_customers,
                                   analytics_sql.NEW_VS_RETURNING_CUSTOMERS_SQL),
    "basket_product_pairs": (analytics.basket_product_pairs, analytics_sql.BASKET_PRODUCT_PAIRS_SQL),
    "fulfilment_lead_times": (analytics.fulfilment_lead_times, analytics_sql.FULFILMENT_LEAD_TIMES_SQL),
    "product_cost_changes": (analytics.product_cost_changes, analytics_sql.PRODUCT_COST_CHANGES_SQL),
    "customer_order_gaps": (analytics.customer_order_gaps, analytics_sql.CUSTOMER_ORDER_GAPS_SQL),
    "running_customer_revenue": (analytics.running_customer_revenue, analytics_sql.RUNNING_CUSTOMER_REVENUE_SQL),
    "fact_sales_point_in_time": (analytics.fact_sales_point_in_time, analytics_sql.FACT_SALES_POINT_IN_TIME_SQL),
    "profile_value_domains": (reviews.profile_value_domains, reviews_sql.PROFILE_VALUE_DOMAINS_SQL),
    "preview_product_validity": (reviews.preview_product_validity, reviews_sql.PREVIEW_PRODUCT_VALIDITY_SQL),
    "find_customers_by_key": (reviews.find_customers_by_key, reviews_sql.FIND_CUSTOMERS_BY_KEY_SQL),
    "scalar_string": (scalars.scalar_string, scalars_sql.SCALAR_STRING_SQL),
    "scalar_conditional": (scalars.scalar_conditional, scalars_sql.SCALAR_CONDITIONAL_SQL),
    "scalar_math": (scalars.scalar_math, scalars_sql.SCALAR_MATH_SQL),
    "scalar_date": (scalars.scalar_date, scalars_sql.SCALAR_DATE_SQL),
    "bronze_sales_from_feed": (feed.bronze_sales_from_feed, feed_sql.BRONZE_SALES_FROM_FEED_SQL),
    "reject_sales_feed_lines": (feed.reject_sales_feed_lines, feed_sql.REJECT_SALES_FEED_LINES_SQL),
    "dq_feed_file_summary": (feed.dq_feed_file_summary, feed_sql.DQ_FEED_FILE_SUMMARY_SQL),
    "dq_feed_late_lines": (feed.dq_feed_late_lines, feed_sql.DQ_FEED_LATE_LINES_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_expected_sql(spark, data_root, dataset, name):
    func, sql = CASES[name]
    data_dir = os.path.join(data_root, dataset)
    assert_same_rows(func(spark, data_dir), data_dir, sql)
