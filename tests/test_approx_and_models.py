"""Approximate queries against exact brute force, sampling bounds, and held-out model accuracy."""

import datetime as dt
import math
import os
import random

from pyspark.sql import functions as F

from brickyard.plans import approx, models
from brickyard.plans.layers import Layers


def test_distinct_customers_within_bounds(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = {r.month: r.customers for r in approx.approx_distinct_customers_by_month(spark, d).collect()}
    sales = Layers(spark, d).silver("crm_sales_details").filter("sls_order_dt is not null and sls_cust_id is not null")
    exact = {r.month: r.n for r in sales.groupBy(F.trunc("sls_order_dt", "month").alias("month"))
             .agg(F.count_distinct("sls_cust_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        if n < 100:
            assert got[month] == n
        else:
            assert abs(got[month] - n) <= 0.05 * n


def test_price_quantiles_within_rank_tolerance(spark, sf_small):
    got = approx.approx_price_quantiles(spark, sf_small).collect()
    sales = Layers(spark, sf_small).silver("crm_sales_details").filter("sls_order_dt is not null and sls_price is not null")
    by_year = {}
    for r in sales.select(F.year("sls_order_dt").alias("y"), "sls_price").collect():
        by_year.setdefault(r.y, []).append(r.sls_price)
    for r in got:
        prices = sorted(by_year[r.order_year])
        n = len(prices)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, p in enumerate(prices) if p == v]
            assert ranks, (r.order_year, q, v)
            lo, hi = q * n - 0.01 * n, q * n + 0.01 * n
            assert ranks[0] <= math.ceil(hi) and ranks[-1] >= math.floor(lo)


def test_heavy_hitters_exact_enough(spark, sf_small):
    got = {r.product_number: r.est_lines for r in approx.heavy_hitter_products(spark, sf_small).collect()}
    raw = Layers(spark, sf_small).bronze("crm_sales_details").filter("sls_prd_key is not null")
    total = raw.count()
    counts = {r.p: r.n for r in raw.groupBy(F.upper(F.trim("sls_prd_key")).alias("p"))
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    for p, n in counts.items():
        if n >= 0.01 * total:
            assert p in got and abs(got[p] - n) <= 0.001 * total
        if n < 0.009 * total:
            assert p not in got


def test_sample_is_reproducible_and_sized(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    a = approx.sample_sales_by_year(spark, d, seed=3)
    before = sorted(map(tuple, a.collect()), key=repr)
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")  # the same rows from more tasks
        assert sorted(map(tuple, approx.sample_sales_by_year(spark, d, seed=3).collect()), key=repr) == before
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    sales = Layers(spark, d).silver("crm_sales_details")
    sizes = {r.y: r.n for r in sales.groupBy(F.year("sls_order_dt").alias("y")).count()
             .withColumnRenamed("count", "n").collect()}
    got = {r.y: r.n for r in a.groupBy(F.year("sls_order_dt").alias("y")).count()
           .withColumnRenamed("count", "n").collect()}
    for y, n in sizes.items():
        k = got.get(y, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def test_gender_model_held_out_accuracy(spark, data_root):
    assert models.gender_holdout_accuracy(spark, os.path.join(data_root, "sf0.01")) >= 0.9


def test_product_line_model_held_out_accuracy(spark, data_root):
    assert models.product_line_holdout_accuracy(spark, os.path.join(data_root, "sf0.01")) >= 0.85


def test_model_outputs_are_well_formed(spark, sf_small):
    imputed = models.impute_gender_from_first_name(spark, sf_small).collect()
    assert all(r.predicted_gender in ("Female", "Male") and 0.5 <= r.probability <= 1.0 for r in imputed)
    segments = models.kmeans_customer_segments(spark, sf_small, k=4)
    assert {r.segment for r in segments.select("segment").distinct().collect()} <= {0, 1, 2, 3}
    churn = models.customer_churn_scores(spark, sf_small).collect()
    assert churn and all(0.0 <= r.churn_probability <= 1.0 for r in churn)
    forecast = models.forecast_monthly_revenue(spark, sf_small, horizon=3).collect()
    assert forecast and all(r.forecast_revenue >= 0 for r in forecast)


def test_churn_model_beats_chance_on_a_later_period(spark, data_root):
    assert models.churn_backtest_auc(spark, os.path.join(data_root, "sf0.01")) >= 0.65


def test_late_shipment_model_ranks_held_out_orders(spark):
    # Made up: half of the lines of every fourth product ship late, and a twentieth of all others. The second set has no pattern.
    draw, ordered = random.Random(5), dt.date(2024, 1, 1)

    def lines(share):
        for i in range(6000):
            product = draw.randrange(20)
            shipped = ordered + dt.timedelta(days=9 if draw.random() < share(product) else 3)
            yield f"SO{i}", f"PN-{product}", draw.randrange(900), ordered, shipped, ordered + dt.timedelta(days=5), 1, 10

    schema = "sls_ord_num string, sls_prd_key string, sls_cust_id int, sls_order_dt date, sls_ship_dt date, sls_due_dt date, " \
             "sls_quantity int, sls_price int"
    assert models.late_shipment_holdout_auc(spark.createDataFrame(list(lines(lambda p: 0.05 if p % 4 else 0.5)), schema)) >= 0.75
    assert abs(models.late_shipment_holdout_auc(spark.createDataFrame(list(lines(lambda p: 0.2)), schema)) - 0.5) <= 0.1


def test_forecast_finds_trend_and_seasons(spark):
    # Made up: 100 a month more each month, and 5000 more every December; the second category sold in one month only.
    def amount(i):
        return 1000.0 + 100 * i + 5000 * (i % 12 == 11)

    rows = [("bikes", dt.date(2020 + i // 12, i % 12 + 1, 1), amount(i)) for i in range(60)]
    monthly = spark.createDataFrame([*rows, ("bells", dt.date(2024, 1, 1), 60.0)], "category string, month date, revenue double")
    got = {(r.category, r.month): r for r in models.forecast_revenue(monthly, dt.date(2023, 12, 1), 12).collect()}
    assert len(got) == 12  # nothing is known of the second category by then
    for category, month, revenue in rows[48:]:
        assert abs(got[category, month].forecast_revenue - revenue) <= 0.2 * revenue
    later = {r.month: r for r in models.forecast_revenue(monthly, dt.date(2024, 6, 1), 2).collect() if r.category == "bells"}
    assert [r.history_months for r in later.values()] == [6, 6]  # months without sales belong to the history


def test_forecast_is_close_to_held_back_months(spark, data_root):
    monthly = models.monthly_category_revenue(spark, os.path.join(data_root, "sf0.01"))
    revenue = {(r.category, r.month): r.revenue for r in monthly.collect()}
    last = max(month for _, month in revenue)
    end = (last.replace(day=1) - dt.timedelta(days=170)).replace(day=1)
    error = naive = 0.0
    for r in models.forecast_revenue(monthly, end, 5).collect():
        actual = revenue.get((r.category, r.month), 0.0)
        error += abs(r.forecast_revenue - actual)
        naive += abs(revenue.get((r.category, r.month.replace(year=r.month.year - 1)), 0.0) - actual)
    assert 0 < error < naive


def test_segments_are_separated(spark, data_root):
    assert models.segment_silhouette(spark, os.path.join(data_root, "sf0.01")) >= 0.3


def test_models_run_after_a_warehouse_load_in_the_same_session(spark, sf_small, tmp_path):
    from brickyard.plans import loads

    loads.bronze_load(spark, sf_small, root=str(tmp_path / "wh"))
    assert models.customer_churn_scores(spark, sf_small).count() > 0
    assert models.late_shipment_risk(spark, sf_small).filter("late_risk between 0 and 1").count() > 0
