"""Sales analytics over the cleansed order lines and the star schema.

Aggregations are partial (map-side) hash aggregates, so a product on a tenth of
all lines is reduced before any shuffle. Orders are counted by their normalised
order number (surrounding spaces removed, upper-cased), because the same order
arrives with different padding and case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brickyard.functions.cleanse import fold_key
from brickyard.operators.dimensional import lookup_surrogate_keys
from brickyard.operators.ordering import count_beyond, key_sequence
from brickyard.operators.relational import broadcast_if_small
from brickyard.plans.common import DEFAULT_AS_OF, as_of_date
from brickyard.plans.gold import customer_rows, product_rows
from brickyard.plans.layers import Layers
from brickyard.plans.silver import cleanse_sales
from brickyard.session import checkpointed


def order_key(c: str = "sls_ord_num") -> Column:
    """Normalised order number: surrounding spaces removed, upper-cased."""
    return F.upper(F.trim(F.col(c)))


def product_number(c: str = "sls_prd_key") -> Column:
    """Normalised product number: surrounding spaces removed, upper-cased."""
    return F.upper(F.trim(F.col(c)))


def revenue(c: str = "sls_sales") -> Column:
    """Sum of amounts as bigint, NULLs ignored, 0 when there is none."""
    return F.coalesce(F.sum(F.col(c).cast("bigint")), F.lit(0)).cast("bigint")


def month_start(c: str) -> Column:
    return F.trunc(F.col(c), "month")


def _sales(spark: SparkSession, source_dir: str, as_of) -> DataFrame:
    return Layers(spark, source_dir, as_of).silver("crm_sales_details")


def monthly_sales_summary(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Orders, lines, units, revenue and distinct customers per order month."""
    lines = Layers(spark, source_dir, as_of).bronze("crm_sales_details")
    sales = cleanse_sales(lines, dates_and_measures=["sls_order_dt", "sls_quantity", "sls_sales"]).filter(F.col("sls_order_dt").isNotNull())
    return sales.groupBy(month_start("sls_order_dt").alias("month")).agg(
        F.count_distinct(order_key()).alias("order_count"),
        F.count(F.lit(1)).alias("line_count"),
        F.coalesce(F.sum(F.col("sls_quantity").cast("bigint")), F.lit(0)).alias("units"),
        revenue().alias("revenue"),
        F.count_distinct("sls_cust_id").alias("customer_count"),
    )


def _star_lines(layers: Layers) -> DataFrame:
    """Fact lines with the customer's country and birth date and the product's category.

    The narrow dimension projections are broadcast when their counted size allows,
    so the fact is read once and never shuffled for these lookups.
    """
    star = layers.star
    customers = broadcast_if_small(star.dim_customers.select("customer_key", "country", "birthdate"))
    products = broadcast_if_small(star.dim_products.select("product_key", "category"))
    return star.fact_sales.join(customers, "customer_key", "left").join(products, "product_key", "left")


def sales_by_country_category(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Lines, units and revenue per (country, category), per country, and in total (a rollup).

    The order lines meet the rows of both dimensions by their natural keys, so no surrogate keys are numbered.
    """
    silver = Layers(spark, source_dir, as_of).silver
    customers = customer_rows(silver("crm_cust_info"), silver("erp_cust_az12"), silver("erp_loc_a101"))
    products = product_rows(silver("crm_prd_info"), silver("erp_px_cat_g1v2"))
    lines = lookup_surrogate_keys(silver("crm_sales_details"), [
        (products, "sls_prd_key", "product_number", "category"), (customers, "sls_cust_id", "customer_id", "country")],
        fold_keys=[True, False])
    rolled = lines.rollup("country", "category").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.col("sls_quantity").cast("bigint")).alias("units"),
        revenue().alias("revenue"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "country_category").when(F.col("_gid") == 1, "country").otherwise("total")
    return rolled.select(level.alias("level"), "country", "category", "line_count", "units", "revenue")


def top_products_by_year(spark: SparkSession, source_dir: str, top: int = 10, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The best-selling product numbers by revenue per order year, ties at the boundary kept."""
    sales = _sales(spark, source_dir, as_of).filter(
        F.col("sls_order_dt").isNotNull() & F.col("sls_prd_key").isNotNull())
    per_product = sales.groupBy(F.year("sls_order_dt").alias("order_year"),
                                product_number().alias("product_number")).agg(
        revenue().alias("revenue"), F.sum(F.col("sls_quantity").cast("bigint")).alias("units"))
    # rank() with a filter is planned with a per-partition group limit before the shuffle.
    ranked = per_product.withColumn(
        "rank", F.rank().over(Window.partitionBy("order_year").orderBy(F.col("revenue").desc())))
    return ranked.filter(F.col("rank") <= top).select(
        F.col("order_year").cast("int"), "product_number", "revenue", "units", F.col("rank").cast("int"))


def _customer_totals(sales: DataFrame) -> DataFrame:
    return sales.filter(F.col("sls_cust_id").isNotNull()).groupBy(
        F.col("sls_cust_id").alias("customer_id")).agg(
        revenue().alias("revenue"), F.count_distinct(order_key()).alias("order_count"))


def top_customers_by_revenue(spark: SparkSession, source_dir: str, top: int = 100,
                             as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers ranked by lifetime revenue, the top ``top`` ranks with all ties."""
    totals = checkpointed(_customer_totals(_sales(spark, source_dir, as_of)))
    # Ranks are counted over distinct revenues, at most ``top`` of them, so customers with equal revenue never meet in one task.
    best = totals.groupBy("revenue").agg(F.count(F.lit(1)).alias("_n")).orderBy(F.col("revenue").desc()).limit(top)
    above = Window.orderBy(F.col("revenue").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = best.select("revenue", (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias("rank"))
    return totals.join(F.broadcast(ranks.filter(F.col("rank") <= top)), "revenue").select(
        "customer_id", "revenue", "order_count", "rank")


def customer_order_summary(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Lifetime purchase summary per customer."""
    sales = _sales(spark, source_dir, as_of).filter(F.col("sls_cust_id").isNotNull())
    out = sales.groupBy(F.col("sls_cust_id").alias("customer_id")).agg(
        F.min("sls_order_dt").alias("first_order_date"),
        F.max("sls_order_dt").alias("last_order_date"),
        F.count_distinct(order_key()).alias("order_count"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.col("sls_quantity").cast("bigint")).alias("units"),
        revenue().alias("revenue"),
    )
    return out.withColumn("avg_order_value",
                          F.try_divide(F.col("revenue").cast("double"), F.col("order_count").cast("double")))


def _score(below: str, n: Column) -> Column:
    return (F.lit(1) + F.floor(F.lit(5) * F.col(below) / n)).cast("int")


def rfm_scores(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 per customer (5 = most recent, frequent, valuable).

    A score counts the customers with a strictly worse value, so equal values get
    equal scores. Counts come from ranking the distinct values with range slices,
    not from one global sort.
    """
    sales = _sales(spark, source_dir, as_of).filter(F.col("sls_cust_id").isNotNull())
    per_customer = sales.groupBy(F.col("sls_cust_id").alias("customer_id")).agg(
        F.max("sls_order_dt").alias("_last"),
        F.count_distinct(order_key()).alias("frequency"),
        revenue().alias("monetary"),
    ).filter(F.col("_last").isNotNull())
    per_customer = checkpointed(per_customer.withColumn(
        "recency_days", F.date_diff(F.lit(as_of_date(as_of)), F.col("_last")).cast("int")).drop("_last"))
    n = per_customer.select(F.count(F.lit(1))).scalar()
    scored = count_beyond(per_customer, "recency_days", "_r", larger=True)
    scored = count_beyond(scored, "frequency", "_f")
    scored = count_beyond(scored, "monetary", "_m")
    return scored.select(
        "customer_id", "recency_days", "frequency", "monetary",
        _score("_r", n).alias("r_score"), _score("_f", n).alias("f_score"), _score("_m", n).alias("m_score"))


def _dated_customer_lines(spark: SparkSession, source_dir: str, as_of) -> DataFrame:
    return _sales(spark, source_dir, as_of).filter(
        F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())


def _customer_months(spark: SparkSession, source_dir: str, as_of) -> DataFrame:
    """One row per customer and active order month, with the customer's first month, in one pass.

    Each customer's set of active months is bounded by the calendar span of the
    data (not by its number of lines) and is merged map-side, so a customer with a
    large share of all lines costs no more than any other.
    """
    lines = _dated_customer_lines(spark, source_dir, as_of)
    per_customer = lines.groupBy("sls_cust_id").agg(
        F.min(month_start("sls_order_dt")).alias("first_month"),
        F.collect_set(month_start("sls_order_dt")).alias("_months"))
    return per_customer.select("sls_cust_id", "first_month", F.explode("_months").alias("month"))


def cohort_retention(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per monthly acquisition cohort and month offset, how many members ordered."""
    activity = _customer_months(spark, source_dir, as_of)
    counts = activity.groupBy(
        F.col("first_month").alias("cohort_month"),
        F.months_between("month", "first_month").cast("int").alias("month_offset"),
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    # Offset 0 holds every member; the table has at most one row per cohort and later month.
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "month_offset", size.alias("cohort_size"), "active_customers")


def new_vs_returning_customers(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per month, buying customers that ordered for the first time and those that had ordered before."""
    activity = _customer_months(spark, source_dir, as_of)
    return activity.groupBy("month").agg(
        F.count_if(F.col("first_month") == F.col("month")).alias("new_customers"),
        F.count_if(F.col("first_month") < F.col("month")).alias("returning_customers"),
    )


def basket_product_pairs(spark: SparkSession, source_dir: str, min_orders: int = 5,
                         as_of=DEFAULT_AS_OF) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders, with support and confidence.

    Baskets are the distinct (order, product) pairs. Products in fewer than
    ``min_orders`` orders cannot be part of a frequent pair and are dropped before
    pairs are formed (the a-priori rule), so only frequent products are paired.
    """
    sales = _sales(spark, source_dir, as_of).filter(F.col("sls_prd_key").isNotNull())
    baskets = sales.select(order_key().alias("order_key"), product_number().alias("product")) \
        .filter(F.col("order_key").isNotNull()).distinct()
    # Two narrow columns, staged once: every later step reads them instead of the order lines.
    baskets = checkpointed(baskets)
    n_orders = baskets.select(F.count_distinct("order_key")).scalar()
    item_orders = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("product_orders"))
    frequent = item_orders.filter(F.col("product_orders") >= min_orders)
    items = baskets.join(frequent.select("product"), "product", "left_semi")
    a = items.select("order_key", F.col("product").alias("product_a"))
    b = items.select("order_key", F.col("product").alias("product_b"))
    pairs = a.join(b, "order_key").filter(F.col("product_a") < F.col("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("order_count")) \
        .filter(F.col("order_count") >= min_orders)
    fa = frequent.select(F.col("product").alias("product_a"), F.col("product_orders").alias("_na"))
    fb = frequent.select(F.col("product").alias("product_b"), F.col("product_orders").alias("_nb"))
    return counted.join(fa, "product_a").join(fb, "product_b").select(
        "product_a", "product_b", "order_count",
        (F.col("order_count") / n_orders).alias("support"),
        (F.col("order_count") / F.col("_na")).alias("confidence_a_b"),
        (F.col("order_count") / F.col("_nb")).alias("confidence_b_a"),
    )


def fulfilment_lead_times(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Shipping lead times, late and premature shipments per order month."""
    sales = _sales(spark, source_dir, as_of).filter(F.col("sls_order_dt").isNotNull())
    days = F.date_diff("sls_ship_dt", "sls_order_dt")
    return sales.groupBy(month_start("sls_order_dt").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("sls_ship_dt").alias("shipped_lines"),
        F.avg(days).alias("avg_ship_days"),
        F.max(days).cast("int").alias("max_ship_days"),
        F.count_if(F.col("sls_ship_dt") > F.col("sls_due_dt")).alias("late_lines"),
        F.count_if(F.col("sls_ship_dt") < F.col("sls_order_dt")).alias("ship_before_order_lines"),
    )


# Age bands: (label, lowest age included); ages beyond the last lower bound fall in the last band.
AGE_BANDS = [("<20", 0), ("20-29", 20), ("30-39", 30), ("40-49", 40), ("50-59", 50), ("60-69", 60), ("70+", 70)]


def age_in_years(birth: Column, on: Column) -> Column:
    """Whole years completed from ``birth`` to ``on``."""
    before_birthday = (F.month(on) < F.month(birth)) | (
        (F.month(on) == F.month(birth)) & (F.dayofmonth(on) < F.dayofmonth(birth)))
    return F.year(on) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)


def age_band(age: Column) -> Column:
    expr = F.when(age.isNull() | (age < 0), F.lit("unknown"))
    for label, low in reversed(AGE_BANDS):
        expr = expr.when(age >= low, F.lit(label))
    return expr


def sales_by_age_band(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Lines, customers and revenue by the customer's age band at the order date."""
    lines = _star_lines(Layers(spark, source_dir, as_of))
    banded = lines.withColumn("age_band", age_band(age_in_years(F.col("birthdate"), F.col("order_date"))))
    return banded.groupBy("age_band").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("customer_key").alias("customer_count"),
        revenue("sales_amount").alias("revenue"),
    )


def product_cost_changes(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each product version's cost beside the previous version's cost and the change."""
    products = Layers(spark, source_dir, as_of).silver("crm_prd_info").withColumn("_pk", fold_key("prd_key"))
    seq = key_sequence(products, ["_pk"], [F.col("prd_start_dt").asc_nulls_first(), F.col("prd_id").asc_nulls_first()],
                       previous={"prd_cost": "previous_cost"})
    return seq.select("prd_key", "prd_id", "prd_start_dt", F.col("prd_cost").alias("cost"), "previous_cost",
                      (F.col("prd_cost") - F.col("previous_cost")).alias("cost_change"))


def customer_order_gaps(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each customer's orders in sequence with the days since the previous order."""
    lines = _dated_customer_lines(spark, source_dir, as_of)
    orders = lines.groupBy(F.col("sls_cust_id").alias("customer_id"), order_key().alias("order_number")).agg(
        F.min("sls_order_dt").alias("order_date"))
    seq = key_sequence(orders, ["customer_id"], ["order_date", "order_number"], number="order_seq",
                       previous={"order_date": "_prev_date"})
    return seq.select("customer_id", "order_number", "order_date", "order_seq",
                      F.date_diff("order_date", "_prev_date").cast("int").alias("days_since_previous"))


def running_customer_revenue(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily revenue per customer with the running total up to each day."""
    lines = _dated_customer_lines(spark, source_dir, as_of)
    daily = lines.groupBy(F.col("sls_cust_id").alias("customer_id"), F.col("sls_order_dt").alias("order_date")) \
        .agg(revenue().alias("day_revenue"))
    seq = key_sequence(daily, ["customer_id"], ["order_date"], running={"day_revenue": "cumulative_revenue"})
    return seq.select("customer_id", "order_date", "day_revenue", F.col("cumulative_revenue").cast("bigint"))


def fact_sales_point_in_time(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Order lines joined to the product version valid on the order date, with unit cost and margin.

    An equi-join on the normalised product key plus a validity-range condition:
    each line meets only the few versions of its own product. The version table is
    broadcast when its counted size allows (the lines are then never shuffled);
    otherwise both sides shuffle and a product on a large share of the lines is
    split by adaptive skew handling.
    """
    layers = Layers(spark, source_dir, as_of)
    sales = layers.silver("crm_sales_details")
    versions = broadcast_if_small(layers.silver("crm_prd_info").select(
        F.col("prd_key").alias("_v_key"), F.col("prd_id").alias("product_id"),
        F.col("prd_cost").alias("unit_cost"), F.col("prd_start_dt").alias("_v_start"),
        F.col("prd_end_dt").alias("_v_end")))
    cond = ((fold_key(sales["sls_prd_key"]) == fold_key(versions["_v_key"]))
            & (versions["_v_start"] <= sales["sls_order_dt"])
            & (versions["_v_end"].isNull() | (versions["_v_end"] >= sales["sls_order_dt"])))
    joined = sales.join(versions, cond, "left")
    margin = F.col("sls_sales").cast("bigint") - F.col("sls_quantity").cast("bigint") * F.col("unit_cost").cast("bigint")
    return joined.select(
        F.col("sls_ord_num").alias("order_number"), F.col("sls_prd_key").alias("product_number"),
        F.col("sls_cust_id").alias("customer_id"), F.col("sls_order_dt").alias("order_date"),
        F.col("sls_quantity").alias("quantity"), F.col("sls_sales").alias("sales_amount"),
        "product_id", "unit_cost", margin.alias("margin"))


def customer_history_scd2(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Type-2 history of each CRM customer from all its dated records, with validity and a current flag."""
    from brickyard.functions.cleanse import CRM_GENDER, MARITAL_STATUS, decode_codes, trim_spaces

    raw = Layers(spark, source_dir, as_of).bronze("crm_cust_info")
    records = raw.filter(F.col("cst_id").isNotNull() & F.col("cst_create_date").isNotNull()).distinct()
    cleansed = records.select(
        "cst_id", "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"), trim_spaces("cst_lastname").alias("cst_lastname"),
        decode_codes("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        decode_codes("cst_gndr", CRM_GENDER).alias("cst_gndr"), "cst_create_date")
    tie = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
    seq = key_sequence(cleansed, ["cst_id"], ["cst_create_date", *tie], number="version",
                       following={"cst_create_date": "_next_ts"})
    valid_to = F.date_sub(F.col("_next_ts").cast("date"), 1)
    return seq.select(
        "cst_id", F.col("version").cast("int"), "cst_key", "cst_firstname", "cst_lastname",
        "cst_marital_status", "cst_gndr", F.col("cst_create_date").cast("date").alias("valid_from"),
        valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"))
