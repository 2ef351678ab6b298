"""Predictive jobs on the warehouse: imputation, segmentation, forecasting and risk scores.

Models are Spark MLlib pipelines trained and applied on DataFrames, so training
and scoring are distributed like any other job; features are built with built-in
column functions. Only the per-category revenue forecast fits small per-group
time series in pandas, after Spark has reduced the order lines to one row per
category and month.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.functions.cleanse import PRODUCT_LINE
from brickyard.operators.relational import broadcast_if_small
from brickyard.plans.analytics import order_key, revenue
from brickyard.plans.common import DEFAULT_AS_OF, as_of_date
from brickyard.plans.layers import Layers
from brickyard.session import checkpointed, ship_package, staged

GENDERS = ["Female", "Male"]
PRODUCT_LINES = list(PRODUCT_LINE.values())
SEED = 7


# -- text classifiers ----------------------------------------------------------------------------
def name_tokens(c: Column | str) -> Column:
    """Features of a first name: the folded name and its leading and trailing character groups."""
    n = F.lower(F.trim(F.col(c) if isinstance(c, str) else c))
    parts = [F.concat(F.lit("n:"), n)]
    for k in (1, 2, 3, 4):
        parts.append(F.concat(F.lit(f"s{k}:"), F.substring(n, -k, k)))
    for k in (2, 3):
        parts.append(F.concat(F.lit(f"p{k}:"), F.substring(n, 1, k)))
    return F.array(*parts)


def word_tokens(c: Column | str) -> Column:
    """Lower-cased words of a text (letters only), e.g. the product type in a product name."""
    text = F.lower(F.col(c) if isinstance(c, str) else c)
    words = F.split(F.regexp_replace(text, r"[^\p{L}]+", " "), " ")
    return F.filter(words, lambda w: F.length(w) > 0)


def text_classifier(tokens: str, label: str, labels: list[str]) -> Pipeline:
    """Hashed token counts into a multinomial naive Bayes model."""
    return Pipeline(stages=[
        StringIndexer(inputCol=label, outputCol="_label", stringOrderType="alphabetAsc"),
        HashingTF(inputCol=tokens, outputCol="_features", numFeatures=1 << 18),
        NaiveBayes(featuresCol="_features", labelCol="_label", modelType="multinomial", smoothing=0.5),
    ])


def _score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Apply a fitted text classifier without its label indexer (rows to score have no label)."""
    return PipelineModel(stages=model.stages[1:]).transform(rows)


def _predicted(model: PipelineModel, scored: DataFrame, labels_out: str, prob_out: str) -> DataFrame:
    labels = model.stages[0].labels
    label_expr = F.element_at(F.array(*[F.lit(v) for v in labels]), F.col("prediction").cast("int") + 1)
    prob = F.array_max(vector_to_array(F.col("probability")))
    return scored.withColumn(labels_out, label_expr).withColumn(prob_out, prob)


def _gender_training(layers: Layers) -> tuple[DataFrame, DataFrame]:
    dim = layers.star.dim_customers.filter(F.col("first_name").isNotNull())
    dim = dim.withColumn("_tokens", name_tokens("first_name"))
    known = dim.filter(F.col("gender").isin(GENDERS))
    unknown = dim.filter(F.col("gender") == "n/a")
    return known, unknown


def impute_gender_from_first_name(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Predicted gender (and its probability) for customers whose gender neither system knows."""
    known, unknown = _gender_training(Layers(spark, source_dir, as_of))
    model = text_classifier("_tokens", "gender", GENDERS).fit(known)
    scored = _predicted(model, _score(model, unknown), "predicted_gender", "probability_")
    return scored.select("customer_id", "predicted_gender", F.col("probability_").alias("probability"))


def gender_holdout_accuracy(spark: SparkSession, source_dir: str,
                            held_out: Callable[[Column], Column] = lambda c: c % 5 == 0,
                            as_of=DEFAULT_AS_OF) -> float:
    """Accuracy on known-gender customers held out of training (default: ids divisible by 5)."""
    known, _ = _gender_training(Layers(spark, source_dir, as_of))
    test = known.filter(held_out(F.col("customer_id")))
    model = text_classifier("_tokens", "gender", GENDERS).fit(known.filter(~held_out(F.col("customer_id"))))
    scored = _predicted(model, _score(model, test), "_pred", "_p")
    return scored.select(F.avg((F.col("_pred") == F.col("gender")).cast("double"))).first()[0]


def _line_training(layers: Layers) -> tuple[DataFrame, DataFrame]:
    products = layers.silver("crm_prd_info").filter(F.col("prd_nm").isNotNull())
    products = products.withColumn("_tokens", word_tokens("prd_nm"))
    return products.filter(F.col("prd_line") != "n/a"), products.filter(F.col("prd_line") == "n/a")


def predict_product_line(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Predicted product line (and its probability) of versions whose line is unknown, from the name."""
    known, unknown = _line_training(Layers(spark, source_dir, as_of))
    model = text_classifier("_tokens", "prd_line", PRODUCT_LINES).fit(known)
    scored = _predicted(model, _score(model, unknown), "predicted_line", "probability_")
    return scored.select("prd_id", "predicted_line", F.col("probability_").alias("probability"))


def product_line_holdout_accuracy(spark: SparkSession, source_dir: str,
                                  held_out: Callable[[Column], Column] = lambda c: c % 5 == 0,
                                  as_of=DEFAULT_AS_OF) -> float:
    """Accuracy on known product lines of versions held out of training (default: ids divisible by 5)."""
    known, _ = _line_training(Layers(spark, source_dir, as_of))
    model = text_classifier("_tokens", "prd_line", PRODUCT_LINES).fit(known.filter(~held_out(F.col("prd_id"))))
    scored = _predicted(model, _score(model, known.filter(held_out(F.col("prd_id")))), "_pred", "_p")
    return scored.select(F.avg((F.col("_pred") == F.col("prd_line")).cast("double"))).first()[0]


# -- customer features ---------------------------------------------------------------------------
def _valid_lines(layers: Layers) -> DataFrame:
    """Order lines with a customer and an order date no later than the load clock."""
    sales = layers.silver("crm_sales_details")
    return sales.filter(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull()
                        & (F.col("sls_order_dt") <= F.lit(as_of_date(layers.as_of))))


def customer_features(lines: DataFrame, cutoff: dt.date | Column) -> DataFrame:
    """Recency, frequency, monetary value, tenure and order-gap features from lines before ``cutoff``."""
    cut = cutoff if isinstance(cutoff, Column) else F.lit(cutoff)
    before = lines.filter(F.col("sls_order_dt") <= cut)
    per = before.groupBy(F.col("sls_cust_id").alias("customer_id")).agg(
        F.max("sls_order_dt").alias("_last"), F.min("sls_order_dt").alias("_first"),
        F.count_distinct(order_key()).alias("frequency"), revenue().alias("monetary"),
        F.count(F.lit(1)).alias("lines"))
    return per.select(
        "customer_id",
        F.date_diff(cut, F.col("_last")).alias("recency_days"),
        "frequency", "monetary", "lines",
        F.date_diff(cut, F.col("_first")).alias("tenure_days"),
        (F.date_diff(F.col("_last"), F.col("_first")) / F.greatest(F.col("frequency") - 1, F.lit(1)))
        .alias("avg_gap_days"),
    )


FEATURES = ["recency_days", "frequency", "monetary", "lines", "tenure_days", "avg_gap_days"]


def _log_features(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.withColumns({f"_log_{c}": F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))) for c in cols})


def kmeans_customer_segments(spark: SparkSession, source_dir: str, k: int = 5, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers clustered into ``k`` segments on log-scaled, standardised recency, frequency and value.

    Segments are renumbered by the mean monetary value of their members (0 = lowest).
    """
    layers = Layers(spark, source_dir, as_of)
    feats = customer_features(_valid_lines(layers), as_of_date(as_of))
    rfm = ["recency_days", "frequency", "monetary"]
    # k-means passes over its input many times: stage the per-customer features once.
    staged = checkpointed(_log_features(feats, rfm))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[f"_log_{c}" for c in rfm], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="_cluster", k=k, seed=SEED, maxIter=50),
    ])
    scored = pipeline.fit(staged).transform(staged)
    rank = scored.groupBy("_cluster").agg(F.avg("monetary").alias("_m"))
    rank = rank.select("_cluster", (F.rank().over(_by("_m")) - 1).cast("int").alias("segment"))
    return scored.join(F.broadcast(rank), "_cluster").select(
        "customer_id", "segment", F.col("recency_days").cast("int"), "frequency", "monetary")


def _by(col: str):
    from pyspark.sql import Window
    return Window.orderBy(F.col(col).asc(), F.col("_cluster").asc())


CHURN_HORIZON_DAYS = 180


def _classifier(label: str, features: list[str]) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol=label, maxIter=100, regParam=0.01),
    ])


def customer_churn_scores(spark: SparkSession, source_dir: str, horizon_days: int = CHURN_HORIZON_DAYS,
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    """Probability that each customer places no order in the next ``horizon_days``.

    Trained on history: features as of (last order date - horizon) and the label
    "no order within the following horizon"; then applied to features as of the
    last order date.
    """
    layers = Layers(spark, source_dir, as_of)
    # The narrow line projection feeds four steps; stage it once.
    lines = checkpointed(_valid_lines(layers).select(
        "sls_cust_id", "sls_order_dt", "sls_ord_num", "sls_sales"))
    last_day = lines.select(F.max("sls_order_dt")).scalar()
    train = _churn_examples(lines, F.date_sub(last_day, horizon_days), horizon_days)
    logged = [f"_log_{c}" for c in FEATURES]
    model = _classifier("churned", logged).fit(_log_features(train, FEATURES))
    current = customer_features(lines, last_day)
    scored = model.transform(_log_features(current, FEATURES))
    return scored.select("customer_id", F.col("recency_days").cast("int"), "frequency", "monetary",
                         vector_to_array("probability")[1].alias("churn_probability"))


def _churn_examples(lines: DataFrame, cutoff, horizon_days: int) -> DataFrame:
    """Customer features as of ``cutoff`` with the label "no order in the following horizon"."""
    feats = customer_features(lines, cutoff)
    after = lines.filter((F.col("sls_order_dt") > cutoff)
                         & (F.col("sls_order_dt") <= F.date_add(cutoff, horizon_days)))
    active = after.select(F.col("sls_cust_id").alias("customer_id")).distinct().withColumn("_active", F.lit(1))
    return feats.join(active, "customer_id", "left").withColumn(
        "churned", F.when(F.col("_active").isNull(), 1.0).otherwise(0.0))


def churn_backtest_auc(spark: SparkSession, source_dir: str, horizon_days: int = CHURN_HORIZON_DAYS,
                       as_of=DEFAULT_AS_OF) -> float:
    """Area under the ROC curve of the churn model on a later period it was not trained on.

    Trained on features two horizons before the last order date, evaluated on
    features one horizon before it, whose outcome is already known.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    lines = checkpointed(_valid_lines(Layers(spark, source_dir, as_of)).select(
        "sls_cust_id", "sls_order_dt", "sls_ord_num", "sls_sales"))
    last_day = lines.select(F.max("sls_order_dt")).scalar()
    train = _churn_examples(lines, F.date_sub(last_day, 2 * horizon_days), horizon_days)
    test = _churn_examples(lines, F.date_sub(last_day, horizon_days), horizon_days)
    logged = [f"_log_{c}" for c in FEATURES]
    model = _classifier("churned", logged).fit(_log_features(train, FEATURES))
    scored = model.transform(_log_features(test, FEATURES))
    return BinaryClassificationEvaluator(labelCol="churned").evaluate(scored)


def segment_silhouette(spark: SparkSession, source_dir: str, k: int = 5, as_of=DEFAULT_AS_OF) -> float:
    """Silhouette of the customer segments in their standardised log-RFM feature space."""
    from pyspark.ml.evaluation import ClusteringEvaluator

    segments = kmeans_customer_segments(spark, source_dir, k, as_of)
    rfm = ["recency_days", "frequency", "monetary"]
    staged = _log_features(segments, rfm)
    scaled = Pipeline(stages=[
        VectorAssembler(inputCols=[f"_log_{c}" for c in rfm], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
    ]).fit(staged).transform(staged)
    return ClusteringEvaluator(featuresCol="_features", predictionCol="segment").evaluate(
        scaled.withColumn("segment", F.col("segment").cast("double")))


LATE_FEATURES = ["_lead_days", "_qty", "_log_price", "_weekday", "_month", "_product_rate", "_customer_rate"]


def _dated_shipments(sales: DataFrame, as_of) -> DataFrame:
    """Order lines with an order and a due date; ``late`` is NULL while a line isn't shipped."""
    sales = sales.filter(F.col("sls_order_dt").isNotNull() & F.col("sls_due_dt").isNotNull()
                         & (F.col("sls_order_dt") <= F.lit(as_of_date(as_of))))
    return staged(sales.withColumns({
        "_product": F.upper(F.trim("sls_prd_key")),
        "late": (F.col("sls_ship_dt") > F.col("sls_due_dt")).cast("double")}), "shipments")


def _learn_late_risk(shipped: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A function that adds ``probability`` of a late shipment to order lines.

    One half of the orders gives the late rates of products and customers, the other half
    trains the classifier on them, so no line's own outcome is among its features.
    """
    gives_rates = F.pmod(F.xxhash64(order_key()), F.lit(2)) == 0
    past = shipped.filter(gives_rates)
    prior = F.lit(past.select(F.avg("late")).first()[0] or 0.0)
    # Smoothed late rates per product and per customer (partial aggregations, joined back).
    rates = {name: past.groupBy(key).agg(((F.sum("late") + prior * 5) / (F.count(F.lit(1)) + 5)).alias(name))
             for key, name in (("_product", "_product_rate"), ("sls_cust_id", "_customer_rate"))}

    def features(lines: DataFrame) -> DataFrame:
        out = lines.withColumns({
            "_lead_days": F.date_diff("sls_due_dt", "sls_order_dt").cast("double"),
            "_qty": F.coalesce(F.col("sls_quantity"), F.lit(0)).cast("double"),
            "_log_price": F.log1p(F.greatest(F.coalesce(F.col("sls_price"), F.lit(0)), F.lit(0)).cast("double")),
            "_weekday": F.dayofweek("sls_order_dt").cast("double"),
            "_month": F.month("sls_order_dt").cast("double"),
        })
        for name, rate in rates.items():
            out = out.join(rate, rate.columns[0], "left").withColumn(name, F.coalesce(F.col(name), prior))
        return out

    model = _classifier("late", LATE_FEATURES).fit(features(shipped.filter(~gives_rates)))
    return lambda lines: model.transform(features(lines))


def late_shipment_risk(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Risk that each open order line (no ship date yet) ships after its due date.

    Learned from shipped lines: planned lead time, quantity, price, order weekday
    and month, and the product's and customer's past late-shipment rates.
    """
    lines = _dated_shipments(Layers(spark, source_dir, as_of).silver("crm_sales_details"), as_of)
    score = _learn_late_risk(lines.filter(F.col("late").isNotNull()))
    return score(lines.filter(F.col("late").isNull())).select(
        F.col("sls_ord_num").alias("order_number"), F.col("sls_prd_key").alias("product_number"),
        F.col("sls_cust_id").alias("customer_id"), F.col("sls_order_dt").alias("order_date"),
        F.col("sls_due_dt").alias("due_date"), vector_to_array("probability")[1].alias("late_risk"))


def late_shipment_holdout_auc(sales: DataFrame, as_of=DEFAULT_AS_OF) -> float:
    """Area under the ROC curve of the late-shipment model on a fifth of the orders of cleansed order lines, held out of all learning."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    shipped = _dated_shipments(sales, as_of).filter(F.col("late").isNotNull())
    held = F.pmod(F.xxhash64(F.lit("held out"), order_key()), F.lit(5)) == 0
    return BinaryClassificationEvaluator(labelCol="late").evaluate(_learn_late_risk(shipped.filter(~held))(shipped.filter(held)))


# -- revenue forecast ----------------------------------------------------------------------------
FORECAST_HORIZON = 6
FORECAST_SCHEMA = "category string, month date, forecast_revenue double, history_months int"


def _fit_forecast(end: dt.date, horizon: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        # One category's monthly revenue: a least-squares trend plus month-of-year effects, which are
        # drawn towards zero, so short histories follow the trend and long ones show their seasons.
        months = pd.to_datetime(pdf["month"])
        t = (months.dt.year * 12 + months.dt.month - 1).to_numpy()
        start, last = int(t.min()), end.year * 12 + end.month - 1
        y = np.zeros(last - start + 1)  # months without sales count as zero
        y[t - start] = pdf["revenue"]

        def design(t: np.ndarray) -> np.ndarray:
            return np.column_stack([np.ones(len(t)), t - start, t[:, None] % 12 == np.arange(12)]).astype(float)

        shrink = np.eye(14)[2:]
        coef, *_ = np.linalg.lstsq(np.vstack([design(np.arange(start, last + 1)), shrink]), np.r_[y, np.zeros(12)], rcond=None)
        future = np.arange(last + 1, last + 1 + horizon)
        return pd.DataFrame({
            "category": pdf["category"].iloc[0],
            "month": [dt.date(int(m) // 12, int(m) % 12 + 1, 1) for m in future],
            "forecast_revenue": np.maximum(design(future) @ coef, 0.0),
            "history_months": len(y),
        })
    return fit


def forecast_revenue(monthly: DataFrame, end: dt.date, horizon: int = FORECAST_HORIZON) -> DataFrame:
    """Forecast the ``horizon`` months after ``end`` from rows of category, month and revenue up to ``end``."""
    ship_package(monthly.sparkSession)
    history = monthly.filter(F.col("month") <= F.lit(end))
    return history.groupBy("category").applyInPandas(_fit_forecast(end, horizon), FORECAST_SCHEMA)


def monthly_category_revenue(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Revenue per product category and month, without the month that is still running at the load clock."""
    star = Layers(spark, source_dir, as_of).star
    lines = star.fact_sales.join(broadcast_if_small(star.dim_products.select("product_key", "category")),
                                 "product_key", "left")
    lines = lines.filter(F.col("order_date") < F.lit(as_of_date(as_of).replace(day=1)))
    return checkpointed(lines.groupBy(F.coalesce("category", F.lit("n/a")).alias("category"),
                                      F.trunc("order_date", "month").alias("month")).agg(
        F.coalesce(F.sum(F.col("sales_amount").cast("bigint")), F.lit(0)).cast("double").alias("revenue")))


def forecast_monthly_revenue(spark: SparkSession, source_dir: str, horizon: int = FORECAST_HORIZON,
                             as_of=DEFAULT_AS_OF) -> DataFrame:
    """Revenue forecast per product category for the ``horizon`` months after the last complete month with sales.

    Spark reduces the fact to one row per category and month; each category's short
    series is then fitted in pandas.
    """
    monthly = monthly_category_revenue(spark, source_dir, as_of)
    end = monthly.select(F.max("month")).first()[0] or as_of_date(as_of)
    return forecast_revenue(monthly, end, horizon)
