"""Approximate aggregates with stated error bounds, and reproducible sampling.

The estimates come from Spark's mergeable sketches (theta sketches for distinct
counts, the Greenwald-Khanna summary behind ``percentile_approx`` for quantiles),
which are built per partition and merged, so a group never has to be gathered in
one place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickyard.session import checkpointed

# Binary logarithm of the values a distinct-count sketch keeps: exact for groups below about 16,000 values, 0.8% standard error above.
DISTINCT_LOG_SIZE = 14
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by_group(df: DataFrame, group: Sequence[str], value: str, name: str,
                             log_size: int = DISTINCT_LOG_SIZE) -> DataFrame:
    """Estimated distinct ``value`` per group in one pass; exact for groups that fit into the sketch."""
    sketch = F.theta_sketch_agg(value, log_size)
    return df.groupBy(*group).agg(F.theta_sketch_estimate(sketch).cast("bigint").alias(name))


def approx_quantiles_by_group(df: DataFrame, group: Sequence[str], value: str,
                              quantiles: Mapping[str, float], count_name: str = "n",
                              accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact row count and approximate quantiles (actual values of the group) per group."""
    probs = list(quantiles.values())
    agg = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias(count_name),
        F.percentile_approx(value, probs, accuracy).alias("_q"))
    return agg.select(*group, count_name, *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)])


def frequent_items(df: DataFrame, item: Column, min_share: float, name: str = "item",
                   count_name: str = "count") -> DataFrame:
    """Items carrying at least ``min_share`` of all rows, with their counts and shares.

    Counts are exact: a grouped count is reduced per partition before the shuffle,
    so even an item on a third of all rows costs one partial row per partition.
    """
    # One row per item, staged: the total is summed from it instead of re-reading the rows.
    counted = checkpointed(df.groupBy(item.alias(name)).agg(F.count(F.lit(1)).alias(count_name)))
    total = counted.select(F.sum(count_name)).scalar()
    return counted.filter(F.col(count_name) >= F.lit(min_share) * total).select(
        name, count_name, (F.col(count_name) / total).alias("share"))


def stratified_sample(df: DataFrame, stratum: Column, fraction: float, seed: int, row_key: Sequence[Column],
                      fractions: Mapping[object, float] | None = None) -> DataFrame:
    """Keep each row independently with its stratum's probability (``fraction`` by default).

    Draws are hashes of ``seed`` and ``row_key``, columns that name a row (such as its file and its
    place there), so the same seed and input give the same rows however the files
    are split into tasks. NULL strata use ``fraction``.
    """
    p = F.lit(float(fraction))
    if fractions:
        expr = None
        for key, frac in fractions.items():
            cond = stratum == F.lit(key)
            expr = F.when(cond, F.lit(float(frac))) if expr is None else expr.when(cond, F.lit(float(frac)))
        p = expr.otherwise(p)
    return df.filter(F.xxhash64(F.lit(seed), *row_key) / F.lit(2.0 ** 64) + 0.5 < p)
