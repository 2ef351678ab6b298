"""Dimensional modelling: latest record per key, validity ranges, surrogate keys, key lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickyard.functions.cleanse import fold_key
from brickyard.operators.ordering import dense_row_numbers, neighbor_value
from brickyard.operators.relational import broadcast_if_small


def keep_latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                tie_break: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per key: the one with the greatest ``order_by`` values.

    NULL ordering values lose to any value. Ties are broken by ``tie_break``
    (default: all remaining columns), so the result is deterministic and every
    column comes from the same record. Implemented as a ``max`` over a struct, a
    partial (map-side) aggregation: a key with millions of rows is reduced before
    the shuffle instead of being sorted in one task.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    tie = list(tie_break) if tie_break is not None else rest
    fields = list(dict.fromkeys([*order_by, *tie, *rest]))
    best = df.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in fields])).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in fields]).select(*df.columns)


def derive_validity(df: DataFrame, keys: Sequence[Column | str], start: str, end_name: str,
                    tie_break: Sequence[str] = ()) -> DataFrame:
    """Rebuild type-2 validity: each version ends the day before the next version starts.

    Versions of one key are ordered by ``start`` (NULLs first), then ``tie_break``.
    The last version stays open (NULL end), as does a version whose successor has
    a NULL start. Key expressions may be Columns (e.g. folded keys).
    """
    key_names = []
    staged = df
    for i, k in enumerate(keys):
        name = f"_vk{i}"
        staged = staged.withColumn(name, F.col(k) if isinstance(k, str) else k)
        key_names.append(name)
    staged = staged.withColumn("_start_ts", F.col(start))
    order = [F.col("_start_ts").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in tie_break]]
    nxt = neighbor_value(staged, key_names, order, "_start_ts", "_next_start", following=True)
    return (
        nxt.withColumn(end_name, F.date_sub(F.col("_next_start").cast("date"), 1))
        .drop("_next_start", "_start_ts", *key_names)
    )


def assign_surrogate_key(df: DataFrame, order_by: Sequence[Column | str], name: str) -> DataFrame:
    """Number rows 1..N in a global order, dense and gap-free, as the first column.

    Runs distributed: rows are range-partitioned on the order, numbered inside each
    slice, and shifted by the sizes of the earlier slices.
    """
    numbered = dense_row_numbers(df, order_by, name)
    return numbered.select(name, *df.columns)


def lookup_surrogate_keys(fact: DataFrame,
                          dims: Sequence[tuple[DataFrame, str, str, str]],
                          fold_keys: Sequence[bool] | bool = False) -> DataFrame:
    """Replace natural keys of ``fact`` by dimension surrogate keys.

    Each dimension is ``(dim, fact_key, dim_natural_key, surrogate_key)``. Unmatched
    facts keep a NULL surrogate key (no unknown member is added); repeated natural
    keys in a dimension multiply facts. The two-column key lookup of a dimension is
    broadcast when its counted size allows, so the fact is never shuffled for it;
    a larger dimension is joined by a shuffle with skewed keys split.
    """
    folds = [fold_keys] * len(dims) if isinstance(fold_keys, bool) else list(fold_keys)
    out = fact
    for i, ((dim, fact_key, natural, surrogate), fold) in enumerate(zip(dims, folds)):
        nk = f"_nk{i}"
        right = broadcast_if_small(dim.select(F.col(natural).alias(nk), F.col(surrogate)))
        cond = (fold_key(out[fact_key]) == fold_key(right[nk])) if fold else (out[fact_key] == right[nk])
        out = out.join(right, cond, "left").drop(nk)
    return out
