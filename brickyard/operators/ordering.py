"""Ordered computations that stay distributed when one key holds a large share of the rows.

A plain ``Window.orderBy`` without a partition runs in one task, and a window
partitioned by a business key puts every row of a hot key in one task. These
operators range-partition the rows on the full ordering instead, so each task
holds a balanced slice of the global order (a hot key is spread over several
slices), compute the local part inside each slice, and stitch slices together
with small per-slice summaries.

The range-partitioned, tagged rows are checkpointed to the shared checkpoint
folder: both the per-slice summaries and the final rows must see exactly the same
slice assignment, even if an executor is lost and a stage is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brickyard.session import ensure_checkpoint_dir

BUCKET = "_slice"
POSITION = "_slice_pos"

ColumnOrName = Column | str


def _order_cols(cols: Sequence[ColumnOrName]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]


def default_slices(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_slices(df: DataFrame, order_by: Sequence[ColumnOrName], num_slices: int | None = None) -> DataFrame:
    """Rows in global order, tagged with their slice number and position inside the slice.

    The slice count is fixed (not coalesced by adaptive execution), slices are in
    ascending order of ``order_by``, and the result is checkpointed.
    """
    n = num_slices or default_slices(df)
    order = _order_cols(order_by)
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(BUCKET, F.spark_partition_id())
        .withColumn(POSITION, F.monotonically_increasing_id()
                    - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
    )
    ensure_checkpoint_dir(df.sparkSession)
    return tagged.checkpoint(eager=True)


def _slice_offsets(tagged: DataFrame, weight: Column, name: str) -> DataFrame:
    """Per slice, the total weight of all earlier slices (one row per slice: a bounded, broadcastable table)."""
    sizes = tagged.groupBy(BUCKET).agg(F.sum(weight).alias("_w"))
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(BUCKET, F.coalesce(F.sum("_w").over(before), F.lit(0)).cast("bigint").alias(name))


def dense_row_numbers(df: DataFrame, order_by: Sequence[ColumnOrName], name: str,
                      num_slices: int | None = None) -> DataFrame:
    """Number all rows 1..N in ``order_by`` order without gaps (ties in any order)."""
    tagged = range_slices(df, order_by, num_slices)
    offsets = _slice_offsets(tagged, F.lit(1), "_offset")
    return (
        tagged.join(F.broadcast(offsets), BUCKET)
        .withColumn(name, (F.col("_offset") + F.col(POSITION) + 1).cast("bigint"))
        .drop(BUCKET, POSITION, "_offset")
    )


def count_beyond(df: DataFrame, value: str, name: str, larger: bool = False,
                 num_slices: int | None = None) -> DataFrame:
    """Add, per row, the number of rows whose ``value`` is strictly smaller (or larger).

    Rows are first collapsed to one row per distinct value, so a value shared by
    many rows costs one row; then the distinct values are ranked with range slices.
    NULL values get NULL.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    order = [F.col(value).desc() if larger else F.col(value).asc()]
    tagged = range_slices(counts, order, num_slices)
    offsets = _slice_offsets(tagged, F.col("_n"), "_offset")
    local = Window.partitionBy(BUCKET).orderBy(POSITION).rowsBetween(Window.unboundedPreceding, -1)
    below = (
        tagged.withColumn("_local", F.coalesce(F.sum("_n").over(local), F.lit(0)))
        .join(F.broadcast(offsets), BUCKET)
        .select(value, (F.col("_offset") + F.col("_local")).cast("bigint").alias(name))
    )
    return df.join(below, value, "left")


def _slice_edges(tagged: DataFrame, key: Column, values: Column, sums: Sequence[str]) -> DataFrame:
    """Per slice, what it has to know of its neighbours: one row each, however many keys there are.

    ``_before`` and ``_after`` are the last row of the slice before and the first row of the one after (``key`` and
    ``values``); ``_carried`` counts and sums the rows of earlier slices that have this slice's first key.
    """
    row = F.struct(key.alias("key"), values.alias("values"))
    edges = tagged.groupBy(BUCKET).agg(F.min_by(row, POSITION).alias("_first"), F.max_by(row, POSITION).alias("_last"))
    slices = Window.orderBy(BUCKET)
    edges = edges.select(BUCKET, "_first", "_last", F.lag("_last").over(slices).alias("_before"), F.lead("_first").over(slices).alias("_after"))
    if not sums:
        return edges.drop("_first", "_last")
    # The rows of each slice's last key, added up over slices that hold nothing else.
    last = F.broadcast(edges.select(F.col(BUCKET).alias("_s"), "_last"))
    tails = tagged.join(last, F.col(BUCKET) == F.col("_s")).filter(key == F.col("_last.key")).groupBy("_s").agg(
        *[F.sum(c).alias(f"_tail{i}") for i, c in enumerate(sums)])
    joined = edges.join(tails, F.col(BUCKET) == F.col("_s"))
    continues = F.coalesce(F.col("_before.key") == F.col("_first.key"), F.lit(False))
    through = continues & (F.col("_first.key") == F.col("_last.key"))
    joined = joined.withColumn("_continues", continues).withColumn("_run", F.sum(F.when(through, 0).otherwise(1)).over(slices))
    run = Window.partitionBy("_run").orderBy(BUCKET)
    totals = joined.withColumns({f"_total{i}": F.sum(f"_tail{i}").over(run) for i in range(len(sums))})
    carried = [F.when(F.col("_continues"), F.lag(f"_total{i}").over(slices)).alias(f"_{i}") for i in range(len(sums))]
    return totals.select(BUCKET, "_before", "_after", F.struct(*carried).alias("_carried"), F.col("_first.key").alias("_first_key"))


def key_sequence(df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], *,
                 number: str | None = None, previous: dict[str, str] | None = None,
                 following: dict[str, str] | None = None, running: dict[str, str] | None = None,
                 num_slices: int | None = None) -> DataFrame:
    """Sequence features per key in ``order_by`` order, in one distributed pass.

    - ``number``: name of a 1..n row number within the key;
    - ``previous`` / ``following``: ``{value_column: output}`` of the previous / next row
      of the same key (NULL at the key's first / last row);
    - ``running``: ``{value_column: output}`` running sums up to and including the row.

    NULL keys form one group. Rows are range-partitioned on ``(keys, order_by)``, so
    a key holding a large share of the rows is spread over several slices. Each slice computes its own values; only its
    first and last key can go on in other slices, so one row per slice carries what these have to know.
    """
    previous, following, running = previous or {}, following or {}, running or {}
    keys = list(keys)
    tagged = range_slices(df, [*keys, *order_by], num_slices).withColumn("_one", F.lit(1))
    # As a text, a key of several columns compares as one value, NULLs included.
    key = F.to_json(F.struct(*[F.col(k).cast("string").alias(f"k{i}") for i, k in enumerate(keys)]))
    values = F.struct(F.lit(0).alias("_"), *[F.col(c).alias(f"p{i}") for i, c in enumerate(previous)],
                      *[F.col(c).alias(f"f{i}") for i, c in enumerate(following)])
    sums = (["_one"] if number else []) + list(running)
    rows = tagged.join(F.broadcast(_slice_edges(tagged, key, values, sums)), BUCKET)

    local = Window.partitionBy(BUCKET, *keys).orderBy(POSITION)
    upto = local.rowsBetween(Window.unboundedPreceding, 0)
    computed = {"_key": key, "_at_start": F.lag("_one").over(local).isNull(), "_at_end": F.lead("_one").over(local).isNull()}
    computed |= {f"_sum{i}": F.sum(c).over(upto) for i, c in enumerate(sums)}
    computed |= {f"_previous{i}": F.lag(c).over(local) for i, c in enumerate(previous)}
    computed |= {f"_following{i}": F.lead(c).over(local) for i, c in enumerate(following)}
    rows = rows.withColumns(computed)

    outputs = {}
    for i, out in enumerate(([number] if number else []) + list(running.values())):
        carried = F.when(F.col("_key") == F.col("_first_key"), F.col(f"_carried._{i}"))
        total = F.coalesce(carried, F.lit(0)) + F.coalesce(F.col(f"_sum{i}"), F.lit(0))
        outputs[out] = total.cast("int") if out == number else total
    for i, out in enumerate(previous.values()):
        earlier = F.when(F.col("_key") == F.col("_before.key"), F.col(f"_before.values.p{i}"))
        outputs[out] = F.when(F.col("_at_start"), earlier).otherwise(F.col(f"_previous{i}"))
    for i, out in enumerate(following.values()):
        later = F.when(F.col("_key") == F.col("_after.key"), F.col(f"_after.values.f{i}"))
        outputs[out] = F.when(F.col("_at_end"), later).otherwise(F.col(f"_following{i}"))
    return rows.withColumns(outputs).select(*df.columns, *outputs)


def running_sum(df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], value: str,
                name: str, num_slices: int | None = None) -> DataFrame:
    """Per key, the running sum of ``value`` up to and including each row (see :func:`key_sequence`)."""
    return key_sequence(df, keys, order_by, running={value: name}, num_slices=num_slices)


def neighbor_value(df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], value: str,
                   name: str, following: bool = False, num_slices: int | None = None) -> DataFrame:
    """Per key, ``value`` of the previous (or next) row in ``order_by`` order (see :func:`key_sequence`)."""
    if following:
        return key_sequence(df, keys, order_by, following={value: name}, num_slices=num_slices)
    return key_sequence(df, keys, order_by, previous={value: name}, num_slices=num_slices)
