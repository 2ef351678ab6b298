"""Mixing sources to target weights by weighted fair queueing.

Each source's documents queue in shuffled order. A document's virtual finish time is
the number of words of its source up to and including it, divided by the source's
target. Served in order of finish time, all sources progress at the pace of their
weights at every point; the mix ends where the total reaches the budget. A source
whose target exceeds its size is served again in the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brickyard.llm.common import staged

#: Times that a document may be used.
MOST_REPEATS = 2


def word_count(text: Column) -> Column:
    """Number of words, separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Each source's share of the mix, from one row (``source``, ``source_size``) per source.

    Sources ordered by code point, null last, weigh ``weights`` in turn. The mix holds
    ``share`` times all words. No target exceeds ``most_repeats`` times its source's size;
    what is cut off goes to the others by weight. Adds ``target``.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    rows = sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double"))
    rows = rows.withColumn("_most", F.col("source_size") * F.lit(float(most_repeats)))
    # The sources that fill up first come first; those from the first that doesn't share the rest by weight.
    filling = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    everyone = Window.partitionBy(F.lit(0))
    rows = rows.withColumns({
        "_filled": F.coalesce(F.sum("_most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
        "_open": F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing)),
        "_budget": F.sum("source_size").over(everyone) * F.lit(float(share)),
    })
    level = (F.col("_budget") - F.col("_filled")) / F.col("_open")
    level = F.max(F.when(level * F.col("_weight") <= F.col("_most"), level)).over(everyone)
    return rows.select("source", "source_size", F.least("_most", F.coalesce(level * F.col("_weight"), F.col("_most"))).alias("target"))


def _running_size(rows: DataFrame, slices: int) -> DataFrame:
    """Add ``_served``: the words of the row's source up to and including it, in shuffled order.

    The order is cut at fixed points into slices of about equal size, so even a source that
    holds most rows is summed by many tasks.
    """
    rows = rows.withColumn("_slice", F.floor(F.col("_place") * slices))
    own = Window.partitionBy("source", "_slice").orderBy("_place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("source", "_slice").agg(F.sum("size").alias("_sum")).select(
        F.col("source").alias("_source"), F.col("_slice").alias("_of"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    rows = rows.withColumn("_own", F.sum("size").over(own))
    joined = rows.join(before, rows["source"].eqNullSafe(before["_source"]) & (rows["_slice"] == before["_of"]))
    return joined.withColumn("_served", F.col("_before") + F.col("_own")).drop("_slice", "_own", "_source", "_of", "_before")


def _last_served(entries: DataFrame, budget: float, slices: int) -> float:
    """The finish time at which the words served reach the budget."""
    entries = entries.withColumn("_slice", F.floor(F.col("_finish") * slices))
    order = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, 0)  # over one row per slice
    totals = entries.groupBy("_slice").agg(F.sum("size").alias("_sum")).select("_slice", "_sum", F.sum("_sum").over(order).alias("_total"))
    last = totals.filter(F.col("_total") > budget).orderBy("_slice").first()
    if last is None:
        return float("inf")
    # Only the slice in which the budget runs out has to be sorted.
    within = Window.orderBy("_finish").rangeBetween(Window.unboundedPreceding, 0)
    served = entries.filter(F.col("_slice") == last["_slice"]).withColumn("_total", F.sum("size").over(within))
    fits = served.filter(F.col("_total") <= budget - (last["_total"] - last["_sum"])).agg(F.max("_finish")).first()[0]
    return fits if fits is not None else last["_slice"] / slices


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, most_repeats: int = MOST_REPEATS, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", order_col: str | None = None) -> DataFrame:
    """How often the mix uses each document.

    Columns: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (words of its source in the mix),
    ``copies`` (0 to ``most_repeats``). Documents are used whole. The shuffled order follows from a hash of ``order_col``
    (the id, if not given), text and ``seed``, so reruns agree however the table is stored. Null sources form one source;
    documents without words are not used; an empty table gives an empty result.
    """
    place = F.xxhash64(F.col(order_col or id_col), F.col(text_col), F.lit(seed)) / F.lit(2.0 ** 64) + 0.5
    rows = staged(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                              F.least(place, F.lit(1 - 2.0 ** -52)).alias("_place")), "mix-sizes")
    targets = staged(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most_repeats),
                     "mix-targets").withColumnRenamed("source", "_source")
    slices = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    queue = _running_size(rows, slices)
    queue = staged(queue.join(targets, queue["source"].eqNullSafe(targets["_source"])).drop("_source", "_place"), "mix-queue")
    finish = [(F.col("_served") + n * F.col("source_size")) / F.when(F.col("target") > 0, F.col("target")) for n in range(most_repeats)]
    entries = queue.select("size", F.explode(F.array(*finish)).alias("_finish")).filter("size > 0 and _finish < 2")
    budget = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]
    last = F.lit(_last_served(entries, budget, slices))
    copies = sum((F.when((F.col("size") > 0) & (f <= last), 1).otherwise(0) for f in finish), F.lit(0))
    return queue.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))
