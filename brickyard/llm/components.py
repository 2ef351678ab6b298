"""Connected components of a graph that may be too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.llm.common import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach: ``node``, ``component``, from the columns ``a`` and ``b``.

    Edges are pulled towards the smallest neighbour, alternately for larger and smaller neighbours, until every
    component is a star around its smallest node. The number of edges never grows, and the rounds needed
    grow with the logarithm of the graph. Null ends and loops are ignored; nodes without an edge don't appear.
    """
    ends = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("_proper"))
    stars, before = staged(ends.filter("_proper").select("a", "b").distinct(), "edges"), None
    while True:
        state = tuple(stars.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select("b", "least").filter("b > least").toDF("a", "b")
        stars = staged(smaller.union(least.select("a", F.col("least").alias("b"))).distinct(), "edges")
