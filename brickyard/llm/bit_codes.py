"""Nearest neighbours by cosine with randomly rotated one-bit codes.

The index keeps, per vector, the signs of its coordinates after a random rotation, and
one correction scalar: how well the signs represent the vector. From both follow an
estimate of the cosine with any query and a bound on the estimate's error. A search
computes the exact cosine only for vectors whose upper bound reaches the lower bounds
of the best found so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brickyard.llm.common import staged
from brickyard.session import ship_package

#: Width of the error bound in standard deviations of an estimate.
CONFIDENCE = 3.0

#: Queries that one pass over the index compares; they are broadcast together.
QUERIES_PER_PASS = 16_384

#: Queries and vectors compared at a time within a task.
_QUERIES, _VECTORS = 512, 8_192


def rotation(dimension: int, seed: int = 0) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimension, dimension)))
    return q * np.sign(np.diag(r))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def build_index(vectors: DataFrame, seed: int = 0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Index every usable vector: ``vec_id``, ``vector``, ``bits``, ``fidelity``.

    Vectors that are null or zero, or that hold null or non-finite components, are left out, as are those without an id, which a
    result couldn't name, and those of another length than most. Rows with the same id are all indexed.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = rows.filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & usable)
    size = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.filter(F.size("vector") == (size["n"] if size else 0))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            data = _matrix(batch.column("vector"))
            rotated = data / np.linalg.norm(data, axis=1, keepdims=True) @ rotation(data.shape[1], seed)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.array([x.tobytes() for x in np.packbits(rotated > 0, axis=1)], pa.binary()),
                 pa.array(np.abs(rotated).sum(1) / np.sqrt(data.shape[1]))], ["vec_id", "vector", "bits", "fidelity"])

    return staged(rows.mapInArrow(encode, "vec_id long, vector array<double>, bits binary, fidelity double"), "bit-codes")


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def search(index: DataFrame, queries: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """The ``k`` nearest vectors of the index for each query, the query's own id excepted.

    ``queries`` has the columns ``vec_id`` and ``vector``, as the index does. Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``, the exact cosine; of equally near vectors the smaller id comes first. All queries meet all vectors, in passes
    of a fixed number of queries, so memory stays bounded. A query without any candidate has no rows.
    """
    spark = index.sparkSession
    ship_package(spark)
    passes = max(1, -(-queries.count() // QUERIES_PER_PASS))
    part = F.pmod(F.xxhash64("vec_id"), F.lit(passes))
    schema = "query_id long, vec_id long, score double"
    found = []
    for i in range(passes):
        block = queries.filter(part == i).select("vec_id", "vector").orderBy("vec_id").toPandas()
        if len(block):
            shared = spark.sparkContext.broadcast((block["vec_id"].to_numpy(), np.array(block["vector"].tolist(), np.float64)))
            found.append(index.mapInArrow(_compare(shared, k, seed), schema))
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")


def _compare(shared, k: int, seed: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = shared.value
        queries = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        dimension = queries.shape[1]
        rotated = (queries @ rotation(dimension, seed)).astype(np.float32)
        best = [(np.zeros(0, np.int64), np.zeros(0))] * len(query_ids)
        floor = np.full(len(query_ids), -2.0)  # the k-th best exact cosine so far
        for batch in (b.slice(at, _VECTORS) for b in batches for at in range(0, b.num_rows, _VECTORS)):
            ids, data = batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"))
            data /= np.linalg.norm(data, axis=1, keepdims=True)
            bits = np.frombuffer(b"".join(batch.column("bits").to_pylist()), np.uint8).reshape(len(ids), -1)
            signs = np.unpackbits(bits, axis=1, count=dimension).astype(np.float32) * 2 - 1
            fidelity = batch.column("fidelity").to_numpy()
            error = CONFIDENCE * np.sqrt(np.maximum(1 - fidelity ** 2, 0) / max(dimension - 1, 1)) / fidelity
            for start in range(0, len(query_ids), _QUERIES):
                estimates = rotated[start:start + _QUERIES] @ signs.T / (np.sqrt(dimension) * fidelity)
                certain = estimates - error
                certain[query_ids[start:start + _QUERIES, None] == ids] = -2
                if len(ids) > k:
                    np.maximum(floor[start:start + _QUERIES], np.partition(certain, -k, axis=1)[:, -k], out=floor[start:start + _QUERIES])
                for q, row in enumerate(estimates + error, start):
                    near = np.flatnonzero((row >= floor[q]) & (ids != query_ids[q]))
                    if len(near):
                        all_ids = np.concatenate([best[q][0], ids[near]])
                        scores = np.concatenate([best[q][1], (data[near] * queries[q]).sum(1)])
                        top = _best(all_ids, scores, k)
                        best[q] = all_ids[top], scores[top]
                        if len(top) == k:
                            floor[q] = max(floor[q], scores[top[-1]])
        counts = [len(x) for x, _ in best]
        if sum(counts):
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(query_ids, counts)), pa.array(np.concatenate([x for x, _ in best])),
                                              pa.array(np.concatenate([x for _, x in best]))], ["query_id", "vec_id", "score"])

    return compare
