"""Centroid clustering over a vector-approximation file.

The vectors are whole numbers and lie in files of fixed-width rows. A table beside them holds one small cell per component. For
given centroids, lookup tables turn a vector's cells into an interval per centroid that holds its distance, relative to the distance
from a point amid all centroids, which shortens the intervals. Where one interval lies below all others the vector's cluster is known, and
only the other vectors are fetched from the files.

Centroids move by what changes: a round fetches vectors that may have left their cluster, and corrects the clusters' sums by them. All
arithmetic is on whole numbers, so results are exact and don't depend on how Spark divides the work.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.llm.common import staged
from brickyard.session import scratch_path, ship_package

#: Cells per component. Their numbers take a byte.
CELLS = 256

#: Largest component, so that squared distances fit 64 bits.
LARGEST = 1 << 27

#: Bytes between two wanted vectors that are read rather than skipped.
_GAP = 1 << 16


@dataclass
class VectorFile:
    """Stored vectors: ``cells`` has ``vec_id``, ``file``, ``place`` and ``cells`` of each; component i of cell c starts at ``low[i] + c * width[i]``."""

    folder: str
    cells: DataFrame
    low: np.ndarray
    width: np.ndarray


def store_vectors(vectors: DataFrame, dimension: int = 64, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding") -> VectorFile:
    """Store every vector with ``dimension`` components, none of them null or non-finite, each as floor(``scale`` * component).

    A component that is 2**27 or more after scaling is an error, as distances would not fit 64 bits. One very large component makes the cells
    wide, so that more vectors have to be fetched; results stay the same.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.filter((F.size("vector") == dimension) & finite).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))
    ends = rows.agg(*[f(F.get("vector", F.lit(i))) for f in (F.min, F.max) for i in range(dimension)]).first()
    low, high = np.array([x or 0 for x in ends], np.int64).reshape(2, dimension)
    if max(-low.min(), high.max()) >= LARGEST:
        raise ValueError(f"a component is {LARGEST} or more after scaling")
    width = (high - low) // CELLS + 1
    folder = scratch_path(spark, "vectors")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, out, written = f"{uuid.uuid4().hex}.i4", None, 0  # files of lost tasks are never referred to
        for batch in batches:
            if batch.num_rows:
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}")
                data = batch.column("vector").flatten().to_numpy().reshape(-1, dimension)
                out.write(data.astype("<i4").tobytes())
                cells = ((data - low) // width).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array([name] * len(data)), pa.array(np.arange(written, written + len(data))),
                     pa.array([x.tobytes() for x in cells], pa.binary())], ["vec_id", "file", "place", "cells"])
                written += len(data)
        if out is not None:
            out.close()

    kind = rows.schema["vec_id"].dataType.simpleString()
    return VectorFile(folder, staged(rows.mapInArrow(write, f"vec_id {kind}, file string, place long, cells binary"), "cells"), low, width)


def _fetch(store: fs.FileSystem, path: str, places: np.ndarray, dimension: int) -> np.ndarray:
    """The vectors at ascending places of a file; near ones are read together."""
    size, found = 4 * dimension, []
    with store.open_input_file(path) as f:
        for run in np.split(places, np.flatnonzero(np.diff(places) * size > _GAP) + 1):
            data = np.frombuffer(f.read_at(int(run[-1] - run[0] + 1) * size, int(run[0]) * size), "<i4")
            found.append(data.reshape(-1, dimension)[run - run[0]])
    return np.concatenate(found).astype(np.int64)


class Intervals:
    """Tells vectors' nearest centroids from their cells, where these suffice."""

    def __init__(self, centroids: np.ndarray, low: np.ndarray, width: np.ndarray):
        amid = centroids.sum(0) // len(centroids)
        slope = -2 * (centroids - amid)  # of the distance to a centroid, less that to the point amid them
        starts = low + np.arange(CELLS)[:, None] * width
        ends = starts + width - 1
        self._tables = np.minimum(starts[:, None] * slope, ends[:, None] * slope).transpose(2, 0, 1).copy()
        self._least = (centroids ** 2).sum(1) - (amid ** 2).sum()
        self._length = (np.abs(slope) * (width - 1)).sum(1)
        # Of equal centroids only the first gets vectors.
        self._later = np.array([any((x == y).all() for y in centroids[:i]) for i, x in enumerate(centroids)])

    def nearest(self, cells: np.ndarray) -> np.ndarray:
        """The nearest centroid of each vector, or -1 if intervals overlap."""
        least = np.tile(self._least, (len(cells), 1))
        for table, own in zip(self._tables, cells.T, strict=True):
            least += table[own]
        least[:, self._later] = np.iinfo(np.int64).max // 2
        best = (least + self._length).argmin(1)
        rows = np.arange(len(cells))
        most = least[rows, best] + self._length[best]
        least[rows, best] = np.iinfo(np.int64).max
        return np.where(most < least.min(1), best, -1)


def _nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids ** 2).sum(1) - 2 * vectors @ centroids.T).argmin(1)


def _groups(batch: pa.RecordBatch, dimension: int) -> Iterator[tuple[str, np.ndarray, np.ndarray, pa.Array]]:
    """A batch's vectors by file: its name, their places, cells and ids."""
    files = batch.column("file").dictionary_encode()
    cells = np.frombuffer(b"".join(batch.column("cells").to_pylist()), np.uint8).reshape(-1, dimension)
    places, of = batch.column("place").to_numpy(), files.indices.to_numpy()
    for i, name in enumerate(files.dictionary.to_pylist()):
        rows = np.flatnonzero(of == i)
        rows = rows[np.argsort(places[rows], kind="stable")]
        yield name, places[rows], cells[rows], batch.column("vec_id").take(pa.array(rows))


def _moves(stored: VectorFile, old: np.ndarray | None, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How the clusters' sizes and sums change if ``new`` centroids replace the ``old`` ones."""
    folder, low, width = stored.folder, stored.low, stored.width
    k, dimension = new.shape

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        sizes, sums = np.zeros(k, np.int64), np.zeros((k, dimension), np.int64)
        intervals = [Intervals(x, low, width) for x in (new, old) if x is not None]
        for batch in batches:
            for name, places, cells, _ in _groups(batch, dimension):
                near = [x.nearest(cells) for x in intervals]
                wanted = np.flatnonzero((near[0] < 0) | (near[0] != near[-1]) | (old is None))
                if len(wanted):
                    data = _fetch(store, f"{root}/{name}", places[wanted], dimension)
                    for sign, centroids in ((1, new), (-1, old)):
                        if centroids is not None:
                            cluster = _nearest(data, centroids)
                            sizes += sign * np.bincount(cluster, minlength=k)
                            np.add.at(sums, cluster, sign * data)
        yield pa.RecordBatch.from_arrays([pa.array(range(k), pa.int32()), pa.array(sizes), pa.array(sums.tolist(), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    parts = stored.cells.mapInArrow(compare, "cluster int, n long, sums array<long>")
    values = parts.select("cluster", F.posexplode(F.array_append("sums", F.col("n"))).alias("part", "value"))
    found = np.zeros((k, dimension + 1), object)
    for cluster, part, value in values.groupBy("cluster", "part").agg(F.sum(F.col("value").cast("decimal(38,0)"))).collect():  # a row per component
        found[cluster, part] = int(value)
    return found[:, -1], found[:, :-1]


def learn_centroids(stored: VectorFile, k: int = 8, rounds: int = 10, seed: int = 3) -> np.ndarray:
    """Lloyd's algorithm: the centroids after ``rounds`` rounds, one per row.

    They start as the ``k`` vectors whose ids have the smallest digests (all, if there are fewer). Each round assigns every vector to its nearest
    centroid, of equally near ones the first, and moves each centroid to the rounded-down mean of its vectors. One without vectors stays.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    store, root = fs.FileSystem.from_uri(stored.folder)
    first = stored.cells.select("file", "place").orderBy(digest, "cells", "file", "place").limit(k).collect()
    new = np.array([_fetch(store, f"{root}/{r.file}", np.array([r.place]), len(stored.low))[0] for r in first], np.int64).reshape(-1, len(stored.low))
    old, sizes, sums = None, 0, 0
    for _ in range(rounds if len(new) else 0):
        moved = _moves(stored, old, new)
        sizes, sums = sizes + moved[0], sums + moved[1]
        old, new = new, np.array([s // n if n else c for n, s, c in zip(sizes, sums, new, strict=True)], np.int64)
        if (old == new).all():  # and so in all later rounds
            break
    return new


def assign(stored: VectorFile, centroids: np.ndarray) -> DataFrame:
    """Every stored vector's nearest centroid: ``vec_id``, ``cluster`` and ``distance``, the squared Euclidean one."""
    folder, low, width = stored.folder, stored.low, stored.width

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        intervals = Intervals(centroids, low, width) if len(centroids) else None
        for batch in batches:
            for name, places, cells, ids in _groups(batch, len(low)):
                data, cluster = _fetch(store, f"{root}/{name}", places, len(low)), intervals.nearest(cells)
                open_ = cluster < 0
                cluster[open_] = _nearest(data[open_], centroids)
                distance = ((data - centroids[cluster]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    kind = stored.cells.schema["vec_id"].dataType.simpleString()
    return stored.cells.mapInArrow(measure, f"vec_id {kind}, cluster int, distance long")


def with_inertia(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add each cluster's ``centroid``, and the distances summed over it and over all: ``cluster_inertia``, ``inertia``."""
    assigned = staged(assigned, "clusters")
    sums = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())  # a row per cluster
    rows = [(i, centroids[i].tolist(), n, sum(sums.values())) for i, n in sums.items()]
    clusters = assigned.sparkSession.createDataFrame(rows, "cluster int, centroid array<long>, cluster_inertia long, inertia long")
    return assigned.join(F.broadcast(clusters), "cluster")
