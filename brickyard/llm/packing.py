"""Packing of documents into training sequences of a fixed length.

As few sequences as possible is a bin packing problem whose items are whole numbers up to the sequence length. However many
documents there are, the number of pieces of each length describes the whole problem, so it is solved on these counts:

1. Dominance: for some lengths, one set of at most three pieces is at least as good as every other set with a piece of that length.
   Such sets are fixed for good, which shrinks the problem (Martello and Toth).
2. The remaining pieces go, longest first, to the fullest sequence that has room.

Both steps treat all pieces of a length alike and give recipes with a number of repetitions. Spark counts the pieces, numbers those
of equal length, and looks up each one's place in the recipes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brickyard.llm.common import id_and_text, staged
from brickyard.llm.word_ids import WordIds
from brickyard.operators.relational import broadcast_if_small
from brickyard.session import ship_package

#: A recipe: how often it is used, and how many pieces of each length it holds.
Recipe = tuple[int, dict[int, int]]

#: More pieces of one length than any table has.
_MANY = 1 << 44


def dominating_set(counts: np.ndarray, length: int) -> tuple[int, ...] | None:
    """A set that some best packing uses for a piece of ``length``, if it can be told from sets of up to three pieces.

    ``counts`` has the number of pieces by length; its last index is the capacity. One set dominates another if the other's pieces can be
    put together into groups that each fit in place of one of its pieces.
    """
    left = counts.copy()
    left[length] -= 1
    room = len(counts) - 1 - length
    sizes = np.flatnonzero(left[:room + 1])
    if not len(sizes):
        return (length,)
    largest = int(sizes[-1])
    smallest = np.repeat(sizes[:3], np.minimum(left[sizes[:3]], 3))[:3]
    if largest == room or len(smallest) < 2 or smallest[:2].sum() > room:
        return length, largest
    if len(smallest) == 3 and smallest.sum() <= room:
        return None
    # At most two more pieces fit. For each smaller one, the largest that fits beside it:
    at_most = np.zeros(room + 1, np.int64)
    at_most[sizes] = sizes
    at_most = np.maximum.accumulate(at_most)
    beside = at_most[room - sizes]
    beside = np.where((beside == sizes) & (left[sizes] < 2), at_most[np.maximum(sizes - 1, 0)], beside)
    pairs = beside >= sizes
    better = sizes[pairs & (beside + sizes > largest)]  # pairs that the largest piece alone doesn't match
    if not len(better):
        return length, largest
    second = int(at_most[room - largest])
    if second == largest and left[largest] < 2:
        second = int(at_most[largest - 1])
    return (length, largest, second) if 0 < better[-1] <= second else None


def fix_dominating_sets(counts: np.ndarray) -> list[Recipe]:
    """Take dominating sets out of ``counts`` until none is left."""
    found, before = [], -1
    while before != len(found):
        before = len(found)
        for length in range(len(counts) - 1, 0, -1):
            while counts[length] and (best := dominating_set(counts, length)):
                needed = {x: best.count(x) for x in best}
                times = min(int(counts[x]) // n for x, n in needed.items())
                for x, n in needed.items():
                    counts[x] -= times * n
                found.append((times, needed))
    return found


def best_fit(counts: np.ndarray) -> list[Recipe]:
    """Put the longest pieces first, each into the fullest sequence with enough room."""
    capacity = len(counts) - 1
    by_room: list[list[Recipe]] = [[] for _ in range(capacity)] + [[(_MANY, {})]]
    for length in range(capacity, 0, -1):
        n, room = int(counts[length]), length
        while n:
            if not by_room[room]:
                room += 1
                continue
            times, held = by_room[room].pop()
            fit = min(room // length, n)  # a sequence stays the fullest until it has no more room
            used = min(times, n // fit)
            by_room[room - fit * length].append((used, held | {length: fit}))
            n -= used * fit
            if times > used:
                by_room[room].append((times - used, held))
    return [x for group in by_room for x in group if x[1]]


def pack(counts: np.ndarray) -> list[Recipe]:
    """Recipes that use each piece once; ``counts[n]`` pieces have length ``n``, and the last index is the capacity."""
    left = np.array(counts, np.int64)
    return fix_dominating_sets(left) + best_fit(left)


class Places:
    """Where the pieces of each length go, in the order of their numbers."""

    def __init__(self, recipes: list[Recipe]):
        rows, first, numbered = [], 0, {}
        for times, held in recipes:
            offset = 0
            for length, each in held.items():
                start = numbered.get(length, 0)
                rows.append((length << 44 | start, start, first, each, offset))
                numbered[length] = start + times * each
                offset += length * each
            first += times
        self._keys, self._starts, self._first, self._each, self._offsets = np.array(sorted(rows), np.int64).reshape(-1, 5).T

    def of(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and numbers."""
        at = np.searchsorted(self._keys, lengths << 44 | numbers, "right") - 1
        sequence, place = np.divmod(numbers - self._starts[at], self._each[at])
        return self._first[at] + sequence, self._offsets[at] + place * lengths


def numbers_within(lengths: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Number each length's pieces from what ``seen`` holds on, and count them there."""
    order = np.argsort(lengths, kind="stable")
    ordered = lengths[order]
    found = np.empty(len(lengths), np.int64)
    found[order] = seen[ordered] + np.arange(len(ordered)) - np.searchsorted(ordered, ordered)
    seen += np.bincount(lengths, minlength=len(seen))
    return found


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = 2048, end_id: int | None = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and pack all of them into as few sequences of at most ``capacity`` tokens as it can.

    ``end_id`` is appended to each document. Longer ones are cut into pieces of ``capacity`` tokens, the first of which may be
    shorter. Returns a row per piece: ``doc_id``, ``piece``, ``start`` (its document's ids before it), ``length``, ``ids`` (packed little-endian
    unsigned 32-bit integers), ``sequence_id`` and ``offset``. Null texts count as empty; without an ``end_id`` those have no piece. Rows
    with null or repeated ids are documents of their own, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(ranks_path, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())  # as large as the vocabulary
    rows = id_and_text(docs, id_col, text_col)
    end = b"" if end_id is None else end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = WordIds.of(ranks_path, ranks.value), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for first, encoded in encoder.encode(batch.column("text")):
                found = []
                for row, ids in enumerate(encoded, first):
                    ids += end
                    total = len(ids) // 4
                    ends = range(total % capacity or capacity, total + 1, capacity) if total else ()
                    found += [(row, piece, max(stop - capacity, 0), ids[4 * max(stop - capacity, 0):4 * stop]) for piece, stop in enumerate(ends)]
                if found:
                    places, pieces, starts, ids = zip(*found, strict=True)
                    lengths = np.array([len(x) // 4 for x in ids])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(places)), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths),
                         pa.array(ids, pa.binary()), pa.array(np.full(len(lengths), task, np.int32)), pa.array(numbers_within(lengths, seen))],
                        ["doc_id", "piece", "start", "length", "ids", "task", "number"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    pieces = staged(rows.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary, task int, number long"), "pieces")

    # Pieces are numbered within task and length; those of earlier tasks come first.
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)  # a row per task
    groups = pieces.groupBy("length", "task").agg(F.count("number").alias("n"))
    groups = staged(groups.select("length", "task", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")), "piece-counts")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in groups.groupBy("length").agg(F.sum("n")).collect():  # at most as many rows as a sequence has tokens
        counts[length] = n
    places = spark.sparkContext.broadcast(Places(pack(counts)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths, numbers):
        import pandas as pd

        return pd.DataFrame(dict(zip(("sequence_id", "offset"), places.value.of(lengths.to_numpy(), numbers.to_numpy()), strict=True)))

    numbered = pieces.join(broadcast_if_small(groups.drop("n")), ["length", "task"])
    return numbered.withColumn("place", place("length", F.col("earlier") + F.col("number"))).select(
        "doc_id", "piece", "start", "length", "ids", "place.*")
