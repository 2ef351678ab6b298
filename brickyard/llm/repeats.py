"""Removal of long byte strings that occur more than once in a corpus.

A suffix array over the whole corpus would show every repeat, as equal strings begin
neighbouring suffixes. This job sorts only suffixes that can have an equal neighbour:

1. Each string of the given length has an anchor: the smallest hash among the short
   strings that start in its first bytes. Consecutive strings with the same anchor form a
   stretch. Equal strings have equal anchors and agree in the bytes after it, which
   are the stretch's key.
2. Stretches with equal bytes repeat as a whole. Only where different stretches have the
   same key, at the edges of repeats, must single positions be compared.
3. One copy of each such stretch goes to the task of its key. There, a difference-cover
   suffix array is built over all of them, and the strings at neighbouring suffixes are compared.
   A key with more stretches than one array should cover, such as a passage that many documents
   quote, is spread over tasks: its strings are counted by their hash and distance to the anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.llm.common import id_and_text, staged, text_chunks
from brickyard.llm.suffixes import suffix_array
from brickyard.operators.relational import broadcast_if_small
from brickyard.session import ship_package

#: Bytes hashed at each position to find anchors: two words of eight.
_SHORT = 16

#: Bytes that one suffix array covers at most; building it takes about 75 times as much memory.
_SORTED_BYTES = 1_000_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64((1 << 27) - 1)


def stretches(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last start position of each stretch of ``data`` (bytes), and its anchor's position."""
    window, n = length // 4, len(data) - length + 1
    if n < 1:
        return (np.zeros(0, np.int64),) * 3
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))  # the eight bytes at each position
    rolling = words[:-(_SHORT - 8)] * _FACTOR + words[_SHORT - 8:]
    rolling = (rolling ^ rolling >> np.uint64(32)) * _FACTOR
    least = rolling & ~_PLACE | np.arange(len(rolling), dtype=np.uint64)  # of equal hashes the first counts
    width = 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchors = (least[:n] & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    return first, np.r_[first[1:], n] - 1, anchors[first]


def _hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each part of ``data``."""
    parts = zip(starts.tolist(), ends.tolist(), strict=True)
    return np.fromiter((xxhash.xxh3_64_intdigest(data[a:b]) for a, b in parts), np.uint64, len(starts)).view(np.int64)


def repeated_starts(parts: list[bytes], length: int) -> list[np.ndarray]:
    """For each part, whether the string at each of its first ``len(part) - length + 1`` positions starts at another of them, too."""
    counts = np.array([len(x) - length + 1 for x in parts])
    letters = np.frombuffer(b"".join(x + b"\xff" for x in parts), np.uint8)  # UTF-8 has no such byte
    begins = np.cumsum([0, *(len(x) + 1 for x in parts)])[:-1]
    own = np.zeros(len(letters), bool)
    own[np.repeat(begins - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())] = True
    order = suffix_array(letters.astype(np.int64) + 1)
    order = order[own[order]]
    words = np.ndarray(len(letters) - 7, "<u8", letters, strides=(1,))  # the eight bytes at each position
    equal = np.arange(len(order) - 1)
    for at in [length - 8, *range(0, length - 8, 8)]:  # the ends first, as neighbours mostly begin alike
        equal = equal[words[order[equal] + at] == words[order[equal + 1] + at]]
    found = np.zeros(len(letters), bool)
    found[order[equal]] = found[order[equal + 1]] = True
    return [found[b:b + n] for b, n in zip(begins, counts, strict=True)]


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else in the corpus.

    Texts count as UTF-8; strings never cross documents, and are judged on the input. Returns ``doc_id``, ``n_bytes``,
    ``spans`` (removed runs as start and end) and ``kept``, the remaining bytes. Null and short texts are kept as they
    are; rows with the same id or text are separate documents.
    """
    ship_package(docs.sparkSession)
    rows = id_and_text(docs, id_col, text_col).withColumn("text_key", F.xxhash64("text"))
    covered = length - length // 4  # bytes from the anchor on that all strings of a stretch hold

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_chunks(batch, "text"):
                found = []
                for key, data in zip(batch.column("text_key").slice(start).to_numpy(), (text.encode() for text in texts), strict=False):
                    first, last, anchor = stretches(np.frombuffer(data, np.uint8), length)
                    found.append((np.full(len(first), key), first, last, _hashes(data, anchor, anchor + covered),
                                  _hashes(data, first, last + length)))
                columns = [pa.array(np.concatenate(x)) for x in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["text_key", "first", "last", "key", "stretch"])

    places = rows.mapInArrow(describe, "text_key long, first long, last long, key long, stretch long")
    kinds = places.groupBy("key", "stretch").agg(F.count("first").alias("n"), F.min(F.struct("text_key", "first")).alias("one"))
    keys = kinds.groupBy("key").agg(F.sum("n").alias("total"), F.count("stretch").alias("kinds")).filter("total > 1")
    kinds = staged(kinds.join(keys, "key").select("key", "stretch", "n", "kinds", "one.*"), "repeated-stretches")

    # The edges: stretches that share a key with different ones. None is longer than ``length`` and a quarter.
    crowded = F.col("kinds") > _SORTED_BYTES // (length + length // 4)
    edge = F.struct("first", "key", "stretch")

    kind = rows.schema["doc_id"].dataType.simpleString()

    def with_edges(chosen: DataFrame, name: str) -> DataFrame:
        edges = chosen.groupBy("text_key").agg(F.collect_list(edge).alias("edges"))
        return rows.join(broadcast_if_small(staged(edges, name)), "text_key").select("text", "edges")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, own in zip(batch.column("text"), batch.column("edges"), strict=True):
                data = text.as_py().encode()
                first, last, _ = stretches(np.frombuffer(data, np.uint8), length)
                ends = dict(zip(first.tolist(), last.tolist(), strict=True))
                found += [(e["key"], e["stretch"], data[e["first"]:ends[e["first"]] + length]) for e in own.as_py()]
            yield pa.RecordBatch.from_pydict({"key": pa.array([x[0] for x in found], pa.int64()), "stretch": pa.array([x[1] for x in found], pa.int64()),
                                              "data": pa.array([x[2] for x in found], pa.binary())})

    pieces = with_edges(kinds.filter((F.col("kinds") > 1) & ~crowded), "edges") \
        .mapInArrow(cut, "key long, stretch long, data binary").repartition("key").sortWithinPartitions("key")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True))
        waiting, size = [], 0
        for _, group in groupby(rows, itemgetter(0)):  # stretches of one key stay together
            group = [(stretch, data) for _, stretch, data in group]
            more = sum(len(data) for _, data in group)
            if waiting and size + more > _SORTED_BYTES:
                yield _flags(waiting, length)
                waiting, size = [], 0
            waiting += group
            size += more
        if waiting:
            yield _flags(waiting, length)

    flags = pieces.mapInArrow(compare, "stretch long, starts array<int>")

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, own in zip(batch.column("text"), batch.column("edges"), strict=True):
                data = text.as_py().encode()
                first, last, anchor = stretches(np.frombuffer(data, np.uint8), length)
                at = np.searchsorted(first, [e["first"].as_py() for e in own])
                sizes = last[at] - first[at] + 1
                offsets = np.concatenate([np.arange(n) for n in sizes])
                starts = np.repeat(first[at], sizes) + offsets
                yield pa.RecordBatch.from_pydict({
                    "key": np.repeat([e["key"].as_py() for e in own], sizes), "stretch": np.repeat([e["stretch"].as_py() for e in own], sizes),
                    "start": offsets.astype(np.int32), "distance": np.repeat(anchor[at], sizes) - starts, "string": _hashes(data, starts, starts + length)})

    if not kinds.filter(crowded).isEmpty():
        strings = with_edges(kinds.filter(crowded), "crowded-edges").mapInArrow(spell, "key long, stretch long, start int, distance long, string long")
        strings = staged(strings, "crowded-strings")
        same = ["key", "distance", "string"]
        repeated = strings.groupBy(same).agg(F.count("start").alias("n")).filter("n > 1").select(same)
        found = strings.join(broadcast_if_small(staged(repeated, "crowded-repeats")), same)
        flags = flags.union(found.groupBy("stretch").agg(F.collect_list("start").alias("starts")))
    # Where a stretch occurs more than once, all of its strings do.
    whole = kinds.filter("n > 1").select("stretch", F.lit(None).cast("array<int>").alias("starts"))
    flags = staged(flags.join(whole, "stretch", "left_anti").filter("size(starts) > 0").union(whole), "repeated-starts")
    found = places.join(broadcast_if_small(flags), "stretch").groupBy("text_key").agg(F.collect_set(F.struct("first", "last", "starts")).alias("repeats"))

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("text_key"), _covered(batch.column("repeats"), length)], ["text_key", "spans"])

    # Texts meet only the few runs to remove, not their many stretches.
    spans_type = "array<struct<start: long, end: long>>"
    found = found.mapInArrow(cover, f"text_key long, spans {spans_type}")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes = [], []
            for text, runs in zip(batch.column("text"), batch.column("spans"), strict=True):
                data, runs = text.as_py().encode(), runs.as_py()
                starts, ends = [x["start"] for x in runs], [x["end"] for x in runs]
                kept.append(b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)], strict=True)))
                sizes.append(len(data))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), batch.column("spans"), pa.array(kept, pa.binary())],
                                             ["doc_id", "n_bytes", "spans", "kept"])

    joined = rows.join(broadcast_if_small(staged(found, "repeats")), "text_key", "left")
    joined = joined.select("doc_id", "text", F.coalesce("spans", F.array().cast(spans_type)).alias("spans"))
    return joined.mapInArrow(remove, f"doc_id {kind}, n_bytes long, spans {spans_type}, kept binary")


def _flags(waiting: list[tuple[int, bytes]], length: int) -> pa.RecordBatch:
    found = repeated_starts([data for _, data in waiting], length)
    return pa.RecordBatch.from_arrays([pa.array([x for x, _ in waiting], pa.int64()),
                                       pa.array([np.flatnonzero(x).astype(np.int32) for x in found], pa.list_(pa.int32()))], ["stretch", "starts"])


def _covered(repeats: pa.ListArray, length: int) -> pa.ListArray:
    """For each text the maximal runs of bytes that its repeated strings cover.

    A repeat is a stretch with the starts of its repeated strings, or with null if all of them are repeated.
    """
    rows, owner = repeats.flatten(), pc.list_parent_indices(repeats).to_numpy()
    first, last, starts = (rows.field(name) for name in ("first", "last", "starts"))
    first, last, whole = first.to_numpy(), last.to_numpy(), starts.is_null().to_numpy(zero_copy_only=False)
    single = pc.list_value_length(starts).fill_null(0).to_numpy()
    begin = np.r_[first[whole], np.repeat(first, single) + starts.flatten().to_numpy()]
    end = np.r_[last[whole], begin[whole.sum():]] + length
    text = np.r_[owner[whole], np.repeat(owner, single)].astype(np.int64) << 32  # far apart, so runs of different texts never touch
    order = np.argsort(text + begin)
    begin, end = (text + begin)[order], np.maximum.accumulate((text + end)[order])
    opens = np.flatnonzero(np.r_[True, begin[1:] > end[:-1]][:len(begin)])
    closes = np.r_[opens[1:], len(begin)][:len(opens)] - 1
    begin, end = begin[opens], end[closes]
    offsets = np.r_[0, np.cumsum(np.bincount(begin >> 32, minlength=len(repeats)))]
    mask = (1 << 32) - 1
    runs = pa.StructArray.from_arrays([pa.array(begin & mask), pa.array(end & mask)], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs)
