"""Exact Jaccard join of documents on their word shingles.

Two documents link if their sets of shingles are alike enough. Links lead to groups,
which are what the join returns, so copies are never expanded into pairs.

1. Documents with equal sets form a class; classes are compared from here on.
2. Each large set is dealt into more segments than the number of shingles in which linked
   sets of its size can differ, so linked sets have at least one segment in common. Documents
   that merely quote the same passage rarely do: their own shingles are spread over all
   segments. In small sets that segment could be empty. They are compared by their rarest
   shingles instead, as many as it takes for linked sets to share one. Common phrases would
   connect ever more sets as a corpus grows, rare ones don't. Classes that share a
   segment or such a shingle, directly or through others, form a block. Most documents are in none.
3. Within a block, an inverted index answers T-occurrence searches: which sets hold at
   least T of a set's shingles? The short lists are merged; the sets that could still
   reach T are then looked up in the long lists by binary search (DivideSkip).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.llm.common import id_and_text, staged
from brickyard.llm.components import connected_components
from brickyard.operators.relational import broadcast_if_small
from brickyard.session import ship_package

#: Sizes are classed by powers of this; all sets of a class, and those just below it, use the same number of segments.
CLASS_WIDTH = 1.5

#: Size classes that end below this many shingles are compared by their rarest shingles, the others by segments of two or
#: more shingles. (At 80 %, linked sets of 130 shingles have no such segment in common with a chance of about 1e-13.)
SMALL_SET = 130

#: Shingles that one search task holds at most, about; larger blocks are cut into shards that are compared in pairs.
TASK_SHINGLES = 2_000_000

#: Shingles, at most, whose number of texts is known when a small set's rarest are chosen; all others count as rarer than these.
#: This decides what is compared with what, not what links.
COMMON_SHINGLES = 1_000_000

_BOUNDS = CLASS_WIDTH ** np.arange(100)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_NONE_COMMON = np.zeros(0, np.uint64), np.zeros(0, np.int8)


def shingle_set(text: str, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``size`` words, with A-Z in lower case.

    A text with fewer words has one run of all of them; a text without words has none.
    """
    words = np.array(list(map(xxhash.xxh3_64_intdigest, text.encode().lower().split())), np.uint64)
    size = min(size, len(words))
    found = np.full(len(words) - size + 1 if size else 0, size, np.uint64)
    for i in range(size):
        found = (found ^ words[i:i + len(found)]) * _FACTOR
        found ^= found >> np.uint64(29)
    return np.unique(found)


def search_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The group of each set, by the index of a member: linked sets are in one group.

    Only sets outside the largest group have to search: of two linked sets in different groups, one is outside.
    """
    sizes = np.array([len(x) for x in sets])
    group = np.arange(len(sets))
    if len(sets) < 2:
        return group
    owner = np.repeat(group, sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    keys, ends = values[starts], np.r_[starts[1:], len(values)]
    waiting = np.ones(len(sets), bool)
    while True:
        outside = waiting & (group != np.bincount(group).argmax())
        if not outside.any():
            return group
        x = int(outside.argmax())
        waiting[x] = False
        for y in _search(sets[x], x, sizes, percent, keys, starts, ends, owner, group):
            if group[y] != group[x]:
                group[group == group[y]] = group[x]


def _search(own: np.ndarray, x: int, sizes: np.ndarray, percent: int, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray,
            owner: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Sets of other groups that link with set ``x``."""
    least = -(-percent * len(own) // 100)
    at = np.searchsorted(keys, own)
    lengths = ends[at] - starts[at]
    at = at[np.argsort(lengths, kind="stable")]
    n_long = min(least - 1, int(least / (0.01 * np.log2(lengths.max() + 1) + 1)))
    short, long = at[:len(at) - n_long], at[len(at) - n_long:]
    found, shared = np.unique(np.concatenate([owner[starts[i]:ends[i]] for i in short]), return_counts=True)
    needed = -(-percent * (sizes[found] + len(own)) // (100 + percent))  # shared shingles, by size of the other set
    open_ = (shared >= needed - n_long) & (group[found] != group[x]) & (needed <= np.minimum(sizes[found], len(own)))
    found, shared, needed = found[open_], shared[open_], needed[open_]
    for left, i in zip(range(n_long, 0, -1), long, strict=True):
        open_ = shared + left >= needed
        found, shared, needed = found[open_], shared[open_], needed[open_]
        if not len(found):
            break
        members = owner[starts[i]:ends[i]]
        place = np.minimum(np.searchsorted(members, found), len(members) - 1)
        shared = shared + (members[place] == found)
    return found[shared >= needed]


def common_shingles(rows: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that most short texts share, sorted, and for each the power of two that its number of texts reaches."""
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text.as_py(), size) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))], ["shingle"])

    short = rows.filter(F.length("text") < 10 * SMALL_SET).select("text")
    counts = short.mapInArrow(shingles, "shingle long").groupBy("shingle").agg(F.count("shingle").alias("n")).filter("n > 1")
    counts = staged(counts.select("shingle", F.floor(F.log2("n")).cast("byte").alias("level")), "common-shingles")
    least, total = 127, 0
    for level, n in sorted(counts.groupBy("level").count().collect(), reverse=True):
        total += n
        if total > COMMON_SHINGLES:
            break
        least = level
    found = counts.filter(F.col("level") >= least).toArrow()  # columns take a tenth of the memory that rows would
    shingle = found["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingle)
    return shingle[order], found["level"].to_numpy()[order]


def rarest_first(own: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """A set's shingles in an order that is the same for all sets: rare ones first, equally rare ones by their hash."""
    known, levels = common
    if not len(known):
        return own
    at = np.minimum(np.searchsorted(known, own), len(known) - 1)
    return own[np.argsort(np.where(known[at] == own, levels[at], 0), kind="stable")]


def segments(own: np.ndarray, percent: int, common: tuple[np.ndarray, np.ndarray] = _NONE_COMMON) -> np.ndarray:
    """Hashes of which linked sets share at least one: a set's rarest, its segments, or both if it can link with larger sets."""
    if not len(own):
        return np.zeros(0, np.int64)
    found = []
    k = size_class = int(np.searchsorted(_BOUNDS, len(own), "right"))
    while k == size_class or 100 * len(own) >= percent * _BOUNDS[k - 1]:  # sets of class k can link with this one
        if _BOUNDS[k] < SMALL_SET:
            found = [rarest_first(own, common)[:len(own) + percent * len(own) // -100 + 1]]  # linked sets lack no more than all but one of these
        else:
            n = int(2 * _BOUNDS[k] * (100 - percent) / (100 + percent)) + 1
            segment = (own >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)
            starts = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
            hashes = np.add.reduceat((own ^ own >> np.uint64(31)) * _FACTOR, starts)
            hashes = (hashes ^ (segment[starts] << np.uint64(8) | np.uint64(k))) * _FACTOR
            hashes ^= hashes >> np.uint64(29)
            found.append(hashes[np.diff(np.r_[starts, len(own)]) > 1])
        k += 1
    return np.concatenate(found).view(np.int64)


def link_documents(docs: DataFrame, percent: int = 80, size: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to, itself included. A text that
    is null or has no words has no shingles and no links. Rows with the same id stay separate
    documents; a null id is kept but never names a group. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = id_and_text(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    common = spark.sparkContext.broadcast(common_shingles(rows, size))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text.as_py(), size) for text in batch.column("text")]
            counts = [len(x) for x in found]
            keys = [xxhash.xxh3_64_intdigest(x.tobytes()) - (1 << 63) for x in found]
            parts = [segments(x, percent, common.value) for x in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(keys, pa.int64()),
                                              pa.array(parts, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "key", "segments"])

    sets = staged(rows.mapInArrow(describe, "doc_id long, n_shingles long, key long, segments array<long>"), "shingle-sets")
    with_words = sets.filter("n_shingles > 0")
    classes = with_words.groupBy("key").agg(F.min("doc_id").alias("first_id"))
    parts = with_words.select("key", F.explode("segments").alias("segment"))
    shared = parts.groupBy("segment").agg(F.min("key").alias("least"), F.max("key").alias("most")).filter("least < most")
    shared = staged(shared.select("segment", "least"), "shared-segments")
    blocks = connected_components(parts.join(broadcast_if_small(shared), "segment").select(F.col("key").alias("a"), F.col("least").alias("b")))

    members = staged(with_words.join(broadcast_if_small(blocks.withColumnRenamed("node", "key")), "key").groupBy("key", "component").agg(
        F.min_by(F.struct("doc_id", "n_shingles"), F.struct(F.isnull("doc_id"), "doc_id")).alias("one")).select("key", "component", "one.*"), "block-members")
    total = members.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    shards = F.ceil(F.col("total") / TASK_SHINGLES)
    members = staged(members.join(total, "component").select("key", F.col("component").alias("block"), "doc_id", shards.alias("shards")), "block-shards")
    groups = _search_blocks(rows, members, percent, size)
    linked = connected_components(groups)
    linked = linked.join(classes, linked["node"] == classes["key"]).select("node", "component", "first_id")
    names = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = staged(linked.join(names, "component").select(F.col("node").alias("key"), "component_id"), "groups")
    # Classes without links but several members are named by their own first document.
    several = with_words.groupBy("key").agg(F.min("doc_id").alias("own_id"), F.count("key").alias("n")).filter("n > 1").select("key", "own_id")
    names = several.join(named, "key", "full").select("key", F.coalesce("component_id", "own_id").alias("component_id"))
    found = sets.drop("segments").join(broadcast_if_small(staged(names, "group-names")), "key", "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(
        F.col("doc_id")).alias("component_id"))


def _search_blocks(rows: DataFrame, members: DataFrame, percent: int, size: int) -> DataFrame:
    """Edges ``a``, ``b`` between classes that connect each group within a block."""
    chosen = rows.join(broadcast_if_small(members), "doc_id").select("key", "block", "shards", "text")

    def as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(x.as_py(), size) for x in batch.column("text")]
            keep = [xxhash.xxh3_64_intdigest(x.tobytes()) - (1 << 63) == key.as_py() for x, key in zip(found, batch.column("key"), strict=True)]
            sets = pa.array([x.tobytes() for x in found], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("key", "block", "shards")), sets],
                                             ["key", "block", "shards", "shingles"]).filter(pa.array(keep, pa.bool_()))

    sets = chosen.mapInArrow(as_sets, "key long, block long, shards long, shingles binary")
    # Each pair of a block's shards meets in one task; blocks of one shard share tasks.
    shard = F.pmod(F.xxhash64("key"), "shards")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1))
    sets = sets.withColumn("_shard", shard).select("key", "block", "shards", "shingles", "_shard", other.alias("_other"))
    sets = sets.withColumn("pair", F.least("_shard", "_other") * F.col("shards") + F.greatest("_shard", "_other"))
    tasks = 8 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sets = sets.withColumn("task", F.when(F.col("shards") == 1, F.pmod(F.xxhash64("block"), F.lit(tasks))).otherwise(F.xxhash64("block", "pair")))

    def search(task: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, block in task.drop_duplicates(["block", "pair", "key"]).groupby(["block", "pair"]):
            keys = block["key"].to_numpy()
            group = search_groups([np.frombuffer(x, np.uint64) for x in block["shingles"]], percent)
            found.append(pd.DataFrame({"a": keys, "b": keys[group]}))
        return pd.concat(found).query("a != b")

    return sets.select("task", "block", "pair", "key", "shingles").groupBy("task").applyInPandas(search, "a long, b long")
