"""Similarity joins, fingerprints, repeats and vector search against brute-force versions on made-up rows."""

import random
import string
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from brickyard.llm import bit_codes, overlap_join, repeats
from brickyard.llm.components import connected_components
from brickyard.llm.fingerprints import as_text, containment, fingerprint, likeness, merged
from brickyard.llm.suffixes import suffix_array

SCHEMA = "doc_id long, text string, key string, n_shingles int"


def near_copies(seed, count=120):
    """Documents of random words, many of them edited copies of others, with shared passages, repeats, nulls and empties."""
    draw = random.Random(seed)
    passage = [f"p{i}" for i in range(12)]
    texts = [None, "", "  \n", "one", "ONE", "one two three", "One two  three"]
    while len(texts) < count:
        words = [f"w{draw.randrange(500)}" for _ in range(draw.choice([4, 8, 30, 150]))] + draw.choice([[], passage])
        for _ in range(draw.randrange(1, 7)):
            copy = list(words)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = f"e{draw.randrange(9)}"
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize(("percent", "size"), [(85, 4), (80, 5)])
def test_groups_equal_brute_force(spark, percent, size):
    texts = near_copies(percent)
    docs = spark.createDataFrame([(i, t, "k", 0) for i, t in enumerate(texts)], SCHEMA)
    sets = [{tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set() for w in ((t or "").lower().split() for t in texts)]
    group = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= percent * len(one | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in overlap_join.link_documents(docs, percent, size).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


@pytest.mark.parametrize("percent", [60, 80, 85])
def test_near_copies_of_every_length_meet(percent):
    draw = np.random.default_rng(percent)
    for n in [*range(1, 150), 200, 400]:
        for _ in range(20):
            changed = draw.integers(0, n * (100 - percent) // (100 + percent) + 1)
            values = draw.integers(0, 1 << 64, n + changed, np.uint64)
            one, other = np.sort(values[:n]), np.sort(values[changed:])
            assert np.intersect1d(overlap_join.segments(one, percent), overlap_join.segments(other, percent)).size
            fewer = one[np.sort(draw.permutation(n)[:-(-percent * n // 100)])]
            assert np.intersect1d(overlap_join.segments(one, percent), overlap_join.segments(fewer, percent)).size


def test_sharded_blocks_give_the_same_groups(spark, monkeypatch):
    docs = spark.createDataFrame([(i, t, "k", 0) for i, t in enumerate(near_copies(3, 60))], SCHEMA)
    whole = set(overlap_join.link_documents(docs).collect())
    monkeypatch.setattr(overlap_join, "TASK_SHINGLES", 100)
    assert set(overlap_join.link_documents(docs).collect()) == whole


def test_common_shingles_are_gathered_as_columns(spark):
    words = F.transform(F.sequence(F.lit(0), F.lit(99)), lambda i: F.hex(F.xxhash64(i, F.col("id") % 2000) % 100_000_000))
    texts = spark.range(4000).select(F.array_join(words, " ").alias("text")).select(F.substring("text", 1, 1200).alias("text"))
    overlap_join.common_shingles(texts, 4)
    tracemalloc.start()
    shingles, levels = overlap_join.common_shingles(texts, 4)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(shingles) > 100_000 and (np.diff(shingles.astype(float)) >= 0).all() and set(levels) == {1}
    assert most < 100 * len(shingles)  # bytes


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert overlap_join.link_documents(empty).count() == repeats.remove_repeats(empty).count() == 0


def test_components(spark):
    edges = [(i, i + 1) for i in range(30)] + [(50, 40), (40, 60), (7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(31)}, 40: 40, 50: 40, 60: 40}


def test_suffix_arrays():
    draw = np.random.default_rng(0)
    for n in range(60):
        letters = draw.integers(1, draw.integers(2, 5), n)
        assert suffix_array(letters).tolist() == sorted(range(n), key=lambda i: letters[i:].tolist())


@pytest.mark.parametrize("sorted_bytes", [repeats._SORTED_BYTES, 400])
def test_repeats_equal_brute_force(spark, monkeypatch, sorted_bytes):
    monkeypatch.setattr(repeats, "_SORTED_BYTES", sorted_bytes)
    draw, length = random.Random(5), 64
    parts = ["".join(draw.choices("abcdé ", k=draw.choice([20, 70, 200]))) for _ in range(12)] + ["a" * 150]
    texts = ["".join(draw.choices(parts, k=draw.randrange(4))) for _ in range(50)] + [None, "", parts[2], parts[2]]
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    expected = {}
    for i, d in enumerate(data):
        gone = {p for s in range(len(d) - length + 1) if counts[d[s:s + length]] > 1 for p in range(s, s + length)}
        expected[i] = (len(d), len(gone), bytes(b for p, b in enumerate(d) if p not in gone))
    docs = spark.createDataFrame([(i, t, "k", 0) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.spans), bytes(r.kept)) for r in repeats.remove_repeats(docs, length).collect()}
    assert found == expected


def test_a_passage_quoted_everywhere_is_not_sorted_in_one_task(spark, monkeypatch):
    draw, length, most = random.Random(6), 64, 4000
    passage = "".join(draw.choices(string.ascii_letters, k=58))  # shorter than a repeat
    texts = ["".join(draw.choices(string.ascii_letters, k=80)) + passage + "".join(draw.choices(string.ascii_letters, k=80)) for _ in range(300)]
    sort = repeats._flags

    def bounded(waiting, length):
        assert sum(len(data) for _, data in waiting) < 2 * most
        return sort(waiting, length)

    monkeypatch.setattr(repeats, "_SORTED_BYTES", most)
    monkeypatch.setattr(repeats, "_flags", bounded)
    docs = spark.createDataFrame([(i, t, "k", 0) for i, t in enumerate([*texts, "x" + texts[0][60:170]])], SCHEMA)
    found = {r.doc_id: [(s.start, s.end) for s in r.spans] for r in repeats.remove_repeats(docs, length).collect() if r.spans}
    assert found == {0: [(60, 170)], 300: [(1, 111)]}


def test_fingerprints(spark):
    words = [f"w{i}" for i in range(4000)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:1000])), (3, " ".join(words[:2000] + [f"x{i}" for i in range(2000)])), (4, "few words"), (5, None), (6, " ")]
    prints = spark.createDataFrame(rows, "id int, text string").select("id", fingerprint(F.col("text")).alias("print"))
    one, other = prints.toDF("a", "one"), prints.toDF("b", "other")
    found = {(r.a, r.b): r for r in one.join(other, F.col("a") <= F.col("b")).select(
        "a", "b", likeness(F.col("one"), F.col("other")).alias("near"), containment(F.col("other"), F.col("one")).alias("part"),
        (merged(F.col("one"), F.col("other")) == F.col("one")).alias("within"), as_text(F.col("one")).alias("text")).collect()}
    assert found[1, 2].part == 1.0 and found[1, 2].within and abs(found[1, 2].near - 0.25) < 0.05
    assert abs(found[1, 3].near - 1 / 3) < 0.08 and found[1, 4].near == 0.0
    assert found[5, 6].near == 1.0 and found[5, 6].text == "" and len(found[4, 4].text) == 16


def test_fingerprints_of_short_texts_show_a_shared_half(spark):
    rows = [(" ".join(f"w{i}_{j}" for j in range(52)), " ".join(f"{'w' if j < 26 else 'x'}{i}_{j}" for j in range(52))) for i in range(300)]
    near = spark.createDataFrame(rows, "one string, other string").select(likeness(fingerprint(F.col("one")), fingerprint(F.col("other"))).alias("near"))
    assert near.filter("near = 0").count() == 0


def test_nearest_vectors(spark):
    draw = np.random.default_rng(2)
    data = draw.standard_normal((900, 24)).astype("f4")
    data[100:160] = data[0]  # a group of equal vectors
    odd = [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [None] * 24), (2004, [1.0]), (None, data[7].tolist())]
    rows = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(data)] + odd, "vec_id long, embedding array<float>").repartition(3)
    index = bit_codes.build_index(rows)
    found = bit_codes.search(index, index.filter("vec_id % 50 = 0"), 5).collect()
    unit = data.astype(float) / np.linalg.norm(data.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 900, 50):
        scores = np.round(unit @ unit[q], 12)
        scores[q] = -2
        best = np.lexsort((np.arange(900), -scores))[:5].tolist()
        hits += len({r.vec_id for r in found if r.query_id == q} & set(best))
    assert len(found) == 90 and hits >= 86
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 0] == [100, 101, 102, 103, 104]
    assert bit_codes.search(index, index.limit(0)).count() == bit_codes.build_index(rows.limit(0)).count() == 0


def test_a_common_phrase_does_not_have_short_texts_compared(spark):
    phrase = " ".join(f"common{i}" for i in range(12))
    texts = [" ".join([phrase, *(f"own{n}x{i}" for i in range(30))]) for n in range(60)]
    common = overlap_join.common_shingles(spark.createDataFrame([(t,) for t in texts], "text string"), 5)
    keys = [overlap_join.segments(overlap_join.shingle_set(t, 5), 80, common) for t in texts]
    assert len(common[0]) == 8 and len(np.unique(np.concatenate(keys))) == sum(map(len, keys))
    near = overlap_join.segments(overlap_join.shingle_set(texts[0] + " end", 5), 80, common)
    assert np.intersect1d(keys[0], near).size
