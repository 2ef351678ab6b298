"""Packing, centroid clustering and fill-in-the-middle examples against plain versions, on made-up rows."""

import base64
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from brickyard.llm import centroids, middles, packing, word_ids
from brickyard.llm.wavelets import WaveletMatrix

DOCUMENTS = "doc_id long, text string, ids string, length int"
RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


def odd_texts(n, seed=0):
    draw = random.Random(seed)
    parts = ["a", "Word", "b1", "'s", " ", "  ", "\n", "\t", " \n", "é", "!", "\x0b", "\x1f", "\u0085", " ", "日本", "I'll", "<P", ">"]
    return ["".join(draw.choices(parts, k=draw.randrange(14))) for _ in range(n)]


def encoders():
    """The encoder by words, and one of whole texts."""
    with open(RANKS, "rb") as f:
        content = f.read()
    tokens = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    plain = tiktoken.Encoding("plain", pat_str=word_ids.SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={})
    return word_ids.WordIds(content), plain.encode_ordinary


def test_ids_by_word_equal_those_of_whole_texts():
    encoder, encode = encoders()
    texts = [*odd_texts(20_000), "the same words and the same words", " " * 200 + "x" + "\n" * 150, ""]
    found = [x for _, run in encoder.encode(pa.array(texts)) for x in run]
    assert found == [np.array(encode(t), "<u4").tobytes() for t in texts]
    assert list(encoder.encode(pa.array([], pa.string()))) == []


def fewest_sequences(lengths, capacity):
    best = len(lengths)

    def place(i, used):
        nonlocal best
        if len(used) >= best:
            return
        if i == len(lengths):
            best = len(used)
            return
        for j in {x: j for j, x in enumerate(used) if x + lengths[i] <= capacity}.values():
            place(i + 1, [x + lengths[i] * (j == k) for k, x in enumerate(used)])
        place(i + 1, [*used, lengths[i]])

    lengths = sorted(lengths, reverse=True)
    place(0, [])
    return best


def test_fixed_sets_keep_a_best_packing_possible():
    draw = random.Random(1)
    for _ in range(300):
        capacity = draw.choice([10, 20, 30])
        lengths = [draw.randrange(1, capacity + 1) for _ in range(draw.randrange(1, 9))]
        counts = np.bincount(lengths, minlength=capacity + 1)
        left = counts.copy()
        fixed = sum(times for times, _ in packing.fix_dominating_sets(left))
        assert fixed + fewest_sequences(np.repeat(np.arange(capacity + 1), left).tolist(), capacity) == fewest_sequences(lengths, capacity)
        used = np.zeros(capacity + 1, int)
        for times, held in packing.pack(counts):
            assert sum(length * n for length, n in held.items()) <= capacity
            for length, n in held.items():
                used[length] += times * n
        assert (used == counts).all()


def test_packing_work_depends_on_lengths_not_on_documents():
    counts = np.random.default_rng(0).integers(0, 10 ** 9, 2049)
    counts[0] = 0
    recipes = packing.pack(counts)
    assert sum(times for times, _ in recipes) <= 1.01 * (counts * np.arange(2049)).sum() / 2048 and len(recipes) < 10_000


def test_packed_documents(spark):
    encode = encoders()[1]
    texts = [None, "", *odd_texts(150, 3), *[" ".join(f"w{i}" for i in range(n)) for n in (5, 40, 63, 300)], "same text", "same text"]
    docs = spark.createDataFrame([(i % 90 if i % 7 else None, t, "x", 0) for i, t in enumerate(texts)], DOCUMENTS).repartition(5)
    rows = packing.pack_documents(docs, RANKS, capacity=64, end_id=0).collect()
    by_sequence, by_text = {}, []
    for r in rows:
        assert len(r.ids) == 4 * r.length <= 256
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        by_text.append((r.doc_id is None, r.doc_id or 0, bytes(r.ids)) if r.piece == 0 and r.start == 0 else None)
    for places in by_sequence.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)]).tolist()]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    expected = []
    for i, t in enumerate(texts):
        ids = [*encode(t or ""), 0]
        expected.append((i % 7 == 0, i % 90 if i % 7 else 0, np.array(ids[:len(ids) % 64 or 64], "<u4").tobytes()))
    assert sorted(x for x in by_text if x) == sorted(expected)
    total = sum(len(encode(t or "")) + 1 for t in texts)
    assert sum(r.length for r in rows) == total and len(by_sequence) <= -(-total // 64) + 1
    assert packing.pack_documents(docs.limit(0), RANKS).count() == 0
    assert packing.pack_documents(docs.filter("text is null"), RANKS, end_id=None).count() == 0


def plain_clusters(data, ids, k, rounds):
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())[:k]
    means = data[first]
    for _ in range(rounds):
        near = ((data[:, None] - means) ** 2).sum(2).argmin(1)
        means = np.array([data[near == i].sum(0) // (near == i).sum() if (near == i).any() else x for i, x in enumerate(means)])
    distances = ((data[:, None] - means) ** 2).sum(2)
    return means, distances.argmin(1), distances.min(1)


@pytest.mark.parametrize("spread", [0.05, 3.0])
def test_clusters_equal_plain_ones(spark, spread):
    draw = np.random.default_rng(4)
    data = (draw.standard_normal((6, 12))[draw.integers(0, 6, 700)] + spread * draw.standard_normal((700, 12))).astype("f4")
    data[200:500] = data[0]  # a large group of equal vectors
    odd = [(900, None), (901, [float("nan")] * 12), (902, [None] * 12), (903, [1.0]), (904, [])]
    rows = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(data)] + odd, "vec_id long, embedding array<float>").repartition(4)
    stored = centroids.store_vectors(rows, dimension=12)
    learned = centroids.learn_centroids(stored, k=8, rounds=6)
    means, near, distances = plain_clusters(np.floor(1024 * data.astype(float)).astype(np.int64), range(700), 8, 6)
    assert (learned == means).all()
    found = sorted(centroids.with_inertia(centroids.assign(stored, learned), learned).collect(), key=lambda r: r.vec_id)
    assert [(r.vec_id, r.cluster, r.distance) for r in found] == list(zip(range(700), near.tolist(), distances.tolist(), strict=True))
    assert all(r.inertia == distances.sum() and r.cluster_inertia == distances[near == r.cluster].sum() for r in found)


def test_clear_clusters_need_few_vectors():
    draw = np.random.default_rng(5)
    means = draw.integers(-500, 500, (8, 64))
    data = means[draw.integers(0, 8, 2000)] + draw.integers(-60, 60, (2000, 64))
    low, width = data.min(0), (data.max(0) - data.min(0)) // centroids.CELLS + 1
    near = centroids.Intervals(means, low, width).nearest(((data - low) // width).astype(np.uint8))
    exact = ((data[:, None] - means) ** 2).sum(2).argmin(1)
    assert (near == exact).all()


def test_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(None, [1.0, 2.0]), (5, [1.0, 2.0]), (5, [9.0, 2.0])], "vec_id long, embedding array<double>")
    stored = centroids.store_vectors(rows, dimension=2, scale=1)
    learned = centroids.learn_centroids(stored)
    assert sorted(learned.tolist()) == [[1, 2], [1, 2], [9, 2]]
    assert {r.distance for r in centroids.assign(stored, learned).collect()} == {0}
    stored = centroids.store_vectors(rows.limit(0), dimension=2)
    learned = centroids.learn_centroids(stored)
    assert centroids.with_inertia(centroids.assign(stored, learned), learned).count() == 0
    with pytest.raises(ValueError, match="after scaling"):
        centroids.store_vectors(spark.createDataFrame([(1, [1e30])], rows.schema), dimension=1)


def test_wavelet_matrix():
    symbols = np.random.default_rng(1).integers(0, 6, 500).astype(np.uint8)
    matrix, at = WaveletMatrix(symbols, 3), np.arange(501)
    for x in range(8):
        assert matrix.rank(x, at).tolist() == [0, *np.cumsum(symbols == x).tolist()]
    assert WaveletMatrix(symbols[:0], 3).rank(1, np.array([0, 0])).tolist() == [0, 0]


UNITS = {"word": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", "line": r"[^\n]*\n|[^\n]+", "character": r"[\s\S]"}


@pytest.mark.parametrize("unit", UNITS)
def test_units_end_where_a_pattern_says(unit):
    texts = ["", "  ", "one", " one two \n", *odd_texts(300, 2)]
    counter = middles.UnitCounter(texts, unit)
    found = [re.findall(UNITS[unit], t) for t in texts]
    assert counter.totals.tolist() == list(map(len, found))
    for part in (0, 1 / 3, 0.5, 1):
        units = (counter.totals * part).astype(np.int64)
        assert counter.characters(units).tolist() == [len("".join(x[:n])) for x, n in zip(found, units.tolist(), strict=True)]


def test_fill_in_middle(spark):
    texts = [None, "", "has <M> inside", *odd_texts(400, 5), "long word " * 30_000]
    docs = spark.createDataFrame([(i if i % 9 else None, t, "x", 0) for i, t in enumerate(texts)], DOCUMENTS).withColumn("output", F.lit(1))
    made = middles.fill_in_middle(docs, percent=60).withColumn("again", middles.restored(F.col("output"), F.col("form")))
    rows = made.collect()
    assert sorted(r.again for r in rows) == sorted(t or "" for t in texts)
    forms = [r.form for r in rows]
    assert 0.4 < 1 - forms.count("plain") / len(forms) < 0.7 and forms.count("spm") > 2 * forms.count("psm") > 0
    for r in rows:
        if r.form == "plain":
            assert r.prefix_chars is None and r.middle_chars is None and r.output == r.again
        else:
            assert r.output.endswith("<M>" + r.again[r.prefix_chars:r.prefix_chars + r.middle_chars])
    assert made.filter("again like '%<M>%'").first().form == "plain"
    assert middles.fill_in_middle(docs.limit(0)).count() == 0
