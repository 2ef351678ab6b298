"""Toxicity scores from a linear classifier of character n-grams.

Features are the distinct n-grams of a text's letters. Each is scaled by its naive
Bayes log-count ratio, the logarithm of how much more often toxic texts contain it
than others, before a logistic regression weighs them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.llm.common import id_and_text, staged, text_chunks
from brickyard.llm.language_models import _letters
from brickyard.session import ship_package

#: Lengths of the n-grams.
SIZES = (4, 5)

#: N-grams are told apart by this many bits of their hash.
BITS = 20

#: Labelled texts to learn from: a sample of about this many.
LEARNED_DOCUMENTS = 20_000

#: N-grams that the regression sees: those whose shares among toxic and other texts differ most clearly.
FEATURES = 2_000


def distinct_ngrams(texts: list[str], sizes: tuple[int, ...] = SIZES) -> tuple[np.ndarray, np.ndarray]:
    """For each letter and n-gram size: the text, and the hashed n-gram that ends there."""
    codes, owner = _letters(texts, max(sizes))
    codes = codes.astype(np.uint64)
    rolling, grams = np.zeros(len(codes), np.uint64), []
    for size in range(1, max(sizes) + 1):
        rolling[size - 1:] += codes[:len(codes) - size + 1] * np.uint64(pow(0x9E3779B97F4A7C15, size, 1 << 64))
        if size in sizes:
            mixed = (rolling ^ (rolling >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9 + 2 * size)
            grams.append((mixed >> np.uint64(64 - BITS)).astype(np.int64))
    return np.tile(owner, len(sizes)), np.concatenate(grams)


@dataclass
class ToxicityModel:
    weights: np.ndarray  # by hashed n-gram: regression weight times log-count ratio
    intercept: float

    def scores(self, texts: list[str]) -> np.ndarray:
        owner, grams = distinct_ngrams(texts)
        telling = np.flatnonzero(self.weights[grams])
        pairs = np.unique(owner[telling] << BITS | grams[telling])
        total = np.bincount(pairs >> BITS, self.weights[pairs & ((1 << BITS) - 1)], len(texts))
        return 1 / (1 + np.exp(-np.clip(total + self.intercept, -50, 50)))


def learn_toxicity(docs: DataFrame, labels: DataFrame, learned_documents: int = LEARNED_DOCUMENTS, features: int = FEATURES,
                   id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit the classifier on a sample of about ``learned_documents`` labelled documents.

    Rows of ``labels`` without id or label are ignored; a document with several labels counts as toxic if one of
    them says so. With labels of one kind only, every text gets that kind's share as its score.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("toxic")).dropna()
    known = known.groupBy("_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, learned_documents / max(known.count(), 1))
    known = known.filter(F.xxhash64("_id", F.lit("toxicity")) / F.lit(2.0 ** 64) + 0.5 <= share)
    rows = id_and_text(docs, id_col, text_col)
    # The sample's ids are broadcast: there are about learned_documents of them at any size of the corpus.
    sample = staged(rows.join(F.broadcast(known), rows["doc_id"] == known["_id"]).select("toxic", "text"), "toxicity-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy()
            for start, texts in text_chunks(batch, "text"):
                owner, grams = distinct_ngrams(texts)
                pairs = np.unique(owner << BITS | grams)
                kind = toxic[start + (pairs >> BITS)]
                counts = np.stack([np.bincount(pairs[kind == k] & ((1 << BITS) - 1), minlength=1 << BITS) for k in (0, 1)])
                used = np.flatnonzero(counts.sum(0))
                yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, counts[:, used])], ["gram", "clean", "toxic"])

    totals = dict(sample.groupBy("toxic").count().collect())
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    if not clean or not toxic:
        return ToxicityModel(np.zeros(1 << BITS), float(np.log((toxic + 0.5) / (clean + 0.5))))
    counts = sample.mapInArrow(count, "gram long, clean long, toxic long").groupBy("gram").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    rate = F.lit((toxic + 0.0) / (clean + toxic))
    seen = F.col("clean") + F.col("toxic")
    clear = F.abs(F.col("toxic") - rate * seen) / F.sqrt(rate * (1 - rate) * (seen + 1))
    ratio = F.log((F.col("toxic") + 1) / (toxic + 2)) - F.log((F.col("clean") + 1) / (clean + 2))
    chosen = counts.orderBy(clear.desc(), "gram").limit(features).select("gram", ratio.alias("ratio")).toPandas()
    place = pd.Series(range(len(chosen)), chosen["gram"])
    ratios = chosen["ratio"].to_numpy()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column = np.full(1 << BITS, -1)
        column[place.index] = place.to_numpy()
        for batch in batches:
            for start, texts in text_chunks(batch, "text"):
                owner, grams = distinct_ngrams(texts)
                found = np.zeros((len(texts), len(ratios)))
                used = column[grams] >= 0
                found[owner[used], column[grams[used]]] = ratios[column[grams[used]]]
                yield pa.RecordBatch.from_arrays([batch.column("toxic").slice(start, len(texts)).cast("double"), pa.array(list(found))],
                                                 ["label", "values"])

    vectors = staged(sample.mapInArrow(describe, "label double, values array<double>"), "toxicity-vectors")
    fitted = LogisticRegression(regParam=0.002, standardization=False, maxIter=100).fit(
        vectors.select("label", array_to_vector("values").alias("features")))
    weights = np.zeros(1 << BITS)
    weights[chosen["gram"]] = fitted.coefficients.toArray() * ratios
    return ToxicityModel(weights, fitted.intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The probability that each whole text is toxic: ``doc_id``, ``score``.

    Null and empty texts get the score of a text without known n-grams. Rows are independent of each other, so null
    and repeated ids keep their rows; other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)  # of fixed size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_chunks(batch, "text"):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, len(texts)), pa.array(shared.value.scores(texts))],
                                                 ["doc_id", "score"])

    rows = id_and_text(docs, id_col, text_col)
    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
