"""Language identification with character language models.

One interpolated Kneser-Ney model per language estimates each letter from the ones
before it. A text gets the language whose model needs the fewest bits per letter,
and is rejected if that is far more than the language's own texts need.

The models of all languages share one set of arrays per order: the hashes of the
known letter sequences in ascending order, found by binary search, and beside them
one column of values per language.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.llm.common import id_and_text, staged, text_chunks
from brickyard.session import ship_package

ORDER = 4

#: The language of texts without any letter.
UNDETERMINED = "und"

#: A text is rejected if its bits per letter exceed what is usual for its length by this many times the largest
#: excess among the labelled texts that the limit is set on.
TOLERANCE = 1.25

#: Letters over which evidence counts for the score; more would make every score 1.
SCORED_LETTERS = 25

_START, _SPACE = 1, 32
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_ALPHABET: list[np.ndarray] = []


def _alphabet() -> np.ndarray:
    """Per code point its lower-case letter, or a space if it is no letter."""
    if not _ALPHABET:
        table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
        for code in range(sys.maxunicode + 1):
            char = chr(code)
            if char.isalpha():
                table[code] = ord(char.lower()[0])
        table[_START] = _START
        _ALPHABET.append(table)
    return _ALPHABET[0]


def _letters(texts: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all texts in a row, and the text that each belongs to.

    Anything else becomes single spaces. ``order - 1`` start marks precede each text.
    """
    mark = chr(_START) * (order - 1)
    codes = np.frombuffer("".join(mark + text.replace(chr(_START), " ") for text in texts).encode("utf-32-le", "replace"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(text) + order - 1 for text in texts])
    codes = _alphabet()[codes]
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != _SPACE) | ((codes[:-1] != _SPACE) & (codes[:-1] != _START))
    return codes[keep], owner[keep]


def _hash(columns: np.ndarray) -> np.ndarray:
    """One hash per row of letters."""
    found = np.zeros(len(columns), np.uint64)
    for column in columns.T:
        found = (found ^ column) * _FACTOR
        found ^= found >> np.uint64(29)
    return found


def _sequences(codes: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct letter sequences of length ``order`` (rows), which of them ends at each letter, and those letters' places."""
    places = np.flatnonzero(codes != _START)
    rolling = np.zeros(len(places), np.uint64)
    for back in range(order - 1, -1, -1):
        rolling = rolling * _FACTOR + codes[places - back]
    which, distinct = pd.factorize(rolling)
    first = np.empty(len(distinct), np.int64)
    first[which[::-1]] = places[::-1]
    return codes[first[:, None] + np.arange(1 - order, 1)], which, places


@dataclass
class LanguageModels:
    """What the models of all languages know, by order: sorted hashes and a value per language."""

    languages: list[str]
    order: int
    unseen: np.ndarray  # probability of an unknown letter
    grams: list[tuple[np.ndarray, np.ndarray]]  # discounted probabilities of letter sequences
    contexts: list[tuple[np.ndarray, np.ndarray]]  # weights of the next lower order after a context
    usual: np.ndarray | None = None  # mean bits per letter of a language's texts
    limit: np.ndarray | None = None  # largest excess over that, times the square root of the letters

    @classmethod
    def learn(cls, counts: pd.DataFrame, order: int = ORDER, discount: float = 0.75) -> LanguageModels:
        """From the columns ``lang``, ``gram`` (``order`` characters) and ``n``."""
        languages = sorted(counts["lang"].unique())
        grams: list[dict] = [{} for _ in range(order)]
        contexts: list[dict] = [{} for _ in range(order)]
        unseen = np.zeros(len(languages))
        for i, language in enumerate(languages):
            own = counts[counts["lang"] == language]
            rows = np.frombuffer("".join(own["gram"]).encode("utf-32-le"), np.uint32).reshape(-1, order)
            n = own["n"].to_numpy(float)
            for k in range(order, 0, -1):
                context, inverse = np.unique(_hash(rows[:, :-1]), return_inverse=True)
                total, kinds = np.bincount(inverse, n), np.bincount(inverse)
                grams[k - 1][i] = (_hash(rows), np.maximum(n - discount, 0) / total[inverse])
                contexts[k - 1][i] = (context, np.minimum(n, discount).sum() / total if k == 1 else discount * kinds / total)
                # Lower orders count in how many sequences an ending occurs, not how often.
                _, first, n = np.unique(_hash(rows[:, 1:]), return_index=True, return_counts=True)
                rows, n = rows[first][:, 1:], n.astype(float)
            unseen[i] = 1 / (1 + len(grams[0][i][0]))
        size = len(languages)
        return cls(languages, order, unseen, [_merged(t, size, 0.0) for t in grams], [_merged(t, size, 1.0) for t in contexts])

    def bits(self, sequences: np.ndarray) -> np.ndarray:
        """Bits that each language's model needs for the last letter of each sequence."""
        p = np.broadcast_to(self.unseen, (len(sequences), len(self.languages)))
        for k in range(1, self.order + 1):
            rows = sequences[:, self.order - k:]
            p = _find(self.grams[k - 1], _hash(rows), 0.0) + _find(self.contexts[k - 1], _hash(rows[:, :-1]), 1.0) * p
        return -np.log2(p)

    def measure(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Per text its number of letters, and its bits per letter under each language."""
        codes, owner = _letters(texts, self.order)
        sequences, which, places = _sequences(codes, self.order)
        bits, owner = self.bits(sequences), owner[places]
        length = np.bincount(owner, minlength=len(texts))
        total = np.stack([np.bincount(owner, bits[which, i], len(texts)) for i in range(len(self.languages))], 1)
        letters = np.bincount(owner, codes[places] != _SPACE, len(texts)).astype(np.int64)
        return letters, total / np.maximum(length, 1)[:, None]

    def excess(self, letters: np.ndarray, bits: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Bits per letter over the usual, weighed by length: short texts vary more."""
        return (bits[np.arange(len(best)), best] - self.usual[best]) * np.sqrt(np.minimum(letters, 400))

    def calibrate(self, usual: dict[str, float], excess: float) -> None:
        """Set what is usual, and the limit of rejection from the largest excess among labelled texts."""
        everywhere = max(usual.values(), default=0.0)
        self.usual = np.array([usual.get(language, everywhere) for language in self.languages])
        self.limit = np.full(len(self.languages), TOLERANCE * max(1.0, excess))

    def predict(self, texts: list[str]) -> pd.DataFrame:
        letters, bits = self.measure(texts)
        best = bits.argmin(1)
        gap = (bits.min(1, keepdims=True) - bits) * np.log(2) * np.minimum(letters, SCORED_LETTERS)[:, None]
        empty = letters == 0
        accepted = ~empty & (self.excess(letters, bits, best) <= self.limit[best])
        return pd.DataFrame({
            "lang_pred": np.where(empty, UNDETERMINED, np.array(self.languages, object)[best]),
            "score": np.where(empty, 0.0, 1 / np.exp(gap).sum(1)), "bits_per_letter": np.where(empty, np.nan, bits.min(1)),
            "accepted": accepted})


def _merged(tables: dict, size: int, missing: float) -> tuple[np.ndarray, np.ndarray]:
    keys = np.unique(np.concatenate([hashes for hashes, _ in tables.values()]))
    values = np.full((len(keys), size), missing)
    for i, (hashes, own) in tables.items():
        values[np.searchsorted(keys, hashes), i] = own
    return keys, values


def _find(table: tuple[np.ndarray, np.ndarray], wanted: np.ndarray, missing: float) -> np.ndarray:
    keys, values = table
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where((keys[at] == wanted)[:, None], values[at], missing)


def learn_languages(docs: DataFrame, order: int = ORDER, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang") -> LanguageModels | None:
    """Models of all languages in ``lang_col``; None if no row has both a language and a text with letters.

    All texts are counted. The limits of rejection are set before, on a tenth of them, with models that know only the
    others. A language whose texts can't be divided so, as all are copies of one, is measured on what it was learned from.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    rows = rows.filter(F.col("text").rlike(r"[\p{L}\p{Cn}]"))  # letters, and what may be one in a later Unicode version
    held = F.pmod(F.xxhash64("text"), F.lit(10)) == 0
    undivided = [x.lang for x in rows.groupBy("lang").agg(F.min(held).alias("all"), F.max(held).alias("any")).filter("all = any").collect()]
    whole = F.col("lang").isin(undivided)
    rows = rows.select("lang", "text", (~held | whole).alias("early"), (held | whole).alias("measured"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = list(zip(batch.column("lang").to_pylist(), batch.column("early").to_pylist(), strict=True))
            for start, texts in text_chunks(batch, "text"):
                for language, early in sorted(set(kinds[start:start + len(texts)])):
                    own = [t for t, x in zip(texts, kinds[start:], strict=False) if x == (language, early)]
                    sequences, which, _ = _sequences(_letters(own, order)[0], order)
                    grams = [row.tobytes().decode("utf-32-le") for row in sequences]
                    n = np.bincount(which, minlength=len(grams)).astype(np.int64)
                    yield pa.RecordBatch.from_pydict({"lang": [language] * len(grams), "gram": pa.array(grams, pa.string()), "n": n, "early": n * early})

    counts = rows.select("lang", "text", "early").mapInArrow(count, "lang string, gram string, n long, early long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"), F.sum("early").alias("early")).toArrow().to_pandas()
    if counts.empty:
        return None
    early = LanguageModels.learn(counts[counts["early"] > 0].drop(columns="n").rename(columns={"early": "n"}), order)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column("lang").to_pylist()
            for start, texts in text_chunks(batch, "text"):
                letters, bits = early.measure(texts)
                own = [early.languages.index(x) for x in languages[start:start + len(texts)]]
                yield pa.RecordBatch.from_pydict({"lang": languages[start:start + len(texts)], "letters": letters, "bits": bits[np.arange(len(own)), own]})

    known = rows.filter(F.col("measured") & F.col("lang").isin(early.languages)).select("lang", "text")
    found = staged(known.mapInArrow(measure, "lang string, letters long, bits double").filter("letters > 0"), "measured-texts")
    usual = {x.lang: x.usual for x in found.groupBy("lang").agg((F.sum(F.col("letters") * F.col("bits")) / F.sum("letters")).alias("usual")).collect()}
    # Texts that a model was learned from need fewer bits than others of their language will.
    divided = [x for language, x in usual.items() if language not in undivided]
    usual = {language: max([x, *divided]) if language in undivided else x for language, x in usual.items()}
    means = docs.sparkSession.createDataFrame(list(usual.items()), "lang string, usual double")
    excess = (F.col("bits") - F.col("usual")) * F.sqrt(F.least("letters", F.lit(400)))
    models = LanguageModels.learn(counts.drop(columns="early"), order)
    models.calibrate(usual, found.join(F.broadcast(means), "lang").agg(F.max(excess)).first()[0] or 0.0)
    return models


def identify_languages(docs: DataFrame, models: LanguageModels | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every whole text.

    Columns: ``doc_id``, ``lang_pred`` (``und`` for a text that is null or has no letter),
    ``score`` (0 to 1: how clearly it beats the other languages), ``bits_per_letter``, ``accepted`` (false if the
    text resembles none of the languages). Without models every text is ``und``. Rows are independent of each
    other, so null and repeated ids keep their rows; other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(models)  # grows with the distinct letter sequences, not with the texts
    names = ["lang_pred", "score", "bits_per_letter", "accepted"]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_chunks(batch, "text"):
                found = shared.value.predict(texts) if shared.value else pd.DataFrame(
                    {"lang_pred": UNDETERMINED, "score": 0.0, "bits_per_letter": np.nan, "accepted": False}, range(len(texts)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, len(texts)), *(pa.array(found[c]) for c in names)],
                                                 ["doc_id", *names])

    rows = id_and_text(docs, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, bits_per_letter double, accepted boolean")
