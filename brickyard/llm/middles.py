"""Fill-in-the-middle examples: a text is cut twice, and its middle moves to the end.

A model that reads the other two parts first learns to write what lies between them. Cuts fall between units
(words, lines or characters), so a job has to find where the n-th unit of a text ends. Every character gets a class that
says which units end with it; a wavelet matrix over the classes of many texts counts the units before any position, and
bisection on those counts finds the cuts of all these texts together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickyard.llm.common import id_and_text, text_chunks
from brickyard.llm.wavelets import WaveletMatrix
from brickyard.session import ship_package

#: What stands before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")

# Classes of characters, by what ends with them.
_INSIDE, _WORD_END, _SPACE, _LINE_FEED, _LAST_SPACE, _LAST = range(6)

#: The classes that end a unit. White space belongs to the word after it; at the end of a text it is a unit of its own.
UNITS = {"word": (_WORD_END, _LAST_SPACE, _LAST), "line": (_LINE_FEED, _LAST_SPACE, _LAST), "character": tuple(range(6))}


def character_classes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The class of every character of all texts in a row, and the texts' bounds among them."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    bounds = np.cumsum([0, *map(len, texts)])
    space = (codes == 32) | (codes >= 9) & (codes <= 13)
    found = np.where(space, np.where(codes == 10, _LINE_FEED, _SPACE), _INSIDE).astype(np.uint8)
    found[:-1][~space[:-1] & space[1:]] = _WORD_END
    last = bounds[1:][np.diff(bounds) > 0] - 1
    found[last] = np.where(space[last], _LAST_SPACE, _LAST)
    return found, bounds


class UnitCounter:
    """Counts and finds the units of many texts at once."""

    def __init__(self, texts: list[str], unit: str = "word"):
        classes, bounds = character_classes(texts)
        self._matrix, self._ends = WaveletMatrix(classes, 3), UNITS[unit]
        self.starts, self.stops = bounds[:-1], bounds[1:]
        self._before = self._count(self.starts)
        self.totals = self._count(self.stops) - self._before

    def _count(self, at: np.ndarray) -> np.ndarray:
        return sum(self._matrix.rank(x, at) for x in self._ends)

    def characters(self, units: np.ndarray) -> np.ndarray:
        """How many characters the first ``units`` units of each text have."""
        low, high = self.starts, self.stops
        while (low < high).any():
            middle = (low + high) // 2
            enough = self._count(middle) - self._before >= units
            low, high = np.where(enough, low, middle + 1), np.where(enough, middle, high)
        return low - self.starts


def fill_in_middle(docs: DataFrame, percent: int = 50, suffix_first: int = 80, unit: str = "word", seed: int = 42,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Turn ``percent`` of all texts into fill-in-the-middle examples: ``doc_id``, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    Of the examples, ``suffix_first`` percent have the form ``spm`` (suffix, prefix, middle), the others ``psm``. Other texts
    stay as they are (``plain``, without lengths), as do empty and null ones and those that contain a marker. All choices follow
    from the seed and the document id, so reruns agree and rows with the same id are cut alike; a null id counts as an empty one.
    An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    rows = id_and_text(docs, id_col, text_col)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n long, form string, prefix_chars long, middle_chars long, output string"

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_chunks(batch, "text"):
                part = batch.slice(start, len(texts))
                one, other, chosen, order = (part.column(f"draw{i}").to_numpy() for i in range(4))
                units = UnitCounter(texts, unit)
                cuts = [units.characters(f(one % (units.totals + 1), other % (units.totals + 1))) for f in (np.minimum, np.maximum)]
                forms = np.where(chosen % 100 >= percent, "plain", np.where(order % 100 < suffix_first, "spm", "psm")).tolist()
                forms = ["plain" if not t or any(m in t for m in MARKERS) else f for t, f in zip(texts, forms, strict=True)]
                plain = np.array([f == "plain" for f in forms])
                output = [arranged(t, f, a, b) for t, f, a, b in zip(texts, forms, *(x.tolist() for x in cuts), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(units.totals), pa.array(forms), pa.array(cuts[0], mask=plain),
                     pa.array(cuts[1] - cuts[0], mask=plain), pa.array(output)], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return rows.select("doc_id", "text", *draws).mapInArrow(transform, schema)


def arranged(text: str, form: str, first: int, second: int) -> str:
    """The example of the given form for a text that is cut at two characters."""
    if form == "plain":
        return text
    prefix, suffix, middle = (m + x for m, x in zip(MARKERS, (text[:first], text[second:], text[first:second]), strict=True))
    return (prefix + suffix if form == "psm" else suffix + prefix) + middle


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made of."""
    parts = F.split(output, "|".join(re.escape(x) for x in MARKERS), -1)
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)
