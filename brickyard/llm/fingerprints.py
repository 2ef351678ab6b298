"""Document fingerprints that keep a fixed fraction of all shingle hashes.

A fingerprint holds every hash of a text's word shingles that lies below a fixed
bound. Two fingerprints therefore keep the same part of what the texts share, however
unequal their lengths, which gives estimates of containment as well as of likeness,
and the fingerprint of several documents together is the union of theirs. Everything
runs on built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words per shingle.
SHINGLE = 5

#: Share of the hashes that a fingerprint keeps: enough for texts of a few dozen words.
KEPT = 1 / 2

_LEAST = -(1 << 63)


def _bound(kept: float) -> int:
    return _LEAST + int(kept * 2 ** 64) - 1


def _selected(hashes: Column, kept: float) -> Column:
    """The distinct hashes below the bound; if there are none, the smallest, so that short texts remain comparable."""
    low = F.filter(hashes, lambda h: h <= _bound(kept))
    return F.when(F.size(low) > 0, F.sort_array(F.array_distinct(low))).when(
        F.size(hashes) > 0, F.array(F.array_min(hashes))).otherwise(hashes)


def _once(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column, shingle: int = SHINGLE, kept: float = KEPT) -> Column:
    """The kept hashes in ascending order.

    Words are separated by ASCII white space. A text of fewer words than a shingle has one shingle; a null text or one
    without words has an empty fingerprint. Equal texts have equal fingerprints.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda x: x != "")

    def hashes(w: Column) -> Column:
        starts = F.when(F.size(w) > 0, F.sequence(F.lit(1), F.greatest(F.size(w) - (shingle - 1), F.lit(1)))).otherwise(
            F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, shingle)))

    return _once(words, lambda w: _once(hashes(w), lambda h: _selected(h, kept)))


def merged(one: Column, other: Column, kept: float = KEPT) -> Column:
    """The fingerprint of two documents' shingles together."""
    return _once(F.array_union(one, other), lambda h: _selected(h, kept))


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of all shingles of two texts that both have: 0 to 1; two empty fingerprints are alike."""
    return F.when(one == other, 1.0).otherwise(F.size(F.array_intersect(one, other)) / F.size(F.array_union(one, other)))


def containment(one: Column, other: Column) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 if the first is empty."""
    return F.when(F.size(one) == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / F.size(one))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as a string of 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")
