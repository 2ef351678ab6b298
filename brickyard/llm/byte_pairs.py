"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

For every prefix of a byte string exactly one token can end its encoding. The
encoder stores that token for each prefix, so

- a prefix's tokens are read off by walking back from its end,
- appending bytes continues from what is stored, without touching earlier prefixes,
- after an edit only the prefixes near it are computed again: as soon as as many
  stored tokens in a row as the longest token has bytes agree with those from
  before the edit, all later ones do.

A token may follow another if merging the bytes of the two gives back those two.
Time is linear in the length of the input, also for a run of a million letters
without a space.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickyard.llm.common import id_and_text, text_chunks
from brickyard.session import ship_package

#: Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Compatible pairs, encoded pieces, and characters of these remembered per Python worker; the memory starts afresh beyond them.
REMEMBERED, REMEMBERED_CHARACTERS = 300_000, 5_000_000

#: Rank of a pair that never merges.
NEVER = 1 << 62


class TokenTable:
    """A vocabulary of byte strings with merge ranks, which are also the token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        # Every ending of every token, so that the search for tokens that end at a byte stops early.
        self.endings: dict[bytes, int] = {}
        for token in ranks:
            for i in range(1, len(token)):
                self.endings.setdefault(token[i:], -1)
        self.endings.update(ranks)
        self.pairs: dict[tuple[int, int], bool] = {}  # what follows() has found

    @classmethod
    def parse(cls, content: bytes) -> TokenTable:
        """Read the lines ``<base64 of the token> <rank>``."""
        return cls({base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())})

    def _merged(self, data: bytes) -> list[bytes]:
        rank = self.ranks.get
        parts = [data[i:i + 1] for i in range(len(data))]
        costs = [rank(data[i:i + 2], NEVER) for i in range(len(data) - 1)]
        while costs and (least := min(costs)) < NEVER:
            i = costs.index(least)
            parts[i] += parts.pop(i + 1)
            del costs[i]
            if i:
                costs[i - 1] = rank(parts[i - 1] + parts[i], NEVER)
            if i < len(costs):
                costs[i] = rank(parts[i] + parts[i + 1], NEVER)
        return parts

    def follows(self, before: int, token: int) -> bool:
        """Whether an encoding can hold ``token`` right after ``before`` (-1: at its start)."""
        known = self.pairs.get((before, token))
        if known is None:
            if len(self.pairs) > REMEMBERED:
                self.pairs.clear()
            own = self.token_bytes[token]
            both = [own] if before < 0 else [self.token_bytes[before], own]
            known = self.pairs[before, token] = self._merged(b"".join(both)) == both
        return known


class PrefixEncoding:
    """An encoded byte string that can grow and change."""

    def __init__(self, table: TokenTable, data: bytes = b""):
        self.table = table
        self.data = b""
        self.last = [-1]  # last[i]: the token that ends the encoding of the first i bytes
        self.append(data)

    def _last_token(self, end: int) -> int:
        data, last, endings, pairs = self.data, self.last, self.table.endings.get, self.table.pairs
        start = end - 1
        while start >= 0:
            token = endings(data[start:end])
            if token is None:
                break
            if token >= 0:
                follows = pairs.get((last[start], token))
                if follows or follows is None and self.table.follows(last[start], token):
                    return token
            start -= 1
        raise ValueError(f"no token ends at byte {end}: the vocabulary lacks single bytes")

    def append(self, more: bytes) -> None:
        self.data += more
        for end in range(len(self.last), len(self.data) + 1):
            self.last.append(self._last_token(end))

    def cut(self, length: int) -> None:
        """Keep the first ``length`` bytes."""
        self.data = self.data[:length]
        del self.last[length + 1:]

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in place of bytes ``start`` to ``stop``; returns how many prefixes were computed again."""
        old_last, shift = self.last, start + len(new) - stop
        self.data = self.data[:start] + new + self.data[stop:]
        self.last = old_last[:start + 1]
        same = 0
        for end in range(start + 1, len(self.data) + 1):
            self.last.append(self._last_token(end))
            before = end - shift
            same = same + 1 if before > stop and old_last[before] == self.last[end] else 0
            if same >= self.table.longest:
                self.last += old_last[before + 1:]
                return end - start
        return len(self.data) - start

    def tokens(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end])
            end -= len(self.table.token_bytes[self.last[end]])
        return found[::-1]


class TextEncoder:
    """Encodes texts piece by piece, and decodes ids."""

    def __init__(self, table: TokenTable, pattern: str = SPLIT_PATTERN):
        self.table, self._split = table, regex.compile(pattern).findall
        self._known: dict[str, bytes] = {}
        self._characters = 0

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces in sorted order: each continues from the prefix it shares with the one before."""
        if len(self._known) > REMEMBERED or self._characters > REMEMBERED_CHARACTERS:
            self._known.clear()
            self._characters = 0
        encoding = PrefixEncoding(self.table)
        for piece in sorted(pieces - self._known.keys()):
            self._characters += len(piece)
            data = piece.encode()
            encoding.cut(len(os.path.commonprefix((encoding.data, data))))
            encoding.append(data[len(encoding.data):])
            ids = encoding.tokens()
            self._known[piece] = struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as consecutive little-endian unsigned 32-bit integers."""
        split = [self._split(text) for text in texts]
        self._learn(set().union(*split))
        return [b"".join(map(self._known.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.table.token_bytes.__getitem__, memoryview(ids).cast("I")))


_ENCODERS: dict[str, TextEncoder] = {}  # of this Python worker, by path of the ranks file


def _encoder(path: str, content: bytes) -> TextEncoder:
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(TokenTable.parse(content))
    return _ENCODERS[path]


def _ranks(docs: DataFrame, ranks_path: str):
    """The ranks file's content for all executors: its size is that of the vocabulary, not of the data."""
    ship_package(docs.sparkSession)
    with open(ranks_path, "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """Token ids of every whole text: ``doc_id``, ``ids`` (packed little-endian unsigned 32-bit integers).

    With ``decoded``, the bytes that the ids stand for follow, decoded by the worker that encoded them. A null or empty text has no ids. Rows are independent of each other: null and
    repeated document ids keep their rows, an empty table gives an empty result, and
    other columns of ``docs`` are ignored.
    """
    ranks = _ranks(docs, ranks_path)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks_path, ranks.value)
        for batch in batches:
            for start, texts in text_chunks(batch, "text"):
                columns = {"doc_id": batch.column("doc_id").slice(start, len(texts)), "ids": pa.array(encoder.encode(texts), pa.binary())}
                if decoded:
                    columns["decoded"] = pa.array([encoder.decode(x.as_py()) for x in columns["ids"]], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    rows = id_and_text(docs, id_col, text_col)
    return rows.mapInArrow(encoded, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary" + ", decoded binary" * decoded)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that the column ``ids`` stands for (null ids give null)."""
    ranks = _ranks(encoded, ranks_path)

    @F.pandas_udf("binary")
    def bytes_of(ids):
        encoder = _encoder(ranks_path, ranks.value)
        return ids.map(encoder.decode, na_action="ignore")

    return encoded.withColumn("decoded", bytes_of("ids"))


def digest(encoded: DataFrame) -> DataFrame:
    """Per document the number of tokens and SHA-256 digests of ids and decoded bytes, to compare encodings by."""
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), _sha256("ids"), _sha256("decoded"))


def _sha256(name: str) -> Column:
    return F.sha2(name, 256).alias(f"{name}_sha256")
