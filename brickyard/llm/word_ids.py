"""Byte-level token ids of large texts, found word by word.

Most words of a corpus repeat. Arrow numbers the distinct words of many texts, the tokenizer sees each of them once, all in one
text, and the ids of every text are put together from those of its words.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from brickyard.llm.byte_pairs import SPLIT_PATTERN, TextEncoder, TokenTable

#: A space that doesn't begin a word: one at the end of the text, or before other white space.
ODD_SPACE = r" ([\s\pZ\x0b\x1c-\x1f\x85]|$)"

#: White space that the tokenizer's pattern matcher may be too long for.
LONG_SPACE = r"[\s\pZ\x0b\x1c-\x1f\x85]{100}"

#: Bytes of text whose words are numbered together; a longer text is encoded alone.
RUN_BYTES = 8_000_000


class WordIds:
    """Encodes texts with a vocabulary of byte strings whose ranks are the ids."""

    def __init__(self, ranks: bytes):
        tokens = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self._ranks = ranks
        self._encode = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={}).encode_ordinary
        self._sizes = np.zeros(max(tokens.values()) + 1, np.int64)
        self._sizes[list(tokens.values())] = [len(x) for x in tokens]

    @staticmethod
    @functools.lru_cache(maxsize=1)
    def of(path: str, ranks: bytes) -> WordIds:
        """The encoder of this Python worker, which keeps it from task to task."""
        return WordIds(ranks)

    @functools.cached_property
    def _patient(self) -> TextEncoder:
        return TextEncoder(TokenTable.parse(self._ranks))

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
        """Runs of encoded texts: the index of the first, and each one's ids as little-endian unsigned 32-bit integers."""
        sizes = pc.binary_length(texts).to_numpy()
        runs = np.flatnonzero(np.diff(np.cumsum(sizes) // RUN_BYTES, prepend=-1))
        for start, stop in pairwise([*runs.tolist(), len(texts)]):
            run = texts.slice(start, stop - start)
            long = pc.match_substring_regex(run, LONG_SPACE)
            odd = pc.or_(pc.match_substring_regex(run, ODD_SPACE), long)
            ids = self._by_word(pc.if_else(odd, "", run))
            for i in np.flatnonzero(odd.to_numpy(zero_copy_only=False)).tolist():
                text = run[i].as_py()
                ids[i] = self._patient.encode([text])[0] if long[i].as_py() else np.array(self._encode(text), "<u4").tobytes()
            yield start, ids

    def _by_word(self, texts: pa.Array) -> list[bytes]:
        """The ids of texts in which every space begins a word."""
        split = pc.split_pattern(texts, " ")
        firsts = split.offsets.to_numpy()[:-1] - split.offsets[0].as_py()
        words = split.flatten()
        rest = np.ones(len(words), bool)
        rest[firsts] = False
        numbered = words.filter(pa.array(rest)).dictionary_encode()
        distinct = numbered.dictionary
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(distinct)], distinct), " ")[0].as_py()
        ids = np.array(self._encode(f" {joined}" if joined else ""), "<u4")
        # The tokens of a word end where its bytes do.
        ends = np.searchsorted(np.cumsum(self._sizes[ids]), np.cumsum(pc.binary_length(distinct).to_numpy() + 1), "right")

        # A text's first word has no space before it, so it is encoded apart.
        beginnings = words.take(pa.array(firsts)).dictionary_encode()
        alone = [self._encode(x) for x in beginnings.dictionary.to_pylist()]
        ids = np.concatenate([ids, *(np.array(x, "<u4") for x in alone)])
        ends = np.r_[0, ends, (ends[-1] if len(ends) else 0) + np.cumsum([len(x) for x in alone], dtype=np.int64)].astype(np.int64)

        places = np.empty(len(words), np.int64)
        places[rest], places[firsts] = numbered.indices.to_numpy(), len(distinct) + beginnings.indices.to_numpy()
        lengths = np.diff(ends)[places]
        stops = np.cumsum(lengths)
        ids = ids[np.repeat(ends[places] - stops + lengths, lengths) + np.arange(stops[-1] if len(stops) else 0)]
        bounds = np.r_[0, stops[np.r_[firsts[1:], len(words)] - 1]].tolist()
        return [ids[a:b].tobytes() for a, b in pairwise(bounds)]
