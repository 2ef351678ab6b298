"""Token ids as length-delimited binary records, with an offset index for reads in any order.

A record file holds, per document, in the framing of TFRecord files:

    length of the payload    unsigned 64-bit
    masked CRC-32C of it     unsigned 32-bit
    payload                  the document id (signed 64-bit), then the token ids
    masked CRC-32C of it     unsigned 32-bit

Everything is little-endian; ids take two bytes if the vocabulary allows it, else
four. Beside each record file lies an index file with the position and payload
length of every record (two unsigned 64-bit numbers each).

Each writing task writes a file of its own under a new name and reports it in a
manifest, which Spark commits as a table. Files of attempts that were lost are not
in the manifest, so readers never see them.
"""

from __future__ import annotations

import functools
import json
import os
import re
import uuid
from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brickyard.llm.checksums import crc32c, masked
from brickyard.llm.common import id_and_text, text_chunks
from brickyard.session import ship_package

MANIFEST_SCHEMA = "part int, file string, n_records long, n_tokens long, token_bytes int"
FRAME = 16  # bytes of a record besides its payload

#: Stands for a null document id in a record.
NULL_ID = -(1 << 63)

#: Encoded words remembered per Python worker; the memory starts afresh beyond it.
REMEMBERED = 600_000


#: Characters of text whose words are numbered together.
RUN_CHARACTERS = 2_000_000

#: Latin, Greek and Cyrillic letters that stay single letters in lower case, then ASCII punctuation.
LETTERS_AND_MARKS = re.compile("([A-Za-zÀ-ÖØ-öø-\u012f\u0131-\u024fΑ-ΡΣ-Ωα-ω\u0400-\u0481]+)([!-/:-@\\[-`{-~]*)")


class WordEncoder:
    """Encodes texts with a tokenizer that ignores case and whose tokens span neither white space nor letters and marks.

    Most words of a corpus repeat, so Arrow numbers the distinct words of a run of texts, and only words that
    this encoder hasn't met yet reach the tokenizer. Texts are split at spaces and line feeds only; other white
    space stays inside a word and is left to the tokenizer.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the tasks already use all cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.typecode = np.dtype(f"u{self.width}").char
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        self._ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        if suffix:
            self._ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self._known: dict[str, bytes] = {}

    def _tokenize(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array(self.typecode, x.ids).tobytes() for x in found]

    def _tokenize_letters(self, words: list[str]) -> list[bytes]:
        """As ``_tokenize``, for words of letters only: many go to the tokenizer as one text, as each ends with a token that says so."""
        runs = [" ".join(words[i:i + 100]) for i in range(0, len(words), 100)]
        ids = b"".join(self._tokenize(runs))
        ends = ((np.flatnonzero(self._ends_word[np.frombuffer(ids, self.typecode)]) + 1) * self.width).tolist()
        if len(ends) != len(words):  # this tokenizer doesn't mark the ends of words
            return self._tokenize(words)
        return [ids[a:b] for a, b in pairwise([0, *ends])]

    def _learn(self, words: list[str]) -> None:
        """Remember new words. Letters and the marks after them are encoded apart, as both occur in many words."""
        if len(self._known) > REMEMBERED:
            self._known.clear()
        known, whole, letters, split = self._known, set(), set(), []
        for word in words:
            if word not in known:
                found = LETTERS_AND_MARKS.fullmatch(word)
                if found:
                    start, marks = found.groups()
                    start = start.lower() if start.isascii() else start
                    letters.add(start)
                    if marks:
                        whole.add(marks)
                    split.append((word, start, marks))
                else:
                    whole.add(word)
        for parts, tokenize in ((whole, self._tokenize), (letters, self._tokenize_letters)):
            parts = list(parts - known.keys())
            known.update(zip(parts, tokenize(parts), strict=True))
        for word, start, marks in split:
            known[word] = known[start] + known[marks] if marks else known[start]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text."""
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        numbered = split.flatten().dictionary_encode()
        words = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(words)
        ids = [self._known[word] for word in words]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // self.width
        ids = np.frombuffer(b"".join(ids), self.typecode)
        places = numbered.indices.to_numpy()
        lengths = sizes[places]
        ends = np.r_[0, np.cumsum(lengths)]
        ids = ids[np.repeat((np.cumsum(sizes) - sizes)[places] - ends[:-1], lengths) + np.arange(ends[-1])]
        bounds = ends[np.r_[0, np.cumsum(pc.list_value_length(split).to_numpy())]].tolist()
        return [ids[a:b].tobytes() for a, b in pairwise(bounds)]


@functools.lru_cache(maxsize=1)
def worker_encoder(definition: str) -> WordEncoder:
    """The encoder of this Python worker, which keeps it and its words from task to task."""
    return WordEncoder(definition)


def _frame(payloads: list[bytes]) -> tuple[bytes, np.ndarray]:
    """The records' bytes, and each payload's length."""
    lengths = np.array([len(x) for x in payloads], "<u8")
    headers = np.zeros(len(payloads), [("length", "<u8"), ("crc", "<u4")])
    headers["length"], headers["crc"] = lengths, masked(crc32c([x.tobytes() for x in lengths], 8))
    footers = masked(crc32c(payloads)).astype("<u4")
    return b"".join(y for h, x, f in zip(headers, payloads, footers, strict=True) for y in (h.tobytes(), x, f.tobytes())), lengths


def write_records(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and write the ids to record files in ascending order of the document id.

    ``folder`` is a new folder on storage that all executors reach (a path or a URI that
    pyarrow's file systems know). ``end_id`` is appended to each document. Null texts
    count as empty, null ids come first, and rows with the same id are ordered by
    their text. Returns the manifest, one row per file. An empty table gives no files.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())  # as large as the vocabulary

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition.value)
        width = encoder.width
        end = b"" if end_id is None else end_id.to_bytes(width, "little")
        part, at, n_tokens, index = TaskContext.get().partitionId(), 0, 0, []
        name, out = f"part-{part:05d}-{uuid.uuid4().hex}", None
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for start, texts in text_chunks(batch, "text", RUN_CHARACTERS):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}.tfrecord")
                ids = batch.column("doc_id").slice(start, len(texts)).fill_null(NULL_ID).to_numpy()
                encoded = encoder.encode(batch.column("text").slice(start, len(texts)))
                data, lengths = _frame([i.tobytes() + x + end for i, x in zip(ids, encoded, strict=True)])
                out.write(data)
                starts = at + np.cumsum(lengths + np.uint64(FRAME)) - lengths - np.uint64(FRAME)
                index.append(np.stack([starts, lengths], 1))
                at, n_tokens = at + len(data), n_tokens + (int(lengths.sum()) - 8 * len(texts)) // width
        if out is not None:
            out.close()
            with store.open_output_stream(f"{root}/{name}.index") as f:
                f.write(np.concatenate(index).astype("<u8").tobytes())
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "file": [name], "n_records": [sum(map(len, index))], "n_tokens": [n_tokens],
                 "token_bytes": pa.array([width], pa.int32())})

    rows = id_and_text(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(written, MANIFEST_SCHEMA) \
        .write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def _frames(f: pa.NativeFile, group: np.ndarray) -> list[bytes]:
    """Whole records at the given (position, length) pairs; neighbours in the file are read at once."""
    starts, ends = group[:, 0], group[:, 0] + group[:, 1] + FRAME
    if np.array_equal(starts[1:], ends[:-1]):
        data = f.read_at(int(ends[-1] - starts[0]), int(starts[0]))
        return [data[a:b] for a, b in (group[:, :1] - starts[0] + np.stack([0 * starts, ends - starts], 1)).tolist()]
    return [f.read_at(b - a, a) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]


def _records(store: fs.FileSystem, path: str, picked: np.ndarray) -> Iterator[list[bytes]]:
    """Checked payloads at the given (position, length) pairs, some megabytes at a time."""
    with store.open_input_file(f"{path}.tfrecord") as f:
        groups = np.cumsum(picked[:, 1]) // np.uint64(8 << 20)
        for group in np.split(picked, np.flatnonzero(np.diff(groups)) + 1):
            frames = _frames(f, group.astype(np.int64))
            payloads = [x[12:-4] for x in frames]
            stored = np.frombuffer(b"".join(x[8:12] + x[-4:] for x in frames), "<u4").reshape(-1, 2)
            heads = masked(crc32c([x[:8] for x in frames], 8))
            if not (np.array_equal(stored[:, 0], heads) and np.array_equal(stored[:, 1], masked(crc32c(payloads)))):
                raise ValueError(f"{path}.tfrecord: a record's checksum is wrong")
            yield payloads


def read_records(spark: SparkSession, folder: str, seed: int | None = None) -> DataFrame:
    """The documents of a record folder: ``doc_id``, ``start`` (ids of all documents before it), ``ids``.

    ``ids`` are packed little-endian unsigned 32-bit integers. With ``seed``, the records
    of each file come in a shuffled order, found through the index. A wrong checksum is
    an error.
    """
    ship_package(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for entry in batch.to_pylist():
                path, width = f"{root}/{entry['file']}", entry["token_bytes"]
                with store.open_input_file(f"{path}.index") as f:
                    index = np.frombuffer(f.read(), "<u8").reshape(-1, 2)
                lengths = (index[:, 1].astype(np.int64) - 8) // width
                starts = entry["first"] + np.cumsum(lengths) - lengths
                order = np.arange(len(index)) if seed is None else np.random.default_rng([seed, entry["part"]]).permutation(len(index))
                at = 0
                for payloads in _records(store, path, index[order]):
                    ids = np.array([int.from_bytes(x[:8], "little", signed=True) for x in payloads], np.int64)
                    tokens = [np.frombuffer(x, f"<u{width}", offset=8).astype("<u4").tobytes() for x in payloads]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids, mask=ids == NULL_ID), pa.array(starts[order[at:at + len(ids)]]), pa.array(tokens, pa.binary())],
                        ["doc_id", "start", "ids"])
                    at += len(ids)

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row per file
    files = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    files = files.withColumn("first", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    return files.repartition(max(1, files.count()), "part").mapInArrow(read, "doc_id long, start long, ids binary")
