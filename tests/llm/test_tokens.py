"""Token ids: encodings, edits, record files and their checksums."""

import glob
import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from brickyard.llm import byte_pairs, token_records
from brickyard.llm.checksums import crc32c
from brickyard.llm.common import tokenizer_file

# Made up for the test: accents, emoji, runs of one letter, contractions, odd white space.
TEXTS = ["", None, "a", "It's  fine,\n\n we'll see 12345 ", "x" * 3000, "  \t\n ", "naïve 日本語 🎉🎉 ß", "\x00\x1c\x85 end", "'re" * 50]


@pytest.fixture(scope="module")
def table():
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as f:
        return byte_pairs.TokenTable.parse(f.read())


@pytest.fixture(scope="module")
def library(table):
    return tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=table.ranks, special_tokens={})


def test_appends_and_edits_equal_a_new_encoding(table):
    draw = random.Random(1)
    for _ in range(40):
        data = bytes(draw.choices(b"thein ga", k=draw.randrange(400)))
        encoding = byte_pairs.PrefixEncoding(table, data[:100])
        encoding.append(data[100:])
        start = draw.randrange(len(data) + 1)
        stop, new = draw.randrange(start, len(data) + 1), bytes(draw.choices(b"thing", k=draw.randrange(9)))
        encoding.replace(start, stop, new)
        fresh = byte_pairs.PrefixEncoding(table, data[:start] + new + data[stop:])
        assert (encoding.data, encoding.last, encoding.tokens()) == (fresh.data, fresh.last, fresh.tokens())


def test_an_edit_leaves_far_prefixes_alone(table):
    encoding = byte_pairs.PrefixEncoding(table, b"some words that repeat " * 500)
    assert encoding.replace(20, 21, b"x") < 1000


def test_documents_encode_as_the_library_does_and_decode_to_themselves(spark, library):
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(TEXTS)] + [(None, "null id", "x")], "doc_id long, text string, ids string")
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    found = {r.doc_id: r for r in byte_pairs.decode(byte_pairs.encode(docs, path), path).collect()}
    assert {r.doc_id: r for r in byte_pairs.encode(docs, path, decoded=True).collect()} == found
    assert len(found) == len(TEXTS) + 1
    for i, text in enumerate(TEXTS):
        assert np.frombuffer(found[i].ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(found[i].decoded) == (text or "").encode()
    assert byte_pairs.encode(docs.limit(0), path).count() == 0


def test_checksums():
    assert crc32c([b"123456789"])[0] == 0xE3069283
    data = np.random.default_rng(0).bytes(5000)
    assert crc32c([data, data[:1024]], 1024).tolist() == crc32c([data, data[:1024]], 64).tolist()


def test_record_files_round_trip(spark, tmp_path):
    docs = spark.createDataFrame([(100 - i, t) for i, t in enumerate(TEXTS)] + [(None, "null id")], "doc_id long, text string").repartition(3)
    folder, path = f"file://{tmp_path}/records", tokenizer_file("word_bpe_49k.json")
    token_records.write_records(docs, folder, path, end_id=1)
    library = Tokenizer.from_file(path)
    expected, start = {}, 0
    for doc_id, text in [(None, "null id"), *((100 - i, t) for i, t in reversed(list(enumerate(TEXTS))))]:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        expected[doc_id] = (start, ids)
        start += len(ids)
    for seed in (None, 7):
        found = token_records.read_records(spark, folder, seed).collect()
        assert {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in found} == expected


def test_damaged_records_are_an_error(spark, tmp_path):
    folder = f"{tmp_path}/records"
    token_records.write_records(spark.createDataFrame([(1, "some text")], "doc_id long, text string"), f"file://{folder}", tokenizer_file("word_bpe_49k.json"))
    [path] = glob.glob(os.path.join(folder, "*.tfrecord"))
    with open(path, "r+b") as f:  # damaged for the test
        f.seek(21)
        f.write(b"\xff")
    with pytest.raises(Exception, match="checksum"):
        token_records.read_records(spark, f"file://{folder}").collect()
