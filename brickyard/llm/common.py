"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.session import staged as staged

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_BREAKS = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns an operator works on; a null text counts as empty.

    Selecting them first keeps other columns, whatever their names, out of the job.
    """
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def learning_rows(id_col: str = "doc_id") -> Column:
    """True for the three quarters of the documents that models may learn from; the rest is held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")), F.lit(0)) % 4 != 2


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_chunks(batch: pa.RecordBatch, column: str, limit: int = 250_000) -> Iterator[tuple[int, list[str]]]:
    """Split a batch's texts into runs of about ``limit`` characters: (index of the first, texts).

    No text is cut; a longer one forms a run of its own. Work on single letters takes some 80 bytes for each letter of a run.
    """
    start, size, run = 0, 0, []
    for i, text in enumerate(batch.column(column)):
        value = text.as_py() or ""
        if run and size + len(value) > limit:
            yield start, run
            start, size, run = i, 0, []
        run.append(value)
        size += len(value)
    if run:
        yield start, run

