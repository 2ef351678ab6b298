"""The corpus pipeline: from raw documents to the training mix and its token ids.

Each stage takes (spark, documents, folder of the source tables) and returns a DataFrame, which is written and read
back as the next stage's documents. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brickyard.llm import boilerplate, byte_pairs, language_models, mixing, overlap_join
from brickyard.llm.common import learning_rows, read_table, staged, tokenizer_file
from brickyard.operators.relational import broadcast_if_small

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a unique ``row_id``, as ids can be null or repeated: the number of a row's file and its place there.

    All steps see the same numbers, so documents needn't be stored again for them; only those that aren't read from files are.
    """
    if not docs.inputFiles():
        docs = staged(docs.select(COLUMNS), "numbered")
    rows = docs.select(*COLUMNS, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    files = rows.select("_file").distinct()
    files = staged(files.select("_file", F.row_number().over(Window.orderBy("_file")).alias("_number")), "files")  # a row per file
    return rows.join(F.broadcast(files), "_file").select(*COLUMNS, (F.shiftleft(F.col("_number").cast("long"), 40) + F.col("_place")).alias("row_id"))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ``row_id`` isn't in ``dropped``."""
    return docs.join(broadcast_if_small(staged(dropped.select("row_id"), "dropped")), "row_id", "left_anti").select(COLUMNS)


def recognised_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and those that resemble no language that the labelled documents are in."""
    docs = _numbered(docs)
    models = language_models.learn_languages(docs.filter(learning_rows()))
    found = language_models.identify_languages(docs, models, "row_id").withColumnRenamed("doc_id", "row_id")
    return _without(docs, found.filter("not accepted"))


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that a source repeats in many of its documents; a document that holds nothing else goes."""
    found = boilerplate.drop_boilerplate(docs, F.col("source"), F.col("text"), ["doc_id", "lang", "source"])
    return found.filter("n_dropped = 0 or trim(text) != ''").withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: that with the smallest id."""
    docs = _numbered(docs)
    linked = staged(overlap_join.link_documents(docs, id_col="row_id").withColumnRenamed("doc_id", "row_id"), "linked")
    order = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"), "row_id")
    kept = docs.select("row_id", order.alias("order")).join(linked, "row_id").groupBy("component_id").agg(F.min("order")["row_id"].alias("row_id"))
    return _without(docs, linked.join(kept, "row_id", "left_anti"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and drop documents until the sources have their weights in the mix."""
    docs = _numbered(docs)
    copies = mixing.mix_sources(docs, [3, 1, 2], 1.5, id_col="row_id", order_col="doc_id").select(F.col("doc_id").alias("row_id"), "copies")
    return docs.join(broadcast_if_small(staged(copies, "copies")), "row_id").withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(COLUMNS)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the mix: ``doc_id``, ``n_tokens`` and ``ids``, packed as little-endian unsigned 32-bit integers."""
    encoded = byte_pairs.encode(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language ID", recognised_language),
    ("line dedup", without_boilerplate),
    ("near duplicates", one_of_each_group),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
