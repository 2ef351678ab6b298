"""The corpus jobs: each applies one operator to its whole table in ``folder``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.llm import (
    bit_codes,
    boilerplate,
    byte_pairs,
    centroids,
    language_models,
    middles,
    mixing,
    overlap_join,
    packing,
    repeats,
    token_records,
    toxicity,
)
from brickyard.llm.common import learning_rows, read_table, staged, tokenizer_file
from brickyard.session import scratch_path


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the byte-level vocabulary, decode the ids, and return digests of both."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return byte_pairs.digest(byte_pairs.encode(read_table(spark, folder, "documents"), ranks, decoded=True))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document with models learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    models = language_models.learn_languages(docs.filter(learning_rows()))
    found = language_models.identify_languages(docs, models)
    return found.select("doc_id", (~learning_rows()).alias("held_out"), "lang_pred", "score", "bits_per_letter", "accepted")


def write_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to record files in document order, and summarise what is read back from them."""
    target = scratch_path(spark, "token-records")
    token_records.write_records(read_table(spark, folder, "documents"), target, tokenizer_file("word_bpe_49k.json"), end_id=1)
    read = token_records.read_records(spark, target)
    return read.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity with a model learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    model = toxicity.learn_toxicity(docs, labels.filter(learning_rows()))
    found = toxicity.score_toxicity(docs, model)
    return found.select("doc_id", (~learning_rows()).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page without the lines that its site repeats."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", boilerplate.visible_lines(F.col("html")).alias("text"))
    pages = staged(pages, "page-texts")  # the text is used several times, and costs more to extract than to read
    return boilerplate.drop_boilerplate(pages, boilerplate.site_of(F.col("url")), F.col("text"), ["page_id", "url"])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that weighs the sources 3, 1, 2 in turn and holds 150% of all words."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"), [3, 1, 2], 1.5)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are alike to 85% or more."""
    return overlap_join.link_documents(read_table(spark, folder, "documents"), percent=85, size=4)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors for every vector whose id is divisible by 50."""
    index = bit_codes.build_index(read_table(spark, folder, "embeddings"))
    return bit_codes.search(index, index.filter("vec_id % 50 = 0"), 5)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur elsewhere."""
    found = repeats.remove_repeats(read_table(spark, folder, "documents"), 400)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's pieces lie in training sequences of 2048 tokens."""
    packed = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), capacity=2048, end_id=0)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of all embeddings after ten rounds, with a digest of each one's centroid."""
    stored = centroids.store_vectors(read_table(spark, folder, "embeddings"), dimension=64, scale=1024)
    learned = centroids.learn_centroids(stored, k=8, rounds=10, seed=3)
    found = centroids.with_inertia(centroids.assign(stored, learned), learned)
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Half of all documents as fill-in-the-middle examples, with digests of these and of the texts rebuilt from them."""
    found = middles.fill_in_middle(read_table(spark, folder, "documents"), percent=50, suffix_first=80, unit="word", seed=42)
    text = middles.restored(F.col("output"), F.col("form"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(text, 256).alias("restored_sha256"))
