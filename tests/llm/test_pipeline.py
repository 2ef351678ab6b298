"""Stages of the corpus pipeline on rows whose ids are null or repeated."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def rows_of(docs):
    return sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in docs.collect())


def test_near_copies_are_dropped_row_by_row(spark):
    words = [" ".join(f"{x}{i}" for i in range(40)) for x in "abcd"]
    texts = [(1, words[0]), (1, words[0]), (2, words[1]), (3, words[2]), (3, words[1]), (None, words[3]), (None, words[3] + " end"), (9, words[3])]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in texts], SCHEMA)
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert rows_of(kept) == [(False, 1, words[0]), (False, 2, words[1]), (False, 3, words[2]), (False, 9, words[3])]


def test_the_mix_uses_rows_without_id(spark):
    docs = spark.createDataFrame([(None if i % 2 else 7, f"text {i}", "en", "web", 6) for i in range(40)], SCHEMA)
    mixed = corpus_pipeline.mixed_sources(spark, docs, "")
    assert mixed.count() == 60 and mixed.filter("doc_id is null").count() > 20


def test_rows_read_from_files_have_numbers_of_their_own(spark, tmp_path):
    docs = spark.createDataFrame([(i % 5, f"text {i % 7}", "en", None, 6) for i in range(200)], SCHEMA)
    docs.repartition(6).write.parquet(str(tmp_path / "documents"))
    read = spark.read.parquet(str(tmp_path / "documents"))
    once, again = (sorted(map(tuple, corpus_pipeline._numbered(x).collect())) for x in (read, read.filter("true")))
    assert once == again and len({r[-1] for r in once}) == 200


def test_stages_keep_good_documents_and_take_empty_tables(spark):
    # Made-up sentences in two languages, a line that one source repeats, and a text without letters.
    one = ["the cat sat on the mat and looked at the old dog", "a bird in the hand is worth more than two in the bush"]
    two = ["der hund schläft unter dem tisch und träumt vom fressen", "die katze sitzt auf der mauer und wartet auf die maus"]
    texts = [(f"{x} {i}", lang) for i in range(40) for lang, pair in (("en", one), ("de", two)) for x in pair]
    docs = spark.createDataFrame([(i, t, lang, "web", len(t)) for i, (t, lang) in enumerate(texts)] + [(999, "12345 ...", "en", "web", 9)], SCHEMA)
    kept = corpus_pipeline.recognised_language(spark, docs, "")
    assert kept.columns == docs.columns and kept.count() == len(texts)
    pages = spark.createDataFrame([(i, f"SHARE THIS PAGE\nown line {i}", "en", "site", 9) for i in range(30)] + [(50, None, None, None, None)], SCHEMA)
    cleaned = {r.doc_id: r.text for r in corpus_pipeline.without_boilerplate(spark, pages, "").collect()}
    assert all(cleaned[i] == f"own line {i}" for i in range(30))
    tokens = corpus_pipeline.token_ids(spark, docs, "")
    assert tokens.count() == docs.count() and tokens.filter("length(ids) != 4 * n_tokens").isEmpty()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0
