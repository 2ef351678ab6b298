"""Language, toxicity, boilerplate and source mixing on made-up documents."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from brickyard.llm import boilerplate, language_models, mixing, toxicity
from brickyard.llm.common import text_chunks

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "re"], "bb": ["sch", "ung", "er", "ein", "ich"]}


def words(draw, language, n):
    return " ".join("".join(draw.choices(SYLLABLES[language], k=draw.randrange(1, 4))) for _ in range(n))


def test_memory_of_scoring_many_texts():
    draw = random.Random(3)
    texts = [words(draw, "aa", 200) for _ in range(50)] * 60
    model = toxicity.ToxicityModel(np.zeros(1 << toxicity.BITS), 0.0)
    model.scores(texts[:1])
    tracemalloc.start()
    scores = [x for _, run in text_chunks(pa.RecordBatch.from_pydict({"text": texts}), "text") for x in model.scores(run)]
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert scores == [0.5] * len(texts)
    assert most < 50_000_000  # bytes


def test_languages_of_unseen_texts(spark):
    draw = random.Random(0)
    rows = [(i, words(draw, lang, draw.randrange(5, 60)), lang) for i, lang in enumerate(["aa", "bb"] * 150)]
    learned = spark.createDataFrame([*rows[:200], (None, None, "aa"), (900, "text", None)], "doc_id long, text string, lang string")
    models = language_models.learn_languages(learned)
    unseen = [*((i, t) for i, t, _ in rows[200:]), (-1, None), (-2, "12 !?"), (-3, "zzqx wvvw " * 30), (-4, "k")]
    found = {r.doc_id: r for r in language_models.identify_languages(spark.createDataFrame(unseen, "doc_id long, text string"), models).collect()}
    assert all(found[i].lang_pred == lang and found[i].accepted for i, _, lang in rows[200:])
    assert found[-1].lang_pred == found[-2].lang_pred == "und" and not found[-1].accepted
    assert not found[-3].accepted and found[-4].lang_pred in ("aa", "bb")
    assert language_models.learn_languages(learned.limit(0)) is None
    assert language_models.identify_languages(learned, None).filter("lang_pred != 'und'").count() == 0


def test_a_language_of_one_text_is_learned(spark):
    draw = random.Random(4)
    rows = [(words(draw, "aa", 40), "aa") for _ in range(60)]
    lone = spark.createDataFrame([(words(draw, "bb", 40),) for _ in range(60)], "text string").filter("pmod(xxhash64(text), 10) = 0").first().text
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate([*rows, (lone, "bb"), (lone, "bb")])], "doc_id long, text string, lang string")
    found = language_models.identify_languages(docs, language_models.learn_languages(docs)).collect()
    assert all(r.accepted and r.lang_pred == ("aa" if r.doc_id < 60 else "bb") for r in found)
    only = docs.filter("lang = 'bb'")
    assert language_models.identify_languages(only, language_models.learn_languages(only)).filter("accepted").count() == 2


def test_toxicity_of_unseen_texts(spark):
    draw = random.Random(1)
    rows = []
    for i in range(400):
        text = words(draw, "aa", 40).split()
        if i % 5 == 0:
            text[draw.randrange(40)] = draw.choice(["grumpf", "blorgh"])  # made-up insults
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(None, None), (1000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows[:300]] + [(None, 1), (3, None)], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()}
    assert len(found) == 402 and all((found[i] >= 0.3) == bool(x) for i, _, x in rows[300:])
    one_kind = toxicity.learn_toxicity(docs, labels.filter("toxic = 0"))
    assert toxicity.score_toxicity(docs, one_kind).filter("score > 0.1").count() == 0


def test_boilerplate_lines(spark):
    pages = [(i, "http://www.A.com/x", f"Menu\nown {i}\n \n Menu ") for i in range(20)] + [(20, "https://a.com:80/", None), (21, "https://a.com", "Menu")]
    pages += [(30 + i, "http://b.com", "copied\ntwice") for i in range(9)] + [(50, None, "Menu\nleft")]
    docs = spark.createDataFrame([(*p, 1, "x") for p in pages], "page_id long, url string, text string, n_lines int, site string")
    found = {r.page_id: r for r in boilerplate.drop_boilerplate(docs, boilerplate.site_of(F.col("url")), F.col("text"), ["page_id", "site"]).collect()}
    assert len(found) == len(pages)
    assert (found[3].text, found[3].n_lines, found[3].n_dropped, found[3].site) == ("own 3\n ", 4, 2, "x")
    assert found[20].text is None and found[21].text == "" and found[30].text == "copied\ntwice" and found[50].text == "Menu\nleft"


def test_visible_lines(spark):
    html = "<html><style>p{}</style><script>x='<p>'</script><ul><li><a href='#'>One</a></li><li>Two <b>bold</b></li></ul><!-- <p>no</p> --></html>"
    assert spark.range(1).select(boilerplate.visible_lines(F.lit(html))).first()[0] == "One\nTwo bold"


def test_targets_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 500), (None, 50), ("z", 0)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes, [3, 1, 2], 1.5).collect()}
    # 2340 words: a, null and z stop at twice their size; b and c share 2220 as 1 to 2 until c stops at 1000.
    assert found == pytest.approx({"a": 20, None: 100, "z": 0, "c": 1000, "b": 1220})


def test_mix_follows_targets(spark):
    draw = random.Random(3)
    rows = [(i, "w " * draw.randrange(30), draw.choice(["a", "a", "a", "b", None])) for i in range(3000)] + [(None, None, "a"), (1, "w", "b"), (1, "w", "b")]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, source string, size int")
    mixed = mixing.mix_sources(docs, [3, 1, 2])
    assert mixed.count() == len(rows) and set(mixed.collect()) == set(mixing.mix_sources(docs.repartition(7), [3, 1, 2]).collect())
    for r in mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 60
    assert mixing.mix_sources(docs.limit(0), [1]).count() == 0
