"""Language prediction: held-out accuracy, learned families, and odd texts."""

import numpy as np
from pyspark.sql import functions as F

from onramp.llm import jobs
from onramp.llm.language_id import BUCKETS, description, families, fit_languages, predicted_languages, train

# Made-up sentences of four invented languages; the first two share most words, and so do the last two.
WORDS = {
    "aa": "kelo mira sotan belu ravi tolen",
    "ab": "kelo mira sotan belu raven tolis",
    "ba": "schwurg plontz gribb drumpf knarz zwock",
    "bb": "schwurg plontz gribb drumpf knurz zwick",
}
SCHEMA = "doc_id long, text string, lang string, score int"


def documents(spark, copies: int = 40):
    rng = np.random.default_rng(1)
    rows = [(i * 4 + j, " ".join(rng.permutation(words.split() * 3)), lang, 0) for i in range(copies) for j, (lang, words) in enumerate(WORDS.items())]
    return spark.createDataFrame(rows, SCHEMA)


def test_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    found = jobs.document_languages(spark, folder)
    docs = jobs.table(spark, folder, "documents")
    right, rows = found.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")), F.count("*")).first()
    assert right > 0.98 and rows > 1000


def test_like_languages_form_families_and_are_told_apart(spark):
    model = fit_languages(documents(spark))
    assert [[model.languages[i] for i in f] for f in model.families] == [["aa", "ab"], ["ba", "bb"]]
    assert model.pairs == [(0, 1), (2, 3)]
    probe = spark.createDataFrame([(i, "... " + words.upper() + "!", None, 0) for i, words in enumerate(WORDS.values())], SCHEMA)
    assert [r.language for r in predicted_languages(probe, model).orderBy("doc_id").collect()] == list(WORDS)


def test_odd_texts(spark):
    model = fit_languages(documents(spark))
    long = "12 % " * 400_000 + WORDS["bb"]
    texts = [None, "", " \n", "12 %", "漢字", long, WORDS["aa"], WORDS["aa"]]
    docs = spark.createDataFrame([(None if i == 4 else i // 2, t, "zz", 0) for i, t in enumerate(texts)], SCHEMA)
    rows = predicted_languages(docs, model).collect()
    assert [r.language for r in rows[:4]] == ["und"] * 4 and [r.score for r in rows[:4]] == [0] * 4
    assert rows[4].language in WORDS and rows[5].language == "bb" and rows[6].language == "aa"
    assert rows[6].score == rows[7].score and all(0 <= r.score <= 1 for r in rows)


def test_without_training_texts_all_is_undetermined(spark):
    docs = documents(spark, 2)
    model = fit_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.language for r in predicted_languages(docs, model).collect()} == {"und"}
    assert predicted_languages(docs.limit(0), model).count() == 0


def test_one_language_needs_no_rival():
    model = train([b"kelo mira", b"sotan"], ["aa", "aa"])
    [(language, score)] = model.predict(description(np.frombuffer(b"kelo", np.uint8))[None])
    assert language == "aa" and 0.999 < score <= 1


def test_long_texts_are_described_whole():
    text = np.frombuffer(b"kelo mira " * 300_000, np.uint8)
    short = np.frombuffer(b"kelo mira " * 300, np.uint8)
    assert np.abs(description(text) - description(short)).max() < 0.01
    assert families(np.eye(1, BUCKETS)) == [[0]]
