"""The corpus pipeline over a small folder, and over odd rows."""

import corpus_pipeline
from onramp.llm import jobs
from pyspark.sql import functions as F


def test_each_stage_keeps_clean_documents(spark, sf0001):
    docs = jobs.table(spark, sf0001, "documents")
    kept = corpus_pipeline.run(spark, sf0001)
    assert 0.5 * docs.count() < kept.count() < docs.count()
    assert kept.columns == ["doc_id", "ids", "decoded"]


def test_middle_stages_keep_columns_and_odd_rows(spark, sf0001):
    columns = jobs.table(spark, sf0001, "documents").withColumn("score", F.lit("x")).schema
    # The password is made up for the test.
    rows = [(1, None, None, None, None, "x"), (2, "", "en", "s", 0, "x"), (None, "some text", None, None, 9, "x"), (4, "a password=abcdef b", "en", "s", 19, "x"), (5, "A  password=abcdef b", "en", "s", 20, "x")]
    docs = spark.createDataFrame(rows, columns)
    for stage in (corpus_pipeline.keep_distinct, corpus_pipeline.keep_unseen, corpus_pipeline.blank_secrets):
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns.names
    assert {r.doc_id: (r.text, r.n_chars) for r in docs.collect()} == {1: (None, None), 2: ("", 0), None: ("some text", 9), 4: ("a [secret] b", 12)}


def test_rows_that_share_a_doc_id_are_judged_by_their_own_text(spark, sf0001):
    """Made-up rows, with columns named like those that the stages add."""
    item = jobs.table(spark, sf0001, "benchmark").where("length(text) > 100").first().text
    columns = jobs.table(spark, sf0001, "documents").select("doc_id", "text", "n_chars").schema.add("clean", "string").add("share", "integer")
    long = "word " * 200_000
    rows = [(1, item, 5, "a", 0), (1, "a text of its own", 5, "a", 0), (2, "said twice", 5, "b", 0), (2, "said twice", 5, "b", 0), (None, item, 5, "c", 0), (3, long, 5, "d", 0)]
    docs = spark.createDataFrame(rows, columns)
    unseen = corpus_pipeline.keep_unseen(spark, docs, sf0001)
    assert sorted(r.text[:9] for r in unseen.collect()) == ["a text of", "said twic", "said twic", "word word"]
    distinct = corpus_pipeline.keep_distinct(spark, unseen, sf0001)
    assert sorted(r.doc_id for r in distinct.collect()) == [1, 2, 3]
    assert corpus_pipeline.blank_secrets(spark, distinct, sf0001).columns == columns.names


def test_stages_take_an_empty_table(spark, sf0001):
    docs = jobs.table(spark, sf0001, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0
