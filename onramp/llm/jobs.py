"""Runnable jobs over a folder with `documents`, `labels`, `benchmark` and `embeddings`.

Each function takes a SparkSession and the folder and returns a DataFrame with
one row per document, vector or finding; texts are reduced to digests, spans and
counts. Vocabulary files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onramp.llm.decontamination import contamination
from onramp.llm.filter_audit import filter_audit
from onramp.llm.language_id import fit_languages, predicted_languages
from onramp.llm.near_duplicates import near_duplicate_groups
from onramp.llm.quality import fit_quality, quality_scores
from onramp.llm.repeated_passages import repeated_passages
from onramp.llm.secret_scan import secret_spans
from onramp.llm.sentencepiece_coding import encode_and_decode
from onramp.llm.sharding import byte_shards
from onramp.llm.token_alignment import aligned_tokens
from onramp.llm.toxicity import fit_toxicity, toxicity_scores
from onramp.llm.vector_search import top_k


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def fold(parts: int) -> Column:
    """A stable part number of each document, for held-out tests."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def _scored(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 vectors with the highest inner product for every 50th vector."""
    return top_k(table(spark, data_dir, "embeddings"), 5, F.col("vec_id") % 50 == 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of them is held out from learning."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    network = fit_quality(docs, labels.where(fold(3) != 1))
    return _scored(quality_scores(docs, network), fold(3) == 1)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words repeat benchmark items, and a digest of those items."""
    found = contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of them is held out from learning."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    machine = fit_toxicity(docs, labels.where(fold(5) != 0))
    return _scored(toxicity_scores(docs, machine), fold(5) == 0)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts of the three plain kinds, a digest of their
    places, and all places, decoded keys and signed tokens included."""
    spans = secret_spans(table(spark, data_dir, "documents"))

    def places(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return spans.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(places(plain).cast("binary"), 256).alias("base_sha256"), places(F.col("spans")).alias("spans")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal size in bytes."""
    placed = byte_shards(table(spark, data_dir, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, counted and as a digest, with a digest of the decoded text."""
    coded = encode_and_decode(table(spark, data_dir, "documents"), vocabulary("piece_bpe_32k.model"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line, paragraph or passage that repeats earlier text.

    Lines of under 16 words are left alone: most are notices, headings and set phrases that many documents rightly share.
    """
    return repeated_passages(table(spark, data_dir, "documents"), line_words=16)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove in each of their 120 orders, per language."""
    return filter_audit(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies lie over each other in every document, with a digest of their groups."""
    found = aligned_tokens(table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a fifth of them is held out from learning."""
    docs = table(spark, data_dir, "documents")
    found = predicted_languages(docs, fit_languages(docs.where(fold(5) != 0)))
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), F.col("language").alias("lang_pred"), "score")
