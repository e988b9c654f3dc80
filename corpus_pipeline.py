"""Cleans a collection of documents and encodes it for training.

Each stage reads what the stage before it kept: good documents, one of each
group of near duplicates, none with benchmark passages, secrets blanked out, and
in the end the token ids. `run` stores every stage under the session's
spark.checkpoint.dir and returns the last one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onramp.llm.components import stored
from onramp.llm.decontamination import contamination
from onramp.llm.jobs import table, vocabulary
from onramp.llm.near_duplicates import near_duplicate_groups
from onramp.llm.quality import fit_quality, quality_score
from onramp.llm.secret_scan import redacted
from onramp.llm.sentencepiece_coding import encode_and_decode


def _without(docs: DataFrame, rejected: DataFrame, keys: list[Column]) -> DataFrame:
    """`docs` less the rows whose `keys` are in `rejected`; rows with a null key stay."""
    named = rejected.distinct().toDF(*(f"{max(docs.columns, key=len)}_{i}" for i in range(len(keys))))
    return docs.join(named, [key == named[name] for key, name in zip(keys, named.columns, strict=True)], "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality network, fitted to all labels, rejects.

    Each row is judged by its own text; null and empty texts get the score of a blank one.
    """
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    network = fit_quality(table(spark, data_dir, "documents"), labels)
    return docs.where(quality_score(F.col("text"), network) >= 0.5)


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each near-duplicate group.

    Of rows that repeat both doc_id and text, one stays. Different texts that share a doc_id count
    as one document. Null and empty texts and rows without a doc_id belong to no group and stay.
    """
    kept = _without(docs, near_duplicate_groups(docs).where("not kept").select("doc_id"), [F.col("doc_id")])
    row = [F.col("doc_id"), F.xxhash64("text")]
    repeated = docs.where("doc_id is not null").groupBy(*row).count().where("count > 1").drop("count")
    if repeated.isEmpty():
        return kept
    repeated = stored(repeated.toDF("again_id", "again_text"), "repeated-rows")
    again = kept.join(repeated, (row[0] == F.col("again_id")) & (row[1] == F.col("again_text")), "left_semi")
    return _without(kept, repeated, row).unionByName(again.dropDuplicates(["doc_id", "text"]))


def keep_unseen(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that repeat a passage of a benchmark item.

    Each row is judged by its own text, also where rows share a doc_id; null and empty texts stay.
    """
    # The text's hash tells rows with the same doc_id apart.
    row = F.struct(F.col("doc_id"), F.xxhash64("text"))
    found = contamination(docs.select(row.alias("doc_id"), "text"), table(spark, data_dir, "benchmark"))
    return _without(docs, found.where("n_hit > 0").select("doc_id"), [row])


def blank_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces secrets in the texts and counts the characters again where that changed a text.

    Every row stays, repeated ones too; null and empty texts stay as they are.
    """
    name = f"{max(docs.columns, key=len)}_clean"
    clean = docs.withColumn(name, redacted(F.col("text")))
    count = F.when(F.col(name) == F.col("text"), F.col("n_chars")).otherwise(F.length(name)).cast(docs.schema["n_chars"].dataType)
    return clean.withColumn("n_chars", F.coalesce(count, "n_chars")).withColumn("text", F.col(name)).drop(name).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, the token ids of the text and the text that they decode to, for every row. Null and
    empty texts have no ids and decode to the empty text."""
    return encode_and_decode(docs, vocabulary("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", keep_unseen),
    ("secret scan", blank_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
