"""Labelled samples for the models that are fitted on the driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, max_bytes: int) -> tuple[list[bytes], np.ndarray]:
    """UTF-8 texts of `docs` and their 0/1 label in `labels(doc_id, label)`.

    A repeatable sample of at most `rows` labels, drawn by a hash of doc_id. Of a
    text of more than `max_bytes` only a piece of that size is taken, from a place
    drawn by the same hash. Null labels and texts don't count.
    """
    drawn = labels.where("label in (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label"))
    draw = F.xxhash64(F.col("doc_id").cast("string"))
    drawn = drawn.orderBy(draw, "doc_id").limit(rows)
    start = F.pmod(draw, F.greatest(F.octet_length("text") - max_bytes, F.lit(0)) + 1).cast("int") + 1
    texts = docs.select("doc_id", F.substring(F.col("text").cast("binary"), start, F.lit(max_bytes)).alias("text")).where("text is not null")
    found = texts.join(drawn, "doc_id").select("doc_id", "text", F.col("label").cast("int")).toPandas()
    found = found.assign(size=found.text.str.len()).sort_values(["doc_id", "size"])
    return [bytes(t) for t in found.text], found.label.to_numpy(np.float32)
