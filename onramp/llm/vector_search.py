"""Exact top-k search by inner product over all vectors.

Queries and candidates are dealt into shards of bounded size. Each pair of shards
is one tile: a task multiplies the two matrices and keeps the k best candidates
of every query. The tiles' short lists are merged level by level, MERGE lists at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors in a shard of queries and of candidates.
QUERY_SHARD, SHARD = 4096, 8192
# Queries multiplied at a time within a tile.
ROWS = 256
MERGE = 16


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy().reshape(len(flat), -1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, limited to the range of a long."""
    if len(a) and len(b) and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] >= 2**53:
        whole = np.array([[int(x) for x in r] for r in a], object) @ np.array([[int(x) for x in r] for r in b], object).T
        return np.clip(whole, -(2**63) + 1, 2**63 - 1).astype(np.int64)
    return (a @ b.T).astype(np.int64)


def _tile(k: int, queries: pa.Table, candidates: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Query id, vector id and score of each query's k best candidates."""
    order = np.argsort(candidates["id"].to_numpy())
    ids, vectors = candidates["id"].to_numpy()[order], _matrix(candidates["vector"])[order]
    names, rows = queries["query"].to_numpy(), _matrix(queries["asked"])
    none = np.iinfo(np.int64).min
    for at in range(0, len(names), ROWS):
        part = names[at : at + ROWS]
        scores = _products(rows[at : at + ROWS], vectors)
        scores[part[:, None] == ids] = none
        every = np.arange(len(part))
        for _ in range(min(k, len(ids))):
            best = scores.argmax(1)  # the first, so the smallest id among equals
            top = scores[every, best]
            yield part[top > none], ids[best[top > none]], top[top > none]
            scores[every, best] = none


def top_k(vectors: DataFrame, k: int, is_query: F.Column, scale: float = 256.0) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors with the highest inner
    product for each vector where `is_query` holds, itself left out.

    Components x of `vectors(vec_id, embedding)` count as floor(scale * x), so scores are
    exact; ties go to the smaller vec_id. Vectors that are null or hold a null or
    non-finite component take no part, nor do rows without a vec_id. Rows that
    share a vec_id count once. Only vectors of equal length are compared.
    """
    x = F.col("embedding").cast("array<double>")
    usable = F.col("vec_id").isNotNull() & x.isNotNull() & F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    whole = F.transform(x, lambda v: F.floor(v * scale).cast("double"))
    valid = (
        vectors.where(usable & (F.size(x) > 0))
        .select(F.col("vec_id").cast("long").alias("id"), whole.alias("vector"), is_query.alias("asks"))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"), F.first("asks").alias("asks"))
        .withColumn("length", F.size("vector"))
    )
    total, asking = valid.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = max(1, math.ceil(total / SHARD)), max(1, math.ceil(asking / QUERY_SHARD))
    dealt = F.xxhash64("id")
    # New names for each side: both come from the same table, and a cogroup tells columns apart by origin.
    queries = valid.where("asks").select(
        F.col("length").alias("length"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        F.pmod(dealt, F.lit(blocks)).cast("int").alias("block"), F.col("id").alias("query"), F.col("vector").alias("asked"),
    )
    candidates = valid.select(
        "length", F.pmod(dealt, F.lit(shards)).cast("int").alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "id", "vector"
    )

    def run(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        found = list(_tile(k, left, right)) if len(left) and len(right) else []
        query, vec, score = (np.concatenate([np.zeros(0, np.int64), *c]) for c in (zip(*found, strict=True) if found else ([], [], [])))
        return pa.table({"query_id": query, "shard": np.full(len(query), key[1].as_py(), np.int32), "vec_id": vec, "score": score})

    keys = ("length", "shard", "block")
    lists = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(run, "query_id long, shard int, vec_id long, score long")
    while True:
        shards = math.ceil(shards / MERGE)
        lists = lists.withColumn("shard", F.floor(F.col("shard") / MERGE).cast("int"))
        order = Window.partitionBy("query_id", "shard").orderBy(F.desc("score"), "vec_id")
        lists = lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if shards == 1:
            return lists.select("query_id", "rank", "vec_id", "score")
