"""Top-k search against sorting all scores."""

import math

import numpy as np
from pyspark.sql import functions as F

from onramp.llm import vector_search
from onramp.llm.vector_search import top_k

SCHEMA = "vec_id long, embedding array<double>, score string"


def test_matches_full_sort_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD", 40)
    monkeypatch.setattr(vector_search, "QUERY_SHARD", 7)
    monkeypatch.setattr(vector_search, "MERGE", 2)
    rng = np.random.default_rng(1)
    vectors = {i: [float(v) for v in rng.integers(-3, 4, 4) / 4] for i in range(200)}
    found = top_k(spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], SCHEMA), 5, F.col("vec_id") % 10 == 0)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found.collect()}
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    want = {}
    for q in range(0, 200, 10):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], whole[i], strict=True)), i) for i in whole if i != q)
        want |= {(q, n): (i, -s) for n, (s, i) in enumerate(scores[:5], 1)}
    assert got == want


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], "a"), (0, [1.0, 0.0], "a"), (1, [nan, 1.0], "a"), (2, [inf, 1.0], "a"), (3, None, "a"), (4, [None, 1.0], "a"), (None, [1.0, 1.0], "a"), (5, [0.5, 9.0], "a"), (6, [1.0], "a"), (7, [1e18, 1.0], "a")]
    got = top_k(spark.createDataFrame(rows, SCHEMA), 5, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in got] == [(0, 7, 2**63 - 1), (0, 5, 256 * 128)]
    assert top_k(spark.createDataFrame([], SCHEMA), 5, F.lit(True)).count() == 0
