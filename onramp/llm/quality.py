"""Document quality by a small byte-level convolutional network.

Filters slide over the text's bytes; the strongest response of each filter is
taken per chunk. Chunks overlap by half and cover the whole text. A hidden layer
judges each chunk, its strongest judgements over all chunks are combined into
the probability that the document is good. Training and scoring are numpy code;
Spark hands each task batches of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onramp.llm.training import labelled_sample, sigmoid
from onramp.llm.words import text_slices

# Bytes that a filter sees, numbers that stand for a byte, steps between two places of a filter.
WIDTH, DEPTH, STRIDE = 8, 4, 2
FILTERS, JUDGES = 32, 16
# Half a chunk, in bytes.
HALF = 64
# Labelled documents that the network learns from, and how many bytes of each at most.
TRAINING_ROWS, TRAINING_BYTES = 4000, 16384
UPDATES, BATCH, RATE, SEED = 450, 64, 0.006, 7


@dataclass
class Network:
    letters: np.ndarray  # 256 x DEPTH
    filters: np.ndarray  # WIDTH * DEPTH x FILTERS
    filter_bias: np.ndarray
    judges: np.ndarray  # FILTERS x JUDGES
    judge_bias: np.ndarray
    output: np.ndarray  # JUDGES
    output_bias: np.ndarray

    @classmethod
    def fresh(cls, rng: np.random.Generator) -> Network:
        def draw(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0] if len(shape) > 1 else 4)).astype(np.float32)

        return cls(draw(256, DEPTH) * 16, draw(WIDTH * DEPTH, FILTERS), np.zeros(FILTERS, np.float32), draw(FILTERS, JUDGES),
                   np.zeros(JUDGES, np.float32), draw(JUDGES), np.zeros(1, np.float32))

    def halves(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter per half chunk, and its place."""
        count = max(1, -(-len(text) // HALF))
        padded = np.zeros(count * HALF + WIDTH, np.uint8)
        padded[: len(text)] = text
        seen = self.letters[padded].ravel()
        windows = np.lib.stride_tricks.as_strided(seen, (count * HALF // STRIDE, WIDTH * DEPTH), (4 * DEPTH * STRIDE, 4))
        responses = (windows @ self.filters).reshape(count, HALF // STRIDE, FILTERS)
        return responses, padded

    def judge(self, pooled: np.ndarray) -> np.ndarray:
        """Judgements of overlapping chunks from the pooled responses of their halves."""
        return np.maximum(np.maximum(pooled + self.filter_bias, 0) @ self.judges + self.judge_bias, 0)

    def score(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of each text in `data`; a text without bytes counts as one blank chunk."""
        out = np.empty(len(bounds) - 1, np.float32)
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            best = np.full(JUDGES, -np.inf, np.float32)
            # Long texts go piece by piece; pieces share a half chunk, so chunks stay the same.
            step = 256 * HALF
            for at in range(a, max(b - HALF, a + 1), step):
                pooled = self.halves(data[at : min(b, at + step + HALF)])[0].max(1)
                best = np.maximum(best, self.judge(chunks(pooled)).max(0))
            out[i] = best @ self.output + self.output_bias[0]
        return sigmoid(out)


def chunks(pooled: np.ndarray) -> np.ndarray:
    return np.maximum(pooled[:-1], pooled[1:]) if len(pooled) > 1 else pooled


def train(texts: list[bytes], labels: np.ndarray) -> Network:
    """Fits a network to texts with labels 0 and 1 by Adam on the log loss."""
    rng = np.random.default_rng(SEED)
    net = Network.fresh(rng)
    names = [f.name for f in fields(net)]
    moments = {n: (np.zeros_like(getattr(net, n)), np.zeros_like(getattr(net, n))) for n in names}
    order = rng.permuted(np.tile(np.arange(len(texts)), (-(-UPDATES * BATCH // max(1, len(texts))), 1)), axis=1).ravel()
    for step in range(1, UPDATES + 1 if texts else 1):
        grads = {n: np.zeros_like(getattr(net, n)) for n in names}
        for i in order[(step - 1) * BATCH : step * BATCH]:
            _add_gradient(net, np.frombuffer(texts[i], np.uint8), labels[i], grads)
        rate = RATE * (1 - step / (UPDATES + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for n in names:
            mean, square = moments[n]
            g = grads[n] / BATCH
            mean += 0.1 * (g - mean)
            square += 0.001 * (g * g - square)
            getattr(net, n)[...] -= rate * mean / (np.sqrt(square) + 1e-8)
    return net


def _add_gradient(net: Network, text: np.ndarray, label: float, grads: dict[str, np.ndarray]) -> None:
    """Backpropagation of one text; only the places that won a maximum matter."""
    responses, padded = net.halves(text)
    places = responses.argmax(1)
    pooled = np.take_along_axis(responses, places[:, None], 1)[:, 0]
    pairs = chunks(pooled)
    shown = np.maximum(pairs + net.filter_bias, 0)
    judged = shown @ net.judges + net.judge_bias
    winner = judged.argmax(0)
    best = np.maximum(judged[winner, np.arange(JUDGES)], 0)
    error = float(sigmoid(best @ net.output + net.output_bias[0])) - label
    grads["output"] += error * best
    grads["output_bias"] += error
    back = error * net.output * (best > 0)
    grads["judge_bias"] += back
    grads["judges"] += shown[winner].T * back
    shown_back = (net.judges * back).T * (shown[winner] > 0)  # JUDGES x FILTERS
    grads["filter_bias"] += shown_back.sum(0)
    half = np.zeros((JUDGES, FILTERS), int) + winner[:, None]
    if len(pooled) > 1:
        half += pooled[winner + 1] > pooled[winner]
    column = np.broadcast_to(np.arange(FILTERS), half.shape)
    at = (half * HALF + places[half, column] * STRIDE).ravel()
    flow, column = shown_back.ravel(), column.ravel()
    used = flow != 0
    at, flow, column = at[used], flow[used], column[used]
    codes = padded[at[:, None] + np.arange(WIDTH)]
    seen = net.letters[codes].reshape(len(at), WIDTH * DEPTH)
    np.add.at(grads["filters"].T, column, seen * flow[:, None])
    np.add.at(grads["letters"], codes, (net.filters.T[column] * flow[:, None]).reshape(len(at), WIDTH, DEPTH))


def fit_quality(docs: DataFrame, labels: DataFrame) -> Network:
    """A network fitted to `labels(doc_id, label)`; only texts are seen, at most
    TRAINING_ROWS of them and at most TRAINING_BYTES of each."""
    texts, marks = labelled_sample(docs, labels, TRAINING_ROWS, TRAINING_BYTES)
    return train(texts, marks)


def quality_score(text: Column, network: Network) -> Column:
    """The score of a text column, as in `quality_scores`."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        scores = [shared.value.score(data, bounds) for _, data, bounds in text_slices(pa.array(texts, pa.string()))]
        return pd.Series(np.concatenate([np.zeros(0), *scores]))

    return run(text)


def quality_scores(docs: DataFrame, network: Network) -> DataFrame:
    """(doc_id, score) per row of `docs(doc_id, text)`: the probability that the
    text is good, between 0 and 1. Null and empty texts get the score of a blank chunk."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(data, bounds) for _, data, bounds in text_slices(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")
