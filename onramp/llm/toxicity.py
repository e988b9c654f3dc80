"""Toxicity of documents by a factorization machine over hashed terms.

Every distinct word of a text is a term. Besides its own weight a term has a
short vector, and the product of two terms' vectors is the weight of their
meeting in one text. So an insult can weigh more next to the mention of a
group, which a sum of single weights can't express. All pairs of a text are summed in
linear time: half of the squared sum of the vectors less the sum of their squares.
Terms that tell nothing by themselves, such as the name of a group, have no weight of their own
but a link, a vector that counts where they meet a term that does tell. Two such terms
whose meeting tells something are found by what the machine gets wrong where they
meet; from then on both count as telling terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onramp.llm.training import labelled_sample, sigmoid
from onramp.llm.words import byte_class, text_slices, word_hashes, word_spans

BUCKETS, FACTORS = 1 << 20, 4
# Labelled documents that the machine learns from, and how many bytes of each at most.
TRAINING_ROWS, TRAINING_BYTES = 12000, 16384
# A term needs this many training documents to get a link, and also a share of toxic
# ones this many standard deviations from the usual one to get a weight and a vector.
TERM_DOCS, TERM_DEVIATION = 2, 4.0
# Words also count by their first bytes, so that inflected forms of one word meet.
STEM = 4
# Among this many of the most frequent other terms, pairs are tried: one tells something if the
# labels of the texts with both are this many standard deviations from what the machine expects.
PAIR_TERMS, PAIR_DEVIATION = 2048, 12.0
EPOCHS, BATCH, RATE, SEED = 12, 64, 0.1, 7
# Pull of every weight towards zero, so that only terms that tell the labels apart keep one.
SHRINK = 2e-4
SEPARATORS = byte_class(bytes(c for c in range(128) if not chr(c).isalnum()))


def terms(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of each text, one text after the other, and where each begins."""
    starts, ends, firsts = word_spans(data, bounds, SEPARATORS)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(firsts)) * BUCKETS
    long = ends - starts > STEM
    stems = word_hashes(data, starts[long], starts[long] + STEM) + np.uint64(1)
    whole = word_hashes(data, starts, ends) % np.uint64(BUCKETS)
    keys = np.unique(np.concatenate([text + whole.astype(np.int64), text[long] + (stems % np.uint64(BUCKETS)).astype(np.int64)]))
    return keys % BUCKETS, np.searchsorted(keys, np.arange(len(bounds)) * BUCKETS)


def _all_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """As `terms`, a few hundred texts at a time, which bounds the memory for sorting them."""
    found, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for at in range(0, len(texts), 500):
        part = texts[at : at + 500]
        ids, firsts = terms(np.frombuffer(b"".join(part), np.uint8), np.cumsum([0, *map(len, part)]))
        found.append(ids.astype(np.int32))
        sizes.append(np.diff(firsts))
    return np.concatenate(found), np.cumsum(np.concatenate(sizes))


def _sums(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sums of the rows of `values` between neighbouring `firsts`."""
    total = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, out=total[1:])
    return total[firsts[1:]] - total[firsts[:-1]]


@dataclass
class FactorizationMachine:
    bias: float
    weights: np.ndarray  # BUCKETS
    vectors: np.ndarray  # BUCKETS x FACTORS
    links: np.ndarray  # BUCKETS x FACTORS; for meetings of a telling term with another one
    telling: np.ndarray  # BUCKETS

    def meetings(self, found: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sums of the links of each text's telling terms, and of its other terms."""
        links, telling = self.links[found], self.telling[found][:, None]
        return _sums(links * telling, firsts), _sums(links * ~telling, firsts)

    def logits(self, found: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        v = self.vectors[found]
        pairs = (_sums(v, firsts) ** 2).sum(1) - _sums((v * v).sum(1), firsts)
        told, others = self.meetings(found, firsts)
        return self.bias + _sums(self.weights[found], firsts) + pairs / 2 + (told * others).sum(1)

    def score(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(*terms(data, bounds)))


def _telling(found: np.ndarray, marks: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks the terms with enough documents, and those of them whose documents are
    toxic clearly more or less often than others."""
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    docs = np.bincount(found, minlength=BUCKETS)
    toxic = np.bincount(found, marks, BUCKETS)
    known = docs >= TERM_DOCS
    return known, known & (np.abs(toxic - docs * share) >= TERM_DEVIATION * np.sqrt(docs * share * (1 - share)))


def _telling_pairs(machine: FactorizationMachine, found: np.ndarray, firsts: np.ndarray, neutral: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Marks the neutral terms that, together with another one, go with labels that the machine misses."""
    docs = np.bincount(found, minlength=BUCKETS) * neutral
    tried = np.argsort(-docs, kind="stable")[:PAIR_TERMS]
    column = np.full(BUCKETS, -1)
    column[tried[docs[tried] > 0]] = np.arange((docs[tried] > 0).sum())
    missed, spread = np.zeros((2, len(tried), len(tried)), np.float32)
    for at in range(0, len(labels), 1000):
        own = firsts[at : at + 1001]
        ids = found[own[0] : own[-1]]
        places = column[ids]
        rows = np.repeat(np.arange(len(own) - 1), np.diff(own))
        has = np.zeros((len(own) - 1, len(tried)), np.float32)
        has[rows[places >= 0], places[places >= 0]] = 1
        p = sigmoid(machine.logits(ids, own - own[0]))[:, None].astype(np.float32)
        missed += has.T @ (has * (labels[at : at + 1000, None] - p))
        spread += has.T @ (has * (p * (1 - p)))
    # One more unit of spread keeps pairs of a few texts out.
    telling = np.abs(missed) >= PAIR_DEVIATION * np.sqrt(spread + 1)
    np.fill_diagonal(telling, False)
    marked = np.zeros(BUCKETS, bool)
    marked[tried[telling.any(0)]] = True
    return marked


def train(texts: list[bytes], labels: np.ndarray) -> FactorizationMachine:
    """Fits the machine to texts with labels 0 and 1 by AdaGrad on the log loss."""
    rng = np.random.default_rng(SEED)
    found, firsts = _all_terms(texts)
    known, telling = _telling(found, np.repeat(labels, np.diff(firsts)), labels)
    machine = _learned(found, firsts, labels, telling, rng)
    pairs = _telling_pairs(machine, found, firsts, known & ~telling, labels)
    if pairs.any():
        machine = _learned(found, firsts, labels, telling | pairs, rng)
    # The telling terms have learned first and stay, so that links only take up what these leave unexplained.
    _learn(machine, found, firsts, labels, known, rng, links=True)
    return machine


def _learned(found: np.ndarray, firsts: np.ndarray, labels: np.ndarray, telling: np.ndarray, rng: np.random.Generator) -> FactorizationMachine:
    """A new machine with weights and vectors for the telling terms."""
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    machine = FactorizationMachine(float(np.log(share / (1 - share))), np.zeros(BUCKETS, np.float32), *np.zeros((2, BUCKETS, FACTORS), np.float32), telling)
    _learn(machine, found, firsts, labels, telling, rng, links=False)
    return machine


def _learn(
    machine: FactorizationMachine, found: np.ndarray, firsts: np.ndarray, labels: np.ndarray, usable: np.ndarray, rng: np.random.Generator, links: bool
) -> None:
    """Fits the links, or else the weights and vectors, of the usable terms."""
    vectors = machine.links if links else machine.vectors
    vectors[usable] = rng.normal(0, 0.01, (usable.sum(), FACTORS))
    seen_w, seen_v = np.full(BUCKETS, 1e-2, np.float32), np.full((BUCKETS, FACTORS), 1e-2, np.float32)
    begins = np.concatenate([[0], np.cumsum(usable[found])])[firsts]
    used = found[usable[found]]
    for _ in range(EPOCHS):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), BATCH):
            part = order[at : at + BATCH]
            ids = [used[begins[i] : begins[i + 1]] for i in part]
            own = np.cumsum([0, *map(len, ids)])
            flat = np.concatenate(ids)
            error = sigmoid(machine.logits(flat, own)) - labels[part]
            rows = np.repeat(np.arange(len(part)), np.diff(own))
            if links:
                told, others = machine.meetings(flat, own)
                steps = [(vectors, seen_v, error[rows, None] * np.where(machine.telling[flat][:, None], others[rows], told[rows]))]
            else:
                v = vectors[flat]
                steps = [(machine.weights, seen_w, error[rows][:, None]), (vectors, seen_v, error[rows, None] * (_sums(v, own)[rows] - v))]
            touched, place = np.unique(flat, return_inverse=True)
            for table, seen, slope in steps:
                g = np.stack([np.bincount(place, s, len(touched)) for s in slope.T], 1).reshape(-1, *table.shape[1:]) / len(part)
                seen[touched] += g * g
                rate = RATE / np.sqrt(seen[touched])
                moved = table[touched] - rate * g
                table[touched] = np.sign(moved) * np.maximum(np.abs(moved) - rate * SHRINK, 0)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """A machine fitted to `labels(doc_id, label)`; only texts are seen, at most
    TRAINING_ROWS of them and at most TRAINING_BYTES of each."""
    return train(*labelled_sample(docs, labels, TRAINING_ROWS, TRAINING_BYTES))


def toxicity_scores(docs: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """(doc_id, score) per row of `docs(doc_id, text)`: the probability that the
    text is toxic, between 0 and 1. Null and empty texts get the score of a text without terms."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(data, bounds) for _, data, bounds in text_slices(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")
