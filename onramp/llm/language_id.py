"""The language of each text, in two steps: first its family, then the language within it.

A text is described by how often short runs of bytes occur in it. Languages whose descriptions are
alike form a family, found from the training texts. One linear classifier per family tells it from the
others. Within the chosen family, one linear support vector machine per pair of languages
votes, so closely related languages are told apart by what differs between just these two.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onramp.llm.training import sigmoid
from onramp.llm.words import byte_class, text_slices

# Lengths of the runs of bytes, and places to count them in.
RUNS = {2: 0x9E3779B1, 3: 0x85EBCA77, 4: 0xC2B2AE3D}
BUCKETS = 1 << 15
# Training texts of all languages together, spread evenly over them, and the characters taken
# from each: a stretch from the middle of longer ones.
TRAINING_ROWS, TRAINING_CHARACTERS = 2400, 3000
PASSES, COST, SEED = 12, 10.0, 7
# Bytes described at a time; bounds the memory for very long texts.
PIECE = 1 << 20
OTHER = ~byte_class(b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))
UNDETERMINED = "und"


def description(text: np.ndarray) -> np.ndarray:
    """Roots of the shares of all runs in lower-case UTF-8 `text`; the squares add up to 1.
    Everything between words counts as one blank."""
    counts = np.zeros(BUCKETS)
    for at in range(0, max(len(text), 1), PIECE):
        codes = np.concatenate([[32], text[at : at + PIECE], [32]]).astype(np.uint32)
        blank = OTHER[codes]
        codes[blank] = 32
        codes = codes[~(blank & np.concatenate([[False], blank[:-1]]))]
        for size, factor in RUNS.items():
            run = np.zeros(max(len(codes) - size + 1, 0), np.uint32)
            for i in range(size):
                run = run << np.uint32(8) | codes[i : i + len(run)]
            counts += np.bincount(run * np.uint32(factor) >> np.uint32(17), minlength=BUCKETS)
    return np.sqrt(counts / max(counts.sum(), 1))


@dataclass
class Rows:
    """Descriptions without their zeros: places and values of each."""

    places: list[np.ndarray]
    values: list[np.ndarray]

    @classmethod
    def of(cls, texts: list[bytes]) -> Rows:
        rows = cls([], [])
        for text in texts:
            full = description(np.frombuffer(text, np.uint8))
            rows.places.append(np.flatnonzero(full).astype(np.int32))
            rows.values.append(full[rows.places[-1]].astype(np.float32))
        return rows

    def mean(self, these: np.ndarray) -> np.ndarray:
        total = np.zeros(BUCKETS)
        for i in these:
            total[self.places[i]] += self.values[i]
        return total / len(these)


def support_vector_machine(rows: Rows, these: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Weights of a linear machine that tells the rows with sign 1 from those with -1 among
    `these`, by dual coordinate descent on the squared hinge loss. Both signs weigh the same together."""
    rng = np.random.default_rng(SEED)
    weights, dual = np.zeros(BUCKETS), np.zeros(len(these))
    slack = np.where(signs > 0, (signs > 0).mean(), (signs < 0).mean()) / COST
    for _ in range(PASSES):
        for i in rng.permutation(len(these)):
            places, x = rows.places[these[i]], rows.values[these[i]]
            slope = signs[i] * (weights[places] @ x) - 1 + slack[i] * dual[i]
            moved = max(dual[i] - slope / (x @ x + slack[i]), 0.0)
            weights[places] += (moved - dual[i]) * signs[i] * x
            dual[i] = moved
    return weights


def families(profiles: np.ndarray) -> list[list[int]]:
    """Puts languages with like profiles together until there are about as many families as
    languages in a family. The two groups that are most alike on average are joined first."""
    alike = profiles @ profiles.T
    groups = [[i] for i in range(len(profiles))]
    while len(groups) > round(len(profiles) ** 0.5):
        a, b = max(combinations(range(len(groups)), 2), key=lambda ab: alike[np.ix_(groups[ab[0]], groups[ab[1]])].mean())
        groups[a] += groups.pop(b)
    return [sorted(g) for g in groups]


@dataclass
class LanguageModel:
    languages: list[str]
    families: list[list[int]]
    family_weights: np.ndarray  # BUCKETS x families
    pairs: list[tuple[int, int]]  # languages of one family; a positive margin speaks for the first
    pair_weights: np.ndarray  # BUCKETS x pairs

    def predict(self, rows: np.ndarray) -> list[tuple[str, float]]:
        """The language of each description and how sure it is, between 0 and 1."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(rows)
        family, pair = rows @ self.family_weights, rows @ self.pair_weights
        found = []
        for f, p in zip(family, pair, strict=True):
            chosen = int(f.argmax())
            rivals = np.delete(f, chosen)
            sure = sigmoid(2 * (f[chosen] - rivals.max())) if len(rivals) else 1.0
            margins = {i: [] for i in self.families[chosen]}
            for (a, b), margin in zip(self.pairs, p, strict=True):
                if a in margins:
                    margins[a].append(margin)
                    margins[b].append(-margin)
            best = max(margins, key=lambda i: (sum(m > 0 for m in margins[i]), sum(margins[i]), -i))
            found.append((self.languages[best], float(sure * sigmoid(4 * min(margins[best], default=np.inf)))))
        return found


def train(texts: list[bytes], languages: list[str]) -> LanguageModel:
    """Fits the model to lower-case UTF-8 texts and the language of each."""
    names = sorted(set(languages))
    own = np.array([names.index(x) for x in languages], int)
    rows, every = Rows.of(texts), np.arange(len(texts))
    groups = families(np.array([rows.mean(every[own == i]) for i in range(len(names))]).reshape(-1, BUCKETS))
    pairs = [ab for group in groups for ab in combinations(group, 2)]
    rivals = len(groups) > 1
    of_families = [support_vector_machine(rows, every, np.where(np.isin(own, g), 1, -1)) if rivals else np.zeros(BUCKETS) for g in groups]
    of_pairs = []
    for a, b in pairs:
        these = every[(own == a) | (own == b)]
        of_pairs.append(support_vector_machine(rows, these, np.where(own[these] == a, 1, -1)))
    return LanguageModel(names, groups, np.array(of_families).reshape(-1, BUCKETS).T, pairs, np.array(of_pairs).reshape(-1, BUCKETS).T)


def fit_languages(docs: DataFrame) -> LanguageModel:
    """A model fitted to `docs(doc_id, text, lang)`; rows without a letter or a language don't count.

    Learns from TRAINING_ROWS texts at most, drawn by a hash of doc_id and spread over the
    languages; only the text and its language are seen."""
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # A first draw by the size of each language keeps about twice the rows needed, so few texts are shuffled.
    sizes = docs.groupBy("lang").agg(F.count("*").alias("rows"))
    draw = F.xxhash64(F.col("doc_id").cast("string"))
    drawn = usable.select("doc_id", "text", "lang", draw.alias("draw")).join(sizes, "lang")
    drawn = drawn.where((F.col("draw") / 2.0**64 + 0.5) * F.col("rows") < 2 * TRAINING_ROWS)
    start = F.greatest(F.lit(1), ((F.length("text") - TRAINING_CHARACTERS) / 2).cast("int") + 1)
    stretch = drawn.select("lang", F.lower(F.substring("text", start, F.lit(TRAINING_CHARACTERS))).alias("text"), "draw", "doc_id")
    places = stretch.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "doc_id", "text")))
    rows = places.orderBy("place", "lang").limit(TRAINING_ROWS).select("text", "lang").collect()
    return train([text.encode() for text, _ in rows], [lang for _, lang in rows])


def predicted_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, language, score) per row of `docs(doc_id, text)`, from the whole text.

    score says how sure the prediction is, between 0 and 1. Null and empty texts and texts without
    a letter are `und` with score 0; so is everything if the model has seen no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_string()).fill_null("")
            found: list[tuple[str, float]] = []
            for _, data, bounds in text_slices(pc.utf8_lower(texts)):
                for at in range(0, len(bounds) - 1, 256):
                    part = bounds[at : at + 257]
                    found += shared.value.predict(np.array([description(data[a:b]) for a, b in zip(part[:-1], part[1:], strict=True)]))
            letters = pc.match_substring_regex(texts, r"\p{L}")
            languages, scores = zip(*found, strict=True) if found else ([], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.if_else(letters, pa.array(languages, pa.string()), UNDETERMINED), pc.if_else(letters, pa.array(scores, pa.float64()), 0.0)],
                names=["doc_id", "language", "score"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, language string, score double")
