"""Which tokens of two vocabularies stand for the same bytes, and how often corpus-wide.

Each text is encoded once with a byte-level vocabulary (A) and once with a SentencePiece
vocabulary (B). An A and a B token are linked where their bytes overlap, and places where
tokens of both end cut the text into groups.

How often each pair of ids is linked is counted over all documents: a minimal perfect hash
function numbers the distinct pairs, tasks add their links up in dense vectors under these numbers, and
the vectors are summed in a tree. A second pass over the encoded documents aligns
them again and looks the counts up, with the stored pair as proof of each hit.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onramp.llm.components import stored
from onramp.llm.perfect_hash import PerfectHash
from onramp.llm.token_counts import PATTERN

# Distinct pairs that are counted and looked up at a time; bounds the memory of the driver and of
# each task. More pairs are handled in further passes over the encoded documents.
PAIRS = 4_000_000
# Numbers per row of a dense vector, and vectors' branches in the tree.
BLOCK, BRANCHES = 1 << 14, 16
# Links that a task adds up before it hands them on.
HELD = 1_000_000
# Documents aligned at a time.
ROWS = 500
BLANK = "▁"


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable Latin-1
    characters stand for themselves, the other bytes follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Vocabularies:
    """Both encoders; `byte_level` is the content of a tokenizer's .json file, `pieces` of a .model file."""

    def __init__(self, byte_level: bytes, pieces: bytes) -> None:
        described = json.loads(byte_level)
        letters, special = byte_letters(), {t["content"] for t in described["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in described["model"]["vocab"].items() if t not in special}
        self.a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.b_bytes = [
            bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace(BLANK, " ").encode() for i in range(b.get_piece_size())
        ]
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = [len(t) for t in ranks]
        self.b_sizes = np.array([len(t) for t in self.b_bytes], np.int64)

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both kinds; none for an empty text or one that either vocabulary changes."""
        if text:
            a, b = self.a.encode_to_numpy(" " + text, disallowed_special=()), self.b.encode(text, num_threads=1)
            whole = (" " + text).encode()
            if b"".join(map(self.b_bytes.__getitem__, b)) == whole and self.a_sizes[a].sum() == len(whole):
                return a.astype(np.int32), np.array(b, np.int32)
        return np.zeros(0, np.int32), np.zeros(0, np.int32)


@lru_cache(maxsize=1)
def vocabularies(byte_level: bytes, pieces: bytes) -> Vocabularies:
    """Made once per Python process, which serves many tasks."""
    return Vocabularies(byte_level, pieces)


@dataclass
class Alignment:
    """Links and groups of a batch of encoded documents, one document after the other."""

    pairs: np.ndarray  # A id << 32 | B id of each link
    links: np.ndarray  # first link of each document, and the end
    groups: np.ndarray  # first group of each document, and the end
    a_group: np.ndarray  # group of each A token
    b_group: np.ndarray


def packed(ids: list[np.ndarray], count: int) -> pa.BinaryArray:
    """Each document's ids as bytes, as few per id as `count` different ones need. Spark hands
    thousands of documents on at a time, and lists of integers would take at least twice the memory."""
    return pa.array([one.astype(np.min_scalar_type(count)).tobytes() for one in ids], pa.binary())


def unpacked(column: pa.Array, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all documents, one document after the other, and the first of each, with the end."""
    kind, column = np.min_scalar_type(count), column.cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    ids = np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]].view(kind)
    return ids.astype(np.int32), (ends - ends[0]) // kind.itemsize


def align(a: np.ndarray, a_firsts: np.ndarray, a_sizes: np.ndarray, b: np.ndarray, b_sizes: np.ndarray) -> Alignment:
    """Both id lists cover the same bytes. Between two neighbouring token ends, of either
    kind, lies the overlap of exactly one A and one B token, so each end stands for one link."""
    a_ends, b_ends = np.cumsum(a_sizes[a]), np.cumsum(b_sizes[b])
    marks = np.zeros(a_ends[-1] + 1 if len(a) else 1, np.uint8)
    marks[a_ends] = 1
    marks[b_ends] += 2
    ends = np.flatnonzero(marks)
    marks = marks[ends]
    of_a, of_b, common = marks & 1, marks >> 1, marks == 3
    pairs = a[np.cumsum(of_a) - of_a].astype(np.int64) << 32 | b[np.cumsum(of_b) - of_b]
    group = np.cumsum(common)
    texts = np.searchsorted(ends, np.concatenate([[0], a_ends])[a_firsts], "right")
    groups = np.concatenate([[0], group])[texts]
    group -= common
    return Alignment(pairs, texts, groups, group[of_a == 1], group[of_b == 1])


class Written:
    """Renders groups as `a1,a2|b1;a3|b2,b3`, decimal ids in the order of the text."""

    def __init__(self, size: int) -> None:
        self.parts = np.array([f"{i}{mark}" for mark in ",|;" for i in range(size)], object)
        self.size = size

    def texts(self, a: np.ndarray, b: np.ndarray, found: Alignment) -> list[str]:
        a_count, b_count = (np.bincount(g, minlength=found.groups[-1]) for g in (found.a_group, found.b_group))
        a_before, b_before = np.cumsum(a_count), np.cumsum(b_count) - b_count
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + b_before[found.a_group]] = a + self.size * np.diff(found.a_group, append=-1).astype(bool)
        codes[np.arange(len(b)) + a_before[found.b_group]] = b + 2 * self.size * np.diff(found.b_group, append=-1).astype(bool)
        ends = np.concatenate([[0], np.cumsum(a_count + b_count)])[found.groups]
        parts = self.parts[codes]
        return ["".join(parts[i:j])[:-1] for i, j in zip(ends[:-1], ends[1:], strict=True)]


@dataclass
class LinkCounts:
    """How often each pair of some B ids is linked corpus-wide."""

    number: PerfectHash
    pairs: np.ndarray
    counts: np.ndarray
    highest: np.ndarray  # by B id

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count of each link, 0 for pairs that aren't here, and whether its B id has no higher one."""
        if not len(self.pairs):
            return np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        at = self.number(pairs)
        known = (at >= 0) & (self.pairs[at] == pairs)
        counts = np.where(known, self.counts[at], 0)
        return counts, known & (counts == self.highest[pairs & 0xFFFFFFFF])


def _sums(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[firsts])


class TokenAlignment:
    """The steps of `aligned_tokens` for one pair of vocabularies."""

    def __init__(self, docs: DataFrame, byte_level: bytes, pieces: bytes) -> None:
        self.context = docs.sparkSession.sparkContext
        self.files = self.context.broadcast((byte_level, pieces))
        both = Vocabularies(byte_level, pieces)
        self.sizes = both.a_sizes, both.b_sizes

    def encoded(self, docs: DataFrame) -> DataFrame:
        files, counts = self.files, [len(sizes) for sizes in self.sizes]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            both = vocabularies(*files.value)
            for batch in batches:
                for first in range(0, len(batch), ROWS):
                    part = batch.slice(first, ROWS)
                    ids = [both.encode(t.as_py()) for t in part.column("text")]
                    columns = map(packed, zip(*ids, strict=True), counts)
                    yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=["doc_id", "a", "b"])

        return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, a binary, b binary")

    def link_counts(self, encoded: DataFrame) -> DataFrame:
        """(pair, n): links per pair, added up over HELD links at a time."""
        a_sizes, b_sizes = self.sizes

        def counted(pairs: list[np.ndarray]) -> pa.RecordBatch:
            distinct = np.unique(np.concatenate([np.zeros(0, np.int64), *pairs]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(x) for x in distinct], names=["pair", "n"])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: list[np.ndarray] = []
            for batch in batches:
                for first in range(0, len(batch), ROWS):
                    part = batch.slice(first, ROWS)
                    a, a_firsts = unpacked(part.column("a"), len(a_sizes))
                    held.append(align(a, a_firsts, a_sizes, unpacked(part.column("b"), len(b_sizes))[0], b_sizes).pairs)
                    if sum(map(len, held)) > HELD:
                        yield counted(held)
                        held = []
            yield counted(held)

        return encoded.select("a", "b").mapInArrow(run, "pair long, n long")

    def with_counts(self, encoded: DataFrame, counts: LinkCounts, last: bool) -> DataFrame:
        """Adds the links found in `counts` to n_best and count_sum, and describes the alignment.
        The ids stay packed until the `last` counts are looked up."""
        shared, (a_sizes, b_sizes) = self.context.broadcast(counts), self.sizes
        numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            written = Written(max(len(a_sizes), len(b_sizes)))
            for batch in batches:
                for first in range(0, len(batch), ROWS):
                    part = batch.slice(first, ROWS)
                    (a, a_firsts), (b, b_firsts) = unpacked(part.column("a"), len(a_sizes)), unpacked(part.column("b"), len(b_sizes))
                    found = align(a, a_firsts, a_sizes, b, b_sizes)
                    n, best = shared.value.look_up(found.pairs)
                    before = [part.column(c).to_numpy() for c in ("n_best", "count_sum")]
                    columns = [np.diff(a_firsts), np.diff(b_firsts), np.diff(found.groups), np.diff(found.links), before[0] + _sums(best, found.links), before[1] + _sums(n, found.links)]
                    groups = pa.array(written.texts(a, b, found), pa.string())
                    ids = [part.column("a"), part.column("b")]
                    if last:
                        ids = [pa.ListArray.from_arrays(firsts.astype(np.int32), one) for one, firsts in ((a, a_firsts), (b, b_firsts))]
                    yield pa.RecordBatch.from_arrays([part.column("doc_id"), *ids, *map(pa.array, columns), groups], names=["doc_id", "a", "b", *numbers, "groups"])

        kind = "array<int>" if last else "binary"
        return encoded.mapInArrow(run, f"doc_id long, a {kind}, b {kind}, {', '.join(f'{n} long' for n in numbers)}, groups string")


def _added(vectors: DataFrame) -> DataFrame:
    """Sums the vectors (block, branch, counts) of each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for block, branch, counts in zip(*(batch.column(c).to_pylist() for c in ("block", "branch", "counts")), strict=True):
                own = np.frombuffer(counts, np.int64)
                sums[block, branch] = sums[block, branch] + own if (block, branch) in sums else own
        for (block, branch), total in sums.items():
            yield pa.RecordBatch.from_pydict({"block": [block], "branch": [branch], "counts": [total.tobytes()]}, vectors_schema)

    vectors_schema = pa.schema([("block", pa.int32()), ("branch", pa.int32()), ("counts", pa.binary())])
    return vectors.mapInArrow(run, "block int, branch int, counts binary")


def summed_counts(links: DataFrame, pairs: np.ndarray, b_size: int) -> LinkCounts:
    """The corpus-wide counts of `pairs` from the partial ones in `links(pair, n)`."""
    number = PerfectHash(pairs)
    ordered = np.empty(len(pairs), np.int64)
    ordered[number(pairs)] = pairs
    shared = links.sparkSession.sparkContext.broadcast((number, ordered))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ordered = shared.value
        counts, branch = np.zeros(-(-len(ordered) // BLOCK) * BLOCK, np.int64), 0
        for batch in batches:
            own, n = (batch.column(c).to_numpy() for c in ("pair", "n"))
            at = number(own)
            known = (at >= 0) & (ordered[at] == own)
            np.add.at(counts, at[known], n[known])
            branch = batch.column("branch")[0].as_py() if len(batch) else branch
        for block, part in enumerate(counts.reshape(-1, BLOCK)):
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([branch], pa.int32()), pa.array([part.tobytes()])], names=["block", "branch", "counts"])

    counts, highest = np.zeros(-(-len(pairs) // BLOCK) * BLOCK, np.int64), np.zeros(b_size, np.int64)
    if len(pairs):
        leaves = links.withColumn("branch", F.spark_partition_id() % BRANCHES).mapInArrow(run, "block int, branch int, counts binary")
        branches = _added(leaves.repartition("block", "branch")).withColumn("branch", F.lit(0))
        for row in _added(branches.repartition("block")).collect():
            counts[row.block * BLOCK : (row.block + 1) * BLOCK] = np.frombuffer(row.counts, np.int64)
    counts = counts[: len(pairs)]
    np.maximum.at(highest, ordered & 0xFFFFFFFF, counts)
    return LinkCounts(number, ordered, counts, highest)


def b_ranges(sizes: dict[int, int], limit: int) -> list[tuple[int, int]]:
    """Ranges of B ids (first, last) with at most `limit` pairs each, or a single id."""
    ranges, total = [], 0
    for b, n in sorted(sizes.items()):
        if not ranges or total + n > limit:
            ranges.append((b, b))
            total = 0
        ranges[-1] = (ranges[-1][0], b)
        total += n
    return ranges or [(0, 0)]


def aligned_tokens(docs: DataFrame, byte_level: bytes, pieces: bytes, limit: int = PAIRS) -> DataFrame:
    """(doc_id, a, b, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) per row of `docs(doc_id, text)`.

    a and b are the ids that `byte_level` (a tokenizer's .json file) and `pieces` (a SentencePiece .model
    file) give for the text after a blank. n_links counts the linked tokens, count_sum adds up
    how often each link's pair of ids is linked in all documents, and n_best counts the links whose pair is the most
    frequent one of its B id, ties included. groups lists the ids of each group, `a1,a2|b1;a3|b2,b3`.

    Null and empty texts, and those that a vocabulary can't give back byte by byte, have no
    tokens, zeros and no groups. Repeated rows each count. The counts of `limit` pairs are kept in memory at a
    time; if there are more, the documents are aligned once for each further part of them.
    """
    steps = TokenAlignment(docs, byte_level, pieces)
    encoded = stored(steps.encoded(docs), "encoded-twice")
    links = stored(steps.link_counts(encoded), "token-links")
    b_id = F.col("pair").bitwiseAND(0xFFFFFFFF)
    # One row per B id at most, however large the collection.
    ranges = b_ranges(dict(links.groupBy(b_id.alias("b")).agg(F.countDistinct("pair")).collect()), limit)
    rows = encoded.select("*", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    for i, (first, last) in enumerate(ranges):
        part = links.where(b_id.between(first, last))
        pairs = part.select("pair").distinct().toArrow().column("pair").to_numpy()
        rows = steps.with_counts(rows, summed_counts(part, pairs, len(steps.sizes[1])), last=i == len(ranges) - 1)
        if i < len(ranges) - 1:
            rows = stored(rows.select("doc_id", "a", "b", "n_best", "count_sum"), "looked-up-links")
    return rows
