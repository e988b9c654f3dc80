"""Token counts of documents that are being edited.

A document's text is cut into pre-tokens, the units that a byte-pair encoder
never merges across. They lie in the leaves of a segment tree whose nodes hold the
characters and tokens below them. An edit finds its leaf by the character sums,
cuts only the touched pre-tokens and a few neighbours anew, and corrects the sums
on the way to the root; the rest of the text isn't encoded again.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the vocabularies cut text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pre-tokens in a leaf.
LEAF = 64
# Pre-tokens on each side of an edit that are cut anew with it. The pattern looks at most
# two characters past a pre-token, or past a run of blanks, which two pre-tokens hold.
CONTEXT = 4
REMEMBERED = 500_000
split = regex.compile(PATTERN).findall


class TokenCounts(dict):
    """Tokens of each pre-token that was asked for."""

    def __init__(self, ranks: bytes) -> None:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encode = tiktoken.Encoding("counts", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}).encode_ordinary

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[piece] = count = len(self.encode(piece))
        return count


class TokenTree:
    """The pre-tokens of one text with sums of their characters and tokens."""

    def __init__(self, text: str, count: Callable[[str], int]) -> None:
        self.count = count
        pieces = split(text)
        self.encoded = len(pieces)  # pre-tokens that were counted so far
        self.leaves = [pieces[i : i + LEAF] for i in range(0, len(pieces), LEAF)] or [[]]
        self.first = 1 << (len(self.leaves) - 1).bit_length()
        self.characters, self.tokens = [0] * (2 * self.first), [0] * (2 * self.first)
        for i, leaf in enumerate(self.leaves, self.first):
            self.characters[i], self.tokens[i] = sum(map(len, leaf)), sum(map(count, leaf))
        for i in range(self.first - 1, 0, -1):
            self._add_up(i)

    def _add_up(self, i: int) -> None:
        self.characters[i] = self.characters[2 * i] + self.characters[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    def text(self) -> str:
        return "".join(piece for leaf in self.leaves for piece in leaf)

    def _leaf(self, at: int) -> tuple[int, int]:
        """The leaf that holds character `at`, and the characters before it."""
        i, before = 1, 0
        while i < self.first:
            i *= 2
            if at - before >= self.characters[i] and self.characters[i + 1]:
                before += self.characters[i]
                i += 1
        return i - self.first, before

    def edit(self, start: int, removed: int, inserted: str) -> None:
        """Replaces `removed` characters from `start` on; places past the end count as the end."""
        start = min(max(start, 0), self.characters[1])
        stop = min(start + max(removed, 0), self.characters[1])
        low, before = self._leaf(start)
        high, _ = self._leaf(stop)
        reach = CONTEXT
        while True:
            # Take in neighbouring leaves until there is context on both sides or the text ends.
            pieces = [p for leaf in self.leaves[low : high + 1] for p in leaf]
            ends, at = [], before
            for p in pieces:
                at += len(p)
                ends.append(at)
            left = sum(e <= start for e in ends) - CONTEXT
            right = sum(e < stop for e in ends) + 1 + reach
            if left < 0 and low:
                low -= 1
                before -= self.characters[self.first + low]
                continue
            if right > len(pieces) and high < len(self.leaves) - 1:
                high += 1
                continue
            left, right = max(left, 0), min(right, len(pieces))
            begin = ends[left - 1] if left else before
            old = "".join(pieces[left:right])
            new = split(old[: start - begin] + inserted + old[stop - begin :])
            # Past the edit, the old and the new pre-tokens must agree again.
            at_end = right == len(pieces) and high == len(self.leaves) - 1
            if at_end or new[-CONTEXT + 1 :] == pieces[right - CONTEXT + 1 : right]:
                break
            reach *= 2
        self.encoded += len(new)
        pieces[left:right] = new
        share = -(-len(pieces) // (high - low + 1)) or 1
        for n, leaf in enumerate(range(low, high + 1)):
            self._replace(leaf, pieces[n * share : (n + 1) * share])

    def _replace(self, leaf: int, pieces: list[str]) -> None:
        self.leaves[leaf] = pieces
        i = self.first + leaf
        self.characters[i], self.tokens[i] = sum(map(len, pieces)), sum(map(self.count, pieces))
        while i > 1:
            i //= 2
            self._add_up(i)


def edited_token_counts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, n_tokens, n_tokens_edited, n_pretokens, n_encoded_again) per row of
    `docs(doc_id, text, edits)`.

    edits is an array of (start, removed, inserted), applied one after the other;
    `ranks` is the content of a .tiktoken file. n_encoded_again counts the
    pre-tokens that the edits made necessary to encode. Null texts are empty, null
    edits are none, and a null inserted text is empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    names = ["doc_id", "n_tokens", "n_tokens_edited", "n_pretokens", "n_encoded_again"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = TokenCounts(shared.value)
        for batch in batches:
            rows = []
            for text, edits in zip(batch.column("text"), batch.column("edits"), strict=True):
                tree = TokenTree(text.as_py() or "", counts.__getitem__)
                before, pieces = tree.total, tree.encoded
                for e in edits.as_py() or []:
                    if e is not None:
                        tree.edit(e["start"] or 0, e["removed"] or 0, e["inserted"] or "")
                rows.append((before, tree.total, pieces, tree.encoded - pieces))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns)], names=names)

    edits = F.col("edits").cast("array<struct<start: int, removed: int, inserted: string>>")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), edits.alias("edits")).mapInArrow(
        run, ", ".join(f"{n} long" for n in names)
    )
