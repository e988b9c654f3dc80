"""Encoding and decoding with SentencePiece vocabularies of the merge type.

A text starts as single characters. An agenda holds all pairs of neighbours
that form a piece, and the pair with the best score (leftmost among equals) is
merged first, until none is left. Characters outside the vocabulary become
bytes. No piece crosses from a word to the next blank, so words are encoded on
their own, and a task remembers them. The words of each batch that are new to it are
checked against the sentencepiece library, which also turns the ids back into text.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = "▁"
# Words up to this length are searched for their best pair directly, longer ones use a heap.
SHORT = 40
# Encoded words that a task remembers, none longer than SHORT. In scripts without spaces a word can be a
# whole text; it is encoded each time.
REMEMBERED = 500_000
NEVER = 1 << 30


class Words(dict):
    """Ids by word, with the blank before it; a word that isn't there yet is
    encoded and noted in `fresh`. Line ends within a word stand alone."""

    def __init__(self, library: sentencepiece.SentencePieceProcessor, pieces: dict[str, int]) -> None:
        self.ids = pieces
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        place = {s: r for r, s in enumerate(sorted({-library.get_score(i) for i in pieces.values()}))}
        self.rank = {p: place[-library.get_score(i)] for p, i in pieces.items()}
        self.fresh: list[tuple[str, list[int]]] = []

    def __missing__(self, word: str) -> list[int]:
        parts = (BLANK + word.replace(" ", BLANK)).split("\n")
        symbols = self._merged(parts[0])
        for part in parts[1:]:
            symbols += ["\n", *self._merged(part)]
        try:
            found = [self.ids[s] for s in symbols]
        except KeyError:
            found = list(chain.from_iterable([self.ids[s]] if s in self.ids else [self.bytes[b] for b in s.encode()] for s in symbols))
        self.fresh.append((word, found))
        if len(word) <= SHORT:
            self[word] = found
        return found

    def _merged(self, word: str) -> list[str]:
        if len(word) > SHORT:
            return self._merged_long(word)
        rank, symbols = self.rank.get, list(word)
        agenda = [rank(a + b, NEVER) for a, b in zip(symbols[:-1], symbols[1:], strict=True)]
        while agenda and (best := min(agenda)) < NEVER:
            at = agenda.index(best)
            symbols[at] += symbols.pop(at + 1)
            del agenda[at]
            if at:
                agenda[at - 1] = rank(symbols[at - 1] + symbols[at], NEVER)
            if at < len(agenda):
                agenda[at] = rank(symbols[at] + symbols[at + 1], NEVER)
        return symbols

    def _merged_long(self, word: str) -> list[str]:
        symbols = list(word)
        before, after = list(range(-1, len(symbols) - 1)), [*range(1, len(symbols)), -1]
        agenda: list[tuple[int, int, int, str]] = []

        def offer(a: int, b: int) -> None:
            if a >= 0 and b >= 0 and (pair := symbols[a] + symbols[b]) in self.rank:
                heapq.heappush(agenda, (self.rank[pair], a, b, pair))

        for a in range(len(symbols) - 1):
            offer(a, a + 1)
        while agenda:
            _, a, b, pair = heapq.heappop(agenda)
            # An entry is out of date when one of its symbols has grown or gone.
            if not symbols[a] or after[a] != b or symbols[a] + symbols[b] != pair:
                continue
            symbols[a], symbols[b], after[a] = pair, "", after[b]
            if after[b] >= 0:
                before[after[b]] = a
            offer(before[a], a)
            offer(a, after[a])
        return [s for s in symbols if s]


class Encoder:
    """A merge vocabulary; `model` is the content of a .model file."""

    def __init__(self, model: bytes) -> None:
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = {
            lib.id_to_piece(i): i for i in range(lib.get_piece_size()) if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i))
        }
        self.line_end = lib.piece_to_id("<0x0A>")
        within_words = not any(BLANK in p.lstrip(BLANK) or "\n" in p for p in self.pieces)
        if not within_words or lib.encode("a  b\n") != [*lib.encode("a  b"), self.line_end]:
            raise ValueError("needs a merge vocabulary with byte fallback, unchanged white space and pieces within words")
        self.words = Words(lib, self.pieces)

    def encode(self, text: str) -> list[int]:
        """The ids of the whole text, without begin and end marks."""
        text = text.replace(BLANK, " ")
        if "  " in text or text[:1] in ("", " ") or text[-1] == " ":
            # Further blanks belong to the word after them.
            words = [w[1:] for w in re.findall(" +[^ ]*", " " + text)] if text else []
        else:
            words = text.split(" ")
        return list(chain.from_iterable(map(self.words.__getitem__, words)))

    def check(self) -> None:
        """Makes sure that the library gives the same ids for all words that
        were encoded since the last check."""
        fresh, self.words.fresh = self.words.fresh, []
        for at in range(0, len(fresh), 500):
            part = fresh[at : at + 500]
            own = chain.from_iterable([*ids, self.line_end] for _, ids in part)
            if self.library.encode(" ".join(w + "\n" for w, _ in part), num_threads=1) != list(own):
                raise ValueError("the sentencepiece library encodes some of these words differently: " + " ".join(w for w, _ in part))
        if len(self.words) > REMEMBERED:
            self.words.clear()


def encode_and_decode(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids, decoded) per row of `docs(doc_id, text)`: the ids of the whole
    text and the text that they stand for. A null text is empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                texts = part.column("text").fill_null("").to_pylist()
                values, sizes, decoded = [], [0], []
                for text in texts:
                    ids = encoder.encode(text)
                    values.append(np.array(ids, np.int32))
                    sizes.append(len(ids))
                    decoded.append(encoder.library.decode(ids))
                encoder.check()
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes, dtype=np.int32)), pa.array(np.concatenate([np.zeros(0, np.int32), *values])))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, pa.array(decoded, pa.string())], names=["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids array<int>, decoded string")
