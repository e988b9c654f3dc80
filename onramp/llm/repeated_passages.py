"""Finds and removes lines, paragraphs and passages that earlier text already holds.

Every line and paragraph is one unit, compared by a digest of its words without regard to case
and spacing. The occurrence with the smallest doc_id and place is the original, every other one a repeat.

Copies that don't follow line ends are found by runs of PASSAGE_WORDS words. Not every run is
looked up: of WINDOW neighbouring ones, the run with the smallest digest is, and so are those that start or
end with a sentence or line. The choice depends on the words alone, so copies agree on it wherever they
stand: every copy of PASSAGE_WORDS + WINDOW - 1 words or more is found, less at most WINDOW - 1 words
at either end.

Overlapping and adjoining repeats form a passage. A single word that a document says over and over in a
row stays, unless an earlier document does the same; of a line or phrase said over and over, only the first stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onramp.llm.components import stored
from onramp.llm.words import byte_class, mix, shingle_hashes, text_slices, word_hashes, word_spans

PASSAGE_WORDS = 25
# A power of two.
WINDOW = 8
BLANKS = byte_class(b" \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f")
OTHER_BLANKS = r"[\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
SENTENCE_ENDS = byte_class(b".!?")
# First bytes of Chinese and Japanese characters. These scripts have no spaces, so each character is a word.
UNSPACED = byte_class(bytes(range(0xE3, 0xEA)))


def _word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As `word_spans`, with a word for each character of a script without spaces."""
    starts, ends, firsts = word_spans(data, bounds, BLANKS)
    single = np.flatnonzero(UNSPACED[data])
    if not len(single):
        return starts, ends, firsts
    cuts = np.unique(np.concatenate([single, single + 3]))
    word = np.searchsorted(starts, cuts, "right") - 1
    cuts = cuts[(cuts > starts[word]) & (cuts < ends[word])]
    starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return starts, ends, np.searchsorted(starts, bounds)


def _smallest(digests: np.ndarray) -> np.ndarray:
    """Marks the digests that are the smallest of some WINDOW neighbours."""
    least = np.concatenate([np.full(WINDOW - 1, np.iinfo(np.uint64).max), digests])
    step = 1
    while step < WINDOW:
        least[:-step] = np.minimum(least[:-step], least[step:])
        step *= 2
    step = 1
    while step < WINDOW:
        least = np.maximum(least[:-step], least[step:])
        step *= 2
    return least == digests


def _unit_digests(words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A digest of the words between neighbouring `firsts`, and how many there are."""
    sizes = np.diff(np.append(firsts, len(words)))
    place = np.arange(len(words)) - np.repeat(firsts, sizes)
    return mix(np.add.reduceat(mix(words + mix(place)), firsts) + sizes.astype(np.uint64)), sizes


def _units(data: np.ndarray, bounds: np.ndarray, line_words: int) -> list[np.ndarray]:
    """Text, first word, number of words, digest, start and end character of each line, paragraph
    and run of words to look up, and whether it says a single word over and over."""
    starts, ends, firsts = _word_bounds(data, bounds)
    if not len(starts):
        return [np.zeros(0, np.int64)] * 7
    words = word_hashes(data, starts, ends)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(firsts))
    line_ends = np.flatnonzero(data == ord("\n"))
    line = np.searchsorted(line_ends, starts)
    new_text, lines_on = np.diff(text, prepend=-1) > 0, np.diff(line, prepend=-2)
    found = []
    # A blank line ends a paragraph; one of a single line is that line.
    for begins in (new_text | (lines_on > 0), new_text | (lines_on > 1)):
        at = np.flatnonzero(begins)
        digests, sizes = _unit_digests(words, at)
        wanted = sizes >= line_words
        if found:
            wanted &= line[at] != line[at + sizes - 1]
        found.append((at[wanted], sizes[wanted], digests[wanted]))
    if len(words) >= PASSAGE_WORDS:
        digests = shingle_hashes(words, PASSAGE_WORDS)
        whole = text[: len(digests)] == text[PASSAGE_WORDS - 1 :]
        # No run crosses from text to text.
        digests[~whole] = np.iinfo(np.uint64).max
        last = SENTENCE_ENDS[data[ends - 1]]
        before = np.searchsorted(starts, line_ends) - 1
        last[before[before >= 0]] = True
        chosen = _smallest(digests) | last[PASSAGE_WORDS - 1 :]
        chosen[1:] |= last[: len(digests) - 1]
        at = np.flatnonzero(chosen & whole)
        found.append((at, np.full(len(at), PASSAGE_WORDS), digests[at]))
    at, sizes, digests = map(np.concatenate, zip(*found, strict=True))
    end = at + sizes - 1
    changes = np.concatenate([[0], np.cumsum(words[1:] != words[:-1])])
    echo = (changes[at] == changes[end]) & (sizes > 1)
    # Characters before each byte.
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    own = characters[bounds[text[at]]]
    return [text[at], at - firsts[text[at]], sizes, digests.view(np.int64), characters[starts[at]] - own, characters[ends[end]] - own, echo.astype(np.int64)]


def units(docs: DataFrame, line_words: int) -> DataFrame:
    """(doc_id, word, words, digest, start, end, echo) of the lines, paragraphs and runs of `docs(doc_id, text)`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Both steps keep the number of characters.
            texts = pc.replace_substring_regex(pc.utf8_lower(batch["text"].cast(pa.large_string())), OTHER_BLANKS, " ")
            for first, data, bounds in text_slices(texts):
                text, *values = _units(data, bounds, line_words)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(first + text)), *map(pa.array, values)], names=["doc_id", "word", "words", "digest", "start", "end", "echo"])

    named = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    return named.mapInArrow(run, "doc_id long, word long, words long, digest long, start long, end long, echo long")


def repeated_passages(docs: DataFrame, line_words: int = 1) -> DataFrame:
    """(doc_id, start, end, n_words, first_doc_id) for every passage of `docs(doc_id, text)`
    that repeats earlier text; start and end are characters of the text, end exclusive.

    Lines and paragraphs of `line_words` words or more are compared, all of them by default.
    first_doc_id is the document that holds the original of the passage's first
    words. Null texts and rows without a doc_id have no passages; rows that share a
    doc_id count as repeats of each other only where their places differ.
    """
    found = units(docs, line_words)
    # Stored, so that the join below reads plain rows and can split a frequent digest over many tasks.
    originals = found.groupBy("digest").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("original")).where("n > 1").drop("n")
    originals = stored(originals, "passage-originals")
    elsewhere = F.col("doc_id") != F.col("original.doc_id")
    repeats = found.join(originals, "digest").where(elsewhere | ((F.col("start") != F.col("original.start")) & (F.col("echo") == 0)))
    places = Window.partitionBy("doc_id").orderBy("word", "words")
    reached = F.max(F.col("word") + F.col("words")).over(places.rowsBetween(Window.unboundedPreceding, -1))
    return (
        repeats.withColumn("apart", F.coalesce((F.col("word") > reached).cast("int"), F.lit(0)))
        .withColumn("passage", F.sum("apart").over(places))
        .groupBy("doc_id", "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            (F.max(F.col("word") + F.col("words")) - F.min("word")).alias("n_words"),
            F.min_by("original.doc_id", "word").alias("first_doc_id"),
        )
        .drop("passage")
    )


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """`docs` with the given passages cut out of their texts; other columns stay as they are."""
    cuts = passages.groupBy(F.col("doc_id").alias("cut_id")).agg(F.sort_array(F.collect_list(F.struct("start", "end")), asc=False).alias("cut_spans"))
    kept = F.aggregate(
        "cut_spans", F.col("text"), lambda t, s: F.concat(F.substring(t, F.lit(1), s["start"].cast("int")), F.substring(t, s["end"].cast("int") + 1, F.length(t)))
    )
    joined = docs.join(cuts, F.col("doc_id") == F.col("cut_id"), "left")
    return joined.withColumn("text", F.when(F.col("cut_spans").isNull(), F.col("text")).otherwise(kept)).drop("cut_id", "cut_spans")
