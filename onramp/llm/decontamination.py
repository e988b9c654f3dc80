"""Finds passages of benchmark items in documents.

A document is contaminated where it repeats a window of an item: WINDOW
consecutive words, or the whole item if it has fewer. A text that contains a window contains all
of its shingles, groups of SHINGLE words. So of each window only the shingle that is rarest over all
documents is looked up, and only at places that leave room for the window. From there the words to both sides are compared
with the item's, which gives the whole matching run at once.

Everything is built from DataFrame functions; no text passes through Python.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onramp.llm.components import stored

WINDOW = 10
# Words of a shingle; an item of fewer words is one shingle.
SHINGLE = 3
# Words are runs of digits, letters a-z and characters outside ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    folded = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(folded)


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _around(all_words: Column, at: Column) -> tuple[Column, Column]:
    """The words before position `at` (from 0), nearest first, and those from it on."""
    reach = WINDOW - 1
    before = F.reverse(F.slice(all_words, F.greatest(at - reach + 1, F.lit(1)), F.least(at, F.lit(reach))))
    return before, F.slice(all_words, at + 1, F.lit(WINDOW))


def _agreeing(a: Column, b: Column) -> Column:
    """Length of the common start of two arrays."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))), False)
    return F.when(differs == 0, F.size(a)).otherwise(differs - 1).cast("int")


def _shingles(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """`texts` with a row for each shingle of `lengths` words in its array
    `words`, which is dropped: the place of its first word and its hash."""
    others = [c for c in texts.columns if c != "words"]
    following = [F.slice("words", F.lit(k + 1), F.size("words")) for k in range(1, SHINGLE)]
    group = [F.col("group")[name] for name in ["words", *map(str, range(1, SHINGLE))]]
    hashes = [F.when(group[n - 1].isNotNull(), F.xxhash64(*group[:n])) for n in lengths]
    places = texts.select(*others, F.posexplode(F.arrays_zip("words", *following)).alias("at", "group"))
    return places.select(*others, "at", F.explode(F.array(*hashes)).alias("shingle")).where("shingle is not null")


def _anchors(texts: DataFrame, items: DataFrame, lengths: list[int]) -> DataFrame:
    """For each window of the items its rarest shingle, with the item's words around that place.

    `need` is the window's length; a text must have `room_before` words before the shingle and
    `room_after` words from it on. Windows with a shingle that no text has are left out.
    """
    own = F.least(F.size("words"), F.lit(SHINGLE))
    parts = [_shingles(items.where(own == n).select("item", "words"), [n]) for n in lengths]
    shingles = stored(reduce(DataFrame.unionByName, parts), "item-shingles")
    rarity = _shingles(texts.select("words"), lengths).join(shingles.select("shingle").distinct(), "shingle").groupBy("shingle").count()
    ranked = (
        shingles.join(rarity, "shingle", "left")
        .groupBy("item")
        .agg(F.array_sort(F.collect_list(F.struct("at", F.coalesce("count", F.lit(0)).alias("n"), "shingle"))).alias("places"))
        .join(items, "item")
    )
    need = F.least(F.size("words"), F.lit(WINDOW))
    by_rank = F.transform("places", lambda p: F.struct(p["n"].alias("n"), p["at"].alias("at"), p["shingle"].alias("shingle")))
    starts = F.sequence(F.lit(0), F.size("words") - need)
    rarest = F.transform(starts, lambda s: F.struct(s.alias("start"), F.array_min(F.slice("by_rank", s + 1, F.col("need") - own + 1)).alias("rarest")))
    windows = ranked.withColumns({"by_rank": by_rank, "need": need}).select("item_id", "words", "need", F.inline(rarest)).where("rarest.n > 0")
    before, after = _around(F.col("words"), F.col("rarest.at"))
    return (
        windows.select("rarest.shingle", "item_id", "need", before.alias("item_before"), after.alias("item_after"), (F.col("rarest.at") - F.col("start")).alias("room"))
        .groupBy("shingle", "item_id", "need", "item_before", "item_after")
        .agg(F.min("room").alias("room_before"), (F.col("need") - F.max("room")).alias("room_after"))
    )


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per distinct row of `docs(doc_id, text)`: doc_id, n_words, spans, item_ids, n_hit.

    spans are the runs of words (first, end; from 0, end exclusive) that repeat
    `benchmark(item_id, text)` windows, n_hit counts the words they cover and
    item_ids lists the items, sorted as text. Null texts have no words. Items
    without words match nothing; an item without an id marks words but isn't
    listed. Other columns aren't read.
    """
    row = ["doc_id", "text_hash"]
    docs = docs.select("doc_id", F.col("text").cast("string")).withColumn("text_hash", F.xxhash64("text"))
    texts = docs.select(*row, words(F.col("text")).alias("words"))
    sized = texts.withColumn("n_words", F.size("words"))
    items = benchmark.select(F.col("item_id").cast("string"), words(F.col("text").cast("string")).alias("words"))
    items = stored(items.where(F.size("words") > 0).distinct().withColumn("item", F.xxhash64("item_id", "words")), "items")
    lengths = [r[0] for r in items.select(F.least(F.size("words"), F.lit(SHINGLE))).distinct().collect()] or [SHINGLE]
    anchors = stored(_anchors(texts, items, lengths), "anchors")

    room = anchors.groupBy("shingle").agg(F.min("room_before").alias("room_before"), F.min("room_after").alias("room_after"))
    fits = (F.col("at") >= F.col("room_before")) & (F.col("n_words") - F.col("at") >= F.col("room_after"))
    found = _shingles(sized, lengths).join(room, "shingle").where(fits).groupBy("text_hash").agg(F.collect_set(F.struct("at", "shingle")).alias("places"))
    found = stored(found, "candidates")
    # Hashes alone are small enough to be sent to all tasks up to about a million texts, and then only candidates are shuffled.
    hashes = stored(found.select("text_hash"), "candidate-hashes")

    def place(p: Column) -> Column:
        before, after = _around(F.col("words"), p["at"])
        return F.struct(p["at"].alias("at"), p["shingle"].alias("shingle"), before.alias("before"), after.alias("after"))

    candidates = docs.join(hashes, "text_hash", "left_semi").join(found, "text_hash").select(*row, words(F.col("text")).alias("words"), "places").select(*row, F.inline(F.transform("places", place)))
    left, right = _agreeing(F.col("before"), F.col("item_before")), _agreeing(F.col("after"), F.col("item_after"))
    matches = candidates.join(anchors, "shingle").select(*row, "item_id", "need", (F.col("at") - left).alias("first"), (F.col("at") + right).alias("end"))
    matches = matches.where(F.col("end") - F.col("first") >= F.col("need")).select(*row, F.struct("first", "end").alias("run"), "item_id")
    per_doc = (
        sized.select(*row, "n_words")
        .unionByName(matches, allowMissingColumns=True)
        .groupBy(*row)
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.array_sort(F.collect_set("run")).alias("runs"),
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        )
    )

    def join_runs(spans: Column, run: Column) -> Column:
        last = F.element_at(spans, -1)
        longer = F.concat(F.slice(spans, F.lit(1), F.size(spans) - 1), F.array(F.struct(last["first"].alias("first"), F.greatest(last["end"], run["end"]).alias("end"))))
        return F.when((F.size(spans) > 0) & (F.try_element_at(spans, F.lit(-1))["end"] >= run["first"]), longer).otherwise(F.concat(spans, F.array(run)))

    spans = F.aggregate("runs", F.slice("runs", 1, 0), join_runs)
    covered = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return per_doc.withColumn("spans", spans).select("doc_id", "n_words", "spans", "item_ids", covered.alias("n_hit"))
