"""Near-duplicate documents by bottom-k sketches.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles is at least 0.75. One hash function orders all shingles; a document's
sketch is its K smallest hashes. Inverted lists of the retained values find
documents that share some, the sketch of the union estimates their similarity,
and the full sets decide.

Frequent values make long lists. Two rules keep the work near the size of the
input. Documents of up to SKETCH shingles lose no link. Two longer ones right at the
threshold miss each other about once in 800,000 times, if their sketches happen
to share too little; more similar ones practically never do.

* Sketches of linked documents share SHARED values, so if each document's values are taken from the rarest up, all but
  SHARED - 1 of them must meet. Longer lists of the most frequent values aren't read.
* In a list, every document is first compared with the list's most typical one
  only. Documents that this joins need no comparison among themselves. The others
  are looked up once more by their whole sets: with the rarest shingles first, two
  linked documents share one so near the start of both that enough can follow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onramp.llm.components import connected_components, stored
from onramp.llm.words import byte_class, mix, shingle_hashes, text_slices, word_hashes, word_spans

SHINGLE_WORDS = 5
# Similarity threshold in percent.
SIMILARITY = 75
SKETCH = 128
# Of the SKETCH smallest values of the union, linked documents share a share of
# SIMILARITY: 96 on average, 4.9 standard deviation.
SHARED = 70
# Lower limit of the estimate, five standard deviations below the threshold.
ESTIMATE = 0.56
BLANKS = byte_class(b" \t\n\x0b\x0c\r")


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, data, bounds in text_slices(texts):
        starts, ends, firsts = word_spans(data, bounds, BLANKS)
        words = word_hashes(data, starts, ends)
        for a, b in zip(firsts[:-1], firsts[1:], strict=True):
            yield np.unique(shingle_hashes(words[a:b], SHINGLE_WORDS).view(np.int64))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *arrays])))


def sketches(docs: DataFrame) -> DataFrame:
    """Per row of `docs(doc_id, text)`: doc_id, n_shingles, two fingerprints of
    the shingle set, and the sketch. A null text is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for s in _sets(batch.column("text")):
                mixed = mix(s.view(np.uint64))
                rows.append((len(s), mixed.sum().view(np.int64), mix(mixed).sum().view(np.int64), s[:SKETCH].copy()))
            sizes, one, two, kept = zip(*rows, strict=True) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()), _lists(list(kept))],
                names=["doc_id", "n_shingles", "key1", "key2", "sketch"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, n_shingles long, key1 long, key2 long, sketch array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """(id, shingles) of `docs(doc_id, text)`: the whole set of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(list(_sets(batch.column("text"))))], names=["id", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "id long, shingles array<long>")


def _postings(classes: DataFrame) -> DataFrame:
    """(value, id, typical): the inverted lists worth reading.

    Keeps of each document the rarest values that must hold one shared with any
    linked document. `typical` is high for a document whose values many others have.
    """
    values = classes.select("id", F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    size = F.least("n_shingles", F.lit(SKETCH))
    # Up to this size, partners' sketches are whole sets and the threshold itself bounds what is shared.
    whole = F.col("n_shingles") * 100 <= SKETCH * SIMILARITY
    needed = F.when(whole, F.ceil(F.col("n_shingles") * SIMILARITY / 100)).otherwise(SHARED)
    found = (
        values.join(shared, "value")
        .groupBy("id")
        .agg(F.array_sort(F.collect_list(F.struct("n", "value"))).alias("found"), F.sum(F.log("n")).alias("weight"))
        .join(classes.select("id", size.alias("size"), (size - needed + 1).alias("prefix")), "id")
    )
    # Values that no other document has are the rarest; they take the first places.
    places = (F.col("prefix") - F.col("size") + F.size("found")).cast("int")
    return found.where(places > 0).select(
        F.explode(F.slice("found", F.lit(1), places)).alias("f"), "id", (F.col("weight") / F.col("size")).alias("typical")
    ).select("f.value", "id", "typical")


def _linked(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose similarity reaches the threshold.

    The union's sketch decides pairs of documents whose sketch is their whole
    set, and drops those far below the threshold; the others' texts are read
    again for their full sets.
    """
    side = classes.select("id", "n_shingles", "sketch")
    a = side.select(F.col("id").alias("a"), F.col("n_shingles").alias("na"), F.col("sketch").alias("sa"))
    b = side.select(F.col("id").alias("b"), F.col("n_shingles").alias("nb"), F.col("sketch").alias("sb"))
    near = pairs.join(a, "a").join(b, "b").where(F.least("na", "nb") * 100 >= F.greatest("na", "nb") * SIMILARITY)
    union = F.slice(F.array_sort(F.array_union("sa", "sb")), 1, SKETCH)
    common = F.size(F.array_intersect(F.array_intersect("sa", "sb"), F.col("union")))
    small = F.greatest("na", "nb") <= SKETCH
    both = F.size(F.array_intersect("sa", "sb"))
    near = near.withColumn("union", union).select(
        "a", "b", "na", "nb", small.alias("small"), both.alias("both"), (common / F.size("union")).alias("estimate")
    )
    near = stored(near.where(~F.col("small") | (F.col("both") * 100 >= (F.col("na") + F.col("nb") - F.col("both")) * SIMILARITY)).where(F.col("estimate") >= ESTIMATE), "near-pairs")
    long = near.where("not small").select("a", "b")
    ids = stored(long.select(F.col("a").alias("doc_id")).union(long.select(F.col("b").alias("doc_id"))).distinct(), "near-ids")
    return near.where("small").select("a", "b").union(_exactly_linked(long, shingle_sets(docs.join(ids, "doc_id", "left_semi"))))


def _exactly_linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole sets reach the threshold."""
    both = F.size(F.array_intersect("sa", "sb"))
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb")), "b")
        .where(both * 100 >= (F.size("sa") + F.size("sb") - both) * SIMILARITY)
        .select("a", "b")
    )


def _links_left(lists: DataFrame, typical: DataFrame, groups: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between documents of one list that the comparison with its most
    typical document has left in different groups."""
    grouped = lists.select("value", "id").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    centre = typical.join(groups, F.col("b") == F.col("id"), "left").select("value", F.coalesce("component", "b").alias("centre"))
    outside = stored(grouped.join(centre, "value").where("component <> centre").drop("centre"), "outside")
    inside = grouped.join(outside.select("value").distinct(), "value", "left_semi")
    ids = stored(inside.select(F.col("id").alias("doc_id")).distinct(), "outside-ids")
    sets = stored(shingle_sets(docs.join(ids, "doc_id", "left_semi")), "outside-sets")
    values = sets.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("value"))
    ranked = (
        values.join(values.groupBy("value").agg(F.count("*").alias("docs")), "value")
        .groupBy("id", "n")
        .agg(F.array_sort(F.collect_list(F.struct("docs", "value"))).alias("ranked"))
        .join(grouped.select("id", "component").distinct(), "id")
    )
    starts = stored(
        ranked.select("id", "n", "component", F.posexplode(F.slice("ranked", F.lit(1), F.floor(F.col("n") * (100 - SIMILARITY) / 100).cast("int") + 1)).alias("at", "r"))
        .select("id", "n", "component", "at", "r.value"),
        "outside-starts",
    )
    x, y = starts.join(outside.select("id").distinct(), "id", "left_semi").alias("x"), starts.alias("y")
    # At least this part of both sizes together is shared, and no more than what follows the first shared one.
    follow = F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at"))
    able = follow * (100 + SIMILARITY) >= (F.col("x.n") + F.col("y.n")) * SIMILARITY
    pairs = x.join(y, (F.col("x.value") == F.col("y.value")) & (F.col("x.component") != F.col("y.component")) & able)
    pairs = pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
    return _exactly_linked(pairs, sets)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per row of `docs(doc_id, text)`: doc_id, n_shingles, component_id, kept.

    component_id is the smallest doc_id reachable over links, itself included;
    kept marks that document. Texts are lower-cased (A-Z only) and cut at ASCII
    white space; fewer than five words form one shingle. A text without words,
    or null, is linked with nothing. Rows that share a doc_id count as one
    document; a row with a null doc_id is kept and belongs to no component.
    Other columns of `docs` aren't read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    profile = stored(sketches(docs), "sketches")
    keys = ["key1", "key2", "n_shingles"]
    named = profile.where("doc_id is not null and n_shingles > 0")
    same = named.groupBy(*keys).agg(F.min("doc_id").alias("id"))
    classes = stored(
        named.join(same.withColumn("doc_id", F.col("id")), ["doc_id", *keys]).groupBy("id", *keys).agg(F.first("sketch").alias("sketch")),
        "sketch-classes",
    )
    lists = stored(_postings(classes), "postings")
    typical = lists.groupBy("value").agg(F.max(F.struct("typical", "id"))["id"].alias("b"))
    stars = lists.join(typical, "value").where("id <> b").select(F.col("id").alias("a"), "b").distinct()
    links = stored(_linked(stars, classes, docs), "links")

    groups = connected_components(links)
    groups = connected_components(stored(links.union(_links_left(lists, typical, groups, docs)), "links"))

    component = same.join(groups, "id", "left").select(*keys, F.coalesce("component", "id").alias("component_id"))
    out = profile.join(component, keys, "left").withColumn(
        "component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    )
    return out.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
