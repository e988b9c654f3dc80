"""What each text filter removes, in every order in which the filters can run.

A document fails the same filters whatever their order, so the texts are read
once and reduced to cells: per part of the collection and set of failed filters,
how many documents there are. A recursive query then extends filter orders by
one unused filter at a time. Each level of it joins the cells, carries the filters
applied so far as bits, and emits what the new filter keeps and removes after them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onramp.llm.components import stored

BLANKS = r"[\x20\x09-\x0D]+"

# One level per applied filter. `cells` has one row per part, so a level holds few rows, and
# LIMIT ALL lifts Spark's limit on the rows of a recursion.
ORDERS = """
WITH RECURSIVE orders(part, filter_order, applied, steps) AS (
  SELECT part, '', 0, CAST(array() AS {steps}) FROM {{cells}}
  UNION ALL
  SELECT o.part, o.filter_order || substr('{letters}', b + 1, 1), o.applied | (1 << b),
    array_append(o.steps, named_struct(
      'bit', b,
      'kept', aggregate(filter(c.cells, x -> x.failed & (o.applied | (1 << b)) = 0), 0L, (n, x) -> n + x.docs),
      'removed', aggregate(filter(c.cells, x -> x.failed & o.applied = 0 AND x.failed & (1 << b) <> 0), 0L, (n, x) -> n + x.docs),
      'redundant', aggregate(filter(c.cells, x -> x.failed & o.applied <> 0 AND x.failed & (1 << b) <> 0), 0L, (n, x) -> n + x.docs),
      'unique_fails', aggregate(filter(c.cells, x -> x.failed = 1 << b), 0L, (n, x) -> n + x.docs),
      'good_lost', aggregate(filter(c.cells, x -> x.failed & o.applied = 0 AND x.failed & (1 << b) <> 0), 0L, (n, x) -> n + x.good),
      'toxic_lost', aggregate(filter(c.cells, x -> x.failed & o.applied = 0 AND x.failed & (1 << b) <> 0), 0L, (n, x) -> n + x.toxic)))
  FROM orders o JOIN {{cells}} c ON o.part = c.part
  LATERAL VIEW explode(sequence(0, {last})) bits AS b
  WHERE o.applied & (1 << b) = 0
)
SELECT * FROM orders LIMIT ALL
"""
MEASURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
STEPS = f"array<struct<bit: int, {', '.join(f'{m}: bigint' for m in MEASURES)}>>"


def text_failures(text: Column) -> dict[str, Column]:
    """Filters that look at one text: A too short (under 200 words), B repetitive (under half of
    the words are distinct), C shouting (over 3 % capitals), D markup or symbols."""
    words = F.array_remove(F.split(text, BLANKS), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_cells(docs: DataFrame, labels: DataFrame, failures: dict[str, Column]) -> DataFrame:
    """(part, failed, docs, good, toxic): documents of `docs(doc_id, lang, text)` per language and
    set of failed filters.

    Bit i of `failed` stands for the i-th of `failures`, the bit after them for texts that a smaller
    doc_id has as well. Copies are compared by SHA-256 and reduced before each shuffle, so that a text
    held by a third of all rows is no hot group.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    failed = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures.values())), F.lit(0))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), failed.alias("failed"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"))
    rows = rows.groupBy("doc_id", "part", "failed", "digest").agg(F.count("*").alias("docs")).join(marks, "doc_id", "left")
    weights = [(F.col("docs") * F.coalesce(m, F.lit(0))).alias(m) for m in ("good", "toxic")]
    rows = stored(rows.select("doc_id", "part", "failed", "digest", "docs", *weights), "filter-failures")

    copies = 1 << len(failures)
    parts = F.collect_list(F.struct("part", "failed", "docs", "good", "toxic")).alias("parts")
    firsts = rows.where("doc_id is not null").groupBy("digest", "doc_id").agg(parts)
    firsts = firsts.groupBy("digest").agg(F.min(F.struct("doc_id", "parts")).alias("first")).select(F.inline("first.parts"))
    # All rows count as copies at first; the first of each text are then moved to the cell without that bit.
    moves = [
        rows.withColumn("failed", F.col("failed") + F.when(F.col("doc_id").isNull(), 0).otherwise(copies)).select(firsts.columns),
        firsts,
        firsts.select("part", F.col("failed") + copies, -F.col("docs"), -F.col("good"), -F.col("toxic")),
    ]
    counted = moves[0].union(moves[1]).union(moves[2]).groupBy("part", "failed")
    return counted.agg(*(F.sum(c).alias(c) for c in ("docs", "good", "toxic"))).where("docs > 0")


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The effect of five filters in all 120 orders, per language of `docs(doc_id, lang, text)`.

    The filters are those of `text_failures` and E, a text that a smaller doc_id has as well.
    One row per part (the language; null counts as the empty one), filter_order and step, with counts
    of the part's documents: kept after the step; removed by it; redundant (failing its filter but
    removed before); unique_fails (failing its filter only); good_lost and toxic_lost (removed here, with
    quality or toxic 1 in `labels(doc_id, quality, toxic)`); and shapley, what the filter removes summed over all orders.

    A null text is empty. Repeated rows each count, and none of them is a copy of the other; a row
    without a doc_id is never a copy. A table without rows has no parts.
    """
    failures = text_failures(F.coalesce(F.col("text"), F.lit("")))
    letters = "".join(failures) + "E"
    cells = failure_cells(docs, labels, failures)
    cells = stored(cells.groupBy("part").agg(F.collect_list(F.struct("failed", "docs", "good", "toxic")).alias("cells")), "filter-cells")
    orders = docs.sparkSession.sql(ORDERS.format(steps=STEPS, letters=letters, last=len(letters) - 1), cells=cells)
    steps = orders.where(F.length("filter_order") == len(letters)).select("part", "filter_order", F.posexplode("steps").alias("at", "s"))
    removed = steps.groupBy("part", "s.bit").agg(F.sum("s.removed").alias("shapley"))
    steps = steps.select("part", "filter_order", (F.col("at") + 1).alias("step"), "s.*")
    return steps.join(removed, ["part", "bit"]).select("part", "filter_order", "step", *MEASURES, "shapley")
