"""Splits documents into contiguous shards of nearly equal size in bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onramp.llm.components import stored


def byte_shards(docs: DataFrame, shards: int) -> DataFrame:
    """One row per row of `docs(doc_id, text)`: doc_id, size, text_crc32, shard, slot.

    Documents keep the order of doc_id. Each takes its UTF-8 bytes plus one; the
    running total over all documents, cut at equal distances, gives the shard, so
    shards differ by less than one document's size. slot counts from 0 within a shard. A null text has no
    bytes; rows with a null doc_id come first, and equal doc_ids are ordered by text.

    Rows are first dealt into ranges of doc_id. Only the ranges' totals are
    added up in one place; every range then counts on from the total before it.
    """
    size = F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long") + 1
    crc = F.crc32(F.coalesce(F.col("text").cast("string"), F.lit("")))
    order = ["doc_id", "text_crc32", "size"]
    ranges = stored(
        docs.select("doc_id", size.alias("size"), crc.alias("text_crc32"))
        .repartitionByRange(*order)
        .withColumn("range", F.spark_partition_id()),
        "shard-ranges",
    )
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("range").agg(F.sum("size").alias("bytes"))
    offsets = totals.select("range", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("offset"))
    total = totals.agg(F.sum("bytes").alias("total"))
    within = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("offset") + F.coalesce(F.sum("size").over(within), F.lit(0))
    # The document's middle decides, in whole numbers.
    shard = F.expr(f"cast((cast(2 * start + size as decimal(38, 0)) * {shards}) div (2 * total) as int)")
    placed = ranges.join(offsets, "range").withColumn("start", start).withColumn("total", F.lit(total.first()[0])).withColumn("shard", shard)

    counts = placed.groupBy("shard", "range").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("shard", "range", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first"))
    place = Window.partitionBy("shard", "range").orderBy(*order)
    return placed.join(firsts, ["shard", "range"]).select(
        *order, "shard", (F.col("first") + F.row_number().over(place) - 1).alias("slot")
    )
