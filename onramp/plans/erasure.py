"""Erasure requests: removing every trace of some users from stored events and raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from onramp.operators.audit import tagged_union
from onramp.operators.conversion import KEY
from onramp.plans.incremental import read_split_tables
from onramp.plans.report import run_weekly_report
from onramp.sources.schemas import APP_LOADS, EVENT_LINES, REGISTRATIONS, SPLIT_EVENT
from onramp.sources.tables import read_table, read_table_or_empty
from onramp.sources.writers import empty_partitions, write_event_tables

DAYS = ("table_name", "derived_tstamp_day")
PLACE = ("source_file", "line_number")
RECEIPTS = StructType().add(KEY, "long").add("registrations", "long").add("loads", "long").add("lines", "long")
STEPS = StructType().add("erasure", "long").add("step", "string")


def lines_naming(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """(source_file, line_number, initiator_id) for each line and listed id whose digits
    stand in it, with no further digit around them.

    The text is searched, not the parsed event, so quoted ids, other event kinds and cut-short
    lines count. Only runs of digits as long as some listed id leave the scan.
    """
    listed = ids.select(KEY, F.ltrim(F.col(KEY).cast("string"), F.lit("-")).alias("digits"))
    sizes = listed.select(F.length("digits").alias("n"))
    runs = lines.select(*PLACE, F.explode(F.array_distinct(F.regexp_extract_all("line", F.lit("[0-9]+"), F.lit(0)))).alias("digits"))
    runs = runs.where(F.length("digits").between(sizes.agg(F.min("n")).scalar(), sizes.agg(F.max("n")).scalar()))
    return runs.join(listed, "digits").select(*PLACE, KEY)


def erase_users(spark: SparkSession, ids: DataFrame, root: str, work_root: str) -> DataFrame:
    """Erases the users in `ids(initiator_id)` from the tables below `root` and returns a receipt per user.

    `root` holds both event tables by day (see `write_event_tables`), the raw lines under
    `event_lines` and the published `weekly_summary`. Event rows with a listed id go, and so do raw
    lines that name one. The days and the raw lines that lose rows are first written without them below
    `work_root`, then put in place of the old ones; nothing keeps a copy of an erased row. The summary
    is published anew from what is left.

    Receipts count the rows removed per id: registrations, loads and lines, repeats included. A line
    that names two listed ids counts for both. After a failed run, call this again with the same
    `work_root`: it completes the unfinished erasure first, and its receipts count. Ids may repeat; NULL ids don't count.
    """
    work = work_root.rstrip("/")
    listed = ids.select(F.col(KEY).cast("long")).where(F.col(KEY).isNotNull()).distinct()
    steps = read_table_or_empty(spark, f"{work}/steps", STEPS).groupBy("erasure").agg(F.collect_set("step").alias("steps"))
    last = steps.orderBy(F.desc("erasure")).first()
    number = last.erasure if last else 0
    receipts = spark.createDataFrame([], RECEIPTS)
    if last and "done" not in last.steps:
        _replace(spark, root, work, number)
        receipts = read_table(spark, f"{work}/erasure-{number}/receipts", RECEIPTS)
    _stage(spark, listed, root, work, number + 1)
    _replace(spark, root, work, number + 1)
    receipts = receipts.unionByName(read_table(spark, f"{work}/erasure-{number + 1}/receipts", RECEIPTS))
    counts = [F.sum(c).alias(c) for c in ("registrations", "loads", "lines")]
    return receipts.groupBy(KEY).agg(*counts).join(listed, KEY, "left_semi")


def _note(spark: SparkSession, work: str, number: int, step: str) -> None:
    spark.createDataFrame([(number, step)], STEPS).coalesce(1).write.mode("append").parquet(f"{work}/steps")


def _stage(spark: SparkSession, listed: DataFrame, root: str, work: str, number: int) -> None:
    """Writes the receipts and what is to be left of the days and lines that lose rows."""
    own = f"{work}/erasure-{number}"
    stored = tagged_union(*read_split_tables(spark, root))
    lines = read_table_or_empty(spark, f"{root}/event_lines", EVENT_LINES)
    lines_naming(lines, listed).write.mode("overwrite").parquet(f"{own}/named")
    named = spark.read.parquet(f"{own}/named")

    # Counted per id, table and day, so a very active user is a few rows from here on.
    removed = stored.join(listed, KEY, "left_semi").groupBy(KEY, *DAYS).agg(F.count("*").alias("n"))
    removed.write.mode("overwrite").parquet(f"{own}/removed")
    removed = spark.read.parquet(f"{own}/removed")
    per_table = removed.groupBy(KEY).agg(
        *(F.sum(F.when(F.col("table_name") == t, F.col("n"))).alias(c) for t, c in ((REGISTRATIONS, "registrations"), (APP_LOADS, "loads")))
    )
    receipts = listed.join(per_table, KEY, "left").join(named.groupBy(KEY).agg(F.count("*").alias("lines")), KEY, "left")
    receipts.na.fill(0).select(*RECEIPTS.fieldNames()).write.mode("overwrite").parquet(f"{own}/receipts")

    days = removed.select(*DAYS).distinct()
    left = stored.join(days, [stored[c].eqNullSafe(days[c]) for c in DAYS], "left_semi").join(listed, KEY, "left_anti")
    left.select(*SPLIT_EVENT.fieldNames()).write.mode("overwrite").parquet(f"{own}/events")
    if not named.isEmpty():
        lines.join(named, list(PLACE), "left_anti").write.mode("overwrite").parquet(f"{own}/lines")
    _note(spark, work, number, "staged")


def _replace(spark: SparkSession, root: str, work: str, number: int) -> None:
    """Puts the staged days and lines in place; doing it again changes nothing."""
    own = f"{work}/erasure-{number}"
    left = read_table(spark, f"{own}/events", SPLIT_EVENT)
    write_event_tables(left, root, replace="partitions")
    days, kept = spark.read.parquet(f"{own}/removed").select(*DAYS).distinct(), left.select(*DAYS).distinct()
    empty_partitions(root, days.join(kept, [days[c].eqNullSafe(kept[c]) for c in DAYS], "left_anti"), SPLIT_EVENT)
    if not spark.read.parquet(f"{own}/named").isEmpty():
        read_table(spark, f"{own}/lines", EVENT_LINES).write.mode("overwrite").parquet(f"{root}/event_lines")
    run_weekly_report(spark, *read_split_tables(spark, root), f"{root}/weekly_summary")
    _note(spark, work, number, "done")
