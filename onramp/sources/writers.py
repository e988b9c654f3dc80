"""Partitioned Parquet writers and JSON rendering of rows.

Writers rebalance rows by the partition columns before writing: each
partition value gets its own tasks and files, and adaptive execution splits
a value holding a large share of the rows over several tasks instead of
funnelling it through one. Output is Snappy Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from onramp.sources.schemas import APP_LOADS, REGISTRATIONS

# ISO-8601 with the full microsecond fraction and an explicit zone ('Z').
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Names the folder of a partition whose value is NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...],
    mode: str = "overwrite",
    replace: str = "table",
) -> None:
    """Writes `df` as Parquet partitioned by `partition_by`.

    replace="table" overwrites the whole table (the default for a full run);
    replace="partitions" rewrites only the partitions present in `df` and
    leaves the others untouched. Set here on the writer, so the caller's
    session settings cannot change which one happens. A NULL partition value
    is kept in its own partition.
    """
    overwrite = {"table": "static", "partitions": "dynamic"}[replace]
    (
        df.hint("rebalance", *partition_by)
        .write.mode(mode)
        .option("partitionOverwriteMode", overwrite)
        .option("compression", "snappy")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def empty_partitions(path: str, partitions: DataFrame, schema: StructType) -> None:
    """Leaves no rows in the given partitions of the table at `path`.

    A rewrite of single partitions can't do that, as it only touches partitions that it has
    rows for. `partitions` holds the partition columns, outermost first; their values are dates, week
    labels or table names, which folders are named by as they are.
    """
    columns = StructType([f for f in schema.fields if f.name not in partitions.columns])
    for values in partitions.collect():
        folder = "/".join(f"{c}={NULL_PARTITION if v is None else v}" for c, v in values.asDict().items())
        partitions.sparkSession.createDataFrame([], columns).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{folder}")


def event_table_path(root: str, table_name: str) -> str:
    """Location of one stored event table under a split-output root."""
    return f"{root.rstrip('/')}/table_name={table_name}"


def write_event_tables(split: DataFrame, root: str, replace: str = "table", extra_partitions: tuple[str, ...] = ()) -> dict[str, str]:
    """Stores split rows as the two day-partitioned tables in one pass.

    `split` holds both kinds, told apart by table_name (see
    `onramp.operators.split.split_events`). One write partitioned by
    (table_name, derived_tstamp_day) produces `<root>/table_name=user_registration`
    and `<root>/table_name=app_loaded`, each a table partitioned by day, so the
    input is parsed once and written once. Returns the two table paths.
    """
    write_partitioned(split, root, ("table_name", "derived_tstamp_day", *extra_partitions), replace=replace)
    return {name: event_table_path(root, name) for name in (REGISTRATIONS, APP_LOADS)}


def write_day_table(df: DataFrame, path: str) -> None:
    """One stored event table, partitioned by derived_tstamp_day, overwritten whole."""
    write_partitioned(df, path, ("derived_tstamp_day",))


def rows_to_json(df: DataFrame, columns: tuple[str, ...]) -> F.Column:
    """JSON object text of the given columns, in that order, NULL fields left
    out; times in UTC with the full fraction; 64-bit ids as JSON integers."""
    return F.to_json(F.struct(*columns), {"timestampFormat": ISO_MICROS, "timeZone": "UTC", "ignoreNullFields": "true"})


def registrations_to_json(registrations: DataFrame) -> DataFrame:
    """initiator_id, time and the row rendered as one JSON text."""
    cols = ("event", "time", "initiator_id", "channel", "derived_tstamp_day")
    return registrations.select("initiator_id", "time", rows_to_json(registrations, cols).alias("json"))


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run's tables under the shared folder that
    the session names in spark.checkpoint.dir, or the context's checkpoint
    folder (executors must all reach it)."""
    import uuid

    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return f"{base.rstrip('/')}/onramp/{name}-{uuid.uuid4().hex}"
