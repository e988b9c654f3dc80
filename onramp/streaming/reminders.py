"""Reminders for new users who haven't opened the app within a week of signing up.

A reminder falls due because time passes, not because an event arrives. The clock is the latest
announced delivery. Users wait in partitions named by the day they fall due, so a batch
reads only the days that the clock has passed and the users that it brings, never all users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from onramp.functions import utc_date
from onramp.operators.conversion import KEY
from onramp.operators.split import split_events
from onramp.sources.schemas import APP_LOADED, EVENT_FILES, REGISTRATIONS, USER_REGISTRATION
from onramp.sources.tables import read_table_or_empty
from onramp.streaming.jobs import FILES_PER_DAY, _fold, _publish, _run, _writer
from onramp.streaming.sources import line_stream

WAIT_MICROS = 7 * 86_400_000_000
USER = f"{KEY} bigint, first_registration timestamp, first_load timestamp, registered_before boolean, version bigint"
CLOCK = "clock bigint"  # microseconds since 1970
REMINDER = f"{USER}, due boolean"


def _due_micros() -> Column:
    return F.unix_micros("first_registration") + F.lit(WAIT_MICROS)


def _latest(changes: DataFrame) -> DataFrame:
    """The newest row of each user."""
    others = [c for c in changes.columns if c != KEY]
    return changes.groupBy(KEY).agg(F.max_by(F.struct(*others), "version").alias("_row")).select(KEY, "_row.*")


def _last_clock(changes: DataFrame) -> DataFrame:
    return changes.agg(F.max("clock").alias("clock"))


def _arrivals(spark: SparkSession, landing: str, manifest: str, registrations: str, app_loads: str) -> DataFrame:
    """All four inputs as one stream of (initiator_id, registration, load, registered_before,
    clock). Announcements have no id, so the clock is kept as the NULL user's state."""
    none, no_clock, is_reg = F.lit(None).cast("timestamp"), F.lit(None).cast("long"), F.col("table_name") == REGISTRATIONS
    streams = [
        split_events(line_stream(spark, landing)).select(KEY, F.when(is_reg, F.col("time")), F.when(~is_reg, F.col("time")), F.lit(False), no_clock),
        spark.readStream.schema(USER_REGISTRATION).parquet(registrations).select(KEY, none, none, F.lit(True), no_clock),
        spark.readStream.schema(APP_LOADED).parquet(app_loads).select(KEY, none, F.col("time"), F.lit(False), no_clock),
    ]
    every = spark.readStream.schema(EVENT_FILES).parquet(manifest).select(no_clock, none, none, F.lit(False), F.unix_micros("delivered_at"))
    for stream in streams:
        every = every.union(stream.where(F.col(KEY).isNotNull()))
    return every.toDF(KEY, "registration", "load", "registered_before", "clock")


def stream_signup_reminders(
    spark: SparkSession, landing: str, manifest: str, registrations: str, app_loads: str, out: str, checkpoint: str, available_now: bool = True, wait: bool = True
) -> StreamingQuery:
    """Publishes reminders under `out` as they fall due, and takes back those that later events disprove.

    `landing` receives delivery files, `manifest` their announcements; both stored tables
    are read once as history. A new user has registered in the lines but not in `registrations`. The
    reminder falls due 7 days after the first registration unless the app was opened before, even before
    signing up. First times per user are checkpointed state; an event counts however late it is. A batch that is
    run again after a failure rewrites its own folders, so nothing is lost or repeated.
    """
    first_times = _arrivals(spark, landing, manifest, registrations, app_loads).groupBy(KEY).agg(
        F.min("registration").alias("first_registration"),
        F.min("load").alias("first_load"),
        F.max("registered_before").alias("registered_before"),
        F.max("clock").alias("clock"),
        # Days of all registrations: a user who turns out to have registered earlier still waits in the partitions of these.
        F.collect_set(utc_date("registration")).alias("days"),
    )
    root = out.rstrip("/")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            before = _fold(spark, f"{root}/clock", CLOCK, _last_clock, batch_id).first()[0]
            _publish(spark, batch.where(F.col(KEY).isNull()).select("clock"), f"{root}/clock", batch_id, CLOCK, _last_clock)
            clock = _fold(spark, f"{root}/clock", CLOCK, _last_clock, batch_id + 1).first()[0]
            changed = batch.where(f"{KEY} is not null and first_registration is not null").withColumn("version", F.lit(batch_id).cast("long"))
            waiting = changed.select(*_names(USER), F.explode("days").alias("day")).withColumn("batch_id", F.col("version"))
            # Dealt out by day, or every task would write a file for every day.
            writer = waiting.repartition("day", F.pmod(F.col(KEY), F.lit(FILES_PER_DAY))).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("day", "batch_id").parquet(f"{root}/waiting")
            passed = _passed(spark, f"{root}/waiting", before, clock, batch_id)
            due = changed.select(*_names(USER)).unionByName(passed).where(_due_micros() <= F.lit(clock))
            due = due.withColumn("due", ~F.col("registered_before") & (F.col("first_load").isNull() | (F.unix_micros("first_load") >= _due_micros())))
            _publish(spark, due, f"{root}/reminders", batch_id, REMINDER, _latest)
        finally:
            batch.unpersist()

    return _run(_writer(first_times, checkpoint, available_now).outputMode("update").foreachBatch(publish).start(), wait)


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _passed(spark: SparkSession, waiting: str, before: int | None, clock: int | None, batch_id: int) -> DataFrame:
    """Users of earlier batches whose reminder falls due after `before`, up to `clock`."""
    users = spark.createDataFrame([], USER)
    if before is None or clock == before:
        return users
    rows = read_table_or_empty(spark, waiting, StructType.fromDDL(f"{USER}, day date, batch_id bigint")).where(F.col("batch_id") < batch_id)
    first, last = (F.date_sub(utc_date(F.timestamp_micros(F.lit(t))), 7) for t in (before, clock))
    rows = _latest(rows.where(F.col("day").between(first, last)).select(*_names(USER)))
    return rows.where((_due_micros() > F.lit(before)) & (_due_micros() <= F.lit(clock)))


def read_signup_reminders(spark: SparkSession, out: str) -> DataFrame:
    """The reminders that stand now: initiator_id, first_registration, due_at and first_load."""
    published = _fold(spark, f"{out.rstrip('/')}/reminders", REMINDER, _latest)
    return published.where("due").select(KEY, "first_registration", F.timestamp_micros(_due_micros()).alias("due_at"), "first_load")
