"""How late events arrive, per hour of delivery, published as the files arrive.

A batch adds its events to the rows of the delivery hours that they belong to, so it reads one
small row per hour and never the events of earlier batches. Only events of files that
haven't been announced yet are kept one by one, until the announcement tells their hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from onramp.functions import utc_hour
from onramp.operators.split import read_events
from onramp.sources.schemas import EVENT_FILES
from onramp.sources.tables import read_table_or_empty
from onramp.streaming.jobs import _fold, _publish, _read_batches, _run, _write_batch, _writer
from onramp.streaming.sources import line_stream

HOUR = "delivery_hour timestamp, events bigint, late_events bigint, oldest_event timestamp"
WAITING = "source_file string, time timestamp, events bigint"
LATE_MICROS = 3_600_000_000


def _newest(published: DataFrame) -> DataFrame:
    """The last published row of each hour: every new row of an hour counts more events."""
    row = F.max(F.struct("events", "late_events", "oldest_event")).alias("row")
    return published.groupBy("delivery_hour").agg(row).select("delivery_hour", "row.*")


def _by_hour(events: DataFrame) -> DataFrame:
    """Rows per delivery hour of `events(delivered_at, time, events)`."""
    late = F.unix_micros("delivered_at") - F.unix_micros("time") > F.lit(LATE_MICROS)
    return events.groupBy(utc_hour("delivered_at").alias("delivery_hour")).agg(
        F.sum("events").alias("events"), F.sum(F.when(late, F.col("events")).otherwise(0)).alias("late_events"), F.min("time").alias("oldest_event")
    )


def stream_late_event_monitor(
    spark: SparkSession, landing: str | DataFrame, manifest: str, out: str, checkpoint: str, available_now: bool = True, wait: bool = True
) -> StreamingQuery:
    """Publishes, per delivery hour, how many events came more than an hour after they happened.

    `landing` receives delivery files and `manifest` their announcements, in either order; a stream of
    (source_file, line) can stand in for the folder. Every batch
    writes the new row of each hour that it adds events to under `<out>/hours`, so an hour's row is complete
    as soon as its last file is there. A file belongs to the earliest of its announcements known by then. Any event
    with a readable time counts. A batch that is run again after a failure rewrites its own folders.
    """
    arriving = landing if isinstance(landing, DataFrame) else line_stream(spark, landing)
    lines = read_events(arriving, "line", ("source_file",), ("time",)).where(F.col("time").isNotNull())
    # Announcements start a batch too, since events may be waiting for them.
    announced = spark.readStream.schema(EVENT_FILES).parquet(manifest).select("source_file", F.lit(None).cast("timestamp").alias("time"))
    hours, waiting = f"{out.rstrip('/')}/hours", f"{out.rstrip('/')}/waiting"

    def publish(batch: DataFrame, batch_id: int) -> None:
        delivered = read_table_or_empty(spark, manifest, EVENT_FILES).groupBy("source_file").agg(F.min("delivered_at").alias("delivered_at"))
        arrived = batch.where(F.col("time").isNotNull()).withColumn("events", F.lit(1).cast("long"))
        earlier = _read_batches(spark, waiting, WAITING, batch_id, after_batch=batch_id - 2)
        events = arrived.unionByName(earlier).join(delivered, "source_file", "left").persist()
        try:
            # This reads each event once and so fills the cache. The hours read them twice at the same time,
            # which would parse every line twice if they came first.
            unknown = events.where(F.col("delivered_at").isNull()).groupBy("source_file", "time").agg(F.sum("events").alias("events"))
            _write_batch(unknown, waiting, batch_id)
            added = _by_hour(events.where(F.col("delivered_at").isNotNull()))
            before = _fold(spark, hours, HOUR, _newest, batch_id).join(added.select("delivery_hour"), "delivery_hour", "left_semi")
            rows = before.unionByName(added).groupBy("delivery_hour").agg(
                F.sum("events").alias("events"), F.sum("late_events").alias("late_events"), F.min("oldest_event").alias("oldest_event")
            )
            _publish(spark, rows, hours, batch_id, HOUR, _newest)
        finally:
            events.unpersist()

    arrivals = lines.select("source_file", "time").unionByName(announced)
    return _run(_writer(arrivals, checkpoint, available_now).foreachBatch(publish).start(), wait)


def read_late_event_monitor(spark: SparkSession, out: str) -> DataFrame:
    """The current row of every delivery hour: delivery_hour, events, late_events and oldest_event."""
    return _fold(spark, f"{out.rstrip('/')}/hours", HOUR, _newest)
