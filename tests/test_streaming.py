"""Streaming jobs over made-up delivery files arriving in two rounds, with a
restart in between, against the batch answers over all lines."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from onramp.operators.conversion import user_conversions
from onramp.operators.metrics import cohort_summary
from onramp.operators.split import  split_events
from onramp.streaming import lateness
from tests.helpers import lines

# Made-up deliveries; the second round repeats an event and brings a late one.
ROUND_1 = {
    "raw/a.jsonl": [
        '{"event":"registered","timestamp":"2024-10-07T10:00:00Z","initiator_id":1,"channel":"invite"}',
        '{"event":"app_loaded","timestamp":"2024-10-15T10:00:00Z","initiator_id":1,"device_type":"mobile"}',
        "{broken",
        '{"event":"registered","timestamp":"2024-10-08T10:00:00Z"}',
    ],
}
ROUND_2 = {
    "raw/b.jsonl": [
        '{"event":"app_loaded","timestamp":"2024-10-15T10:00:00Z","initiator_id":1,"device_type":"mobile"}',
        '{"event":"app_loaded","timestamp":"2024-10-08T09:00:00Z","initiator_id":1,"device_type":"mobile"}',
        '{"event":"registered","timestamp":"2024-09-01T10:00:00Z","initiator_id":2}',
        '{"event":"registered","initiator_id":3}',
    ],
}


def frame(spark, files):
    out = None
    for name, texts in files.items():
        part = lines(spark, texts, name)
        out = part if out is None else out.unionByName(part)
    return out


def land(spark, files, landing):
    frame(spark, files).select("source_file", F.col("line").alias("value")).write.mode("append").partitionBy(
        "source_file"
    ).text(landing)


def run_rounds(spark, start):
    base = tempfile.mkdtemp(prefix="onramp-stream-")
    landing, out, ckpt = f"{base}/landing", f"{base}/out", f"{base}/ckpt"
    for files in (ROUND_1, ROUND_2):
        land(spark, files, landing)
        start(landing, out, ckpt)
    return out


def all_split(spark):
    return split_events(frame(spark, {**ROUND_1, **ROUND_2}))


def test_late_monitor_publishes_each_hour_as_its_files_arrive(spark):
    base = tempfile.mkdtemp(prefix="onramp-stream-")
    landing, manifest, out, checkpoint = (f"{base}/{name}" for name in ("landing", "manifest", "out", "ckpt"))
    event = '{"event":"page_viewed","timestamp":"2024-10-01T%s:00Z"}'

    def announce(*files):
        rows = spark.createDataFrame(files, "source_file string, delivered_at string, declared_lines int")
        rows.withColumn("delivered_at", F.to_timestamp("delivered_at")).write.mode("append").parquet(manifest)

    def published():
        lateness.stream_late_event_monitor(spark, landing, manifest, out, checkpoint)
        rows = lateness.read_late_event_monitor(spark, out).collect()
        return {r.delivery_hour.hour: (r.events, r.late_events, f"{r.oldest_event:%H:%M}") for r in rows}

    # Made-up deliveries: b comes after a but was delivered an hour before it, and c is announced only in the end.
    announce(("a", "2024-10-01 11:40:00", 2), ("b", "2024-10-01 10:20:00", 2), ("b", "2024-10-01 12:20:00", 2), ("never", "2024-10-01 09:00:00", 1))
    land(spark, {"a": [event % "11:30", event % "10:40"], "c": [event % "10:10", event % "09:10", event % "09:10"]}, landing)
    assert published() == {11: (2, 0, "10:40")}
    land(spark, {"b": [event % "08:00", "{broken"]}, landing)
    assert published() == {11: (2, 0, "10:40"), 10: (1, 1, "08:00")}
    announce(("c", "2024-10-01 10:30:00", 3))
    assert published() == {11: (2, 0, "10:40"), 10: (4, 3, "08:00")}
    assert published() == {11: (2, 0, "10:40"), 10: (4, 3, "08:00")}
    # Each batch published only the hours that it changed.
    batches = spark.read.parquet(f"{out}/hours").groupBy("batch_id").agg(F.collect_list(F.hour("delivery_hour")))
    assert sorted(map(tuple, batches.collect())) == [(0, [11]), (1, [10]), (2, [10])]
