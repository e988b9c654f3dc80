"""Writers, readers and the incremental jobs: round trips, overwrite,
restartable ingest and merge laws."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from onramp.sources import schemas
from onramp.sources.tables import read_table
from onramp.sources.writers import registrations_to_json, write_day_table
from tests.compare import assert_same_rows
from tests.helpers import lines, registrations


def fresh() -> str:
    return tempfile.mkdtemp(prefix="onramp-store-")


def test_round_trip_keeps_values_null_day_and_schema(spark):
    regs = registrations(spark, [(5120937465091827364, "2021-03-01 10:00:00", "invite"), (None, None, None)])
    regs = regs.withColumn("time", F.when(F.col("time").isNotNull(), F.col("time") + F.expr("INTERVAL 123456 MICROSECONDS")))
    path = f"{fresh()}/user_registration"
    write_day_table(regs, path)
    back = read_table(spark, path, schemas.USER_REGISTRATION)
    assert back.schema == schemas.USER_REGISTRATION
    assert_same_rows(back.collect(), regs.collect())


def test_empty_table_round_trips(spark):
    empty = spark.createDataFrame([], schemas.USER_REGISTRATION)
    path = f"{fresh()}/empty"
    write_day_table(empty, path)
    back = read_table(spark, path, schemas.USER_REGISTRATION)
    assert back.count() == 0 and back.schema == schemas.USER_REGISTRATION


def test_overwrite_replaces_the_whole_table(spark):
    path = f"{fresh()}/t"
    write_day_table(registrations(spark, [(1, "2021-03-01", "a"), (2, "2021-03-02", "b")]), path)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_day_table(registrations(spark, [(3, "2021-03-02", "c")]), path)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r.initiator_id for r in read_table(spark, path, schemas.USER_REGISTRATION).collect()] == [3]


def test_json_rendering_keeps_ids_times_and_unicode(spark):
    import json

    regs = registrations(spark, [(5120937465091827364, "2021-03-01 10:00:00", "été"), (None, None, None)])
    rows = registrations_to_json(regs).collect()
    first = json.loads(rows[0].json)
    assert first == {
        "event": "registered",
        "time": "2021-03-01T10:00:00.000000Z",
        "initiator_id": 5120937465091827364,
        "channel": "été",
        "derived_tstamp_day": "2021-03-01",
    }
    assert json.loads(rows[1].json) == {"event": "registered"}


# Made-up deliveries: three files of registrations and loads.
FILES = {
    "raw/f1.jsonl": ['{"event":"registered","timestamp":"2024-10-01T10:00:00Z","initiator_id":11,"channel":"invite"}',
                     '{"event":"app_loaded","timestamp":"2024-10-01T11:00:00Z","initiator_id":11,"device_type":"mobile"}'],
    "raw/f2.jsonl": ['{"event":"app_loaded","timestamp":"2024-10-02T11:00:00Z","initiator_id":12,"device_type":"desktop"}',
                     "{broken"],
    "raw/f3.jsonl": ['{"event":"registered","timestamp":"2024-10-03T09:00:00Z","initiator_id":12}'],
    "raw/never-announced.jsonl": ['{"event":"registered","timestamp":"2024-10-03T09:00:00Z","initiator_id":13}'],
}


@pytest.fixture(scope="module")
def deliveries(spark):
    df = None
    for name, texts in FILES.items():
        part = lines(spark, texts, name)
        df = part if df is None else df.unionByName(part)
    files = spark.createDataFrame(
        [("raw/f2.jsonl", dt.datetime(2024, 10, 2, 12)), ("raw/f1.jsonl", dt.datetime(2024, 10, 1, 12)),
         ("raw/f1.jsonl", dt.datetime(2024, 10, 5, 12)), ("raw/f3.jsonl", dt.datetime(2024, 10, 3, 12)),
         ("raw/missing.jsonl", dt.datetime(2024, 10, 4, 12))],
        "source_file string, delivered_at timestamp",
    ).withColumn("declared_lines", F.lit(None).cast("int"))
    return df, files
