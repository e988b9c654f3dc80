"""Builders of small made-up tables for the tests."""

from __future__ import annotations

import datetime as dt

from onramp.functions import day_label
from onramp.sources.schemas import APP_LOADED, USER_REGISTRATION

UTC = dt.timezone.utc


def ts(text: str | None) -> dt.datetime | None:
    """'2021-03-01' or '2021-03-07 23:59:59' as an aware UTC datetime."""
    if text is None:
        return None
    fmt = "%Y-%m-%d %H:%M:%S" if " " in text else "%Y-%m-%d"
    return dt.datetime.strptime(text, fmt).replace(tzinfo=UTC)


def registrations(spark, rows):
    """rows: (initiator_id, time text, channel)."""
    df = spark.createDataFrame(
        [("registered", ts(t), i, c, None) for i, t, c in rows], USER_REGISTRATION
    )
    return df.withColumn("derived_tstamp_day", day_label("time"))


def app_loads(spark, rows):
    """rows: (initiator_id, time text[, device_type])."""
    data = [("app_loaded", ts(r[1]), r[0], r[2] if len(r) > 2 else "desktop", None) for r in rows]
    return spark.createDataFrame(data, APP_LOADED).withColumn("derived_tstamp_day", day_label("time"))


def lines(spark, texts, source_file="raw/test/file-000.jsonl"):
    """Delivered lines of one file, numbered from 1."""
    return spark.createDataFrame(
        [(source_file, i + 1, t) for i, t in enumerate(texts)], "source_file string, line_number int, line string"
    )
