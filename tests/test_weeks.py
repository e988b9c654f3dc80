"""Week and day arithmetic against Python's calendar over random instants,
including years before 1970 and far-off device clocks."""

from __future__ import annotations

import datetime as dt
import random

from onramp.functions import day_label, utc_hour, week_gap, week_label, week_monday

UTC = dt.timezone.utc


def monday(t: dt.datetime) -> dt.date:
    d = t.date()
    return d - dt.timedelta(days=d.weekday())


def test_labels_and_gaps_match_python(spark):
    rng = random.Random(11)
    start = dt.datetime(1965, 1, 1, tzinfo=UTC)
    span = int((dt.datetime(2035, 1, 1, tzinfo=UTC) - start).total_seconds())
    pairs = []
    for _ in range(3000):
        a = start + dt.timedelta(seconds=rng.randrange(span), microseconds=rng.randrange(1_000_000))
        b = a + dt.timedelta(seconds=rng.randint(-40 * 86400, 40 * 86400))
        pairs.append((a, b))
    # New Year boundaries, where calendar and ISO years part.
    for year in (1969, 1970, 2019, 2020, 2021, 2024, 2030):
        for day in (28, 29, 30, 31):
            t = dt.datetime(year, 12, day, 23, 59, 59, 999999, tzinfo=UTC)
            pairs.append((t, t + dt.timedelta(microseconds=1)))
    df = spark.createDataFrame(pairs, "a timestamp, b timestamp")
    rows = df.select(
        "a", "b",
        day_label("a").alias("day"),
        week_monday("a").alias("monday"),
        week_label("a").alias("calendar"),
        week_label("a", "iso").alias("iso"),
        week_gap("b", "a").alias("gap"),
        utc_hour("a").alias("hour"),
    ).collect()
    for r in rows:
        a = r.a.replace(tzinfo=UTC)
        b = r.b.replace(tzinfo=UTC)
        iso_year, iso_week, _ = a.date().isocalendar()
        assert r.day == a.date().isoformat()
        assert r.monday == monday(a)
        assert r.calendar == f"{a.year}-{iso_week:02d}"
        assert r.iso == f"{iso_year}-{iso_week:02d}"
        assert r.gap == (monday(b) - monday(a)).days // 7
        assert r.hour == a.replace(minute=0, second=0, microsecond=0, tzinfo=None)
