"""Signup reminders over made-up deliveries that arrive in steps, with a restart before each."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from onramp.streaming import reminders
from tests.helpers import app_loads, lines, registrations

REG = '{"event":"registered","timestamp":"%sT10:00:00Z","initiator_id":%d}'
LOAD = '{"event":"app_loaded","timestamp":"%sT10:00:00Z","initiator_id":%d}'


@pytest.fixture
def deliver(spark):
    base = tempfile.mkdtemp(prefix="onramp-reminders-")
    registrations(spark, [(90, "2024-09-01", None)]).write.parquet(f"{base}/regs")
    app_loads(spark, [(91, "2024-08-01"), (92, None)]).write.parquet(f"{base}/loads")

    def run(name: str, day: str, *texts: str) -> dict[int, str]:
        """Delivers a file, announced on `day`, and returns who is to be reminded, and since when."""
        lines(spark, texts, name).select("source_file", F.col("line").alias("value")).write.mode("append").partitionBy("source_file").text(f"{base}/landing")
        announced = spark.createDataFrame([(name, dt.datetime.fromisoformat(day), None)], "source_file string, delivered_at timestamp, declared_lines int")
        announced.write.mode("append").parquet(f"{base}/manifest")
        reminders.stream_signup_reminders(spark, f"{base}/landing", f"{base}/manifest", f"{base}/regs", f"{base}/loads", f"{base}/out", f"{base}/checkpoint")
        return {r.initiator_id: str(r.due_at)[:10] for r in reminders.read_signup_reminders(spark, f"{base}/out").collect()}

    return run


def test_reminders_fall_due_with_time_and_are_taken_back(deliver):
    # 90 had registered and 91 had opened the app before; 1 and 92 are new, 2 loads in time.
    first = [REG % ("2024-10-01", i) for i in (1, 2, 90, 91, 92)] + [LOAD % ("2024-10-03", 2), REG % ("2024-10-05", 3), "{broken"]
    assert deliver("a", "2024-10-06", *first) == {}
    # Nothing new about 1 and 92: only time has passed.
    assert deliver("b", "2024-10-08 10:00:00", "") == {1: "2024-10-08", 92: "2024-10-08"}
    # A late load takes the reminder of 92 back; a load after the week leaves that of 1.
    assert deliver("c", "2024-10-09", LOAD % ("2024-10-07", 92), LOAD % ("2024-10-08", 1)) == {1: "2024-10-08"}
    # A late registration moves 3 to an earlier week, so the reminder is due at once and only then.
    assert deliver("d", "2024-10-10", REG % ("2024-09-20", 3)) == {1: "2024-10-08", 3: "2024-09-27"}
    assert deliver("e", "2024-11-10", REG % ("2024-10-01", 1)) == {1: "2024-10-08", 3: "2024-09-27"}


def test_a_withdrawn_reminder_does_not_come_back_with_an_old_day(deliver):
    deliver("a", "2024-10-02", REG % ("2024-10-01", 5))
    # An earlier registration and a load within its week; the day of the first one passes later.
    assert deliver("b", "2024-10-03", REG % ("2024-09-10", 5), LOAD % ("2024-09-11", 5)) == {}
    assert deliver("c", "2024-10-20", "") == {}
