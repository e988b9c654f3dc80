"""Properties over random made-up users: gaps survive whole-week shifts,
first-row choice is idempotent, and totals reconcile across reports."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from onramp.operators import conversion, firsts, metrics
from tests.helpers import app_loads, registrations

CHANNELS = ["invite", "Invite", " direct", None, "organic"]


def random_tables(spark, seed):
    rng = random.Random(seed)
    regs, loads = [], []
    for _ in range(300):
        uid = rng.choice([None] + list(range(1, 120)))
        day = rng.randint(0, 400)
        t = f"2022-12-{1 + day % 28:02d} {rng.randint(0, 23):02d}:00:00" if day < 28 else None
        regs.append((uid, t if t else f"2023-{1 + day // 31 % 12:02d}-{1 + day % 28:02d} 0{rng.randint(0, 9)}:00:00", rng.choice(CHANNELS)))
        if rng.random() < 0.05:
            regs.append((uid, None, rng.choice(CHANNELS)))
    for _ in range(900):
        uid = rng.choice([None, 1, 1, 1] + list(range(1, 150)))
        day = rng.randint(0, 400)
        loads.append((uid, f"2023-{1 + day // 31 % 12:02d}-{1 + day % 28:02d} 1{rng.randint(0, 9)}:30:00"))
    return registrations(spark, regs), app_loads(spark, loads)


@pytest.mark.parametrize("seed", [1, 2])
def test_whole_week_shift_keeps_every_gap(spark, seed):
    regs, loads = random_tables(spark, seed)
    shift = F.expr("INTERVAL 364 DAYS")
    base = {r.initiator_id: r.week_diff for r in conversion.user_conversions(regs, loads).collect()}
    moved = conversion.user_conversions(regs.withColumn("time", F.col("time") + shift), loads.withColumn("time", F.col("time") + shift))
    assert {r.initiator_id: r.week_diff for r in moved.collect()} == base


@pytest.mark.parametrize("seed", [3])
def test_first_row_choice_is_idempotent(spark, seed):
    regs, _ = random_tables(spark, seed)
    once = firsts.dedup_registrations(regs)
    twice = firsts.dedup_registrations(once.withColumn("derived_tstamp_day", F.lit(None)))
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


@pytest.mark.parametrize("seed", [4])
def test_reports_reconcile(spark, seed):
    regs, loads = random_tables(spark, seed)
    users = conversion.user_conversions(regs, loads, with_channel=True)
    weekly = {r.registration_week: (r.total_registered, r.total_converted) for r in metrics.cohort_summary(users).collect()}
    by_channel = metrics.cohort_summary(users, by=("channel",)).groupBy("registration_week").agg(
        F.sum("total_registered").alias("r"), F.sum("total_converted").alias("c")
    )
    assert {r.registration_week: (r.r, r.c) for r in by_channel.collect()} == weekly
    lag = metrics.cohort_lag_matrix(users).groupBy("registration_week").agg(F.sum("users").alias("u"))
    assert {r.registration_week: r.u for r in lag.collect()} == {k: v[0] for k, v in weekly.items() if v[0] > 0}
    share = metrics.channel_share(users).agg(F.sum("share")).first()[0]
    assert share == pytest.approx(1.0)
