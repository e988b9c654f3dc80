"""Estimates and statistics against brute-force answers: distinct counts,
quantile ranks, heavy hitters, the Kaplan-Meier curve, the chi-square test
and the propensity model's held-out quality."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from onramp.functions import utc_date, week_label
from onramp.operators import approx, conversion, stats, survival
from onramp.operators.propensity import conversion_propensity_model
from onramp.plans import jobs
from tests.helpers import app_loads, registrations, ts


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return jobs.registrations(spark, sf001), jobs.app_loads(spark, sf001)


def test_weekly_distinct_users_within_five_percent(tables):
    regs, _ = tables
    est = {r.registration_week: r.approx_users for r in approx.weekly_registered_users_approx(regs).collect()}
    exact = (
        regs.where("initiator_id IS NOT NULL AND time IS NOT NULL")
        .groupBy(week_label("time").alias("w")).agg(F.count_distinct("initiator_id").alias("n")).collect()
    )
    assert len(est) == len(exact)
    for r in exact:
        assert abs(est[r.w] - r.n) <= 0.05 * r.n


def test_daily_loaders_within_five_percent(tables):
    _, loads = tables
    est = {r.day: (r.loads, r.approx_users) for r in approx.daily_active_loaders_approx(loads).collect()}
    exact = (
        loads.where("initiator_id IS NOT NULL AND time IS NOT NULL")
        .groupBy(utc_date("time").alias("d")).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("initiator_id").alias("n")).collect()
    )
    for r in exact:
        assert est[r.d][0] == r.rows
        assert abs(est[r.d][1] - r.n) <= 0.05 * r.n


def test_quantiles_meet_the_rank_rule(tables):
    regs, loads = tables
    users = conversion.user_conversions(regs, loads)
    got = {r.registration_week: r for r in approx.time_to_first_load_quantiles(users).collect()}
    gaps = {}
    ok = users.where("initiator_id IS NOT NULL AND at IS NOT NULL AND at >= rt")
    hours = (F.unix_micros("at") - F.unix_micros("rt")) / 3_600_000_000.0
    for r in ok.select(week_label("rt").alias("w"), hours.alias("h")).collect():
        gaps.setdefault(r.w, []).append(r.h)
    assert set(got) == set(gaps)
    for week, values in gaps.items():
        n = len(values)
        assert got[week].users == n
        for q, v in ((0.5, got[week].p50_hours), (0.9, got[week].p90_hours)):
            assert any(math.isclose(v, g, rel_tol=1e-12) for g in values)
            below = sum(g < v - 1e-9 for g in values)
            at_or_below = sum(g <= v + 1e-9 for g in values)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def check_heavy_hitters(got: dict, counts: dict, n: int) -> None:
    """The allowed error: every id above 1% reported, none below 0.5%, each
    estimate within 0.1% of all rows."""
    for uid, c in counts.items():
        if c > 0.01 * n:
            assert uid in got
    for uid, est in got.items():
        assert counts[uid] >= 0.005 * n
        assert abs(est - counts[uid]) <= 0.001 * n


def test_heavy_hitters_meet_the_error_rules(tables):
    _, loads = tables
    rows = loads.where("initiator_id IS NOT NULL")
    n = rows.count()
    counts = {r.initiator_id: r["count"] for r in rows.groupBy("initiator_id").count().collect()}
    got = {r.initiator_id: r.approx_loads for r in approx.top_app_loaders_approx(loads).collect()}
    check_heavy_hitters(got, counts, n)
    assert got


def test_heavy_hitters_with_fewer_tracked_ids_than_users(spark):
    # Made-up loads: id 1 holds a third of all rows, ids 2 and 3 about 2% each, the rest are singletons.
    rows = [(1, "2024-01-01")] * 3000 + [(2, "2024-01-02")] * 200 + [(3, "2024-01-03")] * 180
    rows += [(10_000 + i, "2024-01-04") for i in range(5620)]
    loads = app_loads(spark, rows).repartition(7)
    counts = {1: 3000, 2: 200, 3: 180, **{10_000 + i: 1 for i in range(5620)}}
    got = {r.initiator_id: r.approx_loads for r in approx.top_app_loaders_approx(loads, tracked=2000).collect()}
    assert set(got) == {1, 2, 3}
    for uid, est in got.items():
        assert counts[uid] <= est <= counts[uid] + 9000 * 3.5 / 2000


def kaplan_meier(durations):
    """Brute force: durations is a list of (days, observed)."""
    out, surv = [], 1.0
    for d in range(max(t for t, _ in durations) + 1):
        at_risk = sum(t >= d for t, _ in durations)
        events = sum(t == d and o for t, o in durations)
        surv *= 1 - events / at_risk
        out.append((d, at_risk, events, surv))
    return out


def test_survival_curve_matches_brute_force(spark):
    rng = random.Random(7)
    regs, loads, expect = [], [], []
    end_day = 40
    for uid in range(1, 60):
        start = rng.randint(0, 30)
        regs.append((uid, f"2024-01-{1 + start:02d} 12:00:00" if start < 31 else None, None))
        if rng.random() < 0.7:
            gap = rng.randint(-2, 9)
            day = max(start + gap, 0)
            loads.append((uid, f"2024-{1 + day // 31:02d}-{1 + day % 31:02d} 13:00:00"))
    loads.append((999, "2024-02-10 12:00:00"))  # the latest load: end of data
    r = registrations(spark, regs)
    a = app_loads(spark, loads)
    users = conversion.user_conversions(r, a)
    rows = users.where("initiator_id IS NOT NULL AND rt IS NOT NULL").collect()
    end = max(x.time for x in a.collect())
    durations = []
    for u in rows:
        stop = u["at"] or end
        days = math.floor((stop - u.rt).total_seconds() / 86400)
        durations.append((max(days, 0), u["at"] is not None))
    expected = kaplan_meier(durations)
    got = [tuple(x) for x in survival.first_load_survival_curve(users, a).orderBy("day").collect()]
    assert len(got) == len(expected) and end_day
    for g, e in zip(got, expected):
        assert g[:3] == e[:3] and g[3] == pytest.approx(e[3], abs=1e-12)


def test_chi_square_tail():
    assert stats.chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-9)
    assert stats.chi2_sf(5.991464547107979, 2) == pytest.approx(0.05, rel=1e-9)
    assert stats.chi2_sf(11.070497693516351, 5) == pytest.approx(0.05, rel=1e-9)
    assert stats.chi2_sf(2000.0, 3) < 1e-300 or stats.chi2_sf(2000.0, 3) == 0.0


def test_chi_square_statistic_matches_brute_force(spark):
    rows = [(i, "2024-01-01", c) for i, c in enumerate(["a"] * 30 + ["b"] * 20 + [None] * 10)]
    loads = [(i, "2024-01-02") for i in range(0, 30, 2)] + [(i, "2024-01-02") for i in range(30, 50, 4)]
    users = conversion.user_conversions(registrations(spark, rows), app_loads(spark, loads), with_channel=True)
    got = stats.channel_conversion_significance(users).first()
    table = {"a": [15, 15], "b": [5, 15], None: [0, 10]}
    n = 60
    col = [sum(v[0] for v in table.values()), sum(v[1] for v in table.values())]
    chi = sum((o - sum(v) * col[j] / n) ** 2 / (sum(v) * col[j] / n) for v in table.values() for j, o in enumerate(v))
    assert got.categories == 3 and got.users == 60 and got.dof == 2
    assert got.chi_square == pytest.approx(chi, rel=1e-12)
    assert got.p_value == pytest.approx(math.exp(-chi / 2), rel=1e-9)


def test_propensity_model_learns_a_planted_signal(spark):
    rng = random.Random(3)
    regs, loads = [], []
    for uid in range(1, 1500):
        channel = rng.choice(["invite", "direct", "organic"])
        regs.append((uid, f"2024-03-{1 + uid % 20:02d} 10:00:00", channel))
        p = {"invite": 0.9, "direct": 0.1, "organic": 0.5}[channel]
        if rng.random() < p:
            loads.append((uid, f"2024-03-{2 + uid % 20:02d} 10:00:00"))
    scores, auc = conversion_propensity_model(
        registrations(spark, [*regs, (1500, None, "invite"), (1501, "2024-04-28", "invite")]), app_loads(spark, loads), F.lit(ts("2024-05-01"))
    )
    labels = {r.initiator_id: r.label for r in scores.where("initiator_id >= 1500 and probability > 0.5").collect()}
    # Scored, though one has no time and the other's week has not passed.
    assert labels == {1500: None, 1501: None}
    assert scores.count() == 1501
    assert auc is not None and auc > 0.8
