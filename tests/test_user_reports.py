"""Attribution, paths, week overlaps, stored uniques and volume checks against plain loops over made-up events."""

from __future__ import annotations

import datetime as dt
import json
import random
import tempfile

import pytest

from onramp.operators.attribution import load_attribution
from onramp.operators.overlap import week_overlap_matrix
from onramp.operators.volume import volume_anomalies
from onramp.plans import uniques
from tests.helpers import app_loads, lines, registrations

START = dt.datetime(2024, 1, 1)
KINDS = ["registered", "app_loaded", "board_opened", "page_viewed"]


def stamp(hours: int) -> str:
    return str(START + dt.timedelta(hours=hours))


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """(user, hours since START, kind, campaign): few users and round times, so there are many ties;
    user 0 holds a third of the events."""
    rng = random.Random(5)
    return [(max(0, rng.randrange(-4, 9)), 12 * rng.randrange(200), rng.choice(KINDS), rng.choice([None, "b", "a", "Ä"])) for _ in range(900)]


@pytest.fixture(scope="module")
def tables(spark, events):
    """The first half of the events stored, the rest delivered as lines."""
    half = len(events) // 2
    regs = registrations(spark, [(u, stamp(h), None) for u, h, k, _ in events[:half] if k == "registered"] + [(None, stamp(0), None), (99, None, None)])
    loads = app_loads(spark, [(u, stamp(h)) for u, h, k, _ in events[:half] if k == "app_loaded"] + [(None, stamp(0)), (1, None)])
    texts = [json.dumps({"event": k, "initiator_id": u, "timestamp": stamp(h), "campaign": c, "device_type": "desktop"}) for u, h, k, c in events[half:]]
    return regs, loads, lines(spark, [*texts, texts[0], "{broken", '{"campaign":"x"}'])


def test_each_load_gets_the_latest_campaign_before_it(events, tables):
    half = len(events) // 2
    seen = [(u, h, c) for u, h, _, c in events[half:] if c is not None]
    expected = {(None, stamp(0), None, None), (1, None, None, None)}
    for user, hours in {(u, h) for u, h, k, _ in events if k == "app_loaded"}:
        before = [(h, c) for u, h, c in seen if u == user and h <= hours]
        at = max((h for h, _ in before), default=None)
        expected.add((user, stamp(hours), min((c for h, c in before if h == at), default=None), None if at is None else stamp(at)))
    rows = load_attribution(*tables[1:]).collect()
    assert {(r.initiator_id, r.time and str(r.time), r.campaign, r.seen_at and str(r.seen_at)) for r in rows} == expected and len(rows) == len(expected)


def test_loads_without_an_id_or_a_time_stay_once_and_unattributed(spark):
    loads = app_loads(spark, [(None, None), (None, None), (None, "2024-01-03"), (1, None, None), (1, "2024-01-03"), (1, "2024-01-03"), (2, "2024-01-01")])
    seen = '{"event":"page_viewed","campaign":"%s"%s}'
    day = ',"timestamp":"2024-01-02T00:00:00Z"'
    texts = [seen % ("b", day + ',"initiator_id":1'), seen % ("a", day + ',"initiator_id":1'), seen % ("x", day), seen % ("y", ',"initiator_id":1'), seen % ("z", day + ',"initiator_id":2')]
    rows = load_attribution(loads, lines(spark, texts)).collect()
    assert sorted(str((r.initiator_id, r.time and r.time.day, r.device_type, r.campaign, r.seen_at and r.seen_at.day)) for r in rows) == sorted(
        map(str, [(None, None, "desktop", None, None), (None, 3, "desktop", None, None), (1, None, None, None, None), (1, 3, "desktop", "a", 2), (2, 1, "desktop", None, None)])
    )


def monday(hours: int) -> dt.date:
    day = (START + dt.timedelta(hours=hours)).date()
    return day - dt.timedelta(days=day.weekday())


def test_week_overlaps_count_users_of_both_weeks(events, tables):
    active = {(u, monday(h)) for u, h, k, _ in events[: len(events) // 2] if k == "app_loaded"}
    weeks = {w for _, w in active}
    expected = {(a, b): len({u for u, w in active if w == a} & {u for u, w in active if w == b}) for a in weeks for b in weeks if a <= b}
    got = {(r.first_monday, r.second_monday): r.both_users for r in week_overlap_matrix(tables[1].unionByName(tables[1])).collect()}
    assert got == {pair: n for pair, n in expected.items() if n}


def test_stored_weeks_answer_every_window_and_repeats_change_nothing(spark):
    rng = random.Random(3)
    loads = [(rng.randrange(6000), 168 * rng.choice([0, 1, 2, 5, 6])) for _ in range(12000)]
    frame = spark.createDataFrame([(u, START + dt.timedelta(hours=h)) for u, h in loads] + [(None, START), (1, None)], "initiator_id long, time timestamp")
    store = tempfile.mkdtemp(prefix="onramp-weeks-")
    for run, part in (("a", frame.where("initiator_id % 3 > 0")), ("b", frame.where("initiator_id % 3 = 0")), ("b", frame.where("initiator_id % 3 = 0")), ("c", frame)):
        uniques.add_weekly_users(part, store, run)
    rows = uniques.rolling_users(spark, store, (1, 3, 4)).collect()
    assert {(r.week_monday, r.weeks) for r in rows} == {(monday(168 * w), n) for w in (0, 1, 2, 5, 6) for n in (1, 3, 4)}
    for r in rows:
        exact = len({u for u, h in loads if 0 <= (r.week_monday - monday(h)).days < 7 * r.weeks})
        assert abs(r.approx_users - exact) <= 0.05 * exact


def test_planted_gaps_and_spikes_are_found(spark):
    # 100 loads a day and a few more on Sundays; one day without any, one with a double delivery.
    rows = [(1, stamp(24 * day)) for day in range(90) for _ in range({70: 0, 80: 200}.get(day, 100 + 30 * (day % 7 == 6)))]
    found = volume_anomalies(registrations(spark, []), app_loads(spark, rows)).collect()
    odd = {(r.day - START.date()).days: (r.verdict, r.rows) for r in found if r.verdict != "normal"}
    # Days 28 to 34 have a median between none and the first full weeks.
    assert {d: v for d, v in odd.items() if d >= 35} == {70: ("gap", 0), 80: ("spike", 200)}
    assert max(r.day for r in found) == START.date() + dt.timedelta(days=88)
