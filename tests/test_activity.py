"""Weekly growth accounting, load sessions and the repair of stored tables on made-up rows."""

from __future__ import annotations

import tempfile
from onramp.operators.activity import load_session_counts, weekly_growth_accounting
from onramp.operators.metrics import weekly_next_week_with_completeness
from onramp.operators.conversion import user_conversions
from onramp.sources.tables import read_registrations
from pyspark.sql import functions as F
from tests.helpers import app_loads, registrations, ts


def test_growth_counts_new_retained_returned_and_lost_users(spark):
    loads = app_loads(spark, [
        (1, "2024-01-01"), (1, "2024-01-07 23:59:59"), (1, "2024-01-08"), (1, "2024-01-29"),
        (2, "2024-01-02"), (3, "2024-01-08"), (None, "2024-01-03"), (4, None),
    ])
    got = {str(r.week_monday): tuple(r)[1:] for r in weekly_growth_accounting(loads).collect()}
    assert got == {
        "2024-01-01": (2, 2, 0, 0, 0),
        "2024-01-08": (2, 1, 1, 0, 1),
        "2024-01-15": (0, 0, 0, 0, 2),
        "2024-01-29": (1, 0, 0, 1, 0),
    }


def test_sessions_cross_midnight_and_end_after_the_gap(spark):
    loads = app_loads(spark, [
        (1, "2024-01-01 23:40:00"), (1, "2024-01-02 00:10:00"), (1, "2024-01-02 00:10:00"), (1, "2024-01-02 00:40:01"),
        (2, "2024-01-01 12:00:00"), (2, None), (None, "2024-01-01"), (3, None),
    ])
    got = {tuple(r) for r in load_session_counts(loads).collect()}
    assert got == {(1, 4, 2, 30.0), (2, 1, 1, 0.0)}


def test_a_cohort_is_complete_once_its_next_week_has_passed(spark):
    users = user_conversions(registrations(spark, [(1, "2024-01-01", None), (2, "2024-01-08", None), (3, "2031-01-01", None)]), app_loads(spark, []))
    rows = weekly_next_week_with_completeness(users, F.lit(ts("2024-01-15"))).collect()
    assert [(r.registration_week, r.next_week_ended) for r in rows] == [("2024-01", True), ("2024-02", False), ("2031-01", False)]
