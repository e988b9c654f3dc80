"""Audits and readers on small made-up rows: NULL ids, ties, orders and the
JSON readers' tolerance of bad input."""

from __future__ import annotations

import re
import tempfile

from onramp.operators import audit
from onramp.sources import tables
from tests.helpers import app_loads, registrations

REGS = [(1, "2024-01-01", "invite"), (1, "2024-01-01", "invite"), (2, "2024-01-02", "Invite"), (2, "2024-01-03", None),
        (None, "2024-01-04", None), (None, "2024-01-05", None), (3, "2024-01-06", " direct")]
LOADS = [(1, "2024-01-02"), (2, "2024-01-02"), (2, "2024-01-03"), (9, "2024-01-04"), (9, "2024-01-05"), (None, "2024-01-05")]


def test_duplicates_never_report_null_ids(spark):
    got = {r.initiator_id: r["count"] for r in audit.duplicate_registrations(registrations(spark, REGS)).collect()}
    assert got == {1: 2, 2: 2}


def test_quality_profile_groups_few_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr(audit, "ROWS_PER_TASK", 1)
    profile = audit.table_quality_profile(registrations(spark, REGS), app_loads(spark, LOADS))
    got = {r.table_name: (r.rows, r.null_ids, r.distinct_ids, r.repeated_rows, r.null_attributes) for r in profile.collect()}
    assert got == {"user_registration": (7, 2, 3, 1, 3), "app_loaded": (6, 1, 3, 0, 0)}
    # Identical rows are grouped where the rows were dealt out to, one task for each of the 13.
    assert re.search(r"hashpartitioning\(table_name.*, 13\), REPARTITION_BY_NUM", profile._jdf.queryExecution().executedPlan().toString())


def test_key_audit_counts_null_as_one_id(spark):
    row = audit.registration_key_audit(registrations(spark, REGS)).first()
    assert (row.rows, row.distinct_ids) == (7, 4)


def test_channel_conflicts_and_variants(spark):
    regs = registrations(spark, REGS)
    conflicts = {r.initiator_id: (r.rows, r.channels, r.has_null_channel) for r in audit.registration_channel_conflicts(regs).collect()}
    assert conflicts == {2: (2, ["Invite"], True)}
    variants = {r.normalized: (r.variants, r.rows, r.users) for r in audit.channel_spelling_variants(regs).collect()}
    assert variants == {"invite": (2, 3, 2), "direct": (1, 1, 1)}


def test_top_loaders_rank_ties_by_id_and_share_counts_null_ids(spark):
    rows = [tuple(r) for r in audit.top_app_loaders(app_loads(spark, LOADS), 2).collect()]
    assert rows == [(1, 2, 2, 2 / 6), (2, 9, 2, 2 / 6)]


def test_loads_without_registration(spark):
    got = audit.loads_without_registration(registrations(spark, REGS), app_loads(spark, LOADS)).collect()
    assert [(r.initiator_id, r.loads) for r in got] == [(9, 2)]


def test_preview_is_a_fixed_total_order(spark):
    loads = app_loads(spark, [(5, "2024-01-02", "b"), (5, "2024-01-02", "a"), (4, "2024-01-02", None), (4, None, "a")])
    got = [(r.initiator_id, r.device_type) for r in audit.preview_events(loads.repartition(3), 3).collect()]
    assert got == [(4, None), (5, "a"), (5, "b")]


def test_activity_summary_counts_devices_exactly(spark):
    loads = app_loads(spark, [(7, "2024-01-02 10:00:00", "Mobile"), (7, "2024-01-02 11:00:00", "mobile"), (7, "2024-01-03", None)])
    row = audit.user_activity_summary(registrations(spark, []), loads).first()
    assert (row.registrations, row.loads, row.active_days, row.devices) == (0, 3, 2, 2)


def test_json_reader_is_permissive(spark):
    folder = tempfile.mkdtemp(prefix="onramp-json-")
    # Made-up tracker lines: one good, one cut short, one with a quoted id.
    with open(f"{folder}/part.jsonl", "w") as f:
        f.write('{"event":"registered","timestamp":"2022-01-08T07:26:19.000Z","initiator_id":5120937465091827364}\n')
        f.write('{"event":"regis\n')
        f.write('{"event":"app_loaded","timestamp":"2022-01-08T07:26:19.000Z","initiator_id":"3"}\n')
    rows = tables.read_events_json(spark, folder).collect()
    assert rows[0].initiator_id == 5120937465091827364
    assert all(v is None for v in rows[1])
    assert rows[2].event == "app_loaded" and rows[2].initiator_id is None
    inferred = tables.infer_events_json(spark, folder)
    assert inferred.columns == sorted(inferred.columns)
    raw = tables.read_json_lines(spark, folder).collect()
    assert len(raw) == 3 and raw[0].source_file.endswith("part.jsonl")


def test_row_counts_and_history_of_made_up_users(spark):
    regs = registrations(spark, [(1, "2021-05-03", "a"), (1, "2021-05-03", "a"), (2, None, None), (None, None, None), (None, None, None)])
    loads = app_loads(spark, [(1, "2021-05-04"), (4, "2021-05-04")])
    assert {r.stage: r.rows for r in audit.stage_row_counts(regs, loads).collect()} == {"user_registration": 5, "app_loaded": 2, "user_conversions": 3}
    history = audit.user_event_history(regs, loads, 1).collect()
    assert sorted((r.table_name, r.channel) for r in history) == [("app_loaded", None), ("user_registration", "a"), ("user_registration", "a")]
