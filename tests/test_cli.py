"""The command line over the sf0.001 tables and over raw files."""

from __future__ import annotations

import os
import tempfile

from onramp.__main__ import _jobs, main


def test_lists_and_runs_jobs(spark, sf0001, capsys):
    assert main(["run", "list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "weekly_conversion_report" in listed and "registrations" not in listed
    assert set(listed) == set(_jobs())
    out = tempfile.mkdtemp(prefix="onramp-cli-") + "/share"
    assert main(["run", "channel_share", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).columns == ["channel", "users", "share"]


def test_splits_raw_files_and_reports_on_them(spark, capsys):
    folder = tempfile.mkdtemp(prefix="onramp-cli-")
    # Made-up delivery file.
    with open(f"{folder}/collector-000.jsonl", "w") as f:
        f.write('{"event":"registered","timestamp":"2024-10-01T10:00:00Z","initiator_id":1,"channel":"invite"}\n')
        f.write('{"event":"app_loaded","timestamp":"2024-10-02T10:00:00Z","initiator_id":1,"device_type":"mobile"}\n')
        f.write("{broken\n")
    out = tempfile.mkdtemp(prefix="onramp-cli-") + "/events"
    assert main(["split-files", folder, out]) == 0
    regs, loads = spark.read.parquet(f"{out}/user_registration"), spark.read.parquet(f"{out}/app_loaded")
    assert [(r.initiator_id, r.channel, str(r.derived_tstamp_day)) for r in regs.collect()] == [(1, "invite", "2024-10-01")]
    assert [(r.initiator_id, r.device_type) for r in loads.collect()] == [(1, "mobile")]
    assert os.path.isdir(f"{out}/user_registration/format=parquet/derived_tstamp_day=2024-10-01")

    report = tempfile.mkdtemp(prefix="onramp-cli-") + "/report"
    assert main(["report", f"{out}/user_registration", f"{out}/app_loaded", report]) == 0
    folder = f"{report}/weekly_summary/format=parquet/registration_week=2024-40"
    assert [tuple(r) for r in spark.read.parquet(folder).collect()] == [(1, 1, 100)]
    assert "Metric: 0.0%" in capsys.readouterr().out
