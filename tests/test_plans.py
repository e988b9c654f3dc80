"""Physical plans of the jobs: JVM-only expressions, pushed filters, pruned
columns, one JSON parse per line and no single-task exchange of events."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from onramp.operators.split import event_times, read_events, split_events
from onramp.plans import jobs
from tests.helpers import lines

# Jobs whose plans must hold no Python evaluation and no single-partition exchange.
CORE = [
    "user_conversions_with_channel", "weekly_next_week_summary", "weekly_summary_by_channel", "channel_share",
    "channel_conversion_breakdown", "cohort_lag_matrix", "cohort_retention_any_load", "first_load_device_share",
    "user_activity_summary", "table_quality_profile", "daily_event_volume", "duplicate_registrations",
    "registration_channel_conflicts", "loads_without_registration", "split_lines", "validate_event_lines",
    "distinct_raw_events", "late_arrival_profile", "reconcile_file_line_counts", "retry_file_check",
    "infer_event_schema", "time_to_first_load_quantiles", "weekly_registered_users_approx", "first_events_with_day",
    "weekly_conversion_after_signup", "conversion_by_normalized_channel",
]


def plan_of(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("name", CORE)
def test_no_python_and_no_single_task_exchange_of_events(spark, sf0001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf0001), "simple")
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only a global total over per-task partial aggregates may meet in one task.
            assert "functions=[partial_" in lines[i + 1] or "keys=[], functions=[merge_" in lines[i + 1], lines[i + 1]


def test_user_history_filter_reaches_both_scans(spark, sf0001):
    plan = plan_of(jobs.user_event_history(spark, sf0001, uid=3074457344611986433))
    assert len(re.findall(r"PushedFilters: \[IsNotNull\(initiator_id\), EqualTo\(initiator_id,3074457344611986433\)\]", plan)) == 2


def test_weekly_report_reads_only_needed_columns(spark, sf0001):
    plan = plan_of(jobs.weekly_next_week_summary(spark, sf0001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert "struct<time:timestamp,initiator_id:bigint>" in schemas
    assert all("derived_tstamp_day" not in s and "event" not in s for s in schemas)
    assert "PushedFilters: [IsNotNull(initiator_id), IsNotNull(time)]" in plan


def test_each_line_is_parsed_in_one_projection(spark, sf0001):
    for name in ("split_lines", "distinct_raw_events", "infer_event_schema", "unknown_event_kinds", "validate_event_lines"):
        plan = plan_of(getattr(jobs, name)(spark, sf0001))
        nodes = [block for block in plan.split("\n\n") if "parseJson" in block]
        assert len(nodes) == 1 and ("Project" in nodes[0].splitlines()[0]), name


def test_only_the_named_fields_of_a_line_are_read(spark):
    delivered = lines(spark, ['{"event":"registered","timestamp":"2024-10-07T10:00:00Z","initiator_id":1}'])
    times, split = read_events(delivered, fields=("time",)), split_events(delivered)
    assert times.columns == ["time"] and times.count() == 1
    assert "$.initiator_id" not in plan_of(times, "extended") and "$.timestamp" in plan_of(times, "extended")
    assert "$.campaign" not in plan_of(split, "extended")


def test_event_times_read_no_field_but_the_name_of_other_events(spark):
    delivered = lines(spark, ['{"event":"page_viewed","timestamp":"2024-10-07T10:00:00Z","initiator_id":1}'])
    nodes = plan_of(event_times(delivered)).split("\n\n")
    assert sum("parseJson" in n for n in nodes) == 1
    # The time and the id are read after the node that leaves other events out.
    assert not any("parseJson" in n and ("$.timestamp" in n or "$.initiator_id" in n) for n in nodes)
    assert "$.channel" not in "".join(nodes) and "$.timestamp" in "".join(nodes)


def test_path_search_reads_each_event_once(spark, sf0001):
    # A frame bounded on both sides is read anew for every event, which a very active user makes quadratic.
    plan = plan_of(jobs.activation_paths(spark, sf0001), "simple")
    assert "RangeFrame, unboundedpreceding" in plan and not re.search(r"RangeFrame, -\d", plan)


def test_attribution_parses_the_lines_once(spark, sf0001):
    attributed = jobs.load_attribution(spark, sf0001)
    attributed.collect()
    final = attributed._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("FileScan parquet") == 2


def test_attribution_shuffles_plain_columns_and_days_with_a_start(spark, sf0001):
    plan = plan_of(jobs.load_attribution(spark, sf0001), "simple").splitlines()
    below = [i for i, line in enumerate(plan) if "Window [last(seen" in line]
    search = plan[below[0] : below[0] + 4]
    # What the search needs is derived after the shuffle, and only days that start with a sighting join it.
    assert "Project" in search[2] and "Exchange" in search[3]
    assert any("Filter isnotnull(earlier" in line for line in plan)


def test_activity_summary_does_not_multiply_loads(spark, sf0001):
    assert "Expand" not in plan_of(jobs.user_activity_summary(spark, sf0001), "simple")
