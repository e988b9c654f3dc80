"""Raw line parsing, validation and line audits on made-up tracker lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from onramp.operators import lines as line_ops
from onramp.operators.split import event_times, read_events, split_events
from tests.compare import assert_same_rows
from tests.helpers import lines

ID = 9007199254740993  # 2**53 + 1: a double can't hold it

# Lines made up for the tests, one for each way in which a delivery can be right or wrong.
SAMPLE = [
    f'{{"event":"registered","channel":"newsletter","initiator_id":{ID},"timestamp":"2025-06-30T22:15:00.5Z"}}',
    f'{{"timestamp": 1751321700, "event": "app_loaded", "initiator_id": {ID}, "device_type": "watch"}}',
    '{"event":"app_loaded","timestamp":"2025-06-30T20:45:00-03:30","initiator_id":77,"device_type":"tv"}',
    '{"event":"registered","timestamp":"2025-06-30 22:15:00","initiator_id":"77"}',
    '{"event":"registered","timestamp":"yesterday","initiator_id":77}',
    '{"event":"registered","timestamp":"2025-06-31T08:00:00Z","initiator_id":77}',
    '{"event":"app_lo',
    "",
    " \t ",
    "503 Service Unavailable",
    '{"event":"REGISTERED","timestamp":"2025-07-01T00:00:00Z","initiator_id":77}',
    '{"timestamp":"2025-07-01T00:00:00Z","initiator_id":77}',
    '{"event":["registered"],"initiator_id":77}',
    '["registered"]',
    '{"event":"registered","initiator_id":77}{"event":"registered","initiator_id":78}',
    '{"event":"registered","timestamp":"2025-07-01T00:00:00Z","initiator_id":18446744073709551616}',
    '{"event":"app_loaded","timestamp":"2025-07-01T00:00:00Z","initiator_id":77,"device_type":null,"properties":{"beta":true}}',
    '{"event":"registered","timestamp":"2025-07-01T00:00:00Z","initiator_id":77,"channel":"caf\\u00e9"}',
    '{"event":"registered","initiator_id":77}]',
    '{"event":"registered","initiator_id":77},',
    '\t{"initiator_id":77,"timestamp":"2025-07-01T00:00:00Z","event":"registered"}  ',
]
EXPECTED_STATUS = [
    "ok", "ok", "ok", "bad_id", "bad_time", "bad_time", "not_json", "blank", "blank", "not_json",
    "other_event", "no_event", "no_event", "not_json", "not_json", "bad_id", "ok", "ok",
    "not_json", "not_json", "ok",
]


def utc(*a):
    return dt.datetime(*a)


def test_status_of_every_line(spark):
    got = [r.status for r in line_ops.validate_event_lines(lines(spark, SAMPLE)).orderBy("line_number").collect()]
    assert got == EXPECTED_STATUS


def test_split_keeps_types_and_drops_non_events(spark):
    rows = split_events(lines(spark, SAMPLE), keep=("line_number",)).orderBy("line_number").collect()
    by_line = {r.line_number: r for r in rows}
    assert set(by_line) == {1, 2, 3, 4, 5, 6, 16, 17, 18, 21}
    assert by_line[1].initiator_id == ID and by_line[1].channel == "newsletter" and by_line[1].device_type is None
    assert by_line[2].time == utc(2025, 6, 30, 22, 15) and by_line[2].channel is None and by_line[2].device_type == "watch"
    assert by_line[3].time == utc(2025, 7, 1, 0, 15) and by_line[3].derived_tstamp_day == "2025-07-01"
    assert by_line[4].initiator_id is None and by_line[4].time == utc(2025, 6, 30, 22, 15)
    assert by_line[5].time is None and by_line[5].derived_tstamp_day is None
    assert by_line[6].time is None
    assert by_line[16].initiator_id is None
    assert by_line[17].device_type is None
    assert by_line[18].channel == "café"


def test_quarantine_keeps_text_as_received(spark):
    got = {r.line_number: (r.status, r.line) for r in line_ops.quarantine_bad_lines(lines(spark, SAMPLE)).collect()}
    assert got[7] == ("not_json", SAMPLE[6])
    assert 8 not in got and 11 not in got and 1 not in got
    assert got[4][0] == "bad_id"


def test_unknown_event_kinds(spark):
    rows = {r.event: (r.normalized, r.lines) for r in line_ops.unknown_event_kinds(lines(spark, SAMPLE)).collect()}
    assert rows == {"REGISTERED": ("registered", 1), None: (None, 2)}


def test_infer_event_schema(spark):
    rows = {r.field: (r.json_type, r.lines) for r in line_ops.infer_event_schema(lines(spark, SAMPLE)).collect()}
    assert rows["initiator_id"][0] == "string"  # one quoted id makes the kinds mixed
    assert rows["timestamp"][0] == "string"
    assert rows["properties"] == ("struct", 1)
    assert rows["device_type"][0] == "string"


def test_distinct_raw_events_merges_spellings_of_one_event(spark):
    same = [
        '{"event":"app_loaded","initiator_id":42,"timestamp":"2025-03-09T12:00:00Z"}',
        '{  "timestamp" : "2025-03-09 17:30:00+05:30" ,"initiator_id" : 42, "event" : "app\\u005floaded" }',
        '{"initiator_id":42,"event":"app_loaded","timestamp":1741521600.0}',
    ]
    df = lines(spark, same[:2]).unionByName(lines(spark, same[2:], "raw/test/file-001.jsonl"))
    rows = line_ops.distinct_raw_events(df).collect()
    assert len(rows) == 1 and rows[0].copies == 3 and rows[0].files == 2


def test_retry_check_and_reconcile(spark):
    a = lines(spark, ["x", "y"], "raw/a.jsonl")
    a_retry = lines(spark, ["x", "y"], "raw/a-retry1.jsonl")
    b_retry = lines(spark, ["x", "z"], "raw/b-retry1.jsonl")
    b = lines(spark, ["x", "y"], "raw/b.jsonl")
    c_retry = lines(spark, ["q"], "raw/c-retry1.jsonl")
    all_lines = a.unionByName(a_retry).unionByName(b).unionByName(b_retry).unionByName(c_retry)
    got = {r.retry_file: (r.lines, r.original_present, r.identical) for r in line_ops.retry_file_check(all_lines).collect()}
    assert got == {"raw/a-retry1.jsonl": (2, True, True), "raw/b-retry1.jsonl": (2, True, False), "raw/c-retry1.jsonl": (1, False, False)}
    files = spark.createDataFrame(
        [("raw/a.jsonl", dt.datetime(2024, 1, 1), 2), ("raw/a.jsonl", dt.datetime(2024, 1, 2), 2),
         ("raw/b.jsonl", dt.datetime(2024, 1, 1), 3), ("raw/gone.jsonl", dt.datetime(2024, 1, 1), 4),
         ("raw/c-retry1.jsonl", dt.datetime(2024, 1, 1), None)],
        "source_file string, delivered_at timestamp, declared_lines int",
    )
    status = {r.source_file: (r.notices, r.actual_lines, r.status) for r in line_ops.reconcile_file_line_counts(files, all_lines).collect()}
    assert status["raw/a.jsonl"] == (2, 2, "ok")
    assert status["raw/b.jsonl"] == (1, 2, "mismatch")
    assert status["raw/gone.jsonl"] == (1, 0, "missing")
    assert status["raw/a-retry1.jsonl"] == (0, 2, "unannounced")
    assert status["raw/c-retry1.jsonl"] == (1, 1, "undeclared")


def test_strict_ends_and_repeated_keys(spark):
    # Made-up lines around the edges of the rules.
    texts = {
        '{"event":"registered","event":"app_loaded"}': ("app_loaded", None),
        '{"event":"registered"},"\\u0000"] junk': None,
        '{"event":"registered","timestamp":"2024-10-01T00:00:00Z\\n"}': ("registered", None),
        '{"event":"registered","timestamp":253402300800}': ("registered", 253402300800),
    }
    for text, want in texts.items():
        rows = read_events(lines(spark, [text])).select("event", F.unix_seconds("time").alias("s")).collect()
        assert [tuple(r) for r in rows] == ([want] if want else []), text


def test_day_of_the_last_microsecond(spark):
    from onramp.functions import day_label

    last = spark.sql("SELECT timestamp'9999-12-31 23:59:59.999999' AS t, timestamp'1969-12-31 23:59:59.999999' AS u")
    assert tuple(last.select(day_label("t"), day_label("u")).first()) == ("9999-12-31", "1969-12-31")


def test_event_times_are_those_of_the_split_rows(spark):
    unkept = '{"event":"page_viewed","timestamp":"2025-07-01T00:00:00Z","initiator_id":77}'  # made up, too
    delivered = lines(spark, [*SAMPLE, unkept])
    expected = split_events(delivered).select("table_name", "time", "initiator_id")
    got = event_times(delivered)
    assert got.columns == expected.columns
    assert_same_rows(got.collect(), expected.collect())
