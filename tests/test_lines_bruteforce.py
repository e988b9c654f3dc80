"""The line rules, re-implemented plainly in Python, against the Spark
operators over every delivered line of the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import json
import re

from onramp.operators.lines import validate_event_lines
from onramp.operators.split import split_events
from onramp.plans import jobs
from tests.compare import assert_same_rows

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$", re.ASCII)
KEPT = ("registered", "app_loaded")


def _reject_constant(name):
    raise ValueError(name)


def parse_object(line):
    try:
        value = json.loads(line, parse_constant=_reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def read_time(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, (int, float)):
        return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=value)
    if not isinstance(value, str) or not ISO.match(value):
        return None
    text = value.replace(" ", "T")
    if not re.search(r"(Z|[+-]\d{2}:\d{2})$", text):
        text += "Z"
    head, _, rest = text.partition(".")
    if rest:
        digits = re.match(r"\d+", rest).group(0)
        text = f"{head}.{digits[:6].ljust(6, '0')}{rest[len(digits):]}"
    try:
        parsed = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)


def read_id(value):
    ok = isinstance(value, int) and not isinstance(value, bool) and -(2**63) <= value < 2**63
    return value if ok else None


def string(obj, name):
    value = obj.get(name)
    return value if isinstance(value, str) else None


def status(line):
    if line.strip(" \t\n\r\x0b\x0c") == "":
        return "blank"
    obj = parse_object(line)
    if obj is None:
        return "not_json"
    event = string(obj, "event")
    if event is None:
        return "no_event"
    if event not in KEPT:
        return "other_event"
    if read_id(obj.get("initiator_id")) is None:
        return "bad_id"
    if read_time(obj.get("timestamp")) is None:
        return "bad_time"
    return "ok"


def split_row(obj):
    event = string(obj, "event")
    time = read_time(obj.get("timestamp"))
    reg = event == "registered"
    return (
        "user_registration" if reg else "app_loaded",
        event,
        time,
        read_id(obj.get("initiator_id")),
        string(obj, "channel") if reg else None,
        None if reg else string(obj, "device_type"),
        time.date().isoformat() if time else None,
    )


def test_statuses_and_split_match_plain_python(spark, sf001):
    lines = jobs.event_lines(spark, sf001)
    rows = lines.collect()
    expected_status = [(r.source_file, r.line_number, status(r.line)) for r in rows]
    assert_same_rows(validate_event_lines(lines).collect(), expected_status, "status")
    objects = [parse_object(r.line) for r in rows]
    expected_split = [split_row(o) for o in objects if o is not None and string(o, "event") in KEPT]
    assert_same_rows(split_events(lines).collect(), expected_split, "split")


# Made-up tricky lines: nesting, escapes, number forms, white space and strings holding JSON syntax.
TRICKY = [
    "{}",
    '{"event":null,"initiator_id":1,"timestamp":"2024-01-01T00:00:00Z"}',
    '{"event":"registered","initiator_id":-0,"timestamp":"2024-01-01T00:00:00Z"}',
    '{"event":"registered","initiator_id":1E5,"timestamp":"2024-01-01T00:00:00Z"}',
    '{"event":"registered","initiator_id":9223372036854775807,"timestamp":"2024-01-01T00:00:00Z"}',
    '{"event":"registered","initiator_id":9223372036854775808,"timestamp":"2024-01-01T00:00:00Z"}',
    '{"event":"registered","initiator_id":-9223372036854775808,"timestamp":"2024-01-01T00:00:00Z"}',
    '{"event":"app_loaded","initiator_id":2,"timestamp":"2024-10-20T10:47:56.123456789Z"}',
    '{"event":"app_loaded","initiator_id":2,"timestamp":"2024-10-20t10:47:56Z"}',
    '{"event":"app_loaded","initiator_id":2,"timestamp":"2024-10-20T10:47:56z"}',
    '{"event":"app_loaded","initiator_id":2,"timestamp":"2024-10-20T10:47:56+14:00"}',
    '{"event":"app_loaded","initiator_id":2,"timestamp":"2024-10-20"}',
    '{"event":"app_loaded","initiator_id":2,"timestamp":true}',
    '{"event":"app_loaded","initiator_id":2,"timestamp":-86400}',
    '{"event":"app_loaded","initiator_id":2,"timestamp":1.7e9}',
    '\t{"event":"app_loaded",\r\n"initiator_id":2,"timestamp":"2024-01-01 00:00:00"}\r',
    '{"event":"app_loaded","initiator_id":2,"timestamp":"2024-01-01T00:00:00Z","device_type":"{\\"x\\": [1, 2]}"}',
    '{"event":"registered","initiator_id":3,"timestamp":"2024-01-01T00:00:00Z","channel":"\\ud83d\\ude00 emoji"}',
    '{"event":"registered","initiator_id":3,"timestamp":"2024-01-01T00:00:00Z","channel":"caf\\u00e9 \\"q\\" \\\\ /"}',
    '{"event":"registered","initiator_id":3,"timestamp":"2024-01-01T00:00:00Z","nested":{"a":{"b":[{"c":null}]}}}',
    '{"event":"registered","initiator_id":3,"timestamp":"2024-01-01T00:00:00Z","channel":["invite"]}',
    '{"évent":"registered","initiator_id":3,"timestamp":"2024-01-01T00:00:00Z"}',
    '{"event":"registered" "initiator_id":3}',
    '{"event":"registered",}',
    "{'event':'registered'}",
    '{"event":"registered","initiator_id":3,"timestamp":"2024-01-01T00:00:00Z"}]',
    '[]',
    'null',
    '"{\\"event\\":\\"registered\\"}"',
]


def test_tricky_lines_match_plain_python(spark):
    from tests.helpers import lines as make_lines

    df = make_lines(spark, TRICKY)
    expected_status = [("raw/test/file-000.jsonl", i + 1, status(t)) for i, t in enumerate(TRICKY)]
    assert_same_rows(validate_event_lines(df).collect(), expected_status, "status")
    objects = [parse_object(t) for t in TRICKY]
    expected_split = [split_row(o) for o in objects if o is not None and string(o, "event") in KEPT]
    assert_same_rows(split_events(df).collect(), expected_split, "split")
