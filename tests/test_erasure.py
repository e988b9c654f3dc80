"""Erasure of users from stored tables and raw lines, on made-up rows."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest

from onramp.operators.audit import tagged_union
from onramp.plans import erasure
from onramp.sources.schemas import EVENT_LINES
from onramp.sources.tables import read_table
from onramp.sources.writers import write_event_tables
from tests.helpers import app_loads, lines, registrations

REGS = [(123, "2024-10-02", "invite"), (123, "2024-10-02", "invite"), (55, "2024-10-03", None), (7, None, None), (None, "2024-10-03", None)]
LOADS = [(123, "2024-10-02"), (55, "2024-10-02"), (123, "2024-10-04"), (7, "2024-10-05")]
LINES = [
    '{"event":"board_opened","initiator_id":"123"}',  # quoted, other kind
    '{"event":"app_loaded","initiator_id":123,"note":"see 7 and 123',  # cut short, names two
    '{"event":"app_loaded","initiator_id":1234}',
    '{"event":"app_loaded","initiator_id":0123}',
    "id7x",
    "",
]


@pytest.fixture
def store(spark):
    root = tempfile.mkdtemp(prefix="onramp-erase-")
    write_event_tables(tagged_union(registrations(spark, REGS), app_loads(spark, LOADS)), f"{root}/tables")
    lines(spark, LINES).write.parquet(f"{root}/tables/event_lines")
    return f"{root}/tables", f"{root}/work"


def ids(spark, *listed):
    return spark.createDataFrame([(i,) for i in listed], "initiator_id long")


def receipts(frame):
    return {r.initiator_id: tuple(r)[1:] for r in frame.collect()}


def test_no_file_keeps_an_erased_line(spark, store):
    root, work = store
    erasure.erase_users(spark, ids(spark, 123), root, work).collect()
    kept = [spark.read.parquet(str(f)) for f in Path(root).parent.rglob("*.parquet") if "line" in spark.read.parquet(str(f)).columns]
    assert kept and all(f.where("line like '%:123,%' or line like '%\"123\"%'").isEmpty() for f in kept)
