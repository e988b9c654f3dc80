"""Every job that has a DuckDB SQL statement of its result beside its code
is compared with it over the sf0.01 tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from onramp.plans import jobs
from tests.compare import assert_same_rows

ROOT = Path(__file__).resolve().parents[1] / "onramp"
SQL_FILES = sorted([*ROOT.joinpath("operators").glob("*.sql"), *ROOT.joinpath("plans").glob("*.sql")])
TABLES = ("user_registration", "app_loaded", "event_lines", "event_files")


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda p: p.stem)
def test_job_matches_sql(spark, sf001, duck, sql_file):
    job = getattr(jobs, sql_file.stem)
    actual = job(spark, sf001).collect()
    expected = duck.execute(sql_file.read_text()).fetchall()
    assert_same_rows(actual, expected, sql_file.stem)
