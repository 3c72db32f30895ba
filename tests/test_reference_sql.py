"""Each report against its DuckDB reference statement over the same tables."""

import os
from collections import Counter

import duckdb
import pytest

from paddock import jobs
from paddock.plans import reference_sql

TABLES = (
    "circuit_pages",
    "constructor_pages",
    "driver_pages",
    "race_pages",
    "result_pages",
    "qualifying_pages",
    "lap_times",
    "pit_stops",
    "control_objects",
    "timing_races",
    "timing_drivers",
)
# the full replay has its own test against the folded state
NAMES = [n for n in reference_sql.names() if n != "full_history_load"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference(spark, tables, name):
    folder, con = tables
    df = getattr(jobs, name)(spark, folder)
    if "created_date" in df.columns:
        df = df.drop("created_date")  # the run time is not part of the statement
    got = _bag(df.collect())
    expected = _bag(con.execute(reference_sql.statement(name)).fetchall())
    assert got == expected
