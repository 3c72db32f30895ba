import datetime as dt
import math
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from paddock.plans import legacy


D1, D2, D3 = dt.date(2025, 3, 2), dt.date(2025, 3, 9), dt.date(2025, 3, 16)
LAPS = "raceId bigint, driverId bigint, lap int, position int, time string, milliseconds int, file_date date"
STOPS = "raceId bigint, driverId bigint, stop int, lap int, time string, duration string, milliseconds int, file_date date"


def laps_fixture(spark):
    rows = [
        (None, None, None, None, "time", None, D1),  # a header line read as data
        (1, 10, 1, 2, "1:30.000", 90000, D1),
        (1, 10, 1, 2, "1:30.000", 90000, D1),  # exact repeat
        (1, 10, 2, 1, "1:29.000", 89000, D1),
        (1, 11, 1, 1, "1:29.500", 89500, D1),
        (1, 11, 2, None, None, None, D1),
        (1, 10, 3, 1, "1:28.000", 88000, D2),
        (1, 11, 3, 2, "1:28.000", 88000, D2),
        (1, 10, 1, 2, "1:31.000", 91000, D2),  # resend with a change
        (2, 10, 1, 1, "1:40.000", 100000, D3),
        (2, 10, 1, 1, "1:41.000", 101000, D3),  # conflicting rows reject the whole file
        (2, 11, 1, 2, "1:42.000", 102000, D3),
    ]
    return spark.createDataFrame(rows, LAPS)


def _expected_state(rows):
    by_file = defaultdict(set)
    for r in rows:
        if r[0] is None or r[1] is None or r[2] is None:
            continue
        by_file[r[6]].add(r)
    state = {}
    for day in sorted(by_file):
        keys = defaultdict(list)
        for r in by_file[day]:
            keys[r[:3]].append(r)
        if any(len(v) > 1 for v in keys.values()):
            continue
        for k, v in keys.items():
            state[k] = v[0][:6] + (str(day),)
    return state


def test_stored_state_matches_one_file_at_a_time(spark):
    df = laps_fixture(spark)
    got = {tuple(r)[:3]: tuple(r) for r in legacy.laps_state(df).collect()}
    assert got == _expected_state([tuple(r) for r in df.collect()])


def test_lap_analysis_against_brute_force(spark):
    laps = legacy.laps_state(laps_fixture(spark))
    rows = [r.asDict() for r in laps.collect()]
    fastest = sorted((r.driver_id, r.lap) for r in legacy.fastest_laps(laps).collect())
    best = min(r["milliseconds"] for r in rows if r["milliseconds"] is not None)
    assert fastest == sorted((r["driver_id"], r["lap"]) for r in rows if r["milliseconds"] == best)
    gaps = {(r.driver_id, r.lap): (r.elapsed_ms, r.gap_ms) for r in legacy.gap_to_leader(laps).collect()}
    assert gaps[(10, 1)] == (91000, 1500) and gaps[(11, 1)] == (89500, 0)
    assert gaps[(11, 2)] == (None, None) and gaps[(10, 3)] == (268000, 0)
    chart = {r.lap: list(r.running_order) for r in legacy.lap_charts(laps).collect()}
    assert chart == {1: [11, 10], 2: [10, 11], 3: [10, 11]}
    changes = {r.driver_id: (r.start_position, r.end_position, r.gained) for r in legacy.position_changes(laps).collect()}
    assert changes == {10: (2, 1, 1), 11: (1, 2, -1)}


def test_stints_against_brute_force(spark):
    lap_rows = [(7, 1, lap, None, None, 60000 + lap, D1) for lap in range(1, 21)]
    stop_rows = [(7, 1, 1, 5, None, None, 1, D1), (7, 1, 2, 5, None, None, 1, D1), (7, 1, 3, 12, None, None, 1, D1), (7, 1, 4, 20, None, None, 1, D1), (7, 1, 5, 25, None, None, 1, D1)]
    laps = legacy.laps_state(spark.createDataFrame(lap_rows, LAPS))
    stops = legacy.stops_state(spark.createDataFrame(stop_rows, STOPS))
    got = [(r.stint, r.first_lap, r.last_lap, r.laps) for r in legacy.stints(laps, stops).orderBy("stint").collect()]
    assert got == [(1, 1, 5, 5), (2, 6, 12, 7), (3, 13, 20, 8)]


def test_gaps_need_one_shuffle(spark):
    plan = legacy.gap_to_leader(legacy.laps_state(laps_fixture(spark)))._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"Exchange hashpartitioning\((\w+)#\d+L?, \d+\), REPARTITION", plan)) == {"race_id"}
    assert "SortMergeJoin" not in plan and "ENSURE_REQUIREMENTS" not in plan.split("BroadcastExchange")[0]
