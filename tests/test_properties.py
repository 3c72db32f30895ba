"""Property: folding any set of legacy files equals applying them one at a
time in date order (NULL keys set aside, repeats once, conflicting files
rejected, later files winning)."""

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paddock.plans import legacy

LAPS = "raceId bigint, driverId bigint, lap int, position int, time string, milliseconds int, file_date date"
DAYS = [dt.date(2025, 3, 2) + dt.timedelta(days=7 * i) for i in range(3)]

row = st.tuples(
    st.sampled_from([1, 2, None]),
    st.sampled_from([10, 11]),
    st.integers(min_value=1, max_value=3),
    st.sampled_from([1, 2, None]),
    st.just("1:30.000"),
    st.sampled_from([90000, 91000, None]),
    st.sampled_from(DAYS),
)


def _one_at_a_time(rows):
    by_file = defaultdict(set)
    for r in rows:
        if None in r[:3]:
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
            state[k] = v[0][:6] + (day.isoformat(),)
    return state


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=14))
def test_fold_equals_file_by_file(spark, rows):
    df = spark.createDataFrame(rows, LAPS)
    got = {tuple(r)[:3]: tuple(r) for r in legacy.laps_state(df).collect()}
    assert got == _one_at_a_time(rows)
