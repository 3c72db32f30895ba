import datetime as dt

from paddock.plans import audits
from tests.test_feeds import pages

CONTROL = (
    "source_system_name string, source_object_type string, source_object_name string, target_object_name string, "
    "file_format string, load_type string, base_url string, relative_url string, incremental_url string, is_first_run boolean"
)


def _control(spark, rows):
    return spark.createDataFrame([("S", "rest", n, n.lower(), "json", lt, "http://h", "/all", inc, first) for n, lt, inc, first in rows], CONTROL)


def test_weekly_windows_put_an_end_instant_in_the_next_window(spark):
    anchor = dt.datetime(2021, 3, 14, 9, 13, tzinfo=dt.timezone.utc)
    races = spark.createDataFrame(
        [(dt.date(2021, 3, 21), "09:13:00Z"), (dt.date(2021, 3, 21), "09:12:59Z"), (dt.date(1950, 5, 13), None), (None, "10:00:00Z")],
        "race_date date, race_time string",
    )
    got = sorted((r.window_start, r.window_end, r.races) for r in audits.weekly_windows(races, anchor).collect())
    week = dt.timedelta(hours=168)
    for start, end, _ in got:
        assert end - start == week
        assert (start.replace(tzinfo=dt.timezone.utc) - anchor) % week == dt.timedelta(0)
    starts = [s.replace(tzinfo=dt.timezone.utc) for s, _, _ in got]
    assert anchor in starts and anchor + week in starts and len(got) == 3


def test_weekly_windows_match_brute_force_on_the_calendar(spark, small):
    from collections import Counter

    from paddock import jobs
    from paddock.plans.state import ArchiveState

    races = ArchiveState(spark, small).table("races").select("race_date", "race_time").collect()
    anchor = jobs.SCHEDULE_ANCHOR
    week = dt.timedelta(hours=168)
    expected = Counter()
    for r in races:
        if r.race_date is None:
            continue
        start = dt.datetime.combine(r.race_date, dt.time(0), tzinfo=dt.timezone.utc)
        text = r.race_time or ""
        clock = text[:-1] if text.endswith("Z") else text
        parts = clock.split(":")
        if len(parts) == 3 and all(p.isdigit() and len(p) == 2 for p in parts):
            h, m, s = map(int, parts)
            if h < 24 and m < 60 and s < 60:
                start += dt.timedelta(hours=h, minutes=m, seconds=s)
        n = (start - anchor) // week
        expected[anchor + n * week] += 1
    got = {
        r.window_start.replace(tzinfo=dt.timezone.utc): r.races
        for r in jobs.weekly_race_windows(spark, small).collect()
    }
    assert got == dict(expected)
