"""Slow periods, undercuts and summaries of pace on small races, against plain searches."""

import itertools

import numpy as np

from paddock.operators.staging import written
from paddock.plans import timing

LAPS = "race_id long, driver_id long, lap int, position int, milliseconds int"


def cut_cost(times, starts):
    parts = np.split(np.array(times, float), starts[1:])
    return sum(((part - part.mean()) ** 2).sum() + timing.PHASE_COST for part in parts)


def test_phases_cost_as_little_as_the_best_of_all_cuts():
    random = np.random.default_rng(1)
    for _ in range(60):
        laps = int(random.integers(1, 11))
        times = 90_000 + random.integers(0, 2, laps) * random.integers(0, 6000) + random.integers(-900, 900, laps)
        cuts = itertools.chain.from_iterable(itertools.combinations(range(1, laps), k) for k in range(laps))
        best = min(cut_cost(times, [0, *cut]) for cut in cuts)
        found = timing.best_phases(times.astype(float))
        assert abs(cut_cost(times, found) - best) < 1e-3 and found == timing.best_phases(times + 1e6)


def test_races_cut_together_have_their_own_phases():
    random = np.random.default_rng(3)
    times = 90_000.0 + random.integers(0, 2, (200, 30)).cumsum(axis=1) % 4 * 3000 + random.integers(-900, 900, (200, 30))
    assert timing.phases_of_races(times) == [timing.best_phases(race) for race in times]


def test_slow_periods_are_those_of_the_whole_field(spark):
    rows = []
    for lap in range(1, 41):
        slow = 20_000 if 11 <= lap <= 15 else 0
        rows += [(1, car, lap, car, 90_000 + car * 100 + slow) for car in (1, 2, 3)]
    rows[60:63] = [(1, 1, 21, 1, 190_000), (1, 2, 21, 2, None), (1, 4, 21, 3, 90_000)]  # one slow car, one without a time
    rows += [(1, 3, 21, 4, 90_200), (2, 1, 1, 1, 90_000), (3, 1, 1, 1, None)]
    found = timing.slow_periods(spark.createDataFrame(rows, LAPS)).collect()
    assert [tuple(row) for row in found] == [(1, 11, 15, 110_200.0)]


def test_undercut_cases(spark):
    order = {1: [1, 2, 3], 2: [1, 2, 3], 3: [1, 3, 2], 4: [3, 1, 2], 5: [3, 2, 1], 6: [2, 3, 1]}
    laps = [(1, car, lap, place, 90_000) for lap, cars in order.items() for place, car in enumerate(cars, 1)]
    stops = [(1, 2, 1, 2), (1, 1, 1, 4), (1, 1, 2, 6), (1, 3, 1, 6), (1, 3, 2, None), (1, 2, 2, 9), (2, 5, 1, 3)]
    found = timing.undercuts(
        spark.createDataFrame(laps, LAPS), spark.createDataFrame(stops, "race_id long, driver_id long, stop int, lap int")
    )
    got = {(row.race_id, row.driver_id, row.stop): (row.rival_id, row.rival_lap, row.won) for row in found.collect()}
    assert got == {
        (1, 2, 1): (1, 4, False),  # behind car 1 on lap 1, still behind when it stops on lap 4
        (1, 1, 1): (None, None, None),  # led on lap 3
        (1, 1, 2): (2, 9, None),  # nobody is placed on lap 9
        (1, 3, 1): (None, None, None),
        (1, 3, 2): (None, None, None),
        (1, 2, 2): (None, None, None),
        (2, 5, 1): (None, None, None),
    }


def test_quantiles_from_summaries_stay_within_the_rank_error(spark):
    random = np.random.default_rng(2)
    times = {race: random.integers(80_000, 80_000 + 5_000 * race, size) for race, size in ((1, 1), (2, 40), (3, 30_000), (4, 9_000))}
    rows = [(race, 1, lap, 1, int(ms)) for race, values in times.items() for lap, ms in enumerate(values)]
    summaries = timing.pace_summaries(spark.createDataFrame(rows, LAPS))
    sets = {"a": [1], "b": [1, 2], "c": [2, 3, 4]}
    members = spark.createDataFrame([(name, race) for name, races in sets.items() for race in races], "name string, race_id long")
    for row in timing.pace_quantiles(members.join(summaries, "race_id"), ["name"]).collect():
        values = np.sort(np.concatenate([times[race] for race in sets[row["name"]]]))
        assert (row.n, row.races) == (len(values), len(sets[row["name"]]))
        for found, share in ((row.p50_ms, 0.5), (row.p90_ms, 0.9)):
            first, last = np.searchsorted(values, found) + 1, np.searchsorted(values, found, "right")
            wanted, room = np.ceil(share * len(values)), 0.01 * len(values) + 1
            assert found in values and first - room <= wanted <= last + room


def test_undercuts_compare_only_laps_near_stops(spark, monkeypatch):
    """Of 50 laps of ten cars, one car's lap before its stop and the lap of the stop go on."""
    kept = []

    def counted(rows, purpose):
        kept.append(rows.count())
        return written(rows, purpose)

    monkeypatch.setattr(timing, "written", counted)
    laps = [(1, car, lap, car, 90_000) for lap in range(1, 51) for car in range(1, 11)]
    stops = spark.createDataFrame([(1, 4, 1, 20)], "race_id long, driver_id long, stop int, lap int")
    found = timing.undercuts(spark.createDataFrame(laps, LAPS), stops).collect()
    assert [(row.rival_id, row.rival_lap, row.won) for row in found] == [(3, None, None)] and kept == [11]
