import datetime as dt

import numpy as np

from paddock.plans import marts

SCORED = "season int, driver_name string, team string, position int, point int"


def _scored(spark, groups):
    """groups: {name: [points...]} as scored finishes in season 2001."""
    rows = [(2001, name, "T", 11 - p, p) for name, pts in groups.items() for p in pts]
    return spark.createDataFrame(rows, SCORED)


def test_threshold_is_strict_and_ranks_use_unrounded_mean(spark):
    groups = {"fifty": [5] * 50, "fifty_one": [5] * 51, "a": [7] * 996 + [8] * 4, "b": [7] * 999 + [8] * 1}
    got = {r.driver_name: (r.total_race, r.avg_point, r.rk) for r in marts.ranking(_scored(spark, groups), "driver_name", 50).collect()}
    # means 7.004 and 7.001 both show 7.0 but rank apart
    assert got == {"a": (1000, 7.0, 1), "b": (1000, 7.0, 2), "fifty_one": (51, 5.0, 3)}


def test_ties_share_rank_and_all_enter_top_k(spark):
    groups = {f"d{i:02d}": [10 - i] * 60 for i in range(9)}
    groups.update({"tie_a": [1] * 60, "tie_b": [1] * 60, "last": [1] * 59 + [0]})
    scored = _scored(spark, groups)
    ranks = {r.driver_name: r.rk for r in marts.ranking(scored, "driver_name", 50).collect()}
    assert ranks["tie_a"] == ranks["tie_b"] == 10 and ranks["last"] == 12
    top = marts.dominant(scored, "driver_name", 50, 10).collect()
    assert len(top) == 11
    assert [r.avg_point for r in top] == sorted((r.avg_point for r in top), reverse=True)


def test_null_name_can_rank_but_never_dominates(spark):
    groups = {None: [10] * 60, "x": [9] * 60}
    scored = _scored(spark, groups)
    assert {r.driver_name for r in marts.ranking(scored, "driver_name", 50).collect()} == {None, "x"}
    assert [r.driver_name for r in marts.dominant(scored, "driver_name", 50, 1).collect()] == []
    assert [r.driver_name for r in marts.dominant_by_season(scored, "driver_name", 50, 2).collect()] == ["x"]


def test_scored_finishes_keep_top_ten_only(spark):
    results = spark.createDataFrame(
        [("r", "d", "t", p) for p in (1, 10, 11, None)], "race_id string, driver_id string, constructor_id string, position int"
    )
    races = spark.createDataFrame([("r", 2001)], "race_id string, season int")
    drivers = spark.createDataFrame([("d", "Ana", "Bo")], "driver_id string, given_name string, family_name string")
    teams = spark.createDataFrame([("t", "Team")], "constructor_id string, constructors_name string")
    got = sorted((r.driver_name, r.position, r.point) for r in marts.scored_finishes(results, races, drivers, teams).collect())
    assert got == [("Bo Ana", 1, 10), ("Bo Ana", 10, 1)]


def test_standings_split_a_mid_season_team_change(spark):
    cols = "season int, driver_name string, driver_nationality string, constructors_name string, points int, position int"
    rr = spark.createDataFrame(
        [(2001, "A", "X", "T1", 10, 1), (2001, "A", "X", "T2", 6, 2), (2001, "A", "X", "T2", None, None)], cols
    )
    got = sorted((r.team, r.total_points, r.wins) for r in marts.driver_standings(rr).collect())
    assert got == [("T1", 10, 1), ("T2", 6, 0)]
    allnull = spark.createDataFrame([(2002, "B", "Y", "T3", None, 3)], cols)
    assert [(r.total_points, r.wins) for r in marts.constructor_standings(allnull).collect()] == [(None, 0)]


def test_unknown_driver_is_dropped_from_race_results(spark):
    res_cols = (
        "race_id string, circuit_id string, constructor_id string, driver_id string, total_time string, grid int, "
        "laps int, car_number int, points int, position int, status string, ingestion_date date"
    )
    d = dt.date(2025, 3, 2)
    results = spark.createDataFrame(
        [("r", "c", "t", "known", None, 1, 50, 7, 25, 1, "Finished", d), ("r", "c", "t", "ghost", None, 2, 50, 8, 18, 2, "Finished", d)],
        res_cols,
    )
    races = spark.createDataFrame([("r", "c", d, "Cup", 1, 2001)], "race_id string, circuit_id string, race_date date, race_name string, round int, season int")
    circuits = spark.createDataFrame([("c", "Land", "Town")], "circuit_id string, circuit_country string, circuit_locality string")
    drivers = spark.createDataFrame([("known", "Ana", "Bo", "X")], "driver_id string, given_name string, family_name string, driver_nationality string")
    teams = spark.createDataFrame([("t", "Team")], "constructor_id string, constructors_name string")
    got = marts.denormalise(results, races, circuits, drivers, teams).collect()
    assert [(r.driver_id, r.driver_name, r.circuit_locality) for r in got] == [("known", "Ana Bo", "Town")]
    assert len(got[0]) == 22


def test_distributed_rank_equals_rank_over_everything(spark):
    import random

    from paddock.operators.ranking import rank_by

    rng = random.Random(7)
    values = [float(rng.randint(0, 30)) for _ in range(400)] + [None] * 5
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, m double")
    got = {r.id: r.rk for r in rank_by(df, "m", partitions=6).collect()}

    def brute(v):
        if v is None:
            return 1 + sum(1 for w in values if w is not None)
        return 1 + sum(1 for w in values if w is not None and w > v)

    assert got == {i: brute(v) for i, v in enumerate(values)}


def test_a_retired_car_with_a_numeric_position_did_not_finish(spark):
    rows = [("Finished", 1, 3), ("+1 Lap", 2, 1), ("Gearbox", 3, 9), ("Engine", None, 4), (None, 4, 4), (None, None, 5)]
    frame = spark.createDataFrame(
        [(2025, "Team", "d", *row) for row in rows], "season int, constructors_name string, driver_id string, status string, position int, grid int"
    )
    team = marts.constructor_reliability(frame).first()
    assert (team.starts, team.classified, team.retirements, team.retirement_rate) == (6, 3, 3, 0.5)
    driver = marts.grid_to_finish(frame).first()
    assert (driver.finishes, driver.best_gained, driver.worst_gained) == (3, 2, -1)


def test_drivers_apart_from_their_cars_equal_the_exact_solution(spark):
    draw = np.random.default_rng(3)
    rows = []
    for season in (None, 2001, 2002, 2003):
        for driver in range(12):
            team = int(draw.integers(5))
            rows += [(season, f"t{team}", f"d{driver}", max(1, driver + 2 * team + int(draw.integers(-3, 4)))) for _ in range(driver + 1)]
    rows += [(2003, "t9", "", 4), (2003, "t9", "retired", None)]
    table = spark.createDataFrame(rows, "season int, constructor_id string, driver_id string, position int")

    placed = [r for r in rows if r[3] is not None]
    drivers, cars = sorted({r[2] for r in placed}), sorted({r[:2] for r in placed}, key=str)
    chosen = np.zeros((len(placed), 1 + len(drivers) + len(cars)))
    for i, (season, team, driver, _) in enumerate(placed):
        chosen[i, [0, 1 + drivers.index(driver), 1 + len(drivers) + cars.index((season, team))]] = 1
    penalty = np.diag([0.0] + [1.0] * (chosen.shape[1] - 1))
    exact = np.linalg.solve(chosen.T @ chosen + penalty, chosen.T @ np.array([r[3] for r in placed], float))

    got = {r.driver_id: r for r in marts.car_adjusted_drivers(table).collect()}
    assert set(got) == set(drivers)
    for i, driver in enumerate(drivers):
        assert got[driver].finishes == sum(r[2] == driver for r in placed)
        assert abs(got[driver].adjusted_position - exact[0] - exact[1 + i]) < 1e-4
    assert marts.car_adjusted_drivers(table.where("position IS NULL")).count() == 0
    same = marts.car_adjusted_drivers(table.where("position = 4")).collect()
    assert {round(r.adjusted_position, 6) for r in same} == {4.0}
