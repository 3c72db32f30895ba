"""Teammate links and retirement curves on small made-up results."""

from collections import defaultdict

import numpy as np

from paddock.plans import careers


def test_links_equal_a_plain_search(spark):
    random = np.random.default_rng(4)
    seats = [(f"d{d}", f"r{r}", f"c{c}") for d, r, c in zip(*(random.integers(0, n, 70) for n in (45, 12, 6)))]
    seats += [(f"chain{i + k}", f"x{i}", "c") for i in range(9) for k in (0, 1)] + [("chain0", "r0", "c0"), ("d0", "r0", "c0"), ("alone", "r99", "c")]
    teams, mates = defaultdict(set), defaultdict(set)
    for driver, *team in seats:
        teams[tuple(team)].add(driver)
    for team in teams.values():
        for driver in team:
            mates[driver] |= team
    want, front, links = {}, {"d0"}, 0
    while front:
        want |= dict.fromkeys(front, links)
        front, links = {mate for driver in front for mate in mates[driver]} - set(want), links + 1
    frame = spark.createDataFrame([*seats, *seats[:5]], "driver_id string, race_id string, constructor_id string")
    got = {row.driver_id: row.links for row in careers.driver_connections(frame, "d0").collect()}
    assert got == {driver: want.get(driver) for driver, *_ in seats} and max(want.values()) >= 9 and got["alone"] is None


def test_finished_cars_leave_without_retiring(spark):
    rows = [(2020, 3, "Engine"), (2020, 3, "+1 Lap"), (2020, 5, " finished"), (2020, 4, "Spun off"), (2020, 9, "Brakes"),
            (2020, None, "Engine"), (2020, 1, " "), (2020, 1, None), (None, 2, "Engine"), (2021, 7, "Finished")]
    found = careers.retirement_curve(spark.createDataFrame(rows, "season int, laps int, status string")).collect()
    got = {(row.season, row.lap): (row.at_risk, row.retired, round(row.running, 9)) for row in found}
    assert got == {
        (2020, 3): (5, 1, 0.8), (2020, 4): (3, 1, round(0.8 * 2 / 3, 9)), (2020, 9): (1, 1, 0.0), (None, 2): (1, 1, 0.0),
    }
