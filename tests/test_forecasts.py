"""The podium forecast on made-up seasons in which the front of the grid usually wins."""

import random

from paddock.plans.forecasts import podium_forecast

ENTRY = "race_id string, driver_id string, constructor_id string, circuit_id string, "


def season(year, seed):
    """Ten races of twelve cars; a car ends near its grid slot."""
    draw, rows = random.Random(seed), []
    for race in range(10):
        order = sorted(range(1, 13), key=lambda slot: slot + draw.gauss(0, 2))
        rows += [(f"{year}_{race}", f"d{slot}", f"c{slot % 6}", "x", year, slot, order.index(slot) + 1) for slot in range(1, 13)]
    return rows


def forecast(spark, rows):
    results = spark.createDataFrame(rows, ENTRY + "season int, grid int, position int")
    qualifying = spark.createDataFrame([(*row[:4], row[5]) for row in rows if row[5] != 12], ENTRY + "position int")
    return {(row.race_id, row.driver_id): row.podium_probability for row in podium_forecast(results, qualifying).collect()}


def test_forecast_beats_the_usual_share_and_ignores_outcomes(spark):
    past, coming = season(2001, 1) + season(2002, 2), season(2003, 3)
    found = forecast(spark, past + coming)
    assert len(found) == len(coming)
    outcome = {(row[0], row[1]): float(row[6] <= 3) for row in coming}
    error = sum((found[key] - outcome[key]) ** 2 for key in outcome)
    assert error < 0.8 * sum((0.25 - hit) ** 2 for hit in outcome.values())
    retired = forecast(spark, past + [(*row[:6], None) for row in coming])
    assert all(abs(retired[key] - found[key]) < 1e-9 for key in found)


def test_first_season_and_seasons_without_podiums(spark):
    assert forecast(spark, season(2001, 1)) == {}
    without = [(*row[:6], None) for row in season(2001, 1)]
    chances = forecast(spark, without + season(2002, 2)).values()
    assert len(chances) == 120 and all(0 <= chance < 0.01 for chance in chances)
