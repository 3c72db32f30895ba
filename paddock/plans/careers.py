"""What race_results tells about careers and reliability: links between drivers, and how long cars keep running."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.staging import written

FINISHED = r"(?i)^\s*(finished|\+)"


def retirement_curve(race_results: DataFrame) -> DataFrame:
    """The estimated share of cars still running after each lap, by season.

    Races differ in length, so a car that finished says nothing about later
    laps: it leaves the cars at risk without counting as retired. Each lap with
    retirements multiplies the share by the part of the cars at risk that went
    on. Cars without laps or status are left out.
    """
    cars = race_results.where(F.col("laps").isNotNull() & F.col("status").rlike(r"\S"))
    per_lap = cars.groupBy("season", F.col("laps").alias("lap")).agg(
        F.count("*").alias("cars"), F.count_if(~F.col("status").rlike(FINISHED)).alias("retired")
    )
    season = Window.partitionBy("season").orderBy("lap")
    at_risk = F.sum("cars").over(season.rowsBetween(0, Window.unboundedFollowing))
    curve = per_lap.withColumn("at_risk", at_risk).withColumn("going_on", 1 - F.col("retired") / F.col("at_risk"))
    running = F.product("going_on").over(season.rowsBetween(Window.unboundedPreceding, 0))
    return curve.withColumn("running", running).where("retired > 0").select("season", "lap", "at_risk", "retired", "running")


def driver_connections(race_results: DataFrame, start: str | None) -> DataFrame:
    """The fewest steps from teammate to teammate between ``start`` and every driver, NULL if no chain leads there.

    Teammates drove for the same constructor in the same race. Each round goes
    from the drivers reached last to the cars of their teams, and from there to
    drivers not reached before, so teammates are never paired with each other
    and every seat is used once.
    """
    team = F.struct("race_id", "constructor_id")
    seats = race_results.where("race_id is not null and constructor_id is not null and driver_id is not null")
    seats = written(seats.select("driver_id", F.xxhash64(team).alias("hash"), team.alias("team")).distinct(), "seats")
    seats = seats.hint("merge")  # the file is far smaller than its rows: not to be sent to every machine
    drivers = race_results.select("driver_id").distinct()
    reached = newest = written(drivers.where(F.col("driver_id") == F.lit(start)).withColumn("links", F.lit(0)), "reached")
    links = 0
    while not newest.isEmpty():
        links += 1
        teams = seats.join(newest, "driver_id", "left_semi").select("hash", "team").distinct()
        met = seats.join(teams, ["hash", "team"], "left_semi").select("driver_id").distinct()
        newest = written(met.join(reached, "driver_id", "left_anti").withColumn("links", F.lit(links)), "reached")
        reached = reached.union(newest)
    return drivers.join(reached, "driver_id", "left")
