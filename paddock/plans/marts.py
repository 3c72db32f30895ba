"""Presentation marts: race results, scored finishes, standings, rankings
and the summaries built on them. All are DataFrame -> DataFrame functions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import date_parts, full_name, lap_time_ms, position_score, race_key
from paddock.operators.columns import temp_view
from paddock.operators.ranking import count_and_mean, having_count, rank_by, top_k_with_ties
from paddock.operators.staging import written

RACE_RESULTS_COLUMNS = (
    "season",
    "round",
    "race_name",
    "race_date",
    "circuit_country",
    "circuit_locality",
    "driver_name",
    "driver_nationality",
    "car_number",
    "constructors_name",
    "grid",
    "laps",
    "total_time",
    "points",
    "position",
    "status",
    "race_id",
    "constructor_id",
    "driver_id",
    "circuit_id",
    "ingestion_date",
    "created_date",
)
RACE_RESULTS_KEYS = ("race_id", "driver_id", "constructor_id", "circuit_id")


def denormalise(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    same_batch: bool = False,
    created: Column | None = None,
) -> DataFrame:
    """Results with race, circuit, driver and constructor details (22 columns).

    Inner joins: a result without a matching race, race circuit, driver or
    constructor is dropped. ``circuit_id`` stays the result's own; the
    location comes from the race's circuit. With ``same_batch`` each result
    joins the dimension rows of its own ``ingestion_date`` (several batches
    folded at once).
    """
    d = ["ingestion_date"] if same_batch else []
    race = races.select(
        "race_id",
        F.col("circuit_id").alias("race_circuit_id"),
        "race_date",
        "race_name",
        "round",
        "season",
        *d,
    )
    circuit = circuits.select(
        F.col("circuit_id").alias("race_circuit_id"), "circuit_country", "circuit_locality", *d
    )
    driver = drivers.select(
        "driver_id", full_name("given_name", "family_name").alias("driver_name"), "driver_nationality", *d
    )
    constructor = constructors.select("constructor_id", "constructors_name", *d)
    facts = results.select(
        "race_id",
        "circuit_id",
        "constructor_id",
        "driver_id",
        "total_time",
        "grid",
        "laps",
        "car_number",
        "points",
        "position",
        "status",
        "ingestion_date",
    )
    joined = (
        facts.join(race, ["race_id", *d])
        .join(circuit, ["race_circuit_id", *d])
        .join(driver, ["driver_id", *d])
        .join(constructor, ["constructor_id", *d])
    )
    created = created if created is not None else F.current_timestamp()
    return joined.withColumn("created_date", created).select(*RACE_RESULTS_COLUMNS)


def scored_finishes(results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Every top-ten finish scored ``11 - position``, official points ignored.

    Columns: season, driver_name (family name first), team, position, point.
    The position filter runs before the joins; identical rows are kept.
    """
    top = results.filter(F.col("position").isNotNull() & (F.col("position") <= 10)).select(
        "race_id", "driver_id", "constructor_id", "position"
    )
    return (
        top.join(races.select("race_id", "season"), "race_id")
        .join(
            drivers.select("driver_id", full_name("family_name", "given_name").alias("driver_name")),
            "driver_id",
        )
        .join(constructors.select("constructor_id", F.col("constructors_name").alias("team")), "constructor_id")
        .select("season", "driver_name", "team", "position", position_score("position").alias("point"))
    )


def touched_seasons(race_results: DataFrame, date: dt.date) -> DataFrame:
    """Seasons of the rows a batch wrote (a NULL season is one value)."""
    return race_results.filter(F.col("ingestion_date") == F.lit(date)).select("season").distinct()


DRIVER_GROUP = ("season", "driver_name", "driver_nationality", "constructors_name")
CONSTRUCTOR_GROUP = ("season", "constructors_name")


def standings(race_results: DataFrame, group: Sequence[str]) -> DataFrame:
    """Points (NULL if all NULL) and wins (position 1) per season group.

    Output names follow the standings tables: race_year for season and team
    for constructors_name. NULLs in the group columns form their own groups.
    """
    agg = race_results.groupBy(*group).agg(
        F.sum("points").cast("long").alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )
    renamed = agg.withColumnRenamed("season", "race_year").withColumnRenamed("constructors_name", "team")
    names = [{"season": "race_year", "constructors_name": "team"}.get(c, c) for c in group]
    return renamed.select(*names, "total_points", "wins")


def driver_standings(race_results: DataFrame) -> DataFrame:
    return standings(race_results, DRIVER_GROUP)


def constructor_standings(race_results: DataFrame) -> DataFrame:
    return standings(race_results, CONSTRUCTOR_GROUP)


def standings_order(df: DataFrame) -> DataFrame:
    """Season, points and wins, all descending."""
    return df.orderBy(F.col("race_year").desc(), F.col("total_points").desc(), F.col("wins").desc())


def ranking(scored: DataFrame, by: str, more_than: int) -> DataFrame:
    """Groups with more than ``more_than`` scored finishes, ranked by their
    unrounded mean score (ties share a rank, then a gap). Columns: by,
    total_race, avg_point (rounded half-up to 2 places), rk."""
    groups = having_count(count_and_mean(scored, [by], "point"), "total_race", more_than)
    return rank_by(groups, "_mean").select(by, "total_race", "avg_point", "rk")


def _members(scored: DataFrame, by: str, more_than: int, k: int) -> DataFrame:
    ranked = having_count(count_and_mean(scored, [by], "point"), "total_race", more_than)
    return top_k_with_ties(ranked, "_mean", k).filter(F.col(by).isNotNull())


def dominant(scored: DataFrame, by: str, more_than: int, k: int = 10) -> DataFrame:
    """All-time summary of the top-k groups by mean score, best first.

    The members' all-time count and mean are the ranking's own figures, so
    they are taken from it rather than aggregated a second time.
    """
    return _members(scored, by, more_than, k).select(by, "total_race", "avg_point").orderBy(
        F.col("avg_point").desc()
    )


def dominant_by_season(scored: DataFrame, by: str, more_than: int, k: int = 10) -> DataFrame:
    """Per season: scored finishes and mean score of each top-k group."""
    members = _members(scored, by, more_than, k).select(by)
    picked = scored.join(members, by, "left_semi")
    return count_and_mean(picked, ["season", by], "point").select("season", by, "total_race", "avg_point")


def race_winners(race_results: DataFrame) -> DataFrame:
    """Every race_results row in first place."""
    return race_results.filter(F.col("position") == 1).select(
        "season",
        "round",
        "race_id",
        "race_name",
        "race_date",
        "circuit_locality",
        "driver_id",
        "driver_name",
        "constructors_name",
        "total_time",
        "points",
    )


def driver_career_summary(race_results: DataFrame) -> DataFrame:
    """Per driver id: starts, wins, podiums, points, first and last season, teams."""
    pos = F.col("position")
    return race_results.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_if(pos == 1).alias("wins"),
        F.count_if(pos.between(1, 3)).alias("podiums"),
        F.sum("points").cast("long").alias("points"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count_distinct("constructors_name").alias("teams"),
    )


def reached_the_finish() -> Column:
    """Whether a car was running at the end, by its status: finished, or some
    laps down. A retired car can carry a number as its position, so the position
    decides only where there is no status."""
    return F.coalesce(F.col("status").rlike(r"^(Finished|Lapped|\+[0-9]+ Lap)"), F.col("position").isNotNull())


def grid_to_finish(race_results: DataFrame) -> DataFrame:
    """Per season and driver id: finishes with a grid slot, and the mean, best
    and worst places gained from grid to finish (grid 0, a pit-lane start, and
    retirements are left out)."""
    rows = race_results.filter(
        reached_the_finish() & F.col("position").isNotNull() & F.col("grid").isNotNull() & (F.col("grid") > 0)
    ).withColumn("_gain", F.col("grid") - F.col("position"))
    return rows.groupBy("season", "driver_id").agg(
        F.count(F.lit(1)).alias("finishes"),
        F.avg("_gain").alias("mean_gained"),
        F.max("_gain").alias("best_gained"),
        F.min("_gain").alias("worst_gained"),
    )


def pole_positions(qualifying: DataFrame) -> DataFrame:
    """The qualifier in first position of every race, with the best of its
    session times in milliseconds (NULL when no time parses)."""
    best = F.least(lap_time_ms("q1"), lap_time_ms("q2"), lap_time_ms("q3"))
    return qualifying.filter(F.col("position") == 1).select(
        "race_id", "driver_id", "constructor_id", best.alias("best_ms")
    )


def championship_progression(race_results: DataFrame) -> DataFrame:
    """Per season, driver id and round the driver raced: points scored that
    round (all of the driver's cars), and points and wins accumulated over
    the season up to and including it. One running window per driver and
    season; no driver is paired with rounds it did not race."""
    per_round = race_results.groupBy("season", "driver_id", "round").agg(
        F.sum("points").cast("long").alias("round_points"),
        F.count_if(F.col("position") == 1).alias("round_wins"),
    )
    so_far = Window.partitionBy("season", "driver_id").orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
    return per_round.select(
        "season",
        "driver_id",
        "round",
        "round_points",
        F.sum("round_points").over(so_far).alias("points_to_date"),
        F.sum("round_wins").over(so_far).alias("wins_to_date"),
    )


def constructor_reliability(race_results: DataFrame) -> DataFrame:
    """Per season and team: starts, finishes, retirements and the retirement rate."""
    agg = race_results.groupBy("season", "constructors_name").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_if(reached_the_finish()).alias("classified"),
    )
    return agg.select(
        "season",
        F.col("constructors_name").alias("team"),
        "starts",
        "classified",
        (F.col("starts") - F.col("classified")).alias("retirements"),
        ((F.col("starts") - F.col("classified")) / F.col("starts")).alias("retirement_rate"),
    )


RACES_BY_MONTH = """
SELECT held.year, held.month, count(DISTINCT race_id) AS races, count(DISTINCT circuit_country) AS countries, count(*) AS starts
FROM raced_entries
WHERE held.year IS NOT NULL
GROUP BY held.year, held.month
"""


def races_by_month(race_results: DataFrame) -> DataFrame:
    """Races held, countries visited and cars started per calendar month.

    The entries stay in the session as the view ``raced_entries``, for further
    questions in SQL. Races without a date are left out of the report.
    """
    entries = race_results.withColumn("held", date_parts("race_date"))
    return temp_view(entries, "raced_entries").sparkSession.sql(RACES_BY_MONTH)


def qualifying_to_race(qualifying: DataFrame, results: DataFrame) -> DataFrame:
    """Per race entry present in both tables (matched on the four ids):
    qualifying position, grid slot, finishing position and places gained
    from qualifying to the finish."""
    q = qualifying.select(*RACE_RESULTS_KEYS, F.col("position").alias("qualifying_position"))
    r = results.select(*RACE_RESULTS_KEYS, "grid", F.col("position").alias("finish_position"))
    return q.join(r, list(RACE_RESULTS_KEYS)).withColumn(
        "places_gained", F.col("qualifying_position") - F.col("finish_position")
    )


def standings_by_round(race_results: DataFrame) -> DataFrame:
    """Every driver's championship position after every round of a season.

    A driver who missed a round keeps the points and wins of the rounds before
    it. Equal points are decided by wins; full ties share a position. The result
    has a row for each driver and round of a season, so it grows with the
    calendar. Rows without a season or round are left out.
    """
    rows = race_results.where("season IS NOT NULL AND round IS NOT NULL")
    scored = rows.groupBy("season", "driver_id", "round").agg(
        F.sum("points").alias("scored"), F.count_if(F.col("position") == 1).alias("won")
    )
    scored = written(scored, "scored")  # needed three times
    drivers, rounds = scored.select("season", "driver_id").distinct(), scored.select("season", "round").distinct()
    so_far = Window.partitionBy("season", "driver_id").orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
    # the file is far smaller than its rows, so the planner is told not to send them to every machine
    table = drivers.join(rounds, "season").join(scored.hint("merge"), ["season", "driver_id", "round"], "left").select(
        "season",
        "round",
        "driver_id",
        F.coalesce(F.sum("scored").over(so_far), F.lit(0)).cast("long").alias("points"),
        F.coalesce(F.sum("won").over(so_far), F.lit(0)).cast("long").alias("wins"),
    )
    best_first = Window.partitionBy("season", "round").orderBy(F.desc("points"), F.desc("wins"))
    return table.withColumn("standing", F.rank().over(best_first))


def teammate_head_to_head(race_results: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Per season, team and pair of drivers: races together, and how often each
    finished and qualified ahead.

    No position is behind every position; equal ones count for neither. Of
    several entries of a driver in one race and team the best counts.
    """
    entry = ["race_id", "constructor_id", "driver_id"]
    finished = race_results.groupBy("season", *entry).agg(F.min("position").alias("finish"))
    qualified = qualifying.groupBy(*entry).agg(F.min("position").alias("slot"))
    cars = finished.join(qualified, entry, "left")
    a = cars.withColumnsRenamed({"driver_id": "driver_a", "finish": "finish_a", "slot": "slot_a"})
    b = cars.drop("season").withColumnsRenamed({"driver_id": "driver_b", "finish": "finish_b", "slot": "slot_b"})

    def ahead(one: str, other: str) -> Column:
        last = F.lit(2**31 - 1)
        return F.count_if(F.coalesce(one, last) < F.coalesce(other, last))

    pairs = a.join(b, ["race_id", "constructor_id"]).where("driver_a < driver_b")
    return pairs.groupBy("season", "constructor_id", "driver_a", "driver_b").agg(
        F.count_distinct("race_id").alias("races"),
        ahead("finish_a", "finish_b").alias("a_finished_ahead"),
        ahead("finish_b", "finish_a").alias("b_finished_ahead"),
        ahead("slot_a", "slot_b").alias("a_qualified_ahead"),
        ahead("slot_b", "slot_a").alias("b_qualified_ahead"),
    )


def race_performance(
    race_results: DataFrame, laps: DataFrame, stops: DataFrame, timing_races: DataFrame, timing_drivers: DataFrame
) -> DataFrame:
    """Each car's pace, pace rank and pit stops beside its driver, team and position.

    The timing system's lists of races and drivers translate its ids. Cars are
    ranked among all cars of their race; those without a named result are then left out.
    """
    car = ["timing_race_id", "timing_driver_id"]
    own_ids = {"race_id": car[0], "driver_id": car[1]}
    pace = laps.withColumnsRenamed(own_ids).groupBy(*car).agg(
        F.count("*").alias("laps"), F.avg("milliseconds").alias("mean_ms")
    )
    fastest_first = Window.partitionBy(car[0]).orderBy(F.asc_nulls_last("mean_ms"))
    pace = pace.withColumn("pace_rank", F.when(F.col("mean_ms").isNotNull(), F.rank().over(fastest_first)))
    pits = stops.withColumnsRenamed(own_ids).groupBy(*car).agg(
        F.count("*").alias("stops"), F.sum("milliseconds").alias("pit_ms")
    )
    key = race_key("name", F.col("round").cast("string"), F.col("year").cast("string"))
    races = timing_races.select(F.col("raceId").alias(car[0]), key.alias("race_id"))
    drivers = timing_drivers.select(F.col("driverId").alias(car[1]), F.col("driverRef").alias("driver_id"))
    named = pace.join(pits, car, "left").join(races, car[0]).join(drivers, car[1]).join(race_results.drop("laps"), ["race_id", "driver_id"])
    return named.select(
        *car, "race_id", "driver_id", "constructor_id", "circuit_id", "season", "race_name", "driver_name",
        "constructors_name", "position", "laps", "mean_ms", "pace_rank",
        F.coalesce("stops", F.lit(0)).cast("long").alias("stops"),
        F.coalesce("pit_ms", F.lit(0)).cast("long").alias("pit_ms"),
    )


def car_adjusted_drivers(race_results: DataFrame) -> DataFrame:
    """Where each driver would finish on average in an average car; lower is better.

    A ridge regression explains every finishing position by its driver and its
    car, which is a team in a season; both effects are held back by their squares.
    Finishes of the same driver and car are merged first, so what is fitted
    grows with the number of drivers and cars and not with that of races.
    """
    driver = F.concat(F.lit("driver "), "driver_id")
    car = F.concat(F.lit("car "), F.to_json(F.struct("season", "constructor_id")))
    placed = race_results.where("position IS NOT NULL")
    pairs = placed.groupBy("driver_id", F.array(driver, car).alias("effects")).agg(
        F.avg("position").alias("position"), F.count("*").alias("finishes")
    ).persist()
    drivers = pairs.groupBy("driver_id").agg(F.sum("finishes").alias("finishes"))
    if pairs.isEmpty():
        return drivers.withColumn("adjusted_position", F.lit(None).cast("double"))
    position, weight = array_to_vector(F.array("position")), F.col("finishes").cast("double")
    total, spread = pairs.select(F.sum("finishes"), Summarizer.metrics("std").summary(position, weight)["std"]).first()
    effects = CountVectorizer(inputCol="effects", outputCol="features", vocabSize=2**31 - 1).fit(pairs)
    # The regression divides the penalty by the number of rows and by the spread of the positions.
    fitted = LinearRegression(
        labelCol="position", weightCol="finishes", predictionCol="adjusted_position", solver="l-bfgs",
        standardization=False, regParam=float(spread[0]) / total, maxIter=1000, tol=1e-12,
    ).fit(effects.transform(pairs))
    alone = effects.transform(drivers.withColumn("effects", F.array(driver)))
    return fitted.transform(alone).select("driver_id", "finishes", "adjusted_position")
