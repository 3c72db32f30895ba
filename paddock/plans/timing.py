"""What the stored lap and pit-stop tables tell about a race: slow periods, undercuts and mergeable summaries of pace."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import race_key
from paddock.operators.matching import best_pairing
from paddock.operators.staging import written

#: What each phase of a race adds to the total of squared milliseconds that the phases leave.
PHASE_COST = 4_000_000
#: Lap times of races of the same length that are cut into phases together.
RACE_LAPS_AT_ONCE = 20_000
#: Size of a race's summary: with 1,600 places, ranks are off by far less than one in a hundred.
SKETCH_SIZE = 1600


def phases_of_races(times: np.ndarray, phase_cost: float = PHASE_COST) -> list[list[int]]:
    """Where phases start in each row of ``times`` if it is cut so that squared deviations plus phase costs are least.

    The best cut of the first laps is built on the best cuts of fewer laps, for
    all races at once. A start that already costs more than the best cut can't
    win later; it is dropped once that holds in every race, so a few long races
    take little more than linear time.
    """
    times = (times - times[:, :1]).T  # smaller squares, and the same cut whatever all laps have in common
    none = np.zeros((1, times.shape[1]))
    sums, squares = np.vstack([none, np.cumsum(times, axis=0)]), np.vstack([none, np.cumsum(times * times, axis=0)])
    least, start_of_last = np.zeros(sums.shape), np.zeros(sums.shape, int)
    starts = np.zeros(1, int)
    for stop in range(1, len(times) + 1):
        deviation = squares[stop] - squares[starts] - (sums[stop] - sums[starts]) ** 2 / (stop - starts)[:, None]
        totals = least[starts] + deviation
        least[stop], start_of_last[stop] = totals.min(axis=0) + phase_cost, starts[totals.argmin(axis=0)]
        starts = np.append(starts[(totals <= least[stop]).any(axis=1)], stop)
    races = []
    for before in start_of_last.T.tolist():
        found, stop = [], len(times)
        while stop:
            stop = before[stop]
            found.append(stop)
        races.append(found[::-1])
    return races


def best_phases(times: np.ndarray, phase_cost: float = PHASE_COST) -> list[int]:
    """Where the phases of one race start; see :func:`phases_of_races`."""
    return phases_of_races(times[None], phase_cost)[0]


def _slow_phases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        laps = batch.column("laps")
        first, length = laps.offsets.to_numpy()[:-1], np.diff(laps.offsets.to_numpy())
        numbers, all_times = (laps.values.field(name).to_numpy() for name in ("lap", "time"))
        races = batch.column("race_id").to_numpy()
        for size in np.unique(length).tolist():
            alike = np.flatnonzero(length == size)  # races of the same length are cut together
            for part in np.array_split(alike, 1 + len(alike) * size // RACE_LAPS_AT_ONCE):
                table = all_times[first[part][:, None] + np.arange(size)]
                for race, start, times, starts in zip(races[part].tolist(), first[part].tolist(), table, phases_of_races(table)):
                    stops = [*starts[1:], size]
                    means = [float(times[a:b].mean()) for a, b in zip(starts, stops)]
                    for i, (a, b) in enumerate(zip(starts, stops)):
                        around = means[max(0, i - 1) : i] + means[i + 1 : i + 2]
                        if around and means[i] > max(around):
                            out.append((race, int(numbers[start + a]), int(numbers[start + b - 1]), means[i]))
        columns = zip(*out) if out else [[]] * 4
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.float64())
        names = ["race_id", "first_lap", "last_lap", "mean_ms"]
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], names)


def slow_periods(laps: DataFrame) -> DataFrame:
    """The lap ranges of every race in which the whole field slowed, as behind a safety car.

    The field's time on a lap is the median over its cars, so one slow car
    doesn't count. A race is cut into phases (see :func:`best_phases`); a phase
    slower than its neighbours is a slow period. Only one time per lap of a
    race is brought together, however many cars it has.
    """
    field = laps.where("milliseconds is not null").groupBy("race_id", "lap").agg(F.median("milliseconds").alias("time"))
    races = field.groupBy("race_id").agg(F.sort_array(F.collect_list(F.struct("lap", "time"))).alias("laps"))
    return races.mapInArrow(_slow_phases, "race_id long, first_lap int, last_lap int, mean_ms double")


def undercuts(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """For every pit stop the rival just ahead on the lap before, and whether the place was won once the rival had stopped.

    ``rival_lap`` is the rival's next stop after this one and ``won`` compares
    positions on that lap. No two cars are paired but a stop and its rival: the
    car ahead comes from a window over one lap, the next stop from a window
    over the rival's stops with this stop's lap sorted in. Of the laps, only
    those in which somebody stopped and each car's lap before its stop go on.
    """
    lap = Window.partitionBy("race_id", "lap").orderBy("position").rangeBetween(Window.unboundedPreceding, -1)
    ahead = F.max(F.struct("position", (-F.col("driver_id")).alias("order"))).over(lap)
    placed = laps.where("position is not null").select("race_id", "driver_id", "lap", "position")
    in_pits = stops.where("lap is not null").groupBy("race_id").agg(
        F.collect_set("lap").alias("stop_laps"), F.collect_set(F.struct("driver_id", "lap")).alias("own_stops")
    )
    asked_for = F.array_contains("own_stops", F.struct("driver_id", (F.col("lap") + 1).alias("lap")))
    near = placed.withColumn("rival_id", -ahead["order"]).join(in_pits.hint("merge"), "race_id").withColumn("before_stop", asked_for)
    near = near.where(F.col("before_stop") | F.array_contains("stop_laps", F.col("lap"))).drop("stop_laps", "own_stops")
    near = written(near, "laps-near-stops").hint("merge")  # the file is far smaller than its rows: not to be sent to every machine
    placed = near.select("race_id", "driver_id", "lap", "position")
    rivals = near.where("before_stop").select("race_id", "driver_id", (F.col("lap") + 1).alias("lap"), "rival_id")
    asked = stops.select("race_id", "driver_id", "stop", "lap").join(rivals, ["race_id", "driver_id", "lap"], "left")

    known = asked.where("rival_id is not null")
    events = known.select("race_id", F.col("rival_id").alias("car"), "lap", "driver_id", "stop").unionByName(
        stops.where("lap is not null").select("race_id", F.col("driver_id").alias("car"), "lap"), allowMissingColumns=True
    )
    later = Window.partitionBy("race_id", "car").orderBy("lap").rangeBetween(1, Window.unboundedFollowing)
    next_stop = F.min(F.when(F.col("driver_id").isNull(), F.col("lap"))).over(later)
    answered = events.withColumn("rival_lap", next_stop).where("driver_id is not null").select("race_id", "driver_id", "stop", "rival_lap")

    pairs = asked.join(answered, ["race_id", "driver_id", "stop"], "left")
    own = placed.select("race_id", "driver_id", F.col("lap").alias("rival_lap"), F.col("position").alias("own"))
    other = placed.select("race_id", F.col("driver_id").alias("rival_id"), F.col("lap").alias("rival_lap"), F.col("position").alias("other"))
    judged = pairs.join(own, ["race_id", "driver_id", "rival_lap"], "left").join(other, ["race_id", "rival_id", "rival_lap"], "left")
    return judged.select(
        "race_id", "driver_id", "stop", "lap", "rival_id", "rival_lap", (F.col("own") < F.col("other")).alias("won")
    )


def pace_summaries(laps: DataFrame) -> DataFrame:
    """``race_id`` and ``summary``: a sketch of each race's lap times, small however many laps it has."""
    timed = laps.where("milliseconds is not null")
    return timed.groupBy("race_id").agg(F.kll_sketch_agg_bigint(F.col("milliseconds").cast("long"), SKETCH_SIZE).alias("summary"))


def pace_quantiles(summaries: DataFrame, keys: list[str]) -> DataFrame:
    """Median and 90th percentile of the lap times of each set of races, from their summaries alone.

    ``summaries`` has a row for each race, with the columns ``keys`` naming its set.
    Summaries can be merged in any order; ``n``, the number of lap times, is exact.
    """
    merged = summaries.groupBy(*keys).agg(F.count("*").alias("races"), F.kll_merge_agg_bigint("summary", SKETCH_SIZE).alias("summary"))
    quantile = lambda rank: F.kll_sketch_get_quantile_bigint("summary", F.lit(rank)).cast("int")
    return merged.select(
        *keys, "races", F.kll_sketch_get_n_bigint("summary").alias("n"), quantile(0.5).alias("p50_ms"), quantile(0.9).alias("p90_ms")
    )


def match_driver_lists(laps: DataFrame, results: DataFrame, timing_races: DataFrame, timing_drivers: DataFrame) -> DataFrame:
    """Which API driver each driver of the timing system is, told from how their races ended.

    Two drivers agree in a race if the last recorded lap of one has the number and
    position of the other's result. The lists are paired one to one so
    that the races in which pairs agree add up to the most; known references
    play no part, so they can be checked against the outcome.
    """
    ends = laps.groupBy("race_id", "driver_id").agg(F.max("lap").alias("laps"), F.max_by("position", "lap").alias("position"))
    ends = ends.select(F.col("race_id").alias("raceId"), F.col("driver_id").alias("left"), "laps", "position")
    key = race_key("name", F.col("round").cast("string"), F.col("year").cast("string"))
    finishes = results.select("race_id", "laps", "position", F.col("driver_id").alias("right"))
    listed = timing_drivers.select(F.col("driverId").cast("long").alias("left"), F.col("driverRef").alias("driver_ref"))
    alike = ends.join(timing_races.select("raceId", key.alias("race_id")), "raceId").join(finishes, ["race_id", "laps", "position"])
    agreed = alike.join(listed, "left", "left_semi").groupBy("left", "right").agg(F.count_distinct("raceId").alias("weight"))
    return best_pairing(agreed).join(listed, "left").select(
        F.col("left").cast("long").alias("timing_driver_id"), F.col("right").alias("driver_id"), F.col("weight").alias("agreed"), "driver_ref"
    )
