"""Legacy timing feeds: loading rules and lap-by-lap race analysis.

Loading rules for one file (one batch date): rows with a NULL key column
are set aside; exact repeats count once; a key carried by two different
rows rejects the whole file; the rest is upserted on the key, so a later
resend wins. :func:`stored_state` folds every file at once with a single
shuffle by race: dedupe, the conflict check, the latest-file pick and what
the reports compute within a race all run on that one hash partitioning.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.sources.legacy import LAP_TIMES, PIT_STOPS, RENAMES, LegacyFeed


def renamed(rows: DataFrame, feed: LegacyFeed) -> DataFrame:
    """Delivered columns with ids renamed to snake case, plus ``file_date``."""
    return rows.select(*[F.col(n).alias(RENAMES.get(n, n)) for n in feed.field_names], "file_date")


def stored_columns(feed: LegacyFeed) -> list[str]:
    return [RENAMES.get(n, n) for n in feed.field_names]


def _null_key(feed: LegacyFeed) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in feed.keys])


def set_aside(rows: DataFrame, feed: LegacyFeed) -> DataFrame:
    """Rows that cannot be loaded because a key column is NULL (header lines among them)."""
    return renamed(rows, feed).filter(_null_key(feed))


def loadable(rows: DataFrame, feed: LegacyFeed) -> DataFrame:
    """Rows with every key column present (and a batch date, which every
    landed file has)."""
    return renamed(rows, feed).filter(~_null_key(feed) & F.col("file_date").isNotNull())


def file_batch(rows: DataFrame, feed: LegacyFeed) -> DataFrame:
    """One file's rows ready for the upsert: keys present, exact repeats once."""
    return loadable(rows, feed).dropDuplicates()


def stored_state(rows: DataFrame, feed: LegacyFeed, date: dt.date | None = None) -> DataFrame:
    """The stored table after loading every file up to ``date`` in date order.

    Columns are the stored ones with ``file_date`` as yyyy-mm-dd text. The
    load timestamp is not part of the state. The rows stay partitioned by race,
    whose size is bounded by its cars and laps, and sorted by key.
    """
    x = loadable(rows, feed)
    if date is not None:
        x = x.filter(F.col("file_date") <= F.lit(date))
    keyed = x.repartition("race_id").dropDuplicates()
    per_file = keyed.withColumn(
        "_rows", F.count(F.lit(1)).over(Window.partitionBy(*feed.keys, "file_date"))
    )
    rejected = per_file.filter(F.col("_rows") > 1).select("file_date").distinct().withColumn("_rejected", F.lit(True))
    # a left join and a NULL test rather than an anti join: the optimizer would
    # push an anti join below the shuffle, splitting the plan into two shuffles
    # of the rows; this way both branches reuse the one keyed exchange
    flagged = per_file.join(F.broadcast(rejected), "file_date", "left")
    accepted = flagged.filter(F.col("_rejected").isNull()).drop("_rows", "_rejected")
    # the last file of each key, in the order that the rows already have
    later = F.lead("file_date").over(Window.partitionBy(*feed.keys).orderBy("file_date"))
    state = accepted.withColumn("_later", later).filter(F.col("_later").isNull())
    return state.select(*stored_columns(feed), F.date_format("file_date", "yyyy-MM-dd").alias("file_date"))


def laps_state(rows: DataFrame, date: dt.date | None = None) -> DataFrame:
    return stored_state(rows, LAP_TIMES, date)


def stops_state(rows: DataFrame, date: dt.date | None = None) -> DataFrame:
    return stored_state(rows, PIT_STOPS, date)


# -- load checks ---------------------------------------------------------------


def quarantine_report(rows: DataFrame, feed: LegacyFeed) -> DataFrame:
    """Per file: all rows, NULL-key rows, exact repeats beyond the first, and
    keys carried by two or more distinct rows."""
    r = renamed(rows, feed).withColumn("_null", _null_key(feed))
    totals = r.groupBy("file_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("_null").alias("null_key_rows")
    )
    good = r.filter(~F.col("_null")).drop("_null")
    distinct_rows = good.groupBy(*good.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct_rows.groupBy("file_date", *feed.keys).agg(
        F.count(F.lit(1)).alias("_variants"), F.sum(F.col("_copies") - 1).alias("_repeats")
    )
    per_file = per_key.groupBy("file_date").agg(
        F.sum("_repeats").alias("repeated_rows"), F.count_if(F.col("_variants") > 1).alias("conflicting_keys")
    )
    return totals.join(per_file, "file_date", "left").select(
        F.lit(feed.table).alias("table"),
        "file_date",
        "rows",
        "null_key_rows",
        F.coalesce("repeated_rows", F.lit(0)).cast("long").alias("repeated_rows"),
        F.coalesce("conflicting_keys", F.lit(0)).cast("long").alias("conflicting_keys"),
    )


def rows_per_race(stored: DataFrame, table: str) -> DataFrame:
    """Stored rows per race id, tagged with the table name."""
    return stored.groupBy("race_id").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table).alias("table"), "race_id", "rows"
    )


# -- lap analysis ----------------------------------------------------------------


def fastest_laps(laps: DataFrame) -> DataFrame:
    """Every lap equal to its race's fastest time (ties give several rows).

    The per-race minimum is a partial aggregate joined back on race_id; a
    race holding most rows is split by adaptive skew handling, not sent
    whole to one window task.
    """
    best = laps.groupBy("race_id").agg(F.min("milliseconds").alias("_best")).filter(F.col("_best").isNotNull())
    return laps.join(best, "race_id").filter(F.col("milliseconds") == F.col("_best")).select(
        "race_id", "driver_id", "lap", "milliseconds", "time"
    )


def driver_race_pace(laps: DataFrame) -> DataFrame:
    """Per race and driver: laps, last lap, timed laps, total, mean and best time."""
    ms = F.col("milliseconds")
    agg = laps.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("laps"),
        F.max("lap").alias("last_lap"),
        F.count(ms).alias("timed_laps"),
        F.sum(ms).cast("long").alias("total_ms"),
        F.min(ms).alias("best_ms"),
    )
    return agg.select(
        "race_id",
        "driver_id",
        "laps",
        "last_lap",
        "timed_laps",
        "total_ms",
        F.when(F.col("timed_laps") > 0, F.col("total_ms") / F.col("timed_laps")).alias("mean_ms"),
        "best_ms",
    )


def laps_led(laps: DataFrame) -> DataFrame:
    """Laps completed in first position, per race and driver that led."""
    return (
        laps.filter(F.col("position") == 1)
        .groupBy("race_id", "driver_id")
        .agg(F.count(F.lit(1)).alias("laps_led"))
    )


def position_changes(laps: DataFrame) -> DataFrame:
    """Position on the first and last recorded lap, and places gained."""
    agg = laps.groupBy("race_id", "driver_id").agg(
        F.min("lap").alias("first_lap"),
        F.max("lap").alias("last_lap"),
        F.min_by("position", "lap").alias("start_position"),
        F.max_by("position", "lap").alias("end_position"),
    )
    return agg.withColumn("gained", F.col("start_position") - F.col("end_position"))


def pit_stop_summary(stops: DataFrame) -> DataFrame:
    """Per race and driver: stops, total and longest stationary time, last stop lap."""
    ms = F.col("milliseconds")
    return stops.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum(ms).cast("long").alias("total_ms"),
        F.max(ms).alias("longest_ms"),
        F.max("lap").alias("last_stop_lap"),
    )


def lap_time_quantiles(laps: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile lap time per race.

    ``percentile_approx`` merges per-partition sketches, so a huge race is
    summarised without sorting it in one task; ``accuracy`` bounds the rank
    error at n / accuracy.
    """
    ms = F.col("milliseconds")
    agg = laps.filter(ms.isNotNull()).groupBy("race_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(ms, [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select("race_id", "n", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms"))


def lap_charts(laps: DataFrame) -> DataFrame:
    """Running order per race and lap: driver ids by position (NULLs last), then id."""
    entry = F.struct(
        F.col("position").isNull().alias("k0"), F.col("position").alias("k1"), F.col("driver_id").alias("k2")
    )
    agg = laps.groupBy("race_id", "lap").agg(F.sort_array(F.collect_list(entry)).alias("_order"))
    return agg.select(
        "race_id",
        "lap",
        F.transform("_order", lambda e: e["k2"]).alias("running_order"),
        F.size("_order").cast("long").alias("cars"),
    )


def gap_to_leader(laps: DataFrame) -> DataFrame:
    """Elapsed time per race, driver and lap, and the gap to the quickest car then.

    Elapsed time is a running sum over the driver's laps (NULL once any lap
    time is missing); the leader's time is the least of the race and lap.
    """
    w = Window.partitionBy("race_id", "driver_id").orderBy("lap").rowsBetween(Window.unboundedPreceding, 0)
    running = laps.select(
        "race_id",
        "driver_id",
        "lap",
        F.when(
            F.count_if(F.col("milliseconds").isNull()).over(w) == 0,
            F.sum(F.col("milliseconds").cast("long")).over(w),
        ).alias("elapsed_ms"),
    )
    leader = F.min("elapsed_ms").over(Window.partitionBy("race_id", "lap"))
    return running.withColumn("gap_ms", F.col("elapsed_ms") - leader)


def stints(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Split each driver's race into stints between pit stops.

    Stop laps are merged into the lap sequence as markers sorted after the
    lap they end; a running count of markers numbers the stint of every
    lap. No lap is paired with every stop, so the work stays linear.
    """
    lap_rows = laps.select(
        "race_id", "driver_id", "lap", F.lit(0).alias("_marker"), F.col("milliseconds").alias("_ms")
    )
    markers = (
        stops.filter(F.col("lap").isNotNull())
        .select("race_id", "driver_id", "lap")
        .distinct()
        .select("race_id", "driver_id", "lap", F.lit(1).alias("_marker"), F.lit(None).cast("int").alias("_ms"))
    )
    seq = lap_rows.unionByName(markers)
    w = (
        Window.partitionBy("race_id", "driver_id")
        .orderBy("lap", "_marker")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    numbered = seq.withColumn("_stops_before", F.sum("_marker").over(w)).filter(F.col("_marker") == 0)
    per_stint = numbered.groupBy("race_id", "driver_id", "_stops_before").agg(
        F.min("lap").alias("first_lap"),
        F.max("lap").alias("last_lap"),
        F.count(F.lit(1)).alias("laps"),
        F.avg("_ms").alias("mean_ms"),
    )
    order = Window.partitionBy("race_id", "driver_id").orderBy("_stops_before")
    return per_stint.select(
        "race_id",
        "driver_id",
        F.row_number().over(order).alias("stint"),
        "first_lap",
        "last_lap",
        "laps",
        "mean_ms",
    )
