"""Runnable jobs over a folder of landed tables.

Every function here takes ``(spark, tables_dir)``: ``tables_dir`` holds the
landed tables as ``<name>.parquet`` (API page tables, legacy timing tables
and the control table). Jobs that only report compute straight from the
landed data. Jobs that maintain tables run against a fresh warehouse under
the session's shared folder (``spark.checkpoint.dir``): they first restate
history up to the day before the batch in one pass (a backfill), then run
the real weekly step for the batch, and return the stored table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import storage
from paddock.operators.history import accepted_batches, versions
from paddock.operators.quality import preview
from paddock.operators.staging import written
from paddock.plans import audits, careers, control, forecasts, legacy, marts, pipeline, timing, withdraw
from paddock.plans.feeds import FEEDS, FOUR_IDS, batch_dates, last_batch_date, processed_batches
from paddock.plans.ingest import (
    STANDINGS,
    ingest_feed,
    ingest_legacy,
    race_results_step,
    read_legacy_table,
    read_processed,
    read_race_results,
    read_standings,
    standings_step,
)
from paddock.plans.state import ArchiveState
from paddock.sources.legacy import (
    LAP_TIMES,
    PIT_STOPS,
    RACE_BLOCK,
    land_lap_csv,
    land_pit_json,
    read_lap_csv,
    read_legacy,
    read_pit_json,
    with_race_block,
)
from paddock.sources.pages import SNAPSHOT_FEEDS, read_pages, table_path
from paddock.warehouse import PRESENTATION, PROCESSED, run_warehouse

DRIVER_THRESHOLD = 50
TEAM_THRESHOLD = 100
TOP_K = 10
# start of the weekly schedule that slices time into 168-hour windows (UTC)
SCHEDULE_ANCHOR = dt.datetime(2021, 3, 14, 9, 13, 0, tzinfo=dt.timezone.utc)
# objects whose fetch succeeded in the sample control run
LOADED_OBJECTS = ("Circuit", "Result")
# the batch that the sample withdrawal takes back
FAULTY_BATCH = dt.date(2025, 3, 23)
DAY = dt.timedelta(days=1)


def _pages_by_feed(spark: SparkSession, tables_dir: str, names) -> dict[str, DataFrame]:
    return {n: read_pages(spark, tables_dir, FEEDS[n].pages) for n in names}


def _last_date(spark: SparkSession, tables_dir: str, name: str = "results") -> dt.date:
    return last_batch_date(spark, tables_dir, name)


# -- legacy timing -------------------------------------------------------------


def _laps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legacy.laps_state(read_legacy(spark, tables_dir, LAP_TIMES))


def _stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legacy.stops_state(read_legacy(spark, tables_dir, PIT_STOPS))


def fastest_laps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lap equal to its legacy race's fastest time, ties included."""
    return legacy.fastest_laps(_laps(spark, tables_dir))


def driver_race_pace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per legacy race and driver: laps, last lap, timed laps, total, mean and best lap time."""
    return legacy.driver_race_pace(_laps(spark, tables_dir))


def laps_led(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Laps completed in first position per legacy race and driver."""
    return legacy.laps_led(_laps(spark, tables_dir))


def position_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position after the first and the last recorded lap, and places gained."""
    return legacy.position_changes(_laps(spark, tables_dir))


def pit_stop_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per legacy race and driver: stops, total and longest stationary time, last stop lap."""
    return legacy.pit_stop_summary(_stops(spark, tables_dir))


def lap_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile lap time per legacy race."""
    return legacy.lap_time_quantiles(_laps(spark, tables_dir))


def lap_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running order of every legacy race lap by lap."""
    return legacy.lap_charts(_laps(spark, tables_dir))


def gap_to_leader(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elapsed race time per driver and lap, and the gap to the quickest car then."""
    return legacy.gap_to_leader(_laps(spark, tables_dir))


def stints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driver's legacy race split into stints between pit stops."""
    return legacy.stints(_laps(spark, tables_dir), _stops(spark, tables_dir))


def slow_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lap ranges of every legacy race in which the whole field slowed."""
    return timing.slow_periods(_laps(spark, tables_dir))


def undercuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every pit stop the rival just ahead, and whether stopping first won the place."""
    return timing.undercuts(_laps(spark, tables_dir), written(_stops(spark, tables_dir), "stops"))


def pace_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one summary of lap times per legacy race; lap-time quantiles per year from the summaries alone."""
    wh = run_warehouse(spark, "pace-sketches")
    storage.ensure_namespaces(spark, wh, (PROCESSED,))
    storage.write_table(spark, timing.pace_summaries(_laps(spark, tables_dir)), wh, PROCESSED, "pace_summaries")
    races = spark.read.parquet(table_path(tables_dir, "timing_races")).select(F.col("raceId").alias("race_id"), "year")
    summaries = storage.read_stored(spark, wh.path(PROCESSED, "pace_summaries")).join(races, "race_id")
    return timing.pace_quantiles(summaries, ["year"])


def rows_per_legacy_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored lap and pit-stop rows per legacy race id, as a load check."""
    counts = legacy.rows_per_race(_laps(spark, tables_dir), "lap_times").unionByName(
        legacy.rows_per_race(_stops(spark, tables_dir), "pit_stops")
    )
    return counts.orderBy("table", F.col("race_id").desc())


def preview_lap_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A handful of stored lap rows for a person to inspect."""
    return preview(_laps(spark, tables_dir), 5, ("race_id", "driver_id", "lap"))


def legacy_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per legacy file, the rows set aside and why; the set-aside rows are
    written to ``quarantine/<table>/file_date=...`` of a run warehouse."""
    wh = run_warehouse(spark, "quarantine")
    reports = []
    for feed in (LAP_TIMES, PIT_STOPS):
        rows = read_legacy(spark, tables_dir, feed)
        legacy.set_aside(rows, feed).write.mode("overwrite").partitionBy("file_date").parquet(
            wh.path("quarantine", feed.table)
        )
        reports.append(legacy.quarantine_report(rows, feed))
    return reports[0].unionByName(reports[1])


def _legacy_ingest(spark: SparkSession, tables_dir: str, feed) -> DataFrame:
    rows = read_legacy(spark, tables_dir, feed)
    date = rows.agg(F.max("file_date")).first()[0]
    wh = run_warehouse(spark, f"ingest-{feed.table}")
    storage.ensure_namespaces(spark, wh, (PROCESSED,))
    before = legacy.stored_state(rows, feed, date - DAY).withColumn("ingest_date", F.current_timestamp())
    storage.write_table(spark, with_race_block(before), wh, PROCESSED, feed.table, (RACE_BLOCK,))
    try:
        ingest_legacy(spark, rows, feed, date, wh, keep_reports=True)
    except storage.BatchRejected:
        pass  # a rejected file changes nothing: the table stays as it was
    return read_legacy_table(spark, wh, feed).drop("ingest_date")


def ingest_lap_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the last lap file onto the table of every earlier file, upserting by race, driver and lap."""
    return _legacy_ingest(spark, tables_dir, LAP_TIMES)


def ingest_pit_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the last pit-stop file onto the table of every earlier file, upserting by race, driver and stop."""
    return _legacy_ingest(spark, tables_dir, PIT_STOPS)


def lap_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land lap rows as headerless CSV per batch folder and read them back."""
    path = f"{run_warehouse(spark, 'lap-csv').root}/raw/lap_times"
    land_lap_csv(read_legacy(spark, tables_dir, LAP_TIMES), path)
    return read_lap_csv(spark, path)


def pit_json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land pit stops as one multi-line JSON array per batch folder and read them back."""
    path = f"{run_warehouse(spark, 'pit-json').root}/raw/pit_stops"
    land_pit_json(read_legacy(spark, tables_dir, PIT_STOPS), path)
    return read_pit_json(spark, path)


# -- API feeds -------------------------------------------------------------------


def _snapshot_ingest(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    date = _last_date(spark, tables_dir, name)
    wh = run_warehouse(spark, f"ingest-{name}")
    storage.ensure_namespaces(spark, wh, (PROCESSED,))
    ingest_feed(spark, read_pages(spark, tables_dir, FEEDS[name].pages), name, date, wh, keep_reports=True)
    return read_processed(spark, wh, name)


def _fact_ingest(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    date = _last_date(spark, tables_dir, name)
    wh = run_warehouse(spark, f"ingest-{name}")
    pipeline.backfill(spark, tables_dir, wh, date - DAY, (PROCESSED,), (name,))
    try:
        ingest_feed(spark, read_pages(spark, tables_dir, FEEDS[name].pages), name, date, wh, keep_reports=True)
    except storage.BatchRejected:
        pass  # a batch with NULL keys changes nothing: the table stays as it was
    return read_processed(spark, wh, name)


def ingest_circuits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the last circuits snapshot into the processed table."""
    return _snapshot_ingest(spark, tables_dir, "circuits")


def ingest_constructors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the last constructors snapshot into the processed table."""
    return _snapshot_ingest(spark, tables_dir, "constructors")


def ingest_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the last drivers snapshot into the processed table."""
    return _snapshot_ingest(spark, tables_dir, "drivers")


def ingest_races(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the last race calendar into the processed table, partitioned by season."""
    return _snapshot_ingest(spark, tables_dir, "races")


def ingest_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the last results batch onto the results of every earlier batch."""
    return _fact_ingest(spark, tables_dir, "results")


def ingest_qualifying(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the last qualifying batch onto the qualifying of every earlier batch."""
    return _fact_ingest(spark, tables_dir, "qualifying")


def ingest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the six feeds of the last results batch; row counts per processed table."""
    date = _last_date(spark, tables_dir, "results")
    wh = run_warehouse(spark, "ingest-batch")
    pipeline.backfill(spark, tables_dir, wh, date - DAY, (PROCESSED,))
    return pipeline.ingest_batch(spark, pipeline.load_pages(spark, tables_dir), date, wh)


def load_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The checks the six feeds stored while loading the last results batch:
    keys repeated before dedupe (``duplicates``) and per column NULL and empty
    counts after it (``missing``)."""
    from paddock.plans.ingest import QUALITY

    date = _last_date(spark, tables_dir, "results")
    wh = run_warehouse(spark, "load-checks")
    pipeline.backfill(spark, tables_dir, wh, date - DAY, (PROCESSED,))
    pipeline.ingest_batch(spark, pipeline.load_pages(spark, tables_dir), date, wh, keep_reports=True, counts=False)
    return storage.read_stored(
        spark,
        wh.path(QUALITY, "load_checks"),
        ["ingestion_date", "table", "check", "key", "column_name", "count", "missing"],
    )


def refresh_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the last results batch from pages to presentation; row counts per stored table."""
    date = _last_date(spark, tables_dir, "results")
    wh = run_warehouse(spark, "refresh-batch")
    pipeline.backfill(spark, tables_dir, wh, date - DAY)
    return pipeline.refresh_batch(spark, pipeline.load_pages(spark, tables_dir), date, wh)


def full_history_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reset both zones and replay every landed batch in date order; the final race_results."""
    wh = run_warehouse(spark, "full-history")
    return pipeline.full_history_load(spark, tables_dir, wh).drop("created_date")


def withdraw_batch(spark: SparkSession, tables_dir: str, date: dt.date = FAULTY_BATCH) -> DataFrame:
    """Take one faulty batch back out of all stored tables; race_results without it."""
    wh = run_warehouse(spark, "withdraw")
    pipeline.backfill(spark, tables_dir, wh, batch_dates(spark, tables_dir)[-1])
    withdraw.withdraw_batch(spark, tables_dir, date, wh)
    return read_race_results(spark, wh).drop("created_date")


# -- marts -------------------------------------------------------------------------


def race_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Denormalise the last results batch and upsert it into the presentation race_results."""
    date = _last_date(spark, tables_dir, "results")
    wh = run_warehouse(spark, "race-results")
    # history is folded once, up to the day before; the step needs the snapshots and the batch's own results
    pipeline.backfill(spark, tables_dir, wh, date - DAY, (PRESENTATION,), ("race_results",))
    pipeline.backfill(spark, tables_dir, wh, date, (PROCESSED,), SNAPSHOT_FEEDS)
    batch = accepted_batches(processed_batches(spark, tables_dir, "results", date, upto=False), FOUR_IDS)
    race_results_step(spark, date, wh, results_batch=batch)
    return read_race_results(spark, wh)


def race_results_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild race_results whole from all processed results and the latest snapshots."""
    wh = run_warehouse(spark, "race-results-rebuild")
    storage.ensure_namespaces(spark, wh, (PRESENTATION,))
    rebuilt = ArchiveState(spark, tables_dir).race_results_rebuild()
    storage.write_table(spark, rebuilt, wh, PRESENTATION, "race_results", ("season",))
    return read_race_results(spark, wh)


def scored_finishes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every top-ten finish scored eleven minus position, stored whole."""
    wh = run_warehouse(spark, "scored-finishes")
    storage.ensure_namespaces(spark, wh, (PRESENTATION,))
    storage.write_table(spark, ArchiveState(spark, tables_dir).scored_finishes, wh, PRESENTATION, "scored_finishes")
    return storage.read_stored(spark, wh.path(PRESENTATION, "scored_finishes"))


def _standings(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    date = _last_date(spark, tables_dir, "results")
    wh = run_warehouse(spark, table.replace("_", "-"))
    pipeline.backfill(spark, tables_dir, wh, date, (PRESENTATION,), ("race_results",))
    stored = read_race_results(spark, wh)
    seasons = marts.touched_seasons(stored, date).collect()
    # seasons that the batch left alone have the standings they had before it
    others = stored.where(~F.coalesce(storage.partition_filter(seasons, ("season",)), F.lit(False)))
    storage.write_table(spark, marts.standings(others, STANDINGS[table]), wh, PRESENTATION, table, ("race_year",))
    standings_step(spark, date, wh, table, seasons)
    return marts.standings_order(read_standings(spark, wh, table))


def driver_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season driver standings after recomputing the seasons the last batch touched."""
    return _standings(spark, tables_dir, "driver_standings")


def constructor_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season constructor standings after recomputing the seasons the last batch touched."""
    return _standings(spark, tables_dir, "constructor_standings")


def seasons_touched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasons the last results batch wrote, which the standings recompute."""
    date = _last_date(spark, tables_dir, "results")
    return marts.touched_seasons(ArchiveState(spark, tables_dir, date).race_results, date)


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ArchiveState(spark, tables_dir).scored_finishes


def driver_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers with more than 50 scored finishes, ranked by mean score."""
    return marts.ranking(_scored(spark, tables_dir), "driver_name", DRIVER_THRESHOLD)


def team_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teams with more than 100 scored finishes, ranked by mean score."""
    return marts.ranking(_scored(spark, tables_dir), "team", TEAM_THRESHOLD)


def dominant_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time figures of the ten best-ranked drivers."""
    return marts.dominant(_scored(spark, tables_dir), "driver_name", DRIVER_THRESHOLD, TOP_K)


def dominant_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time figures of the ten best-ranked teams."""
    return marts.dominant(_scored(spark, tables_dir), "team", TEAM_THRESHOLD, TOP_K)


def dominant_drivers_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-season figures of the ten best-ranked drivers."""
    return marts.dominant_by_season(_scored(spark, tables_dir), "driver_name", DRIVER_THRESHOLD, TOP_K)


def dominant_teams_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-season figures of the ten best-ranked teams."""
    return marts.dominant_by_season(_scored(spark, tables_dir), "team", TEAM_THRESHOLD, TOP_K)


def race_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every first place in race_results with its race, driver, team and time."""
    return marts.race_winners(ArchiveState(spark, tables_dir).race_results)


def driver_career_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Starts, wins, podiums, points, seasons and teams per driver id."""
    return marts.driver_career_summary(ArchiveState(spark, tables_dir).race_results)


def races_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Races held, countries visited and cars started per calendar month."""
    return marts.races_by_month(ArchiveState(spark, tables_dir).race_results)


def grid_to_finish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places gained from grid to finish per season and driver id."""
    return marts.grid_to_finish(ArchiveState(spark, tables_dir).race_results)


def pole_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first qualifier of every race and its best session time."""
    return marts.pole_positions(ArchiveState(spark, tables_dir).table("qualifying"))


def championship_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points and wins accumulated per driver after every round raced in a season."""
    return marts.championship_progression(ArchiveState(spark, tables_dir).race_results)


def constructor_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Starts, classified finishes and retirement rate per season and team."""
    return marts.constructor_reliability(ArchiveState(spark, tables_dir).race_results)


def qualifying_to_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Qualifying position against grid and finish for every entry in both tables."""
    state = ArchiveState(spark, tables_dir)
    return marts.qualifying_to_race(state.table("qualifying"), state.table("results"))


def championship_standings_by_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every driver's championship position after every round, raced or not."""
    return marts.standings_by_round(ArchiveState(spark, tables_dir).race_results)


def teammate_head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each of two teammates qualified and finished ahead, per season and team."""
    state = ArchiveState(spark, tables_dir)
    return marts.teammate_head_to_head(state.race_results, state.table("qualifying"))


def race_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each car's pace and pit stops from the timing data beside its named result."""
    lists = [spark.read.parquet(table_path(tables_dir, name)) for name in ("timing_races", "timing_drivers")]
    laps, stops = _laps(spark, tables_dir), _stops(spark, tables_dir)
    return marts.race_performance(ArchiveState(spark, tables_dir).race_results, laps, stops, *lists)


def match_driver_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which API driver each driver of the timing system is, told from how their races ended."""
    lists = [spark.read.parquet(table_path(tables_dir, name)) for name in ("timing_races", "timing_drivers")]
    return timing.match_driver_lists(_laps(spark, tables_dir), ArchiveState(spark, tables_dir).table("results"), *lists)


def retirement_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The estimated share of cars still running after each lap, by season."""
    return careers.retirement_curve(ArchiveState(spark, tables_dir).race_results)


def driver_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fewest teammate links between the first driver id and every other driver."""
    entries = ArchiveState(spark, tables_dir).race_results.select("driver_id", "race_id", "constructor_id")
    entries = written(entries, "entries")
    return careers.driver_connections(entries, entries.agg(F.min("driver_id")).first()[0])


def car_adjusted_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each driver would finish on average in an average car."""
    return marts.car_adjusted_drivers(ArchiveState(spark, tables_dir).race_results)


def podium_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance of a podium for each entry of the newest season, learned from all earlier ones."""
    state = ArchiveState(spark, tables_dir)
    return forecasts.podium_forecast(state.race_results, state.table("qualifying"))


def driver_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each driver's details and the batch dates between which it held."""
    details = FEEDS["drivers"].columns
    history = versions(ArchiveState(spark, tables_dir).batches("drivers"), details[:1], details[1:])
    return history.select(*details, "valid_from", "valid_to")


def export_race_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export race_results to an in-process database (seen only by this
    process) and read the table back."""
    from paddock.sources.jdbc import export_jdbc, scan_jdbc

    url = f"jdbc:derby:memory:paddock_{uuid.uuid4().hex[:8]};create=true"
    rows = ArchiveState(spark, tables_dir).race_results
    export_jdbc(rows, url, "RACE_RESULTS")
    back = scan_jdbc(spark, url, "RACE_RESULTS", split_by="season")
    return back.select(*[F.col(c.upper()).alias(c) if c.upper() in back.columns else F.col(c) for c in marts.RACE_RESULTS_COLUMNS])


# -- audits ------------------------------------------------------------------------


def explode_result_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One untyped row per delivered result entry, race fields repeated."""
    return audits.explode_result_records(read_pages(spark, tables_dir, FEEDS["results"].pages))


def race_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct race name, round and season in the calendar and its race id."""
    return audits.race_keys(read_pages(spark, tables_dir, FEEDS["races"].pages))


def parse_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct numeric text of result entries and its lenient int."""
    return audits.parse_numbers(read_pages(spark, tables_dir, FEEDS["results"].pages))


def result_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race and driver pairs delivered more than once in a results batch."""
    return audits.repeated_entries(read_pages(spark, tables_dir, FEEDS["results"].pages), "results")


def qualifying_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race and driver pairs delivered more than once in a qualifying batch."""
    return audits.repeated_entries(read_pages(spark, tables_dir, FEEDS["qualifying"].pages), "qualifying")


def snapshot_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids repeated within one batch date of the four snapshot feeds."""
    return audits.snapshot_duplicate_ids(_pages_by_feed(spark, tables_dir, SNAPSHOT_FEEDS))


def page_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared totals against pages and records received, per feed and date."""
    # pages as they landed, since two can differ in fields that no table uses
    feeds = {name: FEEDS[name].pages for name in pipeline.PROCESSED_TABLES}
    return audits.page_completeness({name: spark.read.parquet(table_path(tables_dir, feed.table)) for name, feed in feeds.items()})


def page_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page requests each landed response implies."""
    return audits.page_offsets(_pages_by_feed(spark, tables_dir, pipeline.PROCESSED_TABLES))


def race_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last delivery of each race's results, and its lateness."""
    races = ArchiveState(spark, tables_dir).table("races")
    return audits.race_deliveries(read_pages(spark, tables_dir, FEEDS["results"].pages), races)


def status_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct finishing status and how many results carry it."""
    return audits.status_values(ArchiveState(spark, tables_dir).table("results"))


def stored_result_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race and driver pairs stored more than once in results."""
    return audits.stored_result_duplicates(ArchiveState(spark, tables_dir).table("results"))


def orphan_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored results the race_results joins would drop, and why."""
    state = ArchiveState(spark, tables_dir)
    return audits.orphan_results(
        state.table("results"),
        state.batches("races"),
        state.batches("circuits"),
        state.batches("drivers"),
        state.batches("constructors"),
    )


def missing_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and missing counts per processed table and column."""
    from paddock.operators.quality import missing_profile

    state = ArchiveState(spark, tables_dir)
    frames = [missing_profile(state.table(n), n) for n in pipeline.PROCESSED_TABLES]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return union


def rows_per_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows per race in results, qualifying and race_results."""
    state = ArchiveState(spark, tables_dir)
    return audits.rows_per_race(
        {
            "results": state.table("results"),
            "qualifying": state.table("qualifying"),
            "race_results": state.race_results,
        }
    )


def driver_display_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both display forms of every driver's name."""
    return audits.driver_display_names(ArchiveState(spark, tables_dir).table("drivers"))


def weekly_race_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Races per 168-hour window of the weekly schedule."""
    races = ArchiveState(spark, tables_dir).table("races")
    return audits.weekly_windows(races, SCHEDULE_ANCHOR)


# -- extraction control -------------------------------------------------------------


def _control(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "control_objects"))


def choose_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full or incremental load, and the URL, per control row."""
    return control.choose_load(_control(spark, tables_dir))


def mark_loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clear first-run flags for the objects fetched successfully and rewrite
    the stored control table."""
    wh = run_warehouse(spark, "control")
    storage.ensure_namespaces(spark, wh, (PROCESSED,))
    storage.write_table(spark, _control(spark, tables_dir), wh, PROCESSED, "control_objects")
    stored = storage.read_stored(spark, wh.path(PROCESSED, "control_objects"))
    updated = control.mark_loaded(stored, LOADED_OBJECTS)
    storage.write_table(spark, updated, wh, PROCESSED, "control_objects", via_staging=True)
    return storage.read_stored(spark, wh.path(PROCESSED, "control_objects"), control.CONTROL_COLUMNS)


# -- streams -----------------------------------------------------------------------


def _legacy_stream(spark: SparkSession, tables_dir: str, feed) -> DataFrame:
    from paddock.streaming.legacy import lap_file_stream, pit_file_stream, run_legacy_stream

    wh = run_warehouse(spark, f"stream-{feed.table}")
    landing = f"{wh.root}/raw/{feed.table}"
    rows = read_legacy(spark, tables_dir, feed)
    if feed is LAP_TIMES:
        land_lap_csv(rows, landing)
        files = lap_file_stream(spark, landing)
    else:
        land_pit_json(rows, landing)
        files = pit_file_stream(spark, landing)
    run_legacy_stream(spark, files, feed, wh, f"{wh.root}/_checkpoints/{feed.table}").awaitTermination()
    return read_legacy_table(spark, wh, feed).drop("ingest_date")


def stream_lap_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the lap table current from a stream of landed lap files."""
    return _legacy_stream(spark, tables_dir, LAP_TIMES)


def stream_pit_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the pit-stop table current from a stream of landed pit-stop files."""
    return _legacy_stream(spark, tables_dir, PIT_STOPS)


def ingest_new_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every page table into a raw zone, then let the batch watcher
    refresh each complete date in order; returns the processing log."""
    from paddock.streaming.batches import land_pages, processing_log, run_batch_watcher

    wh = run_warehouse(spark, "new-batches")
    raw = f"{wh.root}/raw"
    dates = batch_dates(spark, tables_dir)
    for name, pages in pipeline.load_pages(spark, tables_dir).items():
        land_pages(pages, raw, name, dates)
    run_batch_watcher(spark, raw, wh, f"{wh.root}/_checkpoints/batches").awaitTermination()
    return processing_log(spark, wh)


def overdue_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch the landed feeds as a stream; every feed still missing a week after the first one of its date."""
    from paddock.streaming.overdue import OVERDUE_SCHEMA, landed_feeds, run_overdue_watcher

    wh = run_warehouse(spark, "overdue")
    path = wh.path("control", "overdue_feeds")
    run_overdue_watcher(landed_feeds(spark, tables_dir), path, f"{wh.root}/_checkpoints/overdue").awaitTermination()
    return spark.read.schema(OVERDUE_SCHEMA).parquet(path)
