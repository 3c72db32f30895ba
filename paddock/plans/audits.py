"""Audits and reports over landed pages and processed tables.

These answer load-check questions (are responses complete, which keys
repeat, which rows would a join drop) and describe the data (race keys,
number parsing, status values). Each is a single declarative plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions import StructRef, full_name, lenient_int, race_key
from paddock.plans.feeds import FEEDS, explode_pages
from paddock.sources.pages import PAGE_FEEDS, PageFeed

R = StructRef("r")
E = StructRef("e")

PAGE_LIMIT = 1000


def explode_result_records(result_pages: DataFrame) -> DataFrame:
    """One untyped row per result entry, race fields repeated; text as delivered."""
    races = result_pages.select("file_date", F.col("MRData.offset").alias("page_offset"), F.explode("MRData.RaceTable.Races").alias("r"))
    entries = races.select("file_date", "page_offset", "r", F.explode("r.Results").alias("e"))
    return entries.select(
        "file_date",
        "page_offset",
        R.season.alias("season"),
        R["round"].alias("round"),
        R.raceName.alias("race_name"),
        R.Circuit.circuitId.alias("circuit_id"),
        E.Driver.driverId.alias("driver_id"),
        E.Constructor.constructorId.alias("constructor_id"),
        E.number.alias("number"),
        E.position.alias("position"),
        E.points.alias("points"),
        E.grid.alias("grid"),
        E.laps.alias("laps"),
        E.status.alias("status"),
        E.Time.time.alias("time"),
    )


def race_keys(race_pages: DataFrame) -> DataFrame:
    """Every distinct (name, round, season) triple in the calendar and its race id."""
    triples = explode_pages(race_pages, FEEDS["races"]).select(
        R.raceName.alias("race_name"), R["round"].alias("round"), R.season.alias("season")
    ).distinct()
    return triples.withColumn("race_id", race_key("race_name", "round", "season"))


def parse_numbers(result_pages: DataFrame) -> DataFrame:
    """Every distinct non-NULL numeric field text of result entries and its int value."""
    entries = explode_pages(result_pages, FEEDS["results"])
    texts = entries.select(
        F.explode(F.array(E.number, E.position, E.points, E.grid, E.laps)).alias("value")
    ).filter(F.col("value").isNotNull()).distinct()
    return texts.withColumn("as_int", lenient_int("value"))


def _entry_keys(pages: DataFrame, feed: str) -> DataFrame:
    return explode_pages(pages, FEEDS[feed]).select(
        "file_date",
        race_key(R.raceName, R["round"], R.season).alias("race_id"),
        E.Driver.driverId.alias("driver_id"),
    )


def repeated_entries(pages: DataFrame, feed: str) -> DataFrame:
    """(file_date, race_id, driver_id) pairs delivered more than once, before dedupe."""
    return (
        _entry_keys(pages, feed)
        .groupBy("file_date", "race_id", "driver_id")
        .count()
        .filter(F.col("count") > 1)
    )


_SNAPSHOT_IDS = {
    "circuits": lambda: R.circuitId,
    "constructors": lambda: R.constructorId,
    "drivers": lambda: R.driverId,
    "races": lambda: race_key(R.raceName, R["round"], R.season),
}


def snapshot_duplicate_ids(pages_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Ids repeated within one batch date of the four snapshot feeds."""
    frames = []
    for feed, pages in pages_by_feed.items():
        ids = explode_pages(pages, FEEDS[feed]).select(
            F.lit(feed).alias("feed"), "file_date", _SNAPSHOT_IDS[feed]().alias("id")
        )
        frames.append(ids)
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return union.groupBy("feed", "file_date", "id").count().filter(F.col("count") > 1)


def _declared_total() -> F.Column:
    """``MRData.total`` as a number, NULL when it is not an integer."""
    return F.col("MRData.total").try_cast("long")


def records_in_page(spec: PageFeed) -> F.Column:
    """How many records a page holds, as its ``total`` counts them."""
    records = F.coalesce(F.col(spec.record_path), F.array())
    if spec.inner_list is None:
        return F.size(records).cast("long")
    inner = F.transform(records, lambda r: F.size(F.coalesce(r[spec.inner_list], F.array())))
    return F.aggregate(inner, F.lit(0), lambda total, n: total + n).cast("long")


def page_completeness(pages_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Per feed and batch date: declared total against pages and records received.

    Expected offsets (one row per thousand declared records) are matched to
    the received ones with an anti join, so a response of any size is
    checked without gathering its offsets into one row.
    """
    frames = []
    for feed, pages in pages_by_feed.items():
        spec = PAGE_FEEDS[feed]
        rows = pages.select(
            "file_date",
            "MRData",
            F.when(F.trim(F.col("MRData.total")).rlike(r"^[+-]?[0-9]+$"), _declared_total()).alias("_total"),
        )
        stats = rows.groupBy("file_date").agg(
            F.max("_total").alias("declared"), F.count(F.lit(1)).alias("pages")
        )
        # a repeated delivery is the same page twice: pages are told apart by a
        # SHA-256 of their JSON, so the shuffle moves a digest, not the records
        digests = rows.select(
            "file_date",
            F.sha2(F.to_json("MRData"), 256).alias("_page"),
            records_in_page(spec).alias("_records"),
            F.col("MRData.offset").alias("_offset"),
        )
        distinct_pages = digests.groupBy("file_date", "_page").agg(
            F.first("_records").alias("_records"), F.first("_offset").alias("_offset")
        )
        received = distinct_pages.groupBy("file_date").agg(
            F.count(F.lit(1)).alias("distinct_pages"), F.sum("_records").alias("records")
        )
        expected = (
            stats.filter(F.col("declared") > 0)
            .select(
                "file_date",
                F.explode(
                    F.sequence(F.lit(0).cast("long"), (F.col("declared") - 1).cast("long"), F.lit(PAGE_LIMIT).cast("long"))
                ).alias("_n"),
            )
            .select("file_date", F.col("_n").cast("string").alias("_offset"))
        )
        landed = distinct_pages.select("file_date", "_offset").distinct()
        missing = (
            expected.join(landed, ["file_date", "_offset"], "left_anti")
            .groupBy("file_date")
            .agg(F.count(F.lit(1)).alias("missing_offsets"))
        )
        frames.append(
            stats.join(received, "file_date")
            .join(missing, "file_date", "left")
            .select(
                F.lit(feed).alias("feed"),
                "file_date",
                "declared",
                "pages",
                "distinct_pages",
                "records",
                F.coalesce("missing_offsets", F.lit(0)).cast("long").alias("missing_offsets"),
            )
        )
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return union.withColumn(
        "complete", F.coalesce((F.col("records") == F.col("declared")) & (F.col("missing_offsets") == 0), F.lit(False))
    )


def page_offsets(pages_by_feed: dict[str, DataFrame], page_limit: int = PAGE_LIMIT) -> DataFrame:
    """The page requests each landed response implies: offsets below the
    declared total (non-numeric totals ignored), always at least offset 0."""
    frames = []
    for feed, pages in pages_by_feed.items():
        totals = pages.select(
            "file_date",
            F.when(F.trim(F.col("MRData.total")).rlike(r"^[+-]?[0-9]+$"), _declared_total()).alias("_total"),
        ).groupBy("file_date").agg(F.coalesce(F.max("_total"), F.lit(0)).alias("total"))
        frames.append(
            totals.select(
                F.lit(feed).alias("object"),
                "file_date",
                F.explode(
                    F.sequence(
                        F.lit(0),
                        F.greatest(F.col("total") - 1, F.lit(0)).cast("int"),
                        F.lit(page_limit),
                    )
                ).alias("page_offset"),
                F.lit(page_limit).alias("page_limit"),
            )
        )
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return union


def race_deliveries(result_pages: DataFrame, races: DataFrame) -> DataFrame:
    """Per race: first and last batch carrying its results, delivery count and lateness."""
    carried = explode_pages(result_pages, FEEDS["results"]).select(
        race_key(R.raceName, R["round"], R.season).alias("race_id"), "file_date"
    )
    per_race = carried.groupBy("race_id").agg(
        F.min("file_date").alias("first_file_date"),
        F.max("file_date").alias("last_file_date"),
        F.count_distinct("file_date").alias("deliveries"),
    )
    # a NULL race id is its own group but never matches a calendar row
    joined = per_race.join(races.select("race_id", "race_date"), "race_id", "left")
    lag = F.datediff("first_file_date", "race_date")
    return joined.select(
        "race_id",
        "race_date",
        "first_file_date",
        "last_file_date",
        "deliveries",
        lag.alias("lag_days"),
        (lag > 7).alias("late"),
        (F.col("deliveries") > 1).alias("corrected"),
    )


def status_values(results: DataFrame) -> DataFrame:
    """Each distinct status (NULL included) and how many stored results carry it."""
    return results.groupBy("status").agg(F.count(F.lit(1)).alias("results"))


def orphan_results(results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Stored results the race_results joins would drop, with the reasons.

    Each result is matched against the dimension rows of its own batch
    date, with left joins so every missing match is visible.
    """
    d = "ingestion_date"
    race = races.select("race_id", d, F.col("circuit_id").alias("_race_circuit"), F.lit(True).alias("_has_race"))
    circuit = circuits.select(F.col("circuit_id").alias("_race_circuit"), d, F.lit(True).alias("_has_circuit"))
    driver = drivers.select("driver_id", d, F.lit(True).alias("_has_driver"))
    constructor = constructors.select("constructor_id", d, F.lit(True).alias("_has_constructor"))
    facts = results.select("race_id", "driver_id", "constructor_id", "circuit_id", d)
    j = (
        facts.join(race, ["race_id", d], "left")
        .join(circuit, ["_race_circuit", d], "left")
        .join(driver, ["driver_id", d], "left")
        .join(constructor, ["constructor_id", d], "left")
    )
    flags = j.select(
        "race_id",
        "driver_id",
        "constructor_id",
        "circuit_id",
        d,
        F.col("_has_race").isNull().alias("no_race"),
        F.col("_has_circuit").isNull().alias("no_circuit"),
        F.col("_has_driver").isNull().alias("no_driver"),
        F.col("_has_constructor").isNull().alias("no_constructor"),
    )
    return flags.filter(F.col("no_race") | F.col("no_circuit") | F.col("no_driver") | F.col("no_constructor"))


def stored_result_duplicates(results: DataFrame) -> DataFrame:
    """(race, driver) pairs stored more than once, with their constructors."""
    return (
        results.groupBy("race_id", "driver_id")
        .agg(F.count(F.lit(1)).alias("count"), F.array_sort(F.collect_set("constructor_id")).alias("constructors"))
        .filter(F.col("count") > 1)
    )


def rows_per_race(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored rows per race id in each table, by table then race id descending."""
    frames = [
        df.groupBy("race_id").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table"), "race_id", "rows")
        for t, df in tables.items()
    ]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return union.orderBy("table", F.col("race_id").desc())


def driver_display_names(drivers: DataFrame) -> DataFrame:
    """Both display forms of every driver's name, text kept as delivered."""
    return drivers.select(
        "driver_id",
        full_name("given_name", "family_name").alias("given_first"),
        full_name("family_name", "given_name").alias("family_first"),
    )


WEEK = dt.timedelta(hours=168)


def race_start(races: DataFrame) -> F.Column:
    """Race start instant: race_date at race_time (hh:mm:ss, 'Z' = UTC), or midnight UTC."""
    clock = F.regexp_extract(F.col("race_time"), r"^([0-9]{2}):([0-9]{2}):([0-9]{2})Z?$", 0)
    parts = F.split(F.regexp_replace(clock, "Z$", ""), ":")
    seconds = F.when(
        F.col("race_time").rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z?$"),
        parts[0].cast("long") * 3600 + parts[1].cast("long") * 60 + parts[2].cast("long"),
    ).otherwise(F.lit(0))
    return F.timestamp_seconds(F.unix_date("race_date").cast("long") * 86400 + seconds)


def weekly_windows(races: DataFrame, anchor: dt.datetime) -> DataFrame:
    """Races per 168-hour window [anchor + n*168h, anchor + (n+1)*168h), any integer n.

    The window index is computed from whole seconds, so windows before the
    epoch or the anchor are as exact as later ones; an instant on a window
    end falls in the next window.
    """
    aware = anchor if anchor.tzinfo is not None else anchor.replace(tzinfo=dt.timezone.utc)
    anchor_seconds = int(aware.timestamp())
    week = int(WEEK.total_seconds())
    start = F.unix_seconds(race_start(races))
    index = F.floor((start - F.lit(anchor_seconds)) / F.lit(week)).cast("long")
    window_start = index * F.lit(week) + F.lit(anchor_seconds)
    per_window = (
        races.filter(F.col("race_date").isNotNull())
        .select(window_start.alias("_start"))
        .groupBy("_start")
        .agg(F.count(F.lit(1)).alias("races"))
    )
    return per_window.select(
        F.timestamp_seconds("_start").alias("window_start"),
        F.timestamp_seconds(F.col("_start") + F.lit(week)).alias("window_end"),
        "races",
    )
