"""The six API feeds: how a page's records become processed rows.

A :class:`Feed` declares the typed projection of one record, the dedupe key
and order, and how the processed table is written. The same declarations
serve one batch date (the weekly job) and all dates at once (backfills and
audits), because every row keeps its batch date as ``ingestion_date``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import StructRef, lenient_int, race_key, strict_date
from paddock.operators.dedupe import dedupe, latest
from paddock.operators.quality import duplicate_keys
from paddock.sources.pages import PAGE_FEEDS, PageFeed, read_pages

R = StructRef("r")
E = StructRef("e")


def _circuits() -> list[Column]:
    return [
        R.circuitId.alias("circuit_id"),
        R.circuitName.alias("circuit_name"),
        R.Location.country.alias("circuit_country"),
        R.Location.locality.alias("circuit_locality"),
        R.Location.lat.alias("lat"),
        R.Location.long.alias("long"),
        R.url.alias("url"),
    ]


def _constructors() -> list[Column]:
    return [
        R.constructorId.alias("constructor_id"),
        R["name"].alias("constructors_name"),
        R.nationality.alias("constructors_nationality"),
    ]


def _drivers() -> list[Column]:
    return [
        R.driverId.alias("driver_id"),
        R.familyName.alias("family_name"),
        R.givenName.alias("given_name"),
        strict_date(R.dateOfBirth).alias("date_of_birth"),
        R.nationality.alias("driver_nationality"),
        lenient_int(R.permanentNumber).alias("driver_number"),
    ]


def _races() -> list[Column]:
    return [
        race_key(R.raceName, R["round"], R.season).alias("race_id"),
        R.Circuit.circuitId.alias("circuit_id"),
        strict_date(R["date"]).alias("race_date"),
        R.time.alias("race_time"),
        R.raceName.alias("race_name"),
        lenient_int(R["round"]).alias("round"),
        lenient_int(R.season).alias("season"),
    ]


def _results() -> list[Column]:
    return [
        race_key(R.raceName, R["round"], R.season).alias("race_id"),
        R.Circuit.circuitId.alias("circuit_id"),
        E.Constructor.constructorId.alias("constructor_id"),
        E.Driver.driverId.alias("driver_id"),
        E.Time.time.alias("total_time"),
        lenient_int(E.grid).alias("grid"),
        lenient_int(E.laps).alias("laps"),
        lenient_int(E.number).alias("car_number"),
        lenient_int(E.points).alias("points"),
        lenient_int(E.position).alias("position"),
        E.status.alias("status"),
    ]


def _qualifying() -> list[Column]:
    return [
        race_key(R.raceName, R["round"], R.season).alias("race_id"),
        R.Circuit.circuitId.alias("circuit_id"),
        E.Constructor.constructorId.alias("constructor_id"),
        E.Driver.driverId.alias("driver_id"),
        E.Q1.alias("q1"),
        E.Q2.alias("q2"),
        E.Q3.alias("q3"),
        lenient_int(E.number).alias("car_number"),
        lenient_int(E.position).alias("position"),
    ]


FOUR_IDS = ("race_id", "driver_id", "constructor_id", "circuit_id")


@dataclass(frozen=True)
class Feed:
    pages: PageFeed
    project: Callable[[], list[Column]]
    columns: tuple[str, ...]  # output order, without ingestion_date
    key: tuple[str, ...]  # one row per key and batch
    order: tuple  # dedupe order: names ascending NULLs first, or Columns
    upsert_keys: tuple[str, ...] | None = None  # None: snapshot replaced whole
    partition_by: tuple[str, ...] = ()
    stored_extra: tuple[str, ...] = ()  # partition helper columns kept in storage only

    @property
    def name(self) -> str:
        return self.pages.feed

    @property
    def output(self) -> tuple[str, ...]:
        return (*self.columns, "ingestion_date")


def _rest(columns: tuple[str, ...], *first: str) -> tuple[str, ...]:
    return tuple(c for c in columns if c not in first)


_C = ("circuit_id", "circuit_name", "circuit_country", "circuit_locality", "lat", "long", "url")
_K = ("constructor_id", "constructors_name", "constructors_nationality")
_D = ("driver_id", "family_name", "given_name", "date_of_birth", "driver_nationality", "driver_number")
_RA = ("race_id", "circuit_id", "race_date", "race_time", "race_name", "round", "season")
_RE = (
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
)
_Q = ("race_id", "circuit_id", "constructor_id", "driver_id", "q1", "q2", "q3", "car_number", "position")

FEEDS: dict[str, Feed] = {
    "circuits": Feed(
        PAGE_FEEDS["circuits"], _circuits, _C, ("circuit_id",), ("circuit_name", *_rest(_C, "circuit_id", "circuit_name"))
    ),
    "constructors": Feed(
        PAGE_FEEDS["constructors"], _constructors, _K, ("constructor_id",), ("constructors_name", "constructors_nationality")
    ),
    "drivers": Feed(
        PAGE_FEEDS["drivers"], _drivers, _D, ("driver_id",), ("given_name", *_rest(_D, "driver_id", "given_name"))
    ),
    "races": Feed(
        PAGE_FEEDS["races"],
        _races,
        _RA,
        ("race_id",),
        (latest("race_date"), *_rest(_RA, "race_id", "race_date")),
        partition_by=("season",),
    ),
    "results": Feed(
        PAGE_FEEDS["results"],
        _results,
        _RE,
        ("race_id", "driver_id"),
        ("constructor_id", *_rest(_RE, "race_id", "driver_id", "constructor_id")),
        upsert_keys=FOUR_IDS,
        partition_by=("season",),
        stored_extra=("season",),
    ),
    "qualifying": Feed(
        PAGE_FEEDS["qualifying"],
        _qualifying,
        _Q,
        ("race_id", "driver_id"),
        ("constructor_id", *_rest(_Q, "race_id", "driver_id", "constructor_id")),
        upsert_keys=FOUR_IDS,
        partition_by=("season",),
        stored_extra=("season",),
    ),
}


def explode_pages(pages: DataFrame, feed: Feed) -> DataFrame:
    """One row per record (per inner entry for results and qualifying), with
    ``file_date`` and the record as ``r`` (and the entry as ``e``)."""
    spec = feed.pages
    races = pages.select("file_date", F.explode(F.col(spec.record_path)).alias("r"))
    if spec.inner_list is None:
        return races
    return races.select("file_date", "r", F.explode(F.col(f"r.{spec.inner_list}")).alias("e"))


def typed_records(pages: DataFrame, feed: Feed) -> DataFrame:
    """Typed records before dedupe, stamped ``ingestion_date`` = batch date."""
    extra = [lenient_int(R.season).alias("season")] if "season" in feed.stored_extra else []
    return explode_pages(pages, feed).select(
        *feed.project(), F.col("file_date").alias("ingestion_date"), *extra
    )


def dedupe_batches(records: DataFrame, feed: Feed) -> DataFrame:
    """One row per key within each batch date, by the feed's order; remaining
    ties are between identical rows."""
    return dedupe(records, ("ingestion_date", *feed.key), feed.order)


def duplicate_report(records: DataFrame, feed: Feed) -> DataFrame:
    """Keys repeated within a batch before dedupe, with counts."""
    return duplicate_keys(records, ("ingestion_date", *feed.key))


def pages_of(spark: SparkSession, tables_dir: str, feed: Feed, date: dt.date | None = None, upto: bool = False) -> DataFrame:
    """Landed pages of a feed: one date, all dates up to one, or all."""
    pages = read_pages(spark, tables_dir, feed.pages)
    if date is None:
        return pages
    cond = F.col("file_date") <= F.lit(date) if upto else F.col("file_date") == F.lit(date)
    return pages.filter(cond)


def processed_batches(spark: SparkSession, tables_dir: str, name: str, date: dt.date | None = None, upto: bool = True) -> DataFrame:
    """Deduped processed rows of every batch (or up to ``date``), typed and stamped."""
    feed = FEEDS[name]
    return dedupe_batches(typed_records(pages_of(spark, tables_dir, feed, date, upto), feed), feed)


def batch_dates(spark: SparkSession, tables_dir: str, names=("results", "races")) -> list[dt.date]:
    """Distinct landed batch dates of the given feeds, ascending (a small list)."""
    frames = [read_pages(spark, tables_dir, FEEDS[n].pages).select("file_date") for n in names]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return [r["file_date"] for r in union.distinct().orderBy("file_date").collect()]


def latest_deliveries(
    spark: SparkSession, tables_dir: str, names, date: dt.date | None = None
) -> dict[str, dt.date | None]:
    """Per feed, the latest batch date at or before ``date`` whose pages hold
    any record, for several feeds in one job.

    A scan of one list size per page: no flattening, no shuffle of rows. A
    date whose snapshot came empty is skipped, as its load fails and leaves
    the previous snapshot in place.
    """
    frames = []
    for name in names:
        feed = FEEDS[name]
        pages = read_pages(spark, tables_dir, feed.pages)
        if date is not None:
            pages = pages.filter(F.col("file_date") <= F.lit(date))
        filled = pages.filter(F.size(F.coalesce(F.col(feed.pages.record_path), F.array())) > 0)
        frames.append(filled.select(F.lit(name).alias("feed"), "file_date"))
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    found = {r["feed"]: r["latest"] for r in union.groupBy("feed").agg(F.max("file_date").alias("latest")).collect()}
    return {name: found.get(name) for name in names}


def last_batch_date(spark: SparkSession, tables_dir: str, name: str) -> dt.date | None:
    """The latest landed batch date of one feed."""
    return read_pages(spark, tables_dir, FEEDS[name].pages).agg(F.max("file_date")).first()[0]
