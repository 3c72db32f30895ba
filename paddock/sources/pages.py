"""Landed API pages.

Each row of a page table is one page of one API response: ``file_date``
(the batch folder) and ``MRData``, the response envelope holding ``total``,
``limit``, ``offset`` and the record list. Schemas are declared rather than
inferred so that an empty list or a field missing from a whole batch cannot
break analysis, and so the Parquet reader loads only the leaves we use.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_ENVELOPE = "total: STRING, `limit`: STRING, offset: STRING"

CIRCUIT_RECORD = (
    "circuitId: STRING, circuitName: STRING, url: STRING, "
    "Location: STRUCT<lat: STRING, long: STRING, locality: STRING, country: STRING>"
)
CONSTRUCTOR_RECORD = "constructorId: STRING, name: STRING, nationality: STRING"
DRIVER_RECORD = (
    "driverId: STRING, permanentNumber: STRING, givenName: STRING, familyName: STRING, "
    "dateOfBirth: STRING, nationality: STRING"
)
RACE_RECORD = (
    "season: STRING, round: STRING, raceName: STRING, "
    "Circuit: STRUCT<circuitId: STRING>, date: STRING, time: STRING"
)
RESULT_ENTRY = (
    "number: STRING, position: STRING, points: STRING, "
    "Driver: STRUCT<driverId: STRING>, Constructor: STRUCT<constructorId: STRING>, "
    "grid: STRING, laps: STRING, status: STRING, Time: STRUCT<time: STRING>"
)
QUALIFYING_ENTRY = (
    "number: STRING, position: STRING, Driver: STRUCT<driverId: STRING>, "
    "Constructor: STRUCT<constructorId: STRING>, Q1: STRING, Q2: STRING, Q3: STRING"
)
_RACE_HEAD = "season: STRING, round: STRING, raceName: STRING, Circuit: STRUCT<circuitId: STRING>, date: STRING"


@dataclass(frozen=True)
class PageFeed:
    """Where one API object's records sit inside its page envelope."""

    feed: str  # processed table name: circuits, races, ...
    table: str  # landed page table name
    container: str  # envelope field holding the list, e.g. RaceTable
    list_field: str  # list of records, e.g. Races
    record: str  # DDL of one record
    inner_list: str | None = None  # nested entries for results and qualifying

    @property
    def record_path(self) -> str:
        return f"MRData.{self.container}.{self.list_field}"

    @property
    def envelope(self) -> str:
        """Schema of one response document."""
        return (
            f"MRData STRUCT<{_ENVELOPE}, {self.container}: "
            f"STRUCT<{self.list_field}: ARRAY<STRUCT<{self.record}>>>>"
        )

    @property
    def schema(self) -> str:
        return f"file_date DATE, {self.envelope}"


CIRCUITS = PageFeed("circuits", "circuit_pages", "CircuitTable", "Circuits", CIRCUIT_RECORD)
CONSTRUCTORS = PageFeed(
    "constructors", "constructor_pages", "ConstructorTable", "Constructors", CONSTRUCTOR_RECORD
)
DRIVERS = PageFeed("drivers", "driver_pages", "DriverTable", "Drivers", DRIVER_RECORD)
RACES = PageFeed("races", "race_pages", "RaceTable", "Races", RACE_RECORD)
RESULTS = PageFeed(
    "results",
    "result_pages",
    "RaceTable",
    "Races",
    f"{_RACE_HEAD}, Results: ARRAY<STRUCT<{RESULT_ENTRY}>>",
    inner_list="Results",
)
QUALIFYING = PageFeed(
    "qualifying",
    "qualifying_pages",
    "RaceTable",
    "Races",
    f"{_RACE_HEAD}, QualifyingResults: ARRAY<STRUCT<{QUALIFYING_ENTRY}>>",
    inner_list="QualifyingResults",
)

PAGE_FEEDS: dict[str, PageFeed] = {
    f.feed: f for f in (CIRCUITS, CONSTRUCTORS, DRIVERS, RACES, RESULTS, QUALIFYING)
}
SNAPSHOT_FEEDS = ("circuits", "constructors", "drivers", "races")
BATCH_ORDER = ("circuits", "races", "constructors", "drivers", "results", "qualifying")


def table_path(tables_dir: str, table: str) -> str:
    """Path of a landed table stored as ``<dir>/<table>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def read_pages(spark: SparkSession, tables_dir: str, feed: str | PageFeed) -> DataFrame:
    """All landed pages of one feed, with the declared envelope schema."""
    spec = PAGE_FEEDS[feed] if isinstance(feed, str) else feed
    return spark.read.schema(spec.schema).parquet(table_path(tables_dir, spec.table))


def scan_json(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Line-delimited JSON, one envelope per line; schema declared when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def batch_folder(root: str, system: str, obj: str, date) -> str:
    """Dated raw folder ``<root>/<system>/<object>/year=YYYY/month=MM/day=DD``."""
    return f"{root.rstrip('/')}/{system}/{obj}/year={date:%Y}/month={date:%m}/day={date:%d}"


def scan_batch(spark: SparkSession, root: str, system: str, obj: str, date, schema: str) -> DataFrame:
    """One day's landed JSON for an API object."""
    return scan_json(spark, batch_folder(root, system, obj, date), schema)
