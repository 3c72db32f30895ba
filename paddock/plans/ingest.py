"""Weekly batch steps against a :class:`~paddock.warehouse.Warehouse`.

Each step takes one batch date, reads only that date's landed rows (the
date filter reaches the Parquet scan), reports load checks, and writes the
processed or presentation table: snapshots are replaced whole, facts are
upserted on their keys, standings are rewritten for the seasons the batch
touched.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import storage
from paddock.operators.quality import missing_profile, rows_per_key
from paddock.plans import marts
from paddock.plans.feeds import FEEDS, dedupe_batches, duplicate_report, typed_records
from paddock.plans.legacy import file_batch, rows_per_race, set_aside, stored_columns
from paddock.sources.legacy import RACE_BLOCK, LegacyFeed, with_race_block
from paddock.sources.pages import SNAPSHOT_FEEDS
from paddock.warehouse import PRESENTATION, PROCESSED, Warehouse

QUALITY = "quality"

PROCESSED_SCHEMAS = {
    "circuits": "circuit_id STRING, circuit_name STRING, circuit_country STRING, circuit_locality STRING, "
    "lat STRING, long STRING, url STRING, ingestion_date DATE",
    "constructors": "constructor_id STRING, constructors_name STRING, constructors_nationality STRING, "
    "ingestion_date DATE",
    "drivers": "driver_id STRING, family_name STRING, given_name STRING, date_of_birth DATE, "
    "driver_nationality STRING, driver_number INT, ingestion_date DATE",
    "races": "race_id STRING, circuit_id STRING, race_date DATE, race_time STRING, race_name STRING, "
    "round INT, ingestion_date DATE, season INT",
    "results": "race_id STRING, circuit_id STRING, constructor_id STRING, driver_id STRING, total_time STRING, "
    "grid INT, laps INT, car_number INT, points INT, position INT, status STRING, ingestion_date DATE, season INT",
    "qualifying": "race_id STRING, circuit_id STRING, constructor_id STRING, driver_id STRING, q1 STRING, "
    "q2 STRING, q3 STRING, car_number INT, position INT, ingestion_date DATE, season INT",
}
RACE_RESULTS_SCHEMA = (
    "round INT, race_name STRING, race_date DATE, circuit_country STRING, circuit_locality STRING, "
    "driver_name STRING, driver_nationality STRING, car_number INT, constructors_name STRING, grid INT, "
    "laps INT, total_time STRING, points INT, position INT, status STRING, race_id STRING, "
    "constructor_id STRING, driver_id STRING, circuit_id STRING, ingestion_date DATE, created_date TIMESTAMP, "
    "season INT"
)


@dataclass
class StepReport:
    """Load checks of one step, as lazy DataFrames (nothing is collected)."""

    table: str
    checks: dict[str, DataFrame]
    # partitions an upsert touched: [] for an empty batch, None when unknown
    touched: list | None = None
    # the rows the step loaded (lazy; recomputing reads only the batch's pages)
    batch: DataFrame | None = None

    def rows(self) -> DataFrame:
        """The checks in one shape: table, check, key (JSON of the key
        values), column_name, count, missing."""
        frames = []
        for check, df in self.checks.items():
            cols = set(df.columns)
            if {"column_name", "nulls", "missing"} <= cols:
                frames.append(
                    df.select(
                        F.lit(self.table).alias("table"),
                        F.lit(check).alias("check"),
                        F.lit(None).cast("string").alias("key"),
                        "column_name",
                        F.col("nulls").cast("long").alias("count"),
                        F.col("missing").cast("long"),
                    )
                )
            else:
                count_col = "count" if "count" in cols else "rows"
                keys = [c for c in df.columns if c not in (count_col, "ingestion_date")]
                frames.append(
                    df.select(
                        F.lit(self.table).alias("table"),
                        F.lit(check).alias("check"),
                        (F.to_json(F.struct(*keys)) if keys else F.lit(None).cast("string")).alias("key"),
                        F.lit(None).cast("string").alias("column_name"),
                        F.col(count_col).cast("long").alias("count"),
                        F.lit(None).cast("long").alias("missing"),
                    )
                )
        union = frames[0]
        for f in frames[1:]:
            union = union.unionByName(f)
        return union


def keep_reports_of(spark: SparkSession, warehouse: Warehouse, reports: list[StepReport], date: dt.date) -> None:
    """Store the load checks of a batch as ``quality/load_checks/ingestion_date=D``
    in one job; rerunning a date replaces its checks."""
    if not reports:
        return
    union = reports[0].rows()
    for r in reports[1:]:
        union = union.unionByName(r.rows())
    (
        storage.clustered(union.withColumn("ingestion_date", F.lit(date)), ("table", "check"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ingestion_date")
        .parquet(warehouse.path(QUALITY, "load_checks"))
    )


def batch_sizes(pages: dict[str, DataFrame], date: dt.date, names) -> dict[str, int]:
    """Records delivered for one date by several feeds (inner entries for
    results and qualifying), in one job, summed from list sizes without
    flattening."""
    frames = []
    for name in names:
        spec = FEEDS[name].pages
        records = F.coalesce(F.col(spec.record_path), F.array())
        if spec.inner_list is None:
            size = F.size(records)
        else:
            size = F.aggregate(records, F.lit(0), lambda acc, r: acc + F.size(F.coalesce(r[spec.inner_list], F.array())))
        frames.append(
            pages[name]
            .filter(F.col("file_date") == F.lit(date))
            .select(F.lit(name).alias("feed"), size.cast("long").alias("n"))
        )
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    counts = {r["feed"]: r["records"] for r in union.groupBy("feed").agg(F.sum("n").alias("records")).collect()}
    return {name: int(counts.get(name) or 0) for name in names}


def processed_path(warehouse: Warehouse, name: str) -> str:
    return warehouse.path(PROCESSED, name)


def processed_schema(name: str) -> str:
    """Stored schema of a processed API table (declared, so reads skip footers)."""
    return PROCESSED_SCHEMAS[name]


def read_processed(spark: SparkSession, warehouse: Warehouse, name: str, stored: bool = False) -> DataFrame:
    feed = FEEDS[name]
    cols = [*feed.output, *feed.stored_extra] if stored else list(feed.output)
    return storage.read_stored(spark, processed_path(warehouse, name), cols, processed_schema(name))


def ingest_feed(
    spark: SparkSession,
    pages: DataFrame,
    name: str,
    date: dt.date,
    warehouse: Warehouse,
    keep_reports: bool = False,
    nonempty: bool | None = None,
    with_reports: bool = True,
) -> StepReport:
    """Load one batch date of an API feed into its processed table.

    Snapshot feeds replace the table whole and refuse an empty snapshot;
    results and qualifying are upserted on the four ids and refuse NULL
    keys; an empty fact batch is a no-op. ``pages`` may hold other dates;
    only ``date`` is read. The returned checks are lazy; with
    ``keep_reports`` they are stored at once. ``nonempty`` passes a
    feed's emptiness when the caller already measured it (an empty fact
    batch then skips the upsert); without ``with_reports`` no checks are
    planned.
    """
    feed = FEEDS[name]
    batch_pages = pages.filter(F.col("file_date") == F.lit(date))
    records = typed_records(batch_pages, feed)
    clean = dedupe_batches(records, feed)
    checks = {}
    if with_reports or keep_reports:
        checks = {
            "duplicates": duplicate_report(records, feed),
            "missing": missing_profile(clean.select(*feed.output), name),
        }
    report = StepReport(name, checks, batch=clean.select(*feed.output))
    if name in SNAPSHOT_FEEDS:
        if nonempty is None:
            nonempty = not records.isEmpty()
        if not nonempty:
            raise storage.BatchRejected(f"{name}: the snapshot of {date} holds no records")
        storage.write_table(spark, clean.select(*feed.output), warehouse, PROCESSED, name, feed.partition_by)
    elif nonempty is False and storage.table_exists(spark, warehouse.name(PROCESSED, name)):
        report.touched = []
    else:
        report.touched = storage.upsert(
            spark,
            clean.select(*feed.output, *feed.stored_extra),
            warehouse,
            PROCESSED,
            name,
            feed.upsert_keys,
            feed.partition_by,
        )
    if keep_reports:
        keep_reports_of(spark, warehouse, [report], date)
    return report


def ingest_legacy(
    spark: SparkSession,
    rows: DataFrame,
    feed: LegacyFeed,
    date: dt.date,
    warehouse: Warehouse,
    load_time=None,
    keep_reports: bool = True,
) -> StepReport:
    """Load one legacy file (batch date) into its stored table.

    Rows with a NULL key are set aside to ``quarantine/<table>``; exact
    repeats count once; a key carried by two different rows rejects the file
    before anything is written; the rest is upserted on the key into the
    table partitioned by race, in blocks of races. ``ingest_date`` stamps the load time.
    """
    batch = rows.filter(F.col("file_date") == F.lit(date))
    aside = set_aside(batch, feed)
    stamp = F.current_timestamp() if load_time is None else F.lit(load_time).cast("timestamp")
    clean = file_batch(batch, feed).select(
        *stored_columns(feed),
        stamp.alias("ingest_date"),
        F.date_format("file_date", "yyyy-MM-dd").alias("file_date"),
    )
    storage.check_keys(clean, feed.keys)
    (
        aside.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_date")
        .parquet(warehouse.path("quarantine", feed.table))
    )
    storage.upsert(spark, with_race_block(clean), warehouse, PROCESSED, feed.table, feed.keys, (RACE_BLOCK,), checked=True)
    stored = read_legacy_table(spark, warehouse, feed)
    report = StepReport(feed.table, {"rows_per_race": rows_per_race(stored, feed.table)})
    if keep_reports:
        keep_reports_of(spark, warehouse, [report], date)
    return report


def read_legacy_table(spark: SparkSession, warehouse: Warehouse, feed: LegacyFeed) -> DataFrame:
    """A stored legacy table with its declared column types."""
    return storage.read_stored(
        spark,
        warehouse.path(PROCESSED, feed.table),
        [*stored_columns(feed), "ingest_date", "file_date"],
        feed.stored_schema,
    )


# -- marts ---------------------------------------------------------------------


def race_results_step(
    spark: SparkSession,
    date: dt.date,
    warehouse: Warehouse,
    keep_reports: bool = True,
    results_batch: DataFrame | None = None,
) -> StepReport:
    """Denormalise batch ``date``'s processed results and upsert them into
    the presentation race_results (partitioned by season).

    ``results_batch`` is the batch the results step just loaded (the rows
    that now carry ``date``); without it they are read back from the
    processed table. The returned report's ``touched`` lists the seasons
    written.
    """
    results = results_batch
    if results is None:
        results = read_processed(spark, warehouse, "results").filter(F.col("ingestion_date") == F.lit(date))
    rows = marts.denormalise(
        results,
        read_processed(spark, warehouse, "races"),
        read_processed(spark, warehouse, "circuits"),
        read_processed(spark, warehouse, "drivers"),
        read_processed(spark, warehouse, "constructors"),
    )
    # keys are unique and present: the batch's results were validated on load
    # and each inner join matches at most one row of a deduped snapshot
    touched = storage.upsert(
        spark, rows, warehouse, PRESENTATION, "race_results", marts.RACE_RESULTS_KEYS, ("season",), checked=True
    )
    stored = read_race_results(spark, warehouse)
    checks = {}
    if keep_reports:
        checks = {"rows_per_race": rows_per_key(stored, "race_id"), "rows": stored.agg(F.count(F.lit(1)).alias("rows"))}
    report = StepReport("race_results", checks, touched=touched)
    if keep_reports:
        keep_reports_of(spark, warehouse, [report], date)
    return report


def read_race_results(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    return storage.read_stored(
        spark, warehouse.path(PRESENTATION, "race_results"), marts.RACE_RESULTS_COLUMNS, RACE_RESULTS_SCHEMA
    )


def scored_finishes_step(spark: SparkSession, warehouse: Warehouse) -> None:
    """Replace the scored-finishes table whole from the processed tables."""
    scored = marts.scored_finishes(
        read_processed(spark, warehouse, "results"),
        read_processed(spark, warehouse, "races"),
        read_processed(spark, warehouse, "drivers"),
        read_processed(spark, warehouse, "constructors"),
    )
    storage.write_table(spark, scored, warehouse, PRESENTATION, "scored_finishes")


STANDINGS = {
    "driver_standings": marts.DRIVER_GROUP,
    "constructor_standings": marts.CONSTRUCTOR_GROUP,
}


def standings_step(
    spark: SparkSession, date: dt.date, warehouse: Warehouse, table: str, seasons: list | None = None
) -> None:
    """Recompute the standings of every season batch ``date`` touched, from all
    of those seasons' race results, and rewrite only those season partitions.

    ``seasons`` (rows with a ``season`` field, as the race-results step
    reports them) prunes the stored race results to those season
    partitions; without it the touched seasons are found from the stored
    rows carrying ``date``.
    """
    race_results = read_race_results(spark, warehouse)
    if seasons is None:
        touched = marts.touched_seasons(race_results, date)
        picked = race_results.join(touched, race_results["season"].eqNullSafe(touched["season"]), "left_semi")
    elif not seasons:
        return
    else:
        picked = race_results.filter(storage.partition_filter(seasons, ("season",)))
    fresh = marts.standings(picked, STANDINGS[table])
    storage.replace_partitions(spark, fresh, warehouse, PRESENTATION, table, ("race_year",))


def read_standings(spark: SparkSession, warehouse: Warehouse, table: str) -> DataFrame:
    cols = ["race_year", *[{"constructors_name": "team"}.get(c, c) for c in STANDINGS[table][1:]], "total_points", "wins"]
    return spark.table(warehouse.name(PRESENTATION, table)).select(*cols)
