"""The archive's tables after a batch date, computed from landed pages.

:class:`ArchiveState` answers "what would the processed and presentation
tables hold after replaying every batch up to D?" with one declarative plan
per table instead of a replay: snapshots are the latest batch, upserted
tables the latest row per key among accepted batches. Backfills, audits and
the reports over history use it; the weekly pipeline produces the same
tables incrementally.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.history import accepted_batches, any_null, snapshot_as_of
from paddock.operators.dedupe import latest_per_key
from paddock.plans import marts
from paddock.plans.feeds import FEEDS, FOUR_IDS, latest_deliveries, pages_of, processed_batches, typed_records
from paddock.sources.pages import SNAPSHOT_FEEDS


def by_sorting(df: DataFrame) -> DataFrame:
    """The same rows, which later joins sort instead of sending them whole to every machine.

    The planner takes rows for small if their files are. Landed snapshots repeat the
    same records every week, so their files shrink to a hundredth of the rows' size.
    """
    return df.hint("merge")


class ArchiveState:
    def __init__(self, spark: SparkSession, tables_dir: str, date: dt.date | None = None, created: Column | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.date = date
        self.created = created
        self._batches: dict[str, DataFrame] = {}
        self._snapshots: dict[str, DataFrame] = {}
        self._latest: dict | None = None
        self._deliveries: dict[str, dict[dt.date, bool]] = {}

    def batches(self, name: str) -> DataFrame:
        """Deduped rows of every batch up to the state's date, with their dates (and
        storage helper columns)."""
        if name not in self._batches:
            self._batches[name] = by_sorting(processed_batches(self.spark, self.tables_dir, name, self.date, upto=True))
        return self._batches[name]

    def stored(self, name: str) -> DataFrame:
        """A processed table as stored (helper partition columns included).

        A snapshot is the deduped records of its latest delivery, found first
        so only that date is flattened; an accumulated table folds every batch.
        """
        feed = FEEDS[name]
        if name in SNAPSHOT_FEEDS:
            if name not in self._snapshots:
                if self._latest is None:
                    self._latest = latest_deliveries(self.spark, self.tables_dir, SNAPSHOT_FEEDS, self.date)
                day = self._latest[name]
                if day is None:
                    self._snapshots[name] = snapshot_as_of(self.batches(name))
                else:
                    self._snapshots[name] = by_sorting(processed_batches(self.spark, self.tables_dir, name, day, upto=False))
            return self._snapshots[name]
        return latest_per_key(self.accepted_batches(name), feed.upsert_keys, "ingestion_date")

    def table(self, name: str) -> DataFrame:
        """A processed table with its published columns."""
        return self.stored(name).select(*FEEDS[name].output)

    def deliveries(self, name: str) -> dict[dt.date, bool]:
        """The dates with records of an accumulated feed, and whether any of them lacks a key.

        One scan of the key fields alone, before rows are deduped.
        """
        if name not in self._deliveries:
            feed = FEEDS[name]
            records = typed_records(pages_of(self.spark, self.tables_dir, feed, self.date, upto=True), feed)
            dates = records.groupBy("ingestion_date").agg(F.bool_or(any_null(feed.upsert_keys))).collect()
            self._deliveries[name] = {date: lacking for date, lacking in dates if date is not None}
        return self._deliveries[name]

    def accepted_batches(self, name: str) -> DataFrame:
        """The batches of an accumulated feed that were loaded: those without a NULL key."""
        suspects = [date for date, lacking in self.deliveries(name).items() if lacking]
        return accepted_batches(self.batches(name), FEEDS[name].upsert_keys, suspects=suspects)

    @cached_property
    def race_results(self) -> DataFrame:
        """Each accepted results batch joined with the snapshots of its own date,
        then the latest row per key: the mart after upserting every batch."""
        results = self.accepted_batches("results")
        # snapshots only of the dates that results landed for, as a literal filter
        dates = list(self.deliveries("results"))

        def dims(name: str) -> DataFrame:
            return self.batches(name).filter(F.col("ingestion_date").isin(dates))

        per_batch = marts.denormalise(
            results,
            dims("races"),
            dims("circuits"),
            dims("drivers"),
            dims("constructors"),
            same_batch=True,
            created=self.created,
        )
        return by_sorting(latest_per_key(per_batch, FOUR_IDS, "ingestion_date"))

    def race_results_rebuild(self) -> DataFrame:
        """All processed results against the latest snapshots."""
        return marts.denormalise(
            self.table("results"),
            self.table("races"),
            self.table("circuits"),
            self.table("drivers"),
            self.table("constructors"),
            created=self.created,
        )

    @cached_property
    def scored_finishes(self) -> DataFrame:
        return marts.scored_finishes(
            self.table("results"), self.table("races"), self.table("drivers"), self.table("constructors")
        )

    def last_date(self) -> dt.date | None:
        """The state's date, or the latest landed results or race batch."""
        if self.date is not None:
            return self.date
        dates = self.batches("results").select("ingestion_date").unionByName(
            self.batches("races").select("ingestion_date")
        )
        return dates.agg(F.max("ingestion_date")).first()[0]
