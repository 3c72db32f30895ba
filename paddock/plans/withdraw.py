"""Take a faulty batch back out of the stored tables, without replaying the others."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from paddock.operators import storage
from paddock.plans import marts
from paddock.plans.feeds import FEEDS
from paddock.plans.ingest import STANDINGS, read_race_results, scored_finishes_step, standings_step
from paddock.plans.state import ArchiveState
from paddock.sources.pages import SNAPSHOT_FEEDS
from paddock.warehouse import PRESENTATION, PROCESSED, Warehouse


def withdraw_batch(spark: SparkSession, tables_dir: str, date: dt.date, warehouse: Warehouse) -> None:
    """Bring every stored table to the state it would have if batch ``date`` had never landed.

    Rows that the batch wrote and no later one replaced go, and what the landed
    pages of earlier batches had for their keys returns. Only partitions with
    such rows are rewritten. A snapshot table changes only if it holds this
    batch. A date that never landed, or was withdrawn before, changes nothing.
    """
    before = ArchiveState(spark, tables_dir, date - dt.timedelta(days=1), created=F.current_timestamp())
    of_batch = F.col("ingestion_date").eqNullSafe(F.lit(date))
    for name in SNAPSHOT_FEEDS:
        if not spark.read.parquet(warehouse.path(PROCESSED, name)).where(of_batch).isEmpty():
            storage.write_table(spark, before.table(name), warehouse, PROCESSED, name, FEEDS[name].partition_by)
    for name in ("results", "qualifying"):
        feed = FEEDS[name]
        earlier = before.stored(name).select(*feed.output, *feed.stored_extra)
        storage.withdraw(spark, of_batch, earlier, warehouse, PROCESSED, name, feed.upsert_keys, feed.partition_by)

    seasons = storage.withdraw(
        spark, of_batch, before.race_results, warehouse, PRESENTATION, "race_results", marts.RACE_RESULTS_KEYS, ("season",)
    )
    scored_finishes_step(spark, warehouse)
    left = read_race_results(spark, warehouse).where(storage.partition_filter(seasons, ("season",))) if seasons else None
    gone = bool(seasons) and left.select("season").distinct().count() < len(seasons)
    for table, group in STANDINGS.items():
        if gone:  # a season without any result left has no standings to replace its old ones
            fresh = marts.standings(read_race_results(spark, warehouse), group)
            storage.write_table(spark, fresh, warehouse, PRESENTATION, table, ("race_year",))
        else:
            standings_step(spark, date, warehouse, table, seasons)
