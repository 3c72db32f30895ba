"""Fold a sequence of batches into the state a replay would leave.

Replaying batches in date order with "replace the snapshot" or "upsert on
keys" has a closed form: the latest snapshot, or the latest row per key
among accepted batches. Computing it in one keyed pass is how backfills and
audits rebuild history at scale; the weekly jobs apply the same rules one
batch at a time, and the two agree.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def upto(batches: DataFrame, date: dt.date | None, column: str = "ingestion_date") -> DataFrame:
    return batches if date is None else batches.filter(F.col(column) <= F.lit(date))


def snapshot_as_of(batches: DataFrame, date: dt.date | None = None, column: str = "ingestion_date") -> DataFrame:
    """Rows of the latest batch at or before ``date`` (a snapshot replaced whole each batch)."""
    b = upto(batches, date, column)
    return b.filter(F.col(column) == F.lit(b.agg(F.max(column)).first()[0]))


def any_null(keys: Sequence[str]) -> Column:
    """Whether any of the columns is NULL."""
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def accepted_batches(
    batches: DataFrame, keys: Sequence[str], column: str = "ingestion_date", suspects: Sequence[dt.date] | None = None
) -> DataFrame:
    """The batches without a NULL key; one with a NULL key is refused whole.

    The refused dates are found first, in one small aggregate, and left out by a
    literal filter. So no rows are shuffled by date, where the first batch holds
    most of them, and the filter reaches the scan. ``suspects`` names the only
    dates that can hold a NULL key, if that is known; no others are looked through.
    """
    if suspects is not None and not suspects:
        return batches
    looked_through = batches if suspects is None else batches.filter(F.col(column).isin(list(suspects)))
    faulty = looked_through.filter(any_null(keys)).select(column).distinct().collect()
    refused = [row[0] for row in faulty if row[0] is not None]
    return batches.filter(F.col(column).isNull() | ~F.col(column).isin(refused)) if refused else batches


def versions(
    snapshots: DataFrame, keys: Sequence[str], details: Sequence[str], column: str = "ingestion_date"
) -> DataFrame:
    """Every version of each key's details, with the snapshot dates between which it held.

    ``snapshots`` has at most one row per key and date. A version ends where the
    details change or the key is missing from a snapshot: ``valid_to`` is the
    date of that snapshot, NULL for versions that still hold. NULLs equal each other.
    """
    # One row per snapshot date: small enough to broadcast, so no rows are shuffled by date.
    dates = sorted(row[0] for row in snapshots.select(column).distinct().collect())
    calendar = [(day, i, after) for i, (day, after) in enumerate(zip(dates, [*dates[1:], None]))]
    calendar = snapshots.sparkSession.createDataFrame(calendar, f"{column} DATE, _number INT, _next DATE")
    in_order = Window.partitionBy(*keys).orderBy("_number")
    now = F.struct(*details)
    goes_on = (F.lag("_number").over(in_order) == F.col("_number") - 1) & F.lag(now).over(in_order).eqNullSafe(now)
    numbered = (
        snapshots.join(F.broadcast(calendar), column)
        .withColumn("_begins", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
        .withColumn("_version", F.sum("_begins").over(in_order))
    )
    return numbered.groupBy(*keys, *details, "_version").agg(
        F.min(column).alias("valid_from"), F.max_by("_next", "_number").alias("valid_to")
    ).drop("_version")
