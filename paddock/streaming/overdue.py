"""Name the feeds of a batch date that have not landed a week after the first one did.

Each batch date has a keyed state: the feeds landed so far. Its timer runs in
the time of the batch dates themselves, so a replay gives the same answer on
any day. State, timers and the written rows all go with the stream's checkpoint.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from paddock.plans.feeds import FEEDS
from paddock.sources.pages import BATCH_ORDER, table_path

ALLOWED = dt.timedelta(hours=168)
OVERDUE_SCHEMA = "file_date DATE, feed STRING, deadline DATE"
_EPOCH = dt.date(1970, 1, 1)


def landed_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stream of ``feed`` and ``file_date`` from the landed page tables; only the date is read."""
    def landed(name: str) -> DataFrame:
        # as a pattern, since a stream takes a plain path for a folder and a table may be one file
        path = f"{table_path(tables_dir, FEEDS[name].pages.table)}*"
        return spark.readStream.schema("file_date DATE").parquet(path).select(F.lit(name).alias("feed"), "file_date")

    return reduce(DataFrame.unionByName, map(landed, BATCH_ORDER))


def _watch(key: tuple, landed: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    (date,) = key
    seen, reported = state.get if state.exists else ([], False)
    deadline = date + ALLOWED
    if state.hasTimedOut:
        state.update((seen, True))  # kept, so that a feed landing still later doesn't start the wait again
        missing = [name for name in BATCH_ORDER if name not in seen]
        if missing:
            yield pd.DataFrame({"file_date": date, "feed": missing, "deadline": deadline})
        return
    state.update((sorted({*seen, *(name for rows in landed for name in rows["feed"])}), reported))
    if not reported:
        # timers go off once the newest date is later than their time
        due = (deadline - _EPOCH) // dt.timedelta(milliseconds=1) - 1
        state.setTimeoutTimestamp(max(due, state.getCurrentWatermarkMs() + 1))


def overdue_feeds(landed: DataFrame) -> DataFrame:
    """``file_date``, ``feed`` and ``deadline`` of every feed still missing once a date a week later has landed.

    ``landed`` is a stream of ``feed`` and ``file_date``; a feed may report a date any number of times.
    """
    seconds = F.timestamp_seconds(F.unix_date("file_date").cast("long") * 86_400)
    timed = landed.withColumn("at", seconds).withWatermark("at", "0 seconds")
    return timed.groupBy("file_date").applyInPandasWithState(
        _watch, OVERDUE_SCHEMA, "seen ARRAY<STRING>, reported BOOLEAN", "append", GroupStateTimeout.EventTimeTimeout
    )


def run_overdue_watcher(landed: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append overdue feeds to the table at ``path``, each once, however often the stream is stopped and started."""
    writer = overdue_feeds(landed).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
    return writer.start(path)
