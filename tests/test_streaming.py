"""Streams apply each landed file once, in date order, and survive restarts."""

import datetime as dt
from paddock.sources.pages import BATCH_ORDER
from paddock.streaming import overdue


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _files(spark, root, table):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(path, True)
    out = []
    while it.hasNext():
        status = it.next()
        out.append((status.getPath().toString(), status.getModificationTime()))
    return sorted(out)


def missing_after_a_week(landed):
    dates = {day for _, day in landed}
    week = dt.timedelta(days=7)
    return sorted((day, feed, day + week) for day in dates if max(dates) >= day + week for feed in BATCH_ORDER if (feed, day) not in landed)


def test_overdue_feeds_over_restarts(spark, warehouse):
    days = [dt.date(2025, 3, 2) + dt.timedelta(days=7 * i) for i in range(5)]
    landed = {(feed, day) for i, day in enumerate(days) for j, feed in enumerate(BATCH_ORDER) if (i + j) % 4}
    folder, path, checkpoint = (warehouse.path("overdue", name) for name in ("landed", "found", "checkpoint"))
    schema = "feed STRING, file_date DATE"
    for until in range(1, len(days) + 1):
        now = {pair for pair in landed if pair[1] in days[:until]}
        new = [pair for pair in sorted(now) if pair[1] == days[until - 1]]
        spark.createDataFrame(new * 2, schema).coalesce(1).write.mode("append").json(folder)
        for _ in range(2):  # the second start finds nothing new
            overdue.run_overdue_watcher(spark.readStream.schema(schema).json(folder), path, checkpoint).awaitTermination()
        found = spark.read.schema(overdue.OVERDUE_SCHEMA).parquet(path)
        assert sorted(map(tuple, found.collect())) == missing_after_a_week(now)
