"""Every job works on an archive that holds its first batch alone."""

import pytest
from pyspark.sql import functions as F

from paddock import jobs
from paddock.operators.ranking import rank_by

API_TABLES = ("circuit_pages", "constructor_pages", "driver_pages", "race_pages", "result_pages", "qualifying_pages")


@pytest.fixture(scope="module")
def first_batch(spark, small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("first"))
    for name in (*API_TABLES, "lap_times", "pit_stops"):
        rows = spark.read.parquet(f"{small}/{name}.parquet")
        first = rows.agg(F.min("file_date")).first()[0]
        rows.filter(F.col("file_date") == F.lit(first)).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize(
    "job", ["ingest_results", "ingest_lap_times", "ingest_pit_stops", "race_results", "driver_standings", "refresh_batch"]
)
def test_job_on_the_first_batch(spark, first_batch, job):
    assert getattr(jobs, job)(spark, first_batch).count() > 0


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_rank_does_not_depend_on_reused_exchanges(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        numbers = spark.range(200_000).select((F.xxhash64("id") % 150_000).alias("m"))
        wrong = rank_by(numbers, "m", partitions=16).groupBy("m").agg(F.min("rk").alias("rk"), F.count("*").alias("n")).toPandas()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    ranked = wrong.sort_values("m", ascending=False)
    assert (ranked["rk"] == ranked["n"].cumsum() - ranked["n"] + 1).all()
