import pytest
from pyspark.sql import functions as F

from paddock.operators import storage
from paddock.operators.dedupe import dedupe
from paddock.operators.quality import missing_profile
from paddock.warehouse import PROCESSED

SCHEMA = "k string, v int, part int"


def _rows(spark, wh, table="t"):
    df = storage.read_stored(spark, wh.path(PROCESSED, table), ["k", "v", "part"])
    return sorted(((r.k, r.v, r.part) for r in df.collect()), key=str)


def test_upsert_replaces_matches_and_keeps_the_rest(spark, warehouse):
    storage.ensure_namespaces(spark, warehouse)
    target = spark.createDataFrame([("a", 1, 1), ("b", 2, 1)], SCHEMA)
    source = spark.createDataFrame([("b", 3, 1), ("c", 4, 1)], SCHEMA)
    storage.upsert(spark, target, warehouse, PROCESSED, "t", ["k"], ["part"])
    for _ in range(2):
        storage.upsert(spark, source, warehouse, PROCESSED, "t", ["k"], ["part"])
        assert _rows(spark, warehouse) == [("a", 1, 1), ("b", 3, 1), ("c", 4, 1)]
    # the catalog table sees the same rows
    assert spark.table(warehouse.name(PROCESSED, "t")).count() == 3


def test_upsert_rejects_bad_keys_and_leaves_table(spark, warehouse):
    storage.ensure_namespaces(spark, warehouse)
    storage.upsert(spark, spark.createDataFrame([("a", 1, 1)], SCHEMA), warehouse, PROCESSED, "t", ["k"], ["part"])
    repeated = spark.createDataFrame([("b", 1, 1), ("b", 2, 1)], SCHEMA)
    with pytest.raises(storage.BatchRejected):
        storage.upsert(spark, repeated, warehouse, PROCESSED, "t", ["k"], ["part"])
    null_key = spark.createDataFrame([(None, 1, 1)], SCHEMA)
    with pytest.raises(storage.BatchRejected):
        storage.upsert(spark, null_key, warehouse, PROCESSED, "t", ["k"], ["part"])
    assert _rows(spark, warehouse) == [("a", 1, 1)]


def test_small_upserts_run_few_tasks(spark, warehouse):
    """The partitions of the shuffle that made a batch don't come back in every job of its upsert."""
    storage.ensure_namespaces(spark, warehouse)
    storage.upsert(spark, spark.createDataFrame([("a", 1, 1)], SCHEMA), warehouse, PROCESSED, "t", ["k"], ["part"])
    context, partitions = spark.sparkContext, spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "150")
    context.setJobGroup("small-upsert", "a batch of one row")
    try:
        source = spark.createDataFrame([("a", 2, 1), ("a", 2, 1)], SCHEMA).dropDuplicates()
        storage.upsert(spark, source, warehouse, PROCESSED, "t", ["k"], ["part"])
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    tracker = context.statusTracker()
    stages = {stage for job in tracker.getJobIdsForGroup("small-upsert") for stage in tracker.getJobInfo(job).stageIds}
    infos = [tracker.getStageInfo(stage) for stage in stages]
    assert 0 < sum(info.numCompletedTasks for info in infos if info) < 150
    assert _rows(spark, warehouse) == [("a", 2, 1)]


def test_upsert_leaves_other_partitions_files_alone(spark, warehouse):
    storage.ensure_namespaces(spark, warehouse)
    first = spark.createDataFrame([("a", 1, 1), ("b", 2, 2)], SCHEMA)
    storage.upsert(spark, first, warehouse, PROCESSED, "t", ["k"], ["part"])
    other = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(warehouse.path(PROCESSED, "t") + "/part=2")
    fs = other.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    before = sorted((s.getPath().getName(), s.getModificationTime()) for s in fs.listStatus(other))
    storage.upsert(spark, spark.createDataFrame([("a", 9, 1)], SCHEMA), warehouse, PROCESSED, "t", ["k"], ["part"])
    after = sorted((s.getPath().getName(), s.getModificationTime()) for s in fs.listStatus(other))
    assert before == after
    assert _rows(spark, warehouse) == [("a", 9, 1), ("b", 2, 2)]


def test_empty_batch_is_a_no_op(spark, warehouse):
    storage.ensure_namespaces(spark, warehouse)
    storage.upsert(spark, spark.createDataFrame([("a", 1, 1)], SCHEMA), warehouse, PROCESSED, "t", ["k"], ["part"])
    storage.upsert(spark, spark.createDataFrame([], SCHEMA), warehouse, PROCESSED, "t", ["k"], ["part"])
    assert _rows(spark, warehouse) == [("a", 1, 1)]


def test_null_safe_upsert_matches_null_keys(spark, warehouse):
    storage.ensure_namespaces(spark, warehouse)
    s1 = spark.createDataFrame([(None, 1, 1)], SCHEMA)
    storage.upsert(spark, s1, warehouse, PROCESSED, "t", ["k"], ["part"], null_safe=True)
    storage.upsert(spark, spark.createDataFrame([(None, 5, 1)], SCHEMA), warehouse, PROCESSED, "t", ["k"], ["part"], null_safe=True)
    assert _rows(spark, warehouse) == [(None, 5, 1)]


def test_replace_partitions_keeps_untouched(spark, warehouse):
    storage.ensure_namespaces(spark, warehouse)
    storage.replace_partitions(
        spark, spark.createDataFrame([("a", 1, 1), ("b", 2, 2)], SCHEMA), warehouse, PROCESSED, "t", ["part"]
    )
    storage.replace_partitions(spark, spark.createDataFrame([("c", 3, 1)], SCHEMA), warehouse, PROCESSED, "t", ["part"])
    assert _rows(spark, warehouse) == [("b", 2, 2), ("c", 3, 1)]


def test_dedupe_ignores_input_order(spark):
    rows = [("x", "b", 2), ("x", "a", 9), ("x", "a", 1), ("y", None, 3), ("y", "a", 0), (None, "z", 1), (None, "q", 2)]
    df = spark.createDataFrame(rows, "k string, name string, n int")
    expected = sorted(dedupe(df, ["k"], ["name", "n"]).collect(), key=str)
    for seed in range(3):
        shuffled = df.orderBy(F.rand(seed)).repartition(3)
        assert sorted(dedupe(shuffled, ["k"], ["name", "n"]).collect(), key=str) == expected
    assert sorted(((r.k, r.name, r.n) for r in expected), key=str) == sorted(
        [("x", "a", 1), ("y", None, 3), (None, "q", 2)], key=str
    )


def test_missing_profile_counts_empty_text_only(spark):
    df = spark.createDataFrame(
        [(None, 1, None), ("", None, None), (" ", 3, None), ("x", 4, None)], "s string, i int, d date"
    )
    got = {r.column_name: (r.nulls, r.missing) for r in missing_profile(df, "t").collect()}
    assert got == {"s": (1, 2), "i": (1, 1), "d": (4, 4)}


def test_upsert_keeps_null_partitions(spark, warehouse):
    storage.ensure_namespaces(spark, warehouse)
    first = spark.createDataFrame([("a", 1, None), ("b", 2, None), ("c", 3, 1)], SCHEMA)
    storage.upsert(spark, first, warehouse, PROCESSED, "t", ["k"], ["part"])
    batch = spark.createDataFrame([("a", 9, None), ("d", 4, 2)], SCHEMA)
    touched = storage.upsert(spark, batch, warehouse, PROCESSED, "t", ["k"], ["part"])
    assert {row.part for row in touched} == {None, 2}
    assert _rows(spark, warehouse) == sorted([("a", 9, None), ("b", 2, None), ("c", 3, 1), ("d", 4, 2)], key=str)


def test_the_scan_is_pruned_for_any_number_of_touched_partitions(spark, warehouse):
    storage.ensure_namespaces(spark, warehouse)
    rows = spark.createDataFrame([("a", 1, 1), ("b", 2, 5000)], SCHEMA)
    path = storage.write_table(spark, rows, warehouse, PROCESSED, "t", ["part"])
    values = spark.range(3000).selectExpr("cast(id as int) part").collect()
    pruned = spark.read.schema(SCHEMA).parquet(path).filter(storage.partition_filter(values, ["part"]))
    assert [row.k for row in pruned.collect()] == ["a"]
    assert len(pruned.inputFiles()) == 2  # the files of the table
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: []" not in plan


def test_an_empty_partitioned_table_can_be_written_and_filled(spark, warehouse):
    storage.ensure_namespaces(spark, warehouse)
    empty = spark.createDataFrame([], SCHEMA)
    storage.upsert(spark, empty, warehouse, PROCESSED, "t", ["k"], ["part"])
    assert spark.table(warehouse.name(PROCESSED, "t")).count() == 0
    storage.upsert(spark, spark.createDataFrame([("a", 1, 1)], SCHEMA), warehouse, PROCESSED, "t", ["k"], ["part"])
    assert _rows(spark, warehouse) == [("a", 1, 1)]
