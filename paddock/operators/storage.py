"""Table storage on Parquet: snapshots, partition replacement and keyed upserts.

Parquet has no MERGE, so the upsert is expressed with DataFrame operations:
read only the stored partitions the incoming batch touches, drop the rows
whose keys it brings (left anti join), add the batch, stage the result and
publish it with dynamic partition overwrite, which leaves every other
partition's files alone. Matched rows are replaced whole, new rows are
added and nothing is deleted.

Limits: one writer at a time per table, and publishing is not atomic across
partitions (the staged copy is complete before publishing starts, so a
failed publish can be repeated from it).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.warehouse import Warehouse


class BatchRejected(ValueError):
    """A batch broke a load rule (NULL or repeated keys, empty snapshot); nothing was written."""


# -- catalog -----------------------------------------------------------------


def ensure_namespaces(spark: SparkSession, warehouse: Warehouse, zones: Sequence[str] | None = None) -> None:
    """Create the zone databases if missing."""
    for zone in zones or warehouse.zones:
        location = f"{warehouse.root.rstrip('/')}/{zone}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {warehouse.database(zone)} LOCATION '{location}'")


def reset_namespaces(spark: SparkSession, warehouse: Warehouse, zones: Sequence[str] | None = None) -> None:
    """Drop and recreate the zone databases before a full reload.

    Tables are registered with explicit paths, so their files stay; the
    next write to each table replaces them, because the catalog no longer
    knows the table.
    """
    for zone in zones or warehouse.zones:
        spark.sql(f"DROP DATABASE IF EXISTS {warehouse.database(zone)} CASCADE")
    ensure_namespaces(spark, warehouse, zones)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    df: DataFrame,
    partition_by: Sequence[str] = (),
    partitions: list | None = None,
) -> None:
    """Register (or refresh) a path-backed Parquet table in the catalog.

    ``partitions`` lists the partition values just written; only those are
    added to the catalog. Without it every partition folder is recovered.
    """
    created = False
    if not spark.catalog.tableExists(name):
        data = [f for f in df.schema.fields if f.name not in partition_by]
        parts = [df.schema[c] for c in partition_by]
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data + parts)
        clause = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
        spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet{clause} LOCATION '{path}'")
        created = True
    if partition_by:
        if partitions is None or created:
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        else:
            specs = [_partition_spec(row, partition_by) for row in partitions]
            specs = [s for s in specs if s is not None]
            if specs:
                spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS " + " ".join(specs))
            if len(specs) < len(partitions):
                spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)


def _sql_literal(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, (int, float)):
        return str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_spec(row, partition_by: Sequence[str]) -> str | None:
    """``PARTITION (a=1, b='x')``, or None for a NULL value (recovered instead)."""
    values = [_sql_literal(row[c]) for c in partition_by]
    if any(v is None for v in values):
        return None
    return "PARTITION (" + ", ".join(f"`{c}`={v}" for c, v in zip(partition_by, values)) + ")"


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging); never call it on a given path."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def read_stored(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None, schema: str | None = None
) -> DataFrame:
    """A stored table by path, columns reordered (Parquet puts partition columns last).

    ``schema`` fixes column types, including partition columns whose type
    would otherwise be inferred from folder names.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    df = reader.parquet(path)
    return df.select(*columns) if columns else df


# -- writes ------------------------------------------------------------------


def clustered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows by their output partition before a partitioned write, so
    each partition folder gets few files; adaptive execution splits a
    partition value too big for one task and merges small ones."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_table(
    spark: SparkSession,
    df: DataFrame,
    warehouse: Warehouse,
    zone: str,
    table: str,
    partition_by: Sequence[str] = (),
    via_staging: bool = False,
) -> str:
    """Replace a table's contents whole (every partition) and register it.

    ``via_staging`` first materialises ``df`` elsewhere, for rewrites whose
    input is the table itself.
    """
    path = warehouse.path(zone, table)
    staging = None
    if via_staging:
        staging = warehouse.scratch(f"{table}-rewrite")
        df.write.mode("overwrite").parquet(staging)
        df = spark.read.schema(df.schema).parquet(staging)
    writer = clustered(df, partition_by).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    name = warehouse.name(zone, table)
    drop_table(spark, name)
    register_table(spark, name, path, df, partition_by)  # an empty partitioned table has no files to infer from
    if staging:
        remove_own_folder(spark, staging)
    return path


def replace_partitions(
    spark: SparkSession,
    df: DataFrame,
    warehouse: Warehouse,
    zone: str,
    table: str,
    partition_by: Sequence[str],
) -> str:
    """Replace only the partitions present in ``df``; others stay as stored."""
    path = warehouse.path(zone, table)
    name = warehouse.name(zone, table)
    if not table_exists(spark, name):
        return write_table(spark, df, warehouse, zone, table, partition_by)
    (
        clustered(df, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    register_table(spark, name, path, df, partition_by)
    return path


def _any_null(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def check_keys(df: DataFrame, keys: Sequence[str], allow_null_keys: bool = False) -> None:
    """Raise :class:`BatchRejected` if a key repeats or (unless allowed) is NULL."""
    stats = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(
            F.count_if(F.col("n") > 1).alias("repeated"),
            F.count_if(_any_null(keys)).alias("null_keys"),
        )
        .first()
    )
    if stats["repeated"]:
        raise BatchRejected(f"{stats['repeated']} key(s) of {list(keys)} occur more than once in the batch")
    if stats["null_keys"] and not allow_null_keys:
        raise BatchRejected(f"the batch holds NULL values in key columns {list(keys)}")


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool) -> Column:
    if null_safe:
        conds = [left[k].eqNullSafe(right[k]) for k in keys]
    else:
        conds = [left[k] == right[k] for k in keys]
    return reduce(lambda a, b: a & b, conds)


def touched_partition_values(
    source: DataFrame, partition_by: Sequence[str], keys: Sequence[str] | None = None, allow_null_keys: bool = False
) -> list:
    """The partition values ``source`` touches: as many rows as the write has
    folders, which the catalog lists one by one in any case.

    With ``keys`` the same pass also enforces the key rules (unique, and
    not NULL unless allowed), raising :class:`BatchRejected`; the keys must
    determine the partition.
    """
    if keys is None:
        return source.select(*partition_by).distinct().collect()
    group = list(dict.fromkeys([*keys, *partition_by]))
    per_key = source.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"), _any_null(keys).alias("_null"))
    per_part = per_key.groupBy(*partition_by).agg(
        F.max("_n").alias("_max"), F.count_if("_null").alias("_nulls")
    )
    touched = per_part.collect()
    if any(r["_max"] > 1 for r in touched):
        raise BatchRejected(f"a key of {list(keys)} occurs more than once in the batch")
    if not allow_null_keys and any(r["_nulls"] for r in touched):
        raise BatchRejected(f"the batch holds NULL values in key columns {list(keys)}")
    return touched


def partition_filter(values: list, partition_by: Sequence[str]) -> Column:
    """A literal filter selecting the listed partitions (NULL-safe), which prunes the scan."""
    if len(partition_by) == 1:
        column, listed = F.col(partition_by[0]), [row[partition_by[0]] for row in values]
        present = column.isin([value for value in listed if value is not None])
        return present | column.isNull() if None in listed else present
    terms = [
        reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(row[c])) for c in partition_by])
        for row in values
    ]
    return reduce(lambda a, b: a | b, terms)


def upsert(
    spark: SparkSession,
    source: DataFrame,
    warehouse: Warehouse,
    zone: str,
    table: str,
    keys: Sequence[str],
    partition_by: Sequence[str],
    null_safe: bool = False,
    checked: bool = False,
) -> list | None:
    """Merge ``source`` into a stored table on ``keys``.

    Creates the table if absent. Otherwise rows with matching keys are
    replaced whole, new rows are inserted and nothing is deleted. The keys
    must determine the partition, so only touched partitions are read and
    rewritten. Repeated or (unless ``null_safe``) NULL source keys reject
    the batch before anything is written (``checked`` says the caller
    already did); an empty batch is a no-op.

    Returns the touched partition values: ``[]`` for an empty batch, None for
    a new table.
    """
    path = warehouse.path(zone, table)
    name = warehouse.name(zone, table)
    new = not table_exists(spark, name)
    if new and checked:  # the rows are needed only once
        write_table(spark, source, warehouse, zone, table, partition_by)
        return None
    # Written rather than cached: a small batch is then one small file, while a cache
    # keeps every partition of the shuffle that made it, each a task in every job below.
    incoming = warehouse.scratch(f"{table}-incoming")
    source.write.parquet(incoming)
    source = spark.read.schema(source.schema).parquet(incoming)
    try:
        if new:
            check_keys(source, keys, allow_null_keys=null_safe)
            write_table(spark, source, warehouse, zone, table, partition_by)
            return None
        values = touched_partition_values(
            source, partition_by, None if checked else keys, allow_null_keys=null_safe
        )
        if values == []:
            return values
        target = spark.read.schema(source.schema).parquet(path).filter(partition_filter(values, partition_by))
        kept = target.join(source.select(*keys), _key_match(target, source, keys, null_safe), "left_anti")
        merged = kept.unionByName(source.select(*target.columns))
        staging = warehouse.scratch(f"{table}-merge")
        clustered(merged, partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(staging)
        (
            spark.read.schema(merged.schema)
            .parquet(staging)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(path)
        )
        register_table(spark, name, path, target, partition_by, values)
        remove_own_folder(spark, staging)
        return values
    finally:
        remove_own_folder(spark, incoming)


def withdraw(
    spark: SparkSession,
    condition: Column,
    earlier: DataFrame,
    warehouse: Warehouse,
    zone: str,
    table: str,
    keys: Sequence[str],
    partition_by: Sequence[str],
) -> list:
    """Undo an upsert: drop the rows that meet ``condition`` and bring back what ``earlier`` has for their keys.

    ``earlier`` has the table's columns. Only the partitions that hold such rows
    are rewritten; if one of them ends up empty the whole table is, since a
    partition without rows can't be written. Returns the partition values touched.
    """
    target = spark.read.schema(earlier.schema).parquet(warehouse.path(zone, table))
    gone = target.where(condition)
    values = touched_partition_values(gone, partition_by)
    if not values:
        return []
    touched = partition_filter(values, partition_by)
    known = gone.select(*keys).distinct()
    returning = earlier.join(known, _key_match(earlier, known, keys, null_safe=True), "left_semi")
    staging = warehouse.scratch(f"{table}-withdrawal")
    target.where(touched & ~condition).unionByName(returning).write.parquet(staging)
    staged = spark.read.schema(earlier.schema).parquet(staging)
    if staged.select(*partition_by).distinct().count() == len(values):
        replace_partitions(spark, staged, warehouse, zone, table, partition_by)
    else:
        rest = target.where(~F.coalesce(touched, F.lit(False))).unionByName(staged)
        write_table(spark, rest, warehouse, zone, table, partition_by, via_staging=True)
    remove_own_folder(spark, staging)
    return values
