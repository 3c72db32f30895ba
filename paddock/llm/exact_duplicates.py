"""Find documents with equal texts by a stream that remembers every text it has seen.

Everything here is DataFrame work inside the JVM. The stream's state holds one
small entry for each distinct text, never the text itself, and lies on disk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.operators.staging import new_folder, written

#: State on disk, without reserving space ahead for each of many partitions.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def folded(text: Column) -> Column:
    """The text with A-Z in lower case and all else as it is; NULL is empty."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def digest_of(content: Column) -> Column:
    return F.sha2(content, 256)


def remember(spark, landed: str, schema) -> DataFrame:
    """Stream the files of the folder ``landed`` through keyed state; one row for each digest.

    An entry holds the digest, the largest identifier seen with it and the file
    where that document lies, and the number of rows. Entries never expire. The
    state is saved with the stream's progress in the shared folder, so a lost
    executor's part is restored from there, and a repeated batch replaces its output.
    """
    out, last = new_folder(spark, "seen"), [0]
    entry = [F.max(F.struct("doc", "file")).alias("last"), F.count("*").alias("size")]
    seen = spark.readStream.schema(schema).parquet(landed).groupBy("digest").agg(*entry)
    spark.createDataFrame([], seen.schema).write.parquet(f"{out}/0")  # for a stream without rows

    def save(rows: DataFrame, number: int) -> None:
        last[0] = number + 1
        rows.write.mode("overwrite").parquet(f"{out}/{number + 1}")

    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        stream = seen.writeStream.outputMode("complete").trigger(availableNow=True).foreachBatch(save)
        stream.option("checkpointLocation", new_folder(spark, "progress")).start().awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    return spark.read.schema(seen.schema).parquet(f"{out}/{last[0]}")


def _digested(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The rows as the struct ``row``, so that no column name can clash, with identifier, file and digest."""
    return docs.select(
        F.struct("*").alias("row"), F.col(key).alias("doc"), F.input_file_name().alias("file"), folded(F.col(text)).alias("content")
    ).withColumn("digest", digest_of(F.col("content")))


def _groups(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """The landed digests, the state, and rows whose text is not that of their group, if there are any.

    The texts of a digest are all equal if the smallest is the largest. This
    compares every byte, and copies are merged before they leave their task.
    """
    spark, digested = docs.sparkSession, _digested(docs, key, text)
    folder = new_folder(spark, "digests")
    narrow = digested.select("doc", "file", "digest")
    narrow.write.parquet(folder)
    seen = remember(spark, folder, narrow.schema)
    range_of = digested.groupBy("digest").agg(F.min("content").alias("least"), F.max("content").alias("most"))
    clashes = written(range_of.where("least != most").select("digest"), "clashes")
    strangers = None
    if not clashes.isEmpty():
        texts = digested.join(clashes, "digest").join(seen, "digest")
        held = texts.where("doc <=> last.doc and file = last.file").select("digest", F.col("content").alias("held"))
        strangers = texts.join(held, "digest").where("content != held").select("digest", "doc", F.lit(True).alias("alone")).distinct()
    return spark.read.schema(narrow.schema).parquet(folder), seen, strangers


def _with_group(rows: DataFrame, seen: DataFrame, strangers: DataFrame | None) -> DataFrame:
    rows = rows.join(seen, "digest")
    if strangers is None:
        return rows.withColumn("alone", F.lit(False))
    return rows.join(strangers, ["digest", "doc"], "left").withColumn("alone", F.coalesce("alone", F.lit(False)))


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: key, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they differ in nothing but the case of A-Z; NULL counts
    as empty. Of equal texts the row with the largest key is kept. Rows that
    repeat both key and text count in ``group_size`` and are marked alike. A
    NULL key is the smallest. A text that shares a digest with another but not
    its bytes is kept as a group of its own.
    """
    landed, seen, strangers = _groups(docs, key, text)
    alone = F.col("alone")
    return _with_group(landed, seen, strangers).select(
        F.col("doc").alias(key),
        F.when(alone, F.col("doc")).otherwise(F.col("last.doc")).alias("keep_id"),
        F.when(alone, F.lit(1).cast("long")).otherwise(F.col("size")).alias("group_size"),
        (alone | F.col("doc").eqNullSafe(F.col("last.doc"))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def without_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`exact_duplicates` keeps; of fully equal rows one."""
    _, seen, strangers = _groups(docs, key, text)
    single = _with_group(_digested(docs, key, text), seen, strangers).where("alone or (size = 1) or (doc <=> last.doc and file = last.file)")
    return single.dropDuplicates(["digest", "content"]).select("row.*")
