"""Find text of a benchmark in documents, by winnowing.

Documents and benchmark items are compared in windows of ten words. Of the
five-word grams in a window, the one with the smallest hash is the window's
fingerprint. The choice depends on the window's words alone, so two equal
windows always have equal fingerprints, and neighbouring windows mostly share
theirs. Documents keep only fingerprints that a benchmark item has too; the
matches are then extended to the whole windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.grouping import join_spread
from paddock.operators.staging import written
from paddock.llm.textblocks import FOLDED, find_words, mixed, row_numbers, span_hashes, text_blocks

WINDOW_WORDS = 10
GRAM_WORDS = 5
#: Bits of the map of benchmark fingerprints that every task gets: 4 MB, however large the benchmark.
MAP_BITS = 1 << 25
#: Bits in one part of the map, as Spark's bitmap functions build it.
PART_BITS = 1 << 15

#: Whatever is no digit, letter or character beyond ASCII ends a word.
GAPS = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])

_FACTORS = np.random.default_rng(13).integers(1, 1 << 62, (3, WINDOW_WORDS), np.uint64) * np.uint64(2) + np.uint64(1)


def _span_sums(words: np.ndarray, starts: np.ndarray, width: int, which: int) -> np.ndarray:
    """A hash of the ``width`` words from each start on; ``which`` chooses one of three independent hashes."""
    total = np.zeros(len(starts), np.uint64)
    for k in range(width):
        total += words[starts + k] * _FACTORS[which, k]
    return mixed(total + np.uint64(width))


def fingerprints(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the windows of ``width`` words start, none across two texts, and the fingerprint of each."""
    windows = len(words) - width + 1
    if windows <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    gram = min(GRAM_WORDS, width)
    choices = width - gram + 1
    grams = _span_sums(words, np.arange(len(words) - gram + 1), gram, 0)
    least = np.lib.stride_tricks.sliding_window_view(grams, choices).min(axis=1)
    rows = row_numbers(bounds)
    starts = np.flatnonzero(rows[:windows] == rows[width - 1 :])
    return starts, mixed(least[starts] + np.uint64(width))


def _as_long(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.int64))


def _item_windows(items: DataFrame, key: str, text: str) -> DataFrame:
    """The windows of all items; an item of fewer words than a window is one window by itself."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(text)):
                found = find_words(block, GAPS)
                words = span_hashes(FOLDED[block.text], found.starts, found.stops)
                widths = np.minimum(np.diff(found.bounds), WINDOW_WORDS)
                rows = row_numbers(found.bounds)
                for width in np.unique(widths[widths > 0]).tolist():
                    starts, prints = fingerprints(words, found.bounds, width)
                    own = widths[rows[starts]] == width
                    starts, prints = starts[own], prints[own]
                    ids = batch.column(key).take(pa.array(rows[starts] + block.first_row))
                    hashes = [_as_long(_span_sums(words, starts, width, which)) for which in (1, 2)]
                    yield pa.RecordBatch.from_arrays(
                        [ids, pa.array(np.full(len(starts), width, np.int32)), _as_long(prints), *hashes],
                        ["item", "words", "fingerprint", "window", "check"],
                    )

    return items.select(F.col(key).cast("string").alias(key), text).mapInArrow(
        find, "item string, words int, fingerprint long, window long, check long"
    )


def fingerprint_map(windows: DataFrame) -> np.ndarray:
    """One bit for each possible value of a fingerprint's last bits, set if ``windows`` has such a fingerprint."""
    bit = F.pmod("fingerprint", F.lit(MAP_BITS))
    parts = windows.groupBy(F.floor(bit / PART_BITS).cast("int").alias("part")).agg(
        F.bitmap_construct_agg(F.pmod(bit, F.lit(PART_BITS))).alias("bits")
    )
    out = np.zeros((MAP_BITS // PART_BITS, PART_BITS // 8), np.uint8)
    for part, bits in parts.collect():  # at most MAP_BITS / PART_BITS rows
        out[part] = np.frombuffer(bits, np.uint8)
    return out.reshape(-1)


def _scanned(docs: DataFrame, key: str, text: str, widths: list[int], known: np.ndarray) -> DataFrame:
    """One row for each document: its words, and its windows whose fingerprints are in the map ``known``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 36
        for batch in batches:
            for block in text_blocks(batch.column(text)):
                found = find_words(block, GAPS)
                words = span_hashes(FOLDED[block.text], found.starts, found.stops)
                rows = row_numbers(found.bounds)
                hits = []
                for width in widths:
                    starts, prints = fingerprints(words, found.bounds, width)
                    bits = (prints % np.uint64(MAP_BITS)).astype(np.int64)
                    starts = starts[known[bits >> 3] >> (bits & 7) & 1 > 0]
                    hashes = [_span_sums(words, starts, width, which).astype(np.int64) for which in (1, 2)]
                    hits.append((rows[starts], starts - found.bounds[rows[starts]], np.full(len(starts), width), *hashes))
                row, *columns = map(np.concatenate, zip(*hits)) if hits else [np.zeros(0, np.int64)] * 5
                order = np.argsort(row, kind="stable")
                kinds = (pa.int32(), pa.int32(), pa.int64(), pa.int64())
                spans = pa.StructArray.from_arrays(
                    [pa.array(column[order], kind) for column, kind in zip(columns, kinds)], ["at", "words", "window", "check"]
                )
                ends = np.searchsorted(row[order], np.arange(block.rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(number + np.arange(block.rows)),
                        batch.column(key).slice(block.first_row, block.rows),
                        pa.array(np.diff(found.bounds), pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends), spans),
                    ],
                    ["row", "doc", "n_words", "spans"],
                )
                number += block.rows

    kind = docs.schema[key].dataType.simpleString()
    span = "array<struct<at: int, words: int, window: long, check: long>>"
    return docs.select(key, text).mapInArrow(scan, f"row long, doc {kind}, n_words long, spans {span}")


def _covered(spans: str) -> F.Column:
    """How many words lie in at least one of the spans, an array of structs of ``at`` and ``stop``."""
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("stop"))
    return F.aggregate(
        F.sort_array(spans),
        start,
        lambda done, span: F.struct(
            (done["words"] + F.greatest(F.lit(0), span["stop"] - F.greatest(done["stop"], span["at"]))).alias("words"),
            F.greatest(done["stop"], span["stop"]).alias("stop"),
        ),
        lambda done: done["words"].cast("long"),
    )


def benchmark_hits(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """How much of each document is text of benchmark items, and of which.

    One row for each row of ``docs``: the key, ``n_words``, ``n_hit`` (words in
    windows that an item has too), ``n_items`` and ``items_sha256`` (the ids of
    these items, sorted as text and joined by commas) and ``contaminated``
    (whether any word is hit). Words are runs of letters, digits and characters
    beyond ASCII; A-Z counts as a-z.

    A NULL or empty text has no words and hits nothing. Repeated documents are
    judged one by one, repeated items count once. An item without an id marks
    words but is not counted. Without items, no document is hit. Other columns are ignored.
    """
    windows = written(_item_windows(items, item_key, item_text), "item-windows")
    widths = sorted(row.words for row in windows.select("words").distinct().collect())  # at most WINDOW_WORDS rows
    scanned = written(_scanned(docs, key, text, widths, fingerprint_map(windows)), "scanned")

    # Windows that the same items have form a class, so a document lists classes and not every item of every window.
    owned = windows.groupBy("window", "check").agg(F.sort_array(F.collect_set("item")).alias("items"))
    owned = written(owned.withColumn("class", F.sha2(F.to_json("items"), 256)), "owned-windows")
    spans = scanned.select("row", F.inline("spans"))
    owners = owned.select("window", F.col("check").alias("owned_check"), "class")
    hits = join_spread(spans, owners, "window", "row").where("check = owned_check")
    found = hits.groupBy("row").agg(
        _covered(F.collect_set(F.struct("at", (F.col("at") + F.col("words")).alias("stop")))).alias("n_hit"),
        F.sort_array(F.collect_set("class")).alias("classes"),
    )
    found = written(found.withColumn("list", F.sha2(F.concat_ws(",", "classes"), 256)), "hits")

    # Copies of a passage lead to the same list of items, which is put together once.
    lists = found.groupBy("list").agg(F.first("classes").alias("classes")).select("list", F.explode("classes").alias("class"))
    members = owned.groupBy("class").agg(F.first("items").alias("items"))
    lists = lists.join(members, "class").select("list", F.explode_outer("items").alias("item"))
    lists = lists.groupBy("list").agg(F.sort_array(F.collect_set("item")).alias("items"))
    lists = lists.select("list", F.size("items").cast("long").alias("n_items"), _joined_digest("items").alias("items_sha256"))

    judged = scanned.select("row", "doc", "n_words").join(join_spread(found, lists, "list", "row"), "row", "left")
    return judged.select(
        F.col("doc").alias(key),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("items_sha256", _joined_digest(F.array().cast("array<string>"))).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def _joined_digest(items: str | F.Column) -> F.Column:
    return F.sha2(F.concat_ws(",", items), 256)
