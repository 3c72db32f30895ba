"""Group the spelling variants of words: find all words one edit apart, and the common form of each.

One edit changes at most one half of a word. So each word offers its two halves
as chunks, and the others offer the grams of the same length that lie within
one character of a chunk's place. Words that agree in one of them are compared
in full. Where too many words have a chunk in common, the other half is halved
again, until few are left to compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.grouping import join_spread
from paddock.operators.staging import written
from paddock.llm.textblocks import EXACT, find_runs, gathered, span_hashes, text_blocks

LEAST_LENGTH = 5
LEAST_COUNT = 3
#: A form must be at least so many times as frequent as its variant.
FORM_RATIO = 2
#: Chunks that lead to more comparisons are made longer.
FEW_PAIRS = 1 << 14

LATIN_LEAD = 0xC3  # first of the two bytes of each character from U+00C0 to U+00FF
_LETTERS = np.array([chr(byte).isalpha() and byte < 128 or byte == LATIN_LEAD for byte in range(256)])
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n``: how often each run of Latin letters occurs in all texts, with A-Z counted as a-z."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(text)):
                letters = _LETTERS[block.text]
                letters[1:] |= block.text[:-1] == LATIN_LEAD
                runs, lower = find_runs(block, letters), _LOWER[block.text]
                _, first, times = np.unique(span_hashes(EXACT[lower], runs.starts, runs.stops), return_index=True, return_counts=True)
                lengths = runs.stops[first] - runs.starts[first]
                ends = np.append(0, np.cumsum(lengths)).astype(np.int32)
                data = gathered(lower, runs.starts[first], lengths)
                words = pa.StringArray.from_buffers(len(first), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data)))
                yield pa.RecordBatch.from_arrays([words, pa.array(times, pa.int64())], ["word", "n"])

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _halved(rows: DataFrame) -> DataFrame:
    """Two rows for each: with the first or the second half of the open part fixed, and the other half still open.

    ``start`` and ``stop`` bound the open part in the word that offers chunks;
    in a word that is longer by ``shift``, the second half lies that much later.
    """
    middle = F.floor((F.col("start") + F.col("stop")) / 2).cast("int")
    rows = rows.withColumn("middle", middle)
    first = F.substring("word", F.col("start") + 1, F.col("middle") - F.col("start"))
    second = F.substring("word", F.col("middle") + F.col("shift") + 1, F.col("stop") - F.col("middle"))
    halves = F.array(
        F.struct(F.xxhash64("key", F.lit(0), first).alias("key"), F.col("middle").alias("start"), "stop"),
        F.struct(F.xxhash64("key", F.lit(1), second).alias("key"), "start", F.col("middle").alias("stop")),
    )
    return rows.select("word", "n", "shift", "offers", F.inline(halves)).select("key", "word", "n", "shift", "offers", "start", "stop")


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for each two different words that one inserted, deleted or replaced character parts.

    ``words`` has distinct words of two characters or more, with their counts ``n``.
    """
    length = F.length("word")
    roles = F.array(
        F.struct(F.lit(True).alias("offers"), F.lit(0).alias("shift")),
        *(F.struct(F.lit(False).alias("offers"), F.lit(shift).alias("shift")) for shift in (-1, 0, 1)),
    )
    whole = words.select("word", "n", F.inline(roles)).withColumns({"start": F.lit(0), "stop": length - F.col("shift")})
    rows, found = _halved(whole.withColumn("key", F.col("stop").cast("long"))), None
    while True:
        rows = written(rows, "word-chunks")
        offering = F.count_if("offers")
        crowded = rows.groupBy("key").agg(
            (offering * (F.count("*") - offering)).alias("pairs"), F.max(F.col("stop") - F.col("start")).alias("open")
        )
        crowded = written(crowded.where((F.col("pairs") > FEW_PAIRS) & (F.col("open") > 1)).select("key"), "crowded-chunks")
        again = not crowded.isEmpty()
        few = join_spread(rows, crowded.withColumn("crowded", F.lit(True)), "key", "word", "left").where("crowded is null") if again else rows
        others = few.where(~F.col("offers")).select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
        pairs = few.where("offers").select("key", "word").join(others, "key")
        pairs = pairs.where((F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
        pairs = written(pairs.select("word", "near", "near_n"), "near-words")
        found = pairs if found is None else found.union(pairs)
        if not again:
            return found.distinct()
        rows = _halved(join_spread(rows, crowded, "key", "word"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the steps from word to ``form`` end. Each round doubles the steps taken."""
    ends = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ends = written(join_spread(ends, further, "root", "word", "left"), "roots")
        if ends.where("next is not null").isEmpty():
            return ends.select("word", "root")
        ends = ends.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row for each word of the texts with five letters or more that occurs three times or more.

    ``n`` is how often it occurs, ``n_near`` how many such words are one edit
    away. ``form`` is the most frequent of these, the first in code-point order
    among equals, if it is at least twice as frequent as the word, else NULL;
    ``form_n`` is its count. ``root`` is where the steps from form to form end:
    the word itself if it has no form.

    NULL and empty texts have no words. Texts that repeat count each time.
    Columns other than the text are not read.
    """
    words = word_counts(docs, text).where((F.length("word") >= LEAST_LENGTH) & (F.col("n") >= LEAST_COUNT))
    words = written(words, "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    )
    often = -F.col("best.order") >= FORM_RATIO * F.col("n")
    judged = words.join(best, "word", "left").select(
        "word",
        F.when(often, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(often, -F.col("best.order")).alias("form_n"),
    )
    judged = written(judged, "forms")
    roots = _last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
