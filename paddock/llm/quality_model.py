"""Score the quality of texts by a linear model over hashed word n-grams, trained on labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from paddock.llm.textblocks import EXACT, FOLDED, Block, find_words, mixed, span_hashes, text_blocks, window_hashes

FEATURE_BITS = 20
#: At most so many labelled documents are used, those with the smallest hash of their key.
TRAINING_ROWS = 8_000
EPOCHS = 3
#: A document counts as good from this score on.
GOOD_FROM = 0.3

#: Each byte's kind: capital, other letter, digit, or the character itself.
_KINDS = np.arange(256, dtype=np.uint8)
_KINDS[65:91], _KINDS[97:123], _KINDS[128:], _KINDS[48:58] = 65, 97, 97, 48
_REPEATED = np.uint64(0x5851F42D4C957F2D)


def _shapes(block: Block, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash of each word's sequence of character kinds, runs counted once: ``Word,`` is ``Aa,``."""
    kinds = _KINDS[block.text]
    changes = np.ones(len(kinds), bool)
    changes[1:] = kinds[1:] != kinds[:-1]
    changes[starts] = True
    at = np.append(0, np.cumsum(changes))
    return span_hashes(EXACT[kinds[changes]], at[starts], at[stops])


def text_features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts of a block, and the bounds of each text's.

    Features are single words, pairs of words, and runs of one and three word
    shapes, where a word that repeats the one before it has a shape of its own.
    """
    words = find_words(block)
    exact = span_hashes(FOLDED[block.text], words.starts, words.stops)
    shapes = _shapes(block, words.starts, words.stops)
    shapes[1:][exact[1:] == exact[:-1]] ^= _REPEATED
    runs = [window_hashes(values, words.bounds, width) for values, width in ((exact, 1), (exact, 2), (shapes, 1), (shapes, 3))]
    rows = np.concatenate([np.repeat(np.arange(block.rows), np.diff(bounds)) for _, bounds in runs])
    numbers = np.concatenate([mixed(values + np.uint64(kind)) for kind, (values, _) in enumerate(runs)]) >> np.uint64(64 - FEATURE_BITS)
    order = np.argsort(rows, kind="stable")
    return numbers[order].astype(np.int64), np.append(0, np.cumsum(np.bincount(rows, minlength=block.rows)))


@dataclass(frozen=True)
class Model:
    weights: np.ndarray
    bias: float

    def scores(self, block: Block) -> np.ndarray:
        """The sparse dot product of each text's feature shares with the weights, as a probability."""
        numbers, bounds = text_features(block)
        total = np.append(0.0, np.cumsum(self.weights[numbers], dtype=np.float64))
        sums = total[bounds[1:]] - total[bounds[:-1]]
        return 1 / (1 + np.exp(-np.clip(self.bias + sums * SCALE / np.maximum(1, np.diff(bounds)), -30, 30)))


#: Feature shares are multiplied by this, so that a weight of one matters.
SCALE = 20.0


class FollowTheLeader:
    """Logistic regression by follow-the-regularised-leader updates, one document at a time."""

    def __init__(self, size: int, rate: float = 0.3, l1: float = 0.02, l2: float = 0.1):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.sums, self.squares = np.zeros(size), np.zeros(size)

    def weights(self, at) -> np.ndarray:
        sums, squares = self.sums[at], self.squares[at]
        shrunk = np.sign(sums) * np.maximum(np.abs(sums) - self.l1, 0)
        return -shrunk / ((1 + np.sqrt(squares)) / self.rate + self.l2)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(at)
        slope = (1 / (1 + np.exp(-np.clip(weights @ values, -30, 30))) - label) * values
        squares = self.squares[at]
        self.sums[at] += slope - (np.sqrt(squares + slope**2) - np.sqrt(squares)) / self.rate * weights
        self.squares[at] += slope**2


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Train on all rows of one task; the weights that are not zero, the bias as feature -1."""
    bias = 1 << FEATURE_BITS
    seen = []
    for batch in batches:
        labels = batch.column("label").to_pylist()
        for block in text_blocks(batch.column("content")):
            numbers, bounds = text_features(block)
            for row in range(block.rows):
                at, counts = np.unique(numbers[bounds[row] : bounds[row + 1]], return_counts=True)
                values = np.append(counts * SCALE / max(1, counts.sum()), 1.0)
                seen.append((np.append(at, bias).astype(np.int32), values.astype(np.float32), labels[block.first_row + row]))
    learner = FollowTheLeader(bias + 1)
    for _ in range(EPOCHS):
        for at, values, label in seen:
            learner.learn(at, values, label)
    weights = learner.weights(slice(None))
    used = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(np.where(used == bias, -1, used)), pa.array(weights[used])], ["feature", "weight"])


def held_out(key: Column) -> Column:
    """A fifth of all documents, by a checksum of the key, that training never sees."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> Model:
    """Learn from at most ``TRAINING_ROWS`` labelled documents that are not held out.

    The sample is bounded, so one task trains on all of it and the model fits
    in a few megabytes. Without labels every text scores one half.
    """
    usable = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull() & ~held_out(F.col(key)))
    sample = usable.select(F.col(key).alias("doc"), F.col(label).alias("label")).orderBy(F.xxhash64("doc"), "doc", "label").limit(TRAINING_ROWS)
    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("content")).join(F.broadcast(sample), "doc")
    ordered = texts.repartition(1).sortWithinPartitions(F.xxhash64("doc"), "doc", "label", "content")
    found = ordered.select("content", F.col("label").cast("int")).mapInArrow(_fit, "feature long, weight double").toArrow()
    at, values = found["feature"].to_numpy(), found["weight"].to_numpy()
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[at[at >= 0]] = values[at >= 0]
    return Model(weights, float(values[at < 0].sum()))


def scored(docs: DataFrame, model: Model, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with each text's score from 0 to 1 in the new column ``into``.

    Only the text is looked at. NULL and empty texts get the score that the
    bias alone gives; equal texts get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [shared.value.scores(block) for block in text_blocks(batch.column(text))]
            values = pa.array(np.concatenate([*values, np.zeros(0)]))
            columns = [*batch.columns, values]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, into])

    return docs.mapInArrow(score, StructType([*docs.schema.fields]).add(into, DoubleType()))


def only_good(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """The rows of ``docs``, with their columns, whose text scores at least ``GOOD_FROM``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [shared.value.scores(block) >= GOOD_FROM for block in text_blocks(batch.column(text))]
            yield batch.filter(pa.array(np.concatenate([*good, np.zeros(0, bool)])))

    return docs.mapInArrow(choose, StructType(docs.schema.fields))
