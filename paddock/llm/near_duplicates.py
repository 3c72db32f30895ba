"""Find documents that are near copies of each other.

A document is the set of its five-word shingles. SuperMinHash gives each
shingle one correlated permutation of the signature's places, which varies
less than independent hashes and can stop as soon as every place is taken by
a smaller rank. Signatures are cut into bands; documents that share a band are
candidates, and only pairs whose full sets are similar enough are linked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.grouping import components, join_spread
from paddock.operators.staging import written
from paddock.llm.textblocks import FOLDED, Block, find_words, mixed, row_numbers, span_hashes, text_blocks, window_hashes

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
SIGNATURE = 128
#: Places in a band. Of pairs at 75 % similarity, 32 bands of 4 miss about one in 200,000.
BAND = 4
#: Members of a band key that are compared pair by pair.
FEW_MEMBERS = 16
#: Members that all others of a larger band key are compared with first.
CENTRES = 4
#: Shingles of the documents that one task then compares with each other, on either side.
TASK_SHINGLES = 1 << 19

_STEP = 0x9E3779B97F4A7C15
_RANK_BITS = 25
_ODD = np.random.default_rng(7).integers(1, 1 << 62, SIGNATURE, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(block: Block, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles, with A-Z counted as a-z."""
    words = find_words(block)
    hashes, bounds = window_hashes(span_hashes(FOLDED[block.text], words.starts, words.stops), words.bounds, width)
    return [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def super_minhash(sets: list[np.ndarray], size: int = SIGNATURE) -> np.ndarray:
    """A signature for each set; two sets agree in a place with the probability of their similarity.

    Step ``j`` swaps entry ``j`` of each element's permutation with a later one
    and offers ``j`` plus a random fraction to the place found there. Sets whose
    places are all taken by smaller numbers drop out.
    """
    elements = np.concatenate([*sets, np.zeros(0, np.uint64)])
    rows = row_numbers(np.cumsum([0, *map(len, sets)]))
    out = np.full((len(sets), size), 0xFFFFFFFF, np.uint32)
    orders = np.zeros((0, size), np.uint8)
    for step in range(size):
        if not len(elements):
            break
        draw = mixed(elements + np.uint64((step + 1) * _STEP % 2**64))
        swap = step + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(size - step) >> np.uint64(32)).astype(np.int64)
        places = swap
        if step:
            each = np.arange(len(elements))
            places = orders[each, swap].astype(np.int64)
            orders[each, swap] = orders[:, step]
        rank = (draw >> np.uint64(64 - _RANK_BITS)).astype(np.uint32) | np.uint32(step << _RANK_BITS)
        np.minimum.at(out.reshape(-1), rows * size + places, rank)
        going = (out.max(axis=1) >= (step + 1) << _RANK_BITS)[rows]
        elements, rows = elements[going], rows[going]
        if step:
            orders = orders[going]
        else:  # only now, as most elements are done after the first step
            orders = np.tile(np.arange(size, dtype=np.uint8), (len(elements), 1))
            orders[np.arange(len(elements)), swap[going]] = 0
    return out


def band_keys(signatures: np.ndarray, band: int = BAND) -> np.ndarray:
    """One 64-bit key for each band of each signature; different bands never share keys by design."""
    weighted = signatures.astype(np.uint64) * _ODD
    return mixed(weighted.reshape(len(signatures), -1, band).sum(axis=2, dtype=np.uint64) + _ODD[::band]).astype(np.int64)


def _signed(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Each row's key, set size, digest of the set (NULL if empty) and band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(text)):
                sets = shingle_sets(block)
                digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                keys = band_keys(super_minhash(sets))
                bands = pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * keys.shape[1], keys.reshape(-1))
                sizes = pa.array(list(map(len, sets)), pa.int64())
                ids = batch.column(key).slice(block.first_row, block.rows)
                yield pa.RecordBatch.from_arrays(
                    [ids, sizes, pa.array(digests, pa.binary()), bands], ["doc", "n_shingles", "digest", "bands"]
                )

    return docs.select(F.col(key).cast("long").alias(key), text).mapInArrow(
        sign, "doc long, n_shingles long, digest binary, bands array<long>"
    )


def _full_sets(docs: DataFrame, key: str, text: str) -> DataFrame:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(text)):
                sets = shingle_sets(block)
                bounds = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                values = pa.ListArray.from_arrays(bounds, np.concatenate(sets).astype(np.int64))
                ids = batch.column(key).slice(block.first_row, block.rows)
                yield pa.RecordBatch.from_arrays([ids, values], ["node", "shingles"])

    return docs.select(F.col(key).cast("long").alias(key), text).mapInArrow(hashed, "node long, shingles array<long>")


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets reach the similarity."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    both = pairs.join(one, "a").join(other, "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - shared
    return both.where(100 * shared >= SIMILAR_PERCENT * union).select("a", "b")


def _candidates(members: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of documents that share a band key.

    Up to ``FEW_MEMBERS`` members of a key are all paired with each other. Of
    more members, each is paired with ``CENTRES`` of them, which change from
    key to key. So the pairs grow with the number of members and not with its
    square; :func:`_late_links` finds what this leaves apart.
    """
    few = members.where(F.col("size") <= FEW_MEMBERS).select("band", F.col("node").alias("a"))
    close = few.join(few.withColumnRenamed("a", "b"), "band").where("a < b").select("a", "b")
    many = members.where(F.col("size") > FEW_MEMBERS).select("band", "node")
    drawn = [F.min(F.struct(F.xxhash64("node", "band", F.lit(k)).alias("draw"), "node")) for k in range(CENTRES)]
    centres = many.groupBy("band").agg(F.array_distinct(F.array(*(d["node"] for d in drawn))).alias("centres"))
    met = join_spread(many, centres, "band", "node").select("node", F.explode("centres").alias("centre"))
    far = met.where("node != centre").select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b"))
    return close.union(far).distinct()


def linked_rows(sets: pa.Table, others: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all similar sets of two tables, where each row has its sorted ``shingles``."""
    (mine, bounds), (theirs, other_bounds) = map(_flat_sets, (sets, others))
    known, numbers = np.unique(mine, return_inverse=True)
    at = np.minimum(np.searchsorted(known, theirs), max(0, len(known) - 1))
    met = known[at] == theirs if len(known) else np.zeros(len(theirs), bool)
    at, owners = at[met], row_numbers(other_bounds)[met]
    sizes, marked = np.diff(other_bounds), np.zeros(len(known), bool)
    found = []
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        marked[numbers[start:stop]] = True
        shared = np.bincount(owners[marked[at]], minlength=len(sizes))
        marked[numbers[start:stop]] = False
        found.append(np.flatnonzero(100 * shared >= SIMILAR_PERCENT * (sizes + stop - start - shared)))
    return np.repeat(np.arange(len(found)), list(map(len, found))), np.concatenate([*found, np.zeros(0, np.int64)])


def _flat_sets(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    column = table["shingles"]
    lengths = pc.list_value_length(column).to_numpy()
    return pc.list_flatten(column).to_numpy(), np.append(0, np.cumsum(lengths))


def _late_links(members: DataFrame, sets: DataFrame, found: DataFrame) -> DataFrame:
    """Links in large band keys between documents that are still in different groups.

    The largest group of a key is its hub. Only documents outside the hub can
    add a link that matters. They are compared with every member of the hub's
    keys, in blocks: each task gets a share of either side, whatever its size.
    """
    many = members.where(F.col("size") > FEW_MEMBERS).join(found, "node", "left")
    many = many.select("band", "node", F.coalesce("root", "node").alias("root"))
    groups = many.groupBy("band", "root").agg(F.count("*").alias("size"))
    hubs = groups.groupBy("band").agg(F.max(F.struct("size", "root"))["root"].alias("hub"), F.count("*").alias("groups"))
    split = join_spread(many, hubs.where("groups > 1"), "band", "node").select("hub", "node", "root").distinct()
    split = written(split.join(sets, "node").withColumn("outside", F.col("root") != F.col("hub")), "split-groups")

    length = F.size("shingles")
    tasks = [F.ceil(F.sum(size) / TASK_SHINGLES).cast("int") for size in (F.when(F.col("outside"), length), length)]
    shares = split.groupBy("hub").agg(tasks[0].alias("blocks"), tasks[1].alias("parts"))
    split = join_spread(split, shares, "hub", "node")
    own_block, own_part = (F.pmod(F.xxhash64("node"), F.col(count)).cast("int") for count in ("blocks", "parts"))
    every_block, every_part = (F.explode(F.sequence(F.lit(0), F.col(count) - 1)) for count in ("blocks", "parts"))
    rows = ["node", "shingles"]
    outside = split.where("outside").select("hub", own_block.alias("block"), every_part.alias("part"), F.lit(True).alias("outside"), *rows)
    every = split.select("hub", every_block.alias("block"), own_part.alias("part"), F.lit(False).alias("outside"), *rows)

    def compare(both: pa.Table) -> pa.Table:
        left, right = both.filter(both["outside"]), both.filter(pc.invert(both["outside"]))
        mine, theirs = linked_rows(left, right)
        return pa.table({"a": left["node"].take(pa.array(mine)), "b": right["node"].take(pa.array(theirs))})

    return outside.union(every).groupBy("hub", "block", "part").applyInArrow(compare, "a long, b long").where("a != b")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: key, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their shingle sets overlap by at least 75 % of
    their union. ``component_id`` is the smallest key that links lead to, and
    the document of that key is ``kept``. Documents with equal sets are grouped
    by a digest first and take part in the search as one.

    NULL, empty and blank texts have no shingles and are linked with nothing;
    fewer than five words form one shingle. Rows that repeat a key are judged by
    their own text. A row without a key belongs to the group of its equals but
    leads to no others; it is kept if no equal row has a key. Other columns are ignored.
    """
    signed = written(_signed(docs, key, text), "signed")
    classes = signed.where("digest is not null").groupBy("digest").agg(F.min("doc").alias("node"))
    rows = written(join_spread(signed, classes, "digest", "doc", "left"), "classes")

    banded = rows.where("doc = node").select("node", F.explode("bands").alias("band")).distinct()
    shared = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = written(join_spread(banded, shared, "band", "node"), "members")
    sets = docs.join(members.select(F.col("node").alias(key)).distinct(), key, "left_semi")
    sets = written(_full_sets(sets, key, text), "sets")
    found = components(_similar(_candidates(members), sets))
    late = written(_late_links(members, sets, found), "late-links")
    if not late.isEmpty():
        found = components(found.union(late))

    out = rows.select("doc", "n_shingles", "node").join(found, "node", "left")
    kind = docs.schema[key].dataType
    component = F.coalesce("root", "node", "doc")
    return out.select(
        F.col("doc").cast(kind).alias(key),
        "n_shingles",
        component.cast(kind).alias("component_id"),
        F.col("doc").eqNullSafe(component).alias("kept"),
    )
