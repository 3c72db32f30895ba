"""Joins on keys that may hold a large share of all rows, and connected components of a graph."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.staging import written

#: Tasks that the rows of one key are dealt out to.
PARTS = 16


def join_spread(rows: DataFrame, groups: DataFrame, key: str, by: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``groups``, which has one row for each ``key``.

    The rows of a key go to several tasks, chosen by the column ``by``, and the
    key's one group row is repeated for each of them.
    """
    dealt = rows.withColumn("_part", F.pmod(F.hash(by), F.lit(PARTS)))
    repeated = groups.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return dealt.join(repeated, [key, "_part"], how).drop("_part")


def _local_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over the edges of one partition: each node with the smallest node it reaches there."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        top = node
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[node] != top:
            parent[node], node = top, parent[node]
        return top

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    pairs = [(node, root(node)) for node in parent]
    pairs = [pair for pair in pairs if pair[0] != pair[1]]
    for start in range(0, len(pairs), 100_000):
        nodes, roots = zip(*pairs[start : start + 100_000])
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(roots, pa.int64())], ["node", "root"])


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Give every edge of ``node`` the smallest ``root`` among the node's edges."""
    return join_spread(edges, edges.groupBy("node").agg(F.min("root").alias("least")), "node", "root")


def _hook(edges: DataFrame) -> DataFrame:
    """One step of the alternating star algorithm on edges from a node to a smaller one."""
    both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    large = (
        _least_neighbour(both)
        .where("root > node")
        .select(F.col("root").alias("node"), F.least("node", "least").alias("root"))
        .distinct()
    )
    least = _least_neighbour(large)
    moved = least.where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.union(least.select("node", F.col("least").alias("root"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is connected with, for all nodes but the roots.

    ``edges`` has two columns of 64-bit numbers. Every partition first joins its
    own edges by union-find; the resulting trees are then joined across
    partitions until nothing changes, which takes a number of steps that grows
    with the logarithm of a component's size.
    """
    forest = written(edges.mapInArrow(_local_forest, "node long, root long"), "forest")
    state = None
    while state != (state := forest.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()):
        forest = written(_hook(forest), "forest")
    return forest
