"""Pair the entries of two lists one to one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.staging import written


def _best_other(side: str, other: str) -> Column:
    """The greatest weight among the other pairs of the same entry, 0 without any."""
    ranked = Window.partitionBy(side).orderBy(F.desc("weight"), other)
    best = F.first("weight").over(ranked)
    return F.coalesce(F.when(F.row_number().over(ranked) == 1, F.lead("weight").over(ranked)).otherwise(best), F.lit(0))


def certain_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs that some best pairing contains, no two of them with an entry in common.

    A pair is certain if it weighs at least as much as the best other pairs of
    its two entries together: whatever they would be paired with instead adds no
    more. Of certain pairs with a common entry only the first is given.
    """
    sure = pairs.where(F.col("weight") >= F.col("other_left") + F.col("other_right"))
    place = F.struct("left", "right")
    first = [F.min(place).over(Window.partitionBy(side)) == place for side in ("left", "right")]
    return sure.select("left", "right", "weight", (first[0] & first[1]).alias("first")).where("first").drop("first")


def auction(pairs: DataFrame) -> DataFrame:
    """A best pairing by auction: left entries bid for right ones until nobody gains by another bid.

    In each round all left entries without a partner bid at once, each for the
    entry where it gains most, and as much as makes its second choice equally good
    plus one step. Weights are whole numbers and steps so small that they can't add
    up to one, so the outcome is exact. The number of rounds grows with the
    weights and the number of left entries where several want the same few.
    """
    steps = pairs.select("left").distinct().count() + 1
    worth = pairs.withColumn("worth", F.col("weight") * steps)
    held = pairs.select("left", "right", F.lit(0).cast("long").alias("price")).limit(0)
    favourite = Window.partitionBy("left").orderBy(F.desc("gain"), "right")
    while True:
        free = worth.join(held.select("left"), "left", "left_anti").join(held.select("right", "price"), "right", "left")
        offers = free.withColumn("price", F.coalesce("price", F.lit(0))).withColumn("gain", F.col("worth") - F.col("price"))
        second = F.greatest(F.lead("gain").over(favourite), F.lit(0))
        bids = offers.withColumns({"second": second, "choice": F.row_number().over(favourite)}).where("choice = 1 and gain > 0")
        bids = bids.select("left", "right", (F.col("price") + F.col("gain") - F.col("second") + 1).alias("price"))
        won = written(bids.groupBy("right").agg(F.max_by(F.struct("left", "price"), F.struct("price", "left")).alias("bid")), "bids")
        if won.isEmpty():
            return pairs.join(held.select("left", "right"), ["left", "right"])
        held = held.join(won, "right", "left_anti").unionByName(won.select("bid.left", "right", "bid.price"))
        held = written(held, "held")


def best_pairing(pairs: DataFrame) -> DataFrame:
    """Pairs with the greatest possible total weight in which every entry occurs at most once.

    ``pairs`` has the columns ``left``, ``right`` and ``weight``, a positive whole
    number, and each pair once. Certain pairs are settled first, all at once
    and again as long as that makes others certain; only entries that are still
    contested go to an auction. If several pairings are best, one of them is given.
    """
    pairs = written(pairs.select("left", "right", F.col("weight").cast("long").alias("weight")), "pairs")
    settled = pairs.limit(0)
    while not pairs.isEmpty():
        others = {"other_left": _best_other("left", "right"), "other_right": _best_other("right", "left")}
        sure = written(certain_pairs(pairs.withColumns(others)), "certain")
        if sure.isEmpty():
            return settled.unionByName(auction(pairs))
        settled = settled.unionByName(sure)
        pairs = written(pairs.join(sure, "left", "left_anti").join(sure, "right", "left_anti"), "pairs")
    return settled
