"""Grouped means, thresholds and ranks used by the dominance reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import round_half_up_ratio
from paddock.operators.staging import written


def count_and_mean(df: DataFrame, keys: Sequence[str], value: str, scale: int = 2) -> DataFrame:
    """Per group: ``total_race`` rows, ``avg_point`` exact mean rounded half-up,
    and the unrounded mean ``_mean`` for ranking. Partial aggregation keeps
    hot groups cheap."""
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_race"),
        F.sum(value).alias("_sum"),
        F.count(value).alias("_n"),
    )
    return agg.select(
        *keys,
        "total_race",
        round_half_up_ratio("_sum", "_n", scale).alias("avg_point"),
        (F.col("_sum") / F.col("_n")).alias("_mean"),
    )


def having_count(df: DataFrame, count_col: str, more_than: int) -> DataFrame:
    """Groups strictly larger than ``more_than``."""
    return df.filter(F.col(count_col) > F.lit(more_than))


def rank_by(df: DataFrame, measure: str, name: str = "rk", partitions: int | None = None) -> DataFrame:
    """Global rank by ``measure`` descending (NULLs last): ties share a rank,
    gaps follow, as ``rank()`` over the whole table.

    Computed without a single-task window: rank(m) = 1 + the number of rows
    with a greater measure. Rows are counted per distinct measure value, and the
    values are assigned to ranges by boundaries that are found once. Running
    counts are taken within each range, and each range's offset comes from
    a window over one row per range (a bounded, broadcast side). ``df`` is
    written first, as its rows are needed three times.
    """
    df = written(df, "ranked")
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.col(measure).desc_nulls_last()
    values = df.groupBy(measure).agg(F.count(F.lit(1)).alias("_ties"))
    shares = [i / n for i in range(1, n)]
    bounds = sorted(set(values.agg(F.percentile_approx(measure, shares or [0.5])).first()[0] or []), reverse=True)
    above = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound > F.col(measure))) if bounds else F.lit(0)
    ranged = values.withColumn("_part", F.when(F.col(measure).isNull(), F.lit(n)).otherwise(above))
    earlier = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("_before", F.coalesce(F.sum("_ties").over(earlier), F.lit(0)))
    totals = ranged.groupBy("_part").agg(F.sum("_ties").alias("_total"))
    previous = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_total").over(previous), F.lit(0)).alias("_offset"))
    ranks = within.join(F.broadcast(offsets), "_part").select(
        F.col(measure).alias("_m"), (F.lit(1) + F.col("_offset") + F.col("_before")).cast("int").alias(name)
    )
    return df.join(ranks, df[measure].eqNullSafe(ranks["_m"])).drop("_m")


def top_k_with_ties(df: DataFrame, measure: str, k: int, name: str = "rk") -> DataFrame:
    """Rows ranked at most ``k`` by ``measure`` descending, so ties at rank k
    all enter and the result can exceed k rows (a filter on rank, not a limit)."""
    ranked = df if name in df.columns else rank_by(df, measure, name)
    return ranked.filter(F.col(name) <= F.lit(k))
