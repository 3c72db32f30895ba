"""Forecasts learned from past seasons."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.staging import written
from paddock.plans.marts import RACE_RESULTS_KEYS

#: Starts that the overall share of podiums counts for beside a driver's or team's own record.
PRIOR_STARTS = 10.0
#: Slots are compared up to this one; no slot counts as this one, too.
LAST_SLOT = 20


def earlier_share(entries: DataFrame, who: str, name: str) -> DataFrame:
    """Per ``who`` and season, the share of podiums in all earlier seasons, held near the share of everyone then.

    Counted per season first, so a window never holds single starts.
    """
    counts = [F.count("*").alias("starts"), F.sum("podium").alias("podiums")]
    before = Window.orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    own_before = Window.partitionBy(who).orderBy("season").rowsBetween(Window.unboundedPreceding, -1)

    def so_far(column: str, window) -> Column:
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    everyone = entries.groupBy("season").agg(*counts)  # one row a season
    usual = everyone.select("season", ((so_far("podiums", before) + 1) / (so_far("starts", before) + 8)).alias("usual"))
    own = entries.groupBy(who, "season").agg(*counts)
    own = own.select(who, "season", so_far("podiums", own_before).alias("podiums"), so_far("starts", own_before).alias("starts"))
    share = (F.col("podiums") + PRIOR_STARTS * F.col("usual")) / (F.col("starts") + PRIOR_STARTS)
    return own.join(usual, "season").select(who, "season", share.alias(name))


def podium_forecast(race_results: DataFrame, qualifying: DataFrame) -> DataFrame:
    """The chance of a podium for each entry of the newest season, from what is known before its race.

    A logistic regression weighs the starting slot, the qualifying position and
    the records of driver and team. It is fitted on all earlier seasons, where each entry
    has the records of the seasons before its own. Nothing that
    happened in a race of the newest season is used. Without an earlier season
    there are no rows; entries without a season are left out.
    """
    slots = qualifying.select(*RACE_RESULTS_KEYS, F.col("position").alias("qualified"))
    entries = race_results.where("season IS NOT NULL").join(slots, list(RACE_RESULTS_KEYS), "left")
    podium = F.coalesce(F.col("position").between(1, 3), F.lit(False)).cast("double")
    entries = written(entries.select(*RACE_RESULTS_KEYS, "season", "grid", "qualified", podium.alias("podium")), "entries")
    newest = entries.agg(F.max("season")).first()[0]
    for who, name in (("driver_id", "driver_share"), ("constructor_id", "team_share")):
        known = earlier_share(entries, who, name)
        entries = entries.join(known, [who, "season"], "left")

    def slot(name: str) -> list[Column]:
        """Front rows matter most, so the slot counts by its logarithm; a start from the pit lane has slot 0."""
        place = F.when(F.col(name) >= 1, F.least(F.col(name), F.lit(LAST_SLOT))).otherwise(LAST_SLOT)
        return [F.log(place.cast("double")), (place <= 3).cast("double")]

    records = [F.log(F.col(name) / (1 - F.col(name))) for name in ("driver_share", "team_share")]
    features = array_to_vector(F.array(*slot("grid"), *slot("qualified"), *records))
    entries = written(entries.withColumn("features", features), "features")
    past, coming = entries.where(F.col("season") < newest), entries.where(F.col("season") == newest)
    if past.isEmpty():
        return coming.limit(0).select(*RACE_RESULTS_KEYS, F.lit(0.0).alias("podium_probability"))
    fitted = LogisticRegression(labelCol="podium", regParam=1e-4, maxIter=100).fit(past)
    chance = vector_to_array("probability")[1].alias("podium_probability")
    return fitted.transform(coming).select(*RACE_RESULTS_KEYS, chance)
