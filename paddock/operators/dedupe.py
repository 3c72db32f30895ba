"""Keep one row per key.

``row_number() == 1`` over a keyed window is planned by Spark with a
partial group limit before the shuffle, so a hot key is cut to one row per
input partition before it moves; no group is ever collected whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def latest(name: str) -> tuple[str, str]:
    """Order term: greatest value first, NULLs last."""
    return (name, "desc")


def _term(c) -> Column:
    if isinstance(c, str):
        return F.col(c).asc_nulls_first()
    if isinstance(c, tuple):
        return F.col(c[0]).desc_nulls_last()
    return c


def _order(spec: Sequence) -> list[Column]:
    return [_term(c) for c in spec]


def dedupe(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """First row per key under ``order``: plain names sort ascending with
    NULLs first, :func:`latest` terms descending with NULLs last, and
    Columns as given.

    NULL keys form one group. To make the survivor independent of input
    order, ``order`` should end with every remaining column.
    """
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    return df.withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """The row with the greatest ``version`` per key: the state after applying
    versions in ascending order, each replacing matched rows whole."""
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return df.withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)


def rest_of(columns: Sequence[str], *exclude: str) -> list[str]:
    """Columns in order, leaving out ``exclude`` (used to finish a dedupe order)."""
    return [c for c in columns if c not in exclude]
