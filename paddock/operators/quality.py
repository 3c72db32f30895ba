"""Data-quality reports returned as DataFrames.

Each report is one aggregation pass; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys occurring more than once, with their counts; NULLs group together."""
    return df.groupBy(*keys).count().filter(F.col("count") > 1)


def missing_profile(df: DataFrame, table: str | None = None) -> DataFrame:
    """Per column: ``nulls`` and ``missing`` (NULL, or exactly '' for text).

    White space alone is not missing. Non-text columns are never compared
    with '', so the report works on typed tables. One pass, then unpivoted
    to ``(table, column_name, nulls, missing)``.
    """
    aggs = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n__{field.name}"))
        missing = (c.isNull() | (c == "")) if isinstance(field.dataType, StringType) else c.isNull()
        aggs.append(F.count_if(missing).alias(f"m__{field.name}"))
    wide = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"`n__{f.name}`").alias("nulls"),
                F.col(f"`m__{f.name}`").alias("missing"),
            )
            for f in df.schema.fields
        ]
    )
    long = wide.select(F.inline(entries))
    return long.select(F.lit(table).cast("string").alias("table"), "column_name", "nulls", "missing")


def rows_per_key(df: DataFrame, key: str) -> DataFrame:
    """Row count per key, key descending."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).orderBy(F.col(key).desc())


def preview(df: DataFrame, n: int = 5, order: Sequence[str] = ()) -> DataFrame:
    """First ``n`` rows for inspection (ordered first when ``order`` is given)."""
    return (df.orderBy(*order) if order else df).limit(n)
