"""Small column-level steps shared by the feeds: casting, stamping and
filtering by batch, and naming a query for SQL users."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions import lenient_int, strict_date


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text columns to ``int`` or ``date`` under the feeds' rules (bad
    input becomes NULL, never an error); other types use ``try_cast``."""
    exprs = {}
    for name, kind in types.items():
        if kind == "int":
            exprs[name] = lenient_int(name)
        elif kind == "date":
            exprs[name] = strict_date(name)
        else:
            exprs[name] = F.col(name).try_cast(kind)
    return df.withColumns(exprs)


def stamp_batch(df: DataFrame, date: dt.date, name: str = "ingestion_date", as_text: bool = False) -> DataFrame:
    """Add the batch date as a date, or as yyyy-mm-dd text for the legacy feeds."""
    value = F.lit(date.isoformat()) if as_text else F.lit(date)
    return df.withColumn(name, value)


def stamp_time(df: DataFrame, name: str, now: dt.datetime | None = None) -> DataFrame:
    """Add the processing time (a fixed instant when given, as in tests)."""
    value: Column = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    return df.withColumn(name, value)


def filter_batch(df: DataFrame, date: dt.date, column: str = "ingestion_date") -> DataFrame:
    """Rows stamped by one batch; a typed literal so the filter reaches the scan."""
    return df.filter(F.col(column) == F.lit(date))


def temp_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query for later SQL in this session."""
    df.createOrReplaceTempView(name)
    return df
