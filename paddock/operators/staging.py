"""Intermediate tables, written to the folder that all machines of a cluster share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from paddock.warehouse import shared_root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A folder name that no other run uses, under the shared folder."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, read back from a written table.

    What follows no longer depends on the work that made them, so the loss of
    an executor costs a file read and not a recomputation.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
