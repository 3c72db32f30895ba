"""Where processed and presentation tables live.

A :class:`Warehouse` is a root folder holding two zones, ``processed`` and
``presentation``, each registered as a database in the session catalog.
Tables are Parquet folders; jobs read them by path and keep the catalog
entries current for SQL users.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

PROCESSED = "processed"
PRESENTATION = "presentation"
ZONES = (PROCESSED, PRESENTATION)


@dataclass(frozen=True)
class Warehouse:
    root: str
    prefix: str = "racing"
    zones: tuple[str, ...] = field(default=ZONES)

    def database(self, zone: str) -> str:
        return f"{self.prefix}_{zone}"

    def path(self, zone: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{zone}/{table}"

    def name(self, zone: str, table: str) -> str:
        return f"{self.database(zone)}.{table}"

    def scratch(self, purpose: str) -> str:
        """A fresh folder under the root for this run's intermediate files."""
        return f"{self.root.rstrip('/')}/_scratch/{purpose}-{uuid.uuid4().hex[:12]}"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared work folder, as named by ``spark.checkpoint.dir``.

    Jobs that need somewhere to write (staging, run folders, checkpoints)
    use it, so nothing lands on a machine-local disk.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return configured.rstrip("/")


def run_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A new warehouse for one run, under the shared folder, with its own databases."""
    tag = uuid.uuid4().hex[:10]
    return Warehouse(root=f"{shared_root(spark)}/paddock-{label}-{tag}", prefix=f"racing_{tag}")
