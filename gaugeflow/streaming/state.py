"""Tables of state by key that a stream's micro-batches keep up to date.

Each micro-batch writes only the keys that it changed, as a version named by its
id; now and then one writes all keys, so that few versions have to be read. A
micro-batch that runs again after a restart reads the same earlier versions and
replaces its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Micro-batches between two that write all keys.
FULL_EVERY = 20


class KeyedState:
    """State by ``keys`` below the folder ``root``."""

    def __init__(self, root: str, keys: Sequence[str] = ("sensor",), full_every: int = FULL_EVERY):
        self.root, self.keys, self.full_every = root.rstrip("/"), list(keys), full_every

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """Each key's latest state from the micro-batches before ``batch_id``; None before the first."""
        if batch_id == 0:
            return None
        first = (batch_id - 1) // self.full_every * self.full_every
        paths = [f"{self.root}/version={version}" for version in range(first, batch_id)]
        try:
            versions = spark.read.option("basePath", self.root).parquet(*paths)
        except AnalysisException as error:
            raise RuntimeError(f"state before batch {batch_id} is missing below {self.root}; restore it or start anew with a new checkpoint") from error
        values = [name for name in versions.columns if name not in (*self.keys, "version")]
        latest = versions.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "version").alias("_latest"))
        return latest.select(*self.keys, "_latest.*")

    def write(self, changed: DataFrame, before: DataFrame | None, batch_id: int) -> None:
        """Store the state of the keys that micro-batch ``batch_id`` changed."""
        if before is not None and batch_id % self.full_every == 0:
            changed = changed.unionByName(before.join(changed.select(*self.keys), self.keys, "left_anti"))
        changed.write.mode("overwrite").parquet(f"{self.root}/version={batch_id}")
