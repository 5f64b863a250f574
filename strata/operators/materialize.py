"""Fixing an intermediate result in the shared checkpoint folder."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The rows are persisted while the checkpoint is written, so the plan runs a single time,
    then released from executor memory: later reads come from the checkpoint files in
    ``spark.checkpoint.dir``, which survive the loss of any executor.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    fixed = cached.checkpoint(eager=True)
    cached.unpersist()
    return fixed
