"""Session-level settings the jobs read: the business clock and the shared storage folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

# A run pins one clock for all its queries; set it with the ``as_of`` argument of a job or with
# this session setting (``yyyy-MM-dd HH:mm:ss``), so that a later rerun gives the same result.
AS_OF_CONF = "strata.asOf"


def resolve_as_of(spark: SparkSession, as_of: dt.datetime | str | None = None) -> dt.datetime:
    """The run's clock: the explicit argument, else the session setting, else the current time."""
    value = as_of if as_of is not None else spark.conf.get(AS_OF_CONF, None)
    if value is None:
        return dt.datetime.now().replace(microsecond=0)
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written tables and lineage checkpoints live below it, so that every executor can read
    them and they survive the loss of any single machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # setCheckpointDir adds a per-application sub-folder; use its parent so that a
        # restarted application finds the same tables.
        return current.rstrip("/").rsplit("/", 1)[0]
    raise RuntimeError(
        "spark.checkpoint.dir is not set: configure a shared folder for tables and checkpoints"
    )


def ts_literal(value: dt.datetime):
    """A ``timestamp_ntz`` literal with exactly this wall-clock time (no time-zone shift)."""
    from pyspark.sql import functions as F

    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def load_time() -> dt.datetime:
    """Wall-clock time captured once at the start of a load; stamped on every row it writes."""
    return dt.datetime.now().replace(microsecond=0)
