"""Intermediate tables on shared storage, and bounded pre-filters before a shuffle."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import shared_dir

WHITE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new path below the folder that all executors share."""
    return f"{shared_dir(spark)}/strata-llm/{label}-{uuid.uuid4().hex}"


def _write(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back; Spark then drops what it shuffled for it, which nothing reads again."""
    spark, cleanup = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(cleanup, None)
    spark.conf.set(cleanup, True)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(cleanup) if before is None else spark.conf.set(cleanup, before)
    return spark.read.schema(df.schema).parquet(path)


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to shared storage and read it back.

    The result no longer depends on the plan that made it, survives the loss of an executor,
    and has a known size, so that the planner itself decides between broadcast and shuffle.
    """
    return _write(df, fresh_path(df.sparkSession, label))


@contextmanager
def briefly_staged(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """As :func:`staged`, for a large table that only the steps within the block read; its files go when it ends."""
    spark = df.sparkSession
    path = fresh_path(spark, label)
    try:
        yield _write(df, path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def _word(column: str, bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(column), 64 - bits)


def _bit(column: str) -> Column:
    place = F.xxhash64(column).bitwiseAND(F.lit(63)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def _marked(df: DataFrame, column: str, keys: DataFrame, how: str, bits: int = 18) -> DataFrame:
    """``df`` beside the bit words that ``keys`` fill.

    The keys fold into at most ``2**bits`` words of 64 bits (4 MB), whatever their number, so
    the broadcast has a fixed bound.
    """
    words = (keys.where(F.col(column).isNotNull()).groupBy(_word(column, bits).alias("_word"))
             .agg(F.bit_or(_bit(column)).alias("_bits")))
    return df.withColumn("_word", _word(column, bits)).join(F.broadcast(words), "_word", how)


def sifted(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` may occur among ``keys``; none that does is lost.

    A few other rows may pass, so an exact join has to follow. Null keys are left out.
    """
    return (_marked(df.where(F.col(column).isNotNull()), column, keys, "inner")
            .where(F.col("_bits").bitwiseAND(_bit(column)) != 0).select(*df.columns))


def without(df: DataFrame, column: str, dropped: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` is not among ``dropped``, moving few rows.

    Only rows that the bounded pre-filter marks meet the exact anti-join; the others stay
    where they are. Rows with a null in ``column`` stay.
    """
    marked = _marked(df, column, dropped, "left")
    suspect = F.coalesce(F.col("_bits").bitwiseAND(_bit(column)) != 0, F.lit(False))
    return marked.where(~suspect).select(*df.columns).unionByName(
        marked.where(suspect).select(*df.columns)
        .join(dropped.select(column), column, "left_anti").select(*df.columns))


def slices(frames: Iterator[pd.DataFrame], column: str = "text", chars: int = 2_000_000) -> Iterator[pd.DataFrame]:
    """Cut Arrow batches into pieces of about ``chars`` characters, so that memory stays bounded."""
    for frame in frames:
        sizes = frame[column].str.len().fillna(0).astype("int64").cumsum() // chars
        for _, part in frame.groupby(sizes.to_numpy(), sort=False):
            yield part
    give_back_memory()


def give_back_memory() -> None:
    """Return what a task has freed to the system, since its Python worker waits for more tasks."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)
