"""Aggregation and sort operators, including exact heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    count_col: Column | str | None = None,
    having: Column | None = None,
    alias: str = "count",
) -> DataFrame:
    """Grouped ``COUNT(*)`` (or ``COUNT(col)``) followed by an optional ``HAVING`` filter.

    NULL keys form one group.  Counting is combined map-side, so only one partial count per
    key and task is shuffled, however skewed the keys are.
    """
    counted = F.count(F.lit(1)) if count_col is None else F.count(count_col)
    out = df.groupBy(*keys).agg(counted.alias(alias))
    return out.where(having) if having is not None else out


def distinct_rows(df: DataFrame, cols: Sequence[Column | str]) -> DataFrame:
    """Distinct values of columns or expressions (NULLs compare equal)."""
    return df.select(*cols).distinct()


def sort_rows(df: DataFrame, cols: Sequence[str], nulls_first: bool = True) -> DataFrame:
    """Ascending sort on several columns with an explicit NULL order."""
    order = [F.col(c).asc_nulls_first() if nulls_first else F.col(c).asc_nulls_last() for c in cols]
    return df.orderBy(*order)


def heavy_hitters(
    df: DataFrame,
    key: str,
    min_share: float,
    out_count: str = "count",
) -> DataFrame:
    """Exact counts of every non-NULL key that holds at least ``min_share`` of the non-NULL rows.

    Counts are combined within each task before the shuffle, so a hot key costs no more than
    any other.
    """
    counted = df.groupBy(F.col(key).alias("__k")).agg(F.count(F.col(key)).alias(out_count)).where(F.col("__k").isNotNull())
    total = df.agg(F.count(F.col(key)).alias("n"))
    n = total.first()["n"]
    return counted.where(F.col(out_count) >= F.lit(float(min_share) * n)).select(
        F.col("__k").alias(key), F.col(out_count)
    )
