"""Data-quality operators: each returns the offending rows or a value profile.

A check that finds nothing returns an empty DataFrame, so ``count()`` of the result is the
number of findings.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import fold_key, has_edge_spaces
from strata.operators.aggregates import count_by_key, distinct_rows, sort_rows
from strata.operators.joins import keys_not_in


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def check_primary_key(df: DataFrame, key: str, fold: bool = False) -> DataFrame:
    """Keys that repeat or are NULL, as ``(key, duplicate)``.

    ``duplicate`` counts the non-NULL key values of the group, so the NULL group reports 0.
    With ``fold`` the key is compared upper-cased with trailing spaces ignored, and reported
    in that form.
    """
    k = fold_key(key) if fold else F.col(key)
    grouped = count_by_key(df.select(k.alias(key)), [key], count_col=key, alias="duplicate")
    return grouped.where((F.col("duplicate") > 1) | F.col(key).isNull())


def whitespace_predicate(cols: Sequence[str], side: str = "both") -> Column:
    """Row predicate: any listed column has surrounding spaces (``side='leading'``: only leading)."""
    if side == "leading":
        preds = [F.coalesce(F.col(c) != F.ltrim(F.col(c)), F.lit(False)) for c in cols]
    else:
        preds = [has_edge_spaces(c) for c in cols]
    out = preds[0]
    for p in preds[1:]:
        out = out | p
    return out


def check_whitespace(df: DataFrame, cols: Sequence[str], side: str = "both") -> DataFrame:
    """Rows where any listed column differs from its space-trimmed form."""
    return df.where(whitespace_predicate(cols, side))


def profile_domain(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct stored values of several columns in one scan: ``(column_name, value)``."""
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
        ).alias("cv")
    )
    return stacked.select("cv.column_name", "cv.value").distinct()


def audit_mapping(
    df: DataFrame,
    keep: Sequence[str],
    mapped: dict[str, Column],
    distinct: bool = True,
) -> DataFrame:
    """Raw values beside their standardized form, row by row or distinct."""
    out = df.select(*[F.col(c) for c in keep], *[e.alias(n) for n, e in mapped.items()])
    return out.distinct() if distinct else out


def non_negative_predicate(col: str) -> Column:
    return F.coalesce(F.col(col) < 0, F.lit(True))


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value is negative or NULL; zero passes."""
    return df.where(non_negative_predicate(col))


def validity_predicate(start: str, end: str) -> Column:
    return F.coalesce(F.col(end) < F.col(start), F.lit(False))


def check_validity_range(df: DataFrame, start: str, end: str) -> DataFrame:
    """Versions that end before they start; NULL ends or starts are not flagged."""
    return df.where(validity_predicate(start, end))


def check_foreign_key(
    child: DataFrame, key_expr: Column, parent: DataFrame, parent_key: Column
) -> DataFrame:
    """Child rows whose key is missing from the parent, with SQL ``NOT IN`` semantics."""
    return keys_not_in(child, key_expr, parent, parent_key)


def int_date_predicate(
    col: str, lo: int | None = 20000101, hi: int | None = 20500101, narrow: bool = False
) -> Column:
    """Integer date not positive, not eight characters long, or outside ``[lo, hi]``."""
    c = F.col(col)
    if narrow:
        cond = c <= 0
    else:
        cond = (c <= 0) | (F.length(c.cast("string")) != 8)
        if lo is not None:
            cond = cond | (c < lo)
        if hi is not None:
            cond = cond | (c > hi)
    return F.coalesce(cond, F.lit(False))


def check_int_dates(
    df: DataFrame, col: str, lo: int = 20000101, hi: int = 20500101, narrow: bool = False
) -> DataFrame:
    """Rows with an implausible integer date; NULL is not flagged."""
    return df.where(int_date_predicate(col, lo, hi, narrow))


def date_sequence_predicate(first: str, later: Sequence[str]) -> Column:
    preds = [F.coalesce(F.col(first) > F.col(c), F.lit(False)) for c in later]
    out = preds[0]
    for p in preds[1:]:
        out = out | p
    return out


def check_date_sequence(df: DataFrame, first: str, later: Sequence[str]) -> DataFrame:
    """Rows whose ``first`` value is after any of the ``later`` values; equal passes."""
    return df.where(date_sequence_predicate(first, later))


def measures_predicate(amount: str, qty: str, price: str) -> Column:
    a, q, p = (F.col(x).cast("bigint") for x in (amount, qty, price))
    bad = (a != q * p) | a.isNull() | q.isNull() | p.isNull() | (a <= 0) | (q <= 0) | (p <= 0)
    return F.coalesce(bad, F.lit(False))


def check_measures(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Distinct sorted ``(amount, qty, price)`` triples that are inconsistent or not positive."""
    bad = distinct_rows(df.where(measures_predicate(amount, qty, price)), [amount, qty, price])
    return sort_rows(bad, [amount, qty, price])


def date_bounds_predicate(col: str, lo: dt.date, as_of: dt.datetime) -> Column:
    c = F.col(col)
    return F.coalesce((c < F.lit(lo)) | (c.cast("timestamp_ntz") > F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")), F.lit(False))


def check_date_bounds(df: DataFrame, col: str, lo: dt.date, as_of: dt.datetime) -> DataFrame:
    """Distinct dates before ``lo`` or after ``as_of``; the bounds themselves pass."""
    return df.where(date_bounds_predicate(col, lo, as_of)).select(col).distinct()


def check_join_fanout(
    master: DataFrame, key: str, satellites: Sequence[tuple[DataFrame, Column, Column]], alias: str = "rows"
) -> DataFrame:
    """Keys with more than one row after left joins to ``satellites``, with that row count.

    ``satellites`` holds ``(df, master_key, satellite_key)``.  The joined rows are never built:
    each satellite is counted per key, and a master row stands for the product of its counts.
    """
    rows, out = F.lit(1).cast("bigint"), master
    for i, (satellite, master_key, satellite_key) in enumerate(satellites):
        counts = satellite.groupBy(satellite_key.alias(f"__key{i}")).agg(F.count(F.lit(1)).alias(f"__rows{i}"))
        out = out.join(counts, master_key == F.col(f"__key{i}"), "left")
        rows = rows * F.coalesce(f"__rows{i}", F.lit(1))
    return out.groupBy(key).agg(F.sum(rows).alias(alias)).where(F.col(alias) > 1)


def audit_source_conflicts(joined: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of competing source values and the resolved value, sorted."""
    return sort_rows(distinct_rows(joined, list(cols)), list(cols))

