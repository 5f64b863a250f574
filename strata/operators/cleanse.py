"""Projection, filter and cleansing operators.

Each is a plain ``DataFrame -> DataFrame`` function usable with ``df.transform``.  Business
constants (code maps, prefixes) are parameters supplied by the table jobs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import (
    decode_code,
    fold_key,
    int_to_date,
    repaired_amount,
    repaired_price,
    standardize_value,
    unify_synonyms,
)
from strata.session import ts_literal


def _replace_cols(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Replace columns in place, keeping column order; all expressions read the input row."""
    return df.select([exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


def rename_project(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select, order and rename columns: ``{source_name: business_name}``."""
    return df.select([F.col(src).alias(dst) for src, dst in mapping.items()])


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove rows with a NULL in any of the business key columns."""
    return df.dropna(subset=list(keys))


def current_versions(df: DataFrame, end_col: str) -> DataFrame:
    """Keep rows whose end date is NULL (the open version)."""
    return df.where(F.col(end_col).isNull())


def filter_values(df: DataFrame, col: str, values: Iterable[str], fold: bool = True) -> DataFrame:
    """Keep rows whose key is one of ``values`` (compared in folded form by default)."""
    vals = list(values)
    if fold:
        return df.where(fold_key(col).isin([v.upper().rstrip(" ") for v in vals]))
    return df.where(F.col(col).isin(vals))


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip leading and trailing space characters (no other white space)."""
    return _replace_cols(df, {c: F.trim(F.col(c)) for c in cols})


def decode_codes(
    df: DataFrame, col: str, mapping: Mapping[str, str], default: str = "n/a"
) -> DataFrame:
    """Replace a code by its label; NULL and unknown codes get ``default``."""
    return _replace_cols(df, {col: decode_code(col, mapping, default)})


def unify_values(
    df: DataFrame, col: str, groups: Mapping[str, Sequence[str]], default: str = "n/a"
) -> DataFrame:
    """Map several spellings to one label; anything else gets ``default``."""
    return _replace_cols(df, {col: unify_synonyms(col, groups, default)})


def standardize_values(
    df: DataFrame, col: str, groups: Mapping[str, Sequence[str]], blank: str = "n/a"
) -> DataFrame:
    """Map known spellings to one label; pass other values through trimmed."""
    return _replace_cols(df, {col: standardize_value(col, groups, blank)})


def split_key_parts(key: Column, cat_len: int = 5, rest_from: int = 7) -> tuple[Column, Column]:
    """Category id (first ``cat_len`` characters, '-' as '_') and the rest of a composite key."""
    cat = F.replace(F.substring(key, 1, cat_len), F.lit("-"), F.lit("_"))
    rest = F.substr(key, F.lit(rest_from))
    return cat, rest


def split_composite_key(
    df: DataFrame, col: str, cat_col: str, cat_len: int = 5, rest_from: int = 7
) -> DataFrame:
    """Split a composite key by position into a category id and the remaining key.

    The category id is placed before ``col``; ``col`` keeps the remainder (empty when the key
    is shorter than ``rest_from``).
    """
    cat, rest = split_key_parts(F.col(col), cat_len, rest_from)
    cols = []
    for c in df.columns:
        if c == col:
            cols += [cat.alias(cat_col), rest.alias(col)]
        elif c != cat_col:
            cols.append(F.col(c))
    return df.select(cols)


def strip_prefix(c: Column, prefix: str) -> Column:
    """Remove one leading ``prefix`` (matched in any case); other values are unchanged."""
    return F.when(
        F.upper(c).startswith(prefix.upper()), F.substr(c, F.lit(len(prefix) + 1))
    ).otherwise(c)


def strip_key_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Remove one leading ``prefix`` from a key if present."""
    return _replace_cols(df, {col: strip_prefix(F.col(col), prefix)})


def strip_key_chars(df: DataFrame, col: str, chars: str) -> DataFrame:
    """Remove every occurrence of each character in ``chars`` from a key."""
    return _replace_cols(df, {col: F.translate(F.col(col), chars, "")})


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL by a default per column; other values (negatives included) are kept."""
    return _replace_cols(
        df, {c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in defaults.items()}
    )


def sentinel_to_null(df: DataFrame, col: str, sentinel: object = 0) -> DataFrame:
    """Turn a placeholder value into NULL."""
    return _replace_cols(df, {col: F.nullif(F.col(col), F.lit(sentinel))})


def parse_int_dates(df: DataFrame, cols: Sequence[str], strict: bool = False) -> DataFrame:
    """``yyyymmdd`` integers to dates; invalid values give NULL (or raise when strict)."""
    return _replace_cols(df, {c: int_to_date(c, strict) for c in cols})


def truncate_to_date(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop the time of day."""
    return _replace_cols(df, {c: F.col(c).cast("date") for c in cols})


def null_future_dates(df: DataFrame, col: str, as_of: dt.datetime) -> DataFrame:
    """A date after ``as_of`` becomes NULL; old dates are kept."""
    return _replace_cols(df, {col: F.when(F.col(col).cast("timestamp_ntz") <= ts_literal(as_of), F.col(col))})


def repair_measures(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Repair amount and price side by side, both from the raw values."""
    return _replace_cols(
        df,
        {
            amount: repaired_amount(amount, qty, price),
            price: repaired_price(amount, qty, price),
        },
    )


def prefer_source(
    df: DataFrame, out: str, sources: Sequence[str], unknown: str = "n/a"
) -> DataFrame:
    """First known value in priority order; ``unknown`` and NULL count as not known."""
    parts = [F.nullif(F.col(c), F.lit(unknown)) for c in sources]
    return df.withColumn(out, F.coalesce(*parts, F.lit(unknown)))
