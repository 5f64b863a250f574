"""Code decoding and value standardization."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_code(c: Column | str, mapping: Mapping[str, str], default: str = "n/a") -> Column:
    """Map ``upper(trim(c))`` through ``mapping``; NULL and unknown codes give ``default``."""
    code = F.upper(F.trim(_col(c)))
    out = None
    for raw, label in mapping.items():
        cond = code == F.lit(raw)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def unify_synonyms(
    c: Column | str, groups: Mapping[str, Sequence[str]], default: str = "n/a"
) -> Column:
    """Map several spellings to one label; anything else gives ``default``.

    ``groups`` maps a label to its accepted upper-case spellings.
    """
    code = F.upper(F.trim(_col(c)))
    out = None
    for label, spellings in groups.items():
        cond = code.isin(list(spellings))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def standardize_value(
    c: Column | str, groups: Mapping[str, Sequence[str]], blank: str = "n/a"
) -> Column:
    """Like :func:`unify_synonyms`, but unknown values pass through trimmed, case kept.

    NULL and values that are empty after trimming give ``blank``.
    """
    trimmed = F.trim(_col(c))
    code = F.upper(trimmed)
    out = None
    for label, spellings in groups.items():
        cond = code.isin(list(spellings))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    blank_cond = trimmed.isNull() | (trimmed == F.lit(""))
    out = F.when(blank_cond, F.lit(blank)) if out is None else out.when(blank_cond, F.lit(blank))
    return out.otherwise(trimmed)
