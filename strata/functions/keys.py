"""String-key comparison rules.

Source systems compare text case-insensitively and ignore trailing spaces.  Rather than
relying on a collation (which can change join strategies), keys are folded explicitly:
upper-cased with trailing spaces removed.  Leading spaces still count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_key(c: Column | str) -> Column:
    """Comparison form of a text key: upper-cased, trailing space characters removed."""
    return F.upper(F.rtrim(F.col(c) if isinstance(c, str) else c))


def has_edge_spaces(c: Column | str) -> Column:
    """True when a value has leading or trailing space characters.

    Only the space character counts (tabs and CR do not); NULL never matches.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col != F.trim(col), F.lit(False))
