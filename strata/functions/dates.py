"""Date rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_to_date(c: Column | str, strict: bool = False) -> Column:
    """Turn a ``yyyymmdd`` integer into a date.

    NULL, zero, negative values and values whose decimal text is not eight characters long
    give NULL.  An eight-digit value that spells no real date (month 13, 30 February) gives
    NULL, or raises an error when ``strict`` is true.

    The digits are split with integer arithmetic and validated (month range, then the day
    against the month's last day) before ``make_date`` runs, so no string is formatted or
    parsed per row and no invalid date ever reaches ``make_date``.
    """
    col = F.col(c) if isinstance(c, str) else c
    if strict:
        text = col.cast("string")
        return F.when((col > 0) & (F.length(text) == 8), F.to_date(text, "yyyyMMdd"))
    year = F.floor(col / 10000).cast("int")
    month = (F.floor(col / 100) % 100).cast("int")
    day = (col % 100).cast("int")
    eight_digits = (col >= 10_000_000) & (col <= 99_999_999)
    month_ok = (month >= 1) & (month <= 12)
    last_day = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(
        eight_digits & month_ok,
        F.when((day >= 1) & (day <= last_day), F.make_date(year, month, day)),
    )


def month_start(c: Column | str) -> Column:
    """First day of the month of a date; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trunc(col, "month")
