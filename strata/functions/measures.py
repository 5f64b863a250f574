"""Repair rules for sales measures.

Both rules read the *raw* amount, quantity and price, so they must be applied side by side
in one ``select`` rather than in chained ``withColumn`` calls.  Products are computed in
64-bit arithmetic, so no input of 32-bit integers can overflow; a repaired value that does
not fit the result column (``kind``, 32 bits by default) becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repaired_amount(amount: Column | str, qty: Column | str, price: Column | str, kind: str = "int") -> Column:
    """Amount, or ``qty * |price|`` when the amount is NULL, not positive, or inconsistent.

    A comparison with a NULL operand is not true, so a positive amount survives a NULL
    quantity or price.
    """
    a, q, p = (_col(x).cast("bigint") for x in (amount, qty, price))
    expected = q * F.abs(p)
    bad = a.isNull() | (a <= 0) | (a != expected)
    return F.when(bad, expected).otherwise(a).try_cast(kind)


def repaired_price(amount: Column | str, qty: Column | str, price: Column | str, kind: str = "int") -> Column:
    """Price when positive; otherwise the raw amount divided by quantity, truncated toward zero.

    A zero or NULL quantity, or a NULL amount, gives NULL.
    """
    a, q, p = (_col(x).cast("bigint") for x in (amount, qty, price))
    # Truncating integer division, exact in 64-bit: a - a % q is a multiple of q.
    derived = F.when(q != 0, ((a - a % q) / q).cast("bigint"))
    return F.when(p > 0, p).otherwise(derived).try_cast(kind)
