"""Floating-point arithmetic with IEEE results regardless of ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def ieee_divide(numerator: Column, denominator: Column) -> Column:
    """``n / d`` as IEEE doubles: ``x/0`` is +-Infinity and ``0/0`` NaN.

    Spark's ``/`` raises on a zero divisor under ANSI mode and ``try_divide``
    returns NULL; the marts need the floating-point value instead.
    """
    n, d = numerator.cast("double"), denominator.cast("double")
    return F.when(d == F.lit(0.0), n * F.lit(_INF)).otherwise(n / F.nullif(d, F.lit(0.0)))


def revenue(amount: str | Column = "amount", price: str | Column = "price") -> Column:
    """Line revenue: quantity times unit price."""
    a = F.col(amount) if isinstance(amount, str) else amount
    p = F.col(price) if isinstance(price, str) else price
    return a * p


def exact_sum(c: str | Column) -> Column:
    """The sum of a column of doubles as they are written in decimals.

    It doesn't depend on the order of rows, and amounts that cancel out give
    exactly 0.  Where a value is too large for this, doubles are added.
    """
    col = F.col(c) if isinstance(c, str) else c
    written = col.try_cast("decimal(38,12)")
    return (F.when(F.count(written) == F.count(col), F.try_sum(written).cast("double")).otherwise(F.sum(col)))
