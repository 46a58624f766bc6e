"""Numeric helpers: decimal rounding and zero-safe division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rnd(col: Column | str, places: int = 4) -> Column:
    """Round the double's actual value to ``places`` decimals, exact ties away from zero.

    Spark's ``round`` rounds the shortest decimal rendering instead, so a mean such
    as 0.62845 (stored just below the tie) would go up; this goes down, like
    rounding the binary value does.
    """
    x = F.col(col) if isinstance(col, str) else col
    scale = F.lit(float(10**places))
    # x * scale is a plain double; rounding it to an integer is exact (a double's
    # shortest rendering ends in .5 only when the value is exactly .5).
    return F.round(x * scale, 0) / scale + F.lit(0.0)


def r4(col: Column | str) -> Column:
    return rnd(col, 4)


def safe_div(num: Column, den: Column) -> Column:
    """num / den as a double, 0.0 when the denominator is zero or NULL."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def ratio_or_null(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when the denominator is zero or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def count_if(cond: Column) -> Column:
    """Number of rows where cond is true (NULL counts as false)."""
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def f1(p: Column, r: Column) -> Column:
    """Harmonic mean of precision and recall, 0 when both are 0."""
    return safe_div(F.lit(2.0) * p * r, p + r)


def size_or_zero(arr: Column) -> Column:
    """Number of elements, 0 for NULL (independent of the ANSI size-of-NULL rule)."""
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("int")
