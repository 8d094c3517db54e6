"""Numeric column helpers: rounding, capping and null-safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(col: Column | str, digits: int) -> Column:
    """Scale the binary value by 10**digits, round half to even, scale back.

    This is how array libraries round floats, so 1.015 rounds to 1.01 (its
    binary value is just below the tie) and 0.125 to 0.12.
    """
    scale = float(10**digits)
    return F.rint(_col(col) * F.lit(scale)) / F.lit(scale)


def clip_upper(col: Column | str, cap: Column | float) -> Column:
    """Cap a value from above; null stays null (``least`` would turn null into the cap)."""
    c = _col(col)
    cap_col = cap if isinstance(cap, Column) else F.lit(cap)
    return F.when(c > cap_col, cap_col).otherwise(c)


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double, null when whole is 0."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def ratio(part: Column, whole: Column) -> Column:
    """part / whole as a double, null when whole is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (null counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))
