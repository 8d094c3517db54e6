"""Small aggregation helpers shared by the rollups and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mode_of(col: Column | str) -> Column:
    """Most frequent non-null value; the smallest value on a tie; null if none.

    Counts rows, not weights.  Spark's ``mode`` keeps a value -> count map per
    group and merges partial maps, so the buffer grows with the number of
    distinct values in a group, not with its rows.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.mode(c, deterministic=True)


def sum_or_zero(col: Column | str) -> Column:
    """Sum of non-null values, 0 when all are null (computed inside the rollup)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0).cast("double"))


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Make the columns of a one-row frame available on every row of ``df``.

    ``scalars`` must be a global aggregate (exactly one row), so broadcasting it
    is always safe.
    """
    return df.crossJoin(F.broadcast(scalars))
