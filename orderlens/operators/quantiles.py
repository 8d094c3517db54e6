"""Exact and approximate quantiles that scale past one task's memory.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group in
one buffer, and a global median therefore lands in a single task.  The exact
quantiles here use two passes instead:

1. a partial/final aggregation computes the count and an approximate quantile
   sketch (``percentile_approx``, rank error at most n/accuracy) per group and
   column, giving a bracket ``[lo, hi]`` around each wanted rank;
2. every value is keyed as "below the bracket", "above the bracket" or its own
   value inside it, and counted per key.  Rows outside the bracket collapse
   map-side into two buckets, so only about ``2 * margin * n`` distinct values
   per quantile reach the final ranking window, however large or skewed the
   input is.

The q-quantile of n sorted values is the value at 0-based position q*(n-1),
interpolated linearly between its two neighbours (the common "linear"
definition).  The extreme value of each outside bucket is kept too, so the
ranks adjacent to the bracket are exact as well; if the sketch ever missed its
error bound the query fails loudly instead of returning a wrong value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000
# Bracket half-width in rank fraction, in units of the sketch's error bound.
_MARGIN_FACTOR = 5.0


def _as_columns(columns: Sequence[str] | Mapping[str, Column]) -> dict[str, Column]:
    if isinstance(columns, Mapping):
        return dict(columns)
    return {c: F.col(c) for c in columns}


def qname(column: str, q: float) -> str:
    """Name of the wide output column holding quantile ``q`` of ``column``."""
    return f"{column}__q{repr(float(q)).replace('.', '_')}"


def long_values(df: DataFrame, columns: Sequence[str] | Mapping[str, Column], by: Sequence[str] = ()) -> DataFrame:
    """(by..., column_name, v) rows for the non-null values of each column, as doubles."""
    cols = _as_columns(columns)
    by = list(by)
    if len(cols) == 1:
        (name, expr), = cols.items()
        out = df.select(*by, F.lit(name).alias("column_name"), expr.cast("double").alias("v"))
    else:
        entries = F.array(*[F.struct(F.lit(n).alias("column_name"), e.cast("double").alias("v")) for n, e in cols.items()])
        out = df.select(*by, F.inline(entries))
    return out.where(F.col("v").isNotNull())


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str] | Mapping[str, Column],
    probs: Sequence[float],
    by: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Exact linear-interpolation quantiles in long form.

    Returns one row per (by..., column_name, q) with at least one non-null
    value: ``by...``, ``column_name``, ``q``, ``n`` (non-null count) and
    ``value``.  ``columns`` is a list of names or a mapping name -> expression.
    """
    by = list(by)
    probs = [float(q) for q in probs]
    margin = _MARGIN_FACTOR / accuracy
    lo_p = [max(0.0, q - margin) for q in probs]
    hi_p = [min(1.0, q + margin) for q in probs]
    keys = [*by, "column_name"]

    values = long_values(df, columns, by)
    sketch = values.groupBy(*keys).agg(
        F.count("v").alias("n"),
        F.percentile_approx("v", [*lo_p, *hi_p], accuracy).alias("approx"),
    )
    k = len(probs)
    bounds = sketch.select(
        *keys,
        "n",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(q).alias("q"),
                        F.col("approx")[i].alias("lo"),
                        F.col("approx")[k + i].alias("hi"),
                    )
                    for i, q in enumerate(probs)
                ]
            )
        ),
    )
    if not by:
        # One row per (column, q): a fixed, tiny size, so broadcasting is safe.
        bounds = F.broadcast(bounds)

    side = F.when(F.col("v") < F.col("lo"), F.lit(-1)).when(F.col("v") > F.col("hi"), F.lit(1)).otherwise(F.lit(0))
    buckets = (
        values.join(bounds, on=keys)
        .withColumn("side", side)
        .groupBy(*keys, "q", "n", "side", F.when(F.col("side") == 0, F.col("v")).alias("k"))
        .agg(F.count(F.lit(1)).alias("c"), F.min("v").alias("vmin"), F.max("v").alias("vmax"))
    )

    w = Window.partitionBy(*keys, "q").orderBy("side", "k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = buckets.withColumn("cum", F.sum("c").over(w)).withColumns(
        {"first_rank": F.col("cum") - F.col("c"), "last_rank": F.col("cum") - 1}
    )

    pos = F.col("q") * (F.col("n") - 1)
    r0 = F.floor(pos)
    r1 = F.least(r0 + 1, F.col("n") - 1)

    def covers(r: Column) -> Column:
        inside = (F.col("side") == 0) & (F.col("first_rank") <= r) & (r <= F.col("last_rank"))
        below_edge = (F.col("side") == -1) & (r == F.col("last_rank"))
        above_edge = (F.col("side") == 1) & (r == F.col("first_rank"))
        return inside | below_edge | above_edge

    rep = F.when(F.col("side") == -1, F.col("vmax")).when(F.col("side") == 1, F.col("vmin")).otherwise(F.col("k"))
    picked = ranked.groupBy(*keys, "q", "n").agg(
        F.max(F.when(covers(r0), rep)).alias("v0"),
        F.max(F.when(covers(r1), rep)).alias("v1"),
    )
    picked = picked.withColumn("frac", pos - r0)
    value = F.when(F.col("frac") == 0, F.col("v0")).otherwise(F.col("v0") + F.col("frac") * (F.col("v1") - F.col("v0")))
    checked = F.when(
        F.col("v0").isNull() | F.col("v1").isNull(),
        F.raise_error(F.lit("exact_quantiles: approximate bracket missed the target rank")).cast("double"),
    ).otherwise(value)
    return picked.select(*keys, "q", "n", checked.alias("value"))


def quantile_row(
    df: DataFrame,
    columns: Sequence[str] | Mapping[str, Column],
    probs: Sequence[float],
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """One row holding every (column, q) quantile as column ``qname(column, q)``; nulls for empty columns."""
    cols = _as_columns(columns)
    long = exact_quantiles(df, cols, probs, accuracy=accuracy)
    return long.agg(
        *[
            F.max(F.when((F.col("column_name") == name) & (F.col("q") == float(q)), F.col("value"))).alias(qname(name, q))
            for name in cols
            for q in probs
        ]
    )


def grouped_quantiles(
    df: DataFrame,
    columns: Sequence[str] | Mapping[str, Column],
    probs: Sequence[float],
    by: Sequence[str],
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """One row per group with at least one non-null value, quantiles as ``qname(column, q)``."""
    cols = _as_columns(columns)
    long = exact_quantiles(df, cols, probs, by=by, accuracy=accuracy)
    return long.groupBy(*by).agg(
        *[
            F.max(F.when((F.col("column_name") == name) & (F.col("q") == float(q)), F.col("value"))).alias(qname(name, q))
            for name in cols
            for q in probs
        ]
    )


def approx_quantile_row(
    df: DataFrame,
    columns: Sequence[str] | Mapping[str, Column],
    probs: Sequence[float],
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """One-pass approximate quantiles (rank error at most n/accuracy) as ``qname(column, q)``."""
    cols = _as_columns(columns)
    aggs = []
    for name, expr in cols.items():
        arr = F.percentile_approx(expr.cast("double"), [float(q) for q in probs], accuracy)
        aggs.append(arr.alias(name))
    row = df.agg(*aggs)
    return row.select(*[F.col(name)[i].alias(qname(name, q)) for name in cols for i, q in enumerate(probs)])
