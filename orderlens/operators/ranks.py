"""Global ranks and ordered differences without a single-partition window.

A window ordered over a whole table runs in one task.  Here values are first
split into ordered buckets (split points from an approximate quantile sketch,
so the buckets are balanced and each value's bucket is a pure function of the
value); each bucket is ranked by its own window task, and the small table of
per-bucket totals supplies each bucket's rank offset.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket_of(value: Column, splits: Column) -> Column:
    """Number of split points strictly below ``value``: an order-preserving bucket id."""
    return F.size(F.filter(splits, lambda s: s < value))


def midranks(counts: DataFrame, value: str, weight: str, buckets: int = 64) -> DataFrame:
    """Average rank of each distinct value, ties sharing their mean rank (1-based).

    ``counts`` holds one row per distinct ``value`` with its number of rows in
    ``weight``.  Adds ``rank_first``, ``rank_last`` and ``midrank``.
    """
    probs = [i / buckets for i in range(1, buckets)]
    splits = counts.agg(F.percentile_approx(F.col(value).cast("double"), probs, 10_000).alias("__splits"))
    # One row of at most ``buckets`` split points: safe to broadcast.
    tagged = counts.crossJoin(F.broadcast(splits)).withColumn(
        "__bucket", _bucket_of(F.col(value).cast("double"), F.col("__splits"))
    ).drop("__splits")
    totals = tagged.groupBy("__bucket").agg(F.sum(weight).alias("__total"))
    offsets = totals.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__total").over(Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("__bucket", "__offset")
    within = Window.partitionBy("__bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = tagged.withColumn("__cum", F.sum(weight).over(within))
    # At most ``buckets`` rows.
    ranked = local.join(F.broadcast(offsets), on="__bucket")
    last = F.col("__offset") + F.col("__cum")
    return ranked.select(
        *counts.columns,
        (last - F.col(weight) + 1).alias("rank_first"),
        last.alias("rank_last"),
        (last - (F.col(weight) - 1) / 2.0).alias("midrank"),
    )


def successive_difference_sums(df: DataFrame, order_by: str, value: str) -> DataFrame:
    """One row: sum of (v_i - v_{i-1})^2 over rows ordered by ``order_by``.

    Rows are range-partitioned and sorted on the key in one shuffle; each task
    sums its own squared differences and reports its first and last row, and
    the boundary terms between neighbouring partitions are added from that
    small per-partition table.  Rows with equal keys must have equal values
    (their relative order is then irrelevant).
    """
    ordered = (
        df.select(F.col(order_by).alias("k"), F.col(value).cast("double").alias("v"))
        .repartitionByRange("k")
        .sortWithinPartitions("k")
    )

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Only the first row, the last row and the sum so far are kept between batches.
        first, last, inner = None, None, 0.0
        for b in batches:
            if b.empty:
                continue
            k, v = b["k"], b["v"].to_numpy(dtype="float64")
            if first is None:
                first = (k.iloc[0], v[0])
            else:
                inner += (v[0] - last[1]) ** 2
            inner += float(np.sum(np.diff(v) ** 2))
            last = (k.iloc[-1], v[-1])
        if first is not None:
            yield pd.DataFrame({"first_k": [first[0]], "last_k": [last[0]], "first_v": [first[1]], "last_v": [last[1]], "inner": [inner]})

    key_type = df.schema[order_by].dataType.simpleString()
    parts = ordered.mapInPandas(
        summarize,
        f"first_k {key_type}, last_k {key_type}, first_v double, last_v double, inner double",
    )
    w = Window.orderBy("first_k")
    boundary = parts.withColumn("__prev_last", F.lag("last_v").over(w))
    return boundary.agg(
        (
            F.coalesce(F.sum("inner"), F.lit(0.0))
            + F.coalesce(F.sum((F.col("first_v") - F.col("__prev_last")) ** 2), F.lit(0.0))
        ).alias("sum_sq_diff")
    )
