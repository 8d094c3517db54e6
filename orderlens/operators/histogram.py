"""Equal-width histograms with empty bins, computed as two small aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def equal_width_histogram(
    df: DataFrame,
    value: Column | str,
    bins: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Counts of non-null values in ``bins`` equal-width bins over [min, max] of each group.

    Bin i covers [lo + i*w, lo + (i+1)*w); the last bin also holds the maximum.
    If min = max the range is widened by 0.5 each way.  Every bin of a group with
    values appears, empty ones with count 0.  Output: ``by...``, ``bin`` (int,
    0-based), ``bin_start``, ``bin_end``, ``order_count``.

    The per-group bounds are a tiny aggregate joined back to the rows; the bin
    counts aggregate partially on the map side, so at most ``bins`` rows per
    group and task reach the shuffle.
    """
    by = list(by)
    v = F.col(value) if isinstance(value, str) else value
    values = df.select(*by, v.cast("double").alias("__v")).where(F.col("__v").isNotNull())
    bounds = values.groupBy(*by).agg(F.min("__v").alias("__lo0"), F.max("__v").alias("__hi0"))
    same = F.col("__lo0") == F.col("__hi0")
    bounds = bounds.select(
        *by,
        F.when(same, F.col("__lo0") - 0.5).otherwise(F.col("__lo0")).alias("__lo"),
        F.when(same, F.col("__hi0") + 0.5).otherwise(F.col("__hi0")).alias("__hi"),
    ).withColumn("__w", (F.col("__hi") - F.col("__lo")) / F.lit(float(bins)))
    if not by:
        bounds = F.broadcast(bounds)  # one row

    lo, w = F.col("__lo"), F.col("__w")
    guess = F.floor((F.col("__v") - lo) / w).cast("int")
    # Place values that sit exactly on a computed edge by comparing with the edges themselves.
    adjusted = (
        F.when(F.col("__v") < lo + guess * w, guess - 1)
        .when(F.col("__v") >= lo + (guess + 1) * w, guess + 1)
        .otherwise(guess)
    )
    binned = values.join(bounds, on=by, how="inner") if by else values.crossJoin(bounds)
    counts = (
        binned.withColumn("bin", F.greatest(F.lit(0), F.least(F.lit(bins - 1), adjusted)))
        .groupBy(*by, "bin")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    all_bins = bounds.crossJoin(
        values.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    ).select(
        *by,
        "bin",
        (F.col("__lo") + F.col("bin") * F.col("__w")).alias("bin_start"),
        (F.col("__lo") + (F.col("bin") + 1) * F.col("__w")).alias("bin_end"),
    )
    return all_bins.join(counts, on=[*by, "bin"], how="left").select(
        *by, "bin", "bin_start", "bin_end", F.coalesce(F.col("order_count"), F.lit(0)).cast("long").alias("order_count")
    )
