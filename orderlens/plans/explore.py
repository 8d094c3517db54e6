"""Exploratory summaries of delivered orders: the numbers behind each chart of an EDA report.

Every function takes the delivered master and returns a small DataFrame.
Rates and shares divide by all rows, null values included, unless stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numeric import clip_upper, count_where, pct, ratio, round_half_even
from orderlens.functions.text import strip_whitespace
from orderlens.functions.timefmt import WEEKDAYS
from orderlens.operators.histogram import equal_width_histogram
from orderlens.operators.quantiles import (
    approx_quantile_row,
    exact_quantiles,
    qname,
    quantile_row,
)
from orderlens.operators.rollups import attach_scalars
from orderlens.plans.master import MASTER_COLUMNS

DESCRIBE_COLUMNS = ("order_value", "delivery_days", "review_score", "item_count", "total_freight", "payment_installments_max")
OUTLIER_COLUMNS = ("order_value", "delivery_days", "total_freight", "item_count")
QUARTILES = (0.25, 0.5, 0.75)


def top_k(df: DataFrame, k: int, *order) -> DataFrame:
    """The first k rows in the given order (a top-k report; the limit is the feature)."""
    return df.orderBy(*order).limit(k)


def date_coverage(delivered: DataFrame) -> DataFrame:
    """Rows, width and first/last purchase date."""
    return delivered.agg(
        F.count(F.lit(1)).alias("rows"),
        F.to_date(F.min("order_purchase_timestamp")).alias("first_purchase_date"),
        F.to_date(F.max("order_purchase_timestamp")).alias("last_purchase_date"),
    ).select("rows", F.lit(len(MASTER_COLUMNS)).cast("long").alias("columns"), "first_purchase_date", "last_purchase_date")


def _moments(delivered: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """(column_name, position, count, mean, std, min, max) in one pass over the rows."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    row = delivered.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i).alias("position"),
                F.col(f"{c}__n").alias("count"),
                F.col(f"{c}__mean").alias("mean"),
                F.when(F.col(f"{c}__n") >= 2, F.col(f"{c}__std")).alias("std"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__max").alias("max"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return row.select(F.inline(entries))


def _describe(delivered: DataFrame, quartiles: DataFrame) -> DataFrame:
    moments = _moments(delivered, DESCRIBE_COLUMNS)
    out = moments.join(F.broadcast(quartiles), on="column_name", how="left")  # six rows
    stats = ("mean", "std", "min", "p25", "p50", "p75", "max")
    return out.orderBy("position").select(
        "column_name", "count", *[round_half_even(c, 2).alias(c) for c in stats]
    )


def _quartiles_long(row: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(qname(c, 0.25)).alias("p25"),
                F.col(qname(c, 0.5)).alias("p50"),
                F.col(qname(c, 0.75)).alias("p75"),
            )
            for c in columns
        ]
    )
    return row.select(F.inline(entries))


def describe_numeric(delivered: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of six order measures, 2 places."""
    quartiles = exact_quantiles(delivered, list(DESCRIBE_COLUMNS), QUARTILES)
    wide = quartiles.groupBy("column_name").agg(
        *[F.max(F.when(F.col("q") == q, F.col("value"))).alias(name) for q, name in zip(QUARTILES, ("p25", "p50", "p75"))]
    )
    return _describe(delivered, wide)


def describe_numeric_approx(delivered: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """As ``describe_numeric`` with one-pass approximate quartiles (rank error at most n/accuracy)."""
    row = approx_quantile_row(delivered, list(DESCRIBE_COLUMNS), QUARTILES, accuracy)
    return _describe(delivered, _quartiles_long(row, DESCRIBE_COLUMNS))


def iqr_outliers(delivered: DataFrame, k: float = 1.5) -> DataFrame:
    """Tukey fences from exact quartiles and the rows strictly outside them, per measure."""
    q = quantile_row(delivered, list(OUTLIER_COLUMNS), (0.25, 0.75))
    rows = attach_scalars(delivered.select(*OUTLIER_COLUMNS), q)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in OUTLIER_COLUMNS:
        q1, q3 = F.col(qname(c, 0.25)), F.col(qname(c, 0.75))
        lower, upper = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
        aggs += [
            F.first(lower).alias(f"{c}__lower"),
            F.first(upper).alias(f"{c}__upper"),
            count_where((F.col(c) < lower) | (F.col(c) > upper)).alias(f"{c}__out"),
        ]
    row = rows.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                round_half_even(f"{c}__lower", 2).alias("iqr_lower"),
                round_half_even(f"{c}__upper", 2).alias("iqr_upper"),
                F.col(f"{c}__out").alias("outlier_count"),
                round_half_even(pct(F.col(f"{c}__out"), F.col("__rows")), 2).alias("outlier_pct"),
            )
            for c in OUTLIER_COLUMNS
        ]
    )
    return row.select(F.inline(entries))


def monthly_volume(delivered: DataFrame) -> DataFrame:
    """Delivered orders per purchase month, ascending."""
    return (
        delivered.where(F.col("order_purchase_month").isNotNull())
        .groupBy(F.col("order_purchase_month").alias("month"))
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy("month")
    )


def peak_month(delivered: DataFrame) -> DataFrame:
    """The month with most orders, the earliest on a tie."""
    return top_k(monthly_volume(delivered), 1, F.col("order_count").desc(), "month")


def _capped_order_values(delivered: DataFrame, q: float) -> DataFrame:
    cap = quantile_row(delivered, ["order_value"], [q]).select(F.col(qname("order_value", q)).alias("__cap"))
    values = delivered.select("order_value").where(F.col("order_value").isNotNull())
    return attach_scalars(values, cap).select(clip_upper("order_value", F.col("__cap")).alias("value"))


def order_value_histogram(delivered: DataFrame, q: float = 0.99, bins: int = 60) -> DataFrame:
    """Order value capped at its exact q-quantile, counted in equal-width bins."""
    return equal_width_histogram(_capped_order_values(delivered, q), "value", bins)


def order_value_box_stats(delivered: DataFrame, q: float = 0.99, whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and points beyond them of the capped order values."""
    values = _capped_order_values(delivered, q)
    quart = quantile_row(values, ["value"], (0.25, 0.5, 0.75)).select(
        F.col(qname("value", 0.25)).alias("q1"),
        F.col(qname("value", 0.5)).alias("median"),
        F.col(qname("value", 0.75)).alias("q3"),
    )
    lo_fence = F.col("q1") - whisker * (F.col("q3") - F.col("q1"))
    hi_fence = F.col("q3") + whisker * (F.col("q3") - F.col("q1"))
    whiskers = attach_scalars(values, quart).agg(
        F.min(F.when(F.col("value") >= lo_fence, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= hi_fence, F.col("value"))).alias("upper_whisker"),
    )
    counted = attach_scalars(values, whiskers).agg(
        count_where((F.col("value") < F.col("lower_whisker")) | (F.col("value") > F.col("upper_whisker"))).alias(
            "outlier_count"
        )
    )
    # Global aggregates: each side is exactly one row, also for an empty input.
    shape = quart.crossJoin(whiskers)
    return shape.crossJoin(counted).select("q1", "median", "q3", "lower_whisker", "upper_whisker", "outlier_count")


def order_value_summary(delivered: DataFrame, threshold: float = 500.0) -> DataFrame:
    """Exact median and mean order value; orders above ``threshold`` as count and percent of all rows."""
    med = quantile_row(delivered, ["order_value"], [0.5]).select(F.col(qname("order_value", 0.5)).alias("median_order_value"))
    stats = delivered.agg(
        F.avg("order_value").alias("mean_order_value"),
        count_where(F.col("order_value") > threshold).alias("orders_above"),
        F.count(F.lit(1)).alias("__rows"),
    )
    return med.crossJoin(stats).select(
        "median_order_value", "mean_order_value", "orders_above", pct(F.col("orders_above"), F.col("__rows")).alias("pct_above")
    )


def order_value_quantiles_approx(
    delivered: DataFrame,
    probs: tuple[float, ...] = (0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """One-pass approximate percentiles of order value (rank error at most n/accuracy)."""
    row = approx_quantile_row(delivered, ["order_value"], probs, accuracy)
    entries = F.array(*[F.struct(F.lit(q).alias("q"), F.col(qname("order_value", q)).alias("value")) for q in probs])
    return row.select(F.inline(entries))


def delivery_days_quantiles_approx(
    delivered: DataFrame, probs: tuple[float, ...] = (0.25, 0.50, 0.75, 0.90), accuracy: int = 10_000
) -> DataFrame:
    """One-pass approximate quartiles and 90th percentile of delivery days, with the non-null count."""
    row = approx_quantile_row(delivered, ["delivery_days"], probs, accuracy).crossJoin(
        delivered.agg(F.count("delivery_days").alias("n"))
    )
    entries = F.array(
        *[F.struct(F.lit(q).alias("q"), F.col(qname("delivery_days", q)).alias("value"), F.col("n").alias("n")) for q in probs]
    )
    return row.select(F.inline(entries))


def top_categories(delivered: DataFrame, n: int = 15) -> DataFrame:
    """The n primary categories with the highest revenue."""
    agg = (
        delivered.where(F.col("primary_product_category").isNotNull())
        .groupBy(F.col("primary_product_category").alias("product_category"))
        .agg(F.sum("order_value").alias("total_revenue"), F.count(F.lit(1)).alias("order_count"))
    )
    return top_k(agg, n, F.col("total_revenue").desc_nulls_last(), "product_category")


def _state_counts(delivered: DataFrame) -> DataFrame:
    return (
        delivered.where(F.col("customer_state").isNotNull())
        .groupBy(F.col("customer_state").alias("state"))
        .agg(F.count(F.lit(1)).alias("order_count"), F.avg("review_score").alias("avg_review_score"))
    )


def top_states(delivered: DataFrame, n: int = 12) -> DataFrame:
    """The n customer states with most orders."""
    return top_k(_state_counts(delivered), n, F.col("order_count").desc(), "state").select("state", "order_count")


def state_share(delivered: DataFrame, state: str = "SP") -> DataFrame:
    """Orders of one customer state and their percent of all rows."""
    row = delivered.agg(
        count_where(strip_whitespace(F.col("customer_state")) == F.lit(state)).alias("order_count"),
        F.count(F.lit(1)).alias("__rows"),
    )
    return row.select(
        F.lit(state).alias("state"),
        "order_count",
        F.coalesce(pct(F.col("order_count"), F.col("__rows")), F.lit(0.0)).alias("share_pct"),
    )


def delivery_histogram(delivered: DataFrame, cap: float = 60.0, bins: int = 60) -> DataFrame:
    """Delivery days capped at ``cap`` in equal-width bins, with the capped median and mean on every row."""
    values = delivered.select(clip_upper("delivery_days", cap).alias("value")).where(F.col("value").isNotNull())
    hist = equal_width_histogram(values, "value", bins)
    centre = quantile_row(values, ["value"], [0.5]).crossJoin(values.agg(F.avg("value").alias("capped_mean")))
    return attach_scalars(hist, centre.select(F.col(qname("value", 0.5)).alias("capped_median"), "capped_mean")).orderBy("bin")


def delivery_sla(delivered: DataFrame) -> DataFrame:
    """Late deliveries and deliveries within 7 and 14 days, as counts and percents of all rows."""
    row = delivered.agg(
        F.coalesce(F.sum("is_late_delivery"), F.lit(0)).cast("long").alias("late_count"),
        count_where(F.col("delivery_days") <= 7).alias("within_7_count"),
        count_where(F.col("delivery_days") <= 14).alias("within_14_count"),
        F.count(F.lit(1)).alias("__rows"),
    )
    return row.select(
        "late_count",
        pct(F.col("late_count"), F.col("__rows")).alias("late_pct"),
        "within_7_count",
        pct(F.col("within_7_count"), F.col("__rows")).alias("within_7_pct"),
        "within_14_count",
        pct(F.col("within_14_count"), F.col("__rows")).alias("within_14_pct"),
    )


def review_distribution(delivered: DataFrame) -> DataFrame:
    """Orders per exact (filled) review score, ascending."""
    return (
        delivered.where(F.col("review_score").isNotNull())
        .groupBy("review_score")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy("review_score")
    )


def review_by_top_states(delivered: DataFrame, n: int = 10) -> DataFrame:
    """Mean score of the n largest customer states beside the overall mean."""
    top = top_k(_state_counts(delivered), n, F.col("order_count").desc(), "state")
    overall = delivered.agg(F.avg("review_score").alias("overall_avg_review_score"))
    return attach_scalars(top, overall).orderBy("avg_review_score", "state").select(
        "state", "order_count", "avg_review_score", "overall_avg_review_score"
    )


def review_histogram_by_lateness(delivered: DataFrame, bins: int = 20) -> DataFrame:
    """Review-score histograms of on-time and late orders, each over its own range."""
    groups = delivered.where(F.col("is_late_delivery").isin(0, 1)).select("is_late_delivery", "review_score")
    return equal_width_histogram(groups, "review_score", bins, by=["is_late_delivery"]).orderBy("is_late_delivery", "bin")


def review_gap_by_lateness(delivered: DataFrame) -> DataFrame:
    """Size and mean score of on-time and late orders, and the on-time minus late gap."""
    on_time = F.col("is_late_delivery") == 0
    late = F.col("is_late_delivery") == 1
    row = delivered.agg(
        F.count_if(on_time).alias("ontime_count"),
        F.avg(F.when(on_time, F.col("review_score"))).alias("ontime_mean"),
        F.count_if(late).alias("late_count"),
        F.avg(F.when(late, F.col("review_score"))).alias("late_mean"),
    )
    return row.withColumn("mean_gap", F.col("ontime_mean") - F.col("late_mean"))


def payment_summary(delivered: DataFrame) -> DataFrame:
    """Orders and mean order value per primary payment type, most used first."""
    return (
        delivered.where(F.col("payment_type_primary").isNotNull())
        .groupBy(F.col("payment_type_primary").alias("payment_type"))
        .agg(F.count(F.lit(1)).alias("order_count"), F.avg("order_value").alias("avg_order_value"))
        .orderBy(F.col("order_count").desc(), "payment_type")
    )


def weekday_volume(delivered: DataFrame) -> DataFrame:
    """Orders per purchase weekday, Monday to Sunday; null (not 0) for a day without orders."""
    counts = (
        delivered.where(F.col("purchase_weekday").isNotNull())
        .groupBy(F.col("purchase_weekday").alias("weekday"))
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    days = delivered.sparkSession.createDataFrame(
        [(i + 1, d) for i, d in enumerate(WEEKDAYS)], "weekday_index int, weekday string"
    )
    # Seven rows on the domain side.
    return days.join(counts, on="weekday", how="left").orderBy("weekday_index").select(
        "weekday_index", "weekday", "order_count"
    )


def weekend_share(delivered: DataFrame) -> DataFrame:
    """Orders placed on Saturday or Sunday, as count and percent of all rows."""
    row = delivered.agg(
        count_where(F.col("purchase_weekday").isin("Saturday", "Sunday")).alias("weekend_orders"),
        F.count(F.lit(1)).alias("__rows"),
    )
    return row.select("weekend_orders", pct(F.col("weekend_orders"), F.col("__rows")).alias("weekend_pct"))


def worst_late_states(delivered: DataFrame, n: int = 12) -> DataFrame:
    """The n customer states with the highest late-delivery rate, beside the national rate."""
    per_state = (
        delivered.where(F.col("customer_state").isNotNull())
        .groupBy(F.col("customer_state").alias("state"))
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.coalesce(F.sum("is_late_delivery"), F.lit(0)).cast("long").alias("late_orders"),
        )
        .withColumn("late_rate", ratio(F.col("late_orders"), F.col("total_orders")))
    )
    national = delivered.agg(F.avg("is_late_delivery").cast("double").alias("national_late_rate"))
    top = top_k(per_state, n, F.col("late_rate").desc(), "state")
    return attach_scalars(top, national).orderBy(F.col("late_rate").desc(), "state")
