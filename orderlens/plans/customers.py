"""Customers over time: segments by recency, frequency and revenue, and monthly cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numeric import round_half_even
from orderlens.functions.timefmt import duration_days
from orderlens.operators.ranks import midranks
from orderlens.session import store


def purchases(delivered: DataFrame) -> DataFrame:
    """One row per customer and dated order, however often the master repeats it."""
    dated = delivered.where("customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL")
    return dated.groupBy("customer_unique_id", "order_id").agg(
        F.first("order_value").alias("order_value"),
        F.min("order_purchase_timestamp").alias("purchased_at"),
        F.min("order_purchase_month").alias("month"),
    )


def _scores(customers: DataFrame, measure: str, score: str) -> DataFrame:
    """For each value of ``measure``, a score of 1 to 5 by the share of customers with a smaller one.

    Customers are counted per distinct value first, and ranks come from ordered buckets of those
    values, so no task sees all customers.
    """
    counts = customers.groupBy(measure).agg(F.count("*").alias("people"))
    ranks = midranks(counts, measure, "people").crossJoin(F.broadcast(customers.agg(F.count("*").alias("n"))))
    return ranks.select(measure, F.expr("cast(1 + 5 * (rank_first - 1) div n AS int)").alias(score))


def customer_segments(delivered: DataFrame) -> DataFrame:
    """Per customer: days since the last purchase, orders and revenue, each scored from 1 (worst) to 5 (best)."""
    customers = purchases(delivered).groupBy("customer_unique_id").agg(
        F.max("purchased_at").alias("last_at"),
        F.count("*").alias("order_count"),
        round_half_even(F.sum("order_value"), 2).alias("total_revenue"),
    )
    # One row.
    latest = customers.agg(F.max("last_at").alias("latest"))
    customers = customers.crossJoin(F.broadcast(latest)).withColumn("recency_days", duration_days("latest", "last_at"))
    # Stored, because each score goes over the customers several times.
    scored = customers = store(customers.withColumn("freshness", -F.col("recency_days")), "customers")
    for measure, score in (("freshness", "recency_score"), ("order_count", "frequency_score"), ("total_revenue", "monetary_score")):
        scored = scored.join(_scores(customers, measure, score), measure)
    return scored.select(
        "customer_unique_id", "recency_days", "order_count", "total_revenue", "recency_score", "frequency_score", "monetary_score"
    )


def customer_cohorts(delivered: DataFrame) -> DataFrame:
    """Per month of first purchase and each month since: how many of its customers bought, and for how much.

    Months without a purchase are listed, up to the latest month of any purchase.
    """
    monthly = purchases(delivered).groupBy("customer_unique_id", "month").agg(F.sum("order_value").alias("revenue"))
    # A customer has one row a month here, so these groups are small.
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    active = monthly.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(
        F.count("*").alias("active_customers"), F.sum("revenue").alias("total_revenue")
    )
    number = "int(left({0}, 4)) * 12 + int(right({0}, 2))"
    since = F.expr(f"{number.format('month')} - ({number.format('cohort_month')})").alias("months_since_first")
    active = active.select("cohort_month", since, "month", "active_customers", "total_revenue")
    # One row a month; every month with a purchase is in some cohort.
    latest = active.agg(F.max("month").alias("latest"))
    span = f"{number.format('latest')} - ({number.format('cohort_month')})"
    cohorts = active.where("months_since_first = 0").crossJoin(F.broadcast(latest)).select(
        "cohort_month", F.col("active_customers").alias("cohort_size"), F.explode(F.expr(f"sequence(0, {span})")).alias("months_since_first")
    )
    return cohorts.join(active, ["cohort_month", "months_since_first"], "left").select(
        "cohort_month",
        "months_since_first",
        "cohort_size",
        F.coalesce("active_customers", F.lit(0)).alias("active_customers"),
        (F.coalesce("active_customers", F.lit(0)) / F.col("cohort_size")).alias("retention_rate"),
        F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"),
    )
