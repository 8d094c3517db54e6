"""Dashboard KPI tables over the delivered master, and the dashboard table.

Each KPI is one partial + final aggregation on a low-cardinality key, so the
shuffle carries one small buffer per key per map task, whatever the input size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numeric import pct, round_half_even
from orderlens.functions.timefmt import duration_days
from orderlens.operators.quantiles import qname, quantile_row
from orderlens.operators.rollups import attach_scalars
from orderlens.plans.master import MASTER_COLUMNS


def _shared_measures() -> dict[str, Column]:
    return {
        "total_revenue": F.sum("order_value"),
        "order_count": F.count("order_id"),
        "avg_order_value": F.avg("order_value"),
        "late_delivery_rate": F.avg("is_late_delivery"),
        "avg_review_score": F.avg("review_score"),
        "avg_delivery_days": F.avg("delivery_days"),
    }


def _kpis_by(delivered: DataFrame, key: str, alias: str) -> DataFrame:
    measures = _shared_measures()
    agg = delivered.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(alias)).agg(
        *[expr.alias(name) for name, expr in measures.items()]
    )
    rounded = {name: round_half_even(name, 4) for name in measures if name != "order_count"}
    return agg.withColumns(rounded).select(alias, *measures)


def kpi_monthly(delivered: DataFrame) -> DataFrame:
    """Revenue, order count, mean value, late rate, mean score and mean delivery days per purchase month."""
    return _kpis_by(delivered, "order_purchase_month", "month").orderBy("month")


def kpi_monthly_recent(delivered: DataFrame, months: int = 6) -> DataFrame:
    """The last ``months`` rows of the monthly KPI table, ascending."""
    return kpi_monthly(delivered).orderBy(F.col("month").desc()).limit(months).orderBy("month")


def kpi_by_category(delivered: DataFrame) -> DataFrame:
    """Shared measures per primary product category, highest revenue first."""
    out = _kpis_by(delivered, "primary_product_category", "product_category")
    return out.orderBy(F.col("total_revenue").desc_nulls_last(), "product_category")


def kpi_by_state(delivered: DataFrame) -> DataFrame:
    """Shared measures per customer state, most orders first."""
    out = _kpis_by(delivered, "customer_state", "state")
    return out.orderBy(F.col("order_count").desc(), "state")


def kpi_by_payment_type(delivered: DataFrame) -> DataFrame:
    """Per primary payment type: count, revenue, mean value, mean instalments, order and revenue shares.

    Shares are taken against the totals over this table's rows (orders without
    a payment type are in no denominator); the revenue share uses the already
    rounded revenues.
    """
    agg = (
        delivered.where(F.col("payment_type_primary").isNotNull())
        .groupBy(F.col("payment_type_primary").alias("payment_type"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("order_value").alias("total_revenue"),
            F.avg("order_value").alias("avg_order_value"),
            F.avg("payment_installments_max").alias("avg_installments"),
        )
        .withColumns({c: round_half_even(c, 4) for c in ("total_revenue", "avg_order_value", "avg_installments")})
    )
    totals = agg.agg(F.sum("order_count").alias("__orders"), F.sum("total_revenue").alias("__revenue"))
    shared = attach_scalars(agg, totals)
    return shared.select(
        "payment_type",
        "order_count",
        "total_revenue",
        "avg_order_value",
        "avg_installments",
        round_half_even(pct(F.col("order_count"), F.col("__orders")), 2).alias("order_share_pct"),
        round_half_even(pct(F.col("total_revenue"), F.col("__revenue")), 2).alias("revenue_share_pct"),
    ).orderBy("payment_type")


def kpi_by_seller_state(delivered: DataFrame, min_orders: int = 100) -> DataFrame:
    """Delivery KPIs per primary seller state with at least ``min_orders`` orders, fastest first."""
    agg = (
        delivered.where(F.col("primary_seller_state").isNotNull())
        .groupBy(F.col("primary_seller_state").alias("seller_state"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.avg("delivery_days").alias("avg_delivery_days"),
            F.avg("carrier_lag_days").alias("avg_carrier_lag"),
            F.avg("is_late_delivery").alias("late_delivery_rate"),
            F.avg("review_score").alias("avg_review_score"),
        )
        .where(F.col("order_count") >= min_orders)
    )
    measures = ("avg_delivery_days", "avg_carrier_lag", "late_delivery_rate", "avg_review_score")
    return agg.withColumns({c: round_half_even(c, 4) for c in measures}).orderBy(
        F.col("avg_delivery_days").asc_nulls_last(), "seller_state"
    )


def repeat_customers(delivered: DataFrame) -> DataFrame:
    """Per person: orders, revenue, first and last purchase and mean days between purchases.

    An order that the master repeats counts once for each person.  The mean gap is the span from
    the first to the last purchase over one less than the dated orders, null with fewer than two.
    """
    orders = delivered.where("customer_unique_id IS NOT NULL").groupBy("customer_unique_id", "order_id").agg(
        F.first("order_value").alias("order_value"), F.min("order_purchase_timestamp").alias("purchased_at")
    )
    people = orders.groupBy("customer_unique_id").agg(
        F.count("*").alias("order_count"),
        F.sum("order_value").alias("total_revenue"),
        F.min("purchased_at").alias("first_purchase_at"),
        F.max("purchased_at").alias("last_purchase_at"),
        F.count("purchased_at").alias("dated"),
    )
    span = duration_days("last_purchase_at", "first_purchase_at")
    gap = F.when(F.col("dated") > 1, span / (F.col("dated") - 1))
    return people.withColumn("avg_days_between_orders", gap).drop("dated")


def kpi_headline(delivered: DataFrame) -> DataFrame:
    """One row: revenue, mean order value, exact median delivery days, late rate, mean score, credit-card share."""
    totals = delivered.agg(
        F.sum("order_value").alias("total_revenue"),
        F.avg("order_value").alias("avg_order_value"),
        F.avg("is_late_delivery").cast("double").alias("late_delivery_rate"),
        F.avg("review_score").alias("avg_review_score"),
        pct(F.count_if(F.col("payment_type_primary") == F.lit("credit_card")), F.count(F.lit(1))).alias(
            "credit_card_share_pct"
        ),
    )
    median = quantile_row(delivered, ["delivery_days"], [0.5])
    return totals.crossJoin(median).select(
        "total_revenue",
        "avg_order_value",
        F.col(qname("delivery_days", 0.5)).alias("median_delivery_days"),
        "late_delivery_rate",
        "avg_review_score",
        "credit_card_share_pct",
    )


def dashboard_dataset(master: DataFrame, monthly: DataFrame) -> DataFrame:
    """Every order with its purchase month's delivered-order benchmarks (54 columns).

    The monthly table has one row per calendar month present in the data, a
    size bounded by the time span covered, so it is broadcast to the orders.
    """
    bench = monthly.select(
        F.col("month").alias("__month"),
        F.col("avg_order_value").alias("month_avg_order_value"),
        F.col("late_delivery_rate").alias("month_late_delivery_rate"),
        F.col("avg_review_score").alias("month_avg_review_score"),
        F.col("avg_delivery_days").alias("month_avg_delivery_days"),
    )
    joined = master.join(F.broadcast(bench), master["order_purchase_month"] == bench["__month"], "left")
    return joined.select(
        *MASTER_COLUMNS,
        "month_avg_order_value",
        "month_late_delivery_rate",
        "month_avg_review_score",
        "month_avg_delivery_days",
    )
