"""Reports that join the item fact to the delivered master: sellers and shipping lanes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.geo import great_circle_km
from orderlens.operators.rollups import sum_or_zero


def seller_scorecard(item_fact: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per seller of a delivered order: sales, punctual hand-over, delivery and satisfaction.

    Items are summed per seller and order before the order's own measures join them, so an
    order counts once in the order means however many of its items a seller has.  An order that
    the master repeats counts once.  Orders without a review do not enter the mean score.
    """
    orders = delivered.groupBy("order_id").agg(
        *[F.first(c).alias(c) for c in ("order_delivered_carrier_date", "delivery_days", "is_late_delivery", "review_score")]
    )
    handed_over = F.col("order_delivered_carrier_date").isNotNull() & F.col("shipping_limit_date").isNotNull()
    late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    value = F.coalesce("price", F.lit(0.0)) + F.coalesce("freight_value", F.lit(0.0))
    by_order = (
        item_fact.where("seller_id IS NOT NULL")
        .join(orders, "order_id")
        .groupBy("seller_id", "order_id")
        .agg(
            F.count("*").alias("items"),
            F.sum(value).alias("revenue"),
            F.count_if(handed_over).alias("dated"),
            F.count_if(handed_over & late).alias("late"),
            *[F.first(c).alias(c) for c in ("delivery_days", "is_late_delivery", "review_score")],
        )
    )
    return by_order.groupBy("seller_id").agg(
        F.count("*").alias("order_count"),
        F.sum("items").alias("item_count"),
        F.sum("revenue").alias("total_revenue"),
        F.try_divide(F.sum("late"), F.sum("dated")).alias("late_handover_rate"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        F.avg("is_late_delivery").alias("late_delivery_rate"),
        F.avg(F.when(F.col("review_score") > 0, F.col("review_score"))).alias("avg_review_score"),
    )


def shipments(item_fact: DataFrame, delivered: DataFrame) -> DataFrame:
    """One row per seller and delivered master row: states, freight, distance and delivery of the parcel."""
    seller = ["seller_id", "seller_state", F.col("geolocation_lat").alias("seller_lat"), F.col("geolocation_lng").alias("seller_lng")]
    parcels = item_fact.groupBy("order_id", *seller).agg(sum_or_zero("freight_value").alias("freight"))
    return parcels.join(delivered, "order_id").select(
        "order_id", "seller_id", "seller_state", "customer_state", "freight", "delivery_days", "is_late_delivery",
        great_circle_km("seller_lat", "seller_lng", "geolocation_lat", "geolocation_lng").alias("distance_km"),
    )


def shipping_lanes(item_fact: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per pair of seller state and customer state: shipments, mean distance, freight and delivery.

    All items of one seller in an order are one shipment and weigh the same however many they are.
    Shipments without coordinates do not enter the mean distance.
    """
    known = shipments(item_fact, delivered).where("seller_state IS NOT NULL AND customer_state IS NOT NULL")
    return known.groupBy("seller_state", "customer_state").agg(
        F.count("*").alias("shipment_count"),
        F.avg("distance_km").alias("avg_distance_km"),
        F.avg("freight").alias("avg_freight"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        F.avg("is_late_delivery").alias("late_delivery_rate"),
    )
