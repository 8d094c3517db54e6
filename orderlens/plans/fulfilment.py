"""The queue of open orders, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NEVER = "DATE'9999-12-31'"
DATES = {
    "bought": "order_purchase_timestamp",
    "approved": "order_approved_at",
    "carried": "order_delivered_carrier_date",
    "arrived": "order_delivered_customer_date",
    "due": "order_estimated_delivery_date",
}
# Of an order bought, and not arrived: the first day of each state and the day it is over.
STATES = {
    "awaiting_approval": ("bought", "least(approved, carried, arrived)"),
    "awaiting_carrier": ("greatest(bought, approved)", "least(carried, arrived)"),
    "in_transit": ("greatest(bought, carried)", "arrived"),
    "overdue": ("greatest(bought, due)", "arrived"),
}


def order_backlog(orders: DataFrame) -> DataFrame:
    """Open and overdue orders at the end of each day between the first and the last purchase.

    An order waits for the step after the latest one it has reached, even if an earlier step has no
    date.  Canceled and unavailable orders, orders without a purchase date and delivered ones without
    a delivery date are left out.

    Every order gives the days on which it enters and leaves a state; these changes are summed per
    day, and only the calendar, one row a day, goes through the running total.
    """
    counted = orders.where("order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL").where(
        "order_status IS NULL OR order_status NOT IN ('canceled', 'unavailable', 'delivered')"
        " OR (order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL)"
    )
    dates = counted.groupBy("order_id").agg(*[F.expr(f"coalesce(to_date(min({c})), {NEVER})").alias(name) for name, c in DATES.items()])
    stays = ", ".join(f"named_struct('state', '{s}', 'since', {since}, 'until', {until})" for s, (since, until) in STATES.items())
    stays = dates.selectExpr(f"inline(array({stays}))").where("since < until")
    changes = stays.selectExpr("state", "inline(array(named_struct('day', since, 'change', 1), named_struct('day', until, 'change', -1)))")
    by_day = changes.groupBy("day").agg(*[F.sum(F.when(F.col("state") == s, F.col("change"))).alias(s) for s in STATES])
    days = dates.agg(F.min("bought").alias("first"), F.max("bought").alias("last")).where("first IS NOT NULL")
    calendar = days.selectExpr("explode(sequence(first, last)) AS day").join(by_day, "day", "left")
    so_far = Window.orderBy("day")
    return calendar.select("day", *[F.coalesce(F.sum(s).over(so_far), F.lit(0)).alias(s) for s in STATES])
