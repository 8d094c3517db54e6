"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bought_together(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every pair of products in one delivered order: the orders that hold both, and the lift.

    The lift is how many times more often the two meet than if customers chose them independently.
    Repeats of a product in an order count once.  Pairs are formed by a join on the order, so an order
    with many products streams through it and is never held in one row.
    """
    delivered = orders.where("order_status = 'delivered'").select("order_id")
    bought = items.select("order_id", "product_id").distinct().join(delivered, "order_id", "left_semi")
    total = bought.agg(F.count_distinct("order_id").alias("n"))  # one row
    products = bought.where("product_id IS NOT NULL")
    sizes = products.groupBy("product_id").agg(F.count("*").alias("size"))
    one, other = (products.select("order_id", F.col("product_id").alias(name)) for name in ("product_a", "product_b"))
    pairs = one.join(other, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("order_count"))
    for name in ("product_a", "product_b"):
        pairs = pairs.join(sizes.select(F.col("product_id").alias(name), F.col("size").alias(f"{name}_size")), name)
    lift = F.col("order_count") * F.col("n") / (F.col("product_a_size").cast("double") * F.col("product_b_size"))
    return pairs.crossJoin(F.broadcast(total)).select("product_a", "product_b", "order_count", lift.alias("lift"))
