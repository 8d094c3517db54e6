"""How likely an order is to arrive late, judged when the carrier takes it over.

A logistic regression over what is known at hand-over: the days left until the promised date,
how long the order took so far, and how long parcels between the two states usually travel.
It learns from delivered orders of the months before the scored ones, so no outcome of a scored
order can reach its own or another score.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.timefmt import duration_days
from orderlens.session import new_work_dir, store

HAND_OVER = (
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_estimated_delivery_date",
    "order_purchase_month", "primary_seller_state", "customer_state", "total_freight", "item_count",
)
OUTCOME = ("is_delivered", "is_late_delivery", "order_delivered_customer_date")
LANE = ("primary_seller_state", "customer_state")
PRIOR_PARCELS = 20  # a lane's mean travel time counts this many parcels of the overall mean
FEATURES = ("spare", "spare_short", "spare_long", "late_already", "log_spare", "to_carrier", "travel", "freight", "items")


def latest_months(master: DataFrame, months: int) -> list[str]:
    """The latest purchase months that have orders, newest first."""
    found = master.select("order_purchase_month").where("order_purchase_month IS NOT NULL").distinct()
    return [r[0] for r in found.orderBy(F.desc("order_purchase_month")).limit(months).collect()]


def orders_at_hand_over(master: DataFrame) -> DataFrame:
    """One row per order that the carrier has taken over, with the columns known then and its outcome so far."""
    taken = master.where("order_id IS NOT NULL AND order_delivered_carrier_date IS NOT NULL AND order_purchase_month IS NOT NULL")
    return taken.groupBy("order_id").agg(*[F.min(c).alias(c) for c in HAND_OVER + OUTCOME])


def _features(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``FEATURES``, never null; travel times come from ``history`` alone."""
    travel = duration_days("order_delivered_customer_date", "order_delivered_carrier_date")
    lanes = history.groupBy(*[F.coalesce(c, F.lit("")).alias(c) for c in LANE]).agg(F.count("*").alias("parcels"), F.sum(travel).alias("days"))
    overall = history.agg(F.coalesce(F.avg(travel), F.lit(0.0)).alias("usual"))  # one row
    known = orders.withColumns({c: F.coalesce(c, F.lit("")) for c in LANE}).join(lanes, list(LANE), "left").crossJoin(F.broadcast(overall))
    mean = (F.coalesce("days", F.lit(0.0)) + PRIOR_PARCELS * F.col("usual")) / (F.coalesce("parcels", F.lit(0)) + PRIOR_PARCELS)
    left = F.coalesce(duration_days("order_estimated_delivery_date", "order_delivered_carrier_date"), F.lit(0.0))
    rows = known.withColumn("travel", mean).withColumn("left", left).withColumn("spare", F.col("left") - F.col("travel"))
    return rows.withColumns({
        "spare_short": F.greatest(F.lit(0.0), 3 - F.col("spare")),
        "spare_long": F.greatest(F.lit(0.0), F.col("spare") - 10),
        "late_already": F.greatest(F.lit(0.0), -F.col("left")),
        "log_spare": F.log1p(F.greatest(F.lit(0.0), "left")) - F.log1p(F.greatest(F.lit(0.0), "travel")),
        "to_carrier": F.coalesce(duration_days("order_delivered_carrier_date", "order_purchase_timestamp"), F.lit(0.0)),
        "freight": F.log1p(F.greatest(F.lit(0.0), F.coalesce("total_freight", F.lit(0.0)))),
        "items": F.log1p(F.coalesce("item_count", F.lit(0)).cast("double")),
    })


def late_delivery_risk(master: DataFrame, months: int = 3) -> DataFrame:
    """(order_id, late_probability) of the orders of the latest ``months`` purchase months that have been handed over.

    Without earlier deliveries of both kinds to learn from, every order gets the smoothed share of late ones.
    """
    latest = latest_months(master, months)
    if not latest:
        return master.select("order_id", F.lit(0.5).alias("late_probability")).limit(0)
    orders = store(orders_at_hand_over(master), "hand-over")
    past = f"order_purchase_month < '{min(latest)}' AND is_delivered = 1 AND order_delivered_customer_date IS NOT NULL"
    scored = orders.where(F.col("order_purchase_month").isin(latest))
    history = orders.where(past)
    seen = history.agg(F.count("*").alias("n"), F.coalesce(F.sum("is_late_delivery"), F.lit(0)).alias("late")).first()
    if not 0 < seen["late"] < seen["n"]:
        return scored.select("order_id", F.lit((seen["late"] + 1) / (seen["n"] + 2)).alias("late_probability"))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    learned = vectors.transform(_features(history, history)).select("features", F.col("is_late_delivery").cast("double").alias("label"))
    model = LogisticRegression(maxIter=100, regParam=1e-4).fit(store(learned, "late-deliveries"))
    # A fitted model keeps its training summary, and with it the session, which tasks cannot receive; a saved one does not.
    path = new_work_dir(master.sparkSession, "late-delivery-model")
    model.save(path)
    found = LogisticRegressionModel.load(path).transform(vectors.transform(_features(scored, history)).select("order_id", "features"))
    return found.select("order_id", vector_to_array("probability")[1].alias("late_probability"))
