"""The arrival date to promise at purchase: kept nine times in ten, and as early as that allows.

A linear regression orders purchases by how long their parcels should travel, from what is known at
purchase.  The promise is the time within which nine in ten of the earlier orders with a similar
expectation arrived.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.timefmt import duration_days
from orderlens.plans.lateness import LANE, latest_months
from orderlens.session import store

AT_PURCHASE = ("order_purchase_timestamp", "order_purchase_month", "order_estimated_delivery_date", *LANE, "total_freight")
OUTCOME = ("is_delivered", "delivery_days")
PRIOR_PARCELS = 20  # a lane's mean counts this many parcels of the overall mean
FEATURES = ("log_lane", "log_estimate", "log_freight")
GROUPS = 10  # orders with similar expectations; each needs enough earlier orders for its own quantile
KEPT = 0.9
SHORTEST = 1.0  # days, the earliest promise
UNKNOWN = 30.0  # days, where there is neither an earlier delivery nor an estimate


def _features(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``FEATURES``, never null; travel times come from ``history`` alone."""
    lanes = history.groupBy(*LANE).agg(F.count("*").alias("parcels"), F.sum("delivery_days").alias("days"))
    overall = history.agg(F.avg("delivery_days").alias("usual"))  # one row
    rows = orders.join(lanes, list(LANE), "left").crossJoin(F.broadcast(overall))
    mean = (F.coalesce("days", F.lit(0.0)) + PRIOR_PARCELS * F.col("usual")) / (F.coalesce("parcels", F.lit(0)) + PRIOR_PARCELS)
    estimate = F.coalesce(duration_days("order_estimated_delivery_date", "order_purchase_timestamp"), F.col("usual"))
    return rows.withColumns({
        "log_lane": F.log(F.greatest(mean, F.lit(SHORTEST))),
        "log_estimate": F.log(F.greatest(estimate, F.lit(SHORTEST))),
        "log_freight": F.log1p(F.greatest(F.lit(0.0), F.coalesce("total_freight", F.lit(0.0)))),
    })


def delivery_promise(master: DataFrame, months: int = 3) -> DataFrame:
    """(order_id, promised_days) of every order of the latest ``months`` purchase months, whatever its status.

    Learned from the deliveries of earlier months.  Without any, the promise is the order's estimated date.
    """
    latest = latest_months(master, months)
    if not latest:
        return master.select("order_id", F.lit(UNKNOWN).alias("promised_days")).limit(0)
    dated = master.where("order_id IS NOT NULL AND order_purchase_month IS NOT NULL")
    orders = dated.groupBy("order_id").agg(*[F.min(c).alias(c) for c in AT_PURCHASE + OUTCOME])
    orders = store(orders.withColumns({c: F.coalesce(c, F.lit("")) for c in LANE}), "purchases")
    promised = orders.where(F.col("order_purchase_month").isin(latest)).drop(*OUTCOME)
    history = orders.where(f"order_purchase_month < '{min(latest)}' AND is_delivered = 1 AND delivery_days IS NOT NULL")
    if history.isEmpty():
        estimate = F.coalesce(duration_days("order_estimated_delivery_date", "order_purchase_timestamp"), F.lit(UNKNOWN))
        return promised.select("order_id", F.greatest(estimate, F.lit(SHORTEST)).alias("promised_days"))

    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    label = F.log(F.greatest("delivery_days", F.lit(0.1))).alias("label")
    learned = store(vectors.transform(_features(history, history)).select("features", "delivery_days", label), "deliveries")
    model = LinearRegression(regParam=1e-6).fit(learned)
    expected = model.transform(learned)
    edges = expected.approxQuantile("prediction", [i / GROUPS for i in range(1, GROUPS)], 0.001)
    group = sum((F.col("prediction") > edge).cast("int") for edge in edges)
    within = F.percentile_approx("delivery_days", KEPT, 10_000)
    times = expected.groupBy(group.alias("group")).agg(within.alias("days"))  # at most GROUPS rows
    found = model.transform(vectors.transform(_features(promised, history))).select("order_id", group.alias("group"))
    every = expected.agg(within.alias("any_days"))  # for a group that ties left empty
    found = found.join(F.broadcast(times), "group", "left").crossJoin(F.broadcast(every))
    return found.select("order_id", F.greatest(F.coalesce("days", "any_days"), F.lit(SHORTEST)).alias("promised_days"))
