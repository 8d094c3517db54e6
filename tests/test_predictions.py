"""Late-delivery risk and revenue forecasts: accuracy on held-back months, no leaks, and odd inputs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens import queries as Q
from orderlens.plans import forecast, lateness, promise
from orderlens.session import store


@pytest.fixture(scope="module")
def master(spark, data_root):
    return store(Q.order_master(spark, f"{data_root}/sf0.1").where("order_purchase_month < '2024-06'"), "master")


def test_late_orders_score_higher(master):
    risk = {r.order_id: r.late_probability for r in lateness.late_delivery_risk(master).collect()}
    recent = master.where("order_purchase_month >= '2024-03' AND order_delivered_carrier_date IS NOT NULL")
    outcome = {r.order_id: r for r in recent.collect()}
    assert risk.keys() == outcome.keys() and all(0 <= p <= 1 for p in risk.values())
    done = [(risk[i], r.is_late_delivery) for i, r in outcome.items() if r.is_delivered and r.order_delivered_customer_date]
    late, punctual = ([p for p, was_late in done if was_late == x] for x in (1, 0))
    assert len(late) > 150
    won = sum((a > b) + (a == b) / 2 for a in late for b in punctual)
    assert won >= 0.65 * len(late) * len(punctual)
    assert abs(sum(p for p, _ in done) / len(done) - len(late) / len(done)) < 0.05


def test_outcomes_of_scored_orders_change_no_score(master):
    changed = master.withColumns({
        c: F.when(F.col("order_purchase_month") >= "2024-03", F.lit(None)).otherwise(F.col(c))
        for c in ("order_delivered_customer_date", "delivery_days", "estimated_delivery_gap_days", "review_score", "order_status")
    })
    changed = changed.withColumns({c: F.when(F.col("order_purchase_month") >= "2024-03", F.lit(0)).otherwise(F.col(c)) for c in ("is_delivered", "is_late_delivery")})
    before, after = ({r.order_id: r.late_probability for r in lateness.late_delivery_risk(m).collect()} for m in (master, changed))
    assert before == pytest.approx(after, abs=1e-9)


def test_risk_without_history(master):
    one_month = master.where("order_purchase_month = '2024-05'")
    assert {r.late_probability for r in lateness.late_delivery_risk(one_month).collect()} == {0.5}
    assert lateness.late_delivery_risk(master.limit(0)).collect() == []


def test_promises_are_kept_and_early(master):
    promised = {r.order_id: r.promised_days for r in promise.delivery_promise(master).collect()}
    recent = F.col("order_purchase_month") >= "2024-03"
    assert promised.keys() == {r.order_id for r in master.where(recent).select("order_id").collect()}
    assert min(promised.values()) > 0
    arrived = master.where("is_delivered = 1 AND delivery_days IS NOT NULL")
    taken = {r.order_id: r.delivery_days for r in arrived.where(recent).collect()}
    days, said = np.array(list(taken.values())), np.array([promised[i] for i in taken])
    assert len(days) > 2000 and 0.87 <= (days <= said).mean() <= 0.93

    def cost(promises):
        return (9 * np.maximum(days - promises, 0) + np.maximum(promises - days, 0)).sum()

    earlier = [r.delivery_days for r in arrived.where(~recent).select("delivery_days").collect()]
    assert cost(said) <= 0.98 * cost(np.quantile(earlier, 0.9))


def test_promises_use_only_what_is_known_at_purchase(master):
    later = ("order_status", "review_score", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date", "delivery_days")
    recent = F.col("order_purchase_month") >= "2024-03"
    changed = master.withColumns({c: F.when(~recent, F.col(c)) for c in later}).withColumn("is_delivered", F.when(recent, 0).otherwise(F.col("is_delivered")))
    before, after = ({r.order_id: r.promised_days for r in promise.delivery_promise(m).collect()} for m in (master, changed))
    assert before == pytest.approx(after, abs=1e-9)


def test_promises_without_history(master):
    one_month = master.where("order_purchase_month = '2024-05'")
    promised = {r.order_id: r.promised_days for r in promise.delivery_promise(one_month).collect()}
    assert len(promised) == one_month.select("order_id").distinct().count() and min(promised.values()) >= 1
    assert promise.delivery_promise(master.limit(0)).collect() == []


@pytest.mark.parametrize("cut", ["2024-01", "2024-03"])
def test_forecasts_are_no_worse_than_the_recent_mean(master, cut):
    delivered = master.where("order_status = 'delivered'")
    sales: dict[str, dict[str, float]] = {}
    for r in delivered.groupBy("primary_product_category", "order_purchase_month").agg(F.sum("order_value").alias("v")).collect():
        sales.setdefault(r.primary_product_category, {})[r.order_purchase_month] = r.v
    months = sorted({m for s in sales.values() for m in s})
    at = months.index(cut)
    rows = forecast.category_sales_forecast(delivered.where(F.col("order_purchase_month") < cut)).collect()
    known = {c for c, s in sales.items() if c is not None and min(s) < cut}
    assert sorted((r.product_category, r.month) for r in rows) == sorted((c, m) for c in known for m in months[at : at + 3])
    error = plain = 0.0
    for r in rows:
        actual = sales[r.product_category].get(r.month, 0.0)
        error += abs(r.forecast_revenue - actual)
        plain += abs(sum(sales[r.product_category].get(m, 0.0) for m in months[at - 3 : at]) / 3 - actual)
    assert all(r.forecast_revenue >= 0 for r in rows) and error <= 1.1 * plain


def test_short_and_empty_histories(spark):
    rows = [("a", "2023-11", 30.0), ("a", "2023-12", 60.0), ("b", "2023-11", 8.0), (None, "2023-12", 5.0), ("a", None, 5.0)]
    sales = spark.createDataFrame(rows, "primary_product_category string, order_purchase_month string, order_value double")
    got = {(r.product_category, r.month): r.forecast_revenue for r in forecast.category_sales_forecast(sales, horizon=2).collect()}
    assert got == {("a", "2024-01"): 45.0, ("a", "2024-02"): 45.0, ("b", "2024-01"): 4.0, ("b", "2024-02"): 4.0}
    assert forecast.category_sales_forecast(sales.limit(0)).collect() == []


def test_season_factors():
    totals = [100.0 + 100.0 * (t % 12 == 10) for t in range(36)]
    factors = forecast.season(totals, 48)
    assert factors[46] > 1.4 and all(0.9 < f < 1.01 for t, f in enumerate(factors) if t % 12 != 10)
