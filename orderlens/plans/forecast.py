"""Forecast each category's revenue of the coming months.

A forecast is the category's mean over its last months, adjusted for the season.  How many months
to take and whether to adjust is decided by backtests: each way forecasts months that are already
known, from the months before them, and the one with the smallest error over all categories wins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOWS = (3, 1, 2, 6, 12)
BACKTESTS = 6
LEAST_HISTORY = 12  # months before a backtest
LEAST_GAIN = 0.03  # the plain mean of three months stays unless another way is better by this share


@dataclass(frozen=True)
class Method:
    months: int
    seasonal: bool


METHODS = [Method(w, s) for s in (False, True) for w in WINDOWS]


def season(totals: list[float], months: int) -> list[float]:
    """Factor of each of the first ``months`` months, learned from the history in ``totals``.

    A month's ratio to the mean of the twelve around it, averaged over the years and drawn towards
    1, the factor of a month of which nothing is known.
    """
    ratios: dict[int, list[float]] = {}
    for t in range(6, len(totals) - 5):
        around = sum(totals[t - 6 : t + 6]) / 12
        if around > 0:
            ratios.setdefault(t % 12, []).append(totals[t] / around)
    known = {m: (1 + sum(r)) / (1 + len(r)) for m, r in ratios.items()}
    return [max(0.1, known.get(t % 12, 1.0)) for t in range(months)]


def _array(values: list[float]) -> str:
    return f"array({', '.join(f'{v!r}D' for v in values)})"


def _forecast(method: Method, totals: list[float], horizon: int) -> str:
    """SQL: an array of the ``horizon`` values after the first ``len(totals)`` of the array ``series``."""
    known = len(totals)
    months = min(method.months, known)
    factors = season(totals, known + horizon) if method.seasonal else [1.0] * (known + horizon)
    recent = f"zip_with(slice(series, {known - months + 1}, {months}), {_array(factors[known - months : known])}, (y, s) -> y / s)"
    level = f"greatest(0D, aggregate({recent}, 0D, (a, y) -> a + y) / {months})"
    return f"transform({_array(factors[known:])}, s -> s * {level})"


def choose_method(series: DataFrame, totals: list[float], horizon: int) -> Method:
    """The method with the smallest backtest error over all categories."""
    cuts = range(max(LEAST_HISTORY, len(totals) - horizon - BACKTESTS + 1), len(totals) - horizon + 1)
    if not cuts:
        return METHODS[0]

    def error(method: Method) -> str:
        misses = [f"aggregate(zip_with({_forecast(method, totals[:cut], horizon)}, slice(series, {cut + 1}, {horizon}), (f, y) -> abs(f - y)), 0D, (a, e) -> a + e)" for cut in cuts]
        return f"sum({' + '.join(misses)})"

    errors = series.selectExpr(*[error(m) for m in METHODS]).first()
    best = min(range(len(METHODS)), key=lambda k: errors[k])
    return METHODS[best] if errors[best] < (1 - LEAST_GAIN) * errors[0] else METHODS[0]


def category_sales_forecast(delivered: DataFrame, horizon: int = 3) -> DataFrame:
    """(product_category, month, forecast_revenue) for the ``horizon`` months after the latest purchase month.

    Every category gets a forecast, also one without recent sales.  Months without sales count as 0.
    """
    number = "int(left(order_purchase_month, 4)) * 12 + int(right(order_purchase_month, 2)) - 1"
    sales = delivered.where("primary_product_category IS NOT NULL AND order_purchase_month IS NOT NULL")
    monthly = sales.groupBy(F.col("primary_product_category").alias("product_category"), F.expr(number).alias("month")).agg(F.sum("order_value").alias("revenue"))
    # One row per calendar month.
    total = {r["month"]: r["revenue"] or 0.0 for r in monthly.groupBy("month").agg(F.sum("revenue").alias("revenue")).collect()}
    if not total:
        return sales.selectExpr("primary_product_category AS product_category", "order_purchase_month AS month", "0D AS forecast_revenue").limit(0)
    first, last = min(total), max(total)
    totals = [total.get(m, 0.0) for m in range(first, last + 1)]
    by_month = monthly.groupBy("product_category").agg(F.map_from_entries(F.collect_list(F.struct("month", "revenue"))).alias("by_month"))
    series = by_month.selectExpr("product_category", f"transform(sequence({first}, {last}), m -> coalesce(by_month[m], 0D)) AS series")
    method = choose_method(series, totals, horizon)
    ahead = series.select("product_category", F.posexplode(F.expr(_forecast(method, totals, horizon))).alias("ahead", "forecast_revenue"))
    month = f"({last + 1} + ahead)"
    return ahead.selectExpr("product_category", f"printf('%04d-%02d', {month} div 12, {month} % 12 + 1) AS month", "forecast_revenue")
