"""Orders whose purchase date cannot be read, and repeat buyers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.functions.timefmt import calendar_columns, parse_timestamp_text
from orderlens.operators.ranks import successive_difference_sums
from orderlens.plans import kpis


def test_calendar_fields_of_an_unreadable_date_are_null(spark):
    rows = spark.createDataFrame([("2023-02-30 10:15:00",), ("2023-11-05 08:00:00",), (None,)], "t string")
    got = rows.select(*[c.alias(n) for n, c in calendar_columns(parse_timestamp_text("t")).items()]).collect()
    assert [tuple(r) for r in got] == [(None,) * 5, (dt.date(2023, 11, 5), "2023-11", "2023Q4", 2023, "Sunday"), (None,) * 5]


@pytest.fixture()
def delivered(spark):
    def day(d: int) -> dt.datetime:
        return dt.datetime(2023, 1, d)

    rows = [("a", "1", 10.0, day(1)), ("a", "2", 20.0, day(5)), ("a", "2", 20.0, day(5)), ("a", "3", 5.0, None), ("b", "4", 7.0, None), (None, "5", 1.0, day(2))]
    df = spark.createDataFrame(rows, "customer_unique_id string, order_id string, order_value double, order_purchase_timestamp timestamp_ntz")
    month = calendar_columns("order_purchase_timestamp")["order_purchase_month"]
    return df.withColumn("order_purchase_month", month).withColumns({c: F.lit(1.0) for c in ("is_late_delivery", "review_score", "delivery_days")})


def test_undated_orders_are_in_no_month(delivered):
    assert [(r.month, r.order_count) for r in kpis.kpi_monthly(delivered).collect()] == [("2023-01", 4)]


def test_repeat_customers(delivered):
    got = {r[0]: tuple(r)[1:] for r in kpis.repeat_customers(delivered).collect()}
    assert got == {"a": (3, 35.0, dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 5), 4.0), "b": (1, 7.0, None, None, None)}


def test_differences_over_several_batches(spark):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        values = [(i, float(i * i % 13)) for i in range(200)]
        got = successive_difference_sums(spark.createDataFrame(values, "k long, v double"), "k", "v").first()[0]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == sum((b[1] - a[1]) ** 2 for a, b in zip(values, values[1:]))
