"""Edge cases of the load rule, cleaning, labels, rounding and capping on small hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.functions.numeric import clip_upper, round_half_even
from orderlens.functions.text import normalize_name
from orderlens.functions.timefmt import parse_timestamp_text
from orderlens.operators.rollups import mode_of
from orderlens.plans.cleaning import build_clean_products, build_clean_reviews
from orderlens.plans.master import review_label
from orderlens.sources.load import apply_load_rule
from orderlens.sources.schemas import PRODUCT_MEASURES


def test_normalize_name():
    assert normalize_name(" Order ID ") == "order_id"
    assert normalize_name("Price (R$)") == "price_r"
    assert normalize_name("orderId") == "orderid"


def test_dedup_runs_before_trim(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a ",), ("　b\t",), (None,), (None,)], "s string")
    out = sorted((r.s for r in apply_load_rule(df).collect()), key=lambda v: (v is None, v))
    assert out == ["a", "a", "b", None]


def test_blank_text_stays_empty_not_null(spark):
    df = spark.createDataFrame([("  ",), ("",)], "s string")
    assert sorted(r.s for r in apply_load_rule(df).collect()) == ["", ""]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-01-05 10:11:12", dt.datetime(2024, 1, 5, 10, 11, 12)),
        ("2024-01-05", dt.datetime(2024, 1, 5)),
        ("2023-02-30 10:15:00", None),
        ("31/12/2023 08:00", None),
        ("2024-13-01 00:00:00", None),
        ("n/a", None),
        ("", None),
        ("2024-01-05T10:11:12", None),
        (None, None),
    ],
)
def test_timestamp_text(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(parse_timestamp_text("s").alias("t")).first().t
    assert got == expected


def test_review_comment_flag(spark):
    # Made-up review texts for the test.
    rows = [("r1", "o1", 5, None, None), ("r2", "o2", 4, None, ""), ("r3", "o3", 3, None, "no_comment"), ("r4", "o4", 2, "t", "ok")]
    df = spark.createDataFrame(rows, "review_id string, order_id string, review_score long, review_comment_title string, review_comment_message string")
    out = {r.review_id: (r.review_has_comment, r.review_comment_title) for r in build_clean_reviews(df).collect()}
    assert out == {"r1": (0, "no_title"), "r2": (1, "no_title"), "r3": (0, "no_title"), "r4": (1, "t")}


def test_products_median_imputation_flag_and_fallback(spark):
    measures = ", ".join(f"{m} double" for m in PRODUCT_MEASURES)
    schema = f"product_id string, product_category_name string, {measures}"
    full = [1.0] * 7
    rows = [
        ("p1", "casa", 100.0, *full[1:]),
        ("p2", "moda", 300.0, *full[1:]),
        ("p3", None, None, *full[1:]),
        ("p4", "casa", 200.0, *full[1:]),
    ]
    products = spark.createDataFrame(rows, schema)
    names = spark.createDataFrame([("casa", "home")], "product_category_name string, product_category_name_english string")
    out = {r.product_id: r for r in build_clean_products(products, names).collect()}
    assert out["p3"].product_name_lenght == 200.0  # median of 100, 300, 200
    assert out["p3"].product_has_missing_metadata == 1
    assert out["p1"].product_has_missing_metadata == 0
    assert out["p1"].product_category_name_clean == "home"
    assert out["p2"].product_category_name_clean == "moda"
    assert out["p3"].product_category_name_clean == "unknown"
    assert out["p1"].product_volume_cm3 == 1.0


def test_mode_smallest_on_tie_and_null_when_empty(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, "c"), (1, None), (1, None), (2, None)], "k int, v string")
    out = {r.k: r.m for r in df.groupBy("k").agg(mode_of("v").alias("m")).collect()}
    assert out == {1: "a", 2: None}


@pytest.mark.parametrize(
    "score, label", [(0.0, "no_review"), (2.0, "poor"), (2.5, "neutral"), (3.5, "good"), (4.5, "excellent"), (6.0, None)]
)
def test_review_label_bins(spark, score, label):
    got = spark.createDataFrame([(score,)], "s double").select(review_label(F.col("s")).alias("l")).first().l
    assert got == label


def test_round_half_even_scales_binary_value(spark):
    row = spark.createDataFrame([(0.125, 1.015, 2.5)], "a double, b double, c double").select(
        round_half_even("a", 2).alias("a"), round_half_even("b", 2).alias("b"), round_half_even("c", 0).alias("c")
    ).first()
    assert (row.a, row.b, row.c) == (0.12, 1.01, 2.0)


def test_clip_upper_keeps_null(spark):
    rows = spark.createDataFrame([(1.0,), (70.0,), (None,)], "x double").select(clip_upper("x", 60.0).alias("x")).collect()
    assert [r.x for r in rows] == [1.0, 60.0, None]
