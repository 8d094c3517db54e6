"""Statistical tests against hand-computed textbook values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from orderlens.operators.ranks import successive_difference_sums
from orderlens.operators.regression import fitted_residuals, solve_normal_equations, sufficient_statistics
from orderlens.plans import stats
from orderlens.plans.stats import pearson


def _delivered(spark, rows):
    schema = "order_id string, review_score double, is_late_delivery int, order_value double, payment_type_primary string, primary_product_category string"
    return spark.createDataFrame(rows, schema)


def test_pearson_pairwise_complete_and_constant(spark):
    df = spark.createDataFrame([(1.0, 1.0, 2.0), (2.0, 3.0, 2.0), (3.0, 2.0, 2.0), (None, 9.0, 2.0), (7.0, None, 2.0)], "a double, b double, c double")
    row = df.agg(pearson("a", "b").alias("r"), pearson("a", "c").alias("rc"), pearson("c", "c").alias("cc")).first()
    assert row.r == pytest.approx(0.5) and row.rc is None and row.cc is None


def test_welch_and_cohens_d(spark):
    rows = [(f"o{i}", s, 0, 1.0, "x", "a") for i, s in enumerate([5, 4, 5, 4])]
    rows += [(f"l{i}", s, 1, 1.0, "x", "a") for i, s in enumerate([1, 2, 3])]
    df = _delivered(spark, [(o, float(s), late, v, p, c) for o, s, late, v, p, c in rows])
    w = stats.welch_t_test(df).first()
    assert w.t_statistic == pytest.approx(3.8730, abs=1e-4)
    a, b = (1 / 3) / 4, 1.0 / 3
    assert w.df == pytest.approx((a + b) ** 2 / (a * a / 3 + b * b / 2))
    assert 0 < w.p_value < 0.05 and w.reject is True
    d = stats.cohens_d(df).first()
    assert d.cohens_d == pytest.approx(3.0619, abs=1e-4) and d.label == "Large"


def test_anova_textbook(spark):
    groups = {"g1": [1, 2, 3], "g2": [2, 3, 4], "g3": [6, 7, 8]}
    rows = [(f"{g}{i}", 0.0, 0, float(v), g, "a") for g, vs in groups.items() for i, v in enumerate(vs)]
    out = stats.anova_oneway(_delivered(spark, rows), min_rows=1).first()
    assert (out.groups, out.n) == (3, 9)
    assert out.f_statistic == pytest.approx(21.0)
    assert out.p_value == pytest.approx(1 / 512, rel=1e-6)


def test_kruskal_wallis_textbook(spark):
    rows = [(f"a{i}", float(v), 0, 1.0, "x", "A") for i, v in enumerate([1, 1, 2])]
    rows += [(f"b{i}", float(v), 0, 1.0, "x", "B") for i, v in enumerate([2, 3, 3])]
    out = stats.kruskal_wallis(_delivered(spark, rows)).first()
    assert (out.groups, out.n) == (2, 6)
    assert out.h_statistic == pytest.approx(10 / 3)
    assert out.p_value == pytest.approx(math.erfc(math.sqrt((10 / 3) / 2)))  # chi-square, 1 degree of freedom


def test_ols_textbook(spark):
    df = spark.createDataFrame([(f"k{x}", float(x), y) for x, y in zip(range(1, 6), [2.0, 4.0, 5.0, 4.0, 5.0])], "k string, x double, y double")
    sol = solve_normal_equations(sufficient_statistics(df, "y", ["x"]), "y", ["x"]).first()
    assert sol.coef__x == pytest.approx(0.6) and sol.coef__const == pytest.approx(2.2)
    resid = fitted_residuals(df, solve_normal_equations(sufficient_statistics(df, "y", ["x"]), "y", ["x"]), "y", ["x"], keep=["k"])
    sse = resid.agg(F.sum(F.col("e") ** 2)).first()[0]
    sigma2 = sse / 3
    assert math.sqrt(sigma2 * sol.invdiag__x) == pytest.approx(0.2828, abs=1e-4)
    assert math.sqrt(sigma2 * sol.invdiag__const) == pytest.approx(0.9381, abs=1e-4)
    assert 1 - sse / sol.sst == pytest.approx(0.6)
    dw = successive_difference_sums(resid, "k", "e").first().sum_sq_diff / sse
    assert dw == pytest.approx(2.0167, abs=1e-4)


def test_t_quantile(spark):
    from orderlens.functions.distributions import with_student_t_quantile

    df = spark.createDataFrame([(1.0,), (4.0,), (30.0,), (1000.0,)], "dof double")
    got = {r.dof: r.q for r in with_student_t_quantile(df, 0.975, "dof", "q").collect()}
    assert got[1.0] == pytest.approx(12.7062, abs=1e-3)
    assert got[4.0] == pytest.approx(2.7764, abs=1e-4)
    assert got[30.0] == pytest.approx(2.0423, abs=1e-4)
    assert got[1000.0] == pytest.approx(1.9623, abs=1e-4)
