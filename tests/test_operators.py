"""Generic operators against brute-force answers on small rows, including odd ones."""

from __future__ import annotations

import random

import numpy as np
import pytest

from orderlens.operators.histogram import equal_width_histogram
from orderlens.operators.quantiles import exact_quantiles, qname, quantile_row
from orderlens.operators.ranks import midranks, successive_difference_sums


@pytest.mark.parametrize("accuracy", [10, 10_000])
def test_exact_quantiles_match_numpy(spark, accuracy):
    rng = random.Random(7)
    rows = []
    for g, n in [("a", 1), ("b", 2), ("c", 9), ("d", 3000)]:
        for _ in range(n):
            rows.append((g, rng.choice([rng.random() * 100, float(rng.randint(0, 4)), None])))
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    for r in exact_quantiles(df, ["x"], probs, by=["g"], accuracy=accuracy).collect():
        vals = np.array([v for g, v in rows if g == r.g and v is not None])
        assert r.n == len(vals)
        assert r.value == pytest.approx(np.quantile(vals, r.q), rel=1e-12, abs=1e-12)


def test_quartiles_and_fences_of_small_sample(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    row = quantile_row(df, ["x"], [0.25, 0.5, 0.75]).first()
    assert (row[qname("x", 0.25)], row[qname("x", 0.5)], row[qname("x", 0.75)]) == (1.75, 2.5, 4.75)


def test_quantile_row_of_empty_input_is_null(spark):
    df = spark.createDataFrame([(1.0,)], "x double").where("false")
    assert quantile_row(df, ["x"], [0.5]).first()[0] is None


def test_histogram_counts_include_empty_bins(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (None,)], "v double")
    rows = equal_width_histogram(df, "v", 5).orderBy("bin").collect()
    assert [r.order_count for r in rows] == [1, 0, 1, 0, 1]
    assert rows[0].bin_start == 0.0 and rows[-1].bin_end == 10.0


def test_histogram_matches_numpy_and_widens_constant_range(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.normal(10, 3, 500), 2)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    got = [r.order_count for r in equal_width_histogram(df, "v", 20).orderBy("bin").collect()]
    assert got == list(np.histogram(vals, bins=20)[0])
    const = spark.createDataFrame([(4.0,), (4.0,)], "v double")
    rows = equal_width_histogram(const, "v", 4).orderBy("bin").collect()
    assert rows[0].bin_start == 3.5 and rows[-1].bin_end == 4.5 and sum(r.order_count for r in rows) == 2


def test_midranks_match_brute_force(spark):
    rng = random.Random(5)
    values = [rng.randint(0, 40) for _ in range(500)]
    counts = {}
    for v in values:
        counts[v] = counts.get(v, 0) + 1
    df = spark.createDataFrame([(float(v), c) for v, c in counts.items()], "v double, t long")
    got = {r.v: r.midrank for r in midranks(df, "v", "t", buckets=7).collect()}
    ordered = sorted(values)
    for v in counts:
        positions = [i + 1 for i, x in enumerate(ordered) if x == v]
        assert got[float(v)] == pytest.approx(sum(positions) / len(positions))


def test_successive_differences_across_partitions(spark):
    rng = random.Random(9)
    keys = [f"k{i:04d}" for i in range(300)]
    vals = {k: rng.random() for k in keys}
    rows = [(k, vals[k]) for k in keys] + [(keys[10], vals[keys[10]])]  # a repeated key with the same value
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, e double")
    joined = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(joined, "false")  # or Spark would put these few rows into one partition
    got = successive_difference_sums(df, "k", "e").first().sum_sq_diff
    spark.conf.set(joined, "true")
    ordered = [v for _, v in sorted(rows)]
    assert got == pytest.approx(float(np.sum(np.diff(ordered) ** 2)))
