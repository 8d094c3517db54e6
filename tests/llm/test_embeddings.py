"""Hard negatives and whitening against plain numpy, on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from orderlens.llm import hard_negatives, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector string, x string, slot int"


@pytest.fixture(scope="module")
def vectors() -> dict[int, tuple[list[float | None] | None, int | None]]:
    """Clustered vectors with exact copies, ties, and odd rows: null, not finite, null or missing labels."""
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((4, 12))
    rows = {}
    for i in range(700):
        near = centres[i % 4] + rng.standard_normal(12) * 0.8
        rows[i] = ((near / np.linalg.norm(near)).astype(np.float32).tolist(), int(rng.integers(10)) if i % 3 else i % 4)
    for i in range(300, 420):
        rows[i] = (rows[300][0], rows[i][1])  # one vector that many rows share
    rows[100] = (None, 1)
    rows[101] = ([None] + [0.5] * 11, 1)
    rows[200] = ([math.nan] + [0.5] * 11, 1)
    rows[201] = ([math.inf] + [0.5] * 11, 1)
    rows[400] = (rows[400][0], None)
    rows[401] = ([0.0] * 12, 2)
    return rows


@pytest.fixture(scope="module")
def folder(spark, vectors, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("vectors"))
    rows = [(i, v, label, "a", None, "b", 1) for i, (v, label) in vectors.items()]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{path}/embeddings.parquet")
    return path


def usable(vectors) -> dict[int, tuple[np.ndarray, int | None]]:
    return {i: (np.array(v, np.float64), label) for i, (v, label) in vectors.items() if v and all(x is not None and math.isfinite(x) for x in v)}


@pytest.mark.parametrize("shape", [(70, 64, 90), (33, 65, 129), (1, 3, 5), (200, 0, 5), (64, 64, 64)])
def test_multiplication_is_exact(shape):
    rng = np.random.default_rng(1)
    rows, inner, columns = shape
    for size in (200, 2**30):
        a, b = rng.integers(-size, size, (rows, inner)), rng.integers(-size, size, (inner, columns))
        assert (hard_negatives.multiply(a, b) == a @ b).all()


def test_hard_negatives_equal_a_full_comparison(spark, vectors, folder):
    rows = {i: (np.floor(256 * v).astype(int), (label + 1) % 10 if i % 7 == 0 else label) for i, (v, label) in usable(vectors).items() if label is not None}
    expected = set()
    for anchor in (i for i in rows if i % 100 == 0):
        scores = {i: int(v @ rows[anchor][0]) for i, (v, _) in rows.items()}
        order = sorted(rows, key=lambda i: (-scores[i], i))
        for p in [i for i in order if i != anchor and rows[i][1] == rows[anchor][1]][:5]:
            found = [i for i in order if rows[i][1] != rows[anchor][1] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            expected |= {(anchor, p, k + 1, i, scores[p], scores[i]) for k, i in enumerate(found[:10])}
    got = [tuple(r) for r in hard_negatives.embedding_hard_negatives(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and {r[0] for r in got} >= {0, 300, 500, 600}


def test_anchors_are_split_into_blocks(spark, vectors, folder, monkeypatch):
    whole = set(hard_negatives.embedding_hard_negatives(spark, folder).collect())
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 4)
    assert set(hard_negatives.embedding_hard_negatives(spark, folder).collect()) == whole


def test_hard_negatives_of_odd_rows(spark):
    """Negative scores have no window, short vectors count as padded, too long ones take no part, no anchors give no rows."""
    rows = [(1, 0, [10, 1], True), (2, 0, [10], False), (3, 1, [5, 0, 9], False), (4, 1, [2**33, 2**33], False), (5, 2, [1], True), (6, 2, [-1], False), (None, 1, [5], True)]
    df = spark.createDataFrame(rows, "id long, label long, vector array<long>, is_anchor boolean")
    assert [tuple(r) for r in hard_negatives.mine(df).collect()] == [(1, 2, 1, 3, 100, 50)]
    assert hard_negatives.mine(df.where("id > 5")).collect() == []
    assert hard_negatives.mine(df.limit(0)).collect() == []


def test_whitened_embeddings(spark, vectors, folder):
    rows = {i: np.floor(64 * v).astype(np.int64) + 1_000_000 for i, (v, _) in usable(vectors).items()}
    fit = np.unique(np.array(list(rows.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov((fit - 1_000_000).T, bias=True))
    got = whitening.whitened_embeddings(spark, folder).toPandas()
    assert len(got) == 12 * len(rows) and set(got.vec_id) == set(rows) and set(got.n) == {n}
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9
    for component, part in got.groupby("component"):
        value, axis = values[-component], axes[:, -component]
        expected = np.array([(rows[i] - sums / n) @ axis / math.sqrt(value) for i in part.vec_id])
        sign = np.sign(expected @ part.whitened)
        assert np.allclose(part.whitened, sign * expected, atol=1e-6)
        assert np.allclose(part.explained, value / values.sum())
        assert list(part.deviation) == [sum((n * int(x) - int(s)) ** 2 for x, s in zip(rows[i], sums)) for i in part.vec_id]


def test_whitening_of_odd_rows(spark):
    rows = [(1, [0, 0, 5]), (2, [2, 0, 5]), (3, [4, 2, 5]), (3, [4, 2, 5]), (4, [1]), (5, None), (6, [None, 1, 1])]
    df = spark.createDataFrame(rows, "id long, x array<long>")
    got = whitening.whiten(df).collect()
    assert sorted((r.id, r.component) for r in got) == sorted([(i, c) for i in (1, 2, 3, 3) for c in (1, 2)])
    assert {r.n for r in got} == {3}
    assert whitening.whiten(df.where("id = 1")).collect() == [] == whitening.whiten(df.limit(0)).collect()
    assert whitening.whiten(df.where("id = 1").selectExpr("id", "array() AS x")).collect() == []


@pytest.mark.parametrize("size", [1, 5, 40])
def test_eigenpairs(size):
    rng = np.random.default_rng(size)
    a = rng.standard_normal((3 * size, size))
    repeated = np.diag([3.0] * size)
    for matrix in (a.T @ a, repeated, np.zeros((size, size))):
        values, vectors = whitening.largest_eigenpairs(matrix, 16)
        full = np.linalg.eigvalsh(matrix)[::-1][:16]
        assert np.allclose(values, full[full > 1e-9])
        assert np.allclose(matrix @ vectors, vectors * values) and np.allclose(vectors.T @ vectors, np.eye(len(values)))
    assert whitening.eigenvalues_below(np.diag([1.0, 2.0, 3.0]), 2.5) == 2
