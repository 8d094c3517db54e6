"""Ordinary least squares from one pass of sufficient statistics.

Spark reduces the rows to counts, means and sample covariances (numerically
stable streaming moments); only the closing linear algebra on a k x k matrix
runs in Python, inside one task on a one-row frame.  The fitted coefficients
are then broadcast back (one row) to compute exact residual statistics.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _cov_name(a: str, b: str) -> str:
    return f"cov__{a}__{b}"


def sufficient_statistics(data: DataFrame, y: str, xs: Sequence[str]) -> DataFrame:
    """One row: n, the mean of every variable and the sample covariance of every pair."""
    names = [*xs, y]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"mean__{c}") for c in names]
    aggs += [F.covar_samp(a, b).alias(_cov_name(a, b)) for a, b in combinations_with_replacement(names, 2)]
    return data.agg(*aggs)


def solve_schema(xs: Sequence[str]) -> str:
    fields = ["n long", "singular boolean", "sst double", "condition_number double", "coef__const double", "invdiag__const double"]
    fields += [f"coef__{x} double" for x in xs] + [f"invdiag__{x} double" for x in xs]
    return ", ".join(fields)


def solve_normal_equations(stats: DataFrame, y: str, xs: Sequence[str]) -> DataFrame:
    """Coefficients (intercept first), the diagonal of (X'X)^-1 and the condition number of X'X.

    Uses the centred form: slopes = S^-1 s_xy with S the centred cross-product
    matrix, intercept = mean(y) - slopes . mean(x); the intercept's variance
    factor is 1/n + mean(x)' S^-1 mean(x).
    """
    xs = list(xs)
    k = len(xs)
    names = [*xs, y]
    # Plain values captured by the worker function, so tasks need only numpy and pandas.
    cov_key = {}
    for a, b in combinations_with_replacement(names, 2):
        cov_key[(a, b)] = cov_key[(b, a)] = _cov_name(a, b)
    schema = solve_schema(xs)
    out_columns = [f.split(" ")[0] for f in schema.split(", ")]

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for _, row in batch.iterrows():

                def cov(a: str, b: str) -> float:
                    value = row[cov_key[(a, b)]]
                    return float(value) if pd.notna(value) else float("nan")

                n = int(row["n"])
                res = dict.fromkeys(out_columns)
                res.update({"n": n, "singular": True})
                if n > k + 1:
                    scale = n - 1
                    s = np.array([[cov(a, b) for b in xs] for a in xs]) * scale
                    sxy = np.array([cov(a, y) for a in xs]) * scale
                    mx = np.array([float(row[f"mean__{x}"]) for x in xs])
                    my = float(row[f"mean__{y}"])
                    res["sst"] = cov(y, y) * scale
                    if np.all(np.isfinite(s)) and np.linalg.matrix_rank(s) == k:
                        s_inv = np.linalg.inv(s)
                        slopes = s_inv @ sxy
                        xtx = np.empty((k + 1, k + 1))
                        xtx[0, 0] = n
                        xtx[0, 1:] = xtx[1:, 0] = n * mx
                        xtx[1:, 1:] = s + n * np.outer(mx, mx)
                        eig = np.linalg.eigvalsh(xtx)
                        res.update(
                            {
                                "singular": False,
                                "coef__const": my - float(slopes @ mx),
                                "invdiag__const": 1.0 / n + float(mx @ s_inv @ mx),
                                "condition_number": float(np.sqrt(eig.max() / eig.min())) if eig.min() > 0 else None,
                            }
                        )
                        for i, x in enumerate(xs):
                            res[f"coef__{x}"] = float(slopes[i])
                            res[f"invdiag__{x}"] = float(s_inv[i, i])
                out.append(res)
            yield pd.DataFrame(out, columns=out_columns)

    return stats.mapInPandas(fit, schema)


def fitted_residuals(data: DataFrame, solution: DataFrame, y: str, xs: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus the residual ``e = y - X b`` for every row (the one-row solution is broadcast)."""
    pred = F.col("coef__const")
    for x in xs:
        pred = pred + F.col(f"coef__{x}") * F.col(x)
    return data.crossJoin(F.broadcast(solution.select("coef__const", *[f"coef__{x}" for x in xs]))).select(
        *keep, (F.col(y) - pred).alias("e")
    )
