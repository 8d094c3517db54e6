"""Multiset comparison of a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import DataFrame

from orderlens.sources.schemas import RAW_TABLES


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, math.inf if math.isnan(v) else round(v, 6)))
        elif isinstance(v, (int, bool)):
            key.append((1, float(v)))
        elif isinstance(v, (dt.datetime, dt.date)):
            key.append((2, v.isoformat()))
        else:
            key.append((3, str(v)))
    return key


def _close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(
    result: DataFrame,
    con: duckdb.DuckDBPyConnection,
    sql: str,
    check_order: bool = False,
    abs_tol: float = 1e-6,
) -> None:
    """Same columns and the same multiset of rows, floats within tolerance.

    Rounded measures can land on either side of a rounding tie when two engines
    add the same doubles in a different order; pass ``abs_tol`` equal to one
    unit of the rounding place for such columns.
    """
    expected_rel = con.execute(sql)
    exp_cols = [d[0] for d in expected_rel.description]
    expected = [tuple(_norm(v) for v in r) for r in expected_rel.fetchall()]
    got = [tuple(_norm(v) for v in r) for r in result.collect()]
    assert result.columns == exp_cols, (result.columns, exp_cols)
    assert len(got) == len(expected), (len(got), len(expected))
    if not check_order:
        got = sorted(got, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for g, e in zip(got, expected):
        assert len(g) == len(e)
        for name, a, b in zip(exp_cols, g, e):
            assert _close(a, b, abs_=abs_tol), f"column {name}: spark={a!r} duckdb={b!r}\nrow spark={g}\nrow duckdb={e}"
