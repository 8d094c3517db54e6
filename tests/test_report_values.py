"""Exploration, quality and statistics reports against numpy, pandas and DuckDB over the same rows."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from orderlens import queries as Q
from orderlens.plans import explore, jobs, stats
from orderlens.sources import sinks
from orderlens.sources.schemas import RAW_TABLES

SUMMARIES = ("mean", "std", "min", "p25", "p50", "p75", "max")


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def orders(spark, folder) -> pd.DataFrame:
    """The delivered master, whose own values are compared with SQL elsewhere."""
    wanted = {*explore.DESCRIBE_COLUMNS, *stats.CORRELATION_COLUMNS, *stats.RANKED_VARIABLES}
    rows = Q.delivered_master(spark, folder).select("order_id", "customer_state", *sorted(wanted)).toPandas()
    return rows.astype({c: float for c in wanted})


def frame(df: DataFrame) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def assert_histogram(got: pd.DataFrame, values: np.ndarray, bins: int) -> None:
    counts, edges = np.histogram(values, bins)
    assert got["bin"].tolist() == list(range(bins))
    assert got["bin_start"].tolist() == pytest.approx(edges[:-1].tolist())
    assert got["bin_end"].tolist() == pytest.approx(edges[1:].tolist())
    assert got["order_count"].sum() == len(values)
    # Values on an edge may fall either way when the edge itself is not exact.
    assert np.abs(np.cumsum(got["order_count"]) - np.cumsum(counts)).max() <= max(np.isclose(values[:, None], edges[1:-1]).sum(0).max(), 0)


def assert_near_rank(value: float, x: np.ndarray, q: float, rounding: float = 0.0) -> None:
    """``value`` is within one rank of the q-quantile of the sorted numbers."""
    assert (x < value - rounding).sum() <= q * len(x) + 1
    assert (x <= value + rounding).sum() >= q * len(x) - 1


def test_describe_numeric(spark, folder, orders):
    got = frame(Q.describe_numeric(spark, folder)).set_index("column_name")
    assert got.index.tolist() == list(explore.DESCRIBE_COLUMNS)
    for c in explore.DESCRIBE_COLUMNS:
        expected = orders[c].describe()
        assert got.loc[c, "count"] == expected["count"]
        names = ["mean", "std", "min", "25%", "50%", "75%", "max"]
        assert [got.loc[c, s] for s in SUMMARIES] == pytest.approx(expected[names].tolist(), abs=0.0051)


def test_describe_numeric_approx(spark, folder, orders):
    got = frame(Q.describe_numeric_approx(spark, folder)).set_index("column_name")
    for c in explore.DESCRIBE_COLUMNS:
        x = orders[c].dropna().to_numpy()
        assert got.loc[c, "count"] == len(x)
        assert got.loc[c, "mean"] == pytest.approx(x.mean(), abs=0.0051)
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert_near_rank(got.loc[c, name], x, q, 0.0051)


@pytest.mark.parametrize("name, column", [("order_value_quantiles_approx", "order_value"), ("delivery_days_quantiles_approx", "delivery_days")])
def test_approximate_quantiles(spark, folder, orders, name, column):
    x = orders[column].dropna().to_numpy()
    got = frame(getattr(Q, name)(spark, folder))
    assert len(got) >= 4 and got["q"].is_monotonic_increasing
    for q, value in zip(got["q"], got["value"]):
        assert_near_rank(value, x, q)
    if "n" in got:
        assert set(got["n"]) == {len(x)}


def test_iqr_outliers(spark, folder, orders):
    got = frame(Q.iqr_outliers(spark, folder)).set_index("column_name")
    for c in explore.OUTLIER_COLUMNS:
        q1, q3 = orders[c].quantile([0.25, 0.75])
        lower, upper = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        outside = int(((orders[c] < lower) | (orders[c] > upper)).sum())
        assert got.loc[c, "outlier_count"] == outside
        assert got.loc[c, ["iqr_lower", "iqr_upper", "outlier_pct"]].tolist() == pytest.approx([lower, upper, 100 * outside / len(orders)], abs=0.0051)


def test_order_value_histogram_and_box(spark, folder, orders):
    values = orders["order_value"].dropna()
    capped = values.clip(upper=values.quantile(0.99)).to_numpy()
    assert_histogram(frame(Q.order_value_histogram(spark, folder)).sort_values("bin"), capped, 60)
    q1, median, q3 = np.quantile(capped, [0.25, 0.5, 0.75])
    inside = capped[(capped >= q1 - 1.5 * (q3 - q1)) & (capped <= q3 + 1.5 * (q3 - q1))]
    expected = [q1, median, q3, inside.min(), inside.max(), len(capped) - len(inside)]
    assert list(Q.order_value_box_stats(spark, folder).first()) == pytest.approx(expected)


def test_delivery_histogram(spark, folder, orders):
    capped = orders["delivery_days"].dropna().clip(upper=60).to_numpy()
    got = frame(Q.delivery_histogram(spark, folder))
    assert_histogram(got, capped, 60)
    assert got["capped_median"].tolist() == pytest.approx([np.median(capped)] * 60)
    assert got["capped_mean"].tolist() == pytest.approx([capped.mean()] * 60)


def test_review_reports(spark, folder, orders):
    by_state = orders.groupby("customer_state")["review_score"].agg(["size", "mean"]).reset_index()
    top = by_state.sort_values(["size", "customer_state"], ascending=[False, True]).head(10).sort_values(["mean", "customer_state"])
    got = frame(Q.review_by_top_states(spark, folder))
    assert got["state"].tolist() == top["customer_state"].tolist()
    assert got["order_count"].tolist() == top["size"].tolist()
    assert got["avg_review_score"].tolist() == pytest.approx(top["mean"].tolist())
    assert got["overall_avg_review_score"].tolist() == pytest.approx([orders["review_score"].mean()] * len(top))
    histograms = frame(Q.review_histogram_by_lateness(spark, folder))
    for late in (0, 1):
        scores = orders.loc[orders["is_late_delivery"] == late, "review_score"].dropna().to_numpy()
        assert_histogram(histograms[histograms["is_late_delivery"] == late], scores, 20)


def test_correlations(spark, folder, orders):
    expected = orders[list(stats.CORRELATION_COLUMNS)].corr()
    got = frame(Q.correlation_matrix(spark, folder))
    assert len(got) == 45
    assert got["r"].tolist() == pytest.approx([expected.loc[a, b] for a, b in zip(got["col_a"], got["col_b"])], abs=1e-9)
    ranked = frame(Q.ranked_correlations(spark, folder))
    for target, rising in (("review_score", True), ("delivery_days", False)):
        part = ranked[ranked["target"] == target]
        assert set(part["variable"]) == set(stats.RANKED_VARIABLES) - {target}
        assert part["r"].tolist() == sorted(part["r"], reverse=not rising)
        assert part["r"].tolist() == pytest.approx([orders[v].corr(orders[target]) for v in part["variable"]], abs=5.1e-5)


@pytest.fixture(scope="module")
def regression(orders):
    """Least squares by numpy: coefficients, standard errors, residuals in order of order_id, design matrix, target."""
    rows = orders.dropna(subset=[stats.OLS_TARGET, *stats.OLS_REGRESSORS]).sort_values("order_id")
    x = np.column_stack([np.ones(len(rows)), rows[list(stats.OLS_REGRESSORS)]])
    y = rows[stats.OLS_TARGET].to_numpy()
    coef = np.linalg.lstsq(x, y, rcond=None)[0]
    e = y - x @ coef
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * (e @ e) / (len(y) - x.shape[1]))
    return coef, errors, e, x, y


def test_ols_coefficients(spark, folder, regression):
    coef, errors, *_ = regression
    got = frame(Q.ols_coefficients(spark, folder))
    assert got["term"].tolist() == ["const", *stats.OLS_REGRESSORS]
    assert got["coef"].tolist() == pytest.approx(coef.tolist(), rel=1e-6)
    assert got["std_err"].tolist() == pytest.approx(errors.tolist(), rel=1e-6)
    assert got["t"].tolist() == pytest.approx((coef / errors).tolist(), rel=1e-6)
    # With thousands of orders Student's t is close to the normal distribution.
    assert got["p_value"].tolist() == pytest.approx([math.erfc(abs(t) / math.sqrt(2)) for t in coef / errors], abs=1e-3)
    assert ((got["ci_upper"] - got["coef"]) / got["std_err"]).tolist() == pytest.approx([1.96] * 5, abs=3e-3)
    assert ((got["coef"] - got["ci_lower"]) / got["std_err"]).tolist() == pytest.approx([1.96] * 5, abs=3e-3)


def test_ols_fit_stats(spark, folder, regression):
    _, _, e, x, y = regression
    n, k = x.shape
    sse, sst = e @ e, ((y - y.mean()) ** 2).sum()
    likelihood = -n / 2 * (math.log(2 * math.pi * sse / n) + 1)
    got = Q.ols_fit_stats(spark, folder).first()
    assert (got.n, got.df_model, got.df_resid) == (n, k - 1, n - k)
    assert got.r_squared == pytest.approx(1 - sse / sst)
    assert got.adj_r_squared == pytest.approx(1 - sse / (n - k) / (sst / (n - 1)))
    assert got.f_statistic == pytest.approx((sst - sse) / (k - 1) / (sse / (n - k)))
    assert 0 <= got.f_p_value <= 1
    assert [got.log_likelihood, got.aic, got.bic] == pytest.approx([likelihood, 2 * k - 2 * likelihood, k * math.log(n) - 2 * likelihood])


def test_ols_diagnostics(spark, folder, regression):
    _, _, e, x, _ = regression
    n = len(e)
    variance = (e**2).mean()
    skew, kurtosis = (e**3).mean() / variance**1.5, (e**4).mean() / variance**2
    got = Q.ols_diagnostics(spark, folder).first()
    bera = n / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4)
    assert [got.skew, got.kurtosis, got.jarque_bera] == pytest.approx([skew, kurtosis, bera], rel=1e-6)
    assert got.durbin_watson == pytest.approx((np.diff(e) ** 2).sum() / (e @ e), rel=1e-6)
    assert got.condition_number == pytest.approx(np.linalg.cond(x), rel=1e-4)
    # Both tests have two degrees of freedom, whose tail is exponential.
    assert got.jb_p_value == pytest.approx(math.exp(-got.jarque_bera / 2), abs=1e-12)
    assert got.omnibus_p_value == pytest.approx(math.exp(-got.omnibus / 2), abs=1e-12)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def stored(request, data_root):
    """A folder of raw tables and what their files hold."""
    path = f"{data_root}/{request.param}"
    return path, {t: pq.read_table(f"{path}/{t}.parquet") for t in RAW_TABLES}


def test_profiles_of_stored_tables(spark, stored):
    path, files = stored
    got = frame(Q.table_profile(spark, path))
    assert sorted(got["table"]) == sorted(RAW_TABLES) and got["rows"].is_monotonic_decreasing
    for r in got.itertuples():
        t = files[r.table]
        distinct = duckdb.sql(f"SELECT count(*) FROM (SELECT DISTINCT * FROM '{path}/{r.table}.parquet')").fetchall()[0][0]
        assert (r.rows, r.columns, r.missing_cells, r.duplicate_rows) == (
            t.num_rows, t.num_columns, sum(c.null_count for c in t.columns), t.num_rows - distinct,
        )
    listing = frame(Q.schema_listing(spark, path))
    for name, t in files.items():
        assert listing[listing["table"] == name].sort_values("position")["column_name"].tolist() == t.column_names


def test_missing_values(spark, stored):
    path, files = stored
    nulls = {(name, c): t[c].null_count for name, t in files.items() for c in t.column_names if t[c].null_count}
    got = frame(Q.missing_counts(spark, path))
    assert {(r.table, r.column_name): r.missing_count for r in got.itertuples()} == nulls
    assert all(part["missing_count"].is_monotonic_decreasing for _, part in got.groupby("table"))
    summary = frame(Q.missing_summary(spark, path))
    assert {(r.table, r.column_name): r.missing_count for r in summary.itertuples()} == {
        k: n for k, n in nulls.items() if k[0] in ("shop_orders", "order_reviews", "products")
    }
    assert summary["missing_pct"].tolist() == pytest.approx([100 * r.missing_count / files[r.table].num_rows for r in summary.itertuples()], abs=0.0051)


def test_key_field_nulls(spark, folder):
    master = Q.order_master(spark, folder)
    got = frame(Q.key_field_nulls(spark, folder))
    assert got["null_count"].is_monotonic_decreasing and len(got) == 11
    rows = master.select(*got["field"]).collect()
    assert got["null_count"].tolist() == [sum(r[f] is None for r in rows) for f in got["field"]]


def test_manifest_and_run_summary(spark, folder):
    tables = {
        "orders_master": Q.order_master, "delivered_orders_master": Q.delivered_master, "order_items_enriched": Q.order_items_enriched,
        "customers_clean": Q.clean_customers, "sellers_clean": Q.clean_sellers, "products_clean": Q.clean_products,
        "zip_geolocation_lookup": Q.geolocation_lookup,
    }
    sizes = {name: (df.count(), len(df.columns)) for name, query in tables.items() for df in [query(spark, folder)]}
    manifest = frame(Q.output_manifest(spark, folder))
    assert {r.output: (r.rows, r.columns) for r in manifest.itertuples()} == sizes
    assert manifest["output"].tolist() == list(tables)
    summary = {}
    for r in Q.run_summary(spark, folder).collect():
        summary.setdefault(r.section, {})[r.name] = (r.rows, r.columns)
    assert summary["processed_outputs"] == sizes
    assert summary["order_status_distribution"] == {r.order_status: (r.order_count, None) for r in Q.status_distribution(spark, folder).collect()}
    assert summary["data_quality"] == {k: (n, None) for k, n in Q.quality_snapshot(spark, folder).first().asDict().items()}
    for t in RAW_TABLES:
        file = f"'{folder}/{t}.parquet'"
        assert summary["raw_tables"][t] == (
            duckdb.sql(f"SELECT count(*) FROM (SELECT DISTINCT * FROM {file})").fetchall()[0][0], len(duckdb.sql(f"SELECT * FROM {file}").columns),
        )


def test_kpi_tables_are_sorted(spark, folder):
    monthly, category = frame(Q.kpi_monthly(spark, folder)), frame(Q.kpi_by_category(spark, folder))
    state, sellers = frame(Q.kpi_by_state(spark, folder)), frame(Q.kpi_by_seller_state(spark, folder))
    assert monthly["month"].is_monotonic_increasing and category["total_revenue"].is_monotonic_decreasing
    assert state["order_count"].is_monotonic_decreasing and sellers["avg_delivery_days"].is_monotonic_increasing
    assert frame(Q.kpi_by_payment_type(spark, folder))["payment_type"].is_monotonic_increasing


def test_kpi_export_writes_the_tables_of_its_queries(spark, data_root, scratch_dir):
    path = f"{data_root}/sf0.001"
    written = {r.output: (r.rows, r.columns) for r in jobs.kpi_export(spark, scratch_dir, input_dir=path).collect()}
    assert {name: columns for name, (_, columns) in written.items()} == {
        "kpi_monthly": 7, "kpi_by_category": 7, "kpi_by_state": 7, "kpi_by_payment_type": 7, "kpi_by_seller_state": 6, "dashboard_dataset": 54,
    }
    for name, (rows, _) in written.items():
        table, expected = sinks.read_latest(spark, scratch_dir, name), getattr(Q, name)(spark, path)
        assert table.columns == expected.columns and table.count() == rows == expected.count()
        if name != "dashboard_dataset":
            assert sorted(map(str, table.collect())) == sorted(map(str, expected.collect()))


REPORTS = {
    "raw_audit": {"table_profile": ["table"], "status_distribution": ["order_status"], "join_risk": []},
    "join_validation": {"master_grain_check": [], "key_field_nulls": ["field"]},
    "eda_report": {"date_coverage": [], "monthly_volume": ["month"], "correlation_matrix": ["col_a", "col_b"], "delivery_sla": []},
    "stats_report": {"welch_t_test": [], "ranked_correlations": ["target", "variable"], "ols_fit_stats": []},
}


@pytest.mark.parametrize("name", REPORTS)
def test_long_reports_hold_the_figures_of_their_queries(spark, data_root, name):
    path = f"{data_root}/sf0.001"
    long = {(r.report, r.item, r.metric): r.text if r.value is None else r.value for r in getattr(Q, name)(spark, path).collect()}
    for query, keys in REPORTS[name].items():
        rows = [r.asDict() for r in getattr(Q, query)(spark, path).collect()]
        expected = {("|".join("null" if r[k] is None else str(r[k]) for k in keys), c): v for r in rows for c, v in r.items() if c not in keys}
        got = {(item, metric): v for (report, item, metric), v in long.items() if report == query}
        assert got.keys() == expected.keys()
        for key, value in expected.items():
            assert got[key] == (pytest.approx(float(value)) if isinstance(value, (int, float)) else None if value is None else str(value))
