"""Statistical tests over delivered orders, as Spark jobs.

Rows are reduced on the executors to sufficient statistics (counts, means,
variances, rank sums, cross-product moments); the test statistic and its
p-value are then computed on that one-row result, with tail probabilities
from ``orderlens.functions.distributions``.  Samples are never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import distributions as D
from orderlens.functions.numeric import round_half_even
from orderlens.operators.quantiles import grouped_quantiles, qname
from orderlens.operators.ranks import midranks, successive_difference_sums
from orderlens.operators.regression import fitted_residuals, solve_normal_equations, sufficient_statistics
from orderlens.operators.rollups import attach_scalars

CORRELATION_COLUMNS = (
    "order_value",
    "delivery_days",
    "review_score",
    "item_count",
    "total_freight",
    "approval_lag_days",
    "carrier_lag_days",
    "payment_installments_max",
    "is_late_delivery",
)
RANKED_VARIABLES = (
    "order_value",
    "delivery_days",
    "review_score",
    "item_count",
    "total_freight",
    "approval_lag_days",
    "carrier_lag_days",
    "estimated_delivery_gap_days",
    "payment_installments_max",
)
OLS_TARGET = "delivery_days"
OLS_REGRESSORS = ("total_freight", "item_count", "approval_lag_days", "carrier_lag_days")


def pearson(a: str, b: str):
    """Pairwise-complete Pearson r; null under two complete rows or for a constant side."""
    x, y = F.col(a).cast("double"), F.col(b).cast("double")
    if a == b:
        return F.when(F.var_pop(x) > 0, F.lit(1.0))
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def correlation_matrix(delivered: DataFrame, columns: tuple[str, ...] = CORRELATION_COLUMNS) -> DataFrame:
    """Lower triangle (with diagonal) of pairwise Pearson correlations, in one pass."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[: i + 1]]
    row = delivered.agg(*[pearson(a, b).alias(f"r{i}") for i, (a, b) in enumerate(pairs)])
    entries = F.array(
        *[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"r{i}").alias("r")) for i, (a, b) in enumerate(pairs)]
    )
    return row.select(F.inline(entries))


def ranked_correlations(delivered: DataFrame, variables: tuple[str, ...] = RANKED_VARIABLES) -> DataFrame:
    """r of every variable with review score (ascending) and with delivery days (descending), 4 places."""
    targets = (("review_score", True), ("delivery_days", False))
    aggs, entries = [], []
    for ti, (target, _) in enumerate(targets):
        for v in variables:
            if v == target:
                continue
            name = f"r_{ti}_{v}"
            aggs.append(pearson(v, target).alias(name))
            entries.append(
                F.struct(
                    F.lit(target).alias("target"),
                    F.lit(v).alias("variable"),
                    round_half_even(name, 4).alias("r"),
                    F.lit(ti).alias("__t"),
                    F.lit(1.0 if targets[ti][1] else -1.0).alias("__dir"),
                )
            )
    row = delivered.agg(*aggs)
    out = row.select(F.inline(F.array(*entries)))
    return out.orderBy("__t", (F.col("r") * F.col("__dir")).asc_nulls_last(), "variable").select("target", "variable", "r")


def _lateness_moments(delivered: DataFrame, value: str = "review_score") -> DataFrame:
    v = F.col(value).cast("double")
    on_time = F.when(F.col("is_late_delivery") == 0, v)
    late = F.when(F.col("is_late_delivery") == 1, v)
    return delivered.agg(
        F.count(on_time).alias("n1"),
        F.avg(on_time).alias("m1"),
        F.var_samp(on_time).alias("v1"),
        F.count(late).alias("n2"),
        F.avg(late).alias("m2"),
        F.var_samp(late).alias("v2"),
    )


def welch_t_test(delivered: DataFrame, alpha: float = 0.05) -> DataFrame:
    """One-sided Welch test that on-time orders score higher than late ones."""
    m = _lateness_moments(delivered)
    ok = (F.col("n1") >= 2) & (F.col("n2") >= 2)
    a = F.col("v1") / F.col("n1")
    b = F.col("v2") / F.col("n2")
    t = F.try_divide(F.col("m1") - F.col("m2"), F.sqrt(a + b))
    df = F.try_divide((a + b) ** 2, a * a / (F.col("n1") - 1) + b * b / (F.col("n2") - 1))
    out = m.select(
        "*",
        F.when(ok, F.col("m1") - F.col("m2")).alias("mean_diff"),
        F.when(ok, t).alias("t_statistic"),
        F.when(ok, df).alias("df"),
    ).withColumn("p_value", D.student_t_sf(F.col("t_statistic"), F.col("df")))
    return out.select(
        F.col("n1").alias("ontime_n"),
        F.col("m1").alias("ontime_mean"),
        F.sqrt("v1").alias("ontime_std"),
        F.col("n2").alias("late_n"),
        F.col("m2").alias("late_mean"),
        F.sqrt("v2").alias("late_std"),
        "mean_diff",
        "t_statistic",
        "df",
        "p_value",
        (F.col("p_value") < alpha).alias("reject"),
    )


def cohens_d(delivered: DataFrame) -> DataFrame:
    """Mean score gap over the unweighted root-mean of the two sample variances, with its size label."""
    m = _lateness_moments(delivered)
    ok = (F.col("n1") >= 2) & (F.col("n2") >= 2)
    d = F.when(ok, F.try_divide(F.col("m1") - F.col("m2"), F.sqrt((F.col("v1") + F.col("v2")) / 2.0)))
    out = m.select(d.alias("cohens_d"))
    size = F.abs(F.col("cohens_d"))
    label = (
        F.when(size >= 0.8, "Large").when(size >= 0.5, "Medium").when(size >= 0.2, "Small").when(size.isNotNull(), "Negligible")
    )
    return out.select("cohens_d", label.alias("label"))


def anova_oneway(delivered: DataFrame, value: str = "order_value", group: str = "payment_type_primary", min_rows: int = 30) -> DataFrame:
    """One-way ANOVA of ``value`` across ``group`` values having at least ``min_rows`` rows."""
    v = F.col(value).cast("double")
    groups = (
        delivered.where(F.col(group).isNotNull())
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("rows"), F.count(v).alias("n"), F.avg(v).alias("m"), F.var_samp(v).alias("var"))
        .where((F.col("rows") >= min_rows) & (F.col("n") > 0))
    )
    grand = groups.agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("n").alias("total_n"),
        F.try_divide(F.sum(F.col("n") * F.col("m")), F.sum("n").cast("double")).alias("grand_mean"),
    )
    sums = attach_scalars(groups, grand).agg(
        F.sum(F.col("n") * (F.col("m") - F.col("grand_mean")) ** 2).alias("ssb"),
        F.sum(F.coalesce((F.col("n") - 1) * F.col("var"), F.lit(0.0))).alias("ssw"),
    )
    row = grand.crossJoin(sums)
    ok = F.col("k") >= 2
    f = F.try_divide(F.col("ssb") / (F.col("k") - 1), F.col("ssw") / (F.col("total_n") - F.col("k")))
    out = row.select(
        F.col("k").cast("long").alias("groups"),
        F.coalesce(F.col("total_n"), F.lit(0)).cast("long").alias("n"),
        F.when(ok, f).alias("f_statistic"),
    ).withColumn("__d1", F.col("groups") - 1).withColumn("__d2", F.col("n") - F.col("groups"))
    return out.select(
        "groups", "n", "f_statistic", D.f_sf(F.col("f_statistic"), F.col("__d1"), F.col("__d2")).alias("p_value")
    )


def payment_value_stats(delivered: DataFrame) -> DataFrame:
    """Mean, exact median and count of order value for every primary payment type, mean descending."""
    base = delivered.where(F.col("payment_type_primary").isNotNull()).select(
        F.col("payment_type_primary").alias("payment_type"), "order_value"
    )
    medians = grouped_quantiles(base, ["order_value"], [0.5], by=["payment_type"])
    moments = base.groupBy("payment_type").agg(F.avg("order_value").alias("mean"), F.count("order_value").alias("count"))
    out = moments.join(medians, on="payment_type", how="left")
    return out.select(
        "payment_type",
        round_half_even("mean", 2).alias("mean"),
        round_half_even(qname("order_value", 0.5), 2).alias("median"),
        "count",
    ).orderBy(F.col("mean").desc_nulls_last(), "payment_type")


def top_categories_by_rows(delivered: DataFrame, top: int = 8) -> DataFrame:
    """The ``top`` most frequent primary categories, ties by name (a top-k list; the limit is the feature)."""
    return (
        delivered.where(F.col("primary_product_category").isNotNull())
        .groupBy(F.col("primary_product_category").alias("product_category"))
        .agg(F.count(F.lit(1)).alias("__rows"))
        .orderBy(F.col("__rows").desc(), "product_category")
        .limit(top)
        .select("product_category")
    )


def _in_top_categories(delivered: DataFrame, top: int) -> DataFrame:
    cats = top_categories_by_rows(delivered, top)
    # ``top`` rows at most.
    return delivered.join(
        F.broadcast(cats), delivered["primary_product_category"] == cats["product_category"], "inner"
    )


def kruskal_wallis(delivered: DataFrame, value: str = "review_score", top: int = 8) -> DataFrame:
    """Tie-corrected Kruskal-Wallis H across the ``top`` most frequent primary categories.

    Values are counted per (category, value); mid-ranks are assigned per
    distinct value over all groups without a single-task window.
    """
    rows = _in_top_categories(delivered, top).where(F.col(value).isNotNull())
    cells = rows.groupBy("product_category", F.col(value).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("c"))
    ties = cells.groupBy("v").agg(F.sum("c").alias("t"))
    ranked = midranks(ties, "v", "t")
    group_sums = (
        cells.join(ranked.select("v", "midrank"), on="v")
        .groupBy("product_category")
        .agg(F.sum(F.col("c") * F.col("midrank")).alias("R"), F.sum("c").alias("n"))
    )
    g = group_sums.agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("n").cast("double").alias("total_n"),
        F.sum(F.col("R") ** 2 / F.col("n")).alias("sum_r2_n"),
    )
    t = ties.agg(F.sum(F.col("t").cast("double") ** 3 - F.col("t")).alias("tie_sum"))
    row = g.crossJoin(t)
    N = F.col("total_n")
    h_raw = 12.0 / (N * (N + 1.0)) * F.col("sum_r2_n") - 3.0 * (N + 1.0)
    correction = 1.0 - F.try_divide(F.col("tie_sum"), N**3 - N)
    h = F.when((F.col("k") >= 2) & (correction > 0), F.try_divide(h_raw, correction))
    out = row.select(F.col("k").cast("long").alias("groups"), F.coalesce(N, F.lit(0.0)).cast("long").alias("n"), h.alias("h_statistic"))
    return out.withColumn("p_value", D.chi2_sf(F.col("h_statistic"), F.col("groups") - 1))


def category_review_stats(delivered: DataFrame, top: int = 8) -> DataFrame:
    """Exact median, mean (3 places) and count of review score in the ``top`` categories, median ascending."""
    rows = _in_top_categories(delivered, top).select("product_category", "review_score")
    medians = grouped_quantiles(rows, ["review_score"], [0.5], by=["product_category"])
    moments = rows.groupBy("product_category").agg(F.avg("review_score").alias("mean"), F.count("review_score").alias("count"))
    out = moments.join(medians, on="product_category", how="left")
    return out.select(
        "product_category",
        round_half_even(qname("review_score", 0.5), 3).alias("median"),
        round_half_even("mean", 3).alias("mean"),
        "count",
    ).orderBy(F.col("median").asc_nulls_last(), "product_category")


# --- the delivery-days regression ---------------------------------------------


def _ols_parts(delivered: DataFrame, order_key: str = "order_id"):
    xs = list(OLS_REGRESSORS)
    data = delivered.select(order_key, OLS_TARGET, *xs).na.drop(subset=[OLS_TARGET, *xs])
    solution = solve_normal_equations(sufficient_statistics(data, OLS_TARGET, xs), OLS_TARGET, xs)
    resid = fitted_residuals(data, solution, OLS_TARGET, xs, keep=[order_key])
    moments = resid.agg(
        F.sum(F.col("e") ** 2).alias("sse"),
        F.skewness("e").alias("skew"),
        (F.kurtosis("e") + 3.0).alias("kurtosis"),
    )
    return data, solution, resid, moments


def ols_coefficients(delivered: DataFrame) -> DataFrame:
    """Coefficients, standard errors, t, two-sided p and 95% intervals of the delivery-days regression."""
    _, solution, _, moments = _ols_parts(delivered)
    c = len(OLS_REGRESSORS) + 1
    row = solution.crossJoin(moments).withColumn("__dfr", (F.col("n") - c).cast("double"))
    row = row.withColumn("__sigma2", F.try_divide(F.col("sse"), F.col("__dfr")))
    row = D.with_student_t_quantile(row, 0.975, "__dfr", "__tq")
    terms = ["const", *OLS_REGRESSORS]
    entries = []
    for i, term in enumerate(terms):
        coef = F.when(~F.col("singular"), F.col(f"coef__{term}"))
        se = F.when(~F.col("singular"), F.sqrt(F.col("__sigma2") * F.col(f"invdiag__{term}")))
        entries.append(
            F.struct(
                F.lit(term).alias("term"),
                F.lit(i).alias("__pos"),
                coef.alias("coef"),
                se.alias("std_err"),
                F.col("__dfr").alias("__dfr"),
                F.col("__tq").alias("__tq"),
            )
        )
    long = row.select(F.inline(F.array(*entries)))
    t = F.try_divide(F.col("coef"), F.col("std_err"))
    return long.withColumn("t", t).select(
        "term",
        "coef",
        "std_err",
        "t",
        D.student_t_two_sided(F.col("t"), F.col("__dfr")).alias("p_value"),
        (F.col("coef") - F.col("__tq") * F.col("std_err")).alias("ci_lower"),
        (F.col("coef") + F.col("__tq") * F.col("std_err")).alias("ci_upper"),
    )


def ols_fit_stats(delivered: DataFrame) -> DataFrame:
    """R², adjusted R², overall F test, log-likelihood, AIC and BIC of the delivery-days regression."""
    _, solution, _, moments = _ols_parts(delivered)
    c = len(OLS_REGRESSORS) + 1
    row = solution.crossJoin(moments)
    n = F.col("n").cast("double")
    r2 = F.when(~F.col("singular"), 1.0 - F.try_divide(F.col("sse"), F.col("sst")))
    ll = -n / 2.0 * (F.log(F.lit(2.0 * 3.141592653589793)) + F.log(F.col("sse") / n) + 1.0)
    out = row.select(
        F.col("n").cast("long").alias("n"),
        F.lit(c - 1).cast("long").alias("df_model"),
        (F.col("n") - c).cast("long").alias("df_resid"),
        r2.alias("r_squared"),
        F.when(~F.col("singular"), ll).alias("log_likelihood"),
    )
    out = out.withColumn("adj_r_squared", 1.0 - (1.0 - F.col("r_squared")) * (F.col("n") - 1) / F.col("df_resid"))
    out = out.withColumn(
        "f_statistic", F.try_divide(F.col("r_squared") / (c - 1), (1.0 - F.col("r_squared")) / F.col("df_resid"))
    )
    return out.select(
        "n",
        "df_model",
        "df_resid",
        "r_squared",
        "adj_r_squared",
        "f_statistic",
        D.f_sf(F.col("f_statistic"), F.col("df_model"), F.col("df_resid")).alias("f_p_value"),
        "log_likelihood",
        (2.0 * c - 2.0 * F.col("log_likelihood")).alias("aic"),
        (c * F.log(F.col("n").cast("double")) - 2.0 * F.col("log_likelihood")).alias("bic"),
    )


def _skew_z(skew, n):
    """D'Agostino's transform of sample skewness to an approximately standard normal z."""
    y = skew * F.sqrt((n + 1.0) * (n + 3.0) / (6.0 * (n - 2.0)))
    beta2 = 3.0 * (n * n + 27.0 * n - 70.0) * (n + 1.0) * (n + 3.0) / ((n - 2.0) * (n + 5.0) * (n + 7.0) * (n + 9.0))
    w2 = -1.0 + F.sqrt(2.0 * (beta2 - 1.0))
    delta = 1.0 / F.sqrt(0.5 * F.log(w2))
    alpha = F.sqrt(2.0 / (w2 - 1.0))
    y = F.when(y == 0, F.lit(1.0)).otherwise(y)
    return delta * F.log(y / alpha + F.sqrt((y / alpha) ** 2 + 1.0))


def _kurtosis_z(kurt, n):
    """Anscombe-Glynn transform of sample (Pearson) kurtosis to an approximately standard normal z."""
    e = 3.0 * (n - 1.0) / (n + 1.0)
    var_b2 = 24.0 * n * (n - 2.0) * (n - 3.0) / ((n + 1.0) * (n + 1.0) * (n + 3.0) * (n + 5.0))
    x = (kurt - e) / F.sqrt(var_b2)
    sqrt_beta1 = 6.0 * (n * n - 5.0 * n + 2.0) / ((n + 7.0) * (n + 9.0)) * F.sqrt(
        6.0 * (n + 3.0) * (n + 5.0) / (n * (n - 2.0) * (n - 3.0))
    )
    a = 6.0 + 8.0 / sqrt_beta1 * (2.0 / sqrt_beta1 + F.sqrt(1.0 + 4.0 / (sqrt_beta1**2)))
    term1 = 1.0 - 2.0 / (9.0 * a)
    denom = 1.0 + x * F.sqrt(2.0 / (a - 4.0))
    term2 = F.signum(denom) * F.pow((1.0 - 2.0 / a) / F.abs(denom), 1.0 / 3.0)
    return F.when(denom != 0, (term1 - term2) / F.sqrt(2.0 / (9.0 * a)))


def ols_diagnostics(delivered: DataFrame, order_key: str = "order_id") -> DataFrame:
    """Residual skew, kurtosis, Jarque-Bera, omnibus K², Durbin-Watson (rows by ``order_key``) and condition number."""
    _, solution, resid, moments = _ols_parts(delivered, order_key)
    dw = successive_difference_sums(resid, order_key, "e")
    row = solution.select("n", "singular", "condition_number").crossJoin(moments).crossJoin(dw)
    n = F.col("n").cast("double")
    jb = n / 6.0 * (F.col("skew") ** 2 + (F.col("kurtosis") - 3.0) ** 2 / 4.0)
    k2 = _skew_z(F.col("skew"), n) ** 2 + _kurtosis_z(F.col("kurtosis"), n) ** 2
    ok = ~F.col("singular")
    out = row.select(
        F.when(ok, F.col("skew")).alias("skew"),
        F.when(ok, F.col("kurtosis")).alias("kurtosis"),
        F.when(ok, jb).alias("jarque_bera"),
        F.when(ok & (n >= 8), k2).alias("omnibus"),
        F.when(ok, F.try_divide(F.col("sum_sq_diff"), F.col("sse"))).alias("durbin_watson"),
        F.when(ok, F.col("condition_number")).alias("condition_number"),
    )
    return out.select(
        "skew",
        "kurtosis",
        "jarque_bera",
        D.chi2_sf(F.col("jarque_bera"), F.lit(2.0)).alias("jb_p_value"),
        "omnibus",
        D.chi2_sf(F.col("omnibus"), F.lit(2.0)).alias("omnibus_p_value"),
        "durbin_watson",
        "condition_number",
    )
