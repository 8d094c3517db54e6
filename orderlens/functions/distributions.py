"""Tail probabilities and quantiles of test distributions, as Spark columns.

The special functions come from Apache Commons Math, which ships with Spark,
called through Spark's ``reflect``.  They run on the one-row frames that hold a
test's sufficient statistics, so the cost is a handful of calls per query.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"
_ERF = "org.apache.commons.math3.special.Erf"


def _d(c: Column | float) -> Column:
    return (c if isinstance(c, Column) else F.lit(float(c))).cast("double")


def _call(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *args).cast("double")


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b); null if any argument is null."""
    x, a, b = _d(x), _d(a), _d(b)
    return F.when(x.isNotNull() & a.isNotNull() & b.isNotNull(), _call(_BETA, "regularizedBeta", x, a, b))


def regularized_gamma_q(a: Column, x: Column) -> Column:
    """Upper regularised incomplete gamma Q(a, x); null if any argument is null."""
    a, x = _d(a), _d(x)
    return F.when(a.isNotNull() & x.isNotNull(), _call(_GAMMA, "regularizedGammaQ", a, x))


def log_gamma(x: Column) -> Column:
    x = _d(x)
    return F.when(x.isNotNull(), _call(_GAMMA, "logGamma", x))


def student_t_sf(t: Column, df: Column) -> Column:
    """P(T_df >= t), the upper tail of Student's t."""
    t, df = _d(t), _d(df)
    half_tail = regularized_beta(df / (df + t * t), df / 2.0, F.lit(0.5)) / 2.0
    return F.when(t >= 0, half_tail).otherwise(1.0 - half_tail)


def student_t_two_sided(t: Column, df: Column) -> Column:
    """P(|T_df| >= |t|)."""
    t, df = _d(t), _d(df)
    return regularized_beta(df / (df + t * t), df / 2.0, F.lit(0.5))


def f_sf(f: Column, d1: Column, d2: Column) -> Column:
    """P(F_{d1,d2} >= f), the upper tail of Fisher's F."""
    f, d1, d2 = _d(f), _d(d1), _d(d2)
    return F.when(f <= 0, F.lit(1.0)).otherwise(regularized_beta(d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0))


def chi2_sf(x: Column, k: Column) -> Column:
    """P(chi2_k >= x)."""
    x, k = _d(x), _d(k)
    return F.when(x <= 0, F.lit(1.0)).otherwise(regularized_gamma_q(k / 2.0, x / 2.0))


def normal_quantile(p: float) -> Column:
    """Standard normal quantile via the inverse error function."""
    return F.lit(math.sqrt(2.0)) * _call(_ERF, "erfInv", F.lit(2.0 * p - 1.0))


def _student_t_pdf(t: Column, df: Column) -> Column:
    log_norm = log_gamma((df + 1.0) / 2.0) - log_gamma(df / 2.0) - 0.5 * F.log(df * math.pi)
    return F.exp(log_norm - (df + 1.0) / 2.0 * F.log1p(t * t / df))


def with_student_t_quantile(frame: DataFrame, p: float, dof: str, out: str, newton_steps: int = 3) -> DataFrame:
    """Add column ``out``: the p-quantile (p > 0.5) of Student's t with ``dof`` degrees of freedom.

    Starts from the Cornish-Fisher expansion around the normal quantile, then
    refines with Newton steps on the exact CDF.  Each step is its own
    projection over the previous estimate, so the expression stays small.
    """
    df = _d(F.col(dof))
    z = normal_quantile(p)
    z3, z5, z7, z9 = z**3, z**5, z**7, z**9
    start = (
        z
        + (z3 + z) / (4.0 * df)
        + (5.0 * z5 + 16.0 * z3 + 3.0 * z) / (96.0 * df**2)
        + (3.0 * z7 + 19.0 * z5 + 17.0 * z3 - 15.0 * z) / (384.0 * df**3)
        + (79.0 * z9 + 776.0 * z7 + 1482.0 * z5 - 1920.0 * z3 - 945.0 * z) / (92160.0 * df**4)
    )
    frame = frame.withColumn(out, F.when(df > 0, start))
    for _ in range(newton_steps):
        t = F.col(out)
        cdf = 1.0 - student_t_sf(t, df)
        frame = frame.withColumn(out, t - (cdf - p) / _student_t_pdf(t, df))
    return frame
