"""Upper-tail probabilities of the t, F and chi-square distributions as Spark columns.

Spark SQL has no incomplete beta or gamma function, but every Spark distribution
ships Apache Commons Math.  ``try_reflect`` calls its static methods inside the JVM,
so p-values are computed next to the data with no Python UDF:

* chi-square with k degrees of freedom: Q(k/2, x/2), the regularised upper gamma
* F(d1, d2): I(d2 / (d2 + d1 f); d2/2, d1/2), the regularised incomplete beta
* Student's t, two-sided, with v degrees of freedom: I(v / (v + t^2); v/2, 1/2)
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_GAMMA = "org.apache.commons.math3.special.Gamma"
_BETA = "org.apache.commons.math3.special.Beta"


def _reflect_double(cls: str, method: str, *args: Column) -> Column:
    raw = F.try_reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")
    return F.when(F.isnan(raw), F.lit(None).cast("double")).otherwise(raw)


def _valid(*conds: Column) -> Column:
    ok = F.lit(True)
    for c in conds:
        ok = ok & F.coalesce(c, F.lit(False))
    return ok


def chi2_upper_tail(stat: Column, df: Column) -> Column:
    """P(X > stat) for X ~ chi-square(df); NULL when df < 1 or stat is NULL."""
    p = _reflect_double(_GAMMA, "regularizedGammaQ", df / 2.0, F.greatest(stat, F.lit(0.0)) / 2.0)
    return F.when(_valid(df >= 1, stat.isNotNull()), p)


def f_upper_tail(f: Column, d1: Column, d2: Column) -> Column:
    """P(X > f) for X ~ F(d1, d2); NULL when a degree of freedom is below 1."""
    x = d2 / (d2 + d1 * f)
    p = _reflect_double(_BETA, "regularizedBeta", x, d2 / 2.0, d1 / 2.0)
    return F.when(_valid(d1 >= 1, d2 >= 1, f.isNotNull()), p)


def t_two_sided(t: Column, nu: Column) -> Column:
    """P(|T| > |t|) for T ~ Student's t(nu)."""
    x = nu / (nu + t * t)
    p = _reflect_double(_BETA, "regularizedBeta", x, nu / 2.0, F.lit(0.5))
    return F.when(_valid(nu >= 1, t.isNotNull()), p)


def log_gamma(x: Column) -> Column:
    return _reflect_double(_GAMMA, "logGamma", x)


def chi2_logworth(stat: Column, df: Column) -> Column:
    """-log10 of the chi-square upper tail, accurate where the p-value underflows.

    For large statistics the tail is taken from the asymptotic expansion
    ln Q(a, z) = (a-1) ln z - z - ln Gamma(a) + ln(1 + (a-1)/z + (a-1)(a-2)/z^2 + ...).
    """
    a = df / 2.0
    z = stat / 2.0
    p = chi2_upper_tail(stat, df)
    series = (F.lit(1.0) + (a - 1) / z + (a - 1) * (a - 2) / (z * z)
              + (a - 1) * (a - 2) * (a - 3) / (z * z * z))
    ln_q = (a - 1) * F.log(z) - z - log_gamma(a) + F.log(series)
    asymptotic = -ln_q / math.log(10.0)
    return (F.when(p.isNull(), F.lit(None).cast("double"))
            .when(p > 1e-250, -F.log10(p))
            .otherwise(asymptotic))
