"""Tail probabilities computed in the JVM against independent Python implementations."""

import math

import pytest
from pyspark.sql import functions as F

from tablelens.functions.distributions import chi2_logworth, chi2_upper_tail, f_upper_tail, t_two_sided


def gamma_q(a, x):
    """Regularised upper incomplete gamma by series (x < a + 1) or continued fraction."""
    if x < a + 1:
        term = total = 1.0 / a
        n = a
        for _ in range(100000):
            n += 1
            term *= x / n
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return 1.0 - total * math.exp(-x + a * math.log(x) - math.lgamma(a))
    return math.exp(log_gamma_q_cf(a, x))


def log_gamma_q_cf(a, x):
    """ln Q(a, x) from Lentz's continued fraction, safe for very small tails."""
    tiny = 1e-300
    b = x + 1 - a
    c = 1 / tiny
    d = 1 / b
    h = d
    for i in range(1, 100000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-15:
            break
    return -x + a * math.log(x) - math.lgamma(a) + math.log(h)


def beta_i(x, a, b):
    """Regularised incomplete beta by the continued fraction of Numerical Recipes."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    if x > (a + 1) / (a + b + 2):
        return 1.0 - beta_i(1 - x, b, a)
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(1 - x)) / a
    tiny = 1e-300
    c, d = 1.0, 1 - (a + b) * x / (a + 1)
    d = 1 / (tiny if abs(d) < tiny else d)
    h = d
    for m in range(1, 10000):
        for num in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)),
                    -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d = 1 + num * d
            d = 1 / (tiny if abs(d) < tiny else d)
            c = 1 + num / c
            c = tiny if abs(c) < tiny else c
            h *= d * c
        if abs(d * c - 1) < 1e-15:
            break
    return front * h


CASES = [(0.5, 1.0), (5.6, 3.0), (80.5, 83.0), (3.84, 1.0), (120.0, 30.0), (25.0, 2.0)]


@pytest.mark.parametrize("stat,df", CASES)
def test_chi_square_tail(spark, stat, df):
    got = spark.range(1).select(chi2_upper_tail(F.lit(stat), F.lit(df)).alias("p")).first().p
    assert math.isclose(got, gamma_q(df / 2, stat / 2), rel_tol=1e-9, abs_tol=1e-15)


@pytest.mark.parametrize("f,d1,d2", [(8.0, 1.0, 2.0), (8.333333, 1.0, 1.0), (2.5, 4.0, 40.0), (1.1, 9.0, 3990.0)])
def test_f_tail(spark, f, d1, d2):
    got = spark.range(1).select(f_upper_tail(F.lit(f), F.lit(d1), F.lit(d2)).alias("p")).first().p
    assert math.isclose(got, beta_i(d2 / (d2 + d1 * f), d2 / 2, d1 / 2), rel_tol=1e-8)


@pytest.mark.parametrize("t,nu", [(0.811503, 6.0), (-2.5, 10.0), (1.96, 1000.0)])
def test_t_two_sided(spark, t, nu):
    got = spark.range(1).select(t_two_sided(F.lit(t), F.lit(nu)).alias("p")).first().p
    assert math.isclose(got, beta_i(nu / (nu + t * t), nu / 2, 0.5), rel_tol=1e-8)


@pytest.mark.parametrize("stat,df", [(12.0, 1.0), (900.0, 1.0), (2500.0, 1.0), (4000.0, 2.0)])
def test_logworth_stays_accurate_when_p_underflows(spark, stat, df):
    got = spark.range(1).select(chi2_logworth(F.lit(stat), F.lit(df)).alias("lw")).first().lw
    want = -log_gamma_q_cf(df / 2, stat / 2) / math.log(10)
    assert math.isclose(got, want, rel_tol=1e-6)


def test_no_degrees_of_freedom_gives_null(spark):
    row = spark.range(1).select(chi2_upper_tail(F.lit(3.0), F.lit(0.0)).alias("p")).first()
    assert row.p is None
