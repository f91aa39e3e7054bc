"""Audits and tests recomputed in DuckDB, with tail probabilities from plain Python."""

import math
import os

import duckdb
import pytest

from tablelens.plans import contact_audit, contact_rows, exam

from .test_distributions import beta_i, gamma_q

CONTACT_MEASURES = ["age", "duration", "campaign", "pdays", "emp_var_rate", "previous",
                    "cons_price_idx", "cons_conf_idx", "euribor3m", "nr_employed"]


@pytest.fixture(scope="module")
def con(medium_dir):
    c = duckdb.connect()
    for t in ("bank_contacts", "exam_scores"):
        c.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(medium_dir, t + '.parquet')}')")
    return c


def close(a, b, rel=1e-7):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)


def audit_expected(con, table, col, target, missing):
    x = f"CASE WHEN isnan({col}::DOUBLE) THEN NULL ELSE {col}::DOUBLE END"
    row = con.sql(f"""
      WITH v AS (SELECT {x} AS x, {target} AS y FROM {table}),
      s AS (SELECT avg(x) m, stddev_samp(x) sd FROM v),
      cells AS (SELECT x, y, count(*) o FROM v WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL),
      r AS (SELECT x, sum(o) rr FROM cells GROUP BY x), c AS (SELECT y, sum(o) cc FROM cells GROUP BY y),
      chi AS (SELECT sum(o) n, sum(o * o / (rr * cc)) q FROM cells JOIN r USING (x) JOIN c USING (y))
      SELECT min(x), max(x), avg(x), median(x), count(DISTINCT x),
        (SELECT count(*) FROM v, s WHERE sd > 0 AND abs((x - m) / sd) > 3),
        count(*) FILTER (WHERE x IS NULL OR x {missing}),
        (SELECT greatest(n * (q - 1), 0) FROM chi),
        (SELECT (count(*) - 1) * ((SELECT count(*) FROM c) - 1) FROM r),
        (max(x) - (SELECT m FROM s)) / (SELECT sd FROM s), (min(x) - (SELECT m FROM s)) / (SELECT sd FROM s)
      FROM v""").fetchall()[0]
    mn, mx, mean, med, uniq, outl, miss, chi, dof, zmax, zmin = row
    p = gamma_q(dof / 2, chi / 2) if dof and dof > 0 else None
    return mn, mx, mean, med, uniq, outl, miss, (chi if dof else None), zmax, zmin, p


def test_contact_numeric_audit(spark, medium_dir, con):
    got = {r.col_name: r for r in contact_audit.contact_numeric_audit(spark, medium_dir).collect()}
    for col in CONTACT_MEASURES:
        want = audit_expected(con, "bank_contacts", col, "y", "<= 0" if col == "duration" else "< 0")
        r = got[col]
        values = (r.min_val, r.max_val, r.mean_val, r.median_val, r.unique_val, r.outliers, r.null_values,
                  r.chi_square_val, r.z_score_max, r.z_score_min)
        assert all(close(a, b) if isinstance(b, float) else a == b for a, b in zip(values, want[:10])), (col, values, want)
        assert close(r.p_value, want[10], rel=1e-6) or (r.p_value < 1e-12 and want[10] < 1e-12)
        label = None if want[10] is None else ("Statistically Significant" if want[10] < 0.001
                                                else "NOT Statistically Significant")
        assert r.stat_significant == label


def test_exam_numeric_audit(spark, medium_dir, con):
    got = {r.col_name: r for r in exam.exam_numeric_audit(spark, medium_dir).collect()}
    for col in ("math_score", "reading_score", "writing_score"):
        want = audit_expected(con, "exam_scores", col, "test_preparation_course", "< 0")
        r = got[col]
        assert (r.min_val, r.max_val, r.unique_val, r.outliers, r.null_values) == (
            want[0], want[1], want[4], want[5], want[6])
        assert close(r.mean_val, want[2]) and close(r.median_val, want[3]) and close(r.chi_square_val, want[7])
        assert close(r.p_value, want[10], rel=1e-6)


def anova_expected(con, table, factor, value):
    n, k, ssb, ssw = con.sql(f"""
      WITH v AS (SELECT {factor} f, {value}::DOUBLE x FROM {table} WHERE {factor} IS NOT NULL AND {value} IS NOT NULL),
      g AS (SELECT avg(x) m FROM v), l AS (SELECT f, count(*) ni, avg(x) mi FROM v GROUP BY f)
      SELECT (SELECT count(*) FROM v), (SELECT count(*) FROM l),
        (SELECT sum(ni * (mi - (SELECT m FROM g)) ^ 2) FROM l),
        (SELECT sum((x - mi) ^ 2) FROM v JOIN l USING (f))""").fetchall()[0]
    d1, d2 = k - 1, n - k
    f = (ssb / d1) / (ssw / d2)
    return n, k, f, beta_i(d2 / (d2 + d1 * f), d2 / 2, d1 / 2)


def test_anovas(spark, medium_dir, con):
    r = contact_rows.contact_duration_anova_by_poutcome(spark, medium_dir).first()
    n, k, f, p = anova_expected(con, "bank_contacts", "poutcome", "duration")
    assert (r.n, r.k) == (n, k) and close(r.f_ratio, f) and close(r.p_value, p, rel=1e-6)
    r = exam.exam_math_anova_by_education(spark, medium_dir).first()
    n, k, f, p = anova_expected(con, "exam_scores", "parental_level_of_education", "math_score")
    assert (r.n, r.k) == (n, k) and close(r.f_ratio, f) and close(r.p_value, p, rel=1e-6)


def test_t_test(spark, medium_dir, con):
    r = exam.exam_math_t_test(spark, medium_dir).first()
    n, mean, sd = con.sql("SELECT count(math_score), avg(math_score), stddev_samp(math_score) FROM exam_scores").fetchall()[0]
    t = (mean - 60) / (sd / math.sqrt(n))
    assert r.n == n and close(r.group_mean, mean) and close(r.t_observed, t)
    assert close(r.two_sided_p_value, beta_i((n - 1) / (n - 1 + t * t), (n - 1) / 2, 0.5), rel=1e-6)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_significance_report(spark, data_root, folder):
    from tablelens.sources.tables import CONTACT_INPUTS

    d = os.path.join(data_root, folder)
    got = {r.col_name: r for r in contact_audit.contact_significance_report(spark, d).collect()}
    types = dict(spark.read.parquet(os.path.join(d, "bank_contacts.parquet")).dtypes)
    c2 = duckdb.connect()
    for c in CONTACT_INPUTS:
        x = c if types[c] == "string" else f"CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END"
        n, chi, dof = c2.sql(f"""
          WITH v AS (SELECT {x} x, y FROM read_parquet('{d}/bank_contacts.parquet')),
          cells AS (SELECT x, y, count(*) o FROM v WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL),
          r AS (SELECT x, sum(o) rr FROM cells GROUP BY x), cc AS (SELECT y, sum(o) c FROM cells GROUP BY y)
          SELECT sum(o), sum(o) * (sum(o * o / (rr * c)) - 1), ((SELECT count(*) FROM r) - 1) * ((SELECT count(*) FROM cc) - 1)
          FROM cells JOIN r USING (x) JOIN cc USING (y)""").fetchall()[0]
        g = got[c]
        assert g.n_used == n and g.df == dof
        if dof == 0:
            assert g.chi_square is None and g.p_value is None and g.label is None
        else:
            assert close(g.chi_square, max(chi, 0.0), rel=1e-9)
            assert close(g.p_value, gamma_q(dof / 2, max(chi, 0.0) / 2), rel=1e-6)
