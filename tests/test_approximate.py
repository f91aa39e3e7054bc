"""Sketch-based jobs stay within their stated error bounds of the exact answers."""

import os

import duckdb
import pytest

from tablelens.plans import contact_audit, exam
from tablelens.sources.tables import CONTACT_NUMERIC


def positions(con, table, col, where="TRUE"):
    """Ascending sorted non-NULL values of a column (NaN as NULL)."""
    x = f"CASE WHEN isnan({col}::DOUBLE) THEN NULL ELSE {col}::DOUBLE END"
    return [r[0] for r in con.sql(f"SELECT {x} v FROM {table} WHERE {where} AND {x} IS NOT NULL ORDER BY v").fetchall()]


def within_rank(values, v, p, tol):
    """Some position of v in the sorted values lies within tol * n (at least 1) of p * n."""
    n = len(values)
    lo = next(i for i, x in enumerate(values) if x == v) + 1
    hi = n - next(i for i, x in enumerate(reversed(values)) if x == v)
    slack = max(tol * n, 1)
    return lo - slack <= p * n <= hi + slack


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in ("bank_contacts", "exam_scores"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return folder, con


def test_median_and_deciles(spark, tables):
    folder, con = tables
    med = {r.col_name: r for r in contact_audit.contact_approx_median(spark, folder).collect()}
    dec = {}
    for r in contact_audit.contact_approx_deciles(spark, folder).collect():
        dec.setdefault(r.col_name, []).append((r.p, r.approx_value))
    for col in CONTACT_NUMERIC:
        values = positions(con, "bank_contacts", col)
        assert med[col].n == len(values)
        assert within_rank(values, med[col].approx_median, 0.5, 0.01)
        qs = sorted(dec[col])
        assert [round(p, 1) for p, _ in qs] == [round(0.1 * i, 1) for i in range(1, 10)]
        assert all(within_rank(values, v, p, 0.005) for p, v in qs)
        assert all(a[1] <= b[1] for a, b in zip(qs, qs[1:]))


def test_distinct_within_five_percent(spark, tables):
    folder, _ = tables
    approx = {r.col_name: r.approx_distinct for r in contact_audit.contact_approx_distinct(spark, folder).collect()}
    exact = {r.col_name: r.n_distinct for r in contact_audit.contact_column_profile(spark, folder).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


def test_approximate_audit_agrees_with_exact(spark, tables):
    folder, con = tables
    approx = {r.col_name: r for r in contact_audit.contact_approx_numeric_audit(spark, folder).collect()}
    exact = {r.col_name: r for r in contact_audit.contact_numeric_audit(spark, folder).collect()}
    for col in CONTACT_NUMERIC:
        a, e = approx[col], exact[col]
        assert abs(a.unique_val - e.unique_val) <= 0.05 * e.unique_val
        values = positions(con, "bank_contacts", col)
        assert a.median_val is None if not values else within_rank(values, a.median_val, 0.5, 0.01)
        assert (a.min_val, a.max_val, a.outliers, a.null_values, a.stat_significant) == (
            e.min_val, e.max_val, e.outliers, e.null_values, e.stat_significant)


def test_exam_quartiles_per_education(spark, tables):
    folder, con = tables
    rows = exam.exam_approx_percentiles(spark, folder).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.parental_level_of_education, r.subject), []).append((r.p, r.approx_value))
    for (edu, subject), qs in groups.items():
        where = "parental_level_of_education IS NULL" if edu is None else \
            "parental_level_of_education = '" + edu.replace("'", "''") + "'"
        values = positions(con, "exam_scores", f"{subject}_score", where)
        qs.sort()
        assert all(within_rank(values, v, p, 0.01) for p, v in qs)
        assert all(a[1] <= b[1] for a, b in zip(qs, qs[1:]))
