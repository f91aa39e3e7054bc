"""Binned chi-square, best cuts and the outcome tree against a plain recount of the same rows."""

import math
import os

import numpy as np
import pytest

from tablelens.plans import contact_audit, contact_rows
from tablelens.sources.tables import CONTACT_NUMERIC

close = lambda a, b: math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-7)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def rows(spark, folder):
    table = contact_rows.contacts(spark, folder).select(*CONTACT_NUMERIC, "y").toPandas()
    return table[table.y.notna()]


def chi_square(counts):
    """Pearson's statistic of a table of counts without empty rows or columns."""
    expected = counts.sum(1, keepdims=True) * counts.sum(0) / counts.sum()
    return (np.square(counts - expected) / expected).sum()


def scores(values, labels):
    """Each possible cut and the chi-square of its sides by label."""
    levels, place = np.unique(values, return_inverse=True)
    classes, label = np.unique(labels, return_inverse=True)
    counts = np.zeros((len(levels), len(classes)))
    np.add.at(counts, (place, label), 1)
    left = counts.cumsum(0)
    if len(classes) < 2:
        return {}
    return {level: chi_square(np.stack([low, left[-1] - low])) for level, low in zip(levels[:-1], left)}


def test_binned_chi_square(spark, folder, rows):
    got = {r.col_name: r for r in contact_audit.contact_chi_square_binned(spark, folder).collect()}
    assert sorted(got) == sorted(CONTACT_NUMERIC)
    for name, row in got.items():
        used = rows[rows[name].notna()]
        value = used[name].to_numpy(float)
        span = value.max() - value.min()
        bins = np.minimum(np.floor(10 * (value - value.min()) / span), 9) if span else np.zeros(len(value))
        counts = np.array([[((bins == b) & (used.y == y)).sum() for y in used.y.unique()] for b in np.unique(bins)])
        assert (row.n_bins, row.df) == (len(counts), (counts.shape[0] - 1) * (counts.shape[1] - 1))
        assert close(row.chi_square, chi_square(counts)) if row.df else row.chi_square is None


def test_best_cuts(spark, folder, rows):
    got = contact_audit.contact_split_logworth(spark, folder).orderBy("rank").collect()
    assert sorted(r.col_name for r in got) == sorted(CONTACT_NUMERIC)
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    assert got == sorted(got, key=lambda r: (-r.chi_square, r.col_name))
    for row in got:
        used = rows[rows[row.col_name].notna()]
        cuts = scores(used[row.col_name].to_numpy(float), used.y)
        assert close(row.chi_square, cuts[row.cut_value]) and close(row.chi_square, max(cuts.values()))
        left = int((used[row.col_name] <= row.cut_value).sum())
        assert (row.n_left, row.n_right) == (left, len(used) - left)
        tail = math.erfc(math.sqrt(row.chi_square / 2))
        if used.y.nunique() == 2 and tail > 1e-300:
            assert close(row.logworth, -math.log10(tail))


def test_outcome_tree(spark, folder, rows):
    got = {r.node_id: r for r in contact_audit.contact_logworth_tree(spark, folder).collect()}
    reached = {1: rows[rows.y.isin(["yes", "no"]) & rows[CONTACT_NUMERIC].notna().all(axis=1)]}
    for node in sorted(got):
        row, held = got[node], reached.pop(node)
        assert (row.depth, row.n_rows, row.n_yes) == (node.bit_length() - 1, len(held), (held.y == "yes").sum())
        if row.depth == 3:
            assert row.col_name is None
            continue
        cuts = {name: scores(held[name].to_numpy(float), held.y) for name in CONTACT_NUMERIC}
        best = max((chi for of in cuts.values() for chi in of.values()), default=0)
        if row.col_name is None:
            assert close(best, 0)
            continue
        assert close(row.chi_square, cuts[row.col_name][row.cut_value]) and close(row.chi_square, best)
        low = held[row.col_name] <= row.cut_value
        reached |= {2 * node: held[low], 2 * node + 1: held[~low]}
    assert not reached
