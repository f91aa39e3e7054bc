"""Contact checks against plain recalculation of the same tables."""

import math
import os
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelens.plans import contact_audit, contact_checks, contact_rows
from tablelens.sources.tables import CATEGORY_VALUES, CONTACT_INPUTS, CONTACT_NUMERIC

from .helpers import assert_same_rows

OUTER_SPACE = " \t\n\v\f\r\x1c\x1d\x1e\x1f\x85\xa0      　"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def current(spark, folder):
    return [r.asDict() for r in contact_rows.current_contacts(contact_rows.contacts(spark, folder)).collect()]


def standard(row):
    out = dict(row)
    for c, legal in CATEGORY_VALUES.items():
        value = (row[c] or "").strip(OUTER_SPACE).lower()
        out[c] = value if value in legal else None
    return out


def number(x):
    return None if x is None or isinstance(x, float) and math.isnan(x) else x


def tail(chi):
    return None if chi is None else math.erfc(math.sqrt(chi / 2))


def label(p):
    return None if p is None else "Statistically Significant" if p < 0.001 else "NOT Statistically Significant"


def test_standardised_categories(spark, folder):
    raw = [r.asDict() for r in contact_rows.contacts(spark, folder).collect()]
    found = contact_checks.contact_category_standardise(spark, folder)
    assert_same_rows(found.collect(), [tuple(standard(r).values()) for r in raw])
    again = contact_checks.prepare.standardised(found, CATEGORY_VALUES)
    assert again.exceptAll(found).count() == 0


def test_segments(spark, folder, current):
    rows = [r for r in map(standard, current) if r["y"]]
    n_all, yes_all, n, yes = len(rows), sum(r["y"] == "yes" for r in rows), Counter(), Counter()
    for r in rows:
        for size in (1, 2, 3):
            for used in combinations(contact_checks.SEGMENT_COLUMNS, size):
                if all(r[c] is not None for c in used):
                    key = tuple(r[c] if c in used else None for c in contact_checks.SEGMENT_COLUMNS)
                    n[key] += 1
                    yes[key] += r["y"] == "yes"
    want = []
    for key, count in n.items():
        below = count * (n_all - count) * yes_all * (n_all - yes_all)
        chi = n_all * (yes[key] * n_all - count * yes_all) ** 2 / below if below else None
        want.append((*key, count, yes[key], yes[key] / count, chi, tail(chi), label(tail(chi))))
    assert_same_rows(contact_checks.client_segment_search(spark, folder).collect(), want, rel=1e-7)


def test_agents(spark, folder, current):
    agents = {(r.contact_id, r.agent_id) for r in spark.read.parquet(f"{folder}/contact_agents.parquet").collect() if r.agent_id is not None}
    contacts = {r["contact_id"]: r for r in current if r["y"] in ("yes", "no")}
    agents = {(c, a) for c, a in agents if c in contacts}
    month = lambda c: (contacts[c]["contact_ts"].year, contacts[c]["contact_ts"].month)
    months = defaultdict(list)
    for c in {c for c, _ in agents}:
        months[month(c)].append(contacts[c]["y"] == "yes")
    want = []
    for agent in {a for _, a in agents}:
        own = [c for c, a in agents if a == agent]
        won, expected, variance = sum(contacts[c]["y"] == "yes" for c in own), 0.0, 0.0
        for m, held in Counter(map(month, own)).items():
            n, yes = len(months[m]), sum(months[m])
            expected += held * yes / n
            variance += held * (n - held) * yes * (n - yes) / (n * n * (n - 1)) if n > 1 else 0
        chi = (won - expected) ** 2 / variance if variance else None
        want.append((agent, len(own), won, expected, chi, tail(chi), label(tail(chi))))
    assert_same_rows(contact_checks.agent_outcome_comparison(spark, folder).collect(), want, rel=1e-7)


def test_dictionary_rules(spark, folder, current):
    rows = list(map(standard, current))
    day, month = (lambda r: r["contact_ts"].date()), (lambda r: (r["contact_ts"].year, r["contact_ts"].month))
    periods = {"euribor3m": day, "emp_var_rate": month, "cons_price_idx": month, "cons_conf_idx": month, "nr_employed": month}
    counts = defaultdict(Counter)
    for r in rows:
        for c, period in periods.items():
            if number(r[c]) is not None:
                counts[c, period(r)][r[c]] += 1
    usual = {key: min(c, key=lambda v: (-c[v], v)) for key, c in counts.items()}
    want = []
    for r in rows:
        history = [r["previous"], r["pdays"], r["poutcome"]]
        signs = {r["previous"] == 0, r["pdays"] == 999, r["poutcome"] == "nonexistent"}
        names = {"month": r["contact_ts"].strftime("%b").lower(), "day_of_week": r["contact_ts"].strftime("%a").lower()}
        broken = {"duration": r["duration"] == 0 and r["y"] == "yes", "campaign": r["campaign"] is not None and r["campaign"] < 1,
                  "history": None not in history and len(signs) == 2,
                  **{c: r[c] is not None and r[c] != name for c, name in names.items()},
                  **{c: number(r[c]) is not None and r[c] != usual[c, period(r)] for c, period in periods.items()}}
        want += [(r["contact_id"], rule) for rule, breaks in broken.items() if breaks]
    assert_same_rows(contact_checks.contact_dictionary_check(spark, folder).collect(), want)


def test_drift_of_inputs(spark, folder, current):
    want = []
    for c in CONTACT_INPUTS:
        sides = [[number(r[c]) for r in current if (r["y"] is None) == pending and number(r[c]) is not None] for pending in (False, True)]
        distance = None
        if all(sides) and c in CONTACT_NUMERIC:
            values = np.unique(np.concatenate(sides))
            shares = [np.searchsorted(np.sort(side), values, side="right") / len(side) for side in sides]
            distance = float(np.abs(shares[0] - shares[1]).max())
        elif all(sides):
            first, second = map(Counter, sides)
            distance = sum(abs(first[v] / len(sides[0]) - second[v] / len(sides[1])) for v in first | second) / 2
        want.append((c, len(sides[0]), len(sides[1]), distance))
    assert_same_rows(contact_audit.contact_input_drift(spark, folder).collect(), want)


def test_audit_of_a_month_equals_the_audit_of_its_rows(spark, folder):
    found = contact_audit.contact_numeric_audit_by_month(spark, folder)
    raw = contact_rows.contacts(spark, folder).withColumn("m", F.trunc(contact_audit.utc_day("contact_ts"), "month"))
    months = [r.m for r in raw.select("m").distinct().orderBy("m").collect()]
    assert found.count() == 10 * len(months)
    for month in (months[0], months[-1]):
        own = contact_audit.audit.numeric_audit(raw.where(F.col("m") == F.lit(month)), CONTACT_NUMERIC, "y",
                                                contact_audit.CONTACT_MISSING_RULES)
        assert_same_rows(found.where(F.col("contact_month") == F.lit(month)).drop("contact_month").collect(), own.collect())
