"""Quality measures against plain Python, and the cascade's order and verdicts.  All texts are made up."""

import re
import time

import numpy as np

from tablelens.llm import quality_rules as quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def texts():
    random = np.random.default_rng(11)
    pieces = ["wörd", "the", "a b", "#1", "|", "x\x1cy", "世界", "end.", "\U0001f600", "five"]
    found = ["", " \n\t ", "one", "a b c d e f g h a b c d e f g h", "\n".join(["same line"] * 12)]
    for n in (5, 25, 60, 200):
        for gaps in ([" "], [" ", "\n", "\r\n", "\v "]):
            words = list(random.choice(pieces, n))
            words += words[:n // 3]
            found.append("".join(w + random.choice(gaps) for w in words))
    return found + ["long" * 500_000 + " word"]


def test_measures_and_verdicts_equal_plain_python(spark):
    rows = list(enumerate([*texts(), None, "good plain words in here " * 2 + " ".join("word%d" % n for n in range(40))]))
    table = spark.createDataFrame([(i, t, "x") for i, t in rows + rows[:3]] + [(None, "no id", "x")], "doc_id long, text string, kept string")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    found = quality.judged(table, names).collect()
    assert len(found) == len(rows) + 4
    want = {i: plain_measures(text or "") for i, text in [*rows, (None, "no id")]}
    for row in found:
        measures = tuple(row)[1:6]
        assert measures == want[row.doc_id]
        assert row.base_failed == (measures[0] < 20 or 100 * measures[4] > 30 * measures[0])
        text = quality.Text(dict(rows).get(row.doc_id, "no id"))
        assert row.kept == (not row.base_failed and not any(rule(text) for rule in quality.RULES.values()))
    assert {row.doc_id for row in found if row.kept} >= {len(rows) - 1}
    assert quality.judged(table.limit(0)).collect() == []


def test_order_is_by_rejections_per_cost_of_what_is_left():
    costs = {"cheap": 1.0, "dear": 10.0, "covered": 1.5, "idle": 1.0}
    rejected = {frozenset(): 50, frozenset({"cheap", "covered"}): 30, frozenset({"dear"}): 40, frozenset({"covered"}): 1}
    assert quality.best_order(costs, rejected) == ["cheap", "dear", "covered", "idle"]


def test_costs_are_measured_on_the_documents(spark):
    def slow(text):
        time.sleep(0.002)
        return text.n_words > 10

    table = spark.createDataFrame([(i, "w " * (i % 20)) for i in range(60)], "doc_id long, text string")
    assert quality.cascade_order(table, {"slow": slow, "fast": lambda text: text.n_words > 12})[0] == "fast"
