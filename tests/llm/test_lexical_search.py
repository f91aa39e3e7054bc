"""Ranked search against the score's definition, document by document.  All texts are made up."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tablelens.llm import lexical_search as lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranking(documents, items, k=10):
    vectors = [(doc, Counter(terms(text))) for doc, text in documents]
    vectors = [(doc, v) for doc, v in vectors if v]
    n_docs, n_terms = len(vectors), sum(v.total() for _, v in vectors)
    df = Counter(t for _, v in vectors for t in v)
    rows = []
    for item, text in items:
        scores = []
        for doc, v in vectors:
            m = 100 - 75 + (75 * v.total() * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * v[t] // (1000 * v[t] + 8 * m))
                        for t in terms(text) if t in v)
            if score > 0:
                scores.append((-score, doc is None, doc, score))
        rows += [(item, rank, doc, score) for rank, (_, _, doc, score) in enumerate(sorted(scores, key=str_free)[:k], 1)]
    return sorted(rows, key=str)


def str_free(entry):
    return entry[0], entry[1], entry[2] or 0


@pytest.mark.parametrize("limits", [(64, 1 << 21, 1 << 16), (2, 300, 12)])
def test_ranking_equals_the_definition(spark, monkeypatch, limits):
    for name, value in zip(("LEAF_DOCUMENTS", "TREE_TERMS", "ITEM_TERMS"), limits, strict=True):
        monkeypatch.setattr(lexical, name, value)
    random = np.random.default_rng(7)
    words = ["The", "the", "of", "Über", "ÜBER", "世界", "x1", "it's", "rare", *("w%d" % n for n in range(60))]
    chance = 1 / np.arange(1, len(words) + 1)
    text = lambda n: " ".join(random.choice(words, n, p=chance / chance.sum()))
    documents = [(d, text(random.integers(1, 90))) for d in range(300)]
    documents += [(d, documents[3][1]) for d in range(300, 400)]  # copies tie with each other
    documents += [(400, None), (401, ""), (402, "-- !!"), (None, documents[3][1]), (None, "rare " * 5), (403, "the " * 50_000)]
    items = [(i, text(random.integers(1, 30))) for i in range(25)] + [(25, None), (26, "unheard of"), (27, documents[3][1])]
    tables = [spark.createDataFrame([(*row, 1) for row in rows], f"{name} long, text string, n int")
              for rows, name in ((documents, "doc_id"), (items + items[:2], "item_id"))]
    found = lexical.ranked_documents(*tables)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == plain_ranking(documents, items)


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert lexical.ranked_documents(documents.limit(0), items).collect() == []
    assert lexical.ranked_documents(documents, items.limit(0)).collect() == []


def test_subtrees_that_cannot_win_are_skipped():
    random = np.random.default_rng(1)
    n = 4000
    rare = random.permutation(n) < 40
    rows = [np.array([1, 2, 3] + ([9] if r else [])) for r in rare]
    starts = np.concatenate([[0], np.cumsum([len(r) for r in rows])])
    tree = lexical.build_tree(np.arange(n), np.full(n, 100), starts, np.concatenate(rows), np.ones(starts[-1], int))
    asked = []
    tree.postings = [(Seen(where, asked), count) for where, count in tree.postings]
    assert [doc for _, doc in lexical.search(tree, np.array([9]), np.array([500]), 10)] == np.flatnonzero(rare)[:10].tolist()
    assert len(asked) <= 2


class Seen(np.ndarray):
    """Positions that note each time a part of them is read."""

    def __new__(cls, values, asked):
        seen = np.asarray(values).view(cls)
        seen.asked = asked
        return seen

    def __array_finalize__(self, other):
        self.asked = getattr(other, "asked", None)

    def __getitem__(self, key):
        if isinstance(key, slice):
            self.asked.append(key)
        return np.asarray(self)[key]
