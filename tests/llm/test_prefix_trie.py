"""The prefix trie against plain dictionaries.  All conversations are made up."""

import hashlib
import re

import numpy as np
import pytest

from tablelens.llm import prefix_trie as trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_nodes(conversations):
    """The rows that the definition asks for, node by node."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        words = lambda n: len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) if n else 0
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children),
                     sum(not any(m[:len(n)] == n and len(m) == len(n) + 1 for m in below) for n in below),
                     sum((len(members[n]) - 1) * words(n) for n in below), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("batch_turns", [1, 7, 1 << 16])
def test_nodes_equal_those_of_plain_dictionaries(spark, monkeypatch, batch_turns):
    monkeypatch.setattr(trie, "BATCH_TURNS", batch_turns)
    monkeypatch.setattr(trie, "PIECE_IDS", 3)
    random = np.random.default_rng(batch_turns)
    turns = [("user", "hello there"), ("assistant", "hi you\x1c!"), ("user", ""), ("", "two\nwords")]
    conversations = {c: [turns[t] for t in random.choice(4, random.integers(0, 6), p=[0.7, 0.1, 0.1, 0.1])] for c in range(120)}
    conversations |= {c: [turns[0]] * 9 for c in range(200, 260)}  # a large group of copies
    rows = [(c, t, role or None, text or None, "x") for c, said in conversations.items() for t, (role, text) in enumerate(said)]
    rows.append((None, 0, "user", "no conversation", "x"))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = trie.prefix_trie(table, ids)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect()), key=str) == plain_nodes(conversations)


def test_no_conversations_and_none_with_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie.prefix_trie(empty).collect() == []
    ids = spark.createDataFrame([(3,), (1,), (3,)], "conv_id long")
    assert [tuple(r)[:7] for r in trie.prefix_trie(empty, ids).collect()] == [(1, 0, None, 2, 0, 1, 0)]


def test_exit_nodes_are_found_by_handles():
    random = np.random.default_rng(5)
    index, paths = trie.ZFastTrie(), []
    for conv in range(300):
        steps = random.choice(3, random.integers(1, 40), p=[0.9, 0.05, 0.05])
        path = [bytes(steps[:n + 1].astype(np.uint8)) for n in range(len(steps))]
        index.insert(conv, path, [1] * len(path))
        paths.append(path)
    nodes = index.top_down()
    assert len(index.handles) == len(nodes) - 1
    for path in paths:
        fitting = [n for n in nodes if n.length <= len(path) and n.path[:n.length] == path[:n.length]]
        assert index.deepest_prefix(path) is max(fitting, key=lambda n: n.length)
