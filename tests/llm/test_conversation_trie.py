import hashlib
from collections import defaultdict

import pytest

from ledgerflow.llm import conversation_trie as CT


def brute_force(conversations):
    """Trie nodes of {conv_id: [(role, text), ...]}, by listing every beginning."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = []
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        rows.append((min(convs), len(path), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


# Made-up chat turns.
TOLD = {
    1: [("user", "hi"), ("bot", "hello"), ("user", "bye")],
    2: [("user", "hi"), ("bot", "hello")],
    10: [("user", "hi"), ("bot", "hello")],
    3: [("user", "hi"), ("bot", "héllo"), ("user", "bye"), ("bot", "bye"), ("bot", "bye")],
    4: [("", "userhi")],
    5: [("user", "")],
    -7: [("user", "x" * 200_000)],
    9: [],
}


@pytest.mark.parametrize("piece, peeled", [(1000, 16), (2, 1)])
def test_nodes_match_brute_force(spark, monkeypatch, piece, peeled):
    monkeypatch.setattr(CT, "PIECE", piece)
    monkeypatch.setattr(CT, "PEELED", peeled)
    told = TOLD | {c: [("user", "same")] for c in range(100, 130)}
    told |= {c: [("user", "on and on" * (i % c))for i in range(c)] for c in (40, 41, 75)} | {76: [("user", "on and on" * (i % 75)) for i in range(75)]}
    rows = [(c, None if i == 0 else i, r or None, t or None, "x") for c, turns in told.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody", "x")], "conv_id bigint, turn int, role string, text string, path string")
    got = CT.shared_prefixes(turns, spark.createDataFrame([(c,) for c in told] * 2, "conv_id bigint"))
    assert sorted(map(tuple, got.collect()), key=repr) == brute_force(told)


def test_no_conversations(spark):
    assert CT.shared_prefixes(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")).collect() == []
