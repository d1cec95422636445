import random

import numpy as np
import pytest

from ledgerflow.llm import near_dedup
from ledgerflow.llm.components import components


def plain(rows, shingle, similarity=0.8):
    """Components by comparing every pair of full sets."""
    sets = []
    for _, text in rows:
        w = tuple((text or "").encode().lower().split())
        sets.append({w[i : i + shingle] for i in range(max(1, len(w) - shingle + 1))} if w else set())
    parent = list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 1000 * common >= round(similarity * 1000) * (len(sets[i]) + len(sets[j]) - common):
                parent[max(find(i), find(j))] = min(find(i), find(j))
    return {rows[i][0]: (len(sets[i]), rows[find(i)][0]) for i in range(len(rows))}


def texts(seed, n):
    """Made-up texts with exact, near and chained copies and passages that many share."""
    rng = random.Random(seed)
    word = lambda: "w%d" % rng.randrange(400)
    passage = [word() for _ in range(60)]
    out = [None, "", " \n", "one", "ONE", "one two", "one two", "a b c d e", "a b c d e f"]
    while len(out) < n:
        kind = rng.random()
        if kind < 0.4:
            new = [word() for _ in range(rng.randrange(1, 150))]
        elif kind < 0.6:
            new = passage + [word() for _ in range(rng.randrange(5, 60))]
        else:
            new = (out[rng.randrange(len(out))] or "").split() or ["x"]
            for _ in range(rng.randrange(0, 6)):
                new[rng.randrange(len(new))] = word()
        out.append(" ".join(new))
    return list(enumerate(out))


@pytest.mark.parametrize("shingle,cell", [(2, 256), (5, 3)])
def test_same_components_as_all_pairs(spark, monkeypatch, shingle, cell):
    monkeypatch.setattr(near_dedup, "CELL", cell)
    rows = texts(shingle, 500)
    want = plain(rows, shingle)
    out = near_dedup.group_copies(spark.createDataFrame(rows, "doc_id int, text string").repartition(5), shingle=shingle).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in out)
    assert len({c for _, c in want.values()}) < 450


def test_repeated_and_null_keys(spark):
    rows = [(None, "a b c", 1), (None, "a b c", 2), (3, "a b c", 3), (3, "a b c", 3), (4, None, 4), (None, "", 5)]
    out = near_dedup.group_copies(spark.createDataFrame(rows, "doc_id int, text string, kept int"), shingle=2).collect()
    assert len(out) == 6
    assert [r.component_id for r in out if r.n_shingles] == [3, 3, 3, 3]
    assert sum(r.kept for r in out if r.n_shingles) == 1 and all(r.kept for r in out if not r.n_shingles)
    assert near_dedup.group_copies(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_pruning_keeps_similar_pairs():
    rng = np.random.default_rng(1)
    similar = rng.random((20000, near_dedup.HASHES)) < 0.8
    other = rng.random((20000, near_dedup.HASHES)) < 0.4
    zero = np.zeros_like(similar)
    assert near_dedup.likely(~similar, zero, 0.8).all()
    assert near_dedup.likely(~other, zero, 0.8).mean() < 0.001


def test_unrelated_long_texts_are_pruned():
    rng = np.random.default_rng(2)
    for size in (100, 1000, 20000):
        sketch = np.stack([near_dedup.short(near_dedup.signature(rng.integers(0, 1 << 63, size).astype(np.uint64))) for _ in range(60)])
        a, b = np.triu_indices(60, 1)
        assert not near_dedup.likely(sketch[a], sketch[b], 0.8).any()


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 300)]
    links = spark.createDataFrame([*chain, *star, (5, 5), (7, 200)], "a long, b long")
    got = {r.node: r.root for r in components(links).collect()}
    assert got == {i: 100 for i in range(101, 141)} | {i: 7 for i in range(200, 300)}
