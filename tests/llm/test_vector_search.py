import math
import os

import numpy as np
import pytest

from ledgerflow.llm import vector_search
from ledgerflow.llm.vector_search import TABLES


def exact(ids, x, query, k=10):
    q = x[ids.index(query)]
    distance = np.sqrt(((x - q) ** 2).sum(axis=1))
    order = sorted((float(d), i) for d, i in zip(distance, ids) if i != query)
    return order[:k]


def test_recall_against_brute_force(spark, data_root):
    rows = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    held = rows.where("embedding is not null").select("vec_id", "embedding").collect()
    ids, x = [r.vec_id for r in held], np.array([r.embedding for r in held], dtype=float)
    found = {}
    for r in vector_search.embedding_neighbours(spark, os.path.join(data_root, "sf0.1")).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.score, r.vec_id)
    assert set(found) == {i for i in ids if i % 100 == 0}
    hits = 0
    for query, got in found.items():
        want = exact(ids, x, query)
        assert sorted(got) == list(range(1, 11)) and [got[r] for r in sorted(got)] == sorted(got.values())
        hits += len({i for _, i in want} & {i for _, i in got.values()})
    assert hits >= 0.93 * 10 * len(found)


@pytest.mark.parametrize("cell", [2048, 50])
def test_clear_neighbours_need_few_buckets(spark, monkeypatch, cell):
    monkeypatch.setattr(vector_search, "CELL", cell)
    monkeypatch.setattr(vector_search, "BUCKET_ROWS", 10)
    rng = np.random.default_rng(3)
    x = np.repeat(rng.standard_normal((200, 8)), 15, axis=0) + 0.01 * rng.standard_normal((3000, 8))
    tables = vector_search.fit(x[rng.permutation(3000)], 3000, 5)
    assert np.mean([len(v) for v in tables.visits(x[:100])]) < 0.2 * TABLES * tables.size
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = vector_search.nearest(rows, rows.where("vec_id % 50 = 0"), k=5).collect()
    want = {(q, i) for q in range(0, 3000, 50) for _, i in exact(list(range(3000)), x, q, 5)}
    assert len(want & {(r.query_id, r.vec_id) for r in got}) >= 0.95 * len(want)


def test_odd_vectors_and_ties(spark):
    one = [1.0, 0.0]
    rows = [(100, one), (3, one), (2, one), (2, [9.0, 0.0]), (1, [2.0, 0.0]), (4, None), (5, []), (6, [0.0, 0.0]), (7, [math.nan, 1.0]), (8, [math.inf, 1.0]), (9, [None, 1.0]), (10, [1.0]), (None, one)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", vector_search.F.lit("x"))
    got = vector_search.nearest(table, table.where("vec_id = 100")).collect()
    assert sorted(tuple(r) for r in got) == [(100, 1, 2, 0.0), (100, 2, 3, 0.0), (100, 3, 1, 1.0)]
    assert vector_search.nearest(table.limit(0), table).count() == 0


def test_queries_with_few_vectors_near_them_get_all_results(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BUCKET_ROWS", 20)
    rng = np.random.default_rng(4)
    x = 0.01 * rng.standard_normal((2000, 4))
    x[100:103] += 50
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + [(101, x[101].tolist())] * 12, "vec_id long, embedding array<double>")
    got = vector_search.nearest(rows, rows.where("vec_id in (100, 200)")).where("query_id = 100").orderBy("rank").collect()
    assert [r.vec_id for r in got] == [i for _, i in exact(list(range(2000)), x, 100)]


def test_visits_follow_the_order_of_success():
    rng = np.random.default_rng(5)
    chances = rng.dirichlet(np.ones(vector_search.CUTS), size=4)
    every = np.array([math.prod(chances[j, b // vector_search.CUTS ** (3 - j) % vector_search.CUTS] for j in range(4)) for b in range(vector_search.CUTS**4)])
    order = np.argsort(-every)
    before = np.cumsum(every[order]) - every[order]
    assert vector_search._visited(chances, 0.7).tolist() == order[before <= 0.7].tolist()
    assert len(vector_search._visited(chances, 1.0)) == len(every)
    assert np.allclose(vector_search._gathered(chances, order[[0, 5, 77]]), before[[0, 5, 77]])
