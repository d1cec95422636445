"""Approximate nearest neighbours by multiprobe hashing with p-stable projections.

Each table projects vectors on a few random Gaussian directions and cuts every projection into
``CUTS`` intervals, which gives its buckets. A query does not only look into its own bucket: for
every bucket the chance that a near neighbour fell there follows from the distance of the query's
projections to the bucket's walls, and buckets are visited from the likeliest on. How far to go is
measured on a sample, so that the tables together find ``TARGET`` of the true neighbours; data with
clear neighbours then needs few buckets and data without any needs many. Every candidate is
ranked by its exact distance. Buckets and the queries that visit them meet in cells of bounded size.
The number of buckets grows with the table. A query whose buckets hold too few vectors visits all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import read
from ledgerflow.session import checkpoint_root

TABLES, CUTS = 3, 4
#: Vectors a bucket should hold on average.
BUCKET_ROWS = 1_000
#: Up to so many buckets their table of sizes is sent to every task; a larger one is joined.
SENT_BUCKETS = 200_000
#: Rows that the hash functions and the number of visits are fitted on.
SAMPLE, TARGET = 4_000, 0.98
CELL = 2_048


@dataclass(frozen=True)
class Tables:
    """Hash functions of all tables: directions (table, direction, dimension) and interval walls."""

    directions: np.ndarray
    walls: np.ndarray
    near: float
    reach: float

    @property
    def size(self) -> int:
        """Buckets per table."""
        return CUTS ** self.directions.shape[1]

    def buckets(self, x: np.ndarray) -> np.ndarray:
        """Each vector's bucket in each table: (vector, table)."""
        out = np.zeros((len(x), len(self.directions)), dtype=np.int64)
        for t, (a, walls) in enumerate(zip(self.directions, self.walls)):
            for j in range(len(a)):
                out[:, t] = out[:, t] * CUTS + np.searchsorted(walls[j], x @ a[j], "right")
        return out

    def chances(self, x: np.ndarray) -> np.ndarray:
        """The chance that a near neighbour lies in an interval: (vector, table, direction, interval)."""
        projected = np.einsum("nd,tmd->ntm", x, self.directions)
        below = _below((self.walls - projected[..., None]) / self.near)
        edge = np.ones((*projected.shape, 1))
        return np.diff(np.concatenate([0 * edge, below, edge], axis=-1), axis=-1)

    def visits(self, x: np.ndarray) -> list[np.ndarray]:
        """The buckets that each vector visits, those of table t counted from t times ``size``."""
        return [np.concatenate([t * self.size + _visited(c, self.reach) for t, c in enumerate(of)]) for of in self.chances(x)]


_below = np.vectorize(lambda z: 0.5 * (1 + math.erf(z / math.sqrt(2))), otypes=[float])


def _likeliest(chances: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of one table with a chance of at least ``least``, and their chances.

    They are spelt out direction by direction, without the beginnings that no rest can make likely
    enough, so the work follows what is found and not the number of buckets.
    """
    bucket, chance = np.zeros(1, np.int64), np.ones(1)
    for j, interval in enumerate(chances):
        bucket, chance = (bucket[:, None] * CUTS + np.arange(CUTS)).ravel(), (chance[:, None] * interval).ravel()
        # A little slack, as products of the same numbers in another order differ in the last digits.
        likely = chance * chances[j + 1 :].max(axis=1).prod() >= least * (1 - 1e-9)
        bucket, chance = bucket[likely], chance[likely]
    return bucket, chance


def _visited(chances: np.ndarray, reach: float) -> np.ndarray:
    """The likeliest buckets of one table, until the chance of success gathered passes ``reach``."""
    least = chances.max(axis=1).prod()
    bucket, chance = _likeliest(chances, least)
    while least and chance.sum() <= reach:
        least = least / 8 if least > 1e-12 else 0.0
        bucket, chance = _likeliest(chances, least)
    order = np.argsort(-chance, kind="stable")
    before = np.cumsum(chance[order]) - chance[order]
    return bucket[order][before <= reach]


def _gathered(chances: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """The chance of success gathered in one table before each of the given buckets is visited."""
    digits = buckets[:, None] // CUTS ** np.arange(len(chances) - 1, -1, -1) % CUTS
    own = chances[np.arange(len(chances)), digits].prod(axis=1)
    chance = np.sort(_likeliest(chances, own.min())[1])[::-1]
    return np.append(0, np.cumsum(chance))[np.searchsorted(-chance, -own * (1 + 1e-9))]


def fit(sample: np.ndarray, rows: int, k: int, seed: int = 11) -> Tables:
    """Choose hash functions for a table of ``rows`` vectors from a sample of them."""
    m = max(0, round(math.log(max(1, rows / BUCKET_ROWS), CUTS)))
    rng = np.random.default_rng(seed)
    directions = rng.standard_normal((TABLES if m else 1, m, sample.shape[1]))
    if not m:
        return Tables(directions, np.zeros((1, 0, CUTS - 1)), 1.0, 1.0)
    projected = np.einsum("nd,tmd->tmn", sample, directions)
    width = 1.35 * projected.std(axis=2, keepdims=True) + 1e-12
    shift = rng.uniform(-0.25, 0.25, (*projected.shape[:2], 1)) * width
    walls = projected.mean(axis=2, keepdims=True) + shift + width * (np.arange(1, CUTS) - CUTS / 2)
    queries = sample[:300]
    distance = np.array([np.sqrt(((sample - q) ** 2).sum(axis=1)) for q in queries])
    distance[np.arange(len(queries)), np.arange(len(queries))] = np.inf
    nearest = np.argsort(distance, axis=1, kind="stable")[:, :k]
    near = float(np.median(np.take_along_axis(distance, nearest, 1)))
    tables = Tables(directions, walls, max(near, 1e-9), 1.0)
    buckets = tables.buckets(sample)
    needed = [[_gathered(c, buckets[near, t]) for t, c in enumerate(of)] for of, near in zip(tables.chances(queries), nearest)]
    needed = np.min(needed, axis=1)
    return Tables(directions, walls, tables.near, float(np.quantile(needed, TARGET)))


def _usable(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """Keys and vectors in double precision, without those that cannot be compared."""
    finite = "id is not null and size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(v, x -> x <> 0)"
    return rows.select(rows[key].alias("id"), rows[vector].cast("array<double>").alias("v")).where(finite)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each query: (``query_id``, ``rank``, key, ``score``).

    ``score`` is the Euclidean distance, and equally near vectors rank by their key. A vector with
    the query's own key is no candidate. Vectors that are null, empty, zero or hold null or
    non-finite components take no part, nor do those without a key or of another length than most.
    Rows that repeat a key count once, with the nearest of their vectors.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = _usable(vectors, key, vector)
    of_key = rows.schema["id"].dataType.simpleString()
    shape = f"query_id {of_key}, rank int, `{key}` {of_key}, score double"
    common = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return spark.createDataFrame([], shape)
    size = common["size"]
    rows = rows.where(F.size("v") == size)
    asked = _usable(queries, key, vector).where(F.size("v") == size)
    sample = np.array([r.v for r in rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()])
    shared = spark.sparkContext.broadcast(fit(sample, common["count"], k))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = shared.value
        for batch in batches:
            buckets = tables.buckets(_matrix(batch.column(1), size)) + tables.size * np.arange(len(tables.directions))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(buckets), pa.list_(pa.int64()))], names=["id", "v", "buckets"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                visited = tables.visits(_matrix(part.column(1), size))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(visited, pa.list_(pa.int64()))], names=["id", "v", "buckets"])

    schema = f"id {of_key}, v array<double>, buckets array<bigint>"
    filed = rows.mapInArrow(place, schema).select("id", "v", F.explode("buckets").alias("bucket"))
    visits = asked.mapInArrow(probe, schema).select("id", "v", F.explode("buckets").alias("bucket"))

    def rank(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asking) and len(held):
            ids, matrix = held["id"].to_numpy(), np.stack(held["v"].to_numpy())
            repeated = len(np.unique(ids)) < len(ids)
            for query, v in zip(asking["id"], asking["v"]):
                distance = np.sqrt(((matrix - v) ** 2).sum(axis=1))
                distance[ids == query] = np.inf
                limit = np.partition(distance, k - 1)[k - 1] if len(distance) > k and not repeated else np.inf
                near = np.flatnonzero((distance <= limit) & (distance < np.inf))
                near = near[np.lexsort((ids[near], distance[near]))]
                if repeated:
                    near = near[np.sort(np.unique(ids[near], return_index=True)[1])]
                out.append(pd.DataFrame({"query_id": query, "found": ids[near[:k]], "score": distance[near[:k]]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "found": [], "score": []})

    sent = F.broadcast if shared.value.size * len(shared.value.directions) <= SENT_BUCKETS else lambda grid: grid
    parts = lambda side, name: side.groupBy("bucket").agg(F.ceil(F.count("*") / CELL).alias(name))
    deal = lambda mine, others, i, j: (
        F.pmod(F.xxhash64("id"), F.col(mine)).alias(i),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(others) - 1)).alias(j),
    )

    def search(visits: DataFrame) -> DataFrame:
        """The ``k`` nearest vectors in the buckets that each query visits."""
        # One row per bucket: how many parts its vectors and its visits are dealt into.
        grid = parts(filed, "rows").join(parts(visits, "visits"), "bucket").checkpoint()
        held = filed.join(sent(grid), "bucket").select("id", "v", "bucket", *deal("rows", "visits", "i", "j"))
        asking = visits.join(sent(grid), "bucket").select("id", "v", "bucket", *deal("visits", "rows", "j", "i"))
        cell = ("bucket", "i", "j")
        found = asking.groupBy(*cell).cogroup(held.groupBy(*cell)).applyInPandas(rank, f"query_id {of_key}, found {of_key}, score double")
        # At most k rows per query and cell come this far.
        best = found.groupBy("query_id", "found").agg(F.min("score").alias("score"))
        ordered = F.expr("row_number() over (partition by query_id order by score, found)")
        return best.select("query_id", ordered.alias("rank"), F.col("found").alias(key), "score").where(F.col("rank") <= k)

    best = search(visits)
    if shared.value.size == 1:
        return best
    best = best.checkpoint()
    done = best.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    # Every vector is in one bucket of the first table.
    everywhere = asked.join(done, "id", "left_anti").select("id", "v", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shared.value.size - 1).cast("bigint"))).alias("bucket")).checkpoint()
    if everywhere.isEmpty():
        return best
    return best.join(done, best["query_id"] == done["id"], "left_semi").unionByName(search(everywhere))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    embeddings = read(spark, root, "embeddings")
    return nearest(embeddings, embeddings.where("vec_id % 100 = 0"))
