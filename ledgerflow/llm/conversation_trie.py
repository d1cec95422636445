"""Prefix trie of conversations: what they share from their first turn on, and what sharing saves.

The trie is built from its deepest level up. At each depth the conversations that end there join the
nodes that survive from below; nodes with the same path merge, hand on their sums, lose their last
turn and are grouped again one level higher. A path is a list of turn fingerprints, so texts are read
once. Every level is one aggregation that tasks combine before the shuffle: a first turn that a
third of all conversations share costs one row per task. Where a long conversation goes on alone, its
remaining turns are stripped at once. So there are about as many rounds as conversations share turns, and
each leaves a written table behind that the next one reads.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.ordered import CHUNK, add_chunks
from ledgerflow.session import work_folder

#: How many conversation ids are joined into one piece of text before pieces are hashed in order.
PIECE = 1000
#: Turns that are always peeled one by one; the lone ends of longer conversations are not.
PEELED = 16

PATH = "array<struct<print: binary, size: int>>"

_NODES = "node binary, parent_conv_id bigint, depth bigint, conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"

NOTHING = hashlib.sha256().hexdigest()


def _node(path: Column) -> Column:
    """A 128-bit id of a path."""
    return F.unhex(F.md5(F.array_join(F.transform(path, lambda turn: F.hex(turn["print"])), "")))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, ``path``): fingerprint and length of every turn, in order."""
    role, text = (F.coalesce(turns[c].cast("string"), F.lit("")) for c in ("role", "text"))
    mark = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    told = turns.where("conv_id is not null").select("conv_id", F.struct("turn", mark.alias("print"), F.length(text).alias("size")).alias("told"))
    paths = told.groupBy("conv_id").agg(F.transform(F.sort_array(F.collect_list("told")), lambda t: F.struct(t["print"].alias("print"), t["size"].alias("size"))).alias("path"))
    if conversations is None:
        return paths
    silent = conversations.select("conv_id").where("conv_id is not null").distinct().join(paths, "conv_id", "left_anti")
    return paths.unionByName(silent.withColumn("path", F.array().cast(PATH)))


def _lone_ends(ended: DataFrame, deepest: int) -> DataFrame:
    """(end, ``cut``) of paths that no other path follows beyond a depth of ``cut`` turns.

    Only depths of ``PEELED`` turns and its doubles are looked at.
    """
    found, depth = ended.limit(0).select(_node(F.col("path")).alias("end"), F.lit(0).alias("cut")), PEELED
    while depth < deepest:
        passing = ended.where(F.col("depth") >= depth).groupBy(_node(F.slice("path", 1, depth))).agg(F.min(_node(F.col("path"))).alias("end"), F.count(F.lit(1)).alias("paths"))
        found = found.union(passing.where("paths = 1").select("end", F.lit(depth)))
        depth *= 2
    return found.groupBy("end").agg(F.min("cut").alias("cut"))


def trie_nodes(paths: DataFrame) -> DataFrame:
    """One row per node: its ``depth``, the sums of its subtree and, if any conversation can end there, its id ``node``.

    ``conv_id`` is the smallest conversation that starts with the node's turns, ``parent_conv_id`` that of
    its parent, and ``n_convs`` their number; ``n_leaves`` counts the subtree's childless nodes and ``saved_tokens`` the
    characters that storing every shared turn once saves in it.
    """
    spark = paths.sparkSession
    folder = work_folder(spark, "conversation_trie")
    ends, levels = os.path.join(folder, "ends"), os.path.join(folder, "levels")
    ended = paths.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).withColumn("depth", F.size("path")).checkpoint()
    deepest = ended.agg(F.max("depth")).first()[0]
    if deepest is None:
        return spark.createDataFrame([], _NODES)

    # The end of a path that no other one follows is a chain: its nodes are written down at once.
    marked = ended.withColumn("end", _node(F.col("path"))).join(_lone_ends(ended, deepest), "end", "left").withColumn("cut", F.coalesce("cut", "depth"))
    turn = marked.where("cut < depth").select("end", "conv_id", "n_convs", F.col("depth").alias("last"), "cut", F.posexplode("path").alias("at", "turn")).where("at >= cut")
    saved = F.sum((F.col("n_convs") - 1) * F.col("turn.size")).over(Window.partitionBy("end").orderBy(F.desc("at")))
    is_end = F.col("at") + 1 == F.col("last")
    chains = turn.select(
        F.when(is_end, F.col("end")).alias("node"), F.col("conv_id").alias("parent_conv_id"), (F.col("at") + 1).alias("depth"), "conv_id", "n_convs",
        F.when(is_end, 0).otherwise(1).alias("n_children"), F.lit(1).alias("n_leaves"), saved.alias("saved_tokens"),
    )

    below_cut = F.aggregate(F.expr("slice(path, cut + 1, depth)"), F.lit(0).cast("bigint"), lambda total, turn: total + turn["size"])
    chained = F.when(F.col("cut") < F.col("depth"), 1).otherwise(0).cast("bigint")
    stumps = marked.select(F.expr("slice(path, 1, cut)").alias("path"), "conv_id", "n_convs", chained.alias("n_children"), chained.alias("n_leaves"), ((F.col("n_convs") - 1) * below_cut).alias("saved_tokens"), F.col("cut").alias("depth"))
    stumps.write.partitionBy("depth").parquet(ends)
    stumps = spark.read.schema(stumps.schema).parquet(ends)

    below = None
    for depth in range(stumps.agg(F.max("depth")).first()[0], -1, -1):
        rows = stumps.where(F.col("depth") == depth).drop("depth")
        if below is not None:
            rows = rows.union(below.select(F.slice("path", 1, depth), "conv_id", "n_convs", F.lit(1).cast("bigint"), "n_leaves", "saved_tokens"))
        merged = rows.groupBy("path").agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
        shared = (F.col("n_convs") - 1) * (F.element_at("path", -1)["size"] if depth else F.lit(0))
        level = merged.withColumns({
            "n_leaves": F.greatest("n_leaves", F.lit(1)),
            "saved_tokens": F.col("saved_tokens") + shared,
            "node": _node(F.col("path")),
            "parent": _node(F.slice("path", 1, depth - 1)) if depth else F.lit(None).cast("binary"),
        })
        at = os.path.join(levels, f"depth={depth}")
        level.write.parquet(at)
        below = spark.read.schema(level.schema).parquet(at)
    peeled = spark.read.schema(f"{_NODES}, parent binary").parquet(levels).drop("parent_conv_id")
    above = peeled.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return peeled.join(above, "parent", "left").drop("parent").unionByName(chains)


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces, which follow one another in order; one piece is held at a time."""
    node, state = None, None
    for batch in batches:
        done = []
        for at, piece in zip(batch.column(0).to_pylist(), batch.column(1)):
            if at != node:
                done.append((node, state))
                node, state = at, hashlib.sha256()
            else:
                state.update(b",")
            state.update(piece.as_py().encode())
        done = [(n, s.hexdigest()) for n, s in done if s]
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], names=["node", "ends_sha256"])
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], names=["node", "ends_sha256"])


def ending_conversations(paths: DataFrame) -> DataFrame:
    """(node, ``ends_sha256``): hash of the ascending, comma-joined ids of the conversations that end there.

    Ids are sorted and joined in chunks of the whole order, so a node where very many end is not
    sorted in one task.
    """
    ordered = add_chunks(paths.select(_node(F.col("path")).alias("node"), "conv_id"), ["node", "conv_id"])
    place = F.row_number().over(Window.partitionBy(CHUNK).orderBy("node", "conv_id"))
    pieces = ordered.withColumn("piece", F.floor(place / PIECE)).groupBy("node", CHUNK, "piece").agg(F.sort_array(F.collect_list("conv_id")).cast("array<string>").alias("ids"))
    joined = pieces.select("node", F.array_join("ids", ",").alias("ids"), CHUNK, "piece").repartition("node").sortWithinPartitions("node", CHUNK, "piece")
    return joined.mapInArrow(_hash_pieces, "node binary, ends_sha256 string")


def shared_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by number, null first, and equal numbers in a fixed order. A null role or text
    is empty, rows without a conversation id are left out, and repeated rows are turns of their own.
    ``conversations`` may name conversations without turns, which end at the root. Without any
    conversation there is no node. Other columns are ignored.
    """
    paths = conversation_paths(turns, conversations).checkpoint()
    return trie_nodes(paths).join(ending_conversations(paths), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256")
    )
