"""Collocations: phrases whose words occur together far more often than apart, per language.

Frequent phrases of all lengths are counted together, by dynamic itemset counting. The texts are dealt
into shards that are scanned in a cycle. Words are counted from the start; a longer phrase joins in as
soon as the phrase without its last word and the one without its first have both reached the
threshold, and it is counted for exactly one cycle, so that it sees every shard once. Counting ends
when no phrase is left in its cycle.

Tasks learn which phrases have reached the threshold from a table of fixed size, the step since which each
slot is in use. Phrases that share slots with others may be counted without need, but never missed or
counted twice: a slot is written once, so every phrase has one first step, and no phrase starts before its
parts are counted themselves, whatever their slots say. A full table only saves less.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.text import Words, byte_class, mix, read, slices, words
from ledgerflow.session import work_folder

SHARDS = 2
#: Slots of the table of first steps, one byte each. Each phrase has two.
SLOTS = 1 << 24
#: Phrases that a task collects before it combines equal ones.
BATCH = 1 << 20
#: Slots in which a task remembers the words that it has spelled.
TOLD = 1 << 20
#: Parts in which each language's best phrases are found first.
PARTS = 32

_NEVER = 255
_PIECE_ENDS = ~byte_class((0x0A, 0x0D), *((ord(c), ord(c)) for c in ".,;:!?"))
_IN_WORD = byte_class((0x20, 0x20), (0x09, 0x09)) & ~_PIECE_ENDS
_COUNTS = "length int, start int, prefix bigint, suffix bigint, n bigint"


def _key(prefix: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Key of a phrase from the keys of its two longest parts; of a word, from language and word."""
    return mix(prefix * np.uint64(0x9E3779B97F4A7C15) + suffix)


def _slots(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    return keys % np.uint64(size), (keys >> np.uint64(32)) % np.uint64(size)


def _since(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The step from which each phrase can be part of longer ones."""
    one, two = _slots(keys, len(table))
    return np.maximum(table[one], table[two])


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Words, np.ndarray]]:
    """The words of rows (language, text), in slices: languages, words and each text's language key."""
    for batch in batches:
        names = pc.dictionary_encode(batch.column(0))
        marks = np.array([int.from_bytes(hashlib.blake2b(n.encode(), digest_size=8).digest(), "little") for n in names.dictionary.to_pylist()], np.uint64)
        for at, data, bounds in slices(batch.column(1)):
            languages = batch.column(0).slice(at, len(bounds) - 1)
            yield languages, words(data, bounds, _IN_WORD), marks[names.indices.to_numpy()[at : at + len(bounds) - 1]]


def _combined(found: list[pa.Table]) -> Iterator[pa.RecordBatch]:
    groups = pa.concat_tables(found).group_by(["length", "start", "prefix", "suffix"], use_threads=False).aggregate([([], "count_all")])
    found.clear()
    yield from groups.rename_columns(["length", "start", "prefix", "suffix", "n"]).to_batches(max_chunksize=1 << 17)


def _count(shared: Broadcast, step: int, shards: int, longest: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the phrases that are in their cycle at this step."""
    table, found, held = shared.value, [], 0
    for _, got, marks in _words(batches):
        owner = got.text_of_word()
        ends = np.concatenate(([0], np.cumsum(_PIECE_ENDS[got.data])))
        joined = (owner[1:] == owner[:-1]) & (ends[got.start[1:]] == ends[got.end[:-1]])
        prefix, suffix = marks[owner], got.hashes
        at, start = np.arange(len(suffix)), np.zeros(len(suffix), np.int32)
        for length in range(1, longest + 1):
            counted = step < start + shards
            if counted.any():
                size = int(counted.sum())
                columns = [pa.array(np.full(size, length, np.int32)), pa.array(start[counted]), pa.array(prefix[counted].view(np.int64)), pa.array(suffix[counted].view(np.int64))]
                found.append(pa.Table.from_arrays(columns, names=["length", "start", "prefix", "suffix"]))
                held += size
            # Longer phrases: neighbours that have both reached the threshold by now.
            keys = _key(prefix, suffix)
            since = np.maximum(_since(table, keys), start).astype(np.int32)
            pair = np.flatnonzero((at[1:] == at[:-1] + 1) & joined[at[1:] - 1] & (np.maximum(since[1:], since[:-1]) <= step)) if len(at) > 1 else np.zeros(0, np.int64)
            prefix, suffix, at, start = keys[pair], keys[pair + 1], at[pair + 1], np.maximum(since[pair], since[pair + 1])
        if held >= BATCH:
            yield from _combined(found)
            held = 0
    if found:
        yield from _combined(found)


def _reached(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The slots of phrases (prefix, suffix), as bits of 64-bit words."""
    for batch in batches:
        slots = np.unique(np.concatenate(_slots(_key(*(c.to_numpy().view(np.uint64) for c in batch.columns)), size)))
        at, first = np.unique(slots // np.uint64(64), return_index=True)
        bits = np.bitwise_or.reduceat(np.uint64(1) << slots % np.uint64(64), first) if len(slots) else slots
        yield pa.RecordBatch.from_arrays([pa.array(at.view(np.int64)), pa.array(bits.view(np.int64))], names=["word", "bits"])


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = _key(*(batch.column(c).to_numpy().view(np.uint64) for c in ("prefix", "suffix")))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys.view(np.int64))], names=[*batch.schema.names, "key"])


def _spelled(shared: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Language and spelling of the words that have reached the threshold, some of them repeatedly."""
    # The last word told in each slot; most words of a text were told before.
    told = np.zeros(TOLD, np.uint64)
    for languages, got, marks in _words(batches):
        owner = got.text_of_word()
        keys = _key(marks[owner], got.hashes)
        at = np.flatnonzero(told[keys % np.uint64(TOLD)] != keys)
        at = at[_since(shared.value, keys[at]) < _NEVER]
        new, first = np.unique(keys[at], return_index=True)
        at = at[first]
        told[new % np.uint64(TOLD)] = new
        spelled = [got.data[got.start[i] : got.end[i]].tobytes().lower().decode() for i in at]
        yield pa.RecordBatch.from_arrays([pa.array(new.view(np.int64)), languages.take(pa.array(owner[at])).cast(pa.string()), pa.array(spelled, pa.string())], names=["key", "lang", "word"])


def frequent_phrases(docs: DataFrame, group: str = "lang", text: str = "text", least: int = 30, longest: int = 4, shards: int = SHARDS, slots: int = SLOTS) -> tuple[DataFrame, DataFrame]:
    """Every phrase of one to ``longest`` words that a language holds at least ``least`` times.

    Returns (phrases, languages). Phrases have ``key``, ``length``, ``lang``, ``phrase``, their number of
    places ``n``, the keys ``prefix`` and ``suffix`` of the phrases without the last and the first word, and for
    each cut the counts of its parts, ``lefts`` and ``rights``. Languages have the number of all words.

    A-Z are lower-cased. Phrases do not cross line ends or ``. , ; : ! ?``. A null language is ``und``, a null text
    is empty, repeated rows count again, and an empty table gives empty results. ``shards`` and ``slots`` (a
    multiple of 64) change the work, not the counts.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "phrases")
    dealt = docs.select(F.coalesce(docs[f"`{group}`"].cast("string"), F.lit("und")).alias("lang"), docs[f"`{text}`"].cast("string").alias("text"))
    dealt.withColumn("shard", F.floor(F.rand(1) * shards).cast("int")).write.partitionBy("shard").parquet(os.path.join(folder, "texts"))
    texts = spark.read.schema("lang string, text string, shard int").parquet(os.path.join(folder, "texts"))

    table = np.full(slots, _NEVER, np.uint8)
    shared = spark.sparkContext.broadcast(table)
    totals, step, newest = [], 0, 0
    while step < newest + shards:
        shard = texts.where(F.col("shard") == step % shards).select("lang", "text")
        counts = shard.mapInArrow(partial(_count, shared, step, shards, longest), _COUNTS)
        if totals:
            counts = counts.union(totals[-1].where(F.col("start") > step - shards))
        at = os.path.join(folder, f"step={step}")
        counts.groupBy("length", "start", "prefix", "suffix").agg(F.sum("n").alias("n")).write.parquet(at)
        totals.append(spark.read.schema(_COUNTS).parquet(at))
        # One row per 64 slots at most.
        bits = totals[-1].where((F.col("n") >= least) & (F.col("length") < longest)).select("prefix", "suffix").mapInArrow(partial(_reached, slots), "word bigint, bits bigint")
        filled = bits.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
        used = np.zeros(slots // 64, np.int64)
        used[filled["word"].to_numpy()] = filled["bits"].to_numpy()
        fresh = np.unpackbits(used.view(np.uint8), bitorder="little").astype(bool) & (table == _NEVER)
        step += 1
        if fresh.any():
            table[fresh], newest = step, step
            shared.destroy()
            shared = spark.sparkContext.broadcast(table)

    whole = [t.where(F.col("start") == s - shards + 1) for s, t in enumerate(totals) if s >= shards - 1]
    counted = whole[0]
    for part in whole[1:]:
        counted = counted.union(part)
    frequent = counted.where(F.col("n") >= least).mapInArrow(_with_keys, f"{_COUNTS}, key bigint").checkpoint()
    spelled = texts.select("lang", "text").mapInArrow(partial(_spelled, shared), "key bigint, lang string, word string").distinct()
    none = F.array().cast("array<bigint>")
    level = frequent.where("length = 1").join(spelled, "key").select("key", "length", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "n", "prefix", "suffix", none.alias("lefts"), none.alias("rights")).checkpoint()
    marks = level.groupBy("prefix").agg(F.first("lang").alias("lang"))
    languages = whole[0].where("length = 1").groupBy("prefix").agg(F.sum("n").alias("n")).join(marks, "prefix").select("lang", "n")
    phrases = level
    for length in range(2, longest + 1):
        head = level.select(F.col("key").alias("prefix"), "lang", F.col("phrase").alias("head"), F.col("n").alias("left"), "lefts")
        tail = level.select(F.col("key").alias("suffix"), "last", F.col("n").alias("right"), "rights")
        level = frequent.where(F.col("length") == length).join(head, "prefix").join(tail, "suffix").select(
            "key", "length", "lang", F.concat_ws(" ", "head", "last").alias("phrase"), "last", "n", "prefix", "suffix",
            F.concat("lefts", F.array("left")).alias("lefts"), F.concat(F.array("right"), "rights").alias("rights"),
        ).checkpoint()
        phrases = phrases.union(level)
    return phrases.drop("last"), languages


def collocations(docs: DataFrame, group: str = "lang", text: str = "text", least: int = 30, longest: int = 4, inside: int = 80, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of two or more words of each language, by how firmly they hold together.

    A phrase with ``a`` places is cut in two where that gives the lowest ``floor(2000000 * a / (l + r))``, with the
    places ``l`` and ``r`` of its parts. It is left out if a longer frequent phrase holds it in ``inside`` percent of
    its places or more. Ties go to more places, then to the phrase that comes first in byte order. Odd
    rows are treated as in :func:`frequent_phrases`.
    """
    phrases, languages = frequent_phrases(docs, group, text, least, longest)
    # A phrase of the next length holds it at least as often as any longer one.
    holders = phrases.where("length > 2").select(F.explode(F.array_distinct(F.array("prefix", "suffix"))).alias("key"), "n").groupBy("key").agg(F.max("n").alias("held"))
    alone = phrases.where("length > 1").join(holders, "key", "left").where(F.coalesce(F.col("held") * 100 < F.col("n") * inside, F.lit(True)))
    cut = F.expr("array_min(transform(lefts, (l, i) -> struct(cast(n as decimal(20, 0)) * 2000000 div (l + rights[i]) as score, i as at, l as l, rights[i] as r)))")
    scored = alone.withColumn("cut", cut).select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    first = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= best)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= best)
    return ranked.join(languages, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 firmest collocations of each language in the documents."""
    return collocations(read(spark, root, "documents"))
