"""Benchmark items inside longer texts, by size-partitioned MinHash containment search.

A short item is a tiny part of a long text, so comparing whole texts by MinHash would miss it.
Two steps make the sets alike in size. A filter of fixed size holds the items' word shingles; only
the stretches of a text that pass it are looked at. Items are partitioned by size, and each
stretch is cut, once per size class, into overlapping windows of twice the largest item of the
class: an occurrence lies whole in one window and makes up a good part of it. Window and item then
share one of ``HASHES`` minimum hashes almost surely, which an equi-join finds, and the exact share of
the item's shingles in the window decides. Items of fewer words than a shingle are looked up as whole runs of
words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import ALPHANUMERIC, mix, read, shingles, slices, words

#: With a window at most four times an item's size, all of these differ once in 700,000 times.
HASHES = 64
#: Bits of the shingle filter. It is this large whatever the number of items.
FILTER_BITS = 1 << 24

_SALTS = mix(np.arange(1, HASHES + 1, dtype=np.uint64))[:, None]


def _least(hashes: np.ndarray) -> np.ndarray:
    """The minimum hash of a set under each order, told apart by the order's number."""
    least = np.full((HASHES, 1), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 1024):
        least = np.minimum(least, ((hashes[at : at + 1024] ^ _SALTS) * np.uint64(0x9E3779B97F4A7C15)).min(axis=1, keepdims=True))
    return mix(least ^ _SALTS)[:, 0].view(np.int64)


def _places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return hashes % np.uint64(FILTER_BITS), (hashes >> np.uint64(32)) % np.uint64(FILTER_BITS)


def size_class(size: int) -> int:
    """The power of two that a set of this size fills by more than half."""
    return max(0, int(size) - 1).bit_length()


def _item_sets(items: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    rows = items.select(items[text].cast("string").alias("text"), items[key].alias("item"))
    of_item = rows.schema["item"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, bounds in slices(batch.column(0)):
                found = words(data, bounds, ALPHANUMERIC)
                runs = {k: shingles(found, k) for k in range(1, shingle + 1)}
                lengths = np.minimum(np.diff(found.first), shingle).tolist()
                sets = [np.unique(runs[k][0][runs[k][1][i] : runs[k][1][i + 1]]) if k else np.zeros(0, np.uint64) for i, k in enumerate(lengths)]
                short = [0 < k < shingle for k in lengths]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(1).slice(at, len(sets)),
                        pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                        pa.array([-k if brief else size_class(len(s)) for s, k, brief in zip(sets, lengths, short)], pa.int32()),
                        pa.array([s.view(np.int64) if brief else _least(s) for s, brief in zip(sets, short)], pa.list_(pa.int64())),
                    ],
                    names=["item", "item_set", "class", "keys"],
                )

    return rows.mapInArrow(run, f"item {of_item}, item_set array<bigint>, class int, keys array<bigint>").where("size(item_set) > 0")


def find_items(texts: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text", shingle: int = 5, containment: float = 0.8) -> DataFrame:
    """Which items each text contains: (key, item key, ``containment``), one row per pair.

    Words are runs of ASCII letters and digits and of non-ASCII characters, A-Z lower-cased. An
    item is found where a text holds at least the given share of its distinct shingles close
    together. An item with fewer words than a shingle is found where its words stand one after another. Null
    and empty texts and items take no part. Texts with equal keys count as one. Items without a
    key are not looked for.
    """
    spark = texts.sparkSession
    sets = _item_sets(items, item_key, item_text, shingle).checkpoint()
    classes = [r[0] for r in sets.select("class").distinct().collect()]

    # Which 64-bit words of the filter have bits: FILTER_BITS / 64 rows at most.
    place = lambda shift: F.pmod(F.shiftrightunsigned("h", shift), F.lit(FILTER_BITS))
    bit = sets.select(F.explode("item_set").alias("h")).select(F.explode(F.array(place(0), place(32))).alias("p"))
    filled = bit.groupBy((F.col("p") / 64).cast("int").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(p % 64 as int))")).alias("bits")).collect()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[[r.word for r in filled]] = [r.bits for r in filled]
    shared = spark.sparkContext.broadcast(np.unpackbits(table.view(np.uint8), bitorder="little"))

    rows = texts.select(texts[text].cast("string").alias("text"), texts[key].alias("key"))
    of_key = rows.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside = shared.value
        for batch in batches:
            for at, data, bounds in slices(batch.column(0)):
                read_words = words(data, bounds, ALPHANUMERIC)
                out = []
                for c in (c for c in classes if c < 0):
                    h, ends = shingles(read_words, -c)
                    one, two = _places(h)
                    hits = np.flatnonzero(inside[one] & inside[two])
                    owner = np.searchsorted(ends, hits, "right") - 1
                    for i in np.unique(owner).tolist():
                        held = np.unique(h[hits[owner == i]])
                        out.append((at + i, c, held, held.view(np.int64)))
                h, ends = shingles(read_words, shingle)
                one, two = _places(h)
                hits = np.flatnonzero(inside[one] & inside[two])
                owner = np.searchsorted(ends, hits, "right") - 1
                found = []
                for c in (c for c in classes if c >= 0):
                    # Windows start at every multiple of the class size within a text.
                    step = 1 << c
                    window = (hits - ends[owner]) // step
                    for back in (0, 1):
                        group = np.stack([owner, window - back])
                        cuts = np.flatnonzero(np.concatenate(([True], (group[:, 1:] != group[:, :-1]).any(axis=0), [True]))) if len(hits) else [0]
                        for a, b in zip(cuts[:-1], cuts[1:]):
                            found.append((c, int(owner[a]), int(window[a]) - back, hits[a:b]))
                joined = {}
                for c, text_no, w, part in found:
                    joined.setdefault((c, text_no, w), []).append(part)
                for (c, text_no, _), parts in joined.items():
                    held = np.unique(h[np.concatenate(parts)])
                    if len(held) >= containment * ((1 << c) // 2 + 1):
                        out.append((at + text_no, c, held, _least(held)))
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(1).take(pa.array([o[0] for o in out])),
                            pa.array([o[1] for o in out], pa.int32()),
                            pa.array([o[2].view(np.int64) for o in out], pa.list_(pa.int64())),
                            pa.array([o[3] for o in out], pa.list_(pa.int64())),
                        ],
                        names=["key", "class", "held", "keys"],
                    )

    windows = rows.mapInArrow(run, f"key {of_key}, class int, held array<bigint>, keys array<bigint>").withColumn("window", F.monotonically_increasing_id()).checkpoint()
    near = (
        windows.select("window", "class", F.explode("keys").alias("least"))
        .join(sets.select("item", "class", F.explode("keys").alias("least")), ["class", "least"])
        .select("window", "item").distinct()
    )
    share = F.size(F.array_intersect("held", "item_set")) / F.size("item_set")
    return (
        near.join(windows.select("window", "key", "held"), "window").join(sets.select("item", "item_set").distinct(), "item")
        .select("key", "item", share.alias("containment"))
        .where(F.col("containment") >= containment)
        .groupBy(F.col("key").alias(key), F.col("item").alias(item_key))
        .agg(F.max("containment").alias("containment"))
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share of it found."""
    return find_items(read(spark, root, "documents").select("doc_id", "text"), read(spark, root, "benchmark"))
