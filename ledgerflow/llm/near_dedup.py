"""Near-duplicate texts: banded MinHash candidates, sequential Bayesian pruning, exact links.

Texts are compared as sets of word shingles. Texts with the same set collapse into one
representative, so thousands of exact copies cost one comparison. A representative's MinHash
signature is cut into bands; those that agree on a whole band share a bucket. Candidates are then
compared on their signatures, a batch of hashes at a time, and dropped as soon as the posterior
probability that they are similar enough falls below ``MISS``. Survivors are confirmed on their
full sets.

No bucket is expanded into all its pairs. First each member is compared with the bucket's first
one, which joins most groups of copies into one component. Buckets that still hold several
components are dealt into cells of about ``CELL`` members, one cell for each member, and each is linked
to its likeliest partner there. Large buckets are dealt again by another hash, which joins what is left
of large groups. Only then are all remaining pairs searched, and only between different components: a
link inside a component cannot change the result. Texts just below the threshold can make up most of
those pairs, so this search compares 32-bit copies of the sets inside the cell, and only pairs that
pass leave it.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.components import components, drop_old_shuffles
from ledgerflow.llm.text import NOT_SPACE, give_back_memory, mix, read, shingles, slices, words
from ledgerflow.session import work_folder

#: Two sets with a similarity of 0.8 share none of the 40 bands of 6 hashes once in 190,000 times.
BANDS, BAND_HASHES = 40, 6
HASHES = BANDS * BAND_HASHES
#: Hashes compared before each decision, and the chance at which a similar pair may be dropped.
BATCH, MISS = 24, 1e-7
CELL = 256
#: Bits of the filter that picks texts to compare: a fixed size, whatever the data.
FILTER_BITS = 1 << 23

_FACTORS = (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)[:, None]


def signature(hashes: np.ndarray) -> np.ndarray:
    """The minimum of a set of 64-bit hashes under each of ``HASHES`` orders."""
    low = (hashes >> np.uint64(16)).astype(np.uint32)
    least = (_FACTORS * low[:1024]).min(axis=1)
    for at in range(1024, len(low), 1024):
        np.minimum(least, (_FACTORS * low[at : at + 1024]).min(axis=1), out=least)
    return least


def short(signatures: np.ndarray) -> np.ndarray:
    """One byte of each minimum. Minima of large sets are all small, so their bits are mixed first."""
    mixed = signatures ^ (signatures >> np.uint32(15))
    mixed = mixed * np.uint32(0x2C1B3C6D)
    mixed ^= mixed >> np.uint32(12)
    return ((mixed * np.uint32(0x297A2D39)) >> np.uint32(24)).astype(np.uint8)


@lru_cache(8)
def needed_matches(similarity: float, miss: float = MISS) -> np.ndarray:
    """Fewest equal hashes, after each number compared, that keep a pair in the running.

    With all similarities equally likely beforehand, the posterior chance of ``similarity`` or
    more after m matches in n is that of at most m successes in n + 1 trials.
    """
    out = []
    for n in range(HASHES + 1):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += math.comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        out.append(m)
    return np.array(out)


def likely(left: np.ndarray, right: np.ndarray, similarity: float) -> np.ndarray:
    """Which rows of two signature tables may be similar enough, deciding batch by batch."""
    needed = needed_matches(similarity)
    alive, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
    for to in range(BATCH, HASHES + 1, BATCH):
        matches[alive] += (left[alive, to - BATCH : to] == right[alive, to - BATCH : to]).sum(axis=1)
        alive = alive[matches[alive] >= needed[to]]
    out = np.zeros(len(left), bool)
    out[alive] = True
    return out


def _close_sets(sets: pa.ChunkedArray, a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Which of the pairs (a, b) of rows have sets that are similar enough.

    Two shingles of a large set may share a 32-bit hash, so such sets are allowed a few more.
    """
    raw = [np.frombuffer(s, np.uint32) for s in sets.to_pylist()]
    size = np.array([len(s) for s in raw])
    first = np.concatenate(([0], np.cumsum(size)))
    names, ids = np.unique(np.concatenate(raw), return_inverse=True)
    held, out = np.zeros(len(names), bool), np.zeros(len(a), bool)
    order = np.argsort(a, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(a[order])) + 1) if len(a) else []:
        mine = ids[first[a[part[0]]] : first[a[part[0]] + 1]]
        held[mine] = True
        ends = np.cumsum(size[b[part]])
        theirs = np.repeat(first[b[part]] - ends + size[b[part]], size[b[part]]) + np.arange(ends[-1])
        common = np.add.reduceat(held[ids[theirs]].astype(np.int64), ends - size[b[part]])
        common += (len(mine) + size[b[part]]) ** 2 >> 26
        out[part] = common >= similarity * (len(mine) + size[b[part]] - common)
        held[mine] = False
    return out


def _sketch(texts: DataFrame, shingle: int) -> DataFrame:
    """Add to each text its set's size and 128-bit digest, its signature and its bands."""
    names = texts.columns
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema), "__n bigint, __x bigint, __y bigint, __signature binary, __bands array<bigint>"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = mix(np.arange(BANDS, dtype=np.uint64))
        for batch in batches:
            for at, data, bounds in slices(batch.column(0)):
                h, ends = shingles(words(data, bounds, NOT_SPACE), shingle)
                n = len(bounds) - 1
                size, digest, signatures = np.zeros(n, np.int64), np.zeros((2, n), np.uint64), np.zeros((n, HASHES), np.uint32)
                for i in np.flatnonzero(np.diff(ends)):
                    found = np.unique(h[ends[i] : ends[i + 1]])
                    size[i] = len(found)
                    digest[:, i] = found.sum(), mix(found + np.uint64(7)).sum()
                    signatures[i] = signature(found)
                bands = np.broadcast_to(salt, (n, BANDS))
                for k in range(BAND_HASHES):
                    bands = mix(bands ^ signatures[:, k::BAND_HASHES])
                bands = pa.FixedSizeListArray.from_arrays(pa.array(bands.reshape(-1).view(np.int64)), BANDS).cast(pa.list_(pa.int64()))
                packed = pa.array([s.tobytes() for s in short(signatures)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(at, n) for c in batch.columns), pa.array(size), *map(pa.array, digest.view(np.int64)), packed, bands],
                    names=[*names, "__n", "__x", "__y", "__signature", "__bands"],
                )

    return texts.mapInArrow(run, schema)


def _confirm(pairs: DataFrame, table: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """Keep the (a, b) pairs of rows whose full sets are similar enough."""
    texts = _texts_of(pairs.select(F.explode(F.array("a", "b")).alias("row")), table)
    both = pairs.join(texts.withColumnsRenamed({"row": "a", "text": "left"}), "a").join(texts.withColumnsRenamed({"row": "b", "text": "right"}), "b")
    percent = round(similarity * 1000)

    def of(text: str) -> np.ndarray:
        data = np.frombuffer(text.encode(), np.uint8)
        return np.unique(shingles(words(data, np.array([0, len(data)]), NOT_SPACE), shingle)[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_set = None, None
        for batch in batches:
            keep = []
            for i in range(batch.num_rows):
                b = batch.column(1)[i].as_py()
                if b != last:
                    last, last_set = b, of(batch.column(3)[i].as_py())
                one = of(batch.column(2)[i].as_py())
                common = len(np.intersect1d(one, last_set, assume_unique=True))
                keep.append(1000 * common >= percent * (len(one) + len(last_set) - common))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))
        give_back_memory()

    return both.select("a", "b", "left", "right").mapInArrow(run, "a bigint, b bigint")


def _prune(pairs: DataFrame, similarity: float) -> DataFrame:
    """For each ``a``, its likeliest ``b`` by signature, if any may be similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, HASHES) for k in (2, 3))
            keep = likely(left, right, similarity)
            same = (left == right).sum(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(same)], names=["a", "b", "same"]).filter(pa.array(keep))

    found = pairs.select("a", "b", "left", "right").mapInArrow(run, "a bigint, b bigint, same bigint")
    return found.groupBy("a").agg(F.max(F.struct("same", F.negative("b").alias("b"))).alias("best")).select("a", F.negative("best.b").alias("b"))


def _search_cells(members: DataFrame, known: DataFrame, similarity: float, all_pairs: bool) -> DataFrame:
    """Likely (a, b) pairs of different components that share a cell: all, or each member's likeliest there.

    ``members`` has the cells of each node, and ``known`` one row per node with what is compared.
    """
    dealt = members.join(known, "node").select("bucket", "root", *known.columns, F.explode("cells").alias("cell"))
    dealt = dealt.select("bucket", "root", *known.columns, "cell.i", "cell.j")
    sorted_cells = dealt.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j")

    def pairs_of(cuts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        some, total = [], 0
        for start, size in zip(cuts[:-1].tolist(), np.diff(cuts).tolist()):
            a, b = np.triu_indices(size, 1)
            some.append((a + start, b + start))
            total += len(a)
            if total > 100_000:
                yield np.concatenate([x for x, _ in some]), np.concatenate([x for _, x in some])
                some, total = [], 0
        if some:
            yield np.concatenate([x for x, _ in some]), np.concatenate([x for _, x in some])

    def compare(batch: pa.Table, cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
        node, root, n = (batch.column(k).to_numpy() for k in ("node", "root", "n"))
        signatures = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(-1, HASHES)
        for a, b in pairs_of(cuts):
            able = (root[a] != root[b]) & (np.minimum(n[a], n[b]) >= similarity * np.maximum(n[a], n[b]) - 1e-6)
            a, b = a[able], b[able]
            found = likely(signatures[a], signatures[b], similarity)
            a, b = a[found], b[found]
            if all_pairs:
                close = _close_sets(batch.column("set"), a, b, similarity)
                a, b = a[close], b[close]
            else:
                same = np.tile((signatures[a] == signatures[b]).sum(axis=1), 2)
                # Positions, not nodes: a node stands once in each of its cells.
                a, b = np.concatenate((a, b)), np.concatenate((b, a))
                order = np.lexsort((node[b], -same, a))
                best = order[np.unique(a[order], return_index=True)[1]]
                a, b = a[best], b[best]
            a, b = node[a], node[b]
            yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table]).combine_chunks()
            key = np.stack([table.column(k).to_numpy() for k in ("bucket", "i", "j")])
            cuts = np.concatenate(([0], np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1))
            # The last cell may go on in the next batch.
            yield from compare(table, cuts)
            rest = table.slice(cuts[-1])
        if rest is not None:
            yield from compare(rest, np.array([0, rest.num_rows]))
        del rest
        give_back_memory()

    return sorted_cells.mapInArrow(run, "a bigint, b bigint").distinct()


def _cells(shared: DataFrame, roots: DataFrame, least: int, deal: int | None) -> DataFrame:
    """The cells of each member of a bucket with several components and ``least`` members or more.

    With a number ``deal`` each member gets one cell, by a hash of its own. Without, every two members of
    different components meet in one: a bucket's largest component needs no search inside itself: each part of it meets each part of
    the others once, and the parts of the others meet each other.
    """
    placed = shared.join(roots, "node", "left").select("bucket", "node", F.coalesce("root", "node").alias("root"))
    sizes = placed.groupBy("bucket", "root").agg(F.count("*").alias("size"))
    mixed = (
        sizes.groupBy("bucket")
        .agg(F.max(F.struct("size", "root")).alias("main"), F.sum("size").alias("all"), F.count("*").alias("parts"))
        .where(F.expr("parts > 1") & (F.col("all") >= least))
        .select("bucket", F.col("main.root").alias("main"), F.ceil(F.col("main.size") / CELL).alias("mains"), F.ceil((F.col("all") - F.col("main.size")) / CELL).alias("others"))
    )
    chunk = lambda count: f"pmod(xxhash64(node), {count})"
    cells = F.expr(f"""
        if(root = main,
           transform(sequence(0L, others - 1), j -> struct({chunk('mains')} as i, j as j)),
           concat(transform(sequence(0L, mains - 1), i -> struct(i as i, {chunk('others')} as j)),
                  transform(filter(sequence(0L, others - 1), k -> k <> {chunk('others')}),
                            k -> struct(-1 - least(k, {chunk('others')}) as i, greatest(k, {chunk('others')}) as j))))
    """)
    if deal is not None:
        cells = F.expr(f"array(struct(pmod(xxhash64(node, {deal}), mains + others) as i, 0L as j))")
    return placed.join(mixed, "bucket").select("bucket", "node", "root", cells.alias("cells"))


def _small_sets(rows: DataFrame, table: DataFrame, shingle: int) -> DataFrame:
    """(node, set): the sorted 32-bit shingle hashes of the given nodes' texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, bounds in slices(batch.column(1)):
                h, ends = shingles(words(data, bounds, NOT_SPACE), shingle)
                small = [np.unique((h[a:b] >> np.uint64(32)).astype(np.uint32)).tobytes() for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(small)), pa.array(small, pa.binary())], names=["node", "set"])

    return _texts_of(rows, table).mapInArrow(run, "node bigint, set binary").join(rows.select(F.col("row").alias("node")), "node", "left_semi")


def _texts_of(rows: DataFrame, table: DataFrame) -> DataFrame:
    """(row, text) of the given rows, and of a few others that a filter of fixed size lets pass."""
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER_BITS))
    # At most FILTER_BITS / 64 rows; it keeps texts that nobody asks for out of the shuffle.
    bits = rows.select(place("row").alias("p")).groupBy((F.col("p") / 64).cast("bigint").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(p % 64 as int))")).alias("bits"))
    return (
        table.select(F.col("__row").alias("row"), F.col("__text").alias("text"), place("__row").alias("p"))
        .withColumn("word", (F.col("p") / 64).cast("bigint"))
        .join(F.broadcast(bits), "word")
        .where(F.expr("shiftright(bits, cast(p % 64 as int)) & 1L = 1L"))
        .select("row", "text")
    )


def group_copies(texts: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5, similarity: float = 0.8, added: tuple[str, str, str] = ("n_shingles", "component_id", "kept")) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept``, or other names, to a table of texts.

    Words end at white space and are lower-cased in A-Z. A text's set holds its distinct runs of
    ``shingle`` words, or its whole word sequence if it is shorter. Texts whose sets have at least
    the given Jaccard similarity are linked; ``component_id`` is the smallest key that links lead to
    (nulls last), and one row of each component is ``kept``: that key's, the first of its copies.
    Null texts and texts without words have an empty set, are linked with nothing and all kept.
    Columns that already have one of the added names are replaced.
    """
    spark = texts.sparkSession
    kept = [c for c in texts.columns if c.lower() not in added]
    whole = texts[f"`{text}`"].cast("string")
    rows = texts.select(
        F.coalesce(whole, F.lit("")).alias("__text"), texts[f"`{key}`"].alias("__key"), whole.isNull().alias("__null"), *[texts[f"`{c}`"] for c in kept if c != text]
    )
    folder = work_folder(spark, "near-dedup")
    _sketch(rows, shingle).withColumn("__row", F.monotonically_increasing_id()).write.parquet(os.path.join(folder, "texts"))
    table = spark.read.parquet(os.path.join(folder, "texts"))

    sketches = table.where("__n > 0").select("__x", "__y", "__row", "__n", "__signature", "__bands").dropDuplicates(["__x", "__y"]).checkpoint()
    buckets = sketches.select(F.col("__row").alias("node"), F.explode("__bands").alias("bucket"))
    first = buckets.groupBy("bucket").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub <> last")
    shared = buckets.join(first.select("bucket", "hub"), "bucket").checkpoint()

    known = sketches.select("__row", "__signature")
    with_hub = (
        shared.where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
        .join(known.toDF("a", "left"), "a").join(known.toDF("b", "right"), "b")
    )
    links = _confirm(_prune(with_hub, similarity).checkpoint(), table, shingle, similarity).checkpoint()
    # Most groups are stars by now; one step up is enough to tell them apart for the first search.
    roots = links.join(links.toDF("b", "above"), "b", "left").select(F.col("a").alias("node"), F.coalesce("above", "b").alias("root"))
    compared, known = None, sketches.select(F.col("__row").alias("node"), F.col("__n").alias("n"), F.col("__signature").alias("signature"))
    # Small buckets are one cell and need no second deal; a bucket of two has no pair left after the first.
    for deal, least in ((0, 2), (1, CELL), (None, 3)):
        cells = _cells(shared, roots, least, deal).checkpoint()
        if cells.isEmpty():
            continue
        if deal is None:
            known = known.join(_small_sets(cells.select(F.col("node").alias("row")).distinct(), table, shingle), "node")
        found = _search_cells(cells, known, similarity, deal is None)
        if compared is not None:
            found = found.join(compared, ["a", "b"], "left_anti")
        found = found.checkpoint()
        compared = found if compared is None else compared.union(found)
        if not found.isEmpty():
            links = links.union(_confirm(found, table, shingle, similarity)).checkpoint()
        if deal == 0 or not found.isEmpty():
            roots = components(links)
            links = roots.toDF("a", "b")
        drop_old_shuffles(spark)
    if compared is None:
        roots = components(links)

    row = F.struct(F.isnull("__key").alias("no_key"), F.col("__key").alias("key"), F.col("__row").alias("row"))
    sets = (
        table.where("__n > 0").groupBy("__x", "__y").agg(F.min(row).alias("low"))
        .join(sketches.select("__x", "__y", F.col("__row").alias("node")), ["__x", "__y"])
        .join(roots, "node", "left")
        .select("__x", "__y", F.coalesce("root", "node").alias("root"), "low")
    )
    lowest = sets.groupBy("root").agg(F.min("low").alias("lowest"))
    sets = sets.join(lowest, "root").select("__x", "__y", "lowest")
    return table.join(sets, ["__x", "__y"], "left").select(
        *[F.when(~F.col("__null"), F.col("__text")).alias(c) if c == text else F.col(f"`{c}`") for c in kept],
        F.col("__n").alias(added[0]),
        F.when(F.col("__n") > 0, F.col("lowest.key")).otherwise(F.col("__key")).alias(added[1]),
        ((F.col("__n") == 0) | (F.col("__row") == F.col("lowest.row"))).alias(added[2]),
    )


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that share at least 80 % of their word pairs, keeping one of each group."""
    documents = read(spark, root, "documents").select("doc_id", "text")
    return group_copies(documents, shingle=2).select("doc_id", "n_shingles", "component_id", "kept")
