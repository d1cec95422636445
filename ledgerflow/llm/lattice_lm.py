"""Language-model scores from a subword lattice, with a smoothed word model beside them.

The subword model is a unigram model over the pieces of an existing vocabulary. A word's
probability sums over all ways to cut it into pieces, by a forward recursion in log space, and a
text's is the product over its words and one end mark. The vocabulary's own piece scores give the
first weights; one expectation step over the counted words of the training texts fits them to
the corpus. Because a word's probability does not depend on its neighbours, it is worked out once
per distinct word of the corpus.

The word table grows with the corpus. Words frequent enough that at most ``FREQUENT_WORDS`` can
exist (each holds that share of all words) are sent to every task; the rest meet the texts in a
join, so no word is left out.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import NOT_SPACE, read, slices, words
from ledgerflow.session import checkpoint_root

FREQUENT_WORDS = 2_000_000
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class PieceModel:
    """Pieces of bytes with natural-log probabilities; a blank before a word is part of it."""

    def __init__(self, log_probs: dict[bytes, float]):
        self.log_probs = log_probs
        # Every prefix of a piece, so that a search stops where no piece goes on.
        self.steps: dict[bytes, float | None] = {}
        for piece in log_probs:
            for n in range(1, len(piece)):
                self.steps.setdefault(piece[:n], None)
        self.steps |= log_probs

    def edges(self, word: bytes) -> list[list[tuple[int, float]]]:
        """For each place in the word, the pieces that start there as (end, log probability)."""
        step, out = self.steps.get, []
        size = len(word)
        for i in range(size):
            found = []
            for j in range(i + 1, size + 1):
                p = step(word[i:j], 0)
                if p == 0:
                    break
                if p is not None:
                    found.append((j, p))
            out.append(found)
        return out

    def forward(self, edges: list[list[tuple[int, float]]]) -> list[float]:
        """Log probability of everything before each place, summed over all segmentations."""
        total = [-math.inf] * (len(edges) + 1)
        total[0] = 0.0
        exp, log1p = math.exp, math.log1p
        for i, found in enumerate(edges):
            here = total[i]
            for j, p in found:
                new, old = here + p, total[j]
                if old == -math.inf:
                    total[j] = new
                elif new > old:
                    total[j] = new + log1p(exp(old - new))
                else:
                    total[j] = old + log1p(exp(new - old))
        return total

    def log_prob(self, word: bytes) -> float:
        return self.forward(self.edges(b" " + word))[-1]

    def expect(self, word: bytes, weight: float, counts: dict[bytes, float]) -> None:
        """Add to ``counts`` how often each piece is expected in ``weight`` copies of the word."""
        word = b" " + word
        edges = self.edges(word)
        before = self.forward(edges)
        whole = before[-1]
        after = [-math.inf] * len(before)
        after[-1] = 0.0
        exp, log = math.exp, math.log
        for i in range(len(edges) - 1, -1, -1):
            parts = [(j, p + after[j]) for j, p in edges[i] if after[j] > -math.inf]
            if not parts:
                continue
            top = max(x for _, x in parts)
            after[i] = top + log(sum(exp(x - top) for _, x in parts))
            for j, x in parts:
                piece = word[i:j]
                counts[piece] = counts.get(piece, 0.0) + weight * exp(before[i] + x - whole)


def vocabulary_weights(path: str) -> dict[bytes, float]:
    """First log probabilities from a ``sentencepiece`` file's own scores.

    Such a file orders its pieces by score; a piece's weight falls with its place in that order.
    Pieces that a lower-cased word cannot hold are left out, and every single byte is a piece, so
    that any word has a segmentation.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    scores: dict[bytes, float] = {bytes([b]): -math.inf for b in range(256)}
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            piece = model.id_to_piece(i).replace("▁", " ").encode().lower()
            if b" " not in piece[1:]:
                scores[piece] = max(scores.get(piece, -math.inf), model.get_score(i))
    order = sorted(scores, key=lambda p: (-scores[p], p))
    total = math.log(sum(1 / (10 + k) for k in range(len(order))))
    return {p: -math.log(10 + k) - total for k, p in enumerate(order)}


def _spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The given stretches of ``data`` as one binary column."""
    size = end - start
    offsets = np.concatenate(([0], np.cumsum(size))).astype(np.int32)
    where = np.repeat(start - offsets[:-1], size) + np.arange(offsets[-1])
    return pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(data[where])])


def count_words(texts: DataFrame) -> DataFrame:
    """Every distinct word with its count in rows marked ``train`` and in all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            train = np.asarray(batch.column(1).to_pylist(), dtype=bool)
            for at, data, bounds in slices(batch.column(0)):
                data = _LOWER[data]
                found = words(data, bounds, NOT_SPACE)
                _, one, which = np.unique(found.hashes, return_index=True, return_inverse=True)
                learnt = train[at + found.text_of_word()]
                yield pa.RecordBatch.from_arrays(
                    [
                        _spans(data, found.start[one], found.end[one]),
                        pa.array(np.bincount(which, learnt, len(one)).astype(np.int64)),
                        pa.array(np.bincount(which, minlength=len(one)).astype(np.int64)),
                    ],
                    names=["word", "trained", "seen"],
                )

    counted = texts.select("text", "train").mapInArrow(run, "word binary, trained bigint, seen bigint")
    return counted.groupBy("word").agg(F.sum("trained").alias("trained"), F.sum("seen").alias("seen"))


def fit_pieces(counted: DataFrame, first: dict[bytes, float], ends: int) -> tuple[dict[bytes, float], float]:
    """Log probabilities of the pieces and of the end mark after one expectation step."""
    shared = counted.sparkSession.sparkContext.broadcast(first)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, counts = PieceModel(shared.value), {}
        for batch in batches:
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                model.expect(word, n, counts)
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.float64())], names=["piece", "n"])

    expected = counted.where("trained > 0").select("word", "trained").mapInArrow(run, "piece binary, n double")
    # One row per piece of the vocabulary at most.
    counts = {bytes(r.piece): r.n for r in expected.groupBy("piece").agg(F.sum("n").alias("n")).collect()}
    smooth = 0.1
    total = math.log(math.fsum(counts.values()) + ends + smooth * (len(first) + 1))
    return {p: math.log(counts.get(p, 0.0) + smooth) - total for p in first}, math.log(ends + smooth) - total


def score(texts: DataFrame, train: Column, vocabulary_path: str, text: str = "text") -> DataFrame:
    """Score whole texts by both models, which learn from the rows where ``train`` is true.

    Adds ``n_tokens`` (words and one end mark), ``n_known`` (those met in training),
    ``train_tokens``, ``base_score`` (add-one smoothed word counts) and ``score`` (the subword
    lattice), both log10 probabilities. Words are lower-cased in A-Z and end at white space. A
    null text is an empty one: its score is that of the end mark. Repeated rows are scored and
    learnt from each for itself. Columns that already have one of the added names are replaced.
    """
    spark = texts.sparkSession
    checkpoint_root(spark)
    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    kept = [c for c in texts.columns if c != text and c.lower() not in added]
    rows = texts.select(F.struct(*[texts[f"`{c}`"] for c in kept]).alias("kept") if kept else F.lit(None).cast("string").alias("kept"), F.coalesce(texts[text].cast("string"), F.lit("")).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))

    counted = count_words(rows).checkpoint()
    sizes = counted.agg(F.sum("trained"), F.count_if(F.col("trained") > 0), F.sum("seen")).first()
    ends = rows.where("train").count()
    trained, distinct, seen = (sizes[0] or 0) + ends, (sizes[1] or 0) + (ends > 0), sizes[2] or 0
    unseen = -math.log10(trained + distinct + 1)

    pieces, end_mark = fit_pieces(counted, vocabulary_weights(vocabulary_path), ends)
    shared = spark.sparkContext.broadcast(pieces)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(shared.value)
        for batch in batches:
            lattice = pa.array([model.log_prob(w) / math.log(10) for w in batch.column(0).to_pylist()], pa.float64())
            for _, data, bounds in slices(batch.column(0), 1 << 62):
                h = words(data, bounds, NOT_SPACE).hashes.view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(h), *batch.columns[1:], lattice], names=["hash", "trained", "seen", "lattice"])

    weighed = counted.mapInArrow(weigh, "hash bigint, trained bigint, seen bigint, lattice double").checkpoint()
    often = F.col("seen") * F.lit(FREQUENT_WORDS) >= F.lit(seen)
    frequent = weighed.where(often).toPandas().sort_values("hash")
    table = spark.sparkContext.broadcast(tuple(frequent[c].to_numpy() for c in ("hash", "trained", "lattice")))

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, lattice = table.value
        base = np.log10(counts + 1.0) + unseen
        for batch in batches:
            for at, data, bounds in slices(batch.column(1)):
                found, n = words(data, bounds, NOT_SPACE), len(bounds) - 1
                h, owner = found.hashes.view(np.int64), found.text_of_word()
                place = np.searchsorted(known, h).clip(max=max(0, len(known) - 1))
                hit = known[place] == h if len(known) else np.zeros(len(h), bool)
                place, of = place[hit], owner[hit]
                sums = [np.bincount(of, w, n).astype(float) for w in (counts[place] > 0, base[place], lattice[place])]
                rest = h[~hit]
                cuts = np.searchsorted(owner[~hit], np.arange(n + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, n), pa.array(np.diff(found.first), pa.int64()), pa.array(sums[0].astype(np.int64)),
                        pa.array(sums[1]), pa.array(sums[2]), pa.ListArray.from_arrays(pa.array(cuts), pa.array(rest)),
                    ],
                    names=["kept", "n_words", "n_known", "base", "lattice", "rare"],
                )

    of_kept = rows.schema["kept"].dataType.simpleString()
    partial = (
        rows.select("kept", "text")
        .mapInArrow(sum_up, f"kept {of_kept}, n_words bigint, n_known bigint, base double, lattice double, rare array<bigint>")
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    rare = (
        partial.select("row", F.explode("rare").alias("hash"))
        .join(weighed.where(~often), "hash")
        .groupBy("row")
        .agg(
            F.count_if(F.col("trained") > 0).alias("rare_known"),
            F.sum(F.log10(F.col("trained") + 1.0) + unseen).alias("rare_base"),
            F.sum("lattice").alias("rare_lattice"),
        )
    )
    more = lambda name: F.coalesce(F.col(name), F.lit(0))
    return partial.join(rare, "row", "left").select(
        *[F.col(f"kept.`{c}`") for c in kept],
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_known") + more("rare_known") + int(ends > 0)).alias("n_known"),
        F.lit(trained).cast("bigint").alias("train_tokens"),
        (F.col("base") + more("rare_base") + math.log10(ends + 1) + unseen).alias("base_score"),
        (F.col("lattice") + more("rare_lattice") + end_mark / math.log(10)).alias("score"),
    )


def document_scores(spark: SparkSession, root: str, vocabulary_path: str | None = None) -> DataFrame:
    """Score every document, holding out a seventh of them from the counts."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = read(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    documents = documents.withColumn("held_out", held_out)
    return score(documents, ~F.col("held_out"), path)
