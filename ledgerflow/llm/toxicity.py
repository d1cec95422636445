"""Toxicity scores from a linear classifier over character n-grams.

A text's features are the distinct byte n-grams it holds. Each feature is scaled by its naive Bayes
log-count ratio (how much likelier toxic texts are to hold it), and logistic regression learns one
weight of at least zero per scaled feature. Only n-grams that speak for toxicity are kept: clean
wording is no evidence against it, or a single insult would vanish in a long text. That also leaves
a table of weights small enough to send to every task.

A text is read in overlapping windows and scored by its most toxic one. One insult so counts the
same in a short comment and in a book, while the harmless n-grams that any long text shares with
toxic ones do not add up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import ALPHANUMERIC, read, slices
from ledgerflow.session import checkpoint_root

#: Labelled rows of each class that the classifier is fitted on, at most.
TRAIN_ROWS = 3_000
#: Parts that these rows are written in. The fit reads them one after another.
TRAIN_PARTS = 16
ORDERS = (4, 5, 6)
#: A text is scored in windows of two steps of so many bytes, each a step after the one before it.
STEP = 1_024
#: Bits of the hashes that n-grams are first counted by, and of those that sift them when scoring.
COUNT_BITS = 24
SIEVE_BITS = 20
#: A feature is kept if its log-count ratio is at least this, and the chance that as many toxic
#: training rows hold a harmless one is at most this. Millions of n-grams are tried, most of them rare.
MIN_RATIO = 1.5
MAX_CHANCE = 1e-7
#: The part of the way to even odds that a single n-gram can go.
MAX_PART = 0.4

_FOLD = np.where(ALPHANUMERIC, np.arange(256), 32).astype(np.uint64)
_FOLD[65:91] += 32


@dataclass(frozen=True)
class Model:
    """``weights`` of the n-grams in ``names`` (ascending), and the log-odds of a text without any."""

    names: np.ndarray
    weights: np.ndarray
    bias: float


def _hashes(names: np.ndarray, bits: int) -> np.ndarray:
    return (names * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)


def _sieve(names: np.ndarray) -> np.ndarray:
    """True for the hashes of the given n-grams."""
    table = np.zeros(1 << SIEVE_BITS, bool)
    table[_hashes(names, SIEVE_BITS)] = True
    return table


def _occurrences(data: np.ndarray, bounds: np.ndarray, sieve: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every n-gram within a text: where it starts, its text, and its name (its bytes and length).

    With ``sieve``, only those whose hash it holds.
    """
    folded = _FOLD[data]
    starts, texts, names = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    packed = folded.copy()
    for order in range(2, max(ORDERS) + 1):
        if len(data) < order:
            break
        packed = packed[:-1] | (folded[order - 1 :] << np.uint64(8 * (order - 1)))
        if order not in ORDERS:
            continue
        name = packed | np.uint64(order << 56)
        at = np.arange(len(name)) if sieve is None else np.flatnonzero(sieve[_hashes(name, SIEVE_BITS)])
        text = np.searchsorted(bounds, at, "right") - 1
        whole = at + order <= bounds[text + 1]
        starts.append(at[whole])
        texts.append(text[whole])
        names.append(name[at[whole]])
    return np.concatenate(starts), np.concatenate(texts), np.concatenate(names)


def grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, n-gram) of all n-grams of texts that lie one after another in ``data``.

    A-Z are lower-cased and ASCII punctuation counts as a blank.
    """
    return _occurrences(data, bounds)[1:]


def _evidence(count: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Log-count ratios from how many clean and toxic rows hold each feature; 0 if it tells too little."""
    share = (count + 0.5) / (rows[:, None] + 1)
    ratio = np.log(share[1] / share[0])
    # Chernoff's bound on the upper tail of a binomial count.
    held, expected = np.maximum(count, 1e-9), count.sum(0) * (rows / rows.sum())[:, None]
    surprise = (count * np.log(held / np.maximum(expected, 1e-9))).sum(0)
    return np.where((ratio < MIN_RATIO) | (surprise < -np.log(MAX_CHANCE)), 0, ratio)


def fit(rows: Iterable[tuple[str, int]], rounds: int = 300, penalty: float = 1e-3, toxic_share: float | None = None) -> Model:
    """Learn from (text, label) rows, which are read twice; labels are 0 and 1.

    ``toxic_share`` is the share of toxic texts where the rows come from, if theirs differs. Scores
    are chances at that share: an n-gram that most often stands in clean texts rejects none.

    Without rows of both classes nothing can be told apart: every text then gets the score 1 if
    there are only toxic rows, else 0.
    """
    rows = list(rows) if isinstance(rows, Iterator) else rows
    labels, count = [], np.zeros((2, 1 << COUNT_BITS), np.int32)
    # Neither texts nor all of their features are kept: the second pass only makes those that are used.
    for text, label in rows:
        labels.append(int(label))
        count[labels[-1], np.unique(_hashes(_names(text), COUNT_BITS))] += 1
    y = np.array(labels, dtype=float)
    if not len(y) or y.min() == y.max():
        return Model(np.zeros(0, np.uint64), np.zeros(0), 30.0 if len(y) and y[0] else -30.0)
    sizes = np.array([len(y) - y.sum(), y.sum()])
    likely = np.zeros(1 << COUNT_BITS, bool)
    held = np.flatnonzero(count[1])
    likely[held] = _evidence(count[:, held], sizes) > 0
    del count
    used = [np.unique((n := _names(text))[likely[_hashes(n, COUNT_BITS)]]) for text, _ in rows]
    row = np.repeat(np.arange(len(y)), [len(n) for n in used])
    names, column = np.unique(np.concatenate(used), return_inverse=True)
    # A hash may stand for several n-grams; each has to tell enough by itself.
    ratio = _evidence(np.array([np.bincount(column[y[row] == label], minlength=len(names)) for label in (0, 1)]), sizes)
    row, column = row[ratio[column] > 0], (np.cumsum(ratio > 0) - 1)[column[ratio[column] > 0]]
    names, scale = names[ratio > 0], ratio[ratio > 0]
    value = scale[column]
    weight, bias = np.zeros(len(names)), 0.0
    share = y.mean() if toxic_share is None else toxic_share
    balance = np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean()))
    # Full-batch steps with a step size per weight, from the gradients seen so far.
    seen, seen_bias = np.full(len(names), 1e-8), 1e-8
    for _ in range(rounds):
        odds = np.bincount(row, weight[column] * value, len(y)) + bias
        slip = (1 / (1 + np.exp(-odds.clip(-30, 30))) - y) * balance / len(y)
        slope = np.bincount(column, slip[row] * value, len(names)) + penalty * weight
        seen += slope**2
        seen_bias += slip.sum() ** 2
        bias -= 0.1 * slip.sum() / np.sqrt(seen_bias)
        # A word makes several n-grams. One alone, as a harmless word may share it, must not decide;
        # the fit knows this bound, so that the others make up for what one may not say.
        most = -MAX_PART * bias / scale if bias < 0 else np.inf
        weight = np.clip(weight - 0.1 * slope / np.sqrt(seen), 0, most)
    return Model(names[weight > 0], (weight * scale)[weight > 0], float(bias))


def _names(text: str | None) -> np.ndarray:
    data = np.frombuffer((text or "").encode(), np.uint8)
    return grams(data, np.array([0, len(data)]))[1]


@dataclass(frozen=True)
class _Sample:
    """(text, label) rows of a table, read anew each time and one part at a time."""

    table: DataFrame

    def __iter__(self) -> Iterator[tuple[str, int]]:
        return ((r.text, r.label) for r in self.table.toLocalIterator())


def log_odds(data: np.ndarray, bounds: np.ndarray, model: Model, sieve: np.ndarray) -> np.ndarray:
    """Log-odds of the most toxic window of each text; ``sieve`` holds the model's n-grams."""
    cells = np.maximum(1, -(-np.diff(bounds) // STEP))
    first = np.cumsum(cells) - cells
    at, text, name = _occurrences(data, bounds, sieve)
    if not len(model.names) or not len(name):
        return np.full(len(cells), model.bias)
    feature = np.minimum(np.searchsorted(model.names, name), len(model.names) - 1)
    known = model.names[feature] == name
    at, text, feature = at[known], text[known], feature[known]
    # What starts in one step lies in the window that begins there and in the one before it.
    offset = (at - bounds[text]) // STEP
    window = np.concatenate((first[text] + offset, (first[text] + offset - 1)[offset > 0]))
    found = np.unique(window * len(model.names) + np.concatenate((feature, feature[offset > 0])))
    odds = np.bincount(found // len(model.names), model.weights[found % len(model.names)], cells.sum())
    return np.maximum.reduceat(odds, first) + model.bias


def train(texts: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", rows: int = TRAIN_ROWS) -> Model:
    """Fit on at most ``rows`` labelled texts of each class, taken in hash order of their key.

    Labels that are null, and keys without a text, are left out.
    """
    checkpoint_root(texts.sparkSession)
    known = labels.where(labels[label].isin(0, 1)).select(labels[key].alias("key"), labels[label].cast("int").alias("label")).distinct()
    by_hash = [F.xxhash64("key"), "key"]
    chosen = known.where("label = 0").orderBy(*by_hash).limit(rows).union(known.where("label = 1").orderBy(*by_hash).limit(rows))
    sample = texts.select(texts[key].alias("key"), texts[text].cast("string").alias("text")).join(F.broadcast(chosen), "key")
    toxic_share = known.agg(F.avg("label")).first()[0]
    # In a fixed order, so that the same rows always give the same weights.
    sample = sample.repartition(TRAIN_PARTS, "key").sortWithinPartitions("key", "text", "label").select("text", "label").checkpoint()
    return fit(_Sample(sample), toxic_share=toxic_share)


def score_of(text: Column, model: Model, spark: SparkSession) -> Column:
    """The chance, from 0 to 1, that a text is toxic. Only the text itself is sent to Python."""
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sieve = _sieve(shared.value.names)
        for batch in batches:
            odds = [log_odds(data, bounds, shared.value, sieve) for _, data, bounds in slices(batch)]
            yield pa.array(1 / (1 + np.exp(-np.concatenate(odds or [np.zeros(0)]).clip(-30, 30))))

    return F.arrow_udf(run, "double").asNondeterministic()(text.cast("string"))


def score(texts: DataFrame, model: Model, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from the threshold on) to whole texts.

    Null and empty texts get the score of a text without signal. Columns that already have one of
    the added names are replaced; every row, repeated or not, is scored.
    """
    scored = texts.withColumn("score", score_of(texts[f"`{text}`"], model, texts.sparkSession))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def held_out(key: str = "doc_id"):
    """True for the fifth of rows that no classifier may learn from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a classifier fitted on labelled ones outside the held-out fifth."""
    documents = read(spark, root, "documents").select("doc_id", "text")
    model = train(documents, read(spark, root, "labels").where(~held_out()))
    return score(documents, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
