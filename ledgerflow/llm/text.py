"""Whole-batch text work for Arrow tasks: finding and hashing words without a loop per word.

Texts arrive as one Arrow buffer per batch. Words are runs of bytes of a given class, found with
array operations over the buffer, and each gets a 64-bit hash of its lower-cased bytes. A
batch is cut into slices of whole texts of about ``SLICE_BYTES``, so memory follows the longest
text and not the batch.
"""

from __future__ import annotations

import ctypes
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

SLICE_BYTES = 1 << 20

_PRIME = 0x9E3779B97F4A7C15 | 1
_WRAP = (1 << 64) - 1


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a data folder, by a path that Spark resolves."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def byte_class(*spans: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is true outside the given inclusive byte spans."""
    table = np.ones(256, dtype=bool)
    for low, high in spans:
        table[low : high + 1] = False
    return table


#: Anything but blanks, tabs and line ends.
NOT_SPACE = byte_class((0x20, 0x20), (0x09, 0x0D))
#: ASCII letters and digits, and every byte of a non-ASCII character.
ALPHANUMERIC = byte_class((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@lru_cache(1)
def _byte_values() -> np.ndarray:
    """A random 64-bit value per byte; A-Z share those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_PRIME))
    values[65:91] = values[97:123]
    return values


@lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and of its inverse."""
    out = []
    for base in (_PRIME, pow(_PRIME, -1, 1 << 64)):
        p = np.full(size, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


@dataclass(frozen=True)
class Words:
    """The words of consecutive texts: text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def give_back_memory() -> None:
    """Return freed memory to the system: Python workers live on, and hold it beside the next ones' tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts in runs of about ``limit`` bytes: (index of the first, bytes, text bounds).

    A null text counts as an empty one.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    if texts.null_count:
        texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        to = min(to, len(texts))
        yield at, raw[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at]
        at = to
    give_back_memory()


def words(data: np.ndarray, bounds: np.ndarray, kind: np.ndarray) -> Words:
    """Find the words of texts that lie one after another in ``data``."""
    inside = kind[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    power, inverse = _powers(max(SLICE_BYTES, 1 << max(1, int(len(data)).bit_length())))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_values()[data] * power[: len(data)], out=total[1:])
    hashes = mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))
    return Words(data, np.searchsorted(start, bounds), start, end, hashes)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a text, and the bounds of each text's runs.

    A text with fewer words has one run, its whole word sequence; one without words has none.
    """
    h, first = found.hashes, found.first
    count = np.diff(first)
    if not len(h):
        return h, first
    joined = h * np.uint64(_PRIME)
    for k in range(1, size):
        later = np.zeros_like(h)
        later[:-k or None] = h[k:] if k < len(h) else 0
        joined = mix(joined + later) * np.uint64(_PRIME + 2 * k)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    bounds = np.concatenate(([0], np.cumsum(runs)))
    where = np.repeat(first[:-1] - bounds[:-1], runs) + np.arange(bounds[-1])
    out = joined[where]
    for i in np.flatnonzero((count > 0) & (count < size)):
        value = int(count[i])
        for x in h[first[i] : first[i + 1]].tolist():
            value = ((value ^ x) * _PRIME) & _WRAP
            value ^= value >> 29
        out[bounds[i]] = value
    return out, bounds
