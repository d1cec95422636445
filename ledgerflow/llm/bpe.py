"""Byte-pair encoding and decoding with a segment tree over adjacent pair ranks.

A piece of text starts as its single-byte tokens. Every adjacent pair that the vocabulary can
merge has a rank; a segment tree over the pairs holds the smallest, so its root is the leftmost
pair of lowest rank. Merging it changes three leaves, each put right in logarithmic time, until
the root is empty. A node has ``FAN`` children, so that a usual word is one node. A piece of n bytes therefore takes O(n log n), which matters for the long
unbroken runs found in crawled text. Distinct pieces repeat all the time, so each worker keeps
the encodings it has made, up to ``KEPT_PIECES`` at once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.text import give_back_memory, read

FAN = 32
KEPT_PIECES = 300_000
KEPT_PIECE_CHARS = 64
_NO_PAIR = 1 << 60

#: White space as the vocabulary's own splitter has it.
_SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Words, contractions, numbers and symbols with at most one blank before, then white space.
SPLIT = (
    r" ?\p{L}+|'(?:[stmd]|re|ve|ll)| ?\p{N}+"
    rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)


def _byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """A byte-level vocabulary read from a ``tokenizers`` JSON file."""

    def __init__(self, spec: dict):
        names = _byte_names()
        vocab = spec["model"]["vocab"]
        self.token_bytes = {i: bytes(names[c] for c in t) for t, i in vocab.items()}
        self.byte_id = {b: vocab[c] for c, b in names.items()}
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.merges.setdefault((vocab[a], vocab[b]), (rank, vocab[a + b]))
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.token_bytes |= {i: t.encode() for t, i in special.items()}
        self.special = {t: i.to_bytes(4, "little") for t, i in special.items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.pieces = regex.compile(SPLIT).findall
        self.kept: dict[str, bytes] = {}

    def merge(self, data: bytes) -> list[int]:
        """Token ids of one piece."""
        ids = [self.byte_id[b] for b in data]
        n = len(ids) - 1
        if n < 1:
            return ids
        merges = self.merges
        # A key is rank * n + position, so the smallest is the leftmost of lowest rank.
        leaves = [_NO_PAIR] * n
        for i in range(n):
            found = merges.get((ids[i], ids[i + 1]))
            if found:
                leaves[i] = found[0] * n + i
        tree = [leaves]
        while len(tree[-1]) > FAN:
            low = tree[-1]
            tree.append([min(low[i : i + FAN]) for i in range(0, len(low), FAN)])
        top, deep = tree[-1], len(tree) > 1
        after, before = list(range(1, n + 2)), list(range(-1, n))
        while (key := min(top)) != _NO_PAIR:
            i = key % n
            gone = after[i]
            ids[i] = merges[ids[i], ids[gone]][1]
            ids[gone] = -1
            after[i] = right = after[gone]
            left = before[i]
            leaves[i] = _NO_PAIR
            if right <= n:
                before[right] = i
                leaves[gone] = _NO_PAIR
                found = merges.get((ids[i], ids[right]))
                if found:
                    leaves[i] = found[0] * n + i
            if left >= 0:
                found = merges.get((ids[left], ids[i]))
                leaves[left] = found[0] * n + left if found else _NO_PAIR
            if deep:
                for k in {i, left, gone} - {-1, n}:
                    for low, high in zip(tree, tree[1:]):
                        k //= FAN
                        high[k] = min(low[k * FAN : k * FAN + FAN])
        return [x for x in ids if x >= 0]

    def _piece(self, piece: str) -> bytes:
        packed = np.array(self.merge(piece.encode("utf-8", "replace")), dtype="<u4").tobytes()
        if len(piece) <= KEPT_PIECE_CHARS:
            if len(self.kept) >= KEPT_PIECES:
                self.kept.clear()
            self.kept[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, each as four little-endian bytes."""
        kept, out = self.kept, []
        parts = self.split_special.split(text) if self.split_special else [text]
        for k, part in enumerate(parts):
            if k % 2:
                out.append(self.special[part])
                continue
            for piece in self.pieces(part):
                out.append(kept.get(piece) or self._piece(piece))
        return b"".join(out)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids; bytes that are no valid UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(2)
def _load(spec: str) -> ByteBpe:
    return ByteBpe(json.loads(spec))


def vocabulary(path: str) -> str:
    """The text of a vocabulary file on the machine that starts the job (a few MB at most)."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode(texts: DataFrame, spec: str, text: str = "text", ids: str = "token_ids", decoded: str = "decoded_text") -> DataFrame:
    """Add two columns: the token ids of a text column and the text that they decode to.

    ``spec`` is the vocabulary file's text. Ids are packed as little-endian unsigned 32-bit
    integers, as training shards hold them. A null text encodes as an empty one, to no ids.
    Columns that already have one of the new names are replaced.
    """
    shared = texts.sparkSession.sparkContext.broadcast(spec)
    both = T.StructType([T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())])

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _load(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                packed = [codec.encode(t.as_py() or "") for t in batch.slice(at, 256)]
                back = [codec.decode(np.frombuffer(p, "<u4").tolist()) for p in packed]
                yield pa.StructArray.from_arrays([pa.array(packed, pa.binary()), pa.array(back, pa.string())], names=["ids", "decoded"])
            give_back_memory()

    # Called not deterministic, so that a later filter does not encode everything again.
    codes = F.arrow_udf(run, both).asNondeterministic()
    kept = [texts[f"`{c}`"] for c in texts.columns if c.lower() not in (ids.lower(), decoded.lower())]
    coded = texts.select(*kept, codes(texts[f"`{text}`"].cast("string")).alias("__coded"))
    return coded.withColumns({ids: F.col("__coded.ids"), decoded: F.col("__coded.decoded")}).drop("__coded")


def document_tokens(spark: SparkSession, root: str, vocabulary_path: str | None = None) -> DataFrame:
    """Every document's token count, and digests of its ids and of the text they decode to.

    Digests let two runs, or two machines, be compared without moving the tokens.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = read(spark, root, "documents").select("doc_id", "text")
    done = encode(documents, vocabulary(path)).drop("text")
    return done.select(
        "doc_id",
        F.expr("cast(octet_length(token_ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"),
    )
