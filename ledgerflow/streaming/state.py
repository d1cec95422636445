"""Per-micro-batch published state for ``foreachBatch`` sinks.

Each micro-batch publishes its outputs (and the state the next batch starts from) under
``root/batches/<batch_id>`` with a manifest. Structured Streaming replays an unfinished batch
under the same id after a restart; a batch that already published is skipped, so nothing is
applied twice, and a half-written attempt is never referenced.

A batch also notes in its manifest which spans of neighbouring keys it holds. A later batch looks for
repeats of its keys only in the batches that share a span with it. Keys are given out in order, so
that is the recent past and whatever is delivered again, however long the history grows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources import sinks

#: Keys in a span, and the number of spans told apart: later ones share the numbers of the first.
SPAN, SPANS = 100_000, 4_096


class BatchStore:
    """Published batches; ``output`` is the one that holds every ``key`` seen in a batch."""

    def __init__(self, spark: SparkSession, root: str, output: str, key: str):
        self.spark = spark
        self.root = root
        self.output = output
        self.key = key
        self._known: dict[int, dict] | None = None

    def folder(self, batch_id: int) -> str:
        return os.path.join(self.root, "batches", f"{batch_id:012d}")

    def _manifests(self) -> dict[int, dict]:
        """Published batch id -> manifest: read once when a run starts, then kept up to date.

        Only a missing folder means that there is no history; any other error is raised, since
        starting over from the first state would issue ids again.
        """
        if self._known is None:
            fs, folder = sinks.filesystem(self.spark, os.path.join(self.root, "batches"))
            self._known = {}
            for status in fs.listStatus(folder) if fs.exists(folder) else []:
                found = sinks.manifest(self.spark, status.getPath().toString())
                if found:
                    self._known[int(found["batch"])] = found
        return self._known

    def published(self) -> list[int]:
        """Published batch ids (one small row per batch, never the data)."""
        return sorted(self._manifests())

    def is_published(self, batch_id: int) -> bool:
        return batch_id in self._manifests()

    def latest_before(self, batch_id: int) -> int | None:
        earlier = [b for b in self.published() if b < batch_id]
        return earlier[-1] if earlier else None

    def publish(self, batch_id: int, outputs: dict[str, DataFrame]) -> None:
        sinks.publish(outputs, self.folder(batch_id), str(batch_id), {"spans": self._spans(outputs[self.output])})
        self._manifests()[batch_id] = sinks.manifest(self.spark, self.folder(batch_id))

    def read(self, batch_id: int, name: str) -> DataFrame:
        return sinks.read_published(self.spark, self.folder(batch_id), name)

    def read_all(self, name: str, batches: list[int] | None = None) -> DataFrame | None:
        """One output over every published batch, or the given ones, as a single scan (None without any)."""
        paths = [
            os.path.join(self.folder(b), name, f"attempt={found['attempt']}")
            for b, found in sorted(self._manifests().items()) if batches is None or b in batches
        ]
        return self.spark.read.parquet(*paths) if paths else None

    def _spans(self, rows: DataFrame) -> list[int]:
        """The spans that the rows' keys fall in, at most ``SPANS``."""
        span = F.expr(f"pmod(`{self.key}` div {SPAN}, {SPANS})").alias("span")
        return sorted(r.span for r in rows.select(span).where("span is not null").distinct().collect())

    def sharing(self, rows: DataFrame) -> list[int]:
        """Published batches that may hold a key of the given rows."""
        spans = set(self._spans(rows)) if self.published() else set()
        return [b for b, found in sorted(self._manifests().items()) if "spans" not in found or spans & set(found["spans"])]

    def unseen(self, batch: DataFrame) -> DataFrame:
        """Rows of ``batch`` whose key no earlier batch holds.

        The key column of the batches that may hold one is first reduced to the batch's keys, which
        Spark sends to the scan while they are few, so that the history itself is not shuffled.
        """
        history = self.read_all(self.output, self.sharing(batch))
        if history is None:
            return batch
        seen = history.select(self.key).join(batch.select(self.key).distinct(), self.key, "left_semi").distinct()
        return batch.join(seen, self.key, "left_anti")


def stream_source(spark: SparkSession, reader, source: str):
    """A parquet stream over a table folder, or over one table file inside a data folder."""
    fs, path = sinks.filesystem(spark, source)
    if fs.isFile(path):
        return reader.option("pathGlobFilter", os.path.basename(source)).parquet(os.path.dirname(source))
    return reader.parquet(source)
