"""Customer and product change feeds as streams, keeping the normalized tables current.

Changes count in seq order, however late they arrive. A micro-batch whose changes all follow those
applied before is replayed on top of the last published tables. One with late changes goes back to the
last published tables that hold no later change, and replays from there what has arrived since:
a late create moves the ids of all later ones, so the rows that it names are not the only ones to
change. A seq that arrived before is ignored. Each batch publishes its tables, its changes and the outcomes
of all that it replayed; with the stream's checkpoint every change counts exactly once across restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators import maintenance as MT
from ledgerflow.session import work_folder
from ledgerflow.sources.tables import load
from ledgerflow.streaming.state import BatchStore, stream_source


class ChangeStream:
    """Shared runner for a change-feed stream; ``apply`` does one batch's replay."""

    feed = ""
    key = ""
    tables: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, initial: dict[str, DataFrame], guard: DataFrame, out: str):
        self.spark = spark
        self.initial = initial
        self.guard = guard
        self.store = BatchStore(spark, os.path.join(out, "state"), "changes", "seq")
        self.checkpoint = os.path.join(out, "stream-checkpoint")
        self._history: list[dict] | None = None

    def history(self) -> list[dict]:
        """One small row per published batch, by batch: the seqs it saw and the batch it started from."""
        if self._history is None:
            rows = self.store.read_all("meta")
            self._history = sorted((r.asDict() for r in rows.collect()) if rows is not None else [], key=lambda r: r["batch"])
        return self._history

    def base(self, lowest: int | None) -> dict | None:
        """The last batch whose tables hold no change after the lowest seq that is new since then."""
        for past in reversed(self.history()):
            if lowest is None or past["highest"] is None or past["highest"] < lowest:
                return past
            lowest = lowest if past["lowest"] is None else min(lowest, past["lowest"])
        return None

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.store.is_published(batch_id):
            return
        changes = self.store.unseen(batch).dropDuplicates(["seq"]).checkpoint(eager=True)
        seqs = changes.agg(F.min("seq").alias("lowest"), F.max("seq").alias("highest")).first()
        base = self.base(seqs.lowest)
        if base is None:
            state = dict(self.initial)
            last_id = int(state[self.tables[0]].agg(F.max(self.key).alias("m")).first()["m"] or 0)
        else:
            state, last_id = {t: self.store.read(base["batch"], t) for t in self.tables}, base["last_id"]
        since = [past["batch"] for past in self.history() if base is None or past["batch"] > base["batch"]]
        replayed = changes.unionByName(self.store.read_all("changes", since)) if since else changes
        tables, outcomes = self.apply(state, replayed, last_id)
        created = outcomes.where(F.col("outcome") == MT.CREATED).agg(F.max(self.key).alias("m")).first()["m"]
        seen = [h for h in (seqs.highest, *(past["highest"] for past in self.history())) if h is not None]
        meta = {
            "batch": batch_id, "base": None if base is None else base["batch"], "lowest": seqs.lowest,
            "highest": max(seen, default=None), "last_id": int(max(created or 0, last_id)),
        }
        row = self.spark.createDataFrame([tuple(meta.values())], "batch bigint, base bigint, lowest bigint, highest bigint, last_id bigint")
        self.store.publish(batch_id, {**tables, "outcomes": outcomes, "changes": changes, "meta": row})
        self.history().append(meta)

    def outcomes(self) -> DataFrame | None:
        """One row per change: what became of it in the order of the whole feed so far."""
        past = {h["batch"]: h["base"] for h in self.history()}
        chain, at = [], max(past, default=None)
        while at is not None:
            chain.append(at)
            at = past[at]
        return self.store.read_all("outcomes", chain)

    def run(self, source: str, max_files_per_trigger: int | None = None) -> None:
        reader = self.spark.readStream.schema(schemas.DDL[self.feed])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        query = (
            stream_source(self.spark, reader, source).writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def final(self, name: str) -> DataFrame:
        batches = self.store.published()
        return self.store.read(batches[-1], name) if batches else self.initial[name]


class CustomerStream(ChangeStream):
    feed = "customer_updates"
    key = "customer_id"
    tables = ("customers", "phones")

    def apply(self, state, changes, last_id):
        customers, phones, outcomes = MT.apply_customer_changes(
            state["customers"], state["phones"], self.guard, changes, start_id=last_id
        )
        return {"customers": customers, "phones": phones}, outcomes


class ProductStream(ChangeStream):
    feed = "product_updates"
    key = "product_id"
    tables = ("products",)

    def apply(self, state, changes, last_id):
        products, outcomes = MT.apply_product_changes(state["products"], self.guard, changes, start_id=last_id)
        return {"products": products}, outcomes


def customer_changes_stream(spark: SparkSession, root: str, out: str | None = None,
                            source: str | None = None) -> DataFrame:
    """Stream the customer feed to the end; returns the customers table it leaves."""
    t = load(spark, root)
    job = CustomerStream(spark, {"customers": t.customers, "phones": t.phones}, t.invoices,
                         out or work_folder(spark, "customer_changes_stream"))
    job.run(source or t.path("customer_updates"))
    return job.final("customers").select(*schemas.columns("customers"))


def product_changes_stream(spark: SparkSession, root: str, out: str | None = None,
                           source: str | None = None) -> DataFrame:
    """Stream the product feed to the end; returns the catalog it leaves."""
    t = load(spark, root)
    job = ProductStream(spark, {"products": t.products}, t.invoice_lines,
                        out or work_folder(spark, "product_changes_stream"))
    job.run(source or t.path("product_updates"))
    return job.final("products").select(*schemas.columns("products"))
