"""Invoice requests as a stream: decided on arrival, stock carried from batch to batch.

The request table is read with Structured Streaming; every micro-batch is decided with the
batch logic of :mod:`ledgerflow.plans.invoicing` in order of (received_at, request_id),
against the stock the previous batch left and with invoice ids continuing after the last one
issued. A request id seen in an earlier batch is ignored, so the earliest arrival wins.

Per batch the job publishes the decisions, new invoices and lines, rejects and the catalog
with current stock (see :class:`ledgerflow.streaming.state.BatchStore`); the stream's own
checkpoint records progress, so a restart resumes without losing or repeating a request.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators.billing import counted_requests
from ledgerflow.plans.invoicing import RESULT_COLS, decide, last_invoice_id
from ledgerflow.session import work_folder
from ledgerflow.sources.tables import load
from ledgerflow.streaming.state import BatchStore, stream_source


class InvoiceStream:
    def __init__(self, spark: SparkSession, customers: DataFrame, products: DataFrame,
                 invoices: DataFrame, out: str):
        self.spark = spark
        self.customers = customers
        self.products = products
        self.invoices = invoices
        self.store = BatchStore(spark, os.path.join(out, "state"), "results", "request_id")
        self.checkpoint = os.path.join(out, "stream-checkpoint")

    def _previous(self, batch_id: int):
        prev = self.store.latest_before(batch_id)
        if prev is None:
            return self.products, last_invoice_id(self.invoices), None
        meta = self.store.read(prev, "meta").first()
        return self.store.read(prev, "products"), int(meta["last_invoice_id"]), prev

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.store.is_published(batch_id):
            return
        products, last_id, _ = self._previous(batch_id)
        fresh = self.store.unseen(counted_requests(batch)).checkpoint(eager=True)
        out = decide(fresh, self.customers, products, None, start_id=last_id, by_arrival=True)
        results = out["results"]
        top = results.agg(F.max("invoice_id").alias("m")).first()["m"]
        meta = self.spark.createDataFrame([(int(top or last_id),)], "last_invoice_id bigint")
        self.store.publish(batch_id, {
            "results": results, "invoices": out["invoices"], "lines": out["lines"],
            "rejects": out["rejects"], "products": out["products"], "meta": meta,
        })

    def run(self, source: str, max_files_per_trigger: int | None = None) -> None:
        reader = self.spark.readStream.schema(schemas.DDL["invoice_requests"])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = stream_source(self.spark, reader, source)
        query = (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def results(self) -> DataFrame:
        got = self.store.read_all("results")
        return got.select(*RESULT_COLS) if got is not None else None


def create_invoices_stream(spark: SparkSession, root: str, out: str | None = None,
                           source: str | None = None) -> DataFrame:
    """Run the request stream over ``source`` (default: the folder's request table) to the end."""
    t = load(spark, root)
    out = out or work_folder(spark, "create_invoices_stream")
    job = InvoiceStream(spark, t.customers, t.products, t.invoices, out)
    job.run(source or t.path("invoice_requests"))
    return job.results()
