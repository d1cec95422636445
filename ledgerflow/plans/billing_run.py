"""The scheduled billing run: one entry point for the day's work.

Steps, each published under ``out/<step>`` with a manifest so a restarted run skips what
already finished and never issues an invoice twice:

1. ``master``    ingest raw customers, phones and products (defaults, quarantine);
2. ``sales``     ingest raw invoice headers and lines against the clean master data;
3. ``documents`` ingest the document collections, setting aside invalid documents;
4. ``invoicing`` create invoices from the day's requests against the clean tables;
5. ``store``     the sales tables and catalog after the run (history plus new invoices,
                 stock reduced) and the document store, stored documents untouched, with one for
                 every clean invoice that had none;
6. ``reports``   spend and invoice counts per customer over the updated tables.

Returns one row per (step, output) with its row count.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import ingest as I
from ledgerflow.operators import modeling as M
from ledgerflow.operators import reports as R
from ledgerflow.plans.invoicing import decide, default_run_date, last_invoice_id
from ledgerflow.session import work_folder
from ledgerflow.sources import sinks
from ledgerflow.sources.tables import load


def _step(spark: SparkSession, out: str, name: str, build: Callable[[], dict[str, DataFrame]],
          batch: str) -> dict[str, DataFrame]:
    folder = os.path.join(out, name)
    if not sinks.is_published(spark, folder, batch):
        sinks.publish(build(), folder, batch)
    return {o: sinks.read_published(spark, folder, o) for o in sinks.manifest(spark, folder)["outputs"]}


def billing_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = load(spark, root)
    out = out or work_folder(spark, "billing_run")
    run_date = default_run_date(t.invoice_requests)
    batch = f"{sinks.input_id(spark, root)}-{run_date}"

    def master():
        tables, quarantine = I.ingest_master_data(t.customers, t.phones, t.products)
        return {**tables, "quarantine": quarantine}

    m = _step(spark, out, "master", master, batch)

    def sales():
        tables, quarantine = I.ingest_sales_history(t.invoices, t.invoice_lines, m["customers"], m["products"])
        return {**tables, "quarantine": quarantine}

    s = _step(spark, out, "sales", sales, batch)

    def documents():
        tables, aside = I.ingest_documents(t.customer_docs, t.invoice_docs)
        return {**tables, "set_aside": aside}

    d = _step(spark, out, "documents", documents, batch)

    def invoicing():
        # Numbers of invoices in quarantine or only in the document store are taken too.
        start = max(last_invoice_id(t.invoices), last_invoice_id(t.invoice_docs))
        o = decide(t.invoice_requests, m["customers"], m["products"], None, run_date, start_id=start)
        return {k: o[k] for k in ("results", "invoices", "lines", "products", "rejects")}

    inv = _step(spark, out, "invoicing", invoicing, batch)

    def store():
        invoices = s["invoices"].unionByName(inv["invoices"])
        lines = s["invoice_lines"].unionByName(inv["lines"])
        docs = M.sync_invoice_docs(d["invoice_docs"], invoices, lines, m["customers"], inv["products"])
        return {"invoices": invoices, "invoice_lines": lines, "products": inv["products"], "invoice_docs": docs}

    st = _step(spark, out, "store", store, batch)

    def reports():
        return {
            "spend_by_customer": R.spend_by_customer(m["customers"], st["invoices"]),
            "invoice_count_by_customer": R.invoice_count_by_customer(m["customers"], st["invoices"]),
        }

    rp = _step(spark, out, "reports", reports, batch)
    summary = []
    for step, outputs in (("master", m), ("sales", s), ("documents", d), ("invoicing", inv), ("store", st), ("reports", rp)):
        for name, df in outputs.items():
            summary.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(step).alias("step"), F.lit(name).alias("output"), "rows"))
    result = summary[0]
    for df in summary[1:]:
        result = result.unionByName(df)
    return result
