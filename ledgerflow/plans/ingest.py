"""Ingest jobs: raw folder in, clean tables and a quarantine out (``job(spark, root)``).

Clean tables are written with :func:`ledgerflow.sources.sinks.write_table` in overwrite
mode into the job's output folder, so a rerun produces a new version with the same rows and
never doubles them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import ingest as I
from ledgerflow.operators import json_documents as J
from ledgerflow.session import work_folder
from ledgerflow.sources import sinks
from ledgerflow.sources.tables import load


def _store(tables: dict[str, DataFrame], quarantine: DataFrame, out: str) -> DataFrame:
    for name, df in tables.items():
        sinks.write_table(df, os.path.join(out, name), "overwrite")
    sinks.write_table(quarantine, os.path.join(out, "quarantine"), "overwrite")
    return sinks.read_versioned(quarantine.sparkSession, os.path.join(out, "quarantine"))


def ingest_sales_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = load(spark, root)
    tables, quarantine = I.ingest_sales_history(t.invoices, t.invoice_lines, t.customers, t.products)
    return _store(tables, quarantine, out or work_folder(spark, "ingest_sales_history"))


def ingest_master_data(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = load(spark, root)
    tables, quarantine = I.ingest_master_data(t.customers, t.phones, t.products)
    return _store(tables, quarantine, out or work_folder(spark, "ingest_master_data"))


def ingest_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = load(spark, root)
    tables, aside = I.ingest_documents(t.customer_docs, t.invoice_docs)
    return _store(tables, aside, out or work_folder(spark, "ingest_documents"))


def load_json_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load delivered JSON texts into typed collections; returns each text's outcome.

    The collections and the texts set aside are published together, so a rerun into the same
    folder loads no document twice.
    """
    out = out or work_folder(spark, "load_json_documents")
    batch = sinks.input_id(spark, root)
    if not sinks.is_published(spark, out, batch):
        tables, outcomes = J.load_json_documents(load(spark, root).raw_documents)
        sinks.publish({**tables, "outcomes": outcomes}, out, batch)
    return sinks.read_published(spark, out, "outcomes")
