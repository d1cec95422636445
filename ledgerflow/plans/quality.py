"""Integrity-check jobs over a data folder: ``job(spark, root) -> DataFrame``.

Checks that quarantine (required columns, document validators) also write the offending and
the clean rows to separate folders under the job's work folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators import quality as Q
from ledgerflow.session import work_folder
from ledgerflow.sources.tables import load


def _normalized(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    t = load(spark, root)
    return {e: getattr(t, e) for e in schemas.NORMALIZED}


def check_required(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    tables = _normalized(spark, root)
    out = out or work_folder(spark, "check_required")
    for entity, df in tables.items():
        clean, bad = Q.split_required(df, entity)
        clean.write.mode("errorifexists").parquet(os.path.join(out, "clean", entity))
        bad.write.mode("errorifexists").parquet(os.path.join(out, "quarantine", entity))
    return Q.check_required(tables)


def check_types(spark: SparkSession, root: str) -> DataFrame:
    """Reads the stored types (not the declared ones), so over-wide values are reported."""
    tables = {e: spark.read.parquet(os.path.join(root, f"{e}.parquet")) for e in schemas.NORMALIZED}
    return Q.check_types(tables)


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_domains(_normalized(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    tables = {e: getattr(t, e) for e in (*schemas.NORMALIZED, *schemas.DOCUMENTS)}
    return Q.check_unique(tables)


def check_references(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_references(_normalized(spark, root))


def validate_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = load(spark, root)
    out = out or work_folder(spark, "validate_documents")
    for name in schemas.DOCUMENTS:
        valid, bad = Q.split_documents(getattr(t, name), name)
        valid.write.mode("errorifexists").parquet(os.path.join(out, "valid", name))
        bad.write.mode("errorifexists").parquet(os.path.join(out, "set_aside", name))
    return Q.validate_documents(t.customer_docs, t.invoice_docs)


def apply_defaults(spark: SparkSession, root: str) -> DataFrame:
    return Q.apply_defaults(load(spark, root).customers)


def reconcile_invoice_totals(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return Q.reconcile_invoice_totals(t.invoices, t.invoice_lines)
