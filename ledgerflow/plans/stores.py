"""Jobs that read, write, convert and reconcile the two stores: ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators import documents as D
from ledgerflow.operators import modeling as M
from ledgerflow.operators import reports as R
from ledgerflow.session import checkpoint_root, work_folder
from ledgerflow.sources import document_index, sinks
from ledgerflow.sources.tables import load, read_documents
from ledgerflow.sources.tables import read_table as scan


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """invoice_lines under its declared schema."""
    return scan(spark, os.path.join(root, "invoice_lines.parquet"), "invoice_lines")


READ_TABLE_SQL = """
SELECT invoice_id, line_no, quantity, product_id, unit_price, discount_pct, subtotal FROM invoice_lines
"""


def read_invoice_documents(spark: SparkSession, root: str) -> DataFrame:
    """invoice_docs under its declared nested schema."""
    return read_documents(spark, os.path.join(root, "invoice_docs.parquet"), "invoice_docs")


READ_DOCUMENTS_SQL = """
SELECT invoice_id, invoice_date, customer, items, net_total, vat, gross_total FROM invoice_docs
"""


def write_clustered(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Lay out invoices by month and customer and lines by product; return invoices read back."""
    t = load(spark, root)
    out = out or work_folder(spark, "write_clustered")
    sinks.write_clustered_invoices(t.invoices, os.path.join(out, "invoices"))
    sinks.write_clustered_lines(t.invoice_lines, os.path.join(out, "invoice_lines"))
    return sinks.read_clustered_invoices(spark, os.path.join(out, "invoices"))


def store_invoices(spark: SparkSession, root: str, new_rows: DataFrame, mode: str = "append",
                   store: str | None = None) -> DataFrame:
    """Load the invoice table into a versioned store, then add ``new_rows`` to it.

    The first call copies the folder's invoices into the store. ``append`` adds those new rows
    whose invoice_id the store lacks to the current version, so repeating it changes nothing; ``overwrite`` starts a new version holding only them, so a failed
    overwrite leaves the previous version readable. Returns the store as read back.
    """
    store = store or os.path.join(work_folder(spark, "store_invoices"), "invoices")
    if sinks.current_version(spark, store) is None:
        sinks.write_table(load(spark, root).invoices, store, "append")
    new_rows = new_rows.select(*schemas.columns("invoices"))
    if mode == "append":
        stored = sinks.read_versioned(spark, store).select("invoice_id")
        stored = stored.join(new_rows.select("invoice_id"), "invoice_id", "left_semi").distinct()
        new_rows = new_rows.join(stored, "invoice_id", "left_anti").checkpoint(eager=True)
    sinks.write_table(new_rows, store, mode)
    return sinks.read_versioned(spark, store).select(*schemas.columns("invoices"))


def nest_customers(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return M.nest_customers(t.customers, t.phones)


def nest_invoices(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return M.nest_invoices(t.invoices, t.invoice_lines, t.customers, t.products)


def flatten_invoices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Lines of the invoice documents; the headers are written beside them."""
    docs = load(spark, root).invoice_docs
    out = out or work_folder(spark, "flatten_invoices")
    M.flatten_headers(docs).write.mode("errorifexists").parquet(os.path.join(out, "invoices"))
    return M.flatten_invoices(docs)


def sync_invoice_docs(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Copy the document store once, then append documents for invoices it lacks.

    Running it again against the same store appends nothing: the missing set is computed
    against the store as it now stands.
    """
    t = load(spark, root)
    store = store or os.path.join(work_folder(spark, "sync_invoice_docs"), "invoice_docs")
    if sinks.current_version(spark, store) is None:
        sinks.write_table(t.invoice_docs, store, "append")
    current = sinks.read_versioned(spark, store)
    new_headers = M.missing_documents(current, t.invoices)
    new_lines = t.invoice_lines.join(new_headers.select("invoice_id"), "invoice_id", "left_semi")
    new_docs = M.nest_invoices(new_headers, new_lines, t.customers, t.products).checkpoint(eager=True)
    if not new_docs.isEmpty():
        sinks.write_table(new_docs, store, "append")
    return sinks.read_versioned(spark, store).select(*schemas.columns("invoice_docs"))


def sync_customer_docs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bring the customer documents in line with customers and phones; returns each customer's outcome.

    The new collection and the outcomes are published together in a new folder; the input stays as it is.
    """
    t = load(spark, root)
    out = out or work_folder(spark, "sync_customer_docs")
    batch = sinks.input_id(spark, root)
    if not sinks.is_published(spark, out, batch):
        checkpoint_root(spark)
        compared = M.compare_customer_docs(t.customer_docs, t.customers, t.phones).checkpoint()
        outcomes = compared.select("customer_id", "outcome", "changed")
        sinks.publish({"customer_docs": M.synced_customer_docs(compared), "outcomes": outcomes}, out, batch)
    return sinks.read_published(spark, out, "outcomes")


def index_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Lay out the collections for searches by customer name, product brand and item brand.

    Returns what each search finds: lookup, value, last_name, document_id. Search one value with
    :func:`ledgerflow.sources.document_index.find_documents` in the folder named after the lookup.
    """
    t = load(spark, root)
    out = out or work_folder(spark, "index_documents")
    collections = {"customer_name": t.customer_docs, "product_brand": t.products, "item_brand": t.invoice_docs}
    found = []
    for lookup, docs in collections.items():
        document_index.add_documents(docs, os.path.join(out, lookup), lookup)
        found.append(document_index.found_by_value(spark, os.path.join(out, lookup), lookup))
    return reduce(DataFrame.unionByName, found)


def repair_invoices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bring stored totals and documents back in line with the invoice lines; returns the documents.

    The repaired headers and documents are published together in a new folder.
    """
    t = load(spark, root)
    out = out or work_folder(spark, "repair_invoices")
    batch = sinks.input_id(spark, root)
    if not sinks.is_published(spark, out, batch):
        checkpoint_root(spark)
        invoices = M.repair_totals(t.invoices, t.invoice_lines).checkpoint()
        docs = M.repair_documents(t.invoice_docs, invoices, t.invoice_lines, t.customers, t.products)
        sinks.publish({"invoices": invoices, "invoice_docs": docs}, out, batch)
    return sinks.read_published(spark, out, "invoice_docs")


def reconcile_stores(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return M.reconcile_stores(t.invoice_docs, t.invoices, t.invoice_lines)


def snapshot_name_drift(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return M.snapshot_name_drift(t.invoice_docs, t.customers)


def export_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    docs = load(spark, root).invoice_docs
    out = out or work_folder(spark, "export_documents")
    sinks.export_documents(docs, os.path.join(out, "invoice_docs.json"))
    return spark.read.text(os.path.join(out, "invoice_docs.json")).select(
        F.get_json_object("value", "$.invoice_id").cast("bigint").alias("invoice_id"),
        F.col("value").alias("doc"),
    )


VIEWS = {
    "invoices_by_date": lambda t: R.invoices_by_date(t.invoices),
    "uninvoiced_products": lambda t: R.uninvoiced_products(t.products, t.invoice_lines),
    "doc_invoices_by_date": lambda t: D.doc_invoices_by_date(t.invoice_docs),
    "doc_uninvoiced_products": lambda t: D.doc_uninvoiced_products(t.products, t.invoice_docs),
}


def register_views(spark: SparkSession, root: str) -> DataFrame:
    """Register tables, collections and the four stored views as temp views.

    Returns one row per registered name with its row count, computed through the views.
    """
    t = load(spark, root)
    names = [*schemas.NORMALIZED, *schemas.DOCUMENTS]
    for name in names:
        getattr(t, name).createOrReplaceTempView(name)
    for name, build in VIEWS.items():
        build(t).createOrReplaceTempView(name)
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("view_name"), "rows")
        for name in [*names, *VIEWS]
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
