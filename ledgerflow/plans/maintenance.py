"""Master-data maintenance jobs over a data folder: ``job(spark, root) -> DataFrame``.

Each job reads the current tables and a change feed, writes the new table versions under its
work folder (inputs are never overwritten) and returns the result the job reports. Whole-feed
replays publish their outputs with a manifest, so a rerun into the same folder applies no
change twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import doc_maintenance as DM
from ledgerflow.operators import key_changes as KC
from ledgerflow.operators import maintenance as MT
from ledgerflow.session import work_folder
from ledgerflow.sources import sinks
from ledgerflow.sources.tables import load


def _write(df: DataFrame, out: str, name: str) -> None:
    df.write.mode("errorifexists").parquet(os.path.join(out, name))


def create_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = load(spark, root)
    table, outcomes = MT.create_customers(t.customers, t.customer_updates)
    _write(table, out or work_folder(spark, "create_customers"), "customers")
    return outcomes


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return MT.assign_ids(t.customers, t.customer_updates)


def patch_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = load(spark, root)
    table, outcomes = MT.patch_customers(t.customers, t.customer_updates)
    _write(outcomes, out or work_folder(spark, "patch_customers"), "outcomes")
    return table


def deactivate_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = load(spark, root)
    table, outcomes = MT.deactivate_customers(t.customers, t.customer_updates)
    _write(outcomes, out or work_folder(spark, "deactivate_customers"), "outcomes")
    return table


def delete_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = load(spark, root)
    customers, phones, outcomes = MT.delete_customers(t.customers, t.phones, t.invoices, t.customer_updates)
    out = out or work_folder(spark, "delete_customers")
    _write(customers, out, "customers")
    _write(phones, out, "phones")
    return outcomes


def rekey_customers(spark: SparkSession, root: str, mapping: DataFrame, out: str | None = None) -> DataFrame:
    """Move customer ids by ``mapping(old_id, new_id)`` across customers, phones and invoices.

    The three rewritten tables and the list of moved rows are published together, so a rerun
    into the same folder reuses them; returns the moved rows.
    """
    t = load(spark, root)
    out = out or work_folder(spark, "rekey_customers")
    batch = sinks.input_id(spark, root)
    if not sinks.is_published(spark, out, batch):
        tables, moves = MT.rekey(t.customers, t.phones, t.invoices, mapping)
        sinks.publish({**tables, "moves": moves}, out, batch)
    return sinks.read_published(spark, out, "moves")


def create_products(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = load(spark, root)
    table, outcomes = MT.create_products(t.products, t.product_updates)
    _write(table, out or work_folder(spark, "create_products"), "products")
    return outcomes


def patch_products(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = load(spark, root)
    table, outcomes = MT.patch_products(t.products, t.product_updates)
    _write(outcomes, out or work_folder(spark, "patch_products"), "outcomes")
    return table


def delete_restricted(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = load(spark, root)
    table, outcomes = MT.delete_restricted(t.products, t.invoice_lines, t.product_updates)
    _write(table, out or work_folder(spark, "delete_restricted"), "products")
    return outcomes


def apply_customer_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = load(spark, root)
    out = out or work_folder(spark, "apply_customer_changes")
    batch = sinks.input_id(spark, root)
    if not sinks.is_published(spark, out, batch):
        customers, phones, outcomes = MT.apply_customer_changes(
            t.customers, t.phones, t.invoices, t.customer_updates
        )
        sinks.publish({"customers": customers, "phones": phones, "outcomes": outcomes}, out, batch)
    return sinks.read_published(spark, out, "outcomes")


def apply_product_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = load(spark, root)
    out = out or work_folder(spark, "apply_product_changes")
    batch = sinks.input_id(spark, root)
    if not sinks.is_published(spark, out, batch):
        products, outcomes = MT.apply_product_changes(t.products, t.invoice_lines, t.product_updates)
        sinks.publish({"products": products, "outcomes": outcomes}, out, batch)
    return sinks.read_published(spark, out, "outcomes")


def product_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every product, from the catalog through the change feed."""
    t = load(spark, root)
    return MT.product_history(t.products, t.invoice_lines, t.product_updates)


def apply_key_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Move and delete product and invoice keys; the three rewritten tables are published together."""
    t = load(spark, root)
    out = out or work_folder(spark, "apply_key_changes")
    batch = sinks.input_id(spark, root)
    if not sinks.is_published(spark, out, batch):
        tables, outcomes = KC.apply_key_changes(t.products, t.invoices, t.invoice_lines, t.key_changes)
        sinks.publish({**tables, "outcomes": outcomes}, out, batch)
    return sinks.read_published(spark, out, "outcomes")


def doc_create_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = load(spark, root)
    docs, outcomes = DM.doc_create(t.customer_docs, t.customer_updates, DM.CUSTOMER_DOCS)
    _write(docs, out or work_folder(spark, "doc_create_customers"), "customer_docs")
    return outcomes


def doc_set_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = load(spark, root)
    docs, outcomes = DM.doc_set(t.customer_docs, t.customer_updates, DM.CUSTOMER_DOCS)
    _write(outcomes, out or work_folder(spark, "doc_set_customers"), "outcomes")
    return docs


def doc_deactivate_customers(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return DM.doc_deactivate_customers(t.customer_docs, t.customer_updates)


def doc_delete_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = load(spark, root)
    docs, outcomes = DM.doc_delete_customers(t.customer_docs, t.customer_updates)
    _write(outcomes, out or work_folder(spark, "doc_delete_customers"), "outcomes")
    return docs


def doc_create_products(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = load(spark, root)
    docs, outcomes = DM.doc_create(t.products, t.product_updates, DM.PRODUCT_DOCS)
    _write(docs, out or work_folder(spark, "doc_create_products"), "products")
    return outcomes


def doc_set_products(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = load(spark, root)
    docs, outcomes = DM.doc_set(t.products, t.product_updates, DM.PRODUCT_DOCS)
    _write(outcomes, out or work_folder(spark, "doc_set_products"), "outcomes")
    return docs


def apply_customer_doc_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = load(spark, root)
    out = out or work_folder(spark, "apply_customer_doc_changes")
    batch = sinks.input_id(spark, root)
    if not sinks.is_published(spark, out, batch):
        docs, outcomes = DM.apply_customer_doc_changes(t.customer_docs, t.customer_updates)
        sinks.publish({"customer_docs": docs, "outcomes": outcomes}, out, batch)
    return sinks.read_published(spark, out, "outcomes")


def apply_product_doc_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = load(spark, root)
    out = out or work_folder(spark, "apply_product_doc_changes")
    batch = sinks.input_id(spark, root)
    if not sinks.is_published(spark, out, batch):
        docs, outcomes = DM.apply_product_doc_changes(t.products, t.product_updates)
        sinks.publish({"products": docs, "outcomes": outcomes}, out, batch)
    return sinks.read_published(spark, out, "outcomes")
