"""Report jobs bound to a data folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding one Parquet table per entity (``customers.parquet`` ...).
Name and brand parameters default to values a demo catalog contains and can be overridden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import documents as D
from ledgerflow.operators import forecast
from ledgerflow.operators import reports as R
from ledgerflow.session import checkpoint_root
from ledgerflow.sources.tables import load

FIRST_NAME = "Orlavin"
LAST_NAME = "Quessendre"
DOC_LAST_NAME = "Quessendre-Tamm"
BRAND = "Vantrel"


def customers_with_phones(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return R.customers_with_phones(t.customers, t.phones)


def phones_of_customer(spark: SparkSession, root: str, first_name: str = FIRST_NAME,
                       last_name: str = LAST_NAME) -> DataFrame:
    t = load(spark, root)
    return R.phones_of_customer(t.customers, t.phones, first_name, last_name)


def phones_with_customer(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return R.phones_with_customer(t.phones, t.customers)


def customers_with_invoices(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return R.customers_with_invoices(t.customers, t.invoices)


def customers_without_invoices(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return R.customers_without_invoices(t.customers, t.invoices)


def invoice_count_by_customer(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return R.invoice_count_by_customer(t.customers, t.invoices)


def invoices_of_customer(spark: SparkSession, root: str, first_name: str = FIRST_NAME,
                         last_name: str = LAST_NAME) -> DataFrame:
    t = load(spark, root)
    return R.invoices_of_customer(t.invoices, t.customers, first_name, last_name)


def invoiced_products(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return R.invoiced_products(t.products, t.invoice_lines)


def invoices_with_brand(spark: SparkSession, root: str, brand: str = BRAND) -> DataFrame:
    t = load(spark, root)
    return R.invoices_with_brand(t.invoices, t.invoice_lines, t.products, brand)


def spend_by_customer(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return R.spend_by_customer(t.customers, t.invoices)


def invoices_by_date(spark: SparkSession, root: str) -> DataFrame:
    return R.invoices_by_date(load(spark, root).invoices)


def uninvoiced_products(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return R.uninvoiced_products(t.products, t.invoice_lines)


def sales_by_month(spark: SparkSession, root: str) -> DataFrame:
    return R.sales_by_month(load(spark, root).invoices)


def companion_products(spark: SparkSession, root: str) -> DataFrame:
    return R.companion_products(load(spark, root).invoice_lines)


def repeated_invoices(spark: SparkSession, root: str, max_days: int = 30) -> DataFrame:
    t = load(spark, root)
    return R.repeated_invoices(t.invoices, t.invoice_lines, max_days)


def forecast_demand(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    checkpoint_root(spark)
    return forecast.forecast_demand(t.products, t.invoices, t.invoice_lines)


def customer_activity(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return R.customer_activity(t.customers, t.invoices)


def product_sales(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return R.product_sales(t.products, t.invoice_lines)


def doc_customers_with_phones(spark: SparkSession, root: str) -> DataFrame:
    return D.doc_customers_with_phones(load(spark, root).customer_docs)


def doc_phones_of_customer(spark: SparkSession, root: str, first_name: str = FIRST_NAME,
                           last_name: str = LAST_NAME) -> DataFrame:
    return D.doc_phones_of_customer(load(spark, root).customer_docs, first_name, last_name)


def doc_phones_with_customer(spark: SparkSession, root: str) -> DataFrame:
    return D.doc_phones_with_customer(load(spark, root).customer_docs)


def doc_customers_with_invoices(spark: SparkSession, root: str) -> DataFrame:
    return D.doc_customers_with_invoices(load(spark, root).invoice_docs)


def doc_customers_without_invoices(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return D.doc_customers_without_invoices(t.customer_docs, t.invoice_docs)


def doc_invoice_count_by_customer(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return D.doc_invoice_count_by_customer(t.customer_docs, t.invoice_docs)


def doc_invoices_of_customer(spark: SparkSession, root: str, first_name: str = FIRST_NAME,
                             last_name: str = DOC_LAST_NAME) -> DataFrame:
    return D.doc_invoices_of_customer(load(spark, root).invoice_docs, first_name, last_name)


def doc_invoiced_products(spark: SparkSession, root: str) -> DataFrame:
    return D.doc_invoiced_products(load(spark, root).invoice_docs)


def doc_invoices_with_brand(spark: SparkSession, root: str, brand: str = BRAND) -> DataFrame:
    return D.doc_invoices_with_brand(load(spark, root).invoice_docs, brand)


def doc_spend_by_customer(spark: SparkSession, root: str) -> DataFrame:
    return D.doc_spend_by_customer(load(spark, root).invoice_docs)


def doc_invoices_by_date(spark: SparkSession, root: str) -> DataFrame:
    return D.doc_invoices_by_date(load(spark, root).invoice_docs)


def doc_uninvoiced_products(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root)
    return D.doc_uninvoiced_products(t.products, t.invoice_docs)
