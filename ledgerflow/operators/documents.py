"""Reports over the nested document collections (customer_docs, invoice_docs, products).

Documents carry snapshots: an invoice document freezes the customer's names and each item's
brand and name at sale time, so these reports answer "as sold", unlike their normalized
counterparts, which answer "as the master data is now". Text parameters compare exactly.

Arrays are exploded only after projecting the few nested fields a report needs, so the scan
reads ``items.product_id`` rather than whole documents where it can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import SUM_MONEY
from ledgerflow.schemas import columns

CUSTOMER_DOC_COLS = columns("customer_docs")
INVOICE_DOC_COLS = columns("invoice_docs")
PRODUCT_COLS = columns("products")


def _invoice_customer_ids(invoice_docs: DataFrame) -> DataFrame:
    return invoice_docs.select(F.col("customer.customer_id").alias("customer_id"))


def doc_customers_with_phones(customer_docs: DataFrame) -> DataFrame:
    """Every customer document as stored, phones array included (empty or null kept)."""
    return customer_docs.select(*CUSTOMER_DOC_COLS)


def doc_phones_of_customer(customer_docs: DataFrame, first_name: str, last_name: str) -> DataFrame:
    """Id and phones array of documents whose names equal the parameters exactly."""
    return customer_docs.where(
        (F.col("first_name") == F.lit(first_name)) & (F.col("last_name") == F.lit(last_name))
    ).select("customer_id", "phones")


def doc_phones_with_customer(customer_docs: DataFrame) -> DataFrame:
    """One flat row per embedded phone with its 1-based element_no; no phones, no row."""
    exploded = customer_docs.select(
        "customer_id", "first_name", "last_name", "address", "active",
        F.posexplode("phones").alias("pos", "phone"),
    )
    return exploded.select(
        "customer_id", "first_name", "last_name", "address", "active",
        (F.col("pos") + 1).cast("int").alias("element_no"),
        F.col("phone.area_code").alias("area_code"),
        F.col("phone.phone_number").alias("phone_number"),
        F.col("phone.phone_type").alias("phone_type"),
    )


DOC_PHONES_WITH_CUSTOMER_SQL = """
SELECT customer_id, first_name, last_name, address, active,
       CAST(generate_subscripts(phones, 1) AS INTEGER) AS element_no,
       unnest(phones).area_code AS area_code,
       unnest(phones).phone_number AS phone_number,
       unnest(phones).phone_type AS phone_type
FROM customer_docs
"""


def doc_customers_with_invoices(invoice_docs: DataFrame) -> DataFrame:
    """Customers named in invoice documents, with the snapshot names of their lowest invoice.

    ``min_by`` is a partial aggregate, so a customer holding a large share of invoices is
    combined map-side instead of landing whole in one task.
    """
    picked = invoice_docs.groupBy(F.col("customer.customer_id").alias("customer_id")).agg(
        F.min_by(
            F.struct(
                F.col("customer.first_name").alias("first_name"),
                F.col("customer.last_name").alias("last_name"),
            ),
            F.col("invoice_id"),
        ).alias("snap")
    )
    return picked.select("customer_id", "snap.first_name", "snap.last_name")


DOC_CUSTOMERS_WITH_INVOICES_SQL = """
SELECT customer.customer_id AS customer_id,
       arg_min(customer.first_name, invoice_id) AS first_name,
       arg_min(customer.last_name, invoice_id) AS last_name
FROM invoice_docs GROUP BY customer.customer_id
"""


def doc_customers_without_invoices(customer_docs: DataFrame, invoice_docs: DataFrame) -> DataFrame:
    return customer_docs.select(*CUSTOMER_DOC_COLS).join(
        _invoice_customer_ids(invoice_docs).distinct(), "customer_id", "left_anti"
    )


def doc_invoice_count_by_customer(customer_docs: DataFrame, invoice_docs: DataFrame) -> DataFrame:
    counts = _invoice_customer_ids(invoice_docs).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("invoice_count")
    )
    return (
        customer_docs.select(*CUSTOMER_DOC_COLS)
        .join(counts, "customer_id", "left")
        .withColumn("invoice_count", F.coalesce("invoice_count", F.lit(0)).cast("bigint"))
    )


def doc_invoices_of_customer(invoice_docs: DataFrame, first_name: str, last_name: str) -> DataFrame:
    """Whole invoice documents whose frozen customer names equal the parameters exactly."""
    return invoice_docs.where(
        (F.col("customer.first_name") == F.lit(first_name))
        & (F.col("customer.last_name") == F.lit(last_name))
    ).select(*INVOICE_DOC_COLS)


def doc_invoiced_products(invoice_docs: DataFrame) -> DataFrame:
    """Distinct products in items, with brand and name of the lowest (invoice_id, line_no)."""
    items = invoice_docs.select("invoice_id", F.inline("items")).select(
        "invoice_id", "line_no", "product_id", "brand", "name"
    )
    picked = items.groupBy("product_id").agg(
        F.min_by(F.struct("brand", "name"), F.struct("invoice_id", "line_no")).alias("snap")
    )
    return picked.select("product_id", "snap.brand", "snap.name")


DOC_INVOICED_PRODUCTS_SQL = """
WITH items AS (SELECT invoice_id, unnest(items, recursive := true) FROM invoice_docs)
SELECT product_id,
       arg_min(brand, (invoice_id, line_no)) AS brand,
       arg_min(name, (invoice_id, line_no)) AS name
FROM items GROUP BY product_id
"""


def doc_invoices_with_brand(invoice_docs: DataFrame, brand: str) -> DataFrame:
    """Whole documents holding an item whose frozen brand equals the parameter exactly."""
    return invoice_docs.where(F.exists("items", lambda item: item["brand"] == F.lit(brand))).select(
        *INVOICE_DOC_COLS
    )


def doc_spend_by_customer(invoice_docs: DataFrame) -> DataFrame:
    """Gross spent per customer snapshot (id, first, last); buyers only, one row per name."""
    return invoice_docs.groupBy(
        F.col("customer.customer_id").alias("customer_id"),
        F.col("customer.first_name").alias("first_name"),
        F.col("customer.last_name").alias("last_name"),
    ).agg(F.sum("gross_total").cast(SUM_MONEY).alias("total_spent"))


DOC_SPEND_BY_CUSTOMER_SQL = """
SELECT customer.customer_id AS customer_id, customer.first_name AS first_name,
       customer.last_name AS last_name, sum(gross_total)::DECIMAL(22,2) AS total_spent
FROM invoice_docs GROUP BY 1, 2, 3
"""


def doc_invoices_by_date(invoice_docs: DataFrame) -> DataFrame:
    return invoice_docs.select(*INVOICE_DOC_COLS).orderBy("invoice_date", "invoice_id")


def doc_uninvoiced_products(products: DataFrame, invoice_docs: DataFrame) -> DataFrame:
    """Catalog products that appear in no invoice document's items."""
    sold = invoice_docs.select(F.explode("items.product_id").alias("product_id"))
    return products.select(*PRODUCT_COLS).join(sold.distinct(), "product_id", "left_anti")


DOC_UNINVOICED_PRODUCTS_SQL = """
SELECT * FROM products p
WHERE NOT EXISTS (
  SELECT 1 FROM (SELECT unnest(items).product_id AS pid FROM invoice_docs) s
  WHERE s.pid = p.product_id)
"""


# Reference SQL for the remaining document reports (exact text comparison, stored order).
_CUSTOMER_DOC_COLS = "customer_id, first_name, last_name, address, active, phones"
_INVOICE_DOC_COLS = "invoice_id, invoice_date, customer, items, net_total, vat, gross_total"

DOC_CUSTOMERS_WITH_PHONES_SQL = f"SELECT {_CUSTOMER_DOC_COLS} FROM customer_docs"

DOC_PHONES_OF_CUSTOMER_SQL = """
SELECT customer_id, phones FROM customer_docs WHERE first_name = :first AND last_name = :last
"""

DOC_CUSTOMERS_WITHOUT_INVOICES_SQL = f"""
SELECT {_CUSTOMER_DOC_COLS} FROM customer_docs c
WHERE NOT EXISTS (SELECT 1 FROM invoice_docs i WHERE i.customer.customer_id = c.customer_id)
"""

DOC_INVOICE_COUNT_BY_CUSTOMER_SQL = """
SELECT c.customer_id, c.first_name, c.last_name, c.address, c.active, c.phones,
       coalesce(n.invoice_count, 0) AS invoice_count
FROM customer_docs c
LEFT JOIN (SELECT customer.customer_id AS customer_id, count(*) AS invoice_count
           FROM invoice_docs GROUP BY 1) n ON n.customer_id = c.customer_id
"""

DOC_INVOICES_OF_CUSTOMER_SQL = f"""
SELECT {_INVOICE_DOC_COLS} FROM invoice_docs
WHERE customer.first_name = :first AND customer.last_name = :doc_last
"""

DOC_INVOICES_WITH_BRAND_SQL = f"""
SELECT {_INVOICE_DOC_COLS} FROM invoice_docs
WHERE list_contains(list_transform(items, lambda x: x.brand), :brand)
"""

DOC_INVOICES_BY_DATE_SQL = f"SELECT {_INVOICE_DOC_COLS} FROM invoice_docs ORDER BY invoice_date, invoice_id"
