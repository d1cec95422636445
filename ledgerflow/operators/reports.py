"""Reports over the normalized tables (customers, phones, products, invoices, invoice_lines).

Every report is a declarative DataFrame plan: existence questions are semi/anti joins (never
a join plus DISTINCT or an outer join plus IS NULL), counts and sums are aggregated before they
are joined to the dimension, and name or brand filters are applied to the dimension before it
meets the fact table. No report filters on ``active``.

Name and brand parameters compare under the store's collation (case, accents and trailing
spaces ignored; leading spaces count); see :mod:`ledgerflow.functions.text`.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the tables registered under
their own names; the tests compare both. ``:first``, ``:last`` and ``:brand`` are filled in
by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import SUM_MONEY, dec
from ledgerflow.functions.ordered import add_chunks, last_before
from ledgerflow.functions.text import same_text

CUSTOMER_COLS = ["customer_id", "first_name", "last_name", "address", "active"]
PHONE_COLS = ["area_code", "phone_number", "phone_type"]
INVOICE_COLS = ["invoice_id", "invoice_date", "net_total", "vat", "gross_total", "customer_id"]
PRODUCT_COLS = ["product_id", "brand", "name", "description", "unit_price", "stock"]


def customers_with_phones(customers: DataFrame, phones: DataFrame) -> DataFrame:
    """A row per (customer, phone) pair; customers without phones and orphan phones drop out."""
    return customers.select(*CUSTOMER_COLS).join(
        phones.select("customer_id", *PHONE_COLS), "customer_id", "inner"
    )


CUSTOMERS_WITH_PHONES_SQL = """
SELECT c.customer_id, c.first_name, c.last_name, c.address, c.active,
       p.area_code, p.phone_number, p.phone_type
FROM customers c JOIN phones p ON p.customer_id = c.customer_id
"""


def _customers_named(customers: DataFrame, first_name: str, last_name: str) -> DataFrame:
    return customers.where(same_text("first_name", first_name) & same_text("last_name", last_name))


def phones_of_customer(
    customers: DataFrame, phones: DataFrame, first_name: str, last_name: str
) -> DataFrame:
    """Phones of every customer whose current name matches (collated)."""
    matched = _customers_named(customers, first_name, last_name).select("customer_id")
    return phones.select("customer_id", *PHONE_COLS).join(matched, "customer_id", "left_semi")


PHONES_OF_CUSTOMER_SQL = """
SELECT p.customer_id, p.area_code, p.phone_number, p.phone_type
FROM phones p
WHERE p.customer_id IN (
  SELECT customer_id FROM customers
  WHERE lower(strip_accents(rtrim(first_name))) = lower(strip_accents(rtrim(:first)))
    AND lower(strip_accents(rtrim(last_name))) = lower(strip_accents(rtrim(:last))))
"""


def phones_with_customer(phones: DataFrame, customers: DataFrame) -> DataFrame:
    """Every phone row, then its customer's columns; an orphan phone shows them all null."""
    p = phones.select(F.col("customer_id").alias("_phone_customer"), *PHONE_COLS)
    c = customers.select(*CUSTOMER_COLS)
    joined = p.join(c, p["_phone_customer"] == c["customer_id"], "left")
    return joined.select(*PHONE_COLS, *CUSTOMER_COLS)


PHONES_WITH_CUSTOMER_SQL = """
SELECT p.area_code, p.phone_number, p.phone_type,
       c.customer_id, c.first_name, c.last_name, c.address, c.active
FROM phones p LEFT JOIN customers c ON c.customer_id = p.customer_id
"""


def customers_with_invoices(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    return customers.select(*CUSTOMER_COLS).join(
        invoices.select("customer_id").distinct(), "customer_id", "left_semi"
    )


CUSTOMERS_WITH_INVOICES_SQL = """
SELECT * FROM customers c WHERE EXISTS (SELECT 1 FROM invoices i WHERE i.customer_id = c.customer_id)
"""


def customers_without_invoices(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    return customers.select(*CUSTOMER_COLS).join(
        invoices.select("customer_id").distinct(), "customer_id", "left_anti"
    )


CUSTOMERS_WITHOUT_INVOICES_SQL = """
SELECT * FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM invoices i WHERE i.customer_id = c.customer_id)
"""


def invoice_count_by_customer(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Every customer with its invoice count, 0 included; counts are aggregated before the join."""
    counts = invoices.groupBy("customer_id").agg(F.count(F.lit(1)).alias("invoice_count"))
    return (
        customers.select(*CUSTOMER_COLS)
        .join(counts, "customer_id", "left")
        .withColumn("invoice_count", F.coalesce("invoice_count", F.lit(0)).cast("bigint"))
    )


INVOICE_COUNT_BY_CUSTOMER_SQL = """
SELECT c.*, coalesce(n.invoice_count, 0)::BIGINT AS invoice_count
FROM customers c
LEFT JOIN (SELECT customer_id, count(*) AS invoice_count FROM invoices GROUP BY customer_id) n
  ON n.customer_id = c.customer_id
"""


def invoices_of_customer(
    invoices: DataFrame, customers: DataFrame, first_name: str, last_name: str
) -> DataFrame:
    """Invoice headers of customers whose current name matches (collated)."""
    matched = _customers_named(customers, first_name, last_name).select("customer_id")
    return invoices.select(*INVOICE_COLS).join(matched, "customer_id", "left_semi").select(
        *INVOICE_COLS
    )


INVOICES_OF_CUSTOMER_SQL = """
SELECT i.* FROM invoices i
WHERE i.customer_id IN (
  SELECT customer_id FROM customers
  WHERE lower(strip_accents(rtrim(first_name))) = lower(strip_accents(rtrim(:first)))
    AND lower(strip_accents(rtrim(last_name))) = lower(strip_accents(rtrim(:last))))
"""


def invoiced_products(products: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    return products.select(*PRODUCT_COLS).join(
        invoice_lines.select("product_id").distinct(), "product_id", "left_semi"
    )


INVOICED_PRODUCTS_SQL = """
SELECT * FROM products p WHERE EXISTS (SELECT 1 FROM invoice_lines l WHERE l.product_id = p.product_id)
"""


def invoices_with_brand(
    invoices: DataFrame, invoice_lines: DataFrame, products: DataFrame, brand: str
) -> DataFrame:
    """Headers with a line whose product currently has the brand (collated), each once.

    The plan starts from the filtered products, so the line scan is reduced by a semi join
    before the headers are touched.
    """
    branded = products.where(same_text("brand", brand)).select("product_id")
    lines = invoice_lines.select("invoice_id", "product_id").join(branded, "product_id", "left_semi")
    return invoices.select(*INVOICE_COLS).join(lines.select("invoice_id"), "invoice_id", "left_semi")


INVOICES_WITH_BRAND_SQL = """
SELECT i.* FROM invoices i
WHERE i.invoice_id IN (
  SELECT l.invoice_id FROM invoice_lines l JOIN products p ON p.product_id = l.product_id
  WHERE lower(strip_accents(rtrim(p.brand))) = lower(strip_accents(rtrim(:brand))))
"""


def spend_by_customer(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Total gross spent by every customer (0.00 for non-buyers), from stored header totals."""
    spent = invoices.groupBy("customer_id").agg(F.sum("gross_total").alias("total_spent"))
    return (
        customers.select("customer_id", "first_name", "last_name")
        .join(spent, "customer_id", "left")
        .withColumn(
            "total_spent", F.coalesce("total_spent", dec("0.00")).cast(SUM_MONEY)
        )
    )


SPEND_BY_CUSTOMER_SQL = """
SELECT c.customer_id, c.first_name, c.last_name,
       coalesce(s.total_spent, 0)::DECIMAL(22,2) AS total_spent
FROM customers c
LEFT JOIN (SELECT customer_id, sum(gross_total) AS total_spent FROM invoices GROUP BY customer_id) s
  ON s.customer_id = c.customer_id
"""


def invoices_by_date(invoices: DataFrame) -> DataFrame:
    """All headers ordered by date, then id; the order is part of the result."""
    return invoices.select(*INVOICE_COLS).orderBy("invoice_date", "invoice_id")


INVOICES_BY_DATE_SQL = """
SELECT * FROM invoices ORDER BY invoice_date, invoice_id
"""


def uninvoiced_products(products: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    return products.select(*PRODUCT_COLS).join(
        invoice_lines.select("product_id").distinct(), "product_id", "left_anti"
    )


UNINVOICED_PRODUCTS_SQL = """
SELECT * FROM products p
WHERE NOT EXISTS (SELECT 1 FROM invoice_lines l WHERE l.product_id = p.product_id)
"""


def sales_by_month(invoices: DataFrame) -> DataFrame:
    """Per invoice month: invoices, distinct customers, and summed net, VAT and gross.

    Sums the stored header totals. Spark plans the distinct count as a two-level aggregate
    (first by month and customer, then by month), so neither a busy month nor the hot customer
    reaches one task whole; the sums are combined map-side.
    """
    return invoices.groupBy(F.trunc("invoice_date", "month").alias("invoice_month")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.countDistinct("customer_id").alias("customers"),
        F.sum("net_total").cast(SUM_MONEY).alias("net_total"),
        F.sum("vat").cast(SUM_MONEY).alias("vat"),
        F.sum("gross_total").cast(SUM_MONEY).alias("gross_total"),
    )


SALES_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month,
       count(*) AS invoices, count(DISTINCT customer_id) AS customers,
       CAST(sum(net_total) AS DECIMAL(22,2)) AS net_total,
       CAST(sum(vat) AS DECIMAL(22,2)) AS vat,
       CAST(sum(gross_total) AS DECIMAL(22,2)) AS gross_total
FROM invoices GROUP BY 1
"""


def product_sales(products: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Every product with units sold, line revenue and invoices it appears on (zeros if unsold).

    Exact repeats of a line count once. Lines are aggregated per product before the join with
    the catalog, so the hot product costs one partial row per task.
    """
    sold = invoice_lines.distinct().groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"),
        F.sum("subtotal").alias("revenue"),
        F.countDistinct("invoice_id").alias("invoices"),
    )
    return products.select("product_id", "brand", "name").join(sold, "product_id", "left").select(
        "product_id", "brand", "name",
        F.coalesce("units_sold", dec("0.00")).cast(SUM_MONEY).alias("units_sold"),
        F.coalesce("revenue", dec("0.00")).cast(SUM_MONEY).alias("revenue"),
        F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"),
    )


PRODUCT_SALES_SQL = """
WITH l AS (SELECT DISTINCT * FROM invoice_lines),
s AS (SELECT product_id, sum(quantity) AS units_sold, sum(subtotal) AS revenue,
             count(DISTINCT invoice_id) AS invoices
      FROM l GROUP BY product_id)
SELECT p.product_id, p.brand, p.name,
       CAST(coalesce(s.units_sold, 0) AS DECIMAL(22,2)) AS units_sold,
       CAST(coalesce(s.revenue, 0) AS DECIMAL(22,2)) AS revenue,
       CAST(coalesce(s.invoices, 0) AS BIGINT) AS invoices
FROM products p LEFT JOIN s ON s.product_id = p.product_id
"""


def customer_activity(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Every customer with first and last invoice date, invoice count and gross billed.

    Customers without invoices get null dates, 0 invoices and 0.00. Invoices are aggregated
    per customer (map-side partial aggregates) before the join, so the hot customer costs one
    partial row per task.
    """
    per_customer = invoices.groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_invoice"),
        F.max("invoice_date").alias("last_invoice"),
        F.count(F.lit(1)).alias("invoices"),
        F.sum("gross_total").alias("gross_billed"),
    )
    return customers.select("customer_id", "first_name", "last_name").join(
        per_customer, "customer_id", "left"
    ).select(
        "customer_id", "first_name", "last_name", "first_invoice", "last_invoice",
        F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"),
        F.coalesce("gross_billed", dec("0.00")).cast(SUM_MONEY).alias("gross_billed"),
    )


CUSTOMER_ACTIVITY_SQL = """
WITH a AS (
    SELECT customer_id, min(invoice_date) AS first_invoice, max(invoice_date) AS last_invoice,
           count(*) AS invoices, sum(gross_total) AS gross_billed
    FROM invoices GROUP BY customer_id
)
SELECT c.customer_id, c.first_name, c.last_name, a.first_invoice, a.last_invoice,
       CAST(coalesce(a.invoices, 0) AS BIGINT) AS invoices,
       CAST(coalesce(a.gross_billed, 0) AS DECIMAL(22,2)) AS gross_billed
FROM customers c LEFT JOIN a ON a.customer_id = c.customer_id
"""


def companion_products(invoice_lines: DataFrame, top: int = 5) -> DataFrame:
    """For each product, the products that share the most invoices with it, best first.

    An invoice counts once for a pair, however many lines or repeated deliveries it has. Pairs
    are counted map-side, and the rank keeps ``top`` rows per product and task before the shuffle.
    """
    baskets = invoice_lines.select("invoice_id", "product_id").distinct()
    others = baskets.withColumnRenamed("product_id", "companion_id")
    shared = baskets.join(others, "invoice_id").where("product_id <> companion_id").groupBy(
        "product_id", "companion_id"
    ).agg(F.count(F.lit(1)).alias("invoices"))
    best_first = Window.partitionBy("product_id").orderBy(F.desc("invoices"), "companion_id")
    return shared.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top).select(
        "product_id", "rank", "companion_id", "invoices"
    )


COMPANION_PRODUCTS_SQL = """
WITH b AS (SELECT DISTINCT invoice_id, product_id FROM invoice_lines),
n AS (SELECT a.product_id, o.product_id AS companion_id, count(*) AS invoices
      FROM b a JOIN b o ON a.invoice_id = o.invoice_id AND a.product_id <> o.product_id
      GROUP BY ALL)
SELECT product_id, CAST(rank AS INTEGER) AS rank, companion_id, invoices
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY invoices DESC, companion_id) AS rank FROM n)
WHERE rank <= 5
"""


def repeated_invoices(invoices: DataFrame, invoice_lines: DataFrame, max_days: int = 30) -> DataFrame:
    """Invoices that bill a customer for the same basket as an earlier one at most ``max_days`` before.

    Baskets are the same if they hold the same products in the same summed quantities; prices and
    line numbers don't count, repeated deliveries of a line count once. ``earlier_id`` is the last such
    invoice before it, by date and then id. Baskets are told apart by a SHA-256 digest, and one that is
    billed very often is searched in chunks of the order, so it never fills a single task.
    """
    baskets = (
        invoice_lines.distinct()
        .groupBy("invoice_id", "product_id").agg(F.sum("quantity").alias("units"))
        .groupBy("invoice_id").agg(F.array_sort(F.collect_list(F.struct("product_id", "units"))).alias("basket"))
        .select("invoice_id", F.sha2(F.to_json("basket"), 256).alias("basket"))
    )
    billed = invoices.select("invoice_id", "invoice_date", "customer_id", "gross_total").join(baskets, "invoice_id")
    placed = add_chunks(
        billed.withColumn("place", F.struct("invoice_date", "invoice_id")), ["invoice_date", "invoice_id"]
    )
    before = last_before(placed, ["customer_id", "basket"], "place", {"earlier": F.col("place")})
    days = F.date_diff("invoice_date", "earlier.invoice_date")
    return before.withColumn("days_apart", days).where(F.col("days_apart") <= max_days).select(
        "invoice_id", F.col("earlier.invoice_id").alias("earlier_id"), "customer_id", "days_apart", "gross_total"
    )


REPEATED_INVOICES_SQL = """
WITH units AS (
    SELECT invoice_id, product_id, sum(quantity) AS units FROM (SELECT DISTINCT * FROM invoice_lines) GROUP BY ALL
), baskets AS (
    SELECT invoice_id, list((product_id, units) ORDER BY product_id) AS basket FROM units GROUP BY invoice_id
), runs AS (
    SELECT i.*, lag(invoice_id) OVER w AS earlier_id, lag(invoice_date) OVER w AS earlier_date
    FROM invoices i JOIN baskets USING (invoice_id)
    WINDOW w AS (PARTITION BY customer_id, basket ORDER BY invoice_date, invoice_id)
)
SELECT invoice_id, earlier_id, customer_id, CAST(invoice_date - earlier_date AS INTEGER) AS days_apart, gross_total
FROM runs WHERE invoice_date - earlier_date <= 30
"""
