import datetime as dt
from decimal import Decimal

import pytest

from ledgerflow import schemas
from ledgerflow.operators import documents as D
from ledgerflow.operators import reports as R
from ledgerflow.plans import reports as P

from .compare import assert_same, duck

D0 = Decimal(0)
NAMES = {"first": P.FIRST_NAME, "last": P.LAST_NAME, "brand": P.BRAND, "doc_last": P.DOC_LAST_NAME}

CASES = [
    ("customers_with_phones", R.CUSTOMERS_WITH_PHONES_SQL),
    ("phones_of_customer", R.PHONES_OF_CUSTOMER_SQL),
    ("phones_with_customer", R.PHONES_WITH_CUSTOMER_SQL),
    ("customers_with_invoices", R.CUSTOMERS_WITH_INVOICES_SQL),
    ("customers_without_invoices", R.CUSTOMERS_WITHOUT_INVOICES_SQL),
    ("invoice_count_by_customer", R.INVOICE_COUNT_BY_CUSTOMER_SQL),
    ("invoices_of_customer", R.INVOICES_OF_CUSTOMER_SQL),
    ("invoiced_products", R.INVOICED_PRODUCTS_SQL),
    ("invoices_with_brand", R.INVOICES_WITH_BRAND_SQL),
    ("spend_by_customer", R.SPEND_BY_CUSTOMER_SQL),
    ("invoices_by_date", R.INVOICES_BY_DATE_SQL),
    ("uninvoiced_products", R.UNINVOICED_PRODUCTS_SQL),
    ("sales_by_month", R.SALES_BY_MONTH_SQL),
    ("product_sales", R.PRODUCT_SALES_SQL),
    ("customer_activity", R.CUSTOMER_ACTIVITY_SQL),
    ("companion_products", R.COMPANION_PRODUCTS_SQL),
    ("repeated_invoices", R.REPEATED_INVOICES_SQL),
    ("doc_customers_with_phones", D.DOC_CUSTOMERS_WITH_PHONES_SQL),
    ("doc_phones_of_customer", D.DOC_PHONES_OF_CUSTOMER_SQL),
    ("doc_phones_with_customer", D.DOC_PHONES_WITH_CUSTOMER_SQL),
    ("doc_customers_without_invoices", D.DOC_CUSTOMERS_WITHOUT_INVOICES_SQL),
    ("doc_invoice_count_by_customer", D.DOC_INVOICE_COUNT_BY_CUSTOMER_SQL),
    ("doc_invoices_of_customer", D.DOC_INVOICES_OF_CUSTOMER_SQL),
    ("doc_invoices_with_brand", D.DOC_INVOICES_WITH_BRAND_SQL),
    ("doc_invoices_by_date", D.DOC_INVOICES_BY_DATE_SQL),
    ("doc_customers_with_invoices", D.DOC_CUSTOMERS_WITH_INVOICES_SQL),
    ("doc_invoiced_products", D.DOC_INVOICED_PRODUCTS_SQL),
    ("doc_spend_by_customer", D.DOC_SPEND_BY_CUSTOMER_SQL),
    ("doc_uninvoiced_products", D.DOC_UNINVOICED_PRODUCTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf, name, sql):
    df = getattr(P, name)(spark, sf)
    assert_same(df, duck(sf), sql, NAMES)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, data_root, name, sql):
    odd = f"{data_root}/odd"
    assert_same(getattr(P, name)(spark, odd), duck(odd), sql, NAMES)


def test_reports_split_customers_and_products(spark, sf):
    n = P.customers_with_invoices(spark, sf).count() + P.customers_without_invoices(spark, sf).count()
    assert n == spark.read.parquet(f"{sf}/customers.parquet").count()
    n = P.invoiced_products(spark, sf).count() + P.uninvoiced_products(spark, sf).count()
    assert n == spark.read.parquet(f"{sf}/products.parquet").count()


def test_invoices_by_date_order(spark, sf):
    rows = [(r.invoice_date, r.invoice_id) for r in P.invoices_by_date(spark, sf).collect()]
    assert rows == sorted(rows)
    rows = [(r.invoice_date, r.invoice_id) for r in P.doc_invoices_by_date(spark, sf).collect()]
    assert rows == sorted(rows)


def test_collated_name_match(spark):
    customers = spark.createDataFrame(
        [(1, "Jacob", "Cooper", None, True), (2, "  Jacob", "Cooper", None, True),
         (3, "JÁCOB ", "cooper", None, False), (4, None, "Cooper", None, True)],
        "customer_id bigint, first_name string, last_name string, address string, active boolean")
    phones = spark.createDataFrame(
        [(1, 11, "1", "M"), (1, 11, "1", "M"), (3, 11, "3", None), (2, 11, "2", "F")],
        "customer_id bigint, area_code int, phone_number string, phone_type string")
    got = sorted(r.customer_id for r in R.phones_of_customer(customers, phones, "jacob", "COOPER").collect())
    assert got == [1, 1, 3]
    docs = customers.withColumn("phones", __import__("pyspark.sql.functions", fromlist=["x"]).array())
    assert D.doc_phones_of_customer(docs, "jacob", "COOPER").count() == 0


@pytest.mark.parametrize("name,sql", [("sales_by_month", R.SALES_BY_MONTH_SQL),
                                      ("product_sales", R.PRODUCT_SALES_SQL)])
def test_sales_reports_on_odd_rows(spark, data_root, name, sql):
    odd = f"{data_root}/odd"
    assert_same(getattr(P, name)(spark, odd), duck(odd), sql)


def test_product_sales_counts_repeated_lines_once(spark):
    products = spark.createDataFrame(
        [(1, "B", "P1"), (2, "B", "P2")], "product_id bigint, brand string, name string")
    lines = spark.createDataFrame(
        [(10, 1, "2.50", 1, "1.00", "0.00", "2.50"), (10, 1, "2.50", 1, "1.00", "0.00", "2.50"),
         (11, 1, "1.00", 1, "1.00", "0.00", "1.00")],
        "invoice_id bigint, line_no int, quantity string, product_id bigint, unit_price string,"
        " discount_pct string, subtotal string",
    ).selectExpr("invoice_id", "line_no", "CAST(quantity AS DECIMAL(10,2)) AS quantity", "product_id",
                 "CAST(unit_price AS DECIMAL(10,2)) AS unit_price",
                 "CAST(discount_pct AS DECIMAL(5,2)) AS discount_pct",
                 "CAST(subtotal AS DECIMAL(12,2)) AS subtotal")
    got = {r.product_id: (str(r.units_sold), str(r.revenue), r.invoices)
           for r in R.product_sales(products, lines).collect()}
    assert got == {1: ("3.50", "3.50", 2), 2: ("0.00", "0.00", 0)}


def test_repeated_invoices(spark):
    day = lambda n: dt.date(2026, 7, n)
    bills = [(1, day(1), 7), (2, day(1), 7), (3, day(3), 7), (4, day(20), 7), (5, day(3), 8), (6, day(4), 7), (7, day(4), 7)]
    invoices = spark.createDataFrame([(i, d, D0, D0, Decimal(i), c) for i, d, c in bills], schemas.DDL["invoices"])
    line = lambda invoice, no, product, units, price=1: (invoice, no, Decimal(units), product, Decimal(price), D0, D0)
    lines = spark.createDataFrame([
        line(1, 1, 10, 2), line(1, 2, 11, 1),
        line(2, 1, 11, 1, 9), line(2, 2, 10, 1), line(2, 3, 10, 1), line(2, 3, 10, 1),  # other order, price and split
        line(3, 1, 10, 2), line(3, 2, 11, 1),
        line(4, 1, 10, 2), line(4, 2, 11, 1),
        line(5, 1, 10, 2), line(5, 2, 11, 1),  # another customer
        line(6, 1, 10, 3), line(6, 2, 11, 1),  # another quantity; invoice 7 has no lines
        line(9, 1, 10, 2), line(9, 2, 11, 1),  # no header
    ], schemas.DDL["invoice_lines"])
    found = lambda days: sorted(tuple(r)[:4] for r in R.repeated_invoices(invoices, lines, days).collect())
    assert found(30) == [(2, 1, 7, 0), (3, 2, 7, 2), (4, 3, 7, 17)]
    assert found(2) == [(2, 1, 7, 0), (3, 2, 7, 2)]
