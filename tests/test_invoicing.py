import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import billing as B

CUSTOMERS = "customer_id bigint, first_name string, last_name string, address string, active boolean"
PRODUCTS = "product_id bigint, brand string, name string, description string, unit_price decimal(10,2), stock int"
INVOICES = "invoice_id bigint, invoice_date date, net_total decimal(12,2), vat decimal(12,2), gross_total decimal(12,2), customer_id bigint"
REQUESTS = "request_id bigint, customer_id bigint, request_date date, items_json string, received_at timestamp"
T0 = dt.datetime(2026, 7, 1, 12, 0)


def _seed(spark):
    customers = spark.createDataFrame(
        [(1, "Odile", "Varga", "a", True), (2, "Petru", "Lindqvist", "b", True),
         (3, "Sanna", "Okoro", "c", True), (4, "Tomas", "Weil", "d", False),
         (5, "Ulla", "Ferri", "e", None)], CUSTOMERS)
    prices = [("15000.00", 25), ("25000.00", 20), ("32000.00", 18), ("45000.00", 15),
              ("120000.00", 12), ("550000.00", 3), ("0.30", 100), ("0.50", 100),
              ("99999999.99", 5000), ("1.00", 10), ("1.00", 5), ("1.00", 0)]
    products = spark.createDataFrame(
        [(i + 1, "Brand", f"P{i + 1}", None, Decimal(p), s) for i, (p, s) in enumerate(prices)], PRODUCTS)
    invoices = spark.createDataFrame([], INVOICES)
    return customers, products, invoices


def test_parse_items_flags(spark):
    requests = spark.createDataFrame([
        (1, 1, None, '[{"quantity": "4.505", "product_id": "3"}, 7, {"product_id": 9e30, "quantity": 1}]', T0),
        (1, 1, None, '[{"product_id": 1, "quantity": 1}]', T0 + dt.timedelta(days=1)),
        (2, 1, None, '{"product_id": 1, "quantity": 1}', T0),
    ], REQUESTS)
    rows = sorted(B.parse_items(requests).collect())
    assert [(r.element_no, r.product_id, r.quantity, r.malformed) for r in rows] == [
        (1, 3, Decimal("4.51"), False), (2, None, None, True), (3, None, Decimal("1.00"), True)]


def test_nearly_whole_product_id_is_malformed(spark):
    requests = spark.createDataFrame([(1, 1, None, '[{"product_id": 1.0000001, "quantity": 1}, {"product_id": 1.0, "quantity": 1}]', T0)], REQUESTS)
    assert [(r.product_id, r.malformed) for r in sorted(B.parse_items(requests).collect())] == [(None, True), (1, False)]


def test_usual_baskets_read_like_any_other(spark):
    """The same basket, written the usual way and with unusual spacing, gives the same elements and lines."""
    items = [(7, 2), (3, 1), (7, 5), (-4, 0), (999999999999999999, 99999999)]
    usual = "[" + ", ".join(f'{{"product_id": {p}, "quantity": {q}}}' for p, q in items) + "]"
    swapped = "[" + ",".join(f'{{"quantity":{q},"product_id":{p}}}' for p, q in items) + "]"
    spaced = usual.replace(":", " : ")
    baskets = spark.createDataFrame([(t,) for t in (usual, swapped, spaced)], "items_json string")
    rows = B.merged_baskets(B.parse_baskets(baskets)).drop("items_json").collect()
    assert rows[0] == rows[1] == rows[2]
    assert [(m["product_id"], int(m["quantity"]), m["elements"]) for m in rows[0]["merged"]] == [
        (-4, 0, 1), (3, 1, 1), (7, 7, 2), (999999999999999999, 99999999, 1)
    ]


def test_long_basket_of_different_products(spark):
    text = "[" + ",".join(f'{{"product_id": {p}, "quantity": 1}}' for p in range(50_000, 0, -1)) + "]"
    baskets = spark.createDataFrame([(text,)], "items_json string")
    merged = B.merged_baskets(B.parse_baskets(baskets)).select(F.inline("merged"))
    assert [r["product_id"] for r in merged.collect()] == list(range(1, 50_001))
