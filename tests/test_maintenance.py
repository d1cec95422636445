import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import doc_maintenance as DM
from ledgerflow.operators import maintenance as MT
from ledgerflow.plans import maintenance as PM
from ledgerflow.sources.tables import load

from .serial_feeds import customers_replay, doc_replay, products_replay

ROOTS = ["sf0.001", "sf0.01"]


def _norm(rows, key):
    return {r[key]: tuple(r[c] for c in sorted(r) if c != key) for r in rows}


@pytest.mark.parametrize("scale", ROOTS)
def test_customer_feed_matches_serial_replay(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    t = load(spark, root)
    table, phones, outcomes = MT.apply_customer_changes(t.customers, t.phones, t.invoices, t.customer_updates)
    want, state = customers_replay(root)
    got = {r.seq: (r.op, r.customer_id, r.outcome) for r in outcomes.collect()}
    assert got == want
    assert _norm([r.asDict() for r in table.collect()], "customer_id") == _norm(state.values(), "customer_id")
    gone = {r.customer_id for r in t.customers.collect()} - set(state)
    assert not gone & {r.customer_id for r in phones.collect()}


@pytest.mark.parametrize("scale", ROOTS)
def test_product_feed_matches_serial_replay(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    t = load(spark, root)
    table, outcomes = MT.apply_product_changes(t.products, t.invoice_lines, t.product_updates)
    want, state = products_replay(root)
    got = {r.seq: (r.op, r.product_id, r.outcome) for r in outcomes.collect()}
    assert got == want
    assert _norm([r.asDict() for r in table.collect()], "product_id") == _norm(state.values(), "product_id")


@pytest.mark.parametrize("scale", ROOTS)
def test_customer_doc_feed_matches_serial_replay(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    t = load(spark, root)
    docs, outcomes = DM.apply_customer_doc_changes(t.customer_docs, t.customer_updates)
    want, state = doc_replay(root, "customers")
    got = {r.seq: (r.op, r.customer_id, r.outcome) for r in outcomes.collect()}
    assert got == want
    got_docs = {r.customer_id: r.asDict(recursive=True) for r in docs.collect()}
    assert got_docs == state


@pytest.mark.parametrize("scale", ROOTS)
def test_product_doc_feed_matches_serial_replay(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    t = load(spark, root)
    docs, outcomes = DM.apply_product_doc_changes(t.products, t.product_updates)
    want, state = doc_replay(root, "products")
    got = {r.seq: (r.op, r.product_id, r.outcome) for r in outcomes.collect()}
    assert got == want
    assert {r.product_id: r.asDict() for r in docs.collect()} == state


CHANGES = ("seq bigint, op string, customer_id bigint, first_name string, last_name string, address string, "
           "active boolean, phones array<struct<area_code:int,phone_number:string,phone_type:string>>, "
           "set_fields array<string>, changed_at timestamp")
CUSTOMERS = "customer_id bigint, first_name string, last_name string, address string, active boolean"
T0 = dt.datetime(2026, 5, 1)


def _changes(spark, rows):
    return spark.createDataFrame([(*r, T0) for r in rows], CHANGES)


def test_update_semantics_differ_between_stores(spark):
    customers = spark.createDataFrame([(1, "Jacob", "Cooper", "Street 1", True), (5, "Eva", "Ovelar", "x", True)], CUSTOMERS)
    docs = customers.selectExpr("*", "array(named_struct('area_code', 11, 'phone_number', '1', 'phone_type', 'M')) AS phones")
    # A made-up change that sets the address to null.
    feed = _changes(spark, [(1, "patch", 1, None, None, None, None, None, ["address"]),
                            (1, "patch", 1, None, None, None, None, None, ["address"])])
    table, _ = MT.patch_customers(customers, feed)
    assert {r.customer_id: r.address for r in table.collect()}[1] == "Street 1"
    new_docs, outcomes = DM.doc_set(docs, feed, DM.CUSTOMER_DOCS)
    assert {r.customer_id: r.address for r in new_docs.collect()}[1] is None
    assert [r.outcome for r in outcomes.collect()] == ["APPLIED"]


def test_delete_guard_and_cascade(spark):
    customers = spark.createDataFrame([(1, "A", "B", None, True), (5, "C", "D", None, True)], CUSTOMERS)
    phones = spark.createDataFrame([(1, 11, "1", "M"), (5, 11, "5", "F")], "customer_id bigint, area_code int, phone_number string, phone_type string")
    invoices = spark.createDataFrame([(1, dt.date(2026, 1, 1), None, None, None, 1)],
                                     "invoice_id bigint, invoice_date date, net_total decimal(12,2), vat decimal(12,2), gross_total decimal(12,2), customer_id bigint")
    feed = _changes(spark, [(s, "delete", cid, None, None, None, None, None, []) for s, cid in ((1, 1), (2, 5), (3, 99), (4, 5))])
    kept, kept_phones, outcomes = MT.delete_customers(customers, phones, invoices, feed)
    assert {r.seq: r.outcome for r in outcomes.collect()} == {1: "HAS_INVOICES", 2: "DELETED", 3: "NOT_FOUND", 4: "NOT_FOUND"}
    assert sorted(r.customer_id for r in kept.collect()) == [1]
    assert sorted(r.customer_id for r in kept_phones.collect()) == [1]
    docs = customers.selectExpr("*", "array() AS phones").selectExpr(
        "customer_id", "first_name", "last_name", "address", "active",
        "CAST(phones AS array<struct<area_code:int,phone_number:string,phone_type:string>>) AS phones")
    left, _ = DM.doc_delete_customers(docs, feed)
    assert left.count() == 0


def test_create_ids_are_consecutive(spark):
    customers = spark.createDataFrame([(10, "A", "B", None, True)], CUSTOMERS)
    feed = _changes(spark, [(3, "create", 999, "X", "Y", None, None, None, []),
                            (1, "create", None, None, "Y", None, None, None, []),
                            (2, "create", 10, "Z", "W" * 46, None, None, None, []),
                            (7, "create", 10, "Q", "R", None, False, None, [])])
    table, outcomes = MT.create_customers(customers, feed)
    assert {r.seq: (r.outcome, r.customer_id) for r in outcomes.collect()} == {
        1: ("MISSING_NAME", None), 2: ("TOO_LONG", None), 3: ("CREATED", 11), 7: ("CREATED", 12)}
    assert {r.customer_id: r.active for r in table.collect()} == {10: True, 11: True, 12: False}
    assert sorted(tuple(r) for r in MT.assign_ids(customers, feed).collect()) == [(1, 11), (2, 12), (3, 13), (7, 14)]


def test_deactivate_customers(spark):
    customers = spark.createDataFrame([(1, "A", "B", None, True), (2, "C", "D", None, None), (3, "E", "F", "x", True)], CUSTOMERS)
    feed = _changes(spark, [(1, "deactivate", 1, None, None, None, None, None, []), (2, "deactivate", 9, None, None, None, None, None, []),
                            (3, "deactivate", 1, None, None, None, None, None, []), (4, "patch", 3, None, None, None, False, None, [])])
    table, outcomes = MT.deactivate_customers(customers, feed)
    assert {r.customer_id: r.active for r in table.collect()} == {1: False, 2: None, 3: True}
    assert sorted((r.seq, r.outcome) for r in outcomes.collect()) == [(1, "APPLIED"), (2, "NOT_FOUND"), (3, "APPLIED")]
    docs = customers.withColumn("phones", F.lit(None).cast("array<struct<area_code:int,phone_number:string,phone_type:string>>"))
    assert {r.customer_id: r.active for r in DM.doc_deactivate_customers(docs, feed).collect()} == {1: False, 2: None, 3: True}


def _product_feed(spark):
    """seq, op, product_id, brand, name, description, unit_price, stock"""
    rows = [
        (1, "create", 1, "B", "N", None, D("2.00"), 3), (2, "create", None, None, "N", None, D("2.00"), 3),
        (3, "create", None, "B", "N" * 46, None, D("-2.00"), 3), (4, "create", None, "B", "N", None, D("2.00"), -1),
        (5, "create", None, "B2", "N2", "d", D("0.00"), 0),
        (6, "patch", 1, "New", None, None, None, 7), (7, "patch", 1, None, None, None, D("-1.00"), 9), (8, "patch", 1, None, None, None, D("5.00"), None),
        (9, "patch", 77, None, "x", None, None, None),
        (10, "delete", 1, None, None, None, None, None), (11, "delete", 2, None, None, None, None, None),
        (12, "delete", 2, None, None, None, None, None), (13, "delete", 88, None, None, None, None, None),
    ]
    return spark.createDataFrame([*rows, rows[0], rows[9]], "seq bigint, op string, product_id bigint, brand string, name string, description string, unit_price decimal(10,2), stock int")


def test_product_jobs(spark):
    products = spark.createDataFrame([(1, "Old", "One", None, D("1.00"), 1), (2, "Old", "Two", None, D("1.00"), 1)],
                                     "product_id bigint, brand string, name string, description string, unit_price decimal(10,2), stock int")
    feed = _product_feed(spark)
    table, outcomes = MT.create_products(products, feed)
    assert {r.seq: (r.outcome, r.product_id) for r in outcomes.collect()} == {
        1: ("CREATED", 3), 2: ("MISSING_FIELD", None), 3: ("TOO_LONG", None), 4: ("NEGATIVE", None), 5: ("CREATED", 4)}
    assert {(r.product_id, r.brand) for r in table.collect()} == {(1, "Old"), (2, "Old"), (3, "B"), (4, "B2")}
    table, outcomes = MT.patch_products(products, feed)
    assert {tuple(r) for r in table.collect()} == {(1, "New", "One", None, D("5.00"), 7), (2, "Old", "Two", None, D("1.00"), 1)}
    assert {r.seq: r.outcome for r in outcomes.collect()} == {6: "APPLIED", 7: "NEGATIVE", 8: "APPLIED", 9: "NOT_FOUND"}
    lines = spark.createDataFrame([(1,), (1,), (99,)], "product_id bigint")
    table, outcomes = MT.delete_restricted(products, lines, feed)
    assert [r.product_id for r in table.collect()] == [1]
    assert {r.seq: r.outcome for r in outcomes.collect()} == {10: "HAS_LINES", 11: "DELETED", 12: "NOT_FOUND", 13: "NOT_FOUND"}


def test_registered_jobs_run(spark, tiny):
    for job in (PM.create_customers, PM.patch_customers, PM.deactivate_customers, PM.delete_customers,
                PM.create_products, PM.patch_products, PM.delete_restricted, PM.doc_create_customers,
                PM.doc_set_customers, PM.doc_deactivate_customers, PM.doc_delete_customers,
                PM.doc_create_products, PM.doc_set_products, PM.apply_customer_changes,
                PM.apply_product_changes, PM.apply_customer_doc_changes, PM.apply_product_doc_changes):
        assert job(spark, tiny).count() >= 0
