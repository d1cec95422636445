"""Delivered JSON texts, compared with a plain check of every text. Broken texts are made up."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from ledgerflow.operators.json_documents import COLLECTIONS, PHONE_FIELDS, load_json_documents
from ledgerflow.plans import ingest
from ledgerflow.sources import sinks
from ledgerflow.sources.tables import load


def _right(v, kind):
    if kind == "date":
        try:
            return isinstance(v, str) and len(v) == 10 and bool(dt.date.fromisoformat(v))
        except ValueError:
            return False
    whole = isinstance(v, int) and not isinstance(v, bool)
    return {"int": whole, "decimal": whole or isinstance(v, Decimal), "string": isinstance(v, str), "boolean": isinstance(v, bool),
            "object": isinstance(v, dict), "array": isinstance(v, list)}[kind]


def _faults(doc, kinds, prefix=""):
    for field, kind in kinds.items():
        if field not in doc:
            if not kind.endswith("?"):
                yield f"MISSING:{prefix}{field}"
        elif not _right(doc[field], kind.rstrip("?")) and not (kind.endswith("?") and doc[field] is None):
            yield f"TYPE:{prefix}{field}"


def check(collection, body):
    if collection not in COLLECTIONS:
        return ["UNKNOWN_COLLECTION"], None
    try:
        doc = json.loads(body, parse_float=Decimal)
    except (TypeError, ValueError):
        return ["NOT_JSON"], None
    if not isinstance(doc, dict):
        return ["NOT_OBJECT"], None
    _, key, kinds = COLLECTIONS[collection]
    faults = set(_faults(doc, kinds))
    if collection == "customers" and isinstance(doc.get("phones"), list):
        for phone in doc["phones"]:
            faults |= set(_faults(phone, PHONE_FIELDS, "phones.")) if isinstance(phone, dict) else {"TYPE:phones"}
    return sorted(faults), None if faults else doc[key]


def expected(rows):
    want, seen = {}, set()
    for raw_id, collection, body in sorted(rows):
        faults, doc_id = check(collection, body)
        outcome = "INVALID" if faults else "DUPLICATE_KEY" if (collection, doc_id) in seen else "LOADED"
        seen.add((collection, doc_id))
        want[raw_id] = (collection, doc_id, outcome, faults)
    return want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outcomes_of_delivered_texts(spark, data_root, folder, tmp_path):
    root, out = f"{data_root}/{folder}", str(tmp_path / "run")
    raw = load(spark, root).raw_documents
    got = {r.raw_id: (r.collection, r.doc_id, r.outcome, r.faults) for r in ingest.load_json_documents(spark, root, out=out).collect()}
    want = expected([tuple(r) for r in raw.collect()])
    assert got == want
    loaded = sum(w[2] == "LOADED" for w in want.values())
    assert sum(sinks.read_published(spark, out, t).count() for t, _, _ in COLLECTIONS.values()) == loaded
    assert sinks.read_published(spark, out, "set_aside").count() == len(want) - loaded


def test_odd_texts(spark):
    product = '{"product_id": %s, "brand": "b", "name": "n", "unit_price": %s, "stock": 1}'
    rows = [
        (1, "products", product % ("1", "2")), (2, "products", product % ("1", "2.50") + " x"), (3, "products", product % ("1.0", "1e3")),
        (4, "products", product % ("null", '"2"')), (5, "products", "[" + product % ("2", "2") + "]"), (6, "products", "7"), (7, "orders", "{}"),
        (8, "products", None), (9, "products", product % ("1", "9")), (10, None, "{}"),
        (11, "customers", '{"customer_id": 1, "first_name": "a", "last_name": "b", "active": true, "phones": [1, {"area_code": "9", "phone_type": 3}], "address": null}'),
        (12, "customers", '{"customer_id": 1, "first_name": "a", "last_name": "b", "active": true, "phones": []}'),
        (13, "invoices", '{"invoice_id": 1, "invoice_date": "2026-02-30", "customer": [], "items": {}, "net_total": 1, "vat": 0.1}'),
    ]
    tables, outcomes = load_json_documents(spark.createDataFrame(rows, "raw_id bigint, collection string, body string"))
    got = {r.raw_id: (r.collection, r.doc_id, r.outcome, r.faults) for r in outcomes.collect()}
    assert got == expected([r for r in rows if r[1]]) | {10: (None, None, "INVALID", ["UNKNOWN_COLLECTION"])}
    assert [tuple(r) for r in tables["products"].collect()] == [(1, "b", "n", None, Decimal("2.00"), 1)]


def test_numbers_of_any_width_are_kept(spark):
    wide, amount = 2**62, "123456789012345678.25"
    rows = [
        (1, "products", f'{{"product_id": {wide}, "brand": "b", "name": "n", "unit_price": {amount}, "stock": 3000000000}}'),
        (2, "customers", f'{{"customer_id": 1, "first_name": "a", "last_name": "b", "active": true, "phones": [{{"area_code": {wide}, "phone_number": "1"}}]}}'),
        (3, "invoices", f'{{"invoice_id": 1, "invoice_date": "2026-07-01", "customer": {{"customer_id": 1}}, "items": [{{"line_no": {wide}, "quantity": {amount}}}], "net_total": {amount}, "vat": 1e9, "gross_total": -{amount}}}'),
        (4, "products", '{"product_id": 5, "brand": "b", "name": "n", "unit_price": 1e300, "stock": 99999999999999999999}'),
    ]
    tables, outcomes = load_json_documents(spark.createDataFrame(rows, "raw_id bigint, collection string, body string"))
    assert {r.raw_id: (r.outcome, r.faults) for r in outcomes.collect()} == {1: ("LOADED", []), 2: ("LOADED", []), 3: ("LOADED", []), 4: ("INVALID", ["TYPE:stock", "TYPE:unit_price"])}
    product, customer, invoice = (tables[t].first() for t in ("products", "customer_docs", "invoice_docs"))
    assert (product.product_id, product.unit_price, product.stock) == (wide, Decimal(amount), 3000000000)
    assert customer.phones[0].area_code == wide
    assert (invoice.net_total, invoice.vat, invoice.gross_total) == (Decimal(amount), Decimal(10**9), -Decimal(amount))
    assert (invoice["items"][0].line_no, invoice["items"][0].quantity) == (wide, Decimal(amount))
