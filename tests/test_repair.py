from collections import defaultdict
from decimal import Decimal as D

import pyarrow.parquet as pq
import pytest

from ledgerflow import schemas
from ledgerflow.operators import modeling as M
from ledgerflow.plans import stores as PS
from ledgerflow.sources import sinks
from ledgerflow.sources.tables import load

ORDER = ["line_no", "product_id", "quantity", "unit_price", "discount_pct", "subtotal"]


def _item(no, product, brand, name, subtotal):
    return (no, product, brand, name, D(1), D(subtotal), D(0), D(subtotal))


def test_made_up_drift(spark):
    import datetime as dt
    day, other = dt.date(2026, 7, 1), dt.date(2026, 7, 2)
    frame = lambda name, rows: spark.createDataFrame(rows, schemas.DDL[name])
    line = lambda invoice, no, product, subtotal: (invoice, no, D(1), product, D(1), D(0), D(subtotal))
    invoices = frame("invoices", [(1, day, D(0), D(0), D(0), 7), (2, day, D(5), D(1), D(6), 8), (3, day, D(9), D(9), D(9), 7), (5, day, D(1), D(1), D(1), 7)])
    lines = frame("invoice_lines", [line(1, 2, 11, "4.00"), line(1, 1, 10, "6.00"), line(1, 1, 10, "6.00"), line(1, 3, 12, "0.50"), line(2, 1, 10, "5.00"), line(4, 1, 10, "5.00"), *[line(5, n, 10, "9999999999.99") for n in (1, 2)]])
    docs = frame("invoice_docs", [
        (1, other, (7, "Old", "Name"), [_item(1, 10, "Was", "Drill", "1.00"), _item(9, 10, "Not", "This", "1.00"), _item(2, 11, None, None, "4.00")], D(1), D(1), D(1)),
        (2, day, (7, "Old", "Name"), [], D(5), D(1), D(6)),
        (3, other, (9, "Stays", None), [_item(1, 10, "A", "B", "1.00")], D(1), D(2), D(3)),
        (4, other, (9, "Stays", None), [], D(1), D(2), D(3)),
        (5, day, (7, None, None), [], D(3), D(3), D(3)),
    ])
    customers = frame("customers", [(7, "New", "Name", None, True)])
    products = frame("products", [(10, "Now", "Saw", None, D(1), 1), (11, "Now", "Axe", None, D(1), 1)])
    headers = M.repair_totals(invoices, lines)
    assert sorted(tuple(r)[2:5] for r in headers.where("invoice_id < 3").collect()) == [(D("5.00"), D("1.05"), D("6.05")), (D("10.50"), D("2.21"), D("12.71"))]
    got = {r.invoice_id: r for r in M.repair_documents(docs, headers, lines, customers, products).collect()}
    assert tuple(got[1].customer) == (7, "Old", "Name") and got[1].invoice_date == day and got[1].gross_total == D("12.71")
    assert [tuple(i)[:4] for i in got[1]["items"]] == [(1, 10, "Was", "Drill"), (2, 11, None, None), (3, 12, None, None)]
    assert tuple(got[2].customer) == (8, None, None) and [tuple(i)[:4] for i in got[2]["items"]] == [(1, 10, "Now", "Saw")]
    stored = {r.invoice_id: r for r in docs.collect()}
    assert got[3] == stored[3] and got[4] == stored[4]
    assert (got[5].net_total, len(got[5]["items"])) == (D(1), 2)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_given_documents(spark, data_root, tmp_path, scale):
    root, out = f"{data_root}/{scale}", str(tmp_path / "out")
    got = {r.invoice_id: r.asDict(True) for r in PS.repair_invoices(spark, root, out).collect()}
    read = lambda name: pq.read_table(f"{root}/{name}.parquet").to_pylist()
    headers = {r["invoice_id"]: r for r in (x.asDict() for x in sinks.read_published(spark, out, "invoices").collect())}
    people, catalog = {r["customer_id"]: r for r in read("customers")}, {r["product_id"]: r for r in read("products")}
    lines = defaultdict(set)
    for r in read("invoice_lines"):
        lines[r["invoice_id"]].add(tuple(r[f] for f in ORDER))
    stored = {r["invoice_id"]: r for r in read("invoice_docs")}
    assert set(got) == set(stored)
    for key, doc in stored.items():
        if key in headers and lines[key]:
            header, frozen = headers[key], {}
            for i in doc["items"] or []:
                frozen.setdefault(i["product_id"], i)
            items = []
            for values in sorted(lines[key]):
                item = dict(zip(ORDER, values))
                source = frozen.get(item["product_id"]) or catalog.get(item["product_id"]) or {}
                items.append(item | {"brand": source.get("brand"), "name": source.get("name")})
            doc = doc | {"items": items, **{c: header[c] for c in ("invoice_date", "net_total", "vat", "gross_total")}}
            if header["customer_id"] != doc["customer"]["customer_id"]:
                person = people.get(header["customer_id"], {})
                doc["customer"] = {"customer_id": header["customer_id"], "first_name": person.get("first_name"), "last_name": person.get("last_name")}
        assert got[key] == doc, key
    # A second run over the repaired tables changes nothing.
    t = load(spark, root)
    headers, docs = (sinks.read_published(spark, out, n) for n in ("invoices", "invoice_docs"))
    again = M.repair_documents(docs, M.repair_totals(headers, t.invoice_lines), t.invoice_lines, t.customers, t.products)
    assert {r.invoice_id: r.asDict(True) for r in again.collect()} == got
