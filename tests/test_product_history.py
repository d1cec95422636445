import datetime as dt
from collections import defaultdict
from decimal import Decimal as D

import pytest

from ledgerflow import schemas
from ledgerflow.operators import maintenance as MT
from ledgerflow.plans import maintenance as PM
from ledgerflow.sources.tables import load

FIELDS = MT.PRODUCT_FIELDS


def test_versions_of_made_up_products(spark):
    at = lambda day: dt.datetime(2026, 7, day)
    products = spark.createDataFrame(
        [(1, "Acme", "Drill", None, D("10.00"), 5), (2, "Acme", "Saw", "old", D("4.00"), 0), (3, "Best", "Nail", None, D("1.00"), 9)], schemas.DDL["products"])
    change = lambda seq, op, pid, brand=None, name=None, desc=None, price=None, stock=None: (
        seq, op, pid, brand, name, desc, None if price is None else D(price), stock, [], at(seq))
    feed = spark.createDataFrame([
        change(1, "patch", 1, price="12.00"), change(2, "patch", 1, price="12.00", stock=5), change(3, "patch", 1, desc="new"),
        change(3, "patch", 1, desc="new"), change(4, "patch", 1, price="-1.00"), change(5, "create", 1, "Cut", "Axe", None, "7.00", 1),
        change(6, "patch", 4, stock=0), change(7, "delete", 2), change(8, "delete", 3), change(9, "patch", 2, brand="gone"), change(10, "patch", 1, brand="acme"),
    ], schemas.DDL["product_updates"])
    lines = spark.createDataFrame([(1, 1, D(1), 3, D(1), D(0), D(1))], schemas.DDL["invoice_lines"])
    got = sorted(tuple(r) for r in MT.product_history(products, lines, feed).collect())
    assert got == [
        (1, 1, None, 1, None, "Acme", "Drill", None, D("10.00"), 5),
        (1, 2, 1, 3, at(1), "Acme", "Drill", None, D("12.00"), 5),
        (1, 3, 3, 10, at(3), "Acme", "Drill", "new", D("12.00"), 5),
        (1, 4, 10, None, at(10), "acme", "Drill", "new", D("12.00"), 5),
        (2, 1, None, 7, None, "Acme", "Saw", "old", D("4.00"), 0),
        (3, 1, None, None, None, "Best", "Nail", None, D("1.00"), 9),
        (4, 1, 5, 6, at(5), "Cut", "Axe", None, D("7.00"), 1),
        (4, 2, 6, None, at(6), "Cut", "Axe", None, D("7.00"), 0),
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_versions_join_up_and_open_ones_are_the_catalog(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    t = load(spark, root)
    versions = defaultdict(list)
    for r in PM.product_history(spark, root).collect():
        versions[r.product_id].append(r)
    for of_product in versions.values():
        of_product.sort(key=lambda r: r.version)
        assert [r.version for r in of_product] == list(range(1, len(of_product) + 1))
        for one, two in zip(of_product, of_product[1:]):
            assert one.to_seq == two.from_seq and [one[f] for f in FIELDS] != [two[f] for f in FIELDS]
    catalog, _ = MT.apply_product_changes(t.products, t.invoice_lines, t.product_updates)
    still = {(r.product_id, *[r[f] for f in FIELDS]) for rows in versions.values() for r in rows if r.to_seq is None}
    assert still == {tuple(r) for r in catalog.select("product_id", *FIELDS).collect()}
    assert sum(len(v) > 1 for v in versions.values()) > 5
