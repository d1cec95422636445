import random

import pyarrow.parquet as pq
import pytest

from ledgerflow.operators.key_changes import apply_key_changes
from ledgerflow.plans import maintenance as PM
from ledgerflow.sources import sinks
from ledgerflow.sources.tables import load

from .serial_feeds import keys_replay


def _feed(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r["seq"], r)
    return [seen[k] for k in sorted(seen)]


def _check(outcomes, tables, changes, held, lines):
    """Compare with the serial replay; every row carries its first id in a second column."""
    want, rows = keys_replay(_feed(changes), held, lines)
    assert {r.seq: (r.entity, r.op, r.outcome, r.lines_moved) for r in outcomes.collect()} == want
    for entity, table in (("product", "products"), ("invoice", "invoices")):
        got = [r[0] for r in tables[table].select(f"{entity}_id").collect()]
        assert sorted(i for i in got if i is not None) == sorted(i for i in rows[entity] if i is not None)
    key = lambda ids: tuple((i is None, i) for i in ids)
    assert sorted(map(tuple, tables["invoice_lines"].select("product_id", "invoice_id").collect()), key=key) == sorted(map(tuple, lines), key=key)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_feed_matches_serial_replay(spark, data_root, tmp_path, scale):
    root, out = f"{data_root}/{scale}", str(tmp_path / "out")
    read = lambda name, *columns: [tuple(r.values()) for r in pq.read_table(f"{root}/{name}.parquet", columns=list(columns)).to_pylist()]
    held = {"product": [r[0] for r in read("products", "product_id")], "invoice": [r[0] for r in read("invoices", "invoice_id")]}
    lines = [list(r) for r in read("invoice_lines", "product_id", "invoice_id")]
    outcomes = PM.apply_key_changes(spark, root, out)
    tables = {t: sinks.read_published(spark, out, t) for t in ("products", "invoices", "invoice_lines")}
    _check(outcomes, tables, pq.read_table(f"{root}/key_changes.parquet").to_pylist(), held, lines)
    assert tables["products"].columns == load(spark, root).products.columns
    # A rerun into the same folder applies nothing twice.
    assert PM.apply_key_changes(spark, root, out).count() == outcomes.count()


def test_crowded_ids_match_serial_replay(spark):
    """Many changes of few ids, made up at random: long chains, taken ids, stray lines and repeats."""
    pick = random.Random(5)
    ids = [None, *range(7)]
    changes = [
        {"seq": s, "entity": e, "op": pick.choice(["rekey"] * 5 + ["delete", "merge"]), **{f"{p}{k}_id": pick.choice(ids) if k == e else None for p in ("", "new_") for k in ("product", "invoice")}}
        for s in range(150) for e in [pick.choice(["product", "product", "invoice", "phone"])]
    ]
    held = {"product": [0, 1, 2, 3], "invoice": [1, 2, 3]}
    lines = [[1, 2], [1, 2], [1, 9], [5, 6], [None, 2], [8, 4]]
    frame = lambda rows, ddl: spark.createDataFrame(rows, ddl)
    names = ["seq", "entity", "op", "product_id", "new_product_id", "invoice_id", "new_invoice_id"]
    tables, outcomes = apply_key_changes(
        frame([(i,) for i in held["product"]], "product_id bigint"), frame([(i,) for i in held["invoice"]], "invoice_id bigint"),
        frame([tuple(x) for x in lines], "product_id bigint, invoice_id bigint"),
        frame([tuple(c[n] for n in names) for c in [*changes, changes[3]]], "seq bigint, entity string, op string, product_id bigint, new_product_id bigint, invoice_id bigint, new_invoice_id bigint"),
    )
    _check(outcomes, tables, changes, held, lines)
