import pytest

from ledgerflow import schemas
from ledgerflow.operators import modeling as M
from ledgerflow.plans import stores as PS
from ledgerflow.sources import sinks
from ledgerflow.sources.tables import load


def test_made_up_customers(spark):
    frame = lambda name, rows: spark.createDataFrame(rows, schemas.DDL[name])
    customers = frame("customers", [
        (1, "Ana", "Gil", None, None), (2, "Eva", "Paz", "A", True), (3, "Leo", None, None, True), (4, "New", "One", None, False),
        (5, "Ada", "Rey", "B", True), (6, "Eli", "Sol", None, True),
    ])
    phones = frame("phones", [(1, 34, "2", "M"), (1, 34, "1", None), (1, 34, "1", None), (4, 34, "9", "F"), (5, 1, "1", "M")])
    docs = frame("customer_docs", [
        (1, "Ana", "Gil", None, True, [(34, "2", "M"), (34, "1", None), (34, "2", "M")]),  # order and repeats don't matter
        (2, "eva", "Paz", None, True, None),
        (3, "Leo", "Old", None, True, []),
        (5, "Ada", "Rey", "B", None, [(1, "1", "F")]),
        (6, "Eli", "Sol", None, True, []),
        (9, "Gone", None, None, True, []),
    ])
    compared = M.compare_customer_docs(docs, customers, phones)
    assert {r.customer_id: (r.outcome, r.changed) for r in compared.collect()} == {
        1: ("UNCHANGED", []), 2: ("UPDATED", ["address", "first_name", "phones"]), 3: ("INVALID", []), 4: ("ADDED", []),
        5: ("UPDATED", ["active", "phones"]), 6: ("UNCHANGED", []), 9: ("ONLY_DOCUMENT", []),
    }
    after = {r.customer_id: r for r in M.synced_customer_docs(compared).collect()}
    stored = {r.customer_id: r for r in docs.collect()}
    assert set(after) == {1, 2, 3, 4, 5, 6, 9} and all(after[i] == stored[i] for i in (1, 3, 6, 9))
    assert (after[2].first_name, after[2].phones, after[4].active, len(after[4].phones)) == ("Eva", [], False, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_second_run_writes_nothing(spark, data_root, tmp_path, scale):
    root, out = f"{data_root}/{scale}", str(tmp_path / "out")
    first = {r.outcome for r in PS.sync_customer_docs(spark, root, out).select("outcome").distinct().collect()}
    assert "UPDATED" in first or "ADDED" in first
    t = load(spark, root)
    again = M.compare_customer_docs(sinks.read_published(spark, out, "customer_docs"), t.customers, t.phones)
    assert not again.where("outcome in ('ADDED', 'UPDATED')").count()
