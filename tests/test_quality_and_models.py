import json
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import modeling as M
from ledgerflow.operators import quality as Q
from ledgerflow.plans import quality as PQ
from ledgerflow.plans import stores as PS
from ledgerflow.sources.tables import load

from .compare import assert_same, duck, rows_of_spark

CUSTOMERS = "customer_id bigint, first_name string, last_name string, address string, active boolean"
PHONES = "customer_id bigint, area_code int, phone_number string, phone_type string"
PRODUCTS = "product_id bigint, brand string, name string, description string, unit_price decimal(10,2), stock int"
INVOICES = "invoice_id bigint, invoice_date date, net_total decimal(12,2), vat decimal(12,2), gross_total decimal(12,2), customer_id bigint"
LINES = "invoice_id bigint, line_no int, quantity decimal(10,2), product_id bigint, unit_price decimal(10,2), discount_pct decimal(5,2), subtotal decimal(12,2)"


def _small(spark):
    d = Decimal
    return {
        "customers": spark.createDataFrame(
            [(1, "Ana", None, "x" * 101, None), (2, "Bo", "Li", None, True), (2, "Bo", "Li", None, True),
             (3, "C" * 46, "Z", None, False)], CUSTOMERS),
        "phones": spark.createDataFrame(
            [(1, 11, "555 1", "m"), (1, 11, "555 1 ", "X"), (9, 11, "777", None), (2, None, "1", "M")], PHONES),
        "products": spark.createDataFrame(
            [(1, "B", "N", None, d("-1.00"), 5), (2, "B", "N", "d", d("1.00"), -2)], PRODUCTS),
        "invoices": spark.createDataFrame([(10, None, d("1.00"), d("0.21"), d("1.21"), 1)], INVOICES),
        "invoice_lines": spark.createDataFrame(
            [(10, 1, d("0.00"), 1, d("1.00"), d("101.00"), d("-1.00")), (11, 1, d("1.00"), 3, d("1.00"), d("0.00"), d("1.00"))],
            LINES),
    }


def test_check_required_and_types(spark):
    t = _small(spark)
    got = {tuple(r) for r in Q.check_required(t).collect()}
    assert got == {("customers", "1", "last_name"), ("customers", "1", "active"),
                   ("phones", "2||1", "area_code"), ("invoices", "10", "invoice_date")}
    got = {tuple(r) for r in Q.check_types(t).collect()}
    assert got == {("customers", "1", "address", 101), ("customers", "3", "first_name", 46)}


def test_check_domains_and_unique(spark):
    t = _small(spark)
    got = {tuple(r) for r in Q.check_domains(t).collect()}
    assert got == {("phones", "1|11|555 1 ", "PHONE_TYPE"), ("products", "1", "PRICE"), ("products", "2", "STOCK"),
                   ("invoice_lines", "10|1", "QUANTITY"), ("invoice_lines", "10|1", "DISCOUNT"),
                   ("invoice_lines", "10|1", "SUBTOTAL")}
    t["customer_docs"] = M.nest_customers(t["customers"], t["phones"])
    t["invoice_docs"] = M.nest_invoices(t["invoices"], t["invoice_lines"], t["customers"], t["products"])
    got = {tuple(r) for r in Q.check_unique(t).collect()}
    assert ("customers", "2", 2, True) in got
    assert ("phones", "1|11|555 1", 2, False) in got
    assert ("customer_docs", "2", 2, True) in got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_check_required_and_unique_match_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    con = duck(root)
    assert_same(PQ.check_required(spark, root), con, Q.CHECK_REQUIRED_SQL)
    assert_same(PQ.check_unique(spark, root), con, Q.CHECK_UNIQUE_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_check_references(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert_same(PQ.check_references(spark, root), duck(root), Q.CHECK_REFERENCES_SQL)
    assert_same(PQ.check_domains(spark, root), duck(root), Q.CHECK_DOMAINS_SQL)
    assert_same(PQ.apply_defaults(spark, root), duck(root), Q.APPLY_DEFAULTS_SQL)
    assert_same(PQ.reconcile_invoice_totals(spark, root), duck(root), Q.RECONCILE_INVOICE_TOTALS_SQL)


def test_reconcile_and_drift(spark, sf):
    con = duck(sf)
    assert_same(PQ.reconcile_invoice_totals(spark, sf), con, Q.RECONCILE_INVOICE_TOTALS_SQL)
    assert_same(PS.snapshot_name_drift(spark, sf), con, M.SNAPSHOT_NAME_DRIFT_SQL)
    assert_same(PS.flatten_invoices(spark, sf), con, M.FLATTEN_INVOICES_SQL)


def test_nest_then_flatten_gives_distinct_lines(spark, sf):
    t = load(spark, sf)
    docs = M.nest_invoices(t.invoices, t.invoice_lines, t.customers, t.products)
    assert docs.count() == t.invoices.count()
    back = M.flatten_invoices(docs)
    want = t.invoice_lines.join(t.invoices.select("invoice_id"), "invoice_id", "left_semi").distinct()
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_nest_customers_orders_and_empties(spark):
    t = _small(spark)
    docs = {r.customer_id: r for r in M.nest_customers(t["customers"], t["phones"]).collect()}
    assert [p.phone_number for p in docs[1].phones] == ["555 1", "555 1 "]
    assert docs[3].phones == []
    assert 9 not in docs


def test_reconcile_stores_finds_drift(spark):
    t = _small(spark)
    docs = M.nest_invoices(t["invoices"], t["invoice_lines"], t["customers"], t["products"])
    assert M.reconcile_stores(docs, t["invoices"], t["invoice_lines"]).count() == 0
    changed = docs.withColumn("gross_total", F.lit(Decimal("9.99")).cast("decimal(12,2)")).withColumn(
        "items", F.slice("items", 2, 5))
    got = {tuple(r) for r in M.reconcile_stores(changed, t["invoices"], t["invoice_lines"]).collect()}
    assert got == {(10, "TOTALS_DIFFER"), (10, "ITEMS_DIFFER")}
    got = {tuple(r) for r in M.reconcile_stores(docs.limit(0), t["invoices"], t["invoice_lines"]).collect()}
    assert got == {(10, "MISSING_DOC")}


def test_validate_documents(spark):
    docs = spark.createDataFrame(
        [(1, "A", None, None, True, [(11, None, "M"), None]), (2, "B", "C", None, None, None)],
        "customer_id bigint, first_name string, last_name string, address string, active boolean, "
        "phones array<struct<area_code:int,phone_number:string,phone_type:string>>")
    invoices = spark.createDataFrame([], "invoice_id bigint, invoice_date date, customer struct<customer_id:bigint,first_name:string,last_name:string>, items array<int>, net_total decimal(12,2), vat decimal(12,2), gross_total decimal(12,2)")
    got = {tuple(r) for r in Q.validate_documents(docs, invoices).collect()}
    assert got == {("customer_docs", 1, "MISSING:last_name", None), ("customer_docs", 1, "MISSING:phones.phone_number", 1),
                   ("customer_docs", 1, "MISSING:phones.area_code", 2), ("customer_docs", 1, "MISSING:phones.phone_number", 2),
                   ("customer_docs", 2, "MISSING:active", None), ("customer_docs", 2, "MISSING:phones", None)}


def test_export_round_trip(spark, sf):
    exported = PS.export_documents(spark, sf)
    docs = load(spark, sf).invoice_docs
    parsed = exported.select(F.from_json("doc", docs.schema).alias("d")).select("d.*")
    assert parsed.exceptAll(docs).count() == 0 and docs.exceptAll(parsed).count() == 0
    one = json.loads(exported.first().doc)
    assert set(one) == set(docs.columns)


def test_sync_adds_missing_documents_once(spark, sf, tmp_path):
    store = str(tmp_path / "docs")
    first = PS.sync_invoice_docs(spark, sf, store=store)
    assert first.count() == load(spark, sf).invoices.select("invoice_id").union(
        load(spark, sf).invoice_docs.select("invoice_id")).distinct().count()
    assert PS.sync_invoice_docs(spark, sf, store=store).count() == first.count()
    kept = first.join(load(spark, sf).invoice_docs, first.columns, "left_semi").count()
    assert kept == load(spark, sf).invoice_docs.count()


def test_write_clustered_reads_back(spark, sf, tmp_path):
    got = PS.write_clustered(spark, sf, out=str(tmp_path / "c"))
    assert rows_of_spark(got) == rows_of_spark(load(spark, sf).invoices)


def test_register_views(spark, sf):
    counts = {r.view_name: r.rows for r in PS.register_views(spark, sf).collect()}
    assert counts["invoices_by_date"] == counts["invoices"]
    assert spark.sql("SELECT count(*) FROM uninvoiced_products").first()[0] == counts["uninvoiced_products"]


def test_shuffle_partitions_follow_input_size():
    from ledgerflow.session import PARTITION_BYTES, shuffle_partitions_for

    assert shuffle_partitions_for(10**6) == 200
    assert shuffle_partitions_for(1000 * PARTITION_BYTES) == 1000
    assert shuffle_partitions_for(1000 * PARTITION_BYTES + 1) == 1001


def test_clustered_files_are_in_customer_order(spark, sf, tmp_path):
    PS.write_clustered(spark, sf, out=str(tmp_path / "c"))
    ranges = {}
    for path in sorted((tmp_path / "c" / "invoices").rglob("*.parquet")):
        customers = pq.read_table(path, columns=["customer_id"], partitioning=None).column(0).to_pylist()
        assert customers == sorted(customers)
        ranges.setdefault(path.parent, []).append((customers[0], customers[-1]))
    assert len(ranges) > 12
    for found in ranges.values():
        found.sort()
        assert all(a[1] <= b[0] for a, b in zip(found, found[1:]))
