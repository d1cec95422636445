import datetime as dt
import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import ingest as I
from ledgerflow.plans import billing_run as BR
from ledgerflow.plans import ingest as PI
from ledgerflow.plans import stores
from ledgerflow.sources import sinks
from ledgerflow.sources.tables import load

CUSTOMERS = "customer_id bigint, first_name string, last_name string, address string, active boolean"
PHONES = "customer_id bigint, area_code int, phone_number string, phone_type string"
PRODUCTS = "product_id bigint, brand string, name string, description string, unit_price decimal(10,2), stock int"
INVOICES = "invoice_id bigint, invoice_date date, net_total decimal(12,2), vat decimal(12,2), gross_total decimal(12,2), customer_id bigint"
LINES = "invoice_id bigint, line_no int, quantity decimal(10,2), product_id bigint, unit_price decimal(10,2), discount_pct decimal(5,2), subtotal decimal(12,2)"
D = Decimal
DAY = dt.date(2026, 1, 1)


def test_ingest_master_data_rules(spark):
    customers = spark.createDataFrame(
        [(1, "A", "B", None, None), (1, "A", "B", None, None), (2, None, "B", None, True), (3, "A" * 46, "B", None, True),
         (4, "A", "B", None, True), (4, "A", "C", None, True)], CUSTOMERS)
    phones = spark.createDataFrame(
        [(1, 11, "555", "m"), (1, 11, "555 ", "M"), (1, 12, "1", "X"), (9, 11, "9", None), (2, 11, "2", None),
         (1, 13, "1" * 21, None), (1, None, "7", None)], PHONES)
    products = spark.createDataFrame(
        [(1, "B", "N", None, D("1.00"), 1), (2, "B", "N", None, D("-1.00"), 1), (3, None, "N", None, D("1.00"), 1)], PRODUCTS)
    tables, quarantine = I.ingest_master_data(customers, phones, products)
    got = {tuple(r) for r in quarantine.collect()}
    assert got == {
        ("customers", "2", "REQUIRED"), ("customers", "3", "TOO_LONG"), ("customers", "4", "DUPLICATE_KEY"),
        ("phones", "1|11|555", "DUPLICATE_KEY"), ("phones", "1|11|555 ", "DUPLICATE_KEY"),
        ("phones", "1|12|1", "DOMAIN"), ("phones", "9|11|9", "ORPHAN"), ("phones", "2|11|2", "ORPHAN"),
        ("phones", "1|13|" + "1" * 21, "TOO_LONG"), ("phones", "1||7", "REQUIRED"),
        ("products", "2", "DOMAIN"), ("products", "3", "REQUIRED"),
    }
    assert [(r.customer_id, r.active) for r in tables["customers"].collect()] == [(1, True)]


def test_ingest_sales_history_rules(spark):
    customers = spark.createDataFrame([(1, "A", "B", None, True)], CUSTOMERS)
    products = spark.createDataFrame([(1, "B", "N", None, D("1.00"), 1)], PRODUCTS)
    invoices = spark.createDataFrame(
        [(10, DAY, D("1"), D("0.21"), D("1.21"), 1), (10, DAY, D("1"), D("0.21"), D("1.21"), 1),
         (11, DAY, D("1"), D("0.21"), D("1.21"), 2), (12, None, D("1"), D("0.21"), D("1.21"), 1),
         (13, DAY, D("1"), D("0.21"), D("1.21"), 1), (13, DAY, D("2"), D("0.21"), D("1.21"), 1)], INVOICES)
    lines = spark.createDataFrame(
        [(10, 1, D("1"), 1, D("1"), D("0"), D("1")), (10, 1, D("1"), 1, D("1"), D("0"), D("1")),
         (10, 2, D("0"), 1, D("1"), D("0"), D("1")), (10, 3, D("1"), 7, D("1"), D("0"), D("1")),
         (11, 1, D("1"), 1, D("1"), D("0"), D("1")), (99, 1, D("1"), 1, D("1"), D("0"), D("1"))], LINES)
    tables, quarantine = I.ingest_sales_history(invoices, lines, customers, products)
    assert {tuple(r) for r in quarantine.collect()} == {
        ("invoices", "11", "ORPHAN"), ("invoices", "12", "REQUIRED"), ("invoices", "13", "DUPLICATE_KEY"),
        ("invoice_lines", "10|2", "DOMAIN"), ("invoice_lines", "10|3", "ORPHAN"),
        ("invoice_lines", "11|1", "ORPHAN"), ("invoice_lines", "99|1", "ORPHAN"),
    }
    assert tables["invoices"].count() == 1 and tables["invoice_lines"].count() == 1


def test_ingest_jobs_rerun_without_doubling(spark, tiny, tmp_path):
    for job in (PI.ingest_sales_history, PI.ingest_master_data, PI.ingest_documents):
        out = str(tmp_path / job.__name__)
        first = job(spark, tiny, out=out).count()
        assert job(spark, tiny, out=out).count() == first


def test_billing_run_resumes(spark, tiny, tmp_path):
    out = str(tmp_path / "run")
    first = {(r.step, r.output): r.rows for r in BR.billing_run(spark, tiny, out=out).collect()}
    assert first[("invoicing", "invoices")] > 0
    assert first[("store", "invoices")] == first[("sales", "invoices")] + first[("invoicing", "invoices")]
    again = {(r.step, r.output): r.rows for r in BR.billing_run(spark, tiny, out=out).collect()}
    assert again == first


def test_publishing_goes_on_after_a_stop_in_the_manifest(spark, tmp_path):
    folder, rows = str(tmp_path / "run"), spark.range(3)
    rows.write.parquet(os.path.join(folder, "rows", "attempt=0"))
    # What a run leaves that is stopped while it writes the manifest.
    open(os.path.join(folder, "manifest.json.0"), "w").close()
    assert not sinks.is_published(spark, folder, "a")
    sinks.publish({"rows": rows}, folder, "a")
    sinks.publish({"rows": spark.range(9)}, folder, "a")
    assert sinks.read_published(spark, folder, "rows").count() == 3
    with pytest.raises(ValueError, match="batch a"):
        sinks.publish({"rows": rows}, folder, "b")


def test_repeated_append_adds_nothing(spark, tiny, tmp_path):
    store = str(tmp_path / "invoices")
    new = load(spark, tiny).invoices.limit(5).withColumn("invoice_id", F.col("invoice_id") + 10**12).checkpoint()
    once = stores.store_invoices(spark, tiny, new, store=store).count()
    assert stores.store_invoices(spark, tiny, new, store=store).count() == once == load(spark, tiny).invoices.count() + 5


def test_billing_run_never_reuses_a_number(spark, tiny, tmp_path):
    """The highest invoice is in quarantine, and a document is stored under a still higher id."""
    root, out = str(tmp_path / "data"), str(tmp_path / "run")
    shutil.copytree(tiny, root)
    t = load(spark, tiny)
    top = t.invoices.agg(F.max("invoice_id")).first()[0]
    orphan = t.invoices.where(F.col("invoice_id") == top).withColumns({"invoice_id": F.lit(top + 5), "customer_id": F.lit(-1)})
    document = t.invoice_docs.limit(1).withColumn("invoice_id", F.lit(top + 9))
    for name, df in (("invoices", t.invoices.union(orphan.select(t.invoices.columns))), ("invoice_docs", t.invoice_docs.union(document.select(t.invoice_docs.columns)))):
        os.chmod(root, 0o755)
        os.rename(os.path.join(root, f"{name}.parquet"), os.path.join(tmp_path, name))
        df.write.parquet(os.path.join(root, f"{name}.parquet"))
    BR.billing_run(spark, root, out=out)
    new = sinks.read_published(spark, os.path.join(out, "invoicing"), "invoices")
    docs = sinks.read_published(spark, os.path.join(out, "store"), "invoice_docs")
    invoices = sinks.read_published(spark, os.path.join(out, "store"), "invoices")
    assert new.agg(F.min("invoice_id")).first()[0] == top + 10
    assert docs.where(F.col("invoice_id") == top + 9).select("gross_total").collect() == document.select("gross_total").collect()
    assert invoices.join(docs, "invoice_id", "left_anti").isEmpty()
    assert docs.count() == docs.select("invoice_id").distinct().count()


def test_lines_move_once_to_find_repeats_and_shared_keys(spark):
    lines = spark.createDataFrame(
        [(1, 1, "a"), (1, 1, "a"), (1, 2, "b"), (1, 2, "c"), (None, 1, "d"), (None, 1, "e")],
        "invoice_id long, line_no int, note string",
    )
    keyed = I._distinct_keyed(lines, ["invoice_id", "line_no"])
    assert sorted((r["note"], r["_dup"]) for r in keyed.collect()) == [
        ("a", False), ("b", True), ("c", True), ("d", False), ("e", False)
    ]
    heads = spark.createDataFrame([(1, "x")], "invoice_id long, head string")
    with_heads = keyed.join(heads.hint("merge"), "invoice_id", "left")
    # One move for the lines and one for the headers.
    assert with_heads._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
