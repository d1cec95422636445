import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerflow.sources.tables import load
from ledgerflow.streaming.change_streams import (CustomerStream, ProductStream,
                                                 customer_changes_stream)
from ledgerflow.streaming.invoice_stream import InvoiceStream, create_invoices_stream
from ledgerflow.streaming.state import SPAN, BatchStore

from .serial_feeds import customers_replay, products_replay
from .serial_invoicing import replay


def _split(path, out_dir, column, parts):
    """Copy a table into ``parts`` files by ranges of ``column`` (arrival order)."""
    table = pq.read_table(path).sort_by(column)
    step = -(-table.num_rows // parts)
    os.makedirs(out_dir, exist_ok=True)
    files = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        f = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(chunk, f)
        files.append(f)
    return files


def test_invoice_stream_resumes_and_matches_arrival_replay(spark, tiny, tmp_path):
    staged = str(tmp_path / "staged")
    files = _split(f"{tiny}/invoice_requests.parquet", staged, "received_at", 4)
    source = tmp_path / "source"
    source.mkdir()
    t = load(spark, tiny)
    out = str(tmp_path / "out")
    for f in files[:2]:
        os.link(f, source / os.path.basename(f))
    InvoiceStream(spark, t.customers, t.products, t.invoices, out).run(str(source), max_files_per_trigger=1)
    for f in files[2:]:
        os.link(f, source / os.path.basename(f))
    job = InvoiceStream(spark, t.customers, t.products, t.invoices, out)
    job.run(str(source), max_files_per_trigger=1)
    got = {r.request_id: r for r in job.results().collect()}
    want, _ = replay(tiny, order="arrival")
    assert set(got) == set(want)
    for rid, w in want.items():
        assert (got[rid].outcome, got[rid].invoice_id, got[rid].gross_total, got[rid].invoice_date) == (
            w["outcome"], w.get("invoice_id"), w.get("gross_total"), w.get("invoice_date")), rid


def test_invoice_stream_over_table(spark, tiny, tmp_path):
    got = create_invoices_stream(spark, tiny, out=str(tmp_path / "o"))
    assert got.count() == got.select("request_id").distinct().count()
    assert got.where(F.col("outcome") == "ACCEPTED").count() > 0


def test_customer_stream_matches_replay(spark, tiny, tmp_path):
    staged = str(tmp_path / "staged")
    files = _split(f"{tiny}/customer_updates.parquet", staged, "seq", 3)
    t = load(spark, tiny)
    job = CustomerStream(spark, {"customers": t.customers, "phones": t.phones}, t.invoices, str(tmp_path / "o"))
    job.run(staged, max_files_per_trigger=1)
    want_out, state = customers_replay(tiny)
    got = {r.customer_id: tuple(r) for r in job.final("customers").collect()}
    assert got == {k: tuple(v[c] for c in ("customer_id", "first_name", "last_name", "address", "active"))
                   for k, v in state.items()}
    outcomes = {r.seq: (r.op, r.customer_id, r.outcome) for r in job.outcomes().collect()}
    assert outcomes == want_out
    assert customer_changes_stream(spark, tiny, out=str(tmp_path / "p")).count() == len(state)


def test_product_stream_matches_replay(spark, tiny, tmp_path):
    staged = str(tmp_path / "staged")
    _split(f"{tiny}/product_updates.parquet", staged, "seq", 2)
    t = load(spark, tiny)
    job = ProductStream(spark, {"products": t.products}, t.invoice_lines, str(tmp_path / "o"))
    job.run(staged, max_files_per_trigger=1)
    _, state = products_replay(tiny)
    got = {r.product_id: r.asDict() for r in job.final("products").collect()}
    assert got == state


def _shuffled(spark, tiny, tmp_path, job, feed, order):
    """Deliver a feed in files that arrive in the given order, stopping and starting again half way."""
    staged, source = str(tmp_path / "staged"), tmp_path / "source"
    files = _split(f"{tiny}/{feed}.parquet", staged, "seq", len(order))
    source.mkdir()
    for i, at in enumerate(order):
        os.link(files[at], source / f"part-{i}.parquet")
        if i in (len(order) // 2, len(order) - 1):
            run = job()
            run.run(str(source), max_files_per_trigger=1)
    return run


@pytest.mark.parametrize("order", [[3, 2, 1, 0], [1, 3, 0, 2]])
def test_late_customer_changes_count_in_order(spark, tiny, tmp_path, order):
    t = load(spark, tiny)
    job = _shuffled(spark, tiny, tmp_path, lambda: CustomerStream(spark, {"customers": t.customers, "phones": t.phones}, t.invoices, str(tmp_path / "o")), "customer_updates", order)
    want, state = customers_replay(tiny)
    outcomes = job.outcomes().collect()
    assert len(outcomes) == len(want) and {r.seq: (r.op, r.customer_id, r.outcome) for r in outcomes} == want
    assert {r.customer_id: r.asDict() for r in job.final("customers").collect()} == state


def test_late_product_changes_count_in_order(spark, tiny, tmp_path):
    t = load(spark, tiny)
    job = _shuffled(spark, tiny, tmp_path, lambda: ProductStream(spark, {"products": t.products}, t.invoice_lines, str(tmp_path / "o")), "product_updates", [2, 0, 1])
    want, state = products_replay(tiny)
    assert {r.seq: (r.op, r.product_id, r.outcome) for r in job.outcomes().collect()} == want
    assert {r.product_id: r.asDict() for r in job.final("products").collect()} == state


def test_repeats_are_looked_for_in_few_batches(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path), "seen", "id")
    for batch in range(6):
        store.publish(batch, {"seen": spark.range(batch * SPAN, batch * SPAN + 5)})
    later = BatchStore(spark, str(tmp_path), "seen", "id")
    new = spark.range(6 * SPAN, 6 * SPAN + 3)
    assert later.sharing(new) == [] and later.unseen(new).count() == 3
    # Two ids of the second batch arrive again, with a new one beside them.
    again = new.union(spark.range(SPAN + 3, SPAN + 6)).union(spark.createDataFrame([(None,)], "id long"))
    assert later.sharing(again) == [1]
    assert {r.id for r in later.unseen(again).collect()} == {None, SPAN + 5, 6 * SPAN, 6 * SPAN + 1, 6 * SPAN + 2}
