import datetime as dt
from decimal import Decimal as D

import duckdb
import pytest

from ledgerflow import schemas
from ledgerflow.operators.forecast import forecast_demand
from ledgerflow.plans import reports as P


def _frames(spark, sales):
    """Made-up sales: (product, month of 2025, units), one invoice each."""
    frame = lambda name, rows: spark.createDataFrame(rows, schemas.DDL[name])
    invoices = [(n, dt.date(2025, month, 28), D(0), D(0), D(0), 1) for n, (_, month, _) in enumerate(sales)]
    lines = [(n, 1, D(units), product, D(1), D(0), D(0)) for n, (product, _, units) in enumerate(sales)]
    products = frame("products", [(p, "B", "N", None, D(1), 1) for p in (1, 2)])
    return products, frame("invoices", invoices), frame("invoice_lines", [*lines, *lines[:1], (99, 1, D(50), 1, D(1), D(0), D(0))])


def test_latest_month_has_no_part_in_its_own_forecast(spark):
    steady = [(1, month, 6) for month in range(1, 12)]
    for last in (6, 600):
        rows = {r.product_id: r for r in forecast_demand(*_frames(spark, [*steady, (1, 12, last)])).collect()}
        assert (rows[1].month, rows[1].last_units, rows[1].backtest_units) == (dt.date(2026, 1, 1), D(last), 6.0)
        assert tuple(rows[2])[2:] == (0.0, D(0), 0.0)


def test_few_or_no_months(spark):
    one = {r.product_id: tuple(r)[2:] for r in forecast_demand(*_frames(spark, [(1, 3, 4)])).collect()}
    assert one == {1: (4.0, D(4), 0.0), 2: (0.0, D(0), 0.0)}
    products, invoices, lines = _frames(spark, [(1, 3, 4)])
    none = forecast_demand(products, invoices.limit(0), lines).collect()
    assert sorted(tuple(r) for r in none) == [(p, None, 0.0, D(0), 0.0) for p in (1, 2)]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_no_worse_than_the_mean_of_a_year(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    read = lambda name: f"read_parquet('{root}/{name}.parquet')"
    plain = dict(duckdb.sql(f"""
        WITH sold AS (SELECT product_id, date_trunc('month', invoice_date) AS month, quantity
                      FROM (SELECT DISTINCT * FROM {read('invoice_lines')}) JOIN {read('invoices')} USING (invoice_id)),
             latest AS (SELECT date_trunc('month', max(invoice_date)) AS month FROM {read('invoices')})
        SELECT product_id, CAST(sum(quantity) AS DOUBLE) / 12 FROM sold, latest
        WHERE sold.month < latest.month AND sold.month >= latest.month - INTERVAL 12 MONTH GROUP BY product_id""").fetchall())
    rows = P.forecast_demand(spark, root).collect()
    error = lambda guess: sum((guess(r) - float(r.last_units)) ** 2 for r in rows)
    assert min(r.forecast_units for r in rows) >= 0
    assert error(lambda r: r.backtest_units) <= 1.1 * error(lambda r: plain.get(r.product_id, 0.0))
