"""Demand forecasts from monthly sales.

A product's forecast is its mean over the last few months. How many months to look back is chosen
by what would have worked best for all products over the past year, so noisy catalogs get long
windows and quickly changing ones short windows. Each product is one row with one number per
calendar month; only a handful of summed errors and two dates reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Months to look back that compete with each other, and the past months they are judged by.
WINDOWS = (3, 6, 12, 18, 24)
TRIALS = 12


def _mean_before(month: str, window: int) -> str:
    """SQL for the mean of up to ``window`` months before a month, counted from 0; 0 without any."""
    seen = f"least({window}, {month})"
    return f"coalesce(aggregate(slice(units, {month} - {seen} + 1, {seen}), 0D, (a, x) -> a + x) / nullif({seen}, 0), 0D)"


def _best_window(history: DataFrame, months: int) -> int:
    """The window with the smallest squared errors in the last of ``months`` months."""
    trials = list(range(max(1, months - TRIALS), months))
    if not trials:
        return WINDOWS[-1]
    tried = f"array({', '.join(map(str, trials))})"
    errors = [
        F.sum(F.expr(f"aggregate({tried}, 0D, (e, m) -> e + power(units[m] - {_mean_before('m', w)}, 2))")).alias(str(w))
        for w in WINDOWS
    ]
    found = history.agg(*errors).first().asDict()
    return min(WINDOWS, key=lambda w: (found[str(w)] or 0.0, -w))


def forecast_demand(products: DataFrame, invoices: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Units that each product is expected to sell in the month after the latest invoice.

    ``last_units`` is what the latest month sold and ``backtest_units`` its forecast from earlier
    months alone. Repeated deliveries of a line count once; lines without a header don't count.
    Without any invoice the month is null and all figures are 0.
    """
    first, last = invoices.agg(F.min("invoice_date"), F.max("invoice_date")).first()
    number = lambda day: day.year * 12 + day.month
    months = number(last) - number(first) + 1 if last else 0
    month: Column = F.year("invoice_date") * 12 + F.month("invoice_date") - (number(first) if first else 0)
    sold = (
        invoice_lines.distinct().join(invoices.select("invoice_id", month.alias("month")), "invoice_id")
        .groupBy("product_id", "month").agg(F.sum("quantity").cast("decimal(22,2)").alias("units"))
        .groupBy("product_id").agg(F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("sold"))
    )
    all_months = F.array(*[F.lit(m) for m in range(months)]).cast("array<int>")
    history = products.select("product_id").join(sold, "product_id", "left").select(
        "product_id", F.coalesce(F.col("sold")[months - 1], F.lit(0)).cast("decimal(22,2)").alias("last_units"),
        F.transform(all_months, lambda m: F.coalesce(F.col("sold")[m], F.lit(0)).cast("double")).alias("units"),
    ).checkpoint()
    next_month = F.add_months(F.trunc(F.lit(last).cast("date"), "month"), 1)
    return history.select(
        "product_id", next_month.alias("month"),
        F.greatest(F.lit(0.0), F.expr(_mean_before(str(months), _best_window(history, months)))).alias("forecast_units"),
        "last_units",
        F.greatest(F.lit(0.0), F.expr(_mean_before(str(max(months - 1, 0)), _best_window(history, months - 1)))).alias("backtest_units"),
    )
