"""Exact-decimal money rules: volume discounts, line subtotals and VAT.

Amounts stay decimal end to end (never doubles). ``F.round`` rounds half away from zero,
which is the rounding the invoice rules require (5 units at 0.30 with no discount give 1.43).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

VAT_RATE = Decimal("0.21")
# Volume discount tiers: (minimum summed quantity, discount percent), highest first.
DISCOUNT_TIERS = ((Decimal("10"), Decimal("10.00")), (Decimal("5"), Decimal("5.00")))

MONEY = "decimal(12,2)"
SUM_MONEY = "decimal(22,2)"
MONEY_MAX = Decimal("9999999999.99")


def dec(value: Decimal | str, type_: str | None = None) -> Column:
    """A decimal literal (never a float)."""
    col = F.lit(Decimal(str(value)))
    return col.cast(type_) if type_ else col


def discount_pct(quantity: Column, tiers=DISCOUNT_TIERS) -> Column:
    """Discount percent for a summed line quantity; applies to the whole line."""
    expr = None
    for threshold, pct in tiers:
        cond = quantity >= dec(threshold)
        expr = F.when(cond, dec(pct)) if expr is None else expr.when(cond, dec(pct))
    return expr.otherwise(dec("0.00")).cast("decimal(5,2)")


def line_amount(quantity: Column, unit_price: Column, discount: Column) -> Column:
    """quantity x price x (1 - discount/100), rounded to cents half away from zero.

    Kept wide (decimal(38,2)) so an amount beyond decimal(12,2) can be detected rather than
    failing the job.
    """
    raw = quantity * unit_price * (dec("100") - discount) / dec("100")
    return F.round(raw, 2).cast("decimal(38,2)")


def vat(net: Column, rate: Decimal = VAT_RATE) -> Column:
    """VAT computed once per invoice on the net total."""
    return F.round(net * dec(rate), 2)


def fits_money(amount: Column) -> Column:
    """True when an amount fits decimal(12,2)."""
    return F.abs(amount) <= dec(MONEY_MAX)


def whole_units(quantity: Column) -> Column:
    """Units a quantity takes from integer stock: rounded half up (2.50 takes 3; 0.40 takes 0)."""
    return F.round(quantity, 0).cast("bigint")
