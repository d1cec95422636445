"""A one-request-at-a-time replay of invoice creation in plain Python, used as a test oracle."""

from __future__ import annotations

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

CENT = Decimal("0.01")
MAX = Decimal("9999999999.99")


def _rows(path):
    return pq.read_table(path).to_pylist()


def _number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, Decimal)):
        return Decimal(v)
    if isinstance(v, float):
        return Decimal(repr(v))
    if isinstance(v, str):
        try:
            d = Decimal(v.strip())
        except InvalidOperation:
            return None
        return d if d.is_finite() else None
    return None


def parse(text):
    """(kind, elements) with kind in notjson, empty, array, other."""
    if text is None:
        return "empty", None
    try:
        v = json.loads(text, parse_float=Decimal, parse_int=int)
    except (ValueError, RecursionError):
        return "notjson", None
    if isinstance(v, list):
        return ("empty", None) if not v else ("array", v)
    if isinstance(v, dict) and not v:
        return "empty", None
    return "other", None


def element(e):
    if not isinstance(e, dict):
        return None, None
    pid = _number(e.get("product_id")) if "product_id" in e else None
    qty = _number(e.get("quantity")) if "quantity" in e else None
    if pid is not None and (pid != pid.to_integral_value() or abs(pid) >= 2**63):
        pid = None
    if qty is not None:
        qty = qty.quantize(CENT, rounding=ROUND_HALF_UP)
        if abs(qty) >= Decimal("100000000"):
            qty = None
    return (int(pid) if pid is not None else None), qty


def replay(root, run_date=None, order="date"):
    reqs = _rows(f"{root}/invoice_requests.parquet")
    customers = {r["customer_id"]: r for r in _rows(f"{root}/customers.parquet")}
    products = {r["product_id"]: r for r in _rows(f"{root}/products.parquet")}
    invoices = _rows(f"{root}/invoices.parquet")
    counted = {}
    for r in reqs:
        k = (r["received_at"], r["items_json"] is not None, r["items_json"] or "",
             r["request_date"] is not None, r["request_date"] or dt.date.min,
             r["customer_id"] is not None, r["customer_id"] or 0)
        cur = counted.get(r["request_id"])
        if cur is None or k < cur[0]:
            counted[r["request_id"]] = (k, r)
    if run_date is None:
        run_date = max(r["received_at"] for r in reqs).date()
    out = {}
    valid = []
    for rid, (_, r) in counted.items():
        kind, elems = parse(r["items_json"])
        c = customers.get(r["customer_id"]) if r["customer_id"] is not None else None
        reason = None
        if kind == "notjson":
            reason = "MALFORMED_ITEMS"
        elif kind == "empty":
            reason = "EMPTY_BASKET"
        elif c is None or c["active"] is False:
            reason = "INVALID_CUSTOMER"
        merged = {}
        if reason is None and kind == "array":
            parsed = [element(e) for e in elems]
            if any(p is None or q is None for p, q in parsed):
                reason = "MALFORMED_ITEMS"
            else:
                for p, q in parsed:
                    merged[p] = merged.get(p, Decimal(0)) + q
        elif reason is None:
            reason = "NO_VALID_ITEMS"
        if reason is None and any(q <= 0 for q in merged.values()):
            reason = "NON_POSITIVE_QUANTITY"
        if reason is None and any(p not in products for p in merged):
            reason = "UNKNOWN_PRODUCT"
        out[rid] = {"customer_id": r["customer_id"], "outcome": reason}
        if reason is None:
            if order == "date":
                key = (r["request_date"] or run_date, rid)
            else:
                key = (r["received_at"], rid)
            valid.append((key, rid, r, merged))
    stock = {p: (v["stock"] or 0) for p, v in products.items()}
    next_id = max((i["invoice_id"] for i in invoices), default=0)
    for number, (key, rid, r, merged) in enumerate(sorted(valid, key=lambda x: x[0]), 1):
        out[rid].update(decision=number, seen={p: (q, stock[p]) for p, q in merged.items()})
        lines = []
        overflow = False
        for p, q in merged.items():
            price = products[p]["unit_price"]
            d = Decimal(10) if q >= 10 else Decimal(5) if q >= 5 else Decimal(0)
            sub = (q * price * (100 - d) / 100).quantize(CENT, rounding=ROUND_HALF_UP)
            overflow |= sub > MAX
            lines.append(sub)
        net = sum(lines, Decimal(0))
        vat = (net * Decimal("0.21")).quantize(CENT, rounding=ROUND_HALF_UP)
        overflow |= net > MAX or vat > MAX or net + vat > MAX
        if any(q > stock[p] for p, q in merged.items()):
            out[rid]["outcome"] = "INSUFFICIENT_STOCK"
        elif overflow:
            out[rid]["outcome"] = "AMOUNT_OVERFLOW"
        else:
            for p, q in merged.items():
                stock[p] -= int(q.quantize(Decimal(1), rounding=ROUND_HALF_UP))
            next_id += 1
            day = r["request_date"] or (run_date if order == "date" else r["received_at"].date())
            out[rid].update(outcome="ACCEPTED", invoice_id=next_id, invoice_date=day,
                            net_total=net, vat=vat, gross_total=net + vat)
    return out, stock
