"""One-change-at-a-time replays of the change feeds in plain Python, used as test oracles."""

from __future__ import annotations

import pyarrow.parquet as pq

CUSTOMER_FIELDS = ["first_name", "last_name", "address", "active"]
PRODUCT_FIELDS = ["brand", "name", "description", "unit_price", "stock"]


def _rows(path):
    return pq.read_table(path).to_pylist()


def _feed(path):
    seen = {}
    for r in _rows(path):
        seen.setdefault(r["seq"], r)
    return [seen[k] for k in sorted(seen)]


def _long(v, n):
    return v is not None and len(v) > n


def customer_too_long(c):
    return _long(c["first_name"], 45) or _long(c["last_name"], 45) or _long(c["address"], 100)


def product_too_long(c):
    return _long(c["brand"], 45) or _long(c["name"], 45) or _long(c["description"], 100)


def product_negative(c):
    return (c["unit_price"] is not None and c["unit_price"] < 0) or (c["stock"] is not None and c["stock"] < 0)


def customers_replay(root):
    state = {r["customer_id"]: dict(r) for r in _rows(f"{root}/customers.parquet")}
    buyers = {r["customer_id"] for r in _rows(f"{root}/invoices.parquet")}
    top = max(state)
    out = {}
    for c in _feed(f"{root}/customer_updates.parquet"):
        op, cid = c["op"], c["customer_id"]
        if op == "create":
            if c["first_name"] is None or c["last_name"] is None:
                res, cid = "MISSING_NAME", None
            elif customer_too_long(c):
                res, cid = "TOO_LONG", None
            else:
                top += 1
                cid = top
                state[cid] = {"customer_id": cid, **{f: c[f] for f in CUSTOMER_FIELDS}}
                if state[cid]["active"] is None:
                    state[cid]["active"] = True
                res = "CREATED"
        elif op == "patch":
            if customer_too_long(c):
                res = "TOO_LONG"
            elif cid not in state:
                res = "NOT_FOUND"
            else:
                for f in CUSTOMER_FIELDS:
                    if c[f] is not None:
                        state[cid][f] = c[f]
                res = "APPLIED"
        elif op == "deactivate":
            res = "APPLIED" if cid in state else "NOT_FOUND"
            if cid in state:
                state[cid]["active"] = False
        elif op == "delete":
            if cid not in state:
                res = "NOT_FOUND"
            elif cid in buyers:
                res = "HAS_INVOICES"
            else:
                del state[cid]
                res = "DELETED"
        else:
            res = "UNKNOWN_OP"
        out[c["seq"]] = (op, cid, res)
    return out, state


def products_replay(root):
    state = {r["product_id"]: dict(r) for r in _rows(f"{root}/products.parquet")}
    sold = {r["product_id"] for r in _rows(f"{root}/invoice_lines.parquet")}
    top = max(state)
    out = {}
    for c in _feed(f"{root}/product_updates.parquet"):
        op, pid = c["op"], c["product_id"]
        if op == "create":
            if any(c[f] is None for f in ("brand", "name", "unit_price", "stock")):
                res, pid = "MISSING_FIELD", None
            elif product_too_long(c):
                res, pid = "TOO_LONG", None
            elif product_negative(c):
                res, pid = "NEGATIVE", None
            else:
                top += 1
                pid = top
                state[pid] = {"product_id": pid, **{f: c[f] for f in PRODUCT_FIELDS}}
                res = "CREATED"
        elif op == "patch":
            if product_too_long(c):
                res = "TOO_LONG"
            elif pid not in state:
                res = "NOT_FOUND"
            elif product_negative(c):
                res = "NEGATIVE"
            else:
                for f in PRODUCT_FIELDS:
                    if c[f] is not None:
                        state[pid][f] = c[f]
                res = "APPLIED"
        elif op == "delete":
            if pid not in state:
                res = "NOT_FOUND"
            elif pid in sold:
                res = "HAS_LINES"
            else:
                del state[pid]
                res = "DELETED"
        else:
            res = "UNKNOWN_OP"
        out[c["seq"]] = (op, pid, res)
    return out, state


def _customer_doc_ok(d):
    if any(d.get(f) is None for f in ("customer_id", "first_name", "last_name", "active")):
        return False
    phones = d.get("phones")
    return phones is not None and all(
        p is not None and p["area_code"] is not None and p["phone_number"] is not None for p in phones)


def _product_doc_ok(d):
    return all(d.get(f) is not None for f in ("product_id", "brand", "name", "unit_price", "stock"))


def doc_replay(root, collection):
    if collection == "customers":
        key, fields, ok, ops = "customer_id", CUSTOMER_FIELDS + ["phones"], _customer_doc_ok, ("create", "patch", "deactivate", "delete")
        docs = {r[key]: dict(r) for r in _rows(f"{root}/customer_docs.parquet")}
        feed = _feed(f"{root}/customer_updates.parquet")
    else:
        key, fields, ok, ops = "product_id", PRODUCT_FIELDS, _product_doc_ok, ("create", "patch", "delete")
        docs = {r[key]: dict(r) for r in _rows(f"{root}/products.parquet")}
        feed = _feed(f"{root}/product_updates.parquet")
    out = {}
    for c in feed:
        op, k = c["op"], c[key]
        if op not in ops:
            res = "UNKNOWN_OP"
        elif op == "create":
            doc = {key: k, **{f: c[f] for f in fields}}
            res = "INVALID" if not ok(doc) else "DUPLICATE_KEY" if k in docs else "CREATED"
            if res == "CREATED":
                docs[k] = doc
        elif k not in docs:
            res = "NO_MATCH"
        elif op == "delete":
            del docs[k]
            res = "DELETED"
        elif op == "deactivate":
            docs[k] = {**docs[k], "active": False}
            res = "APPLIED"
        else:
            new = dict(docs[k])
            for f in c["set_fields"] or []:
                if f in fields:
                    new[f] = c[f]
            res = "APPLIED" if ok(new) else "INVALID"
            if res == "APPLIED":
                docs[k] = new
        out[c["seq"]] = (op, k, res)
    return out, docs


def keys_replay(changes, held, lines):
    """Replay key changes one at a time.

    ``held`` maps an entity to the ids of its rows, ``lines`` lists [product_id, invoice_id] per line; both are
    changed in place. Returns seq -> (entity, op, outcome, lines moved), and each row's id at the end.
    """
    place = {"product": 0, "invoice": 1}
    rows = {e: {i: i for i in ids} for e, ids in held.items()}
    out = {}
    for c in changes:
        entity, op, moved = c["entity"], c["op"], 0
        if entity not in place or op not in ("rekey", "delete"):
            out[c["seq"]] = (entity, op, "UNKNOWN_OP", 0)
            continue
        old, new, at = c[f"{entity}_id"], c[f"new_{entity}_id"], place[entity]
        if old is None or old not in rows[entity]:
            res = "NOT_FOUND"
        elif op == "delete":
            res = "HAS_LINES" if any(x[at] == old for x in lines) else "DELETED"
            if res == "DELETED":
                del rows[entity][old]
        elif new is None:
            res = "MISSING_KEY"
        elif new != old and new in rows[entity]:
            res = "DUPLICATE_KEY"
        else:
            res = "REKEYED"
            if new != old:
                rows[entity][new] = rows[entity].pop(old)
                for x in lines:
                    if x[at] == old:
                        x[at] = new
                        moved += 1
        out[c["seq"]] = (entity, op, res, moved)
    return out, rows
