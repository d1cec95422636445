"""Customer and product maintenance on the normalized tables, driven by change feeds.

A change feed row carries ``seq`` (the order of changes), ``op`` (create, patch, deactivate,
delete), the key and the fields the change gives. Rows repeated under one ``seq`` are copies
and count once. Parquet has no UPDATE or DELETE, so every operator returns a new version of
the table plus one outcome row per change.

The ordered replay of a whole feed does not need a sequential fold. Creates receive fresh,
consecutive ids above every id seen, so they never collide with an existing row; a delete
removes a row for good, so only the *first* delete after a key starts existing can succeed;
and a column's final value is the last non-null value an applied change gives it. Each of
those is a per-key aggregate (min or max_by over ``seq``), which Spark combines map-side, so a
key with a large share of the changes is never replayed in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions.ordered import add_chunks, last_before, number_in_order, running_sum_before

CREATED = "CREATED"
APPLIED = "APPLIED"
DELETED = "DELETED"
NOT_FOUND = "NOT_FOUND"
TOO_LONG = "TOO_LONG"
MISSING_NAME = "MISSING_NAME"
MISSING_FIELD = "MISSING_FIELD"
NEGATIVE = "NEGATIVE"
HAS_INVOICES = "HAS_INVOICES"
HAS_LINES = "HAS_LINES"
UNKNOWN_OP = "UNKNOWN_OP"

CUSTOMER_COLS = schemas.columns("customers")
PRODUCT_COLS = schemas.columns("products")
CUSTOMER_FIELDS = ["first_name", "last_name", "address", "active"]
PRODUCT_FIELDS = ["brand", "name", "description", "unit_price", "stock"]


def distinct_changes(updates: DataFrame, op: str | None = None) -> DataFrame:
    """One row per seq (copies collapse), optionally of one op only."""
    changes = updates.dropDuplicates(["seq"])
    return changes if op is None else changes.where(F.col("op") == op)


def _longer(col: str, limit: int) -> Column:
    return F.coalesce(F.char_length(F.col(col)) > limit, F.lit(False))


def customer_too_long() -> Column:
    return _longer("first_name", 45) | _longer("last_name", 45) | _longer("address", 100)


def product_too_long() -> Column:
    return _longer("brand", 45) | _longer("name", 45) | _longer("description", 100)


def product_negative() -> Column:
    return F.coalesce(F.col("unit_price") < 0, F.lit(False)) | F.coalesce(F.col("stock") < 0, F.lit(False))


def customer_create_outcome() -> Column:
    return (
        F.when(F.col("first_name").isNull() | F.col("last_name").isNull(), F.lit(MISSING_NAME))
        .when(customer_too_long(), F.lit(TOO_LONG))
        .otherwise(F.lit(CREATED))
    )


def product_create_outcome() -> Column:
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in ("brand", "name", "unit_price", "stock")])
    return (
        F.when(missing, F.lit(MISSING_FIELD))
        .when(product_too_long(), F.lit(TOO_LONG))
        .when(product_negative(), F.lit(NEGATIVE))
        .otherwise(F.lit(CREATED))
    )


def product_patch_rejection() -> Column:
    return F.when(product_negative(), F.lit(NEGATIVE)).when(product_too_long(), F.lit(TOO_LONG))


def _max_id(table: DataFrame, key: str) -> Column:
    return F.coalesce(F.max(key), F.lit(0))


def assign_new_ids(creates: DataFrame, table: DataFrame, key: str, ok: Column,
                   start: int | None = None) -> DataFrame:
    """Consecutive ids after ``start`` (default: the table's largest id) for accepted creates.

    Ids follow seq order; rejected creates get a null id and use none. Numbering is chunked by
    seq ranges, so no single task numbers the whole feed.
    """
    if start is None:
        start = table.agg(_max_id(table, key).alias("m")).first()["m"]
    flagged = creates.withColumn("_ok", ok)
    accepted = add_chunks(flagged.where(F.col("_ok")).select("seq"), ["seq"])
    numbered = number_in_order(accepted, ["seq"], start=int(start), out_col="_new_id").select("seq", "_new_id")
    return flagged.join(numbered, "seq", "left").drop("_ok")


def assign_ids(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """seq and customer_id = max(existing) + rank of seq among all creates."""
    creates = distinct_changes(updates, "create")
    out = assign_new_ids(creates, customers, "customer_id", F.lit(True))
    return out.select("seq", F.col("_new_id").alias("customer_id"))


def create_customers(customers: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new customers table, outcomes seq/outcome/customer_id)."""
    creates = distinct_changes(updates, "create").withColumn("outcome", customer_create_outcome())
    numbered = assign_new_ids(creates, customers, "customer_id", F.col("outcome") == CREATED)
    outcomes = numbered.select("seq", "outcome", F.col("_new_id").alias("customer_id"))
    new_rows = numbered.where(F.col("_new_id").isNotNull()).select(
        F.col("_new_id").alias("customer_id"), "first_name", "last_name", "address",
        F.coalesce(F.col("active"), F.lit(True)).alias("active"),
    )
    return customers.select(*CUSTOMER_COLS).unionByName(new_rows), outcomes


def create_products(products: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    creates = distinct_changes(updates, "create").withColumn("outcome", product_create_outcome())
    numbered = assign_new_ids(creates, products, "product_id", F.col("outcome") == CREATED)
    outcomes = numbered.select("seq", "outcome", F.col("_new_id").alias("product_id"))
    new_rows = numbered.where(F.col("_new_id").isNotNull()).select(
        F.col("_new_id").alias("product_id"), *PRODUCT_FIELDS
    )
    return products.select(*PRODUCT_COLS).unionByName(new_rows), outcomes


def _fold_fields(changes: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Per key, the value of the highest-seq change giving a non-null value, per field."""
    return changes.groupBy(key).agg(
        *[
            F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("seq"))).alias(f"_new_{f}")
            for f in fields
        ]
    )


def _apply_fold(table: DataFrame, folded: DataFrame, key: str, cols: list[str], fields: list[str]) -> DataFrame:
    joined = table.join(folded, key, "left")
    return joined.select(
        *[F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in fields else F.col(c) for c in cols]
    )


def patch_customers(customers: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Null fields keep the old value; TOO_LONG patches change nothing; unknown ids are NOT_FOUND."""
    patches = distinct_changes(updates, "patch")
    known = customers.select("customer_id", F.lit(True).alias("_known"))
    checked = patches.join(known, "customer_id", "left").withColumn(
        "outcome",
        F.when(customer_too_long(), F.lit(TOO_LONG))
        .when(F.col("_known").isNull(), F.lit(NOT_FOUND))
        .otherwise(F.lit(APPLIED)),
    )
    folded = _fold_fields(checked.where(F.col("outcome") == APPLIED), "customer_id", CUSTOMER_FIELDS)
    table = _apply_fold(customers.select(*CUSTOMER_COLS), folded, "customer_id", CUSTOMER_COLS, CUSTOMER_FIELDS)
    return table, checked.select("seq", "customer_id", "outcome")


def patch_products(products: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Null fields keep the old value; stock is set, not added to."""
    patches = distinct_changes(updates, "patch")
    known = products.select("product_id", F.lit(True).alias("_known"))
    checked = patches.join(known, "product_id", "left").withColumn(
        "outcome",
        F.coalesce(
            product_patch_rejection(),
            F.when(F.col("_known").isNull(), F.lit(NOT_FOUND)).otherwise(F.lit(APPLIED)),
        ),
    )
    folded = _fold_fields(checked.where(F.col("outcome") == APPLIED), "product_id", PRODUCT_FIELDS)
    table = _apply_fold(products.select(*PRODUCT_COLS), folded, "product_id", PRODUCT_COLS, PRODUCT_FIELDS)
    return table, checked.select("seq", "product_id", "outcome")


def deactivate_customers(customers: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """active false for every named id; repeating is harmless; unknown ids are NOT_FOUND."""
    changes = distinct_changes(updates, "deactivate")
    named = changes.select("customer_id").distinct().withColumn("_off", F.lit(True))
    table = (
        customers.select(*CUSTOMER_COLS)
        .join(named, "customer_id", "left")
        .withColumn("active", F.when(F.col("_off"), F.lit(False)).otherwise(F.col("active")))
        .select(*CUSTOMER_COLS)
    )
    known = customers.select("customer_id", F.lit(True).alias("_known"))
    outcomes = changes.join(known, "customer_id", "left").select(
        "seq", "customer_id",
        F.when(F.col("_known"), F.lit(APPLIED)).otherwise(F.lit(NOT_FOUND)).alias("outcome"),
    )
    return table, outcomes


def _referenced_keys(referenced: DataFrame, deletes: DataFrame, key: str) -> DataFrame:
    """Keys named by a delete that ``referenced`` holds, marked ``_ref``.

    The fact table is reduced to the deleted keys before anything is shuffled by key: Spark sends
    the few deleted keys to its scan when they are small.
    """
    named = deletes.select(key).distinct()
    return referenced.select(key).join(named, key, "left_semi").distinct().withColumn("_ref", F.lit(True))


def _guarded_deletes(deletes: DataFrame, table: DataFrame, key: str, referenced: DataFrame,
                     blocked: str) -> DataFrame:
    """Outcome per delete: NOT_FOUND, ``blocked`` (referenced) or DELETED for the first one."""
    known = table.select(key, F.lit(True).alias("_known")).dropDuplicates([key])
    refs = _referenced_keys(referenced, deletes, key)
    first = deletes.groupBy(key).agg(F.min("seq").alias("_first"))
    checked = deletes.join(known, key, "left").join(refs, key, "left").join(first, key, "left")
    return checked.withColumn(
        "outcome",
        F.when(F.col("_known").isNull(), F.lit(NOT_FOUND))
        .when(F.col("_ref"), F.lit(blocked))
        .when(F.col("seq") == F.col("_first"), F.lit(DELETED))
        .otherwise(F.lit(NOT_FOUND)),
    )


def delete_customers(customers: DataFrame, phones: DataFrame, invoices: DataFrame,
                     updates: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(customers, phones, outcomes): customers with invoices are kept; phones cascade."""
    deletes = distinct_changes(updates, "delete")
    checked = _guarded_deletes(deletes, customers, "customer_id", invoices, HAS_INVOICES)
    gone = checked.where(F.col("outcome") == DELETED).select("customer_id")
    return (
        customers.join(gone, "customer_id", "left_anti"),
        phones.join(gone, "customer_id", "left_anti"),
        checked.select("seq", "customer_id", "outcome"),
    )


def delete_restricted(products: DataFrame, invoice_lines: DataFrame,
                      updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(products, outcomes): products named by an invoice line are kept (HAS_LINES)."""
    deletes = distinct_changes(updates, "delete")
    checked = _guarded_deletes(deletes, products, "product_id", invoice_lines, HAS_LINES)
    gone = checked.where(F.col("outcome") == DELETED).select("product_id")
    return products.join(gone, "product_id", "left_anti"), checked.select("seq", "product_id", "outcome")


def rekey(customers: DataFrame, phones: DataFrame, invoices: DataFrame,
          mapping: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Move customer ids by ``mapping(old_id, new_id)`` in customers, phones and invoices.

    Returns the new tables and one row per moved row: entity, row_key, old_id, new_id.
    Child rows follow the mapping whether or not their customer exists, so an orphan stays an
    orphan under its new id. A mapping that sends one id to two ids, two ids to one id, or an
    id onto a customer that stays raises, so keys stay unique.
    """
    m = mapping.select(F.col("old_id").alias("customer_id"), "new_id").where(
        F.col("customer_id").isNotNull()
    ).distinct()
    kept = customers.select("customer_id").join(m, "customer_id", "left_anti")
    clash = kept.join(m.select(F.col("new_id").alias("customer_id")), "customer_id", "left_semi")
    split = m.groupBy("customer_id").count().where(F.col("count") > 1).select("customer_id")
    merged = m.groupBy("new_id").count().where(F.col("count") > 1).select(F.col("new_id").alias("customer_id"))
    if not clash.unionByName(split).unionByName(merged).isEmpty():
        raise ValueError("rekey mapping is not one-to-one onto free ids")

    def moved(df: DataFrame, entity: str, key: Column) -> tuple[DataFrame, DataFrame]:
        joined = df.join(m, "customer_id", "left")
        table = joined.withColumn("customer_id", F.coalesce(F.col("new_id"), F.col("customer_id"))).select(
            *df.columns
        )
        report = joined.where(F.col("new_id").isNotNull()).select(
            F.lit(entity).alias("entity"), key.alias("row_key"),
            F.col("customer_id").alias("old_id"), "new_id",
        )
        return table, report

    from ledgerflow.functions.text import row_key

    c, rc = moved(customers, "customers", row_key("customer_id"))
    p, rp = moved(phones, "phones", row_key("customer_id", "area_code", "phone_number"))
    i, ri = moved(invoices, "invoices", row_key("invoice_id"))
    return {"customers": c, "phones": p, "invoices": i}, rc.unionByName(rp).unionByName(ri)


# Whole-feed replay.

def _lifecycle(changes: DataFrame, table: DataFrame, key: str, referenced: DataFrame) -> DataFrame:
    """Per change: whether its key existed just before it and, for deletes, the first success.

    ``changes`` carries ``_key`` (the key the change acts on) and ``_start`` marks creates that
    succeeded. A key exists from the start (stored) or from its successful create; the first
    delete after that, unless blocked by a reference, removes it for good.
    """
    stored = table.select(F.col(key).alias("_key"), F.lit(-1).cast("bigint").alias("_born")).dropDuplicates(["_key"])
    born_now = changes.where(F.col("_start")).groupBy("_key").agg(F.min("seq").alias("_born"))
    born = stored.unionByName(born_now).groupBy("_key").agg(F.min("_born").alias("_born"))
    deletes = changes.where(F.col("op") == "delete").select(F.col("_key").alias(key))
    refs = _referenced_keys(referenced, deletes, key).withColumnRenamed(key, "_key")
    keyed = changes.join(born, "_key", "left").join(refs, "_key", "left").withColumn(
        "_ref", F.coalesce("_ref", F.lit(False))
    )
    first_delete = (
        keyed.where((F.col("op") == "delete") & (F.col("seq") > F.col("_born")) & ~F.col("_ref"))
        .groupBy("_key")
        .agg(F.min("seq").alias("_died"))
    )
    out = keyed.join(first_delete, "_key", "left")
    exists = (F.col("seq") > F.col("_born")) & (F.col("_died").isNull() | (F.col("seq") <= F.col("_died")))
    return out.withColumn("_exists", F.coalesce(exists, F.lit(False)))


def _decide(table: DataFrame, updates: DataFrame, referenced: DataFrame, key: str, create_outcome: Column,
            patch_rejection: Column, patch_misuse: Column, blocked: str, deactivate: bool,
            start_id: int | None) -> DataFrame:
    """Every change of a feed with its ``outcome`` and ``_key``, the id it acts on."""
    changes = distinct_changes(updates)
    creates = changes.where(F.col("op") == "create").withColumn("outcome", create_outcome)
    numbered = assign_new_ids(creates, table, key, F.col("outcome") == CREATED, start_id)
    others = changes.where(F.col("op") != "create").withColumn("_new_id", F.lit(None).cast("bigint")) \
        .withColumn("outcome", F.lit(None).cast("string"))
    everything = numbered.unionByName(others).withColumn(
        "_key", F.when(F.col("op") == "create", F.col("_new_id")).otherwise(F.col(key))
    ).withColumn("_start", (F.col("op") == "create") & F.col("_new_id").isNotNull())
    life = _lifecycle(everything, table, key, referenced)
    ops = ["create", "patch", "delete"] + (["deactivate"] if deactivate else [])
    outcome = (
        F.when(~F.col("op").isin(*ops) | F.col("op").isNull(), F.lit(UNKNOWN_OP))
        .when(F.col("op") == "create", F.col("outcome"))
        .when(F.col("op") == "patch",
              F.coalesce(patch_rejection, F.when(~F.col("_exists"), F.lit(NOT_FOUND)), patch_misuse, F.lit(APPLIED)))
        .when(F.col("op") == "deactivate", F.when(F.col("_exists"), F.lit(APPLIED)).otherwise(F.lit(NOT_FOUND)))
        .when(~F.col("_exists"), F.lit(NOT_FOUND))
        .when(F.col("_ref"), F.lit(blocked))
        .otherwise(F.lit(DELETED))
    )
    return life.withColumn("outcome", outcome).checkpoint(eager=True)


def _replay(table: DataFrame, decided: DataFrame, key: str, cols: list[str], fields: list[str],
            deactivate: bool, create_defaults: dict[str, Column]):
    outcomes = decided.select(
        "seq", "op",
        F.when(F.col("op") == "create", F.col("_new_id")).otherwise(F.col(key)).alias(key),
        "outcome",
    )
    # Final rows: stored or created, minus deleted, with applied values folded in by seq.
    died = decided.where(F.col("outcome") == DELETED).select(F.col("_key").alias(key))
    base = table.select(*cols).unionByName(
        decided.where(F.col("_start")).select(
            F.col("_new_id").alias(key),
            *[create_defaults.get(f, F.col(f)).alias(f) for f in fields],
        )
    ).join(died, key, "left_anti")
    applied = decided.where((F.col("op") == "patch") & (F.col("outcome") == APPLIED))
    if deactivate:
        offs = decided.where((F.col("op") == "deactivate") & (F.col("outcome") == APPLIED)).select(
            *[c for c in applied.columns if c != "active"], F.lit(False).alias("active")
        ).select(*applied.columns)
        applied = applied.unionByName(offs)
    folded = _fold_fields(applied.withColumn(key, F.col("_key")), key, fields)
    final = _apply_fold(base, folded, key, cols, fields)
    return final, outcomes, died


def apply_customer_changes(customers: DataFrame, phones: DataFrame, invoices: DataFrame,
                           updates: DataFrame, start_id: int | None = None
                           ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Replay the customer feed in seq order: (customers, phones, outcomes seq/op/customer_id/outcome).

    Created customers are numbered after ``start_id`` (default: the largest stored id).
    """
    decided = _decide(
        customers, updates, invoices, "customer_id", customer_create_outcome(),
        F.when(customer_too_long(), F.lit(TOO_LONG)), F.lit(None), HAS_INVOICES, deactivate=True, start_id=start_id,
    )
    final, outcomes, died = _replay(
        customers, decided, "customer_id", CUSTOMER_COLS, CUSTOMER_FIELDS,
        deactivate=True, create_defaults={"active": F.coalesce(F.col("active"), F.lit(True))},
    )
    return final, phones.join(died, "customer_id", "left_anti"), outcomes


def decide_product_changes(products: DataFrame, invoice_lines: DataFrame, updates: DataFrame,
                           start_id: int | None = None) -> DataFrame:
    """Every change of the product feed with its ``outcome`` and the id it acts on (``_key``)."""
    return _decide(
        products, updates, invoice_lines, "product_id", product_create_outcome(),
        F.when(product_too_long(), F.lit(TOO_LONG)), F.when(product_negative(), F.lit(NEGATIVE)), HAS_LINES,
        deactivate=False, start_id=start_id,
    )


def apply_product_changes(products: DataFrame, invoice_lines: DataFrame,
                          updates: DataFrame, start_id: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Replay the product feed in seq order: (products, outcomes seq/op/product_id/outcome)."""
    decided = decide_product_changes(products, invoice_lines, updates, start_id)
    final, outcomes, _ = _replay(products, decided, "product_id", PRODUCT_COLS, PRODUCT_FIELDS, deactivate=False, create_defaults={})
    return final, outcomes


def product_history(products: DataFrame, invoice_lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version that each product has had: its values and the changes that began and ended it.

    A version begins with the stored row, a create or a patch that changes a value; it ends where the
    next one begins or with the product's deletion, and ``to_seq`` is null while it holds. Values
    carry on over chunks of the feed, so a product with very many changes is not replayed in one task.
    """
    decided = decide_product_changes(products, invoice_lines, updates)
    changes = decided.where(F.col("outcome").isin(CREATED, APPLIED, DELETED)).select(
        F.col("_key").alias("product_id"), "seq", "op", "changed_at", *PRODUCT_FIELDS
    )
    touched = changes.select("product_id").distinct()
    before_all = F.lit(-(2**63)).cast("bigint")
    stored = products.select("product_id", before_all.alias("seq"), F.lit("create").alias("op"), F.lit(None).cast("timestamp").alias("changed_at"), *PRODUCT_FIELDS)
    events = add_chunks(changes.unionByName(stored.join(touched, "product_id", "left_semi")), ["seq", "product_id"])
    events = last_before(events, ["product_id"], "seq", {f"_old_{f}": F.col(f) for f in PRODUCT_FIELDS})
    differs = reduce(lambda a, b: a | b, [F.col(f).isNotNull() & ~F.col(f).eqNullSafe(F.col(f"_old_{f}")) for f in PRODUCT_FIELDS])
    turning = events.where((F.col("op") != "patch") | differs)
    numbered = running_sum_before(turning, ["product_id"], ["seq"], {"earlier": F.lit(1)}).select(
        "product_id", (F.col("earlier") + 1).cast("int").alias("version"), F.when(F.col("seq") != before_all, F.col("seq")).alias("from_seq"), "op", "changed_at",
        *[F.when(F.col("op") == "patch", F.coalesce(f, f"_old_{f}")).otherwise(F.col(f)).alias(f) for f in PRODUCT_FIELDS],
    ).checkpoint()
    ends = numbered.select("product_id", (F.col("version") - 1).alias("version"), F.col("from_seq").alias("to_seq"))
    columns = ["product_id", "version", "from_seq", "to_seq", "changed_at", *PRODUCT_FIELDS]
    changed = numbered.where("op <> 'delete'").join(ends, ["product_id", "version"], "left").select(*columns)
    none = F.lit(None).cast("bigint")
    same = stored.join(touched, "product_id", "left_anti").withColumns({"version": F.lit(1), "from_seq": none, "to_seq": none})
    return changed.unionByName(same.select(*columns))
