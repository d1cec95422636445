"""Maintenance of the document collections (customer documents, the product collection).

Documents keep the caller's ids and a ``$set``-style patch overwrites exactly the fields it
names, nulls included; a change that would leave a document failing the collection validator
is rejected whole.

The ordered replay reduces to per-key scans and aggregates:

* existence right after a change is decided by the change alone: a valid create leaves the key
  present (CREATED or DUPLICATE_KEY), a delete leaves it absent (DELETED or NO_MATCH). So
  "present before this change" is the last such event before it (a chunked scan, see
  :mod:`ledgerflow.functions.ordered`), or the stored state;
* an applied change always leaves a valid document, so only a stored document can be invalid,
  and only until its first applied patch. A patch is applied when every value it sets is valid
  and, while the stored document is still invalid, it sets every invalid field;
* a field's final value is the one set by the last applied change of the document's current
  life (``max_by`` over ``seq``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions.ordered import add_chunks, last_before
from ledgerflow.operators.maintenance import distinct_changes

CREATED = "CREATED"
APPLIED = "APPLIED"
DELETED = "DELETED"
INVALID = "INVALID"
NO_MATCH = "NO_MATCH"
DUPLICATE_KEY = "DUPLICATE_KEY"
UNKNOWN_OP = "UNKNOWN_OP"


class Collection:
    """Field rules of one document collection."""

    def __init__(self, key: str, fields: list[str], required: list[str], phones: bool):
        self.key = key
        self.fields = fields
        self.required = required
        self.phones = phones

    def field_ok(self, field: str) -> Column:
        """True when the change's value for ``field`` would be valid."""
        if field == "phones":
            return F.col("phones").isNotNull() & F.coalesce(
                F.forall("phones", lambda p: p.isNotNull() & p["area_code"].isNotNull() & p["phone_number"].isNotNull()),
                F.lit(False),
            )
        if field in self.required:
            return F.col(field).isNotNull()
        return F.lit(True)

    def checked(self) -> list[str]:
        return [f for f in self.fields if f in self.required or f == "phones"]

    def doc_ok(self) -> Column:
        return F.col(self.key).isNotNull() & reduce(lambda a, b: a & b, [self.field_ok(f) for f in self.checked()])


CUSTOMER_DOCS = Collection(
    "customer_id", ["first_name", "last_name", "address", "active", "phones"],
    ["first_name", "last_name", "active"], phones=True,
)
PRODUCT_DOCS = Collection(
    "product_id", ["brand", "name", "description", "unit_price", "stock"],
    ["brand", "name", "unit_price", "stock"], phones=False,
)


def _stored(docs: DataFrame, c: Collection) -> DataFrame:
    """Stored keys with the set of their currently invalid fields."""
    bad = F.array_compact(F.array(*[F.when(~c.field_ok(f), F.lit(f)) for f in c.checked()]))
    return docs.select(F.col(c.key).alias("_key"), bad.alias("_bad0"), F.lit(True).alias("_stored"))


def _sets(field: str) -> Column:
    return F.coalesce(F.array_contains("set_fields", field), F.lit(False))


def _self_ok(c: Collection) -> Column:
    """Every field the patch names gets a valid value."""
    return reduce(lambda a, b: a & b, [~_sets(f) | c.field_ok(f) for f in c.checked()])


def replay(docs: DataFrame, updates: DataFrame, c: Collection, ops: tuple[str, ...]):
    """Replay a change feed in seq order. Returns (new collection, outcomes)."""
    changes = distinct_changes(updates).withColumn("_key", F.col(c.key))
    changes = changes.withColumn("_valid_doc", (F.col("op") == "create") & c.doc_ok())
    changes = add_chunks(changes, ["seq"])
    # Existence: last valid create (present) or delete (absent) before each change.
    event = F.when(F.col("_valid_doc"), F.lit(True)).when(F.col("op") == "delete", F.lit(False))
    scanned = last_before(changes, ["_key"], "seq", {"_prev_event": event})
    stored = _stored(docs, c)
    life = scanned.join(stored, "_key", "left").withColumn(
        "_present", F.coalesce(F.col("_prev_event"), F.col("_stored").isNotNull())
    )
    # A stored document stays present until the key's first delete (a create on a present
    # key is a duplicate and changes nothing).
    first_event = life.where(F.col("op") == "delete").groupBy("_key").agg(
        F.min("seq").alias("_end0")
    )
    life = life.join(first_event, "_key", "left").withColumn(
        "_in_stored_life",
        F.col("_stored").isNotNull() & (F.col("_end0").isNull() | (F.col("seq") < F.col("_end0"))),
    )
    # While the stored document is invalid, a patch must set every invalid field; an applied
    # deactivate fixes a missing active flag.
    deact0 = life.where((F.col("op") == "deactivate") & F.col("_in_stored_life")).groupBy("_key").agg(
        F.min("seq").alias("_deact0")
    )
    life = life.join(deact0, "_key", "left")
    still_bad = F.filter(
        F.coalesce(F.col("_bad0"), F.array().cast("array<string>")),
        lambda f: ~((f == F.lit("active")) & F.coalesce(F.col("_deact0") < F.col("seq"), F.lit(False))),
    )
    covers = F.forall(still_bad, lambda f: F.coalesce(F.array_contains("set_fields", f), F.lit(False)))
    is_patch = F.col("op") == "patch"
    life = life.withColumn("_self_ok", _self_ok(c)).withColumn("_covers", covers)
    first_fix = life.where(is_patch & F.col("_in_stored_life") & F.col("_present") & F.col("_self_ok") & F.col("_covers")) \
        .groupBy("_key").agg(F.min("seq").alias("_fix0"))
    life = life.join(first_fix, "_key", "left")
    patch_ok = F.col("_self_ok") & (
        ~F.col("_in_stored_life") | F.col("_covers") | F.coalesce(F.col("seq") > F.col("_fix0"), F.lit(False))
    )
    outcome = (
        F.when(~F.col("op").isin(*ops) | F.col("op").isNull(), F.lit(UNKNOWN_OP))
        .when(F.col("op") == "create",
              F.when(~F.col("_valid_doc"), F.lit(INVALID)).when(F.col("_present"), F.lit(DUPLICATE_KEY))
              .otherwise(F.lit(CREATED)))
        .when(~F.col("_present"), F.lit(NO_MATCH))
        .when(F.col("op") == "delete", F.lit(DELETED))
        .when(F.col("op") == "deactivate", F.lit(APPLIED))
        .when(patch_ok, F.lit(APPLIED))
        .otherwise(F.lit(INVALID))
    )
    decided = life.withColumn("outcome", outcome).checkpoint(eager=True)
    outcomes = decided.select("seq", "op", F.col("_key").alias(c.key), "outcome")
    return _final(docs, decided, c), outcomes


def _final(docs: DataFrame, decided: DataFrame, c: Collection) -> DataFrame:
    """Documents present after the last change, with their current life's values."""
    cols = [c.key, *c.fields]
    births = decided.where(F.col("outcome") == CREATED)
    last = decided.where(F.col("outcome").isin(CREATED, DELETED)).groupBy("_key").agg(
        F.max_by("outcome", "seq").alias("_last"), F.max("seq").alias("_since")
    )
    kept = docs.select(*cols).join(last.select(F.col("_key").alias(c.key)), c.key, "left_anti") \
        .withColumn("_since", F.lit(-1).cast("bigint"))
    reborn = births.join(last.where(F.col("_last") == CREATED), ["_key", ], "left_semi") \
        .join(last.select("_key", "_since"), "_key") \
        .where(F.col("seq") == F.col("_since")) \
        .select(*[F.col(x) for x in cols], "_since")
    base = kept.unionByName(reborn)
    applied = decided.where(F.col("op").isin("patch", "deactivate") & (F.col("outcome") == APPLIED))
    sets = {f: _sets(f) for f in c.fields}
    if "active" in c.fields:
        sets["active"] = sets["active"] | (F.col("op") == "deactivate")
        applied = applied.withColumn(
            "active", F.when(F.col("op") == "deactivate", F.lit(False)).otherwise(F.col("active"))
        )
    joined = applied.join(base.select(F.col(c.key).alias("_key"), F.col("_since").alias("_base_since")), "_key")
    in_life = F.col("seq") > F.col("_base_since")
    folded = joined.groupBy("_key").agg(
        *[F.max_by(F.struct(F.col(f).alias("v")), F.when(sets[f] & in_life, F.col("seq"))).alias(f"_n_{f}")
          for f in c.fields]
    )
    out = base.join(folded.withColumnRenamed("_key", c.key), c.key, "left")
    return out.select(
        c.key,
        *[F.when(F.col(f"_n_{f}").isNotNull(), F.col(f"_n_{f}.v")).otherwise(F.col(f)).alias(f) for f in c.fields],
    )


def apply_customer_doc_changes(docs: DataFrame, updates: DataFrame):
    return replay(docs, updates, CUSTOMER_DOCS, ("create", "patch", "deactivate", "delete"))


def apply_product_doc_changes(products: DataFrame, updates: DataFrame):
    return replay(products, updates, PRODUCT_DOCS, ("create", "patch", "delete"))


def _only(updates: DataFrame, op: str) -> DataFrame:
    return distinct_changes(updates, op)


def doc_create(docs: DataFrame, updates: DataFrame, c: Collection):
    """Creates alone: INVALID, DUPLICATE_KEY (stored or created earlier) or CREATED."""
    new, outcomes = replay(docs, _only(updates, "create"), c, ("create",))
    return new, outcomes.select("seq", c.key, "outcome")


def doc_set(docs: DataFrame, updates: DataFrame, c: Collection):
    """Patches alone: APPLIED, INVALID or NO_MATCH; returns (collection, outcomes)."""
    return replay(docs, _only(updates, "patch"), c, ("patch",))


def doc_deactivate_customers(docs: DataFrame, updates: DataFrame) -> DataFrame:
    named = _only(updates, "deactivate").select("customer_id").distinct().withColumn("_off", F.lit(True))
    cols = schemas.columns("customer_docs")
    return (
        docs.join(named, "customer_id", "left")
        .withColumn("active", F.when(F.col("_off"), F.lit(False)).otherwise(F.col("active")))
        .select(*cols)
    )


def doc_delete_customers(docs: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deletes with no invoice guard: (collection, outcomes DELETED / NO_MATCH)."""
    deletes = _only(updates, "delete")
    present = docs.select("customer_id", F.lit(True).alias("_present")).dropDuplicates(["customer_id"])
    first = deletes.groupBy("customer_id").agg(F.min("seq").alias("_first"))
    outcomes = deletes.join(present, "customer_id", "left").join(first, "customer_id", "left").select(
        "seq", "customer_id",
        F.when(F.col("_present") & (F.col("seq") == F.col("_first")), F.lit(DELETED)).otherwise(F.lit(NO_MATCH)).alias("outcome"),
    )
    kept = docs.join(deletes.select("customer_id"), "customer_id", "left_anti")
    return kept.select(*schemas.columns("customer_docs")), outcomes
