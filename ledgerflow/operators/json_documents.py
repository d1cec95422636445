"""Typed documents from delivered JSON text, with the faults of those that cannot be loaded.

Each text is parsed once into a variant. A field's variant type tells whole numbers from
fractions and a missing field from a null one, which typed JSON readers do not; only faultless
texts are then read under their collection's schema, with the widest type for each number, so that
none that passed as a number is stored as null.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators.billing import is_single_json

LOADED, DUPLICATE_KEY, INVALID = "LOADED", "DUPLICATE_KEY", "INVALID"

#: Per collection: the table whose schema its documents have, their id, and each field's kind.
#: A kind ending in ``?`` marks a field that may be absent or null.
COLLECTIONS = {
    "customers": ("customer_docs", "customer_id", {
        "customer_id": "int", "first_name": "string", "last_name": "string", "active": "boolean",
        "phones": "array", "address": "string?",
    }),
    "products": ("products", "product_id", {
        "product_id": "int", "brand": "string", "name": "string", "unit_price": "decimal", "stock": "int",
        "description": "string?",
    }),
    "invoices": ("invoice_docs", "invoice_id", {
        "invoice_id": "int", "invoice_date": "date", "customer": "object", "items": "array",
        "net_total": "decimal", "vat": "decimal", "gross_total": "decimal",
    }),
}
#: Amounts beyond this have a fault.
WIDEST = "decimal(38,2)"
PHONE_FIELDS = {"area_code": "int", "phone_number": "string", "phone_type": "string?"}


def _is_kind(value: Column, kind: str) -> Column:
    name = F.schema_of_variant(value)
    if kind == "date":
        text = F.try_variant_get(value, "$", "string")
        return (name == "STRING") & text.rlike(r"^\d{4}-\d{2}-\d{2}$") & F.try_to_date(text, "yyyy-MM-dd").isNotNull()
    return {
        "int": name == "BIGINT",
        "decimal": (name.isin("BIGINT", "DOUBLE", "FLOAT") | name.startswith("DECIMAL")) & F.try_variant_get(value, "$", WIDEST).isNotNull(),
        "string": name == "STRING",
        "boolean": name == "BOOLEAN",
        "object": name.startswith("OBJECT"),
        "array": name.startswith("ARRAY"),
    }[kind]


def _field_faults(of: Column, kinds: dict[str, str], prefix: str = "") -> list[Column]:
    faults = []
    for field, kind in kinds.items():
        value = F.try_variant_get(of, f"$.{field}", "variant")
        right = F.coalesce(_is_kind(value, kind.rstrip("?")), F.lit(False))
        if kind.endswith("?"):
            missing, right = F.lit(None), right | value.isNull() | F.is_variant_null(value)
        else:
            missing = F.when(value.isNull(), F.lit(f"MISSING:{prefix}{field}"))
        faults.append(F.coalesce(missing, F.when(~right, F.lit(f"TYPE:{prefix}{field}"))))
    return faults


def _phone_faults(phone: Column) -> Column:
    fields = F.array(*_field_faults(phone, PHONE_FIELDS, "phones."))
    return F.when(_is_kind(phone, "object"), fields).otherwise(F.array(F.lit("TYPE:phones")))


def check_json_documents(raw: DataFrame) -> DataFrame:
    """One row per delivered text: raw_id, collection, doc_id, outcome, faults (and the body).

    ``faults`` lists what keeps a text out, distinct and sorted: ``MISSING:field``, ``TYPE:field``, or
    one of UNKNOWN_COLLECTION, NOT_JSON and NOT_OBJECT alone. Of faultless texts with the same
    document id the one delivered first is LOADED and the others are DUPLICATE_KEY.
    """
    parsed = raw.select("raw_id", "collection", "body", F.when(is_single_json(F.col("body")), F.try_parse_json("body")).alias("v"))
    by_field, doc_id = F.lit(None).cast("array<string>"), F.lit(None).cast("bigint")
    for name, (_, key, kinds) in COLLECTIONS.items():
        faults = F.array(*_field_faults(F.col("v"), kinds))
        if name == "customers":
            phones = F.try_variant_get("v", "$.phones", "array<variant>")
            faults = F.concat(faults, F.coalesce(F.flatten(F.transform(phones, _phone_faults)), F.array().cast("array<string>")))
        by_field = F.when(F.col("collection") == name, faults).otherwise(by_field)
        doc_id = F.when(F.col("collection") == name, F.try_variant_get("v", f"$.{key}", "bigint")).otherwise(doc_id)
    known = F.coalesce(F.col("collection").isin(*COLLECTIONS), F.lit(False))
    faults = (
        F.when(~known, F.array(F.lit("UNKNOWN_COLLECTION")))
        .when(F.col("v").isNull(), F.array(F.lit("NOT_JSON")))
        .when(~_is_kind(F.col("v"), "object"), F.array(F.lit("NOT_OBJECT")))
        .otherwise(F.array_sort(F.array_distinct(F.array_compact(by_field))))
    )
    checked = parsed.select("raw_id", "collection", "body", faults.alias("faults"), doc_id.alias("doc_id")).withColumn(
        "doc_id", F.when(F.size("faults") == 0, F.col("doc_id"))
    ).checkpoint(eager=True)
    first = checked.where("doc_id is not null").groupBy("collection", "doc_id").agg(F.min("raw_id").alias("_first"))
    outcome = (
        F.when(F.size("faults") > 0, F.lit(INVALID))
        .when(F.col("raw_id") == F.col("_first"), F.lit(LOADED))
        .otherwise(F.lit(DUPLICATE_KEY))
    )
    return checked.join(first, ["collection", "doc_id"], "left").select(
        "raw_id", "collection", "doc_id", outcome.alias("outcome"), "faults", "body"
    )


def wide_schema(table: str) -> str:
    """A table's declared columns, with every whole number a bigint and every amount as wide as can be."""
    return re.sub(r"decimal\(\d+,\d+\)", WIDEST, re.sub(r"\bint\b", "bigint", schemas.DDL[table]))


def load_json_documents(raw: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """(typed collections by table name and ``set_aside``, outcomes) of delivered JSON texts."""
    checked = check_json_documents(raw).checkpoint(eager=True)
    tables = {}
    for name, (table, _, _) in COLLECTIONS.items():
        loaded = checked.where((F.col("outcome") == LOADED) & (F.col("collection") == name))
        tables[table] = loaded.select(F.from_json("body", wide_schema(table)).alias("d")).select("d.*")
    tables["set_aside"] = checked.where(F.col("outcome") != LOADED)
    return tables, checked.drop("body")
