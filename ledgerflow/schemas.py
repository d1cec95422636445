"""Declared schemas, keys and column limits of the invoicing data model.

Schemas are declared, never inferred: every scan goes through these definitions so that a
file written with a drifting type fails loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

PHONE = "struct<area_code:int,phone_number:string,phone_type:string>"
ITEM = (
    "struct<line_no:int,product_id:bigint,brand:string,name:string,"
    "quantity:decimal(10,2),unit_price:decimal(10,2),discount_pct:decimal(5,2),"
    "subtotal:decimal(12,2)>"
)
CUSTOMER_REF = "struct<customer_id:bigint,first_name:string,last_name:string>"

# Normalized store and document store: (column, Spark type) in stored order.
FIELDS = {
    "customers": [
        ("customer_id", "bigint"), ("first_name", "string"), ("last_name", "string"),
        ("address", "string"), ("active", "boolean"),
    ],
    "phones": [
        ("customer_id", "bigint"), ("area_code", "int"), ("phone_number", "string"),
        ("phone_type", "string"),
    ],
    "products": [
        ("product_id", "bigint"), ("brand", "string"), ("name", "string"),
        ("description", "string"), ("unit_price", "decimal(10,2)"), ("stock", "int"),
    ],
    "invoices": [
        ("invoice_id", "bigint"), ("invoice_date", "date"), ("net_total", "decimal(12,2)"),
        ("vat", "decimal(12,2)"), ("gross_total", "decimal(12,2)"), ("customer_id", "bigint"),
    ],
    "invoice_lines": [
        ("invoice_id", "bigint"), ("line_no", "int"), ("quantity", "decimal(10,2)"),
        ("product_id", "bigint"), ("unit_price", "decimal(10,2)"),
        ("discount_pct", "decimal(5,2)"), ("subtotal", "decimal(12,2)"),
    ],
    "customer_docs": [
        ("customer_id", "bigint"), ("first_name", "string"), ("last_name", "string"),
        ("address", "string"), ("active", "boolean"), ("phones", f"array<{PHONE}>"),
    ],
    "invoice_docs": [
        ("invoice_id", "bigint"), ("invoice_date", "date"), ("customer", CUSTOMER_REF),
        ("items", f"array<{ITEM}>"), ("net_total", "decimal(12,2)"), ("vat", "decimal(12,2)"),
        ("gross_total", "decimal(12,2)"),
    ],
    "invoice_requests": [
        ("request_id", "bigint"), ("customer_id", "bigint"), ("request_date", "date"),
        ("items_json", "string"), ("received_at", "timestamp"),
    ],
    "raw_documents": [("raw_id", "bigint"), ("collection", "string"), ("body", "string")],
    "customer_updates": [
        ("seq", "bigint"), ("op", "string"), ("customer_id", "bigint"),
        ("first_name", "string"), ("last_name", "string"), ("address", "string"),
        ("active", "boolean"), ("phones", f"array<{PHONE}>"), ("set_fields", "array<string>"),
        ("changed_at", "timestamp"),
    ],
    "product_updates": [
        ("seq", "bigint"), ("op", "string"), ("product_id", "bigint"), ("brand", "string"),
        ("name", "string"), ("description", "string"), ("unit_price", "decimal(10,2)"),
        ("stock", "int"), ("set_fields", "array<string>"), ("changed_at", "timestamp"),
    ],
    "key_changes": [
        ("seq", "bigint"), ("entity", "string"), ("op", "string"), ("product_id", "bigint"),
        ("new_product_id", "bigint"), ("invoice_id", "bigint"), ("new_invoice_id", "bigint"),
    ],
}

DDL = {name: ", ".join(f"{c} {t}" for c, t in fields) for name, fields in FIELDS.items()}

NORMALIZED = ("customers", "phones", "products", "invoices", "invoice_lines")
DOCUMENTS = ("customer_docs", "invoice_docs")


def schema(entity: str) -> T.StructType:
    """The declared StructType of an entity (needs an active session to parse)."""
    return T._parse_datatype_string(DDL[entity])


def columns(entity: str) -> list[str]:
    return [c for c, _ in FIELDS[entity]]


# Key columns of each table; phones and lines have composite keys.
KEYS = {
    "customers": ["customer_id"],
    "phones": ["customer_id", "area_code", "phone_number"],
    "products": ["product_id"],
    "invoices": ["invoice_id"],
    "invoice_lines": ["invoice_id", "line_no"],
    "customer_docs": ["customer_id"],
    "invoice_docs": ["invoice_id"],
}

# Columns that may not be null in stored rows.
REQUIRED = {
    "customers": ["customer_id", "first_name", "last_name", "active"],
    "phones": ["customer_id", "area_code", "phone_number"],
    "products": ["product_id", "brand", "name", "unit_price", "stock"],
    "invoices": columns("invoices"),
    "invoice_lines": columns("invoice_lines"),
}

# Declared text lengths, in characters.
TEXT_LIMITS = {
    "customers": {"first_name": 45, "last_name": 45, "address": 100},
    "phones": {"phone_number": 20, "phone_type": 1},
    "products": {"brand": 45, "name": 45, "description": 100},
}

# Declared decimal precisions (precision, scale).
DECIMAL_LIMITS = {
    "products": {"unit_price": (10, 2)},
    "invoices": {"net_total": (12, 2), "vat": (12, 2), "gross_total": (12, 2)},
    "invoice_lines": {
        "quantity": (10, 2),
        "unit_price": (10, 2),
        "discount_pct": (5, 2),
        "subtotal": (12, 2),
    },
}

# Phone types accepted by the phone table (compared ignoring case).
PHONE_TYPES = ("M", "F", "T", "O")
