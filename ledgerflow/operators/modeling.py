"""Moving between the normalized tables and the nested documents.

``nest_*`` builds documents (phones embedded in customers; a customer snapshot and ordered
items embedded in invoices), ``flatten_invoices`` is the inverse, ``sync_invoice_docs`` adds
documents for invoices the store lacks without rewriting existing snapshots, and the
reconciliation reports list where the two stores disagree.

Child rows are aggregated into arrays *before* the join to their parent, so a parent without
children gets a typed empty array rather than one struct of nulls. An array holds one
document's children (a customer's phones, an invoice's lines), which the document model
keeps together by definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators.billing import invoice_totals
from ledgerflow.schemas import ITEM, PHONE

PHONE_ARRAY = f"array<{PHONE}>"
ITEM_ARRAY = f"array<{ITEM}>"
ITEM_FIELDS = ["line_no", "product_id", "brand", "name", "quantity", "unit_price", "discount_pct", "subtotal"]
ORDERED_FIELDS = [f for f in ITEM_FIELDS if f not in ("brand", "name")]
TOTALS = ["net_total", "vat", "gross_total"]
LINE_COLS = schemas.columns("invoice_lines")
LINE_KEY_ARRAY = (
    "array<struct<line_no:int,product_id:bigint,quantity:decimal(10,2),unit_price:decimal(10,2),"
    "discount_pct:decimal(5,2),subtotal:decimal(12,2)>>"
)


def nest_customers(customers: DataFrame, phones: DataFrame) -> DataFrame:
    """Customer documents: distinct phones sorted by (area_code, phone_number, phone_type nulls first)."""
    embedded = (
        phones.distinct()
        .groupBy("customer_id")
        .agg(
            F.array_sort(F.collect_list(F.struct("area_code", "phone_number", "phone_type"))).alias(
                "phones"
            )
        )
    )
    return (
        customers.select(*schemas.columns("customers"))
        .join(embedded, "customer_id", "left")
        .withColumn("phones", F.coalesce(F.col("phones"), F.array().cast(PHONE_ARRAY)))
        .select(*schemas.columns("customer_docs"))
    )


def nest_invoices(invoices: DataFrame, invoice_lines: DataFrame, customers: DataFrame,
                  products: DataFrame) -> DataFrame:
    """Invoice documents with the customer's current names and items ordered by (line_no, product_id).

    Brand and name are taken from the catalog as it is now, so apply this to new invoices:
    rebuilding history would overwrite the names frozen at sale time.
    """
    catalog = products.select("product_id", "brand", "name")
    items = (
        invoice_lines.select(*LINE_COLS).distinct()
        .join(catalog, "product_id", "left")
        .groupBy("invoice_id")
        .agg(F.array_sort(F.collect_list(F.struct(*ITEM_FIELDS))).alias("items"))
    )
    names = customers.select(
        F.col("customer_id").alias("_cid"), F.col("first_name").alias("_first"),
        F.col("last_name").alias("_last"),
    )
    docs = (
        invoices.select(*schemas.columns("invoices"))
        .join(items, "invoice_id", "left")
        .join(names, F.col("customer_id") == F.col("_cid"), "left")
    )
    return docs.select(
        "invoice_id", "invoice_date",
        F.struct(
            F.col("customer_id").alias("customer_id"), F.col("_first").alias("first_name"),
            F.col("_last").alias("last_name"),
        ).alias("customer"),
        F.coalesce(F.col("items"), F.array().cast(ITEM_ARRAY)).cast(ITEM_ARRAY).alias("items"),
        "net_total", "vat", "gross_total",
    )


def flatten_invoices(invoice_docs: DataFrame) -> DataFrame:
    """Line rows of invoice documents (snapshot brand and name dropped); no items, no row."""
    return invoice_docs.select("invoice_id", F.inline("items")).select(*LINE_COLS)


def flatten_headers(invoice_docs: DataFrame) -> DataFrame:
    """Header rows of invoice documents, one per document."""
    return invoice_docs.select(
        "invoice_id", "invoice_date", "net_total", "vat", "gross_total",
        F.col("customer.customer_id").alias("customer_id"),
    )


def missing_documents(invoice_docs: DataFrame, invoices: DataFrame) -> DataFrame:
    """Invoice headers with no document yet."""
    return invoices.join(invoice_docs.select("invoice_id"), "invoice_id", "left_anti")


def sync_invoice_docs(invoice_docs: DataFrame, invoices: DataFrame, invoice_lines: DataFrame,
                      customers: DataFrame, products: DataFrame) -> DataFrame:
    """The store after adding documents for missing invoices; existing documents untouched."""
    new_headers = missing_documents(invoice_docs, invoices)
    new_lines = invoice_lines.join(new_headers.select("invoice_id"), "invoice_id", "left_semi")
    new_docs = nest_invoices(new_headers, new_lines, customers, products)
    return invoice_docs.select(*schemas.columns("invoice_docs")).unionByName(new_docs)


def compare_customer_docs(customer_docs: DataFrame, customers: DataFrame, phones: DataFrame) -> DataFrame:
    """What it takes to bring each customer's document in line with the tables, which lead.

    One row per customer id of either side: ``stored`` and ``fresh`` documents, the ``outcome`` and the
    fields that ``changed``. ONLY_DOCUMENT: the tables lack the customer. INVALID: a name is null, so
    the new document can't be stored. ADDED and UPDATED ask for the new document; UNCHANGED for nothing.
    Phones compare as sets; otherwise values compare exactly, and null differs from any value.
    """
    columns = schemas.columns("customer_docs")
    current = nest_customers(customers, phones).withColumn("active", F.coalesce("active", F.lit(True)))
    both = customer_docs.select("customer_id", F.struct(*columns).alias("stored")).join(
        current.select("customer_id", F.struct(*columns).alias("fresh")), "customer_id", "full_outer"
    )

    def differs(field: str):
        sides = [F.col(f"{side}.{field}") for side in ("stored", "fresh")]
        if field == "phones":
            sides = [F.array_sort(F.array_distinct(s)) for s in sides]
        return F.when(~sides[0].eqNullSafe(sides[1]), F.lit(field))

    changed = F.array_compact(F.array(*[differs(f) for f in sorted(columns) if f != "customer_id"]))
    outcome = (
        F.when(F.col("fresh").isNull(), F.lit("ONLY_DOCUMENT"))
        .when(F.col("fresh.first_name").isNull() | F.col("fresh.last_name").isNull(), F.lit("INVALID"))
        .when(F.col("stored").isNull(), F.lit("ADDED"))
        .when(F.size(changed) > 0, F.lit("UPDATED"))
        .otherwise(F.lit("UNCHANGED"))
    )
    return both.withColumn("outcome", outcome).withColumn(
        "changed", F.when(F.col("outcome") == "UPDATED", changed).otherwise(F.array().cast("array<string>"))
    )


def synced_customer_docs(compared: DataFrame) -> DataFrame:
    """The collection after :func:`compare_customer_docs`: new documents where asked for, others as stored."""
    takes_new = F.col("outcome").isin("ADDED", "UPDATED")
    return compared.select(F.when(takes_new, F.col("fresh")).otherwise(F.col("stored")).alias("doc")).where(
        "doc is not null"
    ).select("doc.*")


def repair_totals(invoices: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Headers with the totals of their lines; without lines, or if a total is too large, as stored."""
    totals = invoice_totals(invoice_lines).select("invoice_id", *[F.expr(f"try_cast({c} as decimal(12, 2))").alias(f"_{c}") for c in TOTALS])
    fits = F.col("_net_total").isNotNull() & F.col("_vat").isNotNull() & F.col("_gross_total").isNotNull()
    joined = invoices.join(totals, "invoice_id", "left")
    return joined.withColumns({c: F.when(fits, F.col(f"_{c}")).otherwise(F.col(c)) for c in TOTALS}).select(*invoices.columns)


def repair_documents(invoice_docs: DataFrame, invoices: DataFrame, invoice_lines: DataFrame,
                     customers: DataFrame, products: DataFrame) -> DataFrame:
    """Documents brought back in line with their headers and lines; names frozen at sale are kept.

    An item's brand and name come from the document's own first item of that product, and only for
    products that it lacked from the catalog. The customer's names change with the customer id alone.
    Documents without a header or without lines stay as stored. Items are matched by joins on
    (invoice_id, product_id), so long invoices cost no more per line than short ones.
    """
    frozen = (
        invoice_docs.select("invoice_id", F.posexplode("items").alias("at", "item")).where("item is not null")
        .groupBy("invoice_id", F.col("item.product_id").alias("product_id"))
        .agg(F.min_by(F.struct("item.brand", "item.name"), "at").alias("frozen"))
    )
    catalog = products.select("product_id", F.struct("brand", "name").alias("listed"))
    named = F.coalesce("frozen", "listed")
    items = (
        invoice_lines.select(*LINE_COLS).join(invoice_docs.select("invoice_id"), "invoice_id", "left_semi").distinct()
        .join(frozen, ["invoice_id", "product_id"], "left").join(catalog, "product_id", "left")
        .withColumns({"brand": named["brand"], "name": named["name"]})
        .groupBy("invoice_id")
        .agg(F.array_sort(F.collect_list(F.struct(*ORDERED_FIELDS, "brand", "name"))).alias("_items"))
        .withColumn("_items", F.transform("_items", lambda i: F.struct(*[i[f].alias(f) for f in ITEM_FIELDS])))
    )
    headers = invoices.select("invoice_id", F.struct("invoice_date", "customer_id", *TOTALS).alias("_header"))
    sound = invoice_docs.join(headers, "invoice_id", "left").join(items, "invoice_id", "left").withColumn(
        "_repaired", F.col("_header").isNotNull() & F.col("_items").isNotNull()
    ).withColumn("_moved", F.col("_repaired") & ~F.col("_header.customer_id").eqNullSafe(F.col("customer.customer_id")))
    sound = sound.withColumn("_buyer", F.when(F.col("_moved"), F.col("_header.customer_id")))
    names = customers.select(F.col("customer_id").alias("_buyer"), "first_name", "last_name")
    buyer = F.when(F.col("_moved"), F.struct(F.col("_header.customer_id").alias("customer_id"), "first_name", "last_name")).otherwise(F.col("customer"))
    return sound.join(names, "_buyer", "left").select(
        "invoice_id", F.when(F.col("_repaired"), F.col("_header.invoice_date")).otherwise(F.col("invoice_date")).alias("invoice_date"),
        buyer.alias("customer"), F.when(F.col("_repaired"), F.col("_items").cast(ITEM_ARRAY)).otherwise(F.col("items")).alias("items"),
        *[F.when(F.col("_repaired"), F.col(f"_header.{c}")).otherwise(F.col(c)).alias(c) for c in TOTALS],
    )


def reconcile_stores(invoice_docs: DataFrame, invoices: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """(invoice_id, issue) for every disagreement between documents and normalized rows."""
    line_struct = ["line_no", "product_id", "quantity", "unit_price", "discount_pct", "subtotal"]
    doc_side = invoice_docs.select(
        "invoice_id",
        F.col("customer.customer_id").alias("d_customer"), F.col("invoice_date").alias("d_date"),
        F.col("net_total").alias("d_net"), F.col("vat").alias("d_vat"), F.col("gross_total").alias("d_gross"),
        F.array_sort(F.transform("items", lambda i: F.struct(*[i[c].alias(c) for c in line_struct]))).alias("d_items"),
        F.lit(True).alias("_doc"),
    )
    lines = (
        invoice_lines.select(*LINE_COLS).distinct()
        .groupBy("invoice_id")
        .agg(F.array_sort(F.collect_list(F.struct(*line_struct))).alias("n_items"))
    )
    header_side = invoices.select(
        "invoice_id", F.col("customer_id").alias("n_customer"), F.col("invoice_date").alias("n_date"),
        F.col("net_total").alias("n_net"), F.col("vat").alias("n_vat"), F.col("gross_total").alias("n_gross"),
        F.lit(True).alias("_header"),
    ).join(lines, "invoice_id", "left")
    both = doc_side.join(header_side, "invoice_id", "full_outer")

    def differs(a, b):
        return ~F.col(a).eqNullSafe(F.col(b))

    empty = F.array().cast(LINE_KEY_ARRAY)
    matched = F.col("_doc").isNotNull() & F.col("_header").isNotNull()
    issues = F.array(
        F.when(F.col("_doc").isNull(), F.lit("MISSING_DOC")),
        F.when(F.col("_header").isNull(), F.lit("MISSING_HEADER")),
        F.when(matched & differs("d_customer", "n_customer"), F.lit("CUSTOMER_DIFFERS")),
        F.when(matched & differs("d_date", "n_date"), F.lit("DATE_DIFFERS")),
        F.when(
            matched & (differs("d_net", "n_net") | differs("d_vat", "n_vat") | differs("d_gross", "n_gross")),
            F.lit("TOTALS_DIFFER"),
        ),
        F.when(
            matched
            & ~F.coalesce(F.col("d_items"), empty).eqNullSafe(F.coalesce(F.col("n_items"), empty)),
            F.lit("ITEMS_DIFFER"),
        ),
    )
    return both.select("invoice_id", F.explode(F.array_compact(issues)).alias("issue"))


def snapshot_name_drift(invoice_docs: DataFrame, customers: DataFrame) -> DataFrame:
    """Documents whose frozen customer names differ (exactly, nulls included) from the current ones."""
    snaps = invoice_docs.select(
        "invoice_id", F.col("customer.customer_id").alias("customer_id"),
        F.col("customer.first_name").alias("snapshot_first_name"),
        F.col("customer.last_name").alias("snapshot_last_name"),
    )
    current = customers.select(
        "customer_id", F.col("first_name").alias("current_first_name"),
        F.col("last_name").alias("current_last_name"),
    )
    joined = snaps.join(current, "customer_id", "inner")
    drift = ~F.col("snapshot_first_name").eqNullSafe(F.col("current_first_name")) | ~F.col(
        "snapshot_last_name"
    ).eqNullSafe(F.col("current_last_name"))
    return joined.where(drift).select(
        "invoice_id", "customer_id", "snapshot_first_name", "snapshot_last_name",
        "current_first_name", "current_last_name",
    )


SNAPSHOT_NAME_DRIFT_SQL = """
SELECT d.invoice_id, d.customer.customer_id AS customer_id,
       d.customer.first_name AS snapshot_first_name, d.customer.last_name AS snapshot_last_name,
       c.first_name AS current_first_name, c.last_name AS current_last_name
FROM invoice_docs d JOIN customers c ON c.customer_id = d.customer.customer_id
WHERE d.customer.first_name IS DISTINCT FROM c.first_name
   OR d.customer.last_name IS DISTINCT FROM c.last_name
"""

FLATTEN_INVOICES_SQL = """
SELECT invoice_id, i.line_no, i.quantity, i.product_id, i.unit_price, i.discount_pct, i.subtotal
FROM (SELECT invoice_id, unnest(items) AS i FROM invoice_docs)
"""
