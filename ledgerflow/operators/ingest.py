"""Loading raw deliveries into clean tables with a quarantine.

Raw tables arrive with exact repeats, nulls, out-of-range values, clashing keys and orphans.
Each job collapses exact repeats, gives every remaining row its first broken rule, and
returns ``(clean tables, quarantine)``; the quarantine holds one (entity, row_key, rule) row
per offending key. All checks are filters, partial aggregates and anti joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions.text import collated, row_key
from ledgerflow.operators.maintenance import _longer
from ledgerflow.operators.quality import valid_customer_doc, valid_invoice_doc

REQUIRED = "REQUIRED"
TOO_LONG = "TOO_LONG"
DOMAIN = "DOMAIN"
DUPLICATE_KEY = "DUPLICATE_KEY"
ORPHAN = "ORPHAN"
INVALID = "INVALID"


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def _distinct_keyed(df: DataFrame, key: list[Column | str]) -> DataFrame:
    """The distinct rows with ``_dup``: another distinct row has the same key (all such rows are flagged).

    A key with a null is shared with nobody. Rows move once, by the first part of the key; dropping
    repeats, counting keys and a later join on that part all work on rows placed like this.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in key]
    names = [f"_k{i}" for i in range(len(cols))]
    placed = df.repartition(cols[0]).distinct().select("*", *[c.alias(n) for c, n in zip(cols, names)])
    shared = F.count(F.lit(1)).over(Window.partitionBy(cols[0], *names[1:])) > 1
    return placed.withColumn("_dup", shared & ~_any([F.col(n).isNull() for n in names])).drop(*names)


def _quarantine(df: DataFrame, entity: str, key_cols: list[str]) -> DataFrame:
    return df.where(F.col("_rule").isNotNull()).select(
        F.lit(entity).alias("entity"), row_key(*key_cols).alias("row_key"), F.col("_rule").alias("rule")
    )


def ingest_sales_history(invoices: DataFrame, invoice_lines: DataFrame, customers: DataFrame,
                         products: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Clean invoices and lines plus the quarantine of rows breaking REQUIRED, DOMAIN,
    DUPLICATE_KEY or ORPHAN (a line of a quarantined header is an orphan too)."""
    heads = _distinct_keyed(invoices, ["invoice_id"])
    known_customers = customers.select("customer_id", F.lit(True).alias("_cust")).dropDuplicates(["customer_id"])
    heads = heads.join(known_customers, "customer_id", "left").withColumn(
        "_rule",
        F.when(_any([F.col(c).isNull() for c in schemas.columns("invoices")]), F.lit(REQUIRED))
        .when(F.col("_dup"), F.lit(DUPLICATE_KEY))
        .when(F.col("_cust").isNull(), F.lit(ORPHAN)),
    ).checkpoint(eager=True)
    clean_heads = heads.where(F.col("_rule").isNull()).select(*schemas.columns("invoices"))

    lines = _distinct_keyed(invoice_lines, ["invoice_id", "line_no"])
    good_heads = clean_heads.select("invoice_id", F.lit(True).alias("_head"))
    known_products = products.select("product_id", F.lit(True).alias("_prod")).dropDuplicates(["product_id"])
    domain = _any([
        F.coalesce(F.col("quantity") <= 0, F.lit(False)),
        F.coalesce(~F.col("discount_pct").between(0, 100), F.lit(False)),
        F.coalesce(F.col("subtotal") < 0, F.lit(False)),
    ])
    lines = lines.join(good_heads, "invoice_id", "left").join(known_products, "product_id", "left").withColumn(
        "_rule",
        F.when(_any([F.col(c).isNull() for c in schemas.columns("invoice_lines")]), F.lit(REQUIRED))
        .when(domain, F.lit(DOMAIN))
        .when(F.col("_dup"), F.lit(DUPLICATE_KEY))
        .when(F.col("_head").isNull() | F.col("_prod").isNull(), F.lit(ORPHAN)),
    ).checkpoint(eager=True)
    clean_lines = lines.where(F.col("_rule").isNull()).select(*schemas.columns("invoice_lines"))
    quarantine = (
        _quarantine(heads, "invoices", schemas.KEYS["invoices"])
        .unionByName(_quarantine(lines, "invoice_lines", schemas.KEYS["invoice_lines"]))
        .distinct()
    )
    return {"invoices": clean_heads, "invoice_lines": clean_lines}, quarantine


def ingest_master_data(customers: DataFrame, phones: DataFrame,
                       products: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Clean customers (active defaulting to true), phones and products plus the quarantine."""
    cust = _distinct_keyed(customers, ["customer_id"]).withColumn(
        "_rule",
        F.when(F.col("first_name").isNull() | F.col("last_name").isNull(), F.lit(REQUIRED))
        .when(_longer("first_name", 45) | _longer("last_name", 45) | _longer("address", 100), F.lit(TOO_LONG))
        .when(F.col("_dup"), F.lit(DUPLICATE_KEY)),
    ).checkpoint(eager=True)
    clean_cust = cust.where(F.col("_rule").isNull()).select(*schemas.columns("customers")).withColumn(
        "active", F.coalesce(F.col("active"), F.lit(True))
    )

    good = clean_cust.select("customer_id", F.lit(True).alias("_cust"))
    bad_type = F.col("phone_type").isNotNull() & ~F.upper(F.col("phone_type")).isin(*schemas.PHONE_TYPES)
    ph = _distinct_keyed(phones, ["customer_id", "area_code", collated("phone_number")])
    ph = ph.join(good, "customer_id", "left").withColumn(
        "_rule",
        F.when(F.col("area_code").isNull() | F.col("phone_number").isNull(), F.lit(REQUIRED))
        .when(_longer("phone_number", 20), F.lit(TOO_LONG))
        .when(bad_type, F.lit(DOMAIN))
        .when(F.col("_dup"), F.lit(DUPLICATE_KEY))
        .when(F.col("_cust").isNull(), F.lit(ORPHAN)),
    ).checkpoint(eager=True)
    clean_ph = ph.where(F.col("_rule").isNull()).select(*schemas.columns("phones"))

    prod = _distinct_keyed(products, ["product_id"]).withColumn(
        "_rule",
        F.when(_any([F.col(c).isNull() for c in ("brand", "name", "unit_price", "stock")]), F.lit(REQUIRED))
        .when(_longer("brand", 45) | _longer("name", 45) | _longer("description", 100), F.lit(TOO_LONG))
        .when((F.col("unit_price") < 0) | (F.col("stock") < 0), F.lit(DOMAIN))
        .when(F.col("_dup"), F.lit(DUPLICATE_KEY)),
    ).checkpoint(eager=True)
    clean_prod = prod.where(F.col("_rule").isNull()).select(*schemas.columns("products"))

    quarantine = (
        _quarantine(cust, "customers", schemas.KEYS["customers"])
        .unionByName(_quarantine(ph, "phones", schemas.KEYS["phones"]))
        .unionByName(_quarantine(prod, "products", schemas.KEYS["products"]))
        .distinct()
    )
    return {"customers": clean_cust, "phones": clean_ph, "products": clean_prod}, quarantine


def ingest_documents(customer_docs: DataFrame, invoice_docs: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Valid documents, one per id, plus the set-aside list (INVALID or DUPLICATE_KEY).

    Documents equal in every field count once. Of distinct valid documents sharing an id the
    smallest (by full-document ordering) is stored and the others are DUPLICATE_KEY.
    """
    stored, aside = {}, []
    for name, docs, key, ok in (
        ("customer_docs", customer_docs, "customer_id", valid_customer_doc()),
        ("invoice_docs", invoice_docs, "invoice_id", valid_invoice_doc()),
    ):
        cols = schemas.columns(name)
        doc = F.when(ok, F.struct(*cols))
        # Ids hardly repeat, so documents are moved first and compared once, where they arrive.
        by_id = docs.select(*cols).repartition(key).groupBy(key).agg(
            F.min(doc).alias("_doc"), F.max(doc).alias("_last"), F.bool_or(~ok).alias("_invalid")
        ).select(key, "_doc", "_invalid", (~F.col("_doc").eqNullSafe(F.col("_last"))).alias("_dup")).checkpoint(eager=True)
        stored[name] = by_id.where(F.col("_doc").isNotNull()).select("_doc.*")
        invalid, dups = [
            by_id.where(F.col(flag)).select(
                F.lit(name).alias("collection"), F.col(key).cast("string").alias("row_key"), F.lit(rule).alias("rule")
            )
            for flag, rule in (("_invalid", INVALID), ("_dup", DUPLICATE_KEY))
        ]
        aside += [invalid, dups]
    return stored, reduce(lambda a, b: a.unionByName(b), aside).distinct()
