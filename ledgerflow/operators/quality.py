"""Integrity checks for the normalized tables and the document collections.

Parquet tables enforce no constraints, so the rules the stores would refuse on write are
checked here as DataFrames of violations, each row naming the entity, the offending row's key
rendered as text and the rule. Every check is a filter, a partial aggregate or an anti join,
so a hot key never lands whole in one task.

Row keys: customers ``customer_id``; phones ``customer_id|area_code|phone_number``; products
``product_id``; invoices ``invoice_id``; invoice_lines ``invoice_id|line_no``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions.money import SUM_MONEY, vat
from ledgerflow.functions.text import collated, row_key


def key_of(entity: str) -> Column:
    return row_key(*schemas.KEYS[entity])


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _flag_rows(df: DataFrame, entity: str, flags: dict[str, Column], label: str) -> DataFrame:
    """(entity, row_key, label) for each (row, flag) where the flag is true."""
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in flags.items()])
    return (
        df.select(key_of(entity).alias("row_key"), F.explode(F.array_compact(names)).alias(label))
        .select(F.lit(entity).alias("entity"), "row_key", label)
    )


def check_required(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (entity, row_key, column_name) whose required column is null."""
    frames = [
        _flag_rows(tables[e], e, {c: F.col(c).isNull() for c in schemas.REQUIRED[e]}, "column_name")
        for e in schemas.NORMALIZED
    ]
    return _union(frames).distinct()


# Null required columns, by entity, written out column by column.
CHECK_REQUIRED_SQL = """
WITH k AS (
    SELECT 'customers' AS entity, coalesce(CAST(customer_id AS VARCHAR), '') AS row_key,
           [CASE WHEN customer_id IS NULL THEN 'customer_id' END,
            CASE WHEN first_name IS NULL THEN 'first_name' END,
            CASE WHEN last_name IS NULL THEN 'last_name' END,
            CASE WHEN active IS NULL THEN 'active' END] AS cols
    FROM customers
    UNION ALL
    SELECT 'phones', concat_ws('|', coalesce(CAST(customer_id AS VARCHAR), ''),
                               coalesce(CAST(area_code AS VARCHAR), ''), coalesce(phone_number, '')),
           [CASE WHEN customer_id IS NULL THEN 'customer_id' END,
            CASE WHEN area_code IS NULL THEN 'area_code' END,
            CASE WHEN phone_number IS NULL THEN 'phone_number' END]
    FROM phones
    UNION ALL
    SELECT 'products', coalesce(CAST(product_id AS VARCHAR), ''),
           [CASE WHEN product_id IS NULL THEN 'product_id' END,
            CASE WHEN brand IS NULL THEN 'brand' END,
            CASE WHEN name IS NULL THEN 'name' END,
            CASE WHEN unit_price IS NULL THEN 'unit_price' END,
            CASE WHEN stock IS NULL THEN 'stock' END]
    FROM products
    UNION ALL
    SELECT 'invoices', coalesce(CAST(invoice_id AS VARCHAR), ''),
           [CASE WHEN invoice_id IS NULL THEN 'invoice_id' END,
            CASE WHEN invoice_date IS NULL THEN 'invoice_date' END,
            CASE WHEN net_total IS NULL THEN 'net_total' END,
            CASE WHEN vat IS NULL THEN 'vat' END,
            CASE WHEN gross_total IS NULL THEN 'gross_total' END,
            CASE WHEN customer_id IS NULL THEN 'customer_id' END]
    FROM invoices
    UNION ALL
    SELECT 'invoice_lines', concat_ws('|', coalesce(CAST(invoice_id AS VARCHAR), ''),
                                      coalesce(CAST(line_no AS VARCHAR), '')),
           [CASE WHEN invoice_id IS NULL THEN 'invoice_id' END,
            CASE WHEN line_no IS NULL THEN 'line_no' END,
            CASE WHEN quantity IS NULL THEN 'quantity' END,
            CASE WHEN product_id IS NULL THEN 'product_id' END,
            CASE WHEN unit_price IS NULL THEN 'unit_price' END,
            CASE WHEN discount_pct IS NULL THEN 'discount_pct' END,
            CASE WHEN subtotal IS NULL THEN 'subtotal' END]
    FROM invoice_lines
)
SELECT DISTINCT entity, row_key, column_name
FROM (SELECT entity, row_key, unnest(cols) AS column_name FROM k)
WHERE column_name IS NOT NULL
"""


def split_required(df: DataFrame, entity: str) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined) rows of a table by its required columns."""
    bad = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in schemas.REQUIRED[entity]])
    return df.where(~bad), df.where(bad)


def _fits_decimal(col: Column, precision: int, scale: int) -> Column:
    limit = F.lit(10).cast("decimal(38,0)") ** (precision - scale)
    return F.abs(col.cast("decimal(38,10)")) < limit


def check_types(tables: dict[str, DataFrame]) -> DataFrame:
    """Values longer than the declared text limits, or wider than the declared decimals.

    Works on tables read with their stored types, so a wider stored decimal is reported
    rather than failing the scan. ``chars`` counts Unicode code points, spaces included.
    """
    frames = []
    for entity in schemas.NORMALIZED:
        # Every limit of a table is tested in one pass over it.
        broken = []
        for column, limit in schemas.TEXT_LIMITS.get(entity, {}).items():
            n = F.char_length(F.col(column))
            broken.append(F.when(n > limit, F.struct(F.lit(column).alias("column_name"), n.cast("int").alias("chars"))))
        for column, (p, s) in schemas.DECIMAL_LIMITS.get(entity, {}).items():
            wide = F.struct(F.lit(column).alias("column_name"), F.lit(None).cast("int").alias("chars"))
            broken.append(F.when(~_fits_decimal(F.col(column), p, s), wide))
        if broken:
            frames.append(
                tables[entity]
                .select(F.lit(entity).alias("entity"), key_of(entity).alias("row_key"), F.inline(F.array_compact(F.array(*broken))))
            )
    return _union(frames).distinct()


def _domain_rules() -> dict[str, dict[str, Column]]:
    return {
        "customers": {"ACTIVE": F.lit(False)},
        "phones": {
            "PHONE_TYPE": F.col("phone_type").isNotNull()
            & ~F.upper(F.col("phone_type")).isin(*schemas.PHONE_TYPES)
        },
        "products": {"PRICE": F.col("unit_price") < 0, "STOCK": F.col("stock") < 0},
        "invoice_lines": {
            "QUANTITY": F.col("quantity") <= 0,
            "DISCOUNT": ~F.col("discount_pct").between(0, 100),
            "SUBTOTAL": F.col("subtotal") < 0,
        },
    }


def check_domains(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (entity, row_key, rule) broken; a null value passes every rule.

    ACTIVE can never fail on a boolean column; it stays in the rule set for files whose
    ``active`` column is read from other sources.
    """
    frames = [
        _flag_rows(tables[e], e, {r: F.coalesce(c, F.lit(False)) for r, c in rules.items()}, "rule")
        for e, rules in _domain_rules().items()
    ]
    return _union(frames).distinct()


def _duplicates(df: DataFrame, entity: str, group: list[Column], shown: Column) -> DataFrame:
    """Keys are counted alone first; whole rows are only compared where a key repeats."""
    names = [f"_k{i}" for i in range(len(group))]
    keyed = df.select("*", *[c.alias(n) for c, n in zip(group, names)])
    repeated = keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    same_key = reduce(lambda a, b: a & b, [F.col(f"k.{n}").eqNullSafe(F.col(f"r.{n}")) for n in names])
    rows = keyed.alias("k").join(repeated.alias("r"), same_key).select("k.*", "r.copies")
    whole = F.struct(*[F.col(c) for c in df.columns])
    return (
        rows.groupBy(*names)
        .agg(
            F.first("copies").alias("copies"),
            F.min(whole).alias("_lo"),
            F.max(whole).alias("_hi"),
            shown.alias("row_key"),
        )
        .select(
            F.lit(entity).alias("entity"), "row_key", "copies",
            F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"),
        )
    )


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by two or more rows, with the copy count and whether all are identical.

    Phone numbers are compared ignoring case, accents and trailing spaces; the group shows its
    smallest stored number. Min and max of the whole row are partial aggregates, so a key
    with many copies is combined map-side.
    """
    frames = []
    for entity in ("customers", "products", "invoices", "invoice_lines", "customer_docs", "invoice_docs"):
        keys = schemas.KEYS[entity]
        frames.append(
            _duplicates(tables[entity], entity, [F.col(k) for k in keys], F.first(row_key(*keys)))
        )
    phones = tables["phones"]
    frames.append(
        _duplicates(
            phones, "phones",
            [F.col("customer_id"), F.col("area_code"), collated("phone_number").alias("_number")],
            row_key(F.first("customer_id"), F.first("area_code"), F.min("phone_number")),
        )
    )
    return _union(frames)


# Keys held by two or more rows; phone numbers compare ignoring case, accents and trailing blanks.
CHECK_UNIQUE_SQL = """
SELECT 'customers' AS entity, coalesce(CAST(customer_id AS VARCHAR), '') AS row_key,
       count(*) AS copies, count(DISTINCT t) = 1 AS identical
FROM customers t GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'products', coalesce(CAST(product_id AS VARCHAR), ''), count(*), count(DISTINCT t) = 1
FROM products t GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'invoices', coalesce(CAST(invoice_id AS VARCHAR), ''), count(*), count(DISTINCT t) = 1
FROM invoices t GROUP BY invoice_id HAVING count(*) > 1
UNION ALL
SELECT 'invoice_lines', concat_ws('|', coalesce(CAST(invoice_id AS VARCHAR), ''),
                                  coalesce(CAST(line_no AS VARCHAR), '')),
       count(*), count(DISTINCT t) = 1
FROM invoice_lines t GROUP BY invoice_id, line_no HAVING count(*) > 1
UNION ALL
SELECT 'customer_docs', coalesce(CAST(customer_id AS VARCHAR), ''), count(*), count(DISTINCT t) = 1
FROM customer_docs t GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'invoice_docs', coalesce(CAST(invoice_id AS VARCHAR), ''), count(*), count(DISTINCT t) = 1
FROM invoice_docs t GROUP BY invoice_id HAVING count(*) > 1
UNION ALL
SELECT 'phones', concat_ws('|', coalesce(CAST(customer_id AS VARCHAR), ''),
                           coalesce(CAST(area_code AS VARCHAR), ''), coalesce(min(phone_number), '')),
       count(*), count(DISTINCT t) = 1
FROM phones t
GROUP BY customer_id, area_code, lower(strip_accents(rtrim(phone_number)))
HAVING count(*) > 1
"""


def check_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphans on the four foreign keys; a null child id is not an orphan."""
    relations = [
        ("phone_customer", "phones", "customer_id", "customers", "customer_id"),
        ("invoice_customer", "invoices", "customer_id", "customers", "customer_id"),
        ("line_invoice", "invoice_lines", "invoice_id", "invoices", "invoice_id"),
        ("line_product", "invoice_lines", "product_id", "products", "product_id"),
    ]
    frames = []
    for name, child, fk, parent, pk in relations:
        kids = tables[child].where(F.col(fk).isNotNull()).select(
            key_of(child).alias("row_key"), F.col(fk).alias("missing_id")
        )
        parents = tables[parent].select(F.col(pk).alias("missing_id"))
        frames.append(
            kids.join(parents, "missing_id", "left_anti").select(
                F.lit(name).alias("relation"), "row_key", "missing_id"
            )
        )
    return _union(frames).distinct()


CUSTOMER_DOC_REQUIRED = ["customer_id", "first_name", "last_name", "active", "phones"]
INVOICE_DOC_REQUIRED = ["invoice_id", "invoice_date", "customer", "items", "net_total", "vat", "gross_total"]


def validate_documents(customer_docs: DataFrame, invoice_docs: DataFrame) -> DataFrame:
    """Missing required fields of documents and of each embedded phone (1-based element_no)."""
    def top(df, collection, key, fields):
        rules = F.array(*[F.when(F.col(f).isNull(), F.lit(f"MISSING:{f}")) for f in fields])
        return df.select(
            F.lit(collection).alias("collection"), F.col(key).alias("doc_id"),
            F.explode(F.array_compact(rules)).alias("rule"),
            F.lit(None).cast("int").alias("element_no"),
        )

    phones = customer_docs.select("customer_id", F.posexplode("phones").alias("pos", "phone"))
    phone_rules = F.array(
        F.when(F.col("phone.area_code").isNull(), F.lit("MISSING:phones.area_code")),
        F.when(F.col("phone.phone_number").isNull(), F.lit("MISSING:phones.phone_number")),
    )
    per_phone = phones.select(
        F.lit("customer_docs").alias("collection"), F.col("customer_id").alias("doc_id"),
        F.explode(F.array_compact(phone_rules)).alias("rule"),
        (F.col("pos") + 1).cast("int").alias("element_no"),
    )
    return (
        top(customer_docs, "customer_docs", "customer_id", CUSTOMER_DOC_REQUIRED)
        .unionByName(per_phone)
        .unionByName(top(invoice_docs, "invoice_docs", "invoice_id", INVOICE_DOC_REQUIRED))
        .distinct()
    )


def valid_customer_doc(doc: Column | None = None) -> Column:
    """True when a customer document passes the collection validator."""
    def c(name):
        return F.col(name) if doc is None else doc[name]

    phones_ok = F.forall(
        c("phones"), lambda p: p.isNotNull() & p["area_code"].isNotNull() & p["phone_number"].isNotNull()
    )
    return (
        c("customer_id").isNotNull() & c("first_name").isNotNull() & c("last_name").isNotNull()
        & c("active").isNotNull() & c("phones").isNotNull() & F.coalesce(phones_ok, F.lit(False))
    )


def valid_invoice_doc() -> Column:
    return reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in INVOICE_DOC_REQUIRED])


def split_documents(docs: DataFrame, collection: str) -> tuple[DataFrame, DataFrame]:
    """(valid, set aside) documents of a collection."""
    ok = valid_customer_doc() if collection == "customer_docs" else valid_invoice_doc()
    return docs.where(ok), docs.where(~ok)


def apply_defaults(customers: DataFrame) -> DataFrame:
    """A missing active flag means active; nothing else is filled or trimmed."""
    return customers.withColumn("active", F.coalesce(F.col("active"), F.lit(True)))


def line_totals(invoice_lines: DataFrame) -> DataFrame:
    """Per invoice_id: net of distinct line rows, VAT once, gross."""
    nets = invoice_lines.distinct().groupBy("invoice_id").agg(
        F.sum("subtotal").cast(SUM_MONEY).alias("line_net")
    )
    return nets.withColumn("line_vat", vat(F.col("line_net")).cast(SUM_MONEY)).withColumn(
        "line_gross", (F.col("line_net") + F.col("line_vat")).cast(SUM_MONEY)
    )


def reconcile_invoice_totals(invoices: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Headers whose stored totals disagree with their lines, headers without lines, lines without headers."""
    stored = invoices.select(
        "invoice_id", F.col("net_total").alias("stored_net"), F.col("vat").alias("stored_vat"),
        F.col("gross_total").alias("stored_gross"), F.lit(True).alias("_has_header"),
    )
    totals = line_totals(invoice_lines).withColumn("_has_lines", F.lit(True))
    both = stored.join(totals, "invoice_id", "full_outer")
    differs = (
        ~F.col("stored_net").eqNullSafe(F.col("line_net"))
        | ~F.col("stored_vat").eqNullSafe(F.col("line_vat"))
        | ~F.col("stored_gross").eqNullSafe(F.col("line_gross"))
    )
    issue = (
        F.when(F.col("_has_lines").isNull(), F.lit("NO_LINES"))
        .when(F.col("_has_header").isNull(), F.lit("NO_HEADER"))
        .when(differs, F.lit("MISMATCH"))
    )
    return both.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        "invoice_id", "issue", "stored_net", "stored_vat", "stored_gross",
        "line_net", "line_vat", "line_gross",
    )


RECONCILE_INVOICE_TOTALS_SQL = """
WITH t AS (
  SELECT invoice_id, sum(subtotal)::DECIMAL(22,2) AS line_net
  FROM (SELECT DISTINCT * FROM invoice_lines) GROUP BY invoice_id),
t2 AS (SELECT invoice_id, line_net, round(line_net * 0.21, 2)::DECIMAL(22,2) AS line_vat,
              (line_net + round(line_net * 0.21, 2))::DECIMAL(22,2) AS line_gross FROM t),
j AS (
  SELECT coalesce(i.invoice_id, t2.invoice_id) AS invoice_id, i.invoice_id IS NOT NULL AS h,
         t2.invoice_id IS NOT NULL AS l, i.net_total AS stored_net, i.vat AS stored_vat,
         i.gross_total AS stored_gross, t2.line_net, t2.line_vat, t2.line_gross
  FROM invoices i FULL OUTER JOIN t2 ON i.invoice_id = t2.invoice_id)
SELECT invoice_id,
       CASE WHEN NOT l THEN 'NO_LINES' WHEN NOT h THEN 'NO_HEADER' ELSE 'MISMATCH' END AS issue,
       stored_net, stored_vat, stored_gross, line_net, line_vat, line_gross
FROM j
WHERE NOT l OR NOT h OR stored_net IS DISTINCT FROM line_net
   OR stored_vat IS DISTINCT FROM line_vat OR stored_gross IS DISTINCT FROM line_gross
"""

CHECK_REFERENCES_SQL = """
SELECT DISTINCT 'phone_customer' AS relation,
       concat_ws('|', coalesce(p.customer_id::VARCHAR, ''), coalesce(p.area_code::VARCHAR, ''),
                 coalesce(p.phone_number, '')) AS row_key, p.customer_id AS missing_id
FROM phones p WHERE p.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = p.customer_id)
UNION ALL
SELECT DISTINCT 'invoice_customer', coalesce(i.invoice_id::VARCHAR, ''), i.customer_id
FROM invoices i WHERE i.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = i.customer_id)
UNION ALL
SELECT DISTINCT 'line_invoice',
       concat_ws('|', coalesce(l.invoice_id::VARCHAR, ''), coalesce(l.line_no::VARCHAR, '')), l.invoice_id
FROM invoice_lines l WHERE l.invoice_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM invoices i WHERE i.invoice_id = l.invoice_id)
UNION ALL
SELECT DISTINCT 'line_product',
       concat_ws('|', coalesce(l.invoice_id::VARCHAR, ''), coalesce(l.line_no::VARCHAR, '')), l.product_id
FROM invoice_lines l WHERE l.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id)
"""

CHECK_DOMAINS_SQL = """
SELECT DISTINCT 'phones' AS entity,
       concat_ws('|', coalesce(customer_id::VARCHAR, ''), coalesce(area_code::VARCHAR, ''),
                 coalesce(phone_number, '')) AS row_key, 'PHONE_TYPE' AS rule
FROM phones WHERE phone_type IS NOT NULL AND upper(phone_type) NOT IN ('M', 'F', 'T', 'O')
UNION ALL SELECT DISTINCT 'products', product_id::VARCHAR, 'PRICE' FROM products WHERE unit_price < 0
UNION ALL SELECT DISTINCT 'products', product_id::VARCHAR, 'STOCK' FROM products WHERE stock < 0
UNION ALL SELECT DISTINCT 'invoice_lines', concat_ws('|', invoice_id::VARCHAR, line_no::VARCHAR), 'QUANTITY'
  FROM invoice_lines WHERE quantity <= 0
UNION ALL SELECT DISTINCT 'invoice_lines', concat_ws('|', invoice_id::VARCHAR, line_no::VARCHAR), 'DISCOUNT'
  FROM invoice_lines WHERE discount_pct < 0 OR discount_pct > 100
UNION ALL SELECT DISTINCT 'invoice_lines', concat_ws('|', invoice_id::VARCHAR, line_no::VARCHAR), 'SUBTOTAL'
  FROM invoice_lines WHERE subtotal < 0
"""


APPLY_DEFAULTS_SQL = """
SELECT customer_id, first_name, last_name, address, coalesce(active, true) AS active FROM customers
"""
