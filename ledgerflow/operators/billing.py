"""Invoice requests: counting, basket parsing, merging, validation, pricing and totals.

A request carries a customer id and a JSON basket ``[{"product_id": .., "quantity": ..}, ..]``.
Parsing and merging run inside each request's own row with higher-order functions over the
parsed array, so no shuffle is needed until the basket meets the customer and product tables.

Validation reasons, first match wins:

==========================  ==================================================================
MALFORMED_ITEMS             the text is not JSON
EMPTY_BASKET                null text, ``[]`` or ``{}`` (whatever the customer)
INVALID_CUSTOMER            customer null, unknown, or active false (null active is active)
MALFORMED_ITEMS             an element is not an object, or product_id / quantity is missing,
                            null, not a number (quoted numbers count), fractional or too large
NO_VALID_ITEMS              JSON that is neither an array nor an empty object
NON_POSITIVE_QUANTITY       a product's summed quantity is <= 0
UNKNOWN_PRODUCT             a product id is not in the catalog
==========================  ==================================================================

Stock (INSUFFICIENT_STOCK) and amounts (AMOUNT_OVERFLOW) are decided by
:mod:`ledgerflow.operators.stock`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import money

MALFORMED_ITEMS = "MALFORMED_ITEMS"
EMPTY_BASKET = "EMPTY_BASKET"
INVALID_CUSTOMER = "INVALID_CUSTOMER"
NO_VALID_ITEMS = "NO_VALID_ITEMS"
NON_POSITIVE_QUANTITY = "NON_POSITIVE_QUANTITY"
UNKNOWN_PRODUCT = "UNKNOWN_PRODUCT"
INSUFFICIENT_STOCK = "INSUFFICIENT_STOCK"
AMOUNT_OVERFLOW = "AMOUNT_OVERFLOW"
ACCEPTED = "ACCEPTED"

# JSON value types a product id or quantity may be written as (a string must hold a number).
_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "STRING")

# Baskets written the usual way: objects with just the two keys, in either order, and whole numbers
# that fit their types. The possessive repeat keeps long baskets off the matcher's stack.
_ID = r'"product_id": ?-?(?:0|[1-9][0-9]{0,17})'
_QUANTITY = r'"quantity": ?-?(?:0|[1-9][0-9]{0,7})'
_ITEM = rf"\{{(?:{_ID}, ?{_QUANTITY}|{_QUANTITY}, ?{_ID})\}}"
_PLAIN_BASKET = rf"\A\[{_ITEM}(?:, ?{_ITEM})*+\]\z"
_PLAIN_ITEMS = "array<struct<product_id:bigint,quantity:decimal(10,2)>>"


def counted_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id: the earliest received_at, then the smallest items_json (nulls first).

    Copies that tie on both are ordered by request_date, then customer_id (nulls first), so
    the same row wins on every run. A partial aggregate, so a request delivered many times is
    combined map-side.
    """
    cols = ["request_id", "customer_id", "request_date", "items_json", "received_at"]
    order = F.struct(
        F.col("received_at"), F.col("items_json").isNotNull(), F.col("items_json"),
        F.col("request_date").isNotNull(), F.col("request_date"),
        F.col("customer_id").isNotNull(), F.col("customer_id"),
    )
    picked = requests.groupBy("request_id").agg(
        F.min_by(F.struct(*cols), order).alias("r")
    )
    return picked.select("r.*")


def _is_number_type(type_name: Column) -> Column:
    return type_name.isin(*_NUMERIC_TYPES) | type_name.startswith("DECIMAL")


def _element_fields(element: Column, index: Column) -> Column:
    """Each key looked up once: the raw variant of product_id and quantity.

    A key of anything but an object reads as null, so a non-object element is malformed.
    """
    return F.struct(
        (index + 1).cast("int").alias("element_no"),
        F.try_variant_get(element, "$.product_id", "variant").alias("pid"),
        F.try_variant_get(element, "$.quantity", "variant").alias("qty"),
    )


def _numeric(value: Column, type_: str) -> Column:
    return F.when(_is_number_type(F.schema_of_variant(value)), F.try_variant_get(value, "$", type_))


def _typed_element(e: Column) -> Column:
    """Typed struct for one basket element; unreadable values become null and flag it.

    Higher-order functions get no common-subexpression elimination, so the parse is staged:
    every variant lookup happens once, and later stages read the struct fields.
    """
    return F.struct(
        e["element_no"].alias("element_no"),
        _numeric(e["pid"], "decimal(38,18)").alias("pid"),
        _numeric(e["qty"], "decimal(10,2)").alias("quantity"),
    )


def _flagged_element(e: Column) -> Column:
    pid = e["pid"]
    product_id = F.when(pid == F.floor(pid), pid.try_cast("bigint"))
    return F.struct(
        e["element_no"].alias("element_no"),
        product_id.alias("product_id"),
        e["quantity"].alias("quantity"),
        (product_id.isNull() | e["quantity"].isNull()).alias("malformed"),
    )


def _plain_elements(text: Column) -> Column:
    """The elements of a basket that matches ``_PLAIN_BASKET``, as :func:`_flagged_element` gives them."""
    return F.transform(F.from_json(text, _PLAIN_ITEMS), lambda e, i: F.struct(
        (i + 1).cast("int").alias("element_no"), e["product_id"].alias("product_id"),
        e["quantity"].alias("quantity"), F.lit(False).alias("malformed"),
    ))


def is_single_json(text: Column) -> Column:
    """Whether the text is one JSON value and nothing else; false for null.

    The parser stops after the first value. Inside brackets and as a field's value, text after
    it breaks one of the two or adds an element.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    single = F.size(F.try_variant_get(listed, "$", "array<variant>")) == 1
    return F.coalesce(single & named.isNotNull(), F.lit(False))


def parse_baskets(counted: DataFrame) -> DataFrame:
    """Add the basket's shape flags and its typed elements (still one row per request).

    Columns added: ``not_json``, ``empty``, ``is_array``, ``elements`` (array of
    element_no, product_id, quantity, malformed) and ``any_malformed``.

    Baskets in the usual form are read straight into typed elements; only the others need the
    parse that tells every kind of fault apart.
    """
    text, plain = F.col("items_json"), F.col("_plain")
    with_v = (
        counted.withColumn("_plain", F.coalesce(text.rlike(_PLAIN_BASKET), F.lit(False)))
        .withColumn("_json", F.when(plain, F.lit(True)).otherwise(is_single_json(text)))
        .withColumn("_v", F.when(~plain & F.col("_json"), F.try_parse_json(text)))
        .withColumn("_arr", F.try_variant_get("_v", "$", "array<variant>"))
    )
    return (
        with_v.withColumn("not_json", text.isNotNull() & ~F.col("_json"))
        .withColumn(
            "empty",
            F.col("items_json").isNull()
            | (F.size(F.col("_arr")) == 0)
            | (F.size(F.try_variant_get("_v", "$", "map<string,variant>")) == 0),
        )
        .withColumn("is_array", plain | F.col("_arr").isNotNull())
        .withColumn(
            "elements",
            F.when(plain, _plain_elements(text)).otherwise(
                F.transform(F.transform(F.transform("_arr", _element_fields), _typed_element), _flagged_element)
            ),
        )
        .withColumn("any_malformed", F.coalesce(F.exists("elements", lambda e: e["malformed"]), F.lit(False)))
        .drop("_plain", "_json", "_v", "_arr")
    )


def parse_items(requests: DataFrame) -> DataFrame:
    """One typed row per element of each counted request whose basket is a JSON array."""
    parsed = parse_baskets(counted_requests(requests))
    return parsed.select("request_id", F.inline("elements")).select(
        "request_id", "element_no", "product_id", "quantity", "malformed"
    )


_MERGED = "array<struct<product_id:bigint,quantity:decimal(20,2),elements:int>>"


def _merge_elements(elements: Column) -> Column:
    """Per distinct product in a basket: exact summed quantity and element count.

    Most baskets name each product once and only need typing and sorting. In the others one pass
    over the elements sorted by product id folds runs of the same product.
    """
    ordered = F.sort_array(F.transform(elements, lambda e: F.struct(e["product_id"], e["quantity"])))

    def fold(acc: Column, e: Column) -> Column:
        last = F.element_at(acc, -1)
        same = (F.size(acc) > 0) & (last["product_id"] == e["product_id"])
        grown = F.concat(
            F.slice(acc, 1, F.size(acc) - 1),
            F.array(F.struct(
                e["product_id"].alias("product_id"),
                (last["quantity"] + e["quantity"]).cast("decimal(20,2)").alias("quantity"),
                (last["elements"] + 1).cast("int").alias("elements"),
            )),
        )
        added = F.concat(acc, F.array(F.struct(
            e["product_id"].alias("product_id"),
            e["quantity"].cast("decimal(20,2)").alias("quantity"),
            F.lit(1).alias("elements"),
        )))
        return F.when(same, grown).otherwise(added)

    single = F.size(F.array_distinct(elements["product_id"])) == F.size(elements)
    each = F.transform(ordered, lambda e: F.struct(e["product_id"], e["quantity"], F.lit(1)))
    return F.when(single, each.cast(_MERGED)).otherwise(F.aggregate(ordered, F.array().cast(_MERGED), fold))


def merged_baskets(parsed: DataFrame) -> DataFrame:
    """Add ``merged``: one entry per product for well-formed array baskets, else null."""
    return parsed.withColumn(
        "merged",
        F.when(F.col("is_array") & ~F.col("any_malformed"), _merge_elements(F.col("elements"))),
    )


def merge_items(requests: DataFrame) -> DataFrame:
    """One row per (request_id, product_id) of well-formed baskets with the summed quantity."""
    merged = merged_baskets(parse_baskets(counted_requests(requests)))
    return merged.select("request_id", F.inline("merged")).select(
        "request_id", "product_id", "quantity", "elements"
    )


def _customer_status(baskets: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``valid_customer``: known and not inactive (null active counts as active)."""
    status = customers.select("customer_id", F.coalesce("active", F.lit(True)).alias("_active"))
    joined = baskets.join(status, "customer_id", "left")
    return joined.withColumn(
        "valid_customer", F.col("customer_id").isNotNull() & F.coalesce("_active", F.lit(False))
    ).drop("_active")


def price_lines_of(merged_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Join merged lines to the catalog and price them.

    Input columns: request_id, product_id, quantity (summed). Adds ``known``, unit_price,
    stock, discount_pct, a wide ``amount`` and ``overflow`` (amount beyond decimal(12,2)).
    Lines of unknown products keep null prices.
    """
    catalog = products.select(
        "product_id", "unit_price", "stock", F.lit(True).alias("known")
    )
    lines = merged_lines.join(catalog, "product_id", "left").withColumn(
        "known", F.coalesce("known", F.lit(False))
    )
    disc = money.discount_pct(F.col("quantity"))
    amount = money.line_amount(F.col("quantity"), F.col("unit_price"), disc)
    return (
        lines.withColumn("discount_pct", disc)
        .withColumn("amount", amount)
        .withColumn("overflow", ~money.fits_money(F.col("amount")))
    )


_REQUEST_COLS = ["request_id", "customer_id", "request_date", "received_at", "not_json", "empty",
                 "is_array", "any_malformed", "valid_customer"]


def checked_lines(requests: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Counted requests with their customer status and priced merged lines, in one table.

    One row per merged line; a request without merged lines keeps one row with a null
    product_id. Verdicts and lines both derive from this table (:func:`verdicts_of`,
    :func:`lines_of`), so a caller that persists it parses every basket once.
    """
    baskets = _customer_status(merged_baskets(parse_baskets(counted_requests(requests))), customers)
    exploded = baskets.select(*_REQUEST_COLS, F.inline_outer("merged"))
    return price_lines_of(exploded, products)


def lines_of(checked: DataFrame) -> DataFrame:
    """The priced merged lines of every request with a merged basket."""
    return checked.where(F.col("product_id").isNotNull()).select(
        "request_id", "product_id", "quantity", "elements", "unit_price", "stock", "known",
        "discount_pct", "amount", "overflow",
    )


def verdicts_of(checked: DataFrame) -> DataFrame:
    """One row per request: reason (null when valid), wide net amount and overflow flag.

    The request columns are functionally dependent on request_id, so grouping by all of them
    is the same grouping and keeps them without a join back.
    """
    line = F.col("product_id").isNotNull()
    per_request = checked.groupBy(*_REQUEST_COLS).agg(
        F.bool_or(line & (F.col("quantity") <= 0)).alias("any_non_positive"),
        F.bool_or(line & ~F.col("known")).alias("any_unknown"),
        F.bool_or(line & F.coalesce("overflow", F.lit(False))).alias("line_overflow"),
        F.sum(F.when(line, F.col("amount"))).alias("net"),
    )
    reason = (
        F.when(F.col("not_json"), F.lit(MALFORMED_ITEMS))
        .when(F.col("empty"), F.lit(EMPTY_BASKET))
        .when(~F.col("valid_customer"), F.lit(INVALID_CUSTOMER))
        .when(F.col("any_malformed"), F.lit(MALFORMED_ITEMS))
        .when(~F.col("is_array"), F.lit(NO_VALID_ITEMS))
        .when(F.coalesce("any_non_positive", F.lit(False)), F.lit(NON_POSITIVE_QUANTITY))
        .when(F.coalesce("any_unknown", F.lit(False)), F.lit(UNKNOWN_PRODUCT))
    )
    vat = money.vat(F.col("net"))
    overflow = (
        F.coalesce("line_overflow", F.lit(False))
        | ~money.fits_money(F.col("net"))
        | ~money.fits_money(vat)
        | ~money.fits_money(F.col("net") + vat)
    )
    return per_request.select(
        "request_id", "customer_id", "request_date", "received_at",
        reason.alias("reason"), "net", F.coalesce(overflow, F.lit(False)).alias("overflow"),
    )


def request_checks(requests: DataFrame, customers: DataFrame, products: DataFrame):
    """``(verdicts, lines)`` of :func:`verdicts_of` and :func:`lines_of` over the checked lines."""
    checked = checked_lines(requests, customers, products)
    return verdicts_of(checked), lines_of(checked)


def validate_requests(requests: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """First failing validation reason per counted request (null when none applies)."""
    verdicts, _ = request_checks(requests, customers, products)
    return verdicts.select("request_id", "customer_id", "reason")


def price_lines(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Merged lines of known products with positive quantity, priced with volume discounts."""
    merged = merge_items(requests)
    lines = price_lines_of(merged.select("request_id", "product_id", "quantity"), products)
    lines = lines.where(F.col("known") & (F.col("quantity") > 0))
    return lines.select(
        "request_id", "product_id",
        F.col("quantity").try_cast("decimal(10,2)").alias("quantity"),
        "unit_price", "discount_pct",
        F.when(~F.col("overflow"), F.col("amount")).cast(money.MONEY).alias("subtotal"),
        "overflow",
    )


def number_lines(lines: DataFrame, key: str = "request_id") -> DataFrame:
    """line_no from 1 within each invoice, in ascending product_id (not basket order).

    A window per invoice; an invoice holds at most a basket's worth of lines, so no partition
    of the window grows with the data.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(key).orderBy("product_id")
    return lines.withColumn("line_no", F.row_number().over(w).cast("int"))


def invoice_totals(invoice_lines: DataFrame) -> DataFrame:
    """Net, VAT (once per invoice) and gross from stored line subtotals; exact repeats count once."""
    lines = invoice_lines.distinct()
    totals = lines.groupBy("invoice_id").agg(
        F.sum("subtotal").cast(money.SUM_MONEY).alias("net_total"),
        F.count(F.lit(1)).alias("lines"),
    )
    vat = money.vat(F.col("net_total")).cast(money.SUM_MONEY)
    return totals.select(
        "invoice_id", "net_total", vat.alias("vat"),
        (F.col("net_total") + vat).cast(money.SUM_MONEY).alias("gross_total"), "lines",
    )


INVOICE_TOTALS_SQL = """
WITH l AS (SELECT DISTINCT * FROM invoice_lines),
t AS (SELECT invoice_id, sum(subtotal)::DECIMAL(22,2) AS net_total, count(*) AS lines
      FROM l GROUP BY invoice_id)
SELECT invoice_id, net_total, round(net_total * 0.21, 2)::DECIMAL(22,2) AS vat,
       (net_total + round(net_total * 0.21, 2))::DECIMAL(22,2) AS gross_total, lines
FROM t
"""


def spend_from_lines(customers: DataFrame, invoices: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Total gross per customer recomputed from distinct invoice lines (0.00 for non-buyers).

    Lines are summed per invoice first, then per customer, so every aggregation is partial
    and the hot customer is combined map-side.
    """
    nets = invoice_lines.distinct().groupBy("invoice_id").agg(F.sum("subtotal").alias("net"))
    headers = invoices.select("invoice_id", "customer_id").join(nets, "invoice_id", "left")
    net = F.coalesce(F.col("net"), money.dec("0.00"))
    gross = net + money.vat(net)
    spent = headers.groupBy("customer_id").agg(F.sum(gross).alias("total_spent"))
    return (
        customers.select("customer_id", "first_name", "last_name")
        .join(spent, "customer_id", "left")
        .withColumn("total_spent", F.coalesce("total_spent", money.dec("0.00")).cast(money.SUM_MONEY))
    )


SPEND_FROM_LINES_SQL = """
WITH n AS (SELECT invoice_id, sum(subtotal) AS net FROM (SELECT DISTINCT * FROM invoice_lines) GROUP BY 1),
h AS (SELECT i.customer_id, coalesce(n.net, 0) AS net FROM invoices i LEFT JOIN n USING (invoice_id)),
s AS (SELECT customer_id, sum(net + round(net * 0.21, 2)) AS total_spent FROM h GROUP BY 1)
SELECT c.customer_id, c.first_name, c.last_name, coalesce(s.total_spent, 0)::DECIMAL(22,2) AS total_spent
FROM customers c LEFT JOIN s USING (customer_id)
"""
