"""A document store laid out so that searches by name or brand open only files that can match.

Documents are written in the order of the searched value, so that equal values share few files.
Beside them lies a table with one row per value and file that holds it. A search reads that table
first, by a filter on its sorted values, and then only the files that it names. Documents may have
several values, such as the brands of their items, and are still stored once.

Adding documents writes new files and then appends their rows to the table of values, which
appears at once: a search finds all documents of a write or none. What reaches the driver is a
list of files, never documents.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources import sinks


@dataclass(frozen=True)
class Lookup:
    """What a search compares: an expression that lists a document's (value, last_name) pairs."""

    key: str
    values: str

    def entries(self) -> Column:
        """The document's distinct searched values; those that are null can't be searched for."""
        return F.expr(f"filter(array_distinct({self.values}), v -> v.value is not null)")


LOOKUPS = {
    "customer_name": Lookup("customer_id", "array(struct(first_name as value, last_name))"),
    "product_brand": Lookup("product_id", "array(struct(brand as value, cast(null as string) as last_name))"),
    "item_brand": Lookup("invoice_id", "transform(coalesce(items, array()), i -> struct(i.brand as value, cast(null as string) as last_name))"),
}


def _files_table(path: str) -> str:
    return os.path.join(path, "values")


def add_documents(docs: DataFrame, path: str, lookup: str, partitions: int | None = None) -> None:
    """Write documents into a store, new or not, where ``lookup`` then finds them.

    All documents of a store share one schema. ``partitions`` is the number of files to aim at; without it
    the session's shuffle partitions decide.
    """
    spark, search = docs.sparkSession, LOOKUPS[lookup]
    write = uuid.uuid4().hex
    folder = os.path.join(path, "documents", write)
    order = [F.array_min(search.entries()), F.col(search.key)]
    ranged = docs.repartitionByRange(partitions, *order) if partitions else docs.repartitionByRange(*order)
    ranged.sortWithinPartitions(*order).write.mode("errorifexists").parquet(folder)
    stored = spark.read.schema(docs.schema).parquet(folder)
    file = F.concat(F.lit(f"{write}/"), F.element_at(F.split("_metadata.file_path", "/"), -1))
    held = stored.select(F.inline(search.entries()), file.alias("file")).distinct()
    sinks.write_table(held.repartitionByRange("value", "last_name", "file").sortWithinPartitions("value", "last_name"), _files_table(path))


def find_documents(spark: SparkSession, path: str, lookup: str, value: str, last_name: str | None = None) -> DataFrame:
    """Whole documents with this value, as stored; text compares exactly.

    Only ``customer_name`` takes a last name; a null one finds documents that have none.
    """
    search = LOOKUPS[lookup]
    same = F.col("value").eqNullSafe(F.lit(value)) & F.col("last_name").eqNullSafe(F.lit(last_name).cast("string"))
    files = [r.file for r in sinks.read_versioned(spark, _files_table(path)).where(same).select("file").distinct().collect()]
    if not files:
        return all_documents(spark, path).limit(0)
    wanted = F.struct(F.lit(value).alias("value"), F.lit(last_name).cast("string").alias("last_name"))
    return spark.read.parquet(*[os.path.join(path, "documents", f) for f in files]).where(
        F.exists(search.entries(), lambda v: v.eqNullSafe(wanted))
    )


def all_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document that a search can find, read from the files that the table of values names."""
    files = [r.file for r in sinks.read_versioned(spark, _files_table(path)).select("file").distinct().collect()]
    if not files:
        return spark.read.parquet(os.path.join(path, "documents", "*"))
    return spark.read.parquet(*[os.path.join(path, "documents", f) for f in files])


def found_by_value(spark: SparkSession, path: str, lookup: str) -> DataFrame:
    """What a search for each value finds: lookup, value, last_name and document_id."""
    search = LOOKUPS[lookup]
    return all_documents(spark, path).select(F.col(search.key).alias("document_id"), F.inline(search.entries())).select(
        F.lit(lookup).alias("lookup"), "value", "last_name", "document_id"
    )


INDEXED_DOCUMENTS_SQL = """
SELECT 'customer_name' AS lookup, first_name AS value, last_name, customer_id AS document_id FROM customer_docs
WHERE first_name IS NOT NULL
UNION ALL
SELECT 'product_brand', brand, NULL, product_id FROM products WHERE brand IS NOT NULL
UNION ALL
SELECT DISTINCT 'item_brand', i.brand, NULL, invoice_id
FROM (SELECT invoice_id, unnest(items) AS i FROM invoice_docs) WHERE i.brand IS NOT NULL
"""
