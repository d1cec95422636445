"""Exact duplicates: texts that are equal once white space is removed, one of each group kept.

Rows are grouped by a 128-bit hash of their bare text. Within each hash the texts themselves are then
compared byte by byte, as grouping keys that every task combines before the shuffle, so a text with a
million copies travels once per task. Hashes that turn out to stand for several texts are replaced by
the text itself. Everything else works on narrow rows of id, hash and length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import read

#: Blank, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _different_texts(rows: DataFrame) -> DataFrame:
    """One row per hash and text, with the text's own SHA-256 in its place."""
    return rows.select("hash", "bare").distinct().select("hash", F.sha2("bare", 256).alias("text_sha256"))


def group_equal_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Every row's group of equal texts: (key, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``).

    Texts are equal if they are identical without white space. Of a group, the row with the most
    characters in its original text stays, then the one with the smallest key; a null key comes last.
    Null texts are empty, and all empty texts form one group. Rows that repeat a key count one by one
    and share its verdict. Other columns are ignored, and an empty table gives an empty result.
    ``content_hash`` gives hex digits; results are right whatever hash it is.
    """
    whole = F.coalesce(docs[f"`{text}`"].cast("string"), F.lit(""))
    rows = docs.select(docs[f"`{key}`"].alias("id"), F.length(whole).alias("n"), F.regexp_replace(whole, WHITE_SPACE, "").alias("bare"))
    rows = rows.withColumn("hash", F.unhex(content_hash(F.col("bare"))))
    texts = _different_texts(rows).checkpoint()
    collided = texts.groupBy("hash").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    if not collided.isEmpty():
        exact = F.when(F.col("texts").isNotNull(), F.concat("hash", F.encode("bare", "UTF-8"))).otherwise(F.col("hash"))
        rows = rows.join(collided, "hash", "left").withColumn("hash", exact)
        texts = _different_texts(rows)

    narrow = rows.select("id", "hash", "n").checkpoint()
    best = F.min(F.struct((-F.col("n")).alias("shortness"), F.col("id").isNull().alias("unnamed"), "id"))
    groups = narrow.groupBy("hash").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size")).join(texts, "hash")
    return narrow.join(groups, "hash").select(
        F.col("id").alias(key), F.col("best.id").alias("keep_id"), "group_size", F.col("id").eqNullSafe(F.col("best.id")).alias("kept"), "text_sha256"
    )


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts of every document."""
    return group_equal_texts(read(spark, root, "documents"))
