import hashlib
import os
import re
from collections import defaultdict

from pyspark.sql import functions as F

from ledgerflow.llm.exact_dedup import document_duplicates, group_equal_texts


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    out = []
    for bare, members in groups.items():
        keep = min(members, key=lambda m: m[:3])[3]
        out += [(m[3], keep, len(members), m[3] == keep, hashlib.sha256(bare.encode()).hexdigest()) for m in members]
    return sorted(out, key=repr)


# Made up for the tests: equal texts with other white space, odd characters, ties and repeated rows.
ROWS = [
    (5, "one two"), (3, "onetwo"), (4, "one  two"), (9, "one\ttwo\n"), (9, "one\ttwo\n"), (7, "One two"),
    (1, None), (2, ""), (6, " \r\n"), (8, "é t a"), (10, "ét a"), (None, "one two three"), (11, "x" * 300_000), (12, "x" * 150_000 + " " + "x" * 150_000), (None, "onetwothree"),
]


def test_groups_match_brute_force(spark):
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string").withColumn("hash", F.lit(1)).withColumn("n", F.lit("n"))
    assert sorted(map(tuple, group_equal_texts(docs).collect()), key=repr) == brute_force(ROWS)


def test_texts_that_share_a_hash_stay_apart(spark):
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string")
    weak = group_equal_texts(docs, content_hash=lambda c: F.substring(F.md5(c), 1, 1))
    assert sorted(map(tuple, weak.collect()), key=repr) == brute_force(ROWS)


def test_empty_table(spark):
    assert group_equal_texts(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_given_documents(spark, data_root):
    for folder in ("sf0.001", "odd"):
        root = os.path.join(data_root, folder)
        rows = spark.read.parquet(os.path.join(root, "documents.parquet")).select("doc_id", "text").collect()
        assert sorted(map(tuple, document_duplicates(spark, root).collect()), key=repr) == brute_force(rows)
