"""Make a training corpus from raw documents: clean, deduplicated, decontaminated and encoded.

Every stage takes the documents that the one before it kept and returns those that it keeps, with
the columns of ``documents``; the last one returns their tokens. A stage's result is written before
the next one reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import bpe, decontamination, near_dedup, toxicity
from ledgerflow.llm.text import read
from ledgerflow.session import work_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity classifier rejects; it learns from labelled ones.

    Null and empty texts stay. Repeated rows are judged alike, and no column is changed.
    """
    model = toxicity.train(docs, read(spark, sf_dir, "labels").where(~toxicity.held_out()))
    return docs.where(toxicity.score_of(docs["text"], model, spark) < 0.5)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its five-word runs.

    Null and empty texts, and texts without words, all stay. No column is changed.
    """
    taken = {c.lower() for c in docs.columns}
    free = tuple(next(n for i in range(len(taken) + 1) if (n := f"{name}_{i}") not in taken) for name in ("size", "group", "stays"))
    return near_dedup.group_copies(docs, added=free).where(F.col(free[2])).select([f"`{c}`" for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item.

    Whether a text holds one depends on the two texts alone, so both sides are matched by digests; that
    also covers documents and items without an id. Null and empty texts stay, and no column is changed.
    """
    digest = lambda table: F.md5(F.coalesce(table["text"].cast("string"), F.lit("")))
    items = read(spark, sf_dir, "benchmark")
    items = items.select(digest(items).alias("item"), "text")
    found = decontamination.find_items(docs.select(digest(docs).alias("found"), "text"), items, key="found", item_key="item").select("found").distinct()
    return docs.join(found, digest(docs) == found["found"], "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and its length in tokens; only texts that decode unchanged pass.

    Texts that the vocabulary cannot give back would teach a model broken characters. Byte-level
    vocabularies give back every valid text.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    done = bpe.encode(docs.select("doc_id", "lang", "source", "text"), bpe.vocabulary(path))
    whole = F.col("decoded_text") == F.coalesce("text", F.lit(""))
    return done.where(whole).select("doc_id", "lang", "source", F.expr("cast(octet_length(token_ids) div 4 as bigint)").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", keep_one_copy),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the encoded corpus."""
    folder = work_folder(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
