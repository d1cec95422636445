"""Ordered computations that stay parallel when one key holds a large share of the rows.

A running total or "last value so far" per key is normally a window partitioned by the key,
which puts every row of a hot key into one task. Here the ordering is cut into contiguous
*chunks* (a range partition of the order), the window runs per (key, chunk), and each chunk
gets the carry of all earlier chunks of its key from a small per-(key, chunk) summary. No
window partition holds more than one chunk of one key.

Consecutive numbering uses the same chunks: row_number within a chunk plus the count of all
earlier chunks, from a table with one row per chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import checkpoint_root

CHUNK = "_chunk"
#: Rows of one key that a single task puts in order; keys with more are cut into chunks.
WHOLE_ROWS = 200_000


def add_chunks(df: DataFrame, order_cols: list[str], chunk_col: str = CHUNK) -> DataFrame:
    """Tag each row with a contiguous range of the order and pin the tagging with a checkpoint.

    There are as many chunks as ``spark.sql.shuffle.partitions``, which is sized to the data, so
    a per-chunk table stays small however many rows there are. The range bounds are sampled by Spark; the checkpoint makes the assignment stable for
    every later use (a recomputation could sample differently).
    """
    checkpoint_root(df.sparkSession)
    chunks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = df.repartitionByRange(chunks, *order_cols).withColumn(chunk_col, F.spark_partition_id())
    return tagged.checkpoint(eager=True)


def chunk_large_keys(df: DataFrame, key: str, whole_rows: int = WHOLE_ROWS,
                     chunk_col: str = CHUNK) -> tuple[DataFrame, str | None]:
    """Keep the chunks of keys with more than ``whole_rows`` rows; other keys become one chunk.

    Returns the rows and the chunk column for :func:`running_sum_before`, None if no key is that
    large. There is at most one large key per ``whole_rows`` rows, so broadcasting them is bounded.
    """
    large = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > whole_rows)
    large = large.checkpoint(eager=True)
    if large.isEmpty():
        return df, None
    chunk = F.when(F.col("_rows").isNotNull(), F.col(chunk_col)).otherwise(-1)
    return df.join(F.broadcast(large), key, "left").withColumn(chunk_col, chunk).drop("_rows"), chunk_col


def running_sum_before(df: DataFrame, keys: list[str], order_cols: list[str],
                       values: dict[str, Column], chunk_col: str | None = CHUNK) -> DataFrame:
    """Add, per key, the sum of each value over rows strictly earlier in the order.

    ``values`` maps output column -> per-row value column. Rows must be unique in
    (keys, order_cols). Without ``chunk_col`` one task orders all rows of a key.
    """
    if chunk_col is None:
        before = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns({
            name: F.coalesce(F.sum(value).over(before), F.lit(0)) for name, value in values.items()
        })
    staged = df
    for name, value in values.items():
        staged = staged.withColumn(f"_v_{name}", value)
    within = Window.partitionBy(*keys, chunk_col).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    for name in values:
        staged = staged.withColumn(
            f"_in_{name}", F.coalesce(F.sum(f"_v_{name}").over(within), F.lit(0))
        )
    totals = staged.groupBy(*keys, chunk_col).agg(
        *[F.sum(f"_v_{name}").alias(f"_t_{name}") for name in values]
    )
    earlier = Window.partitionBy(*keys).orderBy(chunk_col).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *keys, chunk_col,
        *[F.coalesce(F.sum(f"_t_{name}").over(earlier), F.lit(0)).alias(f"_c_{name}") for name in values],
    )
    out = staged.join(carry, [*keys, chunk_col], "left")
    for name in values:
        out = out.withColumn(name, F.col(f"_in_{name}") + F.coalesce(F.col(f"_c_{name}"), F.lit(0)))
    drop = [f"_{p}_{name}" for name in values for p in ("v", "in", "c")]
    return out.drop(*drop)


def last_before(df: DataFrame, keys: list[str], order_col: str, values: dict[str, Column],
                chunk_col: str = CHUNK) -> DataFrame:
    """Add, per key, the last non-null value of each column among strictly earlier rows.

    ``values`` maps output column -> per-row value (null where the row sets nothing).
    """
    staged = df
    for name, value in values.items():
        staged = staged.withColumn(f"_v_{name}", value)
    within = Window.partitionBy(*keys, chunk_col).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    for name in values:
        staged = staged.withColumn(f"_in_{name}", F.last(f"_v_{name}", ignorenulls=True).over(within))
    summary = staged.groupBy(*keys, chunk_col).agg(
        *[
            F.max_by(f"_v_{name}", F.when(F.col(f"_v_{name}").isNotNull(), F.col(order_col))).alias(
                f"_t_{name}"
            )
            for name in values
        ]
    )
    earlier = Window.partitionBy(*keys).orderBy(chunk_col).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys, chunk_col,
        *[F.last(f"_t_{name}", ignorenulls=True).over(earlier).alias(f"_c_{name}") for name in values],
    )
    out = staged.join(carry, [*keys, chunk_col], "left")
    for name in values:
        out = out.withColumn(name, F.coalesce(F.col(f"_in_{name}"), F.col(f"_c_{name}")))
    drop = [f"_{p}_{name}" for name in values for p in ("v", "in", "c")]
    return out.drop(*drop)


def number_in_order(df: DataFrame, order_cols: list[str], start: Column | int = 0,
                    out_col: str = "n", chunk_col: str = CHUNK) -> DataFrame:
    """Consecutive numbers start+1, start+2, ... in the given order, with no gaps.

    ``df`` must already carry ``chunk_col`` from :func:`add_chunks` on the same order. The
    per-chunk counts table has one row per chunk, so broadcasting it is bounded by design.
    """
    counts = df.groupBy(chunk_col).agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        chunk_col,
        F.coalesce(
            F.sum("_cnt").over(Window.orderBy(chunk_col).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    within = Window.partitionBy(chunk_col).orderBy(*order_cols)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        df.withColumn("_rn", F.row_number().over(within))
        .join(F.broadcast(offsets), chunk_col, "left")
        .withColumn(out_col, (start_col + F.col("_off") + F.col("_rn")).cast("bigint"))
        .drop("_rn", "_off")
    )
