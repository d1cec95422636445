"""Connected components of a link table, by rounds of joins and minimum aggregates."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def drop_old_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished rounds.

    It does so once the driver's garbage is collected, which a driver with little to do may put off
    until the disks of the executors are full.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def _star(links: DataFrame, both_ways: bool) -> DataFrame:
    """Hang each node's neighbours on its smallest one: the larger neighbours, or the smaller."""
    if both_ways:
        links = links.union(links.select("b", "a"))
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    if both_ways:
        least = least.withColumn("least", F.least("a", "least"))
        hung = links.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        hung = moved.union(least.select("a", F.col("least").alias("b")))
    return hung.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node that is not its component's smallest.

    ``links`` has integer columns ``a`` and ``b`` in any order. Each round hangs larger
    neighbours and then smaller ones on the smallest known, until every component is a star.
    The number of rounds grows with the logarithm of the longest chain. A node's links are only
    ever joined to one aggregated row, so a node with very many can be split over tasks.
    """
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    while True:
        stars = _star(_star(stars, True), False).checkpoint()
        # Done once every node hangs on one root that hangs on nothing.
        ends = stars.select(F.col("a").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds"))
        ends = ends.union(stars.select("b", F.lit(0), F.lit(1)))
        split = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
        if split.where("hangs > 1 or hangs = 1 and holds = 1").isEmpty():
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
