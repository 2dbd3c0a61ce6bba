"""Connected components of a graph given as links between long ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.frames import stored


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """node, root for every node that has a link (a, b) to another; root is the smallest node of its component.

    Alternates two steps until nothing changes: each node's larger neighbours are linked to its smallest
    neighbour, then its smaller ones and itself. The number of links never grows, and every chain shrinks to a star.
    """
    pairs = links.select(F.least("a", "b").alias("root"), F.greatest("a", "b").alias("node")).filter("root < node")
    pairs, before = stored(spark, pairs.distinct(), "links"), None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("root", "node").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select("node", "root")
        before = state
        pairs = stored(spark, _link_smaller(_link_larger(pairs)), "links")


def _link_larger(pairs: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    least = pairs.groupBy("node").agg(F.min("root").alias("least")).withColumnRenamed("node", "centre")
    # a node that has no smaller neighbour is itself the smallest
    return pairs.join(least, F.col("root") == F.col("centre"), "left").select(
        "node", F.coalesce("least", "root").alias("root")
    ).distinct()


def _link_smaller(pairs: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    least = pairs.groupBy("node").agg(F.min("root").alias("least"))
    others = pairs.join(least, "node").filter("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return least.select("node", F.col("least").alias("root")).union(others).distinct()
