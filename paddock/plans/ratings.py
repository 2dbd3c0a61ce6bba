"""Driver ratings from finishing orders.

`driver_beat_rank` is PageRank over the "finished directly behind" graph,
computed as iterated DataFrame joins: the rank vector and the edge list stay
distributed, and only two sums per convergence check reach the driver.

It uses the linear-system form of PageRank: with P the row-normalised edge
weights (rows of drivers with no out-edges left at zero), iterate
x <- d * P^T x + (1 - d) / n. The iteration converges at rate d, and x / sum(x)
is exactly the PageRank vector in which drivers without out-edges spread their
score evenly over all drivers, so no per-iteration global sum is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.frames import one_per_key


def beaten_by(results: DataFrame) -> DataFrame:
    """Weighted edges src -> dst: src finished directly behind dst, summed over
    races. An equi-join on (race, position - 1), so each race only pairs
    neighbouring positions (shared cars give a handful of rows per position)."""
    placed = one_per_key(results.where(F.col("position").isNotNull()), "result_id").select(
        "race_id", "driver_id", "position"
    )
    behind = placed.select("race_id", F.col("driver_id").alias("src"), (F.col("position") - 1).alias("ahead"))
    ahead = placed.select("race_id", F.col("driver_id").alias("dst"), F.col("position").alias("ahead"))
    return behind.join(ahead, ["race_id", "ahead"]).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def _step(x: DataFrame, edges: DataFrame, zeros: DataFrame, damping: float, n: int) -> DataFrame:
    """One iteration: every node's inflow d * sum(p * x) plus (1 - d) / n.
    Nodes without in-edges come from the zero rows of the union, so the step
    is one aggregation instead of an aggregation and an outer join."""
    ranks = x.withColumnRenamed("node", "src")
    flow = edges.join(ranks, "src").select(
        F.col("dst").alias("node"), (F.col("p") * F.col("x")).alias("part")
    )
    return flow.unionByName(zeros).groupBy("node").agg(
        (F.lit((1 - damping) / n) + damping * F.sum("part")).alias("x")
    )


def driver_beat_rank(results: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
                     iterations_per_check: int = 10) -> DataFrame:
    """PageRank score per driver with a classified result (scores sum to 1),
    iterated until the total absolute change of the normalised vector between
    two successive iterations is below `tolerance`.

    Iterations run in blocks; each block ends with a reliable checkpoint that
    cuts the lineage, so a lost executor costs at most one block. Without classified
    results there are no rows."""
    placed = one_per_key(results.where(F.col("position").isNotNull()), "result_id")
    nodes = placed.select(F.col("driver_id").alias("node")).distinct().checkpoint()
    n = nodes.count()
    if not n:
        return nodes.select(F.col("node").alias("driver_id"), F.lit(0.0).alias("score"))
    weights = beaten_by(results)
    out = weights.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    edges = weights.join(out, "src").select(
        "src", "dst", (F.col("weight") / F.col("out_weight")).alias("p")
    ).checkpoint()
    zeros = nodes.select("node", F.lit(0.0).alias("part"))
    x = nodes.select("node", F.lit(1.0 / n).alias("x")).checkpoint()
    while True:
        for _ in range(iterations_per_check - 1):
            x = _step(x, edges, zeros, damping, n)
        prev = x.checkpoint()
        x = _step(prev, edges, zeros, damping, n).checkpoint()
        pair = x.join(prev.withColumnRenamed("x", "x_prev"), "node")
        sums = pair.agg(F.sum("x").alias("s"), F.sum("x_prev").alias("s_prev")).first()
        change = pair.agg(
            F.sum(F.abs(F.col("x") / sums["s"] - F.col("x_prev") / sums["s_prev"]))
        ).first()[0]
        if change < tolerance:  # always reached, as changes shrink by the damping each time
            break
    return x.select(F.col("node").alias("driver_id"), (F.col("x") / F.lit(sums["s"])).alias("score"))
