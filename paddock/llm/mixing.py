"""Mixing of document sources to target weights, dealt out evenly over output shards.

Each source's documents fall into blocks by a hash. What a source gives is a number of whole
blocks, some of them several times over, and part of one last block. A splitting tree deals these
quotas out: the blocks of all sources together are halved between two halves of the shards by a
multivariate hypergeometric draw, and so on down to single shards. The draws are seeded by their place in the
tree, so every task can walk its own branch and reruns agree. A shard takes the next unused blocks
of each source's permuted order and shuffles their documents locally.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.frames import WORD, stored

#: Words in a block, about.
BLOCK_WORDS = 200_000
#: Blocks in an output shard.
SHARD_BLOCKS = 16
#: How often a source may be repeated at most.
MOST_TURNS = 3
#: Blocks of a source that one task adds up at a time.
_STRETCH = 4096
#: Source tables of up to so many rows are sent to every task; longer ones are joined by a shuffle.
_SENT_ROWS = 10_000


def n_words(text: Column) -> Column:
    """Number of words of a text as a long; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: Sequence[int], weights: Sequence[float], most_turns: float = MOST_TURNS) -> list[float]:
    """Share out the sum of sizes by weight; no target above `most_turns` times its size.

    What a source can't take goes to the others by weight until none is above its limit.
    """
    left, free = float(sum(sizes)), set(range(len(sizes)))
    targets = [0.0] * len(sizes)
    while free:
        by_weight = sum(weights[i] for i in free)
        full = {i for i in free if left * weights[i] > by_weight * most_turns * sizes[i]}
        for i in full or free:
            targets[i] = float(most_turns * sizes[i]) if full else left * weights[i] / by_weight
        left -= sum(targets[i] for i in full)
        free = free - full if full else set()
    return targets


def shard_quotas(quotas: np.ndarray, n_shards: int, wanted: range, seed: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split block quotas (one per source) over shards: shard, its first block and its number of blocks by source.

    Only the branches that lead to the wanted shards are walked.
    """
    branches = [(0, n_shards, np.zeros(len(quotas), np.int64), np.asarray(quotas, np.int64))]
    while branches:
        lo, hi, first, own = branches.pop()
        if hi <= wanted.start or lo >= wanted.stop:
            continue
        if hi - lo == 1:
            yield lo, first, own
            continue
        middle = (lo + hi) // 2
        total = int(own.sum())
        # the same numbers of blocks as if all were dealt out one by one to the shards in turn
        taken = total * (middle - lo) // (hi - lo)
        draw = np.random.default_rng([seed, lo, hi]).multivariate_hypergeometric(own, taken, method="marginals")
        branches += [(middle, hi, first + draw, own - draw), (lo, middle, first, draw)]


def _fill(sizes: np.ndarray, wanted: float, tries: int = 32) -> np.ndarray:
    """Pick documents whose sizes come to about `wanted`: in random order each that fits, the nearest of some tries."""
    best, nearest = np.zeros(len(sizes), bool), wanted
    for k in range(tries):
        picked, left = [], wanted
        for i in np.random.default_rng(k).permutation(len(sizes)).tolist():
            if sizes[i] <= left or sizes[i] - left < left:
                picked.append(i)
                left -= sizes[i]
            if left <= 0:
                break
        if abs(left) < nearest:
            best, nearest = np.isin(np.arange(len(sizes)), picked), abs(left)
        if nearest <= 0.001 * wanted:
            break
    return best


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    size: str | None = None,
    keep_unused: bool = False,
    seed: int = 7,
) -> DataFrame:
    """Draw a mix of all documents (doc_id, source, text and any others) with as many words as they have.

    Sources in the order of their code points, the missing one last, take the weights in turn, repeating.
    size: the column that holds a document's size; by default its words are counted. Returns the documents'
    columns, a row for each time a document is taken, with size, source_size, target (of its source) and
    shard, in random order inside a shard. keep_unused: documents that aren't taken have a row too, without
    a shard. Columns of these names in the input give way. Rows that are equal in doc_id and size are taken
    or left together. Only one row per source passes through the driver. No documents give no rows.
    """
    docs = docs.withColumn("size", F.col(size).cast("long") if size else n_words(F.col("text")))
    place = F.xxhash64("doc_id", "size", F.lit(seed))
    narrow = docs.select("source", "size", place.alias("place"))
    narrow = narrow if size else stored(spark, narrow, "document-sizes")
    sources = narrow.groupBy("source").agg(F.sum("size").alias("source_size")).toPandas()
    sources = sources.sort_values("source", key=lambda s: s.map(lambda x: (x is None, (x or "").encode())), ignore_index=True)
    sizes = [int(x) for x in sources["source_size"]]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))])
    sources["number"] = np.arange(len(sources))
    sources["target"] = np.array(targets, float)
    sources["blocks"] = np.array([max(1, -(-x // BLOCK_WORDS)) for x in sizes], np.int64)
    sources["turns"] = np.array([int(t // s) if s else 0 for t, s in zip(targets, sizes, strict=True)], np.int64)
    sources["over"] = np.array([t - s * k for t, s, k in zip(targets, sizes, sources["turns"], strict=True)], float)

    def with_source(table: DataFrame, known: pd.DataFrame, schema: str) -> DataFrame:
        known = spark.createDataFrame(known.astype(object).values.tolist(), "of_source string, " + schema)
        known = F.broadcast(known) if len(sources) <= _SENT_ROWS else known
        return table.join(known, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")

    # The block in which each source's last, partial turn ends, and what is to be taken of it.
    columns = ["source", "number", "blocks", "over"]
    blocked = with_source(narrow, sources[columns], "number long, blocks long, over double").withColumn(
        "block", F.pmod("place", "blocks")
    )
    by_block = blocked.groupBy("number", "over", "block").agg(F.sum("size").alias("n")).withColumn("stretch", F.floor(F.col("block") / _STRETCH))
    earlier = Window.partitionBy("number").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = by_block.groupBy("number", "stretch").agg(F.sum("n").alias("n")).select(
        "number", "stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    inside = Window.partitionBy("number", "stretch").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        by_block.join(stretches, ["number", "stretch"])
        .withColumn("before", F.col("before") + F.coalesce(F.sum("n").over(inside), F.lit(0)))
        .filter("before <= over and over < before + n")
        .select("number", F.col("block").alias("last"), (F.col("over") - F.col("before")).alias("wanted"))
    )

    def pick(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("place", ignore_index=True)
        each = group.groupby("place", as_index=False).agg({"size": "sum"})
        picked = each["place"][_fill(each["size"].to_numpy(), group["wanted"][0])]
        return pd.DataFrame({"number": group["number"][:1], "last": group["last"][:1], "picked": [picked.to_numpy()]})

    ends = (
        blocked.filter("size > 0").join(F.broadcast(last) if len(sources) <= _SENT_ROWS else last, "number")
        .filter("block = last").select("number", "last", "wanted", "place", "size")
        .groupBy("number").applyInPandas(pick, "number long, last long, picked array<long>").toPandas()
    )
    sources = sources.merge(ends, on="number", how="left")
    sources["last"] = sources["last"].fillna(0).astype("int64")
    sources["picked"] = [list(map(int, x)) if isinstance(x, np.ndarray | list) else [] for x in sources["picked"]]

    quotas = (sources["turns"] * sources["blocks"] + sources["last"] + sources["picked"].map(bool)).to_numpy(np.int64)
    n_shards = max(1, -(-int(quotas.sum()) // SHARD_BLOCKS))

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lo in frame["id"]:
                for shard, first, count in shard_quotas(quotas, n_shards, range(lo, min(lo + 64, n_shards)), seed):
                    number = np.repeat(np.arange(len(count)), count)
                    turn = np.arange(len(number)) + np.repeat(first - (np.cumsum(count) - count), count)
                    yield pd.DataFrame({"number": number, "turn": turn, "shard": shard})

    dealt = spark.range(0, n_shards, 64).mapInPandas(deal, "number long, turn long, shard long")

    columns = ["source", "number", "source_size", "target", "blocks", "turns", "last", "picked"]
    schema = "number long, source_size long, target double, blocks long, turns long, last long, picked array<long>"
    inner = F.struct(*[F.col(c) for c in docs.columns if c not in ("source_size", "target", "shard")]).alias("doc")
    known = with_source(docs.select(inner, "source", place.alias("place")), sources[columns], schema)
    block = F.pmod("place", "blocks")
    more = (block < F.col("last")) | ((block == F.col("last")) & F.array_contains("picked", F.col("place")))
    turns = F.col("turns") + F.when(more, 1).otherwise(0)
    each_turn = F.transform(F.sequence(F.lit(1), turns), lambda k: (k - 1) * F.col("blocks") + block)
    taken = known.select(
        "doc", "source_size", "target", "number", "place",
        F.explode_outer(F.when(turns > 0, each_turn)).alias("turn"),
    ).join(dealt, ["number", "turn"], "left" if keep_unused else "inner")
    return (
        taken.repartition("shard").sortWithinPartitions("shard", F.xxhash64("place", "turn"))
        if not keep_unused else taken
    ).select("doc.*", "source_size", "target", "shard")
