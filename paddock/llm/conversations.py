"""The trie of shared beginnings of conversations, with what each node holds below it.

Training on many conversations that begin alike computes the same turns again and again; the trie shows
where they part and how many words could be computed once. Sums over subtrees go up in bands of BAND levels:
a node's own values are added to its ancestors within its band only; the tops of all bands then form a much
flatter tree that is summed in the same way, and each completed top is added to the band above it. So no node
is copied more than BAND times a level, and the levels grow with the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.frames import stored, words

BAND = 16
#: Turn numbers in one window, and conversation ids in one text to be hashed; both only bound a task's work.
TURNS, IDS = 1000, 10_000


def numbered(turns: DataFrame, *columns: Column) -> DataFrame:
    """The turns of each conversation counted from 1 as `depth`, beside the given columns, conv_id and `block`.

    Turns are in order of turn (missing first), role and text. A long conversation is counted in blocks.
    """
    block = F.coalesce(F.floor(F.col("turn") / TURNS), F.lit(-(2**62))).alias("block")
    order = F.struct("turn", F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    within = Window.partitionBy("conv_id", "block").orderBy("turn_order")
    turns = turns.filter("conv_id is not null").select("conv_id", block, order.alias("turn_order"), *columns)
    placed = turns.withColumn("depth", F.row_number().over(within)).drop("turn_order")
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = turns.groupBy("conv_id", "block").count().select("conv_id", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    return placed.join(blocks, ["conv_id", "block"]).withColumn("depth", F.col("depth") + F.col("before")).drop("before")


def _chains(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """conv_id, depth, node (a 128-bit hash of the first `depth` turns), parent and the last turn's number of words."""
    said = [F.coalesce(x, F.lit("")) for x in ("role", "text")]
    hashes = F.xxhash64(*said).alias("one"), F.xxhash64(F.lit("again"), *said).alias("two")
    rows = stored(spark, numbered(turns, *hashes, F.size(words(F.col("text"))).cast("long").alias("words")), "numbered-turns")
    rows = rows.withColumns({"one": F.xxhash64("depth", "one", "two"), "two": F.xxhash64("two", "depth", "one")})
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth")
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(*[F.bit_xor(x).alias(f"{x}_all") for x in ("one", "two")])
    blocks = blocks.select("conv_id", "block", *[F.coalesce(F.bit_xor(f"{x}_all").over(before), F.lit(0)).alias(f"{x}_before") for x in ("one", "two")])
    joined = rows.withColumns({f"{x}_here": F.bit_xor(x).over(so_far) for x in ("one", "two")}).join(blocks, ["conv_id", "block"])
    here = [F.col(f"{x}_here").bitwiseXOR(F.col(f"{x}_before")) for x in ("one", "two")]
    parent = [value.bitwiseXOR(F.col(x)) for value, x in zip(here, ("one", "two"), strict=True)]
    return joined.select("conv_id", "depth", _node(*here).alias("node"), _node(*parent).alias("parent"), "words")


def _node(one: Column, two: Column) -> Column:
    return F.struct(one.alias("one"), two.alias("two"))


def _summed(spark: SparkSession, chains: DataFrame, values: DataFrame, names: list[str]) -> DataFrame:
    """Sums of values over each node's subtree.

    chains: conv_id, depth, node, parent, with a row for each node of each conversation; values: node and `names`.
    """
    band = F.floor(F.col("depth") / BAND)
    path = F.collect_list("node").over(Window.partitionBy("conv_id", "band").orderBy("depth"))
    nodes = chains.withColumn("band", band).withColumn("path", path).groupBy("node", "parent", "depth").agg(F.min_by("path", "conv_id").alias("path"))
    nodes = stored(spark, nodes, "trie-paths")

    def upwards(given: DataFrame) -> DataFrame:
        return given.select(F.explode("path").alias("node"), *names).groupBy("node").agg(*[F.sum(x).alias(x) for x in names])

    own = stored(spark, upwards(nodes.join(values, "node")), "trie-band-sums")
    if (nodes.agg(F.max("depth")).first()[0] or 0) < BAND:
        return own
    top = F.col("depth") % BAND == 0
    # The tops as a tree of their own: above each is the top of the band that holds its parent.
    above = nodes.select(F.col("node").alias("parent"), F.col("path")[0].alias("above"), F.col("path").alias("path_above"))
    tops = nodes.filter(top & (F.col("depth") > 0)).select("node", "parent").join(above, "parent")
    tops = stored(spark, tops, "trie-band-tops")
    links = tops.select("node", "above").union(nodes.filter("depth = 0").select("node", F.lit(None)))
    upper = chains.filter(top).select("conv_id", (F.col("depth") / BAND).cast("long").alias("depth"), "node").join(links, "node")
    upper = upper.withColumnRenamed("above", "parent")
    complete = _summed(spark, upper, own.join(links.select("node"), "node", "left_semi"), names)
    below = upwards(tops.select("node", F.col("path_above").alias("path")).join(complete, "node"))
    return own.union(below.select(own.columns)).groupBy("node").agg(*[F.sum(x).alias(x) for x in names])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each node, whose parts come in a row."""
    node, digest = None, None
    for batch in batches:
        done = []
        for one, two, ids in zip(*(batch.column(x).to_pylist() for x in ("one", "two", "ids")), strict=True):
            if (one, two) == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (one, two), hashlib.sha256(ids.encode())
        yield _digests(done)
    if node:
        yield _digests([(*node, digest.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema([("one", pa.int64()), ("two", pa.int64()), ("ends_sha256", pa.string())])
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema)


def prefix_trie(spark: SparkSession, turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """A row for each distinct beginning of conversations, the empty one included.

    turns: conv_id, turn, role, text (missing: empty); other columns are ignored, and so are turns without conv_id.
    Repeated rows are turns of their own. ids: conv_id of all conversations, if some have no turns. Returns conv_id
    (smallest of the conversations that begin so), depth (turns), parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens (words that need computing only once, in the subtree) and ends_sha256 (hash of the comma-joined ids
    of the conversations that end here). Without conversations there are no rows.
    """
    chains = _chains(spark, turns)
    everyone = (turns if ids is None else ids).select("conv_id").filter("conv_id is not null").distinct()
    root = _node(F.lit(0).cast("long"), F.lit(0).cast("long"))
    roots = everyone.select("conv_id", F.lit(0).cast("long").alias("depth"), root.alias("node"), F.lit(None).alias("parent"), F.lit(0).cast("long").alias("words"))
    chains = stored(spark, roots.union(chains.select(roots.columns)), "conversation-chains")

    nodes = chains.groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"))
    nodes = stored(spark, nodes, "trie-nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children")).filter("node is not null")
    nodes = nodes.join(children, "node", "left").fillna(0, ["n_children"])
    values = nodes.select("node", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    sums = _summed(spark, chains.drop("words"), values, ["n_leaves", "saved_tokens"])

    ends = chains.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    parts = ends.groupBy("node", F.floor(F.col("conv_id") / IDS).alias("part")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    parts = parts.select("node.one", "node.two", "part", "ids").repartition("one", "two").sortWithinPartitions("one", "two", "part")
    ends = parts.mapInArrow(_hashed, "one long, two long, ends_sha256 string").select(_node(F.col("one"), F.col("two")).alias("node"), "ends_sha256")

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(sums, "node").join(ends, "node", "left").join(parents, "parent", "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
