"""Near-duplicate groups by SimHash fingerprints and multi-index hashing.

Two 64-bit fingerprints that differ in at most d bits differ in at most d // s bits in one of s
segments. Each distinct fingerprint is stored once per segment; a search enumerates the values
within that distance of its own segment, fetches what is stored there and verifies all 64 bits.
Equal texts share a fingerprint, so groups of copies, however large, take part as one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.components import components
from paddock.llm.frames import stored

#: The seed of Spark's own xxhash64 function.
SEED = 42


def fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """The 64-bit SimHash of each text's word shingles, repeats included; 0 for a text without words.

    Letters A-Z count as lower case and words are runs without ASCII blanks. A text with fewer words has one shingle.
    """
    raw = [x.encode("utf-8", "replace") for x in pc.ascii_lower(pc.fill_null(texts, "")).to_pylist()]
    result = np.zeros(len(raw), np.uint64)
    counts, hashes = [], []
    for text in raw:
        own = text.split()
        n = max(len(own) - shingle + 1, min(len(own), 1))
        line = b" ".join(own)
        ends = np.cumsum([len(w) + 1 for w in own]).tolist() if n > 1 else [len(line) + 1]
        starts = [0, *ends]
        last = ends[shingle - 1 :] if n > 1 else ends
        hashes += [xxhash.xxh64_intdigest(line[a : b - 1], SEED) for a, b in zip(starts, last, strict=False)] if n else []
        counts.append(n)
    some = np.flatnonzero(counts)
    if len(some):
        number = np.array(counts)[some]
        first, values = np.cumsum(number) - number, np.array(hashes, np.uint64)
        for bit in range(64):
            ones = np.add.reduceat((values >> np.uint64(bit)).astype(np.uint8) & 1, first, dtype=np.int64)
            result[some] |= (2 * ones > number).astype(np.uint64) << np.uint64(bit)
    return result


def with_fingerprint(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and fingerprint (its 64 bits as a long) of every document (doc_id, text)."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                found = pa.array(fingerprints(part.column(1), shingle).view(np.int64))
                yield pa.RecordBatch.from_arrays([part.column(0), found], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(hashed, "doc_id long, fingerprint long")


def near_pairs(prints: DataFrame, distance: int, segments: int = 2) -> DataFrame:
    """Pairs a, b of distinct fingerprints (column fingerprint, without repeats) at most `distance` bits apart."""
    width = 64 // segments
    ball = [sum(1 << bit for bit in bits) for r in range(distance // segments + 1) for bits in combinations(range(width), r)]
    parts = F.array(*[
        F.struct(F.lit(k).alias("segment"), F.shiftrightunsigned("fingerprint", k * width).bitwiseAND((1 << width) - 1).alias("value"))
        for k in range(segments)
    ])
    table = prints.select(F.col("fingerprint").alias("b"), F.inline(parts))
    probes = prints.select(F.col("fingerprint").alias("a"), F.inline(parts)).select(
        "a", "segment", F.explode(F.transform(F.array(*map(F.lit, ball)), lambda flip: F.col("value").bitwiseXOR(flip))).alias("value")
    )
    found = probes.join(table, ["segment", "value"])
    return found.filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).select("a", "b")


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Group all documents (doc_id, text; other columns are ignored) whose fingerprints link up.

    Fingerprints link at `distance` or fewer differing bits, and groups are closed under links. Returns doc_id,
    fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id of the group. Texts without words,
    missing ones included, have fingerprint 0 and group like any other. A row without a doc_id joins its group
    but never names it, unless no row of the group has one. No documents give no rows.
    """
    prints = stored(spark, with_fingerprint(docs, shingle), "fingerprints")
    distinct = stored(spark, prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    roots = components(spark, near_pairs(distinct.select("fingerprint"), distance))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    # Written first, so that a fingerprint with very many copies can be split in the last join.
    named = stored(spark, rooted.join(groups, "root").select("fingerprint", "component_id"), "fingerprint-groups")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
