"""Token ids in compact binary files, readable from any block.

A dataset is a folder of Parquet files in ascending document order. Each row is a
segment: the documents it holds, their lengths, and one payload of bit-packed blocks.
A payload starts with its number of ids; then come, for each block of 128 ids, its
minimum (uint32), bit width and number of exceptions (uint8 each) and the byte at which
its packed ids start (uint32, the block index); then the packed offsets from the minimum,
and last the exceptions: place in the block (uint8) and offset (uint32). The width is the
one that holds a given share of a block's offsets; the others are exceptions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.tokens import encoder, slices

BLOCK = 128
#: Share of a block's offsets that its bit width must hold.
PACKED_SHARE = 0.9
#: Ids in one segment, but for a longer single document.
SEGMENT_IDS = 1_000_000

SEGMENTS = "part int, start long, n_ids long, doc_ids array<long>, lengths array<long>, payload binary"


def pack(ids: np.ndarray) -> bytes:
    """Encode ids below 2**32 as a payload."""
    n_blocks = -(-len(ids) // BLOCK)
    if not n_blocks:
        return np.uint32(0).tobytes()
    rows = np.concatenate([ids, np.full(n_blocks * BLOCK - len(ids), ids[-1])]).astype(np.uint32).reshape(-1, BLOCK)
    least = rows.min(axis=1)
    offsets = rows - least[:, None]
    typical = np.partition(offsets, int(PACKED_SHARE * (BLOCK - 1)), axis=1)[:, int(PACKED_SHARE * (BLOCK - 1))]
    widths = np.frexp(typical.astype(np.float64))[1].astype(np.uint8)
    outlying = offsets >= (np.uint64(1) << widths.astype(np.uint64))[:, None]
    starts = np.cumsum(widths.astype(np.uint32) * (BLOCK // 8), dtype=np.uint32)
    packed = np.empty(int(starts[-1]), np.uint8)
    starts -= widths.astype(np.uint32) * (BLOCK // 8)
    for width in np.unique(widths[widths > 0]):
        of = np.flatnonzero(widths == width)
        bits = (offsets[of][:, :, None] >> np.arange(width, dtype=np.uint32)).astype(np.uint8) & 1
        size = int(width) * (BLOCK // 8)
        packed[starts[of][:, None] + np.arange(size)] = np.packbits(bits.reshape(len(of), -1), axis=1)
    return b"".join(
        x.tobytes()
        for x in (
            np.uint32(len(ids)), least, widths, outlying.sum(axis=1).astype(np.uint8), starts, packed,
            np.nonzero(outlying)[1].astype(np.uint8), offsets[outlying],
        )
    )


def unpack(payload: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids first to last (exclusive; None: all the rest) of a payload; only their blocks are decoded."""
    total = int(np.frombuffer(payload, np.uint32, 1)[0])
    last = total if last is None else min(last, total)
    if first >= last:
        return np.empty(0, np.uint32)
    n = -(-total // BLOCK)
    least = np.frombuffer(payload, np.uint32, n, 4)
    widths, counts = np.frombuffer(payload, np.uint8, 2 * n, 4 + 4 * n).reshape(2, n)
    starts = np.frombuffer(payload, np.uint32, n, 4 + 6 * n)
    data = np.frombuffer(payload, np.uint8, offset=4 + 10 * n)
    size = int(starts[-1]) + int(widths[-1]) * (BLOCK // 8)
    lo, hi = first // BLOCK, -(-last // BLOCK)
    offsets = np.zeros((hi - lo, BLOCK), np.uint32)
    for width in np.unique(widths[lo:hi]):
        if width:
            of = np.flatnonzero(widths[lo:hi] == width)
            packed = data[starts[lo:hi][of][:, None] + np.arange(int(width) * (BLOCK // 8))]
            bits = np.unpackbits(packed, axis=1).reshape(len(of), BLOCK, width)
            offsets[of] = bits @ (np.uint32(1) << np.arange(width, dtype=np.uint32))
    before = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    places = data[size : size + before[-1]][before[lo] : before[hi]]
    values = np.frombuffer(data[size + before[-1] :].tobytes(), np.uint32)[before[lo] : before[hi]]
    offsets[np.repeat(np.arange(hi - lo), counts[lo:hi]), places] = values
    ids = (offsets + least[lo:hi, None]).reshape(-1)
    return ids[first - lo * BLOCK : last - lo * BLOCK]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Tokenize whole texts (missing: empty), end each document with `end_id` and write the dataset.

    docs: doc_id, text; other columns are ignored. Documents without an id come first; rows that
    repeat an id are kept, in any order among themselves.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        schema = pa.schema(
            [("part", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
             ("lengths", pa.list_(pa.int64())), ("payload", pa.binary())]
        )
        for batch in (whole.slice(lo, hi - lo) for whole in batches for lo, hi in slices(whole.column(1))):
            doc_ids = batch.column(0)
            ids, at = encoder(tokenizer).encode(batch.column(1).to_pylist())
            ids, at = np.insert(ids, at[1:], end_id), at + np.arange(len(at))
            lo = 0
            while lo < len(doc_ids):
                hi = max(lo + 1, int(np.searchsorted(at, at[lo] + SEGMENT_IDS, "right")) - 1)
                own = ids[at[lo] : at[hi]]
                row = [[part], [start], [len(own)], [doc_ids[lo:hi].to_pylist()], [np.diff(at[lo : hi + 1])], [pack(own)]]
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(row, schema, strict=True)], schema=schema)
                start, lo = start + len(own), hi

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(segments, SEGMENTS).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset back: doc_id, start (ids of all documents before it) and ids.

    `ids` holds a document's ids, the end id included, as little-endian unsigned 32-bit integers.
    An empty dataset gives no rows.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                ids = unpack(row["payload"]).astype("<u4").tobytes()
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + row["start"]),
                        pa.array([ids[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary()),
                    ],
                    names=["doc_id", "start", "ids"],
                )

    segments = spark.read.schema(SEGMENTS).parquet(path)
    # One row of 12 bytes for each written part, so small enough to send to every task.
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = segments.join(F.broadcast(parts.select("part", before.alias("before"))), "part")
    return placed.select(
        "doc_ids", "lengths", "payload", (F.col("start") + F.col("before")).alias("start")
    ).mapInArrow(documents, "doc_id long, start long, ids binary")
