"""Packing of tokenized documents into few training sequences of a fixed length.

Hierarchical best fit: each task packs its documents' pieces by best fit, longest first, and
closes the sequences that come out nearly full. The others move up a tree as items of their own:
tasks of the next level best-fit them together, until one task holds what is left. Of two
sequences in one task that are both at most half full, one would have gone into the other, so
a task leaves at most one such sequence. Only that one can still move into another, for which
the roomiest of its task suffice; the rest are settled, so levels shrink fast whatever the lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.frames import stored
from paddock.llm.tokens import encoder, slices

#: A sequence filled to this share is closed where it was packed.
NEARLY_FULL = 0.98
#: Underfull sequences that one task of the tree packs, and the roomiest that it hands on.
MERGED_AT_ONCE = 40_000
HANDED_ON = 200

PIECES = "doc_id long, piece int, start long, sequence_id long, offset long, filled int, ids binary"


def best_fit(lengths: np.ndarray, size: int) -> np.ndarray:
    """The bin of each item: longest first, each into the fullest bin of `size` that has room for it."""
    bins = np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set if some bin has r left
    n_bins = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            own = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, own, n_bins = size, n_bins, n_bins + 1
        bins[item] = own
        with_room[room - length].append(own)
        rooms |= 1 << (room - length)
    return bins


def placed(bins: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each item's offset in its bin, gapless from 0, and how much its bin holds."""
    order = np.argsort(bins, kind="stable")
    ends = np.cumsum(lengths[order])
    firsts = np.flatnonzero(np.diff(bins[order], prepend=-1))
    counts = np.diff(np.append(firsts, len(bins)))
    offsets = np.empty(len(bins), np.int64)
    offsets[order] = ends - lengths[order] - np.repeat((ends - lengths[order])[firsts], counts)
    return offsets, np.bincount(bins, lengths)[bins].astype(np.int64)


def _cut(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, number, start in the document and length of each piece; a document's first piece takes what is over."""
    lengths = np.diff(at)
    counts = -(-lengths // size)
    doc = np.repeat(np.arange(len(lengths)), counts)
    piece = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = lengths - (counts - 1) * size
    start = np.where(piece == 0, 0, first[doc] + (piece - 1) * size)
    return doc, piece, start, np.where(piece == 0, first[doc], size)


def pack_documents(
    spark: SparkSession, docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 2
) -> DataFrame:
    """Pack every document (doc_id, text; other columns are ignored) into sequences of at most `size` tokens.

    Returns a row per piece: doc_id, piece, start (the document's ids before it), sequence_id, offset
    (its place there, gapless from 0) and ids (little-endian unsigned 32-bit integers). A document is its
    ids and `end_id`; only documents longer than `size` are cut. A missing text is an empty one, a missing
    doc_id stays missing, and repeated rows are packed each. No documents give no rows.
    """

    def pack_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 36
        for batch in (whole.slice(lo, hi - lo) for whole in batches for lo, hi in slices(whole.column(1))):
            ids, at = encoder(tokenizer).encode(batch.column(1).to_pylist())
            ids, at = np.insert(ids, at[1:], end_id).astype("<u4").tobytes(), at + np.arange(len(at))
            doc, piece, start, lengths = _cut(at, size)
            bins = best_fit(lengths, size)
            offsets, filled = placed(bins, lengths)
            lo = 4 * (at[doc] + start)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(bins + next_id),
                    pa.array(offsets), pa.array(filled, pa.int32()),
                    pa.array([ids[a:b] for a, b in zip(lo.tolist(), (lo + 4 * lengths).tolist(), strict=True)], pa.binary()),
                ],
                names=["doc_id", "piece", "start", "sequence_id", "offset", "filled", "ids"],
            )
            next_id += int(bins.max()) + 1

    pieces = stored(spark, docs.select("doc_id", "text").mapInArrow(pack_locally, PIECES), "packed-pieces")
    is_open = F.col("filled") < int(NEARLY_FULL * size)
    moves = _merge_underfull(spark, pieces.filter(is_open & (F.col("offset") == 0)).select("sequence_id", "filled"), size)
    moved = pieces.filter(is_open).join(moves, "sequence_id", "left")
    columns = ["doc_id", "piece", "start", "sequence_id", "offset", "ids"]
    return pieces.filter(~is_open).select(columns).unionByName(
        moved.withColumns({
            "sequence_id": F.coalesce("into", "sequence_id"),
            "offset": F.col("offset") + F.coalesce("shift", F.lit(0)),
        }).select(columns)
    )


def _merge_underfull(spark: SparkSession, underfull: DataFrame, size: int) -> DataFrame:
    """Where each underfull sequence goes: sequence_id, into, shift (what to add to its offsets)."""

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items = pd.concat([pd.DataFrame({"sequence_id": [], "filled": []}, dtype="int64"), *frames], ignore_index=True)
        if items.empty:
            return
        lengths = items["filled"].to_numpy(np.int64)
        bins = best_fit(lengths, size)
        shift, filled = placed(bins, lengths)
        first = np.zeros(bins.max() + 1, np.int64)
        first[bins[shift == 0]] = items["sequence_id"].to_numpy()[shift == 0]
        roomiest = np.argsort(np.where(shift == 0, filled, size + 1), kind="stable")[: HANDED_ON + 1]
        up = np.zeros(len(items), bool)
        up[roomiest] = shift[roomiest] == 0
        yield pd.DataFrame({"sequence_id": items["sequence_id"], "into": first[bins], "shift": shift, "filled": filled, "up": up})

    moves, level = None, underfull
    while True:
        tasks = -(-level.count() // MERGED_AT_ONCE)
        merged = stored(
            spark,
            level.repartition(max(1, tasks)).mapInPandas(merge, "sequence_id long, into long, shift long, filled long, up boolean"),
            "merged-sequences",
        )
        step = merged.select("sequence_id", "into", "shift")
        if moves is None:
            moves = step
        else:  # a sequence that moved before goes on with the one it is in
            on = step.select(F.col("sequence_id").alias("into"), F.col("into").alias("then"), F.col("shift").alias("more"))
            moves = moves.join(on, "into", "left").select(
                "sequence_id", F.coalesce("then", "into").alias("into"), (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift")
            )
        if tasks <= 1:
            return moves
        level = merged.filter("up").select("sequence_id", "filled")
