"""Removal of long passages that documents repeat, exact to the byte.

Equal passages of WINDOW bytes hold the same anchor in the same place: the first stretch of ANCHOR bytes in
them with the smallest hash. So a text is cut into pieces, each the windows in a row that share one anchor,
and only pieces with equal anchors can repeat each other. Most anchors occur once. Of equal pieces the earliest
stands for all; where different pieces share an anchor, a suffix array over them finds the windows that
occur earlier.

Documents are in order of doc_id, missing ids first; different texts under one id are in order of a hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from paddock.llm.frames import stored
from paddock.llm.suffix_array import suffix_array

WINDOW = 100
#: Anchors that find texts to compare, and longer ones that tell these texts apart.
ANCHOR, LONG_ANCHOR = 48, 88
#: Bytes of text that are cut into pieces at a time; longer texts are cut in turn.
TEXT_BYTES = 1_000_000
#: Symbols in one suffix array, about 250 bytes each, but for a single anchor with more.
SYMBOLS = 200_000
#: Different pieces of one anchor that one task may hold; the windows of further ones are grouped by Spark.
VARIANTS = 3_000

#: Stands for a missing doc_id, so that ids sort and join.
NO_ID = -(2**63)

_PLACE = [("id", pa.int64()), ("version", pa.int32()), ("start", pa.int64()), ("n", pa.int32())]
#: How numbers are packed.
_KINDS = {"id": np.int64, "version": np.int32, "start": np.int64, "n": np.int32, "anchor": np.uint64, "piece": np.uint64}
_PACKED = pa.schema([("bucket", pa.int32()), ("is_copy", pa.bool_()), *[(x, pa.binary()) for x in _KINDS]])
_FOUND = pa.schema([*_PLACE, ("anchor", pa.int64()), ("variants", pa.int32())])
_PIECES = pa.schema([*_PLACE, ("anchor", pa.int64()), ("piece", pa.binary())])


_RANDOM = np.random.default_rng(1)
#: A random number for each byte, and odd ones for the doublings of a hash's length.
_OF_BYTE = _RANDOM.integers(0, 2**64, 256, np.uint64)
_OF_LEVEL = _RANDOM.integers(0, 2**63, 9, np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(h: np.ndarray, follows: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) + follows
    return h ^ (h >> np.uint64(29))


def _hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the `size` bytes from each place on: random numbers for the bytes, each times one for its place, added up."""
    h, n, level = _OF_BYTE[data], 1, 0
    while n < size:
        step = min(n, size - n)
        longer = h[:-step] * _OF_LEVEL[level]
        longer += h[step:]
        h, n, level = longer, n + step, level + 1
    h ^= h >> np.uint64(32)
    h *= _OF_LEVEL[level]
    return h


def _pieces(data: np.ndarray, starts: np.ndarray, size: int, locate: bool = False) -> dict[str, np.ndarray]:
    """All pieces of texts in a row, for anchors of `size` bytes; starts has one more entry than texts.

    Gives each piece's text, first window in it, number of windows, anchor and a hash of the piece; with `locate` also
    `place`, where the anchor lies in `data`. No two windows of a piece are equal, since each has its anchor in another place.
    """
    h, n = _hashes(data, size), 1
    least, spread = h, WINDOW - size + 1  # anchors that could be the least of a window, and windows that can share it
    while n < spread:
        step = min(n, spread - n)
        least, n = np.minimum(least[:-step], least[step:]), n + step
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (least[:-1] == h[: len(least) - 1])  # right after an anchor another one counts
    new[starts[starts < len(least)]] = True
    first = np.flatnonzero(new)
    end = np.append(first[1:], len(least))
    text = np.searchsorted(starts, first, "right") - 1
    end = np.minimum(end, starts[text + 1] - WINDOW + 1)
    whole = end > first
    first, end, text = first[whole], end[whole], text[whole]
    last = end - 1 + WINDOW - size  # of the hashes that lie in the piece; these four cover it
    piece = _mixed(h[first], (end - first).astype(np.uint64))
    for at in (np.minimum(first + size, last), np.minimum(first + 2 * size, last), last):
        piece = _mixed(piece, h[at])
    found = {"text": text, "start": first - starts[text], "n": end - first, "anchor": least[first], "piece": piece}
    if locate:
        found["place"] = end - 1
        while (other := h[found["place"]] != found["anchor"]).any():
            found["place"] = found["place"] + other
    return found


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Bytes of texts in a row, where each starts, and its id, version and place in its document; long texts come in parts."""
    parts, size = [], 0
    for batch in batches:
        for id_, version, text in zip(*(batch.column(x) for x in ("id", "version", "text")), strict=True):
            text = text.as_buffer()
            for at in range(0, max(len(text) - WINDOW + 1, 0), TEXT_BYTES):
                part = np.frombuffer(text, np.uint8)[at : at + TEXT_BYTES + WINDOW - 1]
                parts.append((part, id_.as_py(), version.as_py(), at))
                size += len(part)
                if size >= TEXT_BYTES:
                    yield _joined(parts)
                    parts, size = [], 0
    if parts:
        yield _joined(parts)


def _joined(parts: list[tuple]) -> tuple[np.ndarray, ...]:
    texts, ids, versions, at = zip(*parts, strict=True)
    starts = np.cumsum([0, *map(len, texts)], dtype=np.int64)
    return np.concatenate(texts), starts, np.array(ids, np.int64), np.array(versions, np.int32), np.array(at, np.int64)


def _cut(buckets: int):
    """Pieces of all texts, packed by a bucket of their anchors; of equal pieces in one lot only the earliest is sent on as such."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, starts, ids, versions, at in _texts(batches):
            table = _pieces(data, starts, ANCHOR)
            text = table["text"]
            table |= {"id": ids[text], "version": versions[text], "start": table["start"] + at[text]}
            copies = _later_copies(table)
            rows = list(_packed(_runs({k: v[copies] for k, v in table.items()}), True, buckets))
            rows += _packed({k: v[~copies] for k, v in table.items()}, False, buckets)
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _PACKED)

    return cut


def _packed(table: dict[str, np.ndarray], are_copies: bool, buckets: int) -> Iterator[dict]:
    bucket = ((table["anchor"] >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    table = {k: table[k][order].astype(kind) for k, kind in _KINDS.items()}
    ends = np.cumsum(np.bincount(bucket, minlength=1))
    for b in np.unique(bucket):
        hi = ends[b]
        lo = ends[b - 1] if b else 0
        yield {"bucket": int(b), "is_copy": are_copies, **{k: v[lo:hi].tobytes() for k, v in table.items()}}


def _unpacked(table: pa.Table) -> dict[str, np.ndarray]:
    return {k: np.frombuffer(b"".join(table.column(k).to_pylist()), kind) for k, kind in _KINDS.items()}


def _later_copies(table: dict[str, np.ndarray]) -> np.ndarray:
    """Which pieces occur earlier as well; the same place in equal rows is no copy."""
    both = _mixed(table["anchor"], table["piece"])
    order = np.argsort(both)
    same = both[order][1:] == both[order][:-1]
    several = order[np.append(same, False) | np.append(False, same)]
    order = several[np.lexsort([table[x][several] for x in ("start", "version", "id")] + [both[several]])]
    new = np.diff(both[order], prepend=~both[order[:1]]) != 0
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    found = np.zeros(len(both), bool)
    found[order] = np.any([table[k][order] != table[k][first] for k in ("id", "version", "start")], axis=0)
    return found


def _shared(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where anchors stand that occur several times, and how often they do."""
    _, number, times = np.unique(anchors, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(times[number] > 1)
    return shared, times[number[shared]]


def _runs(table: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Join pieces that follow each other in a document."""
    if not len(table["n"]):
        return table
    new = np.ones(len(table["n"]), bool)
    new[1:] = table["start"][1:] != table["start"][:-1] + table["n"][:-1]
    for k in ("id", "version"):
        new[1:] |= table[k][1:] != table[k][:-1]
    heads = np.flatnonzero(new)
    return {k: v[heads] for k, v in table.items()} | {"n": np.add.reduceat(table["n"], heads)}


def _compare(packed: pa.Table) -> pa.Table:
    """Of one bucket of anchors: pieces that repeat earlier ones (without anchor), and those whose texts must be compared."""
    is_copy = packed.column("is_copy").combine_chunks()
    copies = _unpacked(packed.filter(is_copy))
    table = _unpacked(packed.filter(pc.invert(is_copy)))
    later = _later_copies(table)
    single = {k: v[~later] for k, v in table.items()}
    unclear, variants = _shared(single["anchor"])
    columns = {k: np.concatenate([copies[k], table[k][later], single[k][unclear]]) for k in ("id", "version", "start", "n")}
    n_copies = len(columns["n"]) - len(unclear)
    anchor = pa.array(np.concatenate([np.zeros(n_copies, np.int64), single["anchor"][unclear].view(np.int64)]), mask=np.arange(len(columns["n"])) < n_copies)
    variants = np.concatenate([np.ones(n_copies, np.int32), variants.astype(np.int32)])
    return pa.Table.from_arrays([*[pa.array(v) for v in columns.values()], anchor, pa.array(variants)], schema=_FOUND)


def _take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of asked pieces of each document."""
    for batch in batches:
        for row in range(len(batch)):
            text = batch.column("text")[row].as_buffer()
            asked = batch.column("asked")[row].values
            start, n = (asked.field(x).to_numpy() for x in ("start", "n"))
            pieces = [text[a:b].to_pybytes() for a, b in zip(start.tolist(), (start + n + WINDOW - 1).tolist(), strict=True)]
            place = [pa.repeat(batch.column(x)[row], len(n)) for x in ("id", "version")]
            yield pa.RecordBatch.from_arrays([*place, asked.field("start"), asked.field("n"), asked.field("anchor"), pa.array(pieces, pa.binary())], schema=_PIECES)


def _resolve(pieces: pa.Table) -> pa.Table:
    """Windows that occur earlier in others of the given pieces, which hold all with their anchors.

    Longer anchors cut the pieces up once more; what still differs around one goes into a suffix array.
    """
    pieces = pieces.sort_by([(x, "ascending") for x in ("id", "version", "start")]).combine_chunks()
    places = {x: pieces.column(x).to_numpy() for x in ("id", "version", "start")}
    texts = [np.frombuffer(x, np.uint8) for x in pieces.column("piece").to_pylist()]
    starts = np.cumsum([0, *map(len, texts)])
    data = np.concatenate(texts)
    table = _pieces(data, starts, LONG_ANCHOR, locate=True)
    begin = starts[table["text"]] + table["start"]
    table |= {"id": places["id"][table["text"]], "version": places["version"][table["text"]]}
    table["start"] = table["start"] + places["start"][table["text"]]
    later = _later_copies(table)
    found = [{k: table[k][later] for k in ("id", "version", "start", "n")}]
    table = {k: v[~later] for k, v in (table | {"begin": begin}).items()}
    unclear, _ = _shared(table["anchor"])
    table = {k: v[unclear] for k, v in table.items()}
    order = np.lexsort([table[x] for x in ("start", "version", "id", "anchor")])
    # Equal rows of the table bring the same place twice.
    again = np.all([np.diff(table[x][order]) == 0 for x in ("anchor", "id", "version", "start")], axis=0)
    order = order[~np.append(np.zeros(min(len(order), 1), bool), again)]
    table = {k: v[order] for k, v in table.items()}
    for lot in _lots(table["anchor"], table["n"] + WINDOW - LONG_ANCHOR + 2):
        own = {k: v[lot] for k, v in table.items()}
        piece, first, n = _repeated(_symbols(data, own), own["n"])
        found.append({"id": own["id"][piece], "version": own["version"][piece], "start": own["start"][piece] + first, "n": n})
    schema = pa.schema(_PLACE)
    return pa.Table.from_arrays([pa.array(np.concatenate([x[f.name] for x in found]).astype(f.type.to_pandas_dtype())) for f in schema], schema=schema)


def _lots(anchors: np.ndarray, sizes: np.ndarray) -> Iterator[slice]:
    """Runs of pieces of about SYMBOLS symbols that keep pieces of one anchor together."""
    heads = np.append(np.flatnonzero(np.diff(anchors, prepend=~anchors[:1])), len(anchors))
    total = np.append(0, np.cumsum(sizes))
    lo = 0
    while lo < len(anchors):
        at = np.searchsorted(total[heads], total[lo] + SYMBOLS, "right") - 1
        hi = int(heads[max(at, np.searchsorted(heads, lo, "right"))])
        yield slice(lo, hi)
        lo = hi


def _symbols(data: np.ndarray, table: dict[str, np.ndarray]) -> list[np.ndarray]:
    """Pieces as numbers from 1 on, in which an anchor is one symbol of its own."""
    edges = [table["begin"], table["place"], table["place"] + LONG_ANCHOR, table["begin"] + table["n"] + WINDOW - 1]
    marks = np.cumsum(np.diff(table["anchor"], prepend=table["anchor"][:1]) != 0) + 257
    rows = zip(*(x.tolist() for x in (*edges, marks)), strict=True)
    return [np.concatenate([data[a:b].astype(np.int32) + 1, [mark], data[c:d].astype(np.int32) + 1]) for a, b, c, d, mark in rows]


def _repeated(texts: list[np.ndarray], n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Piece, first window and number of windows of runs that occur earlier in the given pieces, which stand in order."""
    size = WINDOW - LONG_ANCHOR + 1  # symbols in a window
    text = np.concatenate([[0], *[x for piece in texts for x in (piece, [0])]]).astype(np.int32)
    starts = np.cumsum([1, *[len(piece) + 1 for piece in texts]])[:-1]
    order = np.array(suffix_array(text))
    piece = np.searchsorted(starts, order, "right") - 1
    order = order[(piece >= 0) & (order - starts[piece] < n[piece])]  # suffixes that begin with a whole window
    windows, same = np.lib.stride_tricks.sliding_window_view(text, size), np.zeros(len(order), bool)
    for lo in range(1, len(order), 20_000):
        hi = min(lo + 20_000, len(order))
        same[lo:hi] = (windows[order[lo:hi]] == windows[order[lo - 1 : hi - 1]]).all(axis=1)
    heads = np.flatnonzero(~same)
    earliest = np.repeat(np.minimum.reduceat(order, heads), np.diff(np.append(heads, len(order))))
    later = np.sort(order[order != earliest])
    runs = np.flatnonzero(np.diff(later, prepend=-2) != 1)
    piece = np.searchsorted(starts, later[runs], "right") - 1
    return piece, later[runs] - starts[piece], np.diff(np.append(runs, len(later)))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the bytes that removed windows cover out of each text."""
    for batch in batches:
        for row in range(len(batch)):
            text = batch.column("text")[row].as_buffer()
            spans = _covered(batch.column("windows")[row].values)
            edges = [0, *spans.ravel().tolist(), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            removed = [{"start": a, "end": b} for a, b in spans.tolist()]
            yield pa.RecordBatch.from_pylist(
                [{"id": batch.column("id")[row].as_py(), "n_bytes": len(text), "removed": removed, "kept": kept}], _RESULT
            )


_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_RESULT = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("removed", pa.list_(_SPAN)), ("kept", pa.binary())])


def _covered(windows: pa.StructArray | None) -> np.ndarray:
    """Start and end of the stretches of bytes that removed windows cover; `change` is -1 for windows that stay after all."""
    if not windows:
        return np.empty((0, 2), np.int64)
    start, n, change = (windows.field(x).to_numpy() for x in ("start", "n", "change"))
    at, where = np.unique(np.concatenate([start, start + n]), return_inverse=True)
    removed = np.cumsum(np.bincount(where, np.concatenate([change, -change]))) > 0.5
    edges = np.flatnonzero(np.diff(removed, prepend=False))
    spans = at[edges].reshape(-1, 2) + [0, WINDOW - 1]
    apart = np.flatnonzero(spans[1:, 0] > spans[:-1, 1])
    return np.column_stack([spans[np.append(0, apart + 1), 0], spans[np.append(apart, len(spans) - 1), 1]]) if len(spans) else spans


def remove_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Remove every byte that a passage of WINDOW bytes covers which also starts earlier in the table.

    docs: doc_id, text (missing: empty); other columns are ignored. Returns a row for each row: doc_id,
    n_bytes of its text in UTF-8, `removed` (start and end of the stretches cut out) and `kept`, the other
    bytes. Rows equal in both columns count as one document and get the same result. Passages are judged on
    the texts as given and may overlap; they never cross documents. An empty table gives no rows.
    """
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    keyed = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.hash("text").alias("version"), text.alias("text"))
    packed = keyed.mapInArrow(_cut(buckets), from_arrow_schema(_PACKED))
    found = stored(spark, packed.groupBy("bucket").applyInArrow(_compare, from_arrow_schema(_FOUND)), "repeated-passages")

    def pieces(of: DataFrame) -> DataFrame:
        asked = of.groupBy("id", "version").agg(F.collect_list(F.struct("start", "n", "anchor")).alias("asked"))
        return keyed.join(asked, ["id", "version"]).mapInArrow(_take, from_arrow_schema(_PIECES))

    shared = found.filter("anchor is not null")
    few = pieces(shared.filter(F.col("variants") <= VARIANTS))
    resolved = few.groupBy(F.pmod(F.shiftright("anchor", 20), F.lit(buckets))).applyInArrow(_resolve, from_arrow_schema(pa.schema(_PLACE)))
    # Of an anchor with more pieces all windows go, but for the first of each text.
    many = shared.filter(F.col("variants") > VARIANTS).dropDuplicates(["id", "version", "start"])
    at = F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("at")
    windows = pieces(many).select("id", "version", "start", "piece", at)
    window = F.substring("piece", F.col("at") + 1, F.lit(WINDOW))
    first = windows.groupBy(window).agg(F.min(F.struct("id", "version", (F.col("start") + F.col("at")).alias("start"))).alias("first"))
    removed = found.filter("anchor is null").select("id", "version", "start", "n", F.lit(1).alias("change"))
    removed = removed.union(resolved.withColumn("change", F.lit(1))).union(many.select("id", "version", "start", "n", F.lit(1)))
    removed = removed.union(first.select("first.id", "first.version", "first.start", F.lit(1), F.lit(-1)))
    removed = removed.groupBy("id", "version").agg(F.collect_list(F.struct("start", "n", "change")).alias("windows"))
    result = keyed.join(removed, ["id", "version"], "left").mapInArrow(_remove, from_arrow_schema(_RESULT))
    return result.select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "n_bytes", "removed", "kept")
