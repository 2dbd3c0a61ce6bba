"""Phrases whose words go together more often than chance, per language.

Each task counts the phrases of its texts in a shallow trie of word numbers. A phrase belongs to the container, a hash
table, whose prefix its word numbers begin with; a container that grows too large bursts into some with longer prefixes.
When the trie is full, its largest containers are spilled whole, as sorted runs of phrases; runs are dealt out by their
first two words and merged there.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.frames import stored

#: Words in a phrase at most; word numbers fill the three parts of a 63-bit key.
LONGEST, BITS = 3, 21
#: Bits of a word number that one level of the trie tells apart.
DIGIT = 3
#: Entries of a container before it bursts, and of a trie before it spills down to half (up to 64 bytes each).
BURST, FULL = 100_000, 1_500_000
#: Bytes of text that are cut into words at a time.
TEXT_BYTES = 1_000_000
#: What ends a piece of text, and how it is written between the words.
ENDS, END = b".,;:!?\n\x0b\x0c\r", b"."
_ENDS_AS_ONE = bytes.maketrans(ENDS, END * len(ENDS))

_RUN = pa.schema([("lang", pa.string()), ("bucket", pa.int32()), ("phrases", pa.binary()), ("lengths", pa.binary()), ("counts", pa.binary())])


class Container:
    """A hash table of phrases and their counts, held in two arrays; a number is searched from its hash upwards."""

    def __init__(self) -> None:
        self.size = 0
        self._clear(10)

    def _clear(self, bits: int) -> None:
        self.shift = np.uint64(64 - bits)
        self.keys, self.counts = np.zeros(1 << bits, np.int64), np.zeros(1 << bits, np.int64)

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        used = self.keys > 0
        return self.keys[used], self.counts[used]

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add to the counts of different phrases."""
        if 2 * (self.size + len(keys)) > len(self.keys):  # half of the places stay free
            held = self.items()
            self._clear((4 * (self.size + len(keys))).bit_length() - 1)
            self.size = 0
            self.add(*held)
        at = ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)
        while len(keys):
            free = self.keys[at] == 0
            self.keys[at[free]] = keys[free]  # of those that want one place, one gets it
            found = self.keys[at] == keys
            self.counts[at[found]] += counts[found]
            self.size += int(np.count_nonzero(free & found))
            keys, counts, at = keys[~found], counts[~found], (at[~found] + 1) % len(self.keys)


class PhraseTrie:
    """Counts of the phrases of a stream of words, in containers by the digits that their word numbers begin with."""

    def __init__(self) -> None:
        self.number: dict[bytes, int] = defaultdict()
        self.number.default_factory = self.number.__len__
        self.number[END]  # 0: no word
        self.containers: dict[int, Container] = defaultdict(Container)
        self.width = {0: LONGEST * BITS}  # of each prefix: the bits that follow it
        self.last = np.zeros(LONGEST - 1, np.int64)
        self.size = 0

    def add(self, words: pa.Array) -> None:
        """Count the phrases that end in these words, which follow those of the call before."""
        words = words.dictionary_encode()
        numbers = np.fromiter(map(self.number.__getitem__, words.dictionary.to_pylist()), np.int64, len(words.dictionary))
        new = numbers[words.indices.to_numpy()]
        line = np.concatenate([self.last, new])
        self.last = line[len(new) :]
        keys = []
        for n in range(1, LONGEST + 1):
            key, whole = np.zeros(len(new), np.int64), np.ones(len(new), bool)
            for k in range(n):
                word = line[LONGEST - n + k :][: len(new)]
                key |= word << (BITS * (LONGEST - 1 - k))
                whole &= word > 0
            keys.append(key[whole])
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        self._deal(sorted(self.width), keys, counts)

    def _deal(self, prefixes: list[int], keys: np.ndarray, counts: np.ndarray) -> None:
        """Add phrases, in order, to the containers of these prefixes."""
        edges = [*np.searchsorted(keys, prefixes).tolist(), len(keys)]
        for prefix, lo, hi in zip(prefixes, edges[:-1], edges[1:], strict=True):
            if lo < hi:
                container = self.containers[prefix]
                self.size -= container.size
                container.add(keys[lo:hi], counts[lo:hi])
                self.size += container.size
                if container.size > BURST:
                    self._burst(prefix)

    def _burst(self, prefix: int) -> None:
        """Deal a container's phrases out to containers whose prefix is longer by a digit."""
        width = self.width.pop(prefix) - DIGIT
        longer = [prefix + (digit << width) for digit in range(1 << DIGIT)]
        self.width.update(dict.fromkeys(longer, width))
        keys, counts = self.containers.pop(prefix).items()
        self.size -= len(keys)
        order = np.argsort(keys)
        self._deal(longer, keys[order], counts[order])

    def full(self) -> bool:
        return self.size > FULL or len(self.number) > (1 << BITS) - TEXT_BYTES

    def spill(self, down_to: int) -> tuple[np.ndarray, np.ndarray]:
        """Take the largest containers out until so many entries are left: their keys in order, and counts."""
        taken = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for prefix in sorted(self.containers, key=lambda x: -self.containers[x].size):
            if self.size <= down_to:
                break
            taken.append(self.containers.pop(prefix).items())
            self.size -= len(taken[-1][0])
        keys, counts = map(np.concatenate, zip(*taken, strict=True))
        order = np.argsort(keys)
        return keys[order], counts[order]


def _words(data: bytes) -> pa.Array:
    """The words of a text and its ENDs, in order."""
    text = pa.array([data.replace(END, b" . ")], pa.binary()).view(pa.string())
    words = pc.ascii_split_whitespace(text).flatten().view(pa.binary())
    return words.filter(pc.greater(pc.binary_length(words), 0))


def _stream(texts: pa.Array) -> Iterator[bytes]:
    """The texts in lower case and in a row, an END after each, cut between words."""
    waiting = []
    size = 0
    for text in texts:
        data = (text.as_buffer().to_pybytes() if text.is_valid else b"").lower().translate(_ENDS_AS_ONE) + END
        lo = 0
        while size + len(data) - lo >= TEXT_BYTES:
            hi = data.find(b" ", lo + TEXT_BYTES - size) + 1 or len(data)
            yield b"".join([*waiting, data[lo:hi]])
            waiting, size, lo = [], 0, hi
        waiting.append(data[lo:])
        size += len(data) - lo
    yield b"".join(waiting)


def _count(buckets: int):
    """Runs of counted phrases of all texts (lang, text)."""

    def runs(lang: str, trie: PhraseTrie, down_to: int) -> Iterator[pa.RecordBatch]:
        keys, counts = trie.spill(down_to)
        words = pa.array(list(trie.number), pa.binary())
        hashes = np.fromiter(map(zlib.crc32, trie.number), np.int64, len(trie.number))
        parts = [(keys >> (BITS * (LONGEST - 1 - k))) & ((1 << BITS) - 1) for k in range(LONGEST)]
        bucket = (hashes[parts[0]] * 31 + hashes[parts[1]]) % buckets
        order = np.argsort(bucket, kind="stable")
        for lo in range(0, len(order), 200_000):
            some = order[lo : lo + 200_000]
            texts = [words.take(pa.array(part[some])) for part in parts]
            phrase = texts[0]
            for k in range(1, LONGEST):
                none = pa.array(parts[k][some] == 0)
                phrase = pc.if_else(none, phrase, pc.binary_join_element_wise(phrase, texts[k], b" "))
            lengths = pc.binary_length(phrase).to_numpy().astype(np.int32)
            ends = np.cumsum(lengths)
            first = np.frombuffer(phrase.buffers()[1], np.int32)[phrase.offset]
            data = phrase.buffers()[2][int(first) :]
            edges = np.append(np.flatnonzero(np.diff(bucket[some], prepend=-1)), len(some)).tolist()
            rows = [
                {
                    "lang": lang, "bucket": int(bucket[some[a]]), "phrases": data[int(ends[a] - lengths[a]) : int(ends[b - 1])].to_pybytes(),
                    "lengths": lengths[a:b].tobytes(), "counts": counts[some[a:b]].tobytes(),
                }
                for a, b in zip(edges[:-1], edges[1:], strict=True)
            ]
            yield pa.RecordBatch.from_pylist(rows, _RUN)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, PhraseTrie] = defaultdict(PhraseTrie)
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                for data in _stream(batch.filter(pc.equal(batch.column("lang"), lang)).column("text")):
                    tries[lang].add(_words(data))
                    if sum(trie.size for trie in tries.values()) > FULL or tries[lang].full():
                        largest = max(tries, key=lambda x: tries[x].size)
                        yield from runs(largest, tries[largest], tries[largest].size // 2)
                    if tries[lang].full():  # of words
                        yield from runs(lang, tries.pop(lang), 0)
        for lang, trie in tries.items():
            yield from runs(lang, trie, 0)

    return count


def _merge(least: int):
    """Add up the runs of one bucket; rarer phrases are dropped, but for the number of words, which has no phrase."""

    def merge(runs: pa.Table) -> pa.Table:
        arrays = []
        for run in runs.select(["phrases", "lengths"]).to_pylist():
            offsets = np.append(0, np.cumsum(np.frombuffer(run["lengths"], np.int32))).astype(np.int32)
            arrays.append(pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(run["phrases"])]))
        counts = np.frombuffer(b"".join(runs.column("counts").to_pylist()), np.int64)
        total = pa.table({"phrase": pa.chunked_array(arrays), "n": counts}).group_by("phrase", use_threads=False).aggregate([("n", "sum")])
        n_words = pc.add(pc.count_substring(total.column("phrase"), " "), 1)
        n_all = pc.sum(total.filter(pc.equal(n_words, 1)).column("n_sum")).as_py() or 0
        often = pc.greater_equal(total.column("n_sum"), least)
        kept = total.filter(often)
        return pa.table(
            {
                "lang": pa.repeat(runs.column("lang")[0], len(kept) + 1),
                "phrase": pa.array([*kept.column("phrase").to_pylist(), None], pa.binary()).cast(pa.string()),
                "n_words": pa.array([*n_words.filter(often).to_pylist(), 0], pa.int32()),
                "n": pa.array([*kept.column("n_sum").to_pylist(), n_all], pa.int64()),
            }
        )

    return merge


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 a a / (left right)), exact for counts of up to 16 digits."""
    exact = [F.col(x).cast("decimal(16,0)") if isinstance(x, str) else x.cast("decimal(16,0)") for x in (a, left, right)]
    return F.call_function("div", exact[0] * exact[0] * F.lit(1_000_000).cast("decimal(7,0)"), exact[1] * exact[2])


def collocations(spark: SparkSession, docs: DataFrame, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The `top` phrases of two or three words in each language whose words go together most.

    docs: text (missing: empty), lang (missing: `und`); other columns are ignored. A-Z count as a-z; phrases don't
    cross the marks in ENDS. Of a phrase that occurs `a` times, at least `least`, each cut into two parts that occur
    l and r times scores a * a / (l * r) in millionths; the lowest counts. A phrase is left out if a longer one that
    holds it makes up `covered` percent of its occurrences. Returns lang, rank (from 1; equal scores: by `a`, then
    phrase), phrase, a, l, r, n (all words of the language) and score. A language without such phrases gives no rows.
    """
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    runs = texts.mapInArrow(_count(buckets), "lang string, bucket int, phrases binary, lengths binary, counts binary")
    merged = runs.groupBy("lang", "bucket").applyInArrow(_merge(least), "lang string, phrase string, n_words int, n long")
    often = stored(spark, merged, "phrase-counts")

    # A row for each language.
    n_all = often.filter("phrase is null").groupBy("lang").agg(F.sum("n").alias("n"))
    counts = often.filter("phrase is not null")
    phrases = counts.filter("n_words > 1").select("lang", "phrase", "n_words", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    def part(first: Column, size: Column) -> Column:
        return F.array_join(F.slice("words", first, size), " ")

    at = F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k")
    cuts = phrases.select("lang", "phrase", "n_words", "a", "words", at)
    cuts = cuts.select("lang", "phrase", "n_words", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("n_words") - F.col("k")).alias("right"))
    for side in ("left", "right"):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(f"n_{side}")), ["lang", side])
    cut = F.struct(_score(F.col("a"), F.col("n_left"), F.col("n_right")).alias("score"), "k", F.col("n_left").alias("l"), F.col("n_right").alias("r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(cut).alias("cut"))

    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("n_words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("n_words") - size + 1), lambda first: part(first, size)))))
    longer = phrases.filter("n_words > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").filter(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered))
    # What is among a language's first is also among the first of its share, so no task ranks all phrases of a language.
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    ranked = kept.withColumn("share", F.pmod(F.hash("phrase"), F.lit(64)))
    for keys in (["lang", "share"], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("rank") <= top)
    ranked = ranked.join(n_all, "lang")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
