"""Toxic spans by a linear-chain conditional random field, and document scores from its marginals.

Each word is in one of two states, harmless or toxic. Its weight for toxic comes from the word and its parts, and
neighbouring states have weights, too. Only whole documents are labelled, so training first labels words: those of
toxic documents that, or whose beginnings, occur there far more often than chance allows.
"""

from __future__ import annotations

import string
import sys
import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.tokens import slices

#: Labelled documents of each class that training takes at most, chosen by a hash of their ids.
SAMPLE = 1_500
BUCKETS = 1 << 18
#: Bytes of text that are scored at a time, but for a longer single text.
TEXT_BYTES = 4_000_000
#: Words in a training sequence.
SEQUENCE = 64
STEPS = 60

#: For each byte, whether it is an ASCII letter.
_IS_LETTER = np.isin(np.arange(256), np.frombuffer(string.ascii_letters.encode(), np.uint8))


@cache
def _in_words() -> np.ndarray:
    """For each code point, whether words consist of it: letters, and marks that combine with them, such as accents."""
    return np.fromiter((unicodedata.category(chr(c))[0] in "LM" for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def parts_of(word: str) -> list[str]:
    """The word in lower case, and its beginnings and end."""
    core = word.lower()
    return ["=" + core, "<" + core[:4], "<" + core[:5], ">" + core[-4:]]


@dataclass
class Chain:
    """Weights of the parts of words, by hash, and of the steps between states (from, to)."""

    weights: np.ndarray
    bias: float
    steps: np.ndarray

    def emissions(self, words: list[str]) -> np.ndarray:
        """Weight of the toxic state for each word."""
        weigh, hashed = self.weights, zlib.crc32
        return np.array([self.bias + sum(weigh[hashed(p.encode("utf-8", "replace")) % BUCKETS] for p in parts_of(w)) for w in words], np.float64)


def _forward(emission: np.ndarray, steps: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Log odds of toxic after a word, from those after the word before it."""
    odds = np.exp(np.clip(before, -30, 30))
    return emission + np.log((odds * steps[1, 1] + steps[0, 1]) / (odds * steps[1, 0] + steps[0, 0]))


def _backward(emission: np.ndarray, steps: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Log odds of toxic at a word from what follows: the next word's emission and its own message."""
    odds = np.exp(np.clip(emission + after, -30, 30))
    return np.log((odds * steps[1, 1] + steps[1, 0]) / (odds * steps[0, 1] + steps[0, 0]))


def marginals(emission: np.ndarray, starts: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Probability of toxic for each word of many texts; text i has the words starts[i] to starts[i + 1].

    Texts advance together, a word at a time; the longest ones alone in the end.
    """
    weights = np.exp(steps)
    lengths = np.diff(starts)
    order = np.argsort(-lengths, kind="stable")
    first, lengths = starts[:-1][order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), "left")  # how many texts are longer than t words
    ahead, back = np.zeros(len(emission)), np.zeros(len(emission))
    for t in range(longest):
        at = first[: active[t]] + t
        ahead[at] = _forward(emission[at], weights, ahead[at - 1]) if t else emission[at]
    for t in range(longest - 2, -1, -1):
        at = first[: active[t + 1]] + t
        back[at] = _backward(emission[at + 1], weights, back[at + 1])
    return 1 / (1 + np.exp(-np.clip(ahead + back, -30, 30)))


@dataclass
class Words:
    """The words of some texts in order: their runs of letters, whatever stands between them."""

    distinct: list[str]
    codes: np.ndarray  # for each word, which of the distinct ones it is
    first: np.ndarray  # number of the first word of each text, and the number of words
    spans: np.ndarray  # for each word, its start and end in the texts' bytes in a row
    data: np.ndarray  # these bytes, with a line break after each text
    text_starts: np.ndarray  # where each text starts there, and the end


def words_of(texts: list[str | None]) -> Words:
    """Split texts into words; a missing text has none."""
    raw = [(text or "").encode("utf-8", "replace") + b"\n" for text in texts]
    text_starts = np.cumsum([0, *map(len, raw)], dtype=np.int64)
    data = np.frombuffer(b"".join(raw), np.uint8)
    inside, other = _IS_LETTER[data], data >= 0x80
    if other.any():
        rest = data[other]
        points = np.frombuffer(rest.tobytes().decode().encode("utf-32-le"), np.uint32)
        inside[other] = _in_words()[points][np.cumsum((rest & 0xC0) != 0x80) - 1]
    spans = np.flatnonzero(np.diff(inside, prepend=False, append=False)).reshape(-1, 2)
    ends = np.concatenate([[0], np.cumsum(spans[:, 1] - spans[:, 0])]).astype(np.int64)
    words = pa.Array.from_buffers(
        pa.large_string(), len(spans), [None, pa.py_buffer(ends), pa.py_buffer(data[inside])]
    ).dictionary_encode()
    distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
    return Words(distinct, words.indices.to_numpy(), np.searchsorted(spans[:, 0], text_starts), spans, data, text_starts)


def telling_parts(texts: list[str | None], toxic: np.ndarray, words: Words, parts: list[list[str]]) -> set[str]:
    """Words and beginnings of words that occur in toxic texts far more often than chance allows among so many.

    words: those of the texts; parts: the parts of each distinct word. Equal texts count once.
    """
    counts = (Counter(), Counter())
    for i in {text or "": i for i, text in enumerate(texts)}.values():
        own = np.unique(words.codes[words.first[i] : words.first[i + 1]])
        counts[int(toxic[i])].update({p for w in own.tolist() for p in parts[w][:3]})
    share = max(toxic.mean(), 1e-9) if len(toxic) else 1.0
    least = np.log(len(counts[1]) + len(counts[0]) + 1) + 2
    telling = set()
    for part, n in counts[1].items():
        clean = counts[0][part]
        rate = n / (n + clean)
        evidence = n * np.log(rate / share) + (clean * np.log((1 - rate) / (1 - share)) if clean else 0)
        if rate > max(0.9, share) and evidence > least:
            telling.add(part)
    return telling


def train(texts: list[str | None], toxic: np.ndarray) -> Chain:
    """Fit a chain to labelled texts by gradient steps on the likelihood of the words' states."""
    words = words_of(texts)
    codes, parts = words.codes, [parts_of(word) for word in words.distinct]
    chain = Chain(np.zeros(BUCKETS), -4.0, np.zeros((2, 2)))
    if not len(codes):
        return chain
    telling = telling_parts(texts, toxic, words, parts)
    is_telling = np.array([any(p in telling for p in own[:3]) for own in parts])
    states = is_telling[codes] & np.repeat(toxic.astype(bool), np.diff(words.first))
    # Sequences with a toxic word, and as many times four without.
    whole = len(codes) // SEQUENCE * SEQUENCE
    if not whole:
        return chain
    codes, states = codes[:whole].reshape(-1, SEQUENCE), states[:whole].reshape(-1, SEQUENCE)
    some = states.any(axis=1)
    rest = np.random.default_rng(1).permutation(np.flatnonzero(~some))[: 4 * max(int(some.sum()), 500)]
    chosen = np.concatenate([np.flatnonzero(some), rest])
    used, codes = np.unique(codes[chosen], return_inverse=True)
    codes, states = codes.reshape(-1, SEQUENCE), states[chosen].astype(float)
    features = [(i, zlib.crc32(p.encode("utf-8", "replace")) % BUCKETS) for i, w in enumerate(used) for p in parts[w]]
    word, bucket = np.array(features, np.int64).reshape(-1, 2).T
    observed = np.array([[((states[:, :-1] == a) & (states[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)], float)
    n, squares = states.size, [np.full(BUCKETS, 1e-8), 1e-8, np.full((2, 2), 1e-8)]
    for _ in range(STEPS):
        emission = (chain.bias + np.bincount(word, chain.weights[bucket], len(used)))[codes]
        steps = np.exp(chain.steps)
        ahead, back = emission.copy(), np.zeros_like(emission)
        for t in range(1, SEQUENCE):
            ahead[:, t] = _forward(emission[:, t], steps, ahead[:, t - 1])
        for t in range(SEQUENCE - 2, -1, -1):
            back[:, t] = _backward(emission[:, t + 1], steps, back[:, t + 1])
        missing = states - 1 / (1 + np.exp(-np.clip(ahead + back, -30, 30)))
        pair = np.array([[np.exp(np.clip(a * ahead[:, :-1] + b * (emission + back)[:, 1:], -60, 60)) * steps[a, b] for b in (0, 1)] for a in (0, 1)])
        by_word = np.bincount(codes.ravel(), missing.ravel(), len(used))
        slopes = [
            np.bincount(bucket, by_word[word], BUCKETS) / n - 1e-7 * chain.weights,
            missing.sum() / n,
            (observed - (pair / pair.sum(axis=(0, 1))).sum(axis=(2, 3))) / n,
        ]
        squares = [s + g * g for s, g in zip(squares, slopes, strict=True)]
        chain.weights = chain.weights + slopes[0] / np.sqrt(squares[0])
        chain.bias += 0.5 * slopes[1] / np.sqrt(squares[1])
        chain.steps = np.clip(chain.steps + 0.2 * slopes[2] / np.sqrt(squares[2]), -5, 5)
    return chain


def fit(docs: DataFrame, labels: DataFrame, usable: Column, sample: int = SAMPLE) -> Chain:
    """Train on at most `sample` toxic and as many other documents (doc_id, text) of those labelled (doc_id, toxic) and usable.

    usable: a condition on doc_id. Labels or ids that are missing don't count. Without labels every score is low.
    """
    known = labels.filter(usable & F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    chosen = known.filter("toxic = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).union(
        known.filter("toxic = 0").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )
    # At most 2 * sample ids are sent to every task.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").toPandas()
    return train(rows["text"].tolist(), rows["toxic"].to_numpy(np.int64))


def score(docs: DataFrame, chain: Chain, least: float = 0.5) -> DataFrame:
    """Score every document (doc_id, text; other columns are ignored) by its whole text.

    Returns doc_id, score (the highest probability of toxic among its words; 0 without words) and spans, the words
    from probability `least` on as start and end in code points, the end exclusive. Missing texts count as empty, and
    repeated rows are scored each. An empty table gives no rows.
    """
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def tagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(lo, hi - lo) for whole in batches for lo, hi in slices(whole.column(1), TEXT_BYTES)):
            words = words_of(batch.column(1).to_pylist())
            scores, found = np.zeros(len(batch)), [[] for _ in range(len(batch))]
            if len(words.codes):
                chances = marginals(chain.emissions(words.distinct)[words.codes], words.first, chain.steps)
                filled = np.flatnonzero(np.diff(words.first))
                scores[filled] = np.maximum.reduceat(chances, words.first[:-1][filled])
                toxic = np.flatnonzero(chances >= least)
                own = np.searchsorted(words.first, toxic, "right") - 1
                for i in np.unique(own).tolist():
                    start, end = words.text_starts[i : i + 2]
                    points = np.append(0, np.cumsum((words.data[start:end] & 0xC0) != 0x80, dtype=np.uint32))
                    found[i] = [{"start": a, "end": b} for a, b in points[words.spans[toxic[own == i]] - start].tolist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array(found, spans)], names=["doc_id", "score", "spans"])

    return docs.select("doc_id", "text").mapInArrow(tagged, "doc_id long, score double, spans array<struct<start:long,end:long>>")
