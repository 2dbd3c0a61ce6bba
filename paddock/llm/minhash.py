"""Fixed-size document fingerprints by one-permutation MinHash.

The hashes of a text's word shingles fall into bins by their top bits, and each bin keeps its smallest
hash. An empty bin takes the value of a random other one, probed in an order that is the same for all
documents until a full one is found (optimal densification). Of each bin only the low-order bits are stored,
and the likeness of two fingerprints is corrected for bits that agree by chance.
"""

from __future__ import annotations

import random

from pyspark.sql import Column
from pyspark.sql import functions as F

from paddock.llm.frames import named, words

BINS = 256
#: Bits kept of each bin; a 64-bit word of a fingerprint packs eight bins.
BITS = 8
SHINGLE = 5
#: Bins that an empty one tries in turn; if all are empty, too, the full bins are ranked for it by a hash.
PROBES = 8


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """The fingerprint of a whole text as an array of longs.

    Equal texts have equal fingerprints. A text with fewer words than a shingle has one shingle of all its words;
    texts without words, missing ones included, are equal.
    """
    return named(_shingles(text, shingle), lambda hashes: named(_least_of_bins(hashes), _filled_and_packed))


def _shingles(text: Column, shingle: int) -> Column:
    """Sorted hashes of the word shingles."""

    def hashed(w: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(w) - shingle), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(shingle)]))
        return F.when(F.size(w) < shingle, F.array(F.xxhash64(w))).otherwise(runs)

    return F.sort_array(named(F.transform(words(text), lambda word: F.xxhash64(word)), hashed))


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 56).cast("int")


def _least_of_bins(hashes: Column) -> Column:
    """The smallest hash of each bin that has one: in sorted order the first of its bin."""
    return F.filter(hashes, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(hashes, i - 1))))


def _filled_and_packed(least: Column) -> Column:
    draw = random.Random(BINS)
    probes = [F.array(*[F.lit(draw.randrange(BINS)) for _ in range(BINS)]) for _ in range(PROBES)]
    every_bin = F.array(*[F.lit(b) for b in range(BINS)])

    def fill(full: Column) -> Column:
        # full: the bins that have a value, in the order of `least`
        kept = F.transform(every_bin, lambda b: F.get(least, F.array_position(full, b).cast("int") - 1).bitwiseAND(2**BITS - 1))

        def value(own: Column, b: Column) -> Column:
            ranked = F.array_min(F.transform(full, lambda other: F.struct(F.xxhash64(b, other), other.alias("bin"))))
            return F.coalesce(F.get(own, b), *[F.get(own, F.get(p, b)) for p in probes], F.get(own, ranked["bin"]))

        return named(kept, lambda own: F.transform(every_bin, lambda b: value(own, b)))

    def pack(values: Column) -> Column:
        def packed(k: Column) -> Column:
            word = F.get(values, k * 8)
            for i in range(1, 8):
                word = word.bitwiseOR(F.shiftleft(F.get(values, k * 8 + i), BITS * i))
            return word

        return F.transform(F.sequence(F.lit(0), F.lit(BINS // 8 - 1)), packed)

    return named(named(F.transform(least, _bin), fill), pack)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the shingles behind two fingerprints."""

    def unequal(x: Column, y: Column) -> Column:
        # one bit for each of the eight bins, set if any of the bin's bits differ
        def fold(bits: Column) -> Column:
            for by in (4, 2, 1):
                bits = bits.bitwiseOR(F.shiftrightunsigned(bits, by))
            return F.bit_count(bits.bitwiseAND(0x0101010101010101))

        return named(x.bitwiseXOR(y), fold)

    differing = F.aggregate(F.zip_with(a, b, unequal), F.lit(0), lambda total, n: total + n)
    agreeing, chance = 1 - differing / BINS, 2.0**-BITS
    return F.greatest(F.lit(0.0), (agreeing - chance) / (1 - chance))


def as_text(value: Column) -> Column:
    """A fingerprint as hexadecimal digits, 16 for each long."""
    return F.lower(F.array_join(F.transform(value, lambda word: F.lpad(F.hex(word), 16, "0")), ""))
