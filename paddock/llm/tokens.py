"""Token ids of whole texts with a public tokenizer, computed in batches.

A byte-level BPE tokenizer splits a text into words before it merges bytes, so
each distinct word of a batch needs encoding only once. Texts are cut before a
single space or line break between two visible characters, and between a letter
and a punctuation mark, where every such tokenizer starts a new word; the ids are
those of encoding the whole text.
"""

from __future__ import annotations

import gc
import os
import string
from collections.abc import Iterator
from functools import cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Distinct words whose ids a Python worker remembers (about 200 bytes each).
REMEMBERED_WORDS = 250_000
#: New words that are encoded as one text.
WORDS_IN_ROW = 200
#: Bytes of text that are encoded at a time, but for a longer single text.
TEXT_BYTES = 1_000_000


def word_starts(data: np.ndarray) -> np.ndarray:
    """Positions in UTF-8 bytes where a word starts with one space or line break.

    Characters that start or end with the lead bytes of Unicode blanks count as
    possible blanks, next to which nothing is cut.
    """
    at = np.flatnonzero((data == 0x20) | (data == 0x0A))
    at = at[(at > 2) & (at < len(data) - 1)]
    before, after = data[at - 1], data[at + 1]
    lead2, lead3 = data[at - 2], data[at - 3]
    visible = (before > 0x20) & (before != 0x7F) & (after > 0x20) & (after != 0x7F)
    blank_before = (before >= 0x80) & ((lead2 == 0xC2) | ((lead3 >= 0xE1) & (lead3 <= 0xE3)))
    blank_after = (after == 0xC2) | ((after >= 0xE1) & (after <= 0xE3))
    return at[visible & ~blank_before & ~blank_after]


#: For each byte, whether it is an ASCII letter, and whether a mark that never continues a word.
_IS_LETTER = np.isin(np.arange(256), np.frombuffer(string.ascii_letters.encode(), np.uint8))
_IS_MARK = np.isin(np.arange(256), np.frombuffer(b".,;:!?()\"-/", np.uint8))


def mark_starts(data: np.ndarray) -> np.ndarray:
    """Positions in UTF-8 bytes of punctuation marks right after an ASCII letter."""
    at = np.flatnonzero(_IS_MARK[data])
    at = at[at > 0]
    return at[_IS_LETTER[data[at - 1]]]


@cache
def encoder(path: str) -> BatchEncoder:
    """The encoder of a tokenizer file, kept with its words for the later tasks of a Python worker."""
    return BatchEncoder(path)


def slices(texts: pa.Array, size: int = TEXT_BYTES) -> Iterator[tuple[int, int]]:
    """First and last (exclusive) place of runs of texts that are encoded together."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    lo = 0
    while lo < len(ends):
        hi = max(lo + 1, int(np.searchsorted(ends, (ends[lo - 1] if lo else 0) + size, "right")))
        yield lo, hi
        lo = hi


class BatchEncoder:
    """Encodes lists of texts with a tokenizer file."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core; threads only take memory
        self.tokenizer = Tokenizer.from_file(path)
        # Ids of tokens that start with a space, which byte-level vocabularies write as this letter.
        self.has_space = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.has_space[[number for token, number in self.tokenizer.get_vocab().items() if token[0] == "\u0120"]] = True
        gc.freeze()
        gc.set_threshold(100_000, 50, 1000)  # many small lists live briefly here, none in a cycle
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}  # word: its number; its ids are flat[starts[number]:starts[number + 1]]
        self.flat = np.empty(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text starts (one more entry than texts).

        A missing text counts as empty.
        """
        raw = [(text or "").encode("utf-8", "replace") for text in texts]
        text_starts = np.cumsum([0, *map(len, raw)], dtype=np.int64)
        data = b"".join(raw)
        if not data:
            return np.empty(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        characters = np.frombuffer(data, np.uint8)
        cuts = np.sort(np.concatenate([text_starts, word_starts(characters), mark_starts(characters)]), kind="stable")
        words = pa.Array.from_buffers(
            pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]
        ).dictionary_encode()
        number = self._numbers(words.dictionary.to_numpy(zero_copy_only=False))[words.indices.to_numpy()]
        taken = self.starts[number + 1] - self.starts[number]
        ends = np.cumsum(taken)
        place = np.arange(ends[-1]) + np.repeat(self.starts[number] - (ends - taken), taken)
        return self.flat[place], np.concatenate([[0], ends])[np.searchsorted(cuts, text_starts)]

    def _numbers(self, words: np.ndarray) -> np.ndarray:
        """The number of each of some distinct words; new ones are encoded."""
        number = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(number < 0)
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self._forget()
            new = np.arange(len(words))
        # A space and letters make one word wherever they stand, so these are encoded in a row; each starts with the space.
        spaced = np.fromiter((word[:1] == " " and word[1:].isalpha() for word in words[new]), bool, len(new))
        rows, single = words[new[spaced]], words[new[~spaced]]
        in_rows = self._encoded(["".join(rows[i : i + WORDS_IN_ROW]) for i in range(0, len(rows), WORDS_IN_ROW)])
        ids = np.fromiter(chain.from_iterable(in_rows), np.uint32)
        others = self._encoded(single.tolist())
        starts = np.concatenate([np.flatnonzero(self.has_space[ids]), len(ids) + np.cumsum([0, *map(len, others)], dtype=np.int64)])
        number[np.concatenate([new[spaced], new[~spaced]])] = np.arange(len(self.known), len(self.known) + len(new))
        self.known.update(zip(chain(rows, single), range(len(self.known), len(self.known) + len(new)), strict=True))
        self.starts = np.concatenate([self.starts, self.starts[-1] + starts[1:]])
        self.flat = np.concatenate([self.flat, ids, np.fromiter(chain.from_iterable(others), np.uint32)])
        return number

    def _encoded(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
