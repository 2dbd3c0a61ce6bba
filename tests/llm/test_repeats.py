"""Removal of repeated passages against a search for every passage by itself."""

import random

import numpy as np
import pytest

from paddock.llm import repeats
from paddock.llm.suffix_array import suffix_array


def by_search(rows):
    """id: what is left of the text and the number of stretches removed."""
    seen, left = set(), {}
    for i, text in sorted(set(rows), key=lambda row: (row[0] is not None, row[0])):
        data = (text or "").encode()
        covered = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - repeats.WINDOW + 1):
            passage = data[at : at + repeats.WINDOW]
            if passage in seen:
                covered[at : at + repeats.WINDOW] = True
            seen.add(passage)
        left[i] = bytes(np.frombuffer(data, np.uint8)[~covered[:-1]]), int((np.diff(covered, prepend=False) & covered).sum())
    return left


def made_up(rng, n, letters="abcdefgh "):
    return "".join(rng.choices(letters, k=n))


def odd_rows():
    rng = random.Random(5)
    passage, text = made_up(rng, 160), made_up(rng, 900)
    near = [text[:i] + "#" + text[i:] for i in range(100, 900, 90)]
    rows = [(None, "a" * 130), (1, "a" * 500), (2, "a" * 99), (3, None), (4, ""), (5, "abc def ghij " * 60), (6, "def ghij abc " * 20 + "!"), (7, "é" * 120)]
    rows += [(10 + i, made_up(rng, 80) + passage[: 90 + 7 * i] + made_up(rng, 80)) for i in range(10)]
    rows += [(30 + i, x) for i, x in enumerate([text, *near, text])]
    return [*rows, (60, made_up(rng, 5000, "ab")), (61, made_up(rng, 5000, "ab")), rows[5]]


@pytest.mark.parametrize(("variants", "text_bytes"), [(3000, 500_000), (1, 700)])
def test_what_is_left_of_odd_texts(spark, documents, monkeypatch, variants, text_bytes):
    monkeypatch.setattr(repeats, "VARIANTS", variants)
    monkeypatch.setattr(repeats, "TEXT_BYTES", text_bytes)
    rows = odd_rows()
    found = repeats.remove_repeats(spark, documents(rows)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (bytes(r.kept), len(r.removed)) for r in found} == by_search(rows)
    assert all(r.n_bytes == len(r.kept) + sum(s.end - s.start for s in r.removed) for r in found)


def test_different_texts_under_one_id_are_documents_of_their_own(spark, documents):
    rng = random.Random(2)
    one, two = made_up(rng, 150), made_up(rng, 150)
    found = repeats.remove_repeats(spark, documents([(1, one), (1, two), (2, one + two)])).collect()
    assert sorted(len(r.kept) for r in found) == [0, 150, 150]


def test_no_documents(spark, documents):
    assert repeats.remove_repeats(spark, documents([])).collect() == []


@pytest.mark.parametrize("letters", [1, 2, 5])
def test_suffix_arrays_are_in_order(letters):
    rng = random.Random(letters)
    for _ in range(200):
        strings = [[rng.randint(1, letters) for _ in range(rng.randint(0, 12))] for _ in range(rng.randint(1, 6))]
        text = [0, *[x for string in strings for x in (*string, 0)]]
        suffixes = [text[i : text.index(0, i)] for i in range(len(text))]
        order = suffix_array(np.array(text))
        assert sorted(order) == list(range(len(text)))
        assert [suffixes[i] for i in order] == sorted(suffixes)
