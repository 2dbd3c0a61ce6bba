"""Collocations against counts of all phrases in memory."""

import random
import re
from collections import Counter

import pytest

from paddock.llm import phrases


def by_counting(rows, least, top):
    """lang, rank, phrase, a, l, r, n and score of the phrases of (text, lang) rows."""
    counts = {}
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            own = counts.setdefault(lang or "und", Counter())
            own.update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    found = []
    for lang, own in counts.items():
        n = sum(k for phrase, k in own.items() if len(phrase) == 1)
        often = {phrase: a for phrase, a in own.items() if len(phrase) > 1 and a >= least}
        scored = []
        for phrase, a in often.items():
            if any(100 * b >= 50 * a for longer, b in often.items() if len(longer) > len(phrase) and phrase in (longer[:2], longer[1:])):
                continue
            score, k = min((1_000_000 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        found += [(lang, i, x[2].decode(), -x[1], x[3], x[4], n, -x[0]) for i, x in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize(("full", "burst", "text_bytes"), [(1_500_000, 10_000, 1_000_000), (150, 5, 60)])
def test_phrases_of_odd_texts(spark, monkeypatch, full, burst, text_bytes):
    for name, value in (("FULL", full), ("BURST", burst), ("TEXT_BYTES", text_bytes)):
        monkeypatch.setattr(phrases, name, value)
    rng = random.Random(3)
    parts = ["New York", "new york city", "of the", "Été", "é,", "the", "a\tb", "x  y", "end.", "\n", "\x0b", "is;is", "don't", "\x01"]
    rows = [(" ".join(rng.choices(parts, k=rng.randint(0, 60))), rng.choice(["en", "fr", None])) for _ in range(80)]
    rows += [(None, "en"), ("", "de"), ("new york " * 400, "en"), ("only once", "it")]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "text string, lang string, phrase string, n int")
    found = phrases.collocations(spark, docs, least=10, top=12).collect()
    assert sorted(map(tuple, found)) == by_counting(rows, 10, 12)


def test_no_documents(spark, documents):
    assert phrases.collocations(spark, documents([])).collect() == []
