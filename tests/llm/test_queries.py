"""Corpus jobs against plain versions that hold all rows in memory."""

import hashlib
import random
import re
from collections import Counter

import pytest

from paddock.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with repeated words, lines, marks and credentials, by (doc_id, text, lang, source)."""
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 8))) for _ in range(300)]
    odd = [
        "the same line\n", "the same line\n", "# * $ %", "|<>&", "\t", "\x0b", " ", "  ", "𝒳", "password=abcdefgh1", "Token: short", "api-key",
        'API_KEY" : "x.y/z+w=1-2', "secret=token=abcdefghij", "AKIA" + "Z9" * 8, "AKIAAKIA123", "0123456789abcdef" * 2, "f" * 31, "F" * 40, "a" * 70,
    ]
    texts = [None, "", " \n ", "one", "one", "one two three one two three", "x " * 5000]
    texts += ["".join(rng.choice(odd if rng.random() < 0.1 else vocabulary) + rng.choice([" ", " ", " ", "\n"]) for _ in range(rng.randint(1, 300))) for _ in range(150)]
    return [(10 * i + 3, text, rng.choice(["en", "de", None]), rng.choice("aaab") if i % 9 else None) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    def write(some):
        path = str(tmp_path_factory.mktemp("tables"))
        full = [(*row, len(row[1] or ""), 1) for row in some]
        spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, size int").write.parquet(f"{path}/documents.parquet")
        return path

    return {"all": write(rows), "none": write([]), "without ids": write([(None, "a b", "en", "a"), (None, "c d e", "en", "a")])}


@pytest.mark.parametrize("job", [queries.mix_sources, queries.fingerprint_likeness, queries.quality_rules, queries.secret_spans])
def test_no_documents(spark, folder, job):
    assert job(spark, folder["none"]).collect() == []


def test_mix_takes_what_each_source_should_give(spark, folder, rows):
    found = {r.doc_id: r for r in queries.mix_sources(spark, folder["all"]).collect()}
    size = {i: len(WORD.findall(text or "")) for i, text, *_ in rows}
    source = {i: s for i, _, _, s in rows}
    whole = Counter()
    for i, s in source.items():
        whole[s] += size[i]
    left, open_sources, target = sum(whole.values()), {"a": 1, "b": 2, None: 3}, {}
    while over := [s for s, w in open_sources.items() if left * w / sum(open_sources.values()) > 3 * whole[s]]:
        for s in over:
            target[s] = 3 * whole[s]
            open_sources.pop(s)
        left = sum(whole.values()) - sum(target.values())
    target |= {s: left * w / sum(open_sources.values()) for s, w in open_sources.items()}
    taken = Counter()
    for i, r in found.items():
        assert (r["size"], r.source_size) == (size[i], whole[source[i]]) and r.target == pytest.approx(target[source[i]])
        assert r.taken <= 3 * r["size"] and (r.taken == 0 or r.taken % r["size"] == 0)
        taken[source[i]] += r.taken
    assert len(found) == len(rows) and all(taken[s] == pytest.approx(target[s], rel=0.02) for s in target)
    assert {r.doc_id: r.taken for r in queries.mix_sources(spark, folder["all"]).collect()} == {i: r.taken for i, r in found.items()}


def test_fingerprints_of_edited_texts(spark, folder, rows):
    found = {r.doc_id: r for r in queries.fingerprint_likeness(spark, folder["all"]).collect()}
    texts = [text or "" for _, text, *_ in rows]

    def runs(text):
        words = WORD.findall(text)
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}

    misses = []
    for (i, *_), text, after in zip(rows, texts, texts[1:] + texts[:1], strict=True):
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), sha(edited))
        for near, other in ((found[i].near_edited, edited), (found[i].near_next, after)):
            misses.append(abs(near - len(runs(text) & runs(other)) / len(runs(text) | runs(other))))
    assert len(found) == len(rows) and max(misses) < 0.2 and sum(misses) / len(misses) < 0.03
    same = [{r.fingerprint for i, r in found.items() if texts[i // 10] == text} for text in set(texts)]
    assert all(len(prints) == 1 for prints in same)


def test_fingerprints_without_ids(spark, folder):
    found = queries.fingerprint_likeness(spark, folder["without ids"]).collect()
    assert sorted(r.n_chars for r in found) == [3, 5] and all(r.edited_sha256 and r.near_next is not None for r in found)


def test_quality_counts(spark, folder, rows):
    found = {r.doc_id: r for r in queries.quality_rules(spark, folder["all"]).collect()}
    for i, text, *_ in rows:
        words, lines = WORD.findall(text or ""), [line for line in (text or "").split("\n") if WORD.search(line)]
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {k + j for k, window in enumerate(windows) if often[window] > 1 for j in range(3)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, text
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (r.base_failed and r.kept)
    assert len(found) == len(rows)


def test_secret_spans(spark, folder, rows):
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    kinds = (("assign", assign, 2, 8), ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32))
    found = {r.doc_id: r for r in queries.secret_spans(spark, folder["all"]).collect()}
    total = Counter()
    for i, text, *_ in rows:
        spans = [
            (m.start(), rank, m.end(), kind)
            for rank, (kind, pattern, group, least) in enumerate(kinds) for m in re.finditer(pattern, text or "") if len(m[group]) >= least
        ]
        number = Counter(span[3] for span in spans)
        assert (found[i].n_assign, found[i].n_access, found[i].n_hex) == (number["assign"], number["access"], number["hex"])
        assert found[i].base_sha256 == sha(",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)))
        total += number
    assert len(found) == len(rows) and min(total[kind] for kind, *_ in kinds) > 5
