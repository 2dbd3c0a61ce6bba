"""Web archives and main texts on small pages."""

import gzip
import hashlib
from pathlib import Path

import numpy as np
import pytest

from paddock.llm import queries, warc, web_text

SCHEMA = "page_id long, url string, html string, text string"


def test_archive_round_trip(spark, tmp_path):
    big = "x" * (17 << 20)
    pages = [(1, "http://a/ b", "é" * 60, "t"), (2, None, "é" * 60, "t"), (None, "u", "é" * 60, "t"), (3, "u", "short", "t"), (4, "u", "short", "t"),
             (5, "u", None, "t"), (6, "u", big, "t"), (6, "u", big, "t")]
    warc.write_warc(spark.createDataFrame(pages, SCHEMA), str(tmp_path / "w"))
    found = warc.read_warc(spark, str(tmp_path / "w")).collect()
    assert len(found) == len(pages)
    by_id = {r.page_id: r for r in found}
    for page_id, _, html, _ in pages:
        payload = (html or "").encode()
        assert (by_id[page_id].payload_bytes, by_id[page_id].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert {i: r.refers_to for i, r in by_id.items()} == {1: None, 2: 1, None: 1, 3: None, 4: None, 5: None, 6: None}
    assert all(r.intact for r in found if r.record_type == "response")
    content = b"".join(p.read_bytes() for p in sorted((tmp_path / "w").glob("part-*")))
    assert gzip.decompress(content).count(b"WARC/1.1\r\n") == len(pages)


def test_damaged_archive_is_reported():
    with pytest.raises(ValueError, match="cut off"):
        list(warc.records(gzip.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\n123456789")[:-12]))


def test_payload_without_its_digest_is_an_error(spark, tmp_path, monkeypatch):
    # The archive is damaged on purpose: its second payload has the digest of the first.
    write = warc.write_warc

    def write_damaged(pages, path):
        write(pages.filter("page_id = 1"), path)
        digest = hashlib.sha256(b"one").hexdigest()
        (Path(path) / "part-damaged").write_bytes(warc._member(2, "u", b"two", digest, None, "2020-01-01T00:00:00Z"))

    spark.createDataFrame([(1, "u", "one", "t"), (2, "u", "two", "t")], SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert {r.payload_bytes for r in queries.archive_pages(spark, str(tmp_path)).collect()} == {3}
    monkeypatch.setattr(warc, "write_warc", write_damaged)
    with pytest.raises(Exception, match="doesn't have its digest: page 2"):
        queries.archive_pages(spark, str(tmp_path)).collect()


def test_article_text_without_surroundings():
    html = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li>Home</ul></nav><div class="cookie-notice">We <b>use</b></div>
    <article><h1>A &amp; B</h1><p>one<br>two <i>th</i>ree<p>four<aside>no</aside><div id="comments"><div>me</div>too</div></article><footer>end</footer>"""
    kept = " ".join(text for kind, text in web_text.page_blocks(html) if kind == web_text.CONTENT)
    assert kept == "A & B one two three four"
    assert web_text.page_blocks(None) == []


@pytest.mark.parametrize("html", [
    "<html><head><title>T</title><meta charset=utf-8><body><article>one<p>two</article>",
    "<title>T</title><article>one<p>two</article>",
    "<head><title>T</title><noscript><img src=x></noscript><link rel=x><article>one<p>two</article>",
    "<article><p class=ad>buy<p>one<p>two</article>",
    "<article><p class=ad>buy <span class=x>now<div>one</div><p>two</article>",
    "<article><ul><li class=share>post<li>one<li>two</ul></article>",
    "<article><ul><li class=share>post<ul><li>it</ul><li>one</ul>two</article>",
    "<article>one<ul><li>two<li class=share>post</ul></article>",
    "<article><div>one<p class=ad>buy</div>two</article>",
    "<article><dl><dt class=ad>buy<dd>one<dt>two</dl></article>",
    "<article><table><tr class=ad><td>buy<tr><td class=ad>buy<td>one<tbody><tr><td>two</table></article>",
    "<div><article>one</div><p>two</article></div>end",
])
def test_elements_end_without_their_end_tags(html):
    assert " ".join(text for kind, text in web_text.page_blocks(html) if kind == web_text.CONTENT) == "one two"


def test_repeated_runs_equal_a_plain_search(spark):
    rng = np.random.default_rng(2)
    streams = [[f"w{x}" for x in rng.integers(0, 3, rng.integers(1, 50))] for _ in range(12)]
    runs = {}
    for page, tokens in enumerate(streams):
        for i in range(len(tokens) - 5):
            runs.setdefault(tuple(tokens[i : i + 6]), []).append((page, i))
    repeated = {(page, i + k) for starts in runs.values() if len({page for page, _ in starts}) > 1 for page, i in starts for k in range(6)}
    expected = {page: " ".join(x for i, x in enumerate(tokens) if (page, i) not in repeated) for page, tokens in enumerate(streams)}
    pages = [(page, "http://h/", f"<div>{' '.join(tokens[:9])}</div>{' '.join(tokens[9:])}", "t") for page, tokens in enumerate(streams)]
    assert {r.page_id: r.text for r in web_text.main_text(spark, spark.createDataFrame(pages, SCHEMA)).collect()} == expected
    assert len(repeated) > 50 and any(expected.values())


def test_text_on_few_pages_of_a_large_host_goes_too(spark):
    pages = [(i, f"http://h/{i}", f"<p>own{i}<p>" + " ".join(f"shared{i // 2}x{k}" for k in range(8)) * (i < 40), "t") for i in range(3000)]
    pages += [(3000, "http://other/", "<p>own3000<p>" + " ".join(f"shared0x{k}" for k in range(8)), "t")]
    found = {r.page_id: r.text for r in web_text.main_text(spark, spark.createDataFrame(pages, SCHEMA)).collect()}
    assert found.pop(3000) == "own3000 " + " ".join(f"shared0x{k}" for k in range(8))
    assert found == {i: f"own{i}" for i in range(3000)}


def test_repeated_text_goes_where_markup_does_not_tell(spark):
    line = "all rights reserved by the owners of this site"
    pages = [(i, f"http://h/{i}", f"<div>{' '.join(f'w{i}x{k}' for k in range(9))}</div><div>{line}</div>", "t") for i in range(5)]
    pages += [(9, None, None, "t"), (None, "http://h/0", "<article>x</article>", "t")]
    found = {r.page_id: r.text for r in web_text.main_text(spark, spark.createDataFrame(pages, SCHEMA)).collect()}
    assert found == {i: " ".join(f"w{i}x{k}" for k in range(9)) for i in range(5)} | {9: "", None: "x"}
    assert web_text.main_text(spark, spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize(("names", "stays"), [
    ("share-price", True), ("social policy", True), ("share-buttons", False), ("ad", False), ("ad premium", False), ("comment odd", False), ("", True),
])
def test_names_tell_what_surrounds_an_article(names, stays):
    blocks = web_text.page_blocks(f'<article class="post comments-open"><p>Main.</p><div class="{names}">Part.</div></article>')
    assert [text for kind, text in blocks if kind == web_text.CONTENT] == ["Main.", "Part."][: 1 + stays]


@pytest.mark.parametrize("names", ["comment", "advert", "comment even thread-even depth-1"])
def test_articles_of_readers_and_advertisers_go(names):
    other = f'<article class="{names}">Other.</article>'
    for html in (f"<article>Main.{other}</article>", f"<article>Main.</article>{other}"):
        assert [text for kind, text in web_text.page_blocks(html) if kind == web_text.CONTENT] == ["Main."]
