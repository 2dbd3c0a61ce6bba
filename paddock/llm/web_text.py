"""Main text of web pages, without what surrounds the article.

Pages are read as blocks of text. What an article element holds is content, and so is nothing that menus, notices,
adverts and the like hold. Where markup doesn't tell, repetition does: the suffixes of the token streams of all pages
of a host are grouped by their first tokens, which brings equal runs together; runs that occur on distinct pages are
boilerplate and go, and the unique ones stay.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.frames import stored

#: Tokens from which on a run that repeats counts as boilerplate.
LEAST_RUN = 6
#: An odd number by which hashes of words are mixed into one of their run.
_MIX = np.uint64(0x9E3779B97F4A7C15)

CONTENT, BOILERPLATE, UNKNOWN = "+-?"
#: Marks an element that holds no text.
NO_TEXT = ""

_NEVER_TEXT = {"script", "style", "noscript", "template", "head", "title", "iframe", "object", "svg", "math"}
_AROUND = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "textarea"}
#: Words in class names that tell boilerplate; those that do so only where no other word says more; and words that say nothing.
_TELLING = re.compile(
    r"ads?|advert\w*|sponsor\w*|sidebar|menu|nav\w*|breadcrumbs?|footer|cookies?|popup|modal|comments?|disqus|newsletter|subscribe|login"
)
_HINTING = re.compile(r"promo\w*|banner|header|consent|notices?|replies|reply|share|sharing|social|related|search")
_SAYING_NOTHING = re.compile(
    r"\d+|alt|area|bar|block|body|bottom|box|buttons?|container|content|depth|even|icons?|inner|items?|left|links?|list|odd|outer|page|"
    r"right|section|site|slot|thread|top|unit|widget|wrap|wrapper"
)
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())


#: What may stand in a head; anything else ends it.
_IN_HEAD = set("html head base link meta noscript script style template title".split())
_ENDS_P = set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
_OF_TABLE = set("caption colgroup tbody td tfoot th thead tr".split())
#: Elements past which no end tag reaches, but for those of tables and articles.
_CLOSED = {"table", "td", "th", "caption", "template", "object", "button", "article", "main"}
_AROUND_ITEMS = _CLOSED | set("ul ol menu dl section nav aside header footer form fieldset blockquote details figure dialog".split())
#: For start tags, the elements without end tag that they end, and those past which they don't reach.
_ENDED_BY = {
    "li": ({"li"}, _AROUND_ITEMS), "dt": ({"dt", "dd"}, _AROUND_ITEMS), "dd": ({"dt", "dd"}, _AROUND_ITEMS),
    "td": ({"td", "th", "caption", "colgroup"}, {"tr", "table", "template"}), "th": ({"td", "th", "caption", "colgroup"}, {"tr", "table", "template"}),
    "tr": ({"tr", "caption", "colgroup"}, {"table", "template"}),
    **dict.fromkeys(("tbody", "thead", "tfoot", "colgroup"), (_OF_TABLE, {"table", "template"})),
}


def _names_boilerplate(names: str, is_article: bool) -> bool:
    """Whether an element's names tell that it isn't part of the main text, such as `comment` or `share-buttons`, not `share-price`."""
    words = re.split(r"[\s_-]+", names.lower().strip())
    telling = any(_TELLING.fullmatch(word) for word in words)
    known = [word for word in words if _TELLING.fullmatch(word) or _HINTING.fullmatch(word)]
    return (telling and not is_article) or (bool(known) and all(word in known or _SAYING_NOTHING.fullmatch(word) for word in words))


class _Blocks(HTMLParser):
    """Collects a page's blocks as (kind, text). Elements end where HTML lets their end tags be left out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, str]] = []
        self.text: list[str] = []
        self.tags: list[str] = []  # open elements
        self.marks: list[str] = []  # for each, what it says about its text: a kind or NO_TEXT
        self.n_open: defaultdict[str, int] = defaultdict(int)  # how many of each tag and of each mark are open

    def _end_block(self) -> None:
        if not self.text:
            return
        if text := " ".join("".join(self.text).split()):
            kind = BOILERPLATE if self.n_open[BOILERPLATE] else CONTENT if self.n_open[CONTENT] else UNKNOWN
            self.blocks.append((kind, text))
        self.text.clear()

    def _remove(self, first: int, end: int | None = None) -> None:
        """End the open elements from place `first` to `end`."""
        marks = self.marks[first:end]
        if marks.count(UNKNOWN) < len(marks):
            self._end_block()
        for name in self.tags[first:end] + marks:
            self.n_open[name] -= 1
        del self.tags[first:end], self.marks[first:end]

    def _end(self, tags: set[str], bounds: Collection[str] = ()) -> bool:
        """End the innermost open element of some tags and all in it, unless it lies around one of `bounds`."""
        for at in range(len(self.tags) - 1, -1, -1):
            if self.tags[at] in tags:
                self._remove(at)
                return True
            if self.tags[at] in bounds:
                break
        return False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or (self.tags and self.tags[-1] == "head" and tag not in _IN_HEAD):
            self._end({"head"})
        if tag == "br":
            self.text.append(" ")
        if tag not in _INLINE and (tag not in _VOID or tag == "hr"):
            self._end_block()
        if tag in _ENDED_BY:
            while self._end(*_ENDED_BY[tag]):
                pass
        if tag in _ENDS_P and self.n_open["p"]:
            self._end({"p"}, _CLOSED)
        if tag in _VOID:
            return
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        mark = UNKNOWN
        if tag in _NEVER_TEXT:
            mark = NO_TEXT
        elif tag not in ("html", "body") and names.strip() and _names_boilerplate(names, tag in ("article", "main")):
            mark = BOILERPLATE
        elif tag in ("article", "main"):
            mark = CONTENT
        elif tag in _AROUND and not (tag == "header" and self.n_open[CONTENT]):
            mark = BOILERPLATE
        if mark != UNKNOWN:
            self._end_block()
        self.tags.append(tag)
        self.marks.append(mark)
        self.n_open[tag] += 1
        self.n_open[mark] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self._end_block()
        if tag == "body":
            for at in range(len(self.tags) - 1, -1, -1):
                if self.marks[at] != CONTENT:
                    self._remove(at, at + 1)
        elif not self.n_open[tag]:
            return
        elif tag not in _INLINE:
            self._end({tag}, () if tag in ("article", "main") else {"table", "template", "article", "main"} if tag in _OF_TABLE else _CLOSED)
        else:
            at = len(self.tags) - 1 - self.tags[::-1].index(tag)
            # Blocks that were opened in it stay open.
            self._remove(at, None if _INLINE.issuperset(self.tags[at:]) else at + 1)

    def handle_data(self, data: str) -> None:
        if self.tags and self.tags[-1] == "head" and data.strip():
            self._end({"head"})
        if not self.n_open[NO_TEXT]:
            self.text.append(data)

    def close(self) -> None:
        super().close()
        self._end_block()


def page_blocks(html: str | None) -> list[tuple[str, str]]:
    """Kind and text of each block of a page in order; white space is one space, character references are decoded.

    If the page has an article with text, what stands outside is boilerplate.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    if any(kind == CONTENT for kind, _ in parser.blocks):
        return [(BOILERPLATE if kind == UNKNOWN else kind, text) for kind, text in parser.blocks]
    return parser.blocks


def run_codes(streams: list[list[str]], hosts: list[str]) -> list[np.ndarray]:
    """For each stream of tokens, a 64-bit hash of the host and the next LEAST_RUN tokens at each place that has so many."""
    tokens = pd.util.hash_array(np.array([token for stream in streams for token in stream], object))
    ends = np.cumsum([0, *map(len, streams)])
    n = max(0, len(tokens) - LEAST_RUN + 1)
    codes = np.repeat(pd.util.hash_array(np.array(hosts, object)), np.diff(ends))[:n]
    for k in range(LEAST_RUN):
        codes = codes * _MIX + tokens[k : n + k]
    return [codes[a : max(a, b - LEAST_RUN + 1)].view(np.int64) for a, b in zip(ends, ends[1:])]


def _tokens(blocks: str) -> list[str]:
    """The token stream of a page's lines, each a kind and a text, without its content."""
    return [token for line in blocks.split("\n") if line and line[0] != CONTENT for token in line[1:].split(" ")]


def _unique_text(blocks: str, runs: list[int], repeated: list[int] | None) -> str:
    """The tokens of a page without content that lie in none of the repeated runs."""
    tokens = np.array(_tokens(blocks), object)
    unknown = np.repeat(*np.array([(line[0] == UNKNOWN, line.count(" ") + 1) for line in blocks.split("\n")]).T).astype(bool)
    starts = np.flatnonzero(np.isin(np.array(runs, np.int64), np.array(repeated or [], np.int64)))
    for k in range(LEAST_RUN):
        unknown[starts + k] = False
    return " ".join(tokens[unknown])


def main_text(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page (page_id, url, html; other columns are ignored).

    A missing or empty html gives an empty text; pages without a url count as one host. Repeated rows are kept.
    """

    def parse(batches):
        for batch in batches:
            blocks = ["\n".join(kind + text for kind, text in page_blocks(html)) for html in batch.column(3).to_pylist()]
            is_open = ["\n" + UNKNOWN in "\n" + page for page in blocks]
            texts = [None if o else " ".join(x[1:] for x in page.split("\n") if x[:1] == CONTENT) for page, o in zip(blocks, is_open, strict=True)]
            runs = run_codes([_tokens(page) for page in blocks], batch.column(2).to_pylist())
            # Pages with the same surroundings and text are copies, which don't make each other boilerplate.
            copies = pd.util.hash_array(np.array(blocks, object)).view(np.int64)
            unclear = pa.array([page if o else None for page, o in zip(blocks, is_open, strict=True)], pa.string())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(texts, pa.string()), unclear, pa.array(copies), pa.array(runs, pa.list_(pa.int64()))],
                names=["page_id", "url", "text", "blocks", "copy", "runs"],
            )

    def clean(batches):
        for batch in batches:
            texts = [_unique_text(*row) for row in zip(*(column.to_pylist() for column in batch.columns[2:]), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    parsed = pages.select("page_id", "url", host.alias("host"), "html").mapInArrow(
        parse, "page_id long, url string, text string, blocks string, copy long, runs array<long>"
    )
    parsed = stored(spark, parsed.withColumn("row", F.monotonically_increasing_id()), "page-blocks")
    spread = parsed.select("copy", F.explode("runs").alias("run")).groupBy("run").agg(F.min("copy").alias("a"), F.max("copy").alias("b"))
    # Written first: with its size known, Spark can split the pages that share a common run over several tasks.
    repeated = stored(spark, spread.filter("a != b").select("run"), "repeated-runs")
    unclear = parsed.filter(F.col("blocks").isNotNull())
    own = unclear.select("row", F.explode(F.array_distinct("runs")).alias("run")).join(repeated, "run", "left_semi")
    own = own.groupBy("row").agg(F.collect_list("run").alias("repeated"))
    cleaned = unclear.join(own, "row", "left").select("page_id", "url", "blocks", "runs", "repeated")
    return parsed.filter(F.col("blocks").isNull()).select("page_id", "url", "text").union(
        cleaned.mapInArrow(clean, "page_id long, url string, text string")
    )
