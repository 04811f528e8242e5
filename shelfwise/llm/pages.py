"""Main text of web pages, freed of what a host repeats on every page.

A page is read as blocks of text in page order. Blocks of its article are kept.
What lies around the article (or the whole body, where no article is marked) is
a stream of tokens that may be content or furniture. Substrings that stand on
several pages of a host are boilerplate, and only the runs between them remain.
They are found by digests of substrings of a fixed least length, grouped per
host: a longer repeat consists of such substrings, so no suffix has to be sorted.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.plans.storage import stage
from shelfwise.session import work_folder

LONG = 5  # tokens that a substring must have to count as boilerplate
LONG_IN_BODY = 50  # the same within a block that may be part of an unmarked article

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>""", re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_ARTICLE_START = re.compile(r"<(?:article|main)[\s/>]", re.I)
# Elements whose content is not text of the page.
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg", "object"}
# Elements and class, id or role words that mark menus, sidebars, notices, adverts, forms and comments.
_FURNITURE = {"nav", "footer", "aside", "form", "dialog", "menu", "select", "button"}
_FURNITURE_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
                    "complementary", "contentinfo", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav",
                    "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "share", "sidebar",
                    "social", "sponsor", "sponsored", "subscribe"}
_COMMENT_WORDS = {"comment", "comments", "disqus"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
           "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
           "wbr"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

# Elements whose end tag may be left out, and the start tags that then end them (any block ends a paragraph).
_IMPLIED = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}

ARTICLE, AROUND, FURNITURE, BODY = 0, 1, 2, 3  # BODY: open text of a page without an article


def blocks(page: str | None) -> Iterator[tuple[int, str]]:
    """(kind, text) of each block that holds text, in page order; kind is ARTICLE, AROUND or FURNITURE."""
    page, at, text, kind = page or "", 0, [], AROUND
    articles, skipped, depth, seen, inner = 0, "", 0, False, 0  # inner: other blocks open within what is skipped
    while True:
        mark = _MARKUP.search(page, at)
        text.append(page[at:mark.start() if mark else len(page)])
        name = (mark[2] or "").lower() if mark else "body"
        if name == "br":
            text.append(" ")
        elif name and name not in _INLINE:
            if block := " ".join(html.unescape("".join(text)).split()):
                yield kind, block
            text = []
        if mark is None:
            return
        at = mark.end()
        if not name or name in _VOID:
            continue
        if skipped in _IMPLIED and depth == 1 and name not in _INLINE and name not in _RAW and name != skipped * bool(mark[1]):
            ending = _IMPLIED[skipped]
            if not inner and (mark[1] or ending is None or name in ending):
                skipped, depth = "", 0
            elif name not in _IMPLIED:
                inner += -1 if mark[1] else 1
        if mark[1]:
            if name == skipped and not inner:
                depth -= 1
                skipped = skipped if depth else ""
            articles -= articles > 0 and name in ("article", "main")
        elif name in _RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        else:
            articles += name in ("article", "main")
            if name == skipped:
                depth += name not in _IMPLIED
            elif not skipped and (name in _FURNITURE or name == "header" and not articles or _marks_furniture(name, mark[3])):
                # a wrapper's class may speak of the sidebar beside its article; comments are often marked as articles
                wraps = name not in _FURNITURE - {"form"} and _holds_article(page, at, name)
                if not wraps or seen and _words(mark[3]) & _COMMENT_WORDS:
                    skipped, depth, inner = name, 1, 0
            seen |= not skipped and name in ("article", "main")
        kind = FURNITURE if skipped else ARTICLE if articles else AROUND


def _words(attributes: str) -> set[str]:
    """The words of an element's class, id and role."""
    return {word for found in _ATTRIBUTE.findall(attributes or "") for word in re.split(r"[\s_-]+", "".join(found[1:]).lower())}


def _marks_furniture(name: str, attributes: str) -> bool:
    return name not in ("html", "body", "main", "article") and bool(_words(attributes) & _FURNITURE_WORDS)


def _holds_article(page: str, at: int, name: str) -> bool:
    """Whether an article or main element starts within the element ``name`` whose content starts at ``at``."""
    if not _ARTICLE_START.search(page, at):
        return False
    depth = 1
    for mark in _MARKUP.finditer(page, at):
        inner = (mark[2] or "").lower()
        if inner in ("article", "main") and not mark[1]:
            return True
        if inner == name:
            depth += -1 if mark[1] else 1
            if not depth:
                return False
    return False


def streams(page: str | None) -> list[list[tuple[int, str]]]:
    """The runs of blocks outside the article, in page order; one run of BODY and FURNITURE where there is no article."""
    found: list[list[tuple[int, str]]] = [[]]
    held = list(blocks(page))
    around = AROUND if any(kind == ARTICLE for kind, _ in held) else BODY
    for kind, text in held:
        if kind != ARTICLE:
            found[-1].append((around if kind == AROUND else kind, text))
        elif found[-1]:
            found.append([])
    return [stream for stream in found if stream]


def substrings(stream: list[tuple[int, str]]) -> list[tuple[int, int, int]]:
    """(first token, token after the last, digest) of each substring that is boilerplate if it repeats.

    These are whole blocks, however short, and runs of ``LONG`` tokens around an
    article. Sentences of different articles share such runs, so in a page without a
    marked article only whole blocks and runs of ``LONG_IN_BODY`` count.
    """
    words, ends = [], [0]
    for _, text in stream:
        words += [word.encode() for word in text.split()]
        ends.append(len(words))
    found = {(i, i + LONG_IN_BODY) for a, b in zip(ends, ends[1:]) for i in range(a, b - LONG_IN_BODY + 1)}
    found |= {(a, b) for a, b in zip(ends, ends[1:]) if a < b}
    for edge in ends:  # the shortest runs of whole blocks from here on and up to here
        after, before = bisect_left(ends, edge + LONG), bisect_right(ends, edge - LONG)
        found |= {(edge, end) for end in ends[after:after + 1]} | {(start, edge) for start in ends[max(before - 1, 0):before]}
    if all(kind != BODY for kind, _ in stream):
        found |= {(i, i + LONG) for i in range(len(words) - LONG + 1)}
    return [(i, j, xxhash.xxh3_64_intdigest(b" ".join(words[i:j])) - (1 << 63)) for i, j in sorted(found)]


def unique_runs(stream: list[tuple[int, str]], repeated: set[int]) -> list[str]:
    """Text of the stream's blocks without repeated substrings and without marked furniture; "" where nothing is left."""
    covered = {k for i, j, digest in substrings(stream) if digest in repeated for k in range(i, j)}
    at, left = 0, []
    for kind, text in stream:
        words = text.split()
        left.append("" if kind == FURNITURE else " ".join(w for i, w in enumerate(words, at) if i not in covered))
        at += len(words)
    return left


def assemble(page: str | None, kept: dict[int, list[str]]) -> str:
    """Article blocks and, in page order, what is kept of the streams around them (by number of the stream)."""
    text, stream, within = [], -1, 0
    for kind, block in blocks(page):
        if kind == ARTICLE:
            text.append(block)
            within = 0
        else:
            stream += within == 0
            text.append(kept[stream][within] if stream in kept else "")
            within += 1
    return "\n".join(block for block in text if block)


_STREAM = T.ArrayType(T.StructType([T.StructField("kind", T.IntegerType()), T.StructField("text", T.StringType())]))


@F.pandas_udf(T.ArrayType(_STREAM))
def _streams(pages: pd.Series) -> pd.Series:
    return pd.Series([streams(p) for p in pages], dtype=object)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _substrings(found: pd.Series) -> pd.Series:
    return pd.Series([[digest for _, _, digest in substrings([(b["kind"], b["text"]) for b in s])] for s in found], dtype=object)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _unique_runs(found: pd.Series, repeated: pd.Series) -> pd.Series:
    return pd.Series([unique_runs([(b["kind"], b["text"]) for b in s], set(() if r is None else r))
                      for s, r in zip(found, repeated)], dtype=object)


@F.pandas_udf(T.StringType())
def _article(pages: pd.Series) -> pd.Series:
    return pd.Series([assemble(p, {}) for p in pages], dtype=object)


@F.pandas_udf(T.StringType())
def _assembled(pages: pd.Series, kept: pd.Series) -> pd.Series:
    return pd.Series([assemble(p, {} if k is None else {s["place"]: list(s["runs"]) for s in k})
                      for p, k in zip(pages, kept)], dtype=object)


def main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) as page_id, url, text.

    White space within a block becomes one space, blocks are joined by a line feed
    and character references are decoded. NULL or empty html gives an empty text.
    Rows with a NULL url form one host; repeated rows are treated alike, and a page
    is told apart from another by its ``page_id``.
    """
    spark, pages = pages.sparkSession, pages.select("page_id", "url", "html")
    name = F.coalesce(F.regexp_extract("url", "://([^/?#]*)", 1), F.lit("")).alias("host")
    page = F.xxhash64("page_id", "html").alias("page")
    around = pages.select("page_id", page, name, F.posexplode(_streams("html")).alias("place", "stream"))
    # pages without a marked article that share their longest block are copies of one article and count as one page
    body = F.filter("stream", lambda block: block["kind"] == BODY)
    longest = F.array_max(F.transform(body, lambda block: F.struct(F.length(block["text"]), block["text"].alias("text"))))
    source = F.when(F.size(body) > 0, F.xxhash64(longest["text"])).otherwise(F.xxhash64("page_id"))
    found = stage(around.groupBy("host", "stream").agg(F.min(source).alias("first"), F.max(source).alias("last")),
                  work_folder(spark, "streams"))
    dealt = found.select("host", "stream", "first", "last", F.explode(_substrings("stream")).alias("substring"))
    common = (dealt.groupBy("host", "substring").agg(F.min("first").alias("first"), F.max("last").alias("last"))
              .where("first <> last").select("host", "substring"))
    open_streams = F.exists("stream", lambda block: block["kind"] != FURNITURE)
    covered = (dealt.where(open_streams).join(common, ["host", "substring"]).groupBy("host", "stream")
               .agg(F.collect_set("substring").alias("repeated")))
    runs = found.where(open_streams).join(covered, ["host", "stream"], "left").select(
        "host", "stream", _unique_runs("stream", "repeated").alias("runs"))
    runs = stage(runs.where(F.exists("runs", lambda run: run != "")), work_folder(spark, "unique-runs"))
    if runs.isEmpty():  # nothing but articles is left, so no page has to travel
        return pages.select("page_id", "url", _article("html").alias("text"))
    kept = (around.where(open_streams).join(runs, ["host", "stream"]).groupBy("page")
            .agg(F.collect_set(F.struct("place", "runs")).alias("kept")))
    return pages.withColumn("page", page).join(kept, "page", "left").select(
        "page_id", "url", _assembled("html", "kept").alias("text"))
