"""The main text of web pages, by the distribution of text over their blocks.

Markup is stripped first. What it names as something else than the article
(menus, footers, sidebars, adverts, forms, comments, ...) goes with it, unless
the article itself stands in there. The rest is a list of blocks, the lines of the page; where one section ends and another
begins, empty lines lie between. For each line the lengths of
the next few are summed, link texts not counted. Where a sum surges, text
begins, and where the sums dive to nothing, it ends. The main text reaches from the
start of the first surge to the last dive, and where it ends inside an article element, on to
that element's edge. Every block between those points is kept, short ones and lists of links too.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WINDOW = 3  # lines in a sum
_GAP = 2  # empty lines in which the sums dive
_SURGE = 100  # characters that a window holds in a surge; half of the page's largest sum if that is less
_FAIR = 0.25  # share of a page's text from which its only articles aren't teasers

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|select|iframe|svg|title|head(?!er))\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attributes>(?:[^>"']++|"[^"]*"|'[^']*')*+)>"""
    r"|<[a-zA-Z/!?][^>]*(?:>|\Z)", re.S | re.I)
#: Elements that never hold the article.
_OTHER = {"nav", "footer", "aside", "form", "button", "menu", "dialog", "object", "audio", "video"}
#: Those of them that never wrap a whole page either.
_ALWAYS_OTHER = _OTHER - {"form", "object", "dialog"}
#: Whole words of class, id or role that say the same; what only mentions a side part, as with-sidebar does, isn't one.
_OTHER_NAMES = re.compile(
    r"(?:^|\s)(?:(?:site|page|main|global|top|bottom|left|right|header|primary|secondary|post|entry|article|blog|user|mobile|cookie)[_-]+)*"
    r"(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|respond|replies|disqus|cookies?|consent|gdpr|notice|"
    r"menu|nav|navbar|navigation|footer|masthead|sidebar|side|aside|widgets?|promo\w*|sponsor\w*|related|recommend\w*|"
    r"share|sharing|social|subscribe|newsletter|popup|modal|login|search|pagination|pager|copyright|complementary|contentinfo)"
    r"(?:[_-]+(?:\d+|ad|area|banner|bar|block|body|box|button|buttons|container|content|footer|form|inner|items?|left|links?|list|"
    r"menu|message|nav|notice|panel|popup|posts?|primary|right|secondary|section|slot|text|top|unit|widgets?|wrap|wrapper))*(?:$|\s)", re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:$|[\s=])|display\s*:\s*none""", re.I)
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
           "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
           "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements whose start and end each leave an empty line.
_SECTIONS = {"div", "section", "header", "article", "main", "hr"}
_HEADINGS = {"h1", "h2", "h3"}
#: A copyright line in a section of its own at the end of an article.
_NOTICE = re.compile(r"(?:©|\(c\)|copyright\b|all rights reserved).{0,200}", re.I)
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}


def _is_other(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _OTHER or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    return any(_OTHER_NAMES.search(x.strip("\"'")) for x in _NAMES.findall(attributes)) or bool(_HIDDEN.search(attributes))


class _Extents:
    """Where the elements of a page end, and which of them hold its article."""

    def __init__(self, html: str):
        self.ends: dict[int, int] = {}  # of closed elements, by the place of their start tag
        self.texts = [(0, 0)]  # place, and length of the text before it
        self.articles: list[int] = []
        self.mains: list[int] = []
        opened: dict[str, list[int]] = {}
        at = total = 0
        for m in _MARKUP.finditer(html):
            total += m.start() - at
            at = m.end()
            self.texts.append((m.start(), total))
            tag = (m["tag"] or "").lower()
            if not tag or tag in _VOID:
                continue
            if m["end"] != "/":
                opened.setdefault(tag, []).append(m.start())
                if tag in ("article", "main"):
                    (self.articles if tag == "article" else self.mains).append(m.start())
            elif opened.get(tag):
                self.ends[opened[tag].pop()] = m.start()
        self.total = total + len(html) - at

    def hold_article(self, start: int) -> bool:
        """Whether an element holds the main element, all articles and a fair part of the
        text, or, on a page that names neither, most of the text."""
        end = self.ends[start]
        if any(start < place < end for place in self.mains):
            return True
        if not all(start < place < end for place in self.articles) or self.mains:
            return False
        before, after = (self.texts[bisect_left(self.texts, (place, 0))][1] for place in (start, end))
        return after - before > self.total * (_FAIR if self.articles else 0.5)


def page_blocks(html: str) -> list[tuple[str, int, int, int, bool]]:
    """Blocks of a page without what isn't article: (text, length outside links,
    number of the article or main element that it stands in or 0, empty lines before it,
    whether it is a heading)."""
    blocks: list[tuple[str, int, int, int, bool]] = []
    parts: list[str] = []
    articles = [0]  # those that are open
    plain, links, found, at, gap = 0, 0, 0, 0, 0
    heading = False
    extents: _Extents | None = None
    hidden_to = -1  # where the element being left out ends

    def end_if_other(start: int, tag: str) -> int:
        """The end of an element to leave out; -1 if it stays, as what nothing closes does."""
        nonlocal extents
        extents = extents or _Extents(html)
        if start not in extents.ends or tag not in _ALWAYS_OTHER and extents.hold_article(start):
            return -1
        return extents.ends[start]

    def close_block() -> None:
        nonlocal plain, gap
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append((text, plain, articles[-1], gap, heading))
            gap = 0
        parts.clear()
        plain = 0

    def take(end: int) -> None:
        nonlocal plain
        if hidden_to < 0 and end > at:
            parts.append(html[at:end])
            if not links:
                plain += len(html[at:end].strip())

    for m in _MARKUP.finditer(html):
        take(m.start())
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        closing = m["end"] == "/"
        if hidden_to >= 0:
            if m.start() >= hidden_to:
                hidden_to = -1
            continue
        if tag == "a":
            links = 0 if closing else 1
        if tag in _INLINE:
            if tag == "br":
                parts.append(" ")
            if closing or tag in _VOID or not _is_other(tag, m["attributes"], len(articles) > 1):
                continue
        else:
            close_block()
            heading = tag in _HEADINGS and not closing
        if tag in ("article", "main"):
            if not closing:
                found += 1
                articles.append(found)
            elif len(articles) > 1:
                articles.pop()
        elif not closing and tag not in _VOID and _is_other(tag, m["attributes"], len(articles) > 1):
            hidden_to = end_if_other(m.start(), tag)
        if hidden_to < 0 and tag in _SECTIONS:
            gap += 1
    take(len(html))
    close_block()
    return blocks


def main_text(html: str) -> str:
    """The article's blocks, one a line; empty if the page has none."""
    blocks = page_blocks(html)
    if any(inside for _, _, inside, _, _ in blocks):
        blocks = [b for b in blocks if b[2]]
    if not blocks:
        return ""
    lengths = np.array([plain for _, plain, _, _, _ in blocks])
    if not lengths.any():  # nothing but links: only a named article is one
        return "\n".join(b[0] for b in blocks if b[2])
    line = np.cumsum([1 + gap for _, _, _, gap, _ in blocks])
    total = np.concatenate([[0], np.cumsum(lengths)])
    sums = total[np.searchsorted(line, line + _WINDOW)] - total[:-1]
    surges = np.flatnonzero((sums >= min(_SURGE, sums.max() / 2)) & (lengths > 0))
    first, last = surges[0], surges[-1]
    # A section goes on to the next gap, and a heading after it begins one more.
    while last + 1 < len(blocks) and (blocks[last + 1][3] < _GAP or blocks[last + 1][4]):
        last += 1
    while first and blocks[first][3] < _GAP:
        first -= 1
    of_article = [b[2] for b in blocks]
    if of_article[last]:
        last = len(blocks) - 1 - of_article[::-1].index(of_article[last])
        while last > first and blocks[last][3] >= _GAP and _NOTICE.fullmatch(blocks[last][0]):
            last -= 1
    while not lengths[last] and not of_article[last]:
        last -= 1
    if of_article[first]:
        first = of_article.index(of_article[first])
    while not lengths[first] and not blocks[first][4] and not of_article[first]:
        first += 1
    # A title may stand in a section of its own, with a line or two below it.
    titles = [i for i in range(max(0, first - _WINDOW), first) if blocks[i][4]]
    first = titles[0] if titles else first
    return "\n".join(b[0] for b in blocks[first:last + 1])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            texts = [main_text(html) if html else "" for html in part.column("html").to_pylist()]
            yield pa.record_batch({
                "page_id": part.column("page_id"), "url": part.column("url"),
                "text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())})


def extract_pages(pages: DataFrame) -> DataFrame:
    """One row per input row: ``page_id``, ``url``, ``text`` and ``n_chars``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    White space inside a block, line breaks too, counts as one blank. A page that is
    null, empty or has no article gives an empty text. Repeated rows each get
    their result.
    """
    read = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return read.mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
