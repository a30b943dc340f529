"""The main text of web pages, by the density of text among the tags.

1. A page is read as a stream of parser events. Every block of text (a paragraph, heading,
   list item or cell) becomes one line, with the tags around it and the part of it in links.
   Elements that say they are something else, such as navigation, forms or comments, are
   left out with all they hold.
2. The ratios of text to tags are smoothed over neighbouring lines by a Gaussian kernel, so a
   short paragraph between long ones counts as dense, and a long line among links does not.
3. The threshold that best parts the smoothed ratios into two clusters marks the dense lines.
4. The content region is the smallest part of the page that holds nearly all dense text and
   whole sections. All its lines are returned, the short ones too.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelake.llm.columns import per_batch, unused

#: Elements without content of their own.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text.
_ASIDE = frozenset("aside button canvas dialog footer form iframe math menu nav noscript object script select style svg "
                   "template textarea title".split())
#: Elements whose text is part of the line around it.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr output q ruby rp rt s samp "
                    "small span strike strong sub sup time tt u var".split())
#: A start tag of the first kind closes an open element of the second kind, as end tags may be left out.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
           "tbody": {"thead", "tbody", "tr", "td", "th"}, "option": {"option"}}
#: An element is not closed from within one of these by a tag outside of it.
_HOLDS = frozenset("article aside blockquote body div dl footer form header main nav ol section table td th ul".split())
_ARTICLE = frozenset({"article", "main"})

#: Words in a class, id or role that name something other than main text, wherever it stands.
_OTHER = frozenset("ad ads adsense advert advertisement advertising adverts breadcrumb breadcrumbs comment comments consent contentinfo "
                   "cookie cookies disqus login modal nav navbar navigation newsletter pagination pager popup promo promotion "
                   "recommended related replies respond search share sharing sidebar signup skip social sponsor sponsored "
                   "subscribe subscription toolbar widget widgets".split())
#: Words that do so unless the name also speaks of the article, as in "post-header".
_FRAME = frozenset("alert banner bottom complementary disclaimer footer gdpr header masthead menu notice notices notification "
                   "topbar".split())
_OWN = frozenset("article body content entry main page post story text title wrapper".split())
#: A page's outer elements often say what they have, not what they are: "has-sidebar".
_HAS = frozenset("has no with without".split())
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Width of the smoothing kernel in lines.
SIGMA = 1.0
#: Least share of the dense text that the content region holds.
REGION_SHARE = 0.8


def _is_other(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    """Whether an element holds something other than main text, by its tag and names."""
    if tag in _ASIDE or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body", "main"):
        return False
    for name, value in attrs:
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (
                name == "style" and value and "display:none" in value.replace(" ", "").lower()):
            return True
        if name in ("class", "id", "role") and value:
            for token in value.split():
                words = {w.lower() for w in _NAME.findall(token)}
                if not words & _HAS and (words & _OTHER or (words & _FRAME and not words & _OWN)):
                    return True
    return False


@dataclass
class Element:
    tag: str
    parent: int
    other: bool
    article: bool


@dataclass
class Line:
    text: str
    tags: int
    linked: int
    block: int


@dataclass
class _Open:
    parts: list[str] = field(default_factory=list)
    tags: int = 0
    linked: int = 0
    block: int = 0


class PageReader(HTMLParser):
    """Collects the lines of one page in ``lines`` and its block elements in ``elements``.

    Only elements that form blocks or hold other things are kept open. Text in what is not
    main text is dropped as it is read."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", -1, False, False)]
        self.stack = [0]
        self.lines: list[Line] = []
        self.links = 0
        self.open = _Open()

    def _end_line(self) -> None:
        text = " ".join("".join(self.open.parts).split())
        if text:
            self.lines.append(Line(text, self.open.tags, self.open.linked, self.open.block))
            self.open = _Open()
        else:
            self.open.parts.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.open.tags += 1
        if tag == "br":
            self.open.parts.append(" ")
        if tag == "a":
            self.links = 1  # links can't lie within each other
        top = self.elements[self.stack[-1]]
        if tag in _VOID:
            if tag == "hr":
                self._end_line()
            return
        if tag in _INLINE:
            if not top.other and not _is_other(tag, attrs, top.article):
                return
        else:
            self._end_line()
            self._close_open({"p", *_CLOSES.get(tag, ())})
            top = self.elements[self.stack[-1]]
        other = top.other or _is_other(tag, attrs, top.article)
        self.elements.append(Element(tag, self.stack[-1], other, top.article or tag in _ARTICLE))
        self.stack.append(len(self.elements) - 1)

    def _close_open(self, tags: set[str]) -> None:
        """Close elements of ``tags`` that are still open in the innermost holding element."""
        for depth in range(len(self.stack) - 1, 0, -1):
            tag = self.elements[self.stack[depth]].tag
            if tag in tags:
                del self.stack[depth:]
            elif tag in _HOLDS:
                break

    def handle_endtag(self, tag: str) -> None:
        self.open.tags += 1
        if tag == "a":
            self.links = 0
        if tag not in _INLINE:
            self._end_line()
        for depth in range(len(self.stack) - 1, 0, -1):
            open_tag = self.elements[self.stack[depth]].tag
            if open_tag == tag:
                del self.stack[depth:]
                break
            if tag in _INLINE and open_tag not in _INLINE:
                break

    def handle_data(self, data: str) -> None:
        top = self.stack[-1]
        if self.elements[top].other:
            return
        if not self.open.parts or not self.open.block:
            self.open.block = top
        self.open.parts.append(data)
        if self.links:
            self.open.linked += len(data)


def smoothed(values: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """Gaussian means over neighbouring values; beyond the ends there is nothing to weigh."""
    reach = int(3 * sigma + 0.5)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    middle = slice(reach, reach + len(values))
    return np.convolve(values, kernel)[middle] / np.convolve(np.ones(len(values)), kernel)[middle]


def threshold(values: np.ndarray) -> float:
    """The least value of the upper of two clusters: the cut with the greatest variance between
    its sides. Equal values are one cluster."""
    ordered = np.sort(values)
    n = np.arange(1, len(values))
    below = np.cumsum(ordered)[:-1]
    between = n * (len(values) - n) * (below / n - (ordered.sum() - below) / (len(values) - n)) ** 2
    between[ordered[1:] == ordered[:-1]] = 0
    return float(ordered[int(between.argmax()) + 1]) if len(between) and between.max() > 0 else float(ordered[0])


def _region(page: PageReader, dense: np.ndarray) -> int:
    """The element that holds the content: the innermost one around most of the dense text,
    widened to the article it lies in, from a section to what it is a section of, or by
    neighbours that are mostly dense as well."""
    elements, lines = page.elements, page.lines
    size, dense_size = np.zeros(len(elements)), np.zeros(len(elements))
    for line, is_dense in zip(lines, dense):
        # A paragraph is no region: its section is.
        at = line.block if elements[line.block].tag in _ARTICLE | {"section", "body", ""} else elements[line.block].parent
        size[at] += len(line.text)
        dense_size[at] += len(line.text) * is_dense
    for i in range(len(elements) - 1, 0, -1):
        size[elements[i].parent] += size[i]
        dense_size[elements[i].parent] += dense_size[i]
    # An element stands after all that it lies in, so the last one is the innermost.
    region = int(np.flatnonzero(dense_size >= REGION_SHARE * dense_size[0])[-1])
    at = region
    while at > 0:
        if elements[at].tag in _ARTICLE:
            region = at
        at = elements[at].parent
    while elements[region].tag not in _ARTICLE | {"body", ""}:
        parent = elements[region].parent
        more, more_dense = size[parent] - size[region], dense_size[parent] - dense_size[region]
        if elements[region].tag != "section" and more and more_dense < more / 2:
            break
        region = parent
    return region


def main_text(html: str | None) -> str:
    """The main text of a page, a line for each block; empty if there is none."""
    if not html:
        return ""
    page = PageReader()
    page.feed(html)
    page.close()
    page._end_line()
    if not page.lines:
        return ""
    # Text in links counts for little: menus are links, and articles have some.
    ratio = np.array([(len(x.text) - 0.9 * min(x.linked, len(x.text))) / max(x.tags, 1) for x in page.lines])
    values = smoothed(np.log1p(ratio))
    dense = values >= threshold(values)
    region = _region(page, dense)
    inside = np.zeros(len(page.elements), bool)
    inside[region] = True
    for i in range(region + 1, len(inside)):
        inside[i] = inside[page.elements[i].parent]
    whole = page.elements[region].article
    # Outside of an article element, lines that are links and not dense are menus without a name.
    kept = [x.text for x, d in zip(page.lines, dense) if inside[x.block] and (whole or d or x.linked < 0.5 * len(x.text))]
    return "\n".join(kept)


def with_main_text(df: DataFrame, name: str = "text", html_col: str = "html") -> DataFrame:
    """``df`` with a column ``name``, the main text of each whole page; empty for a null or
    empty page and for one without main text. Every row is kept, repeated ones too. If ``df``
    has a column ``name``, it is replaced."""
    new = unused(df, "_main")
    extract = per_batch(lambda pages: pa.array([main_text(p.as_py()) for p in pages], pa.string()), "string")
    found = df.withColumn(new, extract(F.col(html_col)))
    return found.select(*[F.col(c) for c in df.columns if c.lower() != name.lower()], F.col(new).alias(name))


def main_text_report(df: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row for each row of ``df``: ``id_col``, ``url_col``, text, n_chars in code points."""
    pages = df.select(F.col(id_col).alias("_id"), F.col(url_col).alias("_url"), F.col(html_col).alias("_html"))
    return with_main_text(pages, "text", "_html").select(
        F.col("_id").alias(id_col), F.col("_url").alias(url_col), "text", F.char_length("text").cast("bigint").alias("n_chars"))
