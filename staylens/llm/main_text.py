"""Main text of web pages by scoring the element tree.

Every paragraph earns points for its length and its commas, less the share of its
text that is links, and passes them on to its ancestors: all to the nearest
container, half to the next, then less. The container with the most points shows
where the article is. If it stands in an article or main element, that whole element
is the article, whatever its parts score; siblings that score well are kept with it.
Menus, page headers and footers, sidebars, forms, notices, adverts and reader
comments are left out wherever they stand. A class name or a form that spans the page
does not make the page furniture.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from html.parser import HTMLParser
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that never hold article text.
DROPPED = {"head", "script", "style", "noscript", "template", "nav", "footer", "aside", "button",
           "select", "textarea", "iframe", "object", "svg", "canvas", "dialog", "menu"}
# Words in a class or id that mark page furniture.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert|adverts|advertisement|banner|breadcrumb|breadcrumbs|comment|comments|consent|"
    r"cookie|cookies|disqus|footer|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|outbrain|pagination|"
    r"popup|promo|related|respond|share|sharing|sidebar|skip|social|sponsor|sponsored|subscribe|taboola|widget)(?:$|[\s_-])", re.I)
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
PARAGRAPHS = {"p", "pre", "li", "dd", "dt", "td", "th", "blockquote", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6"}
# How many ancestors of a paragraph's container share in its points.
LEVELS = 5
# Points that an element starts with.
HEAD_START = {"article": 25, "main": 15, "div": 5, "section": 5, "ul": -3, "ol": -3, "table": -3}


class Element:
    """``dropped`` never holds text of the article; ``marked`` only looks as if it did not.
    ``block`` is the nearest element around that is not part of a line."""

    __slots__ = ("tag", "parent", "block", "dropped", "marked", "in_article", "headed", "chars", "score", "kept")

    def __init__(self, tag: str, parent: Element | None, dropped: bool = False, marked: bool = False):
        self.tag, self.parent, self.dropped, self.marked = tag, parent, dropped, marked
        self.block: Element = parent.block if parent and tag in INLINE else self
        self.in_article = tag in ("article", "main") or parent is not None and parent.in_article
        self.headed, self.chars, self.score, self.kept = tag in ("main", "h1") or tag == "article" and not marked, 0, 0.0, False

    def ancestors(self) -> Iterator[Element]:
        at: Element | None = self
        while at is not None:
            yield at
            at = at.parent


class Page(HTMLParser):
    """Collects blocks of text, each with the element that holds it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.at = self.root = Element("", None)
        self.elements = [self.root]
        self.open: Counter[str] = Counter()
        self.blocks: list[tuple[Element, str, int]] = []
        self.parts: list[str] = []
        self.linked = self.links = 0

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text and not self.at.dropped:
                self.blocks.append((self.at.block, text, min(self.linked, len(text))))
                self.at.block.chars += len(text)
            self.parts = []
        self.linked = 0

    def leave(self, element: Element) -> None:
        """Go on behind ``element``, which ends with all that is open in it."""
        while self.at is not element:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent
        self.open[element.tag] -= 1
        self.at = element.parent

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.end_block()
        if tag in EMPTY:
            return
        if tag not in INLINE:
            closes = {"li": "li", "td": "td", "th": "td", "tr": "tr"}.get(tag, "p")
            if self.at.block.tag == closes or tag == "li" and self.at.block.tag == "p":
                self.leave(self.at.block)
        known = dict(attrs)
        marks = f"{known.get('class') or ''} {known.get('id') or ''}"
        whole = tag in ("html", "body", "article", "main")
        dropped = (self.at.dropped or tag in DROPPED or tag == "header" and not self.at.in_article
                   or not whole and ((known.get("role") or "").lower() in ROLES or "hidden" in known))
        self.at = Element(tag, self.at, dropped, tag == "form" or bool(FURNITURE.search(marks)))
        self.elements.append(self.at)
        self.open[tag] += 1
        self.links += tag == "a"

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        if not self.open[tag]:
            return
        for element in self.at.ancestors():
            if element.tag == tag:
                self.links = max(0, self.links - (tag == "a"))
                self.leave(element)
                return
            if tag in INLINE and element.tag not in INLINE:
                return

    def handle_data(self, data):
        self.parts.append(data)
        self.linked += len(data) if self.links else 0


def leave_out_furniture(page: Page) -> list[tuple[Element, str, int]]:
    """The blocks of text outside elements whose class, id or tag marks them as furniture. An
    element with over half of the text is none if it has the article or its headline."""
    for element in reversed(page.elements[1:]):
        element.parent.chars += element.chars
        element.parent.headed |= element.headed
    half = page.root.chars / 2

    def left(spared: Callable[[Element], bool]) -> list[tuple[Element, str, int]]:
        out = set()
        for element in page.elements:
            if element.parent in out or element.marked and element.tag not in ("html", "body", "article", "main") and not (element.chars > half and spared(element)):
                out.add(element)
        return [block for block in page.blocks if block[0] not in out]

    return left(lambda element: element.headed) or left(lambda element: True)


def whole_article(element: Element) -> Element:
    """The outermost article element around ``element``, else the main element, else itself."""
    for tag in ("article", "main"):
        around = [x for x in element.ancestors() if x.tag == tag]
        if around:
            return around[-1]
    return element


def main_text(html: str | None) -> str:
    """The article of one page: blocks in page order joined by a space, white space
    inside a block turned into one space. Empty when there is none."""
    page = Page()
    page.feed(html or "")
    if re.match("<[A-Za-z/!?]", page.rawdata):
        page.rawdata = ""  # a tag that the page ends in
    page.close()
    page.end_block()
    blocks = leave_out_furniture(page)
    if not blocks:
        return ""
    started: dict[Element, None] = {}
    for holder, text, linked in blocks:
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked / len(text))
        container = holder.parent if holder.tag in PARAGRAPHS and holder.parent else holder
        for level, element in enumerate(islice(container.ancestors(), LEVELS + 1)):
            if element not in started:
                started[element] = None
                element.score += HEAD_START.get(element.tag, 0)
            element.score += points / (1, 2)[level] if level < 2 else points / (3 * level)
    best = max(started, key=lambda element: element.score)
    enough = max(10.0, best.score * 0.2)
    best = whole_article(best)
    for element in started:
        element.kept = element is best or element.parent is best.parent and element.score >= enough
    best.kept = True
    for element in page.elements[1:]:
        element.kept |= element.parent.kept
    out = []
    for holder, text, linked in blocks:
        beside = holder.parent is best.parent and holder.tag == "p" and len(text) > 80 and linked < len(text) / 4
        if beside or holder.kept:
            out.append(text)
    return " ".join(out)


def extract_main_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """``pages`` with the article of each page in ``text_column`` instead of its html.

    One output row per input row. Null and empty html give an empty text, and html
    that ends in the middle of a tag or reference is read as far as it goes. An
    existing column named ``text_column`` is replaced. Pages of any length and depth are
    read whole.
    """
    kept = [c for c in pages.columns if c not in (html_column, text_column)]
    rows = pages.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{html_column}`").cast("string").alias(text_column))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = pa.array([main_text(x.as_py()) for x in part.column(len(kept))], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], texts], names=part.schema.names)

    return rows.mapInArrow(extract, rows.schema)
