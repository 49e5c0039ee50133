"""The main text of web pages by scoring the document tree.

Every paragraph earns points for its length and its commas and passes them on to the
elements around it, less with each level. An element's points count less the more of
its text is links. The best container is the article; neighbours that score well
or read like text belong to it. Menus, forms, adverts, notices, comments and the like
are left out wherever they stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regshift.llm import words

#: Elements without a place in the text of an article.
DROPPED = frozenset(
    "head script style noscript template svg math canvas iframe object audio video form button select textarea input "
    "nav footer aside menu dialog datalist map".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: An open element of the first kind ends when one of the second begins.
ENDED_BY = {
    "p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"}, "option": {"option"}, "head": {"body"}, **{h: HEADINGS for h in HEADINGS},
}
#: Elements that an unclosed one inside them can't reach out of.
WALLS = frozenset("table ul ol dl div article section main body html td th blockquote".split())
#: Words in an element's class, id or role that tell it is no part of the article.
ASIDE_NAMES = frozenset(
    "ad ads adbox advert advertisement advertising sponsor sponsored promo promotion banner sidebar comment comments commentlist disqus "
    "reply replies respond cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe signup share sharing "
    "social related recommended recommendations menu nav navbar navigation breadcrumb breadcrumbs pagination pager footer header masthead "
    "toolbar widget login search skip contentinfo complementary".split())
NAME = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")
#: Elements nested deeper hold nothing; what follows them stays in the element around them, as browsers do it.
DEEPEST = 512


class Element:
    __slots__ = ("tag", "aside", "parent", "depth", "children", "points", "length", "linked")

    def __init__(self, tag: str, attributes: list[tuple[str, str | None]], parent: Element | None):
        named = " ".join(value for key, value in attributes if key in ("class", "id", "role") and value)
        hidden = any(key == "hidden" or key == "aria-hidden" and value == "true" or key == "style" and re.search(r"display\s*:\s*none", value or "")
                     for key, value in attributes)
        self.tag, self.parent, self.depth = tag, parent, parent.depth + 1 if parent else 0
        self.aside = hidden or bool(named) and any(name.lower() in ASIDE_NAMES for name in NAME.findall(named))
        self.children: list[Element | str] = []
        self.points, self.length, self.linked = 0.0, 0, 0

    def inside(self, *tags: str) -> Element | None:
        """The nearest element around this one, itself included, with one of the tags."""
        at: Element | None = self
        while at and at.tag not in tags:
            at = at.parent
        return at


class _Builder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", [], None)
        self.order = [self.root]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body") and any(element.tag == tag for element in self.order):
            return
        at: Element | None = self.at
        while at and at.tag not in WALLS:
            if tag in ENDED_BY.get(at.tag, ()):
                self.at = at.parent or self.root
            at = at.parent
        if self.at.tag in ("li", "td", "th", "dt", "dd") and tag in ENDED_BY[self.at.tag]:
            self.at = self.at.parent or self.root
        element = Element(tag, attrs, self.at)
        self.at.children.append(element)
        self.order.append(element)
        if tag not in VOID and element.depth < DEEPEST:
            self.at = element

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        at: Element | None = self.at
        while at and at.tag != tag:
            at = None if at.tag in WALLS and tag not in WALLS else at.parent
        if at and at.parent:
            self.at = at.parent

    def handle_data(self, data: str) -> None:
        self.at.children.append(data)


def _containers(elements: list[Element]) -> set[int]:
    """The forms that only wrap a page: they hold its title or article, or most of its paragraphs."""
    paragraphs: dict[int, int] = {}
    found, total = set(), 0
    if not any(element.tag == "form" for element in elements):
        return found
    for element in elements:
        if element.tag in ("h1", "article", "main", "p"):
            total += element.tag == "p"
            form = element.inside("form")
            while form:
                if element.tag == "p":
                    paragraphs[id(form)] = paragraphs.get(id(form), 0) + 1
                else:
                    found.add(id(form))
                form = form.parent and form.parent.inside("form")
    return found | {form for form, count in paragraphs.items() if 2 * count > total}


def _pruned(elements: list[Element]) -> list[Element]:
    """The elements that can be part of an article, parents first; all others leave the tree."""
    titled = set()
    for element in elements:
        if element.tag in ("h1", "main"):
            at = element.parent
            while at and id(at) not in titled:
                titled.add(id(at))
                at = at.parent
    containers = _containers(elements)
    kept, gone = [], set()
    for element in elements:
        parent = element.parent
        drop = parent is not None and (
            id(parent) in gone or element.tag in DROPPED and id(element) not in containers
            or element.tag == "label" and element.inside("form")
            or element.tag == "header" and not element.inside("article", "main")
            or element.aside and element.tag != "body" and id(element) not in titled)
        if drop:
            gone.add(id(element))
        else:
            kept.append(element)
    for element in kept:
        element.children = [x for x in element.children if isinstance(x, str) or id(x) not in gone]
    return kept


def _score(elements: list[Element]) -> None:
    for element in reversed(elements):
        own = " ".join("".join(x for x in element.children if isinstance(x, str)).split())
        inner = [x for x in element.children if not isinstance(x, str)]
        element.length = len(own) + sum(x.length for x in inner)
        element.linked = element.length if element.tag == "a" else sum(x.linked for x in inner)
        text = own + "".join(" " * x.length for x in inner if x.tag not in BLOCKS)
        if element.tag in BLOCKS and element.tag not in HEADINGS and text:
            points = 1 + own.count(",") + min(len(text) / 100, 3)
            at, level = element if element.tag not in ("p", "li", "td", "pre") else element.parent, 1
            while at and level <= 4:
                at.points += points / level
                at, level = at.parent, level + 1


def _value(element: Element) -> float:
    return element.points * (1 - element.linked / element.length) if element.length else 0.0


def _article(elements: list[Element]) -> list[Element]:
    """The best container, or it and those of its neighbours that belong to it."""
    best = max(elements, key=_value)
    whole = best.inside("article") or best.inside("main")
    while whole:
        best, whole = whole, whole.parent and whole.parent.inside("article")
    if not best.parent or best.tag == "body":
        return [best]
    least = max(1.0, 0.2 * _value(best))
    return [x for x in best.parent.children if not isinstance(x, str) and (
        x is best or x.tag in HEADINGS or _value(x) >= least or x.tag == "p" and x.length > 0 and x.linked < 0.25 * x.length)]


def _blocks(parts: list[Element]) -> list[str]:
    """The text of each block in page order, white space turned into single spaces."""
    out: list[str] = []
    line: list[str] = []

    def end() -> None:
        if text := " ".join("".join(line).split()):
            out.append(text)
        line.clear()

    todo: list[Element | str | None] = [*reversed(parts)]
    while todo:
        item = todo.pop()
        if item is None:
            end()
        elif isinstance(item, str):
            line.append(item)
        elif item.tag == "br":
            line.append(" ")
        else:
            if item.tag in BLOCKS:
                end()
                todo.append(None)
            todo.extend(reversed(item.children))
    end()
    return out


def main_text(html: str | None) -> str:
    """The article of a page, one block a line; empty if the page is null or has no text."""
    builder = _Builder()
    builder.feed(html or "")
    builder.close()
    elements = _pruned(builder.order)
    _score(elements)
    return "\n".join(_blocks(_article(elements)))


def extract(pages: DataFrame, id_column: str = "page_id") -> DataFrame:
    """(id, url, text) of every page, from its whole ``html``.

    Character references are decoded. A null or empty page, or one without an article, has an empty text.
    Other columns are ignored; repeated rows give repeated rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words.pieces(batch, "html"):
                yield pa.RecordBatch.from_arrays(
                    [piece.column("id"), piece.column("url"), pa.array([main_text(html) for html in piece.column("html").to_pylist()], pa.string())],
                    ["id", "url", "text"])

    kind = pages.schema[id_column].dataType.simpleString()
    return pages.select(F.col(id_column).alias("id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")) \
        .mapInArrow(run, f"id {kind}, url string, text string").withColumnRenamed("id", id_column)
