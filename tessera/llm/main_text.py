"""Main text of web pages by tree scoring.

Each block of text passes points for its length and commas to the elements
around it, fewer the farther up.  An element's points are discounted by the
share of its text that lies in links.  The element with the most points is
the article; neighbours with enough points of their own belong to it, and so
do headlines, paragraphs, lists and the like beside it.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"|<(?P<raw>script|style|textarea|title|noscript|template|iframe|svg|select)\b(?:[^\"'>]++|\"[^\"]*+\"|'[^']*+')*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^\"'>]++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>",
    re.I | re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_NAME_PART = re.compile(r"[a-z]+")

#: Elements that start a block of text of their own.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements whose start closes an open one of the same group, up to the nearest element that may hold them.
_ALTERNATIVES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
                 "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
#: Elements that never belong to an article, and names of classes, ids and roles that say the same.
BESIDE = frozenset("nav footer aside form menu dialog head".split())
BESIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer "
    "disqus footer login menu modal nav navbar navigation newsletter notice notices popup promo promotion related replies responses "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Of these names, those of texts that can be longer than the article.
_FOREIGN_NAMES = frozenset("comment comments consent cookie cookies disclaimer disqus related replies responses".split())
#: Words that may stand beside a listed one in a name, as in site-footer; others change its sense, as in has-sidebar.
_FILLERS = frozenset(
    "area article articles bar block bottom box button buttons container entry inner item items left link links list main outer page post posts "
    "primary right secondary section site top wrap wrapper".split())
_HEADERS = frozenset({"header", "masthead"})  # beside an article; inside one they hold its headline
_ARTICLES = frozenset({"article", "main"})
_PARAGRAPHS = frozenset("p pre li td th dd dt blockquote h1 h2 h3 h4 h5 h6".split())  # pass their points on
_TEXTS = frozenset("p pre blockquote h1 h2 h3 h4 h5 h6 hgroup ul ol dl table figure".split())  # beside the best element, they belong to it
_WHOLE_PAGE = frozenset({"", "html", "body", *_ARTICLES})


@dataclass
class Element:
    tag: str
    parent: Element | None
    beside: bool = False  # this element or one around it is no part of an article
    in_article: bool = False
    names: frozenset[str] = frozenset()  # words in its names that put it beside the article
    holds: frozenset[str] = frozenset()  # article and main, if they are inside
    own_chars: int = 0  # of text outside links
    points: float = 0.0
    chars: int = 0
    link_chars: int = 0
    children: list[Element] = field(default_factory=list)

    @property
    def score(self) -> float:
        return self.points * (1 - self.link_chars / self.chars) if self.chars else 0.0


@dataclass
class Block:
    element: Element
    text: str
    link_chars: int


def _names_beside(tag: str, attributes: str, parent: Element) -> frozenset[str]:
    """Words in an element's names by which it is no part of an article."""
    if tag in _WHOLE_PAGE:
        return frozenset()
    listed = BESIDE_NAMES if parent.in_article else BESIDE_NAMES | _HEADERS
    found = {tag} & listed
    for m in _NAMES.finditer(attributes or ""):
        for name in (m[1] or m[2] or m[3] or "").lower().split():
            parts = set(_NAME_PART.findall(name))
            if parts <= listed | _FILLERS:
                found |= parts & listed
    return frozenset(found)


def _set_aside(root: Element, blocks: list[Block]) -> None:
    """Mark the elements that their names put beside the article, with all inside.

    Names don't count for an element that holds the page's <main>, its only
    articles or, if it has none, most of its text.
    """
    for block in blocks:
        up: Element | None = None if block.element.beside else block.element
        while up:
            up.own_chars += len(block.text) - block.link_chars
            up = up.parent
    free, todo = False, [root]
    while todo and not free:  # an article outside all named elements
        here = todo.pop()
        free = here.tag in _ARTICLES
        todo += [e for e in here.children if not e.beside and not e.names]
    todo = [root]
    while todo:
        here = todo.pop()
        if here.names and not here.beside:
            needed = "main" in here.holds or not free and (bool(here.holds) or not root.holds and 2 * here.own_chars > root.own_chars)
            here.beside = not needed or bool(here.names & _FOREIGN_NAMES)
        for e in here.children:
            e.beside = e.beside or here.beside
        todo += here.children


def parse(page: str) -> tuple[Element, list[Block]]:
    """Tree of block elements, and the blocks of text in page order; inline elements only matter as links."""
    root = here = Element("", None)
    blocks: list[Block] = []
    parts: list[str] = []
    link, linked, at = 0, 0, 0

    def finish() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(here, text, min(linked, len(text))))
        parts.clear()
        linked = 0

    def say(text: str) -> None:
        nonlocal linked
        text = html.unescape(text) if "&" in text else text
        parts.append(text)
        linked += len(text) if link else 0

    marked = page.rfind(">") + 1  # no markup ends beyond it
    for m in _MARKUP.finditer(page, 0, marked):
        if m.start() > at:
            say(page[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "br":
            parts.append(" ")
        elif tag == "a":
            link = 0 if m["close"] else 1
        elif tag in BLOCKS:
            finish()
            if m["close"]:
                found = here
                while found.parent and found.tag != tag:
                    found = found.parent
                here = found.parent or here
                continue
            if here.tag == "p" or here.tag in ("h1", "h2", "h3", "h4", "h5", "h6") and tag[0] == "h" and tag[1:].isdigit():
                here = here.parent
            if tag in _ALTERNATIVES:
                same, holders = _ALTERNATIVES[tag]
                found = here
                while found.parent and found.tag not in same and found.tag not in holders:
                    found = found.parent
                here = found.parent if found.tag in same else here
            if tag != "hr":
                new = Element(tag, here, here.beside or tag in BESIDE, here.in_article or tag in _ARTICLES, _names_beside(tag, m["attributes"], here))
                here.children.append(new)
                up = here if tag in _ARTICLES and not new.beside else None
                while up:
                    up.holds |= {tag}
                    up = up.parent
                here = new
    say(page[at:].partition("<!--")[0])
    finish()
    _set_aside(root, blocks)
    return root, blocks


def main_text(page: str | None) -> str:
    """Blocks of the article, joined by line breaks; empty if the page has none."""
    root, blocks = parse(page or "")
    blocks = [b for b in blocks if not b.element.beside]
    candidates: dict[int, Element] = {}
    for block in blocks:
        points, share, scored = block.text.count(",") + len(block.text) / 100, 1.0, block.element.tag not in _PARAGRAPHS
        up: Element | None = block.element
        while up:
            up.chars += len(block.text)
            up.link_chars += block.link_chars
            if scored:
                up.points += points * share
                candidates[id(up)] = up
                if not up.in_article or up.tag in _ARTICLES:  # inside an article, all of it counts
                    share /= 2
            scored, up = True, up.parent
    if not candidates:
        return ""
    best = max(candidates.values(), key=lambda e: e.score)  # the first of equals
    least = 0.2 * best.score
    while best.parent and best.tag not in _ARTICLES and best.parent.chars == best.chars:  # a wrapper of nothing else
        best = best.parent
    chosen, around = {id(best)}, best.parent if best.tag not in _ARTICLES else None
    for near in around.children if around else ():
        if not near.beside and (near.score >= least or near.tag in _TEXTS and near.link_chars < 0.25 * near.chars):
            chosen.add(id(near))

    def inside(element: Element | None) -> bool:
        while element and id(element) not in chosen:
            element = element.parent
        return element is not None

    return "\n".join(b.text for b in blocks if inside(b.element) or b.element is around and b.link_chars < 0.25 * len(b.text))


def extract_main_text(page: Column) -> Column:
    """Main text of a column of HTML; null and empty pages give an empty text."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return extract(page)
