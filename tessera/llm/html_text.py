"""Main text of web pages by tag-path ratios.

Text nodes with the same path of tags are judged together.  Article text has
long nodes with much punctuation on few paths; menus and link lists do not.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read_text_table

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that run on inside a line of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span"
                   " strike strong sub sup time tt u var wbr".split())
# Elements that never hold article text.
APART = frozenset("head nav footer aside form script style noscript template iframe object svg canvas button select"
                  " textarea menu dialog title".split())
# Words that name page furniture in a class, id or role, unless the main text stands inside.
FURNITURE = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments"
                      " complementary consent cookie cookies disqus dropdown footer form gdpr header login masthead menu modal"
                      " nav navbar navigation newsletter notice notices popup promo promotion related reply respond search share"
                      " sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# Words that may stand beside them in such a name: "share-buttons" is furniture, "share-price" is not.
BESIDE = frozenset("area bar block bottom box button buttons center column container content form global icons inner item items"
                   " left link links list main message outer page panel posts primary right secondary section site slot text"
                   " thread top unit wrap wrapper".split())
# Elements that an article may fill as a whole.
CONTAINERS = frozenset("html body main article section div td center blockquote".split())
SMOOTHING = np.array([0.25, 0.5, 0.25])
THRESHOLD = 0.5  # standard deviations of the fused ratio
MENU_LINKS, MENU_SHARE, MENU_LINK_CHARS = 3, 0.9, 60  # a menu: so many links, with nearly all the text, each short
MIN_FREE = 0.1  # of the article text stands outside furniture when the furniture's names are right

# A tag that the end of the page cuts off.
_CUT_TAG = re.compile(r"<[/!a-zA-Z][^<>]*\Z")
_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？¿¡]")


class _Element(NamedTuple):
    """An element and what it takes over from those around it."""

    parent: int
    tag: str
    path: int  # number of the path of block elements down to this one
    holder: int  # the nearest article or main element, itself included
    apart: bool
    named: bool  # named as furniture, or inside an element that is


class _Nodes(HTMLParser):
    """Collects elements in page order, and text nodes with the element they stand in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [_Element(-1, "", 0, 0, False, False)]
        self.open = [0]
        self.open_tags: Counter[str] = Counter()
        self.paths: dict[tuple[int, str], int] = {}
        self.own_name: set[int] = set()
        self.pieces: list[tuple[int, str]] = []  # element and text; an empty text ends a block

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.pieces.append((0, ""))
            self._end_paragraph(tag)
        if tag in VOID:
            return
        number, around = len(self.elements), self.elements[self.open[-1]]
        path = around.path if tag in INLINE else self.paths.setdefault((around.path, tag), len(self.paths) + 1)
        apart = (around.apart or tag in APART or tag == "header" and not around.holder or any(k == "hidden" for k, _ in attrs))
        if tag not in ("html", "body", "main", "article") and any(
                _is_furniture(name) for k, v in attrs if k in ("class", "id", "role") for name in (v or "").split()):
            self.own_name.add(number)
        self.elements.append(_Element(self.open[-1], tag, path, number if tag in ("article", "main") else around.holder, apart,
                                      around.named or number in self.own_name))
        self.open.append(number)
        self.open_tags[tag] += 1

    def _close(self, depth):
        for element in self.open[depth:]:
            self.open_tags[self.elements[element].tag] -= 1
        del self.open[depth:]

    def _end_paragraph(self, tag):
        """A new block ends an open paragraph with all that is open in it, and an item ends the one before."""
        ends = {"li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "tr": ("tr", "td", "th", "p"),
                "td": ("td", "th", "p"), "th": ("td", "th", "p")}.get(tag, ("p",))
        if not any(self.open_tags[t] for t in ends):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.elements[self.open[depth]].tag
            if name in ends:
                self._close(depth)
            elif name not in INLINE:
                break

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.pieces.append((0, ""))
        if self.open_tags[tag]:
            self._close(next(d for d in range(len(self.open) - 1, 0, -1) if self.elements[self.open[d]].tag == tag))

    def handle_data(self, data):
        self.pieces.append((self.open[-1], data))


def _is_furniture(name: str) -> bool:
    """Whether a whole name consists of furniture words and words that may stand beside them."""
    words = re.findall("[a-z]+|[^a-z_-]+", re.sub("([a-z])([A-Z])", r"\1-\2", name).lower())
    return any(w in FURNITURE for w in words) and all(w in FURNITURE or w in BESIDE or w.isdigit() for w in words)


def _sums(elements: list[_Element], own: dict[int, int]) -> list[int]:
    """For each element, the sum of ``own`` over itself and all inside; elements stand before those inside them."""
    total = [own.get(e, 0) for e in range(len(elements))]
    for e in range(len(elements) - 1, 0, -1):
        total[elements[e].parent] += total[e]
    return total


def _spread(elements: list[_Element], marked: set[int]) -> list[bool]:
    """For each element, whether it or one around it is marked."""
    out = [False] * len(elements)
    for e in range(1, len(elements)):
        out[e] = e in marked or out[elements[e].parent]
    return out


def _above(elements: list[_Element], element: int) -> list[int]:
    """The element and all around it, the nearest first."""
    line = []
    while element >= 0:
        line.append(element)
        element = elements[element].parent
    return line


def _menus(elements: list[_Element], nodes: list[tuple[int, str]]) -> set[int]:
    """Block elements whose text is nearly all in short links."""
    link = [0] * len(elements)  # the link that each element stands in
    for e, x in enumerate(elements):
        link[e] = e if x.tag == "a" else link[x.parent] if e else 0
    chars: Counter[int] = Counter()
    in_links: Counter[int] = Counter()
    links: dict[int, int] = {}
    for e, t in nodes:
        n = sum(map(str.isalnum, t))
        chars[e] += n
        if link[e]:
            in_links[e] += n
            links[link[e]] = 1
    chars, in_links, links = (_sums(elements, x) for x in (chars, in_links, links))
    return {e for e, x in enumerate(elements) if links[e] >= MENU_LINKS and x.tag not in INLINE
            and x.tag not in ("", "html", "body", "main", "article") and in_links[e] >= MENU_SHARE * chars[e]
            and in_links[e] < MENU_LINK_CHARS * links[e]}


def _selected(elements: list[_Element], nodes: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """The nodes that the path ratios select."""
    path = np.unique([elements[e].path for e, _ in nodes], return_inverse=True)[1]
    count = np.bincount(path)
    fused = np.ones(len(nodes))
    for measure in ([len(t) for _, t in nodes], [1 + len(_PUNCTUATION.findall(t)) for _, t in nodes]):
        ratio = (np.bincount(path, measure) / count)[path]
        fused *= np.convolve(np.pad(ratio, 1, mode="edge"), SMOOTHING, mode="valid")
    return [nodes[i] for i in np.flatnonzero(fused >= min(THRESHOLD * fused.std(), fused.max())).tolist()]


def _named_apart(elements: list[_Element], nodes: list[tuple[int, str]], named: set[int]) -> set[int]:
    """The elements named as furniture that are furniture: not those around the main text.

    These are the elements around the article or main element with the most
    text of its own.  When hardly any text that the path ratios select there
    would be left, they are also those that hold more than half of it.
    """
    own: Counter[int] = Counter()
    for e, t in nodes:
        if elements[e].holder:
            own[elements[e].holder] += len(t) / (2 if elements[e].named else 1)
    best = max(own, key=own.__getitem__) if own else 0
    left = named.difference(_above(elements, best))
    inside = _spread(elements, {best}) if best else [True] * len(elements)
    chosen: Counter[int] = Counter()
    for e, t in _selected(elements, [(e, t) for e, t in nodes if inside[e]]):
        chosen[e] += len(t)
    covered, total = _spread(elements, left), sum(chosen.values())
    if sum(n for e, n in chosen.items() if not covered[e]) < MIN_FREE * total:
        held = _sums(elements, chosen)
        left = {e for e in left if 2 * held[e] <= total}
    return left


def _article(elements: list[_Element], nodes: list[tuple[int, str]]) -> int:
    """The element around all text that the path ratios select."""
    chosen = {e for e, _ in _selected(elements, nodes)}
    held = _sums(elements, dict.fromkeys(chosen, 1))
    common = [e for e in _above(elements, min(chosen)) if held[e] == len(chosen)]
    return elements[common[0]].holder or next((e for e in common if elements[e].tag in CONTAINERS), 0)


def main_text(html: str) -> str:
    """The article text of one page; see ``extract_text``."""
    parser = _Nodes()
    parser.feed(_CUT_TAG.sub("", html))
    parser.close()
    elements = parser.elements
    nodes = [(e, t) for e, t in parser.pieces if t.strip() and not elements[e].apart]
    gone = _spread(elements, _menus(elements, nodes))
    nodes = [(e, t) for e, t in nodes if not gone[e]]
    if nodes and parser.own_name:
        named = _spread(elements, _named_apart(elements, nodes, parser.own_name))
        gone = [a or b for a, b in zip(gone, named)]
        nodes = [(e, t) for e, t in nodes if not gone[e]]
    if not nodes:
        return ""
    root = _article(elements, nodes)
    inside = _spread(elements, {root}) if root else [True] * len(elements)
    kept = (" " if not t else t for e, t in parser.pieces if not t or inside[e] and not gone[e] and not elements[e].apart)
    return " ".join("".join(kept).split())


def extract_text(html: Column | str) -> Column:
    """The article text of each page, empty when there is none or the page is null.

    Elements that hold page furniture by their tag are left out, blocks of short
    links too, and those whose whole class, id or role names furniture, unless
    the main text stands in them.  The rest is grouped by tag path: mean length
    and mean punctuation of a path's nodes are smoothed along the page and
    multiplied, and the nodes above a threshold mark the article.  Everything inside the element around
    them is kept, short blocks too, with single spaces between words.
    """
    @F.arrow_udf("string")
    def text(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "") for p in pages], pa.string())

    return text(html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article text of every page and its length."""
    pages = read_text_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", extract_text("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
