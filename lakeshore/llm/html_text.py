"""Main text of web pages by wrapper induction.

Pages of one host are filled-in copies of a few templates.  Each page's DOM tree is
reduced to slots (a run of alike siblings is one slot), and the trees of a host are
aligned by simple tree matching into one template that knows, per slot, in how many pages
it occurs, how much text it holds and whether that text is always the same.  Slots
that are constant over at least half of the host's pages are template; the others hold
content.  From the root, the wrapper follows the container that holds all of the varying
text, down to the one where other text stands beside it: that is where the host keeps its
articles.

A page's text is that of its own element at that place, without menus, forms, comments
and other parts that their tag or class names as such.  Such a name can also stand on the
frame of a whole page ("has-sidebar"), so a container or form is only left out if it has
less varying text than the rest.  A page without text at the place, as one with a layout of
its own, is aligned with itself only.  Pages of a host with equal text count as one.

Templates are built over all pages of a host: each task aligns its own pages, and only
templates, whose size does not depend on the number of pages, are shuffled and merged, in
two steps, so that a host with most of the pages is no heavier than another.

Defined results: null or empty HTML gives an empty text; pages of a host that are all the
same keep their text; a page with a null or malformed
address belongs to the host "".
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Collection, Iterator
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.session import materialize

#: Elements that hold no children, that start a block of their own, and that can hold a layout's parts.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset("address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form "
                   "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
CONTAINERS = frozenset("article body center div html main section table tbody td tr".split())
#: Elements, and words in a class or id, that mark what is not part of an article.
NOT_TEXT = frozenset("aside button datalist dialog footer head header iframe nav noscript object script select style "
                     "svg template textarea".split())
NOT_TEXT_NAMES = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie "
                           "cookies footer header menu modal nav navbar navigation newsletter notice popup promo related share "
                           "sidebar social sponsor sponsored subscribe".split())
#: Start tags that end an open element of these kinds, as browsers read them.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
         "option": {"option"}}
#: Open elements up to which the tree keeps its structure; below, only parts that may be left
#: out stay elements of their own, and all else is text between block ends.
_DEEPEST = 200
#: Pages that must agree before a text counts as part of the template; at least half of the host's pages must, too.
_CONSTANT_PAGES = 8
#: Elements that hold the article whatever they are called.
_ALWAYS_READ = frozenset("html body main article".split())


_NUMBER = re.compile(r"[0-9]+")


@lru_cache(1 << 16)
def _named(key: str) -> bool:
    """Whether an element's tag or names say that it is no part of an article."""
    tag, _, names = key.partition(".")
    return tag == "form" or tag not in _ALWAYS_READ and not NOT_TEXT_NAMES.isdisjoint(re.split(r"[^a-z]+", names))


class Element:
    """``skip``: never read; ``closed``: read only where the template shows that it holds the content."""

    __slots__ = ("tag", "key", "skip", "closed", "children")

    def __init__(self, tag: str, key: str = ""):
        self.tag, self.key, self.children = tag, key or tag, []
        named = _named(self.key)
        self.closed = named and (tag in CONTAINERS or tag == "form")
        self.skip = tag in NOT_TEXT or named and not self.closed

    def is_inline(self) -> bool:
        return self.tag not in BLOCKS


class _Tree(HTMLParser):
    """Builds elements from any markup, closing what browsers close."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("")
        self.open = [self.root]
        self.holders = [self.root]  # what holds the text and children of each open element
        self.count: Counter[str] = Counter()  # open elements by tag

    def _close(self, tags: set[str] | frozenset[str], within: frozenset[str]) -> None:
        if not any(self.count[tag] for tag in tags):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                if self.holders[i] is not self.open[i] and not all(e.is_inline() for e in self.open[i:]):
                    self.holders[i].children.append(Element("div"))
                self.count.subtract(e.tag for e in self.open[i:])
                del self.open[i:], self.holders[i:]
                return
            if self.open[i].tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._close({"p"}, BLOCKS - {"p"})
        if tag in _ENDS:
            self._close(_ENDS[tag], frozenset({"ul", "ol", "dl", "table", "select"}))
        # Numbers in names often count pages or parts, so alike elements differ in them.
        names = _NUMBER.sub("0", " ".join(v for k, v in attrs if k in ("class", "id") and v).lower())
        # A page has one html and one body, often with the page's own number among their names.
        element = Element(tag, f"{tag}.{names}" if names and tag not in ("html", "body") else tag)
        holder, flat = self.holders[-1], len(self.open) >= _DEEPEST and tag not in VOID
        if flat and (holder.skip or holder.closed or not (element.skip or element.closed)):
            if not element.is_inline():
                holder.children.append(Element("div"))
        else:
            holder.children.append(element)
            holder = element
        if tag not in VOID:
            self.open.append(element)
            self.holders.append(holder)
            self.count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, frozenset())

    def handle_data(self, data: str) -> None:
        self.holders[-1].children.append(data)


def parse(html: str | None) -> Element:
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    return tree.root


def blocks(element: Element, template: frozenset[tuple[str, int]] = frozenset(), opened: Collection[str] = ()) -> list[str]:
    """Texts of an element's blocks in page order, white space turned into single spaces;
    ``template`` has the keys and checksums of blocks to leave out, ``opened`` the keys of
    closed elements to read."""
    out: list[str] = []
    parts: list[str] = []

    def end(key: str) -> None:
        text = " ".join("".join(parts).split())
        if text and (not template or (key, zlib.crc32(text.encode("utf-8", "replace"))) not in template):
            out.append(text)
        parts.clear()

    def walk(node: Element) -> None:
        for child in node.children:
            if isinstance(child, str):
                parts.append(child)
            elif child.tag == "br":
                parts.append(" ")
            elif not child.skip and (not child.closed or child.key in opened):
                if child.tag in BLOCKS:
                    end(node.key)
                    walk(child)
                    end(child.key)
                else:
                    walk(child)

    walk(element)
    end(element.key)
    return out


# A slot is [key, pages, repeated, characters of text below it, checksum of its own text
# or None once it varies, child slots].

def slots(element: Element) -> list:
    """An element as a template of one page."""
    inside: list[list] = []
    own: list[str] = []

    def add(node: Element) -> None:
        for child in node.children:
            if isinstance(child, str):
                own.append(child)
            elif not child.skip:
                if child.tag not in BLOCKS:
                    add(child)
                elif inside and inside[-1][0] == child.key:
                    inside[-1] = _one_page(merge(inside[-1], slots(child)))
                    inside[-1][2] = True
                else:
                    inside.append(slots(child))

    add(element)
    text = " ".join("".join(own).split())
    return [element.key, 1, False, len(text) + sum(s[3] for s in inside), zlib.crc32(text.encode("utf-8", "replace")), inside]


def _one_page(slot: list) -> list:
    """The slot, which alike siblings of one page share, counted as one page all the way down."""
    slot[1] = 1
    for inside in slot[5]:
        _one_page(inside)
    return slot


def matching(one: list[list], other: list[list]) -> list[tuple[int, int]]:
    """Pairs of child slots in the largest order-keeping match (simple tree matching)."""
    if [s[0] for s in one] == [s[0] for s in other]:
        return [(i, i) for i in range(len(one))]
    best = [[0] * (len(other) + 1) for _ in range(len(one) + 1)]
    size = {}
    for i, a in enumerate(one):
        for j, b in enumerate(other):
            size[i, j] = 1 + _matched(a[5], b[5]) if a[0] == b[0] else 0
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + size[i, j])
    pairs, i, j = [], len(one), len(other)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return pairs[::-1]


def _matched(one: list[list], other: list[list]) -> int:
    """How many slots below two slots match."""
    return sum(1 + _matched(one[i][5], other[j][5]) for i, j in matching(one, other))


def merge(one: list, other: list) -> list:
    """The template of all pages behind two aligned templates."""
    inside, i, j = [], 0, 0
    for a, b in [*matching(one[5], other[5]), (len(one[5]), len(other[5]))]:
        inside += one[5][i:a] + other[5][j:b]
        if a < len(one[5]):
            inside.append(merge(one[5][a], other[5][b]))
        i, j = a + 1, b + 1
    return [one[0], one[1] + other[1], one[2] or other[2], one[3] + other[3], one[4] if one[4] == other[4] else None, inside]


def _constant(slot: list, pages: int) -> bool:
    """Whether a slot's own text is part of the template of a host with so many pages."""
    return slot[4] is not None and not slot[2] and slot[1] >= max(_CONSTANT_PAGES, pages / 2)


def _varying(slot: list, pages: int) -> int:
    """Characters of text in and below a slot, less those that are template."""
    own = 0 if _constant(slot, pages) else slot[3] - sum(s[3] for s in slot[5])
    return own + sum(_varying(s, pages) for s in slot[5])


def _closed(slot: list, opened: Collection[str]) -> bool:
    return _named(slot[0]) and slot[0] not in opened


def without_closed(slot: list, opened: Collection[str]) -> list:
    """The template without the slots of closed elements and their text."""
    inside = [without_closed(s, opened) for s in slot[5] if not _closed(s, opened)]
    return [*slot[:3], slot[3] - sum(s[3] for s in slot[5]) + sum(s[3] for s in inside), slot[4], inside]


def to_open(template: list) -> list[str]:
    """Keys of closed elements that hold more varying text than all that is read without them."""
    opened: list[str] = []
    while True:
        pending, closed = [template], []
        while pending:
            for slot in pending.pop()[5]:
                (closed if _closed(slot, opened) else pending).append(slot)
        most, key = max(((_varying(s, template[1]), s[0]) for s in closed), default=(0, ""))
        if most <= _varying(without_closed(template, opened), template[1]):
            return opened
        opened.append(key)


def place(template: list) -> list[str]:
    """Keys that lead from the root to the element that holds the content: the innermost
    container with all of the varying text."""
    path, slot, pages = [], template, template[1]
    while True:
        inside = [(_varying(s, pages), s) for s in slot[5] if s[0].split(".")[0] in CONTAINERS | {"form"} and not s[2]]
        most, following = max(inside, key=lambda s: s[0], default=(0, None))
        if following is None or most < _varying(slot, pages) or not most:
            return path
        path.append(following[0])
        slot = following


def constants(template: list, path: list[str]) -> list[tuple[str, int]]:
    """Blocks at the content's place whose text is the same in most pages."""
    slot, pages = template, template[1]
    for key in path:
        slot = next(s for s in slot[5] if s[0] == key)
    pending, out = list(slot[5]), []
    while pending:
        slot = pending.pop()
        if slot[4] and not slot[5] and _constant(slot, pages):
            out.append((slot[0], slot[4]))
        pending += slot[5]
    return out


def main_text(html: str | None, path: list[str] | None, template: frozenset[tuple[str, int]], opened: Collection[str] = ()) -> str:
    """A page's text at a place, or, if it has none there or None is given, at its own."""
    root = parse(html)

    def text(keys: list[str], opened: Collection[str]) -> str:
        found = [root]
        for key in keys:
            found = [c for e in found for c in _below(e, opened) if c.key == key]
        return "\n".join(text for element in found for text in blocks(element, template, opened))

    shared = text(path, opened) if path is not None else ""
    if shared:
        return shared
    own = slots(root)
    opened = to_open(own)
    return text(place(without_closed(own, opened)), opened)


def _below(element: Element, opened: Collection[str]) -> Iterator[Element]:
    """The nearest block elements below an element, skipped parts left out."""
    for child in element.children:
        if isinstance(child, Element) and not child.skip and (not child.closed or child.key in opened):
            if child.tag in BLOCKS:
                yield child
            else:
                yield from _below(child, opened)


def _content(root: Element) -> str:
    """A hash of all text that a page could give."""
    every = {key for key in _keys(root) if _named(key)}
    return blake2b("\n".join(blocks(root, opened=every)).encode("utf-8", "replace"), digest_size=12).hexdigest()


def _keys(element: Element) -> Iterator[str]:
    for child in element.children:
        if isinstance(child, Element):
            yield child.key
            yield from _keys(child)


def host_templates(pages: DataFrame) -> DataFrame:
    """``host, path, constants, opened`` (all but the host JSON), one row per host of ``pages`` (``host, html``)."""
    kind = "host string, template string"

    def joined(templates: Iterator[list]) -> str:
        whole = next(templates)
        for template in templates:
            whole = merge(whole, template)
        return json.dumps(whole)

    def single(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            roots = list(map(parse, batch["html"]))
            yield pd.DataFrame({"host": batch["host"], "content": list(map(_content, roots)),
                                "template": [json.dumps(slots(root)) for root in roots]})

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own: dict[str, list] = {}
        for batch in batches:
            for host, template in zip(batch["host"], batch["template"]):
                page = json.loads(template)
                own[host] = merge(own[host], page) if host in own else page
        if own:  # a task without pages returns nothing
            yield pd.DataFrame({"host": list(own), "template": [json.dumps(t) for t in own.values()]})

    def combine(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [group["host"].iloc[0]], "template": [joined(map(json.loads, sorted(group["template"])))]})

    def describe(group: pd.DataFrame) -> pd.DataFrame:
        template = json.loads(joined(map(json.loads, sorted(group["template"]))))
        opened = to_open(template)
        template = without_closed(template, opened)
        # Where all pages are alike, nothing tells template from content: each is read by itself.
        path = place(template) if _varying(template, template[1]) else None
        same = constants(template, path) if path is not None else []
        return pd.DataFrame({"host": [group["host"].iloc[0]], "path": [json.dumps(path)], "constants": [json.dumps(same)],
                             "opened": [json.dumps(opened)]})

    # Copies of a page are told by their text and count once, so that they cannot pass for a template.
    unlike = pages.where("html is not null").mapInPandas(single, "host string, content string, template string") \
        .groupBy("host", "content").agg(F.min("template").alias("template"))
    parts = unlike.select("host", "template").mapInPandas(build, kind)
    some = parts.groupBy("host", F.pmod(F.xxhash64("template"), F.lit(64)).alias("part")).applyInPandas(combine, kind)
    return some.groupBy("host").applyInPandas(describe, "host string, path string, constants string, opened string")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``)."""
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    named = pages.select(F.col("page_id").cast("string"), "url", "html", host.alias("host"))
    templates = materialize(host_templates(named.select("host", "html")), "page-templates")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, tuple[list[str] | None, frozenset[tuple[str, int]], list[str]]] = {}
        for batch in filter(len, batches):
            texts = []
            for name, html, path, same, opened in zip(*(batch[c] for c in ("host", "html", "path", "constants", "opened"))):
                if name not in known:
                    known[name] = (json.loads(path or "[]"), frozenset(map(tuple, json.loads(same or "[]"))), json.loads(opened or "[]"))
                texts.append(main_text(html, *known[name]) if html else "")
            yield pd.DataFrame({"page_id": batch["page_id"].tolist(), "url": batch["url"].tolist(), "text": texts, "n_chars": list(map(len, texts))})

    return named.join(templates, "host", "left").select("page_id", "url", "html", "host", "path", "constants", "opened") \
        .mapInPandas(extract, "page_id string, url string, text string, n_chars long") \
        .withColumn("page_id", F.col("page_id").cast(pages.schema["page_id"].dataType))
