"""Main text of web pages, found with wrappers inferred from pages of the same host.

A wrapper is a union-free pattern of a host's pages of one layout: groups of elements that are required,
optional or repeated, with fixed text or text slots. It starts from one page; further pages, or
wrappers of further pages, are aligned with it one by one. An element that one side lacks becomes
optional, one that occurs several times in its place a repeated group, and text that differs a slot.

The main region is the smallest group that holds all text in slots, leaving aside menus, adverts and the
like. Class names only suggest what to leave aside: an element that holds the article, its heading or most of
the text stays, and so do the paragraphs and words of an article, whatever they are called. Every page is then
read whole, and the blocks within the region are its text.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.llm.tables import read
from tessera.llm.words import slices

#: Wrappers that a task holds before it passes them on.
HELD_WRAPPERS = 2000
#: Elements nested deeper than this are read as blocks side by side; their text stays in order.
MAX_DEPTH = 150

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|svg|iframe|textarea|select|title|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^<>])*+)>|<[!?/][^>]*>",
    re.S | re.I)
_ATTRIBUTE = re.compile(r"([\w-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
           "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
           "var", "wbr", "br"}
#: Elements that a new element of the kind ends, up to the nearest element of the second set.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
_ASIDE_TAGS = {"head", "nav", "footer", "aside", "form", "button", "menu", "dialog", "audio", "video", "canvas"}
_ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "form"}
#: Words in class names and ids of what is often not the article.
_ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "sponsor", "sponsored", "promo", "promotion", "nav", "navbar",
    "navigation", "menu", "breadcrumb", "breadcrumbs", "sidebar", "footer", "header", "masthead", "cookie", "cookies",
    "consent", "gdpr", "notice", "alert", "popup", "modal", "newsletter", "subscribe", "signup", "login", "comment",
    "comments", "reply", "replies", "respond", "disqus", "related", "recommended", "share", "sharing", "social", "widget",
    "pagination", "pager", "search", "toolbar", "copyright", "disclaimer",
}
#: Those that name the head of an article when they are inside one.
_HEAD_WORDS = {"header", "banner", "masthead"}
#: Words that only place such an element, as in "ad-box".
_PLACE_WORDS = {"area", "bar", "block", "bottom", "box", "buttons", "container", "inner", "left", "links", "list", "right",
                "section", "slot", "top", "unit", "wrapper"}
_ARTICLE = {"article", "main"}
#: Elements of which a page has one, and whose classes often tell its subject.
_SINGLE = {"html", "body", *_ARTICLE}
_CONTAINERS = {"div", "section", "ul", "ol", "dl", "table"}


class Element:
    """An element of a page: its place in a pattern, and its text and elements in order."""

    __slots__ = ("aside", "doubtful", "name", "parts", "tag")

    def __init__(self, tag: str, attributes: str = "", within_article: bool = False):
        found = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(attributes)} if attributes.strip() else {}
        labels = [set(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", label).lower()))
                  for label in f"{found.get('class', '')} {found.get('id', '')}".split()]
        self.tag = tag
        # Classes with digits often number the page.
        self.name = tag if tag in _SINGLE else " ".join(
            [tag, *(c for c in found.get("class", "").split() if not re.search(r"\d", c))])
        unlike = _ASIDE_WORDS - _HEAD_WORDS if within_article else _ASIDE_WORDS
        if within_article or tag in _INLINE:
            # "search-box" is not the article, but "search-term" may be a word of it.
            named = any(words & unlike and words <= unlike | _PLACE_WORDS for words in labels)
            self.doubtful = named and (tag in _CONTAINERS or not within_article)
        else:
            self.doubtful = tag == "header" or tag not in _SINGLE and any(words & unlike for words in labels)
        self.aside = (tag in _ASIDE_TAGS or tag in _INLINE and self.doubtful
                      or found.get("role", "").lower() in _ASIDE_ROLES or bool(re.search(r"(?:^|\s)hidden(?:\s|=|$)", attributes)))
        self.parts: list[str | Element] = []


def parse(page: str) -> Element:
    """The elements of a page; unclosed and stray tags are put right as browsers do."""
    root = Element("")
    stack, last = [root], 0
    # Places of the open elements in the stack, by tag, and of those that are blocks.
    opened: defaultdict[str, list[int]] = defaultdict(list)
    blocks = [0]
    deep: Element | None = None

    def innermost(tags: set[str]) -> int:
        return max((opened[t][-1] for t in tags if opened[t]), default=0)

    def close(index: int) -> None:
        nonlocal deep
        if blocks[-1] >= max(index, MAX_DEPTH):
            deep = None
        while blocks[-1] >= index:
            blocks.pop()
        for element in stack[index:]:
            opened[element.tag].pop()
        del stack[index:]

    def write(text: str) -> None:
        nonlocal deep
        if len(stack) <= MAX_DEPTH:
            stack[-1].parts.append(text)
        elif not stack[-1].aside:
            if deep is None:
                deep = Element("div" if blocks[-1] >= MAX_DEPTH else "span")
                deep.doubtful = stack[-1].doubtful
                stack[MAX_DEPTH - 1].parts.append(deep)
            deep.parts.append(text)

    for token in _TOKEN.finditer(page):
        if token.start() > last:
            write(page[last:token.start()])
        last = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if token[2]:
            if opened[tag]:
                close(opened[tag][-1])
            continue
        if tag == "br":
            write(" ")
        if tag in _VOID:
            continue
        if tag not in _INLINE and opened["p"]:
            close(opened["p"][-1])
        if tag in _ENDS:
            ended, limit = _ENDS[tag]
            if innermost(ended) > innermost(limit):
                close(innermost(ended))
        if token[4].endswith("/") and tag in ("path", "use"):
            continue
        element = Element(tag, token[4], bool(opened["article"] or opened["main"]))
        if len(stack) < MAX_DEPTH:
            stack[-1].parts.append(element)
            deep = None
        elif len(stack) > MAX_DEPTH:
            element.aside |= stack[-1].aside
            element.doubtful |= stack[-1].doubtful
        opened[tag].append(len(stack))
        if tag not in _INLINE:
            blocks.append(len(stack))
            deep = None
        stack.append(element)
    if last < len(page):
        write(page[last:])
    return root


class Group:
    """Part of a wrapper: an element with its text, as a digest (``None``: a slot), and the groups inside it."""

    __slots__ = ("chars", "doubtful", "groups", "optional", "repeated", "text")

    def __init__(self, element: Element):
        self.optional = self.repeated = False
        self.doubtful = element.doubtful
        own = []
        self.groups: dict[str, Group] = {}
        for part in element.parts:
            if isinstance(part, str):
                own.append(part)
            elif part.tag in _INLINE and not part.aside:
                own.extend(_texts(part))
            elif not part.aside:
                group = Group(part)
                known = self.groups.get(part.name)
                if known:
                    known.align(group, same_page=True)
                    known.repeated = True
                else:
                    self.groups[part.name] = group
        text = " ".join("".join(own).split())
        self.text: str | None = _digest(text) if text else ""
        self.chars = len(text)

    def packed(self) -> list:
        """The group as plain lists, which :meth:`unpacked` reads."""
        return [self.text, self.chars, self.doubtful, self.optional, self.repeated, {n: g.packed() for n, g in self.groups.items()}]

    @classmethod
    def unpacked(cls, packed: list) -> Group:
        group = cls.__new__(cls)
        group.text, group.chars, group.doubtful, group.optional, group.repeated, inner = packed
        group.groups = {n: cls.unpacked(g) for n, g in inner.items()}
        return group

    def align(self, other: Group, same_page: bool = False) -> None:
        """Widen this group so that it also matches ``other``, of another page or repeated on the same one."""
        if same_page and self.text is not None and other.text is not None:
            # Blocks that differ from one another can still be the same on every page.
            self.text = _digest(self.text + other.text) if self.text or other.text else ""
        elif self.text != other.text:
            self.text = None
        self.chars += other.chars
        self.doubtful &= other.doubtful
        self.optional |= other.optional
        self.repeated |= other.repeated
        for name in self.groups.keys() ^ other.groups.keys():
            (self.groups.get(name) or other.groups[name]).optional = True
        for name, group in other.groups.items():
            if name in self.groups:
                self.groups[name].align(group, same_page)
            else:
                self.groups[name] = group

    def slots(self, alone: bool) -> int:
        """Characters of text in slots; of a page ``alone``, any text may be one."""
        return (self.chars if alone or self.text is None else 0) + sum(g.slots(alone) for g in self.groups.values())

    def holds_article(self, alone: bool) -> bool:
        """Whether an article, or a heading that differs between pages, is inside."""
        return any(not g.doubtful and not g.repeated and (
            _tag(n) in _ARTICLE and g.slots(alone) > 0 or _tag(n) == "h1" and not alone and g.slots(False) > 0)
            or g.holds_article(alone) for n, g in self.groups.items())


def _tag(name: str) -> str:
    return name.partition(" ")[0]


def _digest(text: str) -> str:
    return hashlib.blake2b(text.encode(errors="replace"), digest_size=8).hexdigest()


def _texts(element: Element) -> Iterator[str]:
    for part in element.parts:
        if isinstance(part, str):
            yield part
        elif not part.aside:
            yield from _texts(part)


def layout(page: Group) -> str:
    """The names of the elements that lead to the article, or to most of the text, of one page."""
    def size(group: Group) -> int:
        return 0 if group.doubtful else group.chars + sum(map(size, group.groups.values()))

    path, here, total = [], page, size(page)
    while here.groups:
        name, inner = max(here.groups.items(), key=lambda g: size(g[1]))
        if inner.repeated or not inner.groups or 2 * size(inner) <= total:
            break
        path.append(name)
        here = inner
        if _tag(name) in _ARTICLE:
            break
    return ">".join(path)


class Wrapper:
    """The pattern of pages of one layout; ``page`` is their digest while all are equal."""

    def __init__(self, page: str | None, pattern: Group):
        self.page, self.pattern = page, pattern

    def align(self, other: Wrapper) -> None:
        """Widen this wrapper so that it also matches the pages of ``other``."""
        if self.page is None or self.page != other.page:
            self.page = None
            self.pattern.align(other.pattern)

    def region(self) -> dict[str, list]:
        """The path of the main region, and the paths of doubtful elements that stay."""
        alone, kept = self.page is not None, []
        total = self.pattern.slots(alone)

        def weigh(group: Group, path: list[str]) -> None:
            for name, inner in list(group.groups.items()):
                if inner.doubtful:
                    if not inner.holds_article(alone) and 2 * inner.slots(alone) <= total:
                        del group.groups[name]
                        continue
                    kept.append([*path, name])
                weigh(inner, [*path, name])

        weigh(self.pattern, [])
        path, here, total = [], self.pattern, self.pattern.slots(alone)
        while total and here.groups:
            name, inner = max(here.groups.items(), key=lambda g: g[1].slots(alone))
            # A repeated group, or a block of text, is part of the article and not all of it.
            if inner.repeated or not inner.groups or inner.slots(alone) < total:
                break
            path.append(name)
            here = inner
            if _tag(name) in _ARTICLE:
                break
        return {"path": path, "kept": kept}


def add_page(wrappers: dict, host: str | None, page: str) -> None:
    """Align a page with the wrapper of its host and layout, or start one."""
    pattern = Group(parse(page))
    key, wrapper = (host, layout(pattern)), Wrapper(_digest(page), pattern)
    if key in wrappers:
        wrappers[key].align(wrapper)
    else:
        wrappers[key] = wrapper


def infer(pages: list[str]) -> dict[str, dict[str, list]]:
    """The main region of each layout among the pages of one host."""
    wrappers: dict[tuple[None, str], Wrapper] = {}
    for page in pages:
        add_page(wrappers, None, page)
    return {key: wrapper.region() for (_, key), wrapper in wrappers.items()}


def main_text(page: str, layouts: dict[str, dict[str, list]]) -> str:
    """The text of a page by the regions of its host's layouts; of the whole page if its own is not among them."""
    root = parse(page)
    return region_text(root, layouts.get(layout(Group(root)), {"path": [], "kept": []}))


def region_text(root: Element, region: dict[str, list]) -> str:
    """Blocks of the main region of a parsed page, joined by line ends."""
    kept = set(map(tuple, region["kept"]))
    regions = [root]
    for name in region["path"]:
        regions = [e for r in regions for e in r.parts if isinstance(e, Element) and e.name == name and not e.aside]
    blocks = [""]

    def walk(element: Element, path: tuple[str, ...]) -> None:
        for part in element.parts:
            if isinstance(part, str):
                blocks[-1] += part
            elif part.aside or part.doubtful and (*path, part.name) not in kept:
                if part.tag not in _INLINE:
                    blocks.append("")
            elif part.tag in _INLINE:
                walk(part, path)
            else:
                blocks.append("")
                walk(part, (*path, part.name))
                blocks.append("")

    for element in regions or [root]:
        walk(element, tuple(region["path"]) if regions else ())
        blocks.append("")
    return "\n".join(b for b in (" ".join(html.unescape(b).split()) for b in blocks) if b)


def extracted(pages: DataFrame, page: str = "html", url: str = "url") -> DataFrame:
    """``pages`` with ``text``, the main text of each page, which replaces a column of that name.

    Each task infers wrappers from its pages, and those of one host and layout are aligned into one, so
    every page counts. A page then meets the region of its own layout only. Pages without an address form a host of their own. A null or empty page has no text.
    Rows that repeat are read like any other.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://([^/?#]+)", 1), F.lit("")))

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], Wrapper] = {}

        def settled() -> pa.RecordBatch:
            rows = [(h, key, json.dumps([w.page, w.pattern.packed()])) for (h, key), w in held.items()]
            held.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], pa.string()) for i in range(3)], ["host", "layout", "wrapper"])

        for part in slices(batches, "page"):
            for name, text in zip(part.column("host").to_pylist(), part.column("page").to_pylist()):
                add_page(held, name, text)
                if len(held) >= HELD_WRAPPERS:
                    yield settled()
        yield settled()

    def merged(group: pd.DataFrame) -> pd.DataFrame:
        packed = map(json.loads, group["wrapper"])
        first, *others = (Wrapper(page, Group.unpacked(pattern)) for page, pattern in packed)
        for other in others:
            first.align(other)
        return pd.DataFrame({"host": group["host"].iloc[:1], "layout": group["layout"].iloc[:1], "region": [json.dumps(first.region())]})

    wrappers = pages.select(host.alias("host"), F.col(page).alias("page")).where("page <> ''").mapInArrow(
        partial, "host string, layout string, wrapper string").groupBy("host", "layout").applyInPandas(
        merged, "host string, layout string, region string")
    # The page itself is most of a row, so it goes along once, under one name.
    names = {c: "page" if c == page else f"c{i}" for i, c in enumerate(pages.columns) if c != "text"}
    carried = [n for n in names.values() if n != "page"]
    rows = pages.select(*[F.col(c).alias(n) for c, n in names.items() if n != "page"], host.alias("host"), F.col(page).alias("page"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "page"):
            found = [layout(Group(parse(p))) if p else None for p in part.column("page").to_pylist()]
            yield part.append_column("layout", pa.array(found, pa.string()))

    placed = rows.mapInArrow(place, StructType([*rows.schema, StructField("layout", StringType())])).join(
        wrappers, ["host", "layout"], "left").drop("host", "layout")
    schema = rows.select(*carried, "page").schema.add("text", "string")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loads = lru_cache(1000)(json.loads)
        for part in slices(batches, "page"):
            texts = [region_text(parse(p), loads(r)) if p else "" for p, r in zip(
                part.column("page").to_pylist(), part.column("region").to_pylist())]
            yield part.select([*carried, "page"]).append_column("text", pa.array(texts, pa.string()))

    return placed.mapInArrow(extract, schema).select(*[F.col(n).alias(c) for c, n in names.items()], "text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length (``page_id, url, text, n_chars``)."""
    pages = read(spark, folder, "pages").select("page_id", "url", "html")
    return extracted(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
