"""Extracts an article's text from a web page by the density of text in its element tree."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from callcorpus.llm.words import small_slices
from callcorpus.sources.tables import read_table

VOID = set("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split())
LEFT_OUT = set("""aside audio button canvas datalist dialog footer form head iframe input math menu nav noscript object
    script select style svg template textarea title video""".split())
#: Words in class names, ids and roles of what surrounds an article.
AROUND = set("""ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary contentinfo cookie cookies consent disqus disclaimer footer gdpr login menu modal nav navbar navigation
    newsletter notice notices paywall popup promo promotion recommended related replies reviews search share sharing sidebar social
    sponsor sponsored subscribe subscription toolbar widget widgets""".split())
#: Those of them that name readers' texts, which can be longer than the article.
READERS = set("comment comments disqus replies reviews".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: A start tag in the first set ends an open element in the second one.
ENDS = [(BLOCKS - {"li", "td", "th", "tr"}, {"p"}), ({"li"}, {"li", "p"}), ({"dd", "dt"}, {"dd", "dt", "p"}),
        ({"td", "th"}, {"td", "th", "p"}), ({"tr"}, {"tr", "td", "th", "p"}), ({"option"}, {"option"})]
HOLDERS = {"ul", "ol", "dl", "table", "div", "section", "article", "body", "blockquote"}
#: What an element is filed under while it is open, where that is more than its tag.
KINDS = {tag: (tag, *["any block"] * (tag in BLOCKS), *["any holder"] * (tag in HOLDERS)) for tag in BLOCKS | HOLDERS}


class Element:
    __slots__ = ("tag", "names", "parent", "children", "chars", "tags", "link_chars", "link_tags", "density", "total", "top",
                 "around", "plain", "depth", "article")

    def __init__(self, tag: str, names: str, parent: "Element | None"):
        self.tag, self.names, self.parent, self.children = tag, names, parent, []
        self.around, self.plain = frozenset(), 0
        self.depth = parent.depth + 1 if parent else 0
        self.article = self if tag == "article" else parent and parent.article  # the nearest one around it


class _Tree(HTMLParser):
    """Builds the element tree as browsers do for unclosed, stray and nested tags.

    The places of open elements are kept by tag, so that closing takes no search through unclosed ones.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.here = Element("html", "", None)
        self.open, self.places = [self.root], defaultdict(list)

    def _enter(self, node: Element) -> None:
        for kind in KINDS.get(node.tag) or (node.tag,):
            self.places[kind].append(len(self.open))
        self.open.append(node)
        self.here = node

    def _leave(self, place: int) -> None:
        """Close the open element at ``place`` and all inside it."""
        while len(self.open) > place:
            for kind in KINDS.get(tag := self.open.pop().tag) or (tag,):
                self.places[kind].pop()
        self.here = self.open[-1]

    def _close(self, tags: set[str], barrier: str | None) -> None:
        """Close the nearest open element of ``tags`` with all inside it, unless one of the barrier's kind is nearer."""
        place = 0
        for tag in tags:
            if self.places[tag] and self.places[tag][-1] > place:
                place = self.places[tag][-1]
        if place and not (barrier and self.places[barrier] and self.places[barrier][-1] > place):
            self._leave(place)

    def handle_starttag(self, tag, attrs):
        for starts, ended in ENDS:
            if tag in starts:
                for _ in range(2 if tag in ("li", "td", "th", "tr") else 1):
                    self._close(ended, "any holder")
        if tag in ("html", "body") and self.here.tag in ("html", "head"):
            self._close({"head"}, None)
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")) if attrs else ""
        if any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs):
            names += " popup"
        node = Element(tag, names, self.here)
        self.here.children.append(node)
        if tag not in VOID:
            self._enter(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "math") and self.here.tag == tag:
            self._leave(len(self.open) - 1)

    def handle_endtag(self, tag):
        self._close({tag}, None if tag in BLOCKS or tag == "head" else "any block")

    def handle_data(self, data):
        self.here.children.append(data)


def _around_words(node: Element) -> frozenset[str]:
    """The words that mark an element as surroundings of an article; a form counts as one."""
    if node.tag == "form":
        return frozenset(["form"])
    if node.tag in ("html", "body", "article", "main") or not node.names:
        return frozenset()
    return frozenset(AROUND.intersection(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", node.names).lower())))


def _spare_holders(root: Element) -> None:
    """Set ``around`` of all elements, but leave it empty where the article itself stands inside.

    That is so for what holds the page's <article> or <main> or, in these or in a page without them, most
    of the text outside links. Page builders also put each paragraph in a box of the same name; such
    a name then marks nothing.
    """
    inner = lambda node: [c for c in node.children if not isinstance(c, str) and (c.tag == "form" or c.tag not in LEFT_OUT)]
    order, stack = [], [(root, 0)]
    while stack:
        node, depth = stack.pop()
        node.around = _around_words(node)
        order.append((node, depth))
        stack += [(c, depth + bool(node.around)) for c in inner(node)]
    for node, _ in reversed(order):
        if node.tag != "a":
            node.plain = sum(len("".join(c.split())) if isinstance(c, str) else c.plain for c in node.children)
    articles = [(depth, -node.plain, i) for i, (node, depth) in enumerate(order) if node.tag in ("article", "main") and node.plain]
    page = order[min(articles)[2]][0] if articles else root
    node = page
    while node is not None:
        node.around, node = frozenset(), node.parent
    named, texts, stack = [], {}, [(page, frozenset())]
    while stack:
        node, above = stack.pop()
        if node.around and not node.around & READERS:
            named.append(node)
            for word in node.around - above:
                texts[word] = texts.get(word, 0) + node.plain
        stack += [(c, above | node.around) for c in inner(node)]
    most = [node for node in named if 2 * node.plain > page.plain]
    common = {word for word, plain in texts.items() if 2 * plain > page.plain}
    for node in most or named:
        node.around = frozenset() if most else node.around - common


def _is_around(node: Element, in_article: bool) -> bool:
    return bool(node.around) or node.tag in LEFT_OUT and node.tag != "form" or node.tag == "header" and not in_article


def _measure(root: Element) -> None:
    """Drop what surrounds the article, then set every element's densities."""
    _spare_holders(root)
    order, stack = [], [(root, False)]
    while stack:
        node, in_article = stack.pop()
        in_article = in_article or node.tag in ("article", "main")
        node.children = [c for c in node.children if isinstance(c, str) or not _is_around(c, in_article)]
        order.append(node)
        stack += [(c, in_article) for c in node.children if not isinstance(c, str)]
    order.reverse()
    for node in order:
        inner = [c for c in node.children if not isinstance(c, str)]
        node.chars = sum(len("".join(c.split())) for c in node.children if isinstance(c, str)) + sum(c.chars for c in inner)
        node.tags = len(inner) + sum(c.tags for c in inner)
        link = node.tag == "a"
        node.link_chars = node.chars if link else sum(c.link_chars for c in inner)
        node.link_tags = node.tags + 1 if link else sum(c.link_tags for c in inner)
    page_chars, page_links = max(1, root.chars), root.link_chars
    for node in order:
        # Characters per tag, taken lower the more of them stand in links.
        chars, links, tags = node.chars, node.link_chars, max(1, node.tags)
        base = math.log(chars / max(1, chars - links) * links + page_links / page_chars * chars + math.e)
        weight = max(1e-9, chars / max(1, links) * tags / max(1, node.link_tags))
        node.density = chars / tags * max(0.0, math.log(weight) / base) if chars > links else 0.0
        inner = [c for c in node.children if not isinstance(c, str)]
        node.total = sum(c.density for c in inner)
        node.top = max([node, *(c.top for c in inner)], key=lambda n: n.total)


def _dense_parts(root: Element) -> list[Element | str]:
    """The elements and loose texts, in page order, that are as dense as the path to the densest one."""
    best = root.top
    path = [best]
    while path[-1].parent is not None and path[-1].tag != "body":
        path.append(path[-1].parent)
    enough, whole = min(node.density for node in path), set()
    parts, headings, stack = [], [], [path[-1]]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            parts.append(node)
            continue
        dense = node.density >= enough and node.chars > node.link_chars
        if dense:
            article = node.top.article
            whole.add(article if article and article.depth >= node.depth else node.top)
        if node in whole or dense and not node.total:
            parts += [*headings, node]
            headings = []
        elif node.tag in HEADINGS and node.chars > node.link_chars:
            headings.append(node)  # short, but it belongs to what follows
        elif dense or node.top in whole or node is path[-1]:
            loose = any(isinstance(c, str) and c.strip() for c in node.children)
            if loose and not any(c.tag in BLOCKS for c in node.children if not isinstance(c, str)):
                parts += [*headings, node]
                headings = []
            else:
                stack += reversed(node.children)
        elif node.chars:
            headings = []
    return parts


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one to a line, with white space inside them made single.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are cut out first, unless the article stands inside them. Of the rest, the element whose children
    have the largest sum of text densities is taken, and with it all others that are as dense as the sparsest
    element between it and the body, with their headings. A null or empty page gives ''.
    """
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    _measure(tree.root)
    parts = _dense_parts(tree.root) if tree.root.top.total else [tree.root]
    blocks, words, stack = [], [], parts[::-1]
    while stack:
        node = stack.pop()
        if node is None:
            blocks.append("".join(words))
            words = []
        elif isinstance(node, str):
            words.append(node)
        elif node.tag == "br":
            words.append(" ")
        elif node.tag in BLOCKS:
            stack += [None, *reversed(node.children), None]
        else:
            stack += reversed(node.children)
    blocks.append("".join(words))
    return "\n".join(line for line in (" ".join(b.split()) for b in blocks) if line)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text, n_chars for every row of ``pages`` (page_id, url, html)."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_slices(batches, "html"):
            texts = [main_text(html) for html in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])
    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
