"""Reading fetched pages: transcript links of quote pages and the body text of articles.

Pages are read with the standard library's ``html.parser`` tokenizer and an open-element
stack that follows the browser rules that matter for these pages: void elements, implied
``</p>`` before block elements, end tags that close the elements opened inside them,
stray end tags that are ignored, and script or style text that is never markup. Only
three kinds of selector are needed: ``tag``, ``tag.class`` and ``tag#id``.

These helpers run inside Python UDFs, one call per page.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split())

# Start tags that close an open <p> first.
CLOSES_P = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section "
    "summary table ul li dd dt plaintext listing search xmp".split())

# Elements that stop the search for an open element to close.
SCOPE_BOUNDARIES = frozenset("html table td th caption marquee object applet template button".split())

# Formatting elements: their stray end tags never close a block opened inside them.
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())

# Elements that the end tag of any other element cannot close.
SPECIAL = CLOSES_P | SCOPE_BOUNDARIES | frozenset("body colgroup head iframe noscript p script select style tbody tfoot "
                                                  "textarea thead title tr".split())

RAW_TEXT = frozenset(("script", "style"))

# Elements whose start closes an open element of the same group.
SELF_CLOSING_GROUPS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"},
                       "option": {"option"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}


class _Stop(Exception):
    """Raised to end parsing once the wanted content has been read."""


@dataclass
class _Element:
    tag: str
    attrs: dict
    marks: set = field(default_factory=set)


class _TreeReader(HTMLParser):
    """Tokenizer plus open-element stack; subclasses react to elements and text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[_Element] = []
        self._text: list[str] = []
        self._in_raw = 0

    # -- text handling -------------------------------------------------------------
    def handle_data(self, data):
        if self.stack and self.stack[-1].tag in RAW_TEXT:
            return
        self._text.append(data)

    def _flush(self):
        if self._text:
            text = "".join(self._text)
            self._text = []
            self.on_text(text)

    def handle_comment(self, data):
        self._flush()

    def handle_decl(self, decl):
        self._flush()

    def handle_pi(self, data):
        self._flush()

    def unknown_decl(self, data):
        self._flush()

    # -- element handling ----------------------------------------------------------
    def _find_open(self, tags, boundaries=SCOPE_BOUNDARIES):
        for i in range(len(self.stack) - 1, -1, -1):
            tag = self.stack[i].tag
            if tag in tags:
                return i
            if tag in boundaries:
                return -1
        return -1

    def _pop_to(self, index):
        while len(self.stack) > index:
            self.on_close(self.stack.pop())

    def handle_starttag(self, tag, attrs):
        self._flush()
        first = {}
        for name, value in attrs:
            first.setdefault(name, "" if value is None else value)
        if tag in CLOSES_P:
            i = self._find_open({"p"})
            if i >= 0:
                self._pop_to(i)
        group = SELF_CLOSING_GROUPS.get(tag)
        if group:
            i = self._find_open(group, SCOPE_BOUNDARIES | {"ul", "ol", "dl", "table", "select"})
            if i >= 0:
                self._pop_to(i)
        if tag == "a":
            i = self._find_open({"a"})
            if i >= 0:
                self.on_close(self.stack.pop(i))
        element = _Element(tag, first)
        if tag in VOID_ELEMENTS:
            self.on_open(element)
            self.on_close(element)
            return
        self.stack.append(element)
        self.on_open(element)

    def handle_startendtag(self, tag, attrs):
        # A browser ignores the self-closing slash on ordinary elements.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "br":
            self.handle_starttag("br", [])
            return
        if tag in FORMATTING:
            i = self._find_open({tag})
            if i < 0:
                return
            self._flush()
            if all(e.tag in FORMATTING for e in self.stack[i + 1:]):
                self._pop_to(i)
            else:
                self.on_close(self.stack.pop(i))
            return
        if tag in ("body", "html"):
            return
        i = self._find_open({tag})
        if i < 0 or tag not in SPECIAL and any(e.tag in SPECIAL for e in self.stack[i + 1:]):
            return
        self._flush()
        self._pop_to(i)

    def finish(self):
        self._flush()
        self._pop_to(0)

    # -- hooks -----------------------------------------------------------------------
    def on_open(self, element):
        pass

    def on_close(self, element):
        pass

    def on_text(self, text):
        pass

    def read(self, html: str):
        html = html.replace("\r\n", "\n").replace("\r", "\n")
        try:
            self.feed(html)
            self.close()
            self.finish()
        except _Stop:
            pass
        return self


def _has_class(element: _Element, token: str) -> bool:
    return token in element.attrs.get("class", "").split()


class _QuoteLinkReader(_TreeReader):
    """Collects anchors under the first container div and the first transcript section."""

    def __init__(self, container_id, section_id):
        super().__init__()
        self.container_id = container_id
        self.section_id = section_id
        self.has_gate = False
        self.links: list[tuple[str, int, str]] = []
        self._seen = {"container": False, "section": False}
        self._open = {"container": None, "section": None}
        self._done = {"container": False, "section": False}
        self._anchors = 0

    def on_open(self, element):
        element_id = element.attrs.get("id")
        if element_id == self.section_id:
            self.has_gate = True
        if element.tag == "div" and element_id == self.container_id and not self._seen["container"]:
            self._seen["container"] = True
            self._open["container"] = element
            element.marks.add("container")
        if element.tag == "section" and element_id == self.section_id and not self._seen["section"]:
            self._seen["section"] = True
            self._open["section"] = element
            element.marks.add("section")
        if element.tag == "a" and "href" in element.attrs:
            self._anchors += 1
            for origin in ("container", "section"):
                if self._open[origin] is not None:
                    self.links.append((origin, self._anchors, element.attrs["href"]))

    def on_close(self, element):
        for origin in element.marks:
            self._open[origin] = None
            self._done[origin] = True
        if self.has_gate and self._done["container"] and self._done["section"]:
            raise _Stop()


def quote_page_links(html: str | None, container_id: str = "earnings-transcript-container",
                     section_id: str = "quote-earnings-transcripts"):
    """(has_gate, [(origin, pos, href), ...]) of one quote page.

    ``pos`` is the anchor's 1-based position among all anchors with an href. Links are
    listed in document order; an anchor inside both areas is listed once per area, the
    container first.
    """
    if html is None:
        return False, []
    reader = _QuoteLinkReader(container_id, section_id).read(html)
    links = sorted(reader.links, key=lambda x: (x[1], 0 if x[0] == "container" else 1))
    return reader.has_gate, links


class _BodyTextReader(_TreeReader):
    """Collects the text nodes of the first ``tag.class`` element."""

    def __init__(self, tag, class_token):
        super().__init__()
        self.tag = tag
        self.class_token = class_token
        self.found = False
        self.body = None
        self.parts: list[str] = []

    def on_open(self, element):
        if not self.found and element.tag == self.tag and _has_class(element, self.class_token):
            self.found = True
            self.body = element

    def on_close(self, element):
        if element is self.body:
            self.body = None
            raise _Stop()

    def on_text(self, text):
        if self.body is not None:
            stripped = text.strip()
            if stripped:
                self.parts.append(stripped)


def article_text(html: str | None, tag: str = "div", class_token: str = "article-body"):
    """(found, text) for one article page: the stripped, non-empty text nodes of the first
    body element, joined by newlines; ``(False, None)`` when the page has no body element."""
    if html is None:
        return False, None
    reader = _BodyTextReader(tag, class_token).read(html)
    if not reader.found:
        return False, None
    return True, "\n".join(reader.parts)
