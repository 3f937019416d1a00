"""Web pages as trees of block elements with text blocks, and features of each element."""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_HIDDEN = frozenset(
    "head title script style noscript template svg annotation annotation-xml iframe object canvas audio video select button"
    " textarea".split()
)
#: What can stand in a head; anything else ends it.
_IN_HEAD = frozenset("html head base basefont bgsound link meta title script style noscript template".split())
#: Elements that can close themselves, as in ``<svg/>``.
_SELF_CLOSING = frozenset("svg annotation annotation-xml".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong"
    " sub sup time tt u var img br wbr picture source track input td th"
    " math maction menclose merror mfenced mfrac mi mlabeledtr mmultiscripts mn mo mover mpadded mphantom mprescripts mroot"
    " mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split()
)
_CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "tbody": {"thead", "tbody"}, "option": {"option"},
}
#: Elements that end an open paragraph.
_ENDS_P = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu"
    " nav ol p pre section table ul".split()
)
#: Elements that end a button without an end tag.
_ENDS_BUTTON = _ENDS_P - {"div"}
_CELLS = frozenset(("td", "th"))
#: Class names that only align a cell's text.
_ALIGNMENT = re.compile(r"\btext-[\w-]+")
_SCOPES = frozenset("article aside body div footer form header main nav section table ul ol dl td th".split())
_TAGS = "p h1 h2 h3 li ul table form nav header footer aside article main section div blockquote pre figure body".split()
#: Words in class, id and role attributes that hint at what an element is for.
_HINTS = tuple(
    re.compile(rf"(?:^|[^a-z])(?:{words})", re.I)
    for words in (
        "nav|menu|breadcrumb|pagination|pager|toc|tabs",
        "header|masthead|topbar|banner|branding|logo",
        "foot|copyright|legal|colophon",
        "side|aside|widget|related|recommend|trending|popular|rail",
        "ads?(?:[^a-z]|$)|advert|sponsor|promo|adsense|adslot",
        "cookie|consent|gdpr|notice|alert|popup|modal|overlay|paywall|subscribe|newsletter",
        "comment|repl(?:y|ies)|discuss|disqus|respond|review",
        "form|search|login|signup|register|contact",
        "share|social|tags?(?:[^a-z]|$)|meta|byline|author|follow",
        "article|content|post|entry|story|body|text|main|prose",
    )
)
_WHITE = re.compile(r"\s+")


def _hints(tag: str, attrs: list[tuple[str, str | None]]) -> int:
    """A bit for each group of hints that the element's class, id and role give."""
    given = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
    if tag in _CELLS:
        given = _ALIGNMENT.sub(" ", given)
    return sum(1 << i for i, hint in enumerate(_HINTS) if hint.search(given)) if given else 0


class _Element:
    __slots__ = ("tag", "parent", "depth", "hints", "above", "main", "chars", "linked", "stops", "nodes", "paragraphs", "order", "children")

    def __init__(self, tag: str, parent: int, depth: int, hints: int, above: int, main: bool, order: int):
        self.tag, self.parent, self.depth, self.hints, self.above, self.main, self.order = tag, parent, depth, hints, above, main, order
        self.chars = self.linked = self.stops = self.paragraphs = self.children = 0
        self.nodes = 1


class Page(HTMLParser):
    """The block elements of a page in document order, and ``blocks`` of ``(element, text)``.

    A text block ends where a block element starts or ends. White space in it is
    one space, character references are decoded, and empty blocks are left out.
    The cells of a table row are one block, except for those that attributes mark as
    parts of the page, such as a sidebar.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [_Element("body", -1, 0, 0, 0, False, 0)]
        self.blocks: list[tuple[int, str]] = []
        self._open: list[tuple[str, int]] = [("", 0)]
        self._tags = Counter()  # how many elements of each tag are open
        self._hidden: list[str] = []
        self._links = 0
        self._parts: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()
        self._sum_up()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._hidden:
            in_head = self._hidden == ["head"]
            if tag == "body" or in_head and tag not in _IN_HEAD or self._hidden == ["button"] and tag in _ENDS_BUTTON:
                self._hidden.clear()
            else:
                if tag == self._hidden[-1] or in_head and tag in _HIDDEN:
                    self._hidden.append(tag)
                return
        if tag in _HIDDEN:
            self._parts.append(" ")
            self._hidden.append(tag)
            return
        if tag in _CELLS:
            self._end_cell()
        if tag in _INLINE and not (tag in _CELLS and _hints(tag, attrs)):
            if tag in ("br", "td", "th", "mtd"):
                self._parts.append(" ")
            elif tag == "a":
                self._links += 1
            return
        if tag in ("html", "body"):
            return
        self._end_block()
        if tag in _ENDS_P:
            self._close_open({"p"})
        if tag == "tr":
            self._close_open(_CELLS)
        self._close_open(_CLOSES.get(tag, ()))
        if tag in _VOID:
            return
        hints = _hints(tag, attrs)
        parent = self._open[-1][1]
        above = self.elements[parent]
        tags = above.above | above.hints | (1 << 10 + _TAGS.index(above.tag) if above.tag in _TAGS else 0)
        main = any(k == "data-main" for k, _ in attrs)
        self.elements.append(_Element(tag, parent, above.depth + 1, hints, tags, main, above.children))
        above.children += 1
        self._open.append((tag, len(self.elements) - 1))
        self._tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in _SELF_CLOSING:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self._hidden:
            if tag == self._hidden[-1]:
                self._hidden.pop()
            elif tag == "head" == self._hidden[0]:
                self._hidden.clear()
        elif tag == "a":
            self._links = max(0, self._links - 1)
        elif tag in _CELLS:
            self._end_cell()
        elif tag not in _INLINE:
            self._end_block()
            if self._tags[tag]:
                self._close_from(next(i for i in range(len(self._open) - 1, 0, -1) if self._open[i][0] == tag))

    def handle_data(self, data: str) -> None:
        if self._hidden == ["head"] and not data.isspace():
            self._hidden.clear()
        if not self._hidden:
            self._parts.append(data)
            element = self.elements[self._open[-1][1]]
            size = len(data) - data.count(" ")
            element.chars += size
            element.stops += data.count(".") + data.count(",")
            if self._links:
                element.linked += size

    def _close_open(self, tags) -> None:
        """Closes the innermost open element of ``tags`` unless another scope lies between."""
        if not any(self._tags[tag] for tag in tags):
            return
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] in tags:
                self._close_from(i)
                return
            if self._open[i][0] in _SCOPES:
                return

    def _close_from(self, place: int) -> None:
        self._tags.subtract(tag for tag, _ in self._open[place:])
        del self._open[place:]

    def _end_cell(self) -> None:
        """Ends the innermost table's open cell if it is an element of its own."""
        if self._tags["td"] or self._tags["th"]:
            cell = next(i for i in range(len(self._open) - 1, 0, -1) if self._open[i][0] in ("td", "th", "table"))
            if self._open[cell][0] != "table":
                self._end_block()
                self._close_from(cell)

    def _end_block(self) -> None:
        text = _WHITE.sub(" ", "".join(self._parts)).strip()
        if text:
            self.blocks.append((self._open[-1][1], text))
        self._parts.clear()
        self._links = 0

    def _sum_up(self) -> None:
        for x in reversed(self.elements[1:]):
            above = self.elements[x.parent]
            above.main |= x.main
            above.chars += x.chars
            above.linked += x.linked
            above.stops += x.stops
            above.nodes += x.nodes
            above.paragraphs += x.paragraphs + (x.tag == "p")

    def features(self) -> list[list[float]]:
        """A row for each element: subtree density, attribute hints, depth and sibling statistics."""
        total = self.elements[0].chars + 1
        out = []
        for x in self.elements:
            above = self.elements[max(x.parent, 0)]
            row = [
                x.depth, math.log1p(x.chars), x.chars / total, x.linked / (x.chars + 1), x.stops / (x.chars + 1),
                math.log1p(x.chars / x.nodes), math.log1p(x.nodes), math.log1p(x.paragraphs),
                x.order, above.children, x.order / max(1, above.children), x.chars / (above.chars + 1),
                above.linked / (above.chars + 1), math.log1p(above.chars / max(1, above.children)), math.log1p(above.paragraphs),
                _TAGS.index(x.tag) if x.tag in _TAGS else len(_TAGS),
            ]
            row += [float(x.tag == tag) for tag in ("nav", "header", "footer", "aside", "form", "article", "main")]
            row += [float(x.hints >> i & 1) for i in range(len(_HINTS))]
            row += [float(x.above >> i & 1) for i in range(len(_HINTS))]
            row += [float(x.above >> 10 + _TAGS.index(tag) & 1) for tag in ("nav", "header", "footer", "aside", "form", "article", "main")]
            out.append(row)
        return out
