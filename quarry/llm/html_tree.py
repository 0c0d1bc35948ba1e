"""A tolerant reader of HTML: elements with their place in the source, and text by element."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import groupby

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|textarea)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>""", re.I | re.S)
_ATTRIBUTE = re.compile(r"""(class|id|role|href)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("""a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span
strong sub sup time tt u var wbr""".split())
#: Open elements that a start tag ends, unless one of the limits lies between.
_ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
         "option": ({"option"}, {"select"})}


@dataclass
class Element:
    """An element: its place in the source and its parent's index."""

    tag: str
    attributes: str
    parent: int
    start: int
    end: int

    def attribute(self, name: str) -> str:
        found = [m[2].strip("\"'") for m in _ATTRIBUTE.finditer(self.attributes) if m[1].lower() == name]
        return unescape(found[0]) if found else ""


def read(html: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """Elements in page order (the first is the page itself) and (element index, text) pieces.

    Scripts, styles and other raw content are left out. A paragraph ends where a block
    begins, and end tags without a start are ignored. A line break is a piece of white space.
    """
    elements = [Element("", "", -1, 0, len(html))]
    pieces: list[tuple[int, str]] = []
    opened, position = [0], 0
    waiting: Counter[str] = Counter()  # open elements by tag: spares a search for one that isn't there

    def close(depth: int, at: int) -> None:
        for index in opened[depth:]:
            elements[index].end = at
            waiting[elements[index].tag] -= 1
        del opened[depth:]

    for token in _TOKEN.finditer(html):
        if token.start() > position:
            pieces.append((opened[-1], unescape(html[position:token.start()])))
        position = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if token[2]:
            for depth in range(len(opened) - 1, 0, -1) if waiting[tag] > 0 else ():
                if elements[opened[depth]].tag == tag:
                    close(depth, position)
                    break
            continue
        ends, limits = _ENDS.get(tag, ((), ()) if tag in INLINE else ({"p"}, {"table", "article", "section", "div"}))
        for depth in range(len(opened) - 1, 0, -1) if any(waiting[end] > 0 for end in ends) else ():
            if elements[opened[depth]].tag in ends:
                close(depth, token.start())
                break
            if elements[opened[depth]].tag in limits:
                break
        elements.append(Element(tag, token[4], opened[-1], token.start(), position))
        if tag == "br":
            pieces.append((opened[-1], " "))
        if tag not in VOID and not token[4].endswith("/"):
            opened.append(len(elements) - 1)
            waiting[tag] += 1
    if position < len(html):
        pieces.append((opened[-1], unescape(html[position:])))
    close(1, len(html))
    return elements, pieces


def block_pieces(elements: list[Element], pieces: list[tuple[int, str]], dropped: list[bool]) -> list[tuple[int, int, str]]:
    """The text outside dropped elements as (block, element, text), in page order.

    A block is an element that is not inline; its inline elements' text belongs to it.
    """
    block_of = list(range(len(elements)))
    for i, element in enumerate(elements):
        if element.tag in INLINE:
            block_of[i] = block_of[element.parent]
    return [(block_of[index], index, text) for index, text in pieces if not dropped[index]]


def lines(found: list[tuple[int, str]]) -> str:
    """One line per run of pieces (block, text) of the same block, white space made single; no empty lines."""
    joined = (" ".join("".join(text for _, text in run).split()) for _, run in groupby(found, key=lambda piece: piece[0]))
    return "\n".join(line for line in joined if line)


def visible_text(html: str) -> tuple[str, list[Element]]:
    """All text that a reader of the page sees, and the page's elements."""
    elements, pieces = read(html)
    dropped = [False] * len(elements)
    for i, element in enumerate(elements[1:], 1):
        dropped[i] = dropped[element.parent] or element.tag == "head"
    return lines([(block, text) for block, _, text in block_pieces(elements, pieces, dropped)]), elements
