"""Text blocks of a web page, in page order, with the elements around them.

A block is the text between two boundaries of block-level elements. Inline elements do not divide it, and a line
break counts as white space. Scripts, styles and comments are no text. Markup that is not closed, or closed in the
wrong order, is read as browsers mostly do: a new paragraph or list item ends the one before, and an end tag closes
everything opened since its start tag.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Start tags that end an open element of the same group.
_ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
_HOLDS_ITEMS = frozenset("ul ol dl table tbody thead tfoot select".split())
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<end>/)?(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>"
    r"|<[!?/][^>]*+>", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role|data-main)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False, slots=True)
class Element:
    """An element with its tag, the words of its class, id and role, and the element that holds it.

    Blocks share these chains, so a page costs no more for being nested deeply. `new_tag` and `new_words` say what no
    element further out has; `main` is what a labelled page says: the nearest data-main.
    """

    tag: str
    words: tuple[str, ...]
    outer: Element | None
    new_tag: bool
    new_words: tuple[str, ...]
    main: bool | None


@dataclass
class Block:
    """`around` is the innermost element that holds the text; None outside of all elements."""

    text: str
    around: Element | None
    linked: float

    @property
    def main(self) -> bool | None:
        return self.around.main if self.around else None


class _Nesting:
    """The open elements of a page, with the depths at which each tag and each holder of items is open."""

    def __init__(self):
        self.open: list[Element] = []
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.holders: list[int] = []
        self.words: Counter[str] = Counter()

    @property
    def innermost(self) -> Element | None:
        return self.open[-1] if self.open else None

    def deepest(self, tags) -> int:
        """Depth of the innermost open element with one of the tags; -1 if there is none."""
        return max((self.depths[tag][-1] for tag in tags if self.depths[tag]), default=-1)

    def push(self, tag: str, words: tuple[str, ...], main: bool | None) -> None:
        outer = self.innermost
        if main is None and outer:
            main = outer.main
        new_words = tuple(w for w in dict.fromkeys(words) if not self.words[w])
        self.open.append(Element(tag, words, outer, not self.depths[tag], new_words, main))
        self.depths[tag].append(len(self.open) - 1)
        self.words.update(words)
        if tag in _HOLDS_ITEMS:
            self.holders.append(len(self.open) - 1)

    def close_from(self, depth: int) -> None:
        """Close the element at `depth` and all within it."""
        while len(self.open) > depth:
            element = self.open.pop()
            self.depths[element.tag].pop()
            self.words.subtract(element.words)
            if element.tag in _HOLDS_ITEMS:
                self.holders.pop()

    def make_room(self, tag: str) -> None:
        """Close what a start tag ends: a paragraph, and an item of the same group in the same list or table."""
        if self.open and self.open[-1].tag == "p":
            self.close_from(len(self.open) - 1)
        depth = self.deepest(_ENDS.get(tag, ()))
        if depth >= 0 and (not self.holders or depth > self.holders[-1]):
            self.close_from(depth)


def _names(attributes: str) -> tuple[tuple[str, ...], str | None]:
    words, main = [], None
    for name, *values in _NAMES.findall(attributes):
        value = next(filter(None, values), "")
        if name.lower() == "data-main":
            main = value
        else:
            words += [w.lower() for w in _PART.findall(value)]
    return tuple(words), main


def page_blocks(page: str | None) -> list[Block]:
    """The blocks of a page that hold text, in page order."""
    page = page or ""
    nesting = _Nesting()
    blocks, text, linked, in_link = [], [], 0, 0

    def close_block() -> None:
        nonlocal linked
        joined = " ".join(html.unescape("".join(text)).split()) if text else ""
        if joined:
            blocks.append(Block(joined, nesting.innermost, min(1.0, linked / len(joined))))
        text.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece:
            text.append(piece)
            linked += len(piece) if in_link else 0

    at = 0
    for token in _TOKEN.finditer(page):
        add(page[at:token.start()])
        at = token.end()
        tag = token["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = 0 if token["end"] else 1
        if tag == "br":
            text.append("\n")
        if tag in INLINE or tag == "br":
            continue
        close_block()
        if token["end"]:
            if (depth := nesting.deepest([tag])) >= 0:
                nesting.close_from(depth)
            continue
        in_link = 0
        nesting.make_room(tag)
        if tag not in VOID:
            words, main = _names(token["attributes"]) if token["attributes"] else ((), None)
            nesting.push(tag, words, None if main is None else main == "yes")
    add(page[at:])
    close_block()
    return blocks
