"""Parse a web page into blocks of visible text, each linked to its position in the element tree.

The parser accepts any input and runs in linear time: end tags may be missing, unmatched or misnested.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Void elements have no content, inline elements do not break a line of text, and widgets are not rendered as text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark nobr picture q
    rp rt ruby s samp select small source span strike strong sub sup svg time tt u var wbr""".split()
)
_WIDGET_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# The open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (?P<raw>script|style|title|textarea|noscript|iframe|noembed|noframes)(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*+>?|\Z)
      | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# CSS classes of inline ads, which are removed while parsing because they do not form separate blocks.
_INLINE_AD_PATTERN = re.compile(
    r"(?<!\S)(?:ads?|adsbygoogle|advert|advertisement)(?![^\s_-])"
)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element spanning `blocks[first:stop]`. `names` holds its class, id, role and itemprop values."""

    tag: str
    names: str
    parent: "Element | None"
    first: int
    stop: int = 0


class Block(NamedTuple):
    """A run of text uninterrupted by block-level elements, with the number of its characters inside links."""

    text: str
    link_chars: int
    element: Element


class _OpenTag(NamedTuple):
    """A parser stack entry: an open tag, the block element that owns its text, and its rendering state."""

    tag: str
    element: Element
    is_block: bool
    is_link: bool = False
    is_hidden: bool = False
    in_widget: bool = False


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_attr = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return (
        has_hidden_attr
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )


class Page:
    """A parsed page, with its `blocks` and block-level `elements` in document order. The first element is the root."""

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.elements = [Element("", "", None, 0)]
        self._open, self._depths = [], defaultdict(list)
        self._pieces = []
        self._link_chars = 0
        self._line_is_empty = False
        self._push(_OpenTag("", self.elements[0], is_block=True))
        position = 0
        for markup in _MARKUP_PATTERN.finditer(html):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            _, is_end, tag, raw_attrs = markup.groups()
            if is_end:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), raw_attrs)
        self._add_text(html[position:])
        self._close("")

    def _add_text(self, raw_text: str) -> None:
        if not self._open[-1].is_hidden:
            self._pieces.append(unescape(raw_text))
            self._line_is_empty = self._line_is_empty and self._pieces[-1].isspace()
            if self._open[-1].is_link:
                self._link_chars += len(self._pieces[-1].strip())

    def _break_line(self) -> None:
        """Treat a single line break as whitespace, and end the block on two consecutive ones."""
        if self._line_is_empty:
            self._end_block()
        self._add_text(" ")
        self._line_is_empty = not self._open[-1].is_hidden

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(
                        text, min(self._link_chars, len(text)), self._open[-1].element
                    )
                )
            self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, raw_attrs: str) -> None:
        is_block = tag not in _INLINE_TAGS and not self._open[-1].in_widget
        if is_block:
            while (
                current_tag := self._open[-1].element.tag
            ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(current_tag)
            self._end_block()
        elif tag == "br":
            self._break_line()
        elif tag == "a":
            self._end("a")
        if tag in _VOID_TAGS or tag in _WIDGET_TAGS and raw_attrs.endswith("/"):
            return
        attributes = (
            {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
            }
            if raw_attrs
            else {}
        )
        _, element, _, is_link, is_hidden, in_widget = self._open[-1]
        if is_block:
            names = " ".join(
                filter(None, map(attributes.get, ("class", "id", "role", "itemprop")))
            )
            element = Element(tag, names, element, len(self.blocks))
            self.elements.append(element)
        elif "class" in attributes and _INLINE_AD_PATTERN.search(attributes["class"]):
            is_hidden = True
        in_widget = in_widget or tag in _WIDGET_TAGS
        is_hidden = (
            is_hidden or in_widget or bool(attributes) and _is_hidden(attributes)
        )
        self._push(
            _OpenTag(
                tag,
                element,
                is_block,
                is_link or tag == "a" and "href" in attributes,
                is_hidden,
                in_widget,
            )
        )

    def _end(self, tag: str) -> None:
        """Handle an end tag, unless it is unmatched or is an inline formatting tag that would close a block."""
        if self._depths[tag]:
            open_tag = self._open[self._depths[tag][-1]]
            if (
                open_tag.is_block
                or open_tag.is_hidden
                or tag == "a"
                or open_tag.element is self._open[-1].element
            ):
                self._close(tag)
        elif tag == "p":
            self._end_block()

    def _push(self, open_tag: _OpenTag) -> None:
        self._depths[open_tag.tag].append(len(self._open))
        self._open.append(open_tag)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, and all its open descendants."""
        for open_tag in reversed(self._open[self._depths[tag][-1] :]):
            if open_tag.is_block:
                self._end_block()
                open_tag.element.stop = len(self.blocks)
            self._depths[self._open.pop().tag].pop()
