"""Parse an HTML page into leaf blocks, the runs of text between block-level tags.

Parsing takes a single linear-time pass, even for deeply nested, unclosed or truncated markup.
"""

import html
import re
from collections import defaultdict
from dataclasses import dataclass

# HTML tag categories: void (no content), inline, and skipped (never extracted as text).
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label link"
    " mark meta nobr picture q rp rt ruby s samp small source span strike strong sub sup time tt u"
    " var wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)

# The open elements that each start tag implicitly closes, in addition to `<p>`.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN_PATTERN = re.compile(
    r"([^<]++|<(?![a-z/!?]))"
    rf"|<(script|style|textarea|title)(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\2\b[^>]*+>?|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?"
    r"|<!--(?:-?>|.*?(?:-->|\Z))|<[^>]*+>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Element:
    """A DOM element spanning the page's blocks from `first` (inclusive) to `last` (exclusive)."""

    __slots__ = (
        "tag",
        "names",
        "parent",
        "depth",
        "block",
        "in_link",
        "unshown",
        "first",
        "last",
    )

    def __init__(
        self, tag: str, attributes: str, parent: "Element | None", first: int
    ) -> None:
        self.tag = tag
        self.parent = parent
        self.first = first
        self.last = first
        self.depth = parent.depth + 1 if parent else 0
        self.block = parent.block if tag in _INLINE_TAGS else self
        self.in_link = bool(parent) and parent.in_link
        self.unshown = tag in _SKIPPED_TAGS or bool(parent) and parent.unshown
        self.names = ""
        if attributes and tag not in ("html", "body"):
            attrs = {
                name.lower(): value
                for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
            }
            self.names = " ".join(
                attrs[name] for name in ("class", "id", "role") if name in attrs
            )
            self.in_link |= tag == "a" and "href" in attrs
            self.unshown |= "hidden" in attrs or bool(
                _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
            )


@dataclass(slots=True)
class TextBlock:
    """A run of text in `element`. `shared_depth` is the depth of the lowest common ancestor of
    this block and the previous one."""

    text: str
    link_chars: int
    element: Element
    shared_depth: int


class Page:
    """A parsed HTML page, with its `blocks` and `elements` in document order.

    Character references are decoded and whitespace is collapsed. A single `<br>` is treated as
    whitespace, and two in a row end a block.
    """

    def __init__(self, source: str) -> None:
        self._current = Element("document", "", None, 0)
        self.elements = [self._current]
        self.blocks: list[TextBlock] = []
        self._open = defaultdict(list)
        self._pieces: list[str] = []
        self._holder: Element | None = None
        self._link_chars = self._shared_depth = 0
        self._after_break = False
        for text, _, is_end_tag, tag, attributes in _TOKEN_PATTERN.findall(
            source.removeprefix("\ufeff")
        ):
            if text:
                self._add_text(text)
            elif is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._close(self.elements[0])

    def _add_text(self, text: str) -> None:
        element = self._current
        if element.unshown:
            return
        if "&" in text:
            text = html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text))
        self._pieces.append(text)
        if not text.isspace():
            self._after_break = False
            self._link_chars += len(text) * element.in_link
            if self._holder is None or element.depth < self._holder.depth:
                self._holder = element

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            if self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True
        elif tag == "a":
            self._end("a")
        elif tag not in _INLINE_TAGS and tag not in _SKIPPED_TAGS:
            self._end_block()
            while self._current.block.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._close(self._current.block)
        if tag not in _VOID_TAGS and not (attributes.endswith("/") and tag != "a"):
            self._current = Element(tag, attributes, self._current, len(self.blocks))
            self.elements.append(self._current)
            self._open[tag].append(self._current)

    def _end(self, tag: str) -> None:
        """Handle an end tag, ignoring unmatched tags and inline tags opened outside the current block."""
        if self._open[tag]:
            element = self._open[tag][-1]
            if tag not in _INLINE_TAGS or element.block is self._current.block:
                self._close(element)

    def _close(self, element: Element) -> None:
        while self._current is not element.parent:
            closing = self._current
            if closing.block is closing:
                self._end_block()
            closing.last = len(self.blocks)
            del self._open[closing.tag][-1:]
            self._current = closing.parent
        if self._holder is None:
            self._shared_depth = min(self._shared_depth, element.depth - 1)

    def _end_block(self) -> None:
        if self._current.unshown:
            return
        if self._holder and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                TextBlock(text, self._link_chars, self._holder, self._shared_depth)
            )
            self._shared_depth = self._current.block.depth
        self._pieces, self._holder, self._link_chars = [], None, 0
