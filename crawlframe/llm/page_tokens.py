"""Tokenize an HTML page into the sequence of tags and text blocks scored by main-text extraction."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Unterminated constructs match to the end of the page, so scanning takes linear time.
_TOKEN = re.compile(
    r"""((?:[^<]++|<(?![a-z!?/]))++)
    | <(script|style|title|textarea|noscript|iframe|noembed|noframes)(?=[\s/>]).*?(?:</\2(?=[\s/>])[^>]*+>?|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
    | <!--(?:-?>|.*?(?:--!?>|\Z)) | <[^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?+"""
)
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integer strings with thousands of digits. Eight significant digits already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# HTML element categories: void, optional end tag, not rendered as text, and block-level.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CLOSED_BY_SIBLING = frozenset("li dt dd td th".split())
_HIDDEN_TAGS = frozenset("datalist select svg template".split())
_BLOCK_TAGS = (
    frozenset(
        """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
    )
    | {"button"}
)


@dataclass(slots=True, eq=False)
class BlockElement:
    """An element that causes a line break. The root element represents the page and has no name or parent."""

    name: str
    parent: BlockElement | None = None
    attributes: dict[str, str] = field(default_factory=dict)


class Token(NamedTuple):
    """A tag such as `p` or `/p`, or a line of text if `tag` is empty. `box` is the innermost enclosing block."""

    tag: str
    box: BlockElement
    text: str = ""
    n_words: int = 0
    n_link_words: int = 0


@dataclass(frozen=True)
class Page:
    """A page's visible content in document order, excluding scripts, styles, comments and hidden elements."""

    tokens: list[Token]
    #: Block elements, with parents ordered before their children.
    boxes: list[BlockElement]

    @classmethod
    def parse(cls, html: str) -> Page:
        parser = _PageParser()
        for text, _, closing_slash, name, attributes in map(
            re.Match.groups, _TOKEN.finditer(html)
        ):
            if text:
                parser.read_text(text)
            elif name and closing_slash:
                parser.close(name.lower())
            elif name:
                parser.open(name.lower(), attributes)
        parser.end_line()
        return cls(parser.tokens, parser.boxes)


class _PageParser:
    """Parser that tracks the stack of open elements and handles HTML's optional end tags."""

    def __init__(self) -> None:
        self.tokens, self.boxes = [], [BlockElement("")]
        self._box, self._is_hidden = self.boxes[0], False
        self._stack: list[tuple[str, BlockElement, bool]] = []
        self._depths: Counter[str] = Counter()
        self._pieces, self._n_link_words = [], 0

    def read_text(self, text: str) -> None:
        if not self._is_hidden:
            self._pieces.append(
                unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            if self._depths.get("a"):
                self._n_link_words += len(text.split())

    def open(self, name: str, raw_attrs: str) -> None:
        if (
            name in _BLOCK_TAGS
            and name not in ("br", "button")
            and self._depths.get("p")
        ):
            self.close("p")
        if (
            name == "a"
            and self._depths.get("a")
            or name in _CLOSED_BY_SIBLING
            and name == self._box.name
        ):
            self.close(name)
        attributes = (
            {
                key.lower(): "".join(value)
                for key, *value in _ATTRIBUTE.findall(raw_attrs)
            }
            if raw_attrs
            else {}
        )
        is_hidden = self._is_hidden or name in _HIDDEN_TAGS or "hidden" in attributes
        is_hidden = is_hidden or bool(
            _INVISIBLE_STYLE.search(attributes.get("style", ""))
        )
        block = self._box
        if not is_hidden:
            if name in _BLOCK_TAGS:
                self.end_line()
                self.boxes.append(block := BlockElement(name, block, attributes))
            self.tokens.append(Token(name, block))
        if (
            name not in _VOID_TAGS
            and not raw_attrs.endswith(('"/', "'/", " /"))
            and raw_attrs != "/"
        ):
            self._stack.append((name, self._box, self._is_hidden))
            self._depths[name] += 1
            self._box, self._is_hidden = block, is_hidden

    def close(self, name: str) -> None:
        """Close the innermost open element with this name, if any, along with its open descendants."""
        block = self._box
        was_hidden = self._is_hidden
        depth = self._depths.get(name)
        while depth and self._depths[name] == depth:
            closed_tag, outer_block, is_hidden = self._stack.pop()
            if outer_block is not self._box:
                self.end_line()
            block, was_hidden, self._box, self._is_hidden = (
                self._box,
                self._is_hidden,
                outer_block,
                is_hidden,
            )
            self._depths[closed_tag] -= 1
        if not was_hidden:
            if name in _BLOCK_TAGS:
                self.end_line()
            self.tokens.append(Token(f"/{name}", block))

    def end_line(self) -> None:
        if self._pieces and (words := "".join(self._pieces).split()):
            self.tokens.append(
                Token("", self._box, " ".join(words), len(words), self._n_link_words)
            )
        self._pieces, self._n_link_words = [], 0
