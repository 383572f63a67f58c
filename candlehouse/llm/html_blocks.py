"""Parse possibly malformed HTML into leaf blocks: runs of text with their enclosing elements."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import filterfalse

# Element categories from the HTML standard: inline, void, and never rendered as prose.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr input link meta param source track".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe"
# Maps each start tag to the open elements it implicitly closes. Unlisted tags close only "p".
_IMPLIED_END_TAGS = {
    "body": ("head",),
    "br": (),
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

# Unterminated constructs match to the end of the page, so no input causes regex backtracking.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_TOKEN = re.compile(
    r"([^<]++|<(?![a-z!?/]))"
    r"|<!--.*?(?:-->|\Z)"
    rf"|<({_RAW_TEXT_TAGS})(?![^\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\2[^>]*+>?|\Z))"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|<[^>]*+>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Classes such as "has-sidebar" or "comments-open" describe a state or topic, not an element's role.
_STATE_CLASS = re.compile(
    r"(has|with|no|is|tag|category)[-_].*|.*[-_](open|closed|enabled)"
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Keep at most eight digits, already past any code point: Python rejects ints with thousands.
_DECIMAL_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")


class Element:
    """A block-level element. ``chars`` accumulates its own and its direct children's text length.

    ``kind`` is the tag name, except that a form wrapping a whole article counts as an unnamed div.
    """

    def __init__(self, tag: str, attributes: str, parent: "Element | None") -> None:
        self.tag = tag
        self.parent = parent
        self.chars = 0
        self.names = ()
        self.kind = tag
        self.depth = parent.depth + 1 if parent else 0
        self.is_hidden = tag in _HIDDEN_TAGS or bool(parent and parent.is_hidden)
        if attributes:
            attrs = {
                name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)
            }
            raw_names = " ".join(
                attrs.get(key, "") for key in ("class", "id", "role", "itemprop")
            )
            classes = filterfalse(
                _STATE_CLASS.fullmatch, re.findall(r"[\w-]+", raw_names)
            )
            self.names = tuple(map(str.lower, _NAME_WORD.findall(" ".join(classes))))
            style = attrs.get("style", "").replace(" ", "").lower()
            self.is_hidden |= "hidden" in attrs or "display:none" in style


@dataclass
class Block:
    """A run of text between block-level tags, with the number of characters inside links."""

    text: str
    element: Element
    link_chars: int


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _PageParser()
    for text, _, closing_slash, tag, attributes in _TOKEN.findall(html):
        if text:
            parser.add_text(text)
        elif (tag := tag.lower()) == "a":
            parser.in_link = not closing_slash and "href" in attributes.lower()
        elif tag and tag not in _INLINE_TAGS:
            parser.end_block()
            if closing_slash:
                parser.close(tag)
            else:
                parser.open(tag, attributes)
    parser.end_block()
    return parser.blocks


class _PageParser:
    """Parser state for a single pass over a page."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.in_link = False
        self._element = Element("", "", None)
        self._open_tags = Counter()
        self._form: Element | None = None
        self._pieces: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        if not self._element.is_hidden:
            self._pieces.append(unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)))
            self._link_chars += len(text.strip()) if self.in_link else 0

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(Block(text, self._element, self._link_chars))
            self._element.chars += len(text)
            if self._element.parent:
                self._element.parent.chars += len(text)
        self._pieces, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        while self._element.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self._pop()
        if tag not in _VOID_TAGS and not attributes.endswith("/"):
            self._element = Element(tag, attributes, self._element)
            self._open_tags[tag] += 1
            self._form = self._element if tag == "form" else self._form
        if tag in ("article", "main", "h1") and self._open_tags["form"]:
            self._form.kind, self._form.names = "div", ()

    def close(self, tag: str) -> None:
        """Close an element and its open descendants. Unmatched end tags are ignored."""
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            self._pop()

    def _pop(self) -> None:
        self._open_tags[self._element.tag] -= 1
        self._element, self.in_link = self._element.parent, False
