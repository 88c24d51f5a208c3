"""A lenient HTML parser that extracts block elements and text blocks for layout analysis.

It runs in linear time without recursion, and does not fail on malformed or deeply nested
markup.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from html import unescape

TEXT = "#text"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags grouped by how the HTML standard parses and renders them.
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup legend li main menu nav ol p pre search section"
    " summary table tbody td tfoot th thead tr ul".split()
)
_LAYOUT_TAGS = frozenset("article div html main section".split())
_LINE_BREAK_TAGS = frozenset({"br", "hr"})
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_CONTROL_TAGS = ("button", "datalist", "select")
_SECTIONING_TAGS = frozenset("article aside footer header main nav section".split())
_RAW_TEXT_TAGS = "iframe|noembed|noframes|noscript|script|style|textarea|title"

# Start tag -> (tags it implicitly closes, scope tags that prevent this if opened more recently).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("menu", "ol", "ul")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
          |({_RAW_TEXT_TAGS})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))
          |(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
          |[!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_ATTRIBUTE_PREFIXES = {
    "class": " ",
    "id": " id=",
    "itemprop": " ",
    "role": " role=",
}

# Eight significant digits already exceed the Unicode range, and int() rejects thousands of digits.
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Node:
    """A block element with its ``names`` (class, id, itemprop and role), or a block of ``text``."""

    tag: str
    parent: int
    depth: int
    names: str = ""
    text: str = ""
    link_chars: int = 0


def parse(
    html: str, is_standalone: Callable[[str], bool] = lambda names: False
) -> list[Node]:
    """Parse HTML into nodes in document order: the root first, and parents before children.

    An inline or custom element between blocks also becomes a node if ``is_standalone`` is true for
    its names, e.g. for an advert. A custom element's tag is included in its names.
    """
    builder = _TreeBuilder(is_standalone)
    position = 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        _, is_end, tag, attributes = markup.groups()
        if is_end:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.add_text(html[position:])
    builder.end_block()
    return builder.nodes


class _TreeBuilder:
    def __init__(self, is_standalone: Callable[[str], bool]) -> None:
        self._stands_apart = is_standalone
        self.nodes = [Node("html", 0, 0)]
        # Stack of open elements: (tag, index of the node receiving its content, skip-content flag).
        self._open: list[tuple[str, int, bool]] = [("html", 0, False)]
        self._levels: dict[str, list[int]] = {}
        self._parts: list[str] = []
        self._link_chars = 0

    def add_text(self, raw: str) -> None:
        if self._open[-1][2] or not (self._parts or raw.strip()):
            return
        text = unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", raw)) if "&" in raw else raw
        self._parts.append(text)
        if self._levels.get("a"):
            self._link_chars += len(text.strip())

    def end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            self._add_node(TEXT, "", text, min(self._link_chars, len(text)))
        self._parts, self._link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _IGNORED_TAGS:
            return
        if tag in _BLOCK_TAGS:
            self._end_implied(tag)
        elif tag not in _LINE_BREAK_TAGS and tag != "a" and attributes.endswith("/"):
            return
        names, is_hidden = _parse_attributes(attributes) if attributes else ("", False)
        if tag == "a" and not is_hidden and "href" not in attributes.lower():
            return  # An anchor without href is only a link target, and is often left unclosed.
        if "-" in tag:
            names += " " + tag
        _, node, skip_content = self._open[-1]
        skip_content = skip_content or is_hidden or tag in _NON_TEXT_TAGS
        is_node = tag in _BLOCK_TAGS or (
            names and self._between_blocks() and self._stands_apart(names)
        )
        if not skip_content and (is_node or tag in _LINE_BREAK_TAGS):
            self.end_block()
            node = self._add_node(tag, names) if is_node else node
        if tag not in _LINE_BREAK_TAGS:
            self._levels.setdefault(tag, []).append(len(self._open))
            self._open.append((tag, node, skip_content))

    def end(self, tag: str) -> None:
        level = self._innermost(HEADINGS if tag in HEADINGS else (tag,))
        node = self._open[level][1]
        if level and self._open[level - 1][1] == node != self._open[-1][1]:
            # Misnested tags: an inline element closes inside a child block. Keep the block open.
            self._levels[tag].pop()
            self._open[level] = ("", *self._open[level][1:])
        elif level:
            self._close(level)
        elif tag in ("p", "br"):
            self.end_block()

    def _between_blocks(self) -> bool:
        return not self._parts and self.nodes[self._open[-1][1]].tag in _LAYOUT_TAGS

    def _end_implied(self, tag: str) -> None:
        while tag in _SECTIONING_TAGS and (level := self._innermost(_CONTROL_TAGS)):
            self._close(level)
        if level := self._innermost(("p",)):
            self._close(level)
        if tag in _IMPLIED_END_TAGS:
            close_level, scope_level = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if close_level > scope_level:
                self._close(close_level)

    def _innermost(self, tags: Iterable[str]) -> int:
        level = 0
        for tag in tags:
            if levels := self._levels.get(tag):
                level = max(level, levels[-1])
        return level

    def _close(self, level: int) -> None:
        if self._open[level - 1][1] != self._open[-1][1]:
            self.end_block()
        while len(self._open) > level:
            if tag := self._open.pop()[0]:
                self._levels[tag].pop()

    def _add_node(
        self, tag: str, names: str, text: str = "", link_chars: int = 0
    ) -> int:
        parent = self._open[-1][1]
        self.nodes.append(
            Node(tag, parent, self.nodes[parent].depth + 1, names, text, link_chars)
        )
        return len(self.nodes) - 1


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's names (class, id, itemprop and role) and whether it is hidden."""
    names, is_hidden = "", False
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in _NAME_ATTRIBUTE_PREFIXES:
            names += _NAME_ATTRIBUTE_PREFIXES[name] + value.strip("\"'")
        elif name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value)):
            is_hidden = True
    return names, is_hidden
