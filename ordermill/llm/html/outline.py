"""Parsing of HTML into an outline: a tree of block elements with text blocks as leaves."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

TEXT_TAG = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags grouped by how browsers handle them.
_SKIPPED_TAGS = frozenset("script style template noscript iframe svg title".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rp"
    " rt ruby s samp small span strike strong sub sup time tt u var".split()
)
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
# Maps a start tag to the open elements it implicitly closes. Any block also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}
_NAMING_ATTRIBUTES = frozenset(["class", "id", "role", "itemprop", "aria-label"])
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_MARKUP_START_PATTERN = re.compile("<[A-Za-z/!?]")
_OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{32,};?")

Attributes = list[tuple[str, str | None]]


@dataclass(slots=True)
class Node:
    """An element or a text block. Counts are totals over the node's subtree."""

    tag: str
    parent: int
    depth: int
    names: str = ""
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    controls: int = 0


@dataclass(frozen=True)
class Outline:
    """A page's title and its nodes in document order (parents before children)."""

    nodes: list[Node]
    title: str


def outline_of(html: str) -> Outline:
    """Parse any string into an outline, inferring missing end tags and ignoring unmatched ones."""
    parser = _OutlineParser()
    parser.feed(
        _OVERLONG_CHARREF_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", html.lstrip("\N{BOM}")
        )
    )
    parser.close()
    for node in reversed(parser.nodes[1:]):
        parent = parser.nodes[node.parent]
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.controls += node.controls
    return Outline(parser.nodes, " ".join("".join(parser.title).split()))


class _OutlineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("#page", -1, 0)]
        self.title: list[str] = []
        self._open = [0]
        self._open_tags: Counter[str] = Counter()
        self._unshown: list[str] = []
        self._pending: list[str] = []
        self._pending_link_chars = 0
        self._link_depth = 0

    def handle_starttag(self, tag: str, attrs: Attributes) -> None:
        if tag in _SKIPPED_TAGS:
            self._unshown.append(tag)
        elif self._unshown:
            return
        elif tag == "a":
            self._link_depth = len(self._open) if "href" in dict(attrs) else 0
        elif tag == "br":
            self._break_line()
        elif tag not in _INLINE_TAGS:
            self.nodes[self._open[-1]].controls += tag in _FORM_CONTROL_TAGS
            if tag not in _VOID_TAGS:
                self._start_block(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._unshown:
            if tag in self._unshown[-2:]:
                while self._unshown.pop() != tag:
                    pass
        elif tag == "a":
            self._link_depth = 0
        elif self._open_tags[tag]:
            self._end_text()
            while self._end_element() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unshown:
            self._pending.append(data)
            self._pending_link_chars += len(data.strip()) if self._link_depth else 0
        elif self._unshown == ["title"]:
            self.title.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` like a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Drop truncated markup, as browsers do. The base class may take quadratic time on it."""
        if _MARKUP_START_PATTERN.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_text()

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as the end of the text block."""
        while self._pending and self._pending[-1].isspace():
            self._pending.pop()
        if self._pending[-1:] == [""]:
            self._end_text()
        self._pending += [" ", ""]

    def _start_block(self, tag: str, attrs: Attributes) -> None:
        self._end_text()
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (open_tag := self.nodes[self._open[-1]].tag) in (
            "p",
            "head",
        ) or open_tag in tags_to_close:
            self._end_element()
        if tag != "hr":
            self.nodes.append(
                Node(
                    tag, self._open[-1], len(self._open), _extract_element_names(attrs)
                )
            )
            self._open.append(len(self.nodes) - 1)
            self._open_tags[tag] += 1

    def _end_element(self) -> str:
        tag = self.nodes[self._open.pop()].tag
        self._open_tags[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag

    def _end_text(self) -> None:
        if text := " ".join("".join(self._pending).split()):
            link_chars = min(self._pending_link_chars, len(text))
            parent_and_depth = self._open[-1], len(self._open)
            self.nodes.append(
                Node(
                    TEXT_TAG,
                    *parent_and_depth,
                    text=text,
                    chars=len(text),
                    link_chars=link_chars,
                )
            )
        self._pending, self._pending_link_chars = [], 0


def _extract_element_names(attrs: Attributes) -> str:
    """Join the values of an element's naming attributes, adding ``hidden`` for hidden elements."""
    names = []
    for name, value in attrs:
        if name in _NAMING_ATTRIBUTES:
            names.append(value or "")
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            names.append("hidden")
    return " ".join(names)
