"""Parse possibly malformed HTML into visible text blocks linked to their DOM elements."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass

# Tag names from the HTML standard, grouped by their role in text layout.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre search "
    "section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Open elements that each start tag implicitly closes, innermost first.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.S,
)
_RAW_TEXT_END = {tag: re.compile(rf"</{tag}[\s/>]|\Z", re.I) for tag in _RAW_TEXT_TAGS}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Truncate numeric character references to eight digits: no valid code point is that long, and
# Python rejects very long digit strings when converting to int.
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element. `box` is itself if block-level, otherwise its nearest block ancestor."""

    tag: str
    attributes: dict[str, str]
    parent: Element | None = None
    box: Element | None = None
    depth: int = 0
    is_hidden: bool = False
    is_link: bool = False
    # Whether the element has an explicit end tag.
    is_closed: bool = False


@dataclass(eq=False)
class Block:
    """A span of text between block boundaries, with the element that fully contains it."""

    text: str
    link_share: float
    element: Element

    @property
    def plain_length(self) -> float:
        return len(self.text) * (1 - self.link_share)


class Page:
    """A parsed HTML page with its `elements` and text `blocks`, both in document order."""

    def __init__(self, source: str) -> None:
        root = Element("", {})
        root.box = root
        self.elements, self.blocks = [root], []
        self._open = [root]
        self._open_by_tag = defaultdict(list)
        self._parts: list[tuple[str, Element]] = []
        position = 0
        while markup := _MARKUP.search(source, position):
            self._add_text(source[position : markup.start()])
            is_end_tag, tag, attributes = markup.groups("")
            tag, position = tag.lower(), markup.end()
            if is_end_tag:
                self._end(tag)
            elif tag in _RAW_TEXT_TAGS and not attributes.endswith("/"):
                position = _RAW_TEXT_END[tag].search(source, position).start()
            elif tag:
                self._start(tag, attributes)
        self._add_text(source[position:])
        self._end_block()

    def _start(self, tag: str, source: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            for implied_end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self._open[-1].box.tag == implied_end_tag:
                    self._close(self._open[-1].box)
        if tag == "br":
            self._add_text(" ")
        if (
            tag in _VOID_TAGS
            or source.endswith("/")
            and tag != "a"
            and tag not in _BLOCK_TAGS
        ):
            return
        attributes = {
            key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(source)
        }
        parent = self._open[-1]
        element = Element(tag, attributes, parent, parent.box, len(self._open))
        if tag in _BLOCK_TAGS:
            element.box = element
        element.is_link = parent.is_link or tag == "a" and "href" in attributes
        element.is_hidden = (
            parent.is_hidden or tag in _SKIPPED_TAGS or _is_hidden(tag, attributes)
        )
        self.elements.append(element)
        self._open.append(element)
        self._open_by_tag[tag].append(element)

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if (open_elements := self._open_by_tag[tag]) and self._may_close(
            open_elements[-1]
        ):
            open_elements[-1].is_closed = True
            self._close(open_elements[-1])

    def _may_close(self, element: Element) -> bool:
        """Return False if a misnested formatting end tag would close blocks opened inside it."""
        is_formatting = element.tag in ("b", "em", "font", "i", "small", "strong", "u")
        return not is_formatting or element.box is self._open[-1].box

    def _close(self, element: Element) -> None:
        if self._open[-1].box.depth >= element.depth:
            self._end_block()
        while len(self._open) > element.depth:
            self._open_by_tag[self._open.pop().tag].pop()

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].is_hidden:
            decoded = (
                html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._parts.append((decoded, self._open[-1]))

    def _end_block(self) -> None:
        parts, self._parts = self._parts, []
        if nonblank_parts := [
            (len(text.strip()), parent) for text, parent in parts if text.strip()
        ]:
            link_length = sum(
                length for length, parent in nonblank_parts if parent.is_link
            )
            first = nonblank_parts[0][1]
            last = nonblank_parts[-1][1]
            text = " ".join("".join(text for text, _ in parts).split())
            link_density = link_length / sum(length for length, _ in nonblank_parts)
            self.blocks.append(
                Block(text, link_density, first if first is last else first.box)
            )


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    # Treat html and body as visible: pages often hide them only until their scripts have run.
    if not attributes or tag in ("html", "body"):
        return False
    has_hidden_attr = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return has_hidden_attr or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
