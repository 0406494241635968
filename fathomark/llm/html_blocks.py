"""Parse an HTML page into text blocks and hash each element subtree that contains text."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntFlag
from html.parser import HTMLParser
from typing import NamedTuple

from xxhash import xxh64


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Block-level elements, which delimit text blocks.
_BLOCK_TAGS = _name_set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul"
)
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_CONTAINER_TAGS = _name_set("aside details div footer form header nav section")
# Void, formatting and document structure elements, which are often left unclosed.
_UNTRACKED_TAGS = _name_set(
    "area b base big body col em embed font head html i img input link meta param s small source "
    "strike strong track tt u wbr"
)
_HIDDEN_TAGS = _name_set(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video"
)
# Open elements that a start tag implicitly closes. Every block-level tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": _name_set("li"),
    **dict.fromkeys(("dd", "dt"), _name_set("dd dt")),
    **dict.fromkeys(("td", "th"), _name_set("td th")),
    "tr": _name_set("td th tr"),
}
# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = _name_set("aside dialog footer form menu nav")
_BOILERPLATE_ROLES = _name_set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search"
)
_BOILERPLATE_WORDS = _name_set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sharing sidebar social sponsor sponsored subscribe"
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python's int() rejects numbers with thousands of digits, which aren't valid code points anyway.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_TAG_START_PATTERN = re.compile(r"<[A-Za-z/!?]")


class BlockContext(IntFlag):
    """Flags derived from the markup around a text block. `FURNITURE` marks boilerplate."""

    ARTICLE = 1
    MAIN = 2
    HEADER = 4
    HEADING = 8
    FURNITURE = 16
    MOSTLY_LINKS = 32


class Subtree(NamedTuple):
    """An element that spans the blocks from `first` (inclusive) to `end` (exclusive).

    `hash` covers tags and text but not attributes. `is_box` marks containers as opposed to prose.
    """

    hash: int
    first: int
    end: int
    is_box: bool


class Page(NamedTuple):
    """A page's visible text blocks in order, with their context flags (`places`) and subtrees."""

    texts: list[str]
    places: list[int]
    subtrees: list[Subtree]


def parse_page(html: str) -> Page:
    """Parse any string as HTML. Unclosed elements are closed with their parent or at end of input.

    As in a browser, a truncated tag at the end of the input is dropped.
    """
    if truncated_tag := _TAG_START_PATTERN.search(html, html.rfind(">") + 1):
        html = html[: truncated_tag.start()]
    parser = _PageParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    return parser.finish()


@dataclass(slots=True)
class _Element:
    tag: str
    place: int
    parent: _Element | None
    # Running hash and tag of the nearest block-level element (this one or an ancestor).
    digest: xxh64
    block_tag: str
    is_unseen: bool = False
    first: int = 0
    n_chars: int = 0
    holds_title: bool = False


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self._current = _Element("", 0, None, xxh64(), "")
        self._elements = [self._current]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._blocks: list[tuple[str, _Element, int]] = []
        self._subtrees: list[Subtree] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _UNTRACKED_TAGS:
            return
        if tag == "br":
            return self.handle_data(" ")
        if is_block := tag in _BLOCK_TAGS:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while self._is_open_block("p") or any(
                map(self._is_open_block, tags_to_close)
            ):
                self._close_element()
            if not self._current.is_unseen:
                self._end_block()
        if tag == "hr":
            return
        parent = self._current
        attributes = {name: value or "" for name, value in attrs}
        flags = _get_context_flags(tag, attributes)
        # Inline boilerplate can't be filtered at block level later, so drop it now.
        skip_span = (
            tag == "span"
            and flags == BlockContext.FURNITURE
            and not self._n_open["code"]
        )
        self._current = _Element(
            tag,
            flags,
            parent,
            *(
                (xxh64(tag.encode()), tag)
                if is_block
                else (parent.digest, parent.block_tag)
            ),
            is_unseen=parent.is_unseen or skip_span or _is_hidden(tag, attributes),
            first=len(self._blocks),
            holds_title=tag in ("h1", "main"),
        )
        self._elements.append(self._current)
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if n_open := self._n_open[tag]:
            while self._n_open[tag] == n_open:
                self._close_element()

    def handle_data(self, data: str) -> None:
        if not self._current.is_unseen:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._n_open["a"] else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do. The base class raises on unknown marked sections."""
        return self.parse_bogus_comment(start, report)

    def finish(self) -> Page:
        self.close()
        while self._current.parent:
            self._close_element()
        self._end_block()
        root, *elements = self._elements
        for element in elements:
            # An element with the title and most of the text is a layout wrapper, never boilerplate.
            if element.holds_title and 2 * element.n_chars > root.n_chars:
                element.place &= ~int(BlockContext.FURNITURE)
            element.place |= element.parent.place
        flags = [
            element.place | block_flags for _, element, block_flags in self._blocks
        ]
        return Page([text for text, _, _ in self._blocks], flags, self._subtrees)

    def _is_open_block(self, tag: str) -> bool:
        """Check whether the nearest block is `tag`, with no hidden inline element open in it."""
        element = self._current
        return element.block_tag == tag and (
            element.tag == tag or not element.is_unseen
        )

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            block_flags = (
                int(BlockContext.MOSTLY_LINKS)
                if 2 * self._link_chars > len(text)
                else 0
            )
            self._blocks.append((text, self._current, block_flags))
            self._current.digest.update(text.encode())
            self._current.n_chars += len(text)
        self._parts, self._link_chars = [], 0

    def _close_element(self) -> None:
        element = self._current
        parent = self._current.parent
        if element.tag in _BLOCK_TAGS and not element.is_unseen:
            self._end_block()
            if element.first < len(self._blocks):
                parent.digest.update(digest := element.digest.digest())
                span = element.first, len(self._blocks)
                subtree_hash = int.from_bytes(digest, "big", signed=True)
                self._subtrees.append(
                    Subtree(subtree_hash, *span, element.tag in _CONTAINER_TAGS)
                )
        parent.n_chars += element.n_chars
        parent.holds_title |= element.holds_title
        self._n_open[element.tag] -= 1
        self._current = parent


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    has_hidden_style = bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    return tag in _HIDDEN_TAGS or "hidden" in attributes or has_hidden_style


def _get_context_flags(tag: str, attributes: dict[str, str]) -> int:
    role = attributes.get("role", "").lower()
    if tag in _HEADING_TAGS:
        return int(BlockContext.HEADING)
    if "main" in (tag, role):
        return int(BlockContext.MAIN)
    labels = f"{attributes.get('class', '')} {attributes.get('id', '')}"
    # An article's classes often list its topics, so match only whole class names and ids there.
    words = set(
        map(
            str.lower,
            labels.split() if tag == "article" else _WORD_PATTERN.findall(labels),
        )
    )
    if (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or words & _BOILERPLATE_WORDS
    ):
        return int(BlockContext.FURNITURE)
    if "article" in (tag, role):
        return int(BlockContext.ARTICLE)
    return int(BlockContext.HEADER) if tag == "header" or "header" in words else 0
