"""Lenient parsing of possibly malformed HTML into nested containers and their paragraphs."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags, grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture "
    "q ruby s samp small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset("html head body".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg template "
    "textarea title video".split()
)
# Start tag -> (open tags it implicitly closes, scope boundaries that prevent this if in between).
_AUTO_CLOSE_RULES = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    **dict.fromkeys((*HEADING_TAGS, "p"), (tuple(HEADING_TAGS), ())),
}
# Words in a class or id that mark an advert, even on an inline element.
ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored".split()
)

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names that do not indicate an element's role: auto-generated ones, and state or topic markers.
_IGNORED_NAME = re.compile(
    r"\b(?=[a-zA-Z]*\d+[a-zA-Z])[a-zA-Z\d]+|\b(?:category|has|no|tag|with|without)[-_]\S+"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_UNFINISHED_MARKUP = re.compile(r"<[a-zA-Z/!?]")
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class Container:
    """A block-level element, with the words from its class, id, role and itemprop attributes."""

    tag: str
    parent: Container | None
    style_class: str = ""
    words: frozenset[str] = frozenset()


class Paragraph(NamedTuple):
    """A run of text without line breaks, and the number of its characters inside links."""

    container: Container
    text: str
    linked: int


class Page(NamedTuple):
    """Containers and paragraphs in document order, so parents precede their children."""

    containers: list[Container]
    paragraphs: list[Paragraph]


class _OpenElement(NamedTuple):
    """An element that has not been closed yet, and the parser state for the text inside it."""

    tag: str
    container: Container
    is_link: bool
    is_mute: bool


def parse_page(html: str) -> Page:
    """Parse a page, skipping scripts, styles, form controls and hidden elements."""
    builder = _PageBuilder()
    builder.feed(
        _OVERLONG_CHAR_REF.sub(
            "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BOM}")
        )
    )
    if not _UNFINISHED_MARKUP.match(builder.rawdata):
        builder.close()
    builder.end_paragraph()
    return builder.page


class _PageBuilder(HTMLParser):
    """HTML parser that infers missing end tags and collects the page's text."""

    def __init__(self) -> None:
        super().__init__()
        root = Container("body", None)
        self.page = Page([root], [])
        self._open = [_OpenElement("body", root, False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in _IMPLIED_TAGS:
            if tag in ("br", "hr") and not self._open[-1].is_mute:
                self.end_paragraph()
            return
        is_block = tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS
        if is_block and self._depths["p"]:
            self._end_implied(("p",), _NON_TEXT_TAGS)
        if tag in _AUTO_CLOSE_RULES:
            self._end_implied(*_AUTO_CLOSE_RULES[tag])

        _, container, is_link, skip_text = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        words = _extract_attribute_words(attributes)
        skip_text = skip_text or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        if not is_block:
            skip_text = skip_text or bool(words & ADVERT_WORDS)
        elif not skip_text:
            self.end_paragraph()
            container = Container(tag, container, attributes.get("class", ""), words)
            self.page.containers.append(container)
        self._depths[tag].append(len(self._open))
        self._open.append(
            _OpenElement(tag, container, is_link or "href" in attributes, skip_text)
        )

    def handle_endtag(self, tag: str) -> None:
        if self._depths[tag]:
            depth = self._depths[tag][-1]
            # A formatting tag closed in a later block than it opened in must not close that block.
            is_formatting = (
                tag in _INLINE_TAGS
                and self._open[depth][1:] == self._open[depth - 1][1:]
            )
            if (
                not is_formatting
                or self._open[depth].container is self._open[-1].container
            ):
                self._end_from(depth)
        elif tag in ("p", "br") and not self._open[-1].is_mute:
            self.end_paragraph()

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_mute:
            self._pieces.append(data)
            if element.is_link:
                self._linked += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do, where the base class would raise."""
        return self.parse_bogus_comment(i, report)

    def end_paragraph(self) -> None:
        """Flush the buffered text as a paragraph, collapsing whitespace to single spaces."""
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.page.paragraphs.append(
                    Paragraph(self._open[-1].container, text, self._linked)
                )
            self._pieces, self._linked = [], 0

    def _end_implied(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> None:
        depth = self._innermost(tags)
        if depth and depth > self._innermost(boundary_tags):
            self._end_from(depth)

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )

    def _end_from(self, depth: int) -> None:
        if self._open[depth - 1].container is not self._open[-1].container:
            self.end_paragraph()
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()


def _extract_attribute_words(attributes: dict[str, str]) -> frozenset[str]:
    values = [
        attributes[name]
        for name in ("class", "id", "role", "itemprop")
        if name in attributes
    ]
    if not values:
        return frozenset()
    return frozenset(
        map(str.lower, _NAME_WORD.findall(_IGNORED_NAME.sub("", " ".join(values))))
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )
