"""Fault-tolerant HTML parser that builds a tree of block elements and their text blocks."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

# HTML tags grouped by parsing and layout behaviour. Other tags are inline, except custom elements.
_CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form main menu nav section "
    "td".split()
)
_TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 header hgroup legend "
    "li ol p pre summary table tbody tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
_CONTROL_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*>?",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_HIDDEN_CLASSES = frozenset(("sr-only", "screen-reader-text", "visually-hidden"))
# CSS classes that mark adverts, which are excluded like hidden text even when inline.
_ADVERT_CLASSES = frozenset("ad ads adsbygoogle advert advertisement".split())
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


class Tag(NamedTuple):
    """A parsed start tag and the attributes that describe the element's role."""

    name: str
    classes: tuple[str, ...] = ()
    identifier: str = ""
    purpose: str = ""
    hidden: bool = False
    is_link: bool = False


@dataclass(eq=False, slots=True)
class Element:
    """A block element whose descendants are `page.elements[number + 1 : end]`.

    Its text, including that of its descendants, is `page.blocks[first_block:end_block]`.
    """

    tag: Tag
    parent: Element | None
    number: int
    first_block: int = 0
    end: int = 0
    end_block: int = 0
    links: int = 0


class TextBlock(NamedTuple):
    """Text between block tags, with entities decoded and whitespace collapsed."""

    element: Element
    text: str
    linked_chars: int


class Page:
    """An HTML page parsed in linear time into `elements` and `blocks`, both in document order.

    Scripts, styles, comments, form controls and hidden inline text are excluded. A line break is
    treated as whitespace, and two consecutive breaks end a block. `titles` holds the block indices
    of candidate article titles: every `h1`, and any `h2` or `h3` that is a prefix of `title`.
    """

    def __init__(self, source: str):
        self.elements = [Element(Tag("body"), None, 0)]
        self.blocks: list[TextBlock] = []
        self.title = ""
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        # Stack of open inline elements: (tag, enclosing block, in_link, visible).
        self._inline = [(Tag(""), None, False, True)]
        self._runs: list[str] = []
        self._linked_chars = 0
        self._after_break = False

        position = 0
        while markup := _MARKUP_PATTERN.search(source, position):
            if markup.start() > position:
                self._add_text(source[position : markup.start()])
            position = markup.end()
            closing, name, attributes = markup.groups()
            name = name and name.lower()
            if not name or name in _VOID_TAGS or name in _DOCUMENT_TAGS:
                continue
            if name in ("br", "hr"):
                self._break(name == "hr")
            elif closing:
                self._end(name)
            elif attributes.endswith("/") and attributes[-2:-1] in " '\"":
                continue
            elif name in _RAW_TEXT_END_PATTERNS:
                end_tag = _RAW_TEXT_END_PATTERNS[name].search(source, position)
                if name == "title" and not self.title:
                    self.title = " ".join(
                        _unescape_html(source[position : end_tag.start()]).split()
                    )
                position = end_tag.end()
            else:
                self._start(_parse_tag(name, attributes))
        self._add_text(source[position:])
        while self._current:
            self._close()
        self.titles = [
            index for index, block in enumerate(self.blocks) if self._is_title(block)
        ]

    def _is_title(self, block: TextBlock) -> bool:
        name = block.element.tag.name
        return name == "h1" or (
            name in ("h2", "h3") and self.title.startswith(block.text)
        )

    def _add_text(self, text: str) -> None:
        _, _, in_link, visible = self._inline[-1]
        if visible:
            text = _unescape_html(text)
            self._runs.append(text)
            self._linked_chars += len(text.strip()) if in_link else 0
            self._after_break = self._after_break and text.isspace()

    def _break(self, ends_block: bool) -> None:
        if ends_block or self._after_break:
            self._end_block()
        self._runs.append(" ")
        self._after_break = True

    def _start(self, tag: Tag) -> None:
        if not _is_block(tag.name):
            if tag.name == "a":
                self._end("a")
            _, _, in_link, visible = self._inline[-1]
            visible = visible and not tag.hidden and tag.name not in _CONTROL_TAGS
            self._inline.append((tag, self._current, in_link or tag.is_link, visible))
        else:
            self._end_block()
            while self._current.tag.name in ("p", *_IMPLIED_END_TAGS.get(tag.name, ())):
                self._close()
            self._current = Element(
                tag, self._current, len(self.elements), len(self.blocks)
            )
            self.elements.append(self._current)
        self._current.links += tag.is_link
        self._open[tag.name] += 1

    def _end(self, name: str) -> None:
        """Close the innermost open element with this tag name and any elements nested in it."""
        open_count = self._open[name]
        while open_count and self._open[name] == open_count:
            if _is_block(name):
                self._close()
            else:
                self._open[self._inline.pop()[0].name] -= 1

    def _close(self) -> None:
        self._end_block()
        while self._inline[-1][1] is self._current:
            self._open[self._inline.pop()[0].name] -= 1
        self._open[self._current.tag.name] -= 1
        self._current.end, self._current.end_block = len(self.elements), len(
            self.blocks
        )
        self._current = self._current.parent

    def _end_block(self) -> None:
        if self._runs:
            if text := " ".join("".join(self._runs).split()):
                self.blocks.append(
                    TextBlock(self._current, text, min(self._linked_chars, len(text)))
                )
            self._runs, self._linked_chars, self._after_break = [], 0, False


def is_container(name: str) -> bool:
    """Return whether the tag is a container for text blocks. Custom elements are assumed to be."""
    return name in _CONTAINER_TAGS or "-" in name


def _is_block(name: str) -> bool:
    return name in _TEXT_BLOCK_TAGS or is_container(name)


def _unescape_html(text: str) -> str:
    """Decode character references, truncating numeric ones to avoid Python's int digit limit."""
    return (
        html.unescape(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )


@lru_cache(maxsize=1024)
def _parse_tag(name: str, attributes: str) -> Tag:
    attrs = {
        key.lower(): a or b or c
        for key, a, b, c in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = tuple(attrs.get("class", "").split())
    hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
        or not _HIDDEN_CLASSES.isdisjoint(classes)
        or not (_is_block(name) or _ADVERT_CLASSES.isdisjoint(classes))
    )
    role = attrs.get("role") or attrs.get("itemprop", "")
    is_link = name == "a" and "href" in attrs
    return Tag(name, classes, attrs.get("id", ""), role, hidden, is_link)
