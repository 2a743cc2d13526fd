"""Detect HTML boilerplate from markup, link density, headings and repeated structure."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

from mailtrail.llm.html_tree import TextBlock, Element, Page, Tag, is_container

# Tags, ARIA roles and words in class names or ids that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner comment complementary contentinfo dialog form menu menubar "
    "navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment commentlist comments consent cookie cookies copyright disclaimer "
    "discussion disqus foot footer form gdpr login menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo promotion rail recommended related replies reply respond "
    "responses share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "trending widget widgets".split()
)
# Matches the full heading of a comment section or a list of related pages.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"[\W\d]*(?:(?:reader |user )?comments?|replies|leave a (?:comment|reply)|advertisement"
    r"|(?:related|recent|popular|more) (?:articles|posts|stories)"
    r"|kommentare?|commentaires?|comentarios?)[\W\d]*",
    re.IGNORECASE,
)
# A header is also boilerplate, unless it is inside the article.
_HEADER_WORDS = frozenset("head header masthead".split())
_ARTICLE_WORDS = frozenset("article content entry main post prose story".split())
# Tags, roles and ids that appear once per page and never inside boilerplate.
_MAIN_CONTENT_NAMES = frozenset("articleBody content h1 main".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Classes that describe the page or a state rather than the element, and numeric page ids.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(author|category|format|has|is|js|no|status|tag|type|with)[-_].*|active|current|even|odd"
    r"|.*[-_](closed|disabled|enabled|free|open)"
)
_NUMERIC_ID_PATTERN = re.compile(
    r"(?:(?<=post-)|(?<=page-)|(?<=node-)|(?<=id-))\d+|\d{3,}"
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_MENU_LINKS = 3
_MENU_LINK_DENSITY = 0.7
_MAX_BYLINE_CHARS = 60


class TagFeatures(NamedTuple):
    """Features extracted from an element's start tag. `step` is its normalized path segment."""

    step: str
    is_container: bool
    is_clutter: bool
    is_suspect: bool
    is_header: bool
    is_core: bool
    bonus: float


@lru_cache(maxsize=4096)
def traits_of(tag: Tag) -> TagFeatures:
    """Extract features from a tag's name, role, classes and id.

    Heading ids are ignored because they only repeat the heading text.
    """
    identifier = "" if tag.name in _HEADING_TAGS else tag.identifier
    classes = [
        name for name in tag.classes if not _MODIFIER_CLASS_PATTERN.fullmatch(name)
    ]
    words = {
        word.lower()
        for word in _WORD_PATTERN.findall(" ".join([tag.name, *classes, identifier]))
    }
    selectors = sorted({f".{_NUMERIC_ID_PATTERN.sub('*', name)}" for name in classes})
    if identifier and not selectors:
        selectors = ["#" + re.sub(r"\d+", "*", identifier)]

    is_header = not words.isdisjoint(_HEADER_WORDS)
    if tag.name == "article" or tag.purpose in ("article", "articleBody"):
        bonus = 3.0
    else:
        bonus = (
            1.5
            if tag.purpose == "main" or not words.isdisjoint(_ARTICLE_WORDS)
            else 1.0
        )
    return TagFeatures(
        step=tag.name + "".join(selectors),
        is_container=is_container(tag.name) and not is_header,
        is_clutter=tag.hidden
        or tag.name in _BOILERPLATE_TAGS
        or tag.purpose in _BOILERPLATE_ROLES,
        is_suspect=not words.isdisjoint(_BOILERPLATE_WORDS),
        is_header=is_header,
        is_core=not _MAIN_CONTENT_NAMES.isdisjoint((tag.name, tag.purpose, identifier)),
        bonus=bonus,
    )


def find_boilerplate(page: Page, features: list[TagFeatures]) -> list[bool]:
    """Return a mask of the elements that are boilerplate or are nested inside boilerplate."""
    is_boilerplate, has_main_content = _classify_elements(page, features)
    for container in _find_boilerplate_by_heading(page):
        is_boilerplate[container.number] |= not has_main_content[container.number]

    in_article = [False] * len(is_boilerplate)
    for element in page.elements[1:]:
        idx = element.number
        parent_idx = element.parent.number
        in_article[idx] = in_article[parent_idx] or features[idx].bonus > 1
        is_boilerplate[idx] |= is_boilerplate[parent_idx] or (
            features[idx].is_header and not in_article[parent_idx]
        )

    for entry in _find_comments_and_teasers(
        page, features, is_boilerplate, has_main_content
    ):
        if not is_boilerplate[entry.number]:
            is_boilerplate[entry.number : entry.end] = [True] * (
                entry.end - entry.number
            )
    return is_boilerplate


def _classify_elements(
    page: Page, features: list[TagFeatures]
) -> tuple[list[bool], list[bool]]:
    """Return two element masks: is boilerplate (by markup or links), and contains main content."""
    elements = page.elements
    char_counts = [0] * len(elements)
    link_char_counts = [0] * len(elements)
    link_counts = [element.links for element in elements]
    for element, text, linked_chars in page.blocks:
        char_counts[element.number] += len(text)
        link_char_counts[element.number] += linked_chars
        # Inline links within a sentence don't count towards menu detection.
        if (
            0 < linked_chars < len(text)
            and element.tag.name == "p"
            and text[-1] in ".!?"
        ):
            link_counts[element.number] = 0
    total_unlinked_chars = sum(char_counts) - sum(link_char_counts)

    has_main_content = [tag_features.is_core for tag_features in features]
    for element in _find_content_anchors(page):
        has_main_content[element.number] = True

    is_boilerplate = [False] * len(elements)
    for element in reversed(elements[1:]):
        idx = element.number
        parent_idx = element.parent.number
        # Some sites wrap the whole page in a form, or in an element named after its sidebar.
        is_wrapper = (
            has_main_content[idx]
            and 4 * (char_counts[idx] - link_char_counts[idx]) > total_unlinked_chars
        )
        is_menu = (
            link_counts[idx] >= _MENU_LINKS
            and link_char_counts[idx] > _MENU_LINK_DENSITY * char_counts[idx]
        )
        is_boilerplate[idx] = (
            features[idx].is_clutter
            or (features[idx].is_suspect and not is_wrapper)
            or (is_menu and not has_main_content[idx])
        )
        if not is_boilerplate[idx]:
            for totals in (
                char_counts,
                link_char_counts,
                link_counts,
                has_main_content,
            ):
                totals[parent_idx] += totals[idx]
    return is_boilerplate, has_main_content


def _find_content_anchors(page: Page) -> list[Element]:
    """Return the page's unlinked titles, falling back to its `article` element if it is unique."""
    titles = (page.blocks[idx] for idx in page.titles)
    if unlinked := [title.element for title in titles if not title.linked_chars]:
        return unlinked
    articles = [element for element in page.elements if element.tag.name == "article"]
    return articles if len(articles) == 1 else []


def _find_boilerplate_by_heading(page: Page) -> Iterator[Element]:
    """Yield containers that start with a boilerplate heading such as "3 comments"."""
    for idx, (element, text, _) in enumerate(page.blocks):
        if element.tag.name in _HEADING_TAGS and element.parent.first_block == idx:
            if element.parent.number and _BOILERPLATE_HEADING_PATTERN.fullmatch(text):
                yield element.parent


def _find_comments_and_teasers(
    page: Page,
    features: list[TagFeatures],
    is_boilerplate: list[bool],
    has_main_content: list[bool],
) -> list[Element]:
    """Return comments and teasers that have no identifying tag, class or id, in document order.

    These are similar sibling containers, each starting with a byline or a linked heading. They
    follow the title and some body text and, unlike recipe steps, are not siblings of the title.
    """
    title_indices = [
        idx
        for idx in page.titles
        if not is_boilerplate[page.blocks[idx].element.number]
    ]
    if not title_indices:
        return []
    body_elements = (
        element
        for element, text, linked_chars in page.blocks[title_indices[-1] + 1 :]
        if len(text) - linked_chars > _MAX_BYLINE_CHARS
        and not is_boilerplate[element.number]
    )
    if not (body_start := next(body_elements, None)):
        return []

    content_parents = {
        body_start.parent,
        *(page.blocks[idx].element.parent for idx in title_indices),
    }
    sibling_groups = defaultdict(list)
    for container in page.elements[body_start.end :]:
        if (
            container.end_block - container.first_block > 1
            and features[container.number].is_container
        ):
            is_outside_content = (
                container.parent not in content_parents
                and not has_main_content[container.number]
            )
            if is_outside_content and _is_entry_start(
                *page.blocks[container.first_block : container.first_block + 2]
            ):
                sibling_groups[
                    container.parent, features[container.number].step
                ].append(container)
    # Containers matching the one where the body text starts are later sections of the article.
    while body_start.parent and not has_main_content[body_start.number]:
        sibling_groups.pop((body_start.parent, features[body_start.number].step), None)
        body_start = body_start.parent
    entries = (
        container
        for group in sibling_groups.values()
        if len(group) > 1
        for container in group
    )
    return sorted(entries, key=lambda container: container.number)


def _is_entry_start(first: TextBlock, second: TextBlock) -> bool:
    if first.element.tag.name in _HEADING_TAGS:
        return first.linked_chars == len(first.text)
    return (
        len(first.text) <= _MAX_BYLINE_CHARS and first.element.tag != second.element.tag
    )
