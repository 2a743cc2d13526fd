"""Score a page's containers as article candidates and identify them by DOM path."""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Sequence
from hashlib import blake2b
from itertools import accumulate
from typing import NamedTuple

from mailtrail.llm.clutter import find_boilerplate, traits_of
from mailtrail.llm.html_tree import Element, Page

_PATH_STEPS = 8
# Fraction of a container's text score that propagates to its enclosing container.
_DEPTH_DECAY = 0.5
_TITLE_BONUS = 2.5
# Insets holding at least this fraction of the article text are kept, even if many pages repeat them.
_BULK = 0.5


class ContainerVote(NamedTuple):
    """A container's `path` and text `digest`. An inset is nested inside the best container."""

    path: str
    digest: int
    is_inset: bool


class ScoredPage:
    """A parsed page with containers scored by the depth-weighted length of their non-link text.

    Text has full weight in its nearest container, and the weight halves with each enclosing one.
    Article markup and titles boost the score. Boilerplate is ignored: menus, page headers,
    footers, sidebars, notices, adverts, forms and comments.
    """

    def __init__(self, source: str):
        self._page = Page(source)
        self._traits = [traits_of(element.tag) for element in self._page.elements]
        self._dropped = find_boilerplate(self._page, self._traits)
        self._scores = self._score()

    def ballot(self) -> list[ContainerVote]:
        """Return a vote for the most likely article container, then one per inset path inside it.

        Returns an empty list if the page has no text.
        """
        best = self._best()
        if not self._scores[best]:
            return []
        digests, insets = Counter(), Counter()
        for idx in self._places_in([best]):
            block = self._page.blocks[idx]
            digests[block.element] += zlib.crc32(block.text.encode())
        for element in reversed(self._page.elements[best.number + 1 : best.end]):
            digests[element.parent] += digests[element]
            if digests[element] and self._may_be_inset(element):
                insets[self._path(element)] += digests[element]
        inset_votes = (
            ContainerVote(path, digest, True) for path, digest in insets.items()
        )
        return [ContainerVote(self._path(best), digests[best], False), *inset_votes]

    def article(
        self, paths: Sequence[str] = (), inset_paths: Sequence[str] = ()
    ) -> tuple[str, str | None]:
        """Return the article text, with blocks separated by blank lines, and the matched path.

        Uses the first of `paths` that contains text. If all matching containers are empty, the
        article is empty. If no path matches, falls back to the page's best container.
        Elements at `inset_paths` are removed unless they make up at least half of the non-title
        text, either at a single path or across all the smaller insets combined.
        """
        parts, path = self._located(paths)
        return (
            self._text(
                parts, self._unwanted(parts, inset_paths) if inset_paths else []
            ),
            path,
        )

    def inset_digests(
        self, paths: Sequence[str], inset_paths: Sequence[str]
    ) -> tuple[int, dict[str, int]]:
        """Return digests of the article body and of its text at each of `inset_paths`.

        The body is all non-title text, or the largest inset if insets make up at least half of it.
        Duplicate articles therefore share a body digest regardless of headlines and bylines.
        """
        parts, _ = self._located(paths)
        insets_by_path = self._boxes(inset_paths)
        total_chars, sizes = self._sums(parts, insets_by_path, len)
        body_digest, digests = self._sums(parts, insets_by_path, _digest)
        if (
            sizes
            and self._chars_in(parts, insets_by_path.values()) >= total_chars * _BULK
        ):
            body_digest = digests[max(sizes, key=sizes.get)]
        return body_digest % 2**63, {
            path: digest % 2**63 for path, digest in digests.items()
        }

    def _located(self, paths: Sequence[str]) -> tuple[list[Element], str | None]:
        containers_by_path: dict[str, list[Element]] = {}
        for element in self._scores:
            containers_by_path.setdefault(self._path(element), []).append(element)
        matched_paths = [path for path in paths if path in containers_by_path]
        for path in matched_paths:
            if any(self._scores[element] for element in containers_by_path[path]):
                return self._parts(containers_by_path[path]), path
        if matched_paths:
            return [], matched_paths[0]
        return self._parts(containers_by_path[self._path(self._best())]), None

    def _boxes(self, inset_paths: Sequence[str]) -> dict[str, list[Element]]:
        insets_by_path: dict[str, list[Element]] = {path: [] for path in inset_paths}
        for element in filter(self._may_be_inset, self._page.elements):
            if (path := self._path(element)) in insets_by_path:
                insets_by_path[path].append(element)
        return insets_by_path

    def _unwanted(
        self, parts: list[Element], inset_paths: Sequence[str]
    ) -> list[Element]:
        insets_by_path = self._boxes(inset_paths)
        total_chars, sizes = self._sums(parts, insets_by_path, len)
        small_groups = [
            insets_by_path[path]
            for path, size in sizes.items()
            if size < total_chars * _BULK
        ]
        if self._chars_in(parts, small_groups) >= total_chars * _BULK:
            return []
        return [inset for group in small_groups for inset in group]

    def _body(self, parts: Iterable[Element]) -> set[int]:
        return set(self._places_in(parts)).difference(self._page.titles)

    def _chars_in(
        self, parts: list[Element], inset_groups: Iterable[list[Element]]
    ) -> int:
        indices = self._body(parts) & self._body(
            inset for group in inset_groups for inset in group
        )
        return sum(len(self._page.blocks[idx].text) for idx in indices)

    def _sums(
        self,
        parts: list[Element],
        insets_by_path: dict[str, list[Element]],
        metric: Callable[[str], int],
    ) -> tuple[int, Counter[str]]:
        """Sum `metric` over the body, and over article blocks per inset path (omitting zeros)."""
        values = [0] * len(self._page.blocks)
        for idx in self._places_in(parts):
            values[idx] = metric(self._page.blocks[idx].text)
        prefix_sums = [0, *accumulate(values)]
        path_sums = Counter()
        for path, group in insets_by_path.items():
            last_end = 0
            for inset in group:
                if inset.first_block >= last_end:
                    path_sums[path] += (
                        prefix_sums[inset.end_block] - prefix_sums[inset.first_block]
                    )
                    last_end = inset.end_block
        return sum(values[idx] for idx in self._body(parts)), +path_sums

    def _score(self) -> dict[Element, float]:
        elements = self._page.elements
        text_scores = [0.0] * len(elements)
        has_title = [False] * len(elements)
        for block in self._page.blocks:
            text_scores[block.element.number] += len(block.text) - block.linked_chars
        for title_idx in self._page.titles:
            has_title[self._page.blocks[title_idx].element.number] = True

        scores = {}
        for element in reversed(elements):
            idx = element.number
            traits = self._traits[element.number]
            if self._dropped[idx]:
                continue
            if traits.is_container:
                bonus = traits.bonus * (_TITLE_BONUS if has_title[idx] else 1)
                scores[element] = text_scores[idx] * bonus
            if element.parent:
                text_scores[element.parent.number] += text_scores[idx] * (
                    _DEPTH_DECAY if traits.is_container else 1
                )
                has_title[element.parent.number] |= (
                    has_title[idx] and not traits.is_container
                )
        return dict(reversed(scores.items()))

    def _best(self) -> Element:
        """Return the first top-scoring container, or its enclosing `article` element."""
        best = ancestor = max(self._scores, key=self._scores.get)
        while ancestor and ancestor.tag.name != "article":
            ancestor = ancestor.parent
        return ancestor if ancestor in self._scores else best

    def _path(self, element: Element | None) -> str:
        steps = []
        while element and len(steps) < _PATH_STEPS:
            steps.append(self._traits[element.number].step)
            element = element.parent
        return ">".join(reversed(steps))

    def _may_be_inset(self, element: Element) -> bool:
        """Return whether the element is a scored container or a paragraph with a CSS class."""
        return element in self._scores or (
            element.tag.name == "p" and bool(element.tag.classes)
        )

    def _parts(self, candidates: list[Element]) -> list[Element]:
        """Select the article's containers among those at one path, plus the headings between them.

        Includes the best container, those scoring close to it, and continuations of any length.
        """
        best = max(candidates, key=self._scores.get)
        parts = [
            node
            for node in candidates
            if self._scores[node] >= self._scores[best] * _DEPTH_DECAY
        ]
        if len(candidates) > 1:
            scope = self._home(best)
            sections = [
                node for node in candidates if scope.number <= node.number < scope.end
            ]
            ancestors = set()
            for node in sections:
                while node is not scope and node.parent not in ancestors:
                    ancestors.add(node := node.parent)
            between = self._page.elements[sections[0].end : sections[-1].number]
            siblings = (node for node in between if node.parent in ancestors)
            parts += [
                *sections,
                *(node for node in siblings if node not in self._scores),
            ]
        return parts

    def _home(self, best: Element) -> Element:
        """Return the scope for continuations of `best`: its nearest ancestor-or-self with a title.

        Whole articles and layout columns are not merged on untitled pages or at the top level.
        """
        is_section = self._is_one_of_a_series(best)
        titles = list(filter(self._is_shown, self._page.titles))
        if not is_section and not (titles and best.parent.number):
            return best
        scope = best.parent if is_section else best
        while scope.parent:
            if bisect_left(titles, scope.first_block) < bisect_left(
                titles, scope.end_block
            ):
                break
            scope = scope.parent
        return scope

    def _is_one_of_a_series(self, element: Element) -> bool:
        """Return whether the element is a section or paragraph, not a whole article or column."""
        if element.tag.name != "div":
            return element.tag.name == "section"
        if any(
            element.first_block <= idx < element.end_block for idx in self._page.titles
        ):
            return False
        return bool(element.tag.classes) or element.end == element.number + 1

    def _places_in(self, elements: Iterable[Element]) -> list[int]:
        """Return the indices of the non-boilerplate blocks in `elements`, in document order."""
        indices, last_end = [], 0
        for start, end in sorted(
            (node.first_block, node.end_block) for node in elements
        ):
            indices += filter(self._is_shown, range(max(start, last_end), end))
            last_end = max(last_end, end)
        return indices

    def _is_shown(self, block_idx: int) -> bool:
        return not self._dropped[self._page.blocks[block_idx].element.number]

    def _text(self, parts: list[Element], excluded: list[Element]) -> str:
        excluded_indices = set(self._places_in(excluded))
        indices = [idx for idx in self._places_in(parts) if idx not in excluded_indices]
        if indices and set(indices).isdisjoint(self._page.titles):
            indices[:0] = self._opening(indices[0])
        return "\n\n".join(self._page.blocks[idx].text for idx in indices)

    def _opening(self, body_start: int) -> list[int]:
        """Return indices of the last title before `body_start` and lead paragraphs in between."""
        blocks = self._page.blocks
        preceding = (
            idx for idx in self._page.titles if idx < body_start and self._is_shown(idx)
        )
        titles = [idx for idx in preceding if not blocks[idx].linked_chars]
        if not titles:
            return []
        title_idx = titles[-1]
        parent = blocks[title_idx].element.parent
        between = (
            range(title_idx + 1, body_start) if body_start < parent.end_block else ()
        )
        siblings = (idx for idx in between if blocks[idx].element.parent is parent)
        lead_paragraphs = (
            idx for idx in siblings if blocks[idx].element.tag.name == "p"
        )
        return [title_idx, *filter(self._is_shown, lead_paragraphs)]


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "big")
