"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

Main content has many characters per tag and little link text. Each element is assigned a density
and a *density sum* over its children. The container with the highest sum is the top candidate.
The minimum density on its path to the body is the threshold for including additional content.

Text marked up as boilerplate, such as ``<nav>`` or ``class="comments"``, counts as link text and is
never returned. The same applies to comment sections detected by :mod:`starmart.llm.discussions`.
If the markup declares a single main content element, the search is restricted to that element.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starmart.functions.columns import ColumnOrName
from starmart.llm.corpus import sanitize_text
from starmart.llm.discussions import find_comment_sections
from starmart.llm.dom import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    parse_html,
)
from starmart.llm.tasks import make_row_udf

MIN_PART_SHARE = 0.25
MENU_LINK_DENSITY = 0.75
PROSE_CONTAINER_TAGS = frozenset(
    "blockquote dl figure ol section table tbody tr ul".split()
)


def with_main_text(
    pages: DataFrame, html: ColumnOrName = "html", output_col: str = "text"
) -> DataFrame:
    """Add each page's main text as ``output_col``, replacing any existing column of that name.

    Text blocks are trimmed and joined with newlines, with internal whitespace collapsed. Null, empty
    and boilerplate-only pages yield an empty string. Rows are processed independently, with no shuffle.
    """
    return pages.withColumn(
        output_col,
        make_row_udf(pages.sparkSession, main_text, "string")(sanitize_text(html)),
    )


def main_text(html: str) -> str:
    page = _Page(parse_html(html))
    blocks = (" ".join(block.split()) for block in page.blocks_of(page.content()))
    return "\n".join(block for block in blocks if block)


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return characters per tag, weighted to penalize link characters and link tags."""
    if chars == link_chars:
        return 0.0
    non_link_chars = chars - link_chars
    tags = max(tags, 1)
    link_chars = max(link_chars, 1)
    link_tags = max(link_tags, 1)
    base = math.log(
        chars / non_link_chars * link_chars + page_link_ratio * chars + math.e
    )
    return chars / tags * math.log(chars / link_chars * tags / link_tags, base)


@dataclass(slots=True)
class _ElementStats:
    """Character counts, tag counts and density scores for an element's subtree."""

    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    furniture_chars: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    densest: Element | None = None


class _Page:
    def __init__(self, elements: list[Element]):
        self._elements, self._body = elements, elements[0]
        self._main_parts = self._find_main_parts()
        self._furniture = self._subtrees(
            {element for element in elements if element.furniture}
        )
        if comment_sections := find_comment_sections(elements, self._furniture):
            self._furniture |= self._subtrees(comment_sections)
        self._of = {element: _ElementStats() for element in elements}
        self._count()
        self._weigh()

    def content(self) -> set[Element]:
        """Return the roots of the subtrees that make up the main content."""
        top_candidate = self._of[self._scope()].densest
        path = top_candidate.path()
        threshold = min(self._of[element].density for element in path)
        min_density_sum = MIN_PART_SHARE * self._of[top_candidate].density_sum
        search_root = next(
            (node for node in path if node.tag == "article" or node.is_main), self._body
        )

        content_roots = {top_candidate}
        stack = [search_root]
        while stack:
            element = stack.pop()
            densest = self._of[element].densest
            if densest and self._of[element].density >= threshold:
                if (
                    self._of[densest].density_sum >= min_density_sum
                    and densest not in path
                ):
                    content_roots.add(densest)
                stack += (
                    child for child in element.children if isinstance(child, Element)
                )
        return {element for root in content_roots for element in self._completed(root)}

    def blocks_of(self, content: set[Element]) -> Iterator[str]:
        """Yield the text blocks in the given subtrees, skipping boilerplate and link lists."""
        block: list[str] = []
        stack: list[tuple[Element | str | None, bool]] = [(self._body, False)]
        while stack:
            node, in_content = stack.pop()
            if node is None:
                yield "".join(block)
                block = []
            elif isinstance(node, str):
                block += [node] * in_content
            else:
                boundary = [(None, in_content)] * (node.tag in BLOCK_TAGS)
                should_skip = node in self._furniture or (
                    in_content and self._is_menu(node)
                )
                children = [] if should_skip else reversed(node.children)
                stack += (
                    boundary
                    + [(child, in_content or node in content) for child in children]
                    + boundary
                )

    def _scope(self) -> Element:
        articles = [element for element in self._main_parts if element.tag == "article"]
        for roots in (
            articles,
            [element for element in self._main_parts if element.is_main],
        ):
            if (
                len(roots) == 1
                and self._of[roots[0]].chars > self._of[roots[0]].link_chars
            ):
                return roots[0]
        return self._body

    def _find_main_parts(self) -> set[Element]:
        """Find ``<main>``, elements with that role, and articles or forms containing an ``<h1>``."""
        h1_ancestors: set[Element | None] = set()
        for element in reversed(self._elements):
            if element.tag == "h1" or element in h1_ancestors:
                h1_ancestors.add(element.parent)
        return {
            element
            for element in self._elements
            if element.is_main
            or (element.tag in ("article", "form") and element in h1_ancestors)
        }

    def _subtrees(self, roots: set[Element]) -> set[Element]:
        """Return ``roots`` and their descendants, ignoring roots that are or contain a main element."""
        main_ancestors: set[Element | None] = set(self._main_parts)
        for element in reversed(self._elements):
            if element in main_ancestors:
                main_ancestors.add(element.parent)
        selected: set[Element] = set()
        for element in self._elements:
            if element.parent in selected or (
                element in roots and element not in main_ancestors
            ):
                selected.add(element)
        return selected

    def _count(self) -> None:
        for element in reversed(self._elements):
            stats = self._of[element]
            stats.chars += element.loose_chars()
            is_link = element.tag == "a" or element in self._furniture
            if is_link:
                stats.link_chars = stats.chars
            if element in self._furniture:
                stats.furniture_chars = stats.chars
            if element.parent and not element.unseen:
                parent_stats = self._of[element.parent]
                parent_stats.chars += stats.chars
                parent_stats.tags += stats.tags + 1
                parent_stats.link_chars += stats.link_chars
                parent_stats.link_tags += stats.link_tags + is_link
                parent_stats.furniture_chars += stats.furniture_chars

    def _weigh(self) -> None:
        link_ratio = self._of[self._body].link_chars / max(
            self._of[self._body].chars, 1
        )
        for element in reversed(self._elements):
            stats = self._of[element]
            counts = stats.chars, stats.tags, stats.link_chars, stats.link_tags
            stats.density = composite_density(*counts, link_ratio)
            # Treat the element's direct text as an additional child.
            stats.density_sum += composite_density(
                element.loose_chars(), 1, 0, 0, link_ratio
            )
            if element.tag in CONTAINER_TAGS and element not in self._furniture:
                self._offer(stats, element)
            if element.parent:
                self._of[element.parent].density_sum += stats.density
                if stats.densest:
                    self._offer(self._of[element.parent], stats.densest)

    def _offer(self, stats: _ElementStats, candidate: Element) -> None:
        best = stats.densest
        if best is None or self._rank(candidate) > self._rank(best):
            stats.densest = candidate

    def _rank(self, element: Element) -> tuple[float, bool]:
        stats = self._of[element]
        return stats.density_sum, stats.chars > stats.link_chars

    def _completed(self, root: Element) -> list[Element]:
        """Expand a content root to its enclosing ``<article>``, or else to the surrounding prose."""
        for element in root.path():
            if element.tag == "article":
                return [element]
        while root.tag in PROSE_CONTAINER_TAGS:
            root = root.parent
        siblings = root.parent.children if root.parent else []
        prose_tags = HEADING_TAGS if root.parent is self._body else PARAGRAPH_TAGS
        return [
            root,
            *(
                node
                for node in siblings
                if isinstance(node, Element) and node.tag in prose_tags
            ),
        ]

    def _is_menu(self, element: Element) -> bool:
        stats = self._of[element]
        link_chars = stats.link_chars - stats.furniture_chars
        chars = stats.chars - stats.furniture_chars
        is_list = element.tag in ("div", "ol", "section", "ul") and stats.link_tags > 1
        return is_list and link_chars > MENU_LINK_DENSITY * chars
