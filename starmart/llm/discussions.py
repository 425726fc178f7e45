"""Detect comment sections that have no identifying class or id.

Comments have the same text density as an article, so density filtering alone would keep them. Two
other signals are used: a comment heading, and a series of bylined posts after the article container.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

from starmart.llm.dom import BLOCK_TAGS, HEADING_TAGS, Element

# Comment section headings in English, German, French and Spanish.
COMMENT_HEADING_PATTERN = re.compile(
    r"(?:(?:\d+ |readers?'? |user |leser)?(?:comments|kommentare|commentaires|comentarios)"
    r"|\d+ (?:comment|reply|replies|responses?|antworten|réponses|respuestas)"
    r"|leave a (?:comment|reply))[\d\W]*",
    re.IGNORECASE,
)
POST_TAGS = frozenset("article div li section".split())
THREAD_TAGS = POST_TAGS | {"form", "ol", "ul"}

MAX_BYLINE_CHARS = 80
MIN_POSTS, MIN_POSTED_SHARE = 2, 0.8


def find_comment_sections(
    elements: list[Element], boilerplate: set[Element]
) -> set[Element]:
    """Return the roots of the comment subtrees. ``elements`` must be in document order."""
    candidates = [element for element in elements if element not in boilerplate]
    return {
        *_find_sections_by_heading(candidates),
        *_find_threads_by_byline(candidates),
    }


def _find_sections_by_heading(elements: list[Element]) -> Iterator[Element]:
    """Yield each comment heading and the containers that follow it.

    A heading followed by plain paragraphs is treated as part of the article.
    """
    for parent in elements:
        heading = None
        for child in parent.child_elements():
            if child.tag in HEADING_TAGS - {"h1"} and COMMENT_HEADING_PATTERN.fullmatch(
                child.own_text()
            ):
                heading = child
            elif heading and child.tag in THREAD_TAGS:
                yield from (heading, child)
            else:
                heading = None


def _find_threads_by_byline(elements: list[Element]) -> Iterator[Element]:
    """Yield containers after the article whose text is mostly in posts that start with a byline."""
    containers = list(_find_containers_after_article(elements))
    if not containers:
        return
    char_counts = Counter()
    post_counts = Counter()
    post_chars = Counter()
    for element in reversed(elements):
        char_counts[element] += element.loose_chars()
        if _is_post(element, char_counts):
            post_counts[element] += 1
            post_chars[element] = char_counts[element]
        for totals in (char_counts, post_counts, post_chars):
            totals[element.parent] += totals[element]
    for container in containers:
        if (
            post_counts[container] >= MIN_POSTS
            and post_chars[container] >= MIN_POSTED_SHARE * char_counts[container]
        ):
            yield container


def _find_containers_after_article(elements: list[Element]) -> Iterator[Element]:
    """Yield containers after the lowest common ancestor of the headline and the first paragraph."""
    remaining = iter(elements)
    headline = next((element for element in remaining if element.tag == "h1"), None)
    first_paragraph = next(
        (element for element in remaining if element.loose_chars() > MAX_BYLINE_CHARS),
        None,
    )
    if first_paragraph is None:
        return
    headline_ancestors = set(headline.path())
    for ancestor in first_paragraph.path()[:-1]:
        if ancestor in headline_ancestors:
            siblings = ancestor.parent.child_elements()
            yield from (
                sibling
                for sibling in siblings[siblings.index(ancestor) + 1 :]
                if sibling.tag in THREAD_TAGS
            )


def _is_post(element: Element, char_counts: Counter[Element]) -> bool:
    """Whether a short line in inline markup, such as a linked name, stands above further blocks."""
    children = _non_empty_children(element) if element.tag in POST_TAGS else []
    if not any(
        isinstance(child, Element) and child.tag in BLOCK_TAGS for child in children[1:]
    ):
        return False
    byline = children[0]
    while isinstance(byline, Element) and byline.tag not in HEADING_TAGS:
        if not 0 < char_counts[byline] <= MAX_BYLINE_CHARS:
            return False
        if byline.tag not in BLOCK_TAGS:
            return True
        byline = _non_empty_children(byline)[0]
    return False


def _non_empty_children(element: Element) -> list[Element | str]:
    """Return the children, excluding whitespace and empty elements such as avatar images."""
    return [
        child
        for child in element.children
        if (child.children if isinstance(child, Element) else child.strip())
    ]
