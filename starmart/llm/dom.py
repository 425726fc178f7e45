"""Lenient HTML parser that builds an element tree and flags boilerplate based on the markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tag categories: void elements, non-text elements, boilerplate, text blocks and block
# containers.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select textarea".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "address br caption dd dt figcaption hr li p pre summary th".split()
)
CONTAINER_TAGS = frozenset(
    "article aside blockquote body center details dialog div dl fieldset figure footer form header "
    "hgroup main menu nav ol section table tbody td tfoot thead tr ul".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | CONTAINER_TAGS

# Open elements that each start tag implicitly closes, since their end tags are optional in HTML.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id, role or itemprop attribute that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alertdialog banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies dialog footer gdpr "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies reply respond share sharing sidebar social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
HEADER = frozenset({"header"})
NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LAYOUT_MODIFIER_PATTERN = re.compile(
    r"(?:^|[-_])(?:has|no|with|without|tag|category)[-_]"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element whose children are elements and decoded text nodes in document order."""

    tag: str
    parent: Element | None
    furniture: frozenset[str] = frozenset()
    unseen: bool = False
    is_main: bool = False
    children: list[Element | str] = field(default_factory=list)

    def child_elements(self) -> list[Element]:
        return [child for child in self.children if isinstance(child, Element)]

    def own_text(self) -> str:
        """Return the text of the direct text nodes, with whitespace normalized."""
        return " ".join(
            "".join(child for child in self.children if isinstance(child, str)).split()
        )

    def loose_chars(self) -> int:
        """Count the characters in the direct text nodes, ignoring surrounding whitespace."""
        return sum(
            len(child.strip()) for child in self.children if isinstance(child, str)
        )

    def path(self) -> list[Element]:
        """Return this element and its ancestors, up to the body."""
        elements = [self]
        while elements[-1].parent:
            elements.append(elements[-1].parent)
        return elements


def parse_html(html: str) -> list[Element]:
    """Return all elements in document order. The first is the body, even if its tag is missing."""
    builder = _TreeBuilder()
    # Browsers treat marked sections as comments, but HTMLParser can raise on them.
    builder.feed(html.replace("<![", "<!_["))
    builder.close()
    return builder.elements


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [Element("body", None)]
        self._current = self.elements[0]
        self._open_blocks = [self._current]
        self._open: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            while (
                block_tag := self._open_blocks[-1].tag
            ) == "p" or block_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(block_tag)
        elif tag == "a":
            self.handle_endtag("a")

        element = self._element(tag, {name: value or "" for name, value in attrs})
        self._current.children.append(element)
        self.elements.append(element)
        if tag not in VOID_TAGS:
            self._current = element
            self._open[tag] += 1
            if tag in BLOCK_TAGS:
                self._open_blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        open_count = self._open[tag]
        while open_count and self._open[tag] == open_count:
            self._open[self._current.tag] -= 1
            if self._current is self._open_blocks[-1]:
                self._open_blocks.pop()
            self._current = self._current.parent

    def handle_data(self, data: str) -> None:
        if not self._current.unseen:
            self._current.children.append(data)

    def _element(self, tag: str, attributes: dict[str, str]) -> Element:
        names = " ".join(attributes.get(name, "") for name in NAMING_ATTRIBUTES).split()
        words = {
            word.lower()
            for name in names
            if not _LAYOUT_MODIFIER_PATTERN.search(name)
            for word in _NAME_WORD.findall(name)
        }
        in_code_block = self._open["pre"] or self._open["code"]
        boilerplate_markers = BOILERPLATE_TAGS & {tag} | (
            frozenset() if in_code_block else BOILERPLATE_KEYWORDS & words
        )
        if self._open["article"]:
            boilerplate_markers -= HEADER
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        is_invisible = self._current.unseen or tag in NON_TEXT_TAGS or bool(is_hidden)
        is_main = tag == "main" or (
            tag in CONTAINER_TAGS and attributes.get("role") == "main"
        )
        return Element(tag, self._current, boilerplate_markers, is_invisible, is_main)
