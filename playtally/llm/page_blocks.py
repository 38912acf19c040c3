"""Split a web page into blocks of visible text, each with its features and DOM position.

The parser tolerates malformed HTML: it runs in linear time without recursion and closes elements
as browsers do in common cases.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

from playtally.llm import page_markup as markup

_TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <[!?][^>]*>?
    | <(/?) ([a-zA-Z][^\s/>]*) ((?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )*) >?""",
    re.DOTALL | re.VERBOSE,
)
_END_OF_RAW_TEXT = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.I) for tag in markup.RAW_TEXT_TAGS
}
_TITLE = re.compile(r"<title>([^<]{1,1000})", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,}")

# Text of this length has a `length` feature of 1.
_PARAGRAPH_CHARS = 200

# Score multipliers for elements that start with the headline or shortly after it.
_WITH_HEADLINE, _AFTER_HEADLINE = 5.0, 2.2

MARKUP_FEATURES = ("in_content", "in_boilerplate", "outside_content")
TEXT_FEATURES = (
    "in_densest",
    "headline",
    "length",
    "sentence",
    "linked",
    "link_item",
    "notice",
)
BLOCK_SCHEMA = (
    "struct<text: string, dom_distance: int, previous_sibling: int, {}>".format(
        ", ".join(f"{name}: float" for name in MARKUP_FEATURES + TEXT_FEATURES)
    )
)


@dataclass(eq=False)
class _Element:
    """A block-level element spanning block indices `first` to `last`, inclusive."""

    tag: str
    parent: _Element | None
    role: int
    first: int
    depth: int = 0
    last: float = math.inf
    chars: int = 0
    has_landmark: bool = False


@dataclass(frozen=True)
class _Block:
    text: str
    linked: float
    element: _Element
    dom_distance: int


def _tokenize_html(page: str) -> Iterator[tuple[str, str | None, bool, str]]:
    """Yield `(preceding text, tag, is_end, attributes)`, skipping comments, scripts and styles."""
    position = 0
    while match := _TOKEN.search(page, position):
        text = page[position : match.start()]
        position = match.end()
        slash, tag, attributes = match.groups()
        tag = tag and tag.lower()
        if tag in markup.RAW_TEXT_TAGS and not slash:
            if not attributes.endswith("/"):
                position = _END_OF_RAW_TEXT[tag].search(page, position).start()
            tag = None
        yield text, tag, bool(slash), attributes
    yield page[position:], None, False, ""


class _BlockScanner:
    """Tracks a page's open tags and splits its visible text at block boundaries."""

    def __init__(self, page: str) -> None:
        self.blocks: list[_Block] = []
        self.elements = [_Element("", None, markup.NEUTRAL, 0)]
        # One entry per open tag: (name, nearest block element including itself, is_hidden).
        self._stack = [("", self.elements[0], False)]
        self._open_at: dict[str, list[int]] = defaultdict(list)
        self._texts: list[str] = []
        self._linked_chars = self._highest = 0
        for text, tag, is_end, attributes in _tokenize_html(page):
            if text:
                self._add(
                    html.unescape(_OVERLONG_CHAR_REF.sub("&#0", text))
                    if "&" in text
                    else text
                )
            if tag == "br":
                self._add(" ")
            elif is_end:
                self._end(tag)
            elif tag:
                self._start(tag, attributes)
        self._cut()

    def _add(self, text: str) -> None:
        if not self._stack[-1][2]:
            self._texts.append(text)
            self._linked_chars += len(text.strip()) if self._open_at["a"] else 0

    def _cut(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            element = self._stack[-1][1]
            previous_depth = self.blocks[-1].element.depth if self.blocks else 0
            distance = previous_depth + element.depth - 2 * self._highest
            link_density = min(1.0, self._linked_chars / len(text))
            self.blocks.append(_Block(text, link_density, element, distance))
            self._highest = element.depth
        self._texts, self._linked_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        is_block = (
            tag in markup.BLOCK_TAGS
            or "-" in tag
            and bool(markup.get_element_role(tag, attributes))
        )
        if is_block:
            self._cut()
            while markup.is_implicitly_closed_by(self._stack[-1][1].tag, tag):
                self._end(self._stack[-1][1].tag)
        elif tag == "a":
            self._end(tag)
        if (
            tag in markup.VOID_TAGS
            or not is_block
            and tag != "a"
            and attributes.endswith("/")
        ):
            return
        _, element, is_hidden = self._stack[-1]
        if is_block:
            role = markup.get_element_role(tag, attributes)
            element = _Element(tag, element, role, len(self.blocks), element.depth + 1)
            self.elements.append(element)
        self._open_at[tag].append(len(self._stack))
        self._stack.append(
            (tag, element, is_hidden or markup.is_hidden(tag, attributes))
        )

    def _end(self, tag: str) -> None:
        if not self._open_at[tag]:
            return
        stack_index = self._open_at[tag][-1]
        outer_element = self._stack[stack_index - 1][1]
        tag_element = self._stack[stack_index][1]
        if tag_element is not outer_element:
            self._cut()
        elif tag_element is not self._stack[-1][1]:
            return
        while len(self._stack) > stack_index:
            name, element, _ = self._stack.pop()
            self._open_at[name].pop()
            if element is not outer_element:
                element.last = len(self.blocks) - 1
        self._highest = min(self._highest, outer_element.depth)


def _inherit_roles(elements: list[_Element], blocks: list[_Block]) -> None:
    """Propagate roles down the DOM tree; descendants of boilerplate are always boilerplate.

    An element containing the headline and most of the text is treated as a page wrapper regardless
    of its tag or class names, and an article's header is treated as part of the article.
    """
    for index, block in enumerate(blocks):
        block.element.chars += len(block.text)
        section = block.element.parent
        if (
            section
            and 0 < section.first == index
            and markup.is_appendix_heading(block.text)
        ):
            section.role = section.role or markup.BOILERPLATE
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.has_landmark |= element.has_landmark or element.tag in (
            "h1",
            "main",
        )
    for element in elements[1:]:
        parent_role = element.parent.role
        is_header = element.role == markup.HEADER
        text_ratio = element.chars / elements[0].chars
        is_wrapper = (
            element.has_landmark
            and text_ratio > 0.5
            or element.tag == "form"
            and text_ratio > 0.9
        )
        if is_header:
            element.role = parent_role or markup.BOILERPLATE
        elif (
            element.role == markup.BOILERPLATE
            and is_wrapper
            and element.last > element.first + 1
        ):
            element.role = parent_role
        elif parent_role == markup.BOILERPLATE or not element.role:
            element.role = parent_role


def _find_headline(blocks: list[_Block], title: str) -> int | None:
    """Return the index of the likeliest headline: an `h1` or a block matching most of the title."""

    def is_title(block: _Block) -> bool:
        return 2 * len(block.text) >= len(title) and block.text in title

    candidates = [
        (
            block.element.role,
            is_title(block),
            block.element.tag == "h1",
            -block.linked,
            -index,
        )
        for index, block in enumerate(blocks)
        if block.element.role != markup.BOILERPLATE
        and (block.element.tag == "h1" or is_title(block))
    ]
    return -max(candidates)[-1] if candidates else None


def _find_densest_element(
    blocks: list[_Block], headline_index: int | None
) -> _Element | None:
    """Return the element with the most non-link text in children and half-weighted grandchildren."""
    scores: Counter[_Element] = Counter()
    for block in blocks:
        if block.element.role != markup.BOILERPLATE:
            non_link_chars = len(block.text) * (1 - block.linked)
            container = block.element.parent or block.element
            scores[container] += non_link_chars
            scores[container.parent or container] += non_link_chars / 2
    # A heading at the very top of a page is usually the site name, so it gets no boost.
    for element in scores if headline_index else ():
        if headline_index - 1 <= element.first <= headline_index <= element.last:
            scores[element] *= _WITH_HEADLINE if element.first else 1
        elif headline_index < element.first <= headline_index + 3:
            scores[element] *= _AFTER_HEADLINE
    return max(scores, key=scores.get, default=None)


def page_blocks(page: str) -> list[tuple]:
    """Return the page's text blocks in document order, as tuples matching `BLOCK_SCHEMA`.

    `dom_distance` is the length of the DOM path from the previous block. `previous_sibling` is the
    index of the most recent block with the same parent and tag, or -1 if there is none.
    """
    scanner = _BlockScanner(page)
    blocks = scanner.blocks
    if not blocks:
        return []
    _inherit_roles(scanner.elements, blocks)
    title = _TITLE.search(page)
    headline_index = _find_headline(
        blocks, " ".join(html.unescape(title[1]).split()) if title else ""
    )
    densest = _find_densest_element(blocks, headline_index) or scanner.elements[0]
    role_chars: Counter[int] = Counter()
    for block in blocks:
        role_chars[block.element.role] += len(block.text)

    # Confidence that the markup labels all the content, so that unlabelled blocks are not content.
    headline_in_content = (
        headline_index is not None
        and blocks[headline_index].element.role == markup.CONTENT
    )
    confidence = (
        1.0
        if headline_in_content
        else min(1.0, 3 * role_chars[markup.CONTENT] / (1 + role_chars[markup.NEUTRAL]))
    )
    rows, last_index_by_key = [], {}
    for index, block in enumerate(blocks):
        text, element = block.text, block.element
        sibling_key = element.parent, element.tag
        features = (
            element.role == markup.CONTENT,
            element.role == markup.BOILERPLATE,
            confidence * (element.role == markup.NEUTRAL),
            densest.first <= index <= densest.last,
            index == headline_index,
            math.log1p(len(text)) / math.log1p(_PARAGRAPH_CHARS),
            text[-1] in markup.SENTENCE_ENDS,
            block.linked,
            element.tag == "li" and block.linked > 0.8,
            element.role == markup.NEUTRAL and markup.is_legal_notice(text),
        )
        sibling, last_index_by_key[sibling_key] = (
            last_index_by_key.get(sibling_key, -1),
            index,
        )
        rows.append((text, block.dom_distance, sibling, *map(float, features)))
    return rows
