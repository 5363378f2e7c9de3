"""Infer web page templates from token equivalence classes and extract the text of the main slot.

Tokens that a site's template emits together occur equally often in every page, so they share an occurrence vector.
Based on Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003).
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from enum import IntEnum
from itertools import pairwise
from typing import NamedTuple

from usagelake.llm.html_pages import CONTAINERS, HEADINGS, Block, Element, Page

# A class repeats if it averages at least this many occurrences per page containing it. Tolerates a few outlier pages.
_REPEAT_THRESHOLD = 1.2
# Score multipliers: a penalty for record text, and boosts for slots that contain the headline or are in an article.
_RECORD_WEIGHT = 0.2
_HEADLINE_WEIGHT = 4
_ARTICLE_WEIGHT = 4
# A container or list above this link density is treated as a menu.
_MAX_LINK_DENSITY = 0.7


class TokenKind(IntEnum):
    TEXT = 0
    CONTAINER = 1
    HEADING = 2
    FLOW = 3


class Token(NamedTuple):
    """Statistics for an element role or text block over a set of pages. ``vector`` is a hash of its per-page counts.

    ``prose`` is the length, excluding links, of a text block or of all distinct texts directly inside an element.
    ``shown_prose`` is the same length with every occurrence counted.
    """

    token: int
    parent: int | None
    depth: int
    kind: int
    vector: int
    pages: int
    occurrences: int
    prose: int
    shown_prose: int


class Placement(NamedTuple):
    """The ``slot`` that an element role belongs to, and the vectors of its equivalence class and the parent class."""

    role: int
    slot: int
    is_record: bool
    vector: int
    outer_vector: int


class Slot(NamedTuple):
    """Container statistics: distinct ``prose`` length per page, and the fractions that are distinct and in records."""

    prose: float
    novelty: float
    record_share: float


class Template(NamedTuple):
    """A page template. ``slots`` contains every known role, with ``None`` for those belonging to an enclosing slot."""

    slots: dict[int, Slot | None]
    fixed_texts: frozenset[int]


@dataclass(eq=False)
class _EquivalenceClass:
    """Tokens that share an occurrence vector and are nested in the same element of the ``outer`` class."""

    vector: int
    outer: _EquivalenceClass | None
    repeats: bool
    n_fields: int = 0
    is_record: bool = False


def tokenize_page(page: Page) -> list[Token]:
    """Return the tokens of a single page, where each occurrence vector is just a count."""
    block_tokens = [block.token for block in page.blocks]
    counts = Counter(block_tokens + [element.role for element in page.elements])
    distinct_chars = defaultdict(int)
    total_chars = defaultdict(int)
    tokens = []
    for token, block in dict(zip(block_tokens, page.blocks)).items():
        element, n = block.element, counts[token]
        length = 0 if element.is_furniture else len(block.text) - block.link_chars
        tokens.append(
            Token(
                token,
                element.role,
                element.depth + 1,
                TokenKind.TEXT,
                n,
                1,
                n,
                length,
                n * length,
            )
        )
        distinct_chars[element.role] += length
        total_chars[element.role] += n * length
    for role, element in {elem.role: elem for elem in page.elements}.items():
        kind = (
            TokenKind.CONTAINER
            if element.tag in CONTAINERS
            else TokenKind.HEADING if element.tag in HEADINGS else TokenKind.FLOW
        )
        parent = element.parent and element.parent.role
        n = counts[role]
        tokens.append(
            Token(
                role,
                parent,
                element.depth,
                kind,
                n,
                1,
                n,
                distinct_chars[role],
                total_chars[role],
            )
        )
    return tokens


def hash_layout(page: Page) -> int:
    """Return a hash of the set of roles in a page."""
    return sum({element.role for element in page.elements}) % (1 << 63)


def nest_classes(elements: Iterable[Token]) -> list[Placement]:
    """Build the equivalence class hierarchy for one layout and return the placement of each element.

    Tokens in different slots share a vector only by coincidence, so their class is split. A page contains either none
    of a class or all of it along with its ancestors, so a role gets the same placement in every layout of its host.

    A slot is a non-repeating container. It includes all of its descendants except those in nested slots.
    Comments and teasers are records: repeating containers with multiple fields, such as author and body.
    """
    elements = sorted(elements, key=lambda element: (element.depth, element.token))
    classes, class_by_role, slot_by_role = {}, {}, {}
    for token in elements:
        parent_class = class_by_role.get(token.parent)
        if parent_class and parent_class.vector == token.vector:
            token_class = parent_class
        else:
            repeats = bool(parent_class) and (
                parent_class.repeats
                or token.occurrences >= _REPEAT_THRESHOLD * token.pages
            )
            token_class = classes.setdefault(
                (token.parent, token.vector),
                _EquivalenceClass(token.vector, parent_class, repeats),
            )
        token_class.n_fields += token.prose > 0 and token.kind != TokenKind.HEADING
        class_by_role[token.token] = token_class
    for token in elements:
        token_class, is_container = (
            class_by_role[token.token],
            token.kind == TokenKind.CONTAINER,
        )
        token_class.is_record |= token_class.repeats and (
            token_class.outer.is_record or is_container and token_class.n_fields > 1
        )
        slot_by_role[token.token] = (
            token.token
            if is_container and not token_class.repeats
            else slot_by_role[token.parent]
        )
    return [
        Placement(
            role,
            slot_by_role[role],
            token_class.is_record,
            token_class.vector,
            (token_class.outer or token_class).vector,
        )
        for role, token_class in class_by_role.items()
    ]


def main_text(page: Page, template: Template) -> str:
    """Return the headline and the text blocks of the page's main slot, excluding static template text.

    Menus in that slot are also excluded, as are nested slots dominated by records or by text repeated across pages.
    """
    slots = template.slots
    if any(element.role not in slots for element in page.elements):
        slots = _infer_single_page_slots(page) | slots
    blocks = [
        block
        for block in page.blocks
        if not block.element.is_furniture or block.element is page.headline
    ]
    if not blocks:
        return ""

    main_element = _select_main_slot(page, blocks, slots)
    main_ancestors = set(main_element.ancestry())

    def should_exclude(element: Element) -> bool:
        slot = slots[element.role]
        can_be_menu = element.tag in CONTAINERS or element.tag in ("ul", "ol")
        if can_be_menu and element.link_chars > _MAX_LINK_DENSITY * element.chars:
            return True
        return bool(slot) and (
            slot.record_share > 0.5
            or 2 * slot.novelty < slots[main_element.role].novelty
        )

    content_elements = {
        next(
            (
                element
                for element in main_element.ancestry()
                if element.tag == "article"
            ),
            main_element,
        )
    }
    for element in page.elements:
        if element.parent in content_elements and (
            element in main_ancestors or not should_exclude(element)
        ):
            content_elements.add(element)
    body_blocks = [
        block
        for block in blocks
        if block.element in content_elements and block.element is not page.headline
    ]
    # If every block is static, the pages are duplicates of one article, so keep the whole body.
    content_blocks = {
        block for block in body_blocks if block.token not in template.fixed_texts
    } or set(body_blocks)
    return "\n".join(
        block.text
        for block in blocks
        if block in content_blocks or block.element is page.headline
    )


def slot_weight(slot: Slot, has_headline: bool, in_article: bool) -> float:
    """Score a slot as a candidate for the page's main slot."""
    boost = (_HEADLINE_WEIGHT if has_headline else 1) * (
        _ARTICLE_WEIGHT if in_article else 1
    )
    return slot.prose * (1 - (1 - _RECORD_WEIGHT) * slot.record_share) * boost


def _infer_single_page_slots(page: Page) -> dict[int, Slot | None]:
    """Estimate the slots from a single page."""
    elements = {
        token.token: token
        for token in tokenize_page(page)
        if token.kind != TokenKind.TEXT
    }
    distinct_chars = Counter()
    total_chars = Counter()
    record_chars = Counter()
    for placement in nest_classes(elements.values()):
        token = elements[placement.role]
        distinct_chars[placement.slot] += token.prose
        total_chars[placement.slot] += token.shown_prose
        record_chars[placement.slot] += token.prose * placement.is_record
    slots = {
        role: (
            Slot(n, n / total_chars[role], record_chars[role] / n)
            if n
            else Slot(0, 1, 0)
        )
        for role, n in distinct_chars.items()
    }
    return dict.fromkeys(elements) | slots


def _select_main_slot(
    page: Page, blocks: list[Block], slots: dict[int, Slot | None]
) -> Element:
    """Return the non-empty slot with the highest weighted prose length. Ties go to the first."""
    slot_by_element = {}
    for element in page.elements:
        slot_by_element[element] = (
            element if slots[element.role] else slot_by_element[element.parent]
        )
    after_headline = (
        next_block.element
        for block, next_block in pairwise(blocks)
        if block.element is page.headline
    )
    headline_slots = {
        slot_by_element.get(page.headline),
        slot_by_element.get(next(after_headline, None)),
    }

    def score_slot(element: Element) -> float:
        return slot_weight(
            slots[element.role], element in headline_slots, element.in_article
        )

    return max(
        dict.fromkeys(slot_by_element[block.element] for block in blocks),
        key=score_slot,
    )
