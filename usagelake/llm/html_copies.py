"""Distinguish near-duplicates of an article from different articles that share a template.

Both cases have high text overlap, but only near-duplicates share most of the prose in the main content slot.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import accumulate
from typing import NamedTuple

from usagelake.llm.html_pages import Page
from usagelake.llm.html_templates import Slot, slot_weight


class TextContext(NamedTuple):
    """The structural context of a text block. ``article`` is the role of the nearest enclosing ``<article>``, or 0."""

    is_headline: bool
    is_headed: bool
    in_article: bool
    article: int


class Passage(NamedTuple):
    """A text block with its page count on the host (``pages``), its ``slot`` and that slot's statistics (``usually``).

    ``slot`` and ``usually`` are ``None`` if the element is unique to this page.
    """

    pages: int
    prose: int
    cue: TextContext
    slot: int | None
    usually: Slot | None


def get_text_contexts(page: Page) -> dict[int, TextContext]:
    """Return the context of every text block that could be part of the article, keyed by token."""
    article_roles = {None: 0}
    for element in page.elements:
        article_roles[element] = (
            element.role if element.tag == "article" else article_roles[element.parent]
        )
    contexts, follows_headline = {}, False
    for block in page.blocks:
        element = block.element
        is_headline = block.element is page.headline
        if is_headline or not element.is_furniture:
            ctx = TextContext(
                is_headline,
                is_headline or follows_headline,
                element.in_article,
                article_roles[element],
            )
            contexts.setdefault(block.token, ctx)
            follows_headline = is_headline
    return contexts


def count_copies(passages: list[Passage]) -> int:
    """Return the number of pages that share most of this article's prose (the prose-weighted median page count).

    The longest passage is ignored if the headline is rarer, so a long notice does not mark short articles as copies.
    """
    body = sorted(_select_article_passages(passages), key=lambda p: p.pages)
    longest = max(body, key=lambda p: p.prose)
    if any(p.cue.is_headline and p.pages < longest.pages for p in body):
        body.remove(longest)
    cumulative_prose = list(accumulate(p.prose for p in body))
    return next(
        p.pages
        for p, running_total in zip(body, cumulative_prose)
        if 2 * running_total >= cumulative_prose[-1]
    )


def _select_article_passages(passages: list[Passage]) -> list[Passage]:
    """Select the main slot's passages, plus non-record passages in the headline slot and the enclosing ``<article>``.

    Among near-duplicates, the slot with the most unique prose may be just a dateline, so it is not sufficient alone.
    """
    passages_by_slot = defaultdict(list)
    for passage in passages:
        passages_by_slot[passage.slot].append(passage)

    def score_slot(slot: int | None) -> float:
        slot_passages = passages_by_slot[slot]
        slot_stats = slot_passages[0].usually or Slot(
            sum(p.prose for p in slot_passages), 1, 0
        )
        contexts = [p.cue for p in slot_passages]
        return slot_weight(
            slot_stats,
            any(ctx.is_headed for ctx in contexts),
            all(ctx.in_article for ctx in contexts),
        )

    main_slot = max(passages_by_slot, key=score_slot)
    slots = {main_slot} | {p.slot for p in passages if p.cue.is_headline}
    articles = {p.cue.article for p in passages if p.slot in slots} - {0}

    def is_article_passage(passage: Passage) -> bool:
        is_record = bool(passage.usually) and passage.usually.record_share > 0.5
        return (
            passage.slot == main_slot
            or not is_record
            and (passage.slot in slots or passage.cue.article in articles)
        )

    return list(filter(is_article_passage, passages))
