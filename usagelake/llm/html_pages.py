"""Lenient HTML parser that splits a page into layout elements and text blocks, the tokens for template inference."""

from __future__ import annotations

import marshal
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import lru_cache
from html import unescape
from itertools import chain
from operator import attrgetter

from xxhash import xxh64_intdigest

# Layout containers, article and section headings, and block-level elements that terminate a text block.
CONTAINERS = frozenset(
    "article aside center dialog div footer form header main nav section td".split()
)
HEADINGS = frozenset(("h1", "h2", "h3"))
_BLOCKS = CONTAINERS | frozenset(
    """address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup li menu ol p pre
    summary table th tr ul""".split()
)
# Void elements, and elements that are implicit in every page even when their tags are omitted.
_UNTRACKED = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Tags, and keywords in class, id or role attributes, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer header label menu nav object select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies foot footer header masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe widget""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|iframe)(?![^\s/>]).*?(?:</\1(?![^\s/>])[^>]*+>?|\Z)
        | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
        | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_TITLE = re.compile(r"<title>([^<]*+)", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RELEVANT_ATTRIBUTE = re.compile("class|role|id|style|hidden", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")

# Start tags repeat across a site's pages, so cache those with at most this many characters of attributes.
_MAX_CACHED_LENGTH = 500


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. Its ``role`` is a hash of the tags and names on its path from the root."""

    tag: str
    name: str
    parent: Element | None
    is_furniture: bool = False
    in_article: bool = False
    role: int = 0
    depth: int = 0
    chars: int = 0
    link_chars: int = 0

    def ancestry(self) -> Iterator[Element]:
        element = self
        while element:
            yield element
            element = element.parent


_fields_after_parent = attrgetter(*(field.name for field in fields(Element)[3:]))


@dataclass(slots=True, eq=False)
class Block:
    """A text block. Its ``token`` is a hash of the text and its element's role."""

    element: Element
    text: str
    link_chars: int
    token: int = 0


@dataclass(slots=True)
class _OpenTag:
    tag: str
    element: Element
    is_muted: bool
    in_link: bool


class Page:
    """A parsed HTML page.

    Holds ``elements`` (root first, parents before children), ``blocks`` in document order and an optional ``headline``.
    """

    def __init__(self, html: str):
        root = Element("div", "", None)
        self.elements, self.blocks = [root], []
        self._open = [_OpenTag("", root, False, False)]
        self._open_counts = defaultdict(int)
        self._pieces, self._link_chars = [], 0

        parts = _MARKUP.split(html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
        self._add_text(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if slash:
                self._close(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()
        self._add_up_text()
        headline = self._likeliest_headline(_TITLE.search(html))
        self._assign_roles(headline)
        for block in self.blocks:
            block.token = _hash(f">{block.text}", block.element.role)
        self.headline = (
            headline
            if headline and (headline.in_article or not headline.is_furniture)
            else None
        )

    def packed(self) -> bytes:
        """Serialize the parsed page for a later step of the same job. The format is flat at any nesting depth."""
        indices = {
            element: index for index, element in enumerate([None, *self.elements])
        }
        elements = [
            (
                element.tag,
                element.name,
                indices[element.parent],
                _fields_after_parent(element),
            )
            for element in self.elements
        ]
        blocks = [
            (indices[block.element], block.text, block.link_chars, block.token)
            for block in self.blocks
        ]
        return marshal.dumps((elements, blocks, indices[self.headline]))

    @classmethod
    def unpacked(cls, packed: bytes) -> Page:
        """Deserialize a page from ``packed`` bytes without reparsing the HTML."""
        elements, blocks, headline_index = marshal.loads(packed)
        page, elements_by_index = cls.__new__(cls), [None]
        for tag, name, parent_index, other_fields in elements:
            elements_by_index.append(
                Element(tag, name, elements_by_index[parent_index], *other_fields)
            )
        page.elements, page.headline = (
            elements_by_index[1:],
            elements_by_index[headline_index],
        )
        page.blocks = [
            Block(elements_by_index[index], text, link_chars, token)
            for index, text, link_chars, token in blocks
        ]
        return page

    def _add_text(self, text: str) -> None:
        enclosing_tag = self._open[-1]
        if not enclosing_tag.is_muted:
            self._pieces.append(text := _decode_entities(text))
            if enclosing_tag.in_link:
                self._link_chars += len(text)

    def _end_block(self) -> None:
        if text := _normalize_whitespace("".join(self._pieces)):
            self.blocks.append(
                Block(self._open[-1].element, text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCKS
        if self._pieces and (is_block or tag in ("br", "hr")):
            self._end_block()
        if not is_block and (
            tag in _UNTRACKED or tag != "a" and attributes.endswith("/")
        ):
            return
        if attributes and not _RELEVANT_ATTRIBUTE.search(attributes):
            attributes = ""
        parse_tag = (
            _parse_tag if len(attributes) > _MAX_CACHED_LENGTH else _parse_tag_cached
        )
        name, is_boilerplate, is_article, is_hidden = parse_tag(tag, attributes)
        while is_block and (
            (current_tag := self._open[-1].element.tag) == "p"
            or current_tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close(current_tag)

        enclosing_tag = self._open[-1]
        element = enclosing_tag.element
        skip_text = enclosing_tag.is_muted or is_hidden
        if is_block:
            element = Element(
                tag, name, element, is_boilerplate, element.in_article or is_article
            )
            self.elements.append(element)
        elif is_boilerplate and element.tag != "pre":
            skip_text = True
        self._open.append(
            _OpenTag(tag, element, skip_text, enclosing_tag.in_link or tag == "a")
        )
        self._open_counts[tag] += 1

    def _close(self, tag: str) -> None:
        while self._open_counts[tag]:
            innermost = self._open[-1].tag
            if self._pieces and innermost in _BLOCKS:
                self._end_block()
            self._open_counts[self._open.pop().tag] -= 1
            if innermost == tag:
                return

    def _add_up_text(self) -> None:
        for block in self.blocks:
            block.element.chars += len(block.text)
            block.element.link_chars += block.link_chars
        for element in self.elements[:0:-1]:
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars

    def _likeliest_headline(self, title_match: re.Match | None) -> Element | None:
        """Select an h1, or an h2/h3 repeated in the title, preferring one inside an article and outside boilerplate."""
        title = (
            _normalize_whitespace(_decode_entities(title_match[1]))
            if title_match
            else ""
        )
        heading_blocks = [
            block for block in self.blocks if block.element.tag in HEADINGS
        ]
        headings = (
            block.element
            for block in heading_blocks
            if block.element.tag == "h1" or block.text in title
        )
        return min(
            headings,
            key=lambda heading: (
                not heading.in_article,
                heading.parent.is_furniture,
                heading.tag,
            ),
            default=None,
        )

    def _assign_roles(self, headline: Element | None) -> None:
        root, *descendants = self.elements
        headline_ancestors = set(headline.ancestry()) if headline else ()
        for element in descendants:
            name, parent = element.name, element.parent
            if element in headline_ancestors:
                # Distinguish the article wrapper from unnamed siblings, and from a sidebar if it is named "has-sidebar".
                name = name or "^"
                if (
                    2 * element.chars > root.chars
                    and element.tag not in _BOILERPLATE_TAGS
                ):
                    element.is_furniture = False
            element.is_furniture |= parent.is_furniture
            element.role, element.depth = (
                _hash(f"{element.tag}.{name}", parent.role),
                parent.depth + 1,
            )


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _normalize_whitespace(text: str) -> str:
    text = text.strip()
    # Fast path: space is the only printable whitespace character, so most texts need no splitting.
    return text if text.isprintable() and "  " not in text else " ".join(text.split())


def _parse_tag(tag: str, attributes: str) -> tuple[str, bool, bool, bool]:
    """Parse a start tag into ``(name, is_boilerplate, is_article, is_hidden)``."""
    name, words, is_hidden = _parse_attributes(attributes)
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or tag == "form"
        or not _BOILERPLATE_WORDS.isdisjoint(words)
    )
    return (
        name,
        is_boilerplate,
        tag in ("article", "main") or not _ARTICLE_WORDS.isdisjoint(words),
        is_hidden,
    )


_parse_tag_cached = lru_cache(maxsize=8192)(_parse_tag)


def _parse_attributes(attributes: str) -> tuple[str, list[str], bool]:
    """Return an element's first class, role or id without digits, the words in all of them, and whether it is hidden."""
    values = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    names = f"{values.get('class', '')} {values.get('role', '')}".split()
    # Ignore long ids, which are slugs generated from heading text rather than layout names.
    if 0 < len(_NAME_WORD.findall(values.get("id", ""))) <= 2:
        names.append(values["id"])
    words = [[word.lower() for word in _NAME_WORD.findall(name)] for name in names]
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return "-".join(words[0]) if words else "", list(chain(*words)), is_hidden


def _hash(text: str, seed: int) -> int:
    return xxh64_intdigest(text.encode(), seed) >> 1
