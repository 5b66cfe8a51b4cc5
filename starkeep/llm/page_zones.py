"""Classify the regions of a page as article content or boilerplate based on its markup.

Tag names and ARIA roles are the strongest signals. Class names and ids are also used for layout,
state and anchors, so the page structure overrides them when the two conflict.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

from starkeep.llm.html_blocks import HEADING_TAGS, Block, Element, Page

# Page zones, expressed as the log odds that a block in the zone is content.
ARTICLE = 4.0
MAIN = 2.0
UNMARKED = 0.0
BESIDE_CONTENT = -3.0
BOILERPLATE = -12.0

# Tag names, ARIA roles and class name keywords that identify page regions.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb "
    "breadcrumbs comment comments consent cookie cookies copyright disclaimer discussion disqus "
    "foot footer gdpr header legal login masthead menu modal nav navigation newsletter notice "
    "pager pagination popup promo rail recommended related replies reply respond share sharing "
    "side sidebar signup social sponsor sponsored subscribe teaser teasers toolbar topbar widget "
    "anzeige fusszeile kommentar kommentare kopfzeile seitenleiste werbung "
    "commentaire commentaires entete partage publicite "
    "anuncio cabecera comentario comentarios compartir publicidad".split()
)
# Themes and page builders also use these on the containers that wrap an article.
_LAYOUT_WORDS = frozenset("aside rail side sidebar widget".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
_BODY_WORDS = frozenset("body content text".split())
_TITLE_WORDS = frozenset("headline title".split())
# A class with one of these words describes a state or topic, as in "has-sidebar".
_MODIFIER_WORDS = frozenset("category enabled has no open tag with without".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# A word with an optional common prefix and suffix, as in "sitefooter" and "adbox".
_COMPOUND_WORD = re.compile(
    r"(?:bottom|global|left|main|page|right|site|sub|top|user)?(.+?)"
    r"(?:area|banner|bar|block|box|container|form|links|list|notice|section|slot|wrap|wrapper)?"
)
# Headings that start a comments or related articles section, in four languages.
_TRAILING_SECTION_HEADING = re.compile(
    r"(?:\d+ )?(?:(?:reader'?s?'? |user )?comments?|replies|responses|leave a (?:comment|reply)|"
    r"related (?:articles|posts|stories)|most (?:popular|read)|you (?:may|might) also like|"
    r"kommentare|commentaires|comentarios)\W*\d*\W*",
    re.I,
)
# Labels above an advert, in the same languages.
_ADVERT_LABEL = re.compile(
    r"\W{0,3}(?:advertisement|sponsored(?: content)?|anzeige|werbung|publicité|publicidad)\W{0,3}",
    re.I,
)
# A form with less plain text than this is never a content wrapper, even if it spans the page.
_MAX_FORM_LENGTH = 150


def score_block_zones(page: Page) -> list[float]:
    """Return each block's zone score, based on its enclosing markup."""
    element_zones = _PageOutline(page).zones()
    zones, trailing_section = [], None
    for block in page.blocks:
        box = block.element.box
        if trailing_section and not _is_descendant(box, trailing_section):
            trailing_section = None
        if box.tag in HEADING_TAGS - {"h1"} and _TRAILING_SECTION_HEADING.fullmatch(
            block.text[:80]
        ):
            trailing_section = trailing_section or box.parent
        is_ad_label = box.tag in ("div", "p") and _ADVERT_LABEL.fullmatch(block.text)
        zones.append(
            BOILERPLATE
            if trailing_section or is_ad_label
            else element_zones[block.element]
        )
    zone_lengths: Counter[float] = Counter()
    for block, zone in zip(page.blocks, zones):
        zone_lengths[zone] += block.plain_length * (
            20 if block.element.box.tag == "h1" else 1
        )
    # If the markup explicitly identifies the content, other blocks are probably not content. A few
    # teasers marked as articles don't outweigh a long unmarked text.
    for content_zone, weaker_zones in (
        (ARTICLE, (MAIN, UNMARKED)),
        (MAIN, (UNMARKED,)),
    ):
        if 3 * zone_lengths[content_zone] > sum(
            zone_lengths[zone] for zone in weaker_zones
        ):
            return [BESIDE_CONTENT if zone in weaker_zones else zone for zone in zones]
    return zones


def is_headline(block: Block) -> bool:
    """Return whether a block is an h1, or another heading with a class or id like "post-title"."""
    box = block.element.box
    return (
        box.tag == "h1"
        or box.tag in HEADING_TAGS
        and _is_article_part(box, _TITLE_WORDS)
    )


def is_article_body(element: Element) -> bool:
    """Return whether an element has a class or id like "entry-content"."""
    return _is_article_part(element, _BODY_WORDS)


class _PageOutline:
    """Page-level structure and text statistics used to classify each element."""

    def __init__(self, page: Page) -> None:
        self._elements = page.elements
        self._length: Counter[Element | None] = Counter()
        for block in page.blocks:
            self._length[block.element] += block.plain_length
        for element in reversed(page.elements):
            self._length[element.parent] += self._length[element]
        headings = [
            block for block in page.blocks if block.element.box.tag in HEADING_TAGS
        ]
        self._prose = [
            block for block in page.blocks if block.element.box.tag not in HEADING_TAGS
        ]
        self._heading_words = {
            frozenset(re.findall("[a-z]+", b.text.lower())) for b in headings
        }
        self._headed = _holders(
            element for element in page.elements if element.tag == "h1"
        )
        with_prose = _holders(
            block.element for block in self._prose if block.link_share < 0.5
        )
        self._stories = set(filter(_is_article, self._headed & with_prose))
        main_ancestors = _holders(
            element for element in page.elements if element.tag == "main"
        )
        self._around_content = main_ancestors | _holders(self._stories)

        with_links = _holders(
            block.element for block in page.blocks if block.link_share > 0.5
        )
        forms = {form for form in with_links if form.tag == "form"}
        total_length = self._length[None]
        # Treat these as content wrappers regardless of their class names and ids.
        self._wrappers = main_ancestors.union(
            (
                container
                for container in self._headed
                if self._length[container] > total_length / 2
            ),
            (
                form
                for form in forms
                if self._length[form] > max(0.9 * total_length, _MAX_FORM_LENGTH)
            ),
        )

    def zones(self) -> dict[Element | None, float]:
        """Map each element to its zone."""
        element_zones = self._read(self._wrappers, set())
        wrappers = self._wrappers.union(self._frame_around_content(element_zones))
        if wrappers != self._wrappers:
            element_zones = self._read(wrappers, set())
        secondary_articles = self._lesser_articles(element_zones)
        return (
            self._read(wrappers, secondary_articles)
            if secondary_articles
            else element_zones
        )

    def _read(
        self, wrappers: set[Element], excluded: set[Element]
    ) -> dict[Element | None, float]:
        element_zones: dict[Element | None, float] = {None: UNMARKED}
        for element in self._elements:
            inherited_zone = (
                BOILERPLATE if element in excluded else element_zones[element.parent]
            )
            element_zones[element] = self._zone(
                element, inherited_zone, element in wrappers
            )
        return element_zones

    def _zone(self, element: Element, inherited_zone: float, is_wrapper: bool) -> float:
        tag, attributes = element.tag, element.attributes
        # Inside a code block, class names are only used for syntax highlighting.
        if (
            inherited_zone == BOILERPLATE
            or tag in ("html", "body")
            or element.box.tag == "pre"
        ):
            return inherited_zone
        words = self._name_words(element)
        role = attributes.get("role")
        if inherited_zone > UNMARKED or words & _ARTICLE_WORDS:
            # An article's own header contains its headline, so it is not boilerplate.
            tag = "div" if tag == "header" else tag
            words = words - {"header"}
        # Skip unclosed ancestors of the content: a menu with no end tag wraps the rest of the page.
        if element.is_closed or element not in self._around_content:
            if tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES:
                return BOILERPLATE
            label = attributes.get("aria-label", "")[:80]
            has_boilerplate_label = label and (
                _TRAILING_SECTION_HEADING.fullmatch(label)
                or _ADVERT_LABEL.fullmatch(label)
            )
            if not is_wrapper and (
                tag == "form" or has_boilerplate_label or words & _BOILERPLATE_WORDS
            ):
                return BOILERPLATE
        if _is_article(element):
            # Following the HTML standard, treat a nested article as a comment on the outer one.
            is_comment = (
                inherited_zone == ARTICLE and tag == "article" and not is_wrapper
            )
            return BOILERPLATE if is_comment else ARTICLE
        return max(inherited_zone, MAIN) if "main" in (tag, role) else inherited_zone

    def _name_words(self, element: Element) -> set[str]:
        """Return the words in an element's classes and id, ignoring heading anchor ids."""
        words = set().union(*_tokenize_attributes(element, "class"))
        for id_words in _tokenize_attributes(element, "id"):
            may_be_anchor = element.tag == "section" or element.tag in HEADING_TAGS
            if not (
                may_be_anchor
                and id_words in self._heading_words
                and id_words - _BOILERPLATE_WORDS
            ):
                words |= id_words
        return words | set(map(_strip_affixes, words)) & _BOILERPLATE_WORDS

    def _frame_around_content(
        self, element_zones: dict[Element | None, float]
    ) -> set[Element]:
        """Return the content's wrappers if layout keywords alone marked it as boilerplate."""
        if ARTICLE in element_zones.values():
            return set()
        candidate_lengths: dict[Element, float] = {}
        for element in self._elements:
            is_reachable = (
                element.parent in candidate_lengths
                or element_zones[element.parent] != BOILERPLATE
            )
            if is_reachable and element_zones[element] == BOILERPLATE:
                is_layout = (
                    self._name_words(element) & _BOILERPLATE_WORDS <= _LAYOUT_WORDS
                )
                if (
                    is_layout
                    and self._zone(element, UNMARKED, is_wrapper=True) != BOILERPLATE
                ):
                    candidate_lengths[element] = self._length[element]
        content = max(
            filter(_is_named_content, candidate_lengths),
            key=candidate_lengths.get,
            default=None,
        )
        retained_length = sum(
            b.plain_length
            for b in self._prose
            if element_zones[b.element] != BOILERPLATE
        )
        if not content or candidate_lengths[content] <= 4 * retained_length:
            return set()
        return _holders(
            [
                content,
                *(element for element in candidate_lengths if element.tag == "h1"),
            ]
        )

    def _lesser_articles(
        self, element_zones: dict[Element | None, float]
    ) -> set[Element]:
        """Return articles without an h1 (teasers and comments) if the page has a main article."""
        if not any(element_zones[article] == ARTICLE for article in self._stories):
            return set()
        return {
            element for element in self._elements if element.tag == "article"
        } - self._headed


def _holders(elements: Iterable[Element | None]) -> set[Element]:
    """Return the given elements and all their ancestors."""
    visited: set[Element] = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _is_descendant(element: Element, ancestor: Element, max_depth: int = 32) -> bool:
    """Return whether `element` is within `ancestor`, assuming so beyond `max_depth` levels down."""
    depth_diff = element.depth - ancestor.depth
    for _ in range(min(depth_diff, max_depth)):
        element = element.parent
    return element is ancestor or depth_diff > max_depth


def _is_article(element: Element) -> bool:
    markers = (
        element.tag,
        element.attributes.get("role"),
        element.attributes.get("itemprop"),
    )
    return "article" in markers or "articleBody" in markers


def _is_named_content(element: Element) -> bool:
    has_content_name = {"content"} in _tokenize_attributes(element, "class", "id")
    return has_content_name or _is_article(element) or is_article_body(element)


def _is_article_part(element: Element, part_words: frozenset[str]) -> bool:
    return any(
        words & _ARTICLE_WORDS
        and words & part_words
        and words & _BOILERPLATE_WORDS <= {"widget"}
        for words in _tokenize_attributes(element, "class", "id")
    )


def _tokenize_attributes(
    element: Element, *attributes: str
) -> Iterator[frozenset[str]]:
    """Yield the word set of each name in the given attributes, skipping state and topic names."""
    for attribute in attributes:
        for words in map(_tokenize_name, element.attributes.get(attribute, "").split()):
            if not words & _MODIFIER_WORDS:
                yield words


@lru_cache(maxsize=4096)
def _tokenize_name(name: str) -> frozenset[str]:
    return frozenset(word.lower() for word in _NAME_WORD.findall(name))


@lru_cache(maxsize=4096)
def _strip_affixes(word: str) -> str:
    return _COMPOUND_WORD.fullmatch(word)[1]
