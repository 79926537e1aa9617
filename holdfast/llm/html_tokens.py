"""Tokenize HTML pages into tags and text runs, with the features used for content scoring."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

# Token zones, derived from the page's markup. INSET is boilerplate nested inside the content. Tokens that are
# neither content nor boilerplate are BESIDE if the page marks its content, and PLAIN if it does not.
ARTICLE = "article"
MAIN = "main"
INSET = "inset"
FURNITURE = "furniture"
BESIDE = "beside"
PLAIN = "plain"

# HTML tag categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp script small "
    "span strike strong style sub sup time tt u var wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
_SIBLING_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())

# Keywords in class, id and role attributes that indicate boilerplate or content.
_BOILERPLATE_HINTS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply respond "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_CONTENT_HINTS = frozenset("article content entry main post story".split())
_STATE_CLASS = re.compile(r"(?<![\w-])(?:has|with|no|tag|category)-\S*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Token(NamedTuple):
    """A tag (``text`` is None) or a text run. Tokens in the same block share a ``block`` index."""

    text: str | None
    words: int
    block: int
    zone: str
    features: tuple[str, ...]


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    parent: _Element | None
    role: str | None = None
    holder: str = "body"
    in_link: bool = False
    in_content: bool = False
    is_unseen: bool = False
    is_furniture: bool = False
    landmark: _Element | None = None


def tokenize(html: str | None) -> list[Token]:
    """Tokenize a page, tolerating malformed HTML. Comments and script, style and hidden content are skipped."""
    parser = _PageParser()
    parser.feed(html or "")
    parser.close()
    zones = _assign_zones(parser)
    tokens = []
    for block, events in groupby(parser.events, key=lambda event: event[0]):
        block_events = [
            (element, tag, text, len(text.split()) if text else 0)
            for _, element, tag, text in events
        ]
        total_words = sum(words for *_, words in block_events)
        if total_words:
            link_words = sum(
                words for element, *_, words in block_events if element.in_link
            )
            block_features = (
                f"length={min(total_words.bit_length(), 6)}",
                f"links={2 * link_words // total_words}",
            )
        for element, tag, text, words in block_events:
            zone = zones[element]
            if tag:
                features = (f"tag_zone={zone}", f"tag={tag}")
            else:
                features = (
                    (f"word_zone={zone}", f"holder={element.holder}", *block_features)
                    if words
                    else ()
                )
            tokens.append(Token(text, words, block, zone, features))
    return tokens


class _PageParser(HTMLParser):
    """Parses a page into a list of (block index, enclosing element, tag, text) events."""

    def __init__(self) -> None:
        super().__init__()
        self.events: list[tuple[int, _Element, str | None, str | None]] = []
        self.elements = [_Element("", None)]
        self._current = self.elements[0]
        self._block = 0
        self._open = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag not in _INLINE_TAGS
        container_tag = self._current.holder
        if (container_tag == "p" and is_block and tag not in _VOID_TAGS) or (
            container_tag == tag and tag in _SIBLING_CLOSED_TAGS
        ):
            self.handle_endtag(container_tag)
        self._note(tag)
        if tag in _VOID_TAGS:
            return
        parent, attributes = self._current, dict(attrs)
        role = _classify_element(tag, attributes, parent.in_content)
        self._current = _Element(
            tag,
            parent,
            role,
            holder=tag if is_block else parent.holder,
            in_link=parent.in_link or tag == "a",
            in_content=parent.in_content or role in (ARTICLE, MAIN),
            is_unseen=parent.is_unseen
            or tag in _INVISIBLE_TAGS
            or _is_hidden(attributes),
        )
        self.elements.append(self._current)
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open[tag]:
            closed, self._current = self._current, self._current.parent
            self._open[closed.name] -= 1
            if closed.name == tag:
                break
        self._note(tag)

    def handle_data(self, data: str) -> None:
        if not self._current.is_unseen:
            self.events.append((self._block, self._current, None, data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. Some Python versions would otherwise raise an error."""
        return self.parse_bogus_comment(i, report)

    def _note(self, tag: str) -> None:
        if not self._current.is_unseen:
            self._block += tag not in _INLINE_TAGS
            self.events.append((self._block, self._current, tag, None))


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or "display:none" in (
        attributes.get("style") or ""
    ).replace(" ", "")


def _classify_element(
    tag: str, attributes: dict[str, str | None], in_content: bool
) -> str | None:
    """Infer an element's role from its tag and attributes.

    A header inside the content contains the title, so it is not treated as boilerplate.
    """
    hints = set()
    if attributes and tag not in ("html", "body", "main"):
        names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
        hints = set(map(str.lower, _NAME_PART.findall(_STATE_CLASS.sub("", names))))
    if not hints.isdisjoint(_BOILERPLATE_HINTS):
        return FURNITURE
    if tag == "header" or "header" in hints:
        return None if in_content else FURNITURE
    if tag in _BOILERPLATE_TAGS:
        return FURNITURE
    if tag == "article" or attributes.get("role") == "article":
        return ARTICLE
    return (
        MAIN
        if tag == "main"
        or (tag not in _INLINE_TAGS and not hints.isdisjoint(_CONTENT_HINTS))
        else None
    )


def _assign_zones(parser: _PageParser) -> dict[_Element, str]:
    """Map each element to its zone."""
    _clear_wrapper_roles(parser.elements)
    for element in parser.elements[1:]:
        parent = element.parent
        element.is_furniture = parent.is_furniture or element.role == FURNITURE
        can_start_landmark = parent.landmark is None or (
            parent.landmark.role,
            element.role,
        ) == (MAIN, ARTICLE)
        is_landmark = (
            element.role
            and can_start_landmark
            and not (element.is_furniture or element.is_unseen)
        )
        element.landmark = element if is_landmark else parent.landmark

    content_landmarks = _find_content_landmarks(parser)

    def get_zone(element: _Element) -> str:
        if element.landmark in content_landmarks:
            return INSET if element.is_furniture else element.landmark.role
        return (
            FURNITURE
            if element.is_furniture
            else BESIDE if content_landmarks else PLAIN
        )

    return {element: get_zone(element) for element in parser.elements}


def _find_content_landmarks(parser: _PageParser) -> set[_Element]:
    """Return the content landmarks: the best article, falling back to all main areas that contain text.

    An article without a headline is skipped as a teaser if another region has a headline and more text.
    """
    char_counts, with_headline = Counter(), set()
    for _, element, _, text in parser.events:
        if text and not element.is_furniture:
            char_counts[element.landmark] += len(text.strip())
            if element.holder == "h1":
                with_headline.add(element.landmark)
    landmarks = [element for element in parser.elements if element.landmark is element]
    if articles := [landmark for landmark in landmarks if landmark.role == ARTICLE]:
        best = max(
            articles,
            key=lambda article: (article in with_headline, char_counts[article]),
        )
        if best in with_headline or all(
            char_counts[other] <= char_counts[best] for other in with_headline
        ):
            return {best}
    return {
        landmark
        for landmark in landmarks
        if landmark.role == MAIN and char_counts[landmark]
    }


def _clear_wrapper_roles(elements: list[_Element]) -> None:
    """Remove the boilerplate role from articles with a headline and from content wrappers.

    A wrapper is any ancestor of such an article or of ``<main>``, for example a page-wide form.
    """
    with_headline, wrappers = set(), set()
    for element in reversed(elements[1:]):
        if element.name == "h1" or element in with_headline:
            with_headline.add(element.parent)
        if element.name == "article" and element in with_headline:
            element.role = ARTICLE
        elif element in wrappers and element.role == FURNITURE:
            element.role = None
        if (
            element in wrappers
            or element.name == "main"
            or (element.role == ARTICLE and element in with_headline)
        ):
            wrappers.add(element.parent)
