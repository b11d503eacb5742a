"""Extract product cards from an HTML page. This is the only per-row Python code in the library.

Real-world HTML is not well-formed XML, so Spark's XPath functions cannot parse it. A single regular expression
tokenises the page and no DOM is built: each element is represented by the range of text segments it spans.
"""

import re
import sys
from bisect import bisect_right
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from html.entities import html5

from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TAG_BODY = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
# Captures the contents of each tag. Comments, scripts, styles, declarations and truncated tags capture nothing.
_MARKUP_RE = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|script(?=[\s/>]).*?(?:</script(?=[\s/>])[^>]*+>?|\Z)"
    r"|style(?=[\s/>]).*?(?:</style(?=[\s/>])[^>]*+>?|\Z)"
    rf"|(/?[a-z]{_TAG_BODY})>"
    r"|/?[a-z].*|[!?/][^>]*+>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_TAG_NAME_RE = re.compile(r"/?([^\s/]*)", re.ASCII)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?|/\Z""", re.ASCII
)
_ENTITY_RE = re.compile(r"&(#\w+;?|\w+;)", re.ASCII)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Approximate tag cache size limit and per-entry overhead. The limit is in bytes because a tag can embed an image.
_MEMORY_BYTES, _ENTRY_BYTES = 2**22, 300


@dataclass(frozen=True)
class Selector:
    """Matches elements that meet all given conditions, like the CSS selector ``tag.name[class*=part][attr]``."""

    tag: str = ""
    class_name: str = ""
    class_part: str = ""
    attribute: str = ""

    def matches(self, tag: str, attributes: dict[str, str]) -> bool:
        """Return whether an element with the given lower-case tag name and attributes matches."""
        classes = attributes.get("class", "")
        return (
            self.tag in ("", tag)
            and self.class_part in classes
            and (not self.class_name or self.class_name in classes.split())
            and (not self.attribute or self.attribute in attributes)
        )


class CardScanner:
    """Extracts product cards from HTML, caching tag classifications across pages.

    Card selectors are tried in order, and the first to match anywhere on a page is used for all its cards.
    A field's value is the text of the card's first descendant matching any of that field's selectors. The link
    comes from the first field's element if it is an anchor, otherwise from the card's first anchor with an ``href``.
    """

    def __init__(
        self,
        cards: tuple[Selector, ...],
        field_selectors: dict[str, tuple[Selector, ...]],
    ) -> None:
        self._field_names = list(field_selectors)
        self._roles = [
            *field_selectors.values(),
            (Selector("a", attribute="href"),),
            *((selector,) for selector in cards),
        ]
        self._known_tags: dict[str, tuple] = {}
        self._known_shapes: dict[tuple, list[int]] = {}
        self._known_bytes = 0

    def scan(self, html: str) -> tuple[int, list[dict[str, str]]]:
        """Return the 1-based index of the matching card selector (0 if none) and the cards in document order."""
        tokens = _MARKUP_RE.split(html)
        text_segments = tokens[::2]
        elements_by_role = self._elements(tokens[1::2])
        link_role = len(self._field_names)
        starts = [
            [element[0] for element in elements]
            for elements in elements_by_role[: link_role + 1]
        ]

        def find_first_descendant(role: int, start: int, end: int) -> list | None:
            index = bisect_right(starts[role], start)
            return (
                elements_by_role[role][index]
                if index < len(starts[role]) and starts[role][index] < end
                else None
            )

        def parse_card(start: int, end: int) -> dict[str, str]:
            *fields, anchor = (
                find_first_descendant(role, start, end) for role in range(link_role + 1)
            )
            card = {
                name: (
                    "".join(map(_decode_entities, text_segments[field[0] : field[1]]))
                    if field
                    else ""
                )
                for name, field in zip(self._field_names, fields)
            }
            link_element = (
                fields[0] if fields[0] and fields[0][2] is not None else anchor
            )
            return card | {"link": link_element[2] if link_element else ""}

        for selector_no, cards in enumerate(elements_by_role[link_role + 1 :], 1):
            if cards:
                return selector_no, [parse_card(start, end) for start, end, _ in cards]
        return 0, []

    def _elements(self, tags: list[str | None]) -> list[list[list]]:
        """Return each role's elements in document order, as ``[start segment, end segment, href]``.

        An end tag also closes any unclosed descendants. Elements still open extend to the end of the page.
        """
        elements_by_role: list[list[list]] = [[] for _ in self._roles]
        open_elements: list[tuple[str, list]] = []
        open_counts: dict[str, int] = defaultdict(int)
        for position, tag in enumerate(tags, 1):
            if tag is None:
                continue
            name, is_end_tag, is_empty, roles, href = self._known_tags.get(
                tag
            ) or self._classify(tag)
            if not is_end_tag:
                element = [position, position if is_empty else len(tags) + 1, href]
                for role in roles:
                    elements_by_role[role].append(element)
                if not is_empty:
                    open_elements.append((name, element))
                    open_counts[name] += 1
            elif open_counts[name]:
                closed_name = None
                while closed_name != name:
                    closed_name, element = open_elements.pop()
                    open_counts[closed_name] -= 1
                    element[1] = position
        return elements_by_role

    def _classify(self, tag: str) -> tuple:
        """Parse a tag into ``(name, is_end_tag, is_empty, roles, href)`` and cache the result."""
        if self._known_bytes > _MEMORY_BYTES:
            self._known_tags, self._known_shapes, self._known_bytes = {}, {}, 0
        self._known_bytes += _ENTRY_BYTES + 2 * len(tag)
        name_match = _TAG_NAME_RE.match(tag)
        name = name_match[1].lower()
        attribute_matches = _ATTRIBUTE_RE.findall(tag, name_match.end())
        attributes = {
            key.lower(): _decode_attribute("".join(value))
            for key, *value in reversed(attribute_matches)
        }
        cache_key = (name, attributes.get("class"), *attributes)
        if cache_key not in self._known_shapes:
            self._known_shapes[cache_key] = [
                role
                for role, selectors in enumerate(self._roles)
                if any(s.matches(name, attributes) for s in selectors)
            ]
        is_self_closing = "" in attributes
        href = attributes.get("href", "") if name == "a" else None
        tag_info = (
            name,
            tag[0] == "/",
            name in _VOID_TAGS or is_self_closing,
            self._known_shapes[cache_key],
            href,
        )
        self._known_tags[tag] = tag_info
        return tag_info


def _decode_attribute(text: str) -> str:
    """Decode only complete HTML entities, so that ``&reg`` in ``?a=1&region=2`` is preserved."""
    return _ENTITY_RE.sub(
        lambda match: (
            _decode_entities(match[0])
            if match[1] in html5 or "#" in match[1]
            else match[0]
        ),
        text,
    )


def _decode_entities(text: str) -> str:
    """Decode HTML entities, returning the text unchanged if one exceeds Python's integer digit limit."""
    try:
        return unescape(text)
    except ValueError:
        return text
