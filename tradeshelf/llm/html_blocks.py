"""Split an HTML page into visible text blocks and classify each by its markup. Used by the page extractor."""

import re
from collections import Counter
from enum import IntEnum
from html import unescape


class Zone(IntEnum):
    """The page region of a block, inferred from the markup.

    ``FURNITURE`` is boilerplate. Content zones are ordered by increasing confidence that they hold the article.
    """

    HIDDEN = -1
    FURNITURE = 0
    UNMARKED = 1
    MAIN = 2
    ARTICLE = 3


# Tag names, grouped by how they affect text extraction.
_INVISIBLE_TAGS = (
    "script style title textarea noscript template iframe svg select".split()
)
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog button".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
_OPTIONAL_END_TAGS = frozenset("li dt dd td th tr option".split())

# Keywords in a class, id or role that indicate boilerplate or main content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb"
    " breadcrumbs masthead header footer contentinfo sidebar aside complementary widget related share social cookie"
    " cookies consent notice popup modal newsletter subscribe signup login search comment comments reply replies"
    " pagination".split()
)
_CONTENT_WORDS = frozenset("main content article post entry story".split())
# Labels such as "has-sidebar", or "tag-social" on an article, are ignored: they do not describe the element's role.
_MODIFIER_WORDS = frozenset("has with without no".split())
_TOPIC_WORDS = frozenset("tag category topic".split())

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({'|'.join(_INVISIBLE_TAGS)})(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# A numeric reference this long is not a valid code point, and a very long one exceeds Python's int conversion limit.
_OVERSIZED_CHAR_REF_RE = re.compile(r"&#[0-9]{100,};?")
_WORD_RE = re.compile("[a-z]+|[A-Z][a-z]+|[A-Z]+")
_DISPLAY_NONE_RE = re.compile(r"display\s*:\s*none", re.IGNORECASE)


def extract_visible_blocks(html: str) -> list[tuple[Zone, str]]:
    """Return the non-empty text blocks in page order, with character references decoded and whitespace collapsed.

    An element is closed by its own end tag, its parent's end tag or the end of the page. A paragraph is also closed by
    the next block-level element.
    """
    blocks, text_buffer, block_zone = [], [], Zone.UNMARKED
    stack = [("", Zone.UNMARKED)]
    open_counts = Counter()

    def flush_block() -> None:
        if text := " ".join("".join(text_buffer).split()):
            blocks.append((block_zone, text))
        text_buffer.clear()

    def close_element(tag: str) -> None:
        remaining = open_counts[tag] - 1
        while open_counts[tag] > remaining >= 0:
            open_counts[stack.pop()[0]] -= 1

    parts = [
        None,
        None,
        None,
        None,
        *_MARKUP_RE.split(_OVERSIZED_CHAR_REF_RE.sub("\ufffd", html)),
    ]
    for closing, tag, attributes, text in zip(
        parts[1::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if tag:
            tag = tag.lower()
            is_block = tag not in _INLINE_TAGS and tag != "br"
            if is_block and text_buffer:
                flush_block()
            if tag == "br":
                text_buffer.append(" ")
            elif closing:
                close_element(tag)
            elif (
                tag not in _VOID_TAGS
                and not attributes.endswith(("'/", '"/', " /"))
                and attributes != "/"
            ):
                if is_block:
                    close_element("p")
                if tag in _OPTIONAL_END_TAGS and stack[-1][0] == tag:
                    close_element(tag)
                stack.append((tag, _classify_zone(tag, attributes, stack[-1][1])))
                open_counts[tag] += 1
        if text:
            zone = stack[-1][1]
            if not text_buffer or zone > block_zone:
                flush_block()
                block_zone = zone
            # Exclude inline boilerplate, such as an advert in a span, from the enclosing block.
            if zone == block_zone:
                text_buffer.append(unescape(text))
    flush_block()
    return blocks


def _classify_zone(tag: str, attributes: str, parent: Zone) -> Zone:
    # A form or layout wrapper may span the whole page, so <main> counts as content even inside boilerplate.
    if (
        parent is Zone.HIDDEN
        or parent is Zone.FURNITURE
        and tag != "main"
        or tag in ("html", "body")
    ):
        return parent
    attrs = (
        {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_RE.findall(attributes)
        }
        if attributes
        else {}
    )
    labels = (
        " ".join(
            attrs.get(key, "") for key in ("class", "id", "role", "itemprop")
        ).split()
        if attrs
        else ()
    )
    tokenised_labels = (
        [word.lower() for word in _WORD_RE.findall(label)] for label in labels
    )
    ignored_words = (
        _MODIFIER_WORDS | _TOPIC_WORDS if tag == "article" else _MODIFIER_WORDS
    )
    words = {
        word
        for label in tokenised_labels
        if ignored_words.isdisjoint(label)
        for word in label
    }
    boilerplate_hints = (words & _BOILERPLATE_WORDS) | ({tag} & _BOILERPLATE_TAGS)
    if parent is Zone.ARTICLE:
        # A header inside an article holds its title, so it is not boilerplate.
        boilerplate_hints.discard("header")
    if "hidden" in attrs or _DISPLAY_NONE_RE.search(attrs.get("style", "")):
        return Zone.HIDDEN
    if boilerplate_hints and tag != "main":
        return Zone.FURNITURE
    if tag == "article":
        return Zone.ARTICLE
    return (
        max(parent, Zone.MAIN)
        if tag == "main" or tag not in _INLINE_TAGS and words & _CONTENT_WORDS
        else parent
    )
