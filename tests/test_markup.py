"""Test the card scanner against handwritten cases and a reference parser built on ``html.parser``.

All pages defined here, including the malformed ones, are synthetic.
"""

import time
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tradeshelf.collection.markup import CardScanner
from tradeshelf.collection.site import CARD_SELECTORS, FIELD_SELECTORS

scan = CardScanner(CARD_SELECTORS, FIELD_SELECTORS).scan


class Element:
    def __init__(self, tag, attributes):
        self.tag = tag
        self.attributes = attributes
        self.content = []

    def text(self):
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.content
        )

    def descendants(self):
        for child in self.content:
            if isinstance(child, Element):
                yield child
                yield from child.descendants()

    def select(self, *selectors):
        return [
            e
            for e in self.descendants()
            if any(s.matches(e.tag, e.attributes) for s in selectors)
        ]


class TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.path = [Element("", {})]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attributes):
        element = Element(
            tag, {name: value or "" for name, value in reversed(attributes)}
        )
        self.path[-1].content.append(element)
        if tag not in ("br", "img", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            self.path[-1].content.append(data)


def scan_with_reference_parser(html):
    root = TreeBuilder(html).path[0]

    def extract_fields(card):
        matches = {
            name: card.select(*selectors) for name, selectors in FIELD_SELECTORS.items()
        }
        anchors = [e for e in matches["title"][:1] if e.tag == "a"]
        anchors += [
            e for e in card.descendants() if e.tag == "a" and "href" in e.attributes
        ]
        fields = {
            name: elements[0].text() if elements else ""
            for name, elements in matches.items()
        }
        return fields | {
            "link": anchors[0].attributes.get("href", "") if anchors else ""
        }

    for selector_no, selector in enumerate(CARD_SELECTORS, 1):
        if cards := root.select(selector):
            return selector_no, [extract_fields(card) for card in cards]
    return 0, []


@pytest.mark.parametrize(
    ("inside", "field", "expected"),
    [
        ('<h2>First</h2><a class="prd-name">Second</a>', "title", "First"),
        (
            "<H3>A<br>B<!-- c --><script>d</script><style>e</style> &lt;b&gt;</H3>",
            "title",
            "AB <b>",
        ),
        ("<h2>1 < 2 &am<b></b>p;</h2>", "title", "1 < 2 &amp;"),
        ('<h2>Open<span class="pri', "title", "Open"),
        ("<h2>Open<!-- never closed </h2>", "title", "Open"),
        ("<h2><b>Unclosed</h2> bold", "title", "Unclosed"),
        ("<h2>Stray</i> end</h2>", "title", "Stray end"),
        ('<div class="Price">1</div><div class="a\tprice">2</div>', "price_raw", "2"),
        ('<img class="price"><span class="price">3</span>', "price_raw", ""),
        ('<div class="suppliers">x</div>', "supplier", ""),
        (
            '<span class="block">In stock</span><div class="loc">Pune</div>',
            "location",
            "In stock",
        ),
        (
            '<a href="/other"></a><a title="a > b" href=/p/?q=1&amp;r=2>T</a>',
            "link",
            "/p/?q=1&r=2",
        ),
        (
            '<a title href="?a&region=2&copy=&#51;&notes;">T</a>',
            "link",
            "?a&region=2&copy=3&notes;",
        ),
        ('<a class="prd-name">T</a><a href="/other"></a>', "link", ""),
        ("<a></a><h2>T</h2><a HREF='/first' href='/second'></a>", "link", "/first"),
    ],
)
def test_extracts_card_field(inside, field, expected):
    selector_no, [card] = scan(f'<div class="prd-card">{inside}')
    assert (selector_no, card[field]) == (1, expected)


def test_first_matching_selector_finds_all_cards_including_nested():
    nested_html = '<div class="listing-x"></div><div class="prods"><div class="prod"><h2>A</h2></div></div><h2>B</h2>'
    selector_no, cards = scan(nested_html)
    assert (selector_no, [card["title"] for card in cards]) == (4, ["A", "A"])
    assert scan(
        '<script>"<div class=prd-card>"</script><!-- <li class="listing"> -->'
    ) == (0, [])


def test_sample_pages_match_reference_parser(sample_data):
    pages = (
        pq.read_table(sample_data / "sf0.01" / "fetched_pages.parquet")["html"]
        .drop_null()
        .to_pylist()
    )
    assert any(scan(html)[1] for html in pages)
    for html in pages:
        assert scan(html) == scan_with_reference_parser(html)


HTML_FRAGMENTS = [
    *(
        '<div class="prd-card x">',
        "<DIV class='prod'>",
        '<li class="listing">',
        "<h2>",
        "<span class=unit-price>",
    ),
    *(
        '<a title=">" href="/1">',
        '<a href="">',
        "<a>",
        '<p class="loc supplier">',
        "<br>",
        '<h3 class="price"/>',
    ),
    *(
        "</div>",
        "</li>",
        "</h2>",
        "</span>",
        "</A>",
        "</p>",
        "<!-- <h2> -->",
        "<script>a<b</script>",
    ),
    *("text", " ", "&amp;", "&#8377;", "é"),
]


@settings(max_examples=500, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40))
def test_random_markup_matches_reference_parser(fragments):
    assert scan("".join(fragments)) == scan_with_reference_parser("".join(fragments))


@settings(max_examples=500, deadline=None, derandomize=True)
@given(st.text(alphabet="<>/!-=\"' \n?&#;x9adiv", max_size=60))
def test_scan_does_not_fail_on_fuzzed_input(fuzzed_text):
    assert scan(f'<div class="prd-card"><h2>{fuzzed_text}')[0] == 1


@pytest.mark.parametrize(
    "piece", ["<a ", '<a b="', "<!--", "<script>", "<b>", "</i>", "9", "<"]
)
def test_pathological_pages_scan_in_linear_time(piece):
    start = time.process_time()
    assert len(scan('<div class="prd-card"><h2>&#' + piece * 100_000)[1]) == 1
    assert time.process_time() - start < 10
