"""Test repetition-based template detection and lenient HTML parsing. All pages are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    normalize_rows,
    generate_text,
    normalize_table_rows,
    with_conflicting_columns,
)
from tradeshelf.llm.extraction import TemplateRule, _sort_suffixes, extract_main_text
from tradeshelf.llm.html_blocks import Zone, extract_visible_blocks


def run_extraction(spark, rows, **rule_options):
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return extract_main_text(
        with_conflicting_columns(pages_df, "host", "text", "groups"),
        TemplateRule(**rule_options),
    )


def make_unstructured_page(site, page_number, *paragraphs):
    """Build a page with no semantic markup and a footer that varies slightly between pages."""
    body = "".join(f"<div>{text}</div>" for text in paragraphs)
    return f"<div>Home</div><div>About {site}</div>{body}<div>{generate_text(site, 30)} Page {page_number}</div>"


@pytest.mark.parametrize("group_pages", [1000, 20, 1])
def test_removes_host_template_without_semantic_markup(spark, group_pages):
    articles = {
        n: [
            generate_text(n, 30),
            f"Short {n}",
            *[generate_text("quoted", 30)] * (n in (1, 2)),
        ]
        for n in range(120)
    }
    articles[5].append(generate_text("b", 30))
    rows = [
        (
            n,
            f"https://{'www.' * (n % 2)}{site}.example/{n}",
            make_unstructured_page(site, n, *paragraphs),
        )
        for n, paragraphs in articles.items()
        for site in ["a" if n < 115 else "b"]
    ]
    result_df = run_extraction(spark, rows, group_pages=group_pages)
    expected = [(n, "\n".join(paragraphs), 3) for n, paragraphs in articles.items()]
    assert normalize_table_rows(
        result_df, "page_id", "text", "n_template_blocks"
    ) == normalize_rows(expected)


@pytest.mark.parametrize("group_pages", [1000, 4])
def test_removes_template_per_host_section(spark, group_pages):
    articles = {
        n: [
            generate_text(n, 30),
            *[generate_text("quoted", 30)] * (n in (0, 5, 10, 15)),
        ]
        for n in range(60)
    }
    articles[1].append(generate_text("en", 30))
    rows = [
        (
            n,
            f"https://a.example/{section}/{n}?from=/x/",
            make_unstructured_page(section, n, *paragraphs),
        )
        for n, paragraphs in articles.items()
        for section in [("en", "de", "fr", "es", "it")[n % 5]]
    ]
    result_df = run_extraction(spark, rows, group_pages=group_pages)
    expected = [(n, "\n".join(paragraphs), 3) for n, paragraphs in articles.items()]
    assert normalize_table_rows(
        result_df, "page_id", "text", "n_template_blocks"
    ) == normalize_rows(expected)


def test_article_versions_and_duplicates_are_not_treated_as_section_templates(spark):
    paragraphs_by_path = {f"news/{n}": [generate_text(n, 30)] for n in range(40)}
    paragraphs_by_path |= {
        f"story/?visit={n}": [generate_text("story", 30), f"Visitor {n}"]
        for n in range(8)
    }
    paragraphs_by_path |= {
        f"mirror/{n}": [generate_text("mirrored", 30)] for n in range(8)
    }
    rows = [
        (n, f"http://a.example/{path}", "<p>".join(paragraphs_by_path[path]))
        for n, path in enumerate(paragraphs_by_path)
    ]
    expected = normalize_rows(enumerate(map("\n".join, paragraphs_by_path.values())))
    assert (
        normalize_table_rows(run_extraction(spark, rows), "page_id", "text") == expected
    )


def test_removes_article_blocks_only_when_on_nearly_all_pages(spark):
    quote = generate_text("quote", 20)
    boilerplate = generate_text("plea", 20)
    articles = {n: [generate_text(n, 20), *[quote] * (n % 2)] for n in range(12)}
    rows = [
        (
            n,
            "http://a.example/",
            f"<article><p>{'<p>'.join(articles[n])}<p>{boilerplate}</article>",
        )
        for n in articles
    ]
    expected = normalize_rows((n, "\n".join(articles[n])) for n in articles)
    assert (
        normalize_table_rows(run_extraction(spark, rows), "page_id", "text") == expected
    )


def test_handles_edge_case_pages(spark):
    long_text = generate_text("long", 200_000)
    cases = [
        (1, "http://a.example/1", None, ""),
        (2, "http://b.example/2", "", ""),
        *[(3, "http://c.example/3", "<p>é🔥 twice", "é🔥 twice")] * 2,
        (4, "http://c.example/copy", "<nav>other</nav><p>é🔥 twice", "é🔥 twice"),
        (None, None, "<p>shared<p>one", "shared\none"),
        (6, None, "<p>shared<p>two", "shared\ntwo"),
        (7, "no address", "<div>" * 50_000 + long_text, long_text),
    ]
    result_df = run_extraction(spark, [case[:3] for case in cases])
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert normalize_table_rows(
        result_df, "page_id", "url", "text", "n_chars"
    ) == normalize_rows(expected)
    assert run_extraction(spark, []).isEmpty()


@pytest.mark.parametrize(
    ("html", "content"),
    [
        (
            '<title>t</title><script>a="</p>"</script><STYLE>p{}</STYLE><!-- <p>x --><p>a &amp;lt; b',
            ["a &lt; b"],
        ),
        (
            "<p> a\n <b>b</b>c<br>d&nbsp;e<p>1 < 2<ul><li>x<li>y</ul>",
            ["a bc d e", "1 < 2", "x", "y"],
        ),
        (
            '<a title="a > b">link</a><p class=ad>buy<p>text <span class="ad">buy</span>on',
            ["link", "text on"],
        ),
        (
            "<header>h</header><article><header><h1>T</h1></header><footer>f</footer>x</article>",
            ["T", "x"],
        ),
        (
            "<div class='has-sidebar'><div id='readerComments'><div>c</div>c</div>x</div><form>f</form>",
            ["x"],
        ),
        (
            "<p hidden>h<p style='display: none'>h<p><span class=ad>buy</span>x<script>never closed",
            ["x"],
        ),
        (
            "<form><nav>n</nav><div class=content-sidebar-wrap>w<main>x<form>f</form></main>w</div></form>",
            ["x"],
        ),
        (
            "<div hidden><main>h</main></div><main hidden>h</main><main class=search-page>x</main>",
            ["x"],
        ),
        (
            "<article class='post tag-social'>x<p class=category-menu>m<article class=comment>c</article>",
            ["x"],
        ),
        ("&#" + "9" * 5000 + ";<p cut='off", ["�"]),
    ],
)
def test_extracts_visible_content_blocks(html, content):
    assert [
        text for zone, text in extract_visible_blocks(html) if zone > Zone.FURNITURE
    ] == content


@settings(deadline=None)
@given(symbols=st.lists(st.integers(0, 2), max_size=40), depth=st.integers(1, 9))
def test_sorts_suffixes_to_given_depth(symbols, depth):
    suffixes, ranks = _sort_suffixes(np.array(symbols, np.int64), depth)
    prefixes = [tuple(symbols[start : start + depth]) for start in suffixes]
    assert prefixes == sorted(prefixes)
    assert ranks[suffixes].tolist() == [
        1 + sorted(set(prefixes)).index(prefix) for prefix in prefixes
    ]
