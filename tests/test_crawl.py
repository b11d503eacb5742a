"""Test crawl sessions: landing listings, checkpointing seen pages, and recovering from interruptions."""

import pytest

from tests.awkward import make_fetch, key, search_url
from tests.support import make_df, values
from tradeshelf.collection import cards, frontier
from tradeshelf.collection.crawl import Crawl
from tradeshelf.collection.markup import Selector
from tradeshelf.collection.site import SiteConfig
from tradeshelf.schemas import CRAWL_TARGETS, FETCHED_PAGES

PAGE_1, PAGE_2, PAGE_3 = (search_url("valve", number) for number in (1, 2, 3))


def page(*titles):
    return "".join(f'<div class="prd-card"><h2>{title}</h2></div>' for title in titles)


@pytest.fixture(scope="module")
def targets(spark):
    return make_df(spark, CRAWL_TARGETS, [("valve", "pipes")])


@pytest.fixture(scope="module")
def fetches(spark):
    fetch_rows = [
        make_fetch(1, PAGE_1, page("A", "पंप")),
        make_fetch(2, PAGE_2, "no cards"),
        make_fetch(3, PAGE_3, page("Error"), http_status=500),
    ]
    return make_df(
        spark,
        FETCHED_PAGES,
        [
            *fetch_rows,
            *fetch_rows,
            make_fetch(4, PAGE_1, page("Later")),
            make_fetch(5, PAGE_3, page("C")),
        ],
    )


def test_failed_pages_are_retried_and_reruns_are_idempotent(
    spark, tmp_path, targets, fetches
):
    crawl = Crawl(spark, str(tmp_path), seen_before=str(tmp_path / "no checkpoint"))
    first_stats = crawl.collect(targets, fetches.filter("fetch_id < 5"), "first")
    assert first_stats == {"attempted": 3, "success": 2, "skipped": 0, "failed": 1}
    assert crawl.collect(targets, fetches, "second") == {
        "attempted": 1,
        "success": 1,
        "skipped": 2,
        "failed": 0,
    }
    assert crawl.collect(targets, fetches, "third") == {
        "attempted": 0,
        "success": 0,
        "skipped": 3,
        "failed": 0,
    }
    assert values(crawl.listings(), "title") == [("A",), ("C",), ("पंप",)]
    assert values(crawl.listings("second"), "title") == [("C",)]
    assert values(crawl.seen(), "fetch_id", "url_id") == [
        (1, key(PAGE_1)),
        (2, key(PAGE_2)),
        (5, key(PAGE_3)),
    ]


def test_session_interrupted_before_checkpoint_reruns_without_duplicates(
    spark, tmp_path, targets, fetches
):
    Crawl(spark, str(tmp_path)).start_session(
        targets, fetches.filter("fetch_id > 3")
    ).land_listings()
    restarted = Crawl(spark, str(tmp_path))
    assert restarted.seen().isEmpty() and restarted.listings().isEmpty()
    restarted.collect(targets, fetches)
    assert values(spark.read.json(restarted.landing_dir), "title") == [
        ("A",),
        ("C",),
        ("पंप",),
    ]


def test_checkpoint_marks_pages_seen_without_landing_listings(
    spark, tmp_path, targets, fetches
):
    crawl = Crawl(spark, str(tmp_path))
    crawl.start_session(targets, fetches).save_checkpoint()
    assert crawl.seen().count() == 3 and crawl.listings().isEmpty()


def test_site_config_overrides_urls_and_selectors(spark, targets):
    site = SiteConfig(
        search_url="s/%s/%d",
        pages_per_term=1,
        link_root="r",
        card_selectors=(Selector("article"),),
    )
    assert values(frontier.build_planned_pages(targets, site), "url") == [
        ("s/valve/1",)
    ]
    html = '<article><h2><a href="/1">A</a></h2></article>' + page("B")
    fetches_df = make_df(spark, FETCHED_PAGES, [make_fetch(1, "s/valve/1", html)])
    assert values(
        cards.extract_listings(cards.scan_pages(fetches_df, site), site), "title", "url"
    ) == [("A", "r/1")]


def test_parses_page_with_truncated_utf8_character(spark):
    fetches_df = make_df(
        spark, FETCHED_PAGES, [make_fetch(1, PAGE_1, '<div class="prd-card"><h2>A')]
    )
    # Deliberately corrupt the page by appending the first two bytes of a three-byte UTF-8 character.
    truncated_df = fetches_df.selectExpr(
        "* EXCEPT (html)", "concat(html, string(unhex('E282'))) AS html"
    )
    assert values(cards.explode_cards(cards.scan_pages(truncated_df)), "title") == [
        ("A\N{REPLACEMENT CHARACTER}",)
    ]
