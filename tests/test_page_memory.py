"""Test that Python worker memory stays bounded regardless of page count. All pages are synthetic."""

import tracemalloc

import pyarrow as pa

from tests.awkward import make_fetch, search_url
from tests.support import make_df, values
from tradeshelf.collection import cards
from tradeshelf.collection.crawl import Crawl
from tradeshelf.collection.markup import CardScanner
from tradeshelf.collection.site import CARD_SELECTORS, FIELD_SELECTORS
from tradeshelf.schemas import CRAWL_TARGETS, FETCHED_PAGES

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def make_large_page(number):
    return f'<div class="prd-card"><h2>Item {number}</h2></div>' + "x" * 100_000


def test_scan_pages_splits_large_input_into_small_output_batches(spark, monkeypatch):
    fetches = make_df(spark, FETCHED_PAGES, [])
    monkeypatch.setattr(type(fetches), "mapInArrow", lambda df, func, schema: func)
    batch = pa.record_batch(
        {
            "fetch_id": range(50),
            "html": [make_large_page(number).encode() for number in range(50)],
        }
    )
    output_batches = list(cards.scan_pages(fetches)([batch[:0], batch]))
    assert max(map(len, output_batches)) <= 6
    actual = [
        (row["fetch_id"], row["cards"][0]["title"])
        for output_batch in output_batches
        for row in output_batch.to_pylist()
    ]
    assert actual == [(number, f"Item {number}") for number in range(50)]


def test_cards_stay_aligned_with_pages_across_size_limited_batches(spark):
    session = spark.newSession()
    fetch_rows = [
        {"fetch_id": number, "url": f"page {number}", "html": make_large_page(number)}
        for number in range(100)
    ]
    cards_df = cards.explode_cards(
        cards.scan_pages(make_df(session, FETCHED_PAGES, fetch_rows).coalesce(1))
    )
    assert values(cards_df, "fetch_id", "url", "title") == [
        (n, f"page {n}", f"Item {n}") for n in range(100)
    ]
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == str(4 * 2**20)


def test_scanner_memory_is_bounded_for_long_unique_tags():
    scanner = CardScanner(CARD_SELECTORS, FIELD_SELECTORS)
    tracemalloc.start()
    try:
        for number in range(1000):
            link = f"/{number}/" + "x" * 20_000
            _, [card] = scanner.scan(
                f'<div class="prd-card"><a class="prd-name" href="{link}">Pump</a></div>'
            )
            assert (card["title"], card["link"]) == ("Pump", link)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 * 2**20


def test_crawl_sets_arrow_batch_limit_unless_already_configured(spark, tmp_path):
    session = spark.newSession()
    fetches = make_df(
        session,
        FETCHED_PAGES,
        [make_fetch(1, search_url("valve", 1), make_large_page(1))],
    )
    crawl = Crawl(session, str(tmp_path))
    crawl.collect(make_df(session, CRAWL_TARGETS, [("valve", "pipes")]), fetches)
    assert values(crawl.listings(), "title") == [("Item 1",)]
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == str(4 * 2**20)
    session.conf.set(MAX_BATCH_BYTES_KEY, "1000")
    cards.scan_pages(fetches)
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == "1000"
