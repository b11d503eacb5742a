"""Parse fetched pages into product cards and convert the cards to listing records."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, posexplode, posexplode_outer, when
from pyspark.sql.types import ArrayType, StructType

from tradeshelf.collection.markup import CardScanner
from tradeshelf.collection.site import DEFAULT_SITE, SiteConfig
from tradeshelf.functions.text import collapse_space, content_key, parse_price
from tradeshelf.schemas import (
    FETCHED_PAGES,
    INT,
    PAGE_LISTINGS,
    TEXT,
    columns,
    select_fields,
)
from tradeshelf.session import limit_arrow_batch_bytes

# Flush after parsing this much HTML: as Python objects, cards use several times the memory of their source.
SLICE_CHARACTERS = 2**19
_FETCH_SCHEMA = select_fields(FETCHED_PAGES, "fetch_id", "run_id", "url", "category")


def build_scan_schema(site: SiteConfig = DEFAULT_SITE) -> StructType:
    """Build the output schema of :func:`scan_pages`."""
    card_schema = columns(**dict.fromkeys(site.field_selectors, TEXT), link=TEXT)
    return columns(_FETCH_SCHEMA, selector_no=INT, cards=ArrayType(card_schema))


def scan_pages(fetches: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Replace each fetch's HTML with its parsed ``cards`` and the matching ``selector_no`` (0 if none matched).

    Pages are passed to Python in Arrow batches and parsed without a shuffle. Regardless of partition size, a worker
    holds only one size-limited batch and the cards parsed from one slice of it.
    """
    limit_arrow_batch_bytes(fetches.sparkSession)
    scanner = CardScanner(site.card_selectors, site.field_selectors)
    cards_type = pa.list_(
        pa.struct([(name, pa.string()) for name in (*site.field_selectors, "link")])
    )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed_pages, char_count = [], 0
            for end, html in enumerate(map(_decode_html, batch["html"]), 1):
                parsed_pages.append(scanner.scan(html))
                char_count += len(html)
                if char_count >= SLICE_CHARACTERS or end == len(batch):
                    yield _build_output_batch(
                        batch[end - len(parsed_pages) : end], parsed_pages
                    )
                    parsed_pages, char_count = [], 0

    def _build_output_batch(
        batch_slice: pa.RecordBatch, parsed_pages: list[tuple[int, list]]
    ) -> pa.RecordBatch:
        return (
            batch_slice.drop_columns("html")
            .append_column(
                "selector_no",
                pa.array([selector_no for selector_no, _ in parsed_pages], pa.int32()),
            )
            .append_column(
                "cards", pa.array([cards for _, cards in parsed_pages], cards_type)
            )
        )

    def _decode_html(html: pa.BinaryScalar) -> str:
        """Decode HTML leniently. It is passed as bytes because a page may be truncated mid-character."""
        return (html.as_py() or b"").decode(errors="replace")

    return fetches.select(*_FETCH_SCHEMA.names, col("html").cast("binary")).mapInArrow(
        scan_batches, build_scan_schema(site)
    )


def explode_cards(scanned_df: DataFrame, keep_empty_pages: bool = False) -> DataFrame:
    """Return one row per card, with a 1-based ``card_no``, its ``link`` and its fields as normalised text.

    With ``keep_empty_pages``, a page without cards produces one row with a null ``card_no``.
    """
    fields = [
        name
        for name in scanned_df.schema["cards"].dataType.elementType.names
        if name != "link"
    ]
    explode_fn = posexplode_outer if keep_empty_pages else posexplode
    return scanned_df.select("*", explode_fn("cards").alias("position", "card")).select(
        *_FETCH_SCHEMA.names,
        "selector_no",
        (col("position") + 1).alias("card_no"),
        *(collapse_space(f"card.{name}").alias(name) for name in fields),
        "card.link",
    )


def extract_listings(
    scanned_df: DataFrame, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Convert each card that has a title to a listing with a content key, a parsed price and an absolute URL."""
    link = col("link")
    derived_columns = {
        "id": content_key("title", "supplier", "category"),
        "price": parse_price("price_raw"),
        "currency": lit(site.currency),
        "url": when(link.startswith("http"), link).otherwise(
            concat(lit(site.link_root), link)
        ),
        "source": lit(site.source),
    }
    return (
        explode_cards(scanned_df)
        .filter("title <> ''")
        .withColumns(derived_columns)
        .select(*PAGE_LISTINGS.names)
    )
