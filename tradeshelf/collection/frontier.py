"""Build the crawl frontier and select the fetch to process for each page."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    format_string,
    lit,
    sequence,
)

from tradeshelf.collection.site import DEFAULT_SITE, SiteConfig
from tradeshelf.functions.text import short_hash
from tradeshelf.operators.dedup import keep_first
from tradeshelf.operators.joins import has_small_files
from tradeshelf.storage import materialize


def fetch_succeeded() -> Column:
    """Return a non-null predicate that is true for fetches with HTML and a non-error HTTP status."""
    return expr("http_status IS NOT NULL AND http_status < 400 AND html IS NOT NULL")


def build_planned_pages(
    targets: DataFrame, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Expand each distinct target into search pages: ``url``, ``url_id``, ``term``, ``category``, ``page_no``."""
    page_numbers = explode(sequence(lit(1), lit(site.pages_per_term)))
    url = format_string(site.search_url, "term", "page_no")
    pages = (
        targets.select("term", "category")
        .distinct()
        .withColumn("page_no", page_numbers)
    )
    return pages.select(
        url.alias("url"), short_hash(url).alias("url_id"), "term", "category", "page_no"
    )


def unseen(pages: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return the pages whose ``url`` is not in the checkpoint."""
    return pages.join(
        seen_df.selectExpr("url_id AS _seen"),
        short_hash("url") == col("_seen"),
        "left_anti",
    )


def get_successful_fetches(fetches: DataFrame) -> DataFrame:
    """Return successful fetches, deduplicated by ``fetch_id``.

    Parsing a page costs several times as much as shuffling it, so duplicates are dropped first. The shuffle
    also balances pages across partitions, regardless of the log's file layout.
    """
    return keep_first(fetches.filter(fetch_succeeded()), ["fetch_id"], ["fetch_id"])


def get_earliest_successful_fetches(fetches: DataFrame) -> DataFrame:
    """Return the earliest successful fetch of each URL."""
    return keep_first(fetches.filter(fetch_succeeded()), ["url"], ["fetch_id"])


def get_frontier_fetches(frontier: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the earliest successful fetch of each frontier page, shuffling the HTML only once.

    A small frontier is broadcast to filter the log first, keeping already collected pages out of the shuffle. A
    large one is joined after deduplication, so that frequently fetched URLs do not skew the join.
    """
    urls_df = materialize(frontier.select("url"), "frontier")
    if has_small_files(urls_df):
        return get_earliest_successful_fetches(
            fetches.join(broadcast(urls_df), "url", "left_semi")
        )
    return get_earliest_successful_fetches(fetches).join(urls_df, "url", "left_semi")


def count_page_outcomes(
    planned_df: DataFrame, seen_df: DataFrame, succeeded_df: DataFrame
) -> DataFrame:
    """Return one row counting planned pages as ``attempted`` (``success`` or ``failed``) or ``skipped`` (seen).

    ``succeeded_df`` holds the ``url`` of each successful fetch. Pages that were never fetched count as failed.
    """
    return (
        planned_df.join(seen_df.selectExpr("url_id", "true AS seen"), "url_id", "left")
        .join(
            succeeded_df.selectExpr("url", "true AS fetched").distinct(), "url", "left"
        )
        .selectExpr(
            "count_if(seen IS NULL) AS attempted",
            "count_if(seen IS NULL AND fetched) AS success",
            "count(seen) AS skipped",
            "count_if(seen IS NULL AND fetched IS NULL) AS failed",
        )
    )
