"""Collection jobs that read from a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tradeshelf.collection import cards, frontier, monitoring
from tradeshelf.collection.crawl import Crawl
from tradeshelf.operators.ranking import count_by
from tradeshelf.sources.tables import Tables
from tradeshelf.storage import output_folder


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned search pages that are not in the checkpoint."""
    tables = Tables(spark, data_dir)
    return frontier.unseen(
        frontier.build_planned_pages(tables.read("crawl_targets")),
        tables.read("seen_pages"),
    )


def page_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the planned pages that were attempted, successful, skipped and failed."""
    tables = Tables(spark, data_dir)
    planned_df = frontier.build_planned_pages(tables.read("crawl_targets"))
    succeeded_df = tables.read("fetched_pages").filter(frontier.fetch_succeeded())
    return frontier.count_page_outcomes(
        planned_df, tables.read("seen_pages"), succeeded_df
    )


def seen_pages_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add successfully fetched pages to the checkpoint and return it with the new pages flagged."""
    tables = Tables(spark, data_dir)
    crawl = Crawl(
        spark,
        output_folder(spark, "seen_pages_update", output_dir),
        tables.path("seen_pages"),
    )
    crawl.start_session(
        tables.read("crawl_targets"), tables.read("fetched_pages")
    ).save_checkpoint()
    return crawl.seen().selectExpr("url_id", "session_no IS NOT NULL AS is_new")


def extract_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the product cards and their text fields from every successful fetch."""
    cards_df = cards.explode_cards(_load_scanned_pages(spark, data_dir))
    return cards_df.select(
        "fetch_id",
        "card_no",
        "selector_no",
        "title",
        "price_raw",
        "supplier",
        "location",
    )


def cards_to_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a listing record for each card with a title across all successful fetches."""
    return cards.extract_listings(_load_scanned_pages(spark, data_dir)).drop("run_id")


def selector_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report card selector usage and field completeness per run."""
    return monitoring.compute_selector_usage(_load_scanned_pages(spark, data_dir))


def fetch_retry_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count throttled fetches, failed fetches and pages recovered on retry per run."""
    return monitoring.compute_retry_stats(Tables(spark, data_dir).read("fetched_pages"))


def live_collect(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a crawl session and return all listings landed in ``output_dir``."""
    tables = Tables(spark, data_dir)
    crawl = Crawl(
        spark, output_folder(spark, "crawl", output_dir), tables.path("seen_pages")
    )
    crawl.collect(tables.read("crawl_targets"), tables.read("fetched_pages"))
    return crawl.listings().drop("run_id")


def resume_stopped_crawl(
    spark: SparkSession,
    data_dir: str,
    first_session_until: datetime = datetime(2026, 4, 1),
) -> DataFrame:
    """Simulate a failure between landing and checkpointing, restart the session, then run another.

    Returns each collected page with its session, its fetch and its final count of landed listings.
    """
    tables = Tables(spark, data_dir)
    root = output_folder(spark, "crawl")
    targets = tables.read("crawl_targets")
    fetches = tables.read("fetched_pages")
    early_fetches = fetches.filter(
        col("fetched_at") < lit(first_session_until.isoformat()).cast("timestamp_ntz")
    )

    Crawl(spark, root, tables.path("seen_pages")).start_session(
        targets, early_fetches
    ).land_listings()
    crawl = Crawl(spark, root)
    crawl.collect(targets, early_fetches)
    crawl.collect(targets, fetches)

    collected_df = crawl.seen().filter("session_no IS NOT NULL")
    counts_df = collected_df.join(
        count_by(crawl.listings(), ["fetch_id"], "listings"), "fetch_id", "left"
    )
    return counts_df.selectExpr(
        "url", "session_no", "fetch_id", "coalesce(listings, 0) AS listings"
    )


def _load_scanned_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return cards.scan_pages(
        frontier.get_successful_fetches(Tables(spark, data_dir).read("fetched_pages"))
    )
