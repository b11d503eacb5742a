"""Checkpointed crawl sessions that land every page exactly once, even across restarts."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tradeshelf.collection.cards import extract_listings, scan_pages
from tradeshelf.collection.frontier import (
    get_frontier_fetches,
    count_page_outcomes,
    build_planned_pages,
    unseen,
)
from tradeshelf.collection.site import DEFAULT_SITE, SiteConfig
from tradeshelf.functions.text import short_hash
from tradeshelf.operators.shape import empty_table
from tradeshelf.schemas import FLAG, INT, LONG, PAGE_LISTINGS, SEEN_PAGES, TEXT, columns
from tradeshelf.session import run_concurrently
from tradeshelf.sources.landing import batch_folder, land_batch, read_landed
from tradeshelf.sources.table_store import Draft, TableStore
from tradeshelf.storage import materialize

log = logging.getLogger(__name__)

_CHECKPOINT_TABLES = {
    # Pages imported from an earlier checkpoint have only url_id populated.
    "seen": columns(SEEN_PAGES, url=TEXT, fetch_id=LONG, session_no=INT),
    "sessions": columns(
        session_no=INT,
        label=TEXT,
        landed=FLAG,
        attempted=LONG,
        success=LONG,
        skipped=LONG,
        failed=LONG,
    ),
}


class Crawl:
    """Manages a crawl's checkpoint and landed listings under ``root``. All state is persisted to storage.

    A session writes its listings to a directory named after its session number, then commits the checkpoint.
    If it fails in between, the retry reuses the number and overwrites the same directory, so no page is
    marked as seen without its listings or landed twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seen_before: str | None = None,
        site: SiteConfig = DEFAULT_SITE,
    ) -> None:
        """Open the crawl, seeding a new checkpoint from the ``url_id`` Parquet table ``seen_before`` if it exists."""
        self.site = site
        self.landing_dir = f"{root}/landing"
        self.checkpoint = TableStore(spark, f"{root}/checkpoint", _CHECKPOINT_TABLES)
        if seen_before:
            self.checkpoint.adopt(seen=seen_before)

    def seen(self) -> DataFrame:
        """Return one row per collected page, with the session and fetch that collected it."""
        return self.checkpoint.read("seen")

    def sessions(self) -> DataFrame:
        """Return completed sessions with their counts of attempted, successful, skipped and failed pages."""
        return self.checkpoint.read("sessions")

    def landed_batches(self, label: str | None = None) -> list[str]:
        """Return the ids of batches landed by completed sessions, optionally filtered by ``label``."""
        sessions = sorted(self.sessions().filter("landed").collect())
        return [
            str(session.session_no)
            for session in sessions
            if label in (None, session.label)
        ]

    def listings(self, label: str | None = None) -> DataFrame:
        """Read the listings from all :meth:`landed_batches`, optionally filtered by ``label``."""
        return self.read_batches(self.landed_batches(label))

    def read_batches(self, batch_ids: Sequence[str]) -> DataFrame:
        """Read the listings from the given landed batches."""
        spark = self.checkpoint.spark
        paths = [batch_folder(self.landing_dir, batch_id) for batch_id in batch_ids]
        return (
            read_landed(spark, PAGE_LISTINGS, *paths)
            if paths
            else empty_table(spark, PAGE_LISTINGS)
        )

    def start_session(
        self, targets: DataFrame, fetches: DataFrame, label: str = ""
    ) -> "CrawlSession":
        """Start a session over the earliest successful fetch of each planned page not yet seen."""
        draft = self.checkpoint.draft()
        planned_df = build_planned_pages(targets, self.site)
        frontier_fetches = get_frontier_fetches(
            unseen(planned_df, draft.read("seen")), fetches
        )
        return CrawlSession(
            self,
            draft,
            len(draft.folders("sessions")) + 1,
            label,
            planned_df,
            frontier_fetches,
        )

    def collect(
        self, targets: DataFrame, fetches: DataFrame, label: str = ""
    ) -> dict[str, int]:
        """Run a session end to end and return its page counts."""
        session = self.start_session(targets, fetches, label)
        session.land_listings()
        return session.save_checkpoint()


@dataclass
class CrawlSession:
    """A single pass over the crawl frontier. ``pages`` holds the fetches to process."""

    crawl: Crawl
    draft: Draft
    number: int
    label: str
    planned: DataFrame
    pages: DataFrame
    landed: bool = False

    def land_listings(self) -> None:
        """Parse the session's pages once and write their listings to the landing directory."""
        self.pages = materialize(scan_pages(self.pages, self.crawl.site), "pages")
        land_batch(
            extract_listings(self.pages, self.crawl.site),
            self.crawl.landing_dir,
            str(self.number),
        )
        self.landed = True

    def save_checkpoint(self) -> dict[str, int]:
        """Mark the session's pages as seen, including those without cards, and return its page counts.

        Failed pages remain eligible for later sessions.
        """
        session_no = lit(self.number).alias("session_no")
        outcomes_df = count_page_outcomes(
            self.planned, self.draft.read("seen"), self.pages
        )
        session_df = outcomes_df.withColumns(
            {
                "session_no": session_no,
                "label": lit(self.label),
                "landed": lit(self.landed),
            }
        )
        seen_df = self.pages.select(
            short_hash("url").alias("url_id"), "url", "fetch_id", session_no
        )
        run_concurrently(
            seen_df.sparkSession,
            [
                lambda: self.draft.append("seen", seen_df),
                lambda: self.draft.append("sessions", session_df),
            ],
        )
        self.draft.commit()
        [session_row] = (
            self.draft.read("sessions")
            .filter(col("session_no") == self.number)
            .collect()
        )
        counts = {name: session_row[name] for name in outcomes_df.columns}
        log.info("Crawl session %d: %s", self.number, counts)
        return counts
