"""Streaming jobs that own their tables. Results are independent of arrival order, micro-batching and restarts."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, count, count_if, lit, window

from tradeshelf.cleaning.rules import DEFAULT_RULES, CleaningRules
from tradeshelf.cleaning.steps import clean_rows, deduplicate
from tradeshelf.collection.cards import extract_listings, scan_pages, build_scan_schema
from tradeshelf.collection.frontier import (
    fetch_succeeded,
    get_earliest_successful_fetches,
    unseen,
)
from tradeshelf.collection.site import DEFAULT_SITE, SiteConfig
from tradeshelf.operators.dedup import keep_first, keep_last
from tradeshelf.operators.joins import has_small_files
from tradeshelf.schemas import DERIVED, DOUBLE, LONG, RAW_LISTINGS, TEXT, TIME, columns
from tradeshelf.streaming.base import KeyedTable, TableStream

_CLEAN_RECORDS = columns(RAW_LISTINGS, DERIVED)


class ListingIngest(TableStream):
    """Cleans incoming raw records and deduplicates them by id within each run, keeping the first."""

    def __init__(
        self, spark: SparkSession, root: str, rules: CleaningRules = DEFAULT_RULES
    ) -> None:
        super().__init__(
            spark,
            root,
            {
                "listings": KeyedTable(
                    _CLEAN_RECORDS, partial(deduplicate, per=["run_id"])
                )
            },
        )
        self.rules = rules

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return clean_rows(stream_df, self.rules)

    def changes(self, batch_df: DataFrame, batch_id: int) -> Mapping[str, DataFrame]:
        return {"listings": batch_df}

    def listings(self) -> DataFrame:
        """Return the cleaned listings of all runs ingested so far."""
        return self.table("listings")


class PageCollect(TableStream):
    """Parses listing cards from fetched pages, keeping the earliest successful fetch of each unseen URL.

    Results are stored per page, including pages without cards, so a late-arriving earlier fetch replaces all
    listings extracted from a later one.
    """

    def __init__(
        self, seen: DataFrame, root: str, site: SiteConfig = DEFAULT_SITE
    ) -> None:
        pages_table = KeyedTable(
            build_scan_schema(site),
            partial(keep_first, keys=["url"], order=["fetch_id"]),
        )
        super().__init__(seen.sparkSession, root, {"pages": pages_table})
        self.seen = seen
        self.site = site

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(fetch_succeeded())

    def changes(self, batch_df: DataFrame, batch_id: int) -> Mapping[str, DataFrame]:
        # If the seen-pages checkpoint is small, broadcast it to filter fetches before the shuffle. Otherwise,
        # deduplicate by URL first. Either way, previously seen pages are never parsed.
        if has_small_files(self.seen):
            pages = get_earliest_successful_fetches(
                unseen(batch_df, broadcast(self.seen))
            )
        else:
            pages = unseen(get_earliest_successful_fetches(batch_df), self.seen)
        return {"pages": scan_pages(pages, self.site)}

    def listings(self) -> DataFrame:
        """Return the listings extracted from all collected pages."""
        return extract_listings(self.table("pages"), self.site)


class HourlyQuality(TableStream):
    """Aggregates volume, price coverage, anomalies and completeness per hour and source.

    Running totals are held in Spark streaming state, one small row per hour and source. There is no watermark,
    so late rows still update their window. Only updated windows are written.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, root: str, rules: CleaningRules = DEFAULT_RULES
    ) -> None:
        schema = columns(
            window_start=TIME,
            source=TEXT,
            records=LONG,
            priced=LONG,
            anomalies=LONG,
            avg_quality_score=DOUBLE,
            increment_no=LONG,
        )
        keep_latest = partial(
            keep_last, keys=["window_start", "source"], order=["increment_no"]
        )
        super().__init__(spark, root, {"hours": KeyedTable(schema, keep_latest)})
        self.rules = rules

    def transform(self, stream_df: DataFrame) -> DataFrame:
        hourly_groups = clean_rows(stream_df, self.rules).groupBy(
            window("scraped_at", "1 hour"), "source"
        )
        return hourly_groups.agg(
            count("*").alias("records"),
            count("price").alias("priced"),
            count_if("price_anomaly").alias("anomalies"),
            avg("quality_score").alias("avg_quality_score"),
        ).withColumn("window_start", col("window.start"))

    def changes(self, batch_df: DataFrame, batch_id: int) -> Mapping[str, DataFrame]:
        return {
            "hours": batch_df.withColumn("increment_no", lit(batch_id).cast("long"))
        }

    def hours(self) -> DataFrame:
        """Return the latest metrics for each hour and source."""
        return self.table("hours").drop("increment_no")
