"""Cross-run and cross-source analysis jobs that read from a directory of input tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tradeshelf.cleaning.steps import deduplicate, repair_prices
from tradeshelf.collection.queries import cards_to_listings
from tradeshelf.insights import history, identity, matching, models
from tradeshelf.plans.prepare import BY_RUN, clean_feed
from tradeshelf.sources.tables import Tables
from tradeshelf.storage import materialize

log = logging.getLogger(__name__)


def monthly_listing_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new listing counts and median prices by category and month."""
    return history.compute_monthly_trend(clean_feed(spark, data_dir))


def price_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price changes between runs, which the warehouse upsert overwrites."""
    return history.find_price_changes(clean_feed(spark, data_dir, per=BY_RUN))


def listing_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, continuing, returned and dropped listings in each run."""
    return history.compute_turnover(_read_raw_listings(spark, data_dir))


def category_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices that pass the range check but are outliers within their category."""
    return history.find_price_outliers(clean_feed(spark, data_dir))


def cross_feed_price_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest feed price and page price of listings found in both sources."""
    return matching.match_prices(
        _read_raw_listings(spark, data_dir), cards_to_listings(spark, data_dir)
    )


def supplier_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return supplier names that are used in multiple cities."""
    return identity.find_ambiguous_supplier_names(clean_feed(spark, data_dir))


def listing_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listing ids that refer to the same offer."""
    return identity.cluster_listings(_read_raw_listings(spark, data_dir))


def supplier_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the spelling variants and aliases of each supplier."""
    return identity.cluster_suppliers(_read_raw_listings(spark, data_dir))


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's category from its title, and log the model and baseline holdout accuracy."""
    predictions_df = materialize(
        models.predict_categories(deduplicate(_read_raw_listings(spark, data_dir))),
        "predictions",
    )
    log.info(
        "Category model: %s",
        models.evaluate_category_accuracy(predictions_df).first().asDict(),
    )
    return predictions_df.drop("baseline")


def estimate_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each listing's price from its content, and log the model and baseline holdout error."""
    estimates_df = materialize(
        models.estimate_prices(
            repair_prices(deduplicate(_read_raw_listings(spark, data_dir)))
        ),
        "estimates",
    )
    log.info(
        "Price model: %s", models.evaluate_price_error(estimates_df).first().asDict()
    )
    return estimates_df.drop("category")


def _read_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("raw_listings")
