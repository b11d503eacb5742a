"""Price reconciliation between the feed and the search pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from tradeshelf.cleaning.display import add_page_key
from tradeshelf.cleaning.rules import DEFAULT_RULES, CleaningRules
from tradeshelf.cleaning.steps import repair_prices
from tradeshelf.operators.dedup import keep_last


def match_prices(
    feed_df: DataFrame,
    page_listings_df: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the latest valid feed price and page price for each listing priced in both sources.

    Both sides are deduplicated on the join key first to prevent join fan-out.
    """
    feed_prices_df = add_page_key(
        repair_prices(feed_df, rules).filter("price IS NOT NULL")
    )
    latest_feed_df = feed_prices_df.groupBy("page_key").agg(
        F.max("seq").alias("seq"), max_by("price", "seq").alias("feed_price")
    )
    page_prices_df = page_listings_df.filter(col("price").between(*rules.price_range))
    latest_page_df = keep_last(page_prices_df, ["id"], ["fetch_id", "card_no"])
    matched_df = latest_feed_df.join(
        latest_page_df.selectExpr("id AS page_key", "fetch_id", "price AS page_price"),
        "page_key",
    )
    return matched_df.selectExpr(
        "page_key",
        "seq",
        "fetch_id",
        "feed_price",
        "page_price",
        "page_price / feed_price AS price_ratio",
    )
