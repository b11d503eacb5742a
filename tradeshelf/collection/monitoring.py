"""Crawl health metrics for monitoring site layout changes and fetch retries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr

from tradeshelf.collection.cards import explode_cards
from tradeshelf.collection.frontier import fetch_succeeded


def compute_selector_usage(scanned_df: DataFrame) -> DataFrame:
    """Count pages, cards and non-empty values of each field per run and card selector."""

    def count_non_empty(field: str) -> Column:
        return count_if(col(field) != "")

    return (
        explode_cards(scanned_df, keep_empty_pages=True)
        .groupBy("run_id", "selector_no")
        .agg(
            expr("count_if(card_no IS NULL OR card_no = 1)").alias("pages"),
            count("card_no").alias("cards"),
            count_non_empty("title").alias("with_title"),
            count_non_empty("price_raw").alias("with_price"),
            count_non_empty("supplier").alias("with_supplier"),
            count_non_empty("location").alias("with_location"),
        )
    )


def compute_retry_stats(fetches: DataFrame) -> DataFrame:
    """Count each run's attempts by failure type and its pages by outcome: first try, recovered on retry or lost."""
    attempts_df = fetches.select(
        "fetch_id",
        "run_id",
        "url",
        "attempt",
        "http_status",
        fetch_succeeded().alias("ok"),
    )
    metric_conditions = {
        "attempts": "true",
        "throttled": "http_status = 429",
        "server_errors": "http_status >= 500",
        "unanswered": "http_status IS NULL",
    }
    page_stats_df = (
        attempts_df.distinct()
        .groupBy("run_id", "url")
        .agg(
            *(
                count_if(expr(condition)).alias(name)
                for name, condition in metric_conditions.items()
            ),
            expr("bool_or(ok AND attempt = 1)").alias("at_once"),
            bool_or("ok").alias("in_the_end"),
        )
    )
    return page_stats_df.groupBy("run_id").agg(
        *(F.sum(name).alias(name) for name in metric_conditions),
        count("*").alias("pages"),
        expr("count_if(at_once)").alias("first_try"),
        expr("count_if(in_the_end AND NOT at_once)").alias("recovered"),
        expr("count_if(NOT in_the_end)").alias("lost"),
    )
