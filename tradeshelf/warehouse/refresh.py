"""Recompute and backfill the stored product columns that merges never update."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, lit

from tradeshelf.cleaning.rules import DEFAULT_RULES, CleaningRules
from tradeshelf.enrichment.enrich import Lookups, add_related_keywords
from tradeshelf.enrichment.lookups import COUNTRY_DEFAULTS, FALLBACK_RATES
from tradeshelf.functions.numbers import finite, round_exact
from tradeshelf.operators.shape import select_columns
from tradeshelf.warehouse.checks import due_bucket, stale_flag


def refreshed(
    products: DataFrame, lookups: Lookups, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Update converted prices, price bucket and anomaly flag from the current price, and backfill enrichment.

    Prices are converted at the latest non-fallback exchange rate, if there is one. Related keywords and country
    columns are filled only where missing, the latter from the latest run. The refresh is idempotent.
    """
    currencies = [code.lower() for code in FALLBACK_RATES]
    latest_rates = lookups.rates.selectExpr(
        *(
            f"max_by({code}_rate, if({code}_fallback, NULL, run_id))"
            for code in currencies
        )
    )
    updates = {
        f"price_{code}": round_exact(
            finite(col("price")) * (fallback if rate is None else rate), 2
        )
        for code, rate, fallback in zip(
            currencies, latest_rates.first(), FALLBACK_RATES.values()
        )
    }
    country = lookups.countries.orderBy(desc("run_id")).first() or COUNTRY_DEFAULTS
    updates |= {
        f"country_{key}": coalesce(f"country_{key}", lit(country[key]))
        for key in ("region", "subregion")
    }
    updates |= {
        "price_bucket": due_bucket(rules),
        "price_anomaly": col("price_anomaly") & ~stale_flag(rules),
        "related_keywords": expr(
            "coalesce(nullif(stored_keywords, ''), related_keywords)"
        ),
    }
    with_keywords = add_related_keywords(
        products.withColumnRenamed("related_keywords", "stored_keywords"), lookups.words
    )
    return select_columns(with_keywords.withColumns(updates), products.columns)
