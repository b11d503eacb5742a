"""Summary views. Null keys form their own group, NaN is treated as null, and rounding is half away from zero.

The views are SQL templates over ``{products}`` and ``{suppliers}``, so the same SQL can also define catalog views.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc

from tradeshelf.functions.numbers import round_half_away
from tradeshelf.operators.quantiles import quantiles_sql
from tradeshelf.operators.ranking import top_k

_SUPPLIER_PROFILE_COLUMNS = (
    "name",
    "city",
    "state",
    "rating",
    "response_rate_pct",
    "years_in_business",
)
_PRICE = "nanvl(price, NULL)"
_MEAN_QUALITY = round_half_away("avg(nanvl(quality_score, NULL))", 1)
_PRICES_SQL = f"(SELECT category_label, price AS value FROM {{products}} WHERE {_PRICE} IS NOT NULL)"

CATEGORY_SUMMARY_SQL = f"""
WITH totals AS (
    SELECT category_label, count(*) AS total_listings, count({_PRICE}) AS priced_listings, avg({_PRICE}) AS mean,
           min({_PRICE}) AS lowest, max({_PRICE}) AS highest, {_MEAN_QUALITY} AS avg_quality_score
    FROM {{products}} GROUP BY category_label
), medians AS ({quantiles_sql(_PRICES_SQL, ["category_label"], {"median": 0.5})})
SELECT totals.category_label, total_listings, priced_listings,
       {round_half_away("mean", 2)} AS avg_price_inr, {round_half_away("median", 2)} AS median_price_inr,
       {round_half_away("lowest", 2)} AS min_price_inr, {round_half_away("highest", 2)} AS max_price_inr,
       avg_quality_score
FROM totals LEFT JOIN medians ON totals.category_label <=> medians.category_label
"""

REGION_SUMMARY_SQL = f"""
SELECT region, count(DISTINCT supplier_id) AS unique_suppliers, count(*) AS total_listings,
       {round_half_away(f"avg({_PRICE})", 2)} AS avg_price_inr, {_MEAN_QUALITY} AS avg_quality
FROM {{products}} GROUP BY region
ORDER BY total_listings DESC, region
"""

# Pre-aggregate products to one row per supplier so that a large supplier does not skew the join.
_SUPPLIER_TOTALS_SQL = f"""
SELECT {", ".join(_SUPPLIER_PROFILE_COLUMNS)}, sum(listed) AS listing_count,
       {round_half_away("try_divide(sum(amount), sum(priced))", 2)} AS avg_price
FROM {{suppliers}} JOIN (
    SELECT supplier_id, count(*) AS listed, count({_PRICE}) AS priced, sum({_PRICE}) AS amount
    FROM {{products}} GROUP BY supplier_id
) USING (supplier_id)
GROUP BY ALL
"""

SUPPLIER_RANKING_SQL = f"""{_SUPPLIER_TOTALS_SQL}
ORDER BY listing_count DESC, {", ".join(f"{name} NULLS LAST" for name in _SUPPLIER_PROFILE_COLUMNS)}
"""

VIEWS = {
    "v_category_summary": CATEGORY_SUMMARY_SQL,
    "v_region_summary": REGION_SUMMARY_SQL,
    "v_top_suppliers": SUPPLIER_RANKING_SQL,
}


def category_summary(products: DataFrame) -> DataFrame:
    """Return listing counts, price statistics (including the exact median) and mean quality score per category."""
    return products.sparkSession.sql(CATEGORY_SUMMARY_SQL, products=products)


def region_summary(products: DataFrame) -> DataFrame:
    """Return supplier and listing counts, mean price and mean quality score per listing region, most listings first."""
    return products.sparkSession.sql(REGION_SUMMARY_SQL, products=products)


def supplier_ranking(suppliers: DataFrame, products: DataFrame) -> DataFrame:
    """Return the listing count and mean price of each supplier that has products, most listings first."""
    return products.sparkSession.sql(
        SUPPLIER_RANKING_SQL, suppliers=suppliers, products=products
    )


def top_suppliers(suppliers: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows of :func:`supplier_ranking` with their rank in ``place``, avoiding a full sort."""
    totals = products.sparkSession.sql(
        _SUPPLIER_TOTALS_SQL, suppliers=suppliers, products=products
    )
    return top_k(
        totals,
        [desc("listing_count"), *map(asc_nulls_last, _SUPPLIER_PROFILE_COLUMNS)],
        k,
    )
