"""Base aggregations of a cleaned batch, from which the report sections and chart datasets are derived."""

from collections.abc import Callable, Sequence
from concurrent.futures import Future
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    stddev_samp,
    struct,
)

from tradeshelf.cleaning.checks import mean_quality_score, priced_pct
from tradeshelf.functions.numbers import finite, log_price
from tradeshelf.functions.text import title_tokens
from tradeshelf.operators.distributions import histogram, null_shares
from tradeshelf.operators.quantiles import summarize
from tradeshelf.operators.ranking import most_frequent
from tradeshelf.operators.shape import conform_to_schema
from tradeshelf.schemas import CLEAN_FIELDS
from tradeshelf.storage import materialize

PERCENTILES = {f"p{percent}": percent / 100 for percent in (10, 25, 50, 75, 90)}
# Low-cardinality columns whose combined cardinality is also low.
_DIMENSION_COLUMNS = ("category_label", "region", "price_bucket", "supplier_maturity")


class Measure(NamedTuple):
    """A numeric field to profile, whether to group it by category, and the transform applied to its values."""

    field: str
    by_category: bool = False
    scale: Callable[[Column], Column] = lambda value: value


MEASURES = {
    "price": Measure("price"),
    "quality": Measure("quality_score"),
    "rating": Measure("rating"),
    "category_price": Measure("price", by_category=True),
    "category_usd": Measure("price_usd", by_category=True),
    "log_price": Measure("price", by_category=True, scale=log_price),
    "response_rate": Measure("response_rate_pct", by_category=True, scale=finite),
}


class Summaries:
    """Builds each aggregation as an independent query, so a single statistic reads only the columns it needs."""

    def __init__(self, cleaned: DataFrame) -> None:
        self.cleaned = cleaned
        self.fields = [name for name in cleaned.columns if name in CLEAN_FIELDS.names]

    @classmethod
    def of(cls, batch: "Batch") -> "Summaries":
        """Wrap a cleaned DataFrame, or return ``batch`` unchanged if it is already a :class:`Summaries`."""
        return batch if isinstance(batch, Summaries) else cls(batch)

    def totals(self) -> DataFrame:
        """Return one row with counts, distinct counts, price coverage and the mean quality score."""
        distinct_cols = {
            "categories": "category_label",
            "suppliers": "supplier",
            "cities": "city",
        }
        return conform_to_schema(self.cleaned, CLEAN_FIELDS).agg(
            count("*").alias("records"),
            *(
                count_distinct(field).alias(name)
                for name, field in distinct_cols.items()
            ),
            count_if("price_anomaly").alias("price_anomalies"),
            priced_pct().alias("price_coverage_pct"),
            mean_quality_score().alias("avg_quality_score"),
        )

    def null_shares(self, fields: Sequence[str]) -> DataFrame:
        """Return the null percentage of each of the given fields."""
        return null_shares(self.cleaned, fields)

    def counts(self, *dimensions: str) -> DataFrame:
        """Count all ``listings`` and ``priced`` listings, grouped by the given dimension columns."""
        return self.cleaned.groupBy(*dimensions).agg(
            count("*").alias("listings"), count("price").alias("priced")
        )

    def distribution(self, *measures: str) -> DataFrame:
        """Return ``n``, ``mean``, ``std``, ``min``, ``max`` and exact ``PERCENTILES`` per measure and category."""
        agg_funcs = {
            "n": count,
            "mean": avg,
            "std": stddev_samp,
            "min": F.min,
            "max": F.max,
        }
        agg_exprs = {name: agg_func("value") for name, agg_func in agg_funcs.items()}
        return summarize(
            self.values(*measures),
            _grouping_keys(measures),
            "value",
            PERCENTILES,
            **agg_exprs,
        )

    def histogram(self, bins: int, *measures: str) -> DataFrame:
        """Return an equal-width histogram per measure and category."""
        return histogram(
            self.values(*measures), _grouping_keys(measures), col("value"), bins
        )

    def values(self, *measures: str) -> DataFrame:
        """Unpivot to one ``value`` row per listing and measure. Per-category measures exclude null categories."""

        def build_struct(name: str) -> Column:
            field, by_category, scale = MEASURES[name]
            label = col("category_label") if by_category else lit("")
            value = scale(col(field)).cast("double")
            return struct(
                lit(name).alias("measure"),
                label.alias("category_label"),
                value.alias("value"),
            )

        entries = (
            explode(array(*map(build_struct, measures)))
            if len(measures) > 1
            else build_struct(*measures)
        )
        return (
            self.cleaned.select(entries.alias("entry"))
            .select("entry.*")
            .filter("category_label IS NOT NULL")
        )

    def top_cities(self, k: int) -> DataFrame:
        """Return the top ``k`` cities by listing count."""
        return most_frequent(self.cleaned.filter("city <> ''"), "city", "listings", k)

    def top_tokens(self, k: int) -> DataFrame:
        """Return the ``k`` most frequent title tokens."""
        tokens = self.cleaned.select(explode(title_tokens("title")).alias("token"))
        return most_frequent(tokens, "token", "occurrences", k)


class SharedSummaries(Summaries):
    """Materializes each kind of aggregation once and reuses it for every statistic that depends on it.

    The materialized tables have one row per category, bin or rank. They are coalesced to a single partition, so derived
    results can be sorted and written without another shuffle. Fields missing from the batch are treated as null.
    """

    DESCRIBED = ("price", "quality", "category_price", "category_usd", "response_rate")
    BINNED_ALIKE = ("quality", "rating")

    def __init__(self, cleaned: DataFrame) -> None:
        super().__init__(cleaned)
        missing_fields = [
            field for field in CLEAN_FIELDS if field.name not in self.fields
        ]
        self.cleaned = cleaned.withColumns(
            {field.name: lit(None).cast(field.dataType) for field in missing_fields}
        )
        self._planner = Summaries(self.cleaned)
        self._stored: dict[tuple, Future] = {}

    def totals(self) -> DataFrame:
        return self._once(Summaries.totals)

    def null_shares(self, fields: Sequence[str]) -> DataFrame:
        return self._once(Summaries.null_shares, tuple(self.fields)).filter(
            col("column_name").isin(*fields)
        )

    def counts(self, *dimensions: str) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("listings", "priced"))
        return (
            self._once(Summaries.counts, *_DIMENSION_COLUMNS)
            .groupBy(*dimensions)
            .agg(*sums)
        )

    def distribution(self, *measures: str) -> DataFrame:
        all_measures = dict.fromkeys((*self.DESCRIBED, *measures))
        return self._once(Summaries.distribution, *all_measures).filter(
            col("measure").isin(*measures)
        )

    def histogram(self, bins: int, *measures: str) -> DataFrame:
        if not set(measures) <= set(self.BINNED_ALIKE):
            return self._once(Summaries.histogram, bins, *measures)
        return self._once(Summaries.histogram, bins, *self.BINNED_ALIKE).filter(
            col("measure").isin(*measures)
        )

    def top_cities(self, k: int) -> DataFrame:
        return self._once(Summaries.top_cities, k)

    def top_tokens(self, k: int) -> DataFrame:
        return self._once(Summaries.top_tokens, k)

    def _once(self, builder: Callable[..., DataFrame], *args: object) -> DataFrame:
        """Memoize an aggregation. The first calling thread materializes it while the others block on the result."""
        new_future = Future()
        cached_future = self._stored.setdefault((builder, args), new_future)
        if cached_future is new_future:
            try:
                new_future.set_result(
                    materialize(
                        builder(self._planner, *args), builder.__name__
                    ).coalesce(1)
                )
            except Exception as error:
                new_future.set_exception(error)
        return cached_future.result()


Batch = DataFrame | Summaries


def _grouping_keys(measures: Sequence[str]) -> list[str]:
    """Return the grouping columns for the given measures. Constant keys are omitted to avoid unnecessary shuffles."""
    by_category = any(MEASURES[name].by_category for name in measures)
    return ["measure"] * (len(measures) > 1) + ["category_label"] * by_category
