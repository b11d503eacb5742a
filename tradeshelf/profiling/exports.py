"""Export the profiling report and chart datasets for a cleaned batch."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tradeshelf.cleaning.rules import DEFAULT_RULES, CleaningRules
from tradeshelf.operators.distributions import box_plot_stats, box_plot_outliers
from tradeshelf.operators.shape import conform_to_schema, union_by_name
from tradeshelf.profiling import charts, statistics
from tradeshelf.profiling.summaries import Batch, SharedSummaries
from tradeshelf.schemas import CLEAN_FIELDS, DOUBLE, TEXT, columns, select_fields
from tradeshelf.session import run_concurrently

# ``value`` holds numeric metrics; ``text`` holds the related keywords of the keyword sample.
REPORT_SCHEMA = columns(section=TEXT, item=TEXT, measure=TEXT, value=DOUBLE, text=TEXT)
CHART_FIELDS = select_fields(
    CLEAN_FIELDS,
    *(
        "id",
        "title",
        "category_label",
        "region",
        "price_bucket",
        "supplier_maturity",
        "quality_score",
    ),
    *charts.KEY_FIELDS,
)


class ReportSection(NamedTuple):
    """A report section: the function that builds it, its key column, and the input field it requires, if any."""

    figure: Callable[[Batch], DataFrame]
    key: str | None = None
    needs: str | None = None


SECTIONS = {
    "dataset_overview": ReportSection(statistics.dataset_overview),
    "null_profile": ReportSection(statistics.null_profile, "column_name"),
    "price_describe": ReportSection(statistics.price_describe),
    "price_by_category": ReportSection(statistics.price_by_category, "category_label"),
    "usd_by_category": ReportSection(
        statistics.usd_by_category, "category_label", needs="price_usd"
    ),
    "keyword_sample": ReportSection(
        statistics.keyword_sample, "title", needs="related_keywords"
    ),
    "region_share": ReportSection(statistics.region_share, "region"),
    "top_cities": ReportSection(statistics.top_cities, "city"),
    "top_title_keywords": ReportSection(statistics.top_title_keywords, "token"),
    "quality_describe": ReportSection(statistics.quality_describe),
}


class Profile:
    """Builds the report and chart datasets for a cleaned batch from a small set of shared aggregates.

    ``cleaned`` should be materialized: the aggregations run concurrently and each scans only the columns it needs.
    """

    def __init__(
        self, cleaned: DataFrame, rules: CleaningRules = DEFAULT_RULES
    ) -> None:
        self.spark = cleaned.sparkSession
        self.rules = rules
        self.summaries = SharedSummaries(cleaned)
        self._report: DataFrame | None = None
        self._charts: dict[str, DataFrame] = {}

    def headline(self) -> DataFrame:
        """Return the batch's KPIs as a single row."""
        return statistics.compute_kpis(self.summaries)

    def measure(self) -> None:
        """Eagerly compute all summaries so that the report and chart datasets are fast to write later."""
        run_concurrently(self.spark, [self.report, self.charts])

    def report(self) -> DataFrame:
        """Return all sections in long format, one row per value.

        The USD price and related keyword sections are omitted for an unenriched batch.
        """
        if self._report is None:
            names = [
                name
                for name, section in SECTIONS.items()
                if section.needs in (None, *self.summaries.fields)
            ]
            sections = run_concurrently(
                self.spark,
                [partial(self._cells, name) for name in names],
                at_once=len(names),
            )
            self._report = conform_to_schema(union_by_name(sections), REPORT_SCHEMA)
        return self._report

    def charts(self) -> dict[str, DataFrame]:
        """Return the dataset for each chart, in order. Fields missing from the batch are treated as null."""
        builders = {
            "category_counts": charts.category_counts,
            "log_price_histogram": charts.log_price_histogram,
            "price_bucket_crosstab": partial(
                charts.price_bucket_crosstab, buckets=self.rules.price_buckets.labels
            ),
            "top_cities": statistics.top_cities,
            "region_share": statistics.region_share,
            "rating_histogram": charts.rating_histogram,
            "response_box_stats": charts.response_box_stats,
            "key_null_profile": charts.key_null_profile,
            "quality_histogram": charts.quality_histogram,
            "price_rating_points": charts.price_rating_points,
            "top_title_keywords": charts.charted_keywords,
            "maturity_counts": charts.maturity_counts,
            "usd_by_category": statistics.usd_by_category,
        }
        if not self._charts:
            tasks = [partial(builder, self.summaries) for builder in builders.values()]
            self._charts = dict(
                zip(builders, run_concurrently(self.spark, tasks, at_once=len(tasks)))
            )
        return self._charts

    def write_report(self, output_dir: str) -> DataFrame:
        """Overwrite ``output_dir`` with the :meth:`report` and return the written data."""
        self.report().write.mode("overwrite").parquet(output_dir)
        return self.spark.read.schema(REPORT_SCHEMA).parquet(output_dir)

    def write_chart_data(self, output_dir: str) -> dict[str, str]:
        """Overwrite one Parquet directory for each of the :meth:`charts` and return the paths keyed by chart name."""
        datasets = self.charts()
        paths = {
            name: f"{output_dir}/{chart_no:02d}_{name}"
            for chart_no, name in enumerate(datasets, 1)
        }
        writes = [
            partial(df.write.parquet, paths[name], mode="overwrite")
            for name, df in datasets.items()
        ]
        run_concurrently(self.spark, writes, at_once=len(writes))
        return paths

    def _cells(self, name: str) -> DataFrame:
        df = SECTIONS[name].figure(self.summaries)
        key = SECTIONS[name].key
        id_exprs = f"'{name}' AS section", f"{key or repr('')} AS item"
        if name == "keyword_sample":
            return df.selectExpr(
                *id_exprs, "'related_keywords' AS measure", "related_keywords AS text"
            )
        stack_args = [
            f"'{column}', double(`{column}`)" for column in df.columns if column != key
        ]
        return df.selectExpr(
            *id_exprs,
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (measure, value)",
        )


def write_response_outliers(cleaned: DataFrame, output_dir: str) -> DataFrame:
    """Write each category's response rate outliers with their counts and return the box plot statistics."""
    flagged_df = charts.flag_response_rate_outliers(cleaned)
    box_plot_outliers(flagged_df, ["category_label"]).write.mode("overwrite").parquet(
        output_dir
    )
    return box_plot_stats(flagged_df, ["category_label"])
