"""Transform raw records into the cleaned listings table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tradeshelf.cleaning.rules import DEFAULT_RULES, CleaningRules
from tradeshelf.cleaning.steps import clean_rows, deduplicate
from tradeshelf.enrichment.enrich import Lookups, enrich
from tradeshelf.sources.tables import Tables

BY_RUN = ("run_id",)


def prepare(
    raw_df: DataFrame,
    lookups: Lookups | None = None,
    rules: CleaningRules = DEFAULT_RULES,
    per: Sequence[str] = (),
    own_lookups: Sequence[Callable[[DataFrame], DataFrame]] = (),
    few_repeats: bool = False,
    in_place: bool = False,
) -> DataFrame:
    """Deduplicate, enrich (if ``lookups`` is given), apply the custom ``own_lookups`` and clean.

    ``raw_df`` is a single batch, or several identified by the ``per`` columns. Enrichment handles each record
    independently, so deduplicating first gives the same result and keeps duplicates out of its joins.
    ``few_repeats`` and ``in_place`` are passed to :func:`deduplicate`.
    """
    df = deduplicate(raw_df, per, few_repeats, in_place)
    if lookups is not None:
        df = enrich(df, lookups)
    for lookup in own_lookups:
        df = lookup(df)
    return clean_rows(df.drop(*({"run_id", "scraped_at"} - set(per))), rules)


def clean_feed(
    spark: SparkSession, data_dir: str, enriched: bool = False, per: Sequence[str] = ()
) -> DataFrame:
    """Read and clean the feed in ``data_dir``. The service logs are read only if ``enriched`` is true."""
    tables = Tables(spark, data_dir)
    return prepare(
        tables.read("raw_listings"),
        Lookups.from_logs(tables) if enriched else None,
        per=per,
    )
