"""Test enrichment and cleaning against hand-computed expected values."""

from dataclasses import replace

import pytest

from tests.awkward import NAN, RUN_IDS, listing
from tests.support import make_df, records, values
from tradeshelf.cleaning import checks, steps
from tradeshelf.cleaning.rules import DEFAULT_RULES
from tradeshelf.enrichment import lookups
from tradeshelf.enrichment.enrich import Lookups, enrich
from tradeshelf.operators.constraints import ConstraintError
from tradeshelf.plans.prepare import prepare
from tradeshelf.schemas import (
    CLEAN_LISTINGS,
    KEYWORD_RESPONSES,
    LONG,
    RAW_LISTINGS,
    SCRAPE_RUNS,
    TEXT,
    columns,
)


@pytest.fixture(scope="module")
def no_answers(spark):
    runs_df = make_df(spark, SCRAPE_RUNS, [])
    responses_df = make_df(spark, KEYWORD_RESPONSES, [])
    return Lookups(
        lookups.exchange_rates(runs_df),
        lookups.related_words(responses_df),
        lookups.country_facts(runs_df),
    )


def test_deduplication_keeps_first_record_even_if_less_complete(spark):
    raw_df = make_df(
        spark,
        RAW_LISTINGS,
        [
            listing(9, "a", price=5.0),
            listing(3, "a"),
            listing(5, "a", RUN_IDS[1], price=7.0),
        ],
    )
    assert values(steps.clean(raw_df), "seq", "price", "quality_score") == [
        (3, None, 40.0)
    ]
    assert values(steps.clean(raw_df, per=["run_id"]), "seq", "price") == [
        (3, None),
        (5, 7.0),
    ]


def test_prices_are_recovered_only_when_missing_and_then_range_checked(spark):
    cases = [
        (0.99, None, (None, True, None)),
        (1.0, None, (1.0, False, "<1K")),
        (5e7, None, (5e7, False, ">10L")),
        (5e7 + 0.01, None, (None, True, None)),
        (None, "₹0", (None, True, None)),
        (0.5, "₹200", (None, True, None)),
        (NAN, "₹1,000", (1000.0, False, "1K–10K")),
        (None, "Ask", (None, False, None)),
    ]
    rows = [
        listing(seq, "a", price=price, price_raw=text)
        for seq, (price, text, _) in enumerate(cases)
    ]
    raw_df = make_df(spark, RAW_LISTINGS, rows)
    repaired_rows = values(
        steps.repair_prices(raw_df), "seq", "price", "price_anomaly", "price_bucket"
    )
    assert [row[1:] for row in repaired_rows] == [case[2] for case in cases]


def test_enrichment_uses_unrepaired_price_and_defaults_for_empty_lookups(
    spark, no_answers
):
    rows = [
        listing(1, "a", price_raw="₹100"),
        listing(2, "b", price=1e9),
        listing(3, "c", price=69701.25),
    ]
    cleaned_df = prepare(make_df(spark, RAW_LISTINGS, rows), no_answers)
    assert cleaned_df.dtypes == make_df(spark, CLEAN_LISTINGS, []).dtypes
    assert values(cleaned_df, "seq", "price", "price_usd") == [
        (1, 100.0, None),
        (2, None, 1.2e7),
        (3, 69701.25, 836.41),
    ]
    fallbacks = values(
        cleaned_df, "related_keywords", "country_region", "country_subregion"
    )
    assert set(fallbacks) == {("", "Asia", "Southern Asia")}


def test_partial_schema_with_string_prices_is_scored_on_available_columns(
    spark, no_answers
):
    partial_schema = columns(
        seq=LONG, run_id=TEXT, id=TEXT, title=TEXT, supplier=TEXT, price=TEXT
    )
    raw_df = make_df(
        spark,
        partial_schema,
        [(1, "r", "a", "A", "", "12d"), (2, "r", "b", "B", "S", " 250 ")],
    )
    cleaned_df = steps.clean(enrich(raw_df, no_answers))
    assert values(cleaned_df, "seq", "price_usd", "quality_score") == [
        (1, None, 66.7),
        (2, 3.0, 100.0),
    ]
    assert set(values(cleaned_df, "currency", "city", "region")) == {
        ("INR", "", "Other")
    }
    assert {"rating", "response_tier", "supplier_maturity"}.isdisjoint(
        cleaned_df.columns
    )


def test_rules_can_be_overridden(spark):
    rules = replace(
        DEFAULT_RULES,
        price_range=(10, 20),
        category_labels={},
        region_states={"Coast's": ('"Goa"',)},
    )
    raw_df = make_df(
        spark,
        RAW_LISTINGS,
        [listing(1, "a", price=21.0, category="textile-fabric", state='"Goa"')],
    )
    [row] = records(steps.clean(raw_df, rules))
    assert (row["price_anomaly"], row["category_label"], row["region"]) == (
        True,
        "textile-fabric",
        "Coast's",
    )


def test_deduplicate_requires_ordering_columns(spark):
    with pytest.raises(ValueError, match="ordering columns"):
        steps.deduplicate(make_df(spark, columns(id=TEXT), [("a",)]))


def test_validation_reports_totals_and_rejects_duplicate_ids(spark):
    raw_df = make_df(
        spark,
        RAW_LISTINGS,
        [listing(1, "a", price=5.0), listing(2, "a"), listing(3, "b")],
    )
    totals = checks.validate_cleaned(raw_df, steps.clean(raw_df))
    assert totals == dict(
        rows_in=3,
        rows_out=2,
        duplicates_removed=1,
        priced_pct=50.0,
        avg_quality_score=50.0,
    )
    with pytest.raises(ConstraintError):
        checks.validate_cleaned(raw_df, steps.clean_rows(raw_df))
