"""Test column expressions against hand-computed results and against Python, NumPy and pandas."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, parse_json
from pyspark.sql.types import ArrayType

from tests.awkward import INF, NAN
from tests.support import make_df
from tradeshelf.cleaning.rules import MATURITY_BANDS, PRICE_BUCKETS, RESPONSE_TIERS
from tradeshelf.functions import numbers, payloads, text
from tradeshelf.schemas import DOUBLE, TEXT, columns


def apply_column_function(spark, function, data_type, inputs):
    df = make_df(spark, columns(x=data_type), [(value,) for value in inputs])
    return [result for (result,) in df.select(function(col("x"))).collect()]


def assert_cases(spark, function, data_type, cases):
    assert (
        dict(zip(cases, apply_column_function(spark, function, data_type, cases)))
        == cases
    )


def test_parse_price_extracts_first_unsigned_number(spark):
    cases = {
        "₹1,25,000 / piece": 125000.0,
        "Rs. 99.50": 99.5,
        "₹500 - ₹900": 500.0,
        "₹2.5 Lakh": 2.5,
        "-40": 40.0,
        "₹100 50 kg": 10050.0,
        "1\xa0200": 1.0,
        ".75": 75.0,
        "१२३": None,
        "Get Latest Price": None,
        "": None,
        None: None,
    }
    assert_cases(spark, text.parse_price, TEXT, cases)


def test_parse_number_accepts_only_well_formed_decimal_strings(spark):
    valid_cases = {" 4.5 ": 4.5, "+3": 3.0, "-1e3": -1000.0, ".5": 0.5, "5.": 5.0}
    invalid_cases = dict.fromkeys(
        ["1,200.0", "88%", "12d", "1f", "NaN", "Infinity", "0x10", "1\n", ".", "", None]
    )
    assert_cases(spark, text.parse_number, TEXT, valid_cases | invalid_cases)


def test_parse_iso_date_is_strict(spark):
    invalid_dates = [
        "2026-02-30",
        "2026-3-7",
        "2026-03-07 ",
        "2026-03-07\n",
        "2026-03-07T00:00",
        "0000-01-01",
        "",
        None,
    ]
    assert_cases(
        spark,
        text.parse_iso_date,
        TEXT,
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_dates),
    )


def test_content_key_hashes_null_as_none_string(spark):
    keys = apply_column_function(
        spark,
        lambda part: text.content_key(lit("a"), lit("b"), part),
        TEXT,
        ["c", None, "None"],
    )
    assert keys[0] == "2e077b3ec5932a"
    assert keys[1] == keys[2]


def test_all_whitespace_characters_are_stripped_and_collapsed(spark):
    spaces = [
        char
        for char in map(chr, range(0x3001))
        if char.isspace() and char not in "\x1c\x1d\x1e\x1f"
    ]
    padded = [f"{char}a{char}{char}b{char}" for char in spaces]
    assert apply_column_function(spark, text.strip_space, TEXT, [*padded, None]) == [
        *(item.strip() for item in padded),
        "",
    ]
    assert apply_column_function(spark, text.collapse_space, TEXT, [*padded, None]) == [
        "a b"
    ] * len(spaces) + [""]


def test_lookup_phrase_counts_code_points_and_keeps_punctuation(spark):
    cases = {
        "CNC Lathe\xa0Machine Tool": "lathe machine",
        "Kit, LED": "kit,",
        "🔥🔥 Kit": None,
        "": None,
        None: None,
    }
    assert_cases(spark, text.lookup_phrase, TEXT, cases)


def test_title_tokens_keep_duplicates_and_split_on_accented_characters(spark):
    cases = {
        "The Mélange yarn FOR yarn 20mm of": ["lange", "yarn", "yarn", "20mm"],
        "": [],
        None: None,
    }
    assert_cases(spark, text.title_tokens, TEXT, cases)


def test_format_price_rounds_half_to_even(spark):
    cases = {
        2.5: "₹2 / kg",
        3.5: "₹4 / kg",
        1234567.0: "₹1,234,567 / kg",
        None: "Get Latest Price",
    }
    assert_cases(
        spark, lambda price: text.format_price(price, lit("kg")), DOUBLE, cases
    )


def test_round_exact_matches_python_on_near_ties(spark):
    rng = random.Random(1)
    amounts = [rng.randrange(-(10**9), 10**9) / 4 * 0.012 for _ in range(20_000)]
    amounts += [
        0.005,
        0.015,
        0.125,
        0.375,
        2.675,
        69701.25 * 0.012,
        2.0**46 + 0.125,
        2.0**45 + 2.0**-7,
        1e308,
    ]
    assert apply_column_function(
        spark, lambda x: numbers.round_exact(x, 2), DOUBLE, amounts
    ) == [round(x, 2) for x in amounts]


@settings(max_examples=15, deadline=None, derandomize=True)
@given(
    st.lists(st.floats(allow_nan=False), min_size=50, max_size=100), st.integers(0, 9)
)
def test_round_exact_matches_python_on_any_double(spark, amounts, places):
    rounded = apply_column_function(
        spark, lambda x: numbers.round_exact(x, places), DOUBLE, amounts
    )
    assert rounded == [round(x, places) for x in amounts]


def test_half_even_and_half_away_rounding_modes(spark):
    amounts = [n / 1000 for n in range(-3000, 3000, 5)]
    assert apply_column_function(
        spark, lambda x: numbers.round_half_even(x, 2), DOUBLE, amounts
    ) == list(np.round(amounts, 2))
    half_away_sql = ", ".join(
        numbers.round_half_away(value, 2)
        for value in ("0.125D", "-0.125D", "double(NULL)")
    )
    assert tuple(spark.sql(f"SELECT {half_away_sql}").first()) == (0.13, -0.13, None)


def test_clamp_and_finite_preserve_nulls(spark):
    assert_cases(
        spark,
        lambda x: numbers.clamp(x, 1.0, 5.0),
        DOUBLE,
        {0.2: 1.0, 3.0: 3.0, 7.0: 5.0, None: None},
    )
    assert apply_column_function(
        spark, numbers.finite, DOUBLE, [1.0, NAN, INF, -INF, None]
    ) == [1.0, None, None, None, None]


@pytest.mark.parametrize("bands", [PRICE_BUCKETS, RESPONSE_TIERS, MATURITY_BANDS])
def test_bands_match_pandas_cut_at_bin_edges(spark, bands):
    points = [
        edge + offset for edge in bands.edges for offset in (-0.01, 0.0, 0.01)
    ] + [NAN]
    expected = pd.cut(
        points, bands.edges, labels=bands.labels, right=bands.include_upper
    )
    assert apply_column_function(spark, bands.label, DOUBLE, points) == [
        None if pd.isna(label) else label for label in expected
    ]


def test_bands_reject_unsorted_edges():
    with pytest.raises(ValueError):
        numbers.Bands((0, 5, 3), ("a", "b"))


def test_parse_json_strict_accepts_only_one_complete_value_matching_schema(spark):
    # The invalid payloads are synthetic.
    invalid = [
        "[1",
        "[1]]",
        "[1] x",
        "[1],[2]",
        "[1,]",
        "['a']",
        "[NaN]",
        '{"a": 1}',
        "null",
        '""',
        " ",
        None,
    ]
    invalid += [
        '[{"word":"bad"}]],"x":[1',
        '[1]],"x":[[1]',
        "[1]]}}",
        '[1]]},"envelope":{"x":[[2]',
        '[1]],"x":[["',
    ]
    cases = dict.fromkeys(["[]", ' \n[1, {"a": null}] '], True) | dict.fromkeys(
        invalid, False
    )
    assert_cases(
        spark,
        lambda x: payloads.parse_json_strict(
            x, ArrayType(payloads.ANY_JSON)
        ).isNotNull(),
        TEXT,
        cases,
    )


def test_json_values_are_not_coerced(spark):
    json_values = ["5", "5.5", '"5"', "true", "null", "3000000000"]

    def extract(function):
        return apply_column_function(
            spark, lambda x: function(parse_json(x)), TEXT, json_values
        )

    assert extract(payloads.json_text) == [None, None, "5", None, None, None]
    assert extract(payloads.json_number) == [5.0, 5.5, None, None, None, 3e9]
    assert extract(payloads.json_integer) == [5, None, None, None, None, None]
