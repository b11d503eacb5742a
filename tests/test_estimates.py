"""Test approximate aggregations against exact results and evaluate models on held-out rows."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from math import log10
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql.functions import col, substring, when

from tests.awkward import awkward_tables, listing
from tests.support import (
    JOBS,
    make_df,
    records,
    run_reference_sql,
    values,
    write_tables,
)
from tradeshelf.cleaning.steps import clean
from tradeshelf.insights import models
from tradeshelf.schemas import RAW_LISTINGS
from tradeshelf.sources.tables import Tables
from tradeshelf.specs import has_spec


def make_long_tailed_listings(count=60_000):
    """Generate listings with enough distinct prices and words to force every sketch to approximate."""
    rng = np.random.default_rng(11)
    words = rng.zipf(1.15, (count, 3))
    prices = rng.lognormal(8, 2, count).round(2).tolist()
    return [
        listing(
            n,
            str(n),
            str(n % 3),
            category="a",
            supplier=str(words[n, 0]),
            price=prices[n],
        )
        | {"title": " ".join(f"ww{word}" for word in words[n])}
        for n in range(count)
    ]


@pytest.fixture(scope="module", params=["sample", "awkward", "long tail", "empty"])
def data_dir(request, tmp_path_factory):
    if request.param == "sample":
        return str(request.getfixturevalue("sample_data") / "sf0.01")
    factories = {
        "awkward": awkward_tables,
        "long tail": lambda: {"raw_listings": make_long_tailed_listings()},
        "empty": dict,
    }
    return write_tables(tmp_path_factory.mktemp("in"), **factories[request.param]())


def test_only_sketch_and_model_jobs_lack_reference_sql():
    sketch_jobs = {
        "approx_price_quantiles",
        "approx_distinct_counts",
        "approx_frequent_keywords",
    }
    model_jobs = {"predict_category", "estimate_missing_prices"}
    assert {name for name in JOBS if not has_spec(name)} == sketch_jobs | model_jobs


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    prices = defaultdict(list)
    for row in run_reference_sql("clean_batch", data_dir):
        if row["category_label"] is not None and row["price"] is not None:
            prices[row["category_label"]].append(row["price"])
    estimates = values(JOBS["approx_price_quantiles"](spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (label, pct) for label in sorted(prices) for pct in (10, 25, 50, 75, 90)
    ]
    for label, pct, n, price in estimates:
        sorted_prices = sorted(prices[label])
        tolerance = 0.001 * n + 1
        assert n == len(sorted_prices) and price in sorted_prices
        assert (
            bisect_left(sorted_prices, price) - tolerance
            <= n * pct / 100
            <= bisect_right(sorted_prices, price) + tolerance
        )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    rows = run_reference_sql("clean_records", data_dir)
    estimates = records(JOBS["approx_distinct_counts"](spark, data_dir))
    assert Counter(row["run_id"] for row in estimates) == Counter(
        {row["run_id"] for row in rows} | {None}
    )
    for estimate in estimates:
        run_rows = [row for row in rows if estimate["run_id"] in (None, row["run_id"])]
        assert estimate["records"] == len(run_rows)
        for name, column in {
            "listings": "id",
            "suppliers": "supplier",
            "cities": "city",
        }.items():
            assert estimate[name] == pytest.approx(
                len({row[column] for row in run_rows} - {None}), rel=0.05
            )


def test_frequent_keywords_include_common_tokens_and_exclude_rare_tokens(
    spark, data_dir
):
    tokens = [
        row
        for row in run_reference_sql("title_tokens", data_dir)
        if row["category"] is not None
    ]
    totals = Counter(row["category"] for row in tokens)
    exact_counts = Counter((row["category"], row["token"]) for row in tokens)
    estimates = values(JOBS["approx_frequent_keywords"](spark, data_dir))
    assert {
        pair for pair, n in exact_counts.items() if n >= 0.01 * totals[pair[0]]
    } <= {row[:2] for row in estimates}
    for category, token, occurrences, total in estimates:
        assert total == totals[category]
        assert (
            exact_counts[category, token]
            >= 0.005 * total
            >= abs(occurrences - exact_counts[category, token])
        )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_category_model_beats_majority_class_baseline_on_held_out_rows(
    spark, sample_data, scale
):
    rows = records(JOBS["predict_category"](spark, str(sample_data / scale)))
    train_counts = Counter(row["category"] for row in rows if row["role"] == "train")
    test_rows = [row for row in rows if row["role"] == "test"]
    baseline_accuracy = mean(
        row["category"] == train_counts.most_common(1)[0][0] for row in test_rows
    )
    assert (
        mean(row["category"] == row["predicted_category"] for row in test_rows)
        >= baseline_accuracy + 0.3
    )
    assert all(row["predicted_category"] in train_counts for row in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_price_model_beats_category_median_baseline_on_held_out_rows(
    spark, sample_data, scale
):
    data_dir = str(sample_data / scale)
    category_by_id = {
        row["id"]: row["category"]
        for row in run_reference_sql("first_records", data_dir)
    }
    rows = records(JOBS["estimate_missing_prices"](spark, data_dir))
    train_prices = defaultdict(list)
    for row in rows:
        if row["role"] == "train":
            train_prices[category_by_id[row["id"]]].append(row["price"])
    medians = {name: median(prices) for name, prices in train_prices.items()}
    global_median = median(sum(train_prices.values(), []))
    test_rows = [row for row in rows if row["role"] == "test"]
    baseline_error = mean(
        abs(log10(medians.get(category_by_id[row["id"]], global_median) / row["price"]))
        for row in test_rows
    )
    assert (
        mean(abs(log10(row["estimated_price"] / row["price"])) for row in test_rows)
        <= 0.9 * baseline_error
    )
    assert len(rows) == len(category_by_id) and all(
        1 <= row["estimated_price"] <= 5e7 for row in rows
    )


def test_predictions_are_independent_of_test_labels_and_row_order(spark, sample_data):
    listings = clean(Tables(spark, str(sample_data / "sf0.001")).read("raw_listings"))
    is_held_out = substring("id", -1, 1).isin(*models.TEST_ID_SUFFIXES)
    for model, label_col, prediction_col, wrong_label in [
        (models.predict_categories, "category", "predicted_category", "wrong"),
        (models.estimate_prices, "price", "estimated_price", 7.0),
    ]:
        corrupted_df = listings.withColumn(
            label_col, when(is_held_out, wrong_label).otherwise(col(label_col))
        ).repartition(7)
        assert values(model(corrupted_df), "id", prediction_col) == values(
            model(listings), "id", prediction_col
        )


def test_models_fall_back_for_unseen_listings_and_return_null_without_training_data(
    spark,
):
    rows = [
        listing(1, "a", title="Pump", category="pumps", unit="pc", price=100.0),
        listing(2, "0", title="PUMP", category="other", unit="kg", price=5.0),
        listing(3, "b", title=None, category=""),
    ]
    listings = make_df(spark, RAW_LISTINGS, rows)
    predicted = models.predict_categories(listings)
    estimated = models.estimate_prices(listings)
    assert values(predicted, "role", "predicted_category") == [
        (role, "pumps") for role in ("test", "train", "unlabelled")
    ]
    assert values(estimated, "role", "estimated_price") == [
        (role, 100.0) for role in ("test", "train", "unpriced")
    ]
    assert values(models.evaluate_category_accuracy(predicted)) == [(1, 0.0, 0.0)]
    assert values(models.evaluate_price_error(estimated)) == [
        (1, pytest.approx(log10(20)), pytest.approx(log10(20)))
    ]
    no_train_df = listings.filter("id <> 'a'")
    assert (
        values(models.predict_categories(no_train_df), "predicted_category")
        == [(None,)] * 2
    )
    assert (
        values(models.estimate_prices(no_train_df), "estimated_price") == [(None,)] * 2
    )
