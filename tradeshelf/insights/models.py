"""Models that impute missing listing categories and prices.

Each model is a table of per-feature statistics. Training is an aggregation and scoring is a join, so
neither the vocabulary nor the set of categories has to fit on one machine. Only integer values are summed,
which makes the results independent of row order and partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    explode_outer,
    expr,
    isnotnull,
    lit,
    lower,
    percentile_approx,
    regexp_extract_all,
    rint,
    substring,
    when,
)

from tradeshelf.cleaning.rules import DEFAULT_RULES, CleaningRules
from tradeshelf.functions.numbers import clamp
from tradeshelf.operators.joins import join_lookup, join_summary
from tradeshelf.operators.ranking import count_by, most_frequent
from tradeshelf.storage import materialize

# Ids are hashes, so splitting on the last hex digit gives a deterministic holdout of 3/16 of the listings.
TEST_ID_SUFFIXES = ("0", "1", "2")
# Supplier, state and order quantity are excluded because they did not reduce the holdout error.
PRICE_FEATURE_COLUMNS = ("category", "unit")
# Number of uninformative prior observations added to each feature, which down-weights rare features.
_SMOOTHING_PSEUDOCOUNT = 2
# Controls how strongly features with low price variance outweigh the others.
_WEIGHT_EXPONENT = 4
# Log prices and weights are quantized to integer thousandths.
_QUANTIZATION_STEPS = 1000


def build_category_examples(listings: DataFrame) -> DataFrame:
    """Return each listing's ``role`` (``train``, ``test`` or ``unlabelled``), category and ``features``."""
    split = _assign_split(col("category") != "", "unlabelled")
    return listings.select("id", split, "category", _tokenize_title().alias("features"))


def fit_category_rules(train_df: DataFrame) -> DataFrame:
    """Fit a decision list that maps each title token to its most frequent category and a smoothed confidence."""
    counts_df = count_by(
        train_df.withColumn("feature", explode("features")),
        ["feature", "category"],
        "n",
    )
    return counts_df.groupBy("feature").agg(
        expr("min_by(category, struct(-n, category)) AS implied"),
        expr(f"max(n) / (sum(n) + {_SMOOTHING_PSEUDOCOUNT}) AS confidence"),
    )


def predict_categories(listings: DataFrame) -> DataFrame:
    """Assign each listing a ``role`` and the ``predicted_category`` of its highest-confidence title token.

    Titles with no known token fall back to ``baseline``, the most frequent training category.
    """
    examples_df = materialize(build_category_examples(listings), "examples")
    train_df = examples_df.filter("role = 'train'")
    feature_stats_df = _join_model_features(examples_df, fit_category_rules(train_df))
    best_rule_df = feature_stats_df.groupBy("id", "role", "category").agg(
        expr("max(struct(confidence, implied)) AS best")
    )
    baseline_df = most_frequent(train_df, "category", "n", 1).selectExpr(
        "category AS baseline"
    )
    return join_lookup(best_rule_df, baseline_df, []).selectExpr(
        "id",
        "role",
        "category",
        "coalesce(best.implied, baseline) AS predicted_category",
        "baseline",
    )


def evaluate_category_accuracy(predictions_df: DataFrame) -> DataFrame:
    """Return one row with the test-set accuracy of the model and of the majority-class baseline."""
    return predictions_df.filter("role = 'test'").selectExpr(
        "count(*) AS test_rows",
        "avg(int(category = predicted_category)) AS accuracy",
        "avg(int(category = baseline)) AS baseline_accuracy",
    )


def build_price_examples(listings: DataFrame) -> DataFrame:
    """Return each listing's ``role`` (``train``, ``test`` or ``unpriced``), category, price and ``features``."""
    categorical_features = array(
        *(concat_ws("=", lit(f"@{name}"), name) for name in PRICE_FEATURE_COLUMNS)
    )
    features = concat(_tokenize_title(), categorical_features).alias("features")
    return listings.select(
        "id",
        _assign_split(isnotnull("price"), "unpriced"),
        "category",
        "price",
        features,
    )


def fit_price_model(train_df: DataFrame) -> DataFrame:
    """Fit each feature's mean log price (``level``) and a ``weight`` that decreases with its variance."""
    sums_df = (
        train_df.selectExpr(
            "explode(features) AS feature",
            f"rint(log10(price) * {_QUANTIZATION_STEPS}) AS y",
        )
        .groupBy("feature")
        .agg(
            expr("count(*) AS n"),
            expr("sum(y) AS total"),
            expr("sum(y * y) AS squares"),
        )
    )
    # The prior observations have a variance of 1 on the log10 scale (one order of magnitude).
    sum_sq_dev = f"(squares - total * total / n) / {_QUANTIZATION_STEPS**2}"
    variance = clamp(
        expr(
            f"({sum_sq_dev} + {_SMOOTHING_PSEUDOCOUNT}) / (n - 1 + {_SMOOTHING_PSEUDOCOUNT})"
        ),
        0.05,
        5.0,
    )
    weight = rint(_QUANTIZATION_STEPS * F.pow(variance, -_WEIGHT_EXPONENT))
    return sums_df.select(
        "feature", expr("rint(total / n) AS level"), weight.alias("weight")
    )


def estimate_prices(
    listings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Assign each listing a ``role`` and an ``estimated_price`` from the weighted mean log price of its features.

    ``listings`` must have repaired prices. Listings with no known feature fall back to the mean training log price.
    """
    examples_df = materialize(build_price_examples(listings), "examples")
    train_df = examples_df.filter("role = 'train'")
    feature_stats_df = _join_model_features(examples_df, fit_price_model(train_df))
    weighted_mean_df = feature_stats_df.groupBy("id", "role", "category", "price").agg(
        expr("sum(weight * level) / sum(weight) AS level")
    )
    global_mean_df = train_df.selectExpr(
        f"avg(rint(log10(price) * {_QUANTIZATION_STEPS})) AS overall"
    )
    estimate = expr(
        f"rint(pow(10, coalesce(level, overall) / {_QUANTIZATION_STEPS}) * 100) / 100"
    )
    estimates_df = join_lookup(weighted_mean_df, global_mean_df, []).withColumn(
        "estimated_price", clamp(estimate, *rules.price_range)
    )
    return estimates_df.drop("level", "overall")


def evaluate_price_error(estimates_df: DataFrame) -> DataFrame:
    """Return one row with the test-set mean absolute log10 error of the model and of a baseline.

    The baseline predicts the category's median training price, or the global median for an unseen category.
    It is only used for comparison, so approximate medians are sufficient.
    """
    train_df = estimates_df.filter("role = 'train'")
    median = percentile_approx("price", 0.5)
    category_medians_df = train_df.groupBy("category").agg(median.alias("median"))
    test_df = join_lookup(
        estimates_df.filter("role = 'test'"), category_medians_df, ["category"]
    )
    return join_lookup(test_df, train_df.agg(median.alias("overall")), []).selectExpr(
        "count(*) AS test_rows",
        "avg(abs(log10(estimated_price / price))) AS log_error",
        "avg(abs(log10(coalesce(median, overall) / price))) AS baseline_log_error",
    )


def _assign_split(has_target: Column, unlabelled_role: str) -> Column:
    split = when(substring("id", -1, 1).isin(*TEST_ID_SUFFIXES), "test").otherwise(
        "train"
    )
    return when(has_target, split).otherwise(unlabelled_role).alias("role")


def _tokenize_title() -> Column:
    """Return the distinct lowercased tokens of the title, in any Unicode script."""
    title = lower(coalesce("title", lit("")))
    return array_distinct(regexp_extract_all(title, lit(r"[\pL\pM\pN]{2,}"), 0))


def _join_model_features(examples_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Explode each example's features and join them to the model's per-feature statistics."""
    features_df = examples_df.withColumn("feature", explode_outer("features")).drop(
        "features"
    )
    return join_summary(features_df, model_df, ["feature"])
