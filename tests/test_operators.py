"""Test the generic operators against brute-force reference implementations."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, count

from tests.awkward import INF, NAN
from tests.support import make_df, records, fixed_shuffle_partitions, values
from tradeshelf.operators import constraints, distributions, merge
from tradeshelf.operators.components import connected_components, edges_by_shared_link
from tradeshelf.operators.dedup import keep_first, keep_last
from tradeshelf.operators.joins import join_lookup
from tradeshelf.operators.quantiles import summarize
from tradeshelf.operators.ranking import most_frequent
from tradeshelf.operators.shape import conform_to_schema
from tradeshelf.schemas import DOUBLE, INT, LONG, TEXT, columns

GROUPED_SCHEMA = columns(group=TEXT, x=DOUBLE)
MERGE_POLICY = merge.MergePolicy(
    "key", replace=("replaced",), replace_unless_null=("refreshed",)
)
TARGET_SCHEMA = columns(key=TEXT, kept=INT, replaced=INT, refreshed=INT)


@pytest.fixture(scope="module")
def samples():
    rng = np.random.default_rng(3)
    return {
        "prices": rng.lognormal(8, 3, 2001).round(2).tolist(),
        "both signs": [
            *rng.normal(0, 1e-3, 500).tolist(),
            0.0,
            -0.0,
            5e-324,
            -1e150,
            1e150,
        ],
        "crowded": [1000 + step * 2.0**-30 for step in range(3000)],
        "mostly copies": [7.0] * 900 + [1.0, 50.0, 60.0, 60.0],
        "tenths": (rng.integers(10, 51, 1000) / 10).tolist(),
        "constant": [4.0, 4.0],
        None: [3.0],
    }


@pytest.fixture(scope="module")
def sample_rows(spark, samples):
    rows = [(group, x) for group, numbers in samples.items() for x in [*numbers, None]]
    return make_df(spark, GROUPED_SCHEMA, [*rows, ("no values", None)]).repartition(5)


def test_keep_first_and_last_preserve_entire_rows(spark):
    duplicate_rows = [("a", 2, "full"), ("a", 1, None), (None, 4, "p"), (None, 3, "q")]
    df = make_df(spark, columns(key=TEXT, seq=INT, x=TEXT), duplicate_rows)
    assert values(keep_first(df, ["key"], ["seq"])) == [(None, 3, "q"), ("a", 1, None)]
    assert values(keep_last(df, ["key"], ["seq"])) == [(None, 4, "p"), ("a", 2, "full")]


def test_join_lookup_is_null_safe_and_preserves_unmatched_rows(spark):
    df = make_df(spark, columns(key=TEXT), [("a",), ("a",), ("",), (None,)])
    lookup_df = make_df(spark, columns(key=TEXT, x=INT), [("a", 1), (None, 2)])
    assert values(join_lookup(df, lookup_df, ["key"])) == [
        (None, 2),
        ("", None),
        ("a", 1),
        ("a", 1),
    ]
    assert (
        values(join_lookup(df, lookup_df.filter("x > 5").drop("key"), []), "x")
        == [(None,)] * 4
    )


def test_conform_to_schema_adds_missing_columns_and_nulls_failed_casts(spark):
    df = make_df(spark, columns(extra=TEXT, n=DOUBLE), [("x", 1e20), ("y", 2.0)])
    assert values(conform_to_schema(df, columns(absent=TEXT, n=INT))) == [
        (None, None),
        (None, 2),
    ]


def test_most_frequent_breaks_ties_by_value(spark):
    df = make_df(spark, columns(x=TEXT), [(letter,) for letter in "ccbbBBa"])
    assert values(most_frequent(df, "x", "n", 2)) == [(1, "B", 2), (2, "b", 2)]


def test_exact_quantiles_match_numpy(sample_rows, samples):
    probabilities = {f"p{pct}": pct / 100 for pct in (0, 1, 10, 33, 50, 90, 100)}
    result = {
        row["group"]: row
        for row in records(
            summarize(sample_rows, ["group"], "x", probabilities, n=count("x"))
        )
    }
    assert result.pop("no values") == {"group": "no values", "n": 0} | dict.fromkeys(
        probabilities
    )
    for group, numbers in samples.items():
        expected = np.quantile(numbers, list(probabilities.values()))
        assert [result[group][name] for name in probabilities] == pytest.approx(
            expected, rel=1e-14, abs=0
        )


def test_exact_quantiles_without_groups_and_with_infinities(spark):
    df = make_df(spark, GROUPED_SCHEMA, [("a", x) for x in (-INF, 1.0, 2.0, INF, INF)])
    summary_df = summarize(
        df, [], "x", {"low": 0, "mid": 0.5, "high": 0.9}, n=count("*")
    )
    assert values(summary_df) == [(5, -INF, 2.0, INF)]


def test_histogram_matches_numpy(sample_rows, samples):
    bins = records(
        distributions.histogram(sample_rows, ["group"], col("x"), 20).orderBy("bin_no")
    )
    assert len(bins) == 20 * len(samples)
    for group, numbers in samples.items():
        counts, edges = np.histogram(numbers, 20)
        group_bins = [row for row in bins if row["group"] == group]
        assert [row["n"] for row in group_bins] == counts.tolist()
        assert [row["bin_low"] for row in group_bins] == edges[:-1].tolist()


def test_box_plot_stats_follow_iqr_rule(sample_rows, samples):
    fences_df = distributions.with_outlier_fences(sample_rows, ["group"], col("x"))
    stats_by_group = {
        row["group"]: row
        for row in records(distributions.box_plot_stats(fences_df, ["group"]))
    }
    for group, numbers in samples.items():
        q1, q3 = np.quantile(numbers, [0.25, 0.75])
        low = min(q1, min(x for x in numbers if x >= q1 - 1.5 * (q3 - q1)))
        high = max(q3, max(x for x in numbers if x <= q3 + 1.5 * (q3 - q1)))
        stats = stats_by_group[group]
        assert (stats["n"], stats["whisker_low"], stats["whisker_high"]) == (
            len(numbers),
            low,
            high,
        )
        assert stats["outliers_low"] == sum(x < low for x in numbers)
        assert stats["outliers_high"] == sum(x > high for x in numbers)
    outliers_df = distributions.box_plot_outliers(fences_df, ["group"]).filter(
        "group = 'mostly copies'"
    )
    assert values(outliers_df, "value", "side", "n") == [
        (1.0, "low", 1),
        (50.0, "high", 1),
        (60.0, "high", 2),
    ]


def test_null_shares_count_nan_but_not_empty_strings(spark):
    df = make_df(
        spark, GROUPED_SCHEMA, [("", NAN), (None, None), ("a", 1.0), ("b", NAN)]
    )
    assert values(distributions.null_shares(df, ["group", "x"])) == [
        ("group", 25.0),
        ("x", 75.0),
    ]


def generate_random_changes(seed):
    rng = random.Random(seed)

    def generate_fields():
        return [rng.choice([None, rng.randrange(1000)]) for _ in range(3)]

    target_rows = [(str(key), *generate_fields()) for key in range(30)]
    return target_rows, [
        (str(rng.randrange(15, 60)), *generate_fields(), seq) for seq in range(200)
    ]


def upsert_sequentially(target_rows, changes):
    table = {key: fields for key, *fields in target_rows}
    for key, kept, replaced, refreshed, _ in changes:
        existing = table.setdefault(key, [kept, replaced, refreshed])
        table[key] = [
            existing[0],
            replaced,
            existing[2] if refreshed is None else refreshed,
        ]
    return sorted((key, *fields) for key, fields in table.items())


def test_upsert_of_merged_changes_matches_sequential_upserts(spark):
    target_rows, changes = generate_random_changes(1)
    changes_df = merge.add_change_stamps(
        make_df(spark, columns(TARGET_SCHEMA, at=LONG), changes[::-1]),
        col("at"),
        MERGE_POLICY,
    )
    net_changes_query = merge.merge_changes_sql(
        "{changes}", TARGET_SCHEMA.names, MERGE_POLICY
    )
    upsert_query = merge.upsert_sql(
        "{table}", f"({net_changes_query})", TARGET_SCHEMA.names, MERGE_POLICY
    )
    upserted_df = spark.sql(
        upsert_query,
        table=make_df(spark, TARGET_SCHEMA, target_rows),
        changes=changes_df,
    )
    assert values(upserted_df) == upsert_sequentially(target_rows, changes)
    assert values(
        spark.sql(upsert_query, table=upserted_df, changes=changes_df)
    ) == values(upserted_df)


def test_merge_changes_is_commutative_associative_and_idempotent(spark):
    _, changes = generate_random_changes(2)
    changes_df = merge.add_change_stamps(
        make_df(spark, columns(TARGET_SCHEMA, at=LONG), changes),
        col("at"),
        MERGE_POLICY,
    ).drop("at")
    partials = [
        merge.merge_changes(
            changes_df.filter(f"_last_at % 3 {condition}"), MERGE_POLICY
        )
        for condition in ("> 0", "< 2")
    ]
    assert values(
        merge.merge_changes(partials[0].union(partials[1]), MERGE_POLICY),
        *TARGET_SCHEMA.names,
    ) == upsert_sequentially([], changes)


def test_constraint_checks_report_each_violation(spark):
    df = make_df(
        spark,
        columns(key=TEXT, link=TEXT),
        [("a", "x"), ("a", None), ("b", "y"), (None, "x"), (None, "x")],
    )
    parent_df = make_df(spark, columns(link=TEXT), [("x",)])
    duplicates_df = constraints.find_duplicate_keys(df, "key")
    assert values(duplicates_df) == [("repeated_key", "a", "2")]
    assert values(
        constraints.find_rule_violations(df, "key", [constraints.not_null("link")])
    ) == [("null_link", "a", None)]
    assert values(
        constraints.find_foreign_key_violations(df, "key", "link", parent_df, "unknown")
    ) == [("unknown", "b", "y")]
    with pytest.raises(constraints.ConstraintError, match="repeated_key: 1"):
        constraints.require_none([duplicates_df])


def to_sorted_groups(pairs):
    groups = {}
    for member, label in pairs:
        groups.setdefault(label, set()).add(member)
    return sorted(map(sorted, groups.values()))


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_connected_components_on_chain_star_and_random_graphs(spark, partitions):
    rng = random.Random(5)
    edges = [(f"chain{n:03d}", f"chain{n + 1:03d}") for n in range(200)]
    edges += [("hub", f"spoke{n}") for n in range(300)] * 2
    edges += [(f"n{rng.randrange(150)}", f"m{rng.randrange(150)}") for _ in range(130)]
    labels = {node: node for edge in edges for node in edge}
    for a, b in edges:
        labels = {
            node: labels[a] if current == labels[b] else current
            for node, current in labels.items()
        }

    with fixed_shuffle_partitions(spark, partitions):
        actual = values(
            connected_components(
                make_df(spark, columns(a=TEXT, b=TEXT), [*edges, ("x", "x")])
            )
        )
    assert len(actual) == len(labels)
    assert to_sorted_groups(actual) == to_sorted_groups(labels.items())


def test_shared_link_produces_star_graph_instead_of_all_pairs(spark):
    members = [("shared", f"n{number:03d}") for number in range(100)] + [
        ("own", "n005")
    ] * 2
    edges = edges_by_shared_link(make_df(spark, columns(link=TEXT, node=TEXT), members))
    assert values(edges) == [("n000", f"n{number:03d}") for number in range(1, 100)]
