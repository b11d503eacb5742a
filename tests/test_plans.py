"""Test the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id, struct

from tests.awkward import key, listing
from tests.support import (
    JOBS,
    assert_same_rows,
    get_physical_plan,
    records,
    run_reference_sql,
    fixed_shuffle_partitions,
    values,
    write_tables,
)
from tradeshelf.operators.dedup import keep_last
from tradeshelf.operators.joins import join_lookup, broadcast_if_small
from tradeshelf.plans.prepare import clean_feed


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return str(sample_data / "sf0.001")


def test_cleaning_deduplicates_map_side_before_single_shuffle(spark, data_dir):
    plan = get_physical_plan(clean_feed(spark, data_dir))
    _, before_shuffle = plan.split("Exchange")
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)


def test_category_counts_prunes_unused_columns(spark, data_dir):
    plan = get_physical_plan(JOBS["category_counts"](spark, data_dir))
    assert "ReadSchema: struct<seq:bigint,id:string,category:string>" in plan


def test_http_status_filter_is_pushed_down_and_pages_are_parsed_once(spark, data_dir):
    plan = get_physical_plan(JOBS["cards_to_listings"](spark, data_dir))
    assert "LessThan(http_status,400)" in plan
    assert plan.count("MapInArrow") == plan.count("Exchange") == 1


def test_each_api_response_is_parsed_once(spark, data_dir):
    assert (
        get_physical_plan(JOBS["enrich_listings"](spark, data_dir)).count("from_json")
        == 3
    )


@pytest.mark.parametrize(
    "name", ["top_cities", "top_title_keywords", "top_suppliers", "keyword_sample"]
)
def test_top_k_reports_avoid_global_sort(spark, data_dir, name):
    plan = get_physical_plan(JOBS[name](spark, data_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "enrich_listings",
        "null_profile",
        "category_summary",
        "price_describe",
        "rating_histogram",
        "constraint_violations",
    ],
)
def test_plan_has_no_cross_join_python_udf_or_percentile_aggregate(
    spark, data_dir, name
):
    plan = get_physical_plan(JOBS[name](spark, data_dir))
    assert not re.search(
        r"CartesianProduct|NestedLoopJoin|EvalPython|percentile\(", plan
    )


def test_broadcast_hint_applies_only_to_lookups_known_to_be_small(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    lookup_path = str(tmp_path / "a 100% small lookup")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.range(100).write.parquet(lookup_path)
    df = session.range(1000)
    lookup_df = session.read.parquet(lookup_path)
    assert "BroadcastHashJoin" in get_physical_plan(
        join_lookup(df, broadcast_if_small(lookup_df), ["id"])
    )
    assert "Broadcast" not in get_physical_plan(
        join_lookup(df, broadcast_if_small(session.range(10**12)), ["id"])
    )
    monkeypatch.setattr("tradeshelf.operators.joins.BROADCAST_FILE_BYTES", 100)
    assert "Broadcast" not in get_physical_plan(
        join_lookup(df, broadcast_if_small(lookup_df), ["id"])
    )


@pytest.mark.parametrize(
    "name",
    [
        "clean_listings",
        "live_collect",
        "category_price_outliers",
        "supplier_alias_groups",
    ],
)
def test_results_match_reference_sql_with_broadcast_disabled(
    spark, data_dir, monkeypatch, name
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("tradeshelf.operators.joins.BROADCAST_FILE_BYTES", 0)
    assert_same_rows(
        records(JOBS[name](session, data_dir)), run_reference_sql(name, data_dir)
    )


def test_skewed_partition_is_split_when_lookup_is_too_large_to_broadcast(spark):
    session = spark.newSession()
    # Scale Spark's size thresholds down to match the test data.
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
        "spark.sql.shuffle.partitions": "32",
    }.items():
        session.conf.set(name, value)
    ids_df = session.range(0, 90_000, numPartitions=16)
    skewed_df = ids_df.selectExpr(
        "md5(string(id))", "string(if(id % 3 = 0, 0, id)) AS key"
    )
    lookup_df = keep_last(
        session.range(50_000).selectExpr("string(id) AS key", "id"), ["key"], ["id"]
    )
    joined_df = join_lookup(skewed_df, lookup_df, ["key"])
    rows_per_task = joined_df.groupBy(spark_partition_id()).agg(
        count("*"), F.max(struct("*"))
    )
    partition_sizes = [row[1] for row in rows_per_task.collect()]
    assert "skew=true" in get_physical_plan(rows_per_task)
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 9_000


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("category_counts", "listings"),
        ("maturity_counts", "listings"),
        ("region_share", "listings"),
        ("category_region_usd", "listings"),
        ("region_summary", "total_listings"),
        ("supplier_ranking", "listing_count"),
        ("null_profile", "null_pct"),
        ("key_null_profile", "null_pct"),
    ],
)
def test_rankings_are_sorted_descending(spark, data_dir, name, column):
    metric_values = [row[column] for row in JOBS[name](spark, data_dir).collect()]
    assert len(metric_values) > 1 and metric_values == sorted(
        metric_values, reverse=True
    )


def test_long_edit_chain_resolves_to_one_group_across_partitions(spark, tmp_path):
    listing_ids = [key(str(number)) for number in range(400)]
    rows = [
        listing(
            2 * number + offset,
            listing_id,
            supplier=f"firm {listing_id}",
            url=f"https://shop.example/{number + offset}",
        )
        for number, listing_id in enumerate(listing_ids)
        for offset in (0, 1)
    ]
    input_dir = write_tables(tmp_path, raw_listings=rows)
    with fixed_shuffle_partitions(spark, 16):
        listings = values(
            JOBS["listing_identity_groups"](spark, input_dir), "group_id", "group_size"
        )
        suppliers = values(
            JOBS["supplier_alias_groups"](spark, input_dir), "main_name", "group_size"
        )
    assert listings == [(min(listing_ids), 400)] * 400
    assert suppliers == [(f"firm {min(listing_ids)}", 400)] * 400
