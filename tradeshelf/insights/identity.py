"""Entity resolution: find where content keys and name keys split one entity or conflate several."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lower,
    min_by,
    regexp_replace,
    struct,
)

from tradeshelf.operators.components import connected_components, edges_by_shared_link
from tradeshelf.operators.joins import join_lookup, broadcast_if_small
from tradeshelf.storage import materialize


def cluster_listings(raw_df: DataFrame) -> DataFrame:
    """Cluster listing ids transitively by shared URL, since editing a listing gives it a new id.

    ``group_id`` is the minimum id in the cluster. Ids without a URL bypass the graph and form singleton clusters.
    """
    components_df = connected_components(_build_shared_url_edges(raw_df, "id"))
    clusters_df = components_df.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    members_df = join_lookup(
        components_df, broadcast_if_small(clusters_df), ["component"]
    ).withColumnRenamed("node", "id")
    return (
        raw_df.select("id")
        .distinct()
        .join(members_df, "id", "left")
        .selectExpr(
            "id",
            "coalesce(group_id, id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def cluster_suppliers(raw_df: DataFrame) -> DataFrame:
    """Cluster supplier names transitively by normalized name or shared listing URL.

    ``main_name`` is the name with the most listings in the cluster, with ties broken by ascending name.
    """
    with_supplier_df = raw_df.filter("supplier <> ''")
    suppliers_df = materialize(
        with_supplier_df.groupBy("supplier").agg(
            count_distinct("id").alias("listings")
        ),
        "names",
    )
    normalized_df = suppliers_df.select(
        _normalize_name("supplier").alias("link"), col("supplier").alias("node")
    )
    edges_df = edges_by_shared_link(normalized_df.filter("link <> ''")).union(
        _build_shared_url_edges(with_supplier_df, "supplier")
    )
    components_df = connected_components(edges_df).withColumnRenamed("node", "supplier")
    members_df = suppliers_df.join(components_df, "supplier", "left").withColumn(
        "component", coalesce("component", "supplier")
    )
    members_df = materialize(members_df, "members")
    clusters_df = members_df.groupBy("component").agg(
        min_by("supplier", struct(-col("listings"), "supplier")).alias("main_name"),
        count("*").alias("group_size"),
    )
    return join_lookup(members_df, broadcast_if_small(clusters_df), ["component"]).drop(
        "component"
    )


def find_ambiguous_supplier_names(cleaned_df: DataFrame) -> DataFrame:
    """Return supplier names used in multiple cities, which the name-keyed dimension stores as one supplier."""
    with_city_df = cleaned_df.filter("supplier <> '' AND city <> ''")
    city_counts_df = with_city_df.groupBy("supplier", lower("city").alias("city")).agg(
        count("*").alias("here"), F.min("seq").alias("first_seq")
    )
    return (
        city_counts_df.groupBy("supplier")
        .agg(
            F.sum("here").alias("listings"),
            count("*").alias("cities"),
            min_by("city", "first_seq").alias("first_city"),
            (F.sum("here") - min_by("here", "first_seq")).alias("listings_elsewhere"),
        )
        .filter("cities > 1")
    )


def _build_shared_url_edges(raw_df: DataFrame, node_col: str) -> DataFrame:
    return edges_by_shared_link(
        raw_df.filter("url <> ''").selectExpr("url AS link", f"{node_col} AS node")
    )


def _normalize_name(name_col: str) -> Column:
    return lower(regexp_replace(name_col, "[^A-Za-z0-9]+", ""))
