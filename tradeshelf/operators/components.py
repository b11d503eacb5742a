"""Connected components using union-find within partitions and graph contraction across them.

In each iteration, every partition runs union-find on its local edges to build a forest. A node that appears in several
partitions links its roots, and those links become the edges of the next iteration. Edges are partitioned by their
larger endpoint and each tree is rooted at its smallest node, under an ordering that is re-randomized every iteration.
The graph therefore shrinks by a constant fraction of its nodes per iteration regardless of topology, and the loop ends
when no edges remain. Each iteration is materialized on shared storage to truncate lineage and tolerate executor loss.
"""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from tradeshelf.operators.joins import join_lookup, join_summary
from tradeshelf.storage import materialize, release

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A task flushes its union-find forest once it reaches this many nodes, to bound memory usage.
MAX_FOREST_NODES = 500_000


def edges_by_shared_link(memberships: DataFrame) -> DataFrame:
    """Build edges (``a``, ``b``) connecting the ``node`` values that share a ``link``.

    Each node is connected only to the smallest node of its link, so a link shared by n nodes yields n - 1 edges
    instead of all pairs.
    """
    node_ranges = memberships.groupBy("link").agg(
        F.min("node").alias("hub"), F.max("node").alias("last")
    )
    with_hubs = join_summary(
        memberships, node_ranges.filter("hub <> last").drop("last"), ["link"], "inner"
    )
    return with_hubs.filter("node <> hub").selectExpr("hub AS a", "node AS b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` (``a``, ``b``) with a ``component``, identified by one of its member nodes.

    Self-loops are ignored.
    """
    iterations = []
    while not iterations or edges.count():
        iterations.append(
            materialize(_roots_by_node(edges, seed=len(iterations)), "roots")
        )
        edges = iterations[-1].selectExpr(
            "roots[0] AS a", "explode(slice(roots, 2, size(roots))) AS b"
        )

    labels = iterations.pop()
    for iteration_roots in reversed(iterations):
        previous_labels = labels
        root_mapping = previous_labels.selectExpr("node AS root", "roots AS final")
        joined = join_lookup(
            iteration_roots.selectExpr("node", "roots[0] AS root"),
            root_mapping,
            ["root"],
        )
        labels = materialize(
            joined.selectExpr("node", "coalesce(final, array(root)) AS roots"), "labels"
        )
        release(iteration_roots, previous_labels)
    return labels.selectExpr("node", "roots[0] AS component")


def _roots_by_node(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node with the roots of the trees that contain it, at most one per forest."""
    node_type = edges.schema["a"].dataType.simpleString()
    # The first iteration uses the natural node order, which resolves a star centered on its smallest node in one step.
    sort_keys = {name: xxhash64(lit(seed), name) if seed else lit(0) for name in "ab"}
    endpoints = [
        struct(sort_key.alias("draw"), col(name).alias("node"))
        for name, sort_key in sort_keys.items()
    ]
    oriented = edges.filter("a <> b").select(
        least(*endpoints).alias("low"), greatest(*endpoints).alias("high")
    )
    partitioned = (
        oriented.hint("rebalance", "high")
        .selectExpr("low.*", "high.*")
        .toDF("a_draw", "a", "b_draw", "b")
    )
    local_roots = partitioned.mapInArrow(
        _union_find, f"node {node_type}, root {node_type}"
    )
    return local_roots.groupBy("node").agg(
        sort_array(collect_set("root")).alias("roots")
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[tuple, tuple] = {}

    def find_root(node: tuple) -> tuple:
        while (parent := parents.setdefault(node, node)) != node:
            grandparent = parents[parent]
            parents[node] = grandparent
            node = grandparent
        return node

    def flush(node_type: pa.DataType) -> pa.RecordBatch:
        nodes = [node for _, node in parents]
        roots = [find_root(node)[1] for node in parents]
        parents.clear()
        return pa.record_batch(
            {"node": pa.array(nodes, node_type), "root": pa.array(roots, node_type)}
        )

    for batch in batches:
        for a_sort_key, a, b_sort_key, b in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            min_root, max_root = sorted(
                (find_root((a_sort_key, a)), find_root((b_sort_key, b)))
            )
            parents[max_root] = min_root
        if len(parents) >= MAX_FOREST_NODES:
            yield flush(batch["a"].type)
    if parents:
        yield flush(batch["a"].type)
