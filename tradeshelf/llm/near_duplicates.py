"""Near-duplicate clustering using locality-sensitive hashing (LSH) over banded SetSketch registers.

Documents with identical shingle sets are deduplicated first. The rest share a *bucket* if all registers in a band
match. A candidate pair from a bucket becomes an edge if its sketches pass a likelihood test and its exact similarity
meets the threshold.

To avoid enumerating all pairs in a bucket, each member is first compared with the member that has the minimum id. This
connects a cluster of duplicates of any size in linear time. Only members that remain in different clusters are then
compared pairwise, in tiles of bounded size, so no edge that could change a cluster is skipped. Each tile verifies its
own pairs and emits only edges that merge two clusters, so it outputs fewer edges than it has rows.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, expr, lit, struct

from tradeshelf.llm.arrays import segment_ids, concat_ranges, find_segment_bounds
from tradeshelf.llm.batches import map_groups, map_slices, pack_records, unpack_records
from tradeshelf.llm.set_sketch import REGISTER_DTYPE, JointLikelihood, SetSketch
from tradeshelf.llm.shingles import ExactShingleSets, shingle_sets
from tradeshelf.llm.tables import store, stores_its_result
from tradeshelf.llm.words import text_bytes
from tradeshelf.operators.components import connected_components
from tradeshelf.operators.dedup import keep_first
from tradeshelf.operators.joins import join_lookup, broadcast_if_small

_PAIR_BATCH_SIZE = 2**14
_SHINGLES_PER_GROUP = 2**20
_SHINGLE_RECORD_DTYPE = np.dtype([("shingle", "<u8"), ("doc_id", "<i8")])


@dataclass(frozen=True)
class SimilarityRule:
    """The Jaccard similarity threshold and the LSH search parameters.

    With the defaults, a pair exactly at the threshold shares no band with probability 1e-6, and is rejected by the
    sketch test (at ``deviations`` standard deviations) with probability 3e-7. Both false-negative rates fall quickly
    above the threshold. ``tile_shingles`` and ``crowd_rows`` only control how the work is partitioned.
    """

    shingle_words: int = 5
    similarity_percent: int = 75
    bands: int = 51
    band_registers: int = 5
    deviations: float = 5.0
    tile_shingles: int = 2**18
    crowd_rows: int = 128

    @property
    def sketch(self) -> SetSketch:
        """A sketch with enough registers for all bands."""
        return SetSketch(self.bands * self.band_registers)

    def reached(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs whose intersection and union sizes meet the similarity threshold."""
        return (100 * intersection >= self.similarity_percent * union) & (union > 0)


@stores_its_result
def find_near_duplicates(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the minimum id in the connected component, and the document with that id is kept. Only
    ``doc_id`` and ``text`` are read. Null, empty and blank texts have no shingles and match nothing. Rows that share an
    id are treated as one document with the edges of all their texts, and each gets an output row. A row with a null id
    matches nothing, has a null component and is kept. Empty input returns an empty DataFrame.
    """
    texts = documents.select(col("doc_id").cast("long"), "text").toDF("doc_id", "text")
    sketches = store(_compute_sketches(texts, rule), "sketches")
    eligible = sketches.filter("set_digest IS NOT NULL")
    distinct_sets = store(
        keep_first(eligible, ["set_digest"], ["doc_id"]), "distinct-sets"
    )
    exact_matches = join_lookup(
        eligible,
        distinct_sets.selectExpr("set_digest", "doc_id AS a"),
        ["set_digest"],
        "inner",
    )

    members = store(_assign_lsh_buckets(distinct_sets, rule), "buckets")
    candidate_ids = broadcast_if_small(
        store(members.select("doc_id").distinct(), "candidate-ids")
    )
    verifier = _PairVerifier(
        store(
            distinct_sets.drop("set_digest").join(candidate_ids, "doc_id", "left_semi"),
            "candidate-sketches",
        ),
        store(texts.join(candidate_ids, "doc_id", "left_semi"), "candidate-texts"),
        rule,
    )
    non_hub_members = members.filter("doc_id <> hub")
    hub_edges = verifier.confirmed(
        verifier.likely(
            non_hub_members.selectExpr("hub AS a", "doc_id AS b").distinct()
        )
    )
    clusters = connected_components(hub_edges).toDF("doc_id", "component")
    cross_edges = verifier.links_across_groups(
        non_hub_members.filter("bucket_rows > 2"), clusters
    )

    edges = (
        clusters.toDF("b", "a")
        .unionByName(cross_edges)
        .unionByName(exact_matches.selectExpr("a", "doc_id AS b"))
    )
    components = connected_components(edges).toDF("doc_id", "component")
    min_ids = components.groupBy("component").agg(F.min("doc_id").alias("least"))
    labelled = join_lookup(
        sketches, join_lookup(components, min_ids, ["component"], "inner"), ["doc_id"]
    )
    result = labelled.selectExpr(
        "doc_id", "n_shingles", "coalesce(least, doc_id) AS component_id"
    )
    return result.withColumn("kept", expr("doc_id <=> component_id"))


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep one document per cluster found by :func:`find_near_duplicates`, with all columns unchanged.

    Rows that share an id are deduplicated to the one whose text sorts first. All rows with a null id are kept.
    """
    duplicate_ids = (
        find_near_duplicates(documents, rule).filter("NOT kept").select("doc_id")
    )
    rows = documents.filter("doc_id IS NOT NULL").select(
        "doc_id", struct("*").alias("row")
    )
    ranked = rows.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY doc_id ORDER BY row.text NULLS LAST) AS place",
    )
    deduplicated = ranked.filter("place = 1").join(duplicate_ids, "doc_id", "left_anti")
    return deduplicated.select("row.*").union(documents.filter("doc_id IS NULL"))


def _compute_sketches(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        sets = shingle_sets(batch["text"], rule.shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        registers = rule.sketch.of(
            np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), len(sets)
        )
        is_eligible = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False) & (
            sizes > 0
        )
        yield {
            "doc_id": batch["doc_id"],
            "n_shingles": sizes,
            "set_digest": [
                hashlib.sha256(shingles).digest()[:16] if eligible else None
                for shingles, eligible in zip(sets, is_eligible)
            ],
            "registers": [row.tobytes() for row in registers],
        }

    return map_slices(
        texts,
        sketch_batch,
        "doc_id long, n_shingles long, set_digest binary, registers binary",
    )


def _assign_lsh_buckets(sketches: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return the members of all non-singleton LSH buckets, with the bucket's size and its minimum id as ``hub``."""
    band_bytes = rule.band_registers * REGISTER_DTYPE.itemsize
    keys = ", ".join(
        f"xxhash64({n}, substring(registers, {n * band_bytes + 1}, {band_bytes}))"
        for n in range(rule.bands)
    )
    banded = sketches.selectExpr("doc_id", f"explode(array({keys})) AS bucket")
    buckets = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("hub"), count("*").alias("bucket_rows")
    )
    return join_lookup(
        banded,
        buckets.filter("bucket_rows > 1").hint("shuffle_hash"),
        ["bucket"],
        "inner",
    )


@dataclass(frozen=True)
class _PairVerifier:
    """Verifies candidate pairs (``a``, ``b``) using the sketches and texts of the documents that share a bucket."""

    sketches: DataFrame
    texts: DataFrame
    rule: SimilarityRule

    def likely(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs whose sketches pass the likelihood-ratio test."""
        rule = self.rule

        def filter_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            registers = (_registers(batch[f"{side}_registers"]) for side in "ab")
            yield batch.filter(
                _passes_likelihood_test(
                    rule,
                    *registers,
                    *(batch[f"{side}_n_shingles"].to_numpy() for side in "ab"),
                )
            )

        return map_slices(
            _join_pair_details(pairs, self.sketches), filter_batch, "a long, b long"
        )

    def confirmed(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs whose exact Jaccard similarity meets the threshold."""
        rule = self.rule

        def filter_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            sets = ExactShingleSets(
                pa.concat_arrays([batch["a_text"], batch["b_text"]]), rule.shingle_words
            )
            overlaps = (
                sets.overlaps(row, np.array([len(batch) + row]))
                for row in range(len(batch))
            )
            yield batch.filter(
                np.concatenate([rule.reached(*sizes) for sizes in overlaps])
            )

        return map_slices(
            _join_pair_details(pairs, self.texts), filter_batch, "a long, b long"
        )

    def links_across_groups(self, members: DataFrame, clusters: DataFrame) -> DataFrame:
        """Return enough verified edges to merge all known clusters that have near-duplicates in a shared bucket."""
        rule = self.rule
        sizes = self.sketches.groupBy("doc_id").agg(F.sum("n_shingles").alias("size"))
        members = join_lookup(members, broadcast_if_small(clusters), ["doc_id"]).join(
            sizes, "doc_id"
        )
        members = _find_multi_cluster_buckets(
            members.withColumn("component", coalesce("component", "doc_id")), rule
        )
        is_oversized = col("outsiders") > rule.crowd_rows
        if not members.filter(is_oversized).isEmpty():
            candidates = self._without_loners(members.filter(is_oversized))
            members = _find_multi_cluster_buckets(
                members.filter(~is_oversized).unionByName(candidates), rule
            )
        tiles = _assign_tiles(
            members.join(self.sketches, "doc_id").join(self.texts, "doc_id")
        )
        return map_groups(
            tiles,
            ["tile", "side"],
            lambda batch: _find_edges_in_tiles(batch, rule),
            "a long, b long",
        )

    def _without_loners(self, candidates: DataFrame) -> DataFrame:
        """Prune members that have too many unique shingles to meet the threshold with anything in their bucket.

        Boilerplate and heavily edited copies put many non-matching documents into the same buckets. This exact filter
        removes them in linear time: at threshold ``t``, the intersection of a matching pair must be at least
        ``t / (1 + t)`` of the sum of the two set sizes.
        """
        percent = self.rule.similarity_percent
        members = candidates.join(
            self._private_shingles(candidates.select("doc_id", "size").distinct()),
            "doc_id",
            "left",
        )
        members = members.filter(
            f"private IS NULL OR 100 * (size - private) >= {percent} * size"
        )
        min_sizes = members.groupBy("bucket").agg(
            expr("min(if(private IS NULL, 0, size)) AS smallest")
        )
        can_match = f"private IS NULL OR {100 + percent} * (size - private) >= {percent} * (size + smallest)"
        return (
            join_lookup(members, min_sizes, ["bucket"], "inner")
            .filter(can_match)
            .select(*candidates.columns)
        )

    def _private_shingles(self, sizes: DataFrame) -> DataFrame:
        """Count the shingles unique to each of the given documents. Ids with multiple texts are excluded."""
        shingle_words = self.rule.shingle_words
        sizes = store(sizes, "crowd")
        group_count = math.ceil(
            sizes.agg(F.sum("size")).first()[0] / _SHINGLES_PER_GROUP
        )

        def partition_shingles(batch: pa.RecordBatch) -> Iterator[dict]:
            sets = shingle_sets(batch["text"], shingle_words)
            records = np.empty(sum(map(len, sets)), _SHINGLE_RECORD_DTYPE)
            records["shingle"] = np.concatenate(sets)
            records["doc_id"] = np.repeat(
                batch["doc_id"].to_numpy(), [len(shingles) for shingles in sets]
            )
            # Two records prove that a shingle is shared, so emit at most two per batch to limit skew from boilerplate.
            records = records[np.argsort(records["shingle"])]
            bounds = find_segment_bounds(records["shingle"])
            records = records[
                concat_ranges(bounds[:-1], np.minimum(np.diff(bounds), 2))
            ]
            yield dict(
                zip(
                    ["group", "parcel"],
                    pack_records(
                        records, (records["shingle"] % group_count).astype(np.int64)
                    ),
                )
            )

        def count_unique(batch: pa.RecordBatch) -> Iterator[dict]:
            records, _ = unpack_records(
                batch["parcel"].to_pylist(), _SHINGLE_RECORD_DTYPE
            )
            order = np.argsort(records["shingle"])
            bounds = find_segment_bounds(records["shingle"][order])
            doc_ids = records["doc_id"][order[bounds[:-1][np.diff(bounds) == 1]]]
            yield dict(
                zip(["doc_id", "private"], np.unique(doc_ids, return_counts=True))
            )

        texts = self.texts.join(
            broadcast_if_small(sizes.select("doc_id")), "doc_id", "left_semi"
        )
        packed_shingles = map_slices(
            texts, partition_shingles, "group long, parcel binary"
        )
        unique_counts = map_groups(
            packed_shingles, ["group"], count_unique, "doc_id long, private long"
        )
        partial_counts = unique_counts.withColumn("texts", lit(0)).union(
            texts.selectExpr("doc_id", "0", "1")
        )
        totals = (
            partial_counts.groupBy("doc_id")
            .sum("private", "texts")
            .toDF(*partial_counts.columns)
        )
        return store(totals.filter("texts = 1").drop("texts"), "private-shingles")


def _join_pair_details(pairs: DataFrame, details: DataFrame) -> DataFrame:
    for side in "ab":
        renamed = details.toDF(
            *(
                side if name == "doc_id" else f"{side}_{name}"
                for name in details.columns
            )
        )
        pairs = pairs.join(renamed, side)
    return pairs


def _find_multi_cluster_buckets(members: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return the members of buckets that span multiple clusters, with per-bucket statistics.

    ``main`` is the largest cluster and ``outsiders`` is the number of members outside it. ``inner_blocks`` and
    ``outer_blocks`` are the numbers of half-tile blocks needed for the members inside and outside it, respectively.
    """
    members = members.select("bucket", "doc_id", "component", "size")
    weight = F.sum((col("size") + rule.sketch.size // 2) / rule.tile_shingles).alias(
        "weight"
    )
    clusters = members.groupBy("bucket", "component").agg(
        count("*").alias("rows"), weight
    )
    largest = F.max(struct("rows", "component", "weight"))
    buckets = clusters.groupBy("bucket").agg(
        largest["component"].alias("main"),
        (F.sum("rows") - largest["rows"]).alias("outsiders"),
        ceil(largest["weight"]).alias("inner_blocks"),
        ceil(F.sum("weight") - largest["weight"]).alias("outer_blocks"),
    )
    return store(
        join_lookup(members, buckets.filter("outsiders > 0"), ["bucket"], "inner"),
        "mixed-buckets",
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each bucket's members into blocks and replicate them to tiles for pairwise comparison.

    Outer blocks (members outside the largest cluster) are numbered first, then inner blocks. A tile pairs an outer
    block with itself or with any other block.
    """
    inner = "outer_blocks + pmod(xxhash64(doc_id), inner_blocks)"
    outer = "pmod(xxhash64(doc_id), outer_blocks)"
    blocks = members.selectExpr(
        "*",
        f"IF(component = main, {inner}, {outer}) AS block",
        "explode(sequence(0, outer_blocks + IF(component = main, 0, inner_blocks) - 1)) AS other",
    )
    tile_key = "xxhash64(bucket, least(block, other), greatest(block, other)) AS tile"
    detail_columns = "doc_id", "component", "n_shingles", "registers", "text"
    return blocks.selectExpr(
        tile_key, "int(sign(block - other)) AS side", *detail_columns
    )


def _find_edges_in_tiles(batch: pa.RecordBatch, rule: SimilarityRule) -> Iterator[dict]:
    """Yield the verified edges that merge clusters within each tile.

    Rows on side -1 are compared with rows on side 1. In a single-block tile (side 0), each row is compared with the
    rows after it.
    """
    tile, side, doc_ids, cluster, sizes = (
        column.to_numpy().copy() for column in batch.columns[:5]
    )
    registers = _registers(batch["registers"])
    sets = ExactShingleSets(batch["text"], rule.shingle_words)
    tile_ends, side_ends = (
        bounds[1:][segment_ids(bounds)]
        for bounds in (find_segment_bounds(tile), find_segment_bounds(tile, side))
    )
    rows, edges = np.arange(len(batch)), []
    first_candidate = np.where(side == 0, rows + 1, side_ends)
    pair_counts = tile_ends - first_candidate
    for start, end in pairwise(
        find_segment_bounds(np.cumsum(pair_counts) // _PAIR_BATCH_SIZE)
    ):
        a, b = np.repeat(rows[start:end], pair_counts[start:end]), concat_ranges(
            first_candidate[start:end], pair_counts[start:end]
        )
        can_merge = (cluster[a] != cluster[b]) & rule.reached(
            np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
        )
        a, b = a[can_merge], b[can_merge]
        is_likely = _passes_likelihood_test(
            rule, registers[a], registers[b], sizes[a], sizes[b]
        )
        a, b = a[is_likely], b[is_likely]
        for segment_start, segment_end in pairwise(find_segment_bounds(a)):
            row = a[segment_start]
            candidates = b[segment_start:segment_end]
            candidates = candidates[cluster[candidates] != cluster[row]]
            for neighbour in candidates[rule.reached(*sets.overlaps(row, candidates))]:
                if cluster[neighbour] != cluster[row]:
                    cluster[cluster == cluster[neighbour]] = cluster[row]
                    edges.append((doc_ids[row], doc_ids[neighbour]))
    yield {"a": [a for a, _ in edges], "b": [b for _, b in edges]}


def _passes_likelihood_test(
    rule: SimilarityRule,
    left: np.ndarray,
    right: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
) -> np.ndarray:
    """Run a one-sided likelihood-ratio test of the null hypothesis that the similarity is at least the threshold."""
    likelihood = JointLikelihood(rule.sketch, left, right, left_sizes, right_sizes)
    estimate = likelihood.estimate()
    threshold = rule.similarity_percent / 100
    return (estimate >= threshold) | (
        2 * (likelihood.at(estimate) - likelihood.at(threshold)) <= rule.deviations**2
    )


def _registers(column: pa.Array) -> np.ndarray:
    return text_bytes(column)[0].view(REGISTER_DTYPE).reshape(len(column), -1)
