"""Exact similarity links among vectors in hash-prefix buckets too large for a comparison window.

Each such bucket (a ``run``) gets a pivot. A vector within the threshold angle of the pivot of its
longest run is a *member* of the dense cluster (``crowd``) around that pivot. Other vectors that share
a run with a member are *candidates* of the cluster, unless the triangle inequality rules out any
link. Vectors within half the angle of the pivot are *inner*: they all link with each other, so those
links are counted without comparison. Only pairs with an *outer* vector are compared, in tiles, and
once rather than in every pass.

Vectors with no nearby pivot become outer members of a fallback cluster for each of their runs.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    size,
    transform,
    when,
    xxhash64,
)

from pulsemill.llm.ragged import lengths_to_offsets, parent_indices
from pulsemill.llm.vectors import (
    LINK_COUNTS_SCHEMA,
    find_similar_in_tile,
    count_links,
    normalize_embeddings,
)
from pulsemill.operators.skew import salted_join
from pulsemill.scratch import checkpoint_to_parquet

# Maximum number of vectors averaged into a run's pivot. The choice of pivot does not affect the links.
_PIVOT_VECTORS = 64
# Angle tolerance in radians, well above floating-point rounding error.
_MARGIN = 1e-5
# Bit flags of the ``kind`` column.
_MEMBER, _OUTER = 1, 2
_MEMBERSHIP_KINDS = range(4)
_VECTOR_COLUMNS = ["node", "copies", "embedding"]


@dataclass(frozen=True)
class DenseClusters:
    """Cluster assignments. ``seats`` has a ``kind`` per node and cluster. ``seated`` has each node's
    vector, all its clusters (``sits``), and the clusters of which it is a member (``belongs``).
    """

    seats: DataFrame
    seated: DataFrame
    threshold: float

    def tallies(self, block_rows: int) -> DataFrame:
        """Count all links of members with members or candidates, as ``LINK_COUNTS_SCHEMA`` rows."""
        kind = col("kind")
        is_inner = col("kind") < _OUTER
        block_counts = [
            ceil(count_if(kind == k) / block_rows).cast("int")
            for k in _MEMBERSHIP_KINDS
        ]
        totals = self.seats.groupBy("crowd").agg(
            array(*block_counts).alias("blocks"),
            F.sum(when(is_inner, col("copies"))).alias("inner"),
            F.sum(when(kind == _MEMBER, col("copies"))).alias("inner_members"),
            F.min(when(kind == _MEMBER, col("node"))).alias("root"),
        )
        assignments = checkpoint_to_parquet(
            salted_join(self.seats, checkpoint_to_parquet(totals), ["crowd"])
        )
        member_links = when(kind == _MEMBER, col("inner") - col("copies"))
        inner_counts = assignments.filter(is_inner & col("root").isNotNull()).select(
            "node", coalesce(member_links, "inner_members").alias("linked"), "root"
        )
        threshold = self.threshold
        tiles = self._tiles(assignments).groupBy("crowd", "lower", "upper")
        return inner_counts.union(
            checkpoint_to_parquet(
                tiles.applyInArrow(
                    lambda t: _count_cluster_links(t, threshold), LINK_COUNTS_SCHEMA
                )
            )
        )

    def _tiles(self, assignments: DataFrame) -> DataFrame:
        """Replicate each vector once per block that it must be compared with, based on its kind."""
        kind = col("kind")
        block_counts = col("blocks")

        def get_block_ids(other_kind: int) -> Column:
            needs_comparison = kind.bitwiseOR(other_kind) == _MEMBER | _OUTER
            placeholders = array_repeat(
                lit(0), block_counts[other_kind] * needs_comparison.cast("int")
            )
            return transform(
                placeholders, lambda _, i: i * len(_MEMBERSHIP_KINDS) + other_kind
            )

        block_id = (
            pmod(xxhash64("node"), block_counts[kind]) * len(_MEMBERSHIP_KINDS) + kind
        )
        other_block_ids = concat(*map(get_block_ids, _MEMBERSHIP_KINDS))
        return (
            assignments.select(
                "crowd",
                "node",
                block_id.alias("block"),
                other_block_ids.alias("others"),
            )
            .filter(size("others") > 0)
            .join(self.seated, "node")
            .withColumn("other", explode("others"))
            .withColumn("lower", least("block", "other"))
            .withColumn("upper", greatest("block", "other"))
            .drop("others", "other")
        )


def find_dense_clusters(vectors: DataFrame, threshold: float) -> DenseClusters:
    """Cluster checkpointed vectors by their ``runs``: structs of ``length``, ``run`` and ``place``."""
    max_angle = math.acos(threshold)
    angle = col("angle")
    run = col("run")
    outer_flag = when(angle > max_angle / 2 - _MARGIN, _OUTER).otherwise(0)
    pivots = checkpoint_to_parquet(
        vectors.select("embedding", inline("runs"))
        .filter(col("place") % ceil(col("length") / _PIVOT_VECTORS) == 0)
        .groupBy("run")
        .applyInArrow(_compute_pivot, "run long, pivot array<double>")
    )
    longest_run = array_max("runs")["run"].alias("run")
    nodes = checkpoint_to_parquet(
        _with_pivot_angle(
            vectors.select(
                *_VECTOR_COLUMNS, longest_run, col("runs.run").alias("runs")
            ),
            pivots,
        )
        .withColumn("home", when(angle <= max_angle, run))
        .drop("run")
    )
    is_member = col("home").isNotNull()
    node_runs = nodes.select("node", "copies", "home", explode("runs").alias("run"))
    run_clusters = checkpoint_to_parquet(
        node_runs.filter(is_member).select("run", col("home").alias("host")).distinct()
    )
    candidate_clusters = checkpoint_to_parquet(
        salted_join(node_runs, run_clusters, ["run"])
        # Pair members of different clusters in one direction only, so they are compared once.
        .filter(~is_member | (col("host") < col("home")))
        .groupBy("node")
        .agg(collect_set("host").alias("hosts"))
        .join(nodes.select(_VECTOR_COLUMNS), "node")
    )
    candidates = _with_pivot_angle(
        candidate_clusters.select(*_VECTOR_COLUMNS, explode("hosts").alias("run")),
        pivots,
    )

    def assign_cluster(df: DataFrame, cluster_id: Column, kind: Column) -> DataFrame:
        return df.select(
            "node", "copies", cluster_id.alias("crowd"), kind.alias("kind")
        )

    assignments = checkpoint_to_parquet(
        assign_cluster(nodes.filter(is_member), 2 * col("home"), _MEMBER + outer_flag)
        .union(
            assign_cluster(
                candidates.filter(angle <= 2 * max_angle + _MARGIN), 2 * run, outer_flag
            )
        )
        .union(
            assign_cluster(
                node_runs.filter(~is_member), 2 * run + 1, lit(_MEMBER | _OUTER)
            )
        )
    )
    member_cluster = when(col("kind").bitwiseAND(_MEMBER) > 0, col("crowd"))
    cluster_lists = collect_list("crowd").alias("sits"), collect_list(
        member_cluster
    ).alias("belongs")
    assigned_nodes = (
        assignments.groupBy("node")
        .agg(*cluster_lists)
        .join(nodes.select(_VECTOR_COLUMNS), "node")
    )
    return DenseClusters(assignments, checkpoint_to_parquet(assigned_nodes), threshold)


def filter_unseen_pairs(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, before: float = math.inf
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs of a tile not already covered by a cluster with an id below ``before``."""
    (assigned_ids, assigned_offsets), (member_ids, member_offsets) = (
        (
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        )
        for lists in (tile[name].combine_chunks() for name in ("sits", "belongs"))
    )
    cluster_ids, codes = np.unique(assigned_ids, return_inverse=True)
    assignment_keys = (codes * len(tile) + parent_indices(assigned_offsets))[
        assigned_ids < before
    ]
    key_bases = cluster_ids.searchsorted(member_ids) * len(tile)
    counts = np.diff(member_offsets)
    for i in range(counts.max()):
        for _ in range(2):
            seen = counts[left] > i
            seen[seen] = np.isin(
                key_bases[member_offsets[left[seen]] + i] + right[seen], assignment_keys
            )
            left, right = right[~seen], left[~seen]
    return left, right


def _with_pivot_angle(vectors: DataFrame, pivots: DataFrame) -> DataFrame:
    """Add the ``angle`` between each vector and the pivot of its ``run``."""

    @arrow_udf("double")
    def compute_angle(embeddings: pa.Array, pivot_vectors: pa.Array) -> pa.Array:
        left = normalize_embeddings(embeddings)[0]
        right = normalize_embeddings(pivot_vectors)[0]
        chords = (np.linalg.norm(side, axis=1) for side in (left - right, left + right))
        return pa.array(2 * np.arctan2(*chords))

    # Marked nondeterministic so that a filter on the angle does not evaluate the UDF twice.
    angle = compute_angle.asNondeterministic()("embedding", "pivot")
    return (
        salted_join(vectors, pivots, ["run"]).withColumn("angle", angle).drop("pivot")
    )


def _compute_pivot(run: pa.Table) -> pa.Table:
    unit_vectors, _ = normalize_embeddings(
        run.sort_by("place")["embedding"].combine_chunks()
    )
    mean = unit_vectors.mean(axis=0)
    return pa.table(
        {"run": run["run"][:1], "pivot": [mean if mean.any() else unit_vectors[0]]}
    )


def _count_cluster_links(tile: pa.Table, threshold: float) -> pa.Table:
    tile = tile.sort_by("node")
    lower, upper, is_similar = find_similar_in_tile(tile, threshold)
    if tile["lower"][0] == tile["upper"][0]:
        is_similar = np.triu(is_similar, 1)
    pairs = (
        side[indices] for side, indices in zip((lower, upper), np.nonzero(is_similar))
    )
    return count_links(
        tile, *filter_unseen_pairs(tile, *pairs, before=tile["crowd"][0].as_py())
    )
