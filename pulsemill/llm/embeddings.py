"""Near-duplicate vector detection by sorted random projections (Charikar, 2002; Ravichandran et al., 2005).

Each pass computes a 64-bit signature from 64 random hyperplanes and sorts all vectors by it. Similar
vectors tend to share a long prefix, so each is compared only with its neighbours in sort order.
Prefix buckets too large for a window are resolved exactly as dense clusters by the ``crowds`` module.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from pulsemill.llm.components import component_roots
from pulsemill.llm.crowds import find_dense_clusters, filter_unseen_pairs
from pulsemill.llm.texts import list_array
from pulsemill.llm.vectors import (
    LINK_COUNTS_SCHEMA,
    find_similar_in_tile,
    count_links,
    normalize_embeddings,
)
from pulsemill.scratch import broadcast_if_small, checkpoint_to_parquet

_MIN_PASSES = 16
# Each pass shuffles every vector, so this many copies of the data are on disk at a time.
_PASS_BATCH_SIZE = 8
# A window expands to cover a run of equal prefixes only if the run is no longer than a block.
_WINDOWS_PER_BLOCK = 8
# Runs are joined to their rows in bins of 2 ** _STRETCH_BITS ranks.
_STRETCH_BITS = 16
_VECTOR_BATCH_SIZE = 1024


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.95,
    window: int = 128,
    recall: float = 0.999,
    seed: int = 0,
) -> DataFrame:
    """Link vectors (``vec_id``, ``embedding``) whose cosine similarity is at least ``threshold``.

    Returns per row: ``vec_id``, ``n_links`` (number of directly linked vectors), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether that is its own id). The number of
    passes is chosen to find a pair at the threshold with probability of about ``recall``, and every
    link is verified in double precision. Identical vectors are deduplicated before the search and
    always link. The recall also holds in dense clusters far larger than ``window``, whose pairs are
    counted without being materialized. There a link may be inferred from the triangle inequality,
    so the cost of a tight cluster is linear in its size.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links, and
    vectors of different dimensions never link. A row with a null id has no links and is kept. Rows
    that share an id count once, using their greatest valid vector. Empty input gives empty output,
    and other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and window > 0):
        raise ValueError(
            "threshold must lie in (0, 1], recall in (0, 1), and window be positive"
        )
    id_to_node, nodes = _deduplicate_vectors(vectors)
    num_nodes = nodes.count()
    passes = range(estimate_num_passes(num_nodes, threshold, window, recall))
    windows = _build_rank_windows(
        _rank_by_signature(nodes, num_nodes, passes, seed), num_nodes, window
    )
    windowed_nodes, count_dfs = _link_dense_clusters(
        checkpoint_to_parquet(nodes.join(windows, "node")), threshold, window
    )
    count_dfs += [
        checkpoint_to_parquet(
            _compare_blocks(
                windowed_nodes,
                passes[start : start + _PASS_BATCH_SIZE],
                threshold,
                window,
            )
        )
        for start in passes[::_PASS_BATCH_SIZE]
    ]
    link_counts = reduce(DataFrame.union, count_dfs)
    results = id_to_node.join(
        _aggregate_link_counts(nodes.select("node", "copies"), link_counts), "node"
    )
    component_id = coalesce("root", "node", "vec_id")
    return (
        vectors.select(col("vec_id").cast("long"))
        .join(results, "vec_id", "left")
        .select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )
    )


def estimate_num_passes(
    num_nodes: int, threshold: float, window: int, recall: float
) -> int:
    """Estimate the passes for ``recall``, assuming each finds pairs sharing a ``window``-sized prefix bucket."""
    bit_match_prob = 1 - math.acos(threshold) / math.pi
    collision_prob = min(0.5, bit_match_prob ** math.log2(max(num_nodes / window, 1)))
    return max(
        _MIN_PASSES, math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
    )


def _is_valid_vector(vector: Column) -> Column:
    """Check for a finite, nonzero vector without nulls. Spark sorts NaN above infinity, so min and max suffice."""
    min_value = array_min(vector)
    max_value = array_max(vector)
    has_no_nulls = size(array_compact(vector)) == size(vector)
    return (
        has_no_nulls
        & (min_value > -math.inf)
        & (max_value < math.inf)
        & ((min_value < 0) | (max_value > 0))
    )


def _deduplicate_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each id's ``node`` (the smallest id with the same vector), and each node's vector."""
    valid_vectors = checkpoint_to_parquet(
        vectors.select(col("vec_id").cast("long"), "embedding")
        .filter(col("vec_id").isNotNull() & _is_valid_vector(col("embedding")))
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )
    aggregations = [F.min("vec_id").alias("node"), count("*").alias("copies")]
    nodes = checkpoint_to_parquet(valid_vectors.groupBy("embedding").agg(*aggregations))
    return valid_vectors.join(nodes, "embedding").select("vec_id", "node"), nodes


def _rank_by_signature(
    nodes: DataFrame, num_nodes: int, passes: range, seed: int
) -> DataFrame:
    """Compute each node's ``signature`` and ``rank`` per ``turn``, the zero-based pass index."""

    @arrow_udf("array<long>")
    def signatures_udf(embeddings: pa.Array) -> pa.Array:
        return _compute_signatures(embeddings, passes, seed)

    dimension = size("embedding").alias("width")
    signatures = checkpoint_to_parquet(
        nodes.select("node", dimension, signatures_udf("embedding").alias("signatures"))
    )
    # Break ties differently in every pass, so that members of a dense cluster get new neighbours.
    tiebreaker = xxhash64("node", col("turn") + passes.start)
    sort_keys = ["turn", "width", "signature", tiebreaker, "node"]
    numbered = checkpoint_to_parquet(
        signatures.select(
            "node", "width", posexplode("signatures").alias("turn", "signature")
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", spark_partition_id())
        .withColumn("row", monotonically_increasing_id())
    )
    partition_stats = numbered.groupBy("part").agg(
        count("*").alias("rows"), F.min("row").alias("first")
    )
    preceding_rows = F.sum("rows").over(Window.orderBy("part")) - col("rows")
    partition_offsets = broadcast_if_small(
        partition_stats.select("part", (preceding_rows - col("first")).alias("shift"))
    )
    rank = col("row") + col("shift") - col("turn").cast("long") * num_nodes
    return (
        numbered.join(partition_offsets, "part")
        .withColumn("rank", rank)
        .drop("part", "row", "shift")
    )


def _build_rank_windows(ranks: DataFrame, num_nodes: int, window: int) -> DataFrame:
    """Build each node's ``windows``: per pass, its rank and the first and last rank to compare with.

    A window covers the run of vectors sharing the prefix that ``estimate_num_passes`` assumes, unless
    the run is longer than a block. Such oversized runs are listed in the node's ``runs`` instead.
    """
    prefix_bits = int(math.log2(max(num_nodes / window, 1)))
    prefix = shiftright("signature", 64 - prefix_bits) if prefix_bits else lit(0)
    pass_index, rank, low, high = (
        col(name) for name in ("turn", "rank", "low", "high")
    )
    ranks = ranks.withColumns(
        {"prefix": prefix, "stretch": shiftright(rank, _STRETCH_BITS)}
    )
    run_keys = ["turn", "width", "prefix"]
    runs = ranks.groupBy(run_keys).agg(
        F.min(rank).alias("low"), F.max(rank).alias("high")
    )
    bin_ids = sequence(*(shiftright(bound, _STRETCH_BITS) for bound in (low, high)))
    run_bins = broadcast_if_small(runs.withColumn("stretch", explode(bin_ids)))

    length = high - low + 1
    fits_in_block = length <= window * _WINDOWS_PER_BLOCK
    first = least(when(fits_in_block, low), greatest(rank - window, lit(0))).alias(
        "first"
    )
    last = greatest(
        when(fits_in_block, high), least(rank + window, lit(num_nodes - 1))
    ).alias("last")
    run_id = pass_index.cast("long") * num_nodes + low
    run = struct(
        length.alias("length"), run_id.alias("run"), (rank - low).alias("place")
    )
    return (
        ranks.join(run_bins, [*run_keys, "stretch"])
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct(pass_index, rank, first, last))).alias(
                "windows"
            ),
            sort_array(collect_list(when(~fits_in_block, run))).alias("runs"),
        )
    )


def _link_dense_clusters(
    nodes: DataFrame, threshold: float, window: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the nodes with their dense cluster assignments, and the link counts in those clusters."""
    dense_nodes = nodes.filter(size("runs") > 0)
    cluster_columns = ["sits", "belongs"]
    if dense_nodes.isEmpty():
        return (
            nodes.withColumns(
                dict.fromkeys(cluster_columns, lit(None).cast("array<long>"))
            ),
            [],
        )
    clusters = find_dense_clusters(dense_nodes, threshold)
    assigned_nodes = nodes.drop("runs").join(
        clusters.seated.select("node", *cluster_columns), "node", "left"
    )
    return checkpoint_to_parquet(assigned_nodes), [
        clusters.tallies(window * _WINDOWS_PER_BLOCK)
    ]


def _compare_blocks(
    nodes: DataFrame, passes: range, threshold: float, window: int
) -> DataFrame:
    """Split each pass into equal blocks, and count links in each tile (block pair) that a window spans."""
    block_rows = window * _WINDOWS_PER_BLOCK
    pass_index = col("turn")
    block, first_block, last_block = (
        floor(col(name) / block_rows) for name in ("rank", "first", "last")
    )
    tile_keys = least(block, "other").alias("lower"), greatest(block, "other").alias(
        "upper"
    )
    vector_columns = ["node", "copies", "embedding", "sits", "belongs"]
    window_history = [
        F.slice(f"windows.{name}", 1, pass_index + 1).alias(name)
        for name in ("rank", "last")
    ]
    return (
        nodes.select("*", inline(F.slice("windows", passes.start + 1, len(passes))))
        .withColumn("other", explode(sequence(first_block, last_block)))
        .select(
            *vector_columns,
            pass_index,
            block.alias("block"),
            *tile_keys,
            *window_history,
        )
        .groupBy("turn", "lower", "upper")
        .applyInArrow(
            lambda tile: _count_tile_links(tile, threshold), LINK_COUNTS_SCHEMA
        )
    )


def _aggregate_link_counts(nodes: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Return each node's ``n_links``, including duplicates, and its component ``root`` (null for roots)."""
    totals = link_counts.groupBy("node").agg(F.sum("linked").alias("linked"))
    edges = (
        link_counts.filter("node != root").select("node", "root").toDF("high", "low")
    )
    n_links = col("copies") - 1 + coalesce("linked", lit(0))
    joined = nodes.join(totals, "node", "left").join(
        component_roots(edges), "node", "left"
    )
    return joined.select("node", "root", n_links.alias("n_links"))


def _compute_signatures(embeddings: pa.Array, passes: range, seed: int) -> pa.Array:
    shape = (embeddings.value_lengths().to_numpy().max(), 64)
    planes = np.hstack(
        [
            np.random.default_rng([seed, pass_index]).normal(size=shape)
            for pass_index in passes
        ]
    )
    sign_bits = []
    for start in range(0, len(embeddings), _VECTOR_BATCH_SIZE):
        batch, _ = normalize_embeddings(embeddings[start : start + _VECTOR_BATCH_SIZE])
        sign_bits.append(np.packbits(batch @ planes[: batch.shape[1]] > 0))
    values = np.concatenate(sign_bits).view(">i8").astype(np.int64)
    return list_array(np.arange(len(embeddings) + 1) * len(passes), values)


def _count_tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    """For each linked node in a tile, return the copies ``linked`` to it and the smallest reachable node.

    A pair counts only in the first pass that compares it, and not if a dense cluster already covers
    it, so counts can be summed across tiles without double counting.
    """
    tile = tile.sort_by("node")
    ranks, window_ends = (
        tile[name].combine_chunks().flatten().to_numpy().reshape(len(tile), -1).T
        for name in ("rank", "last")
    )
    lower, upper, is_similar = find_similar_in_tile(tile, threshold)
    is_similar &= ranks[-1, lower, None] < ranks[-1, upper]
    is_similar &= ranks[-1, upper] <= window_ends[-1, lower, None]
    left, right = filter_unseen_pairs(
        tile,
        *(
            side[indices]
            for side, indices in zip((lower, upper), np.nonzero(is_similar))
        ),
    )
    for rank, window_end in zip(ranks[:-1], window_ends[:-1]):
        outside_window = (rank[left] > window_end[right]) | (
            rank[right] > window_end[left]
        )
        left = left[outside_window]
        right = right[outside_window]
    return count_links(tile, left, right)
