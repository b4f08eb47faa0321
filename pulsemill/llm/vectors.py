"""Executor-side helpers for normalizing embeddings and aggregating their similarity links."""

import numpy as np
import pyarrow as pa

from pulsemill.llm.components import contract_edges

LINK_COUNTS_SCHEMA = "node long, linked long, root long"


def normalize_embeddings(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized, zero-padded vectors and the original dimension of each."""
    dims = embeddings.value_lengths().to_numpy()
    vectors = np.zeros((len(dims), dims.max()))
    vectors[np.arange(dims.max()) < dims[:, None]] = embeddings.flatten().to_numpy()
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True), dims


def find_similar_in_tile(
    tile: pa.Table, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices of a tile's ``lower`` and ``upper`` blocks and a mask of similar pairs."""
    vectors, dims = normalize_embeddings(tile["embedding"].combine_chunks())
    blocks = tile["block"].to_numpy()
    lower, upper = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("lower", "upper")
    )
    is_similar = (vectors[lower] @ vectors[upper].T >= threshold) & (
        dims[lower, None] == dims[upper]
    )
    return lower, upper, is_similar


def count_links(tile: pa.Table, src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Aggregate the edges of a tile sorted by node, returning one row per linked node.

    ``linked`` is the total number of copies of its neighbours, and ``root`` is the smallest node in
    its connected component within the tile.
    """
    nodes, copies = (tile[name].to_numpy() for name in ("node", "copies"))
    link_counts = np.zeros(len(nodes), np.int64)
    roots = nodes.copy()
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst, copies[src])
    member_idx, root_idx = (
        column.to_numpy() for column in contract_edges(np.array([src, dst])).columns
    )
    roots[member_idx] = nodes[root_idx]
    return pa.table({"node": nodes, "linked": link_counts, "root": roots}).filter(
        link_counts > 0
    )
