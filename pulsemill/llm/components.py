"""Cluster near duplicates by finding the connected components of their similarity graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pulsemill.llm.texts import batch_by_size
from pulsemill.operators.circles import connected_components
from pulsemill.scratch import checkpoint_to_parquet

LINKS = "high long, low long"
_LINKS_IN_MEMORY = 1_000_000


def component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Edges run from ``high`` to ``low``. Duplicate clusters are dense, so each task first contracts
    its local edges into star graphs, leaving few edges and iterations for the distributed search.
    """
    # Sort so that a task retried after executor loss produces the same star graphs.
    sorted_df = (
        edges_df.select("high", "low")
        .hint("rebalance")
        .sortWithinPartitions("low", "high")
    )
    contracted_df = sorted_df.mapInArrow(_contract_batches, LINKS)
    return connected_components(checkpoint_to_parquet(contracted_df.distinct())).toDF(
        "node", "root"
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_group in batch_by_size(batches, _LINKS_IN_MEMORY):
        yield contract_edges(np.array(pa.concat_batches(batch_group).columns))


def contract_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Contract edges into star graphs using union-find.

    Attaches each edge's larger root to its smaller root until no edge connects two different roots.
    """
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes[roots] != nodes
    return pa.record_batch(
        {"high": nodes[is_non_root], "low": nodes[roots[is_non_root]]}
    )
