import math

import numpy as np
import pyarrow as pa

from pulsemill.llm.crowds import DenseClusters
from pulsemill.llm.embeddings import cluster_embeddings, estimate_num_passes
from tests.llm.corpora import reference_connected_components, with_conflicting_columns

SCHEMA = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float64()))])


def vectors_frame(spark, rows):
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).coalesce(2)


def unit_vector(degrees: float) -> list[float]:
    return [math.cos(math.radians(degrees)), math.sin(math.radians(degrees))]


def test_pairs_near_threshold_match_brute_force(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(500, 32))
    dense_cluster = points[0] + 0.02 * rng.normal(size=(12, 32))
    points = np.vstack(
        [
            points,
            points[1:200] + 0.33 * rng.normal(size=(199, 32)),
            dense_cluster,
            points[:9],
        ]
    )
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    components = reference_connected_components(
        range(len(points)), lambda a, b: adjacency[a, b]
    )
    expected = [
        (n, row.sum() - 1, components[n], components[n] == n)
        for n, row in enumerate(adjacency)
    ]
    clusters_df = cluster_embeddings(
        vectors_frame(spark, enumerate(points.tolist())), window=16
    )
    assert sorted(clusters_df.collect()) == expected


def test_cosine_threshold_is_inclusive(spark):
    """Cosine similarity to the first vector is exactly 0.5 for the second, just under for the third."""
    rows = enumerate(
        [[1.0, 0.0, 0.0, 0.0], [1.0, 1.0, 1.0, 1.0], [1 - 1e-12, -1.0, -1.0, -1.0]]
    )
    clusters_df = cluster_embeddings(vectors_frame(spark, rows), threshold=0.5)
    assert sorted(clusters_df.collect()) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
    ]


def test_finds_all_edges_in_dense_cluster_larger_than_window(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(300, 32))
    dense_cluster = points[0] + 0.1 * rng.normal(size=(600, 32))
    points = np.vstack([points, dense_cluster, dense_cluster[:20]])
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    components = reference_connected_components(
        range(len(points)), lambda a, b: adjacency[a, b]
    )
    actual = cluster_embeddings(
        vectors_frame(spark, enumerate(points.tolist())), window=16
    ).collect()
    assert sum(row.n_links for row in actual) == adjacency.sum() - len(points)
    expected = [
        (n, row.sum() - 1, components[n], components[n] == n)
        for n, row in enumerate(adjacency)
    ]
    assert sorted(actual) == expected


def test_counts_edges_in_tight_cluster_without_pairwise_comparison(spark, monkeypatch):
    tile_dfs = []
    original_tiles = DenseClusters._tiles
    monkeypatch.setattr(
        DenseClusters,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[-1],
    )
    rng = np.random.default_rng(2)
    dense_cluster = rng.normal(size=32) + 0.04 * rng.normal(size=(2000, 32))
    clusters_df = cluster_embeddings(
        vectors_frame(spark, enumerate(dense_cluster.tolist())), window=16
    )
    assert sorted(clusters_df.collect()) == [(n, 1999, 0, n == 0) for n in range(2000)]
    assert [df.count() for df in tile_dfs] == [0]


def test_overlapping_clusters_of_varying_density_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=12)
    nearby_centre = centre + 0.3 * rng.normal(size=12)
    cluster_specs = [
        (centre, 0.02, 200),
        (nearby_centre, 0.1, 200),
        (centre, 0.3, 200),
        (nearby_centre, 0.8, 300),
    ]
    points = np.vstack(
        [mean + std * rng.normal(size=(n, 12)) for mean, std, n in cluster_specs]
    )
    points = np.vstack([points, rng.normal(size=(100, 12)), points[::40]])
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    components = reference_connected_components(
        range(len(points)), lambda a, b: adjacency[a, b]
    )
    expected = [
        (n, row.sum() - 1, components[n], components[n] == n)
        for n, row in enumerate(adjacency)
    ]
    vectors_df = vectors_frame(spark, enumerate(points.tolist()))
    assert (
        sorted(cluster_embeddings(vectors_df, window=8, recall=1 - 1e-7).collect())
        == expected
    )


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    chain = [
        (20, unit_vector(0)),
        (21, unit_vector(15)),
        (22, unit_vector(30)),
        (23, unit_vector(30)),
    ]
    other_rows = [
        (24, [1e300, 0.0]),
        (25, [1.0, 0.0, 0.0]),
        (None, unit_vector(0)),
        chain[1],
        (21, None),
    ]
    vectors_df = with_conflicting_columns(
        vectors_frame(spark, [*enumerate(invalid_vectors), *chain, *other_rows])
    )
    expected = [(n, 0, n, True) for n in (*range(len(invalid_vectors)), 25, None)]
    expected += [(n, 2, 20, n == 20) for n in (20, 22, 23, 24)] + [
        (21, 4, 20, False)
    ] * 3
    actual = map(tuple, cluster_embeddings(vectors_df).collect())
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_empty_input(spark):
    assert cluster_embeddings(vectors_frame(spark, [])).collect() == []


def test_num_passes_grows_with_vector_count():
    assert [
        estimate_num_passes(10**power, 0.95, 128, 0.999) for power in (0, 6, 10)
    ] == [16, 24, 110]
