from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit, when

from pulsemill import scratch
from pulsemill.llm import numbering
from pulsemill.llm.manifest import (
    ManifestLayout,
    build_manifest,
    format_proof_siblings,
    verify_rows,
)
from pulsemill.scratch import checkpoint_to_parquet
from tests.llm.corpora import text, with_conflicting_columns
from tests.support import frame, to_sorted_tuples

SCHEMA = "doc_id BIGINT, source STRING, lang STRING, n_chars BIGINT, text STRING"
EDGE_CASE_ROWS = [
    *((n, "web", "en", n, text(n, 3)) for n in range(-2, 9)),
    *[(3, "web", "en", 3, text(3, 3))] * 2,
    (3, None, "en", None, None),
    (None, "", "en", 0, ""),
    (20, "-", None, 1, "é"),
    (21, "1:a", None, 2, text(0, 100_000)),
    *(
        (30 + n, "web", lang, 1, "x")
        for n, lang in enumerate(["", "EN", "～", "\U0001f600"])
    ),
]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_merkle_tree(leaves: list[str], arity: int) -> tuple[str, list[str]]:
    """Return the root hash and each leaf's proof as concatenated sibling hashes."""
    nodes, proofs, leaves_per_node = leaves, [""] * len(leaves), 1
    while len(nodes) > 1:
        chunks = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for leaf_index in range(len(leaves)):
            chunk_index, slot = divmod(leaf_index // leaves_per_node, arity)
            proofs[leaf_index] += "".join(
                chunks[chunk_index][:slot] + chunks[chunk_index][slot + 1 :]
            )
        nodes, leaves_per_node = [
            digest(*chunk) for chunk in chunks
        ], leaves_per_node * arity
    return nodes[0], proofs


def reference_manifest(rows, arity: int = 2) -> list[tuple]:
    """Return (doc_id, leaf, subroot, root, proof siblings) for each row, ordered by position."""

    def sort_key(row):
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0],
            compute_leaf_hash(row),
        )

    groups = [
        list(group_rows)
        for _, group_rows in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    subtrees = [
        build_merkle_tree([compute_leaf_hash(row) for row in group], arity)
        for group in groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (row[0], compute_leaf_hash(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def entries(manifest) -> list[tuple]:
    columns = "doc_id", "leaf", "subroot", "root", format_proof_siblings(col("proof"))
    return [
        tuple(row) for row in manifest.orderBy("position").select(*columns).collect()
    ]


@pytest.mark.parametrize("arity", [2, 3])
def test_edge_case_hashes_and_proofs_match_reference(spark, arity):
    layout = ManifestLayout(arity=arity)
    docs = with_conflicting_columns(frame(spark, EDGE_CASE_ROWS, SCHEMA))
    docs = docs.withColumns(dict.fromkeys(["leaf", "group", "position", "id"], lit(1)))
    manifest = checkpoint_to_parquet(build_manifest(docs, layout))
    assert entries(manifest) == reference_manifest(EDGE_CASE_ROWS, arity)
    counts_df = verify_rows(docs, manifest, layout).groupBy("verified").sum("copies")
    assert to_sorted_tuples(counts_df) == [(True, len(EDGE_CASE_ROWS))]


def test_modified_and_unknown_rows_fail_verification(spark):
    rows = [(n, "web", "en", 0, "") for n in range(4)]
    manifest = checkpoint_to_parquet(build_manifest(frame(spark, rows, SCHEMA)))
    modified_rows = [
        rows[0],
        (1, "web", "en", 0, None),
        (2, "we", "ben", 0, ""),
        (9, "web", "en", 0, ""),
    ]
    result_df = checkpoint_to_parquet(
        verify_rows(frame(spark, modified_rows, SCHEMA), manifest)
    )
    assert to_sorted_tuples(result_df, "doc_id", "verified") == [
        (0, True),
        (1, False),
        (2, False),
        (9, False),
    ]
    computed_roots = dict(to_sorted_tuples(result_df, "doc_id", "folded_root"))
    assert (
        computed_roots[1] == reference_manifest([*modified_rows[:2], *rows[2:]])[0][3]
        and computed_roots[9] is None
    )


def test_single_row_root_equals_leaf_hash(spark):
    leaf = compute_leaf_hash(EDGE_CASE_ROWS[0])
    manifest = build_manifest(frame(spark, EDGE_CASE_ROWS[:1], SCHEMA))
    assert entries(manifest) == [(-2, leaf, leaf, leaf, "")]


def test_empty_input(spark):
    empty_df = frame(spark, [], SCHEMA)
    manifest = checkpoint_to_parquet(build_manifest(empty_df))
    assert manifest.collect() == verify_rows(empty_df, manifest).collect() == []


def test_assigns_positions_to_large_group_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(numbering, "_STRETCH_BITS", 4)
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(500).withColumn("kind", when(col("id") % 5 > 0, "common"))
    numbered_df = numbering.with_global_position(df, ["kind", "id"])
    assert len(numbered_df.inputFiles()) > 4
    actual = to_sorted_tuples(
        numbering.with_group_extents(numbered_df, "kind"),
        "position",
        "id",
        "first",
        "size",
    )
    ids = sorted(range(500), key=lambda n: n % 5 > 0)
    assert actual == [
        (pos, n, *((100, 400) if n % 5 else (0, 100))) for pos, n in enumerate(ids)
    ]
