import random
from itertools import combinations

import numpy as np
import xxhash

from pulsemill.llm import components, queries
from pulsemill.llm.components import component_roots
from pulsemill.llm.simhash import (
    find_similar_fingerprints,
    drop_near_duplicates,
    simhash_groups,
)
from tests.llm.corpora import (
    documents,
    preserves_conflicting_columns,
    reference_connected_components,
    text,
    with_conflicting_columns,
)
from tests.support import frame

LONG_TEXT = text(1, 50_000)
EDGE_CASE_ROWS = [
    *enumerate(
        [
            None,
            "",
            " \x0b\n",
            "One",
            "Two\twords",
            " two WORDS ",
            "É a\xa0b c d",
            "é a\xa0b c d",
        ]
    ),
    (8, LONG_TEXT),
    (8, LONG_TEXT),
    (8, "another text with that id"),
    (9, f"{LONG_TEXT} more"),
    (None, "one"),
    (None, "a a a a b"),
]


def reference_fingerprint(content: str | None) -> int:
    words = (content or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def test_edge_case_rows(spark):
    result = simhash_groups(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    ).collect()
    expected_roots = [0, 0, 0, 3, 4, 4, 6, 7, 8, 8, 8, 8, 3, None]
    expected = [
        (doc_id, reference_fingerprint(content), root)
        for (doc_id, content), root in zip(EDGE_CASE_ROWS, expected_roots)
    ]
    unsigned = [
        (doc_id, fingerprint % 2**64, root) for doc_id, fingerprint, root in result
    ]
    assert sorted(unsigned, key=str) == sorted(expected, key=str)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    result = drop_near_duplicates(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    ).collect()
    expected = [EDGE_CASE_ROWS[i] for i in (0, 3, 4, 6, 7, 8, 10, 13)]
    assert sorted((row[:2] for row in result), key=str) == sorted(expected, key=str)
    assert preserves_conflicting_columns(result)


def test_oversized_bucket_is_split_without_losing_pairs(spark):
    rng = random.Random(0)
    flip_masks = {
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(500)
    }
    fingerprints = (
        (np.array(list(flip_masks), np.uint64) ^ rng.getrandbits(64))
        .view(np.int64)
        .tolist()
    )
    result = find_similar_fingerprints(
        frame(spark, zip(fingerprints), "fingerprint BIGINT"), 2, bucket_limit=30
    )
    pairs = combinations(sorted(fingerprints, reverse=True), 2)
    assert set(result.collect()) == {
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= 2
    }


def test_chain_spanning_multiple_tasks_forms_one_component(spark, monkeypatch):
    monkeypatch.setattr(components, "_LINKS_IN_MEMORY", 1)
    session = spark.newSession()
    nodes = random.Random(0).sample(range(-5, 15), 20)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    edges = [sorted(pair, reverse=True) for pair in [*zip(nodes, nodes[1:]), (50, 51)]]
    roots = component_roots(frame(session, edges, "high BIGINT, low BIGINT"))
    assert sorted(roots.collect()) == [
        *((node, -5) for node in range(-4, 15)),
        (51, 50),
    ]


def test_empty_input(spark):
    assert simhash_groups(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, samples):
    folder = str(samples / "sf0.01")
    docs = queries.read_table(spark, folder, "documents").collect()
    fingerprints = {doc.doc_id: reference_fingerprint(doc.text) for doc in docs}
    roots = reference_connected_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", roots[doc_id])
        for doc_id, fingerprint in sorted(fingerprints.items())
    ]
    assert sorted(queries.simhash_dedup(spark, folder).collect()) == expected
