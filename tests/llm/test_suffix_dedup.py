import hashlib
import os
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulsemill.llm import queries, relays, suffix_dedup
from pulsemill.llm.ragged import lengths_to_offsets
from pulsemill.llm.suffix_dedup import remove_repeated_strings
from pulsemill.llm.suffix_runs import (
    FrontCodedStrings,
    front_code,
    front_decode,
    merge_runs,
)
from tests.llm.corpora import (
    documents,
    sort_in_corpus_order,
    preserves_conflicting_columns,
    text,
    with_conflicting_columns,
)


def reference_suffix_dedup(ordered_docs: list[tuple], span: int) -> dict:
    """Return each document's retained bytes, removed byte count and removed span count."""
    seen, results = set(), {}
    for doc_id, content in ordered_docs:
        data = (content or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - span + 1):
            if data[start : start + span] in seen:
                removed_mask[start : start + span] = True
            seen.add(data[start : start + span])
        kept_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results[doc_id, content] = (
            kept_bytes,
            removed_mask.sum(),
            sum(is_removed for is_removed, _ in groupby(removed_mask)),
        )
    return results


def assert_matches_reference(docs, span):
    expected = reference_suffix_dedup(sort_in_corpus_order(docs), span)
    rows = remove_repeated_strings(
        docs.withColumn("given", docs["text"]), span
    ).collect()
    assert len(rows) == docs.count()
    for row in rows:
        actual = row.kept_bytes, row.n_removed, len(row.removed_spans)
        assert actual == expected[row.doc_id, row.given]
        assert row.n_bytes == len((row.given or "").encode())
    return rows


@settings(deadline=None)
@given(
    st.lists(st.lists(st.lists(st.integers(0, 2), max_size=5).map(bytes)), min_size=1)
)
def test_loser_tree_merge_sorts_and_returns_common_prefix_lengths(runs):
    runs = [sorted(run) for run in runs]
    encoded_runs = []
    for run in runs:
        rows = np.frombuffer(b"".join(item.ljust(5, b"\0") for item in run), np.uint8)
        encoded_runs.append(
            front_code(rows.reshape(-1, 5), np.array([len(item) for item in run], "i2"))
        )
    strings = FrontCodedStrings(*map(np.concatenate, zip(*encoded_runs)))
    order, lcp_lengths = merge_runs(
        strings, lengths_to_offsets([len(run) for run in runs])
    )
    items = [item for run in runs for item in run]
    merged = [items[i] for i in order]
    assert merged == sorted(items)
    assert front_decode(strings, 5).tobytes() == b"".join(
        item.ljust(5, b"\0") for item in items
    )
    assert list(lcp_lengths) == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *merged], merged)
    ]


@pytest.mark.parametrize(("span", "alphabet"), [(1, "abcdefg"), (9, "a\0"), (16, "aé")])
def test_dense_overlapping_duplicates_across_many_runs(
    spark, monkeypatch, span, alphabet
):
    monkeypatch.setattr(suffix_dedup, "_STRINGS_AT_ONCE", 500)
    monkeypatch.setattr(suffix_dedup, "_SUFFIXES_PER_RUN", 200)
    rng = random.Random(span)
    rows = [
        (n * 37 % 101, "".join(rng.choices(alphabet, k=rng.randrange(90))))
        for n in range(80)
    ]
    assert_matches_reference(documents(spark, rows), span)


@pytest.mark.parametrize(("span", "alphabet"), [(1, "abcdefg"), (15, "a\0é")])
def test_finds_all_duplicates_across_two_relay_levels(
    spark, monkeypatch, span, alphabet
):
    monkeypatch.setattr(relays, "FAN_OUT", 2)
    rng = random.Random(span)
    fragments = ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(60)]
    rows = [(n * 37 % 211, "".join(rng.choices(fragments, k=4))) for n in range(200)]
    assert_matches_reference(documents(spark, rows).repartition(5), span)


def test_edge_case_rows(spark):
    shared, header = text(1, 60), text(2, 9)
    rows = [
        (5, shared),
        (5, shared),
        (5, "é" + shared),
        (None, shared),
        (None, text(3, 40)),
        (6, shared[:99] + "!"),
        (7, "!" + shared[20:120] + "!"),
        (8, shared[:50]),
        (9, shared[50:100]),
        (10, None),
        (11, ""),
        (12, "a" * 5_000),
        (-3, text(4, 50_000) + text(4, 30)),
        *((n, f"{text(n, 20)} {header} {text(100 + n, 23)}") for n in range(100, 130)),
    ]
    result = assert_matches_reference(
        with_conflicting_columns(documents(spark, rows)), 100
    )
    assert preserves_conflicting_columns(result)
    text_by_id = {row.doc_id: row.text for row in result}
    assert (text_by_id[7], text_by_id[10], text_by_id[11], text_by_id[12]) == (
        "!!",
        None,
        "",
        "a",
    )


def test_empty_input(spark):
    assert remove_repeated_strings(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, samples):
    folder = str(samples / "sf0.001")
    expected = reference_suffix_dedup(
        sort_in_corpus_order(queries.read_table(spark, folder, "documents")), 100
    )
    assert sorted(queries.suffix_array_dedup(spark, folder).collect()) == [
        (
            doc_id,
            len(content.encode()),
            n_removed,
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, content), (kept_bytes, n_removed, n_spans) in expected.items()
    ]
