from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pulsemill.llm import passage_dedup, passage_join, queries
from pulsemill.llm.compact_windows import compact_windows, compare_passages
from pulsemill.llm.documents import select_keyed_texts
from pulsemill.llm.passage_dedup import PassageConfig, remove_repeated_passages
from pulsemill.llm.ragged import lengths_to_offsets, mix_bits
from tests.llm.corpora import (
    documents,
    sort_in_corpus_order,
    preserves_conflicting_columns,
    random_words,
    text,
    with_conflicting_columns,
)


def reference_duplicate_words(ordered_docs: list[tuple]) -> tuple[set, set]:
    """Return the (doc_id, word position) pairs in passages duplicated from an earlier document.

    The first set covers exact duplicates; the second covers both exact and near duplicates.
    """
    seen = set()
    passages_by_shingle = defaultdict(list)
    exact = set()
    near = set()
    for doc_id, content in ordered_docs:
        words = (content or "").encode().lower().split()
        shingles = [hash(tuple(words[i : i + 5])) for i in range(len(words) - 4)]
        passages = [tuple(shingles[i : i + 46]) for i in range(len(words) - 49)]
        for start, passage in enumerate(passages):
            shingle_set, positions = set(passage), (
                (doc_id, start + i) for i in range(50)
            )
            if passage in seen:
                exact.update(positions)
            elif sum(
                shingle in passages_by_shingle for shingle in shingle_set
            ) >= 0.8 * len(shingle_set):
                candidates = {
                    other
                    for shingle in shingle_set
                    for other in passages_by_shingle.get(shingle, ())
                }
                if any(
                    5 * len(shingle_set & other) >= 4 * len(shingle_set | other)
                    for other in candidates
                ):
                    near.update(positions)
        for passage in map(frozenset, set(passages) - seen):
            for shingle in passage:
                passages_by_shingle[shingle].append(passage)
        seen.update(passages)
    return exact, exact | near


def get_removed_word_positions(rows) -> set:
    return {
        (row.doc_id, i)
        for row in rows
        for span in row.removed_spans
        for i in range(*span)
    }


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 9), max_size=40)), st.integers(1, 8))
def test_compact_windows_assign_min_hash_to_every_passage(texts, width):
    hashes = mix_bits(
        np.array([token for tokens in texts for token in tokens], np.uint64)
    )
    offsets = lengths_to_offsets([len(tokens) for tokens in texts])
    windows = zip(*compact_windows(hashes, offsets[:-1], offsets[1:], width))
    assert [
        (i, min_hash) for min_hash, start, stop in windows for i in range(start, stop)
    ] == [
        (i, hashes[i : i + width].min())
        for begin, end in zip(offsets, offsets[1:])
        for i in range(begin, end - width + 1)
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 12), min_size=6, max_size=30),
    st.lists(st.integers(0, 9), min_size=6, max_size=30) | st.permutations(range(10)),
    st.integers(1, 6),
    st.sampled_from([0.3, 0.6, 1]),
)
def test_compare_passages_uses_jaccard_similarity_at_both_alignments(
    edits, source, width, threshold
):
    edited = edits[:3] + source[1:] + edits[3:]
    source_passages = [source[i : i + width] for i in range(len(source) - width + 1)]
    expected = []
    for start in range(len(edited) - width + 1):
        passage = edited[start : start + width]
        alignments = [
            source.index(token) - i
            for i, token in enumerate(passage)
            if token in source
        ]
        aligned = [
            set(source_passages[np.clip(i, 0, len(source_passages) - 1)])
            for i in alignments[:1] + alignments[-1:]
        ]
        scores = [
            len(other & set(passage)) / len(other | set(passage)) for other in aligned
        ]
        is_exact = passage in source_passages
        expected.append(
            (is_exact, not is_exact and max(scores, default=0) >= threshold)
        )
    hashes = (mix_bits(np.array(tokens, np.uint64) + 1) for tokens in (edited, source))
    assert list(zip(*compare_passages(*hashes, width, threshold))) == expected


def test_compare_passages_sorts_edited_passages_once_and_skips_exact_matches(
    monkeypatch,
):
    source = mix_bits(np.arange(1, 301, dtype=np.uint64))
    edited = np.where(np.arange(300) == 150, 0, source)
    original_sort, sort_sizes = np.sort, []
    monkeypatch.setattr(
        np,
        "sort",
        lambda values: sort_sizes.append(values.size) or original_sort(values),
    )
    exact, similar = compare_passages(edited, source, 46, 0.8)
    assert (exact.sum(), similar.sum()) == (209, 46)
    assert sum(sort_sizes) <= similar.sum() * 2 * 46


def test_words_are_stored_as_four_bytes_each():
    packed = passage_dedup._pack_word_codes(
        pa.array(["One two", "", " é\tone "])
    ).to_pylist()
    assert [len(words) for words in packed] == [8, 0, 8]
    assert packed[0][:4] == packed[2][4:] != packed[0][4:]


def test_edge_case_rows(spark):
    passage = text(1, 50)
    edited = random_words(2, 200)
    edited[60], edited[130] = "changed", "two words"
    rows = [
        (1, f"{text(10, 30)} {passage} {text(11, 30)}"),
        (1, f"{text(10, 30)} {passage} {text(11, 30)}"),
        (2, f" é\n{passage.upper()}\n\nü "),
        (3, f"{text(1, 49)} other"),
        (4, text(1, 49)),
        (5, text(2, 200)),
        (6, " ".join(edited)),
        (7, f"{text(3, 80)} {text(3, 80)}"),
        (8, None),
        (9, ""),
        (10, f"{text(4, 60_000)} {passage}"),
        (None, passage),
    ]
    result = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert len(result) == len(rows) and preserves_conflicting_columns(result)
    removed_counts = {row.doc_id: row.n_removed for row in result}
    assert removed_counts == {
        1: 0,
        2: 52,
        3: 50,
        4: 0,
        5: 0,
        6: 201,
        7: 0,
        8: 0,
        9: 0,
        10: 55,
        None: 50,
    }
    texts = {row.doc_id: row.text for row in result}
    assert (texts[1], texts[8], texts[9], texts[None]) == (rows[0][1], None, "", "")
    assert texts[10] == text(4, 59_995) + " "


def test_finds_duplicates_whose_shingles_all_occur_in_other_earlier_documents(spark):
    words = random_words(1, 70)
    fragments = [
        f"{text(n, 40)} {' '.join(words[n : n + 12])} {text(-n, 45)}"
        for n in range(2, 60, 6)
    ]
    partial_copies = [
        " ".join(words[:40] + random_words(91, 60)),
        " ".join(random_words(92, 60) + words[30:]),
    ]
    periodic_texts = [
        "again " * 60,
        "again " * 300,
        text(5, 7) + f" {text(5, 7)}" * 30,
        f"{text(5, 7)} " * 40,
    ]
    full_copies = [
        f"{text(100 + n, 20)} {' '.join(words)} {text(300 + n, 20)}" for n in range(60)
    ]
    docs = documents(
        spark,
        enumerate(fragments + partial_copies + periodic_texts + full_copies),
        partitions=3,
    )
    exact, near = reference_duplicate_words(sort_in_corpus_order(docs))
    assert (
        exact
        <= get_removed_word_positions(remove_repeated_passages(docs).collect())
        <= near
    )


def test_finds_near_duplicates_when_earliest_candidate_does_not_match(spark):
    def make_variant(seed: int, replacement: str, *positions: int) -> str:
        return " ".join(
            replacement if i in positions else word
            for i, word in enumerate(random_words(seed, 60))
        )

    # The edits are synthetic test data.
    groups = [
        make_variant(seed, replacement, *positions)
        for seed in range(40)
        for replacement, *positions in (("first", 18, 40), ("second",), ("third", 29))
    ]
    large_group = [make_variant(99, f"edit{n}", 14 + n % 2 * 26) for n in range(150)]
    large_group += [text(99, 60), make_variant(99, "last", 27)]
    docs = documents(spark, enumerate(groups + large_group), partitions=3)
    _, near = reference_duplicate_words(sort_in_corpus_order(docs))
    removed = get_removed_word_positions(remove_repeated_passages(docs).collect())
    assert len(removed) == len(near) and removed == near


def test_skewed_passage_is_split_without_losing_matches(spark, monkeypatch):
    bodies = [text(7, 70) if n % 3 == 2 else text(900 + n, 70) for n in range(150)]
    rows = [
        (n, f"{text(100 + n, 9)} {body} {text(500 + n, 9)}")
        for n, body in enumerate(bodies)
    ]
    docs = documents(spark, rows).repartition(5)
    texts = select_keyed_texts(docs)
    baseline_links = sorted(
        passage_dedup._link_windows_to_sources(texts, PassageConfig()).collect()
    )

    monkeypatch.setattr(passage_dedup, "_PROBE_ONE_IN", 2)
    monkeypatch.setattr(passage_dedup, "_PAIRS_PER_SOURCE", 8)
    monkeypatch.setattr(passage_join, "_TILE_ENTRIES", 8)
    assert (
        passage_dedup._find_frequent_min_hashes(texts, PassageConfig()).count()
        >= PassageConfig().hashes
    )
    assert (
        sorted(passage_dedup._link_windows_to_sources(texts, PassageConfig()).collect())
        == baseline_links
    )
    exact, near = reference_duplicate_words(sort_in_corpus_order(docs))
    assert (
        exact
        and exact
        <= get_removed_word_positions(remove_repeated_passages(docs).collect())
        <= near
    )


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_query_finds_all_exact_and_most_near_duplicates(spark, samples):
    folder = str(samples / "sf0.001")
    exact, near = reference_duplicate_words(
        sort_in_corpus_order(queries.read_table(spark, folder, "documents"))
    )
    removed = get_removed_word_positions(
        queries.substring_dedup(spark, folder).collect()
    )
    assert exact and exact <= removed <= near
    assert len(removed - exact) >= 0.95 * len(near - exact)
