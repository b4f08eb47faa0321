"""Compact windows (Feng and Deng, 2021; Peng et al., 2023) for min-hashing all passages of a text.

In the Cartesian tree of a text's hashes, each node is the minimum of its subtree. All passages that
lie within the subtree and contain the node share that min-hash, so one window represents them all.
"""

import numpy as np

from pulsemill.llm.ragged import (
    GOLDEN_RATIO_64,
    changes,
    first_occurrence_indices,
    lengths_to_offsets,
    window_hashes,
)

# Ties between equal hashes are broken by position times this multiplier, to keep the tree shallow.
_HASH_MULTIPLIER = np.uint32(GOLDEN_RATIO_64 >> 32)
_HASH_MULTIPLIER_INVERSE = np.uint32(pow(GOLDEN_RATIO_64 >> 32, -1, 2**32))
_PASSAGE_BATCH_SIZE = 4096


def compact_windows(
    hashes: np.ndarray, text_starts: np.ndarray, text_ends: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute compact windows for all passages of ``width`` hashes within each text.

    Texts span ``[text_starts, text_ends)``. Returns the min-hashes in text order and, for each one,
    the ``[start, stop)`` range of passage start positions that share it. Trees are built level by
    level, stopping at subtrees too small to contain a passage.
    """
    sort_keys = (
        hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint32) * _HASH_MULTIPLIER
    )
    sort_keys = np.append(sort_keys, sort_keys[:1])
    nodes = [np.empty((3, 0), np.int64)]
    subtrees = np.column_stack([text_starts, text_ends])
    while len(subtrees := subtrees[subtrees[:, 1] - subtrees[:, 0] >= width]):
        left, right = subtrees.T
        min_keys = np.minimum.reduceat(sort_keys[: right[-1] + 1], subtrees.ravel())[
            ::2
        ]
        root = (min_keys.astype(np.uint32) * _HASH_MULTIPLIER_INVERSE).astype(np.int64)
        first = np.maximum(left, root - width + 1)
        last = np.minimum(root, right - width)
        nodes.append([root, first, last + 1])
        subtrees = np.column_stack([left, root, root + 1, right]).reshape(-1, 2)
    windows = np.hstack(nodes)
    roots, starts, stops = windows[:, windows[0].argsort()]
    is_run_start = changes(hashes[roots]) | (starts != np.roll(stops, 1))
    return (
        hashes[roots[is_run_start]],
        starts[is_run_start],
        stops[np.roll(is_run_start, -1)],
    )


def compare_passages(
    query: np.ndarray, source: np.ndarray, width: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Flag the ``width``-shingle passages of ``query`` with an exact or near match in ``source``.

    Returns one mask for exact matches and one for near matches. A near match has a shingle-set
    Jaccard similarity of at least ``threshold`` when the texts are aligned at the passage's first
    or last shared shingle.
    """
    shingles = np.concatenate([source, query])
    first_indices = first_occurrence_indices(shingles).astype(np.uint32)
    is_first = first_indices == np.arange(len(first_indices))
    # Encode each shingle as the index of its first occurrence, counted from the start of the source.
    source, query = first_indices[: len(source)], first_indices[len(source) :]
    in_source = query < len(source)
    shared_positions = np.flatnonzero(in_source)
    unseen_counts = _rolling_counts(is_first[len(source) :], width)
    if is_first[: len(source)].all():
        is_consecutive = in_source[1:] & (query[1:] - query[:-1] == 1)
        is_exact = in_source[: len(unseen_counts)] & (
            _rolling_counts(is_consecutive, width - 1) == width - 1
        )
    else:
        is_exact = _find_exact_matches(
            window_hashes(shingles, width), len(source), width
        )
    is_similar = np.zeros_like(is_exact)
    upper_bound = (width - unseen_counts) / width
    candidates = np.flatnonzero(
        ~is_exact & (upper_bound >= threshold) & (len(shared_positions) > 0)
    )
    for offset in range(0, len(candidates), _PASSAGE_BATCH_SIZE):
        starts = candidates[offset : offset + _PASSAGE_BATCH_SIZE]
        anchor_indices = (
            shared_positions.searchsorted(starts),
            shared_positions.searchsorted(starts + width) - 1,
        )
        anchors = shared_positions.take(anchor_indices, mode="clip")
        first_aligned, last_aligned = (starts + query[anchors] - anchors).clip(
            0, len(source) - width
        )
        is_similar[starts] = (
            _jaccard(query, starts, source, first_aligned, width) >= threshold
        )
        if (
            needs_recheck := ~is_similar[starts] & (last_aligned != first_aligned)
        ).any():
            starts = starts[needs_recheck]
            is_similar[starts] = (
                _jaccard(query, starts, source, last_aligned[needs_recheck], width)
                >= threshold
            )
    return is_exact, is_similar


def _rolling_counts(flags: np.ndarray, width: int) -> np.ndarray:
    """Count the true flags in each sliding window of size ``width``."""
    prefix_sums = lengths_to_offsets(flags)
    return prefix_sums[width:] - prefix_sums[: len(prefix_sums) - width]


def _find_exact_matches(
    passage_hashes: np.ndarray, source_length: int, width: int
) -> np.ndarray:
    """Flag the passages from ``source_length`` onward that equal one ending before that index."""
    source_hashes = np.sort(passage_hashes[: source_length - width + 1])
    query_hashes = passage_hashes[source_length:]
    return (
        source_hashes.take(source_hashes.searchsorted(query_hashes), mode="clip")
        == query_hashes
    )


def _jaccard(
    query: np.ndarray,
    query_starts: np.ndarray,
    source: np.ndarray,
    source_starts: np.ndarray,
    width: int,
) -> np.ndarray:
    """Compute the Jaccard similarity of each pair of query and source passages.

    Each shingle's low bit is tagged with its side, so a single sort gives both the size of the
    union and the sum of the two set sizes.
    """
    offsets = np.arange(width)
    tagged = (
        query[query_starts[:, None] + offsets] << 1,
        source[source_starts[:, None] + offsets] << 1 | 1,
    )
    merged = np.sort(np.hstack(tagged))
    union_size = _count_distinct_sorted(merged >> 1)
    return (_count_distinct_sorted(merged) - union_size) / union_size


def _count_distinct_sorted(sorted_rows: np.ndarray) -> np.ndarray:
    return (sorted_rows[:, 1:] != sorted_rows[:, :-1]).sum(axis=1) + 1
