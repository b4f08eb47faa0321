"""Front coding and k-way merging of sorted string runs.

The merge uses a loser tree that tracks longest common prefix (LCP) lengths, following Bingmann,
Eberle and Sanders, "Engineering Parallel String Sorting" (2017).
"""

from typing import NamedTuple

import numpy as np

from pulsemill.llm.ragged import lengths_to_offsets

_EXHAUSTED = -1


class FrontCodedStrings(NamedTuple):
    """Sorted strings, each stored without the ``shared`` prefix bytes of its predecessor."""

    lengths: np.ndarray
    shared: np.ndarray
    tails: np.ndarray


def argsort_rows(rows: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the rows of a byte matrix in lexicographic order."""
    return (
        np.ascontiguousarray(rows)
        .view(f"S{rows.shape[1]}")
        .ravel()
        .argsort(kind="stable")
    )


def common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the number of leading bytes each matrix row shares with the previous row."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def front_code(rows: np.ndarray, lengths: np.ndarray) -> FrontCodedStrings:
    """Front-code sorted strings, given as rows that are zero-padded beyond their ``lengths``."""
    shared = np.minimum(
        common_prefix_lengths(rows), np.minimum(lengths, np.roll(lengths, 1))
    )
    shared = shared.astype(lengths.dtype)
    col_idx = np.arange(rows.shape[1], dtype=lengths.dtype)
    in_tail = (col_idx >= shared[:, None]) & (col_idx < lengths[:, None])
    return FrontCodedStrings(lengths, shared, rows[in_tail])


def front_decode(strings: FrontCodedStrings, width: int) -> np.ndarray:
    """Reconstruct the rows passed to ``front_code``, for any number of concatenated runs."""
    col_idx = np.arange(width, dtype=strings.lengths.dtype)
    past_prefix = col_idx >= strings.shared[:, None]
    rows = np.zeros(past_prefix.shape, np.uint8)
    rows[past_prefix & (col_idx < strings.lengths[:, None])] = strings.tails
    source_rows = np.maximum.accumulate(
        past_prefix * np.arange(len(rows), dtype=np.int32)[:, None]
    )
    return np.take_along_axis(rows, source_rows, axis=0)


def merge_runs(
    strings: FrontCodedStrings, run_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the runs delimited by ``run_offsets`` without decoding them.

    Returns the string indices in sorted order and each string's LCP with its predecessor.

    Each tree node stores the loser of its last comparison and that loser's LCP with the winner. For
    a new string and every loser on its path to the root, the LCP with the last output string is
    known. The longer LCP therefore wins without comparing bytes, and on a tie the comparison starts
    after the common prefix.
    """
    lengths = strings.lengths.tolist()
    shared = strings.shared.tolist()
    tails = strings.tails.tobytes()
    base_offsets = (
        lengths_to_offsets(strings.lengths - strings.shared)[:-1] - strings.shared
    ).tolist()

    def compare(left: int, right: int, matched: int) -> tuple[int, int, int]:
        """Return the winner, the loser and their LCP, given ``matched`` known equal bytes."""
        limit = min(lengths[left], lengths[right])
        left_base = base_offsets[left]
        right_base = base_offsets[right]
        while (
            matched < limit
            and tails[left_base + matched] == tails[right_base + matched]
        ):
            matched += 1
        if matched == limit:
            right_wins = lengths[right] < lengths[left]
        else:
            right_wins = tails[right_base + matched] < tails[left_base + matched]
        return (right, left, matched) if right_wins else (left, right, matched)

    run_offsets = np.unique(run_offsets)
    num_leaves = len(run_offsets) - 1
    losers = [0] * num_leaves
    loser_lcps = [0] * num_leaves
    winners = [0] * num_leaves + run_offsets[:-1].tolist()
    for node in range(num_leaves - 1, 0, -1):
        winners[node], losers[node], loser_lcps[node] = compare(
            *winners[2 * node : 2 * node + 2], 0
        )
    parents = np.repeat(
        np.arange(num_leaves, 2 * num_leaves) // 2, np.diff(run_offsets)
    ).tolist()
    next_lcps = shared[1:] + [_EXHAUSTED]
    for stop in run_offsets[1:].tolist():
        next_lcps[stop - 1] = _EXHAUSTED

    order, lcps = [], []
    winner, lcp = winners[1] if num_leaves else 0, 0
    for _ in lengths:
        order.append(winner)
        lcps.append(lcp)
        node = parents[winner]
        lcp = next_lcps[winner]
        winner = winner + 1
        while node:
            loser_lcp = loser_lcps[node]
            if loser_lcp > lcp:
                winner, losers[node] = losers[node], winner
                lcp, loser_lcps[node] = loser_lcp, lcp
            elif loser_lcp == lcp != _EXHAUSTED:
                winner, losers[node], loser_lcps[node] = compare(
                    winner, losers[node], lcp
                )
            node >>= 1
    return np.array(order, np.int64), np.array(lcps, np.int64)
