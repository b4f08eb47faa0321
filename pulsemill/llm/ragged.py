"""Ragged array helpers. Variable-length lists are stored as a flat array plus start offsets."""

from collections.abc import Callable, Iterator

import numpy as np

# 2**64 divided by the golden ratio: an odd multiplier that spreads bits well.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_list(offsets: np.ndarray) -> np.ndarray:
    """Return each element's position within its list."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from the previous value. The first is always True."""
    is_changed = np.ones(len(values), bool)
    is_changed[1:] = values[1:] != values[:-1]
    return is_changed


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal values."""
    return np.append(np.flatnonzero(changes(values)), len(values))


def find_true_runs(flags: np.ndarray) -> list[list[int]]:
    """Return the ``[start, stop]`` indices of each run of True values, with ``stop`` exclusive."""
    padded = np.zeros(len(flags) + 2, bool)
    padded[1:-1] = flags
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2).tolist()


def first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence."""
    order = values.argsort()
    runs = run_offsets(values[order])
    first_indices = np.empty_like(order)
    first_indices[order] = np.minimum.reduceat(order, runs[:-1]).repeat(
        runs[1:] - runs[:-1]
    )
    return first_indices


def chunk_slices(offsets: np.ndarray, max_items: int) -> Iterator[slice]:
    """Yield slices of consecutive lists with at most ``max_items`` elements in total.

    A list that exceeds the limit gets its own slice.
    """
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_items, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def reduce_windows(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining halves, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 32-bit or 64-bit integers."""
    n_bits = 8 * values.itemsize
    mixed = values * values.dtype.type(GOLDEN_RATIO_64 >> (64 - n_bits))
    mixed ^= mixed >> (n_bits // 2 - 1)
    return mixed


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` unsigned integers."""
    return reduce_windows(values, width, lambda left, right: mix_bits(left) + right)
