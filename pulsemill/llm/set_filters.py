"""Set similarity join filters that prune pairs below a Jaccard threshold, with no false negatives.

All sets sort their tokens in the same global order, so similar sets share a token in their
prefixes. An *entry* describes a set at one prefix token: the set's ``size``, the token's
``position``, and a bitmap of the set in ``low`` and ``high``. The prefix, length and positional
filters are from Xiao et al. (2008), and the bitmap filter is from Sandes et al. (2020).
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import bit_count, least, shiftright

from pulsemill.llm.ragged import changes, lengths_to_offsets, chunk_slices, ranges

BITMAP_COLUMNS = ["low", "high"]
_PAIR_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class Threshold:
    """A Jaccard threshold, stored as the integer ratio ``shared / union`` so ties are exact."""

    shared: int
    union: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        if not 0.01 <= similarity <= 1:
            raise ValueError("the threshold must lie between 0.01 and 1")
        return cls(
            *Fraction(similarity).limit_denominator(1_000_000).as_integer_ratio()
        )

    def smallest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.shared // self.union)

    def prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        return sizes - self.smallest_partner(sizes) + 1

    def reached(self, overlap: Column, left_size: Column, right_size: Column) -> Column:
        total_size = left_size.cast("long") + right_size
        return (
            overlap.cast("long") * (self.shared + self.union)
            >= total_size * self.shared
        )

    def passes_filters(self, left: Column, right: Column) -> Column:
        """Check two entries of the same token. Similar sets pass at their first shared token."""
        sizes = left["size"], right["size"]
        length_bound = least(*sizes)
        position_bound = least(
            *(entry["size"] - entry["position"] for entry in (left, right))
        )
        hamming_distance = sum(
            bit_count(left[half].bitwiseXOR(right[half])) for half in BITMAP_COLUMNS
        )
        bitmap_bound = shiftright(sum(sizes) - hamming_distance, 1)
        return self.reached(least(length_bound, position_bound, bitmap_bound), *sizes)

    def have_partner(self, entries: np.ndarray) -> np.ndarray:
        """Return a mask of the entries that pass the filters with at least one other entry.

        ``entries`` must be sorted by token and size.
        """
        fields = ["token", "size", "position", *BITMAP_COLUMNS]
        token, size, position, low, high = (
            entries[name].astype(np.int64) for name in fields
        )
        low, high = low.view(np.uint64), high.view(np.uint64)
        # Length and position bound a candidate's size, so an entry's candidates form a contiguous
        # range right after it.
        max_size = (size - position) * (self.shared + self.union) // self.shared - size
        group_key = changes(token).cumsum() << 32
        starts = np.arange(1, len(size) + 1)
        stops = np.searchsorted(
            group_key + size, group_key + max_size.clip(0, 2**31), "right"
        )
        counts = np.maximum(stops - starts, 0)
        has_candidate = np.zeros(len(size), bool)
        for chunk in chunk_slices(lengths_to_offsets(counts), _PAIR_BATCH_SIZE):
            left, right = np.repeat(starts[chunk] - 1, counts[chunk]), ranges(
                starts[chunk], counts[chunk]
            )
            total_size = size[left] + size[right]
            hamming_distance = sum(
                np.bitwise_count(half[left] ^ half[right]) for half in (low, high)
            )
            max_overlap = np.minimum(
                (total_size - hamming_distance) >> 1, size[right] - position[right]
            )
            passes = (
                max_overlap * (self.shared + self.union) >= total_size * self.shared
            )
            has_candidate[left[passes]] = has_candidate[right[passes]] = True
        return has_candidate


def build_bitmaps(tokens: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """Build a 128-bit XOR bitmap for each set.

    Each token flips one bit, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference.
    """
    bit = np.uint64(1) << (tokens >> 58)
    half = tokens >> 57 & 1
    return {
        name: np.bitwise_xor.reduceat(bit * (half == index), starts).view(np.int64)
        for index, name in enumerate(BITMAP_COLUMNS)
    }
