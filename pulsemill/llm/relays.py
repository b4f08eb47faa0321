"""Multi-level shuffle routing that keeps packed blocks large for any number of target partitions.

In a large corpus, splitting a bounded batch into one block per target would produce single-item
blocks. Instead, a sender emits one block per *stride* of consecutive targets and routes it to one
of that stride's relays (intermediate partitions). A stride has as many relays as targets. Each
relay merges the blocks it receives and splits them again with a smaller stride.
"""

import math

import numpy as np
import xxhash

from pulsemill.llm.ragged import run_offsets

# Maximum number of blocks that a sender splits one batch into.
FAN_OUT = 1024


def compute_strides(n_targets: int) -> list[int]:
    """Return the stride of each shuffle level, using the fewest levels. The last stride is 1."""
    n_levels = 1
    while FAN_OUT**n_levels < n_targets:
        n_levels += 1
    fan_out = min(FAN_OUT, math.ceil(n_targets ** (1 / n_levels)))
    return [fan_out**level for level in reversed(range(n_levels))]


def cut(targets: np.ndarray, stride: int) -> tuple[np.ndarray, np.ndarray]:
    """Split a batch sorted by target into blocks, and return their offsets and destinations.

    A hash of the batch's targets selects the relay within a stride, so routing is deterministic
    across task retries.
    """
    groups = (targets // stride).astype(np.int32)
    offsets = run_offsets(groups)
    return (
        offsets,
        groups[offsets[:-1]] * stride
        + xxhash.xxh64_intdigest(targets.tobytes()) % stride,
    )
