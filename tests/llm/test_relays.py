import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from pulsemill.llm import relays


def test_levels_are_added_only_when_fan_out_requires_them():
    target_counts = (1, 1024, 1025, 262_144, 26_000_000)
    assert [len(relays.compute_strides(n_targets)) for n_targets in target_counts] == [
        1,
        1,
        2,
        2,
        3,
    ]


@given(st.integers(1, 2**30), st.integers(0, 99))
def test_items_are_routed_to_their_targets_within_fan_out_limit(n_targets, seed):
    targets = np.sort(
        np.random.default_rng(seed).integers(n_targets, size=5000, dtype=np.uint32)
    )
    for stride in relays.compute_strides(n_targets):
        bounds, destinations = relays.cut(targets, stride)
        assert len(destinations) <= relays.FAN_OUT
        assert (
            destinations.repeat(np.diff(bounds)) // stride == targets // stride
        ).all()
        targets = targets[: bounds[1]]
    assert (targets == destinations[0]).all()
