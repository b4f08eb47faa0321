"""A linear-chain conditional random field (Lafferty et al., 2001) with binary labels.

Sequences are concatenated and delimited by offsets. With two labels, every forward or backward
message is a single log-odds value.
"""

from typing import NamedTuple

import numpy as np

from pulsemill.llm.ragged import positions_in_list
from pulsemill.llm.training import logistic


class Field(NamedTuple):
    emission: np.ndarray  # feature weights for the score of label 1
    transition: np.ndarray  # transition scores, indexed by [previous label, next label]

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 at each position, given its whole sequence."""
        return logistic(sum(self._forward_backward(features, offsets)))

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> "Field":
        """Return the negative log-likelihood gradients: expected minus observed counts."""
        unary, forward, backward = self._forward_backward(features, offsets)
        pair_ends = np.flatnonzero(positions_in_list(offsets))
        pairwise = np.repeat(self.transition[:, :, None], len(pair_ends), axis=2)
        pairwise[1, :] += (forward + unary)[pair_ends - 1]
        pairwise[:, 1] += (unary + backward)[pair_ends]
        pairwise = np.exp(pairwise - pairwise.max(axis=(0, 1)))
        expected = (pairwise / pairwise.sum(axis=(0, 1))).sum(axis=2)
        observed = np.bincount(
            2 * labels[pair_ends - 1] + labels[pair_ends], minlength=4
        ).reshape(2, 2)
        return Field(
            (logistic(unary + forward + backward) - labels) @ features,
            expected - observed,
        )

    def _forward_backward(self, features: np.ndarray, offsets: np.ndarray) -> tuple:
        unary = features @ self.emission
        lengths = np.diff(offsets)
        forward = _pass_messages(unary, self.transition, offsets[:-1], lengths, 1)
        return (
            unary,
            forward,
            _pass_messages(unary, self.transition.T, offsets[1:] - 1, lengths, -1),
        )


def _pass_messages(
    unary: np.ndarray,
    transition: np.ndarray,
    positions: np.ndarray,
    remaining: np.ndarray,
    step: int,
) -> np.ndarray:
    """Compute the forward or backward message at each position, vectorized across sequences."""
    messages = np.zeros(len(unary))
    while (active := remaining > 1).any():
        positions = positions[active]
        remaining = remaining[active] - 1
        belief = messages[positions] + unary[positions]
        to_zero, to_one = np.logaddexp(
            transition[0][:, None], transition[1][:, None] + belief
        )
        positions = positions + step
        messages[positions] = to_one - to_zero
    return messages
