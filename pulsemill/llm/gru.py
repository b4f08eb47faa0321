"""A bidirectional gated recurrent network (Cho et al., 2014) that labels every byte of a window.

Batches are time-major: a matrix with one row per position and one column per window.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Pads the last window of a text. This byte never occurs in valid UTF-8.
PAD = 0xFF
_DIRECTIONS = (slice(None), slice(None, None, -1))


class _StepCache(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    after: np.ndarray


class Network(NamedTuple):
    """GRU weights. The gate axis is ordered as reset, update, candidate state."""

    inputs: np.ndarray  # direction, gate, byte, unit
    recurrent: np.ndarray  # direction, gate, unit, unit
    outputs: np.ndarray  # direction, label, unit
    bias: np.ndarray  # label, 1

    @classmethod
    def untrained(
        cls, units: int, n_labels: int, rng: np.random.Generator
    ) -> "Network":
        shapes = [
            (2, 3, 256, units),
            (2, 3, units, units),
            (2, n_labels, units),
            (n_labels, 1),
        ]
        scale = 0.5 / np.sqrt(units)
        return cls(
            *(rng.normal(0, scale, shape).astype(np.float32) for shape in shapes)
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities indexed by position, label and window, with zeros for padding."""
        return self._read_out(
            windows, [self._steps(direction, windows) for direction in range(2)]
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "Network":
        """Return the mean cross-entropy gradients, using each window's label at every position."""
        steps = [list(self._steps(direction, windows)) for direction in range(2)]
        mask = windows != PAD
        grad_logits = self._read_out(windows, steps)
        grad_logits[:, labels, np.arange(len(labels))] -= mask
        grad_logits /= max(int(mask.sum()), 1)
        grads = [
            self._backpropagate(direction, windows, steps[direction], grad_logits)
            for direction in range(2)
        ]
        return Network(
            *map(np.stack, zip(*grads)), grad_logits.sum(axis=(0, 2))[:, None]
        )

    def _steps(self, direction: int, windows: np.ndarray) -> Iterator[_StepCache]:
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        state = np.zeros((windows.shape[1], inputs.shape[2]), inputs.dtype)
        for byte_values in windows[_DIRECTIONS[direction]]:
            gates = inputs.take(byte_values, axis=1)
            hidden_proj = state @ recurrent
            # (1 + tanh(x)) / 2 equals sigmoid(2x) and is cheaper to compute.
            sigmoid_gates = gates[:2]
            sigmoid_gates += hidden_proj[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            reset, update, candidate = gates
            candidate += reset * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            next_state = candidate - state
            next_state *= update
            next_state += state
            yield _StepCache(state, gates, hidden_proj[2], next_state)
            state = next_state

    def _read_out(self, windows: np.ndarray, steps: list) -> np.ndarray:
        scores = np.tile(self.bias, (len(windows), 1, windows.shape[1]))
        for direction, time_order in enumerate(_DIRECTIONS):
            for step_scores, step in zip(scores[time_order], steps[direction]):
                step_scores += self.outputs[direction] @ step.after.T
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores *= ((windows != PAD) / scores.sum(axis=1))[:, None]
        return scores

    def _backpropagate(
        self,
        direction: int,
        windows: np.ndarray,
        steps: list[_StepCache],
        grad_logits: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run backpropagation through time for one direction and return its weight gradients."""
        windows = windows[_DIRECTIONS[direction]]
        grad_logits = grad_logits[_DIRECTIONS[direction]]
        recurrent_transposed = self.recurrent[direction].transpose(0, 2, 1).copy()
        outputs = self.outputs[direction]
        grad_recurrent = np.zeros_like(recurrent_transposed)
        grad_outputs = np.zeros_like(outputs)
        grad_state = np.zeros_like(steps[0].after)
        grad_gates = np.empty((3, len(steps), *grad_state.shape), grad_state.dtype)
        for t in reversed(range(len(steps))):
            prev_state, (reset, update, candidate), hidden_proj, next_state = steps[t]
            grad_outputs += grad_logits[t] @ next_state
            grad_state += grad_logits[t].T @ outputs
            grad_candidate = grad_state * update * (1 - candidate * candidate)
            grad_update = (
                grad_state * (candidate - prev_state) * 2 * update * (1 - update)
            )
            grad_reset = grad_candidate * hidden_proj * 2 * reset * (1 - reset)
            grad_gates[:, t] = grad_hidden_proj = np.array(
                [grad_reset, grad_update, grad_candidate]
            )
            grad_hidden_proj[2] *= reset
            grad_recurrent += prev_state.T @ grad_hidden_proj
            grad_state = grad_state * (1 - update) + (
                grad_hidden_proj @ recurrent_transposed
            ).sum(axis=0)
        one_hot = np.zeros((256, windows.size), grad_state.dtype)
        one_hot[windows.ravel(), np.arange(windows.size)] = 1
        return (
            one_hot @ grad_gates.reshape(3, windows.size, -1),
            grad_recurrent,
            grad_outputs,
        )
