"""Context storage and traversal for a probabilistic suffix tree.

A state is the index of a context, and state 0 is the empty context. Words are represented by their
64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pulsemill.llm.ragged import mix_bits
from pulsemill.llm.texts import word_hashes

ROOT_STATE = 0
# End-of-text token. Within a context, it marks the start of a text.
END_TOKEN = 0


def tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes with ``END_TOKEN`` after each text, and the text offsets."""
    words, offsets = word_hashes(texts)
    return np.insert(words, offsets[1:], END_TOKEN), offsets + np.arange(len(offsets))


def hash_state_word_pairs(states: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hash each (state, next word) pair to a uniformly distributed key."""
    return words.view(np.uint64) + mix_bits(mix_bits(states.astype(np.uint64)))


@dataclass(frozen=True)
class ContextTree:
    """A context tree stored as parallel arrays indexed by state.

    Attributes:
        entries: Key of the transition into each context: the hash of its prefix's state and its
            last word.
        parents: State of the same context with its oldest word removed.
        visits: Number of training tokens that follow the context.
    """

    entries: np.ndarray
    parents: np.ndarray
    visits: np.ndarray

    @classmethod
    def root(cls, visits: int = 0) -> Self:
        return cls(np.zeros(1, np.uint64), np.array([ROOT_STATE]), np.array([visits]))

    def __len__(self) -> int:
        return len(self.parents)

    def extended(
        self, states: np.ndarray, words: np.ndarray, counts: np.ndarray
    ) -> Self:
        """Return a new tree with a context added for each (state, word) pair.

        The tree must already contain the suffixes of the new contexts.
        """
        suffix_states = self._entered(self.parents[states], words)
        new_arrays = (
            hash_state_word_pairs(states, words),
            np.where(states == ROOT_STATE, ROOT_STATE, suffix_states),
            counts,
        )
        existing_arrays = self.entries, self.parents, self.visits
        return type(self)(*map(np.concatenate, zip(existing_arrays, new_arrays)))

    def walk(self, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(positions, states)`` for each context length, starting from 0.

        These are the positions of the tokens that follow a known context of that length, and the
        states of those contexts.
        """
        positions = np.arange(len(tokens))
        states = np.zeros(len(tokens), np.int32)
        while len(positions):
            yield positions, states
            next_states = self._entered(states, tokens[positions])
            matched = np.flatnonzero(next_states)
            # Wrap around so that the last text's end token marks the start of the first text.
            positions = (positions[matched] + 1) % len(tokens)
            states = next_states[matched]

    def with_ancestors(self, states: np.ndarray) -> np.ndarray:
        """Return a boolean mask selecting the root, ``states`` and their ancestors (suffixes)."""
        mask = np.arange(len(self)) == ROOT_STATE
        while not mask[states].all():
            mask[states] = True
            states = self.parents[states]
        return mask

    def _entered(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Look up the next state for each (state, word) pair, or the root if there is no match."""
        indices = pc.index_in(
            hash_state_word_pairs(states, words), value_set=pa.array(self.entries[1:])
        )
        return indices.fill_null(-1).to_numpy() + 1
