"""Branch-and-bound top-k search over a frequent-pattern tree built from a block of documents.

Each document is a path of its query terms, most frequent first, so documents with the same frequent
terms share a path prefix. Only branching nodes are stored. Each node holds the maximum count of
every term, the minimum length norm and the minimum id in its subtree. A term's score increases with
its count and decreases with the norm, so these give an upper bound on every score in the subtree.
"""

import numpy as np

from pulsemill.llm.ragged import lengths_to_offsets, ranges

# Number of nodes popped from the stack at a time, so that bound computation is vectorized.
_STRIDE = 64


def bm25_saturation(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Return the BM25 multiplier for a term's weight (k1 = 0.8), in millionths."""
    return 1_000_000_000 * counts // (1000 * counts + 8 * norms)


class TopKDocuments:
    """The current top ``k`` documents for one query, by descending score, then ascending id."""

    def __init__(self, k: int):
        self.k, self.rows = k, np.empty((0, 3), np.int64)

    def admit(self, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return a mask of the (score, id) pairs that would enter the top ``k``."""
        if len(self.rows) < self.k:
            return scores > 0
        last_score, last_id, _ = self.rows[-1]
        return (scores > last_score) | ((scores == last_score) & (ids < last_id))

    def add(self, scores: np.ndarray, ids: np.ndarray, has_id: np.ndarray) -> None:
        rows = np.concatenate([self.rows, np.column_stack([scores, ids, has_id])])
        self.rows = rows[np.lexsort((rows[:, 1], -rows[:, 0]))[: self.k]]


class TermTrie:
    """A trie built from ``counts``, a document-term matrix with the most frequent term first.

    Nodes are numbered bottom-up, starting with one leaf per document and ending with the root.
    ``has_id`` distinguishes documents with a real id from those whose id is missing.
    """

    def __init__(
        self, counts: np.ndarray, norms: np.ndarray, ids: np.ndarray, has_id: np.ndarray
    ):
        paths = np.packbits(counts > 0, axis=1)
        order = paths.view(f"S{paths.shape[1]}").ravel().argsort()
        counts, self.named = counts[order], has_id[order]
        child_lists = _build_child_lists(_shared_prefix_lengths(counts > 0))
        self.leaves = len(order)
        self.children = np.array(
            [child for children in child_lists for child in children], np.int64
        )
        self.family_sizes = np.array(
            [0] * self.leaves + [len(children) for children in child_lists]
        )
        self.first_child = lengths_to_offsets(self.family_sizes)

        row_padding = (0, len(child_lists))
        maxima = np.pad(counts, (row_padding, (0, 0)))
        minima = np.pad(np.column_stack([norms, ids])[order], (row_padding, (0, 0)))
        for node, children in enumerate(child_lists, self.leaves):
            maxima[node], minima[node] = maxima[children].max(axis=0), minima[
                children
            ].min(axis=0)
        self.most_counts = np.ascontiguousarray(maxima.T)
        self.least_norm, self.least_id = np.ascontiguousarray(minima.T)

    def search(
        self, terms: np.ndarray, weights: np.ndarray, top_k: TopKDocuments
    ) -> int:
        """Update ``top_k`` for one query and return the number of nodes evaluated.

        The search is depth-first, visits the highest bound first, and prunes every subtree whose
        upper bound cannot enter the top k. At a leaf, the bound is the document's exact score.
        """
        max_counts = np.ascontiguousarray(self.most_counts[terms].T)
        stack = np.empty(0, np.int64)
        stack_bounds = np.empty(0, np.int64)
        nodes = np.array([len(self.family_sizes) - 1])
        num_evaluated = 0
        while len(nodes):
            counts = max_counts[nodes].astype(np.int64)
            bounds = bm25_saturation(counts, self.least_norm[nodes, None]) @ weights
            num_evaluated += len(nodes)
            is_leaf = nodes < self.leaves
            if (is_hit := is_leaf & top_k.admit(bounds, self.least_id[nodes])).any():
                hits = nodes[is_hit]
                top_k.add(bounds[is_hit], self.least_id[hits], self.named[hits])

            branches = np.flatnonzero(~is_leaf)
            branches = branches[bounds[branches].argsort()]
            stack = np.concatenate([stack, nodes[branches]])
            stack_bounds = np.concatenate([stack_bounds, bounds[branches]])
            is_candidate = top_k.admit(stack_bounds, self.least_id[stack])
            stack = stack[is_candidate]
            stack_bounds = stack_bounds[is_candidate][:-_STRIDE]
            stack, popped = stack[:-_STRIDE], stack[-_STRIDE:]
            nodes = self.children[
                ranges(self.first_child[popped], self.family_sizes[popped])
            ]
        return num_evaluated


def _shared_prefix_lengths(has_term: np.ndarray) -> np.ndarray:
    """Return the number of terms each sorted path shares with the next before they diverge."""
    diverged = np.logical_or.accumulate(has_term[1:] != has_term[:-1], axis=1)
    return np.count_nonzero(has_term[1:] > diverged, axis=1)


def _build_child_lists(prefix_lengths: np.ndarray) -> list[list[int]]:
    """Return the children of each internal node, in post-order."""
    child_lists, stack = [], []
    for node, depth in enumerate([*prefix_lengths.tolist(), -1]):
        while stack and stack[-1][0] > depth:
            child_lists.append([*stack.pop()[1], node])
            node = len(prefix_lengths) + len(child_lists)
        if not stack or stack[-1][0] < depth:
            stack.append((depth, []))
        stack[-1][1].append(node)
    return child_lists
