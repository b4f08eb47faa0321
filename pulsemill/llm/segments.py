"""Select the text segments that make up the toxic and non-toxic compression dictionaries.

Zstandard's built-in trainer covers the most frequent byte strings in its samples. Toxic texts are
mostly ordinary language, so it would produce two dictionaries of ordinary text. Here each class's
dictionary covers the byte n-grams that are frequent in that class but not in the other. N-grams
ignore word boundaries, so a phrase of everyday words is learned in the same way as an insult.
"""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from pulsemill.llm.ragged import (
    changes,
    positions_in_list,
    run_offsets,
    mix_bits,
    window_hashes,
)

MIN_MATCH_BYTES = 6
_NGRAM_WIDTHS = (MIN_MATCH_BYTES, 16, 24)
_TELLING_ODDS, _HARMLESS_ODDS = 10, 2
# Cap on an n-gram's count per text, and minimum document frequency for a segment to be selected.
_MOST_PER_TEXT, _FEWEST_TEXTS = 2, 3
_SEPARATOR = b"\x02"


class _NgramAssociations(NamedTuple):
    """N-gram hashes significantly associated with each class, and those with low toxic odds."""

    toxic: np.ndarray
    ordinary: np.ndarray
    harmless: np.ndarray


def build_dictionary_contents(
    toxic: Sequence[bytes], ordinary: Sequence[bytes], max_bytes: int
) -> tuple[bytes, bytes]:
    """Build the toxic and non-toxic dictionaries, each from up to ``max_bytes`` of its own texts.

    The non-toxic dictionary also covers any harmless n-grams that ended up in the toxic one, so
    that they do not bias the score towards either class.
    """
    associations = [
        _compute_associations(toxic, ordinary, width) for width in _NGRAM_WIDTHS
    ]
    toxic_content = _select_covering_segments(
        toxic, [assoc.toxic for assoc in associations], max_bytes
    )
    harmless = np.intersect1d(
        _hash_ngrams(toxic_content, MIN_MATCH_BYTES), associations[0].harmless
    )
    shortest, *longer = (assoc.ordinary for assoc in associations)
    return toxic_content, _select_covering_segments(
        ordinary, [np.union1d(shortest, harmless), *longer], max_bytes
    )


def _hash_ngrams(text: bytes, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` bytes, leaving the low bit clear for a class label."""
    return (
        mix_bits(window_hashes(np.frombuffer(text, np.uint8).astype(np.uint32), width))
        << 1
    )


def _compute_associations(
    toxic: Sequence[bytes], ordinary: Sequence[bytes], width: int
) -> _NgramAssociations:
    """Find the n-grams associated with each class by odds ratio and log-likelihood ratio.

    An association is significant if, among all n-grams with the same count, fewer than one is
    expected to be that skewed by chance.
    """
    occurrences = [np.empty(0, np.uint32)]
    for label, texts in enumerate((ordinary, toxic)):
        sorted_ngrams = (np.sort(_hash_ngrams(text, width)) for text in texts)
        occurrences += [
            hashes[positions_in_list(run_offsets(hashes)) < _MOST_PER_TEXT] + label
            for hashes in sorted_ngrams
        ]
    occurrences = np.concatenate(occurrences)
    occurrences.sort()
    base_rate = (np.count_nonzero(occurrences & 1) + 1) / (len(occurrences) + 2)
    # Drop n-grams that occur only once. They are the majority and carry no signal.
    is_first = changes(occurrences >> 1)
    occurrences = occurrences[~(is_first & np.roll(is_first, -1))]

    runs = run_offsets(occurrences >> 1)
    ngrams = occurrences[runs[:-1]] >> 1 << 1
    counts = np.diff(runs)
    toxic_rate = ((runs[1:] - occurrences.searchsorted(ngrams + 1)) / counts).clip(
        1e-9, 1 - 1e-9
    )
    toxic_lift = toxic_rate / base_rate
    ordinary_lift = (1 - toxic_rate) / (1 - base_rate)
    llr = counts * (
        toxic_rate * np.log(toxic_lift) + (1 - toxic_rate) * np.log(ordinary_lift)
    )
    is_significant = llr > np.log(np.bincount(counts)[counts])
    class_ngrams = (
        ngrams[is_significant & (odds >= _TELLING_ODDS)]
        for odds in (toxic_lift / ordinary_lift, ordinary_lift / toxic_lift)
    )
    return _NgramAssociations(
        *class_ngrams, ngrams[toxic_lift / ordinary_lift < _HARMLESS_ODDS]
    )


def _select_covering_segments(
    texts: Sequence[bytes], target_ngrams: Sequence[np.ndarray], max_bytes: int
) -> bytes:
    """Greedily pick segments with target n-grams, most frequent first, skipping redundant ones."""
    doc_freqs = Counter(
        segment for text in texts for segment in _extract_segments(text, target_ngrams)
    )
    content, seen = b"", set()
    for segment, count in doc_freqs.most_common():
        ngrams = set(_hash_ngrams(segment, MIN_MATCH_BYTES).tolist())
        if (
            count >= _FEWEST_TEXTS
            and ngrams - seen
            and len(content) + len(segment) < max_bytes
        ):
            content = segment + _SEPARATOR + content
            seen |= ngrams
    return content


def _extract_segments(text: bytes, target_ngrams: Sequence[np.ndarray]) -> list[bytes]:
    """Return the distinct segments of ``text`` that are covered by target n-grams.

    A longer n-gram is used only if it does not overlap a shorter match.
    """
    covered = np.zeros(len(text), bool)
    for width, ngrams in zip(_NGRAM_WIDTHS, target_ngrams):
        spans = np.flatnonzero(np.isin(_hash_ngrams(text, width), ngrams))[
            :, None
        ] + np.arange(width)
        covered[spans[~covered[spans].any(axis=1)]] = True
    boundaries = np.flatnonzero(np.diff(covered, prepend=False, append=False))
    return sorted({text[start:stop] for start, stop in boundaries.reshape(-1, 2)})
