"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pulsemill.llm.crf import Field
from pulsemill.llm.ragged import (
    changes,
    lengths_to_offsets,
    parent_indices,
    positions_in_list,
    run_offsets,
)
from pulsemill.llm.texts import (
    byte_view,
    list_array,
    map_texts,
    split_lines,
    split_words,
)
from pulsemill.llm.training import SampleConfig, optimize_adam

# Byte classes. Lowercase letters and all non-ASCII bytes are plain.
_PLAIN, _CAPITAL, _DIGIT, _SPACE, _SYMBOL, _PAUSE, _STOP = _KINDS = range(7)
_BYTE_CLASS_TABLE = np.full(256, _PLAIN, np.uint8)
_BYTE_CLASS_TABLE[list(string.ascii_uppercase.encode())] = _CAPITAL
_BYTE_CLASS_TABLE[list(string.digits.encode())] = _DIGIT
_BYTE_CLASS_TABLE[list(string.whitespace.encode())] = _SPACE
_BYTE_CLASS_TABLE[list(string.punctuation.encode())] = _SYMBOL
_BYTE_CLASS_TABLE[list(b",;:'\"()-")] = _PAUSE
_BYTE_CLASS_TABLE[list(b".?")] = _STOP


@dataclass(frozen=True)
class _Lines:
    """The non-blank lines of a batch of texts, with surrounding whitespace trimmed."""

    values: pa.Array
    offsets: np.ndarray
    filled: np.ndarray  # non-blank mask over all lines
    all_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Lines":
        lines, offsets = split_lines(texts)
        trimmed = pc.ascii_trim_whitespace(lines)
        is_non_blank = pc.binary_length(trimmed).to_numpy() > 0
        return cls(
            trimmed.filter(is_non_blank),
            lengths_to_offsets(is_non_blank)[offsets],
            is_non_blank,
            offsets,
        )


@dataclass(frozen=True)
class QualityModel:
    field: Field

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``score`` and the probability that each of its ``lines`` is good."""
        lines = _Lines.of(texts)
        good_probs = self.field.marginals(
            _build_features(lines.values, lines.offsets), lines.offsets
        )
        lengths = pc.binary_length(lines.values).to_numpy()
        text_idx = parent_indices(lines.offsets)
        total_lengths = np.bincount(text_idx, lengths, len(texts))
        scores = np.bincount(text_idx, lengths * good_probs, len(texts)) / np.maximum(
            total_lengths, 1
        )
        line_probs = np.zeros(len(lines.filled))
        line_probs[lines.filled] = good_probs
        probs_per_text = list_array(
            lines.all_offsets, pa.array(line_probs, mask=~lines.filled)
        )
        return pa.StructArray.from_arrays(
            [pa.array(scores), probs_per_text], ["score", "lines"]
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample: SampleConfig = SampleConfig(rows=3_000, chars=16_000),
    l2_penalty: float = 0.1,
    steps: int = 200,
) -> QualityModel:
    """Train on a bounded ``sample`` of the documents whose ``label`` is 1 (good) or 0 (bad).

    Lines inherit their document's label. Each training sequence concatenates two documents, so that
    the CRF also sees label transitions. ``l2_penalty`` is the L2 regularization strength.
    With no training examples, every line is good with probability 0.5.
    """
    texts, doc_labels = sample.draw(docs, labels)
    lines = _Lines.of(texts)
    chain_offsets = np.append(lines.offsets[:-1:2], lines.offsets[-1])
    features = _build_features(lines.values, chain_offsets)
    line_labels = (doc_labels == 1).astype(int)[parent_indices(lines.offsets)]
    crf = Field(np.zeros(features.shape[1]), np.zeros((2, 2)))

    def compute_regularized_gradients() -> list[np.ndarray]:
        gradients = crf.gradients(features, chain_offsets, line_labels)
        return [
            gradient + l2_penalty * weight for gradient, weight in zip(gradients, crf)
        ]

    optimize_adam(crf, compute_regularized_gradients, steps, rate=0.3)
    return QualityModel(crf)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``line_quality``, the probability that each line is good, and ``quality_score``.

    The score is the mean of those probabilities, weighted by line length in bytes. Blank lines have
    a null probability and no weight; a null, empty or blank text scores 0. Each row is scored
    independently on its full text, without a shuffle, so ids may be null or duplicated. Empty input
    gives empty output, and other columns are preserved unless an output column has the same name.
    """
    prediction = map_texts(model.judge, "score double, lines array<double>")
    return docs.withColumns(
        {"quality_score": prediction["score"], "line_quality": prediction["lines"]}
    )


def _build_features(lines: pa.Array, chain_offsets: np.ndarray) -> np.ndarray:
    """Concatenate each line's features with its two neighbors', zero-padded at chain boundaries."""
    current = np.column_stack(
        [np.ones(len(lines)), *_byte_features(lines), *_word_features(lines)]
    )
    has_previous = (positions_in_list(chain_offsets) > 0)[:, None]
    previous = np.roll(current, 1, axis=0) * has_previous
    following = np.roll(current * has_previous, -1, axis=0)
    return np.hstack([current, previous, following])


def _byte_features(lines: pa.Array) -> list[np.ndarray]:
    data, offsets = byte_view(lines)
    byte_classes = _BYTE_CLASS_TABLE[data]
    lengths = np.diff(offsets)
    counts = np.bincount(
        parent_indices(offsets) * len(_KINDS) + byte_classes,
        minlength=len(lines) * len(_KINDS),
    )
    # Smooth the denominator so one capital and period do not make a very short line an outlier.
    ratios = counts.reshape(len(lines), len(_KINDS)).T / (lengths + 20)
    starts_with_capital = byte_classes[offsets[:-1]] == _CAPITAL
    ends_with_stop = byte_classes[offsets[1:] - 1] == _STOP
    return [
        *(4 * ratios[_CAPITAL:]),
        lengths / (lengths + 100),
        starts_with_capital,
        ends_with_stop,
    ]


def _word_features(lines: pa.Array) -> list[np.ndarray]:
    """Return per-line ratios of consecutive repeats, all repeats and most-frequent-word repeats."""
    words, offsets = split_words(lines)
    line_idx = parent_indices(offsets)
    lengths = np.diff(offsets)
    line_word_keys = line_idx << 32 | words.dictionary_encode().indices.to_numpy()
    consecutive_repeats = np.bincount(
        line_idx[~changes(line_word_keys)], minlength=len(lines)
    )
    key_offsets = run_offsets(np.sort(line_word_keys))
    distinct_counts = np.bincount(line_idx[key_offsets[:-1]], minlength=len(lines))
    top_word_counts = np.maximum.reduceat(
        np.diff(key_offsets), lengths_to_offsets(distinct_counts)[:-1]
    )
    return [
        2 * count / (lengths + 3)
        for count in (
            consecutive_repeats,
            lengths - distinct_counts,
            top_word_counts - 1,
        )
    ]
