"""Language identification by mean-pooling the per-byte predictions of a recurrent network."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    element_at,
    lit,
    map_from_arrays,
    when,
)

from pulsemill.llm.gru import PAD, Network
from pulsemill.llm.ragged import lengths_to_offsets, parent_indices, positions_in_list
from pulsemill.llm.texts import byte_view, list_array, map_texts
from pulsemill.llm.training import SampleConfig, optimize_adam

UNDETERMINED = "und"
# Texts of any length are split into consecutive windows of this size and processed in batches.
WINDOW_BYTES = 64
_TRAINING_BATCH_SIZE = 64
_INFERENCE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: Network

    def pooled_probabilities(self, texts: pa.Array) -> pa.Array:
        """Return each text's language probabilities averaged over its bytes, or zeros if empty."""
        windows, text_indices = split_byte_windows(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            batch = slice(start, start + _INFERENCE_BATCH_SIZE)
            window_sums = self.network.probabilities(windows[batch].T).sum(axis=0)
            np.add.at(totals, text_indices[batch], window_sums.T.astype(float))
        totals /= np.maximum(totals.sum(axis=1, keepdims=True), np.finfo(float).tiny)
        return list_array(
            np.arange(len(texts) + 1) * len(self.languages), totals.ravel()
        )


def split_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as padded byte windows, one per row, and each row's source text index."""
    data, offsets = byte_view(texts)
    lengths = np.diff(offsets)
    window_offsets = lengths_to_offsets(-(-lengths // WINDOW_BYTES))
    text_indices = parent_indices(window_offsets)
    remaining = lengths[text_indices] - positions_in_list(window_offsets) * WINDOW_BYTES
    windows = np.full((window_offsets[-1], WINDOW_BYTES), PAD, np.uint8)
    windows[np.arange(WINDOW_BYTES) < remaining[:, None]] = data
    return windows, text_indices


def fit_language_model(
    docs: DataFrame,
    labels: DataFrame,
    sample: SampleConfig = SampleConfig(rows=8_000, chars=512),
    units: int | None = None,
    steps: int | None = None,
    seed: int = 0,
) -> LanguageModel:
    """Train on a bounded ``sample`` of the documents that have a language ``label`` in ``labels``.

    The network has ``units`` hidden units per direction and trains for ``steps`` mini-batches; both
    defaults scale with the number of languages. With no examples, the model only predicts ``und``.
    """
    texts, text_labels = sample.draw(docs, labels)
    rng = np.random.default_rng(seed)
    if not len(texts):
        return LanguageModel((UNDETERMINED,), Network.untrained(1, 1, rng))
    languages, label_ids = np.unique(text_labels, return_inverse=True)
    windows, text_indices = split_byte_windows(texts)
    scale = max(len(languages), 4)
    network = Network.untrained(units or 4 * math.isqrt(scale), len(languages), rng)

    def compute_batch_gradients() -> Network:
        batch = rng.integers(len(windows), size=_TRAINING_BATCH_SIZE)
        return network.gradients(windows[batch].T, label_ids[text_indices[batch]])

    optimize_adam(network, compute_batch_gradients, steps or 60 * scale, rate=0.04)
    return LanguageModel(tuple(languages), network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``lang_score``, and the map ``lang_probabilities``.

    Each row is classified independently from its full text, without a shuffle, so ids may be null
    or duplicated. A text that is null, empty or has no letters gets ``und``, 0 and a null map. Ties
    are broken alphabetically. Empty input gives empty output, and other columns are preserved
    unless they share a name with an output column.
    """
    probabilities = map_texts(model.pooled_probabilities, "array<double>")
    languages = lit(list(model.languages))
    max_probability = array_max(probabilities)
    prediction = element_at(
        languages, array_position(probabilities, max_probability).cast("int")
    )
    has_letter = col("text").rlike(r"\p{L}")
    return docs.withColumns(
        {
            "lang_pred": when(has_letter, prediction).otherwise(UNDETERMINED),
            "lang_score": when(has_letter, max_probability).otherwise(0.0),
            "lang_probabilities": when(
                has_letter, map_from_arrays(languages, probabilities)
            ),
        }
    )
