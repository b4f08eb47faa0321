"""Shared classifier training utilities: bounded sampling of labelled texts and an optimizer."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from pulsemill.scratch import broadcast_if_small


@dataclass(frozen=True)
class SampleConfig:
    """Training sample limits: at most ``rows`` texts of at most ``chars`` characters each."""

    rows: int
    chars: int

    def draw(self, docs: DataFrame, labels: DataFrame) -> tuple[pa.Array, np.ndarray]:
        """Return a roughly class-balanced sample of texts and labels, deterministically shuffled.

        ``labels`` has ``doc_id`` and ``label``. Rows with a null in either are excluded, as are
        null and empty texts. Longer texts are cropped to ``chars`` at a pseudorandom offset.
        """
        max_offset = greatest(length("text") - self.chars, lit(0))
        start = pmod(F.hash("text"), max_offset + 1) + 1
        sample = (
            docs.select("doc_id", "text")
            .join(broadcast(self._choose(labels)), "doc_id")
            .filter(col("text") != "")
            .select(
                "doc_id", "label", substring("text", start, self.chars).alias("text")
            )
            .orderBy(F.hash("doc_id"), "label", "text")
            .limit(self.rows)
            .toArrow()
        )
        return sample["text"].combine_chunks(), sample["label"].to_numpy()

    def _choose(self, labels: DataFrame) -> DataFrame:
        """Select at most ``rows`` label rows, downsampling each class to about an equal share."""
        valid_df = labels.select("doc_id", "label").dropna()
        label_counts_df = broadcast_if_small(valid_df.groupBy("label").count())
        bucket = pmod(xxhash64("doc_id"), col("count"))
        sampled_df = valid_df.join(label_counts_df, "label").filter(bucket < self.rows)
        return (
            sampled_df.orderBy(bucket, "doc_id", "label")
            .limit(self.rows)
            .select("doc_id", "label")
        )


def optimize_adam(
    weights: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Train ``weights`` in place with Adam (Kingma and Ba, 2015), decaying ``rate`` toward zero."""
    first_moments = [np.zeros_like(weight) for weight in weights]
    second_moments = [np.zeros_like(weight) for weight in weights]
    for step in range(1, steps + 1):
        learning_rate = rate * min(1.0, 2 * (steps - step + 1) / steps)
        step_size = learning_rate * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for weight, gradient, m, v in zip(
            weights, gradient_fn(), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
