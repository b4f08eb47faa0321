"""Toxicity classification by compression distance.

Toxic text compresses better with a dictionary trained on toxic examples.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, count_if, tanh

from pulsemill.llm.dictionaries import CompressionDictionaries
from pulsemill.llm.documents import key_columns, unique_column_name
from pulsemill.llm.ragged import lengths_to_offsets
from pulsemill.llm.texts import map_texts, limit_arrow_batch_size
from pulsemill.llm.training import SampleConfig
from pulsemill.scratch import checkpoint_to_parquet

# Bin width of the evidence histogram. Evidence stays below 700, which bounds the number of bins.
_EVIDENCE_STEP = 1 / 64
_CANDIDATE_SLOPES = 2.0 ** np.arange(-3, 3.25, 0.25)


@dataclass(frozen=True)
class Calibration:
    """A logistic mapping from evidence to probability, equal to 0.5 at ``threshold``."""

    threshold: float
    slope: float

    def probability(self, evidence: Column) -> Column:
        return 0.5 + 0.5 * tanh(0.5 * self.slope * (evidence - self.threshold))


def fit_dictionaries(
    docs: DataFrame,
    labels: DataFrame,
    sample: SampleConfig = SampleConfig(rows=4_000, chars=8_000),
    dictionary_bytes: int = 16 << 10,
) -> CompressionDictionaries:
    """Train on a bounded ``sample`` of the documents whose ``label`` is 1 (toxic) or 0."""
    texts, sample_labels = sample.draw(docs, labels)
    dictionaries = CompressionDictionaries.train(
        texts, sample_labels == 1, dictionary_bytes
    )
    # Arrow would otherwise retain the memory used for training for the rest of the session.
    pa.default_memory_pool().release_unused()
    return dictionaries


def calibrate(evidence_df: DataFrame, labels: DataFrame) -> Calibration:
    """Fit a calibration to the ``evidence`` of all labelled documents.

    The threshold minimizes classification errors. Ties resolve to the median candidate, or the
    higher of the middle two. The slope maximizes the likelihood of the labels. Zero evidence is
    never classified as toxic.
    """
    is_toxic = col("label") == 1
    histogram = (
        evidence_df.select("doc_id", "evidence")
        .join(labels.select("doc_id", "label").dropna(), "doc_id")
        .groupBy(
            (ceil(col("evidence") / _EVIDENCE_STEP) * _EVIDENCE_STEP).alias("level")
        )
        .agg(count_if(is_toxic), count_if(~is_toxic))
        .toArrow()
        .sort_by("level")
    )
    levels, toxic_counts, non_toxic_counts = (
        column.to_numpy() for column in histogram.columns
    )
    edges = np.union1d(levels, [0, levels.max(initial=0) + 2])
    candidates = (edges[:-1] + edges[1:]) / 2
    errors = lengths_to_offsets(toxic_counts - non_toxic_counts)[
        levels.searchsorted(candidates)
    ]
    best_thresholds = candidates[errors == errors.min()]
    threshold = best_thresholds[len(best_thresholds) // 2]
    log_odds = np.outer(_CANDIDATE_SLOPES, levels - threshold)
    losses = (
        np.logaddexp(0, -log_odds) @ toxic_counts
        + np.logaddexp(0, log_odds) @ non_toxic_counts
    )
    return Calibration(float(threshold), float(_CANDIDATE_SLOPES[losses.argmin()]))


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, dictionaries: CompressionDictionaries
) -> DataFrame:
    """Return ``doc_id``, the document key, ``evidence``, ``score`` and a ``toxic`` flag per row.

    Evidence is computed once per text, without truncation, and the labelled rows then calibrate the
    threshold. Null and empty texts have zero evidence and are never toxic. A score depends only on
    the text, so ids may be null or duplicated. Null labels are ignored and duplicate labels each
    count. Dictionaries fitted without toxic examples flag nothing. Empty input produces empty
    output, and other columns are ignored.
    """
    evidence = map_texts(dictionaries.evidence, "double").alias("evidence")
    with limit_arrow_batch_size(docs.sparkSession):
        evidence_df = checkpoint_to_parquet(
            docs.select("doc_id", *key_columns(), evidence)
        )
    score = calibrate(evidence_df, labels).probability(col("evidence"))
    return evidence_df.withColumns({"score": score, "toxic": score >= 0.5})


def drop_toxic(
    docs: DataFrame, labels: DataFrame, dictionaries: CompressionDictionaries
) -> DataFrame:
    """Return the rows that ``toxicity_scores`` does not flag as toxic, unchanged.

    Rows are checkpointed with their evidence until the threshold is known, so no text is shuffled.
    """
    evidence_col = unique_column_name(docs)
    with limit_arrow_batch_size(docs.sparkSession):
        evidence_df = checkpoint_to_parquet(
            docs.withColumn(evidence_col, map_texts(dictionaries.evidence, "double"))
        )
    calibration = calibrate(
        evidence_df.select("doc_id", col(evidence_col).alias("evidence")), labels
    )
    return evidence_df.filter(calibration.probability(col(evidence_col)) < 0.5).drop(
        evidence_col
    )
