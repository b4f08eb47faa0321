import random
import re

import numpy as np
import pyarrow as pa
import pytest

from pulsemill.llm import queries
from pulsemill.llm.dictionaries import (
    PADDING,
    SEGMENT_BYTES,
    CompressionDictionaries,
    build_compressor,
)
from pulsemill.llm.toxicity import (
    calibrate,
    drop_toxic,
    fit_dictionaries,
    toxicity_scores,
)
from tests.llm.corpora import (
    documents,
    insulting,
    preserves_conflicting_columns,
    labels,
    text,
    with_conflicting_columns,
)
from tests.support import frame


def test_edge_case_rows_and_toxic_passage_at_end_of_long_text(spark):
    near_duplicates = [f"{insulting(0)} {n}" for n in range(30)]
    train_texts = [
        *map(insulting, range(30)),
        *near_duplicates,
        *(text(n, 64) for n in range(100, 160)),
    ]
    labels_df = labels(
        spark, [(n, int(n < 60)) for n in range(120)] + [(0, 1), (None, 1), (1, None)]
    )
    clean = [
        (200, None),
        (201, ""),
        (202, text(0, 60)),
        (203, text(1, 40_000)),
        (None, "?!"),
    ]
    clean += [(204, "twice"), (204, "twice")]
    toxic = [
        (204, insulting(50)),
        (None, insulting(51)),
        (205, f"{text(2, 40_000)} {insulting(52) * 3}"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(train_texts), *clean, *toxic])
    )
    result = drop_toxic(docs, labels_df, fit_dictionaries(docs, labels_df)).collect()
    assert preserves_conflicting_columns(result)
    expected = [*enumerate(train_texts[60:], 60), *clean]
    assert sorted((row[:2] for row in result), key=str) == sorted(expected, key=str)


def test_threshold_minimizes_classification_errors(spark):
    evidence = [0, 0, 1, 1, 2, 4, 4, 5, 9]
    evidence_df = frame(spark, enumerate(evidence), "doc_id BIGINT, evidence DOUBLE")
    assert (
        calibrate(
            evidence_df, labels(spark, enumerate([0, 1, 0, 0, 0, 1, 1, 0, 1]))
        ).threshold
        == 3
    )


def test_tied_thresholds_resolve_to_median(spark):
    evidence_df = frame(
        spark, enumerate([0, 2, 4, 6, 8, 10]), "doc_id BIGINT, evidence DOUBLE"
    )
    assert (
        calibrate(evidence_df, labels(spark, enumerate([0, 1, 0, 1, 0, 1]))).threshold
        == 5
    )


def test_learns_toxic_phrase_made_of_common_words():
    # The phrase is synthetic test data. Its words are equally frequent in non-toxic texts, so a
    # unigram model would reach only 50% accuracy. Most texts contain parts of it by chance.
    phrase = "go back where you came from"
    common_words = (
        f"{phrase} we they went home after the long day and had some tea".split()
    )

    def generate_text(seed: int, is_toxic: bool) -> str:
        rng = random.Random(seed)
        parts = rng.choices(common_words, k=120) + (
            [phrase] if is_toxic else phrase.split()
        )
        return " ".join(rng.sample(parts, len(parts)))

    toxic_labels = np.arange(600) % 2 == 1
    texts = pa.array(
        [generate_text(n, is_toxic) for n, is_toxic in enumerate(toxic_labels)]
    )
    evidence = (
        CompressionDictionaries.train(texts[:400], toxic_labels[:400], 1 << 14)
        .evidence(texts)
        .to_numpy()
    )
    assert (
        np.mean((evidence > np.median(evidence[:400]))[400:] == toxic_labels[400:])
        > 0.7
    )


def test_evidence_matches_per_window_compression_reference(spark):
    train_texts = [*map(insulting, range(30)), *(text(n, 64) for n in range(100, 130))]
    texts = [
        *train_texts,
        "",
        f"{text(1, 2_000)} {insulting(70)}, {text(2, 2_000)} {insulting(71) * 2}",
    ]
    docs = documents(spark, enumerate(texts))
    labels_df = labels(spark, enumerate([1] * 30 + [0] * 30))
    dictionaries = fit_dictionaries(docs, labels_df)

    def reference_evidence(content: str) -> float:
        data = f" {' '.join(re.findall('[a-z]+', content.lower()))} ".encode()
        windows = [data[i : i + 60] for i in range(0, max(len(data) - 8, 1), 52)]
        sizes = [
            [
                len(build_compressor(dictionary).compress(window + PADDING))
                for window in windows
            ]
            for dictionary in (dictionaries.ordinary, dictionaries.toxic)
        ]
        savings = [max(ordinary - toxic, 0) for ordinary, toxic in zip(*sizes)]
        max_savings = max(
            sum(savings[i : i + SEGMENT_BYTES]) for i in range(len(savings))
        )
        return max_savings / (min(len(savings), SEGMENT_BYTES) + 4) ** 0.5

    result = toxicity_scores(docs, labels_df, dictionaries).orderBy("doc_id").collect()
    assert [row.evidence for row in result] == pytest.approx(
        list(map(reference_evidence, texts))
    )


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, insulting(1))])
    dictionaries = fit_dictionaries(empty_df, labels(spark, []))
    assert toxicity_scores(empty_df, labels(spark, []), dictionaries).collect() == []
    assert (
        not toxicity_scores(single_doc_df, labels(spark, []), dictionaries)
        .first()
        .toxic
    )


def test_held_out_accuracy(spark, samples):
    folder = str(samples / "sf0.1")
    scored = queries.toxicity_classifier(spark, folder).filter("held_out")
    rows = scored.join(queries.read_labels(spark, folder, "toxic"), "doc_id").collect()
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    assert np.mean([row.predicted for row in rows if row.label]) > 0.85
    assert np.mean([row.predicted for row in rows if not row.label]) < 0.02
