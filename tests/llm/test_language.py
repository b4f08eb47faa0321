import zlib

import numpy as np
import pyarrow as pa
import pytest

from pulsemill.llm import queries
from pulsemill.llm.gru import PAD, Network
from pulsemill.llm.language import (
    LanguageModel,
    split_byte_windows,
    fit_language_model,
    identify_language,
)
from pulsemill.llm.training import SampleConfig
from tests.llm.corpora import (
    documents,
    preserves_conflicting_columns,
    labels,
    text,
    with_conflicting_columns,
)

TO_GREEK = str.maketrans("wabcdefghij", "ωαβγδεφηθικ")


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = Network(
        *(3 * weight.astype(float) for weight in Network.untrained(3, 2, rng))
    )
    windows = np.array([[1, 2], [2, 2], [3, PAD], [1, PAD]], np.uint8)
    targets = np.array([0, 1])

    def compute_loss() -> float:
        return -np.log(
            network.probabilities(windows)[:, targets, [0, 1]][windows != PAD]
        ).mean()

    for weight, gradient in zip(network, network.gradients(windows, targets)):
        delta = 1e-6 * rng.normal(size=weight.shape)
        weight += delta
        loss_plus = compute_loss()
        weight -= 2 * delta
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )
        weight += delta


def reference_states(
    network: Network, direction: int, symbols: bytes
) -> list[np.ndarray]:
    states = [np.zeros(network.recurrent.shape[-1])]
    for symbol in symbols:
        input_proj = network.inputs[direction, :, symbol]
        hidden_proj = states[-1] @ network.recurrent[direction]
        reset, update = 1 / (1 + np.exp(-2 * (input_proj[:2] + hidden_proj[:2])))
        candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
        states.append((1 - update) * states[-1] + update * candidate)
    return states[1:]


def reference_probabilities(network: Network, data: bytes) -> np.ndarray:
    """Return the mean of the per-byte class probabilities."""
    byte_probs = []
    for window in (data[start : start + 64] for start in range(0, len(data), 64)):
        padded = window.ljust(64, bytes([PAD]))
        states = (
            reference_states(network, 0, window),
            reference_states(network, 1, padded[::-1])[::-1],
        )
        for state_pair in zip(*states):
            exp_logits = np.exp(
                np.einsum("slu,su->l", network.outputs, state_pair)
                + network.bias.ravel()
            )
            byte_probs.append(exp_logits / exp_logits.sum())
    return np.mean(byte_probs, axis=0)


def test_scores_match_byte_by_byte_reference(spark):
    network = Network(
        *(4 * weight for weight in Network.untrained(5, 3, np.random.default_rng(2)))
    )
    texts = ["x", "é" * 32, text(1, 40), text(2, 9).translate(TO_GREEK)]
    model = LanguageModel(("a", "b", "c"), network)
    for row in identify_language(documents(spark, enumerate(texts)), model).collect():
        expected = dict(zip("abc", reference_probabilities(network, row.text.encode())))
        assert row.lang_probabilities == pytest.approx(expected, abs=1e-5)
        assert row.lang_pred == max(expected, key=expected.get)


def test_tie_resolves_to_first_language(spark):
    zero_network = Network(
        *(0 * weight for weight in Network.untrained(2, 2, np.random.default_rng(0)))
    )
    model = LanguageModel(("de", "en"), zero_network)
    row = identify_language(documents(spark, [(1, "word")]), model).first()
    assert (row.lang_pred, row.lang_score) == ("de", 0.5)


def test_byte_windows_round_trip():
    texts = ["", "é" * 100, "x", "y" * 64]
    windows, text_indices = split_byte_windows(pa.array(["cut off", *texts])[1:])
    reconstructed = [
        windows[text_indices == row].tobytes().rstrip(bytes([PAD])).decode()
        for row in range(4)
    ]
    assert reconstructed == texts


def test_sample_respects_limits_and_keeps_rare_labels(spark):
    docs = documents(spark, [(n, text(n, 30)) for n in range(300)])
    labels_df = labels(
        spark, [(n, int(n < 5)) for n in range(300)] + [(None, 1), (7, None)]
    )
    texts, sampled_labels = SampleConfig(rows=20, chars=50).draw(docs, labels_df)
    assert (len(texts), sampled_labels.sum(), set(map(len, texts.to_pylist()))) == (
        20,
        5,
        {50},
    )


def test_handles_edge_case_rows_and_scores_full_text(spark):
    latin = [text(n, 40) for n in range(10)]
    greek = [content.translate(TO_GREEK) for content in latin]
    labels_df = labels(
        spark, enumerate(["la"] * 10 + ["el"] * 10 + ["xx", None]), "STRING"
    )
    model = fit_language_model(
        documents(spark, enumerate([*latin, *greek, None, "z"])), labels_df, steps=40
    )
    cases = {
        None: "und",
        "": "und",
        "12 + 3": "und",
        "δε": "el",
        latin[0] + greek[0] * 2_000: "el",
    }
    rows = [*enumerate(cases), (None, latin[0]), (1, latin[0]), (1, latin[0])]
    actual = identify_language(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    assert len(actual) == len(rows) and preserves_conflicting_columns(actual)
    for row in actual:
        assert row.lang_pred == cases.get(row.text, "la")
        assert (
            row.lang_score == (row.lang_probabilities or {"und": 0})[row.lang_pred] <= 1
        )


def test_empty_input(spark):
    model = fit_language_model(documents(spark, []), labels(spark, [], "STRING"))
    assert identify_language(documents(spark, []), model).collect() == []
    assert (
        identify_language(documents(spark, [(1, "word")]), model).first().lang_pred
        == "und"
    )


def test_held_out_accuracy(spark, samples):
    warehouse_dir = str(samples / "sf0.01")
    true_langs = dict(
        queries.read_table(spark, warehouse_dir, "documents")
        .select("doc_id", "lang")
        .collect()
    )
    rows = queries.language_id(spark, warehouse_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in true_langs
    }
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
