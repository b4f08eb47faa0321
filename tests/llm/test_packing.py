import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pulsemill.llm import queries
from pulsemill.llm.packing import (
    Packer,
    Piece,
    assemble_sequences,
    merge_windows,
    pack_documents,
)
from pulsemill.llm.tokens import Vocabulary
from tests.llm.corpora import documents, text, with_conflicting_columns

TEXT_FRAGMENTS = [
    *"aÉßÿ×İΣ1'., \n\x0b\x1c\x85\xa0̸́<",
    "'s",
    "the",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_word_vocabulary()


@pytest.fixture(scope="module")
def by_word(vocabulary):
    return vocabulary.encoder()


@pytest.fixture(scope="module")
def whole(vocabulary):
    encode = Tokenizer.from_str(vocabulary.definition).encode
    return lambda content: np.array(
        [*encode(content or "", add_special_tokens=False).ids, 1], "<u4"
    )


def make_piece(doc_id: int, length: int) -> Piece:
    return Piece(doc_id, 0, length, memoryview(bytes(4 * length)))


def get_window_contents(windows) -> list[list[tuple]]:
    return [
        [(piece.doc_id, piece.length) for piece in window.pieces] for window in windows
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
@example([" ".join(f"a{chr(code)}b" for code in range(0x250))])
def test_per_word_encoding_matches_full_text_encoding(by_word, whole, texts):
    assert by_word(pa.array(texts)) == [whole(content).tobytes() for content in texts]


def test_other_tokenizers_encode_full_text():
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    (encoded,) = Vocabulary.from_file(path, end_id=50256).encoder()(
        pa.array(["Two  Words\n"])
    )
    assert (
        Tokenizer.from_file(str(path)).decode(np.frombuffer(encoded, "<u4"))
        == "Two  Words\n"
    )


def test_packer_uses_best_fit_and_evicts_fullest_window_when_none_fits():
    packer = Packer(capacity=10, limit=2, max_padding=1)
    closed = [
        get_window_contents(packer.place(make_piece(n, size)))
        for n, size in enumerate([6, 7, 2, 5, 6])
    ]
    assert closed == [[], [], [], [[(1, 7), (2, 2)]], [[(0, 6), (4, 4)]]]
    assert get_window_contents(packer.windows) == [[(3, 5), (4, 2)]]


def test_open_windows_are_bounded_and_merge_leaves_at_most_one_underfilled():
    rng, packer, closed = random.Random(0), Packer(100, 5, 2), []
    lengths = [rng.choice([51, rng.randrange(1, 350)]) for _ in range(500)]
    for doc_id, length in enumerate(lengths):
        closed += packer.place(make_piece(doc_id, length))
        assert len(packer.windows) <= 5
    closed += merge_windows(packer.windows, 100, 2)
    assert sum(window.room > 2 for window in closed) <= 1
    assert sum(100 - window.room for window in closed) == sum(lengths)


def test_edge_case_rows_round_trip_exactly(spark, vocabulary, whole):
    rows = [
        (1, None),
        (2, ""),
        (None, "No id."),
        (3, "Twice"),
        (3, "Twice"),
        (4, text(4, 30_000)),
    ]
    rows += [(n, text(n, n)) for n in range(5, 60)]
    docs = with_conflicting_columns(documents(spark, rows)).repartition(3)
    pieces = pack_documents(docs, vocabulary, capacity=128, open_windows=4)
    sequences = {row.sequence_id: row for row in assemble_sequences(pieces).collect()}
    rebuilt = defaultdict(bytes)
    expected = defaultdict(bytes)
    for row in pieces.orderBy("start").collect():
        assert row.offset in sequences[row.sequence_id].offsets
        rebuilt[row.doc_id] += sequences[row.sequence_id].ids[4 * row.offset :][
            : 4 * row.length
        ]
    for doc_id, content in rows:
        expected[doc_id] += whole(content).tobytes()
    assert rebuilt == expected
    sizes = sorted(len(row.ids) // 4 for row in sequences.values())
    assert 120 <= sizes[1] <= sizes[-1] <= 128
    assert 4 * sum(sizes) == sum(map(len, expected.values()))


def test_empty_input(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary).collect() == []


def test_query_packs_every_token_exactly_once(spark, samples, whole):
    folder = str(samples / "sf0.001")
    docs = queries.read_table(spark, folder, "documents").collect()
    token_ids = {doc.doc_id: whole(doc.text) for doc in docs}
    pieces = queries.sequence_packing(spark, folder).collect()
    sequence_lengths = defaultdict(int)
    positions = []
    for row in sorted(pieces, key=lambda row: row.offset):
        assert (row.offset, row.doc_tokens) == (
            sequence_lengths[row.sequence_id],
            len(token_ids[row.doc_id]),
        )
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.doc_id][row.start : row.start + row.length]
        )
        sequence_lengths[row.sequence_id] += row.length
        positions += [(row.doc_id, row.start + i) for i in range(row.length)]
    assert sorted(positions) == [
        (doc_id, i)
        for doc_id in sorted(token_ids)
        for i in range(len(token_ids[doc_id]))
    ]
    assert max(sequence_lengths.values()) <= 2048 and len(
        positions
    ) > 0.98 * 2048 * len(sequence_lengths)
