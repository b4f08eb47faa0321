from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql.functions import length

import corpus_pipeline
from pulsemill.llm.queries import load_word_vocabulary
from pulsemill.scratch import checkpoint_to_parquet
from tests.llm.corpora import (
    documents,
    insulting,
    preserves_conflicting_columns,
    random_words,
    text,
    with_conflicting_columns,
)
from tests.support import frame


def write_tables(spark, folder, docs, labels, benchmark_items):
    docs = documents(spark, docs).withColumn("n_chars", length("text").cast("long"))
    with_conflicting_columns(docs).write.parquet(f"{folder}/documents.parquet")
    frame(spark, labels, "doc_id BIGINT, toxic INT").write.parquet(
        f"{folder}/labels.parquet"
    )
    frame(spark, benchmark_items, "item_id BIGINT, text STRING").write.parquet(
        f"{folder}/benchmark.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, out):
    words = random_words(50, 20_000)
    benchmark_text = text(51, 20)
    rewrapped = "\n".join(
        " ".join(words[i : i + 100]) for i in range(0, len(words), 100)
    )
    rows = [(n, insulting(n) if n < 20 else text(n, 64)) for n in range(40)]
    rows += [
        (40, f"{text(39, 64)}\nIts own line"),
        (41, " ".join(words)),
        (42, rewrapped),
    ]
    rows += [
        (43, f"{text(52, 30)} {benchmark_text}"),
        (44, None),
        (45, ""),
        (None, "No id"),
        rows[30],
    ]
    write_tables(
        spark, out, rows, [(n, int(n < 20)) for n in range(40)], [(1, benchmark_text)]
    )

    docs = input_df = spark.read.parquet(f"{out}/documents.parquet")
    expected_ids = sorted((doc_id for doc_id, _ in rows), key=str)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(20), [], [30, 42, 45], [43]]
    ):
        docs = checkpoint_to_parquet(stage(spark, docs, out))
        output_rows = docs.collect()
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert sorted((row.doc_id for row in output_rows), key=str) == expected_ids
        assert docs.dtypes == input_df.dtypes and preserves_conflicting_columns(
            output_rows
        )
    assert [row[1:3] for row in output_rows if row.doc_id == 40] == [
        ("Its own line", 12)
    ]

    packed = defaultdict(bytes)
    sequence_lengths = Counter()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, out).collect()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        packed[piece.doc_id] += piece.ids
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == sequence_lengths[piece.sequence_id] <= 2048 - piece.length
        )
        sequence_lengths[piece.sequence_id] += piece.length
    encoded = load_word_vocabulary().encoder()(
        pa.array([row.text or "" for row in output_rows])
    )
    assert packed == {
        row.doc_id: token_ids for row, token_ids in zip(output_rows, encoded)
    }


def test_line_dedup_adds_no_columns(spark, out):
    docs = documents(spark, [(1, "a line\na line")])
    assert corpus_pipeline.line_dedup(spark, docs, out).collect() == [(1, "a line")]


def test_empty_tables_pass_through_every_stage(spark, out):
    write_tables(spark, out, [], [], [])
    assert corpus_pipeline.run(spark, out).collect() == []
