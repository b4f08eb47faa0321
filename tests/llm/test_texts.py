import pyarrow as pa
import pytest

from pulsemill.llm import packing, queries, texts
from tests.llm.corpora import documents


def test_packing_receives_long_texts_in_size_bounded_batches(spark, monkeypatch):
    original_text_chunks = texts.text_chunks
    max_batch_bytes = 2 * texts.CHUNK_BYTES

    def reject_oversized_batches(batches):
        for batch in batches:
            if batch.nbytes > max_batch_bytes:
                raise MemoryError(f"A batch has {batch.nbytes} bytes")
            yield from original_text_chunks([batch])

    monkeypatch.setattr(packing, "text_chunks", reject_oversized_batches)
    docs = documents(spark, [(n, "the " * 25_000) for n in range(100)], partitions=1)
    pieces = packing.pack_documents(docs, queries.load_word_vocabulary())
    assert pieces.groupBy().sum("length").first()[0] == 100 * 25_001


@pytest.mark.parametrize("batches", [[], [pa.record_batch({"text": ["a", "b"]})]])
def test_memory_is_released_before_and_after_task(monkeypatch, batches):
    events = []
    monkeypatch.setattr(texts, "_release_memory", lambda: events.append("released"))
    for chunk in texts.text_chunks(batches):
        events.append(chunk.num_rows)
    assert events == ["released", *(batch.num_rows for batch in batches), "released"]
