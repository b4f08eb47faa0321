"""Executor-side text helpers for chunking Arrow batches and splitting texts into bytes or words."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from pulsemill.llm.documents import text_or_empty
from pulsemill.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    chunk_slices,
    positions_in_list,
    mix_bits,
)
from pulsemill.session import using_settings

# Intermediate arrays are several times larger than the text, so tasks process it in chunks.
CHUNK_BYTES = 2 << 20
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets of a string or binary array without nulls."""
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer,
        np.int64 if is_large else np.int32,
        texts.offset + len(texts) + 1,
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches sent to Python to about ``CHUNK_BYTES``. No text is split.

    Otherwise Spark sends 10,000 rows per batch and buffers several copies of them off-heap.
    """
    return using_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES)}
    )


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the same rows in batches with a bounded amount of ``text``. No text is split."""
    _release_memory()
    for batch in batches:
        yield from (batch[row_slice] for row_slice in _chunk_rows(batch["text"]))
    _release_memory()


def batch_by_size(
    items: Iterable, limit: int, size: Callable[..., int] = len
) -> Iterator[list]:
    """Group consecutive items into non-empty lists, ending each once its size reaches ``limit``."""
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        total_size += size(item)
        if total_size >= limit:
            yield batch
            batch, total_size = [], 0
    if total_size:
        yield batch


def map_texts(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply ``func`` to chunks of ``text`` in an Arrow UDF, treating nulls as empty strings."""

    @arrow_udf(result_type)
    def from_text(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in _chunk_rows(texts)]
        )

    return from_text(text_or_empty())


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on line feeds and return all lines, including blank ones, with per-text offsets."""
    lines = pc.split_pattern(texts, "\n")
    return lines.flatten(), lengths_to_offsets(lines.value_lengths().to_numpy())


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return all words with per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    is_empty = pc.binary_length(words).to_numpy() == 0
    return words.filter(~is_empty), offsets - np.searchsorted(
        np.flatnonzero(is_empty), offsets
    )


def hash_strings(strings: pa.Array, seed: int) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string's UTF-8 bytes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(seed)), np.uint64, len(encoded)
    )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per ASCII-lowercased word of ``split_words``, with per-text offsets."""
    data, offsets = byte_view(pc.ascii_lower(texts))
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    lengths = np.flatnonzero(in_word > continues_word[1:]) + 1 - starts
    blocks = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    hashes = mix_bits(blocks[starts] & _LOW_BYTES.take(lengths, mode="clip"))
    hashes += lengths.view(np.uint64)
    # Hash the rest of longer words in 8-byte blocks. The last block may overlap the previous one.
    long_words = np.flatnonzero(lengths > 8)
    block_offsets = lengths_to_offsets((lengths[long_words] - 1) >> 3)
    word_idx = long_words[parent_indices(block_offsets)]
    block_starts = np.minimum(
        8 * positions_in_list(block_offsets) + 8, lengths[word_idx] - 8
    )
    block_hashes = mix_bits(
        mix_bits(blocks[starts[word_idx] + block_starts]) + block_starts.view(np.uint64)
    )
    hashes[long_words] += np.add.reduceat(block_hashes, block_offsets[:-1])
    return mix_bits(mix_bits(hashes)), starts.searchsorted(offsets)


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _release_memory() -> None:
    """Release memory freed by Arrow and NumPy, which a reused Python worker would retain."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _chunk_rows(texts: pa.Array) -> Iterator[slice]:
    return chunk_slices(byte_view(texts)[1], CHUNK_BYTES)
