"""Score toxicity by comparing compression with Zstandard dictionaries of toxic and ordinary text.

Every window of a text is compressed with each dictionary. An insult saves only a few bytes, so
windows stay below 64 bytes, the size at which zstandard adds a 20-byte Huffman table.
"""

import string
from dataclasses import dataclass
from itertools import compress
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard

from pulsemill.llm.ragged import lengths_to_offsets, mix_bits, window_hashes
from pulsemill.llm.segments import MIN_MATCH_BYTES, build_dictionary_contents
from pulsemill.llm.texts import word_hashes

WINDOW_BYTES, STRIDE = 60, 52
# Segment length in windows (about 800 words). A text is scored by its highest-scoring segment.
SEGMENT_BYTES = 96
# Makes every window compressible, so that zstandard never falls back to storing it uncompressed.
PADDING = b"\x03" * 24
_NORMALIZATION_TABLE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
).lower()
_SKETCH_SHINGLES = 8


@dataclass(frozen=True)
class CompressionDictionaries:
    toxic: bytes
    ordinary: bytes

    @classmethod
    def train(cls, texts: pa.Array, is_toxic: np.ndarray, size: int) -> Self:
        keep_mask = _deduplicate_similar_texts(texts)
        normalized = _normalize_texts(texts)
        texts_by_class = (
            list(compress(normalized, keep_mask & mask))
            for mask in (is_toxic, ~is_toxic)
        )
        return cls(*build_dictionary_contents(*texts_by_class, size))

    def evidence(self, texts: pa.Array) -> pa.Array:
        """Score each text as the bytes saved in its best segment, divided by sqrt(windows + 4)."""
        compress_toxic, compress_ordinary = (
            build_compressor(content).compress
            for content in (self.toxic, self.ordinary)
        )
        scores = []
        for text in _normalize_texts(texts):
            starts = range(0, max(len(text) - WINDOW_BYTES + STRIDE, 1), STRIDE)
            windows = (text[start : start + WINDOW_BYTES] + PADDING for start in starts)
            bytes_saved = [
                len(compress_ordinary(window)) - len(compress_toxic(window))
                for window in windows
            ]
            prefix_sums = lengths_to_offsets(np.maximum(bytes_saved, 0))
            num_windows = min(len(bytes_saved), SEGMENT_BYTES)
            scores.append(
                (prefix_sums[num_windows:] - prefix_sums[:-num_windows]).max()
                / (num_windows + 4) ** 0.5
            )
        return pa.array(scores, pa.float64())


def build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor tuned for windows, with ``content`` as its dictionary."""
    params = zstandard.ZstdCompressionParameters.from_level(
        5,
        source_size=WINDOW_BYTES + len(PADDING),
        dict_size=len(content),
        min_match=MIN_MATCH_BYTES,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase the texts, replace ASCII punctuation with spaces, and put one space around each word."""
    word_lists = (
        text.translate(_NORMALIZATION_TABLE).split()
        for text in texts.cast(pa.binary()).to_pylist()
    )
    return [b" %b " % b" ".join(words) for words in word_lists]


def _deduplicate_similar_texts(texts: pa.Array) -> np.ndarray:
    """Return a mask that drops near-duplicates, which would make all of a repeated toxic text look predictive."""
    hashes, offsets = word_hashes(texts)
    seen, keep_mask = set(), np.ones(len(texts), bool)
    for row, (start, stop) in enumerate(zip(offsets, offsets[1:])):
        shingles = mix_bits(window_hashes(hashes[start:stop], min(5, stop - start)))
        sketch = set(np.sort(shingles)[:_SKETCH_SHINGLES].tolist())
        keep_mask[row] = 2 * len(sketch & seen) <= len(sketch)
        seen |= sketch
    return keep_mask
