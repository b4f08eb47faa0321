"""Prefix index of lines by their rarest words, built and filtered as packed arrays within tasks.

Each line produces about ten entries, and nearly all of them match nothing. Entries are therefore
shuffled in binary blocks, and only the few remaining candidates are materialized as rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from pulsemill.llm import relays
from pulsemill.llm.documents import DOC_KEY, DOC_KEY_SCHEMA
from pulsemill.llm.ragged import (
    changes,
    lengths_to_offsets,
    parent_indices,
    positions_in_list,
    ranges,
    run_offsets,
    mix_bits,
)
from pulsemill.llm.set_filters import BITMAP_COLUMNS, Threshold, build_bitmaps
from pulsemill.llm.texts import batch_by_size, split_lines, text_chunks, word_hashes

PLACE = [*DOC_KEY, "line"]
# Words are counted in this many hash slots. Any global order is correct; rarest first is faster.
_COUNT_SLOTS, _COUNT_BLOCKS = 1 << 21, 16
# Longer lines are hash-partitioned into parts of about this many words, so bitmaps stay selective.
# If two lines reach the threshold, so does at least one pair of their corresponding parts.
_PART_WORDS = 128
_ENTRIES_AT_ONCE = 300_000
# A token is hot if its entry count exceeds these limits within one map-side batch, or overall.
_CROWD_IN_STEP, _CROWD_IN_ALL = 256, 4096
# Entry kinds for hot tokens and exact duplicates. Regular entries have kind 0.
_CROWDED, _COPY = 1, 2
_ENTRY = np.dtype(
    [
        *zip(PLACE, ("<i8", "<i4", "<i4")),
        *((name, "<i8") for name in ("digest", *BITMAP_COLUMNS)),
        ("token", "<i4"),
        ("size", "<i2"),
        ("position", "<i2"),
        ("kind", "i1"),
    ]
)
# Per-entry destination buckets are only populated for blocks sent to an intermediate relay stage.
_BLOCKS = "bucket int, entries binary, buckets binary"
_ROWS = f"{DOC_KEY_SCHEMA}, line int, token int, size short, position short, low long, high long"


def build_candidate_entries(texts: DataFrame, threshold: Threshold) -> DataFrame:
    """Return prefix entries that pass the filters with another, or whose token is too hot to filter.

    A line with exactly the same word set as an earlier line only has entries marked ``copy``.
    """
    spark, (levels, total_words) = texts.sparkSession, _frequency_levels(texts)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        num_partitions, threshold.prefix_lengths(total_words) // _ENTRIES_AT_ONCE
    )
    index = _PrefixIndex(threshold, spark.sparkContext.broadcast(levels), num_buckets)
    first_stride, *relay_strides = relays.compute_strides(num_buckets)
    sorted_texts = texts.sortWithinPartitions(DOC_KEY)
    blocks = sorted_texts.mapInArrow(
        lambda batches: index.blocks(batches, first_stride), _BLOCKS
    )
    for stride in relay_strides:
        blocks = _relayed(blocks, stride)
    output_schema = f"{_ROWS}, copy boolean"
    return blocks.groupBy("bucket").applyInArrow(
        lambda table: index.screen(table), output_schema
    )


def distinct_word_hashes(
    lines: pa.Array, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's distinct word hashes, sorted by frequency level then hash, with offsets."""
    words, offsets = word_hashes(lines)
    line_idx = parent_indices(offsets).view(np.uint64)
    sort_key = levels[words & len(levels) - 1].astype(np.uint64) << 58 | words >> 6
    line_bits = len(lines).bit_length()
    order = (line_idx << 64 - line_bits | sort_key >> line_bits).argsort()
    is_distinct = changes(words[order]) | changes(line_idx)
    return words[order[is_distinct]], lengths_to_offsets(is_distinct)[offsets]


@dataclass(frozen=True)
class _PrefixIndex:
    threshold: Threshold
    levels: Broadcast
    buckets: int

    def blocks(
        self, batches: Iterator[pa.RecordBatch], stride: int
    ) -> Iterator[pa.RecordBatch]:
        """Bucket entries by token, but spread duplicates and hot tokens across all buckets.

        One entry per hot token still goes to the token's bucket, to flag it as hot there.
        """
        for entry_arrays in batch_by_size(
            map(self._entries, text_chunks(batches)), _ENTRIES_AT_ONCE
        ):
            entries, duplicates = _deduplicate_entries(np.concatenate(entry_arrays))
            token_offsets = run_offsets(entries["token"])
            is_hot = (np.diff(token_offsets) > _CROWD_IN_STEP)[
                parent_indices(token_offsets)
            ]
            entries["kind"][is_hot] = _CROWDED
            should_spread = is_hot & ~changes(entries["token"])
            partition_key = np.where(should_spread, entries["digest"], entries["token"])
            bucket = (
                np.concatenate([partition_key, duplicates["doc"] + duplicates["line"]])
                % self.buckets
            )
            yield _pack_entry_blocks(
                np.concatenate([entries, duplicates]), bucket.astype(np.int32), stride
            )

    def screen(self, blocks: pa.Table) -> pa.Table:
        received = _unpacked(blocks["entries"], _ENTRY)
        is_known_duplicate = received["kind"] == _COPY
        entries, duplicates = _deduplicate_entries(
            received.compress(~is_known_duplicate)
        )
        token_offsets = run_offsets(entries["token"])
        is_flagged_hot = np.isin(
            entries["token"], received["token"][received["kind"] == _CROWDED]
        )
        is_candidate = (
            is_flagged_hot
            | (np.diff(token_offsets) > _CROWD_IN_ALL)[parent_indices(token_offsets)]
        )
        is_candidate[~is_candidate] = self.threshold.have_partner(
            entries.compress(~is_candidate)
        )
        rows = np.concatenate(
            [
                received.compress(is_known_duplicate),
                duplicates,
                entries.compress(is_candidate),
            ]
        )
        column_names = [*PLACE, "token", "size", "position", *BITMAP_COLUMNS]
        columns = {name: rows[name].copy() for name in column_names}
        return pa.table({**columns, "copy": rows["kind"] == _COPY})

    def _entries(self, batch: pa.RecordBatch) -> np.ndarray:
        lines, line_offsets = split_lines(batch["text"])
        words, offsets = distinct_word_hashes(lines, self.levels.value)
        sizes = np.diff(offsets)
        line_idx, num_parts = self._ways_to_deal(sizes)
        split_offsets = lengths_to_offsets(sizes[line_idx])
        words = words[ranges(offsets[line_idx], sizes[line_idx])]
        split_idx = parent_indices(split_offsets)
        digests = np.add.reduceat(words, split_offsets[:-1]).view(np.int64)
        part_idx = lengths_to_offsets(num_parts)[split_idx] + (
            (words >> 32).view(np.int64) & (num_parts[split_idx] - 1)
        )
        order = part_idx.argsort(kind="stable")
        words = words[order]
        part_offsets = run_offsets(part_idx[order])

        starts = part_offsets[:-1]
        split_idx = split_idx[part_offsets[:-1]]
        text_idx = parent_indices(line_offsets)[line_idx[split_idx]]
        parts = np.zeros(len(starts), _ENTRY)
        for name, values in {
            **{name: batch[name].to_numpy()[text_idx] for name in DOC_KEY},
            **build_bitmaps(mix_bits(words), starts),
            "line": line_idx[split_idx] - line_offsets[text_idx],
            "digest": digests[split_idx],
            "size": np.diff(part_offsets),
        }.items():
            parts[name] = values
        prefix_lengths = self.threshold.prefix_lengths(np.diff(part_offsets))
        entries = parts.repeat(prefix_lengths)
        entries["position"] = positions_in_list(lengths_to_offsets(prefix_lengths))
        prefixes = words[ranges(starts, prefix_lengths)].view(np.int64)
        # Parts should only match if their lines were split into the same number of parts.
        entries["token"] = prefixes + num_parts[split_idx].repeat(prefix_lengths)
        return entries

    def _ways_to_deal(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return line indices and part counts: each power of two a line or a shorter match may use."""
        min_exponent, max_exponent = (
            np.ceil(np.log2(np.maximum(size / _PART_WORDS, 1))).astype(np.int64)
            for size in (self.threshold.smallest_partner(sizes), sizes)
        )
        counts = (max_exponent - min_exponent + 1) * (sizes > 0)
        return parent_indices(lengths_to_offsets(counts)), 1 << ranges(
            min_exponent, counts
        )


def _relayed(blocks: DataFrame, stride: int) -> DataFrame:
    def repack_blocks(table: pa.Table) -> pa.Table:
        entries = _unpacked(table["entries"], _ENTRY)
        buckets = _unpacked(table["buckets"], np.int32)
        return pa.table(_pack_entry_blocks(entries, buckets, stride))

    return blocks.groupBy("bucket").applyInArrow(repack_blocks, _BLOCKS)


def _pack_entry_blocks(
    entries: np.ndarray, bucket: np.ndarray, stride: int
) -> pa.RecordBatch:
    order = bucket.argsort()
    offsets, destinations = relays.cut(bucket[order], stride)
    packed_buckets = _to_binary_array(bucket[order], offsets * (stride > 1))
    packed_entries = _to_binary_array(entries.take(order), offsets)
    return pa.record_batch(
        {"bucket": destinations, "entries": packed_entries, "buckets": packed_buckets}
    )


def _to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = (offsets * items.itemsize).astype(np.int32), items.view(np.uint8)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def _unpacked(blocks: pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(blocks.to_pylist()), kind)


def _deduplicate_entries(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first line's entries per word set, sorted by token and size, and the duplicates."""
    content_hash = (
        mix_bits(entries["digest"].view(np.uint64)).view(np.int64) + entries["token"]
    )
    content_hash ^= (
        entries["low"]
        ^ entries["high"] << 1
        ^ entries["position"].astype(np.int64) << 48
    )
    order = content_hash.argsort()
    is_first = changes(content_hash[order])
    repeated_idx = order[~(is_first & np.roll(is_first, -1))]
    repeated_idx = repeated_idx[
        np.lexsort(
            [
                *(entries[name][repeated_idx] for name in reversed(PLACE)),
                content_hash[repeated_idx],
            ]
        )
    ]
    is_first = changes(content_hash[repeated_idx])
    repeats = entries.take(repeated_idx[~is_first])
    originals = entries.take(repeated_idx[is_first][is_first.cumsum() - 1][~is_first])
    duplicates = repeats.compress(
        (repeats["position"] == 0) & (repeats[PLACE] != originals[PLACE])
    )
    duplicates["kind"] = _COPY
    unique_idx = np.delete(np.arange(len(entries)), repeated_idx[~is_first])
    token_order = (
        entries["token"][unique_idx].astype(np.int64) << 16
        | entries["size"][unique_idx]
    ).argsort()
    return entries.take(unique_idx[token_order]), duplicates


def _frequency_levels(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return each hash slot's corpus frequency as a six-bit log level, and the total word count."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_COUNT_SLOTS, np.int64)
        for batch in text_chunks(batches):
            np.add.at(
                counts,
                word_hashes(batch["text"])[0].view(np.int64) & _COUNT_SLOTS - 1,
                1,
            )
        for block_id, block in enumerate(np.split(counts, _COUNT_BLOCKS)):
            if block.any():
                yield pa.record_batch(
                    {"block": [block_id], "counts": [block.tobytes()]}
                )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += sum(
                np.frombuffer(block.as_buffer(), np.int64) for block in batch["counts"]
            )
        levels = (2 * np.log2(total.clip(1, 2**31))).astype(np.uint8).tobytes()
        block_id = batch["block"][:1]
        yield pa.record_batch(
            {"block": block_id, "levels": [levels], "words": [total.sum()]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_words, "block long, counts binary"
    )
    totals = partial_counts.groupBy("block").applyInArrow(
        merge_counts, "block long, levels binary, words long"
    )
    blocks = totals.collect()
    levels = np.zeros(_COUNT_SLOTS, np.uint8)
    for row in blocks:
        levels.reshape(_COUNT_BLOCKS, -1)[row.block] = np.frombuffer(
            row.levels, np.uint8
        )
    return levels, sum(row.words for row in blocks)
