"""Exact substring deduplication using a distributed merge sort of suffixes.

Sorting every suffix would shuffle a hundred times the corpus size. Instead, each substring of
``span`` bytes selects an *anchor*: its minimizer, the position whose next few bytes have the lowest
hash (Roberts et al., 2004). Equal substrings select the same position and adjacent substrings
usually share one, so the anchored suffixes form a sparse suffix array that exposes every duplicate:

1. Tasks sort their suffixes into runs, deduplicate within each run, and front-code the rest.
2. Runs are shuffled into ranges so that suffixes with the same leading bytes are co-located. With
   many ranges, intermediate relay stages keep the run segments long enough for front coding.
3. A loser tree merges each range's runs. The resulting longest common prefix (LCP) lengths, plus
   the few bytes stored from before each anchor, determine exactly which substrings are equal.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from pulsemill.llm import relays
from pulsemill.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    text_or_empty,
    join_doc_results,
)
from pulsemill.llm.edits import without_bytes
from pulsemill.llm.ragged import (
    changes,
    reduce_windows,
    lengths_to_offsets,
    run_offsets,
    mix_bits,
    window_hashes,
)
from pulsemill.llm.spans import merge_spans_per_document, total_length
from pulsemill.llm.suffix_runs import (
    FrontCodedStrings,
    common_prefix_lengths,
    front_code,
    front_decode,
    merge_runs,
    argsort_rows,
)
from pulsemill.llm.texts import byte_view, batch_by_size
from pulsemill.scratch import checkpoint_to_parquet

_STRINGS_AT_ONCE = 1 << 17
_SUFFIXES_PER_RUN = 120_000
# Avoid anchors that are frequent in a sample of this size. This reduces skew across ranges and
# does not affect the result.
_SAMPLE_TILES = 4096
_TILE_BYTES = 512
_COMMON_COUNT = 8
_COMMON_BITS = 22
# Suffix header. ``at`` is the anchor's offset. Its substrings start up to ``before`` bytes before
# the anchor and end within ``length`` bytes after it.
_HEAD = np.dtype(
    [
        ("doc", "<i8"),
        ("variant", "<i4"),
        ("at", "<i4"),
        ("before", "<i2"),
        ("length", "<i2"),
    ]
)
_RUNS = "range int, run binary"
_PLACE = ["doc", "variant", "at"]
_SPAN = np.dtype(
    [("doc", "<i8"), ("variant", "<i4"), ("start", "<i4"), ("stop", "<i4")]
)


def remove_repeated_strings(
    docs: DataFrame, span: int = 100, range_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every UTF-8 byte in a ``span``-byte substring that also occurs earlier in the corpus.

    An earlier occurrence starts in a preceding document or at a lower offset in the same one.
    Substrings may overlap, never cross documents, and are matched against the original input. Adds
    ``removed_spans`` (maximal byte spans), ``n_bytes``, ``n_removed`` and ``kept_bytes``. ``text``
    is replaced by the decoded ``kept_bytes``, with U+FFFD for partially removed characters. Each
    merge processes the suffixes of about ``range_bytes`` of text.

    A null text is treated as empty and stays null. Rows with a null id are ordered last. Duplicate
    rows are treated as one document and all receive the same result.

    Texts are never truncated. Empty input produces empty output. Other columns are preserved unless
    an output column has the same name.
    """

    def build_output_columns(result: Column) -> dict[str, Column]:
        text_bytes = text_or_empty().cast("binary")
        spans = coalesce(result["spans"], F.array())
        kept_bytes = without_bytes(text_bytes, result["spans"])
        return {
            "text": when(
                col("text").isNotNull(), make_valid_utf8(kept_bytes.cast("string"))
            ),
            "kept_bytes": kept_bytes,
            "removed_spans": spans,
            "n_bytes": length(text_bytes).cast("long"),
            "n_removed": total_length(spans),
        }

    spans_df = checkpoint_to_parquet(
        merge_spans_per_document(find_repeated_spans(docs, span, range_bytes))
    )
    return join_doc_results(docs, spans_df, build_output_columns)


def find_repeated_spans(docs: DataFrame, span: int, range_bytes: int) -> DataFrame:
    """Return possibly overlapping spans per document key that cover exactly the bytes to remove."""
    if not 0 < span < 2**15:
        raise ValueError("span must lie between 1 and 32,767 bytes")
    texts_df = select_keyed_texts(docs).withColumn("text", col("text").cast("binary"))
    total_bytes = texts_df.agg(F.sum(length("text"))).first()[0] or 0
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorter = _SuffixSort(
        span,
        max(num_partitions, total_bytes // range_bytes),
        _find_frequent_anchors(texts_df, total_bytes, span),
    )
    first_stride, *relay_strides = relays.compute_strides(sorter.ranges)
    sorted_df = texts_df.sortWithinPartitions(DOC_KEY)
    runs_df = sorted_df.mapInArrow(
        lambda batches: sorter.make_runs(batches, first_stride), _RUNS
    )
    for stride in relay_strides:
        runs_df = _relayed(runs_df, sorter, stride)
    schema = f"{DOC_KEY_SCHEMA}, start int, stop int"
    return runs_df.groupBy("range").applyInArrow(
        lambda group: sorter.merge_range(group), schema
    )


def _relayed(runs_df: DataFrame, sorter: "_SuffixSort", stride: int) -> DataFrame:
    return runs_df.groupBy("range").applyInArrow(
        lambda group: sorter.relay(group, stride), _RUNS
    )


class _Suffixes(NamedTuple):
    """A batch of suffixes with their headers and range ids.

    Each of ``rows`` holds a suffix, its length, the preceding bytes in reverse, and their count.
    """

    heads: np.ndarray
    ranges: np.ndarray
    rows: np.ndarray


class _Run(NamedTuple):
    """A segment of a sorted run, with a share of the duplicate spans found while sorting it.

    ``ranges`` holds each suffix's range id and is only populated when the next stage is a relay.
    """

    heads: np.ndarray
    shared: np.ndarray
    tails: np.ndarray
    preceding: np.ndarray
    repeats: np.ndarray
    ranges: np.ndarray

    def to_bytes(self, compressor: zstandard.ZstdCompressor) -> bytes:
        sizes = np.array([array.nbytes for array in self], "<i4")
        return compressor.compress(
            b"".join(array.tobytes() for array in (sizes, *self))
        )

    @classmethod
    def from_bytes(
        cls, payload: bytes, decompressor: zstandard.ZstdDecompressor
    ) -> "_Run":
        data = memoryview(decompressor.decompress(payload))
        header_size = 4 * len(cls._fields)
        bounds = (
            header_size + lengths_to_offsets(np.frombuffer(data[:header_size], "<i4"))
        ).tolist()
        layout = zip((_HEAD, "<i2", "u1", "u1", _SPAN, "<u4"), bounds, bounds[1:])
        return cls(
            *(np.frombuffer(data[start:stop], dtype) for dtype, start, stop in layout)
        )


@dataclass(frozen=True)
class _SuffixSort:
    span: int
    ranges: int
    common: np.ndarray

    @property
    def reach(self) -> int:
        """Maximum distance in bytes from the start of a substring to its anchor."""
        return self.span - _anchor_bytes(self.span)

    def make_runs(
        self, batches: Iterator[pa.RecordBatch], stride: int
    ) -> Iterator[pa.RecordBatch]:
        """Build sorted runs of bounded size. The input must be sorted by document key."""
        groups = batch_by_size(
            self._suffixes(batches), _SUFFIXES_PER_RUN, lambda chunk: len(chunk.heads)
        )
        return (
            self._sorted_run(chunks, np.empty(0, _SPAN), stride) for chunks in groups
        )

    def relay(self, runs_table: pa.Table, stride: int) -> pa.Table:
        """Combine segments of many runs into one run and repartition it by a smaller stride."""
        # Sort for determinism, so that a retried task distributes the duplicate spans identically.
        run, _, before = self._unpacked(runs_table.sort_by("run"))
        lengths = run.heads["length"]
        after = front_decode(
            FrontCodedStrings(lengths, run.shared, run.tails), self.span
        )
        before_keys = _build_sort_keys(before[:, :-1], run.heads["before"])
        rows = np.hstack([*_build_sort_keys(after, lengths), *before_keys])
        order = np.lexsort([run.heads[name] for name in reversed(_PLACE)])
        suffixes = _Suffixes(run.heads[order], run.ranges[order], rows[order])
        return pa.table(self._sorted_run([suffixes], run.repeats, stride))

    def merge_range(self, runs_table: pa.Table) -> pa.Table:
        (headers, shared, tails, _, repeats, _), offsets, before = self._unpacked(
            runs_table
        )
        order, lcp = merge_runs(
            FrontCodedStrings(headers["length"], shared, tails), offsets
        )
        is_candidate = lcp >= _anchor_bytes(self.span)
        is_candidate |= np.roll(is_candidate, -1)
        new_spans = self._later_strings(
            headers[order[is_candidate]], lcp[is_candidate], before[order[is_candidate]]
        )
        spans = np.concatenate([repeats, new_spans])
        return pa.table({name: spans[name].copy() for name in _SPAN.names})

    def _unpacked(self, runs_table: pa.Table) -> tuple[_Run, np.ndarray, np.ndarray]:
        """Return the concatenated runs, their offsets, and a row of preceding bytes per suffix."""
        decompressor = zstandard.ZstdDecompressor()
        runs = [_Run.from_bytes(run.as_py(), decompressor) for run in runs_table["run"]]
        combined = _Run(*map(np.concatenate, zip(*runs)))
        before = np.zeros((len(combined.heads), self.reach + 1), np.uint8)
        before[_prefix_mask(combined.heads["before"], self.reach + 1)] = (
            combined.preceding
        )
        return combined, lengths_to_offsets([len(run.heads) for run in runs]), before

    def _suffixes(self, batches: Iterable[pa.RecordBatch]) -> Iterator[_Suffixes]:
        is_frequent = np.zeros(1 << _COMMON_BITS, bool)
        is_frequent[self.common] = True
        for batch in batches:
            data, offsets = byte_view(batch["text"])
            for start in range(0, len(data) - self.span + 1, _STRINGS_AT_ONCE):
                chunk = data[start : start + _STRINGS_AT_ONCE + self.span - 1]
                yield self._anchored(batch, chunk, offsets - start, is_frequent)

    def _anchored(
        self,
        batch: pa.RecordBatch,
        data: np.ndarray,
        offsets: np.ndarray,
        is_frequent: np.ndarray,
    ) -> _Suffixes:
        """Return one suffix per group of consecutive substrings with the same text and anchor."""
        hashes = _anchor_hashes(data, self.span)
        priority = (
            hashes >> 1 | is_frequent[_anchor_slot(hashes)].astype(np.uint32) << 31
        )
        anchor_keys = priority.astype(np.uint64) << 32 | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = reduce_windows(anchor_keys, self.reach + 1, np.minimum)
        text_bounds = np.concatenate([offsets, offsets - self.span + 1]).clip(
            0, len(minimizers)
        )
        splits = np.union1d(run_offsets(minimizers), text_bounds)
        text_idx = np.searchsorted(offsets, splits[:-1], "right") - 1
        in_bounds = splits[:-1] + self.span <= offsets[text_idx + 1]
        first, last, text_idx = (
            splits[:-1][in_bounds],
            splits[1:][in_bounds] - 1,
            text_idx[in_bounds],
        )
        anchors = minimizers[first].astype(np.uint32).astype(np.int64)

        doc_keys = [batch[name].to_numpy()[text_idx] for name in DOC_KEY]
        extents = [
            anchors - offsets[text_idx],
            anchors - first,
            last + self.span - anchors,
        ]
        headers = np.rec.fromarrays([*doc_keys, *extents], dtype=_HEAD).view(np.ndarray)
        windows = sliding_window_view(
            np.pad(data, (self.reach, self.span)), self.reach + self.span
        )
        before, after = np.hsplit(windows[anchors], [self.reach])
        after_keys = _build_sort_keys(after, headers["length"])
        rows = np.hstack(
            [*after_keys, *_build_sort_keys(before[:, ::-1], headers["before"])]
        )
        return _Suffixes(headers, mix_bits(hashes[anchors]) % self.ranges, rows)

    def _sorted_run(
        self, chunks: list[_Suffixes], known_repeats: np.ndarray, stride: int
    ) -> pa.RecordBatch:
        """Sort suffixes and emit only first occurrences, so repeated passages cause no skew."""
        headers, range_ids, rows = map(np.concatenate, zip(*chunks))
        order = argsort_rows(rows)
        order = order[range_ids[order].argsort(kind="stable")]
        headers = headers[order]
        range_ids = range_ids[order]
        rows = rows[order]
        is_first = changes(rows.view(f"S{rows.shape[1]}").ravel())
        first_idx = np.flatnonzero(is_first)
        duplicates = headers[
            headers[_PLACE] != headers[first_idx[is_first.cumsum() - 1]][_PLACE]
        ]
        bounds, destinations = relays.cut(range_ids[first_idx], stride)
        repeats = np.concatenate(
            [
                known_repeats,
                _build_span_records(
                    duplicates, duplicates["before"], duplicates["length"]
                ),
            ]
        )
        repeat_chunks = np.array_split(repeats, len(destinations))
        compressor = zstandard.ZstdCompressor(level=2)
        payloads = []
        for indices, segment_repeats in zip(
            np.split(first_idx, bounds[1:-1]), repeat_chunks
        ):
            segment_headers = headers[indices]
            segment_ranges = range_ids[indices if stride > 1 else []]
            after, _, before = np.hsplit(rows[indices], [self.span, self.span + 2])
            _, shared, tails = front_code(after, segment_headers["length"])
            preceding = before[_prefix_mask(segment_headers["before"], before.shape[1])]
            payloads.append(
                _Run(
                    segment_headers,
                    shared,
                    tails,
                    preceding,
                    segment_repeats,
                    segment_ranges,
                ).to_bytes(compressor)
            )
        return pa.record_batch({"range": destinations, "run": payloads})

    def _later_strings(
        self, headers: np.ndarray, lcp: np.ndarray, before: np.ndarray
    ) -> np.ndarray:
        """Return the spans of substrings with an earlier occurrence, given sorted suffixes.

        Two substrings that start ``shift`` bytes before their anchors are equal if those preceding
        bytes match and their suffixes share the remaining bytes. Each condition partitions a sorted
        order into equivalence classes.
        """
        before_order = argsort_rows(before)
        before_lcp = common_prefix_lengths(before[before_order])
        before_rank = before_order.argsort()
        corpus_order = np.lexsort([headers[name] for name in reversed(_PLACE)])
        headers, before_rank = headers[corpus_order], before_rank[corpus_order]
        corpus_rank = changes(headers[_PLACE]).cumsum()
        min_shift = np.full(len(headers), self.span)
        max_shift = np.full(len(headers), -1)
        for shift in range(self.reach + 1):
            eligible = np.flatnonzero(
                (headers["before"] >= shift) & (headers["length"] >= self.span - shift)
            )
            after_class = (lcp < self.span - shift).cumsum()[corpus_order[eligible]]
            before_class = (before_lcp < shift).cumsum()[before_rank[eligible]]
            _, first_idx, inverse = np.unique(
                after_class << 32 | before_class, return_index=True, return_inverse=True
            )
            duplicates = eligible[
                corpus_rank[eligible] > corpus_rank[eligible[first_idx[inverse]]]
            ]
            min_shift[duplicates], max_shift[duplicates] = (
                np.minimum(min_shift[duplicates], shift),
                shift,
            )
        is_duplicate = max_shift >= 0
        return _build_span_records(
            headers[is_duplicate],
            max_shift[is_duplicate],
            self.span - min_shift[is_duplicate],
        )


def _anchor_bytes(span: int) -> int:
    return max(1, span // 5)


def _anchor_hashes(data: np.ndarray, span: int) -> np.ndarray:
    return mix_bits(window_hashes(data.astype(np.uint32), _anchor_bytes(span)))


def _anchor_slot(hashes: np.ndarray) -> np.ndarray:
    return hashes >> (32 - _COMMON_BITS)


def _find_frequent_anchors(texts_df: DataFrame, size: int, span: int) -> np.ndarray:
    """Return the hash slots of anchors shared by many distinct suffixes, e.g. in boilerplate."""
    start = col("tile") * _TILE_BYTES + 1
    sample_interval = size // (_SAMPLE_TILES * _TILE_BYTES) + 1
    last_tile = (length("text") / _TILE_BYTES).cast("int")
    tiles_df = (
        texts_df.withColumn("tile", explode(sequence(lit(0), last_tile)))
        .filter(pmod(xxhash64(*DOC_KEY, "tile"), sample_interval) == 0)
        .select(
            substring("text", start, _TILE_BYTES).alias("text"),
            F.hash(*DOC_KEY, "tile"),
        )
    )
    sample = tiles_df.orderBy(tiles_df[1]).limit(2 * _SAMPLE_TILES).collect()
    hashes = _anchor_hashes(
        np.frombuffer(b"".join(row.text for row in sample), np.uint8), span
    )
    unique_hashes, counts = np.unique(hashes, return_counts=True)
    return _anchor_slot(unique_hashes[counts >= _COMMON_COUNT])


def _prefix_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    return np.arange(width, dtype=lengths.dtype) < lengths[:, None]


def _build_sort_keys(
    rows: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-padded rows and big-endian lengths, which together sort lexicographically."""
    return rows * _prefix_mask(lengths, rows.shape[1]), lengths.astype(">i2").view(
        "u1"
    ).reshape(-1, 2)


def _build_span_records(
    headers: np.ndarray, before: np.ndarray, after: np.ndarray
) -> np.ndarray:
    columns = [
        headers["doc"],
        headers["variant"],
        headers["at"] - before,
        headers["at"] + after,
    ]
    return np.rec.fromarrays(columns, dtype=_SPAN).view(np.ndarray)
