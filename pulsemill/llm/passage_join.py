"""Exact set-similarity join over the passages in document excerpts.

Uses prefix filtering (Xiao et al., 2008): shingles are ordered by rarity, and similar passages must
share one of their rarest. A passage that only partly overlaps a common text has too many unique
shingles to produce any candidates.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    greatest,
    least,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from pulsemill.llm.documents import DOC_KEY, DOC_KEY_SCHEMA
from pulsemill.llm.ragged import changes, lengths_to_offsets, ranges, find_true_runs
from pulsemill.llm.set_filters import Threshold
from pulsemill.operators.skew import salted_join
from pulsemill.scratch import checkpoint_to_parquet

_EXCERPT = [*DOC_KEY, "excerpt"]
_RUN_SCHEMA = f"{DOC_KEY_SCHEMA}, excerpt long, start int, stop int"
# Posting list key. Entries that share it pass the length and positional filters with the same passages.
_LIST = ["token", "size", "reach"]
_FIRST_POOL, _POOL_GROWTH = 4, 32
_PASSAGES_AT_ONCE = 16_384
# Long posting lists are joined in tiles with about this many entries on each side.
_TILE_ENTRIES = 2048
# Exceeds any excerpt's length. Position and count share one integer, as structs are slow to collect.
_PLACES = 1 << 24


@dataclass(frozen=True)
class PassageJoin:
    """Matches passages of ``width`` shingles whose Jaccard similarity reaches ``threshold``."""

    width: int
    threshold: Threshold

    def matches(
        self, excerpts: DataFrame, query_runs: DataFrame
    ) -> Iterator[DataFrame]:
        """Yield runs of starts whose passages match one in an excerpt of an earlier document.

        Each excerpt has a document key and the ``shingles`` beginning at its ``origin``. Every start
        in ``query_runs`` that has a match is found. One match is enough, so a passage is first
        compared with a few early entries from the posting lists of its rare shingles, then with
        larger pools until it matches or the lists are exhausted.
        """
        excerpts = checkpoint_to_parquet(
            excerpts.withColumn("excerpt", monotonically_increasing_id())
        )
        schema = f"{_RUN_SCHEMA}, token long, size int, reach int"
        entries = checkpoint_to_parquet(
            self._with_counts(excerpts).mapInArrow(self._entries, schema)
        )
        requests = checkpoint_to_parquet(_build_lookup_requests(entries, query_runs))
        pool_size = _FIRST_POOL
        while not requests.isEmpty():
            matched = checkpoint_to_parquet(
                self._verified(
                    _build_candidate_pairs(requests, entries, pool_size), excerpts
                )
            )
            yield matched.drop("excerpt")
            requests = checkpoint_to_parquet(
                _filter_unmatched_requests(
                    requests.filter(col("holders") > pool_size), matched
                )
            )
            pool_size *= _POOL_GROWTH

    def _with_counts(self, excerpts: DataFrame) -> DataFrame:
        """Keep excerpts with enough ``shared`` shingles and attach those shingles' frequencies."""
        tokens = excerpts.select("excerpt", posexplode("shingles").alias("at", "token"))
        counts = checkpoint_to_parquet(
            tokens.groupBy("token").count().filter("count > 1")
        )
        packed_count_and_position = col("count") * _PLACES + col("at")
        shared = (
            tokens.join(counts.hint("shuffle_hash"), "token")
            .groupBy("excerpt")
            .agg(collect_list(packed_count_and_position).alias("shared"))
            .filter(F.size("shared") >= self.threshold.smallest_partner(self.width))
        )
        return excerpts.join(shared, "excerpt")

    def _entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield index entries: runs of passages with the same shared ``token`` in their prefix."""
        for batch in batches:
            tokens = batch["shingles"].flatten().to_numpy()
            offsets = lengths_to_offsets(batch["shingles"].value_lengths().to_numpy())
            shared_counts, positions = np.divmod(
                batch["shared"].flatten().to_numpy(), _PLACES
            )
            counts = np.ones(len(tokens), np.int64)
            counts[
                positions
                + np.repeat(offsets[:-1], batch["shared"].value_lengths().to_numpy())
            ] = shared_counts
            order = np.lexsort([tokens, counts])
            is_new_token = changes(tokens[order])
            ranks = np.empty(len(tokens), np.int32)
            ranks[order] = is_new_token.cumsum() - 1
            tokens_by_rank = tokens[order[is_new_token]]
            shared_cumsum = lengths_to_offsets(counts > 1)
            starts = ranges(offsets[:-1], np.diff(offsets) - self.width + 1)
            min_shared = self.threshold.smallest_partner(self.width)
            starts = starts[
                shared_cumsum[starts + self.width] - shared_cumsum[starts] >= min_shared
            ]
            for chunk_start in range(0, len(starts), _PASSAGES_AT_ONCE):
                prefixes = self._prefixes(
                    ranks, starts[chunk_start : chunk_start + _PASSAGES_AT_ONCE]
                )
                prefixes = prefixes[:, prefixes[1] >= len(tokens) - shared_cumsum[-1]]
                start, rank, size, reach = prefixes[:, np.lexsort(prefixes)]
                row = offsets.searchsorted(start, "right") - 1
                run_keys = row, rank, size, reach, start - np.arange(len(start))
                is_run_start = np.any([changes(values) for values in run_keys], axis=0)
                start = (start - offsets[row] + batch["origin"].to_numpy()[row]).astype(
                    np.int32
                )
                yield pa.record_batch(
                    {
                        **{
                            name: batch[name].take(row[is_run_start])
                            for name in _EXCERPT
                        },
                        "start": start[is_run_start],
                        "stop": start[np.roll(is_run_start, -1)] + 1,
                        "token": tokens_by_rank[rank[is_run_start]],
                        "size": size[is_run_start],
                        "reach": reach[is_run_start],
                    }
                )

    def _prefixes(self, ranks: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the passage start, rank, set size and maximum match size of each prefix shingle."""
        sorted_ranks = np.sort(sliding_window_view(ranks, self.width)[starts])
        is_distinct = np.diff(sorted_ranks, prepend=-1) > 0
        sizes = is_distinct.sum(axis=1)
        positions = is_distinct.cumsum(axis=1) - 1
        row, column = np.nonzero(
            is_distinct & (positions < self.threshold.prefix_lengths(sizes)[:, None])
        )
        size = sizes[row]
        shared = self.threshold.shared
        union = self.threshold.union
        reach = (size - positions[row, column]) * (shared + union) // shared - size
        return np.array(
            [starts[row], sorted_ranks[row, column], size, reach.clip(0, self.width)],
            np.int32,
        )

    def _verified(self, pairs: DataFrame, excerpts: DataFrame) -> DataFrame:
        for prefix in ("source_", ""):
            start, stop, origin = (
                col(prefix + name) for name in ("start", "stop", "origin")
            )
            shingle_slice = F.slice(
                f"{prefix}shingles", start - origin + 1, stop - start + self.width - 1
            )
            prefixed_excerpts = excerpts.toDF(
                *(prefix + name for name in excerpts.columns)
            )
            pairs = pairs.join(prefixed_excerpts, f"{prefix}excerpt").withColumn(
                f"{prefix}shingles", shingle_slice
            )
        sliced_pairs = pairs.select(*_EXCERPT, "start", "shingles", "source_shingles")
        return sliced_pairs.mapInArrow(self._verify, _RUN_SCHEMA)

    def _verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [np.empty((0, 3), np.int64)]
            for row, pair in enumerate(
                zip(batch["shingles"], batch["source_shingles"])
            ):
                matched = self._similar(
                    *(shingles.values.to_numpy() for shingles in pair)
                )
                runs += [(row, *run) for run in find_true_runs(matched)]
            rows, starts, stops = np.vstack(runs).T.astype(np.int32)
            origin = batch["start"].to_numpy()[rows]
            keys = {name: batch[name].take(rows) for name in _EXCERPT}
            yield pa.record_batch(
                {**keys, "start": origin + starts, "stop": origin + stops}
            )

    def _similar(self, target: np.ndarray, source: np.ndarray) -> np.ndarray:
        """Return a mask of the ``target`` passages that match one in ``source``, at any alignment."""
        vocabulary = np.union1d(target, source)

        def build_membership_matrix(shingles: np.ndarray) -> np.ndarray:
            starts = np.arange(len(shingles) - self.width + 1)[:, None]
            matrix = np.zeros((len(starts), len(vocabulary)))
            matrix[
                starts,
                vocabulary.searchsorted(shingles)[starts + np.arange(self.width)],
            ] = 1
            return matrix

        target_sets = build_membership_matrix(target)
        source_sets = build_membership_matrix(source)
        overlap = target_sets @ source_sets.T
        union = target_sets.sum(axis=1)[:, None] + source_sets.sum(axis=1) - overlap
        return (overlap * self.threshold.union >= union * self.threshold.shared).any(
            axis=1
        )


def _build_lookup_requests(entries: DataFrame, query_runs: DataFrame) -> DataFrame:
    """Return each entry's queried ``starts``, once per posting list that may hold an earlier match."""
    list_aggs = count("*").alias("holders"), F.min(struct(*DOC_KEY)).alias("earliest")
    list_stats = entries.groupBy(_LIST).agg(*list_aggs)
    starts = sequence(greatest("start", "first"), least("stop", "last") - 1)
    return (
        entries.withColumnsRenamed({"size": "own_size", "reach": "own_reach"})
        .join(query_runs.toDF(*DOC_KEY, "first", "last"), DOC_KEY)
        .filter("start < last AND stop > first")
        .join(list_stats, "token")
        .filter("size <= own_reach AND own_size <= reach")
        .filter(col("earliest") < struct(*DOC_KEY))
        .select(*_EXCERPT, *_LIST, "holders", starts.alias("starts"))
    )


def _build_candidate_pairs(
    requests: DataFrame, entries: DataFrame, pool_size: int
) -> DataFrame:
    """Return the excerpt ranges to compare, sampling up to ``pool_size`` entries per posting list."""
    entry_hash = xxhash64(*DOC_KEY, "start")
    slot = when(col("holders") <= pool_size, entry_hash).otherwise(
        pmod(entry_hash, pool_size)
    )
    entry = struct(struct(*DOC_KEY).alias("key"), "start", "stop", "excerpt")
    requested_entries = entries.join(
        requests.select(*_LIST, "holders").distinct(), _LIST
    )
    sampled_entries = requested_entries.groupBy(*_LIST, slot.alias("seat")).agg(
        F.min(entry).alias("source")
    )
    return (
        salted_join(
            requests,
            checkpoint_to_parquet(sampled_entries.drop("seat")),
            _LIST,
            _TILE_ENTRIES,
        )
        .filter(col("source.key") < struct(*DOC_KEY))
        .groupBy("excerpt", col("source.excerpt").alias("source_excerpt"))
        .agg(
            F.min(array_min("starts")).alias("start"),
            F.max(array_max("starts") + 1).alias("stop"),
            F.min("source.start").alias("source_start"),
            F.max("source.stop").alias("source_stop"),
        )
    )


def _filter_unmatched_requests(requests: DataFrame, matched: DataFrame) -> DataFrame:
    def is_unmatched(position: Column) -> Column:
        runs = coalesce("runs", array())
        return ~exists(
            runs, lambda run: (run["start"] <= position) & (position < run["stop"])
        )

    matched_runs = matched.groupBy("excerpt").agg(
        collect_set(struct("start", "stop")).alias("runs")
    )
    return (
        requests.join(matched_runs, "excerpt", "left")
        .withColumn("starts", F.filter("starts", is_unmatched))
        .filter(F.size("starts") > 0)
        .drop("runs")
    )
