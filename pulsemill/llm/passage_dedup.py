"""Exact and near-duplicate passage removal across documents, using compact windows.

1. For each of several hash functions, compact windows assign a min-hash to every passage.
2. Each window is linked to the first window in the corpus with the same min-hash.
3. An interval join finds the document pairs whose links overlap under enough hash functions.
4. The linked passages of each candidate pair are verified by Jaccard similarity.
5. A min-hash may first occur in a text that does not match. Unresolved passages are therefore
   compared with the other earlier passages that share their min-hashes in an exact join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from pulsemill.llm.compact_windows import compact_windows, compare_passages
from pulsemill.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    join_doc_results,
)
from pulsemill.llm.edits import without_words
from pulsemill.llm.passage_join import PassageJoin
from pulsemill.llm.ragged import (
    first_occurrence_indices,
    lengths_to_offsets,
    parent_indices,
    ranges,
    mix_bits,
    find_true_runs,
    window_hashes,
)
from pulsemill.llm.set_filters import Threshold
from pulsemill.llm.spans import (
    find_covered_spans,
    merge_spans_per_document,
    total_length,
)
from pulsemill.llm.texts import list_array, map_texts, text_chunks, word_hashes
from pulsemill.operators.skew import salted_join
from pulsemill.scratch import checkpoint_to_parquet
from pulsemill.session import prefer_shuffled_hash_join

_STARTS = [*DOC_KEY, "start", "stop"]
_SOURCE_KEY = [f"source_{name}" for name in DOC_KEY]
_STARTS_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, stop int"
# Whether a window is the only, first or a later occurrence of its min-hash within its chunk.
_ALONE, _FIRST, _LATER = range(3)
_WINDOWS = f"{_STARTS_SCHEMA}, min_hash long, role byte, via int"
# Role, sampling interval and minimum sample count for hot min-hashes. Only affects load balancing.
_COMMON = 3
_PROBE_ONE_IN = 2048
_COMMON_SIGHTINGS = 8
_MOST_COMMON = 100_000
# Approximate number of documents that one task compares with a single source.
_PAIRS_PER_SOURCE = 1024
# Longer runs are split into several excerpts, which bounds the work per excerpt pair.
_STARTS_PER_EXCERPT = 256
_WORD_BYTES = 4


@dataclass(frozen=True)
class PassageConfig:
    """Similarity and candidate search settings for passage deduplication.

    Two passages of ``words`` words are near duplicates if the Jaccard similarity of their shingles
    of ``shingle_words`` words reaches ``threshold``. They are compared if ``agreeing`` of ``hashes``
    min-hashes are equal, which by default holds for 99.3% of the pairs exactly at the threshold.
    """

    words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 5
    agreeing: int = 2

    def __post_init__(self) -> None:
        if not (
            0 < self.shingle_words <= self.words and 0 < self.agreeing <= self.hashes
        ):
            raise ValueError(
                "need 0 < shingle_words <= words and 0 < agreeing <= hashes"
            )

    @property
    def shingles(self) -> int:
        return self.words - self.shingle_words + 1

    def windows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the compact windows of each text. The input must be sorted by document key."""
        for batch in text_chunks(batches):
            words, offsets = _encode_words(batch["text"])
            shingles = self._shingle_hashes(words)
            ends = offsets[1:] - self.shingle_words + 1
            doc_tags = (
                batch["doc"].to_numpy().astype(np.int32) ^ batch["variant"].to_numpy()
            )
            for seed in range(self.hashes):
                shingles = mix_bits(shingles + seed)
                min_hashes, starts, stops = compact_windows(
                    shingles, offsets[:-1], ends, self.shingles
                )
                text_idx = np.searchsorted(offsets, starts, "right") - 1
                first_idx, roles = _classify_occurrences(min_hashes)
                yield pa.record_batch(
                    {
                        **{name: batch[name].take(text_idx) for name in DOC_KEY},
                        "start": (starts - offsets[text_idx]).astype(np.int32),
                        "stop": (stops - offsets[text_idx]).astype(np.int32),
                        "min_hash": min_hashes.view(np.int64),
                        "role": roles,
                        "via": doc_tags[text_idx[first_idx]] * (roles != _ALONE),
                    }
                )

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare each pair's ``words`` and ``source_words`` and yield runs of matching starts."""
        for batch in batches:
            runs = [np.empty((0, 4), np.int64)]
            for row, pair in enumerate(zip(batch["words"], batch["source_words"])):
                target, source = (
                    self._shingle_hashes(_unpacked(words)) for words in pair
                )
                matches = compare_passages(
                    target, source, self.shingles, self.threshold
                )
                for verbatim, matched in zip((True, False), matches):
                    runs += [(row, *run, verbatim) for run in find_true_runs(matched)]
            rows, starts, stops, verbatim = np.vstack(runs).T.astype(np.int32)
            origin = batch["start"].to_numpy()[rows]
            keys = {name: batch[name].take(rows) for name in DOC_KEY}
            yield pa.record_batch(
                {
                    **keys,
                    "start": origin + starts,
                    "stop": origin + stops,
                    "verbatim": verbatim > 0,
                }
            )

    def excerpts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the shingles that cover each of a text's ``runs`` of passage starts."""
        for batch in text_chunks(batches):
            words, offsets = _encode_words(batch["text"])
            text_idx = parent_indices(
                lengths_to_offsets(batch["runs"].value_lengths().to_numpy())
            )
            starts, stops = (
                field.to_numpy() for field in batch["runs"].flatten().flatten()
            )
            lengths = stops - starts + self.shingles - 1
            shingles = self._shingle_hashes(words)[
                ranges(offsets[text_idx] + starts, lengths)
            ]
            yield pa.record_batch(
                {
                    **{name: batch[name].take(text_idx) for name in DOC_KEY},
                    "origin": starts,
                    "shingles": list_array(
                        lengths_to_offsets(lengths), shingles.view(np.int64)
                    ),
                }
            )

    def _shingle_hashes(self, words: np.ndarray) -> np.ndarray:
        return window_hashes(mix_bits(words.astype(np.uint64)), self.shingle_words)


def remove_repeated_passages(
    docs: DataFrame, config: PassageConfig = PassageConfig()
) -> DataFrame:
    """Remove every passage that is an exact or near duplicate of one in an earlier document.

    Words are split on ASCII whitespace, compared with A to Z lowercased, and removed with their
    trailing whitespace. ``text`` is replaced; ``removed_spans`` holds the maximal removed spans as
    word offsets, and ``n_removed`` their total length. Duplicates within a single document are
    handled by ``suffix_dedup``.

    Null, empty and short texts are unchanged, and a document that loses every word keeps its row.
    Rows with a null id are ordered last. Duplicate rows count as one document and share its result.

    Texts are never truncated. Empty input gives empty output, and other columns are preserved
    unless an output column has the same name.
    """

    def build_output_columns(result: Column) -> dict[str, Column]:
        spans = coalesce(result["spans"], array())
        return {
            "text": without_words(col("text"), result["spans"]),
            "removed_spans": spans,
            "n_removed": total_length(spans),
        }

    with prefer_shuffled_hash_join(docs.sparkSession):
        duplicate_spans = checkpoint_to_parquet(
            merge_spans_per_document(find_repeated_passages(docs, config))
        )
    return join_doc_results(docs, duplicate_spans, build_output_columns)


def find_repeated_passages(docs: DataFrame, config: PassageConfig) -> DataFrame:
    """Return spans per document key that cover exactly the words to remove. Spans may overlap."""
    texts = select_keyed_texts(docs)
    links = _link_windows_to_sources(texts, config)
    pairs = checkpoint_to_parquet(_find_candidate_pairs(links, config))
    keys = pairs.select(DOC_KEY).union(pairs.select(_SOURCE_KEY))
    candidate_texts = texts.join(keys.distinct(), DOC_KEY, "left_semi")
    words = checkpoint_to_parquet(
        candidate_texts.select(
            *DOC_KEY, map_texts(_pack_word_codes, "binary").alias("words")
        )
    )
    verified = checkpoint_to_parquet(_verify(pairs, words, config))
    unresolved = checkpoint_to_parquet(_find_unresolved_starts(links, verified, config))
    excerpts = _extract_excerpts(
        texts, _holders(links, unresolved, verified, config), config
    )
    join = PassageJoin(config.shingles, Threshold.of(config.threshold))
    starts = reduce(
        DataFrame.union, join.matches(excerpts, unresolved), verified.select(_STARTS)
    )
    return _extend_spans(starts, config.words - 1)


def _link_windows_to_sources(texts: DataFrame, config: PassageConfig) -> DataFrame:
    """Link each later window with a given min-hash to the first one, stored as its ``source``.

    Only the first occurrence in each chunk looks up the source, which is then propagated to the
    rest of the chunk. A hot min-hash would still send one window per chunk to a single task, so its
    windows stay partitioned by chunk and its source is found by aggregation.
    """
    location = struct(*_STARTS)
    role = col("role")
    source = col("source")
    hot_hashes = _find_frequent_min_hashes(texts, config).withColumn(
        "common", lit(True)
    )
    hot_key_overrides = {
        "role": when(col("common"), _COMMON).otherwise(role).cast("byte"),
        "via": when(col("common") & (role == _ALONE), F.hash(*DOC_KEY)).otherwise(
            col("via")
        ),
    }
    # A single numeric key lets Spark use radix sort. These keys collide no more than min-hashes do.
    chunk_key = xxhash64("min_hash", "via")
    partition_key = when(role >= _LATER, chunk_key).otherwise(col("min_hash"))
    linked = checkpoint_to_parquet(
        texts.sortWithinPartitions(DOC_KEY)
        .mapInArrow(config.windows, _WINDOWS)
        .join(broadcast(hot_hashes), "min_hash", "left")
        .withColumns(hot_key_overrides)
        .drop("common")
        # Shuffling before the window function keeps its computed columns out of the exchange.
        .repartition(partition_key)
        .withColumn("source", F.min(location).over(Window.partitionBy(partition_key)))
        .filter((role != _ALONE) | (source != location))
        .withColumn("source", F.min(source).over(Window.partitionBy(chunk_key)))
        .filter((role == _COMMON) | (source != location))
        .select(*_STARTS, "min_hash", "source", (role == _COMMON).alias("common"))
    )
    hot_windows = linked.filter("common")
    hot_sources = hot_windows.groupBy("min_hash").agg(F.min(source).alias("source"))
    hot_links = (
        hot_windows.drop("source")
        .join(broadcast(hot_sources), "min_hash")
        .filter(source != location)
    )
    return (
        linked.filter("NOT common")
        .unionByName(checkpoint_to_parquet(hot_links))
        .drop("common")
    )


def _find_frequent_min_hashes(texts: DataFrame, config: PassageConfig) -> DataFrame:
    """Find up to ``_MOST_COMMON`` hot min-hashes by sampling. The choice does not affect the links."""
    sampled = texts.filter(pmod(xxhash64("doc"), _PROBE_ONE_IN) == 0)
    counts = sampled.mapInArrow(config.windows, _WINDOWS).groupBy("min_hash").count()
    frequent = counts.filter(col("count") >= _COMMON_SIGHTINGS)
    return checkpoint_to_parquet(
        frequent.orderBy(desc("count")).limit(_MOST_COMMON).select("min_hash")
    )


def _find_candidate_pairs(links: DataFrame, config: PassageConfig) -> DataFrame:
    """Return document pairs whose links overlap under enough hashes, with each side's start range."""
    pair_key = [*DOC_KEY, *_SOURCE_KEY]
    source_cols = [col("source")[name].alias(f"source_{name}") for name in _STARTS]
    links = links.select(*_STARTS, *source_cols).filter(
        "doc != source_doc OR variant != source_variant"
    )
    overlaps = find_covered_spans(links, pair_key, at_least=config.agreeing)
    overlap_bounds = overlaps.groupBy(pair_key).agg(
        F.min("start").alias("first"), F.max("stop").alias("last")
    )
    range_aggs = [F.min(name).alias(name) for name in ("start", "source_start")]
    range_aggs += [F.max(name).alias(name) for name in ("stop", "source_stop")]
    return (
        links.join(overlap_bounds, pair_key)
        .filter("start < last AND stop > first")
        .groupBy(pair_key)
        .agg(*range_aggs)
    )


def _verify(pairs: DataFrame, words: DataFrame, config: PassageConfig) -> DataFrame:
    def slice_words(df: DataFrame, prefix: str) -> DataFrame:
        start = col(f"{prefix}start")
        stop = col(f"{prefix}stop")
        words_col = f"{prefix}words"
        length = (stop - start + config.words - 1) * _WORD_BYTES
        return df.withColumn(
            words_col, col(words_col).substr(start * _WORD_BYTES + 1, length)
        )

    sources = words.toDF(*_SOURCE_KEY, "source_words")
    pairs = slice_words(
        salted_join(pairs, sources, _SOURCE_KEY, _PAIRS_PER_SOURCE), "source_"
    )
    pairs = slice_words(pairs.join(words, DOC_KEY), "")
    return pairs.mapInArrow(config.verify, f"{_STARTS_SCHEMA}, verbatim boolean")


def _find_unresolved_starts(
    links: DataFrame, verified: DataFrame, config: PassageConfig
) -> DataFrame:
    """Return starts of passages with words left and enough min-hashes seen in earlier documents."""
    cross_doc_links = links.filter("doc != source.doc OR variant != source.variant")
    removed_spans = find_covered_spans(
        _extend_spans(verified, config.words - 1), DOC_KEY
    )
    removed_starts = _extend_spans(removed_spans, 1 - config.words)
    return _subtract_spans(
        find_covered_spans(cross_doc_links, DOC_KEY, at_least=config.agreeing),
        removed_starts,
    )


def _holders(
    links: DataFrame, unresolved: DataFrame, verified: DataFrame, config: PassageConfig
) -> DataFrame:
    """Return the starts of unresolved passages and of all that share enough of their min-hashes.

    Exact duplicates are excluded, since anything that matches one also matches its first occurrence.
    """
    unresolved_sources = checkpoint_to_parquet(
        links.join(unresolved.toDF(*DOC_KEY, "first", "last"), DOC_KEY)
        .filter("start < last AND stop > first")
        .select("min_hash", "source.*")
        .distinct()
    )
    later_windows = links.join(
        unresolved_sources.select("min_hash"), "min_hash", "left_semi"
    )
    windows = later_windows.select(_STARTS).union(unresolved_sources.select(_STARTS))
    candidate_starts = find_covered_spans(windows, DOC_KEY, at_least=config.agreeing)
    return _subtract_spans(candidate_starts, verified.filter("verbatim"))


def _extract_excerpts(
    texts: DataFrame, starts: DataFrame, config: PassageConfig
) -> DataFrame:
    """Extract the shingles of the given passages, merging runs that overlap in the text."""
    tail_length = config.shingles - 1
    excerpt_starts = sequence("start", col("stop") - 1, lit(_STARTS_PER_EXCERPT))
    run = struct(
        "first", least("stop", col("first") + _STARTS_PER_EXCERPT).alias("last")
    )
    runs = (
        _extend_spans(
            find_covered_spans(_extend_spans(starts, tail_length), DOC_KEY),
            -tail_length,
        )
        .withColumn("first", explode(excerpt_starts))
        .groupBy(DOC_KEY)
        .agg(collect_list(run).alias("runs"))
    )
    schema = f"{DOC_KEY_SCHEMA}, origin int, shingles array<long>"
    return texts.join(runs.hint("shuffle_hash"), DOC_KEY).mapInArrow(
        config.excerpts, schema
    )


def _extend_spans(spans: DataFrame, delta: int) -> DataFrame:
    return spans.withColumn("stop", col("stop") + delta)


def _subtract_spans(disjoint_spans: DataFrame, others: DataFrame) -> DataFrame:
    weighted = disjoint_spans.withColumn("weight", lit(1)).union(
        others.select(*_STARTS, lit(-1))
    )
    return find_covered_spans(weighted, DOC_KEY, weight="weight")


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = word_hashes(texts)
    return hashes.astype(np.int32), offsets


def _pack_word_codes(texts: pa.Array) -> pa.Array:
    """Pack each text's word codes as binary, which Spark stores and slices without per-word work."""
    words, offsets = _encode_words(texts)
    offset_buffers = pa.array(offsets * _WORD_BYTES, pa.int32()).buffers()
    return pa.Array.from_buffers(
        pa.binary(), len(texts), [*offset_buffers, pa.py_buffer(words)]
    )


def _unpacked(words: pa.Scalar) -> np.ndarray:
    return np.frombuffer(words.as_py(), np.int32)


def _classify_occurrences(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's first-occurrence index and its role (only, first or later occurrence)."""
    first_idx = first_occurrence_indices(values)
    is_repeat = first_idx < np.arange(len(values))
    roles = np.where(is_repeat, _LATER, _ALONE).astype(np.int8)
    roles[first_idx[is_repeat]] = _FIRST
    return first_idx, roles
