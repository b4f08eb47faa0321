"""Near-duplicate line removal using an exact set-similarity join.

1. Count words across the corpus and index each line by its rarest words.
2. Deduplicate lines with identical word sets, keeping only the first as a candidate.
3. Apply the filters once without generating pairs, which rules out most lines.
4. Join the remaining lines using the same filters and verify each pair's Jaccard similarity.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    pmod,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from pulsemill.llm.documents import DOC_KEY, select_keyed_texts, join_doc_results
from pulsemill.llm.edits import without_lines
from pulsemill.llm.prefix_index import (
    PLACE,
    distinct_word_hashes,
    build_candidate_entries,
)
from pulsemill.llm.set_filters import BITMAP_COLUMNS, Threshold
from pulsemill.llm.texts import list_array, map_texts, limit_arrow_batch_size
from pulsemill.operators.skew import salted_join
from pulsemill.scratch import apply_join_hint, checkpoint_to_parquet

_FIRST_POOL, _POOL_GROWTH = 4, 32
# Approximate number of entries on each side of a salted join tile for a frequent word.
_TILE_ENTRIES = 2048


def remove_similar_lines(
    docs: DataFrame, threshold: float = 0.8, removed_column: str = "removed_lines"
) -> DataFrame:
    """Remove lines whose word-set Jaccard similarity to an earlier line is at least ``threshold``.

    Texts are split into lines on line feeds and into words on ASCII whitespace, with A-Z
    lowercased. An earlier line is one in an earlier document or earlier in the same document, even
    if that line is itself removed. ``text`` is overwritten, and ``removed_column`` lists the
    zero-based numbers of the removed lines.

    Blank lines are kept, so null and empty texts are unchanged. A document keeps its row even if
    all its lines are removed. Null ids sort last. Duplicate rows are treated as one document and
    all get the same result.

    Texts are never truncated. Empty input gives empty output, and other columns are preserved
    unless they share a name with an output column.
    """
    line_numbers = sort_array(collect_set("line")).alias("lines")
    removed_lines = checkpoint_to_parquet(
        find_similar_lines(docs, threshold).groupBy(DOC_KEY).agg(line_numbers)
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "text": without_lines(col("text"), result["lines"]),
            removed_column: coalesce(result["lines"], array()),
        }

    return join_doc_results(docs, removed_lines, build_output_columns)


def find_similar_lines(docs: DataFrame, min_similarity: float) -> DataFrame:
    """Return the document key and ``line`` number of every line that has an earlier match."""
    texts = select_keyed_texts(docs)
    threshold = Threshold.of(min_similarity)
    with limit_arrow_batch_size(docs.sparkSession):
        prefiltered = checkpoint_to_parquet(build_candidate_entries(texts, threshold))
    candidates = prefiltered.filter("NOT copy")
    shared_tokens = (
        candidates.groupBy("token")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    entries = checkpoint_to_parquet(
        salted_join(candidates, checkpoint_to_parquet(shared_tokens), ["token"])
    )
    matches = _find_verified_matches(
        entries, checkpoint_to_parquet(_build_word_sets(texts, entries)), threshold
    )
    return reduce(DataFrame.union, matches, prefiltered.filter("copy").select(PLACE))


def _build_word_sets(texts: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each indexed line's hashed ``words`` and its maximum token frequency (``holders``)."""
    lines = entries.groupBy(PLACE).agg(F.max("holders").alias("holders"))
    line_list = collect_list(struct("line", "holders")).alias("wanted")
    lines_by_doc = checkpoint_to_parquet(lines.groupBy(DOC_KEY).agg(line_list))
    words = map_texts(_hash_word_sets, "array<long>").alias("words")
    return (
        texts.join(
            apply_join_hint(lines_by_doc.select(DOC_KEY), lines_by_doc.count()),
            DOC_KEY,
            "left_semi",
        )
        .join(lines_by_doc.hint("merge"), DOC_KEY)
        .select(*DOC_KEY, "wanted", split("text", "\n").alias("lines"))
        .select(*DOC_KEY, "lines", inline("wanted"))
        .select(*PLACE, "holders", col("lines")[col("line")].alias("text"))
        .select(struct(*PLACE).alias("place"), words, "holders")
    )


def _find_verified_matches(
    entries: DataFrame, word_sets: DataFrame, threshold: Threshold
) -> Iterator[DataFrame]:
    """Yield the keys of lines with a verified earlier match, one DataFrame per round.

    One match is enough to remove a line, so lines are first compared with a small pool of early
    entries for each token. Unmatched lines are retried against larger pools until all entries are
    covered. A large near-duplicate cluster thus needs few pairs per line, and no match is missed.
    """
    token_freq = col("holders")
    probe = col("entry")
    partner = col("partner")
    entry = struct(
        struct(*PLACE).alias("place"), "size", "position", *BITMAP_COLUMNS
    ).alias("entry")
    unmatched = entries = entries.select("token", token_freq, entry)
    max_freq = entries.agg(F.max(token_freq)).first()[0] or 0
    covered_freq = 1
    pool_size = _FIRST_POOL
    while covered_freq < max_freq:
        line_hash = xxhash64(probe["place"])
        bucket = when(token_freq <= pool_size, line_hash).otherwise(
            pmod(line_hash, pool_size)
        )
        bucketed = entries.filter(token_freq > covered_freq).groupBy("token", bucket)
        partners = checkpoint_to_parquet(
            bucketed.agg(F.min(probe).alias("partner")).select("token", partner)
        )
        pairs = checkpoint_to_parquet(
            salted_join(
                unmatched.filter(token_freq > covered_freq),
                partners,
                ["token"],
                _TILE_ENTRIES,
            )
            .filter(
                threshold.passes_filters(probe, partner)
                & (partner["place"] < probe["place"])
            )
            .select(probe["place"].alias("place"), partner["place"].alias("earlier"))
            .distinct()
        )
        matched = checkpoint_to_parquet(
            _verified(
                pairs,
                word_sets.filter(token_freq > covered_freq).drop("holders"),
                threshold,
            )
        )
        yield matched.select("place.*")
        unmatched = unmatched.join(matched, probe["place"] == col("place"), "left_anti")
        covered_freq = pool_size
        pool_size = pool_size * _POOL_GROWTH


def _verified(
    pairs: DataFrame, word_sets: DataFrame, threshold: Threshold
) -> DataFrame:
    overlap = size(array_intersect("words", "earlier_words"))
    return (
        salted_join(pairs, word_sets.toDF("earlier", "earlier_words"), ["earlier"])
        .join(word_sets, "place")
        .filter(threshold.reached(overlap, size("words"), size("earlier_words")))
        .select("place")
    )


def _hash_word_sets(lines: pa.Array) -> pa.Array:
    word_hashes, offsets = distinct_word_hashes(lines, levels=np.zeros(1, np.uint8))
    return list_array(offsets, word_hashes.view(np.int64))
