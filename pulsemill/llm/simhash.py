"""Near-duplicate detection by SimHash (Charikar, 2002) and pigeonhole blocks (Manku et al., 2007)."""

from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    row_number,
    struct,
    xxhash64,
)

from pulsemill.llm.components import component_roots
from pulsemill.llm.documents import (
    filter_by_keys,
    key_columns,
    unique_column_name,
    exclude_by_keys,
)
from pulsemill.llm.ragged import lengths_to_offsets, parent_indices, ranges
from pulsemill.llm.texts import (
    hash_strings,
    list_array,
    map_texts,
    limit_arrow_batch_size,
    split_words,
)
from pulsemill.scratch import checkpoint_to_parquet

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def fingerprint(shingle_words: int = 3) -> Column:
    """Compute the text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    A to Z are lowercased, words are split on ASCII whitespace, and repeated shingles count each
    time. A text shorter than ``shingle_words`` is a single shingle; one with no words gives zero.
    """
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def find_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = 256
) -> DataFrame:
    """Find all pairs (``high``, ``low``) of distinct fingerprints within ``max_distance`` bits.

    The bits are split into ``max_distance + 2`` blocks, so a similar pair matches on at least two
    blocks and shares their bucket. Buckets larger than ``bucket_limit`` are split recursively on
    their remaining bits, which bounds the self-join without missing any pair. The result may
    contain duplicate pairs.
    """
    # A bucket above this size has a free bit for every block, so splitting always makes progress.
    max_bucket_size = max(bucket_limit, 2 << max_distance)
    bucket_key = ["mask", "bits"]
    pending = fingerprints.select("fingerprint", lit(0).alias("mask"))
    masks = [0]
    bounded_buckets = []
    while masks:
        bucketed = _explode_into_buckets(pending, masks, max_distance)
        oversized = checkpoint_to_parquet(
            bucketed.groupBy(bucket_key).count().filter(col("count") > max_bucket_size)
        )
        bounded_buckets.append(bucketed.join(oversized, bucket_key, "left_anti"))
        pending = bucketed.join(oversized, bucket_key, "left_semi")
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
    bucketed = reduce(DataFrame.unionByName, bounded_buckets)
    high, low = col("high"), col("low")
    return (
        bucketed.withColumnRenamed("fingerprint", "high")
        .join(bucketed.withColumnRenamed("fingerprint", "low"), bucket_key)
        .filter((high > low) & (bit_count(high.bitwiseXOR(low)) <= max_distance))
        .select(high, low)
    )


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` per row.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the minimum ID in the connected component. Fingerprints are deduplicated
    before the search. Null and blank texts have fingerprint zero and are clustered like any other.
    Duplicate rows each get the same result. Rows with a null ID are clustered too, and a component
    of only such rows has a null ``component_id``. Texts are never truncated. Empty input gives
    empty output, and other columns are ignored.
    """
    fingerprints = _build_fingerprint_table(docs, shingle_words)
    groups = _group_fingerprints(fingerprints, max_distance)
    min_ids = groups.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    components = groups.join(min_ids, "root").select("fingerprint", "component_id")
    return fingerprints.join(components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one unchanged row per ``simhash_groups`` cluster, from its first document.

    If that document has duplicate rows, a hash of the full row is the deterministic tie-breaker.
    Only those rows are ranked; all others are kept or dropped by key.
    """
    fingerprints = _build_fingerprint_table(docs, shingle_words)
    canonical_keys = (
        _group_fingerprints(fingerprints, max_distance)
        .groupBy("root")
        .agg(F.min("key").alias("key"))
    )
    duplicate_keys = checkpoint_to_parquet(
        fingerprints.groupBy("key")
        .agg(count("*").alias("copies"))
        .join(canonical_keys.hint("merge"), "key", "left")
        .select("key.*", "copies", col("root").isNotNull().alias("stays"))
        .filter("copies > 1 OR NOT stays")
    )
    return exclude_by_keys(docs, duplicate_keys).union(
        _deduplicate_by_key(filter_by_keys(docs, duplicate_keys.filter("stays")))
    )


def _deduplicate_by_key(docs: DataFrame) -> DataFrame:
    temp_col = unique_column_name(docs)
    keyed = docs.withColumn(temp_col, struct(*key_columns()))
    window = Window.partitionBy(temp_col).orderBy(xxhash64(struct("*").cast("string")))
    return (
        keyed.withColumn(temp_col, row_number().over(window))
        .filter(col(temp_col) == 1)
        .drop(temp_col)
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, offsets = split_words(pc.ascii_lower(texts))
    lengths = np.diff(offsets)
    shingle_counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
    text_indices = parent_indices(lengths_to_offsets(shingle_counts))
    widths = np.minimum(lengths, shingle_words)[text_indices]
    shingle_tokens = words.cast(pa.string()).take(
        ranges(ranges(offsets[:-1], shingle_counts), widths)
    )
    hashes = hash_strings(
        pc.binary_join(list_array(lengths_to_offsets(widths), shingle_tokens), " "),
        seed=42,
    )
    majority_bits = np.empty((len(texts), 8), np.uint8)
    for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histogram = np.bincount(
            text_indices << 8 | values, minlength=len(texts) << 8
        ).reshape(-1, 256)
        majority_bits[:, byte_index] = np.packbits(
            2 * (histogram @ _BITS_OF_BYTE) > shingle_counts[:, None]
        )
    return pa.array(majority_bits.view(np.int64).ravel())


def _build_fingerprint_table(docs: DataFrame, shingle_words: int) -> DataFrame:
    key = struct(*key_columns()).alias("key")
    with limit_arrow_batch_size(docs.sparkSession):
        return checkpoint_to_parquet(
            docs.select("doc_id", key, fingerprint(shingle_words).alias("fingerprint"))
        )


def _group_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return the minimum ``doc_id`` and ``key`` and the component ``root`` per fingerprint."""
    min_aggs = [F.min(name).alias(name) for name in ("doc_id", "key")]
    distinct = checkpoint_to_parquet(fingerprints.groupBy("fingerprint").agg(*min_aggs))
    roots = component_roots(find_similar_fingerprints(distinct, max_distance)).toDF(
        "fingerprint", "root"
    )
    with_roots = distinct.join(roots, "fingerprint", "left")
    return with_roots.withColumn("root", coalesce("root", "fingerprint"))


def _explode_into_buckets(
    fingerprints: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    """Explode each fingerprint into one row per expanded ``mask``, with its masked ``bits``."""
    expansions = [lit(_expand_mask(mask, max_distance)) for mask in masks]
    expanded_masks = map_from_arrays(
        lit(np.array(masks, np.int64)), array(*expansions)
    )[col("mask")]
    exploded = fingerprints.select("fingerprint", explode(expanded_masks).alias("mask"))
    return exploded.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))


def _expand_mask(mask: int, max_distance: int) -> np.ndarray:
    """Split the bits outside ``mask`` into blocks and extend ``mask`` with each pair of blocks."""
    free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    n_blocks = max_distance + 2
    blocks = [sum(free_bits[start::n_blocks]) for start in range(n_blocks)]
    pair_masks = [left | right for left, right in combinations(blocks, 2)]
    return np.array(pair_masks, np.uint64).view(np.int64) | mask
