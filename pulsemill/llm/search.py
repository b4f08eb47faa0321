"""Ranked lexical search: retrieve the top-k documents of a corpus for each query by BM25.

Documents are reduced to the terms that appear in the queries. Each task then builds tries over its
own partition and finds the local top k for every query, so only those candidates are shuffled.
Scores are integers, which makes ties exact.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    desc,
    explode,
    expr,
    monotonically_increasing_id,
    row_number,
    size,
)

from pulsemill.llm.documents import text_or_empty
from pulsemill.llm.ragged import lengths_to_offsets, parent_indices, run_offsets
from pulsemill.llm.term_trie import TopKDocuments, TermTrie
from pulsemill.llm.texts import (
    byte_view,
    batch_by_size,
    list_array,
    split_words,
    text_chunks,
)
from pulsemill.scratch import checkpoint_to_parquet

# Approximate size of a query set in characters. Each set takes one pass over the corpus.
QUERY_SET_CHARS = 1 << 18
# Cell budget (documents x terms) that limits the number of documents per trie.
TRIE_CELLS = 1 << 24
# Byte lookup table that lowercases ASCII letters and maps ASCII term separators to spaces.
_TERM_NORMALIZATION_TABLE = np.frombuffer(
    bytes(n if n > 127 or chr(n).isalnum() else ord(" ") for n in range(256)).lower(),
    np.uint8,
)
_TERM_VECTOR_SCHEMA = "doc_id long, length long, terms array<int>, counts array<int>"
_QUERY_ID_SCHEMA = pa.schema({"query": pa.int64(), "item_id": pa.int64()})
_HITS_SCHEMA = "query long, item_id long, doc_id long, score long"


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return the exact top ``k`` documents for each row of ``queries`` (``item_id``, ``text``).

    The output columns are ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``. Terms are runs
    of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. For N documents with
    L terms in total, a term with document frequency df has weight
    floor(1000 ln((2N + 2) / (2 df + 1))). A document of n terms has length norm
    m = 10 + 90 n N div L. Each distinct query term with term frequency tf in the document adds its
    weight times 10^9 tf div (1000 tf + 8 m).

    Only positive scores are returned, and ties are broken by ascending ID, nulls last. Texts are
    never truncated. A null text has no terms, and texts without terms do not count towards N.
    Every row of ``docs`` is a document, so duplicate rows are counted and ranked separately.
    Queries are deduplicated by ID and text; those that share only an ID are ranked independently.
    If either table is empty, the result is empty. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("At least one document per query must be asked for")
    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    distinct_queries = queries.select(
        col("item_id").cast("long"), text_or_empty()
    ).distinct()
    query_rows = checkpoint_to_parquet(
        distinct_queries.withColumn("query", monotonically_increasing_id())
    ).toLocalIterator()
    query_sets = batch_by_size(
        query_rows, QUERY_SET_CHARS, lambda query: len(query.text) + 1
    )
    empty_hits = docs.sparkSession.createDataFrame([], _HITS_SCHEMA).limit(0)
    hits = reduce(
        DataFrame.union,
        (_search_query_set(texts, query_set, k) for query_set in query_sets),
        empty_hits,
    )
    rank_window = Window.partitionBy("query").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    ranked = hits.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
    return ranked.select("item_id", "rank", "doc_id", "score")


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize non-null texts into a flat array of terms and each text's offset into it."""
    data, offsets = byte_view(texts)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(_TERM_NORMALIZATION_TABLE.take(data)),
    ]
    return split_words(pa.Array.from_buffers(pa.large_string(), len(texts), buffers))


def _search_query_set(texts: DataFrame, queries: list[Row], k: int) -> DataFrame:
    """Return each partition's top ``k`` hits for every query in the set."""
    words, offsets = split_terms(pa.array([query.text for query in queries]))
    encoded = words.dictionary_encode()
    vectors = checkpoint_to_parquet(_build_term_vectors(texts, encoded.dictionary))
    n_docs, n_terms = vectors.agg(count_if(col("length") > 0), F.sum("length")).first()
    doc_counts = (
        vectors.select(explode("terms").alias("term")).groupBy("term").count().toArrow()
    )
    doc_freqs = np.zeros(len(encoded.dictionary), np.int64)
    doc_freqs[doc_counts["term"].to_numpy()] = doc_counts["count"].to_numpy()

    terms_by_freq = np.argsort(-doc_freqs, kind="stable")
    term_to_column = terms_by_freq.argsort()
    weights = np.array(
        [
            _idf_weight(n_docs, doc_freq)
            for doc_freq in doc_freqs[terms_by_freq].tolist()
        ],
        np.int64,
    )
    query_terms = list(
        map(
            np.unique,
            np.split(term_to_column[encoded.indices.to_numpy()], offsets[1:-1]),
        )
    )
    query_ids = pa.RecordBatch.from_pylist(
        [query.asDict() for query in queries], _QUERY_ID_SCHEMA
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = [TopKDocuments(k) for _ in query_terms]
        for trie in _build_tries(batches, term_to_column):
            for terms, top_k in zip(query_terms, results):
                trie.search(terms, weights[terms], top_k)
        scores, doc_ids, has_id = np.concatenate([top_k.rows for top_k in results]).T
        hits = query_ids.take(
            parent_indices(lengths_to_offsets([len(top_k.rows) for top_k in results]))
        )
        hits = hits.append_column("doc_id", pa.array(doc_ids, mask=has_id == 0))
        yield hits.append_column("score", pa.array(scores))

    norm = expr(f"10 + CAST(90 * length AS DECIMAL(18)) * {n_docs} div {n_terms or 1}")
    matching_docs = vectors.filter(size("terms") > 0).withColumn("norm", norm)
    return matching_docs.mapInArrow(search_partition, _HITS_SCHEMA)


def _idf_weight(n_docs: int, doc_freq: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))


def _build_term_vectors(texts: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return each text's ``length`` in terms, its in-vocabulary ``terms`` and their ``counts``."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            words, offsets = split_terms(chunk["text"])
            term_ids = pc.index_in(words, value_set=vocabulary).fill_null(-1).to_numpy()
            occurrences = np.sort(
                (parent_indices(offsets) << 32 | term_ids)[term_ids >= 0]
            )
            runs = run_offsets(occurrences)
            postings = occurrences[runs[:-1]]
            doc_offsets = (postings >> 32).searchsorted(np.arange(len(offsets)))
            list_columns = [
                list_array(doc_offsets, values.astype(np.int32))
                for values in (postings, np.diff(runs))
            ]
            columns = [chunk["doc_id"], np.diff(offsets), *list_columns]
            yield pa.record_batch(columns, ["doc_id", "length", "terms", "counts"])

    return texts.mapInArrow(count_terms, _TERM_VECTOR_SCHEMA)


def _build_tries(
    batches: Iterator[pa.RecordBatch], term_to_column: np.ndarray
) -> Iterator[TermTrie]:
    block_size = TRIE_CELLS // (len(term_to_column) + 1) + 1
    for block in (
        batch[start : start + block_size]
        for batch in batches
        for start in range(0, len(batch), block_size)
    ):
        terms, term_freqs = (
            block[name].flatten().to_numpy() for name in ("terms", "counts")
        )
        rows = parent_indices(
            lengths_to_offsets(block["terms"].value_lengths().to_numpy())
        )
        counts = np.zeros(
            (len(block), len(term_to_column)), np.min_scalar_type(term_freqs.max())
        )
        counts[rows, term_to_column[terms]] = term_freqs
        doc_ids = block["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        has_id = np.asarray(block["doc_id"].is_valid())
        yield TermTrie(counts, block["norm"].to_numpy(), doc_ids, has_id)
