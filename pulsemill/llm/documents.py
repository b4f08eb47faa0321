"""Document keys, and helpers for joining operator results back to the input rows.

A document is a distinct pair of id and text, so duplicate rows are one document and share its
result. Documents are ordered by id, nulls last, and then by a hash of the text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from pulsemill.scratch import apply_join_hint, checkpoint_to_parquet

DOC_KEY = ["doc", "variant"]
DOC_KEY_SCHEMA = "doc long, variant int"
_MAX_DOC_ID = 2**63 - 1


def key_columns() -> list[Column]:
    """Return the two non-null columns that identify and order documents."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))
    return [doc_id.alias("doc"), F.hash("text").alias("variant")]


def text_or_empty() -> Column:
    return coalesce("text", lit("")).alias("text")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key and text, replacing null text with an empty string."""
    return docs.select(*key_columns(), text_or_empty())


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    name = "_found"
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name


def join_doc_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Add columns to ``docs`` from ``results``, which has at most one row per document key.

    ``build_columns`` receives that row as a struct, or null if there is no match. Results are
    unbounded in number and size, so this uses a sort-merge join, which can spill to disk. The key is
    computed before the shuffle, so the text is shuffled only if the caller reads it downstream.
    """
    key_col = unique_column_name(docs)
    keyed_docs = docs.withColumn(key_col, struct(*key_columns()))
    result_col = unique_column_name(keyed_docs)
    join_condition = [
        col(key_col)[field] == col(result_col)[field] for field in DOC_KEY
    ]
    result_structs = results.select(struct("*").alias(result_col)).hint("merge")
    return (
        keyed_docs.join(result_structs, join_condition, "left")
        .withColumns(build_columns(col(result_col)))
        .drop(key_col, result_col)
    )


def exclude_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose document key is not in ``keys``."""
    return _join_on_keys(docs, keys, "left_anti")


def filter_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose document key is in ``keys``."""
    return _join_on_keys(docs, keys, "left_semi")


def _join_on_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Join on the document key, counting ``keys`` and broadcasting them if few to avoid shuffling texts."""
    key_col = unique_column_name(docs)
    join_condition = [
        col(key_col)[field] == column for field, column in zip(DOC_KEY, key_columns())
    ]
    distinct_keys = checkpoint_to_parquet(
        keys.select(struct(*DOC_KEY).alias(key_col)).distinct()
    )
    return docs.join(
        apply_join_hint(distinct_keys, distinct_keys.count()), join_condition, how
    )
