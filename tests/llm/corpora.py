"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pulsemill.llm.documents import key_columns
from tests.support import frame

# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = [
    "doc",
    "variant",
    "_found",
    "start",
    "spans",
    "line",
    "words",
    "key",
    "count",
    "a.b",
]
# Placeholder insults used as synthetic toxic content.
TOXIC_WORDS = ["Snollygoster!", "mumpsimus,", "POLTROON", "nincompoop."]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 2
) -> DataFrame:
    return frame(spark, rows, "doc_id BIGINT, text STRING").coalesce(partitions)


def labels(
    spark: SparkSession, rows: Iterable[Sequence], label_type: str = "INT"
) -> DataFrame:
    return frame(spark, rows, f"doc_id BIGINT, label {label_type}").coalesce(1)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def preserves_conflicting_columns(rows: list) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def random_words(seed: int, length: int, vocabulary: int = 100_000) -> list[str]:
    """Generate random lowercase words."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(length))
    return [
        "w" + str(word_id).translate(str.maketrans("0123456789", "abcdefghij"))
        for word_id in word_ids
    ]


def text(seed: int, length: int) -> str:
    return " ".join(random_words(seed, length))


def insulting(seed: int) -> str:
    words = random_words(seed, 60) + random.Random(seed).choices(TOXIC_WORDS, k=4)
    return " ".join(random.Random(seed).sample(words, len(words)))


def sort_in_corpus_order(docs: DataFrame) -> list[tuple]:
    """Return the distinct (doc_id, text) pairs, sorted by document key."""
    keyed_rows = {
        tuple(row) for row in docs.select(*key_columns(), "doc_id", "text").collect()
    }
    return [row[2:] for row in sorted(keyed_rows, key=lambda row: row[:2])]


def reference_connected_components(nodes: Sequence, has_edge) -> dict:
    """Map each node to the smallest node in its component by testing ``has_edge`` pairwise."""
    components = {}
    for start in sorted(nodes):
        frontier = [] if start in components else [start]
        components.setdefault(start, start)
        while frontier:
            node = frontier.pop()
            neighbours = [
                other
                for other in nodes
                if other not in components and has_edge(node, other)
            ]
            components.update(dict.fromkeys(neighbours, start))
            frontier += neighbours
    return components


def run_sql(warehouse_dir: Path, query: str) -> list[tuple]:
    """Run a DuckDB query over the ``documents`` and ``benchmark`` tables and return sorted rows."""
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.sql(f"CREATE VIEW {name} AS FROM '{warehouse_dir / name}.parquet'")
        return sorted(conn.sql(query).fetchall())
