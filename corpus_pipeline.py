"""Training corpus pipeline: filter, deduplicate, decontaminate and pack raw documents.

Each stage takes the Spark session, the previous stage's output and the warehouse directory. All
stages except the last preserve the input columns, whatever their names. Texts are never truncated,
and empty input produces empty output. A row with a null id is treated as the latest document, and
duplicate rows are handled identically until the SimHash stage deduplicates them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from pulsemill.llm.decontamination import drop_contaminated
from pulsemill.llm.documents import unique_column_name
from pulsemill.llm.line_dedup import remove_similar_lines
from pulsemill.llm.packing import pack_documents
from pulsemill.llm.queries import read_labels, read_table, load_word_vocabulary
from pulsemill.llm.simhash import drop_near_duplicates
from pulsemill.llm.toxicity import drop_toxic, fit_dictionaries
from pulsemill.scratch import checkpoint_to_parquet


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents with a model fit on the ``labels`` table. Keeps null and empty texts."""
    labels = read_labels(spark, sf_dir, "toxic")
    return drop_toxic(docs, labels, fit_dictionaries(docs, labels))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines and update ``n_chars`` if present. Keeps all rows."""
    removed_col = unique_column_name(docs)
    cleaned_df = remove_similar_lines(docs, removed_column=removed_col).drop(
        removed_col
    )
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Null and blank texts form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` table item. Keeps null and empty texts."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the chunks with their token ids.

    Null texts are treated as empty.
    """
    return pack_documents(docs, load_word_vocabulary()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("simhash_dedup", simhash_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing to Parquet after each one."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs
