"""Predefined corpus queries. Each applies one operator to a full table in a warehouse directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string, lit, sha2, size

from pulsemill.llm.decontamination import flag_contaminated
from pulsemill.llm.embeddings import cluster_embeddings
from pulsemill.llm.language import fit_language_model, identify_language
from pulsemill.llm.likelihood import fit_suffix_tree, score_texts
from pulsemill.llm.line_dedup import remove_similar_lines
from pulsemill.llm.packing import pack_documents
from pulsemill.llm.passage_dedup import remove_repeated_passages
from pulsemill.llm.quality import fit_quality_model, score_quality
from pulsemill.llm.search import search
from pulsemill.llm.simhash import simhash_groups
from pulsemill.llm.suffix_dedup import remove_repeated_strings
from pulsemill.llm.tokens import Vocabulary
from pulsemill.llm.toxicity import fit_dictionaries, toxicity_scores

QUALITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read ``doc_id`` and one column of the ``labels`` table, aliased as ``label``."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col(column).alias("label")
    )


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the word-level BPE from ``tokenizer_dir`` (default ``$TOKENIZER_DIR``). EOS is ID 1."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return Vocabulary.from_file(path, end_id=1, word_level=True)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability. A third is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(1, of=3)
    labels = docs.filter(~held_out).select("doc_id", col("lang").alias("label"))
    predictions = identify_language(docs, fit_language_model(docs, labels))
    return predictions.select(
        "doc_id", held_out, "lang_pred", col("lang_score").alias("score")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose word set has a Jaccard similarity of at least 0.8 to an earlier line's."""
    cleaned = remove_similar_lines(read_table(spark, data_dir, "documents"))
    n_removed = size("removed_lines").cast("long").alias("n_removed")
    return cleaned.select("doc_id", n_removed, "removed_lines", "text")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that have an exact or near duplicate in an earlier document."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_removed", _n_spans(), "removed_spans", "text")


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"), load_word_vocabulary()
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score and label. A quarter is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(2, of=4)
    model = fit_quality_model(
        docs, read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    score = col("quality_score")
    predicted = (score >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out, score.alias("score"), predicted
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, either verbatim or reparameterised."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    n_items = size("leaked_items").cast("long").alias("n_items")
    flagged = flag_contaminated(docs, items)
    return flagged.select(
        "doc_id", "contaminated", n_items, "leaked_items", "reparameterised"
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint documents by three-word shingles and cluster them within Hamming distance 2."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity 0.95, cluster and keep flag."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 100-byte substrings and return removal counts and a digest of the rest."""
    cleaned = remove_repeated_strings(read_table(spark, data_dir, "documents"))
    digest = sha2("kept_bytes", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_bytes", "n_removed", _n_spans(), digest)


def toxicity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity score and label. A fifth is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(0, of=5)
    labels = read_labels(spark, data_dir, "toxic").filter(~held_out)
    scores = toxicity_scores(docs, labels, fit_dictionaries(docs, labels))
    return scores.select(
        "doc_id", held_out, "score", col("toxic").cast("int").alias("predicted")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log10 probability with and without context. A fifth is held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(1, of=5)
    model = fit_suffix_tree(docs.filter(~held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matching documents for each benchmark item."""
    return search(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )


def _n_spans() -> Column:
    return size("removed_spans").cast("long").alias("n_spans")


def _is_held_out(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold).alias("held_out")
