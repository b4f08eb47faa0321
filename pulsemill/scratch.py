"""Helpers for checkpointing intermediate results to shared storage to survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from pulsemill.session import is_local_mode, using_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_ROWS = 500_000
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    If none is set, fall back to a temporary directory in local mode and raise an error otherwise.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pulsemill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/pulsemill/{label}-{uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint to avoid recomputation on repeated reads."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet. Use instead of ``pin`` in loops to reset size estimates.

    The upstream shuffle files are never read again, so Spark is set to clean them up immediately.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    with using_settings(spark, _FREE_SHUFFLES):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint and count a narrow DataFrame; hint a broadcast join if small, else sort-merge."""
    checkpointed_df = pin(rows)
    return apply_join_hint(checkpointed_df, checkpointed_df.count())


def apply_join_hint(rows: DataFrame, size: int) -> DataFrame:
    """Hint a broadcast or sort-merge join for a materialized DataFrame with a known row count."""
    return broadcast(rows) if size <= BROADCAST_ROWS else rows.hint("merge")
