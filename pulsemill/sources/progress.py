"""Per-file progress tracking for incremental loads of the logs.

A single high-water mark would miss rows in a file that lands after a load but has earlier arrival
times. A manifest therefore stores one high-water mark per file.
"""

from collections import defaultdict
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from pulsemill.functions.times import timestamp_literal
from pulsemill.scratch import pin
from pulsemill.sources.journal import Journal
from pulsemill.sources.landing import (
    FILE_COLUMNS,
    FILE_SCHEMA,
    list_files,
    read_files,
    validate_and_read_files,
)
from pulsemill.sources.warehouse import Warehouse

# ``next_arrival`` is the earliest arrival time of the file's pending rows, or null if none remain.
_MANIFEST_SCHEMA = (
    f"{FILE_SCHEMA}, loaded_until TIMESTAMP_NTZ, next_arrival TIMESTAMP_NTZ"
)


class ChangedFileError(RuntimeError):
    """A file was rewritten after being loaded, so its new rows cannot be identified."""


class IncrementalBatch(NamedTuple):
    """The ``rows`` to load, the number of source ``files`` and their manifest ``entries``."""

    rows: DataFrame
    files: int
    entries: DataFrame


def open_file_manifest(spark: SparkSession, path: str) -> Journal:
    """Open a manifest with one batch per load. Load cutoff times must be non-decreasing."""
    return Journal(spark, path, _MANIFEST_SCHEMA, _get_latest_entries)


def read_incremental_batch(
    warehouse: Warehouse, log_name: str, manifest_df: DataFrame, until: datetime
) -> IncrementalBatch:
    """Read the log rows that arrived before ``until`` and are not yet covered by the manifest.

    Only new files and files known to contain such rows are opened.
    """
    warehouse.require_append_only(log_name)
    spark = warehouse.spark
    arrived_at = col("arrived_at")
    loaded_files_df = _get_latest_entries(manifest_df).withColumnRenamed(
        "file_bytes", "loaded_bytes"
    )
    size_changed = (col("file_bytes") != col("loaded_bytes")).alias("changed")
    files_df = list_files(spark, warehouse.path(log_name)).join(
        loaded_files_df, "file", "left"
    )
    has_pending_rows = col("next_arrival") < timestamp_literal(until)
    pending_files_df = pin(
        files_df.filter(col("loaded_until").isNull() | has_pending_rows | size_changed)
    )

    files_by_watermark = defaultdict(list)
    for row in pending_files_df.select(
        "file", size_changed, col("loaded_until").cast("string")
    ).collect():
        if row.changed:
            raise ChangedFileError(f"{row.file} has changed since it was loaded")
        files_by_watermark[row.loaded_until].append(row.file)
    file_count = sum(map(len, files_by_watermark.values()))
    new_rows_df = validate_and_read_files(
        spark, log_name, files_by_watermark.pop(None, [])
    )
    resumed_dfs = (
        read_files(spark, log_name, files).filter(
            arrived_at >= timestamp_literal(datetime.fromisoformat(watermark))
        )
        for watermark, files in files_by_watermark.items()
    )
    events_df = reduce(DataFrame.union, resumed_dfs, new_rows_df)

    remaining_by_file = events_df.filter(
        arrived_at >= timestamp_literal(until)
    ).groupBy("file")
    entries = pending_files_df.select(
        *FILE_COLUMNS, timestamp_literal(until).alias("loaded_until")
    ).join(
        remaining_by_file.agg(F.min(arrived_at).alias("next_arrival")), "file", "left"
    )
    with_date_df = events_df.withColumn("event_date", col("event_time").cast("date"))
    return IncrementalBatch(
        with_date_df.filter(arrived_at < timestamp_literal(until)).drop("file"),
        file_count,
        entries,
    )


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    latest = F.max(struct("loaded_until", "file_bytes", "next_arrival")).alias("latest")
    return entries.groupBy("file").agg(latest).select("file", "latest.*")
