"""User tables: sessions, and a lifetime registry that lets reports avoid full-history scans."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pulsemill.operators.lifetimes import (
    LIFETIMES_SCHEMA,
    enrich_lifetimes,
    compute_user_lifetimes,
    merge_lifetimes,
)
from pulsemill.operators.sessions import (
    SESSION_TIMEOUT,
    SESSION_SCHEMA,
    sessionize_events,
)
from pulsemill.sources.journal import JournalHead, Journal
from pulsemill.sources.progress import open_file_manifest, read_incremental_batch
from pulsemill.sources.schemas import FEED, MESSAGES
from pulsemill.sources.versions import VersionedPartitionedTable
from pulsemill.sources.warehouse import Warehouse


def open_user_registry(spark: SparkSession, path: str) -> Journal:
    """Open the table that ``merge_user_registry`` maintains at ``path``."""
    return Journal(
        spark, f"{path}/users", LIFETIMES_SCHEMA, merge_lifetimes, large=True
    )


def merge_user_registry(
    warehouse: Warehouse, target: str, until: datetime
) -> DataFrame:
    """Incrementally merge events that arrived before ``until`` into the user registry.

    A manifest tracks progress per file. Each load reads only new and partially merged files,
    processes late-arriving files in full, and does not depend on files that are fully merged.

    A load writes only the affected users and manifest entries, and both become visible atomically
    when the batch is published. Reruns and retries therefore never double-count rows. Returns all
    users.
    """
    registry = open_user_registry(warehouse.spark, target)
    manifest = open_file_manifest(warehouse.spark, f"{target}/files")
    head = registry.head()
    next_head = JournalHead(head.batch_id + 1, max(until, head.until))
    progress_df = manifest.through(head.batch_id)
    feed_batch, message_batch = (
        read_incremental_batch(warehouse, log, progress_df, next_head.until)
        for log in (FEED, MESSAGES)
    )
    if feed_batch.files or message_batch.files:
        registry.record(
            compute_user_lifetimes(feed_batch.rows, message_batch.rows),
            next_head.batch_id,
        )
        manifest.record(
            feed_batch.entries.union(message_batch.entries), next_head.batch_id
        )
        registry.publish(next_head)
    return enrich_lifetimes(registry.read())


def open_session_table(spark: SparkSession, path: str) -> VersionedPartitionedTable:
    """Open the table that ``store_sessions`` maintains at ``path``, partitioned by start date."""
    return VersionedPartitionedTable(
        spark, path, f"{SESSION_SCHEMA}, event_date DATE", large=True
    )


def store_sessions(
    warehouse: Warehouse, target: str, longest_pause: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Sessionize each user's events across both logs and overwrite the target table.

    Late events can merge two sessions and renumber all later ones, so every partition is replaced
    in a single commit. Returns the stored sessions.
    """
    table = open_session_table(warehouse.spark, target)
    base_version = table.version()
    sessions_df = sessionize_events(*warehouse.logs(), longest_pause)
    dated_df = sessions_df.withColumn("event_date", col("start_ts").cast("date"))
    table.replace_days(dated_df, base_version, emptied=table.days(base_version))
    return table.read().drop("event_date")
