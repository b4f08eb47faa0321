"""Streaming ingestion of text exports."""

from pyspark.sql import DataFrame

from pulsemill.jobs.ingestion import EventStore
from pulsemill.sources.exports import ExportFormat
from pulsemill.sources.warehouse import Warehouse
from pulsemill.streaming.pace import (
    CATCH_UP,
    Pace,
    get_checkpoint_path,
    foreach_batch_with_aqe,
)


def follow_exports(
    warehouse: Warehouse, target: str, service: ExportFormat, pace: Pace = CATCH_UP
) -> DataFrame:
    """Ingest each delivered export into the event store exactly once, even if it is redelivered.

    Loaded exports are tracked in the ledger rather than in streaming state, so this stream can
    alternate with batch loads into the same store. Returns the ledger.
    """
    store = EventStore(warehouse.spark, target)
    deliveries = warehouse.stream(service.deliveries, pace.files_per_batch).drop(
        "landed_at"
    )
    sink = foreach_batch_with_aqe(
        deliveries, lambda batch_df, _: store.add_exports(batch_df, service)
    )
    pace.run(warehouse.spark, get_checkpoint_path(target, service.deliveries), sink)
    return store.ledger(service).read()
