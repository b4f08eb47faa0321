"""Checkpointed watermarks and the quarantine table for late rows.

Spark drops rows whose bucket has closed and only reports their count. Here, the batch that drops a
row also writes it to the quarantine table before committing. After any stop and retry, every row
read therefore appears exactly once, either in its bucket or in quarantine.
"""

import json
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, when

from pulsemill.functions.times import EPOCH, timestamp_literal
from pulsemill.sources.files import read_text
from pulsemill.sources.schemas import FEED, SCHEMAS
from pulsemill.sources.tables import Table

# Either the row reached the collector after its deadline, or it was on time but its file was late.
ARRIVED_LATE = "arrived_late"
LANDED_LATE = "landed_late"
_QUARANTINE_SCHEMA = f"""
    {SCHEMAS[FEED]}, receiver_id BIGINT, service STRING, event_date DATE, ts TIMESTAMP_NTZ,
    reason STRING, closed_until TIMESTAMP_NTZ, batch_id BIGINT"""


@dataclass(frozen=True)
class WatermarkLog:
    """Reads the watermarks stored in a stream's ``checkpoint``.

    Each watermark is written before its batch runs and is reused if the batch is replayed. A
    watermark computed independently could diverge from Spark's after a restart; this one cannot.
    """

    spark: SparkSession
    checkpoint: str

    def before(self, batch_id: int) -> datetime:
        """Return the time up to which (inclusive) buckets had closed when the batch started."""
        if batch_id == 0:
            return EPOCH
        offset_log_entry = read_text(
            self.spark, f"{self.checkpoint}/offsets/{batch_id - 1}"
        )
        _version, metadata, *_offsets = offset_log_entry.splitlines()
        return EPOCH + timedelta(milliseconds=json.loads(metadata)["batchWatermarkMs"])


def get_quarantine_reason(deadline: Column, closed_until: datetime) -> Column:
    """Return why a row missed the bucket that closes at ``deadline``, or null if it was on time."""
    arrived_late = when(col("arrived_at") >= deadline, ARRIVED_LATE)
    return arrived_late.when(deadline <= timestamp_literal(closed_until), LANDED_LATE)


def quarantine_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of rows that the stream in ``folder`` read too late for their bucket ``ts``.

    Each row records its ``reason`` and the time up to which buckets had closed when it was read.
    """
    return Table(
        spark, f"{folder}/too_late", _QUARANTINE_SCHEMA, ("batch_id",), large=True
    )
