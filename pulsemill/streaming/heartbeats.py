"""Heartbeats that advance a stream's time while a source log is idle."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pulsemill.functions.times import timestamp_literal
from pulsemill.sources.tables import Table
from pulsemill.sources.warehouse import Warehouse


class HeartbeatLog:
    """Heartbeats for the stream in ``folder``. Each signals that all earlier arrivals have landed."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.table = Table(spark, f"{folder}/heartbeats", "arrived_at TIMESTAMP_NTZ")

    def send(self, now: datetime) -> None:
        """Append a heartbeat with the timestamp ``now``."""
        self.table.append(
            self.spark.range(0, 1, 1, 1).select(
                timestamp_literal(now).alias("arrived_at")
            )
        )

    def stream(self) -> DataFrame:
        """Return existing and future heartbeats as a stream of ``arrived_at`` timestamps."""
        reader = self.spark.readStream.schema(self.table.schema)
        return reader.parquet(f"{self.table.path}/*.parquet")


def send_heartbeat(warehouse: Warehouse, folder: str, now: datetime) -> None:
    """Notify the stream in ``folder`` that all rows that arrived before ``now`` have landed."""
    HeartbeatLog(warehouse.spark, folder).send(now)
