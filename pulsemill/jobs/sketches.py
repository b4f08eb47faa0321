"""Precomputed daily user sketches, so that rolling distinct counts avoid rescanning events."""

from pyspark.sql import DataFrame

from pulsemill.operators.sketches import daily_user_sketches
from pulsemill.periods import ALL_DATES, Days
from pulsemill.sources.tables import DATE_PARTITION_COLUMNS, Table
from pulsemill.sources.warehouse import Warehouse


def store_user_sketches(
    warehouse: Warehouse, target: str, days: Days = ALL_DATES
) -> DataFrame:
    """Write one user sketch per service and date, and return all stored sketches."""
    table = Table(
        warehouse.spark,
        target,
        "service STRING, event_date DATE, sketch BINARY",
        DATE_PARTITION_COLUMNS,
    )
    table.replace_partitions(daily_user_sketches(*warehouse.logs(days)))
    return table.read()
