"""A table of numbered batches with tiered compaction, so write cost scales with batch size.

Batches are stored in slots that work like the digits of a base-8 counter. Most batches write only
their own rows to a free slot. Every 8th batch is compacted with the previous seven and promoted one
level, every 64th two levels, and so on. Each date therefore has at most seven directories per
level, and each row is rewritten once per level.

Writes never touch a live slot, and a slot is reused only after its rows have been compacted into a
higher level. A batch can therefore be retried after failing at any point, with no cleanup needed.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from pulsemill.operators.shapes import create_literal_df
from pulsemill.sources.tables import DATE_PARTITION_COLUMNS, Table

FAN_IN = 8


class JournalHead(NamedTuple):
    """The latest batch visible to readers and its high-water mark, if any."""

    batch_id: int = -1
    until: datetime = datetime.min


@dataclass(frozen=True)
class Journal:
    """Batches of rows matching ``schema``, partitioned by ``event_date`` if that column exists.

    ``combine`` merges the rows of several batches, and must give the same result regardless of how
    the batches are grouped. See ``Table`` for ``large``.
    """

    spark: SparkSession
    path: str
    schema: str
    combine: Callable[[DataFrame], DataFrame] = lambda rows: rows
    large: bool = False

    def record(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch. Batch IDs start at 0, and empty batches must be recorded too."""
        ids_to_compact = _live_batch_ids(batch_id - 1) - _live_batch_ids(batch_id)
        if ids_to_compact:
            rows = self.combine(
                self._of_batches(self._table.read(), ids_to_compact).unionByName(rows)
            )
        rows = rows.withColumn("batch_id", lit(batch_id).cast("bigint"))
        slot = _slot_for_batch(batch_id)
        if DATE_PARTITION_COLUMNS[0] in self._table.partition_by:
            self._table.replace_partitions(rows.withColumn("slot", lit(slot)))
        else:
            # Overwriting the whole slot clears a failed attempt's output even if the retry is empty.
            slot_path = f"{self._table.path}/slot={slot}"
            Table(self.spark, slot_path, f"{self.schema}, batch_id BIGINT").replace(
                rows
            )

    def through(self, batch_id: int, days: Collection[date] | None = None) -> DataFrame:
        """Return uncombined rows up to and including ``batch_id``, optionally only for ``days``."""
        stored_df = self._table.read() if days is None else self._table.read_days(days)
        return self._of_batches(stored_df, _live_batch_ids(batch_id))

    def publish(self, head: JournalHead) -> None:
        """Make a fully written batch visible to readers."""
        row = head.batch_id, str(head.until), head.batch_id % 2
        self._heads.replace_partitions(
            create_literal_df(self.spark, [row], self._heads.schema)
        )

    def head(self) -> JournalHead:
        """Return the latest published batch."""
        rows = self._heads.read().collect()
        return max(
            [
                JournalHead(),
                *(
                    JournalHead(row.batch_id, datetime.fromisoformat(row.until))
                    for row in rows
                ),
            ]
        )

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the combined rows of all published batches, optionally only for ``days``."""
        return self.combine(self.through(self.head().batch_id, days))

    @cached_property
    def _table(self) -> Table:
        date_columns = (
            DATE_PARTITION_COLUMNS
            if DATE_PARTITION_COLUMNS[0] in StructType.fromDDL(self.schema).names
            else ()
        )
        schema = f"{self.schema}, batch_id BIGINT, slot INT"
        return Table(
            self.spark, f"{self.path}/rows", schema, (*date_columns, "slot"), self.large
        )

    @cached_property
    def _heads(self) -> Table:
        schema = "batch_id BIGINT, until STRING, slot INT"
        return Table(self.spark, f"{self.path}/head", schema, ("slot",))

    @staticmethod
    def _of_batches(stored_df: DataFrame, batch_ids: set[int]) -> DataFrame:
        """Filter by slot and batch ID, as a reused slot keeps stale rows for untouched dates."""
        is_live = col("slot").isin(*map(_slot_for_batch, batch_ids)) & col(
            "batch_id"
        ).isin(*batch_ids)
        return stored_df.filter(is_live).drop("batch_id", "slot")


def _level_and_digit(count: int) -> tuple[int, int]:
    """Return the position and value of the lowest non-zero base-``FAN_IN`` digit of ``count``."""
    level = 0
    while count % FAN_IN == 0:
        level, count = level + 1, count // FAN_IN
    return level, count % FAN_IN


def _slot_for_batch(batch_id: int) -> int:
    level, digit = _level_and_digit(batch_id + 1)
    return level * FAN_IN + digit


def _live_batch_ids(batch_id: int) -> set[int]:
    """Return the batch IDs whose slots hold all data through ``batch_id`` exactly once."""
    live_ids = set()
    while batch_id >= 0:
        live_ids.add(batch_id)
        batch_id -= FAN_IN ** _level_and_digit(batch_id + 1)[0]
    return live_ids
