"""Incremental sums and exact distinct counts that account for arbitrarily late rows."""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from pulsemill.functions.measures import sum_columns
from pulsemill.periods import collect_event_dates
from pulsemill.scratch import pin
from pulsemill.sources.journal import Journal
from pulsemill.streaming.memory import FORGET_AT, StateRetention


@dataclass(frozen=True)
class IncrementalAggregator:
    """Per key, sums each column in ``sums`` and counts the unique IDs in each ``distinct`` column.

    Spark does not support distinct counts on a stream, so state only detects each ID's first
    occurrence, and each batch's sums and new IDs are journaled. Map-side aggregation runs before
    any shuffle, so a high-volume account does not cause skew.
    """

    by: tuple[str, ...]
    sums: tuple[str, ...]
    distinct: tuple[str, ...]

    def updates(self, df: DataFrame, retention: StateRetention) -> DataFrame:
        """Return an update-mode stream of increments, IDs known to be ``new``, and unchecked IDs."""
        first_occurrences = (
            retention.recent(df.filter(self._has_id()))
            .groupBy(FORGET_AT, *self.by, *self.distinct)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("new"))
            .filter("new")
            .drop(FORGET_AT)
        )
        unchecked_ids = [
            when(~retention.holds(), col(name)).alias(name) for name in self.distinct
        ]
        stateless_rows = retention.passing(df).select(
            *self.by, *self.sums, *unchecked_ids
        )
        return stateless_rows.unionByName(first_occurrences, allowMissingColumns=True)

    def changes(self, updates: DataFrame, ids_path: str, batch_id: int) -> DataFrame:
        """Return the per-key deltas for a batch of updates, and journal its new IDs at ``ids_path``."""
        key_columns = [*self.by, *self.distinct]
        batch_df = pin(
            updates.groupBy(*key_columns, "new").agg(*sum_columns(self.sums))
        )
        id_journal = Journal(
            batch_df.sparkSession,
            ids_path,
            batch_df.select(key_columns).schema.toDDL(),
            large=True,
        )
        candidate_ids = batch_df.filter(self._has_id())
        expired_dates = (
            collect_event_dates(candidate_ids.filter(col("new").isNull()))
            if batch_id
            else []
        )
        new_ids = candidate_ids.select(key_columns)
        if expired_dates:
            stored_ids = id_journal.through(batch_id - 1, expired_dates).alias("stored")
            join_conditions = [
                col(f"new.{name}").eqNullSafe(col(f"stored.{name}"))
                for name in key_columns
            ]
            new_ids = pin(
                new_ids.alias("new").join(stored_ids, join_conditions, "left_anti")
            )
        id_journal.record(new_ids, batch_id)
        distinct_increments = [
            col(name).isNotNull().cast("bigint").alias(name) for name in self.distinct
        ]
        sum_deltas = batch_df.select(*self.by, *self.sums)
        return self.add_up(
            sum_deltas.unionByName(
                new_ids.select(*self.by, *distinct_increments), allowMissingColumns=True
            )
        )

    def add_up(self, deltas: DataFrame) -> DataFrame:
        """Aggregate the deltas of any number of batches into one row per key."""
        return deltas.groupBy(*self.by).agg(*sum_columns(self.sums + self.distinct))

    def _has_id(self) -> Column:
        return reduce(operator.or_, (col(name).isNotNull() for name in self.distinct))
