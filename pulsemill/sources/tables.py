"""Plain Parquet output tables with support for idempotent writes."""

from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from pulsemill.periods import collect_event_dates
from pulsemill.scratch import pin
from pulsemill.sources.files import (
    has_data,
    isolated_attempt_options,
    list_visible_names,
)
from pulsemill.sources.schemas import validate_columns

DATE_PARTITION_COLUMNS = ("event_date",)
DATE_PARTITION_PREFIX = "event_date="
_SMALL_WRITE_TASKS = 8


@dataclass(frozen=True)
class Table:
    """A Parquet directory with a declared schema. It reads as empty until the first write.

    Set ``large`` when partition size grows with traffic, so that the number of write tasks scales
    with the data. Otherwise each write produces one file per partition.

    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ()
    large: bool = False

    @property
    def columns(self) -> list[str]:
        """The declared column names."""
        return StructType.fromDDL(self.schema).names

    def read(self) -> DataFrame:
        """Read all rows."""
        return self.read_folders([self.path] if has_data(self.spark, self.path) else [])

    def days(self) -> list[date]:
        """List the dates in a date-partitioned table, using only its directory names."""
        partition_dirs = list_visible_names(self.spark, self.path)
        return sorted(
            date.fromisoformat(name.removeprefix(DATE_PARTITION_PREFIX))
            for name in partition_dirs
        )

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the given date partitions without listing files in any others."""
        existing_days = sorted(set(days).intersection(self.days()))
        return self.read_folders(
            [f"{self.path}/{DATE_PARTITION_PREFIX}{day}" for day in existing_days]
        )

    def read_folders(self, paths: Sequence[str]) -> DataFrame:
        """Read the given directories of the table."""
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(self.columns)

    def replace_partitions(self, rows: DataFrame, sort_by: Sequence[str] = ()) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        if not self.partition_by:
            raise ValueError(f"{self.path} has no partitions to replace")
        self._write(
            self._arranged(rows, sort_by), "overwrite", partitionOverwriteMode="dynamic"
        )

    def replace(self, rows: DataFrame, sort_by: Sequence[str] = ()) -> None:
        """Overwrite the entire table, even if ``rows`` is empty."""
        self._write(
            self._arranged(rows, sort_by), "overwrite", partitionOverwriteMode="static"
        )

    def append_missing(
        self, rows: DataFrame, key_columns: Sequence[str], among: Column | None = None
    ) -> DataFrame:
        """Append and return the rows whose key is not already in the table.

        Retrying completes a partial write. ``among`` filters the existing rows checked for matching
        keys. For a date-partitioned table, only the dates present in ``rows`` are scanned.
        """
        if has_data(self.spark, self.path):
            is_date_partitioned = self.partition_by[:1] == DATE_PARTITION_COLUMNS
            existing_df = (
                self.read_days(collect_event_dates(rows))
                if is_date_partitioned
                else self.read()
            )
            if among is not None:
                existing_df = existing_df.filter(among)
            existing_keys_df = (
                existing_df.select(*key_columns).distinct().alias("stored")
            )
            join_condition = [
                col(f"new.{name}").eqNullSafe(col(f"stored.{name}"))
                for name in key_columns
            ]
            rows = pin(
                rows.alias("new").join(existing_keys_df, join_condition, "left_anti")
            )
        self.append(rows)
        return rows

    def append(self, rows: DataFrame) -> None:
        """Append rows without checking for duplicates."""
        self._write(self._arranged(rows), "append", **isolated_attempt_options())

    def _write(self, rows: DataFrame, mode: str, **options: str | int) -> None:
        self._require_layout()
        rows.write.options(**options).parquet(self.path, mode, list(self.partition_by))

    def _arranged(self, rows: DataFrame, sort_by: Sequence[str] = ()) -> DataFrame:
        validate_columns(
            rows.schema, StructType.fromDDL(self.schema), f"rows for {self.path}"
        )
        if self.large or not self.partition_by:
            rows = rows.hint("rebalance", *self.partition_by)
        else:
            rows = rows.repartition(_SMALL_WRITE_TASKS, *self.partition_by)
        # Select after repartitioning so that Spark can keep constant columns out of the shuffle.
        rows = rows.select(self.columns)
        return (
            rows.sortWithinPartitions(*self.partition_by, *sort_by) if sort_by else rows
        )

    def _require_layout(self) -> None:
        """Check the partition layout, as Spark silently ignores files beside partition folders."""
        first_entry = next(list_visible_names(self.spark, self.path), None)
        if (
            self.partition_by
            and first_entry
            and not first_entry.startswith(f"{self.partition_by[0]}=")
        ):
            raise ValueError(
                f"{self.path} is not partitioned by {self.partition_by[0]}"
            )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins to it."""
    return spark.createDataFrame([], schema).limit(0)


def save_results(folder: str, run: str, **results: DataFrame) -> None:
    """Write a report's or study's small result tables concurrently, each sorted, under its name.

    Each table is partitioned by ``run``, a label derived from the job's parameters. A rerun
    overwrites its own partition, even with an empty result, and leaves other runs unchanged.
    """

    def write_result(name: str, rows: DataFrame) -> None:
        table = Table(
            rows.sparkSession, f"{folder}/{name}/run={run}", rows.schema.toDDL()
        )
        table.replace(rows, sort_by=rows.columns)

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(rows.sparkSession)(write_result), name, rows
            )
            for name, rows in results.items()
        ]
    for future in futures:
        future.result()
