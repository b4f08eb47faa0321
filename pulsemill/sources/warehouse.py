"""Batch and streaming readers for the input tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_millis
from pyspark.sql.types import StructType

from pulsemill.periods import ALL_DATES, BucketRange, Days
from pulsemill.sources.file_catalog import FileCatalog
from pulsemill.sources.files import glob_exists, has_data, list_visible_names
from pulsemill.sources.schemas import FEED, MESSAGES, SCHEMAS
from pulsemill.sources.tables import (
    DATE_PARTITION_COLUMNS,
    DATE_PARTITION_PREFIX,
    Table,
)
from pulsemill.sources.validation import (
    validate_file_schemas,
    with_missing_column_sentinels,
    guard_missing_columns,
)

# Values of a stored log's ``origin`` partition. Reloading a day overwrites its collected rows.
COLLECTED, EXPORTED = "collector", "export"


@dataclass(frozen=True)
class Warehouse:
    """A directory in which each table is a Parquet file or directory named ``NAME.parquet``.

    Every file read is validated against the declared schema, so a job fails before writing anything
    if a column is missing or has the wrong type. Event logs are returned with an ``event_date``
    column; for logs partitioned by it, only the partitions in the requested period are listed.
    Spark does not use Parquet statistics on ``TIMESTAMP_NTZ`` columns for data skipping, so either
    partition large logs by date or provide a file ``catalog`` to prune files outside the period.
    """

    spark: SparkSession
    folder: str
    catalog: str | None = None

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read the declared columns of a table."""
        return self._checked(name, ALL_DATES).select(
            StructType.fromDDL(SCHEMAS[name]).names
        )

    def log(self, name: str, period: Days | BucketRange = ALL_DATES) -> DataFrame:
        """Read an event log, filtered to ``period``."""
        df = self._checked(name, period if isinstance(period, Days) else period.days)
        dated_df = df if "event_date" in df.columns else _with_event_date(df)
        return dated_df.filter(period.covers())

    def feed(self, period: Days | BucketRange = ALL_DATES) -> DataFrame:
        """Read the views and likes in ``period``."""
        return self.log(FEED, period)

    def messages(self, period: Days | BucketRange = ALL_DATES) -> DataFrame:
        """Read the messages sent in ``period``."""
        return self.log(MESSAGES, period)

    def logs(
        self, period: Days | BucketRange = ALL_DATES
    ) -> tuple[DataFrame, DataFrame]:
        """Return the ``(feed, messages)`` logs for ``period``."""
        return self.feed(period), self.messages(period)

    def landed(self, name: str) -> DataFrame | None:
        """Batch-read the files a stream would see now, adding ``landed_at``; None if no files."""
        if not has_data(self.spark, self.path(name)):
            return None
        reader = self.spark.read.schema(SCHEMAS[name]).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.path(name)).select("*", _file_modification_time_ms())

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream, processing files in ``landed_at`` order.

        The table may be empty but must be append-only. Existing files are validated up front; a
        later file fails its micro-batch if a column the query uses is missing or has the wrong type.
        """
        self.require_append_only(name)
        expected_schema = StructType.fromDDL(SCHEMAS[name])
        existing_df = self.landed(name)
        if existing_df is not None:
            validate_file_schemas(self.spark, existing_df.inputFiles(), expected_schema)
        reader = self.spark.readStream.schema(
            with_missing_column_sentinels(expected_schema)
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob: a plain path must be a directory, while a glob can also match a single file.
        df = reader.parquet(
            f"{self.folder}/{{{name}}}.parquet", recursiveFileLookup=True
        )
        df = df.select(*guard_missing_columns(df), _file_modification_time_ms())
        return _with_event_date(df) if name in (FEED, MESSAGES) else df

    def require_append_only(self, name: str) -> None:
        """Reject tables whose partitions get overwritten, as file-based jobs would double-count."""
        if glob_exists(
            self.spark, f"{self.path(name)}/{DATE_PARTITION_PREFIX}*/origin={COLLECTED}"
        ):
            raise ValueError(
                f"The days of {self.path(name)} get replaced, and this job would count them again. "
                "Point it at the folder in which the collector's files land."
            )

    def _checked(self, name: str, date_range: Days) -> DataFrame:
        path, expected_schema = self.path(name), StructType.fromDDL(SCHEMAS[name])
        if next(list_visible_names(self.spark, path), "").startswith(
            DATE_PARTITION_PREFIX
        ):
            expected_schema = StructType(
                [
                    field
                    for field in expected_schema
                    if field.name not in DATE_PARTITION_COLUMNS
                ]
            )
            table = Table(
                self.spark,
                path,
                f"{expected_schema.toDDL()}, event_date DATE",
                DATE_PARTITION_COLUMNS,
            )
            df = table.read_days([day for day in table.days() if day in date_range])
        elif self.catalog and name in (FEED, MESSAGES) and has_data(self.spark, path):
            return FileCatalog(self.spark, self.catalog).read(name, path, date_range)
        else:
            df = (
                self.spark.read.schema(expected_schema)
                .parquet(path)
                .select(expected_schema.names)
            )
        validate_file_schemas(self.spark, df.inputFiles(), expected_schema)
        return df


def _with_event_date(events_df: DataFrame) -> DataFrame:
    return events_df.withColumn("event_date", col("event_time").cast("date"))


def _file_modification_time_ms() -> Column:
    """Return the modification time of each row's source file, in epoch milliseconds."""
    return unix_millis("_metadata.file_modification_time").alias("landed_at")
