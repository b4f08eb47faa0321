"""A data-skipping index of the event dates in each log file.

Spark does not skip data for filters on TIMESTAMP_NTZ columns, and min/max statistics would help
little anyway: one device with a bad clock can stretch a file's range from 1970 to next week. The
catalog therefore records every distinct date in each file.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from pulsemill.periods import Days
from pulsemill.scratch import pin
from pulsemill.sources.landing import (
    FILE_COLUMNS,
    FILE_SCHEMA,
    list_files,
    read_files,
    validate_and_read_files,
)
from pulsemill.sources.versions import VersionedAppendTable

_CATALOG_SCHEMA = f"""
    log STRING, {FILE_SCHEMA}, arrival_date DATE, event_date DATE, row_count BIGINT,
    first_event TIMESTAMP_NTZ, last_event TIMESTAMP_NTZ"""


class FileCatalog:
    """Row counts and min/max event times per validated file, arrival date and event date.

    Each load is a single atomic commit, and loads may run concurrently.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = VersionedAppendTable(spark, path, _CATALOG_SCHEMA)

    def load(self, folders: Mapping[str, str]) -> None:
        """Validate and index the new files in each log's directory. No other files are opened.

        A file is new if it is not in the catalog, so late files are picked up whatever their date.
        """

        def build_new_entries(catalog_df: DataFrame) -> DataFrame:
            entry_dfs = (
                self._survey(log_name, folder, catalog_df)
                for log_name, folder in folders.items()
            )
            return reduce(DataFrame.union, entry_dfs)

        self.table.append(build_new_entries)

    def entries(self) -> DataFrame:
        """Return the catalog entries, with the ``load_no`` that added each file.

        An empty file has one entry with null dates. For a replaced file, only the entries from its
        latest load are returned.
        """
        latest_version = F.max("version").over(Window.partitionBy("log", "file"))
        entries_df = self.table.history().withColumn("load_no", latest_version)
        return entries_df.filter("version = load_no").drop("version")

    def read(self, log_name: str, folder: str, date_range: Days) -> DataFrame:
        """Read all rows from the log files that contain any date in ``date_range``.

        Files that arrived after the last load could contain any date, so they are validated and
        read too. A stale catalog therefore slows down reads but never drops rows.
        """
        indexed_df = (
            self.table.read()
            .groupBy(*FILE_COLUMNS)
            .agg(count_if(date_range.covers()).alias("days"))
        )
        files_df = list_files(self.spark, folder).join(indexed_df, FILE_COLUMNS, "left")
        candidates = files_df.filter(~col("days").eqNullSafe(0)).collect()
        indexed_rows_df = read_files(
            self.spark, log_name, [row.file for row in candidates if row.days]
        )
        new_rows_df = validate_and_read_files(
            self.spark, log_name, [row.file for row in candidates if not row.days]
        )
        return indexed_rows_df.union(new_rows_df).drop("file")

    def _survey(self, log_name: str, folder: str, catalog_df: DataFrame) -> DataFrame:
        new_files_df = pin(
            list_files(self.spark, folder).join(catalog_df, FILE_COLUMNS, "left_anti")
        )
        events_df = validate_and_read_files(
            self.spark, log_name, [row.file for row in new_files_df.collect()]
        )
        stats_df = events_df.groupBy(
            "file",
            col("arrived_at").cast("date").alias("arrival_date"),
            col("event_time").cast("date").alias("event_date"),
        ).agg(
            count("*").alias("row_count"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
        return (
            new_files_df.join(stats_df, "file", "left")
            .fillna(0, "row_count")
            .withColumn("log", lit(log_name))
        )
