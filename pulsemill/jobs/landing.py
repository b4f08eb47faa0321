"""Landing zone jobs: index incoming files by date and find files that fail validation."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from pulsemill.operators.events import FEED_SERVICE, MESSAGE_SERVICE
from pulsemill.sources.file_catalog import FileCatalog
from pulsemill.sources.landing import list_files
from pulsemill.sources.schemas import FEED, MESSAGES, SCHEMAS
from pulsemill.sources.validation import find_schema_errors
from pulsemill.sources.warehouse import Warehouse


def catalog_files(
    spark: SparkSession, feed_folder: str, message_folder: str, target: str
) -> DataFrame:
    """Validate new files in both landing directories and add them to the catalog.

    Jobs that use the catalog read only the files that cover their date range. Returns the row count
    and the first and last event times per service, arrival date, event date and load.
    """
    catalog = FileCatalog(spark, target)
    catalog.load({FEED: feed_folder, MESSAGES: message_folder})
    service = when(col("log") == FEED, FEED_SERVICE).otherwise(MESSAGE_SERVICE)
    entries_df = catalog.entries().filter(col("row_count") > 0)
    return entries_df.groupBy(
        service.alias("service"), "arrival_date", "event_date", "load_no"
    ).agg(
        F.sum("row_count").alias("row_count"),
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
    )


def find_unfit_files(warehouse: Warehouse) -> DataFrame:
    """List every warehouse file that would fail a job, with its table and ``problem``."""

    def validate_table(table_name: str) -> DataFrame:
        files = list_files(warehouse.spark, warehouse.path(table_name))
        errors_df = find_schema_errors(files, StructType.fromDDL(SCHEMAS[table_name]))
        return errors_df.select(lit(table_name).alias("table"), "file", "problem")

    return reduce(DataFrame.union, map(validate_table, SCHEMAS))
