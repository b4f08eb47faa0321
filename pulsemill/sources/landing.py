"""List and selectively read the files in a collector's landing directories.

Files are identified by full URI and size, never by name or date.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from pulsemill.sources.files import has_data, path_of
from pulsemill.sources.schemas import SCHEMAS
from pulsemill.sources.tables import create_empty_df
from pulsemill.sources.validation import validate_file_schemas

FILE_COLUMNS = ["file", "file_bytes"]
FILE_SCHEMA = "file STRING, file_bytes BIGINT"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List ``file`` and ``file_bytes`` for every file Spark would read, without opening any."""
    if not has_data(spark, folder):
        return create_empty_df(spark, FILE_SCHEMA)
    files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    # Coalesce because Spark partitions the scan by file size, although only metadata is read here.
    num_partitions = spark.sparkContext.defaultParallelism
    return (
        files_df.select("_metadata.file_path", "length")
        .toDF(*FILE_COLUMNS)
        .coalesce(num_partitions)
    )


def read_files(spark: SparkSession, table_name: str, files: Sequence[str]) -> DataFrame:
    """Read the given files of a table, adding each row's source URI as ``file``."""
    if not files:
        return create_empty_df(spark, f"{SCHEMAS[table_name]}, file STRING")
    df = spark.read.schema(SCHEMAS[table_name]).parquet(
        *map(path_of, files), recursiveFileLookup=True
    )
    return df.withColumn("file", col("_metadata.file_path"))


def validate_and_read_files(
    spark: SparkSession, table_name: str, files: Sequence[str]
) -> DataFrame:
    """Validate files against the table's schema, then read them with ``read_files``."""
    validate_file_schemas(spark, files, StructType.fromDDL(SCHEMAS[table_name]))
    return read_files(spark, table_name, files)
