"""Validate every Parquet file against its table's declared schema.

Spark infers the schema from a single file and returns nulls for columns missing from other files.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import StructField, StructType

from pulsemill.scratch import pin
from pulsemill.sources.files import path_of
from pulsemill.sources.footers import read_footer_schema, extract_parquet_type
from pulsemill.sources.schemas import describe_schema_errors, validate_columns

# Up to this many files, validating each is cheaper than running a job to group them by signature.
_SMALL_FILE_COUNT = 4
# Per-type sentinels that no collector writes. Streams read them when a file lacks the column.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854770001L",
    "int": "-2147480001",
    "string": "'<<the file has no such column>>'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9876-05-04 03:02:01.000009'",
}


def validate_file_schemas(
    spark: SparkSession, files: Sequence[str], expected_schema: StructType
) -> None:
    """Raise ``SchemaError`` if a declared column is missing or has the wrong type in any file.

    Executors read the footers, on any file system, and one file per schema signature is then
    validated using Spark's reader. A signature covers only the Parquet types of the declared
    columns, so there are few of them and the number of jobs does not grow with the file count.
    """
    if len(files) > _SMALL_FILE_COUNT:
        files_df = spark.createDataFrame(pa.table({"file": list(files)}))
        files = _sample_file_per_signature(
            _with_schema_signature(files_df, expected_schema)
        ).values()
    for file in sorted(map(path_of, files)):
        validate_columns(spark.read.parquet(file).schema, expected_schema, file)


def find_schema_errors(files_df: DataFrame, expected_schema: StructType) -> DataFrame:
    """Return each ``file`` that ``validate_file_schemas`` would reject, with its ``problem``."""
    spark = files_df.sparkSession
    signatures_df = pin(_with_schema_signature(files_df, expected_schema))
    errors = [
        (
            signature,
            describe_schema_errors(
                spark.read.parquet(path_of(file)).schema, expected_schema
            ),
        )
        for signature, file in _sample_file_per_signature(signatures_df).items()
    ]
    errors_df = spark.createDataFrame(errors, "layout STRING, problem STRING")
    return (
        signatures_df.join(broadcast(errors_df), "layout")
        .filter("problem != ''")
        .drop("layout")
    )


def with_missing_column_sentinels(schema: StructType) -> StructType:
    """Return the schema with sentinel defaults that distinguish missing columns from nulls."""
    sentinel_schema = StructType()
    for field in schema:
        sentinel_schema.add(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": _get_sentinel(field)},
        )
    return sentinel_schema


def guard_missing_columns(df: DataFrame) -> list[Column]:
    """Return column expressions that fail the batch if evaluated on a file lacking the column.

    ``df`` must have been read with a schema from ``with_missing_column_sentinels``.
    """

    def guard_column(field: StructField) -> Column:
        message = concat("_metadata.file_path", lit(f": {field.name} is missing"))
        is_missing = col(field.name) == expr(_get_sentinel(field))
        return (
            when(is_missing, raise_error(message))
            .otherwise(col(field.name))
            .alias(field.name)
        )

    return [guard_column(field) for field in df.schema]


def _get_sentinel(field: StructField) -> str:
    return _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]


def _with_schema_signature(
    files_df: DataFrame, expected_schema: StructType
) -> DataFrame:
    spark = files_df.sparkSession
    parquet_types = [
        extract_parquet_type(col("schema"), name) for name in expected_schema.names
    ]
    return (
        # Force a shuffle; otherwise Spark would evaluate a local relation on the driver.
        files_df.repartition(spark.sparkContext.defaultParallelism, "file")
        .withColumn("schema", read_footer_schema(spark, col("file")))
        .select("file", concat_ws(";", *parquet_types).alias("layout"))
    )


def _sample_file_per_signature(signatures_df: DataFrame) -> dict[str, str]:
    return dict(signatures_df.groupBy("layout").agg(F.min("file")).collect())
