"""Parse raw text exports into lines and validate them against the target log's schema."""

import operator
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    get,
    left,
    length,
    lit,
    nullif,
    posexplode,
    size,
    split,
    stack,
    substring_index,
    when,
)
from pyspark.sql.types import IntegralType, StructField, StructType, TimestampNTZType

from pulsemill.sources import schemas

NULL_MARKER = r"\N"
LINE_KEY = ["export_id", "line_no"]

# Spark's casts accept whitespace, plus signs and partial dates, so validate the format first.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_INTEGER_PATTERN = r"\A-?\d+\z"


@dataclass(frozen=True)
class ExportFormat:
    """A service's raw export table, target log table and column-to-header mapping."""

    service: str
    deliveries: str
    log: str
    header_names: Mapping[str, str] = field(hash=False)

    @property
    def fields(self) -> list[StructField]:
        """The fields of the log schema that are present in an export."""
        log_schema = StructType.fromDDL(schemas.SCHEMAS[self.log])
        return [column for column in log_schema if column.name != "arrived_at"]


# Headers that differ from the log's column names, spelled exactly as in the source system.
FEED_FORMAT = ExportFormat(
    "feed", schemas.FEED_EXPORTS, schemas.FEED, {"event_time": "time"}
)
MESSAGE_FORMAT = ExportFormat(
    "messages",
    schemas.MESSAGE_EXPORTS,
    schemas.MESSAGES,
    {"event_time": "time", "receiver_id": "reciever_id"},
)
FORMATS = {fmt.service: fmt for fmt in (FEED_FORMAT, MESSAGE_FORMAT)}


def parse_exports(exports_df: DataFrame, export_format: ExportFormat) -> DataFrame:
    """Parse exports into one row per non-empty data line, cast to the log's schema.

    ``reason`` is null for a valid line. Otherwise it names the first failed check (``field_count``,
    ``time`` or ``integer``), and ``line`` keeps the raw text for repair. ``arrived_at`` is the
    export's fetch time. Column positions are resolved from each export's own header.
    """
    fields = export_format.fields
    split_df = _explode_lines(exports_df, export_format).withColumn(
        "cells", split("line", "\t")
    )
    raw_df = split_df.select(
        *LINE_KEY,
        "arrived_at",
        "line",
        (size("cells") == col("width")).alias("complete"),
        *(
            _get_raw_field(column.name).alias(f"{column.name}_text")
            for column in fields
        ),
    )
    typed_df = raw_df.withColumns(
        {column.name: _cast_field(column) for column in fields}
    )
    integer_cast_failures = [
        col(f"{column.name}_text").isNotNull() & col(column.name).isNull()
        for column in fields
        if isinstance(column.dataType, IntegralType)
    ]
    reason = (
        when(~col("complete"), "field_count")
        .when(col("event_time").isNull(), "time")
        .when(reduce(operator.or_, integer_cast_failures), "integer")
    )
    # stack() blocks predicate pushdown, which would copy all the parsing into filters on `reason`.
    return typed_df.withColumn("reason", stack(lit(1), reason)).select(
        *LINE_KEY,
        *(column.name for column in fields),
        "arrived_at",
        when(col("reason").isNotNull(), col("line")).alias("line"),
        "reason",
    )


def good_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines as event records."""
    return parsed_df.filter(col("reason").isNull()).drop("line", "reason")


def bad_lines(parsed_df: DataFrame, export_format: ExportFormat) -> DataFrame:
    """Return the rejected lines with their raw text and rejection reason."""
    return parsed_df.filter(col("reason").isNotNull()).select(
        lit(export_format.service).alias("service"), *LINE_KEY, "line", "reason"
    )


def summarize_exports(exports_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Return valid and rejected line counts and the event time range per export, even if empty."""
    valid_event_time = when(col("reason").isNull(), col("event_time"))
    lines_df = parsed_df.unionByName(
        exports_df.select("export_id"), allowMissingColumns=True
    )
    return lines_df.groupBy("export_id").agg(
        count(valid_event_time).alias("good_lines"),
        count("reason").alias("bad_lines"),
        F.min(valid_event_time).alias("first_event"),
        F.max(valid_event_time).alias("last_event"),
    )


def _explode_lines(exports_df: DataFrame, export_format: ExportFormat) -> DataFrame:
    """Explode into data lines, with header width and field positions computed once per export."""
    header = split(_strip_carriage_return(substring_index("body", "\n", 1)), "\t")
    header_names = {column.name: column.name for column in export_format.fields} | dict(
        export_format.header_names
    )
    positions = [
        (array_position("header", header_name) - 1).cast("int").alias(f"{name}_at")
        for name, header_name in header_names.items()
    ]
    with_positions_df = exports_df.withColumn("header", header).select(
        "export_id",
        col("fetched_at").alias("arrived_at"),
        size("header").alias("width"),
        *positions,
        "body",
    )
    return (
        with_positions_df.select(
            "*", posexplode(split("body", "\n")).alias("index", "text")
        )
        .withColumns(
            {"line_no": col("index") + 1, "line": _strip_carriage_return(col("text"))}
        )
        .filter((col("line_no") > 1) & (col("line") != ""))
        .drop("body", "index", "text")
    )


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _get_raw_field(name: str) -> Column:
    return nullif(get("cells", col(f"{name}_at")), lit(NULL_MARKER))


def _cast_field(column: StructField) -> Column:
    """Cast a field's raw text to its declared type, returning null if it is null or malformed."""
    text = col(f"{column.name}_text")
    if isinstance(column.dataType, TimestampNTZType):
        return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(column.dataType))
    if isinstance(column.dataType, IntegralType):
        return when(text.rlike(_INTEGER_PATTERN), text.try_cast(column.dataType))
    return text
