"""Test helpers for building small warehouses and comparing Spark results with DuckDB."""

import itertools
import math
import os
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from pulsemill.sources.schemas import SCHEMAS
from pulsemill.sources.tables import Table
from pulsemill.sources.warehouse import Warehouse

UNITS_SCHEMA = "exp_group INT, user_id BIGINT, likes BIGINT, views BIGINT, ctr DOUBLE"
ARROW_TYPES = {
    "BOOLEAN": pa.bool_(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def at(timestamp: str | datetime) -> datetime:
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def feed_row(event_time, user_id, action="view", arrived=None, **overrides) -> dict:
    profile = {"exp_group": 1, "age": 30, "gender": 0, "os": "iOS"}
    timestamps = {"event_time": at(event_time), "arrived_at": at(arrived or event_time)}
    return {"user_id": user_id, "action": action, **timestamps, **profile, **overrides}


def message_row(event_time, user_id, receiver_id, arrived=None, **overrides) -> dict:
    profile = {"age": 30, "gender": 0, "os": "iOS"}
    timestamps = {"event_time": at(event_time), "arrived_at": at(arrived or event_time)}
    return {
        "user_id": user_id,
        "receiver_id": receiver_id,
        **timestamps,
        **profile,
        **overrides,
    }


def arrow_schema(schema_ddl: str) -> pa.Schema:
    columns = (column.split() for column in schema_ddl.split(","))
    return pa.schema([(column, ARROW_TYPES[sql_type]) for column, sql_type in columns])


def frame(spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str) -> DataFrame:
    schema = arrow_schema(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), schema_ddl)


def units_frame(
    spark: SparkSession, arms: dict[int, Iterable[tuple[int, int]]]
) -> DataFrame:
    """Build experiment units from each arm's (likes, views), with sequential user IDs from 0."""
    counts = [
        (arm, int(likes), int(views))
        for arm, rows in arms.items()
        for likes, views in rows
    ]
    rows = [
        (arm, user_id, likes, views, likes / views if views else None)
        for user_id, (arm, likes, views) in enumerate(counts)
    ]
    return frame(spark, rows, UNITS_SCHEMA)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at_write(number: int) -> Iterator[None]:
    """Inject a crash just before the Nth write to any table and assert that the block raises."""
    write_counter = itertools.count(1)

    def inject_failure(write):
        def wrapper(*args, **kwargs):
            if next(write_counter) == number:
                raise SimulatedCrash("stopped for the test")
            return write(*args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("replace_partitions", "replace", "append"):
            patch.setattr(Table, name, inject_failure(getattr(Table, name)))
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped for the test"
        ):
            yield


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def corrupt_file(path: str | Path) -> None:
    """Overwrite a file with zeros, preserving its size, so that any reader fails on it."""
    Path(path).write_bytes(bytes(os.path.getsize(path)))


def list_data_files(folder: str) -> set[Path]:
    return {path for path in Path(folder).rglob("*.parquet") if path.is_file()}


class WarehouseBuilder:
    """Build an on-disk warehouse whose tables start empty and are appended to file by file."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.folder = str(folder)
        self.warehouse = Warehouse(spark, self.folder)
        self.files = 0
        self.began = time.time() - 86_400
        for name in SCHEMAS:
            os.makedirs(self.warehouse.path(name))
            self.add(name, [])

    def add(self, name: str, rows: list[dict], schema_ddl: str | None = None) -> str:
        """Append a Parquet file to a table and return its path.

        Each file gets a later modification time than the last, as streams read files oldest first.
        """
        self.files += 1
        path = f"{self.warehouse.path(name)}/part-{self.files:04}.parquet"
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema(schema_ddl or SCHEMAS[name])), path
        )
        os.utime(path, (self.began + self.files,) * 2)
        return path

    def rows(self, name: str) -> list[dict]:
        return pq.read_table(self.warehouse.path(name)).to_pylist()


def run_sql(folder: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query with the warehouse tables registered as views."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {name} AS FROM '{files}'")
        return pa.table(conn.sql(query))


def to_sorted_tuples(rows: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first, optionally selecting only `columns`."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    table = table.select(columns) if columns else table
    values = zip(*(column.to_pylist() for column in table.columns))
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Doubles must match to 9 digits."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    columns = [field.name for field in fields_floats_last]
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual, *columns), to_sorted_tuples(expected, *columns)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}: {actual_row} != {expected_row}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
