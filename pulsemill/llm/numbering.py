"""Global and per-group row numbering that never requires a whole group in a single task."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    monotonically_increasing_id,
    sequence,
    shiftright,
    struct,
)

from pulsemill.llm.ragged import lengths_to_offsets
from pulsemill.scratch import broadcast_if_small, apply_join_hint, checkpoint_to_parquet

# monotonically_increasing_id stores the partition id above this many bits of row number.
_ROW_BITS = 33
# Group extents are joined to rows in buckets of 2 ** _STRETCH_BITS positions to avoid skew.
_STRETCH_BITS = 16


def with_global_position(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each row's zero-based ``position`` in sort order, with nulls first.

    Pass materialized rows, since they are read twice. Each range partition numbers its own rows,
    and only the partition sizes are collected to the driver.
    """
    sorted_rows = checkpoint_to_parquet(
        rows.orderBy(*order_by).withColumn("position", monotonically_increasing_id())
    )
    partition_id = shiftright("position", _ROW_BITS)
    sizes = (
        sorted_rows.groupBy(partition_id.alias("part"))
        .count()
        .toArrow()
        .sort_by("part")
    )
    offsets = lengths_to_offsets(sizes["count"].to_numpy())[:-1] - (
        sizes["part"].to_numpy() << _ROW_BITS
    )
    offsets_df = rows.sparkSession.createDataFrame(
        pa.table({"part": sizes["part"], "shift": offsets})
    )
    joined = sorted_rows.withColumn("part", partition_id).join(
        apply_join_hint(offsets_df, len(offsets)), "part"
    )
    return joined.select(
        *rows.columns, (col("position") + col("shift")).alias("position")
    )


def with_group_extents(rows: DataFrame, group_column: str) -> DataFrame:
    """Add the ``first`` position and ``size`` of each row's group.

    Rows must come from ``with_global_position``, with ``group_column`` as the leading sort key.
    """

    def to_bucket(position: Column | str) -> Column:
        return shiftright(position, _STRETCH_BITS)

    # Wrap the group in a struct for a null-safe join: structs containing nulls compare equal.
    keyed_rows = rows.withColumns(
        {"boxed": struct(group_column), "stretch": to_bucket("position")}
    )
    extents = keyed_rows.groupBy("boxed").agg(
        F.min("position").alias("first"), count("*").alias("size")
    )
    bucket_range = sequence(
        to_bucket("first"), to_bucket(col("first") + col("size") - 1)
    )
    bucketed_extents = broadcast_if_small(
        extents.withColumn("stretch", explode(bucket_range))
    )
    return keyed_rows.join(bucketed_extents, ["boxed", "stretch"]).drop(
        "boxed", "stretch"
    )
