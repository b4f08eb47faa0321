"""Salted joins that spread hot keys across tasks, whichever side is skewed."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from pulsemill.scratch import BROADCAST_ROWS, checkpoint_to_parquet

# A key is salted when either side has more than this many rows for it.
TILE_ROWS = 65_536
_SIDES = ("left", "right")


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner-join on ``on``, salting hot keys. Pass materialized inputs: both are counted first."""
    salted_left, salted_right = salt_join_sides(left, right, on, tile_rows)
    return salted_left.join(salted_right, [*on, "_tile"]).drop("_tile")


def salt_join_sides(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_tile`` salt to both sides, so that each matching row pair shares exactly one value.

    Each side of a hot key is split by row hash into buckets of about ``tile_rows`` rows, and each
    bucket is replicated once per bucket of the other side. Other keys get a single salt value and
    are not replicated. Rows with a null in the join key cannot match and are dropped.
    """
    key_not_null = reduce(and_, (col(name).isNotNull() for name in on))
    left = left.filter(key_not_null)
    right = right.filter(key_not_null)
    hot_keys = _find_hot_keys(left, right, on, tile_rows)
    if hot_keys is None:
        return left.withColumn("_tile", lit(0)), right.withColumn("_tile", lit(0))
    num_buckets = {side: coalesce(f"_{side}_parts", lit(1)) for side in _SIDES}
    salt = col("_left") * num_buckets["right"] + col("_right")

    def add_salt(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        bucket = when(
            num_buckets[this_side] > 1,
            pmod(xxhash64(*df.columns), num_buckets[this_side]),
        ).otherwise(0)
        return (
            df.join(broadcast(hot_keys), list(on), "left")
            .withColumn(f"_{this_side}", bucket)
            .withColumn(
                f"_{other_side}", explode(sequence(lit(0), num_buckets[other_side] - 1))
            )
            .select(*df.columns, salt.alias("_tile"))
        )

    return add_salt(left, "left", "right"), add_salt(right, "right", "left")


def _find_hot_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int
) -> DataFrame | None:
    """Return the keys to salt with each side's bucket count, or None if no key is oversized.

    Only keys with over 1 / ``BROADCAST_ROWS`` of all oversized keys' rows are returned, which keeps
    the result small enough to broadcast.
    """
    tagged_keys = left.select(*on, lit(True).alias("_left")).union(
        right.select(*on, lit(False))
    )
    side_counts = count_if("_left").alias("_left"), count_if(~col("_left")).alias(
        "_right"
    )
    max_side_rows = greatest("_left", "_right")
    oversized_keys = (
        tagged_keys.groupBy(*on).agg(*side_counts).filter(max_side_rows > tile_rows)
    )
    (total_rows,) = oversized_keys.agg(F.sum(max_side_rows)).first()
    if total_rows is None:
        return None
    num_buckets = [
        greatest(ceil(col(f"_{side}") / tile_rows), lit(1)).alias(f"_{side}_parts")
        for side in _SIDES
    ]
    return checkpoint_to_parquet(
        oversized_keys.filter(max_side_rows > total_rows // BROADCAST_ROWS).select(
            *on, *num_buckets
        )
    )
