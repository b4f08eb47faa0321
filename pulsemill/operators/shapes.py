"""DataFrame reshaping helpers shared by several operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, stack, struct
from pyspark.sql.types import ArrayType, StructType

DIMENSIONS = ("os", "gender", "age")
SEGMENT_COLUMNS = ("dimension", "dimension_value")


def explode_segments(
    df: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Explode each row into one row per dimension, with its value as a string. Nulls are kept."""
    # Unlike unpivot, stack preserves the input's partitioning in the query plan.
    stack_args = [
        arg for name in dimensions for arg in (lit(name), col(name).cast("string"))
    ]
    segments = stack(lit(len(dimensions)), *stack_args).alias(*SEGMENT_COLUMNS)
    return df.select("*", segments).drop(*dimensions)


def unpivot_metrics(
    df: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    value_type: str = "double",
) -> DataFrame:
    """Unpivot metric columns into ``metric`` and ``value`` rows. Nulls are kept."""
    values = [col(name).cast(value_type).alias(name) for name in metrics]
    return df.unpivot(list(keys), values, "metric", "value")


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals, built in the JVM without a Python worker."""
    structs = array(*(struct(*map(lit, row)) for row in rows))
    typed_structs = structs.cast(ArrayType(StructType.fromDDL(schema)))
    return spark.range(0, 1, 1, 1).select(inline(typed_structs))
