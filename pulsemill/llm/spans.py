"""Operations on document spans, represented as half-open intervals ``[start, stop)``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    lead,
    lit,
    sort_array,
    stack,
    struct,
)

from pulsemill.llm.documents import DOC_KEY


def find_covered_spans(
    spans: DataFrame,
    group_cols: list[str],
    at_least: int = 1,
    weight: str | None = None,
) -> DataFrame:
    """Return each group's maximal intervals where the total span weight reaches ``at_least``.

    Uses a sweep line over the endpoints instead of an interval join, so no pairs are generated.
    """
    span_weight = col(weight) if weight else lit(1)
    endpoints = stack(lit(2), "start", span_weight, "stop", -span_weight).alias(
        "start", "change"
    )
    window = Window.partitionBy(group_cols).orderBy("start")
    is_covered = col("depth") >= at_least
    was_covered = col("depth") - col("change") >= at_least
    return (
        spans.repartition(*group_cols)
        .select(*group_cols, endpoints)
        .groupBy(*group_cols, "start")
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
        .withColumn("depth", F.sum("change").over(window))
        .filter(is_covered != was_covered)
        .withColumn("stop", lead("start").over(window))
        .filter(is_covered)
        .select(*group_cols, "start", "stop")
    )


def merge_spans_per_document(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into a sorted ``spans`` array per document key."""
    sorted_spans = sort_array(collect_list(struct("start", "stop")))
    return (
        find_covered_spans(spans, DOC_KEY)
        .groupBy(DOC_KEY)
        .agg(sorted_spans.alias("spans"))
    )


def total_length(spans: Column) -> Column:
    zero = lit(0).cast("long")
    return aggregate(spans, zero, lambda acc, span: acc + span["stop"] - span["start"])
