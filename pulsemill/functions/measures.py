"""Shared definitions of likes, views, CTR and user profiles."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    struct,
    try_divide,
    try_multiply,
    when,
    zeroifnull,
)

# User attributes present on every event, in tie-breaking order for events with equal timestamps.
PROFILE_COLUMNS = ("age", "gender", "os")


def is_like() -> Column:
    """Return true for feed rows whose action is exactly ``like``."""
    return col("action").eqNullSafe("like")


def is_view() -> Column:
    """Return true for feed rows whose action is exactly ``view``."""
    return col("action").eqNullSafe("view")


def is_signed_in() -> Column:
    """Return true for rows with a non-null ``user_id``."""
    return col("user_id").isNotNull()


def action_counts() -> list[Column]:
    """Return aggregate expressions that count the feed's ``likes`` and ``views``."""
    return [count_if(is_like()).alias("likes"), count_if(is_view()).alias("views")]


def total(column: Column | str, where: Column | None = None) -> Column:
    """Sum a column with an optional row filter, returning 0 instead of null if no rows match."""
    column = col(column) if isinstance(column, str) else column
    return zeroifnull(F.sum(column if where is None else when(where, column)))


def sum_columns(names: Iterable[str]) -> list[Column]:
    """Return the sum of each column, aliased to its original name."""
    return [total(name).alias(name) for name in names]


def ctr() -> Column:
    """Return row-level CTR (likes / views), or null if there are no views."""
    return try_divide("likes", "views")


def pooled_ctr(where: Column | None = None) -> Column:
    """Return a group's total likes / total views. This differs from the mean row-level CTR."""
    return try_divide(total("likes", where), total("views", where))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return try_divide(try_multiply(numerator, lit(100)), denominator)


def latest_profile() -> Column:
    """Aggregate a group to a struct of its latest event's timestamp and profile columns."""
    return F.max(struct("event_time", *PROFILE_COLUMNS))
