"""Compute exact streaming DAU and MAU from per-user activity bitmaps.

Time is split into 30-day windows. A user's bitmap for a window has one bit for each of its days and
each of the 29 preceding days, which fully determines their contribution to its DAU and MAU. Each
micro-batch updates only the bitmaps of the users it contains and emits only the deltas.
"""

import operator
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_or,
    coalesce,
    col,
    count_if,
    date_add,
    explode,
    lit,
    pmod,
    posexplode,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from pulsemill.functions.measures import is_signed_in, sum_columns
from pulsemill.operators.engagement import MONTH_DAYS
from pulsemill.periods import collect_event_dates
from pulsemill.scratch import pin
from pulsemill.sources.journal import Journal
from pulsemill.streaming.memory import FORGET_AT, StateRetention

DAILY_SUM_COLUMNS = ("likes", "views")
_MAU_LOOKBACK_DAYS = MONTH_DAYS - 1
_BIT_POSITIONS = range(_MAU_LOOKBACK_DAYS + MONTH_DAYS)
# A bitmap's ``event_date`` is the first day of its window.
_BITMAP_KEY = ["event_date", "user_id"]


def build_bitmap_updates(counts_df: DataFrame, keep_state: timedelta) -> DataFrame:
    """Build an update-mode stream of additive daily metrics and activity bitmaps (``days``).

    ``known`` is the bitmap from earlier batches, or null if the window's state has expired.
    """
    retention = StateRetention(
        date_add("event_date", MONTH_DAYS).cast("timestamp_ntz"), keep_state
    )
    bits_df = _visits_to_bits(counts_df.filter(is_signed_in()))
    first_seen_times = [
        F.min(when(col("bit") == bit, col("batch_time"))) for bit in _BIT_POSITIONS
    ]
    current_bitmap = _pack_bitmap(
        [first_seen.isNotNull() for first_seen in first_seen_times]
    )
    previous_bitmap = _pack_bitmap(
        [first_seen < F.max("batch_time") for first_seen in first_seen_times]
    )
    stateful_df = (
        retention.recent(bits_df)
        .groupBy(FORGET_AT, *_BITMAP_KEY)
        .agg(current_bitmap.alias("days"), previous_bitmap.alias("known"))
        .filter("days != known")
        .drop(FORGET_AT)
    )
    expired_df = bits_df.filter(~retention.holds()).selectExpr(
        *_BITMAP_KEY, "shiftleft(1L, bit) AS days"
    )
    metrics_df = retention.passing(counts_df).select("event_date", *DAILY_SUM_COLUMNS)
    branches = metrics_df, stateful_df, expired_df
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), branches
    )


def compute_daily_deltas(updates_df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Return a batch's daily metric, ``dau`` and ``mau`` deltas, persisting bitmaps to ``path``."""
    schema = "event_date DATE, user_id BIGINT, days BIGINT"
    journal = Journal(updates_df.sparkSession, path, schema, _merge_bitmaps, large=True)
    batch_df = pin(
        updates_df.groupBy(*_BITMAP_KEY, "known").agg(
            *sum_columns(DAILY_SUM_COLUMNS), _bitmap_union_agg()
        )
    )
    bitmaps_df = batch_df.filter(is_signed_in()).drop(*DAILY_SUM_COLUMNS)
    expired_windows = (
        collect_event_dates(bitmaps_df.filter(col("known").isNull()))
        if batch_id
        else []
    )
    stored_df = _merge_bitmaps(
        journal.through(batch_id - 1, expired_windows)
    ).withColumnRenamed("days", "stored")
    previous_bitmap = zeroifnull(coalesce("known", "stored"))
    changed_df = pin(
        bitmaps_df.join(stored_df, _BITMAP_KEY, "left")
        .select(
            *_BITMAP_KEY,
            previous_bitmap.alias("known"),
            previous_bitmap.bitwiseOR(col("days")).alias("days")
        )
        .filter("days != known")
    )
    journal.record(changed_df.drop("known"), batch_id)
    metrics_df = batch_df.filter(~is_signed_in()).select(
        "event_date", *DAILY_SUM_COLUMNS
    )
    return add_up_days(
        metrics_df.unionByName(
            _compute_active_user_deltas(changed_df), allowMissingColumns=True
        )
    )


def add_up_days(changes: DataFrame) -> DataFrame:
    """Sum the deltas per day. Likes and views are null for days with MAU but no events."""
    sum_aggs = [F.sum(name).alias(name) for name in DAILY_SUM_COLUMNS]
    return changes.groupBy("event_date").agg(*sum_aggs, *sum_columns(["dau", "mau"]))


def _visits_to_bits(visits_df: DataFrame) -> DataFrame:
    """Map each visit to a ``bit`` in its own window and, if within the MAU lookback, the next."""
    offset = pmod(unix_date("event_date"), MONTH_DAYS)
    bits_df = visits_df.withColumn(
        "bit", explode(array(offset + _MAU_LOOKBACK_DAYS, offset - 1))
    )
    window_start = date_add("event_date", _MAU_LOOKBACK_DAYS - col("bit")).alias(
        "event_date"
    )
    return bits_df.filter("bit >= 0").select(window_start, "user_id", "bit")


def _pack_bitmap(flags: list[Column]) -> Column:
    bits = array(*(when(flag, 1 << bit).otherwise(0) for bit, flag in enumerate(flags)))
    return aggregate(bits, lit(0).cast("bigint"), operator.add)


def _bitmap_union_agg() -> Column:
    return bit_or("days").alias("days")


def _merge_bitmaps(calendars: DataFrame) -> DataFrame:
    return calendars.groupBy(*_BITMAP_KEY).agg(_bitmap_union_agg())


def _compute_active_user_deltas(calendars: DataFrame) -> DataFrame:
    """Count the users newly added to ``dau`` and ``mau`` for each day of each window."""

    def count_newly_active(mask: int) -> Column:
        current, previous = (col(name).bitwiseAND(mask) for name in ("days", "known"))
        return count_if((current != 0) & (previous == 0))

    month_mask = (1 << MONTH_DAYS) - 1
    daily_aggs = [
        struct(
            count_newly_active(1 << (_MAU_LOOKBACK_DAYS + day)).alias("dau"),
            count_newly_active(month_mask << day).alias("mau"),
        )
        for day in range(MONTH_DAYS)
    ]
    windows_df = calendars.groupBy("event_date").agg(array(*daily_aggs).alias("gains"))
    daily_df = windows_df.select("event_date", posexplode("gains").alias("day", "gain"))
    return daily_df.select(
        date_add("event_date", "day").alias("event_date"), "gain.*"
    ).filter("dau > 0 OR mau > 0")
