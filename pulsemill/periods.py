"""Date ranges and intraday bucket ranges, with filters that can be pushed down to the scan."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from pulsemill.functions.times import EPOCH, QUARTER_HOUR, day, timestamp_literal


@dataclass(frozen=True)
class Days:
    """An inclusive date range from ``first`` to ``last``. Either end may be unbounded."""

    first: date | None = None
    last: date | None = None

    @classmethod
    def ending(cls, last: date, num_days: int) -> Self:
        """Return the range of ``num_days`` days ending on ``last``, inclusive."""
        return cls(last - timedelta(num_days - 1), last)

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse ``2022-07-13..2022-07-19``, a single date, or an open-ended range."""
        first, separator, last = text.partition("..")
        bounds = (first, last if separator else first)
        return cls(*(date.fromisoformat(bound) if bound else None for bound in bounds))

    def __str__(self) -> str:
        return f"{self.first or ''}..{self.last or ''}"

    def __contains__(self, value: date) -> bool:
        return (self.first or date.min) <= value <= (self.last or date.max)

    def dates(self) -> list[date]:
        """Return every date in the range. Both ends must be bounded."""
        if self.first is None or self.last is None:
            raise ValueError(f"The range {self} has an open end")
        return [
            self.first + timedelta(n) for n in range((self.last - self.first).days + 1)
        ]

    def extended_back(self, num_days: int) -> Self:
        """Return this range with its start, if any, moved ``num_days`` days earlier."""
        return (
            replace(self, first=self.first - timedelta(num_days))
            if self.first
            else self
        )

    def covers(self) -> Column:
        """Return a predicate matching rows whose ``event_date`` is in the range."""
        condition = lit(True)
        if self.first:
            condition &= col("event_date") >= day(self.first)
        if self.last:
            condition &= col("event_date") <= day(self.last)
        return condition


ALL_DATES = Days()


@dataclass(frozen=True)
class BucketRange:
    """Fixed-width event-time buckets in ``[start, end)``. A ``start`` of None means all history."""

    start: datetime | None
    end: datetime
    width: timedelta = QUARTER_HOUR

    @classmethod
    def closed_at(
        cls,
        now: datetime,
        lookback_days: int | None = None,
        width: timedelta = QUARTER_HOUR,
    ) -> Self:
        """Return the buckets complete as of ``now``, starting at midnight ``lookback_days`` ago."""
        end = now - (now - EPOCH) % width
        if lookback_days is None:
            return cls(None, end, width)
        return cls(
            datetime.combine(now.date() - timedelta(lookback_days), time()), end, width
        )

    @property
    def latest(self) -> datetime:
        """The start time of the last bucket."""
        return self.end - self.width

    @property
    def days(self) -> Days:
        """The date range spanned by the buckets."""
        return Days(self.start and self.start.date(), self.latest.date())

    def covers(self) -> Column:
        """Return a predicate for rows in the range, using ``event_date`` for partition pruning."""
        condition = self.days.covers()
        if self.start:
            condition &= col("event_time") >= timestamp_literal(self.start)
        return condition & (col("event_time") < timestamp_literal(self.end))


def event_date_filter(dates: Collection[date]) -> Column:
    """Return a predicate for the given dates, with min/max bounds for pushdown to any scan."""
    if not dates:
        return lit(False)
    return Days(min(dates), max(dates)).covers() & col("event_date").isin(
        *map(day, dates)
    )


def collect_event_dates(df: DataFrame) -> list[date]:
    """Return the sorted distinct ``event_date`` values. Safe to collect: only one row per day."""
    return sorted(
        row.event_date for row in df.select("event_date").distinct().collect()
    )
