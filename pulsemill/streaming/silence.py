"""Stateful outage detection per service, with a timeout that fires when no data arrives.

Times are whole epoch seconds on the logs' clock, and buckets are identified by their start time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import pandas as pd
from pyspark.sql.streaming.state import GroupState

from pulsemill.functions.times import QUARTER_HOUR, seconds

STATE_SCHEMA = "judged_until BIGINT, down_since BIGINT, heard ARRAY<BIGINT>"
# Each row reports either a bucket's late row count or the outage that started in that bucket.
OUTPUT_SCHEMA = "service STRING, at BIGINT, late_rows BIGINT, until BIGINT, ended BOOLEAN, new BOOLEAN"
_BUCKET_SECONDS = seconds(QUARTER_HOUR)


class Outage(NamedTuple):
    """An outage from ``at`` to ``until`` (exclusive), which may be extended unless it has ``ended``."""

    at: int
    until: int
    ended: bool


class ServiceState(NamedTuple):
    """Detector state for one service. Its size does not grow with the time monitored.

    ``heard`` lists the buckets that have received an on-time row and are not yet evaluated.
    """

    judged_until: int
    down_since: int | None
    heard: list[int]

    def hearing(self, buckets: list[int]) -> Self:
        """Mark ``buckets`` as active. Already evaluated buckets are final and are ignored."""
        pending = (bucket for bucket in buckets if bucket >= self.judged_until)
        return self._replace(heard=sorted({*self.heard, *pending}))

    def judged(self, now: int) -> tuple[Self, list[Outage]]:
        """Evaluate the buckets that have ended by ``now``. Return the new state and changed outages."""
        until = now - now % _BUCKET_SECONDS
        if until <= self.judged_until:
            return self, []
        gap_start = self.judged_until if self.down_since is None else self.down_since
        outages = []
        for bucket in (bucket for bucket in self.heard if bucket < until):
            if gap_start < bucket:
                outages.append(Outage(gap_start, bucket, True))
            gap_start = bucket + _BUCKET_SECONDS
        down_since = gap_start if gap_start < until else None
        if down_since is not None:
            outages.append(Outage(down_since, until, False))
        return type(self)(until, down_since, []).hearing(self.heard), outages


@dataclass(frozen=True)
class OutageDetector:
    """Updates a ``ServiceState`` from a batch's deliveries and heartbeats, or on timeout.

    Buckets from ``since`` onward are evaluated ``delay`` after they end. If ``offset`` (the logs'
    clock minus Spark's) is set, time also advances with processing time, and a timeout is scheduled
    for the next evaluation.
    """

    since: int
    delay: int
    offset: int | None = None

    def update(
        self, key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        service_state = ServiceState(
            *state.getOption or (self.since - self.since % _BUCKET_SECONDS, None, [])
        )
        now = previous_cutoff = service_state.judged_until
        for pdf in pdf_iter:
            service_state = service_state.hearing(
                pdf["at"][pdf["prompt_rows"] > 0].tolist()
            )
            now = max([now, *pdf["at"][pdf["heartbeat"]].tolist()])
            late_counts = pdf.loc[pdf["late_rows"] > 0, ["service", "at", "late_rows"]]
            yield late_counts.assign(until=None, ended=False, new=False)
        if self.offset is not None:
            log_time = state.getCurrentProcessingTimeMs() // 1000 + self.offset
            now = max(now, log_time)
            state.setTimeoutDuration(
                1000 * (_BUCKET_SECONDS - (log_time - self.delay) % _BUCKET_SECONDS)
            )
        service_state, outages = service_state.judged(now - self.delay)
        state.update(tuple(service_state))
        if outages:
            outages_pdf = pd.DataFrame(outages)
            yield outages_pdf.assign(
                service=key[0], late_rows=0, new=outages_pdf["at"] >= previous_cutoff
            )
