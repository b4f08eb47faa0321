"""Default as-of time, date ranges and experiment arms for the predefined queries."""

from datetime import date, datetime, timedelta

from pulsemill.operators.forecast import LOOKBACK_DAYS
from pulsemill.operators.units import Pair
from pulsemill.periods import BucketRange, Days

LOG_START_TIME = datetime(2022, 6, 1)
NOW = datetime(2022, 7, 21, 19, 7)
TODAY = NOW.date()
YESTERDAY = TODAY - timedelta(1)
LAST_WEEK = Days.ending(YESTERDAY, 7)

CLOSED_BUCKETS = BucketRange.closed_at(NOW)
RECENT_BUCKETS = BucketRange.closed_at(NOW, LOOKBACK_DAYS)

# The A/A test week (no arm was treated differently) and the two arms whose split is validated.
UNTREATED_WEEK = Days(date(2022, 7, 6), date(2022, 7, 12))
UNTREATED_PAIR = Pair(2, 3)
UNTREATED_HISTORY = Days(LOG_START_TIME.date(), UNTREATED_WEEK.last)

# The week in which both A/B tests ran, and their (control, treatment) arms.
EXPERIMENT_WEEK = Days(date(2022, 7, 13), date(2022, 7, 19))
MAIN_PAIR = Pair(1, 2)
PAIRS = (Pair(0, 3), MAIN_PAIR)
