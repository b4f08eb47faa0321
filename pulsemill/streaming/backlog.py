"""Track backlogs of existing files that take a stream several micro-batches to process.

Spark reads files in modification time order, which need not match the arrival order of their rows:
files may have been copied or organized by event date. Arrival times are therefore scanned up front.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, get, lit, split, when, zeroifnull

from pulsemill.scratch import pin
from pulsemill.sources.tables import Table
from pulsemill.sources.warehouse import Warehouse

# Number of equal-width bins into which a backlog's ``landed_at`` range is divided.
_NUM_STEPS = 1024


class Backlog:
    """Log files not covered by an earlier backlog. Falsy if the logs fit in one micro-batch."""

    def __init__(
        self,
        warehouse: Warehouse,
        log_names: Sequence[str],
        path: str,
        files_per_batch: int | None,
    ):
        self.names, self.files = log_names, None
        schema = "log STRING, landed_at BIGINT, last_arrival TIMESTAMP_NTZ"
        self.done = Table(warehouse.spark, path, schema)
        if needs_multiple_batches(warehouse, log_names, files_per_batch):
            logs = {name: df for name in log_names if (df := warehouse.landed(name))}
            high_water_marks = dict(
                self.done.read().groupBy("log").max("landed_at").collect()
            )
            arrival_stats = (
                _survey(name, df, high_water_marks.get(name, -1))
                for name, df in logs.items()
            )
            self.files = pin(reduce(DataFrame.union, arrival_stats))

    def __bool__(self) -> bool:
        return self.files is not None

    def first_unread_arrivals(self) -> list[Column]:
        """Return one column per log with a lower bound on arrival times in files after each row's.

        The bound is null for files that land after the initial scan.
        """
        if self.files is None:
            return [lit(None).cast("timestamp_ntz")] * len(self.names)
        return [
            _earliest_unread_time(self.files.filter(col("log") == name))
            for name in self.names
        ]

    def clock_at_end(self) -> DataFrame:
        """Return the slowest log's latest arrival as ``arrived_at``, or null if any log is empty."""
        arrivals_df = self.done.read().unionByName(self._ends())
        latest_per_log_df = arrivals_df.groupBy("log").agg(
            F.max("last_arrival").alias("latest")
        )
        min_latest_arrival = when(count("latest") == len(self.names), F.min("latest"))
        return latest_per_log_df.agg(min_latest_arrival.alias("arrived_at"))

    def mark_done(self) -> None:
        """Record each log's high-water mark so that later runs exclude these files from the scan."""
        self.done.append(self._ends())

    def _ends(self) -> DataFrame:
        max_aggs = [F.max(name).alias(name) for name in ("landed_at", "last_arrival")]
        return self.files.groupBy("log").agg(*max_aggs)


def needs_multiple_batches(
    warehouse: Warehouse, log_names: Sequence[str], files_per_batch: int | None
) -> bool:
    """Return whether any log has more files than fit in one micro-batch."""
    logs = (warehouse.landed(name) for name in log_names if files_per_batch)
    return any(len(df.inputFiles()) > files_per_batch for df in logs if df)


def _survey(log_name: str, df: DataFrame, high_water_mark: int) -> DataFrame:
    arrival_aggs = F.min("arrived_at").alias("first_arrival"), F.max(
        "arrived_at"
    ).alias("last_arrival")
    new_rows_df = df.filter(col("landed_at") > high_water_mark)
    return new_rows_df.groupBy(lit(log_name).alias("log"), "landed_at").agg(
        *arrival_aggs
    )


def _earliest_unread_time(files_df: DataFrame) -> Column:
    min_landed_at, max_landed_at = files_df.agg(
        *(zeroifnull(agg_fn("landed_at")) for agg_fn in (F.min, F.max))
    ).first()
    bin_index = floor(
        (col("landed_at") - min_landed_at)
        * _NUM_STEPS
        / (max_landed_at - min_landed_at + 1)
    )
    min_arrival_by_bin = dict(
        files_df.groupBy(bin_index).agg(F.min("first_arrival")).collect()
    )
    suffix_minima = accumulate(
        (min_arrival_by_bin.get(i, datetime.max) for i in reversed(range(_NUM_STEPS))),
        min,
    )
    lower_bounds = split(lit(",".join(map(str, reversed(list(suffix_minima))))), ",")
    # A file that predates this scan's range but was not in an earlier scan must not advance the clock.
    return when(bin_index < 0, lit("1970-01-01").cast("timestamp_ntz")).when(
        bin_index < _NUM_STEPS,
        get(lower_bounds.cast("array<timestamp_ntz>"), bin_index.cast("int")),
    )
