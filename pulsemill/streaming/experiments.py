"""Continuously updated significance tests for every registered experiment plan."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from pulsemill.functions.measures import ctr, sum_columns
from pulsemill.functions.times import DAY, day, seconds
from pulsemill.operators.events import feed_counts
from pulsemill.operators.registry import PLAN_KEY, join_plan_sides
from pulsemill.operators.significance import (
    WELCH_COLUMNS_WITH_MEANS,
    fill_missing_comparisons,
    weighted_moments,
    welch_from_moments,
)
from pulsemill.operators.units import enrolled
from pulsemill.periods import collect_event_dates
from pulsemill.scratch import pin
from pulsemill.sources.journal import Journal
from pulsemill.sources.schemas import EXPERIMENT_PLANS, FEED
from pulsemill.sources.tables import Table
from pulsemill.sources.warehouse import Warehouse
from pulsemill.streaming.memory import FORGET_AT, KEEP_STATE, StateRetention
from pulsemill.streaming.pace import CATCH_UP, Pace

_RESULTS_SCHEMA = """
    plan_id BIGINT, n_control BIGINT, n_treatment BIGINT, mean_control DOUBLE,
    mean_treatment DOUBLE, t DOUBLE, df DOUBLE, p_value DOUBLE, edition STRING"""
_HISTOGRAM_SCHEMA = (
    "plan_id BIGINT, treated BOOLEAN, likes BIGINT, views BIGINT, units BIGINT"
)
_UNITS_SCHEMA = """
    event_date DATE, plan_id BIGINT, treated BOOLEAN, user_id BIGINT, likes BIGINT, views BIGINT"""
_SIDE = [*PLAN_KEY, "treated"]
_COUNTERS = ["likes", "views"]
# A unit's ``event_date`` is its plan's end date, or this sentinel date for an open-ended plan.
_UNIT = ["event_date", *_SIDE, "user_id"]
_ENDLESS = date(5000, 1, 1)


def monitor_experiments(
    warehouse: Warehouse,
    folder: str,
    keep_state: timedelta = KEEP_STATE,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain Welch's t-test on user CTR for every plan, including arbitrarily late rows.

    State holds two counters per plan and unit, and expires ``keep_state`` after the plan's last
    day. Each batch also persists its increments, so rows that arrive after expiry can look up their
    units' counters in storage.

    Each arm has a histogram of units by likes and views. A batch moves only the units it affects
    from their old bin to their new one, and the tests are computed exactly from that small table.

    Plans are read once at startup. Changing the plans or ``keep_state`` creates a new ``edition``,
    which reprocesses the log from the beginning, since a new plan may cover past dates.
    """
    spark = warehouse.spark
    plans = pin(warehouse.table(EXPERIMENT_PLANS).drop("title"))
    plan_hash = xxhash64(*plans.columns, lit(seconds(keep_state)))
    (edition,) = plans.agg(F.hex(zeroifnull(bit_xor(plan_hash)))).first()
    edition_path = f"{folder}/editions/{edition}"
    table = Table(spark, f"{folder}/experiment_results", _RESULTS_SCHEMA, ("edition",))
    histogram_journal = Journal(
        spark, f"{edition_path}/cells", _HISTOGRAM_SCHEMA, _aggregate_histogram
    )
    counter_journal = Journal(
        spark, f"{edition_path}/counters", _UNITS_SCHEMA, _aggregate_units, large=True
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_totals = [
            F.sum(f"held_{name}").alias(f"held_{name}") for name in _COUNTERS
        ]
        units = pin(
            batch_df.groupBy(*_UNIT).agg(*sum_columns(_COUNTERS), *state_totals)
        )
        expiring_units = units.filter(col("event_date") < day(_ENDLESS))
        counter_journal.record(expiring_units.select(*_UNIT, *_COUNTERS), batch_id)
        expired_dates = (
            collect_event_dates(units.filter(col("held_views").isNull()))
            if batch_id
            else []
        )
        histogram_journal.record(
            _compute_histogram_deltas(
                units, counter_journal.through(batch_id - 1, expired_dates)
            ),
            batch_id,
        )
        histogram = _aggregate_histogram(
            histogram_journal.through(batch_id)
        ).withColumn("ctr", ctr())
        tests = welch_from_moments(
            weighted_moments(histogram, "ctr", "units", _SIDE), PLAN_KEY
        )
        results = fill_missing_comparisons(plans.select(PLAN_KEY), tests)
        table.replace_partitions(results.withColumn("edition", lit(edition)))

    pace.run_updates(
        _build_unit_updates(*pace.streams(warehouse, FEED), plans, keep_state),
        process_batch,
        edition_path,
    )
    return (
        table.read()
        .filter(col("edition") == edition)
        .select(*PLAN_KEY, *WELCH_COLUMNS_WITH_MEANS)
    )


def _build_unit_updates(
    feed: DataFrame, plans: DataFrame, keep_state: timedelta
) -> DataFrame:
    """Return each row's per-unit increments, plus ``held_`` totals for units still in state."""
    retention = StateRetention(
        col("event_date").cast("timestamp_ntz") + DAY, keep_state
    )
    increments = (
        join_plan_sides(feed_counts(enrolled(feed)), plans)
        .withColumn("event_date", least("end_date", day(_ENDLESS)))
        .select(*_UNIT, *_COUNTERS)
    )
    sums = [F.sum(name).alias(f"held_{name}") for name in _COUNTERS]
    state_totals = (
        retention.recent(increments, pulse=feed)
        .groupBy(FORGET_AT, *_UNIT)
        .agg(*sums)
        .drop(FORGET_AT)
    )
    return state_totals.unionByName(increments, allowMissingColumns=True)


def _compute_histogram_deltas(
    units: DataFrame, stored_counters: DataFrame
) -> DataFrame:
    """Return the net change per bin from moving each unit in a batch from its old to its new bin."""
    expired_counters = stored_counters.join(
        units.filter(col("held_views").isNull()), _UNIT, "left_semi"
    )
    stored_totals = _aggregate_units(expired_counters).toDF(
        *_UNIT, *(f"stored_{name}" for name in _COUNTERS)
    )
    new_totals = {
        n: coalesce(f"held_{n}", zeroifnull(f"stored_{n}") + col(n)) for n in _COUNTERS
    }
    old_totals = {name: new_totals[name] - col(name) for name in _COUNTERS}
    delta_structs = [
        struct(
            *(totals[name].alias(name) for name in _COUNTERS), lit(sign).alias("units")
        )
        for totals, sign in ((new_totals, 1), (old_totals, -1))
    ]
    deltas = units.join(stored_totals, _UNIT, "left").select(
        *_SIDE, inline(array(*delta_structs))
    )
    return _aggregate_histogram(deltas.filter(col("views") > 0))


def _aggregate_units(units: DataFrame) -> DataFrame:
    return units.groupBy(*_UNIT).agg(*sum_columns(_COUNTERS))


def _aggregate_histogram(cells: DataFrame) -> DataFrame:
    return (
        cells.groupBy(*_SIDE, *_COUNTERS)
        .agg(*sum_columns(["units"]))
        .filter(col("units") != 0)
    )
