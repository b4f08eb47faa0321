"""Command-line interface. Each job is a subcommand whose options are the job's parameters."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime, timedelta
from types import UnionType
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

from pulsemill.jobs import (
    alerts,
    database,
    experiments,
    handover,
    ingestion,
    landing,
    reports,
    sketches,
    slices,
    users,
)
from pulsemill.operators.units import Pair
from pulsemill.periods import Days
from pulsemill.plans.catalog import discover_queries
from pulsemill.session import SMALL_DATA_CONF, build_session
from pulsemill.sources.database import JDBC_CONF_PREFIX, Database
from pulsemill.sources.exports import FORMATS, ExportFormat
from pulsemill.sources.warehouse import Warehouse
from pulsemill.streaming import alerts as live_alerts
from pulsemill.streaming import metrics as live_metrics
from pulsemill.streaming.experiments import monitor_experiments
from pulsemill.streaming.exports import follow_exports
from pulsemill.streaming.heartbeats import send_heartbeat
from pulsemill.streaming.outages import watch_outages
from pulsemill.streaming.pace import Pace

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def query(
    warehouse: Warehouse, name: str, output: str | None = None
) -> DataFrame | None:
    """Run a predefined query, and show its first rows or write the result to a new directory."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(
            f"No query is called {name}. There are: {', '.join(sorted(queries))}"
        )
    result_df = queries[name](warehouse.spark, warehouse.folder)
    if output is None:
        return result_df
    result_df.write.parquet(output)
    return None


JOBS = (
    landing.catalog_files,
    landing.find_unfit_files,
    ingestion.store_logs,
    ingestion.load_exports,
    ingestion.check_exports,
    handover.extract_user_feed,
    handover.publish_feed_kpis,
    slices.adopt_slices,
    slices.load_daily_slices,
    slices.load_slices_into_database,
    slices.backfill_slices,
    slices.refresh_slices,
    slices.repair_slices,
    slices.export_slices,
    sketches.store_user_sketches,
    users.merge_user_registry,
    users.store_sessions,
    reports.report_feed,
    reports.report_product,
    experiments.check_split,
    experiments.report_ab_test,
    experiments.report_linearized_likes,
    experiments.report_from_database,
    alerts.alert_on_latest,
    alerts.alert_on_gaps,
    alerts.study_forecast,
    alerts.backtest_forecast,
    database.summarise_database_events,
    database.report_database_events,
    database.alert_on_database_events,
    live_metrics.track_intraday_metrics,
    live_metrics.track_daily_kpis,
    live_metrics.track_user_activity,
    live_metrics.publish_closed_buckets,
    live_metrics.correct_closed_buckets,
    live_alerts.watch_gaps,
    live_alerts.watch_quartiles,
    live_alerts.watch_forecasts,
    watch_outages,
    monitor_experiments,
    follow_exports,
    send_heartbeat,
    query,
)


def span(text: str) -> timedelta:
    """Parse a duration such as ``30s``, ``15m``, ``1h`` or ``7d``."""
    if text[-1:] not in _UNITS:
        raise ValueError(text)
    return timedelta(**{_UNITS[text[-1]]: int(text[:-1])})


def pairs(text: str) -> list[Pair]:
    """Parse comma-separated experiment arm pairs such as ``0v3,1v2``."""
    return [Pair.parse(part) for part in text.split(",")]


def service(text: str) -> ExportFormat:
    """Look up the export format for a service name."""
    if text not in FORMATS:
        raise ValueError(text)
    return FORMATS[text]


# Maps each parameter type to its argparse (type converter, metavar).
_ARG_PARSERS = {
    str: (str, None),
    int: (int, "N"),
    float: (float, "X"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (datetime.fromisoformat, "YYYY-MM-DDTHH:MM"),
    timedelta: (span, "30s|15m|1h|7d"),
    Days: (Days.parse, "FIRST..LAST"),
    Pair: (Pair.parse, "1v2"),
    Sequence[Pair]: (pairs, "0v3,1v2"),
    ExportFormat: (service, "|".join(FORMATS)),
    slices.Population: (slices.Population, "|".join(slices.Population)),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="pulsemill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--small-data", action="store_true", help="tune Spark for a trial"
        )
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. If the job returns a DataFrame, show its first rows."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    spark_conf = SMALL_DATA_CONF if options.pop("small_data") else {}
    spark = build_session(f"pulsemill {job.__name__}", spark_conf)
    job_params = inspect.signature(job).parameters
    if "warehouse" in job_params:
        options["warehouse"] = Warehouse(
            spark, options["warehouse"], options.pop("catalog")
        )
    if "spark" in job_params:
        options["spark"] = spark
    if "pace" in job_params:
        options["pace"] = Pace(
            **{field.name: options.pop(field.name) for field in fields(Pace)}
        )
    if "database" in job_params:
        options["database"] = Database.from_session(spark)
        if options["database"] is None:
            raise SystemExit(
                f"Set {JDBC_CONF_PREFIX}url to the database's JDBC address"
            )
    result = job(**options)
    if isinstance(result, DataFrame):
        result.show(truncate=60)
    elif isinstance(result, list):
        print(*result, sep="\n")


def _add_options(parser: argparse.ArgumentParser, function: Callable[..., Any]) -> None:
    for name, parameter in inspect.signature(function).parameters.items():
        param_type = parameter.annotation
        if param_type is Pace:
            _add_options(parser, Pace)
        elif param_type is Warehouse:
            parser.add_argument(
                "--warehouse", required=True, help="the folder of input tables"
            )
            parser.add_argument(
                "--catalog", help="an index of its log files, for dated jobs"
            )
        elif param_type not in (SparkSession, Database):
            converter, metavar = _ARG_PARSERS[
                (
                    get_args(param_type)[0]
                    if isinstance(param_type, UnionType)
                    else param_type
                )
            ]
            required = parameter.default is parameter.empty
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=converter,
                metavar=metavar,
                required=required,
                default=parameter.default,
                help=(
                    None
                    if required or parameter.default is None
                    else "default: %(default)s"
                ),
            )
