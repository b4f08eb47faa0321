"""Queries for the daily reports, their text digests and their chart data."""

from pyspark.sql import DataFrame, SparkSession

from pulsemill.jobs.reports import PRODUCT_REPORT_DAYS, report_feed, report_product
from pulsemill.operators.engagement import daily_feed_kpis
from pulsemill.operators.reports import (
    feed_series,
    product_charts,
    product_digests,
    product_series,
    product_snapshot,
    with_earlier_values,
)
from pulsemill.periods import Days
from pulsemill.plans.defaults import LAST_WEEK, NOW, TODAY
from pulsemill.scratch import new_scratch_path
from pulsemill.sources.outbox import Outbox
from pulsemill.sources.schemas import OUTBOX
from pulsemill.sources.warehouse import Warehouse

REPORT_MONTH = Days.ending(TODAY, PRODUCT_REPORT_DAYS)


def daily_feed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feed report on a copy of the outbox; return 7 days of KPIs and yesterday's digest."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = new_scratch_path(spark, "report")
    outbox_path = f"{output_dir}/outbox"
    Outbox(spark, outbox_path).adopt(warehouse.table(OUTBOX))
    return report_feed(warehouse, TODAY, outbox_path, output_dir, now=NOW)


def full_product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the product report; return its ten metrics for today, a week ago and a month ago."""
    out_dir = new_scratch_path(spark, "report")
    return report_product(
        Warehouse(spark, data_dir), TODAY, f"{out_dir}/outbox", out_dir, now=NOW
    )


def product_digest_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text digest for each of the product report's three sections."""
    series = product_series(*Warehouse(spark, data_dir).logs(), REPORT_MONTH)
    return product_digests(product_snapshot(series, TODAY))


def period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten daily product metrics with their values from 7 and 30 days earlier."""
    return with_earlier_values(product_series(*Warehouse(spark, data_dir).logs()))


def feed_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for the feed report's four 7-day charts."""
    return feed_series(daily_feed_kpis(Warehouse(spark, data_dir).feed(LAST_WEEK)))


def product_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for the product report's ten 31-day charts, by section."""
    return product_charts(
        product_series(*Warehouse(spark, data_dir).logs(), REPORT_MONTH)
    )
