"""Check what drives a job's cost on a cluster: scans, broadcasts and data volume per task."""

import re
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, date_from_unix_date, when

from pulsemill import scratch
from pulsemill.jobs import ingestion
from pulsemill.jobs.ingestion import load_exports, store_logs
from pulsemill.operators import intraday
from pulsemill.plans.catalog import discover_queries
from pulsemill.session import prefer_shuffled_hash_join
from pulsemill.sources.exports import FEED_FORMAT
from pulsemill.sources.schemas import EXPERIMENT_PLANS, FEED, FEED_EXPORTS, MESSAGES
from pulsemill.sources.tables import DATE_PARTITION_COLUMNS, Table
from tests.support import (
    WarehouseBuilder,
    assert_same_rows,
    at,
    list_data_files,
    feed_row,
    message_row,
)

QUERIES = discover_queries()


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def stored_by_day(awkward_tables, tmp_path_factory) -> str:
    return store_logs(
        awkward_tables.warehouse, str(tmp_path_factory.mktemp("store"))
    ).folder


@pytest.fixture(scope="module")
def flooded(spark, awkward_tables, tmp_path_factory) -> str:
    """Build skewed logs in which one user has about 20,000 rows per log in one 15-minute bucket."""
    tables = WarehouseBuilder(spark, tmp_path_factory.mktemp("flooded"))
    event_times = [
        at("2022-07-19 12:00") + timedelta(milliseconds=n) for n in range(20_000)
    ]
    user_ids = [*range(2, 20), *[1] * len(event_times)]
    tables.add(
        FEED, [feed_row(ts, user_id) for ts, user_id in zip(event_times, user_ids)]
    )
    tables.add(
        MESSAGES,
        [message_row(ts, user_id, 2) for ts, user_id in zip(event_times, user_ids)],
    )
    tables.add(EXPERIMENT_PLANS, awkward_tables.rows(EXPERIMENT_PLANS))
    return tables.folder


@pytest.mark.parametrize(
    "name",
    [
        *(
            "daily_feed_kpis",
            "segment_daily_kpis",
            "audience_split",
            "period_comparison",
        ),
        *(
            "user_activity_all",
            "slices_as_written",
            "late_data_revisions",
            "iqr_anomalies",
        ),
        *(
            "experiment_segment_effects",
            "experiment_message_guardrail",
            "planned_split_audit",
        ),
    ],
)
def test_hot_key_is_aggregated_before_shuffle(spark, flooded, plan_of, name):
    df = QUERIES[name](spark, flooded)
    df.collect()
    stage_row_counts = re.findall(r"QueryStage .*rowCount=([\d.E+]+)", plan_of(df))
    assert 0 < max(map(float, stage_row_counts)) < 500


@pytest.mark.parametrize(
    "name", ["experiment_units", "intraday_metrics", "feed_chart_series"]
)
def test_date_filtered_queries_prune_partitions_and_columns(
    spark, awkward_tables, stored_by_day, plan_of, name
):
    df = QUERIES[name](spark, stored_by_day)
    plan = plan_of(df)
    partition_filters = re.findall(
        r"PartitionFilters: .*event_date#\d+ >= .*event_date#\d+ <= ", plan
    )
    assert len(partition_filters) == plan.count("Location: ")
    assert not re.search(r"ReadSchema: .*\b(os|age|gender|arrived_at):", plan)
    assert_same_rows(df, QUERIES[name](spark, awkward_tables.folder))


@pytest.mark.parametrize(
    "name", ["smoothed_user_ctr", "planned_split_audit", "slices_refresh_plan"]
)
def test_results_are_unchanged_above_broadcast_threshold(
    spark, awkward_tables, monkeypatch, name
):
    expected = QUERIES[name](spark, awkward_tables.folder).toArrow()
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", 0)
    assert_same_rows(QUERIES[name](spark, awkward_tables.folder), expected)


@pytest.mark.parametrize(
    ("rows", "join"), [(10, "BroadcastHashJoin"), (11, "SortMergeJoin")]
)
def test_broadcast_if_small_respects_row_threshold(
    spark, monkeypatch, plan_of, rows, join
):
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", 10)
    right_df = scratch.broadcast_if_small(spark.range(rows))
    assert join in plan_of(spark.range(99).join(right_df, "id"))


@pytest.mark.parametrize(
    ("size", "join"), [(100, "ShuffledHashJoin"), (500_000, "SortMergeJoin")]
)
def test_shuffled_hash_join_is_used_only_if_one_side_is_small(
    spark, plan_of, size, join
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with prefer_shuffled_hash_join(session):
        df = session.range(600_000).join(session.range(size), "id").groupBy().count()
        assert df.collect() == [(size,)]
    assert join in plan_of(df).partition("Initial Plan")[0]


@pytest.mark.parametrize("name", ["segment_intraday_grid", "segment_forecast_alerts"])
def test_segment_partition_count_scales_with_event_count(
    spark, tables, monkeypatch, plan_of, name
):
    num_tasks = spark.sparkContext.defaultParallelism + 3
    tables.add(
        FEED,
        [
            feed_row("2022-07-21 18:50", n // 2, age=n % 3)
            for n in range(10 * num_tasks)
        ],
    )
    expected = QUERIES[name](spark, tables.folder).toArrow()
    monkeypatch.setattr(intraday, "SEGMENT_EVENTS_PER_TASK", 10)
    df = QUERIES[name](spark, tables.folder)
    assert re.search(
        rf"hashpartitioning\(user_id#\w+, ts#\w+, {num_tasks}\), \w+_NUM", plan_of(df)
    )
    assert_same_rows(df, expected)


def test_skewed_partition_is_written_by_multiple_tasks(spark, out):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    event_date = date_from_unix_date(
        when(col("id") % 3 == 0, 0).otherwise(col("id") % 30)
    )
    df = session.range(0, 150_000, 1, 8).withColumn("event_date", event_date)
    Table(
        session, out, "id BIGINT, event_date DATE", DATE_PARTITION_COLUMNS, large=True
    ).replace_partitions(df)
    assert len(list_data_files(f"{out}/event_date=1970-01-01")) > 2
    assert session.read.parquet(out).count() == 150_000


def test_non_duplicate_export_bodies_are_not_shuffled_or_materialized(
    tables, out, monkeypatch, plan_of
):
    export = {"fetched_at": at("2022-07-20"), "body": "time\n2022-07-19 12:00:00"}
    tables.add(FEED_EXPORTS, [{"export_id": n, **export} for n in (*range(500), 7)])
    materialized_dfs = []
    monkeypatch.setattr(
        ingestion, "pin", lambda df: materialized_dfs.append(df) or scratch.pin(df)
    )
    assert (
        load_exports(tables.warehouse, out, FEED_FORMAT).log(FEED).read().count() == 500
    )
    assert not any("body" in df.columns for df in materialized_dfs)
    (parsed_df,) = (df for df in materialized_dfs if "line_no" in df.columns)
    assert set(
        re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan_of(parsed_df))
    ) == {"1"}
