from datetime import date, timedelta

import pytest

from pulsemill import cli
from pulsemill.operators.units import Pair
from pulsemill.periods import Days
from pulsemill.plans import engagement_sql, slices_sql, streams_sql
from pulsemill.sources.schemas import FEED, MESSAGES
from tests.support import assert_same_rows, feed_row, run_sql


def test_options_are_parsed_using_job_parameter_types():
    command = "report-linearized-likes --warehouse w --output o --days 2022-07-13.. --pairs 0v3,1v2"
    options = cli.build_parser().parse_args(command.split())
    assert (options.days, options.pairs) == (
        Days(date(2022, 7, 13)),
        [Pair(0, 3), Pair(1, 2)],
    )
    command = "track-daily-kpis --warehouse w --folder f --keep-state 7d --every 30s"
    options = cli.build_parser().parse_args(command.split())
    assert (options.keep_state, options.every) == (timedelta(7), timedelta(seconds=30))


@pytest.mark.parametrize(
    "command",
    [
        "load-daily-slices --warehouse w --target t",
        "load-daily-slices --warehouse w --target t --run-date yesterday",
        "load-exports --warehouse w --target t --service mail",
        "track-daily-kpis --warehouse w --folder f --every 5",
        "query --warehouse w --name nothing",
        "publish-feed-kpis --warehouse w",
    ],
)
def test_invalid_commands_exit_with_error(spark, command):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(command.split())
    assert exc_info.value.code


@pytest.mark.parametrize(
    ("command", "table", "expected"),
    [
        ("query --name daily_feed_kpis --output", "", engagement_sql.DAILY_FEED_KPIS),
        (
            "follow-exports --service feed --target",
            "feed_ledger",
            streams_sql.STREAM_EXPORT_INGEST,
        ),
    ],
    ids=["query", "stream"],
)
def test_commands_write_output_tables(
    spark, awkward_tables, out, command, table, expected
):
    cli.main([*command.split(), out, "--warehouse", awkward_tables.folder])
    expected_rows = run_sql(awkward_tables.folder, expected)
    assert_same_rows(
        spark.read.parquet(f"{out}/{table}").select(expected_rows.column_names),
        expected_rows,
    )


def test_catalog_load_and_export_one_day(spark, awkward_tables, out):
    feed_path, messages_path = map(awkward_tables.warehouse.path, (FEED, MESSAGES))
    source_args = f"--warehouse {awkward_tables.folder} --catalog {out}/files"
    for command in (
        f"catalog-files --feed-folder {feed_path} --message-folder {messages_path} --target {out}/files",
        f"load-daily-slices {source_args} --run-date 2022-07-21 --target {out}/slices",
        f"export-slices --target {out}/slices --output {out}/plain",
    ):
        cli.main(command.split())
    expected_rows = run_sql(awkward_tables.folder, slices_sql.DAILY_SLICES_ETL)
    assert_same_rows(
        spark.read.parquet(f"{out}/plain").select(expected_rows.column_names),
        expected_rows,
    )


def test_refresh_prints_reloaded_days(tables, out, capsys):
    tables.add(
        FEED, [feed_row(day, 1) for day in ("2022-07-19", "2022-07-20", "2022-07-21")]
    )
    cli.main(
        [
            "refresh-slices",
            "--warehouse",
            tables.folder,
            "--target",
            out,
            "--now=2022-07-21",
        ]
    )
    assert capsys.readouterr().out.split() == ["2022-07-19", "2022-07-20"]
