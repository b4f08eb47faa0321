import os
from datetime import date

import pytest

from pulsemill.jobs.landing import catalog_files
from pulsemill.periods import BucketRange, Days
from pulsemill.plans.defaults import NOW
from pulsemill.sources.file_catalog import FileCatalog
from pulsemill.sources.schemas import FEED, MESSAGES, SCHEMAS, SchemaError
from pulsemill.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    feed_row,
    corrupt_file,
    message_row,
    stopped_at_write,
    to_sorted_tuples,
)


def july_date(day: int) -> date:
    return date(2022, 7, day)


def load(tables, catalog_path: str):
    warehouse = tables.warehouse
    return catalog_files(
        warehouse.spark, warehouse.path(FEED), warehouse.path(MESSAGES), catalog_path
    )


def test_load_reads_only_new_files_regardless_of_modification_time(spark, tables, out):
    times = ["2022-07-05 08:00", "2022-07-05 09:00", "2022-07-05 09:00", "1970-01-01"]
    tables.add(FEED, [feed_row(ts, None, arrived="2022-07-05 10:00") for ts in times])
    load(tables, out)
    for file in list_data_files(tables.folder):
        corrupt_file(file)
    os.utime(tables.add(MESSAGES, [message_row("2022-07-01", 1, 2)]), (0, 0))
    with stopped_at_write(1):
        load(tables, out)
    for _ in range(2):
        assert to_sorted_tuples(load(tables, out)) == [
            ("feed", july_date(5), date(1970, 1, 1), 1, 1, at(times[3]), at(times[3])),
            ("feed", july_date(5), july_date(5), 1, 3, at(times[0]), at(times[1])),
            (
                "messages",
                july_date(1),
                july_date(1),
                2,
                1,
                at("2022-07-01"),
                at("2022-07-01"),
            ),
        ]
    assert FileCatalog(spark, out).table.version() == 2


def test_date_filter_prunes_files_of_unpartitioned_log(spark, tables, out):
    """Each daily file has outliers from 1970 and 2023, so min/max statistics could not prune it."""
    outliers = [feed_row("1970-01-01", 0), feed_row("2023-01-01", 0)]
    files = {
        day: tables.add(FEED, [feed_row(str(july_date(day)), day), *outliers])
        for day in range(1, 31)
    }
    late_file = tables.add(
        FEED, [feed_row("2022-07-09 23:59:59.999999", 99, arrived=NOW)]
    )
    load(tables, out)
    for day in files.keys() - {9}:
        corrupt_file(files[day])
    uncataloged_file = tables.add(
        FEED, [feed_row("2022-07-09", 100), feed_row("2022-07-10", 101)]
    )
    feed_df = Warehouse(spark, tables.folder, out).feed(Days.parse("2022-07-09"))
    assert to_sorted_tuples(feed_df, "user_id") == [(9,), (99,), (100,)]
    assert sorted(feed_df.inputFiles()) == [
        f"file://{f}" for f in (files[9], late_file, uncataloged_file)
    ]


def test_reads_return_same_rows_with_and_without_catalog(spark, awkward_tables, out):
    load(awkward_tables, out)
    indexed_warehouse = Warehouse(spark, awkward_tables.folder, out)
    ranges = map(Days.parse, ["..", "..1970-01-01", "2022-07-20..", "2030-01-01"])
    for period in (*ranges, BucketRange.closed_at(NOW, 1)):
        assert_same_rows(
            indexed_warehouse.messages(period),
            awkward_tables.warehouse.messages(period),
        )


def test_invalid_file_schema_aborts_entire_load_and_fails_reads(spark, tables, out):
    tables.add(FEED, [feed_row(NOW, 1)])
    tables.add(MESSAGES, [], SCHEMAS[MESSAGES].replace("receiver_id BIGINT,", ""))
    with pytest.raises(SchemaError, match="receiver_id is missing"):
        load(tables, out)
    assert FileCatalog(spark, out).entries().isEmpty()
    with pytest.raises(SchemaError, match="receiver_id is missing"):
        Warehouse(spark, tables.folder, out).messages(Days.parse("2022-07-01"))


def test_overwritten_file_is_read_and_recataloged(spark, tables, out):
    file = tables.add(FEED, [feed_row("2022-07-01", 1)])
    load(tables, out)
    tables.files -= 1
    assert tables.add(FEED, [feed_row("2022-07-02", user) for user in range(5)]) == file
    assert (
        Warehouse(spark, tables.folder, out).feed(Days.parse("2022-07-02")).count() == 5
    )
    assert to_sorted_tuples(
        load(tables, out), "event_date", "load_no", "row_count"
    ) == [(july_date(2), 2, 5)]
