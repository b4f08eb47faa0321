"""Test log storage and export loading. All export data, including malformed lines, is synthetic."""

from datetime import date

import pytest

from pulsemill.jobs.ingestion import check_exports, load_exports, store_logs
from pulsemill.periods import Days
from pulsemill.sources.exports import FEED_FORMAT, MESSAGE_FORMAT, parse_exports
from pulsemill.sources.schemas import FEED_EXPORTS, MESSAGE_EXPORTS, MESSAGES, SCHEMAS
from pulsemill.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    frame,
    message_row,
    stopped_at_write,
    to_sorted_tuples,
)

NOON = "2022-07-10 12:00:00"


def export(export_id: int, *lines: str) -> dict:
    return {
        "export_id": export_id,
        "fetched_at": at("2022-07-12"),
        "body": "\n".join(lines),
    }


def message_export(export_id: int) -> dict:
    valid_line = f"{NOON}\t{export_id}\t9"
    return export(
        export_id, "time\tuser_id\treciever_id", valid_line, valid_line, "broken"
    )


def parse_lines(spark, *lines: str):
    exports_df = frame(spark, [export(1, *lines).values()], SCHEMAS[FEED_EXPORTS])
    return parse_exports(exports_df, FEED_FORMAT)


def test_fields_are_mapped_by_header_name(spark):
    parsed_df = parse_lines(
        spark,
        "os\tbuild\tage\ttime\tage\r",
        f' "x \t1\t007\t{NOON}\tignored\r',
        "",
        f"\t1\t\\N\t{NOON}\t",
    )
    assert to_sorted_tuples(
        parsed_df, "line_no", "event_time", "user_id", "age", "os", "reason"
    ) == [
        (2, at(NOON), None, 7, ' "x ', None),
        (4, at(NOON), None, None, "", None),
    ]


def test_malformed_line_reports_first_matching_rejection_reason(spark):
    reasons = {
        "never\tx": "field_count",
        "2022-02-30 12:00:00\tx\t1": "time",
        "\\N\t1\t1": "time",
        f"{NOON}\t\t1": "integer",
        f"{NOON}\t+1\t1": "integer",
        f"{NOON}\t1\t{2**31}": "integer",
        f"{NOON}\t{2**31}\t1": None,
    }
    rows = to_sorted_tuples(
        parse_lines(spark, "time\tuser_id\tage", *reasons), "line_no", "line", "reason"
    )
    assert [row[1:] for row in rows] == [
        (reason and line, reason) for line, reason in reasons.items()
    ]


def test_stored_logs_match_raw_logs_after_failure_and_rerun(spark, awkward_tables, out):
    raw_warehouse = awkward_tables.warehouse
    with stopped_at_write(2):
        store_logs(raw_warehouse, out)
    store_logs(raw_warehouse, out)
    store_logs(raw_warehouse, out, Days(first=date(2022, 7, 20)))
    for stored_df, raw_df in zip(Warehouse(spark, out).logs(), raw_warehouse.logs()):
        assert_same_rows(stored_df, raw_df)


@pytest.mark.parametrize("write", [1, 2, 3])
def test_exports_are_loaded_exactly_once_after_failure_at_any_write(tables, out, write):
    tables.add(
        MESSAGE_EXPORTS, [message_export(1), message_export(3), message_export(1)]
    )
    with stopped_at_write(write):
        load_exports(tables.warehouse, out, MESSAGE_FORMAT)
    tables.add(MESSAGE_EXPORTS, [message_export(2), message_export(3)])
    store = load_exports(tables.warehouse, out, MESSAGE_FORMAT)

    expected_keys = [
        (export_id, line_no) for export_id in (1, 2, 3) for line_no in (2, 3)
    ]
    assert (
        to_sorted_tuples(store.log(MESSAGES).read(), "export_id", "line_no")
        == expected_keys
    )
    assert to_sorted_tuples(store.quarantine(MESSAGE_FORMAT).read(), "export_id") == [
        (1,),
        (2,),
        (3,),
    ]
    ledger_df = store.ledger(MESSAGE_FORMAT).read()
    assert to_sorted_tuples(ledger_df) == [
        (export_id, 2, 1, at(NOON), at(NOON)) for export_id in (1, 2, 3)
    ]

    files_before = list_data_files(out)
    load_exports(tables.warehouse, out, MESSAGE_FORMAT)
    assert list_data_files(out) == files_before


def test_rerunning_store_logs_preserves_rows_loaded_from_exports(spark, tables, out):
    tables.add(MESSAGES, [message_row(NOON, 5, 6)])
    tables.add(MESSAGE_EXPORTS, [message_export(1)])
    store_logs(tables.warehouse, out)
    load_exports(tables.warehouse, out, MESSAGE_FORMAT)
    store_logs(tables.warehouse, out)
    merged = to_sorted_tuples(
        Warehouse(spark, out).messages(), "user_id", "receiver_id", "arrived_at"
    )
    assert merged == [(1, 9, at("2022-07-12"))] * 2 + [(5, 6, at(NOON))]


def test_check_then_load_quarantines_malformed_line_once(tables, out):
    tables.add(MESSAGE_EXPORTS, [message_export(1)])
    check_exports(tables.warehouse, out, MESSAGE_FORMAT)
    load_exports(tables.warehouse, out, MESSAGE_FORMAT)
    quarantined_df = check_exports(tables.warehouse, out, MESSAGE_FORMAT)
    assert to_sorted_tuples(quarantined_df) == [
        ("messages", 1, 4, "broken", "field_count")
    ]
