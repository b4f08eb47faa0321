from datetime import date
from pathlib import Path

from pulsemill.functions.measures import sum_columns
from pulsemill.sources import journal
from pulsemill.sources.journal import JournalHead, Journal
from tests.support import frame, to_sorted_tuples

SCHEMA = "event_date DATE, amount BIGINT"
MONDAY = date(2022, 7, 18)
TUESDAY = date(2022, 7, 19)


def add_up(rows):
    return rows.groupBy("event_date").agg(*sum_columns(["amount"]))


def test_live_slots_contain_each_batch_once_and_slot_count_stays_small():
    slots = {}
    for batch_id in range(5_000):
        live_before, live_after = journal._live_batch_ids(
            batch_id - 1
        ), journal._live_batch_ids(batch_id)
        assert journal._slot_for_batch(batch_id) not in map(
            journal._slot_for_batch, live_before
        )
        compacted_ids = [
            b
            for old_id in live_before - live_after
            for b in slots[journal._slot_for_batch(old_id)]
        ]
        slots[journal._slot_for_batch(batch_id)] = [*compacted_ids, batch_id]
        visible_ids = [
            b for live_id in live_after for b in slots[journal._slot_for_batch(live_id)]
        ]
        assert sorted(visible_ids) == list(range(batch_id + 1))
    assert len(slots) == 29


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, out, monkeypatch
):
    monkeypatch.setattr(journal, "FAN_IN", 2)
    table = Journal(spark, out, SCHEMA, add_up)
    assert table.read().count() == 0
    for batch_id in range(7):
        batch_df = frame(
            spark, [(MONDAY, 1 << batch_id)] + [(TUESDAY, 1)] * (batch_id == 0), SCHEMA
        )
        if batch_id == 3:
            table.record(batch_df, batch_id)
            # Simulate a crash that leaves one of the compacted files partially written.
            next(Path(out).glob("rows/*/slot=5/*.parquet")).write_bytes(b"PAR1")
            assert to_sorted_tuples(table.read()) == [(MONDAY, 7), (TUESDAY, 1)]
        table.record(batch_df, batch_id)
        table.publish(JournalHead(batch_id))
    assert to_sorted_tuples(table.read()) == [(MONDAY, 127), (TUESDAY, 1)]
    assert to_sorted_tuples(table.read([TUESDAY])) == [(TUESDAY, 1)]
    assert len(list(Path(out).glob(f"rows/event_date={MONDAY}/slot=*"))) == 3
