"""Event ingestion: write the logs partitioned by date, and load delivered text exports into them."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from pulsemill.periods import ALL_DATES, Days
from pulsemill.scratch import apply_join_hint, pin
from pulsemill.sources.exports import (
    LINE_KEY,
    ExportFormat,
    bad_lines,
    summarize_exports,
    good_lines,
    parse_exports,
)
from pulsemill.sources.schemas import FEED, MESSAGES, SCHEMAS
from pulsemill.sources.tables import Table
from pulsemill.sources.warehouse import COLLECTED, EXPORTED, Warehouse

_PROVENANCE = "export_id BIGINT, line_no INT, event_date DATE, origin STRING"
_QUARANTINE = (
    "service STRING, export_id BIGINT, line_no INT, line STRING, reason STRING"
)
_LEDGER = """
    export_id BIGINT, good_lines BIGINT, bad_lines BIGINT,
    first_event TIMESTAMP_NTZ, last_event TIMESTAMP_NTZ"""


@dataclass(frozen=True)
class EventStore:
    """Date-partitioned event logs, with a ledger of the exports loaded into them.

    The directory uses the ``Warehouse`` layout, so any batch job can read it. Streaming jobs reject
    logs that contain collected rows, because those files are replaced whenever a date is reloaded.
    """

    spark: SparkSession
    folder: str

    def log(self, name: str) -> Table:
        """Return a log table, subpartitioned by ``origin`` so each origin reloads independently."""
        path = Warehouse(self.spark, self.folder).path(name)
        schema = f"{SCHEMAS[name]}, {_PROVENANCE}"
        return Table(self.spark, path, schema, ("event_date", "origin"), large=True)

    def quarantine(self, export_format: ExportFormat) -> Table:
        """Return the table of rejected export lines and their rejection reasons."""
        return Table(
            self.spark, f"{self.folder}/{export_format.service}_quarantine", _QUARANTINE
        )

    def ledger(self, export_format: ExportFormat) -> Table:
        """Return the ledger table, which has one row per fully loaded export."""
        return Table(
            self.spark, f"{self.folder}/{export_format.service}_ledger", _LEDGER
        )

    def store(self, name: str, events_df: DataFrame) -> None:
        """Overwrite the collected-origin partitions for the dates in ``events_df``."""
        provenance = {
            "export_id": lit(None).cast("bigint"),
            "line_no": lit(None).cast("int"),
            "origin": lit(COLLECTED),
        }
        self.log(name).replace_partitions(events_df.withColumns(provenance))

    def add_exports(
        self, deliveries_df: DataFrame, export_format: ExportFormat
    ) -> None:
        """Load the exports that are not yet in the ledger, ignoring duplicate deliveries.

        The ledger is written last, so a retry after a failure picks up the same exports and appends
        only the lines that are still missing.
        """
        ledger = self.ledger(export_format)
        loaded_df = ledger.read().select("export_id", lit(True).alias("loaded"))
        ids = pin(
            deliveries_df.groupBy("export_id")
            .count()
            .join(loaded_df, "export_id", "left")
        )
        new_ids_df = ids.filter(col("loaded").isNull())
        min_id, max_id = new_ids_df.agg(F.min("export_id"), F.max("export_id")).first()
        if min_id is None:
            return
        in_id_range = col("export_id").between(min_id, max_id)
        lines_df = pin(
            parse_exports(_deduplicate_new_exports(deliveries_df, ids), export_format)
        )
        events_df = good_lines(lines_df).withColumns(
            {"event_date": col("event_time").cast("date"), "origin": lit(EXPORTED)}
        )
        is_exported = col("origin") == EXPORTED
        self.log(export_format.log).append_missing(
            events_df, LINE_KEY, among=is_exported & in_id_range
        )
        self.quarantine(export_format).append_missing(
            bad_lines(lines_df, export_format), LINE_KEY, among=in_id_range
        )
        ledger.append(summarize_exports(new_ids_df, lines_df))


def store_logs(warehouse: Warehouse, target: str, days: Days = ALL_DATES) -> EventStore:
    """Write all rows of both logs partitioned by event date, to enable partition pruning."""
    store = EventStore(warehouse.spark, target)
    for name, events_df in zip((FEED, MESSAGES), warehouse.logs(days)):
        store.store(name, events_df)
    return store


def load_exports(
    warehouse: Warehouse, target: str, service: ExportFormat
) -> EventStore:
    """Load each of a service's exports into its log exactly once, quarantining invalid lines."""
    store = EventStore(warehouse.spark, target)
    store.add_exports(warehouse.table(service.deliveries), service)
    return store


def check_exports(
    warehouse: Warehouse, target: str, service: ExportFormat
) -> DataFrame:
    """Quarantine the invalid lines in a service's exports without loading the valid ones."""
    rejected_df = bad_lines(
        parse_exports(warehouse.table(service.deliveries), service), service
    )
    quarantine = EventStore(warehouse.spark, target).quarantine(service)
    quarantine.append_missing(rejected_df.distinct(), LINE_KEY)
    return quarantine.read()


def _deduplicate_new_exports(deliveries_df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return one delivery per export that is not yet ``loaded``, shuffling only the duplicates.

    Exports delivered once are filtered at the scan, with a semi join on their ids or an anti join
    on all other ids, whichever set is smaller.
    """
    is_new = col("loaded").isNull()
    is_duplicate = col("count") > 1
    is_new_unique = is_new & ~is_duplicate
    num_unique, num_other, num_duplicates = ids.agg(
        *map(count_if, (is_new_unique, ~is_new_unique, is_new & is_duplicate))
    ).first()

    def filter_deliveries(
        condition: Column, num_keys: int, how: str = "left_semi"
    ) -> DataFrame:
        keys_df = apply_join_hint(ids.filter(condition).select("export_id"), num_keys)
        return deliveries_df.join(keys_df, "export_id", how)

    unique_df = (
        filter_deliveries(is_new_unique, num_unique)
        if num_unique < num_other
        else filter_deliveries(~is_new_unique, num_other, "left_anti")
    )
    if not num_duplicates:
        return unique_df
    return unique_df.union(
        filter_deliveries(is_new & is_duplicate, num_duplicates).dropDuplicates(
            ["export_id"]
        )
    )
