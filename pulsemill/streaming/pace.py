"""Run streaming queries, either to process the available files or indefinitely."""

import threading
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pulsemill.functions.times import seconds
from pulsemill.session import is_local_mode, using_settings
from pulsemill.sources.warehouse import Warehouse

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# State is per user, so keep it on disk rather than on the heap. Session settings take precedence.
_DEFAULT_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}
# Every stream in this package relies on these Spark defaults.
_REQUIRED_CONF = {
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    "spark.sql.streaming.statefulOperator.allowMultiple": "true",
}
_NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"
_start_lock = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming query.

    If ``every`` is set, a batch is triggered at that interval until the job is stopped. Otherwise,
    the job processes the available files and returns. ``files_per_batch`` limits the batch size
    during a backlog. ``disorder`` is how far out of arrival order new files may land; buckets close
    that much later.
    """

    every: timedelta | None = None
    files_per_batch: int | None = None
    disorder: timedelta = timedelta()

    def until_caught_up(self) -> Self:
        """Return a copy of this config that stops once the available files are processed."""
        return replace(self, every=None)

    def streams(self, warehouse: Warehouse, *names: str) -> list[DataFrame]:
        """Read the named tables as streams, limited to ``files_per_batch``."""
        return [warehouse.stream(name, self.files_per_batch) for name in names]

    def run_updates(
        self,
        updates: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        folder: str,
    ) -> None:
        """Run a stream in update mode, passing each batch and its ID to ``process_batch``."""
        sink = foreach_batch_with_aqe(updates, process_batch, "update")
        self.run(
            updates.sparkSession,
            get_checkpoint_path(folder, "updates"),
            sink,
            timed=False,
        )

    def run(
        self,
        spark: SparkSession,
        checkpoint: str,
        sink: DataStreamWriter,
        timed: bool = True,
    ) -> None:
        """Run a streaming query. If ``timed``, a watermark or timeout can trigger a no-data batch."""
        conf = _get_stream_conf(spark) | {_NO_DATA_BATCHES_KEY: str(timed).lower()}
        trigger = {"availableNow": True}
        if self.every is not None:
            trigger = {"processingTime": f"{seconds(self.every)} seconds"}
        # A query copies the session config on start, so the overrides can be reverted afterwards.
        with _start_lock, using_settings(spark, conf):
            query = sink.trigger(**trigger).start(checkpointLocation=checkpoint)
        try:
            query.awaitTermination()
        finally:
            query.stop()


CATCH_UP = Pace()


def get_checkpoint_path(folder: str, name: str) -> str:
    """Return the checkpoint location of the named stream within a job's folder."""
    return f"{folder}/checkpoints/{name}"


def foreach_batch_with_aqe(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a ``foreachBatch`` sink that calls ``process_batch`` with AQE enabled.

    Spark disables adaptive query execution for a stateful stream, including its sink. The sink's
    joins and writes are ordinary batch work, though, and need AQE to handle skew and avoid small
    files.
    """

    def process_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        with using_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            process_batch(batch_df, batch_id)

    return df.writeStream.outputMode(output_mode).foreachBatch(process_with_aqe)


def _get_stream_conf(spark: SparkSession) -> dict[str, str]:
    defaults = dict(_DEFAULT_CONF)
    if is_local_mode(spark):
        # Each shuffle partition opens a state store, and the default 200 would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        key: spark.conf.get(key, value) for key, value in defaults.items()
    } | _REQUIRED_CONF
