"""SparkSession builder and configuration defaults for the pulsemill jobs."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each write task covers only a few dates, so keep one writer open per date instead of sorting.
    "spark.sql.maxConcurrentOutputFileWriters": "12",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Capturing a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# For local runs on small data, where task scheduling and query planning overhead dominate.
SMALL_DATA_CONF = {
    "spark.buffer.pageSize": "1m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn400m -XX:ReservedCodeCacheSize=512m",
    "spark.driver.memory": "3g",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "pulsemill", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions are left to the cluster."""
    settings = {**SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM, as they do with a ``local[n]`` master."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the ones that were changed on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    changed_keys = [key for key in settings if previous[key] != settings[key]]
    for key in changed_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in changed_keys:
            if previous[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous[key])


def prefer_shuffled_hash_join(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, use a shuffled hash join when every partition of one side is small.

    The threshold is the session's advisory partition size. Other joins remain sort-merge joins,
    which can spill to disk.
    """
    threshold = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return using_settings(
        spark, {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": threshold}
    )
