"""Versioned tables with atomic commits, snapshot reads and optimistic concurrency control.

A writer stages data in a hidden directory and renames it to ``version=N``. When several writers
race for the same version, one succeeds and the others must re-read the table state. Published
versions are never modified or deleted, so a reader's snapshot stays valid indefinitely.

Requires a file system with atomic directory renames, such as HDFS or a POSIX file system.
"""

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, zeroifnull

from pulsemill.sources.files import has_data, resolve_hadoop_path, glob_paths
from pulsemill.sources.tables import (
    DATE_PARTITION_COLUMNS,
    DATE_PARTITION_PREFIX,
    Table,
    create_empty_df,
)

VERSION_PARTITION_PREFIX = "version="
# Compaction fan-in: the number of commits per bundle, and of bundles per next-level bundle.
BUNDLE_SIZE = 32


class WriteConflictError(RuntimeError):
    """A concurrent writer overwrote the same partitions. Nothing was committed; rerun the job."""


@dataclass(frozen=True)
class VersionedAppendTable:
    """An append-only table that any Parquet reader can read, with a ``version`` for each row.

    Files directly under the table root are treated as version 0.

    Committing every 15 minutes creates 35,000 small directories a year, so writers also compact
    consecutive commits into hidden copies (bundles), and consecutive bundles into larger ones. Both
    the directories opened per read and the copies of each row grow logarithmically with commits.
    """

    spark: SparkSession
    path: str
    schema: str

    def version(self) -> int:
        """Return the latest committed version, or 0 if there are no commits."""
        return _get_latest_version(self.spark, self.path)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        return self.history(version).drop("version")

    def history(self, version: int | None = None, first: int = 0) -> DataFrame:
        """Read rows from versions ``first`` through ``version``, with each row's ``version``.

        Only directories containing those versions are opened.
        """
        last = self.version() if version is None else version
        bundles = [
            bundle
            for bundle in self._bundles()
            if bundle.start <= last and first < bundle.stop
        ]
        uncompacted_df = self._unbundled(range(first, last + 1), bundles)
        if not bundles:
            return uncompacted_df
        reader = self.spark.read.schema(self._with_version)
        compacted_df = reader.parquet(
            *map(self._folder_of, bundles), recursiveFileLookup=True
        )
        return uncompacted_df.union(
            compacted_df.filter(col("version").between(first, last))
        )

    def append(self, build_new_rows: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Commit and return the rows that ``build_new_rows`` derives from the current snapshot.

        An empty result creates no commit. If another writer commits first, ``build_new_rows`` is
        retried on the updated snapshot.
        """
        while True:
            read_version = self.version()
            self._bundle_up(read_version)
            with _staging_directory(self.spark, self.path) as staging_dir:
                staging_table = Table(self.spark, staging_dir.path, self.schema)
                staging_table.append(build_new_rows(self.read(read_version)))
                if staging_table.read().isEmpty():
                    return create_empty_df(self.spark, self.schema)
                if staging_dir.publish(read_version + 1):
                    return Table(self.spark, staging_dir.path, self.schema).read()

    @property
    def _with_version(self) -> str:
        return f"{self.schema}, version INT"

    def _unbundled(self, versions: range, bundles: list[range]) -> DataFrame:
        """Read the rows of the requested ``versions`` that are not covered by ``bundles``."""

        def should_read(name: str) -> bool:
            version = (
                _parse_version(name) if name.startswith(VERSION_PARTITION_PREFIX) else 0
            )
            return version in versions and not any(
                version in bundle for bundle in bundles
            )

        names = [
            path.rpartition("/")[2]
            for path in glob_paths(self.spark, self.path, "[^_.]*")
        ]
        paths = [f"{self.path}/{name}" for name in names if should_read(name)]
        if not paths:
            return create_empty_df(self.spark, self._with_version)
        version_col = regexp_extract(
            "_metadata.file_path", rf"/{VERSION_PARTITION_PREFIX}(\d+)/[^/]*$", 1
        )
        df = self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )
        return df.withColumn("version", zeroifnull(version_col.try_cast("int")))

    def _bundles(self) -> list[range]:
        """Return the version range of each bundle not contained in a larger one, oldest first."""
        paths = glob_paths(
            self.spark, f"{self.path}/_bundles", f"size=*/{VERSION_PARTITION_PREFIX}*"
        )
        partition_values = [map(_parse_version, path.split("/")[-2:]) for path in paths]
        bundles = [range(last - size + 1, last + 1) for size, last in partition_values]
        top_level_bundles = []
        for bundle in sorted(bundles, key=lambda bundle: (bundle.start, -bundle.stop)):
            if not top_level_bundles or bundle.start >= top_level_bundles[-1].stop:
                top_level_bundles.append(bundle)
        return top_level_bundles

    def _bundle_up(self, version: int) -> None:
        """Run pending compactions. Concurrent writers build identical bundles; only one is kept."""
        for target in _get_compaction_ranges(version):
            if any(
                bundle.start <= target.start and target.stop <= bundle.stop
                for bundle in self._bundles()
            ):
                continue
            with _staging_directory(
                self.spark, self._folder_of(target).rpartition("/")[0]
            ) as staging_dir:
                df = self.history(target[-1], first=target.start)
                Table(self.spark, staging_dir.path, self._with_version).append(df)
                staging_dir.publish(target[-1])

    def _folder_of(self, bundle: range) -> str:
        return _version_path(f"{self.path}/_bundles/size={len(bundle)}", bundle[-1])


@dataclass(frozen=True)
class VersionedPartitionedTable:
    """A table partitioned by ``event_date`` whose commits atomically overwrite whole partitions.

    Each partition is read from the latest commit that contains it. Commits are stored in a hidden
    directory, since a plain Parquet reader would otherwise load every version of a partition.
    ``large`` has the same meaning as in ``Table``.
    """

    spark: SparkSession
    path: str
    schema: str
    large: bool = False

    def version(self) -> int:
        """Return the latest committed version, or 0 if there are no commits."""
        if has_data(self.spark, self.path):
            raise ValueError(
                f"{self.path} holds files that are not part of a versioned table"
            )
        return _get_latest_version(self.spark, self._commits)

    def days(self, version: int | None = None) -> list[date]:
        """Return the partition dates loaded as of ``version``, including empty partitions."""
        return sorted(self._holders(version))

    def read(
        self, days: Collection[date] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read ``days`` (all by default) as of ``version``, isolated from later commits."""
        version_by_day = self._holders(version)
        selected_days = sorted(
            version_by_day if days is None else version_by_day.keys() & set(days)
        )
        paths = [
            f"{_version_path(self._commits, version_by_day[day])}/{DATE_PARTITION_PREFIX}{day}"
            for day in selected_days
        ]
        return Table(self.spark, self._commits, self.schema).read_folders(paths)

    def replace_days(
        self, df: DataFrame, read_version: int, emptied: Collection[date] = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others listed in ``emptied``.

        ``read_version`` is the table version from before the inputs of ``df`` were read. Raises
        ``WriteConflictError`` if a later commit wrote any of these partitions, since that commit
        may be based on newer inputs.
        """
        with _staging_directory(self.spark, self._commits) as staging_dir:
            staging_table = Table(
                self.spark,
                staging_dir.path,
                self.schema,
                DATE_PARTITION_COLUMNS,
                self.large,
            )
            staging_table.append(df)
            for day in emptied:
                staging_dir.add_folder(f"{DATE_PARTITION_PREFIX}{day}")
            days = staging_table.days()
            while days and not staging_dir.published:
                latest_version = self.version()
                version_by_day = (
                    self._holders(latest_version)
                    if latest_version > read_version
                    else {}
                )
                if conflicts := [
                    str(day)
                    for day in days
                    if version_by_day.get(day, 0) > read_version
                ]:
                    raise WriteConflictError(
                        f"Another run has loaded {', '.join(conflicts)} in {self.path}"
                    )
                staging_dir.publish(latest_version + 1)

    @property
    def _commits(self) -> str:
        return f"{self.path}/_versions"

    def _holders(self, version: int | None) -> dict[date, int]:
        """Map each partition date to the latest commit, up to ``version``, that contains it."""
        version = self.version() if version is None else version
        version_by_day = {}
        for path in glob_paths(
            self.spark,
            self._commits,
            f"{VERSION_PARTITION_PREFIX}*/{DATE_PARTITION_PREFIX}*",
        ):
            commit_version, day = (
                name.partition("=")[2] for name in path.split("/")[-2:]
            )
            if version_by_day.get(day, 0) < int(commit_version) <= version:
                version_by_day[day] = int(commit_version)
        return {
            date.fromisoformat(day): commit_version
            for day, commit_version in version_by_day.items()
        }


class _StagingDirectory:
    """A hidden directory, private to one writer, that can be published as a version."""

    def __init__(self, spark: SparkSession, table: str):
        self.spark = spark
        self.table = table
        self.name = f"_draft-{uuid4().hex}"
        self.path = f"{table}/{self.name}"
        self.published = False

    def add_folder(self, name: str) -> None:
        file_system, path = resolve_hadoop_path(self.spark, f"{self.path}/{name}")
        file_system.mkdirs(path)

    def publish(self, version: int) -> bool:
        """Publish this directory as ``version``. Return False if that version already exists."""
        target = _version_path(self.table, version)
        (file_system, source_path), (_, target_path) = (
            resolve_hadoop_path(self.spark, p) for p in (self.path, target)
        )
        if not file_system.rename(source_path, target_path):
            if not file_system.exists(target_path):
                raise OSError(f"{self.path} could not be renamed to {target}")
        # Renaming onto an existing directory moves the source inside it, where it stays hidden.
        elif glob_paths(self.spark, target, self.name):
            self.path = f"{target}/{self.name}"
        else:
            self.path, self.published = target, True
        return self.published


@contextmanager
def _staging_directory(spark: SparkSession, table: str) -> Iterator[_StagingDirectory]:
    """Yield a new staging directory and delete it on exit unless it was published."""
    staging_dir = _StagingDirectory(spark, table)
    try:
        yield staging_dir
    finally:
        if not staging_dir.published:
            file_system, path = resolve_hadoop_path(spark, staging_dir.path)
            file_system.delete(path, True)


def _version_path(table: str, version: int) -> str:
    return f"{table}/{VERSION_PARTITION_PREFIX}{version}"


def _get_latest_version(spark: SparkSession, table: str) -> int:
    return max(
        map(_parse_version, glob_paths(spark, table, f"{VERSION_PARTITION_PREFIX}*")),
        default=0,
    )


def _parse_version(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _get_compaction_ranges(version: int) -> list[range]:
    """Return the version ranges of the fewest complete bundles up to ``version``, newest first."""
    ranges, size = [], BUNDLE_SIZE
    while size <= version:
        starts = range(
            version - version % (size * BUNDLE_SIZE), version - version % size, size
        )
        ranges += [range(start + 1, start + size + 1) for start in reversed(starts)]
        size *= BUNDLE_SIZE
    return ranges
