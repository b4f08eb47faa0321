"""JDBC access to SQL databases. The URL and credentials are always supplied by the caller."""

from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from datetime import date
from typing import Self
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from pulsemill.scratch import pin
from pulsemill.session import is_local_mode
from pulsemill.sources.schemas import SchemaError

JDBC_CONF_PREFIX = "spark.pulsemill.jdbc."
MAX_LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC URL, a database name and connection options such as ``user`` and ``password``.

    ``{db}`` in the URL, a table name or a query is replaced with the database name.
    ``connections`` limits the number of tasks connected at once. ``exact_text`` is a SQL template,
    such as ``hex({})``, for comparing strings exactly regardless of collation; it is not needed
    for the database types covered by ``collations``.
    """

    url: str = field(repr=False)
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 4
    exact_text: str | None = None

    @classmethod
    def from_session(cls, spark: SparkSession) -> Self | None:
        """The database in ``spark.pulsemill.jdbc.url``, ``.name``, ``.user`` and so on, if any."""
        options = {
            key.removeprefix(JDBC_CONF_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(JDBC_CONF_PREFIX)
        }
        url = options.pop("url", None)
        name = options.pop("name", "")
        extra_args = int(options.pop("connections", cls.connections)), options.pop(
            "exactText", None
        )
        return cls(url, name, options, *extra_args) if url else None

    @classmethod
    def embedded(cls, spark: SparkSession, name: str) -> Self:
        """Return an in-memory Derby database for local runs. Other JVMs cannot access it."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"A cluster needs a real database: set {JDBC_CONF_PREFIX}url"
            )
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls("jdbc:derby:memory:{db};create=true", name)

    @property
    def kind(self) -> str:
        """The database type from the JDBC URL, such as ``postgresql``."""
        return self.url.split(":")[1].lower()

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows to a table, creating it from the DataFrame's schema if needed."""
        self._save(df, table, "append")

    def replace(self, df: DataFrame, table: str) -> None:
        """Overwrite a table's rows. An existing table keeps its definition.

        A task that fails just after committing is retried and inserts duplicates, so the row count
        is verified after the write and the load is retried on a mismatch.
        """
        df = pin(df)
        for _ in range(MAX_LOAD_ATTEMPTS):
            self._save(df, table, "overwrite")
            (row_count,) = self.read(
                df.sparkSession, f"SELECT COUNT(*) AS n FROM {table}"
            ).first()
            if row_count == df.count():
                return
        raise RuntimeError(
            f"{table} holds {row_count} rows after a load of {df.count()}"
        )

    def replace_day(self, df: DataFrame, table: str, day: date) -> None:
        """Overwrite the rows for one ``event_date``, leaving other dates unchanged.

        Rows are written to a staging table, then swapped in with a single transaction. Readers
        never see a partially loaded date, and retrying after any failure is idempotent.
        """
        spark = df.sparkSession
        staging = f"{table}_{uuid4().hex[:12]}"
        self.append(df.limit(0), table)
        self.replace(df, staging)
        try:
            target_cols, source_cols = (
                self.quoted(spark, name, df.columns) for name in (table, staging)
            )
            self._execute(
                spark,
                f"DELETE FROM {table} WHERE {target_cols[df.columns.index('event_date')]} = '{day}'",
                f"INSERT INTO {table} ({', '.join(target_cols)}) "
                f"SELECT {', '.join(source_cols)} FROM {staging}",
            )
        finally:
            self._execute(spark, f"DROP TABLE {staging}")

    def quoted(
        self, spark: SparkSession, table: str, columns: Sequence[str]
    ) -> list[str]:
        """Resolve a table's columns case-insensitively and return their quoted identifiers."""
        db_columns = {
            name.lower(): name
            for name in self.read(spark, f"SELECT * FROM {table}").columns
        }
        if missing := [name for name in columns if name.lower() not in db_columns]:
            raise SchemaError(f"{table}: {', '.join(missing)} is missing")
        return [
            self._dialect(spark).quoteIdentifier(db_columns[name.lower()])
            for name in columns
        ]

    def read(
        self, spark: SparkSession, query: str, split_by: str | None = None
    ) -> DataFrame:
        """Return the result of a query as a DataFrame.

        Set ``split_by`` to a numeric or date column for a parallel, range-partitioned read.
        Otherwise a single task fetches all rows.
        """
        options = self._options(f"({query}) result_rows")
        # Disable predicate pushdown, since the database may compare strings differently from Spark.
        defaults = {"fetchsize": 10_000, "pushDownPredicate": False}
        reader = spark.read.format("jdbc").options(**defaults | options)
        unpartitioned_df = reader.load()
        if split_by is None:
            return unpartitioned_df
        column = self._dialect(spark).quoteIdentifier(split_by)
        bounds_query = (
            f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {options['dbtable']}"
        )
        lower, upper = self.read(spark, bounds_query).first()
        if lower is None:
            return unpartitioned_df
        partitioning = {
            "lowerBound": lower,
            "upperBound": upper,
            "numPartitions": self.connections,
        }
        return reader.options(partitionColumn=split_by, **partitioning).load()

    def _save(self, df: DataFrame, table: str, mode: str) -> None:
        defaults = {
            "truncate": True,
            "numPartitions": self.connections,
            "batchsize": 10_000,
        }
        df.write.format("jdbc").options(**defaults | self._options(table)).mode(
            mode
        ).save()

    def _execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute statements in a single transaction."""
        scala_map = spark._jvm.PythonUtils.toScalaMap(self._options("unused"))
        options = (
            spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
                scala_map
            )
        )
        with closing(
            self._dialect(spark).createConnectionFactory(options).apply(-1)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(
                        statement.replace("{db}", self.name)
                    )
                connection.commit()
            finally:
                connection.rollback()

    def _dialect(self, spark: SparkSession) -> JavaObject:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _options(self, table: str) -> dict[str, str]:
        templates = {"url": self.url, "dbtable": table}
        return {
            **self.options,
            **{k: v.replace("{db}", self.name) for k, v in templates.items()},
        }
