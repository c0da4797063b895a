"""Relational database access over JDBC."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tallymill.session import is_single_process

SETTING_PREFIX = "spark.tallymill.jdbc."
PAGE_ROWS = 5000


class Transaction:
    """A JDBC transaction for table changes that Spark's writer does not support."""

    def __init__(self, connection):
        self._connection = connection

    def execute(self, statement: str) -> None:
        with closing(self._connection.createStatement()) as cursor:
            cursor.execute(statement)

    def numbers(self, query: str) -> list[int]:
        """Run a single-row query and return its values as integers. Nulls are returned as 0."""
        with closing(self._connection.createStatement()) as cursor:
            result_set = cursor.executeQuery(query)
            result_set.next()
            return [
                result_set.getLong(index + 1)
                for index in range(result_set.getMetaData().getColumnCount())
            ]

    def has_schema(self, schema: str) -> bool:
        with closing(
            self._connection.getMetaData().getSchemas(None, self._as_stored(schema))
        ) as result_set:
            return result_set.next()

    def has_table(self, schema: str, table: str) -> bool:
        identifiers = (self._as_stored(schema), self._as_stored(table))
        with closing(
            self._connection.getMetaData().getTables(None, *identifiers, None)
        ) as result_set:
            return result_set.next()

    def _as_stored(self, identifier: str) -> str:
        return (
            identifier.upper()
            if self._connection.getMetaData().storesUpperCaseIdentifiers()
            else identifier
        )


@dataclass(frozen=True)
class Database:
    """A JDBC database client. ``options`` are Spark JDBC options, such as ``user`` and ``password``."""

    spark: SparkSession
    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def configured(cls, spark: SparkSession) -> Database | None:
        """The database named by ``spark.tallymill.jdbc.url``, with the other settings of that prefix."""
        options = {
            key.removeprefix(SETTING_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTING_PREFIX)
        }
        if "url" not in options:
            return None
        url = options.pop("url")
        connections = int(options.pop("connections", cls.connections))
        return cls(spark, url, options, connections)

    @classmethod
    def in_process(cls, spark: SparkSession, name: str) -> Database:
        """Build a client for an in-memory Derby database. Only available in local mode."""
        if not is_single_process(spark):
            raise RuntimeError(
                f"Executors cannot reach an in-process database; set {SETTING_PREFIX}url."
            )
        system = spark._jvm.java.lang.System
        if system.getProperty("derby.stream.error.method") is None:
            system.setProperty(
                "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
            )
        return cls(spark, f"jdbc:derby:memory:{name};create=true")

    @property
    def text_type(self) -> str:
        """The column type for text of any length."""
        return "CLOB" if self._is_derby else "TEXT"

    def text_to_time(self, expr: str) -> str:
        """Return SQL that parses a string as a naive timestamp. Derby's CAST would shift times in a DST gap."""
        return f"TIMESTAMP({expr})" if self._is_derby else f"CAST({expr} AS TIMESTAMP)"

    def time_to_text(self, expr: str) -> str:
        """Return SQL that inverts ``text_to_time``. On Derby, format each component to avoid the DST shift."""
        cast = f"CAST({expr} AS VARCHAR(29))"
        return (
            f"CHAR(DATE({expr})) || ' ' || CHAR(TIME({expr})) || SUBSTR({cast}, 20)"
            if self._is_derby
            else cast
        )

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction using Spark's JDBC connection factory. Commit on success; roll back on error."""
        jvm = self.spark._jvm
        sql = jvm.org.apache.spark.sql
        jdbc_options = sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", jvm.PythonUtils.toScalaMap(dict(self.options))
        )
        connection_factory = sql.jdbc.JdbcDialects.get(
            self.url
        ).createConnectionFactory(jdbc_options)
        with closing(connection_factory.apply(-1)) as connection:
            connection.setAutoCommit(False)
            try:
                yield Transaction(connection)
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def insert(self, df: DataFrame, table: str) -> None:
        """Insert rows from the executors in batches of ``PAGE_ROWS``. Each task commits independently."""
        write_options = {
            "batchsize": str(PAGE_ROWS),
            "numPartitions": str(self.connections),
        }
        df.write.jdbc(self.url, table, "append", {**write_options, **self.options})

    def read(self, table: str, id_column: str) -> DataFrame:
        """Read a table in parallel, with one range partition of the numeric ``id_column`` per connection."""
        with self.transaction() as txn:
            min_id, max_id = txn.numbers(
                f"SELECT MIN({id_column}), MAX({id_column}) FROM {table}"
            )
        options = {"fetchsize": str(PAGE_ROWS), **self.options}
        return self.spark.read.jdbc(
            self.url,
            table,
            id_column,
            min_id,
            max_id + 1,
            self.connections,
            None,
            options,
        )
