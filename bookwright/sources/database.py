"""SQL database access over JDBC.

Executors read and write rows in parallel; the Spark driver's connection is used only for statements. The SQL is
portable across standard databases.
"""

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import chain

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwright.session import is_local_mode, run_concurrently
from bookwright.sources.scratch import materialize, create_scratch_folder

SETTINGS_PREFIX = "spark.bookwright.jdbc."

_BATCH_ROWS = 10_000
_INSERT_ATTEMPTS = 3


@dataclass(frozen=True)
class SqlTable:
    """A table definition: columns and SQL types, primary key, and the integer partition column for parallel reads."""

    name: str
    columns: Mapping[str, str]
    key: Sequence[str] = ()
    split_by: str | None = None

    def staging_twin(self) -> "SqlTable":
        """Return a staging table definition with the same columns, a unique name and no primary key."""
        return replace(self, name=f"staged_{uuid.uuid4().hex[:16]}", key=())

    def create_statement(self) -> str:
        """Build the CREATE TABLE statement."""
        column_defs = [
            f"{name} {sql_type}{' NOT NULL' if name in self.key else ''}"
            for name, sql_type in self.columns.items()
        ]
        constraints = [f"PRIMARY KEY ({', '.join(self.key)})"] if self.key else []
        return f"CREATE TABLE {self.name} ({', '.join(column_defs + constraints)})"


@dataclass(frozen=True)
class Database:
    """A JDBC database client. The URL and properties may contain secrets, so they are excluded from the repr.

    ``max_connections`` applies separately to each table read or write.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    def __post_init__(self) -> None:
        # JDBC renders timestamps in the JVM time zone. Outside UTC, the open-ended sentinel timestamp can overflow
        # and times are ambiguous when DST ends.
        if self.spark._jvm.java.time.ZoneId.systemDefault().normalized().getId() != "Z":
            raise RuntimeError(
                "Database jobs need all of Spark's JVMs to run with -Duser.timezone=UTC"
            )

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database | None":
        """Return the database at ``spark.bookwright.jdbc.url``, or None if it is unset.

        Other settings with that prefix, except ``maxConnections``, become connection properties.
        """
        settings = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in settings:
            return None
        url = settings.pop("url")
        max_connections = int(settings.pop("maxConnections", cls.max_connections))
        return cls(spark, url, settings, max_connections)

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create a temporary Derby database in this JVM. It opens no port, so other processes cannot connect."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Executors cannot reach an embedded database: set {SETTINGS_PREFIX}url"
            )
        folder = create_scratch_folder(spark, "database").removeprefix("file:")
        defaults = {
            "derby.stream.error.file": f"{folder}/derby.log",
            "derby.storage.pageCacheSize": "30000",
        }
        for key, value in defaults.items():
            spark._jvm.System.getProperties().putIfAbsent(key, value)
        return cls(spark, f"jdbc:derby:{folder}/books;create=true")

    def read(
        self,
        table: str | None = None,
        query: str | None = None,
        split_by: str | None = None,
    ) -> DataFrame:
        """Read a table or a query, lowercasing the column names. Filters are pushed down to the database.

        If ``split_by`` names an integer column, the read is range-partitioned on it, one partition per connection.
        """
        if (table is None) == (query is None):
            raise ValueError("Give either a table or a query")
        source = table or f"({query}) chosen"
        partition_options = {}
        if split_by:
            low, high = self.read(
                query=f"SELECT MIN({split_by}) AS lo, MAX({split_by}) AS hi FROM {source}"
            ).first()
            if low is not None:
                partition_options = {
                    "partitionColumn": split_by,
                    "lowerBound": low,
                    "upperBound": high,
                }
        df = self.spark.read.format("jdbc").load(
            dbtable=source, fetchsize=_BATCH_ROWS, **self._options, **partition_options
        )
        return df.toDF(*(name.lower() for name in df.columns))

    def read_table(self, table: SqlTable) -> DataFrame:
        """Read a table, using its partition column if it defines one."""
        return self.read(table.name, split_by=table.split_by)

    def append(self, table: SqlTable, df: DataFrame) -> None:
        """Insert rows in batches, one transaction per task. Columns missing from the DataFrame are left null."""
        output_df = df.select([name for name in table.columns if name in df.columns])
        if table.key:
            # Each connection writes a disjoint key range in sorted order, which avoids contention on index pages.
            output_df = output_df.repartitionByRange(
                self.max_connections, *table.key
            ).sortWithinPartitions(*table.key)
        output_df.write.format("jdbc").save(
            mode="append", dbtable=table.name, batchsize=_BATCH_ROWS, **self._options
        )

    def insert_missing(self, table: SqlTable, df: DataFrame) -> None:
        """Insert the rows whose primary key is not already in the table.

        A task that is lost just after committing causes a primary key violation when Spark retries it, so the
        missing rows are recomputed after a failure.
        """
        df = materialize(df)
        for attempts_left in reversed(range(_INSERT_ATTEMPTS)):
            missing_df = df
            if not self.read(table.name).isEmpty():
                # Materialize before writing, so that the read and the write do not block on each other's locks.
                missing_df = materialize(
                    df.join(self._stored_near(table, df), list(table.key), "left_anti")
                )
            try:
                return self.append(table, missing_df)
            except (Py4JJavaError, PySparkException):
                if not attempts_left:
                    raise

    def upsert(self, changes: Iterable[tuple[SqlTable, DataFrame]]) -> None:
        """Upsert rows by primary key into several tables in a single transaction.

        The rows are loaded into staging tables first; duplicates from retried tasks are ignored. For a table without
        a primary key, the distinct rows are appended.
        """
        loads = [(table.staging_twin(), table, df) for table, df in changes]
        self.execute(*(staging.create_statement() for staging, *_ in loads))
        try:
            statements = run_concurrently(
                self.spark, *(partial(self._stage, *load) for load in loads)
            )
            self.execute(*chain.from_iterable(statements))
        finally:
            self.execute(*(f"DROP TABLE {staging.name}" for staging, *_ in loads))

    def create_missing(self, *tables: SqlTable) -> None:
        """Create each table if it does not exist."""
        existing = set()
        with self._connection() as connection:
            result_set = connection.getMetaData().getTables(
                connection.getCatalog(), connection.getSchema(), "%", None
            )
            while result_set.next():
                existing.add(result_set.getString("TABLE_NAME").lower())
        self.execute(
            *(
                table.create_statement()
                for table in tables
                if table.name not in existing
            )
        )

    def execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()

    def redact(self, message: str) -> str:
        """Redact the JDBC URL, its password and parameter values, and the connection property values from a message."""
        url_secrets = re.findall(r"(?<==)[^;&]+|[^:/]+(?=@)", self.url)
        secrets = {self.url, *url_secrets, *self.properties.values()} - {""}
        return re.sub(
            "|".join(map(re.escape, sorted(secrets, key=len, reverse=True))),
            "***",
            message,
        )

    @property
    def _options(self) -> dict[str, str | int]:
        return {
            **self.properties,
            "url": self.url,
            "numPartitions": self.max_connections,
        }

    def _stage(self, staging: SqlTable, table: SqlTable, df: DataFrame) -> list[str]:
        """Load a staging table, and return the statements that upsert its rows into the target table."""
        self.append(staging, df)
        join_condition = " AND ".join(
            f"s.{name} = {table.name}.{name}" for name in table.key
        )
        columns = ", ".join(table.columns)
        pre_insert_statements = [
            f"CREATE INDEX {staging.name}_key ON {staging.name} ({', '.join(table.key)})",
            f"DELETE FROM {table.name} WHERE EXISTS (SELECT 1 FROM {staging.name} s WHERE {join_condition})",
        ]
        insert = f"INSERT INTO {table.name} ({columns}) SELECT DISTINCT {columns} FROM {staging.name}"
        return [*pre_insert_statements, insert] if table.key else [insert]

    def _stored_near(self, table: SqlTable, df: DataFrame) -> DataFrame:
        """Read existing rows that could conflict with ``df``, limited to its partition column range if there is one."""
        if table.split_by is None:
            return self.read(table.name)
        low, high = df.agg(
            F.zeroifnull(F.min(table.split_by)), F.zeroifnull(F.max(table.split_by))
        ).first()
        query = f"SELECT {', '.join(table.key)} FROM {table.name} WHERE {table.split_by} BETWEEN {low} AND {high}"
        return self.read(query=query, split_by=table.split_by)

    @contextmanager
    def _connection(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()
