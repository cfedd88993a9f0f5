"""JDBC sink that upserts into relational database tables by primary key.

Spark's JDBC writer only supports inserts, so executors batch-insert rows into staging tables in
parallel, and a single transaction then merges them into the target tables. Rows hold final values
rather than deltas, which makes writes idempotent. Each table reuses a single staging table,
`staged_<name>`, so only one job may write to it at a time.
"""

import logging
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from tillbook.schemas import MAX_TEXT_LENGTH
from tillbook.session import is_local_mode, run_concurrently
from tillbook.sinks.warehouse import Table

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.tillbook.database"

_ROWS_PER_READ = 10_000


def _quote_identifiers(names: Iterable[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)


def _type_name(column: StructField) -> str:
    return column.dataType.simpleString()


def _is_transferred_as_text(column: StructField) -> bool:
    """Return whether the column is written and read as text.

    This includes `timestamp_ntz`, which JDBC would otherwise convert using the JVM time zone.
    """
    return _type_name(column) in ("string", "timestamp_ntz")


class Dialect(ABC):
    """Base class for generating database-specific SQL statements."""

    jdbc_class: str
    text_type = f"VARCHAR({MAX_TEXT_LENGTH})"

    def column_type(self, column: StructField) -> str:
        sql_types = {
            "double": "DOUBLE PRECISION",
            "int": "INTEGER",
            "bigint": "BIGINT",
            "date": "DATE",
            "timestamp_ntz": "TIMESTAMP",
        }
        return (
            self.text_type
            if _type_name(column) == "string"
            else sql_types[_type_name(column)]
        )

    def staging_type(self, table: Table, column: StructField) -> str:
        return (
            self.text_type
            if _is_transferred_as_text(column)
            else self.column_type(column)
        )

    def key_clauses(self, table: Table) -> list[str]:
        return [f"PRIMARY KEY ({_quote_identifiers(table.key)})"]

    def create(self, table: Table, staging_table: str | None = None) -> str:
        """Build the DDL for the table or its staging table. The primary key prevents duplicates on task retries."""
        columns = [
            f'"{column.name}" {self.staging_type(table, column) if staging_table else self.column_type(column)}'
            + (" NOT NULL" if column.name in table.key else "")
            for column in table.schema
        ]
        return f"CREATE TABLE {staging_table or table.name} ({', '.join(columns + self.key_clauses(table))})"

    def staged_value(self, column: StructField) -> str:
        value = (
            f'CAST("{column.name}" AS {self.text_type})'
            if _is_transferred_as_text(column)
            else f'"{column.name}"'
        )
        return (
            f"CAST({value} AS TIMESTAMP)"
            if _type_name(column) == "timestamp_ntz"
            else value
        )

    def copy(self, table: Table, staging_table: str) -> str:
        values = ", ".join(map(self.staged_value, table.schema))
        return f"INSERT INTO {table.name} ({_quote_identifiers(table.schema.names)}) SELECT {values} FROM {staging_table}"

    @abstractmethod
    def merge(self, table: Table, staging_table: str) -> list[str]:
        """Build the statements that upsert staged rows into the target table by primary key."""


class PostgreSQL(Dialect):
    jdbc_class = "org.postgresql.Driver"

    def merge(self, table, staging_table):
        updates = ", ".join(
            f'"{c}" = EXCLUDED."{c}"' for c in table.schema.names if c not in table.key
        )
        return [
            f"{self.copy(table, staging_table)} ON CONFLICT ({_quote_identifiers(table.key)}) DO UPDATE SET {updates}"
        ]


class Derby(Dialect):
    """Dialect for Derby, the embedded database bundled with Spark.

    Derby measures string length in UTF-16 code units, and some code points need two. It also ignores
    trailing spaces in comparisons, so the length of each string key column is added to the primary key.
    """

    jdbc_class = "org.apache.derby.iapi.jdbc.AutoloadedDriver"
    text_type = f"VARCHAR({2 * MAX_TEXT_LENGTH})"

    def staging_type(self, table, column):
        # Spark binds null strings as CLOB for Derby, which a VARCHAR column rejects.
        is_nullable_text = (
            _is_transferred_as_text(column) and column.name not in table.key
        )
        return "CLOB" if is_nullable_text else self.column_type(column)

    @staticmethod
    def _length_columns(table: Table) -> dict[str, str]:
        return {
            f"{name}_length": name
            for name in table.key
            if _type_name(table.schema[name]) == "string"
        }

    def key_clauses(self, table):
        length_cols = self._length_columns(table)
        columns = [
            f'"{name}" INTEGER NOT NULL GENERATED ALWAYS AS (LENGTH("{key}"))'
            for name, key in length_cols.items()
        ]
        return [
            *columns,
            f"PRIMARY KEY ({_quote_identifiers([*table.key, *length_cols])})",
        ]

    def merge(self, table, staging_table):
        key_cols = [*table.key, *self._length_columns(table)]
        join_condition = " AND ".join(
            f'{table.name}."{name}" = staged."{name}"' for name in key_cols
        )
        return [
            f"DELETE FROM {table.name} WHERE EXISTS (SELECT 1 FROM {staging_table} staged WHERE {join_condition})",
            self.copy(table, staging_table),
        ]


DIALECTS = {"jdbc:postgresql:": PostgreSQL(), "jdbc:derby:": Derby()}


@dataclass(frozen=True)
class DatabaseSettings:
    """Database connection, batching, retry and concurrency settings."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    batch_rows: int = 1000
    max_retries: int = 5
    first_retry_seconds: float = 0.5
    max_connections: int = 16

    @classmethod
    def from_session(cls, spark: SparkSession) -> "DatabaseSettings":
        """Read settings from the Spark config. In local mode, default to a new embedded database if no URL is set."""
        url, user, password = (
            spark.conf.get(f"{SETTINGS_PREFIX}.{key}", None)
            for key in ("url", "user", "password")
        )
        if url:
            return cls(url, user, password)
        if not is_local_mode(spark):
            raise ValueError(
                f"Set {SETTINGS_PREFIX}.url: executors can't reach an embedded database"
            )
        return cls(f"jdbc:derby:memory:tillbook_{uuid.uuid4().hex};create=true")


class Database:
    def __init__(self, spark: SparkSession, settings: DatabaseSettings):
        self.spark = spark
        self.settings = settings
        self.dialect = next(
            (d for prefix, d in DIALECTS.items() if settings.url.startswith(prefix)),
            None,
        )
        if self.dialect is None:
            raise ValueError(
                f"The database address must start with one of {', '.join(DIALECTS)}"
            )
        credentials = {"user": settings.user, "password": settings.password}
        self._login = {
            name: value for name, value in credentials.items() if value is not None
        }
        self._options = {"driver": self.dialect.jdbc_class, **self._login}
        self._staging: dict[Table, str] = {}

    def create(self, *tables: Table) -> None:
        """Create each table with its primary key if it does not already exist."""
        for table in tables:
            self._create_if_absent(table.name, self.dialect.create(table))

    def has_rows(self, table: Table) -> bool:
        return bool(self._values(f"SELECT 1 FROM {table.name} FETCH FIRST 1 ROW ONLY"))

    def upsert(self, changes: Mapping[Table, DataFrame]) -> None:
        """Upsert at most one row per key into each table in a single transaction, retrying with exponential backoff."""
        for attempt in range(self.settings.max_retries + 1):
            try:
                self.write_once(changes)
                return
            except (Py4JJavaError, PySparkException) as error:
                if attempt == self.settings.max_retries:
                    raise
                log.warning(
                    "Database write failed and will be tried again: %.300s", error
                )
                time.sleep(self.settings.first_retry_seconds * 2**attempt)

    def write_once(self, changes: Mapping[Table, DataFrame]) -> None:
        for table in changes.keys() - self._staging.keys():
            self._create_if_absent(
                name := f"staged_{table.name}", self.dialect.create(table, name)
            )
            self._staging[table] = name
        self._execute(f"TRUNCATE TABLE {self._staging[table]}" for table in changes)
        run_concurrently(
            self.spark,
            lambda table: self._stage(table, changes[table], self._staging[table]),
            [*changes],
        )
        self._execute(
            sql
            for table in changes
            for sql in self.dialect.merge(table, self._staging[table])
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table in parallel, partitioned by key range."""
        columns = ", ".join(
            (
                f'CAST("{c.name}" AS VARCHAR(32)) AS "{c.name}"'
                if _type_name(c) == "timestamp_ntz"
                else f'"{c.name}"'
            )
            for c in table.schema
        )
        df = self.spark.read.jdbc(
            self.settings.url,
            f"(SELECT {columns} FROM {table.name}) fetched",
            predicates=self._key_ranges(table),
            # Disable predicate pushdown so that filters use Spark's exact string comparison.
            properties={
                **self._options,
                "fetchsize": str(self.settings.batch_rows),
                "pushDownPredicate": "false",
            },
        )
        return df.selectExpr(
            *(f"cast({c.name} AS {_type_name(c)}) AS {c.name}" for c in table.schema)
        )

    def _stage(self, table: Table, df: DataFrame, staging_table: str) -> None:
        columns = [
            f"cast({c.name} AS {'string' if _is_transferred_as_text(c) else _type_name(c)})"
            for c in table.schema
        ]
        df.selectExpr(*columns).write.options(
            batchsize=self.settings.batch_rows,
            numPartitions=self.settings.max_connections,
        ).jdbc(self.settings.url, staging_table, "append", self._options)

    def _key_ranges(self, table: Table) -> list[str]:
        """Return predicates that partition the table into key ranges of roughly equal size."""
        key = f'"{table.key[0]}"'
        n_rows = int(self._values(f"SELECT COUNT(*) FROM {table.name}")[0])
        stride = max(_ROWS_PER_READ, -(-n_rows // self.settings.max_connections))
        ranked_sql = f"SELECT {key}, ROW_NUMBER() OVER () AS n FROM (SELECT {key} FROM {table.name} ORDER BY {key}) k"
        bounds = self._values(
            f"SELECT {key} FROM ({ranked_sql}) r WHERE MOD(n, {stride}) = 0 ORDER BY {key}"
        )
        if _type_name(table.schema[table.key[0]]) not in ("int", "bigint"):
            bounds = ["'" + bound.replace("'", "''") + "'" for bound in bounds]
        lower_predicates = ["1 = 1", *(f"{key} >= {bound}" for bound in bounds)]
        upper_predicates = [*(f"{key} < {bound}" for bound in bounds), "1 = 1"]
        return [
            f"{lower} AND {upper}"
            for lower, upper in zip(lower_predicates, upper_predicates)
        ]

    def _execute(self, statements: Iterable[str]) -> None:
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    def _values(self, query: str) -> list[str]:
        """Run a query and return its first column as strings. Intended for small result sets."""
        with self._transaction() as connection:
            result_set = connection.createStatement().executeQuery(query)
            return [result_set.getString(1) for _ in iter(result_set.next, False)]

    def _create_if_absent(self, name: str, statement: str) -> None:
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            if not metadata.getTables(
                None, connection.getSchema(), stored_name, None
            ).next():
                connection.createStatement().execute(statement)

    @contextmanager
    def _transaction(self) -> Iterator:
        jvm = self.spark.sparkContext._jvm
        properties = jvm.java.util.Properties()
        for name, value in self._login.items():
            properties.setProperty(name, value)
        connection = getattr(jvm, self.dialect.jdbc_class)().connect(
            self.settings.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            if not connection.isClosed():
                connection.rollback()
                connection.close()
