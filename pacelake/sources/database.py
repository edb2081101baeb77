"""Read and write tables in an external relational database over JDBC."""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import ClassVar, NamedTuple
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true

from pacelake.functions.columns import column
from pacelake.operators.conforming import text_width, too_wide
from pacelake.sources.folders import qualify_path
from pacelake.workspace import is_local, scratch_folder

logger = logging.getLogger(__name__)

URL_SETTING = "spark.pacelake.jdbc.url"

_STAGING_ATTEMPTS = 3


class Dialect:
    """Standard SQL dialect for databases with transactional DDL."""

    read_properties: ClassVar[Mapping[str, str]] = {}
    write_properties: ClassVar[Mapping[str, str]] = {}

    def quote(self, name: str) -> str:
        """Quote an identifier to preserve its case and allow reserved words."""
        return '"' + name.replace('"', '""') + '"'

    def table(self, name: str) -> str:
        """Quote a `table` or `schema.table` name."""
        return ".".join(map(self.quote, name.split(".")))

    def create_staging(self, staging: str, sql_types: Mapping[str, str]) -> str:
        """Return the CREATE TABLE statement for the staging table that executors insert into."""
        return self._create(staging, sql_types)

    def publish(
        self, staging: str, target: str, sql_types: Mapping[str, str]
    ) -> list[str]:
        """Return the statements that promote the staging table to the target, which must not exist."""
        return [
            f"ALTER TABLE {self.table(staging)} RENAME TO {self.quote(target.rpartition('.')[2])}"
        ]

    def _create(self, name: str, sql_types: Mapping[str, str]) -> str:
        columns = ", ".join(
            f"{self.quote(col_name)} {sql_type}"
            for col_name, sql_type in sql_types.items()
        )
        return f"CREATE TABLE {self.table(name)} ({columns})"


class PostgresDialect(Dialect):
    """PostgreSQL dialect. Reads use a read-only session because a SELECT can call functions that write."""

    read_properties = {"readOnly": "true", "readOnlyMode": "always"}
    write_properties = {"reWriteBatchedInserts": "true"}


class DerbyDialect(Dialect):
    """Apache Derby dialect. Spark binds null strings as CLOB, so text is staged as CLOB and then cast."""

    _MAX_VARCHAR = 32_672

    def create_staging(self, staging: str, sql_types: Mapping[str, str]) -> str:
        """Return the CREATE TABLE statement for the staging table, with CLOB in place of VARCHAR."""
        return self._create(
            staging, {c: "CLOB" if text_width(t) else t for c, t in sql_types.items()}
        )

    def publish(
        self, staging: str, target: str, sql_types: Mapping[str, str]
    ) -> list[str]:
        """Return statements that rename the staging table or, if it has text columns, cast and copy its rows."""
        if not any(map(text_width, sql_types.values())):
            return [
                f"RENAME TABLE {self.table(staging)} TO {self.quote(target.rpartition('.')[2])}"
            ]
        target_types = {
            name: self._declared(sql_type) for name, sql_type in sql_types.items()
        }
        select_list = ", ".join(
            f"CAST({self.quote(c)} AS {t})" for c, t in target_types.items()
        )
        return [
            self._create(target, target_types),
            f"INSERT INTO {self.table(target)} SELECT {select_list} FROM {self.table(staging)}",
            f"DROP TABLE {self.table(staging)}",
        ]

    def _declared(self, sql_type: str) -> str:
        width = text_width(sql_type)
        if width is None:
            return sql_type
        # Derby measures length in UTF-16 code units, and a code point takes up to two.
        return (
            f"VARCHAR({2 * width})"
            if 2 * width <= self._MAX_VARCHAR
            else f"CLOB({2 * width})"
        )


class ReadPartitioning(NamedTuple):
    """The numeric partition column and bounds for a parallel JDBC read. Rows outside the bounds are still read.

    Each partition runs its own query, so index the column and only partition data that isn't being modified.
    """

    column: str
    lower: int
    upper: int


@dataclass(frozen=True)
class Database:
    """A database identified by a JDBC URL and connection properties, such as `user` and `password`.

    Tables are named `schema.table`, or just `table` in the default `schema`. A read or write opens
    at most `connections` concurrent connections.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str | None = None
    connections: int = 8
    batch_rows: int = 10_000

    @property
    def dialect(self) -> Dialect:
        """The SQL dialect inferred from the JDBC URL."""
        return {"postgresql": PostgresDialect, "derby": DerbyDialect}.get(
            self.url.split(":")[1], Dialect
        )()

    def query(
        self, sql: str, partitioning: ReadPartitioning | None = None
    ) -> DataFrame:
        """Run a SELECT in the database, preserving the result's column names, including duplicates.

        It runs as a subquery, which rules out DML and DDL. Columns are temporarily aliased by position.
        """
        sql = sql.strip().rstrip(";")
        col_names = self._column_names(sql)
        aliases = [f"c{i}" for i in range(len(col_names))]
        partitioning = partitioning and partitioning._replace(
            column=aliases[col_names.index(partitioning.column)]
        )
        subquery = f"(\n{sql}\n) answer ({', '.join(map(self.dialect.quote, aliases))})"
        return self._read(subquery, partitioning).toDF(*col_names)

    def read(
        self, table: str, partitioning: ReadPartitioning | None = None
    ) -> DataFrame:
        """Read a table. Filters and projections are pushed down to the database."""
        return self._read(self.dialect.table(self._qualified(table)), partitioning)

    def exists(self, table: str) -> bool:
        """Return whether a table with exactly this name exists."""
        schema, _, name = self._qualified(table).rpartition(".")
        with self._connection() as connection:
            schema = schema or connection.getSchema()
            with closing(
                connection.getMetaData().getTables(None, schema, name, None)
            ) as result_set:
                # getTables takes LIKE patterns, in which an underscore matches any character.
                while result_set.next():
                    if (
                        result_set.getString("TABLE_SCHEM"),
                        result_set.getString("TABLE_NAME"),
                    ) == (schema, name):
                        return True
        return False

    def replace(
        self,
        table: str,
        df: DataFrame,
        sql_types: Mapping[str, str],
        row_count: int | None = None,
    ) -> None:
        """Atomically replace the table's rows and schema with `df`, or raise and leave it unchanged.

        Executors load a staging table, which replaces the target in a single transaction. A task
        lost just after its commit is retried and inserts duplicates, so the staging table is
        rebuilt if its row count differs from that of `df`. Pass `row_count` to skip counting
        `df`. Strings that exceed their declared width fail the load, regardless of the database.
        """
        row_count = df.count() if row_count is None else row_count
        dialect = self.dialect
        table = self._qualified(table)
        df = _enforce_text_widths(df, sql_types)
        schema, dot, _ = table.rpartition(".")
        for _ in range(_STAGING_ATTEMPTS):
            staging = f"{schema}{dot}staging_{uuid.uuid4().hex}"
            self._transaction([dialect.create_staging(staging, sql_types)])
            try:
                self._insert(staging, df)
                if self._count(staging) == row_count:
                    drop_statements = (
                        [f"DROP TABLE {dialect.table(table)}"]
                        if self.exists(table)
                        else []
                    )
                    self._transaction(
                        drop_statements + dialect.publish(staging, table, sql_types)
                    )
                    return
                logger.warning(
                    "%s doesn't hold the expected %d rows", staging, row_count
                )
            finally:
                if self.exists(staging):
                    self._transaction([f"DROP TABLE {dialect.table(staging)}"])
        raise RuntimeError(
            f"Could not stage exactly {row_count} rows for {table}; it is unchanged."
        )

    def create_index(self, table: str, col_name: str) -> None:
        """Index a column so that reads partitioned on it avoid a full table scan per partition."""
        name = self.dialect.quote(f"index_{uuid.uuid4().hex}")
        target = self.dialect.table(self._qualified(table))
        self._transaction(
            [f"CREATE INDEX {name} ON {target} ({self.dialect.quote(col_name)})"]
        )

    def _qualified(self, table: str) -> str:
        return f"{self.schema}.{table}" if self.schema and "." not in table else table

    def _insert(self, table: str, df: DataFrame) -> None:
        options = self.dialect.write_properties | self._options(
            self.dialect.table(table), batchsize=self.batch_rows
        )
        # The JDBC `numPartitions` option would coalesce, which also reduces the upstream scan's parallelism.
        df.repartition(self.connections).write.format("jdbc").options(**options).mode(
            "append"
        ).save()

    def _column_names(self, sql: str) -> list[str]:
        """Return a query's column labels by preparing it without executing it."""
        with self._connection() as connection, closing(
            connection.prepareStatement(sql)
        ) as statement:
            if (metadata := statement.getMetaData()) is None:
                raise ValueError("The statement is not a query.")
            return [
                metadata.getColumnLabel(i + 1) for i in range(metadata.getColumnCount())
            ]

    def _count(self, table: str) -> int:
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            result_set = statement.executeQuery(
                f"SELECT COUNT(*) FROM {self.dialect.table(table)}"
            )
            result_set.next()
            return result_set.getLong(1)

    def _read(self, source: str, partitioning: ReadPartitioning | None) -> DataFrame:
        options = self._options(source, fetchsize=self.batch_rows)
        if partitioning:
            options.update(
                partitionColumn=partitioning.column,
                lowerBound=partitioning.lower,
                upperBound=partitioning.upper,
                numPartitions=self.connections,
            )
        return (
            self.spark.read.format("jdbc")
            .options(**self.dialect.read_properties | options)
            .load()
        )

    def _options(self, source: str, **extra_options: int) -> dict[str, str | int]:
        return {**self.properties, "url": self.url, "dbtable": source, **extra_options}

    def _transaction(self, statements: Sequence[str]) -> None:
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            if connection.getMetaData().dataDefinitionCausesTransactionCommit():
                raise NotImplementedError(
                    "This database can't roll back DDL, so a failed load could lose a table."
                )
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    statement.execute(sql)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    @contextmanager
    def _connection(self) -> Iterator:
        """Open a raw JDBC connection for statements that Spark's data source can't execute."""
        jvm = self.spark._jvm
        if "driver" in self.properties:
            # A class from --jars or --packages is only visible to Spark's class loader.
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                self.properties["driver"]
            )
        properties = jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection


def _enforce_text_widths(df: DataFrame, sql_types: Mapping[str, str]) -> DataFrame:
    """Add a lazy assertion that strings fit their declared width. Databases may truncate text or trailing spaces."""
    widths = {
        name: text_width(sql_type)
        for name, sql_type in sql_types.items()
        if text_width(sql_type)
    }
    error_message = too_wide({name: column(name) for name in widths}, widths)
    return df.filter(assert_true(error_message.isNull(), error_message).isNull())


def create_embedded_database(spark: SparkSession) -> Database:
    """Create an embedded Derby database. It is only visible to this JVM, so it requires a local session."""
    if not is_local(spark):
        raise RuntimeError(
            f"Executors can't reach an embedded database; set {URL_SETTING} to one they can."
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    # Disk storage keeps the data off the heap, but Derby can't use a remote file system.
    folder_uri = urlparse(qualify_path(spark, scratch_folder(spark, "database")))
    storage = "directory" if folder_uri.scheme == "file" else "memory"
    return Database(spark, f"jdbc:derby:{storage}:{folder_uri.path};create=true")


def get_configured_database(spark: SparkSession) -> Database:
    """Return the database at the session's `spark.pacelake.jdbc.url`, or a new embedded one if it is unset."""
    url = spark.conf.get(URL_SETTING, None)
    return Database(spark, url) if url else create_embedded_database(spark)
