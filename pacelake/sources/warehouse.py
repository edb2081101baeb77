"""Catalog tables with atomic overwrite and append.

Spark's `overwrite` deletes the old rows before it writes the new ones, so a failed job loses the
table. Here every load writes a new Parquet table, a *version*, and readers query a view that is
switched to it in a single catalog update. Readers see the old rows or the new ones, never a mix.
An append writes a version with only the new rows, and the view becomes a union. Each table supports
one writer at a time.

Dropping a version deletes its files, so a process drops only versions that it wrote itself.
Versions left by earlier processes can be listed, with DROP statements, for the data owner to clean up.
"""

import json
import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from pacelake.functions.columns import column, quote_identifier
from pacelake.operators.conforming import spark_type, to_sql_type, text_width
from pacelake.sources.folders import list_names, rename
from pacelake.sources.tables import table_path
from pacelake.workspace import scratch_folder

logger = logging.getLogger(__name__)

# A version is named <table>__v<process ID><version ID> and has the marker as its table comment.
_VERSION_PATTERN = re.compile(r"(?P<table>.+)__v(?P<process>[0-9a-f]{16})[0-9a-f]{16}")
_VERSION_MARKER = "A table version written by pacelake"
_PROCESS = uuid.uuid4().hex[-16:]

_SELECT = "SELECT * FROM "
_UNION = "\nUNION ALL\n"
_MAX_CONCURRENT_WRITES = 8


class Warehouse:
    """Manages the versioned tables of one catalog database, by default the session's current one."""

    def __init__(
        self,
        spark: SparkSession,
        database: str | None = None,
        location: str | None = None,
    ):
        self.spark = spark
        self.database = database or spark.catalog.currentDatabase()
        self._written: dict[str, set[str]] = defaultdict(set)
        if not spark.catalog.databaseExists(quote_identifier(self.database)):
            location_clause = f" LOCATION {_literal(location)}" if location else ""
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quote_identifier(self.database)}{location_clause}"
            )

    def exists(self, name: str) -> bool:
        """Return whether the table exists in this database."""
        return self.spark.catalog.tableExists(self._qualified(name))

    def read(self, name: str) -> DataFrame:
        """Read the table's current version."""
        return self.spark.table(self._qualified(name))

    def query(self, sql: str, parameters: Mapping[str, Any] | None = None) -> DataFrame:
        """Run a SELECT against this database, binding `parameters` to its `:name` markers."""
        catalog = self.spark.catalog
        previous_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(quote_identifier(self.database))
        try:
            return self.spark.sql(as_read_only_query(sql), args=dict(parameters or {}))
        finally:
            catalog.setCurrentDatabase(quote_identifier(previous_database))

    def replace(
        self, name: str, df: DataFrame, sql_types: Mapping[str, str] | None = None
    ) -> None:
        """Atomically overwrite the table's rows and schema with `df`.

        `sql_types` overrides the DataFrame's column types, and declared VARCHAR widths are enforced.
        `df` may read the table that it replaces. The versions being replaced are retained so that
        running queries can finish; older versions written by this instance are dropped.
        """
        previous_sources = self._sources(name)
        retained = {
            *self._publish(
                name, [df], df.schema, sql_types or {}, exists=bool(previous_sources)
            ),
            *previous_sources,
        }
        self._drop(self._written[name.lower()] - retained)
        self._written[name.lower()] &= retained

    def attach(self, name: str, path: str) -> None:
        """Register a table as a zero-copy clone of existing Parquet data. Loads never modify the source files."""
        self._point(name, [f"parquet.{quote_identifier(path)}"], self.exists(name))

    def append(self, name: str, df: DataFrame) -> None:
        """Atomically append `df`, matching columns by name. Existing rows are not rewritten.

        Each append adds a UNION branch to the view; replacing the table with its own rows compacts them.
        """
        self.regroup(name, self._sources(name), [df])

    def parts(self, name: str) -> dict[str, DataFrame]:
        """Return the versions that make up the table: one from its last overwrite and one per append."""
        return {
            source: self.spark.sql(_SELECT + source) for source in self._sources(name)
        }

    def regroup(
        self,
        name: str,
        retained_parts: Sequence[str],
        dfs: Sequence[DataFrame],
        split_by: str | None = None,
    ) -> None:
        """Atomically redefine the table as `retained_parts` (keys of `parts`) plus a new part per DataFrame.

        `split_by` names an extra integer column of the DataFrames, which isn't stored. If given, a new
        part is written per distinct value instead, and each DataFrame is still computed only once.
        """
        schema = self.read(name).schema
        expected_columns = [*schema.names, split_by] if split_by else schema.names
        for df in dfs:
            if sorted(df.columns) != sorted(expected_columns):
                raise ValueError(
                    f"{name} has the columns {schema.names}, but the rows have {df.columns}."
                )
        sized_text_types = {
            col_name: sql_type
            for col_name, sql_type in self.declared_types(name).items()
            if text_width(sql_type)
        }
        aligned_dfs = [df.select(*map(column, expected_columns)) for df in dfs]
        if split_by:
            self._publish_split(
                name,
                aligned_dfs,
                _declared(schema, sized_text_types),
                split_by,
                beside=retained_parts,
            )
        else:
            self._publish(
                name,
                aligned_dfs,
                schema,
                sized_text_types,
                exists=True,
                beside=retained_parts,
            )

    def declared_types(self, name: str) -> dict[str, str]:
        """Return each column's SQL type as declared in the catalog."""
        first_source = self._sources(name)[0]
        describe_df = self.spark.sql(
            f"DESCRIBE TABLE {self._qualified(name) if first_source.startswith('parquet.') else first_source}"
        )
        return {
            row.col_name: to_sql_type(row.data_type) for row in describe_df.collect()
        }

    def superseded(self, name: str | None = None) -> list[str]:
        """List unreferenced versions left by any process's overwrites or failed loads, for one table or all."""
        table_names = [
            row.tableName
            for row in self.spark.sql(
                f"SHOW TABLES IN {quote_identifier(self.database)}"
            ).collect()
        ]
        versions = [
            v
            for v in map(_VERSION_PATTERN.fullmatch, table_names)
            if v and (name is None or v["table"] == name.lower())
        ]
        in_use = {
            source.lower()
            for table in {v["table"] for v in versions}
            for source in self._sources(table)
        }
        unused = [v[0] for v in versions if self._qualified(v[0]).lower() not in in_use]
        return [
            table
            for table in unused
            if self._describe(table).get("comment") == _VERSION_MARKER
        ]

    def drop_own_versions(self, name: str | None = None) -> None:
        """Drop the `superseded` versions written by any `Warehouse` instance in this process."""
        own_versions = [
            table
            for table in self.superseded(name)
            if _VERSION_PATTERN.fullmatch(table)["process"] == _PROCESS
        ]
        self._drop(map(self._qualified, own_versions))

    def drop_statements(self, versions: Iterable[str]) -> str:
        """Return a SQL script that drops the given versions, without executing it."""
        return "\n".join(
            f"DROP TABLE {self._qualified(version)};" for version in versions
        )

    def _publish(
        self,
        name: str,
        dfs: Sequence[DataFrame],
        schema: StructType,
        sql_types: Mapping[str, str],
        exists: bool,
        beside: Sequence[str] = (),
    ) -> list[str]:
        """Write each DataFrame as a new version, then point the view at these and the sources in `beside`."""
        column_types = {field.name: field.dataType for field in schema.toNullable()}
        column_types.update(
            {col_name: spark_type(sql_type) for col_name, sql_type in sql_types.items()}
        )
        table_schema = StructType(
            [
                StructField(col_name, data_type)
                for col_name, data_type in column_types.items()
            ]
        )
        versions = [
            self._qualified(f"{name}__v{_PROCESS}{uuid.uuid4().hex[-16:]}") for _ in dfs
        ]

        def write_version(version: str, df: DataFrame) -> None:
            self.spark.catalog.createTable(
                version,
                source="parquet",
                schema=table_schema,
                description=_VERSION_MARKER,
            )
            df.write.insertInto(version)

        try:
            with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
                pending_writes = pool.map(write_version, versions[1:], dfs[1:])
                write_version(versions[0], dfs[0])
                list(pending_writes)
            self._point(name, [*beside, *versions], exists)
        except Exception:
            # The catalog may have committed the view update even though its response was lost.
            self._drop(set(versions) - set(self._sources(name)))
            raise
        logger.info("Published %s as %s", ", ".join(versions), name)
        self._written[name.lower()].update(versions)
        return versions

    def _publish_split(
        self,
        name: str,
        dfs: Sequence[DataFrame],
        schema: StructType,
        split_by: str,
        beside: Sequence[str],
    ) -> None:
        """Write to a partitioned staging table, move each partition's files to a new version, and publish those."""
        created_tables = []

        def create_version(partition_clause: str = "") -> tuple[str, str]:
            table = f"{name}__v{_PROCESS}{uuid.uuid4().hex[-16:]}"
            created_tables.append(version := self._qualified(table))
            clauses = (
                f"USING parquet {partition_clause} COMMENT {_literal(_VERSION_MARKER)}"
            )
            self.spark.sql(f"CREATE TABLE {version} ({schema.toDDL()}) {clauses}")
            return version, self._describe(table)["location"]

        def move_to_new_version(partition_path: str) -> str:
            version, version_path = create_version()
            for file in list_names(self.spark, partition_path):
                rename(self.spark, f"{partition_path}/{file}", f"{version_path}/{file}")
            return version

        try:
            # The staging table is named and marked as a version so that cleanup finds it after a crash.
            staging_table, staging_path = create_version(
                f"PARTITIONED BY ({quote_identifier(split_by)} INT)"
            )
            for df in dfs:
                df.write.insertInto(staging_table)
            partition_paths = [
                f"{staging_path}/{entry}"
                for entry in list_names(self.spark, staging_path)
                if entry.startswith(f"{split_by}=")
            ]
            with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
                versions = list(pool.map(move_to_new_version, partition_paths))
            self._point(name, [*beside, *versions], self.exists(name))
        finally:
            self._drop(set(created_tables) - set(self._sources(name)))
        logger.info("Published %s as %s", ", ".join(versions), name)
        self._written[name.lower()].update(versions)

    def _point(self, name: str, sources: Sequence[str], exists: bool) -> None:
        # CREATE OR REPLACE would drop the view first, so a concurrent reader could find it missing.
        command = "ALTER" if exists else "CREATE"
        self.spark.sql(
            f"{command} VIEW {self._qualified(name)} AS {_UNION.join(_SELECT + source for source in sources)}"
        )

    def _sources(self, name: str) -> list[str]:
        """Return the SQL identifiers of the view's sources, or an empty list if the table doesn't exist."""
        if not self.exists(name):
            return []
        if (metadata := self._describe(name))["type"] != "VIEW":
            raise ValueError(
                f"{name} is a plain table, which can't be changed in one step; rename it first."
            )
        return [
            branch.removeprefix(_SELECT)
            for branch in metadata["view_text"].split(_UNION)
        ]

    def _drop(self, versions: Iterable[str]) -> None:
        for version in versions:
            self.spark.sql(f"DROP TABLE IF EXISTS {version}")

    def _describe(self, name: str) -> dict[str, Any]:
        return json.loads(
            self.spark.sql(
                f"DESCRIBE EXTENDED {self._qualified(name)} AS JSON"
            ).first()[0]
        )

    def _qualified(self, name: str) -> str:
        return f"{quote_identifier(self.database)}.{quote_identifier(name)}"


def as_read_only_query(sql: str) -> str:
    """Wrap a statement in parentheses so that only queries parse and DDL or DML never runs."""
    return f"(\n{sql.strip().rstrip(';')}\n)"


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty database in the shared scratch folder."""
    return Warehouse(
        spark, f"pacelake_{uuid.uuid4().hex}", scratch_folder(spark, "warehouse")
    )


def create_cloned_warehouse(
    spark: SparkSession, data_dir: str, **tables: str
) -> Warehouse:
    """Create a scratch warehouse with zero-copy clones of tables in `data_dir`, given as `name=source`."""
    warehouse = create_scratch_warehouse(spark)
    for name, source in tables.items():
        warehouse.attach(name, table_path(data_dir, source))
    return warehouse


def _declared(schema: StructType, sql_types: Mapping[str, str]) -> StructType:
    type_overrides = {
        col_name: spark_type(sql_type) for col_name, sql_type in sql_types.items()
    }
    return StructType(
        [
            StructField(f.name, type_overrides.get(f.name, f.dataType))
            for f in schema.toNullable()
        ]
    )


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
