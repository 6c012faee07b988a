"""Atomically switch several catalog tables to new files.

A catalog can alter only one entry at a time, so each set of files is first staged as new external tables. A single
*pointer view* is the union of those tables, and each public name is a fixed view over one branch of the union.
Altering the pointer view is the only change visible to readers. The optimizer prunes all other branches, so a query
scans just one table and keeps its statistics and predicate pushdown. The previous tables stay in the catalog until the
whole change has succeeded, so a failure is rolled back by restoring the pointer view.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from garimpo.errors import OutputExistsError
from garimpo.plans.concurrency import run_concurrently

PUBLICATION_POINTER = "publication"

_CATALOG_COMMENT = "Published by garimpo"
_VERSIONED_TABLE_PATTERN = re.compile(rf"{PUBLICATION_POINTER}_v[0-9]+_[0-9a-f]+_\w+")


@dataclass(frozen=True)
class ServedSchema:
    """A schema in the session catalog. Only one job may publish to it at a time."""

    spark: SparkSession
    name: str

    def _kind(self, table: str) -> str | None:
        catalog = self.spark.catalog
        table = f"{self.name}.{table}"
        return catalog.getTable(table).tableType if catalog.tableExists(table) else None

    def require_replaceable(self, tables: Iterable[str]) -> None:
        """Raise ``OutputExistsError`` if a name is taken by a managed table or a view this job did not publish.

        Dropping a managed table would also delete its files.
        """
        for table in (PUBLICATION_POINTER, *tables):
            table_type = self._kind(table)
            is_owned_view = (
                table_type == "VIEW"
                and self.spark.catalog.getTable(f"{self.name}.{table}").description
                == _CATALOG_COMMENT
            )
            if table_type not in (None, "EXTERNAL") and not is_owned_view:
                raise OutputExistsError(
                    f"{self.name}.{table} was not published by this job. Choose another schema."
                )

    def define_view(self, view: str, query: str) -> None:
        """Create a view, or alter it atomically if it exists. Replacing it would leave it briefly missing."""
        view = f"{self.name}.{view}"
        if self.spark.catalog.tableExists(view):
            self.spark.sql(f"ALTER VIEW {view} AS {query}")
        else:
            self.spark.sql(
                f"CREATE VIEW {view} COMMENT '{_CATALOG_COMMENT}' AS {query}"
            )

    def _definition(self, view: str) -> str | None:
        if self._kind(view) != "VIEW":
            return None
        metadata = self.spark.sql(f"DESCRIBE EXTENDED {self.name}.{view}").collect()
        return next(value for key, value, _ in metadata if key == "View Text")

    @contextmanager
    def changing(self, tables: Iterable[str]) -> Iterator[None]:
        """Wrap ``switch_to``, and any steps that must succeed with it, in a block that rolls back on failure.

        On failure, existing views are restored to their previous definitions. On success, versioned tables that the
        pointer view no longer references are dropped from the catalog.
        """
        previous_definitions = {
            view: self._definition(view) for view in (PUBLICATION_POINTER, *tables)
        }
        try:
            yield
        except BaseException:
            for view, query in previous_definitions.items():
                if query and query != self._definition(view):
                    self.define_view(view, query)
            raise
        referenced_tables = _VERSIONED_TABLE_PATTERN.findall(
            self._definition(PUBLICATION_POINTER)
        )
        existing_tables = (
            row.tableName
            for row in self.spark.sql(
                f"SHOW TABLES IN {self.name} LIKE '{PUBLICATION_POINTER}_v*'"
            ).collect()
        )
        self._forget(
            table
            for table in existing_tables
            if _VERSIONED_TABLE_PATTERN.fullmatch(table)
            and table not in referenced_tables
        )

    def _stage(self, table: str, path: str, schema: StructType) -> None:
        self.spark.catalog.createTable(
            f"{self.name}.{table}", path, "parquet", schema.toNullable()
        )
        self.spark.sql(f"ANALYZE TABLE {self.name}.{table} COMPUTE STATISTICS")

    def _forget(self, tables: Iterable[str]) -> None:
        """Drop the given tables from the catalog if they are external. No files are deleted."""
        for table in tables:
            if self._kind(table) == "EXTERNAL":
                self.spark.sql(f"DROP TABLE {self.name}.{table}")

    def switch_to(
        self, folder: str, tables: Mapping[str, StructType], version: str
    ) -> None:
        """Point each name at its Parquet table in ``folder``, publishing the given ``VersionedFolder`` version."""
        prefix = f"{PUBLICATION_POINTER}_{version.replace('-', '_')}"
        staged_names = {table: f"{prefix}_{table}" for table in tables}
        run_concurrently(
            self.spark,
            [
                partial(
                    self._stage, staged_names[table], f"{folder}/{table}", tables[table]
                )
                for table in tables
            ],
        )

        column_types = {
            field.name: field.dataType.simpleString()
            for schema in tables.values()
            for field in schema
        }

        def build_branch_query(table: str) -> str:
            table_columns = tables[table].names
            columns = (
                (
                    name
                    if name in table_columns
                    else f"CAST(NULL AS {data_type}) AS {name}"
                )
                for name, data_type in column_types.items()
            )
            return f"SELECT '{table}' AS branch, {', '.join(columns)} FROM {self.name}.{staged_names[table]}"

        self.define_view(
            PUBLICATION_POINTER, " UNION ALL ".join(map(build_branch_query, tables))
        )
        # Drop all external tables with these names first, so stale rows are never served alongside new ones.
        self._forget(tables)
        for table, schema in tables.items():
            select_list = ", ".join(schema.names)
            self.define_view(
                table,
                f"SELECT {select_list} FROM {self.name}.{PUBLICATION_POINTER} WHERE branch = '{table}'",
            )
