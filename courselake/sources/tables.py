"""Load the platform's tables as DataFrames with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from courselake.schema import TABLES
from courselake.sources.warehouse import StoredTable, Warehouse, open_warehouse


class TableRegistry:
    """Look up tables by name, as ``tables.cursos`` or ``tables["cursos"]``. Files are opened lazily on first access."""

    def __init__(
        self, spark: SparkSession, contents: Mapping[str, DataFrame | StoredTable]
    ):
        self.spark = spark
        self.contents = dict(contents)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.contents:
            raise KeyError(
                f"The source has no table {name!r}; it has {sorted(self.contents)}."
            )
        if name not in self._opened:
            content, table = self.contents[name], TABLES[name]
            is_stored = isinstance(content, StoredTable)
            self._opened[name] = (
                content.read(self.spark, table.ddl)
                if is_stored
                else content.select(table.columns)
            )
        return self._opened[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return self[name]

    def updated_by(self, warehouse: Warehouse) -> TableRegistry:
        """Return a new registry in which the warehouse's current tables override those in this one."""
        return TableRegistry(self.spark, self.contents | warehouse.tables)


TableSource = str | PathLike | Mapping[str, DataFrame] | Warehouse | TableRegistry


def open_tables(spark: SparkSession, source: TableSource) -> TableRegistry:
    """Open a directory of ``<table>.parquet`` exports, a warehouse or its path, or DataFrames keyed by table name."""
    if isinstance(source, TableRegistry):
        return source
    if isinstance(source, Mapping):
        return TableRegistry(spark, source)
    warehouse = source if isinstance(source, Warehouse) else Warehouse(spark, source)
    if warehouse.version:
        return TableRegistry(spark, warehouse.tables)
    return TableRegistry(
        spark,
        {
            name: StoredTable(table.ddl, (f"{warehouse.root}/{name}.parquet",))
            for name, table in TABLES.items()
        },
    )


def create_working_copy(
    tables: TableRegistry, table_names: Iterable[str], target: str | None, job_name: str
) -> Warehouse:
    """Return a warehouse containing the named tables, initializing any missing ones from ``tables``.

    File-backed tables are shallow-cloned: their files are referenced in place, so no data is copied regardless of size
    and the source is never modified. The source files must not be moved or deleted while the working copy is in use.
    """
    warehouse = open_warehouse(tables.spark, target, job_name)
    if missing_tables := {
        name: tables.contents[name] for name in table_names if name not in warehouse
    }:
        warehouse.commit(replace=missing_tables)
    return warehouse
