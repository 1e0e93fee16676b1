"""A directory of Parquet tables with atomic multi-table commits.

Spark commits each write separately, but a load spans nine tables. Every write therefore goes to a new directory, and a
small manifest, published last, lists the directories that make up each table::

    root/matriculas/3f9c.../part-*.parquet
    root/_manifests/0000000007.json

A job that fails before committing publishes nothing, and readers keep the snapshot they opened. Published files are
never modified or deleted. A warehouse supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from courselake.concurrency import run_concurrently
from courselake.operators.frames import empty_frame
from courselake.sources.files import HadoopPath
from courselake.sources.scratch import new_scratch_path

CLUSTERED_PAGE_ROWS = 1_024


def to_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{column}` {dtype}" for column, dtype in df.dtypes)


@dataclass(frozen=True)
class StoredTable:
    """A table on disk, described by its DDL schema and its Parquet file or directory paths."""

    schema: str
    paths: tuple[str, ...] = ()

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """Read the table, optionally overriding its ``schema``. Columns missing from a file are read as null."""
        schema = schema or self.schema
        return (
            spark.read.schema(schema).parquet(*self.paths)
            if self.paths
            else empty_frame(spark, schema)
        )


@dataclass(frozen=True)
class ClusteredRows:
    """Rows to write sorted by ``key`` in small Parquet pages, so that filters on the key can skip most pages."""

    rows: DataFrame
    key: str


TableContent = DataFrame | ClusteredRows | StoredTable


class Warehouse:
    """The latest snapshot of the tables under ``root``. ``marks`` holds job metadata committed along with the data."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(HadoopPath(spark, str(root)))
        manifest_path = HadoopPath(spark, f"{self.root}/_manifests/*.json").last_match()
        manifest = (
            json.loads(manifest_path.read_text())
            if manifest_path
            else {"version": 0, "tables": {}, "marks": {}}
        )
        self.version: int = manifest["version"]
        self.marks: dict[str, Any] = manifest["marks"]
        self.tables = {
            name: self._from_entry(entry) for name, entry in manifest["tables"].items()
        }
        self._unpublished: list[str] = []
        self._is_deferring = False

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        return self.tables[name].read(self.spark, schema)

    def including(self, name: str, df: DataFrame) -> DataFrame:
        """Return the union of the table and ``df``, or just ``df`` if the table does not exist."""
        return self.read(name).unionByName(df) if name in self else df

    def missing_from(self, name: str, df: DataFrame, key: str) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table, or all rows if the table does not exist."""
        return (
            df.join(self.read(name), key, "left_anti").select(df.columns)
            if name in self
            else df
        )

    def stage(self, name: str, content: TableContent) -> StoredTable:
        """Write data for a table without publishing it, for example to audit it first."""
        if isinstance(content, StoredTable):
            return content
        path = f"{self.root}/{name}/{uuid4().hex}"
        self._unpublished.append(path)
        if isinstance(content, ClusteredRows):
            content = content.rows.repartitionByRange(content.key).sortWithinPartitions(
                content.key
            )
            content.write.option(
                "parquet.page.row.count.limit", CLUSTERED_PAGE_ROWS
            ).parquet(path)
        else:
            content.write.parquet(path)
        return StoredTable(to_ddl(content), (path,))

    def discard_staged(self) -> None:
        """Delete the directories this instance has staged since its last commit."""
        while self._unpublished:
            HadoopPath(self.spark, self._unpublished.pop()).remove()

    def commit(
        self,
        *,
        append: Mapping[str, TableContent] | None = None,
        replace: Mapping[str, TableContent] | None = None,
        marks: Mapping[str, Any] | None = None,
    ) -> None:
        """Write the given data, then publish all changes atomically.

        Raises ``FileExistsError`` and publishes nothing if another writer has committed since this instance was opened.
        """
        append = dict(append or {})
        replace = dict(replace or {})
        if conflicts := append.keys() & replace.keys():
            raise ValueError(f"Cannot both append to and replace {sorted(conflicts)}.")
        changes = append | replace
        try:
            staged = run_concurrently(
                self.spark, lambda name: self.stage(name, changes[name]), changes
            )
        except Exception:
            self.discard_staged()
            raise
        self._unpublished.clear()

        tables = dict(self.tables)
        for name, staged_table in staged.items():
            existing_paths = (
                tables[name].paths if name in append and name in tables else ()
            )
            tables[name] = StoredTable(
                staged_table.schema, existing_paths + staged_table.paths
            )
        marks = {**self.marks, **(marks or {})}
        if self._is_deferring:
            self.marks, self.tables = marks, tables
        else:
            self._publish(marks, tables)

    @contextmanager
    def one_commit(self) -> Iterator[None]:
        """Run the block as a transaction: its commits are visible only to this instance until it exits successfully."""
        state_before, self._is_deferring = (self.marks, self.tables), True
        try:
            yield
            state_after = self.marks, self.tables
        finally:
            (self.marks, self.tables), self._is_deferring = state_before, False
        if state_after != state_before:
            self._publish(*state_after)

    def _publish(self, marks: dict[str, Any], tables: dict[str, StoredTable]) -> None:
        version = self.version + 1
        entries = {name: self._to_entry(table) for name, table in tables.items()}
        manifest = {"version": version, "marks": marks, "tables": entries}
        HadoopPath(
            self.spark, f"{self.root}/_manifests/{version:010d}.json"
        ).create_text(json.dumps(manifest, indent=1))
        self.version, self.marks, self.tables = version, marks, tables

    def _to_entry(self, table: StoredTable) -> dict[str, Any]:
        """Build a manifest entry. Paths under the root are stored as relative paths so the warehouse can be moved."""
        return {
            "schema": table.schema,
            "paths": [path.replace(f"{self.root}/", "./", 1) for path in table.paths],
        }

    def _from_entry(self, entry: dict[str, Any]) -> StoredTable:
        paths = (
            self.root + path[1:] if path.startswith("./") else path
            for path in entry["paths"]
        )
        return StoredTable(entry["schema"], tuple(paths))


def open_warehouse(spark: SparkSession, target: str | None, job_name: str) -> Warehouse:
    """Open the warehouse at ``target``, or an empty one in the scratch directory if no target is given."""
    return Warehouse(spark, target or new_scratch_path(spark, job_name))


def open_exclusive_warehouse(
    spark: SparkSession, target: str | None, job_name: str
) -> Warehouse:
    """Open a warehouse owned by a single job, so that jobs cannot overwrite each other's tables or mix up progress."""
    warehouse = open_warehouse(spark, target, job_name)
    if warehouse.version and warehouse.marks.get("owner") != job_name:
        raise ValueError(
            f"Another job writes to {warehouse.root}, and this one needs a target of its own."
        )
    warehouse.marks["owner"] = job_name
    return warehouse
