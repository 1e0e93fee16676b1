"""Range-pruned reads and copy-on-write updates of large tables for a given set of IDs."""

from __future__ import annotations

from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright

from courselake.operators.joins import MAX_BROADCAST_KEYS, KeyBloomFilter
from courselake.operators.sizes import fits_broadcast
from courselake.operators.task_sizes import tasks_sized_for
from courselake.schema import Table
from courselake.sources.warehouse import ClusteredRows, StoredTable, Warehouse

MAX_RANGES = 256


def build_range_predicate(df: DataFrame, key: str) -> str:
    """Build a SQL predicate that covers every ``key`` value in ``df`` with at most ``MAX_RANGES`` tight ranges.

    On a table written as ``ClusteredRows`` by that key, Parquet skips the files and pages outside the ranges.
    """
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return "false"
    shift = min(((max_key - min_key) // (MAX_RANGES - 1)).bit_length(), 63)
    ranges = (
        df.dropna(subset=key)
        .groupBy(shiftright(key, shift))
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return " OR ".join(
        f"{key} >= {low}L AND {key} <= {high}L" for _, low, high in sorted(ranges)
    )


def stage_row_replacement(
    warehouse: Warehouse,
    table: Table,
    ids_df: DataFrame,
    new_rows_df: DataFrame | None = None,
) -> StoredTable:
    """Stage a table version that deletes the rows whose ``id`` is in ``ids_df`` and inserts ``new_rows_df``.

    Only files that contain one of the IDs are rewritten. New files are range-clustered by ID so that later changes,
    which mostly affect recent rows, touch few files.
    """
    with tasks_sized_for([warehouse.read(table.name)]):
        return _rewrite_affected_files(
            warehouse, table, ids_df.select("id"), new_rows_df
        )


def _rewrite_affected_files(
    warehouse: Warehouse, table: Table, ids_df: DataFrame, new_rows_df: DataFrame | None
) -> StoredTable:
    spark = warehouse.spark
    existing_df = warehouse.read(table.name, table.ddl)
    bloom_filter = KeyBloomFilter(ids_df, ["id"])
    can_broadcast = bloom_filter.n_keys <= MAX_BROADCAST_KEYS and fits_broadcast(ids_df)
    ids_df = ids_df.hint("broadcast" if can_broadcast else "merge")

    def split_candidates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return (df, df.limit(0)) if can_broadcast else bloom_filter.split(df)

    files = sorted(map(_uri_to_path, existing_df.inputFiles()))
    candidates_df, _ = split_candidates(existing_df.select("id", "_metadata.file_path"))
    matched_files_df = (
        candidates_df.join(ids_df, "id", "left_semi").select("file_path").distinct()
    )
    affected_files = {
        _uri_to_path(row.file_path) for row in matched_files_df.take(len(files))
    }
    if not affected_files and (new_rows_df is None or new_rows_df.isEmpty()):
        return warehouse.tables[table.name]
    if any(f"/{column}=" in file for file in files for column in table.columns):
        # Partition values are stored in directory names, so these files cannot be listed individually. Rewrite all.
        affected_files = set(files)
    else:
        existing_df = StoredTable(table.ddl, tuple(sorted(affected_files))).read(spark)
    candidates_df, unmatched_df = split_candidates(existing_df)
    retained_df = (
        candidates_df.join(ids_df, "id", "left_anti")
        .unionByName(unmatched_df)
        .select(table.columns)
    )
    rewritten_df = (
        retained_df
        if new_rows_df is None
        else retained_df.unionByName(new_rows_df.select(table.columns))
    )
    staged_table = warehouse.stage(table.name, ClusteredRows(rewritten_df, "id"))
    return StoredTable(
        table.ddl,
        (*(file for file in files if file not in affected_files), *staged_table.paths),
    )


def _uri_to_path(uri: str) -> str:
    parts = urlsplit(uri)
    return f"{parts.scheme}:{'//' + parts.netloc if parts.netloc else ''}{unquote(parts.path)}"
