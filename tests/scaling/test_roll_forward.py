"""Tests for updating a large table and counting row changes without joining all of its rows."""

import pytest

from courselake.loading.reset import empty_tables
from courselake.loading.roll_forward import _count_row_changes
from courselake.schema import CATEGORIAS
from courselake.sources.ranges import stage_row_replacement
from courselake.sources.scratch import materialize
from courselake.sources.tables import TableRegistry
from courselake.sources.warehouse import Warehouse
from tests.support import assert_same_rows, records_moved, collect_rows

N = 50_000


def categories(ids_df):
    return ids_df.selectExpr("id", "string(id) AS nome", "'' AS descricao")


def get_category_counts(spark, old_df, new_df):
    before, after = (
        TableRegistry(spark, empty_tables() | {"categorias": df})
        for df in (old_df, new_df)
    )
    return next(
        row[1:]
        for row in collect_rows(_count_row_changes(before, after))
        if row[0] == "categorias"
    )


def test_retained_rows_are_shuffled_only_for_clustering(spark, as_if_large, target):
    warehouse = Warehouse(spark, target)
    deleted_ids_df = materialize(spark.range(0, N, 50))
    warehouse.commit(replace={"categorias": categories(spark.range(N))})
    with records_moved(spark) as metrics:
        staged_table = stage_row_replacement(warehouse, CATEGORIAS, deleted_ids_df)
    assert_same_rows(
        staged_table.read(spark), categories(spark.range(N).where("id % 50 > 0"))
    )
    assert metrics["written"] < 2.5 * N


def test_counts_added_and_deleted_rows_without_shuffling_every_id(spark):
    with records_moved(spark) as metrics:
        counts = get_category_counts(
            spark, categories(spark.range(-70, N)), categories(spark.range(30, N + 5))
        )
    assert counts == (N + 70, 5, 100, N - 25)
    assert metrics["written"] < N / 10


@pytest.mark.parametrize(
    ("old", "new", "expected"),
    [
        ([1, 1, 2], [2, 3], (3, 1, 2, 2)),
        ([None, 1], [None, 1], (2, 1, 1, 2)),
        ([], [], (0, 0, 0, 0)),
    ],
)
def test_counts_include_null_and_duplicate_ids(spark, old, new, expected):
    dfs = (
        categories(spark.createDataFrame([(i,) for i in ids], "id bigint"))
        for ids in (old, new)
    )
    assert get_category_counts(spark, *dfs) == expected
