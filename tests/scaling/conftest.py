from __future__ import annotations
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from courselake.operators.sizes import get_shuffle_partitions
from tests.support import get_executed_plan


class Write(NamedTuple):
    path: str
    columns: list[str]
    plan: str
    n_partitions: int


@pytest.fixture
def writes(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[Write]:
    """Record the path, columns, plan and shuffle partition count of every Parquet write in the test."""
    recorded_writes = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        recorded_writes.append(
            Write(
                path,
                writer._df.columns,
                get_executed_plan(writer._df),
                get_shuffle_partitions(spark),
            )
        )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return recorded_writes
