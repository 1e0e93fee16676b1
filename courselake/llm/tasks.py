"""Helpers for running Python functions on the executors over size-bounded Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courselake.sources.files import HadoopPath
from courselake.sources.scratch import new_scratch_path

Batches = Iterable[pa.RecordBatch]

ROWS_PER_BATCH = 4096
BYTES_PER_BATCH = 4 * 2**20

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, with nulls replaced by empty bytes."""
    return coalesce(col("text").cast("binary"), lit(b"")).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long").alias("doc_id"), text_bytes())


def map_columns(
    df: DataFrame, func: Callable[[Batches], Iterable[Iterable]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields each output batch as columns in ``schema`` order."""
    _ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Batches) -> Batches:
        for columns in func(batches):
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_batches, schema)


def map_rows(
    df: DataFrame, func: Callable[[Batches], Iterable[tuple]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields rows, grouping its output into size-bounded batches."""
    return map_columns(df, lambda batches: _batch_as_columns(func(batches)), schema)


def filter_texts(
    docs: DataFrame, predicate: Callable[[pa.RecordBatch], list[bool]]
) -> DataFrame:
    """Filter ``docs`` with a predicate evaluated on batches of ``text`` bytes, preserving all columns."""
    _ship_package(docs.sparkSession)

    @arrow_udf("boolean")
    def predicate_udf(texts: pa.Array) -> pa.Array:
        return pa.array(predicate(pa.record_batch([texts], ["text"])), pa.bool_())

    return docs.where(predicate_udf(text_bytes()))


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield rows as tuples of Python values, converting a few megabytes at a time."""
    for batch in batches:
        chunk_size = max(1, batch.num_rows * BYTES_PER_BATCH // max(batch.nbytes, 1))
        for offset in range(0, batch.num_rows, chunk_size):
            yield from zip(*map(_values, batch.slice(offset, chunk_size).columns))


def _values(column: pa.Array) -> list:
    """Convert an Arrow array to a list, with structs as tuples. Several times faster than ``to_pylist``."""
    if pa.types.is_struct(column.type):
        return list(zip(*map(_values, column.flatten())))
    if pa.types.is_list(column.type):
        items = _values(column.flatten())
        ends = column.value_lengths().fill_null(0).to_numpy().cumsum().tolist()
        return [items[start:end] for start, end in zip([0, *ends], ends)]
    return (
        column.to_pylist()
        if column.null_count
        else column.to_numpy(zero_copy_only=False).tolist()
    )


def _batch_as_columns(rows: Iterable[tuple]) -> Iterator[Iterable]:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += sum([len(value) for value in row if isinstance(value, (bytes, str))])
        if len(buffer) == ROWS_PER_BATCH or n_bytes >= BYTES_PER_BATCH:
            yield zip(*buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield zip(*buffer)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not have to be installed on them."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_path = HadoopPath(spark, f"{new_scratch_path(spark, 'library')}.zip")
        zip_path.create(zip_buffer.getvalue())
        zip_path.remove_on_exit()
        spark.sparkContext.addPyFile(str(zip_path))
    _contexts_with_package.add(spark.sparkContext)
