"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from courselake.session import is_local_mode
from courselake.sources.files import HadoopPath

_temp_paths: ContextVar[list[HadoopPath] | None] = ContextVar(
    "short_lived_copies", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), which may be unset only in local mode."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="courselake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch directory."""
    return f"{get_scratch_root(spark)}/courselake-{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex}"


def materialize(
    df: DataFrame, spark: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to Parquet and read it back, using ``spark`` if given or the DataFrame's own session otherwise.

    Besides truncating the lineage, this gives downstream steps accurate size statistics for join planning and enables
    column pruning. The data is written to a new directory, which is deleted when the application exits.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path, compression=compression)
    temp_path = HadoopPath(spark, path)
    temp_path.remove_on_exit()
    if (tracked_paths := _temp_paths.get()) is not None:
        tracked_paths.append(temp_path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``. Unlike ``materialize``, this preserves row order."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_scratch_root(df.sparkSession))
    return df.checkpoint()


@contextmanager
def short_lived_copies() -> Iterator[None]:
    """On exit, delete the files ``materialize`` wrote in the block, so long-running streams do not accumulate them."""
    tracked_paths: list[HadoopPath] = []
    token = _temp_paths.set(tracked_paths)
    try:
        yield
    finally:
        _temp_paths.reset(token)
        for temp_path in tracked_paths:
            temp_path.remove()
