"""Checkpoint intermediate results between job steps, so that losing an executor only recomputes the current step."""

from __future__ import annotations

from pyspark.sql import DataFrame

from courselake.sources.scratch import materialize

STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch sent to Python is held in several copies, all outside the executor heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def finish(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``rows`` to shared scratch storage and clean up the upstream shuffle files, which are no longer needed."""
    conf = rows.sparkSession.conf
    original_settings = {name: conf.get(name) for name in STEP_SETTINGS}
    for name, value in STEP_SETTINGS.items():
        conf.set(name, value)
    try:
        return materialize(rows, compression=compression)
    finally:
        for name, value in original_settings.items():
            conf.set(name, value)
