"""Tests for materializing a job step."""

from courselake.llm.steps import STEP_SETTINGS, finish
from courselake.llm.tasks import map_rows
from tests.support import collect_rows


def test_finish_limits_arrow_batch_size_and_restores_session_config(spark):
    original_conf = [spark.conf.get(key) for key in STEP_SETTINGS]
    texts_df = spark.range(300, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    batch_sizes_df = map_rows(
        texts_df,
        lambda batches: ((batch.num_rows, batch.nbytes) for batch in batches),
        "n int, size long",
    )
    n_rows, n_bytes = zip(*collect_rows(finish(batch_sizes_df)))
    assert sum(n_rows) == 300 and max(n_bytes) < 5 * 2**20
    assert [spark.conf.get(key) for key in STEP_SETTINGS] == original_conf
