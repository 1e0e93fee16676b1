"""Tests that large incoming batches are not collected to the driver."""

import re

import pytest
from courselake.operators.joins import MAX_BROADCAST_KEYS, selective_join
from courselake.operators.sizes import fits_broadcast
from courselake.sources.scratch import materialize
from tests.support import get_executed_plan


def test_small_file_with_many_keys_is_not_broadcast(spark):
    keys_df = materialize(spark.range(MAX_BROADCAST_KEYS + 1))
    joined_df = selective_join(spark.range(0, 10**6, 2), keys_df, ["id"])
    assert fits_broadcast(keys_df) and "BroadcastExchange" not in get_executed_plan(
        joined_df
    )
    assert joined_df.count() == MAX_BROADCAST_KEYS // 2 + 1
