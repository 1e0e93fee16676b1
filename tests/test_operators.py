"""Validate the shared operators against brute-force reference implementations."""

import random
from collections import defaultdict
from decimal import Decimal
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, spark_partition_id

from courselake.operators import joins, overlap
from courselake.operators.frames import (
    empty_frame,
    first_per_key,
    last_per_key,
    combine_single_rows,
)
from courselake.operators.graphs import connected_components, page_rank
from courselake.operators.joins import (
    HotKeys,
    skew_aware_join,
    selective_join,
    prune_for_join,
)
from courselake.operators.numbering import (
    number_in_file_order,
    number_by_hash,
    number_in_order,
)
from courselake.operators.ordered import OrderedWindow
from courselake.operators.overlap import SetOverlaps
from courselake.operators.sizes import fits_broadcast
from courselake.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    records_moved,
    collect_rows,
    settings,
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    keys = [1] * 40 + [None] * 9 + [2, 2, 3, 9] + [8] * 7
    skewed_df = spark.createDataFrame(
        [(i % 30, key) for i, key in enumerate(keys)], "n int, key bigint"
    )
    lookup_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (4, "d"), (None, "e")], "key int, label string"
    )
    joined_df = skew_aware_join(skewed_df, lookup_df, "key", how)
    assert "_salt" in get_executed_plan(joined_df)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))


def test_skew_aware_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(90_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = skew_aware_join(skewed_df, spark.range(90_000).toDF("key"), "key")
        partition_sizes = [
            n for _, n in collect_rows(joined_df.groupBy(spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 90_000 / 5


def test_uniform_keys_are_not_hot_and_salt_count_scales_with_frequency(spark):
    assert not HotKeys(spark.range(2_000_000).selectExpr("id % 100 AS key"), "key")
    skewed_df = spark.range(2_000_000).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 8 = 1 THEN 1 ELSE id END AS key"
    )
    salt_counts = [
        n
        for (n,) in collect_rows(
            spark.range(3).toDF("key").select(HotKeys(skewed_df, "key").n_salts())
        )
    ]
    assert salt_counts == pytest.approx([33, 9, 1], rel=0.15)


def test_skew_aware_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        skew_aware_join(spark.range(1), spark.range(1), "id", "full")


def test_fits_broadcast_requires_inputs_within_threshold(spark):
    assert fits_broadcast(spark.range(1000).join(spark.range(1000), "id"))
    assert not fits_broadcast(spark.range(1000).join(spark.range(10**9), "id"))


def test_prune_for_join_prunes_only_when_other_side_is_small(spark):
    small_df = spark.range(-2, 3)
    large_df = spark.range(5_000_000)
    assert_same_rows(prune_for_join(small_df, large_df, ["id"]), [(0,), (1,), (2,)])
    assert prune_for_join(large_df, large_df, ["id"]) is large_df


@pytest.mark.parametrize(
    ("max_words", "max_shuffled"), [(joins.MAX_FILTER_WORDS, 10_000), (1, 210_000)]
)
def test_selective_join_limits_shuffle_when_keys_exceed_broadcast_threshold(
    spark, as_if_large, monkeypatch, max_words, max_shuffled
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", max_words)
    large_df = spark.range(200_000).selectExpr(
        "id", "nullif(string(id % 7), '0') AS kind"
    )
    keys_df = materialize(
        spark.range(-400, 200_000, 200).selectExpr(
            "id", "nullif(string(id % 7), '0') AS kind"
        )
    )
    with records_moved(spark) as metrics:
        matched_rows = collect_rows(selective_join(large_df, keys_df, ["id", "kind"]))
    assert_same_rows(
        matched_rows, [(i, str(i % 7)) for i in range(0, 200_000, 200) if i % 7]
    )
    assert metrics["written"] < max_shuffled


def test_hot_keys_are_capped_to_most_frequent(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    df = spark.createDataFrame(
        [(key,) for key in range(10) for _ in range(key)], "key int"
    )
    assert_same_rows(df.where(HotKeys(df, "key").matches()).distinct(), [(8,), (9,)])


@pytest.mark.parametrize(
    "values",
    [[], [5], [-(2**63), 2**63 - 1, 2**63 - 2, 0, *range(10**12, 10**12 + 500)]],
)
def test_number_in_order_follows_sort_order(spark, values):
    df = spark.createDataFrame(
        [(value,) for value in values], "value bigint"
    ).repartition(5)
    assert_same_rows(
        number_in_order(df, "n", "value", after=7),
        [(v, n) for n, v in enumerate(sorted(values), 8)],
    )


def test_number_by_hash_is_contiguous_and_independent_of_partitioning(spark):
    baseline_rows = collect_rows(
        number_by_hash(spark.range(500, numPartitions=2), "n", ["id"], after=10)
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert_same_rows(
            number_by_hash(spark.range(500, numPartitions=9), "n", ["id"], after=10),
            baseline_rows,
        )
    assert sorted(n for _, n in baseline_rows) == list(range(11, 511))


@pytest.mark.parametrize("n", [0, 500])
def test_number_in_file_order_is_contiguous_without_shuffle(spark, n):
    numbered_df = number_in_file_order(
        materialize(spark.range(n, numPartitions=7)), "n", after=2**40
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(numbered_df)
    assert sorted(number for _, number in collect_rows(numbered_df)) == list(
        range(2**40 + 1, 2**40 + 1 + n)
    )


@pytest.mark.parametrize("chunk_length", [None, 1, 7, 1000])
def test_lag_lead_and_running_totals_are_independent_of_chunk_size(spark, chunk_length):
    rng = random.Random(3)
    series = {
        key: sorted(rng.sample(range(150), n))
        for key, n in ((1, 90), (2, 1), (None, 12), (3, 2))
    }
    rows, expected = [], []
    for key, times in series.items():
        values = [rng.choice([None, -2, 1, 5]) for _ in times]
        running_totals = accumulate(
            values, lambda acc, x: x if acc is None else acc + (x or 0)
        )
        rows += [(key, *pair) for pair in zip(times, values)]
        expected += [
            (key, *rest)
            for rest in zip(
                times, values, [None, *values], [*values[1:], None], running_totals
            )
        ]
    window = OrderedWindow(
        "key", ["time"], floor(col("time") / chunk_length) if chunk_length else None
    )
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key int, time int, value int"
    )
    df = window.following(window.previous(df, "before", "value"), "after", "value")
    assert_same_rows(window.running(df, total=(F.sum, col("value"))), expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1200, leaf) for leaf in range(1000, 1200)),
        (7000, 7000),
        (-1, -2),
        (-2, -1),
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(220)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a bigint, b bigint")),
        expected,
    )


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_page_rank_matches_power_iteration(spark, iterations):
    edges = [(0, 1, 0.25), (0, 2, 0.75), (1, 0, 1.0), (3, 3, 0.5), (3, 2, 0.5)]
    transition_matrix = np.zeros((5, 5))
    for src, dst, weight in edges:
        transition_matrix[src, dst] = weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1 / 5
    scores = np.full(5, 1 / 5)
    for _ in range(iterations):
        scores = 0.15 / 5 + 0.85 * scores @ transition_matrix
    edges_df = spark.createDataFrame(edges, "node bigint, target bigint, share double")
    assert_same_rows(
        page_rank(spark.range(5).toDF("node"), edges_df, iterations, 0.85),
        enumerate(scores.tolist()),
    )


@pytest.mark.parametrize(("busy_above", "n"), [(0, 25), (4, 25), (100, 25), (1, 180)])
def test_set_overlaps_are_exact_regardless_of_hot_member_threshold(
    spark, as_if_large, monkeypatch, busy_above, n
):
    monkeypatch.setattr(overlap, "TRIAL_PARTNERS", 5)
    rng = random.Random(8)
    baskets = [
        range(30),
        range(5, 25),
        *(rng.sample(range(18), rng.randint(1, 7)) for _ in range(n)),
        [40],
        [41, 42],
    ]
    rows = [(item, member) for member, basket in enumerate(baskets) for item in basket]
    sets = defaultdict(set)
    for item, member in rows:
        sets[item].add(member)
    overlaps = SetOverlaps(
        spark.createDataFrame(rows + rows[:9], "item bigint, member bigint"), busy_above
    )

    expected_partners = [
        (a, position, b, -neg_overlap, len(sets[a]), len(sets[b]))
        for a in sets
        for position, (neg_overlap, b) in enumerate(
            sorted((-len(sets[a] & sets[b]), b) for b in sets if b != a)[:3], 1
        )
        if neg_overlap
    ]
    columns = ["item", "position", "other_item", "n_shared", "size", "other_size"]
    assert_same_rows(overlaps.top_partners(3).select(columns), expected_partners)

    jaccard = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sorted(sets), 2)
    }
    assert_same_rows(
        overlaps.similar_pairs(Decimal("0.25")),
        [(*p, s) for p, s in jaccard.items() if s >= 0.25],
    )


def test_member_of_every_set_does_not_cause_quadratic_blowup(spark):
    n = 60_000
    hot_member_df = spark.range(n).selectExpr("id AS item", "-1L AS member")
    top_partners_df = SetOverlaps(
        hot_member_df.union(spark.range(n).selectExpr("id", "id div 2"))
    ).top_partners(2)
    assert top_partners_df.count() == 2 * n
    assert_same_rows(
        top_partners_df.where("item = 501").select(
            "position", "other_item", "n_shared"
        ),
        [(1, 500, 2), (2, 0, 1)],
    )


def test_rows_written_scale_linearly_with_catalog_size_for_dense_memberships(spark):
    def count_rows_written(n_sets):
        sampled_df = spark.range(20 * n_sets).where("xxhash64(id) % 2 = 0")
        memberships_df = sampled_df.selectExpr("id div 20 AS item", "id % 20 AS member")
        with records_moved(spark) as metrics:
            overlaps = SetOverlaps(memberships_df)
            assert overlaps.top_partners(5).count() == 5 * n_sets
            assert overlaps.similar_pairs(Decimal("0.9")).count() < n_sets
        return metrics["written"]

    assert count_rows_written(2000) < 2.3 * count_rows_written(1000) < 1_000_000


def test_first_and_last_per_key_preserve_nulls(spark):
    df = spark.createDataFrame(
        [(1, "k", None), (2, "k", "b"), (3, "k", None)],
        "n int, key string, value string",
    )
    assert collect_rows(first_per_key(df, ["key"], "n")) == [(1, "k", None)]
    assert collect_rows(last_per_key(df, ["key"], "n")) == [(3, "k", None)]


def test_combine_single_rows_preserves_zeros_and_nulls(spark):
    empty_df = empty_frame(spark, "n int")
    assert collect_rows(
        combine_single_rows(empty_df.agg(count("n")), empty_df.agg(F.sum("n")))
    ) == [(0, None)]
