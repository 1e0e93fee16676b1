"""Tests for exact, near-duplicate and embedding-based deduplication."""

import math
import re
from collections import defaultdict
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from courselake.llm import bloom, minhash_dedup
from courselake.llm.bloom import BloomFilter
from courselake.llm.embedding_dedup import find_embedding_duplicate_groups
from courselake.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from courselake.llm.grid_join import (
    SortedVectors,
    cosine_to_distance,
    find_candidate_intervals,
    find_similar_pairs,
)
from courselake.llm.minhash import compute_signature
from courselake.llm.minhash_dedup import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    connected_components,
    make_documents_df,
    random_text,
    generate_repetitive_rows,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, get_executed_plan, collect_rows


def assert_kept_documents(deduplicated, docs, groups):
    """Assert that ``deduplicated`` has exactly one unchanged row for each id marked ``kept`` in ``groups``."""
    kept_ids = {row[0] for row in collect_rows(groups.where("kept"))}
    assert deduplicated.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated, {row for row in collect_rows(docs) if row[0] in kept_ids}
    )


def test_bloom_filter_matches_all_duplicate_keys_with_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("IF(id < 1000, id div 2, id) AS key")
    candidates_df, unique_df = (
        BloomFilter.of_repeated_keys(df, "key", 20_000).written().split(df)
    )
    assert candidates_df.where("key < 500").count() == 1000
    assert 18_700 < unique_df.count() == 20_000 - candidates_df.count()
    assert "Exchange hashpartitioning" not in get_executed_plan(unique_df)


@pytest.mark.parametrize("max_words", [1, bloom.MAX_WORDS])
def test_exact_duplicate_groups_are_independent_of_bloom_filter_saturation(
    spark, either_path, monkeypatch, max_words
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    rows = generate_repetitive_rows(seed=1) + [
        (1, "a b🙂"),
        (2, "ab 🙂"),
        (3, "a\tb\n🙂"),
        (4, " a b🙂"),
        (5, "A b🙂"),
    ]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[doc_id is None, re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id)
        )
    expected = [
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            sha256(normalized_text.encode()).hexdigest(),
        )
        for (_, normalized_text), group in groups.items()
        for _, doc_id in group
    ]
    docs = make_documents_df(spark, rows)
    actual = exact_duplicate_groups(docs)
    assert_same_rows(actual, expected)
    assert_kept_documents(drop_exact_duplicates(docs), docs, actual)


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    rng, match_rates = np.random.default_rng(size), []
    for _ in range(300):
        hashes = rng.integers(0, 2**64, size, np.uint64)
        left = np.sort(hashes[: size * 3 // 4])
        right = np.sort(hashes[size // 4 :])
        assert np.isin(compute_signature(left, 192), left).all()
        match_rates.append(
            (compute_signature(left, 192) == compute_signature(right, 192)).mean()
        )
    assert np.mean(match_rates) == pytest.approx(0.5, abs=0.02)


def generate_near_duplicates(rng):
    """Generate a chain of small edits, and variants similar to their original (listed after them) but not each other."""
    chain = [words(rng, 120)]
    original = words(rng, 150)
    for step in range(12):
        chain.append([*chain[-1][: 9 * step], "edit", *chain[-1][9 * step + 1 :]])
    variants = []
    for i in range(60):
        edited_positions = rng.sample(range(150), 2 + i % 6)
        variants.append(
            [
                f"{i}-{position}" if position in edited_positions else word
                for position, word in enumerate(original)
            ]
        )
    texts = [" ".join(tokens) for tokens in [*chain, *variants, original]]
    return [
        *enumerate(
            [
                *texts,
                "Two Words",
                "two\nwords",
                "É b",
                "é b",
                "x",
                "x x x x x x",
                "x x x x x x x",
            ],
            100,
        )
    ]


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_near_duplicate_groups_match_brute_force(spark, width, percent):
    rows = generate_repetitive_rows(seed=2) + generate_near_duplicates(Random(2))
    groups = find_near_duplicate_groups(
        make_documents_df(spark, rows), width, percent / 100
    )
    assert_same_rows(groups, brute_force.near_duplicate_groups(rows, width, percent))


def test_drop_near_duplicates_with_large_table_strategies(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(minhash_dedup, "FURTHER_CENTRES", 2)
    rows = generate_repetitive_rows(seed=3) + generate_near_duplicates(Random(3))
    docs = make_documents_df(spark, rows)
    expected = brute_force.near_duplicate_groups(rows, 5, 80)
    groups = spark.createDataFrame(
        expected, "doc_id long, n long, component long, kept boolean"
    )
    assert_kept_documents(drop_near_duplicates(docs), docs, groups)


def test_similarity_threshold_is_inclusive(spark):
    doc_specs = {1: ("a", 17), 2: ("a", 20), 3: ("b", 84), 4: ("b", 99)}
    rows = [
        (doc_id, " ".join(f"{prefix}{i}" for i in range(n)))
        for doc_id, (prefix, n) in doc_specs.items()
    ]
    groups = find_near_duplicate_groups(
        make_documents_df(spark, [*rows, (5, random_text(Random(1), 9))]), 1, 0.85
    )
    assert dict(collect_rows(groups.select("doc_id", "component_id"))) == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
        5: 5,
    }


def test_grid_join_prunes_distant_intervals_and_finds_all_pairs():
    angles = np.linspace(0, math.pi, 4096)
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    sorted_vectors = SortedVectors(unit_vectors, unit_vectors)
    assert (
        len(
            list(
                find_candidate_intervals(
                    sorted_vectors, sorted_vectors, cosine_to_distance(0.999)
                )
            )
        )
        == 16 + 15
    )
    assert (
        sum(
            len(rows)
            for rows, _ in find_similar_pairs(sorted_vectors, sorted_vectors, 0.999)
        )
        == np.triu(unit_vectors @ unit_vectors.T >= 0.999, 1).sum()
    )


@pytest.mark.parametrize(
    ("width", "block_rows", "within"), [(3, 7, "label"), (12, 2048, None)]
)
def test_embedding_groups_match_brute_force(spark, request, width, block_rows, within):
    if within:
        request.getfixturevalue("as_if_large")
    rng = np.random.default_rng(width)
    centroids = rng.normal(size=(40, width))
    points = centroids[rng.integers(0, 40, 300)] + rng.normal(
        scale=0.15, size=(300, width)
    )
    unit_vector = [1.0] + [0.0] * (width - 1)
    rows = [
        (i, point.tolist(), i % 3)
        for i, point in enumerate([*points, *[points[0]] * 60])
    ]
    edge_cases = [
        None,
        [],
        [0.0] * width,
        *([x, *unit_vector[1:]] for x in (None, math.nan, math.inf, 1e300, 1e-300)),
        [1.0],
        [2.0],
    ]
    rows += [(1000 + i, vector, 0) for i, vector in enumerate(edge_cases * 2)]
    rows += [
        (2000, unit_vector, None),
        (2001, unit_vector, None),
        (None, unit_vector, 0),
        rows[5],
    ]

    valid_vectors = {}
    for vec_id, vector, label in rows:
        is_finite = vector and all(x is not None and math.isfinite(x) for x in vector)
        if (
            vec_id is not None
            and is_finite
            and any(vector)
            and not (within and label is None)
        ):
            valid_vectors[vec_id] = (
                (len(vector), within and label),
                np.array(vector) / math.hypot(*vector),
            )
    similarities = (
        (a, b, u @ v)
        for a, (key_a, u) in valid_vectors.items()
        for b, (key_b, v) in valid_vectors.items()
        if a != b and key_a == key_b
    )
    edges = [(a, b) for a, b, cosine in similarities if cosine >= 0.97]
    component_ids = connected_components(valid_vectors, edges)
    expected = [
        (
            i,
            sum(a == i for a, _ in edges),
            component_ids.get(i, i),
            component_ids.get(i, i) == i,
        )
        for i, *_ in rows
    ]
    vectors = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    )
    assert_same_rows(
        find_embedding_duplicate_groups(vectors, 0.97, within, block_rows=block_rows),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    docs = make_documents_df(spark, [])
    for operator in (
        exact_duplicate_groups,
        drop_exact_duplicates,
        drop_near_duplicates,
    ):
        assert collect_rows(operator(docs)) == []
    assert (
        collect_rows(
            find_embedding_duplicate_groups(
                spark.createDataFrame([], "vec_id long, embedding array<float>")
            )
        )
        == []
    )
