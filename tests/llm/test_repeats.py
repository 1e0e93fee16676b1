"""Tests for word-, byte- and line-level deduplication."""

from itertools import accumulate
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courselake.llm import line_dedup, passages, substring_dedup, suffix_dedup
from courselake.llm.automaton import SuffixAutomaton
from courselake.llm.line_dedup import chunk_lines, remove_repeated_chunks
from courselake.llm.multikey import rank_strings
from courselake.llm.substring_dedup import remove_repeated_spans
from courselake.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df, random_text, generate_repetitive_rows
from tests.support import get_executed_plan, collect_rows


def assert_equal_rows(df, expected):
    assert sorted(collect_rows(df), key=lambda row: str(row[0])) == sorted(
        expected, key=lambda row: str(row[0])
    )


@settings(deadline=None)
@given(
    st.lists(st.text("ab", max_size=12), max_size=5),
    st.text("abc", max_size=15),
    st.integers(1, 6),
)
def test_matching_statistics_return_longest_match_and_first_end_position(
    reference, query, limit
):
    automaton = SuffixAutomaton()
    for doc_id, text in enumerate(reference):
        automaton.add(text, doc_id, 0)
    for end, (length, first_end) in enumerate(
        automaton.matching_statistics(query, limit), start=1
    ):
        match_lengths = [
            n
            for n in range(1, min(limit, end) + 1)
            if any(query[end - n : end] in text for text in reference)
        ]
        assert length == max(match_lengths, default=0)
        if substring := query[end - length : end]:
            assert first_end == min(
                (i, text.find(substring) + length - 1)
                for i, text in enumerate(reference)
                if substring in text
            )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(b"\0\0\0\xff"), min_size=40, max_size=90),
    st.integers(1, 19),
)
def test_multikey_quicksort_ranks_match_comparison_sort(values, length):
    data = bytes(values)
    starts = np.arange(len(values) - length - 1)
    groups = starts % 2
    keys = [
        (group, data[start : start + length + group])
        for start, group in zip(starts, groups)
    ]
    assert rank_strings(
        data, starts, starts + length + groups, groups
    ).tolist() == list(map(sorted(keys).index, keys))


@pytest.mark.parametrize("window", [20, 1])
def test_word_dedup_with_broadcast_automata(spark, window):
    rows = generate_repetitive_rows(seed=1)
    cleaned_df = remove_repeated_spans(make_documents_df(spark, rows), window)
    assert_equal_rows(cleaned_df, brute_force.remove_repeated_words(rows, window))


@pytest.mark.parametrize(("window", "max_broadcast_bytes"), [(20, 0), (5, 2**26)])
def test_word_dedup_with_hot_anchors_and_many_shards(
    spark, as_if_large, monkeypatch, window, max_broadcast_bytes
):
    monkeypatch.setattr(passages, "HOT_ANCHOR_PASSAGES", 10)
    monkeypatch.setattr(substring_dedup, "PASSAGES_PER_SHARD", 20)
    rows = generate_repetitive_rows(seed=2)
    cleaned_df = remove_repeated_spans(
        make_documents_df(spark, rows), window, max_broadcast_bytes
    )
    assert_equal_rows(cleaned_df, brute_force.remove_repeated_words(rows, window))


@pytest.mark.parametrize("window", [200, 13])
def test_byte_dedup_matches_brute_force(spark, window):
    rows = generate_repetitive_rows(seed=3)
    cleaned_df = remove_repeated_bytes(make_documents_df(spark, rows), window)
    assert_equal_rows(cleaned_df, brute_force.without_repeated_bytes(rows, window))


@pytest.mark.parametrize("hot_above", [3, 10**6])
def test_byte_dedup_with_splitters_between_equal_suffixes(
    spark, as_if_large, monkeypatch, hot_above
):
    monkeypatch.setattr(passages, "HOT_ANCHOR_PASSAGES", hot_above)
    monkeypatch.setattr(suffix_dedup, "PASSAGES_PER_BUCKET", 1)
    monkeypatch.setattr(suffix_dedup, "SAMPLES_PER_BUCKET", 1)
    rng = Random(4)
    near_threshold_texts = [
        random_text(rng, 200, "abcdefgh")[:length] for length in (199, 200, 201) * 10
    ]
    rows = generate_repetitive_rows(seed=4) + list(
        enumerate(
            [*near_threshold_texts, *(f"<{text}>" for text in near_threshold_texts)],
            100,
        )
    )
    assert_equal_rows(
        remove_repeated_bytes(make_documents_df(spark, rows)),
        brute_force.without_repeated_bytes(rows, 200),
    )


def test_chunk_boundaries_are_stable_when_lines_are_prepended():
    rng = Random(5)
    lines = [random_text(rng, 5).encode() for _ in range(900)]
    chunks = list(chunk_lines(lines, 3, 2))
    assert list(accumulate(end - start for start, end in chunks)) == [
        end for _, end in chunks
    ]
    assert chunks[-1][1] == 900 and 250 < len(chunks) < 350
    shifted_ends = [end - 7 for _, end in chunk_lines([b"new"] * 7 + lines, 3, 2)]
    assert [end for end in shifted_ends if end >= 2] == [
        end for _, end in chunks if end >= 2
    ]


def test_chunk_length_is_bounded_for_runs_of_identical_lines():
    lengths = {
        end - start
        for n in range(20)
        for start, end in chunk_lines([b"%d" % n] * 97, 3, 2, 2, 12)
    }
    assert (min(lengths), max(lengths)) == (2, 13)


def test_line_dedup_removes_all_lines_of_duplicate_document(spark):
    rng = Random(7)
    texts = [
        separator.join(random_text(rng, 6) for _ in range(n))
        for n in range(2, 20)
        for separator in ("\n", "\n\n", "\n \n")
    ]
    texts += [
        f"\n{random_text(rng, 6)}\n{random_text(rng, 6)}" + "\n" * n for n in range(6)
    ]
    result = {
        row[0]: row
        for row in collect_rows(
            remove_repeated_chunks(make_documents_df(spark, enumerate(texts * 2)))
        )
    }
    for doc_id, text in enumerate(texts):
        original = result[doc_id]
        duplicate = result[doc_id + len(texts)]
        assert (original[2], original[5]) == (0, text)
        assert (duplicate[2], duplicate[5]) == (text.count("\n") + 1, "")


def test_line_dedup_removes_repeated_chunks_and_keeps_first_occurrence(
    spark, either_path
):
    rng = Random(6)

    def random_lines(n):
        return [random_text(rng, 6) for _ in range(n)]

    block = random_lines(40)
    rows = generate_repetitive_rows(seed=6)
    rows += [
        (
            100 + i,
            "\n".join(
                [
                    *random_lines(i),
                    *block,
                    *random_lines(3),
                    "a lone common line",
                    *random_lines(2),
                ]
            ),
        )
        for i in range(9)
    ]
    rows += [
        (200, "\n" * 50),
        (201, "\n" * 50),
        (202, "\r\n".join(random_lines(25) * 2)),
        (None, "\n".join(block)),
    ]
    expected = []
    for (_, text), (*counts, spans, cleaned_text) in zip(
        rows, brute_force.remove_repeated_lines(rows, 2)
    ):
        removed_lines = {i for span in spans for i in range(span["start"], span["end"])}
        chunks = chunk_lines((text or "").encode().split(b"\n"), 3, 2, 2, 12)
        expected.append(
            (
                *counts,
                sum(not removed_lines.isdisjoint(range(*chunk)) for chunk in chunks),
                spans,
                cleaned_text,
            )
        )
    result = collect_rows(remove_repeated_chunks(make_documents_df(spark, rows)))
    assert sorted(result, key=repr) == sorted(expected, key=repr)
    removed_counts = {row[0]: row[2] for row in result}
    assert removed_counts[100] == removed_counts[201] == 0 and all(
        removed_counts[100 + i] == 40 for i in range(1, 9)
    )
    # The last line has no trailing carriage return, so it does not match its earlier occurrence.
    assert removed_counts[202] == 24


def test_line_dedup_removes_short_blocks_and_runs_regardless_of_chunk_boundaries(spark):
    rng = Random(8)

    def random_lines(n):
        return [random_text(rng, 6) for _ in range(n)]

    blocks = [random_lines(n) for n in range(2, 6)]
    repeated_blocks = [*blocks * 10, *(random_lines(1) * 30 for _ in range(10))]
    rows = [
        (i, "\n".join([*random_lines(i % 5), *block, *random_lines(i % 3)]))
        for i, block in enumerate(repeated_blocks)
    ]
    result = sorted(
        collect_rows(
            remove_repeated_chunks(make_documents_df(spark, rows)).drop(
                "n_chunks_removed"
            )
        )
    )
    assert [row[2] for row in result] == [0] * 4 + [2, 3, 4, 5] * 9 + [29] * 10
    assert result == list(brute_force.remove_repeated_lines(rows, 2))


def test_line_dedup_fetches_candidate_windows_without_rejoining_texts(
    spark, as_if_large, monkeypatch
):
    plans, original_finish = [], line_dedup.finish

    def finish_spy(df):
        if "content" in df.columns:
            plans.append(get_executed_plan(df))
        return original_finish(df)

    monkeypatch.setattr(line_dedup, "finish", finish_spy)
    rows = generate_repetitive_rows(seed=7)
    cleaned_df = remove_repeated_chunks(make_documents_df(spark, rows)).drop(
        "n_chunks_removed"
    )
    assert_equal_rows(cleaned_df, brute_force.remove_repeated_lines(rows, 2))
    assert plans and not any("Join [doc_id" in plan for plan in plans)


@pytest.mark.parametrize("min_lines", [1, 2, 3])
def test_line_dedup_removes_blank_lines_only_within_repeated_blocks(spark, min_lines):
    rng = Random(9)
    line_choices = [*"abcdefgh", "", "", "", " ", "\r"]
    rows = [
        (i, "\n".join(rng.choices(line_choices, k=rng.randint(1, 30))))
        for i in range(300)
    ]
    cleaned_df = remove_repeated_chunks(
        make_documents_df(spark, rows), min_lines=min_lines
    ).drop("n_chunks_removed")
    assert_equal_rows(cleaned_df, brute_force.remove_repeated_lines(rows, min_lines))


@pytest.mark.parametrize(
    "operator", [remove_repeated_spans, remove_repeated_bytes, remove_repeated_chunks]
)
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_null_or_empty_text(spark, operator, rows):
    assert sorted(
        row[:3] for row in collect_rows(operator(make_documents_df(spark, rows)))
    ) == [(row[0], 0, 0) for row in rows]
