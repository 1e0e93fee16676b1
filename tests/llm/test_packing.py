"""Tests for tokenization and sequence packing."""

from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from courselake.llm import packing
from courselake.llm.packing import assemble_sequences, pack_documents
from courselake.llm.packing_plan import (
    enumerate_exact_packs,
    non_negative_least_squares,
    plan_packing,
)
from courselake.llm.queries import default_tokenizer_path
from courselake.llm.tokens import TOKEN_ID_DTYPE, TokenEncoder, WordCache
from tests.llm.corpus import make_documents_df, random_text, generate_repetitive_rows
from tests.support import collect_rows

FRAGMENTS = [
    *" \t\n\v\x01\x1c\x85\u00a0\u0301'sΣİ.7é語🙂",
    "'ll",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both_encoders(request):
    tokenizer_json = (
        Path(default_tokenizer_path())
        .with_name(request.param)
        .read_text(encoding="utf-8")
    )
    encoder = TokenEncoder(tokenizer_json)
    assert encoder.is_wordwise == request.param.startswith("word")
    return encoder, Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map(
            "".join
        ),
        max_size=4,
    )
)
def test_word_caching_does_not_change_token_ids(both_encoders, texts):
    encoder, tokenizer = both_encoders
    actual = [
        np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
        for ids in encoder.encode([text.encode() for text in texts])
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(("n_slots", "max_words"), [(1, 1000), (7, 10), (2**21, 1000)])
def test_word_cache_handles_slot_collisions_and_overflow(
    monkeypatch, n_slots, max_words
):
    monkeypatch.setattr("courselake.llm.tokens.CACHE_SLOTS", n_slots)
    monkeypatch.setattr("courselake.llm.tokens.MAX_CACHED_WORDS", max_words)
    cache = WordCache(lambda words: [word[::-1] for word in words])
    for start in (0, 40, 20, 0, 60):
        words = [b"", *(b"word %d" % i for i in range(start, 60))]
        assert cache.look_up(pa.array([b"unused", *words])[1:]).to_pylist() == [
            word[::-1] for word in words
        ]


def test_enumerates_exact_packs():
    assert sorted(enumerate_exact_packs(6)) == [
        (2, 2, 2),
        (3, 2, 1),
        (3, 3),
        (4, 1, 1),
        (4, 2),
        (5, 1),
        (6,),
    ]


@pytest.mark.parametrize("shape", [(12, 5), (8, 30)])
def test_non_negative_least_squares_satisfies_kkt_conditions(shape):
    rng = np.random.default_rng(1)
    matrix = rng.random(shape)
    target = rng.normal(1, size=shape[0])
    x = non_negative_least_squares(matrix, target)
    negative_gradient = (target - matrix @ x) @ matrix
    assert (
        (x >= 0).all()
        and (negative_gradient < 1e-7).all()
        and np.allclose(negative_gradient[x > 0], 0, atol=1e-7)
    )


def test_plan_finds_exact_packing_that_best_fit_misses():
    histogram = np.bincount(
        [51, 26, 23] * 600 + [27, 27, 46] * 300 + [40, 30, 30] * 500, minlength=101
    )
    plan = plan_packing(histogram, max_padding=100)
    assert (
        max(row.position + (row.n_pieces - 1) * row.stride for row in plan) // 100 + 1
        == 1400
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 9), min_size=1, max_size=24), st.integers(0, 24))
def test_plan_places_every_piece_without_overlap(counts, max_padding):
    plan = plan_packing(np.array([0, *counts]), max_padding)
    ranks = [
        (row.length, row.first_rank + i) for row in plan for i in range(row.n_pieces)
    ]
    assert sorted(ranks) == [
        (length, i) for length, n in enumerate(counts, start=1) for i in range(n)
    ]
    positions = [
        row.position + i * row.stride + j
        for row in plan
        for i in range(row.n_pieces)
        for j in range(row.length)
    ]
    assert len(set(positions)) == len(positions)


def test_plan_stays_small_for_a_trillion_pieces():
    lengths = np.arange(2049)
    histogram = (1e9 * lengths / 600 * np.exp(1 - lengths / 600)).astype(np.int64)
    plan = plan_packing(histogram, max_padding=40)
    assert len(plan) < 50_000 and sum(row.n_pieces for row in plan) == histogram.sum()


@pytest.mark.parametrize(
    ("window", "max_padding", "is_large"),
    [(2048, 0.02, False), (300, 1.0, True), (64, 0, False)],
)
def test_documents_round_trip_through_packed_sequences(
    spark, request, monkeypatch, window, max_padding, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(packing, "MAX_BROADCAST_ROWS", 0)
    rows = (
        generate_repetitive_rows(seed=1)
        + [(100 + i, random_text(Random(1), 450)) for i in range(40)]
        + [(1, "a " * (window - 1))]
    )
    pieces_df = pack_documents(
        make_documents_df(spark, rows), default_tokenizer_path(), 1, window, max_padding
    )
    sequences = {
        row[0]: row[1:]
        for row in collect_rows(assemble_sequences(pieces_df, 0, window))
    }
    assert sorted(sequences) == list(range(len(sequences)))

    actual, token_counts = Counter(), defaultdict(int)
    for row in pieces_df.orderBy("sequence_id", "offset").collect():
        assert row.offset == token_counts[row.sequence_id]
        token_counts[row.sequence_id] += row.length
        ids = np.frombuffer(sequences[row.sequence_id][0], TOKEN_ID_DTYPE)[
            row.offset : row.offset + row.length
        ].tolist()
        actual.update(
            (row.doc_id, row.doc_tokens, *token) for token in enumerate(ids, row.start)
        )
        assert max_padding < 1 or row.start % window == 0
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    assert actual == expected
    assert all(
        len(ids) == 4 * window and sum(lengths) == token_counts[i]
        for i, (ids, lengths) in sequences.items()
    )
    assert all(
        window * (1 - max_padding) <= token_counts[i] <= window
        for i in range(len(sequences) - 1)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            pack_documents(make_documents_df(spark, []), default_tokenizer_path(), 1)
        )
        == []
    )
