"""Tests for PII detection. All names, addresses, numbers and secrets here are synthetic."""

import time
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courselake.llm import crf
from courselake.llm.pii import PiiDecoder, find_pii, fit_tagger, train_pii_tagger
from courselake.llm.pii_examples import (
    LABELLED_SCHEMA,
    generate_synthetic_examples,
    build_training_examples,
)
from courselake.llm.pii_patterns import PII_KINDS, find_pattern_spans
from courselake.llm.queries import personal_data, read_documents
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df, random_text, words
from tests.support import get_executed_plan, collect_rows

FILLER_WORD_LISTS = [words(Random(seed), 100) for seed in range(20)]
FRAGMENTS = [
    *"a_@.-+( )é\n0",
    "a@b.c",
    "1.2.",
    "256",
    "255",
    "007",
    "+12",
    "4111",
    "4111 1111-1111 1111",
    "٣",
]


@pytest.fixture(scope="module")
def tagger():
    return fit_tagger(
        list(generate_synthetic_examples(FILLER_WORD_LISTS, 3000, seed=0))
    )


def test_viterbi_and_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 1, 5, 2, 5])
    scores = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    best_labels = []
    marginals = []
    transition_counts = np.zeros((3, 3))
    for sequence_scores in np.split(scores, np.cumsum(lengths)[:-1]):
        paths = np.array(list(product(range(3), repeat=len(sequence_scores))))
        prev_labels = np.pad(paths, [(0, 0), (1, 0)])[:, :-1]
        weights = np.exp(
            (
                sequence_scores[np.arange(len(sequence_scores)), paths]
                + transitions[prev_labels, paths]
            ).sum(axis=1)
        )
        best_labels += paths[weights.argmax()].tolist()
        marginals += [
            np.bincount(labels, weights / weights.sum()) for labels in paths.T
        ]
        np.add.at(
            transition_counts, (prev_labels, paths), (weights / weights.sum())[:, None]
        )
    assert crf.viterbi(scores, lengths, transitions).tolist() == best_labels
    for actual, expected in zip(
        crf.compute_marginals(scores, lengths, transitions),
        (marginals, transition_counts),
    ):
        np.testing.assert_allclose(actual, expected)


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_implementation(text):
    assert find_pattern_spans(text) == brute_force.find_pii_spans(text)


def test_pattern_matching_takes_linear_time_on_long_runs():
    start_time = time.process_time()
    assert (
        find_pattern_spans(f"{'a' * 10**6} @ {'7' * 10**6} 1.2.3.{'9' * 10**4}") == []
    )
    assert time.process_time() - start_time < 5


def test_tagger_precision_and_recall_on_held_out_examples(tagger):
    decoder = PiiDecoder(tagger)
    actual = set()
    expected = set()
    for i, (text, spans) in enumerate(
        generate_synthetic_examples([words(Random(99), 500)], 600, seed=1)
    ):
        expected |= {(i, kind, text[start:end].encode()) for kind, start, end in spans}
        actual |= {
            (i, kind, text.encode()[start:end])
            for kind, start, end in decoder.spans(text.encode())
        }
    assert len(actual & expected) >= 0.95 * max(len(actual), len(expected))


def test_spans_use_code_point_offsets_and_are_masked(spark, tagger):
    long_text = random_text(Random(3), 40_000)
    texts = {
        1: "🙂 vé ana@mail.example.org lo 10.0.0.256 10.0.0.1\nmi Dr. Lena Tavor kalo",
        2: "çor (415) 555-0134 lo password=3fa9c1d07be2a4c681, 4111 1111 1111 1111.",
        3: "+1.2.3.4.555.0100 overlaps",
        4: None,
        5: "",
        6: "lo 9111111111111111 mi 12345 4111111111111111 ka",
        None: f"{long_text} 078-05-1120",
    }
    pii_df = find_pii(make_documents_df(spark, [*texts.items(), (2, texts[2])]), tagger)
    assert "Exchange" not in get_executed_plan(pii_df)
    rows = collect_rows(pii_df)
    assert len(rows) == len(texts) + 1
    by_id = {doc_id: rest for doc_id, *rest in rows}
    assert {"kind": "name", "start": 56, "end": 66} in by_id[1][1]
    assert by_id[1][0] == [
        {"kind": "email", "start": 5, "end": 25},
        {"kind": "ip", "start": 40, "end": 48},
    ]
    assert by_id[2][2] == "çor [phone_like] lo password=[secret], [card]."
    assert by_id[3][2] == "[phone] overlaps"
    assert by_id[4] == by_id[5] == [[], [], ""]
    assert by_id[6][2] == "lo 9111111111111111 mi 12345 [card_like] ka"
    assert by_id[None][2] == f"{long_text} [national_id]"


def test_handles_empty_input_and_empty_training_examples(spark):
    empty_df = make_documents_df(spark, [])
    assert build_training_examples(empty_df, 20).count() == 20
    untrained_tagger = train_pii_tagger(
        spark.createDataFrame([(None, None), ("", [None])], LABELLED_SCHEMA)
    )
    assert collect_rows(find_pii(empty_df, untrained_tagger)) == []
    assert [
        row[2:]
        for row in collect_rows(
            find_pii(make_documents_df(spark, [(1, "Dr. Vo a@b.c")]), untrained_tagger)
        )
    ] == [([], "Dr. Vo [email]")]


def test_detects_sample_secrets_without_flagging_clean_documents(spark, medium):
    texts = dict(collect_rows(read_documents(spark, medium).select("doc_id", "text")))
    for doc_id, *counts, digest, spans in collect_rows(personal_data(spark, medium)):
        text = texts[doc_id]
        expected = brute_force.find_pii_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in expected)
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in PII_KINDS
        ]
        assert digest == sha256(
            serialized_spans.encode()
        ).hexdigest() and spans.startswith(serialized_spans)
        has_secret = any(
            marker in text for marker in ("AKIA", 'token = "', "password=")
        )
        assert "secret" in spans or not has_secret
        assert not spans or has_secret or expected or sum(map(str.isdigit, text)) > 8
