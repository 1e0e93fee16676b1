"""Detect and mask PII using regular expressions, plus a conditional random field (CRF) for what they cannot match."""

from __future__ import annotations

import string
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from courselake.llm import crf
from courselake.llm.arrays import merge_spans, iter_text_blocks
from courselake.llm.pii_patterns import Span, passes_luhn, find_pattern_spans
from courselake.llm.tasks import Batches, select_id_and_text, map_rows
from courselake.llm.word_shapes import CONTEXT_OFFSETS, extract_form_features, tokenize

BLOCK_BYTES = 2**20
MAX_CACHED_FORMS = 50_000
# Word shapes cannot distinguish card numbers from other long numbers, so these kinds must also pass a validator.
VALIDATORS = {"card_like": passes_luhn}

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
_OUTSIDE_LABEL = ("", True)


@dataclass(frozen=True)
class PiiTagger:
    """Trained CRF tagger with BIO-style ``(kind, is_begin)`` labels. Label 0 has an empty kind and marks non-PII tokens."""

    labels: list[tuple[str, bool]]
    feature_ids: dict[str, int]
    weights: crf.CrfWeights


def train_pii_tagger(labelled_df: DataFrame, max_examples: int = 10_000) -> PiiTagger:
    """Train a tagger on at most ``max_examples`` rows of short ``text`` with ``spans`` of ``(kind, start, end)``.

    Null texts and null spans are skipped. A tagger trained on no examples detects nothing.
    """
    rows = (
        labelled_df.where("text IS NOT NULL")
        .orderBy(xxhash64("text"))
        .select("text", "spans")
        .take(max_examples)
    )
    return fit_tagger(
        [
            (text, [span for span in spans or () if span and None not in span])
            for text, spans in rows
        ]
    )


def fit_tagger(examples: Sequence[tuple[str, Iterable[Span]]]) -> PiiTagger:
    tokens = tokenize("\n".join(text for text, _ in examples).encode())
    label_ids = {_OUTSIDE_LABEL: 0}
    labels = np.zeros(len(tokens.starts), np.intp)
    offset = 0
    for text, spans in examples:
        for span in spans:
            start_token = np.searchsorted(
                tokens.ends, offset + len(text[: span.start].encode()), "right"
            )
            end_token = np.searchsorted(
                tokens.starts, offset + len(text[: span.end].encode())
            )
            for token in range(start_token, end_token):
                labels[token] = label_ids.setdefault(
                    (span.kind, bool(token == start_token)), len(label_ids)
                )
        offset += len(text.encode()) + 1

    feature_ids, columns = {"": 0}, []
    for context_offset, form_ids in zip(CONTEXT_OFFSETS, tokens.context):
        feature_names = [
            extract_form_features(*form, context_offset) for form in tokens.forms
        ]
        features_by_form = np.zeros(
            (len(feature_names), max(map(len, feature_names))), np.intp
        )
        for row, names in zip(features_by_form, feature_names):
            row[: len(names)] = [
                feature_ids.setdefault(name, len(feature_ids)) for name in names
            ]
        columns.append(features_by_form[form_ids])
    weights = crf.train_crf(np.hstack(columns), labels, tokens.line_lengths)
    return PiiTagger(
        list(label_ids),
        {f: i for f, i in feature_ids.items() if i < len(weights.features)},
        weights,
    )


def find_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Detect and mask PII without a shuffle, returning ``doc_id, pattern_spans, tagged_spans, text`` for every row.

    ``pattern_spans`` are the regex matches from ``pii_patterns``. ``tagged_spans`` are the tagger's predictions that do
    not overlap them. Both are ordered by kind and start, and use code point offsets. In ``text``, each span is replaced
    by its kind in square brackets, and overlapping spans share a single replacement.

    Null or empty text produces no spans and an empty string. Rows are processed independently, regardless of id.
    """
    detect_fn = partial(
        _detect_pii_spans, shared=docs.sparkSession.sparkContext.broadcast(tagger)
    )
    schema = f"doc_id long, pattern_spans {_SPANS_TYPE}, tagged_spans {_SPANS_TYPE}, text string"
    return map_rows(select_id_and_text(docs), detect_fn, schema)


class PiiDecoder:
    """Runs Viterbi decoding with a trained tagger, caching the scores of each token form."""

    def __init__(self, tagger: PiiTagger):
        self._tagger = tagger
        self._scores = lru_cache(MAX_CACHED_FORMS)(self._form_scores)

    def spans(self, data: bytes) -> list[Span]:
        """Return the tagged spans of UTF-8 text in order, as byte offsets, with trailing punctuation stripped."""
        tokens = tokenize(data)
        form_scores = np.stack([self._scores(*form) for form in tokens.forms], axis=1)
        scores = sum(
            table.take(form_ids, axis=0)
            for table, form_ids in zip(form_scores, tokens.context)
        )
        labels = crf.viterbi(
            scores, tokens.line_lengths, self._tagger.weights.transitions
        )
        spans: list[Span] = []
        for token in np.flatnonzero(labels):
            kind, is_begin = self._tagger.labels[labels[token]]
            start = int(tokens.starts[token])
            end = int(tokens.ends[token])
            if (
                not is_begin
                and spans
                and (spans[-1].kind, spans[-1].end) == (kind, tokens.ends[token - 1])
            ):
                start = spans.pop().start
            spans.append(Span(kind, start, end))
        trimmed = (
            (span, len(data[span.start : span.end].rstrip(string.punctuation.encode())))
            for span in spans
        )
        return [
            span._replace(end=span.start + length) for span, length in trimmed if length
        ]

    def _form_scores(self, shape: bytes, cue: bytes) -> np.ndarray:
        feature_ids = self._tagger.feature_ids
        weights = self._tagger.weights.features
        feature_names = (
            extract_form_features(shape, cue, context_offset)
            for context_offset in CONTEXT_OFFSETS
        )
        return np.array(
            [
                weights[[feature_ids.get(name, 0) for name in names]].sum(axis=0)
                for names in feature_names
            ]
        )


def _detect_pii_spans(batches: Batches, shared: Broadcast) -> Iterator[tuple]:
    decoder = PiiDecoder(shared.value)
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        data, offsets = block.joined()
        spans_by_row: dict[int, list[Span]] = defaultdict(list)
        for kind, start, end in decoder.spans(data):
            row = bisect_right(offsets, start) - 1
            spans_by_row[row].append(
                Span(kind, start - offsets[row], end - offsets[row])
            )
        for row, (doc_id, encoded) in enumerate(
            zip(block.rows["doc_id"].to_pylist(), block.texts)
        ):
            text = encoded.decode(errors="replace")
            pattern_spans = (
                find_pattern_spans(text)
                if any(byte in encoded for byte in b"@0123456789")
                else []
            )
            candidates = _exclude_overlapping_spans(
                pattern_spans, _to_code_point_spans(encoded, spans_by_row[row])
            )
            tagged_spans = sorted(
                span
                for span in candidates
                if VALIDATORS.get(span.kind, bool)(text[span.start : span.end])
            )
            yield doc_id, pattern_spans, tagged_spans, _mask_spans(
                text, pattern_spans + tagged_spans
            )


def _to_code_point_spans(encoded: bytes, spans: list[Span]) -> Iterator[Span]:
    byte_offset = char_offset = 0
    for kind, start, end in spans:
        char_start = char_offset + len(
            encoded[byte_offset:start].decode(errors="replace")
        )
        byte_offset = end
        char_offset = char_start + len(encoded[start:end].decode(errors="replace"))
        yield Span(kind, char_start, char_offset)


def _exclude_overlapping_spans(
    existing_spans: list[Span], spans: Iterable[Span]
) -> Iterator[Span]:
    intervals = merge_spans(span[1:] for span in existing_spans)
    for span in spans:
        next_idx = bisect_right(intervals, span.start, key=lambda interval: interval[1])
        if next_idx == len(intervals) or span.end <= intervals[next_idx][0]:
            yield span


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
