"""Language identification for documents that may mix languages.

Each word is assumed to be generated by one language, modelled by its character n-gram frequencies.
Expectation-maximisation estimates a document's language proportions, and a language is selected only if it improves the
likelihood by more than a penalty (after Lui, Lau and Baldwin, "Automatic Detection and Language Identification of
Multilingual Documents", 2014).
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from courselake.llm.arrays import (
    TextBlock,
    find_true_runs,
    expand_counts,
    iter_text_blocks,
)
from courselake.llm.tasks import (
    Batches,
    filter_texts,
    select_id_and_text,
    map_columns,
    map_rows,
    text_bytes,
)

UNDETERMINED = "und"
MAX_NGRAM_ORDER = 3
SLOT_BITS = 17
MAX_LANGUAGES = 256
# Longer runs of letters are split into several words, which matters for scripts without spaces.
MAX_WORD_LETTERS = 12
# Fraction of each language's probability mass spread uniformly, to cover unseen n-grams.
SMOOTHING = 0.01
# Floor on a word's likelihood ratio to its best language, since any word may be a proper noun or a loanword.
MIN_WORD_ODDS = 1e-3
# Sampling characters at this stride preserves letter frequencies but destroys spelling patterns.
SCRAMBLE_STRIDE = 11
MAX_ITERATIONS = 50
CONVERGENCE_TOLERANCE = 2e-3
BLOCK_BYTES = 2**17
WORDS_PER_BATCH = 2**13

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Hashed character n-gram model, where ``log_probabilities[slot, i]`` corresponds to ``languages[i]``.

    An extra last column is a background model for unknown languages. Half of its mass is uniform over all slots, to
    cover unknown scripts. The other half is estimated from scrambled text, to cover unknown languages in a known script.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


class LanguagePrediction(NamedTuple):
    lang_pred: str
    score: float
    mixture: list[tuple[str, float]]


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model from the hashed n-gram counts of the full ``text`` of every row with a non-null ``lang``.

    The model size depends only on ``SLOT_BITS`` and the number of languages, which must not exceed ``MAX_LANGUAGES``.
    """
    labelled_df = docs.where(col("lang").isNotNull()).select(
        col("lang").cast("string"), text_bytes()
    )
    languages = sorted(
        row.lang
        for row in labelled_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    count_fn = partial(_count_ngrams, languages=languages)
    partial_counts_df = map_columns(
        labelled_df, count_fn, "language int, slot int, n long"
    )
    totals = partial_counts_df.groupBy("slot", "language").sum("n").toArrow()
    slots, lang_indices, ngram_counts = (column.to_numpy() for column in totals.columns)

    counts = np.zeros((2**SLOT_BITS, len(languages) + 1), np.float32)
    counts[slots, lang_indices] = ngram_counts
    probs = counts / np.maximum(counts.sum(axis=0), 1)
    probs[:, -1] = (probs[:, -1] + 1 / len(counts)) / 2
    return LanguageModel(
        tuple(languages), np.log((1 - SMOOTHING) * probs + SMOOTHING / len(counts))
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Return ``doc_id, lang_pred, score, mixture`` for each row, predicted from its text alone without a shuffle.

    ``mixture`` lists the selected languages by descending share of words. ``lang_pred`` is the top language and
    ``score`` its share. Words that fit the background model better count towards no language, so a text of only such
    words gets the closest language with a score of 0. Each additional language must improve the log-likelihood by
    ``penalty`` times the log of the word count.

    Returns ``und`` with a score of 0 if the text is null or has no letters, or if the model has no languages.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict_partition(batches: Batches) -> Iterator[tuple]:
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            for doc_id, pred in zip(
                block.rows["doc_id"].to_pylist(),
                _predict_languages(block, shared, penalty),
            ):
                yield doc_id, *pred

    schema = "doc_id long, lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
    return map_rows(select_id_and_text(docs), predict_partition, schema)


def filter_by_language_share(
    docs: DataFrame, model: LanguageModel, min_share: float = 0.5, penalty: float = 2.0
) -> DataFrame:
    """Keep the rows, unchanged, in which known languages make up at least ``min_share`` of the words. Does not shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def meets_min_share(batch: pa.RecordBatch) -> list[bool]:
        preds = (
            pred
            for block in iter_text_blocks([batch], BLOCK_BYTES)
            for pred in _predict_languages(block, shared, penalty)
        )
        return [
            bool(pred.mixture) and sum(share for _, share in pred.mixture) >= min_share
            for pred in preds
        ]

    return filter_texts(docs, meets_min_share)


def select_mixture(log_likelihoods: np.ndarray, penalty: float) -> dict[int, float]:
    """Select columns of a word-by-language log-likelihood matrix and return their mixture proportions.

    Greedy forward selection starts from the best single column and tries the others by descending share in the full
    mixture. The full mixture also gives an upper bound on the likelihood, so most documents stop immediately.
    """
    likelihoods = np.exp(log_likelihoods)
    totals = log_likelihoods.sum(axis=0)
    min_gain = penalty * math.log(len(likelihoods) + 1)
    all_shares, upper_bound = _fit_proportions(likelihoods)
    selected = [int(totals.argmax())]
    shares = np.ones(1)
    best_score = totals.max()
    for candidate in np.argsort(-all_shares, kind="stable").tolist():
        if upper_bound - best_score <= min_gain:
            break
        if candidate not in selected:
            new_shares, new_score = _fit_proportions(
                likelihoods[:, [*selected, candidate]]
            )
            if new_score - best_score > min_gain:
                selected = [*selected, candidate]
                shares = new_shares
                best_score = new_score
    return dict(zip(selected, np.minimum(shares, 1.0).tolist()))


def _fit_proportions(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit mixture proportions by expectation-maximisation and return them with the log-likelihood.

    Each iteration sets a column's share to its mean responsibility over the words.
    """
    n_words, n_columns = likelihoods.shape
    shares = np.full(n_columns, 1 / n_columns)
    for _ in range(MAX_ITERATIONS):
        previous = shares
        shares = (
            shares * np.reciprocal(likelihoods.dot(shares)).dot(likelihoods) / n_words
        )
        if (delta := shares - previous).dot(delta) < CONVERGENCE_TOLERANCE**2:
            break
    return shares, np.log(likelihoods.dot(shares)).sum()


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a lookup table mapping each code point to its lowercase form, or to 0 if it is not a letter."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalpha() else 0 for c in characters), np.uint32
    )


def _extract_letters(block: TextBlock, step: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Return every ``step``-th character as a lowercase code point, and the text offsets.

    Non-letters and the padding around each text are 0.
    """
    padding = " " * MAX_NGRAM_ORDER
    texts = [
        padding + text.decode(errors="replace")[::step] + padding
        for text in block.texts
    ]
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return _build_lowercase_table().take(code_points), np.cumsum([0, *map(len, texts)])


def _hash_ngrams(letters: np.ndarray) -> Iterator[np.ndarray]:
    """For each order, yield the hash slot of the n-gram ending at each position. N-grams without letters get slot 0."""
    hashes = np.zeros_like(letters)
    for _ in range(MAX_NGRAM_ORDER):
        hashes = (np.roll(hashes ^ (hashes >> 15), 1) + letters) * _HASH_MULTIPLIER
        yield hashes >> (32 - SLOT_BITS)


def _count_ngrams(batches: Batches, languages: list[str]) -> Iterator[tuple]:
    counts: dict[int, np.ndarray] = defaultdict(
        lambda: np.zeros(2**SLOT_BITS, np.int64)
    )
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        letters, offsets = _extract_letters(block)
        lang_indices = list(map(languages.index, block.rows["lang"].to_pylist()))
        for slots in _hash_ngrams(letters):
            for lang_idx, doc_slots in zip(
                lang_indices, np.split(slots.astype(np.intp), offsets[1:-1])
            ):
                np.add.at(counts[lang_idx], doc_slots, 1)
        for slots in _hash_ngrams(_extract_letters(block, SCRAMBLE_STRIDE)[0]):
            np.add.at(counts[len(languages)], slots.astype(np.intp), 1)
    for lang_idx, slot_counts in counts.items():
        nonzero_slots = np.flatnonzero(slot_counts[1:]) + 1
        yield np.full(len(nonzero_slots), lang_idx), nonzero_slots, slot_counts[
            nonzero_slots
        ]


def _score_words(
    letters: np.ndarray, starts: np.ndarray, ends: np.ndarray, log_probs: np.ndarray
) -> np.ndarray:
    """Return each word's log-likelihood under each column of ``log_probs``, relative to its best column."""
    scores = np.empty((len(starts), log_probs.shape[1]))
    for batch_start in range(0, len(starts), WORDS_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + WORDS_PER_BATCH)
        bounds = np.column_stack([starts[batch_slice], ends[batch_slice]]).ravel()
        offset = bounds[0] - MAX_NGRAM_ORDER
        position_scores = sum(
            log_probs.take(slots, axis=0)
            for slots in _hash_ngrams(letters[offset : bounds[-1] + 1])
        )
        # Each letter is scored once per n-gram order, so average over the orders to avoid overcounting the evidence.
        means = np.add.reduceat(position_scores, bounds - offset)[::2] / MAX_NGRAM_ORDER
        scores[batch_slice] = np.maximum(
            means - means.max(axis=1, keepdims=True), math.log(MIN_WORD_ODDS)
        )
    return scores


def _predict_languages(
    block: TextBlock, shared: Broadcast, penalty: float
) -> Iterator[LanguagePrediction]:
    letters, offsets = _extract_letters(block)
    starts, ends = find_true_runs(letters > 0)
    run_idx, part_idx = expand_counts(-(-(ends - starts) // MAX_WORD_LETTERS))
    starts = starts[run_idx] + part_idx * MAX_WORD_LETTERS
    ends = np.minimum(starts + MAX_WORD_LETTERS, ends[run_idx] + 1)
    languages = shared.value.languages
    word_scores = _score_words(letters, starts, ends, shared.value.log_probabilities)
    for doc_scores in np.split(word_scores, np.searchsorted(starts, offsets[1:-1])):
        if not len(doc_scores) or not languages:
            yield LanguagePrediction(UNDETERMINED, 0.0, [])
            continue
        selected = sorted(
            select_mixture(doc_scores, penalty).items(),
            key=lambda item: (-item[1], item[0]),
        )
        mixture = [
            (languages[lang_idx], share)
            for lang_idx, share in selected
            if lang_idx < len(languages)
        ]
        yield LanguagePrediction(
            *(
                mixture[0]
                if mixture
                else (languages[doc_scores.sum(axis=0)[:-1].argmax()], 0.0)
            ),
            mixture,
        )
