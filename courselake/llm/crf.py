"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001), vectorized across sequences.

Sequences are passed concatenated, along with their lengths. Each step of the recursions processes the same position
in all sequences that are long enough.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from courselake.llm.arrays import expand_counts


class CrfWeights(NamedTuple):
    """``features[f, y]`` scores label ``y`` for a token with feature ``f``; ``transitions[x, y]`` scores ``x`` to ``y``.

    Feature 0 is padding and has zero weight. Each sequence starts with a transition from label 0.
    """

    features: np.ndarray
    transitions: np.ndarray


def viterbi(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the labels of the highest-scoring path through each sequence, given ``scores[token, label]``."""
    token_order, steps = _order_by_position(lengths)
    path_scores = np.ascontiguousarray(scores.take(token_order, axis=0).T)
    for step, prev_step in zip(steps, [None, *steps]):
        if prev_step is None:
            path_scores[:, step] += transitions[0][:, None]
        else:
            path_scores[:, step] += (
                path_scores[:, None, _continuing_slice(prev_step, step)]
                + transitions[:, :, None]
            ).max(axis=0)
    labels = np.empty(len(token_order), np.intp)
    for step, next_step in reversed(list(zip(steps, [*steps[1:], None]))):
        if next_step is not None:
            path_scores[:, _continuing_slice(step, next_step)] += transitions.take(
                labels[next_step], axis=1
            )
        labels[step] = path_scores[:, step].argmax(axis=0)
    ordered_labels = np.empty_like(labels)
    ordered_labels[token_order] = labels
    return ordered_labels


def compute_marginals(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label probabilities and expected transition counts with the forward-backward algorithm."""
    token_order, steps = _order_by_position(lengths)
    emissions = np.exp(scores - scores.max(axis=1, keepdims=True))[token_order]
    exp_transitions = np.exp(transitions)
    forward = np.empty_like(emissions)
    backward = np.ones_like(emissions)
    counts = np.zeros_like(exp_transitions)
    for step, prev_step in zip(steps, [None, *steps]):
        incoming = (
            exp_transitions[0]
            if prev_step is None
            else forward[_continuing_slice(prev_step, step)] @ exp_transitions
        )
        emissions[step] /= (incoming * emissions[step]).sum(axis=1, keepdims=True)
        forward[step] = incoming * emissions[step]
    for step, prev_step in reversed(list(zip(steps, [None, *steps]))):
        weighted_backward = emissions[step] * backward[step]
        if prev_step is None:
            counts[0] += weighted_backward.sum(axis=0)
        else:
            backward[_continuing_slice(prev_step, step)] = (
                weighted_backward @ exp_transitions.T
            )
            counts += forward[_continuing_slice(prev_step, step)].T @ weighted_backward
    probabilities = np.empty_like(emissions)
    probabilities[token_order] = forward * backward
    return probabilities, counts * exp_transitions


def train_crf(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    iterations: int = 60,
    learning_rate: float = 0.6,
    l2_penalty: float = 0.1,
) -> CrfWeights:
    """Maximise the L2-penalised likelihood of ``labels`` with AdaGrad. ``features[token]`` lists feature ids."""
    n_features = features.max(initial=0) + 1
    n_labels = labels.max(initial=0) + 1
    weights = CrfWeights(
        np.zeros((n_features, n_labels)), np.zeros((n_labels, n_labels))
    )
    prev_labels = np.where(expand_counts(lengths)[1] == 0, 0, np.roll(labels, 1))
    observed = np.bincount(
        prev_labels * n_labels + labels, minlength=n_labels**2
    ).reshape(n_labels, n_labels)
    # Many tokens share the same features, so compute scores and gradients once per distinct feature set.
    feature_sets, set_ids = np.unique(features, axis=0, return_inverse=True)
    accumulators = [np.full_like(param, 1e-8) for param in weights]
    for _ in range(iterations if len(labels) else 0):
        errors, expected = compute_marginals(
            weights.features[feature_sets].sum(axis=1)[set_ids],
            lengths,
            weights.transitions,
        )
        errors[np.arange(len(labels)), labels] -= 1
        set_gradients = (
            np.bincount(set_ids, column).repeat(feature_sets.shape[1])
            for column in errors.T
        )
        feature_gradients = np.column_stack(
            [
                np.bincount(feature_sets.ravel(), column, n_features)
                for column in set_gradients
            ]
        )
        feature_gradients[0] = 0
        for param, gradient, accumulator in zip(
            weights, (feature_gradients, expected - observed), accumulators
        ):
            gradient += l2_penalty * param
            accumulator += gradient**2
            param -= learning_rate * gradient / np.sqrt(accumulator)
    return CrfWeights(*(param.astype(np.float32) for param in weights))


def _order_by_position(lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return token indices sorted by position, then by descending sequence length, and the slice for each position."""
    starts = (np.cumsum(lengths) - lengths)[np.argsort(-lengths, kind="stable")]
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    positions, sequences = expand_counts(batch_sizes)
    ends = np.cumsum(batch_sizes).tolist()
    return starts[sequences] + positions, list(map(slice, [0, *ends], ends))


def _continuing_slice(step: slice, next_step: slice) -> slice:
    """Return the part of ``step`` whose sequences continue into ``next_step``."""
    return slice(step.start, step.start + next_step.stop - next_step.start)
