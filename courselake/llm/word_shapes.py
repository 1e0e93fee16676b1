"""Tokenization and word shape features. Shapes (``Xxx-dd`` for ``Ana-42``) generalize across languages and values."""

from __future__ import annotations

import re
import string
from typing import NamedTuple

import numpy as np

from courselake.llm.arrays import WHITESPACE, changes, hash_spans, find_word_spans

SEPARATORS = WHITESPACE + b'"=,;<>'
# Words that often precede PII. Their features include the word itself as well as its shape.
CUE_WORDS = b"mr mrs ms dr prof dear name signed tel phone fax call mobile card ssn iban password token secret key".split()
# Relative positions of the tokens whose shapes are used to label a token.
CONTEXT_OFFSETS = (0, -1, -2, 1)
MAX_SHAPE_BYTES = 24

_CHAR_CLASSES = {
    string.ascii_lowercase.encode() + bytes(range(128, 256)): b"x",
    string.ascii_uppercase.encode(): b"X",
}
_CHAR_CLASSES[string.digits.encode()] = b"d"
_SHAPE_TABLE = bytes.maketrans(
    b"".join(_CHAR_CLASSES),
    b"".join(symbol * len(chars) for chars, symbol in _CHAR_CLASSES.items()),
)
_CUE_FORMS = b" ".join(
    cue + suffix for cue in CUE_WORDS for suffix in (b"", b".", b":")
)


class Tokens(NamedTuple):
    """The tokens of a text, as byte offsets. Each line is one sequence.

    ``forms`` lists the distinct (shape, cue word) pairs; the last is an empty padding form for positions outside a line.
    ``context[i][token]`` is the index in ``forms`` of the token at offset ``CONTEXT_OFFSETS[i]``.
    """

    starts: np.ndarray
    ends: np.ndarray
    line_lengths: np.ndarray
    forms: list[tuple[bytes, bytes]]
    context: list[np.ndarray]


def tokenize(data: bytes) -> Tokens:
    starts, ends = find_word_spans(data, SEPARATORS)
    shapes = data.translate(_SHAPE_TABLE)
    lowered = data.lower()
    word_hashes = hash_spans(lowered, starts, ends)
    is_cue = np.isin(word_hashes, hash_spans(_CUE_FORMS, *find_word_spans(_CUE_FORMS)))
    _, first_idx, form_ids = np.unique(
        hash_spans(shapes, starts, ends) + word_hashes * is_cue, True, True
    )
    forms = [
        (shapes[start:end], lowered[start:end].rstrip(b".:") if cue else b"")
        for start, end, cue in zip(
            starts[first_idx].tolist(),
            ends[first_idx].tolist(),
            is_cue[first_idx].tolist(),
        )
    ]

    line_ids = np.searchsorted(
        np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n")), starts
    )
    # Pad between lines so that a token's context window never crosses a line boundary.
    padding = max(map(abs, CONTEXT_OFFSETS))
    positions = np.arange(len(starts)) + padding * np.cumsum(changes(line_ids))
    padded = np.full(positions.max(initial=0) + padding + 1, len(forms))
    padded[positions] = form_ids
    line_lengths = np.diff(np.flatnonzero(changes(line_ids)), append=len(line_ids))
    return Tokens(
        starts,
        ends,
        line_lengths,
        [*forms, (b"", b"")],
        [padded[positions + offset] for offset in CONTEXT_OFFSETS],
    )


def extract_form_features(shape: bytes, cue: bytes, offset: int) -> list[str]:
    """Return the features of a form located at ``offset`` from the token being labeled."""
    symbols = shape.decode()
    short_shape = re.sub(r"(.)\1+", r"\1", symbols)[:MAX_SHAPE_BYTES]
    n_digits = symbols.count("d")
    features = [
        f"outline={short_shape}",
        f"digits={min(n_digits, 20)}",
        f"cue={cue.decode()}",
    ]
    if offset == 0:
        classes = "".join(symbol for symbol in "Xxd" if symbol in symbols)
        features += [
            f"shape={symbols.strip(string.punctuation)[:MAX_SHAPE_BYTES]}",
            f"classes={classes},size={min(len(symbols) // 4, 10)}",
            f"classes={classes},digit runs={min(short_shape.count('d'), 5)}",
            *(f"has={symbol}" for symbol in "@./-_:+(" if symbol in symbols[:-1]),
        ]
    return [f"{offset}:{feature}" for feature in features]
