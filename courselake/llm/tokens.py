"""Batch encoding of texts to token ids, using a ``tokenizers`` definition file."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from courselake.llm.arrays import hash_spans

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 600_000
CACHE_SLOTS = 2**21
WORDS_PER_CALL = 500
# A sentinel that rarely occurs in text. It delimits each word's ids when many words are encoded in one call.
SEPARATOR = b"^"
# Tokenizer steps that allow encoding word by word and that split a word's letters from its punctuation.
WORDWISE_PATTERNS = (r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",)
WORDWISE_NORMALIZERS = ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents")
WORDWISE_SPLITTERS = ("Whitespace", "BertPreTokenizer")

_is_plain_word = re.compile(rb"[A-Za-z]+[.,]?").fullmatch


class WordCache:
    """Caches the result of ``compute`` for each word in Arrow arrays, which use far less memory than a dict.

    The cache is direct-mapped: a word hashes to one slot, which points to the last word stored there. Misses are
    recomputed.
    """

    def __init__(self, compute: Callable[[list[bytes]], list[bytes]]):
        self._compute = compute
        self._forget()

    def look_up(self, words: pa.BinaryArray) -> pa.BinaryArray:
        if len(self._words) > MAX_CACHED_WORDS:
            self._forget()
        offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset :][
            : len(words) + 1
        ]
        slots = (
            hash_spans(bytes(words.buffers()[2]) + b" ", offsets[:-1], offsets[1:])
            % CACHE_SLOTS
        )
        indices = self._places[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(indices), words).to_numpy(
                zero_copy_only=False
            )
        )
        indices[misses] = self._places[slots[misses]] = len(self._words) + np.arange(
            len(misses)
        )
        values = self._compute(
            words.take(misses).to_numpy(zero_copy_only=False).tolist()
        )
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._values = pa.concat_arrays([self._values, pa.array(values, pa.binary())])
        pa.default_memory_pool().release_unused()
        return self._values.take(indices)

    def _forget(self) -> None:
        self._words, self._values = pa.array([b""]), pa.array(
            self._compute([b""]), pa.binary()
        )
        self._places = np.zeros(CACHE_SLOTS, np.int32)


class TokenEncoder:
    """Encodes UTF-8 texts as little-endian 32-bit token ids, without special tokens.

    If the tokenizer discards whitespace, each distinct word is encoded once and cached, and plain ASCII words are
    passed directly to its model, which is several times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        config = json.loads(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = Tokenizer(self._tokenizer.model)
        self._model.pre_tokenizer = CharDelimiterSplit(" ")
        self.is_wordwise = _supports_wordwise_encoding(config)
        self._lowers = {"type": "Lowercase"} in _get_stage_steps(
            config["normalizer"], "normalizers"
        )
        self._cache = WordCache(self._word_ids)

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        if not self.is_wordwise:
            return [self._any_ids(text).tobytes() for text in texts]
        word_lists = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        words = word_lists.values.view(pa.binary()).dictionary_encode()
        ids = self._cache.look_up(words.dictionary).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    def _word_ids(self, words: list[bytes]) -> list[bytes]:
        ids_by_word = dict(
            _encode_words(list(filter(_is_plain_word, words)), self._plain_ids)
        )
        ids_by_word.update(
            _encode_words(
                list(filterfalse(ids_by_word.__contains__, words)), self._any_ids
            )
        )
        return list(map(ids_by_word.__getitem__, words))

    def _any_ids(self, text: bytes) -> np.ndarray:
        return _ids(self._tokenizer, text)

    def _plain_ids(self, text: bytes) -> np.ndarray:
        return _ids(
            self._model,
            (text.lower() if self._lowers else text)
            .replace(b".", b" .")
            .replace(b",", b" ,"),
        )


def _encode_words(
    words: list[bytes], encode: Callable[[bytes], np.ndarray]
) -> Iterator[tuple[bytes, bytes]]:
    sep_ids = encode(SEPARATOR)
    width = TOKEN_ID_DTYPE.itemsize
    for offset in range(0, len(words), WORDS_PER_CALL):
        batch = words[offset : offset + WORDS_PER_CALL]
        ids = encode((b" %s " % SEPARATOR).join([*batch, b""]))
        data, ends = ids.tobytes(), (
            (np.flatnonzero(ids == sep_ids) * width).tolist()
            if len(sep_ids) == 1
            else []
        )
        if len(ends) == len(batch):
            yield from zip(
                batch,
                [
                    data[prev_end + width : end]
                    for prev_end, end in zip([-width, *ends], ends)
                ],
            )
        else:
            yield from ((word, encode(word).tobytes()) for word in batch)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TokenEncoder:
    """Return an encoder cached per Python worker, so that the worker's tasks share one word cache."""
    return TokenEncoder(definition)


def _ids(tokenizer: Tokenizer, text: bytes) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast(
        [text.decode(errors="replace")], add_special_tokens=False
    )
    return np.array(encoding.ids, TOKEN_ID_DTYPE)


def _get_stage_steps(stage: dict | None, key: str) -> list[dict]:
    return [] if stage is None else stage.get(key, [stage])


def _supports_wordwise_encoding(config: dict) -> bool:
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    regex_splitters = [
        {
            "type": "Split",
            "pattern": {"Regex": pattern},
            "behavior": "Removed",
            "invert": True,
        }
        for pattern in WORDWISE_PATTERNS
    ]
    normalizers = _get_stage_steps(config["normalizer"], "normalizers")
    pre_tokenizers = _get_stage_steps(config["pre_tokenizer"], "pretokenizers")
    return (
        all(
            step["type"] in WORDWISE_NORMALIZERS or step == collapse_whitespace
            for step in normalizers
        )
        and any(
            step["type"] in WORDWISE_SPLITTERS or step in regex_splitters
            for step in pre_tokenizers[:1]
        )
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in pre_tokenizers[1:]
        )
        and all(
            re.fullmatch(r"[<\[]\S+", token["content"])
            for token in config["added_tokens"]
        )
    )
