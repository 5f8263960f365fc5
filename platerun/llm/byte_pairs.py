"""Batch tokenization with a ``tokenizers`` model, encoding each distinct word only once."""

from __future__ import annotations

import json
import re
from itertools import chain
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from platerun.llm.arrays import (
    ArrowArray,
    to_list_array,
    lengths_to_offsets,
    flatten_strings,
)
from platerun.llm.words import WordCache, Words

_WORDS_PER_CALL = 256
_SPACES, _STOPS = " \t\r\n", ".,;:!?"


class BatchEncoder:
    """Produces the same token ids as ``tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level tokenizer never merges across pre-tokenizer boundaries. Texts are split at
    the boundaries that can be determined from a few adjacent bytes, and only uncached segments are
    passed to the tokenizer. All other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _is_plain_byte_level(json.loads(tokenizer_json))
        self._encode = WordCache(
            self._encode_words if self._may_cut else self._encode_texts
        )
        # In a byte-level vocabulary, each character represents one byte.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    @property
    def largest_id(self) -> int:
        return len(self._token_bytes) - 1

    def encode(self, texts: ArrowArray) -> pa.Array:
        """Return a list of token ids for each text. Nulls produce an empty list."""
        data, offsets = flatten_strings(texts)
        is_boundary = (
            _find_safe_boundaries(data) if self._may_cut else np.zeros(len(data), bool)
        )
        words = Words.cut(data, offsets, is_boundary)
        return words.spell_out(self._encode(words.vocabulary))

    def _encode_texts(self, texts: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode
        ids = [encode(text, add_special_tokens=False).ids for text in texts.to_pylist()]
        return pa.array(ids, pa.list_(pa.uint32()))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        encodings = (
            self._tokenizer.encode_batch_fast(
                [word_list[start : start + _WORDS_PER_CALL]],
                is_pretokenized=True,
                add_special_tokens=False,
            )[0]
            for start in range(0, len(word_list), _WORDS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        _, word_offsets = flatten_strings(words)
        return to_list_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_offsets),
        )


def _is_plain_byte_level(tokenizer_config: dict) -> bool:
    pre_tokenizer = tokenizer_config.get("pre_tokenizer") or {}
    model = tokenizer_config["model"]
    unsplittable_pattern = re.compile(f"[^{_STOPS}\\x00-\\x20\\x7f-\\U0010ffff]+")
    return (
        tokenizer_config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and all(
            unsplittable_pattern.fullmatch(token["content"])
            and not any(map(token.get, ["lstrip", "rstrip", "single_word"]))
            for token in tokenizer_config.get("added_tokens", [])
        )
    )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that follow a pre-tokenizer boundary regardless of wider context."""
    graphic, space, punct, alphanumeric, newline, two_byte_lead, three_byte_lead = (
        1 << i for i in range(7)
    )
    byte_flags = np.zeros(256, np.uint8)
    for flag, byte_values in {
        graphic: (ascii_letters + digits + punctuation).encode(),
        space: _SPACES.encode(),
        punct: _STOPS.encode(),
        alphanumeric: (ascii_letters + digits).encode(),
        newline: b"\n",
        # UTF-8 lead bytes of characters that are never whitespace.
        two_byte_lead: range(0xC3, 0xE0),
        three_byte_lead: range(0xE4, 0xF0),
    }.items():
        byte_flags[list(byte_values)] |= flag
    padded = np.concatenate([np.zeros(3, np.uint8), byte_flags.take(data)])
    prev3, prev2, prev1, current = (padded[i : len(data) + i] for i in range(4))
    follows_non_space = (
        prev1 & graphic | prev2 & two_byte_lead | prev3 & three_byte_lead
    ) > 0
    return (
        (follows_non_space & (current & space > 0))
        | ((prev1 & alphanumeric > 0) & (current & punct > 0))
        | ((prev2 & graphic > 0) & (prev1 & newline > 0) & (current & graphic > 0))
    )
