"""Dictionary-encode texts as word sequences so expensive work runs once per distinct word."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from platerun.llm.arrays import (
    ArrowArray,
    to_list_array,
    to_string_array,
    lengths_to_offsets,
    flatten_strings,
    to_numpy,
    combine_chunks,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    Attributes:
        vocabulary: the distinct words.
        codes: vocabulary index of each word, concatenated across all texts.
        offsets: start offset of each text in ``codes``, followed by the final end offset.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: ArrowArray) -> Words:
        """Split texts into words matching ``WORD_PATTERN``. A null text yields no words."""
        tokens = pc.ascii_split_whitespace(
            combine_chunks(texts).cast(pa.large_string()).fill_null("")
        )
        is_nonempty = pc.not_equal(pc.binary_length(tokens.values), 0)
        offsets = lengths_to_offsets(to_numpy(is_nonempty))[to_numpy(tokens.offsets)]
        return cls._of(tokens.values.filter(is_nonempty), offsets)

    @classmethod
    def cut(
        cls, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
    ) -> Words:
        """Split texts in ``flatten_strings`` format before each marked byte, keeping all bytes."""
        bounds = np.append(split_mask, True)
        bounds[offsets] = True
        bounds = np.flatnonzero(bounds)
        return cls._of(to_string_array(data, bounds), np.searchsorted(bounds, offsets))

    @classmethod
    def _of(cls, words: pa.Array, offsets: np.ndarray) -> Words:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, to_numpy(encoded.indices), offsets)

    def spell_out(self, vocab_lists: pa.Array) -> pa.Array:
        """Map each word to its entry in ``vocab_lists`` and concatenate the lists per text."""
        word_lists = vocab_lists.take(self.codes)
        return to_list_array(
            word_lists.values, to_numpy(word_lists.offsets)[self.offsets]
        )


class WordCache:
    """Per-word cache of a function's results that resets when it exceeds its capacity."""

    def __init__(
        self, func: Callable[[pa.Array], pa.Array], capacity: int = 2**20
    ) -> None:
        self._function, self._capacity = func, capacity
        self._words: pa.Array | None = None
        self._results: pa.Array | None = None

    def __call__(self, vocabulary: pa.Array) -> pa.Array:
        if self._words is None or len(self._words) > self._capacity:
            self._words, self._results = vocabulary, self._function(vocabulary)
            return self._results
        indices = to_numpy(pc.index_in(vocabulary, self._words).fill_null(-1)).copy()
        is_new = indices < 0
        new_words = vocabulary.filter(is_new)
        indices[is_new] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._results = pa.concat_arrays([self._results, self._function(new_words)])
        return self._results.take(indices)


def padded_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each word with a space on both sides and return the code points and word offsets."""
    space = pa.scalar(" ", words.type)
    data, offsets = flatten_strings(pc.binary_join_element_wise(space, space, words))
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return (
        code_points.astype(np.uint64),
        lengths_to_offsets(data & 0xC0 != 0x80)[offsets],
    )
