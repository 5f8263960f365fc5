"""The gap-weighted subsequence kernel (Lodhi et al., 2002) between words and fixed landmarks.

Similarity is measured by shared subsequences, each down-weighted for every skipped character, so
``idiot`` still matches ``idiiot`` and ``idxiot``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa

from platerun.llm.arrays import (
    HASH_MULTIPLIER,
    byte_lengths,
    run_start_mask,
    expand_ranges,
    lengths_to_range_ids,
    lookup_indices,
    mix64,
    slice_by_size,
)
from platerun.llm.words import padded_code_points

# Each subsequence is packed into one integer sort key: word index, then hash, then gap count.
_WORD_BITS, _GAP_BITS = 16, 4
_BYTES_AT_ONCE = 2**12


@dataclass(frozen=True)
class SubsequenceKernel:
    """Subsequence kernel, normalized to 1 for identical words. Word boundaries count as characters.

    Attributes:
        length: subsequence length.
        decay: weight multiplier applied for each skipped character.
        max_gaps: maximum number of characters a subsequence may skip.
        degree: exponent applied to the kernel to suppress spurious matches.
    """

    length: int = 3
    decay: float = 0.9
    max_gaps: int = 2
    degree: int = 2

    def subsequences(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse unit vectors for a small batch as (word index, subsequence hash, weight)."""
        chars, offsets = padded_code_points(words)
        chars = np.append(mix64(chars), np.zeros(2**_GAP_BITS + self.length, "u8"))
        word_ids = lengths_to_range_ids(np.diff(offsets))
        remaining_chars = offsets[1:][word_ids] - np.arange(len(word_ids))
        word_bits = word_ids.view(np.uint64) << 64 - _WORD_BITS
        keys = []
        for steps in combinations(
            range(1, self.length + self.max_gaps), self.length - 1
        ):
            hashes = chars[: len(word_ids)]
            for step in steps:
                hashes = hashes * HASH_MULTIPLIER + chars[step : step + len(word_ids)]
            hash_bits = hashes >> _WORD_BITS + _GAP_BITS << _GAP_BITS
            keys.append(
                (word_bits | hash_bits | steps[-1] + 1 - self.length)[
                    remaining_chars > steps[-1]
                ]
            )
        keys = np.sort(np.concatenate(keys))
        gap_weights = self.decay ** np.arange(2**_GAP_BITS)
        is_run_start = run_start_mask(keys >> _GAP_BITS)
        weights = np.bincount(
            np.cumsum(is_run_start) - 1, gap_weights[keys.view("i8") % 2**_GAP_BITS]
        )
        keys = keys[is_run_start]
        word_ids = (keys >> 64 - _WORD_BITS).view(np.int64)
        norms = np.sqrt(np.bincount(word_ids, weights**2))
        return (
            word_ids,
            keys << _WORD_BITS >> _WORD_BITS + _GAP_BITS,
            weights / norms[word_ids],
        )


class Landmarks:
    """Landmark words with an inverted index on their subsequences."""

    def __init__(self, words: pa.Array, kernel: SubsequenceKernel) -> None:
        self.words, self.kernel = words, kernel
        landmark_ids, hashes, weights = kernel.subsequences(words)
        order = np.argsort(hashes, kind="stable")
        self._landmark = landmark_ids[order]
        self._weights = weights[order]
        self._hashes, self._starts, self._counts = np.unique(
            hashes[order], return_index=True, return_counts=True
        )

    def in_parts(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the kernel matrix between ``words`` and the landmarks in bounded-size chunks."""
        num_landmarks = len(self.words)
        for chunk in slice_by_size(byte_lengths(words) + 2, _BYTES_AT_ONCE):
            word_ids, hashes, weights = self.kernel.subsequences(words[chunk])
            indices = lookup_indices(hashes, self._hashes)
            matches = np.flatnonzero(indices < len(self._hashes))
            counts = self._counts[indices[matches]]
            postings = expand_ranges(self._starts[indices[matches]], counts)
            flat_indices = (
                np.repeat(word_ids[matches] * num_landmarks, counts)
                + self._landmark[postings]
            )
            products = np.repeat(weights[matches], counts) * self._weights[postings]
            num_words = chunk.stop - chunk.start
            cosines = np.bincount(
                flat_indices, products, num_words * num_landmarks
            ).astype(np.float32)
            kernel_values = cosines.copy()
            for _ in range(self.kernel.degree - 1):
                kernel_values *= cosines
            yield kernel_values.reshape(num_words, num_landmarks)

    def matrix(self, words: pa.Array) -> np.ndarray:
        return np.concatenate(
            [np.zeros((0, len(self.words)), np.float32), *self.in_parts(words)]
        )

    def combine(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Return the dot product of each word's landmark kernel values with ``coefficients``."""
        return np.concatenate(
            [[], *(chunk @ coefficients for chunk in self.in_parts(words))]
        )

    def nystroem_map(self) -> np.ndarray:
        """Return the map from kernel values to features whose dot products approximate the kernel."""
        eigvals, eigvecs = np.linalg.eigh(self.matrix(self.words).astype(np.float64))
        return eigvecs[:, eigvals > 1e-6] / np.sqrt(eigvals[eigvals > 1e-6])
