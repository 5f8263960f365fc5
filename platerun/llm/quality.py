"""A fastText-style quality classifier using supervised subword embeddings (Joulin et al., 2017).

Words, word bigrams and each word's character n-grams are hashed to buckets in an embedding table.
A document is represented by the mean of its embeddings and classified by a softmax layer. Both
layers are trained with stochastic gradient descent on a bounded sample. The model is linear, so
scoring needs only one weight per bucket and runs within each partition, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from platerun.llm.arrays import (
    HASH_MULTIPLIER,
    to_list_array,
    byte_lengths,
    expand_ranges,
    hash_strings,
    flatten_lists,
    lengths_to_offsets,
    range_sums,
    releases_memory,
    mix64,
    slice_by_size,
)
from platerun.llm.labelled import (
    SampleLimits,
    sigmoid,
    prior_log_odds,
    score_column,
    training_sample,
)
from platerun.llm.words import Words, padded_code_points

# Bytes of text per batch, sized so that the batch's features fit in the CPU cache.
_HASH_BATCH_SIZE = 2**15


class FeatureBags(Sequence):
    """Distinct bucket ids and their relative frequencies for each text, decoded on access.

    A sample has roughly one entry per byte of text. To save memory, only delta-encoded bucket ids
    and their counts are stored, each in the smallest dtype that fits.
    """

    def __init__(self) -> None:
        self._packed: list[list[np.ndarray]] = []

    def add(self, bucket_ids: np.ndarray) -> None:
        bucket_ids, counts = np.unique(bucket_ids, return_counts=True)
        arrays = np.diff(bucket_ids, prepend=0), counts
        self._packed.append(
            [arr.astype(np.min_scalar_type(arr.max(initial=0))) for arr in arrays]
        )

    def __len__(self) -> int:
        return len(self._packed)

    def __getitem__(self, text: int) -> tuple[np.ndarray, np.ndarray]:
        deltas, counts = self._packed[text]
        return deltas.cumsum(dtype=np.intp), (counts / max(counts.sum(), 1)).astype(
            np.float32
        )


@dataclass(frozen=True)
class SubwordFeatures:
    """Hashes text features to embedding buckets. Sensitive to case and punctuation."""

    buckets: int = 2**19
    ngram_lengths: tuple[int, ...] = (2, 3, 4)

    def of_words(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return bucket ids for each word and its character n-grams in ``flatten_lists`` format."""
        code_points, word_offsets = padded_code_points(vocabulary)
        ngram_counts = [
            np.maximum(np.diff(word_offsets) - n + 1, 0) for n in self.ngram_lengths
        ]
        offsets = lengths_to_offsets(sum(ngram_counts) + 1)
        bucket_ids = np.empty(offsets[-1], np.int32)
        bucket_ids[offsets[:-1]] = self._row(hash_strings(vocabulary))
        write_offsets = offsets[:-1] + 1
        for n, count in zip(self.ngram_lengths, ngram_counts):
            starts = expand_ranges(word_offsets[:-1], count)
            hashes = np.zeros(len(starts), np.uint64)
            for shift in range(n):
                hashes = (hashes + code_points[shift:][starts]) * HASH_MULTIPLIER
            bucket_ids[expand_ranges(write_offsets, count)] = self._row(mix64(hashes))
            write_offsets += count
        return bucket_ids, offsets

    def of_pairs(self, words: Words) -> np.ndarray:
        """Return the bucket id of each word's bigram with the previous word or the start of text.

        All bigrams of identical words share one bucket, so repetition generalizes across words.
        """
        hashes = hash_strings(words.vocabulary)[words.codes]
        previous = np.append(np.uint64(0), hashes)
        previous[words.offsets] = 0
        previous = previous[:-1]
        return self._row((previous * HASH_MULTIPLIER + hashes) * HASH_MULTIPLIER) * (
            previous != hashes
        )

    def of_texts(self, texts: pa.Array) -> FeatureBags:
        """Return each text's distinct bucket ids and their relative frequencies."""
        bags = FeatureBags()
        for batch in slice_by_size(byte_lengths(texts), _HASH_BATCH_SIZE):
            words = Words.split(texts[batch])
            word_features = to_list_array(*self.of_words(words.vocabulary))
            subwords, offsets = flatten_lists(words.spell_out(word_features))
            bigrams = self.of_pairs(words)
            for (a, b), (c, d) in zip(pairwise(offsets), pairwise(words.offsets)):
                bags.add(np.append(subwords[a:b], bigrams[c:d]))
        return bags

    def mean_weights(self, texts: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Average ``weights`` over each text's features, returning zero for texts with no words."""
        words = Words.split(texts)
        sums = np.zeros(len(words.vocabulary))
        counts = np.ones(len(words.vocabulary))
        for batch in slice_by_size(byte_lengths(words.vocabulary), _HASH_BATCH_SIZE):
            bucket_ids, offsets = self.of_words(words.vocabulary[batch])
            sums[batch] = range_sums(weights[bucket_ids], offsets)
            counts[batch] += np.diff(offsets)
        total = range_sums(
            sums[words.codes] + weights[self.of_pairs(words)], words.offsets
        )
        return total / np.maximum(range_sums(counts[words.codes], words.offsets), 1)

    def _row(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * np.uint64(self.buckets) >> 32).astype(np.int32)


@dataclass(frozen=True)
class SGDConfig:
    """Training hyperparameters. Small samples run for extra epochs to reach ``min_steps``."""

    dimensions: int = 8
    epochs: int = 6
    min_steps: int = 8000
    learning_rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class QualityClassifier:
    """Binary text classifier. ``output`` and ``bias`` have one row per label (0 and 1)."""

    features: SubwordFeatures
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    @releases_memory
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        limits: SampleLimits = SampleLimits(),
    ) -> QualityClassifier:
        """Train on a ``training_sample`` to predict ``label_col`` from the text alone."""
        return cls.from_examples(*training_sample(docs, labels, label_col, limits))

    @classmethod
    def from_examples(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        features: SubwordFeatures = SubwordFeatures(),
        config: SGDConfig = SGDConfig(),
    ) -> QualityClassifier:
        """Train on examples. Unless both labels occur, always predict label 1's smoothed prior."""
        rng = np.random.default_rng(config.seed)
        # Buckets not seen in training stay zero and contribute no signal.
        embeddings = np.zeros((features.buckets, config.dimensions), np.float32)
        output = rng.normal(0, config.dimensions**-0.5, (2, config.dimensions))
        output = output.astype(np.float32)
        bias = np.float32([0, prior_log_odds(labels)])
        if 0 < labels.sum() < len(labels):
            bags = features.of_texts(texts)
            epochs = max(config.epochs, -(-config.min_steps // len(bags)))
            order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
            lr_schedule = np.linspace(
                config.learning_rate, 0, len(order), endpoint=False
            )
            for idx, learning_rate in zip(order.tolist(), lr_schedule.tolist()):
                _sgd_step(
                    embeddings, output, bias, *bags[idx], labels[idx], learning_rate
                )
        return cls(features, embeddings, output, bias)

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the full text. With no words, use only the bias."""
        weights = self.embeddings @ (self.output[1] - self.output[0])
        features = self.features
        bias = float(self.bias[1] - self.bias[0])

        def score_batch(texts: pa.Array) -> np.ndarray:
            return sigmoid(features.mean_weights(texts, weights) + bias)

        return score_column(text, lambda: score_batch)

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter ``docs`` to the rows whose ``text`` scores at least ``threshold``."""
        return docs.filter(self.score(col("text").cast("string")) >= threshold)


def _sgd_step(
    embeddings: np.ndarray,
    output: np.ndarray,
    bias: np.ndarray,
    bucket_ids: np.ndarray,
    shares: np.ndarray,
    label: int,
    learning_rate: float,
) -> None:
    """Apply one in-place SGD update for a single document's cross-entropy loss."""
    vectors = embeddings.take(bucket_ids, axis=0)
    hidden = shares @ vectors
    logits = output @ hidden + bias
    grad = np.exp(logits - logits.max())
    grad /= grad.sum()
    grad[label] -= 1
    # Scale the update so the mean embedding's step size is independent of the number of buckets.
    update_scale = shares / max(shares @ shares, 1e-12)
    embeddings[bucket_ids] = vectors - np.outer(
        update_scale, learning_rate * (grad @ output)
    )
    output -= learning_rate * np.outer(grad, hidden)
    bias -= learning_rate * grad
