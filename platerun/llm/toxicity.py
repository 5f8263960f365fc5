"""Toxicity classification using a sentence-level SVM with a subsequence kernel.

The kernel between two sentences is the subsequence kernel summed over all pairs of their distinct
words. It is approximated with the Nystroem method, whose landmarks are the words most indicative
of toxic texts and the clean words most similar to them. A document's score is its maximum sentence
score, so length does not dilute toxic content. The model is fitted on a bounded sample, and
scoring requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from platerun.llm.arrays import (
    to_list_array,
    run_start_mask,
    expand_ranges,
    hash_strings,
    lengths_to_offsets,
    lengths_to_range_ids,
    range_sums,
    to_numpy,
)
from platerun.llm.labelled import (
    SampleLimits,
    Scorer,
    sigmoid,
    prior_log_odds,
    score_column,
    training_sample,
)
from platerun.llm.string_kernel import Landmarks, SubsequenceKernel
from platerun.llm.words import WordCache, Words

_MAX_SENTENCE_LENGTH = 40
_MIN_SPELLED_WORD_LENGTH = 3
# A toxic text's weight is multiplied by this factor for each selected suspect word it contains.
_EXPLAINED_THRESHOLD = 0.5


@dataclass(frozen=True)
class Sentences:
    """Texts split into sentences, each stored as a set of lowercase alphanumeric words.

    A sentence ends at a period, exclamation mark, question mark or line break, or after at most 40
    words. A run of three or more single letters also adds the word that it spells.

    Attributes:
        words: the words, with offsets marking sentence boundaries.
        text: index of the source text for each sentence.
    """

    words: Words
    text: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Sentences:
        raw = Words.split(pc.replace_substring(texts, "\n", " . "))
        is_end = to_numpy(pc.match_substring_regex(raw.vocabulary, "[.!?]$"))[raw.codes]
        is_start = np.append(True, is_end)
        is_start[raw.offsets] = True
        lengths = np.diff(np.flatnonzero(is_start))
        is_start = expand_ranges(0, lengths) % _MAX_SENTENCE_LENGTH == 0

        normalized = pc.replace_substring_regex(
            pc.utf8_lower(raw.vocabulary), r"[^\pL\pM\pN]+", ""
        )
        is_letter = (to_numpy(pc.utf8_length(normalized)) == 1)[raw.codes]
        run_starts = np.flatnonzero(run_start_mask(is_letter) | is_start)
        lengths = np.diff(run_starts, append=len(is_start))
        is_spelled_word = is_letter[run_starts] & (lengths >= _MIN_SPELLED_WORD_LENGTH)
        run_starts = run_starts[is_spelled_word]
        lengths = lengths[is_spelled_word]
        letters = to_list_array(
            normalized.take(raw.codes[expand_ranges(run_starts, lengths)]),
            lengths_to_offsets(lengths),
        )
        spelled_words = pc.binary_join(letters, pa.scalar("", normalized.type))

        encoded = pa.concat_arrays([normalized, spelled_words]).dictionary_encode()
        codes = to_numpy(encoded.indices)
        sentence_ids = np.cumsum(is_start) - 1
        keys = np.sort(
            np.append(
                sentence_ids << 32 | codes[raw.codes],
                sentence_ids[run_starts] << 32 | codes[len(normalized) :],
            )
        )
        keys = keys[run_start_mask(keys)]
        words = Words(
            encoded.dictionary,
            keys % 2**32,
            lengths_to_offsets(np.bincount(keys >> 32)),
        )
        return cls(
            words, np.searchsorted(raw.offsets, np.flatnonzero(is_start), "right") - 1
        )

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        return range_sums(word_values[self.words.codes], self.words.offsets)

    def worst(self, word_values: np.ndarray, num_texts: int) -> np.ndarray:
        """Return each text's maximum sentence sum, floored at zero (the empty sentence's sum)."""
        max_sums = np.zeros(num_texts)
        np.maximum.at(max_sums, self.text, self.sums(word_values))
        return max_sums


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the SVM.

    Attributes:
        landmarks: maximum number of landmarks, up to half of which are suspect words.
        sentences_per_label: maximum number of training sentences per label.
        disguises: number of augmented variants per suspect word, each with one character inserted.
        penalty: weight of the squared hinge loss relative to the regularization term.
    """

    kernel: SubsequenceKernel = SubsequenceKernel()
    landmarks: int = 768
    sentences_per_label: int = 5000
    disguises: int = 24
    penalty: float = 10.0
    seed: int = 0


@dataclass(frozen=True)
class ToxicityClassifier:
    """Kernel SVM that scores each text by its maximum sentence margin.

    A sentence's margin is the dot product of ``coefficients`` and its kernel values against the
    ``landmarks``. ``slope`` and ``intercept`` convert the maximum margin to log odds (Platt, 1999).
    """

    landmarks: Landmarks
    coefficients: np.ndarray
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        limits: SampleLimits = SampleLimits(),
    ) -> ToxicityClassifier:
        """Fit a classifier for ``label_col`` using only the texts of a ``training_sample``."""
        return cls.from_examples(*training_sample(docs, labels, label_col, limits))

    @classmethod
    def from_examples(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        config: TrainingConfig = TrainingConfig(),
    ) -> ToxicityClassifier:
        """Fit on labelled sentences, or on longer texts whose sentences inherit their label.

        All sentences of a clean text are treated as clean. In a toxic text, sentences containing a
        suspect word are treated as toxic and the rest are ignored. If no word distinguishes the
        toxic texts, or only one class is present, every text scores the smoothed prior of label 1.
        """
        rng = np.random.default_rng(config.seed)
        sentences = Sentences.split(texts)
        vocabulary = sentences.words.vocabulary
        suspect_ids, is_clean = _select_suspect_words(
            sentences, labels, config.landmarks // 2
        )
        landmarks = Landmarks(vocabulary.take(suspect_ids), config.kernel)
        if not len(suspect_ids):
            return cls(landmarks, np.zeros(0), 0.0, prior_log_odds(labels))

        similarity = landmarks.combine(vocabulary, np.ones(len(suspect_ids))) * is_clean
        similarity[suspect_ids] = 0
        hard_negative_ids = np.argsort(-similarity, kind="stable")[
            : config.landmarks // 2
        ]
        landmarks = Landmarks(
            vocabulary.take(np.union1d(suspect_ids, hard_negative_ids)), config.kernel
        )

        in_toxic_text = labels[sentences.text] == 1
        has_suspect_word = (
            sentences.sums(np.isin(np.arange(len(vocabulary)), suspect_ids)) > 0
        )
        toxic_ids = rng.permutation(np.flatnonzero(in_toxic_text & has_suspect_word))
        # Rank hard negatives first: only the most similar clean sentences can be support vectors.
        clean_ids = np.flatnonzero(~in_toxic_text)
        clean_ids = clean_ids[
            np.argsort(
                -(sentences.sums(similarity) + has_suspect_word)[clean_ids],
                kind="stable",
            )
        ]
        obfuscated = _obfuscate_words(
            vocabulary, suspect_ids, is_clean, config.disguises, rng
        )
        clean_ids = clean_ids[: config.sentences_per_label]
        toxic_ids = toxic_ids[: config.sentences_per_label]
        nystroem = landmarks.nystroem_map().astype(np.float32)
        features = np.concatenate(
            [
                _compute_kernel_rows(
                    sentences, np.append(clean_ids, toxic_ids), landmarks
                )
                @ nystroem,
                landmarks.matrix(obfuscated) @ nystroem,
            ]
        )
        signs = np.where(np.arange(len(features)) < len(clean_ids), -1, 1)
        coefficients = nystroem @ fit_svm(features, signs, config.penalty)[:-1]

        margins = sentences.worst(
            landmarks.combine(vocabulary, coefficients), len(labels)
        )
        return cls(landmarks, coefficients, *_platt_scale(margins, labels))

    def score(self, text: Column | str) -> Column:
        """Return the full text's toxicity probability. Null or empty text gets the lowest score."""
        return score_column(text, self.scorer)

    def scorer(self) -> Scorer:
        """Return a batch scoring function that caches the kernel result for each distinct word."""
        margin_cache = WordCache(
            lambda words: pa.array(self.landmarks.combine(words, self.coefficients))
        )

        def score_batch(texts: pa.Array) -> np.ndarray:
            sentences = Sentences.split(texts)
            max_margins = sentences.worst(
                to_numpy(margin_cache(sentences.words.vocabulary)), len(texts)
            )
            return sigmoid(self.slope * max_margins + self.intercept)

        return score_batch


def fit_svm(features: np.ndarray, signs: np.ndarray, penalty: float) -> np.ndarray:
    """Fit a squared-hinge linear SVM by Newton's method. Return the weights, with the bias last."""
    signed_features = np.column_stack(
        [features, np.ones(len(features), features.dtype)]
    )
    signed_features *= signs[:, None]
    ridge = np.append(np.ones(features.shape[1]), 1e-6)

    def loss(weights: np.ndarray) -> float:
        return (
            ridge @ weights**2
            + penalty * (np.maximum(1 - signed_features @ weights, 0) ** 2).sum()
        )

    weights = np.zeros(signed_features.shape[1], signed_features.dtype)
    for _ in range(50):
        support = signed_features[signed_features @ weights < 1]
        newton_weights = np.linalg.solve(
            np.diag(ridge / penalty) + support.T @ support, support.sum(0)
        )
        step = (newton_weights - weights).astype(signed_features.dtype)
        best_weights = min((weights + step / 2**i for i in range(8)), key=loss)
        if loss(best_weights) >= loss(weights) * (1 - 1e-9):
            break
        weights = best_weights
    return weights


def _select_suspect_words(
    sentences: Sentences, labels: np.ndarray, max_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ids most indicative of toxicity and a mask of words seen in clean texts.

    Words are selected greedily, favoring high document frequency in toxic texts and low frequency
    in clean ones. Sentences are deduplicated per label; otherwise every word of a duplicated toxic
    text would appear predictive.
    """
    words = sentences.words
    vocab_size = len(sentences.words.vocabulary)
    sentence_hashes = sentences.sums(hash_strings(words.vocabulary).view(np.int64))
    is_first = np.zeros(len(sentence_hashes), bool)
    is_first[
        np.unique(sentence_hashes + labels[sentences.text], return_index=True)[1]
    ] = True
    sentence_ids = lengths_to_range_ids(np.diff(words.offsets))
    keys = np.sort(
        (sentences.text[sentence_ids] * vocab_size + words.codes)[
            is_first[sentence_ids]
        ]
    )
    text_ids, word_ids = np.divmod(keys[run_start_mask(keys)], max(vocab_size, 1))
    is_toxic = labels[text_ids] == 1
    toxic_counts, clean_counts = (
        np.bincount(word_ids[mask], minlength=vocab_size)
        for mask in (is_toxic, ~is_toxic)
    )
    # Each clean occurrence offsets the several toxic occurrences that could arise by chance.
    clean_penalty = clean_counts * max(
        2, 8 * labels.sum() / max(len(labels) - labels.sum(), 1)
    )
    is_candidate = (
        is_toxic & (toxic_counts > clean_penalty + 1)[word_ids] & (not labels.all())
    )
    candidates, word_ids = np.unique(word_ids[is_candidate], return_inverse=True)
    purity = 1 - clean_penalty[candidates] / toxic_counts[candidates]
    text_ids = text_ids[is_candidate]
    weights = np.ones(len(labels))
    selected = []
    while len(selected) < min(max_words, len(candidates)):
        gains = np.bincount(word_ids, weights[text_ids]) * purity
        gains[selected] = 0
        if gains.max() <= 1:
            break
        selected.append(gains.argmax())
        weights[text_ids[word_ids == selected[-1]]] *= _EXPLAINED_THRESHOLD
    return candidates[selected], clean_counts > 0


def _obfuscate_words(
    vocabulary: pa.Array,
    suspect_ids: np.ndarray,
    is_clean: np.ndarray,
    num_variants: int,
    rng: np.random.Generator,
) -> pa.Array:
    """Return suspect word variants with a doubled letter or inserted zero, excluding clean words."""
    variants = [
        word[:pos] + rng.choice([word[pos - 1], "0"]) + word[pos:]
        for word in vocabulary.take(suspect_ids).to_pylist()
        if len(word) > 1
        for pos in rng.integers(1, len(word), num_variants)
    ]
    variants = pa.array(variants, vocabulary.type)
    return variants.filter(pc.invert(pc.is_in(variants, vocabulary.filter(is_clean))))


def _compute_kernel_rows(
    sentences: Sentences, sentence_ids: np.ndarray, landmarks: Landmarks
) -> np.ndarray:
    """Compute the kernel matrix between the given sentences and the landmarks."""
    words = sentences.words
    lengths = np.diff(words.offsets)[sentence_ids]
    sentence_words = words.vocabulary.take(
        words.codes[expand_ranges(words.offsets[sentence_ids], lengths)]
    )
    rows = np.zeros((len(sentence_ids), len(landmarks.words)), "f4")
    row_ids = lengths_to_range_ids(lengths)
    offset = 0
    for chunk in landmarks.in_parts(sentence_words):
        chunk_row_ids = row_ids[offset : offset + len(chunk)]
        offset = offset + len(chunk)
        starts = np.flatnonzero(run_start_mask(chunk_row_ids))
        rows[chunk_row_ids[starts]] += np.add.reduceat(chunk, starts)
    return rows


def _platt_scale(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression on the margins, using label smoothing to keep the weights finite."""
    num_toxic = labels.sum()
    targets = np.where(
        labels == 1,
        (num_toxic + 1) / (num_toxic + 2),
        1 / (len(labels) - num_toxic + 2),
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(30):
        predicted = sigmoid(inputs @ weights)
        hessian = (inputs.T * predicted * (1 - predicted)) @ inputs + np.eye(2)
        weights -= np.linalg.solve(hessian, inputs.T @ (predicted - targets))
    return float(weights[0]), float(weights[1])
