"""Tests for the subsequence kernel against its definition, and for the SVM trained on it."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from platerun.llm.string_kernel import Landmarks, SubsequenceKernel
from platerun.llm.toxicity import fit_svm

WORDS = ["banana", "bandana", "cabana", "aaaaaa", "née", "국수", "a", ""]


def brute_force_kernel(first, second, kernel):
    vectors = [Counter(), Counter()]
    for vector, word in zip(vectors, (f" {first} ", f" {second} ")):
        for indices in combinations(range(len(word)), kernel.length):
            if (
                gaps := indices[-1] - indices[0] + 1 - kernel.length
            ) <= kernel.max_gaps:
                vector[tuple(word[index] for index in indices)] += kernel.decay**gaps
    dot_product = sum(weight * vectors[1][key] for key, weight in vectors[0].items())
    norm_product = math.prod(math.hypot(*vector.values()) for vector in vectors)
    return (dot_product / norm_product) ** kernel.degree if norm_product else 0


@pytest.mark.parametrize(
    "kernel", [SubsequenceKernel(), SubsequenceKernel(4, 0.5, 5, 1)]
)
def test_kernel_sums_over_all_gapped_subsequences(kernel):
    expected = [
        [brute_force_kernel(word, landmark, kernel) for landmark in WORDS[:6]]
        for word in WORDS
    ]
    actual = Landmarks(pa.array(WORDS[:6]), kernel).matrix(pa.array(WORDS * 900))
    assert actual == pytest.approx(np.array(expected * 900), abs=1e-6)


def test_nystroem_features_reproduce_kernel_on_landmarks():
    landmarks = Landmarks(pa.array(WORDS), SubsequenceKernel())
    kernel_matrix = landmarks.matrix(landmarks.words)
    features = kernel_matrix @ landmarks.nystroem_map()
    assert features @ features.T == pytest.approx(kernel_matrix, abs=1e-5)


def test_svm_finds_max_margin_hyperplane():
    points = np.array([[0.0, 0], [-5, 3], [2, 0], [9, -4]])
    labels = np.array([-1.0, -1, 1, 1])
    assert fit_svm(points, labels, penalty=1e5) == pytest.approx([1, 0, -1], abs=1e-3)
