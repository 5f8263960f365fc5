"""Tests for embedding deduplication against the full cosine similarity matrix."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from platerun.llm import linking
from platerun.llm.binary_codes import HammingIndex, learn_rotation
from platerun.llm.embedding_dedup import EmbeddingDedup
from tests.llm.corpora import find_connected_components
from tests.samples import create_dataframe


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(rng, vectors, cosines):
    """Return random unit vectors with the given cosine similarities to ``vectors``."""
    directions = rng.standard_normal(vectors.shape)
    directions = normalize_vectors(
        directions - vectors * (directions * vectors).sum(1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * directions


def link(spark, rows, **options):
    df = create_dataframe(spark, "vec_id long, embedding array<double>", rows)
    df = df.withColumns(dict.fromkeys(["id", "node", "vector", "kept"], lit("extra")))
    return sorted(EmbeddingDedup(**options).link(df).collect())


@pytest.mark.parametrize("offset", [0, 0.8])
def test_reaches_90_percent_recall_at_threshold_without_false_positives(spark, offset):
    rng = np.random.default_rng(9)
    originals = normalize_vectors(rng.standard_normal((1200, 64)) + offset)
    cosines = np.where(np.arange(1200) % 2, 0.9001, 0.8999)
    vectors = np.vstack([originals, rotate_vectors(rng, originals, cosines)])
    exact_degrees = (vectors @ vectors.T >= 0.9).sum(1) - 1
    actual_degrees = np.array(
        [row.n_links for row in link(spark, enumerate((7 * vectors).tolist()))]
    )
    assert (
        actual_degrees <= exact_degrees
    ).all() and actual_degrees.sum() >= 0.9 * exact_degrees.sum()


def test_finds_all_links_in_dense_clusters(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_NODES", 32)
    rng = np.random.default_rng(10)
    centroids = normalize_vectors(rng.standard_normal((60, 24)))
    near_duplicates = rotate_vectors(
        rng, centroids[[0] * 120 + [1] * 9], np.full(129, 0.995)
    )
    vectors = rng.permutation(
        np.vstack([centroids, near_duplicates, near_duplicates[[5] * 40]])
    )
    is_linked = vectors @ vectors.T >= 0.9
    component_ids = find_connected_components(
        range(len(vectors)), zip(*np.nonzero(is_linked))
    )
    expected = [
        (n, is_linked[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]
    assert link(spark, enumerate(vectors.tolist()), bucket_rows=50) == expected


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    valid_rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (22, [1e-300, 2e-300]),
    ]
    actual = link(
        spark,
        [
            *enumerate(invalid_vectors * 2),
            *valid_rows,
            (23, [-1.0, -2.0]),
            (None, [1.0, 2.0]),
        ],
    )
    singletons = [(n, 0, n, True) for n in (*range(14), 23)]
    assert actual == sorted(
        [*singletons, (20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)]
    )
    assert link(spark, []) == []


def test_learned_rotation_quantizes_better_than_random_and_balances_bits():
    rng = np.random.default_rng(11)
    sample = normalize_vectors(
        rng.standard_normal((600, 16)) * np.geomspace(4, 0.2, 16) + 0.5
    )
    centered = sample - sample.mean(0)
    learned_rotation = learn_rotation(centered, rng)
    random_rotation = np.linalg.qr(rng.random((16, 16)))[0]
    assert np.allclose(learned_rotation @ learned_rotation.T, np.eye(16))
    assert (
        np.abs(centered @ learned_rotation).sum()
        > np.abs(centered @ random_rotation).sum()
    )

    small, large = (
        HammingIndex.fit(sample, count, 0.9, 0.98) for count in (10**3, 10**6)
    )
    assert (
        small.key_bits < large.key_bits
        and min(small.probe_recall, large.probe_recall) >= 0.98
    )
    assert (
        np.abs(np.unpackbits(small.encode(sample)[1], axis=1).mean(0) - 0.5).max() < 0.1
    )
