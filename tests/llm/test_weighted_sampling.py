"""Tests for fingerprint similarity estimates against exact generalised Jaccard similarity."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from platerun.llm.weighted_sampling import fingerprint_texts, fingerprint_similarity
from tests.comparing import get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, mutate_text, generate_text


def compute_fingerprints(spark, texts, **options):
    fingerprints_by_id = dict(
        fingerprint_texts(documents(spark, enumerate(texts)), **options).collect()
    )
    return [fingerprints_by_id[n] for n in range(len(texts))]


def generalised_jaccard(first, second):
    a = Counter(first.split())
    b = Counter(second.split())
    return (a & b).total() / (a | b).total()


def test_collision_rate_approximates_generalised_jaccard(spark):
    rng, num_samples = random.Random(1), 2000
    text = generate_text(rng, 300)
    pairs = [
        ("a " * 10, "a " * 3),
        ("a " * 40 + "b", "a " + "b " * 40),
        ("a a b", "a b b c"),
        ("a b c", "d e"),
        (text, mutate_text(rng, text, 60)),
        (text, f"{text} {text}"),
    ]
    fingerprints = compute_fingerprints(
        spark, [text for pair in pairs for text in pair], samples=num_samples
    )
    pairs_df = spark.createDataFrame(
        zip(fingerprints[::2], fingerprints[1::2]), "a string, b string"
    )
    estimates = pairs_df.select(fingerprint_similarity(col("a"), col("b"))).collect()
    for pair, (estimate,) in zip(pairs, estimates, strict=True):
        exact = generalised_jaccard(*pair)
        assert estimate == pytest.approx(
            exact, abs=4 * math.sqrt(exact * (1 - exact) / num_samples)
        )


def test_fingerprint_depends_only_on_full_bag_of_words(spark):
    long_text = generate_text(random.Random(2), 30_000)
    texts = [
        "b A a",
        "a\na\tB ",
        "a b b",
        long_text,
        long_text + " tail" * 30_000,
        *EDGE_CASE_TEXTS,
    ]
    fingerprints = compute_fingerprints(spark, texts)
    assert (
        fingerprints[0] == fingerprints[1] != fingerprints[2]
        and fingerprints[3] != fingerprints[4]
    )
    assert (
        fingerprints[5:8] == ["0" * 512] * 3
        and len(set(fingerprints[7:])) == len(EDGE_CASE_TEXTS) - 2
    )


def test_deduplicates_identical_rows_but_keeps_distinct_texts_per_key(spark):
    rows = [(1, "x y"), (1, "x y"), (1, "z"), (None, "x y")]
    actual = fingerprint_texts(documents(spark, rows), samples=5).collect()
    assert Counter(row.doc_id for row in actual) == {1: 2, None: 1}
    assert sorted(Counter(row.fingerprint for row in actual).values()) == [1, 2]
    assert fingerprint_texts(documents(spark, [])).count() == 0


def test_terms_are_sampled_before_any_shuffle(spark, assert_native):
    result_df = fingerprint_texts(documents(spark, [(1, "x")]))
    assert_native(result_df)
    assert "partial_min" in get_physical_plan(result_df).rpartition("Exchange")[2]
