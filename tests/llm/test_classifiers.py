"""Tests for both classifiers on held-out labels and edge cases. Toxic examples are synthetic."""

from __future__ import annotations

import random
import zlib
from statistics import fmean

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from platerun.llm import plans
from platerun.llm.labelled import SampleLimits, training_sample
from platerun.llm.quality import QualityClassifier, SubwordFeatures
from platerun.llm.toxicity import ToxicityClassifier
from tests.comparing import get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.samples import create_dataframe, read_rows

INSULTS = ("nitwit", "dunderhead", "worthless", "scoundrel")
CLASSIFIERS = (QualityClassifier, ToxicityClassifier)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def toxicity():
    rng = random.Random(18)
    clean = [generate_text(rng, 9) for _ in range(400)] + [
        "it is worth a head start"
    ] * 3
    toxic = [
        f"{generate_text(rng, 4)} {insult} {generate_text(rng, 4)}"
        for insult in INSULTS * 20
    ]
    labels = np.array([0] * len(clean) + [1] * len(toxic))
    scorer = ToxicityClassifier.from_examples(pa.array(clean + toxic), labels).scorer()
    return lambda *texts: scorer(pa.array(texts, pa.string()))


@pytest.mark.parametrize(
    ("plan", "label", "threshold", "least_recall"),
    [
        (plans.quality_scores, "quality", 0.7, 0.95),
        (plans.toxicity_scores, "toxic", 0.3, 0.8),
    ],
)
def test_meets_min_recall_on_held_out_labels(
    spark, sample_tables, plan, label, threshold, least_recall
):
    rows = plan(spark, str(sample_tables / "sf0.1")).collect()
    true_labels = {
        row["doc_id"]: row[label]
        for row in read_rows(sample_tables / "sf0.1", "labels")
    }
    assert (
        len(rows)
        == pq.read_metadata(sample_tables / "sf0.1/documents.parquet").num_rows
    )
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1 for row in rows
    )
    assert all(row.predicted == (row.score >= threshold) for row in rows)
    for class_label, min_recall in ((0, 0.95), (1, least_recall)):
        eval_rows = [
            row
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == class_label
        ]
        assert fmean(row.predicted == class_label for row in eval_rows) >= min_recall


@pytest.mark.parametrize("plan", [plans.quality_scores, plans.toxicity_scores])
def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, sample_tables, tmp_path, plan
):
    original_dir = sample_tables / "sf0.001"
    flipped_labels = [
        row
        | {
            name: 1 - row[name]
            for name in ("quality", "toxic")
            if is_held_out(row["doc_id"])
        }
        for row in read_rows(original_dir, "labels")
    ]
    docs = [
        row | {"lang": "?", "source": "?"}
        for row in read_rows(original_dir, "documents")
    ]
    for name, rows in (("labels", flipped_labels), ("documents", docs)):
        pq.write_table(pa.Table.from_pylist(rows[::-1]), tmp_path / f"{name}.parquet")
    first_run, second_run = (
        sorted(plan(spark, str(input_dir)).collect())
        for input_dir in (original_dir, tmp_path)
    )
    assert [row.score for row in first_run] == pytest.approx(
        [row.score for row in second_run]
    )


@pytest.mark.parametrize("classifier", CLASSIFIERS)
@pytest.mark.parametrize("values", [(), (1, 1), (0, 1, None, 7)])
def test_scores_every_row_with_degenerate_or_invalid_labels(spark, classifier, values):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "x" * 100_000, "a " * 50_000]),
        (3, "one"),
        (None, "one"),
    ]
    docs_df = documents(spark, rows)
    labels_df = create_dataframe(spark, "doc_id long, mark int", enumerate(values * 3))
    score_col = classifier.fit(docs_df, labels_df, "mark").score("text")
    scores = [value for (value,) in docs_df.select(score_col).collect()]
    assert len(scores) == len(rows) and all(0 <= value <= 1 for value in scores)
    assert scores[0] == scores[1] and scores[3] == pytest.approx(scores[-1])
    assert len(set(values)) > 1 or len(set(scores)) == 1
    assert "Exchange" not in get_physical_plan(docs_df.select(score_col))
    assert documents(spark, []).select(score_col).collect() == []


def test_training_sample_respects_limits_without_truncating_texts(spark):
    docs_df = documents(spark, [(n, "x" * (10 if n % 2 else 1000)) for n in range(100)])
    labels_df = create_dataframe(
        spark, "doc_id long, mark int", [(n, n % 2) for n in range(1000)]
    )
    texts, labels = training_sample(docs_df, labels_df, "mark", SampleLimits(20, 3500))
    assert (
        sorted(zip(labels, map(len, texts.to_pylist())))
        == [(0, 1000)] * 3 + [(1, 10)] * 20
    )


def test_scoring_uses_same_features_as_training():
    features = SubwordFeatures(buckets=997)
    texts = pa.array([*EDGE_CASE_TEXTS, "so so so good"])
    weights = np.random.default_rng(19).standard_normal(997)
    expected = [
        frequencies @ weights[indices]
        for indices, frequencies in features.of_texts(texts)
    ]
    assert features.mean_weights(texts, weights) == pytest.approx(expected, abs=1e-6)


def test_flags_obfuscated_insults_but_not_benign_substrings(toxicity):
    obfuscated = ["NITWIT!", "n i t w i t", "n.i.t.w.i.t", "dunder-head"]
    obfuscated += ["dunderrhead", "worthxless"]
    assert toxicity(*(f"baten {word} sari" for word in obfuscated)).min() >= 0.3
    assert (
        toxicity(
            "worth a head", "a round wit", generate_text(random.Random(20), 5000), None
        ).max()
        < 0.3
    )


def test_flags_single_insult_in_long_text(toxicity):
    text = generate_text(random.Random(21), 20_000)
    assert toxicity(f"{text} scoundrel", f"{text.replace('.', '')} nitwit").min() > 0.8
