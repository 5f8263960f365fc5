"""Tests for per-source mixture targets and the rounding of copy counts to meet them."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from platerun.llm import mixing
from platerun.llm.mixing import (
    MixtureConfig,
    assign_cyclic_weights,
    mix_sources,
    plan_copies,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.samples import create_dataframe


def make_weights_df(spark, *pairs):
    return create_dataframe(spark, "source string, weight double", pairs)


def redistribute_budget(sizes, weights, budget):
    """Allocate the budget by weight, repeatedly capping sources and redistributing the excess."""
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        scale = (budget - sum(capped_targets.values())) / sum(uncapped_weights.values())
        newly_capped = {
            s: 2 * sizes[s]
            for s, weight in uncapped_weights.items()
            if scale * weight > 2 * sizes[s]
        }
        if not newly_capped:
            return capped_targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


def test_source_totals_are_within_half_a_document_of_target(
    spark, monkeypatch, as_if_large, assert_native
):
    monkeypatch.setattr(mixing, "_FAN_IN_BITS", 3)
    rng = random.Random(3)
    source_names = ["", "B", "a", "b", "é", "𝒛", None]
    sources = rng.choices(source_names, [1, 12, 3, 2, 4, 6, 2], k=900)
    rows = [(n, "w " * rng.randint(0, 40), source) for n, source in enumerate(sources)]
    docs_df = documents(spark, rows)
    result_df = plan_copies(docs_df, assign_cyclic_weights(docs_df, (3, 1, 2)))
    assert_native(result_df)

    rows_by_source = defaultdict(list)
    for row in result_df.collect():
        assert (
            row.size == len(rows[row.doc_id][1].split())
            and row.taken == row.copies * row.size
        )
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    targets = redistribute_budget(
        sizes, dict(zip(source_names, [3, 1, 2] * 3)), 1.5 * sum(sizes.values())
    )
    assert sum(map(len, rows_by_source.values())) == len(rows)
    for source, source_rows in rows_by_source.items():
        sampling_rate = targets[source] / sizes[source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert source_rows[0].target == pytest.approx(targets[source])
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= 20
        assert all(
            abs(row.copies - sampling_rate) < 1 for row in source_rows if row.size
        )


def test_sampling_is_deterministic_and_unbiased_by_document_length(spark):
    docs_df = documents(spark, [(n, "w " * (1 + 30 * (n % 2))) for n in range(3000)])
    weights_df = make_weights_df(spark, ("web", 1.0))
    mixture_config = MixtureConfig(budget=0.3)
    first_run = sorted(plan_copies(docs_df, weights_df, mixture_config).collect())
    assert first_run == sorted(
        plan_copies(docs_df.repartition(5), weights_df, mixture_config).collect()
    )
    for length_group in (first_run[::2], first_run[1::2]):
        assert fmean(row.copies for row in length_group) == pytest.approx(0.3, abs=0.04)


def test_mix_replicates_full_rows_and_handles_edge_cases(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (3, None),
        (None, "x"),
        (9, "y", "unlisted"),
    ]
    rows += [(10, "z", "negative"), (11, "z", None)]
    docs_df = documents(spark, rows)
    weights_df = make_weights_df(
        spark, ("web", 1.0), ("web", 1.0), ("negative", -1.0), (None, 2.0)
    )
    mixed_df = mix_sources(docs_df, weights_df, MixtureConfig(budget=9))
    assert mixed_df.schema.simpleString() == docs_df.schema.simpleString()
    expected_counts = dict.fromkeys([4, 5, 6, 7, None, 11], 2)
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts | {3: 4}


def test_empty_corpus_returns_empty_mix(spark):
    docs_df = documents(spark, [])
    assert mix_sources(docs_df, assign_cyclic_weights(docs_df, [1])).count() == 0
