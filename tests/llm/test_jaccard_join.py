"""Tests for the shingle-based Jaccard join against brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from platerun.llm import linking
from platerun.llm.jaccard_join import JaccardJoin
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    mutate_text,
    generate_text,
)


def brute_force_jaccard_join(texts, shingle_size, threshold_percent):
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        num_shingles = max(len(words) - shingle_size + 1, bool(words))
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(num_shingles)
            }
        )
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= threshold_percent * (len(a) + len(b) - len(a & b))
    ]
    degrees = Counter(sum(map(list, edges), []))
    component_ids = find_connected_components(range(len(shingle_sets)), edges)
    return [
        (n, len(shingles), component_ids[n], degrees[n])
        for n, shingles in enumerate(shingle_sets)
    ]


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (1, 50)])
def test_links_and_components_match_brute_force(spark, monkeypatch, width, percent):
    monkeypatch.setattr(linking, "BLOCK_NODES", 16)
    rng = random.Random(width)
    template = generate_text(rng, 120)
    passage = generate_text(rng, 30)
    long_text = generate_text(rng, 20_000)
    chain = [generate_text(rng, 100)]
    for _ in range(25):
        chain.append(mutate_text(rng, chain[-1], 1))
    texts = [mutate_text(rng, template, rng.randint(0, 4)) for _ in range(70)]
    texts += [f"{passage} {generate_text(rng, rng.randint(0, 12))}" for _ in range(50)]
    texts += [
        *chain,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two words",
        long_text,
        mutate_text(rng, long_text, 9).upper(),
    ]
    rng.shuffle(texts)
    result_df = JaccardJoin(width, percent / 100).link(
        documents(spark, enumerate(texts))
    )
    assert sorted(result_df.collect()) == brute_force_jaccard_join(
        texts, width, percent
    )


def test_similarity_threshold_is_inclusive(spark, as_if_large):
    prefix_sizes = zip("aabb", (20, 17, 20, 16))
    texts = [
        " ".join(f"{prefix}{n}" for n in range(size)) for prefix, size in prefix_sizes
    ]
    result_df = JaccardJoin(1, 0.85).link(documents(spark, enumerate(texts)))
    assert [row.component_id for row in sorted(result_df.collect())] == [0, 0, 2, 3]


def test_prefix_extends_only_over_low_frequency_shingles():
    join, low_frequencies = JaccardJoin(), [3] * 20
    assert (
        join.choose_matches(np.array(low_frequencies + [3] * 80), overlap=81)
        == join.max_matches
    )
    assert (
        join.choose_matches(
            np.array(low_frequencies + [3, 3] + [10**6] * 78), overlap=81
        )
        == 3
    )
    assert (
        join.choose_matches(np.array(low_frequencies + [10**6] * 80), overlap=81) == 1
    )


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(random.Random(7), 200)
    rows = [
        (5, text),
        (-2, f"{text} more"),
        (5, text),
        (7, "a"),
        (7, "b"),
        (7, "b"),
        (7, None),
    ]
    docs_df = documents(spark, [*rows, (8, None), (9, ""), (None, text)])
    deduped_df = JaccardJoin().keep_one_per_group(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = {-2: f"{text} more", 7: "b", 8: None, 9: "", None: text}
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(expected.items())


def test_empty_corpus_has_no_links(spark):
    assert JaccardJoin().link(documents(spark, [])).count() == 0
