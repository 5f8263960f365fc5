"""Tests for substring deduplication and its suffix index against brute-force references."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platerun.llm.burrows_wheeler import (
    build_lcp_array,
    build_suffix_array,
    compute_substring_classes,
)
from platerun.llm.repeated_passages import SubstringDeduplicator
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, mutate_text, generate_text

small_alphabet_bytes = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=120).map(bytes)


def brute_force_dedup_passages(rows, min_length):
    seen = set()
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                removal_mask[start : start + min_length] = b"\1" * min_length
            seen.add(window)
        deduped_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        digest = hashlib.sha256(deduped_bytes).hexdigest()
        yield doc_id, len(data), sum(removal_mask), len(
            spans
        ), digest, spans, deduped_bytes


@settings(deadline=None, database=None)
@given(small_alphabet_bytes, st.integers(1, 20))
def test_lcp_array_matches_sorted_suffixes_up_to_limit(data, limit):
    symbols = np.array([byte + 1 for byte in data] + [0], np.uint16)
    suffixes = sorted(data[start:] for start in range(len(data) + 1))
    expected = [
        min(len(os.path.commonprefix(pair)), limit)
        for pair in zip(suffixes, suffixes[1:])
    ]
    bwt = symbols[build_suffix_array(symbols, limit) - 1]
    assert build_lcp_array(bwt, limit).tolist() == [-1, *expected]


@settings(deadline=None, database=None)
@given(small_alphabet_bytes, st.integers(1, 4), st.integers(1, 40))
def test_positions_share_class_iff_substrings_are_equal(part, repeats, length):
    data = part * repeats
    classes = compute_substring_classes(np.frombuffer(data, np.uint8), length)
    pairs = {(data[n : n + length], classes[n]) for n in range(len(data) - length + 1)}
    assert len(pairs) == len(dict(pairs)) == len({class_id for _, class_id in pairs})


@pytest.mark.parametrize(
    "remover",
    [
        SubstringDeduplicator(),
        SubstringDeduplicator(100, 2, 1),
        SubstringDeduplicator(7, 3, 4),
    ],
    ids=repr,
)
def test_removes_all_but_first_occurrence(spark, remover):
    rng = random.Random(8)
    template = generate_text(rng, 150)
    long_text = generate_text(rng, 9000)
    texts = [mutate_text(rng, template, rng.randint(0, 5)) for _ in range(45)]
    texts += [
        generate_text(rng, 9) + template[:size] + generate_text(rng, 9)
        for size in range(85, 125)
    ]
    texts += [
        long_text,
        long_text[:60],
        long_text[60:120],
        long_text[-99:],
        long_text[-100:],
        f"{long_text[5000:]}!{long_text[:300]}",
    ]
    texts += [*EDGE_CASE_TEXTS, "a" * 700, "ab" * 300, "🍜" * 26, "🍝" + "🍜" * 40]
    rows = list(zip(rng.sample(range(-(2**62), 2**62, 2**40), len(texts)), texts))
    actual = sorted(remover.remove(documents(spark, rows)).collect())
    assert actual == list(brute_force_dedup_passages(rows, remover.min_length))


def test_returns_one_row_per_doc_id_and_handles_empty_corpus(spark):
    rows = [(1, "abcdef"), (1, "abcdef"), (1, None), (None, "abcdef"), (2, "xabcd")]
    result_df = (
        SubstringDeduplicator(4).remove(documents(spark, rows)).select("doc_id", "kept")
    )
    assert sorted(result_df.collect()) == [(1, b"abcdef"), (2, b"x")]
    assert SubstringDeduplicator().remove(documents(spark, [])).count() == 0
