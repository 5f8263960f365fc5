"""Tests that training memory is bounded and released afterwards. All texts are synthetic."""

from __future__ import annotations

import mmap
import random
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa

from platerun.llm import quality
from platerun.llm.quality import FeatureBags, QualityClassifier, SubwordFeatures


def resident_bytes():
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_peak_memory_per_feature_is_bounded():
    rng = random.Random(23)
    texts = pa.array([rng.randbytes(1500).hex(" ", 3) for _ in range(1000)])
    SubwordFeatures().of_texts(texts[:1])
    tracemalloc.start()
    try:
        bags = SubwordFeatures().of_texts(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 5 * sum(len(indices) for indices, _ in bags)


def test_packed_features_preserve_large_index_gaps_and_counts():
    bags = FeatureBags()
    bags.add(np.repeat([2**30, 0, 255], [70_000, 35_000, 35_000]))
    bags.add(np.zeros(0, np.int32))
    unpacked = [
        (indices.tolist(), frequencies.tolist()) for indices, frequencies in bags
    ]
    assert unpacked == [([0, 255, 2**30], [0.25, 0.25, 0.5]), ([], [])]


def test_fit_releases_working_memory(monkeypatch):
    def fake_from_examples(texts, labels):
        arrays = [np.ones(40_000, np.uint8) for _ in range(2500)]
        # Retain some arrays to fragment the heap so that it cannot shrink automatically.
        return arrays[::-100], resident_bytes()

    monkeypatch.setattr(quality, "training_sample", lambda *_: (None, None))
    monkeypatch.setattr(QualityClassifier, "from_examples", fake_from_examples)
    _, training_rss = QualityClassifier.fit(None, None)
    assert training_rss - resident_bytes() > 75e6
