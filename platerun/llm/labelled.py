"""Shared helpers for document classifiers: size-limited training samples and batch scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)

from platerun.llm.arrays import (
    BATCH_BYTES,
    byte_lengths,
    release_memory,
    releases_memory,
    slice_by_size,
    to_numpy,
    combine_chunks,
)
from platerun.llm.staging import select_id_and_text, stage

Scorer = Callable[[pa.Array], np.ndarray]


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for a training sample. Texts that don't fit are skipped, never truncated."""

    rows_per_label: int = 2500
    bytes_per_label: int = 12 * 2**20
    seed: int = 0


@releases_memory
def training_sample(
    docs: DataFrame, labels: DataFrame, label: str, bounds: SampleLimits
) -> tuple[pa.Array, np.ndarray]:
    """Sample texts and their labels deterministically, using a hash of the document id.

    Only labels 0 and 1 are used, and an id with both is labelled 1. Labels without a document are
    ignored. For duplicate ids the maximum text is used, and a null text becomes an empty string.
    """
    docs = select_id_and_text(docs)
    labels = (
        labels.select(
            col("doc_id").cast("long"), col(label).try_cast("int").alias("label")
        )
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .withColumn("draw", xxhash64(lit(bounds.seed), "doc_id"))
    )
    negative, positive = (
        labels.filter(col("label") == label_value)
        .orderBy("draw")
        .limit(bounds.rows_per_label)
        for label_value in (0, 1)
    )
    candidates = stage(
        docs.join(broadcast(negative.unionByName(positive)), "doc_id")
        .groupBy("draw", "label")
        .agg(coalesce(F.max("text"), lit("")).alias("text")),
        "sample",
    )
    sizes = candidates.select("draw", "label", octet_length("text")).collect()
    remaining_bytes = [bounds.bytes_per_label] * 2
    excluded_keys = []
    for sample_key, label_value, size in sorted(sizes):
        if size <= remaining_bytes[label_value]:
            remaining_bytes[label_value] -= size
        else:
            excluded_keys.append(sample_key)
    sample = (
        candidates.filter(~col("draw").isin(excluded_keys)).toArrow().sort_by("draw")
    )
    return combine_chunks(sample["text"]), to_numpy(sample["label"])


def score_column(text: Column | str, scorer_factory: Callable[[], Scorer]) -> Column:
    """Score whole texts in batches of bounded size. Each task calls ``scorer_factory`` once."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = scorer_factory()
        for texts in batches:
            slices = slice_by_size(byte_lengths(texts), BATCH_BYTES)
            yield pa.array(
                np.concatenate([[], *(scorer(texts[rows]) for rows in slices)])
            )
        release_memory()

    return score(text)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of label 1, with add-one (Laplace) smoothing."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
