"""Weighted MinHash fingerprints using improved consistent weighted sampling (Ioffe, 2010).

Each text is a bag of lowercase words weighted by term frequency. The probability that two texts
produce the same sample is exactly their generalized Jaccard similarity: the sum of the minimum
weights divided by the sum of the maximum weights.

The implementation uses only Spark expressions. Terms are counted within each row and sampled
during map-side partial aggregation, so only completed signatures are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_size,
    col,
    explode,
    expr,
    lit,
    lower,
    nvl2,
    octet_length,
    regexp_extract_all,
    sort_array,
    transform,
    xxhash64,
    zip_with,
)

from platerun.llm.words import WORD_PATTERN

_DIGITS_PER_SAMPLE = 8
# Draw samples in small groups (lanes), since the JVM won't JIT-compile a method drawing them all.
_SAMPLES_PER_LANE = 16
# The minimum is exponentially distributed and exceeds this multiple of its mean once in 10^13 samples.
_PRUNING_THRESHOLD = 30


def fingerprint_texts(
    docs: DataFrame, key: Sequence[str] = ("doc_id",), samples: int = 64, seed: int = 0
) -> DataFrame:
    """Return the ``key`` columns and a hexadecimal ``fingerprint`` of each full ``text``.

    Null, empty or blank text gets an all-zero fingerprint. Rows are deduplicated by key and text,
    so different texts with the same key, including a null key, each produce a row.

    Args:
        samples: number of samples per fingerprint. The standard error of
            ``fingerprint_similarity`` is at most ``0.5 / sqrt(samples)``.
    """
    key_aliases = [f"key_{i}" for i in range(len(key))]
    df = docs.select(*key, col("text").cast("string")).toDF(*key_aliases, "text")
    lanes = lit(list(range(math.ceil(samples / _SAMPLES_PER_LANE))))
    terms_df = _term_frequencies(df, key_aliases).withColumn("lane", explode(lanes))
    terms_df = terms_df.withColumn("stream", xxhash64(lit(seed), "lane", "term"))
    min_values = [
        F.min(_weighted_minhash_value(sample_index))
        for sample_index in range(_SAMPLES_PER_LANE)
    ]
    # The minimum value identifies the sampled point, so its hash can represent the sample.
    hashes = array(*[nvl2(value, F.hash(value), lit(0)) for value in min_values])
    hex_sql = f"""
        transform(
            slice(flatten(sort_array(collect_list(struct(lane, hashes))).hashes), 1, {samples}),
            hash -> lpad(hex(hash & {2**32 - 1}L), {_DIGITS_PER_SAMPLE}, '0'))"""
    return (
        terms_df.groupBy(*key_aliases, "text_hash", "lane")
        .agg(hashes.alias("hashes"))
        .groupBy(*key_aliases, "text_hash")
        .agg(lower(array_join(expr(hex_sql), "")))
        .drop("text_hash")
        .toDF(*key, "fingerprint")
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null if either is null."""
    samples = [
        regexp_extract_all(fingerprint, lit(f".{{{_DIGITS_PER_SAMPLE}}}"), 0)
        for fingerprint in (left, right)
    ]
    matches = array_remove(zip_with(*samples, lambda a, b: a == b), False)
    return array_size(matches) * _DIGITS_PER_SAMPLE / octet_length(left)


def _term_frequencies(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per distinct word in each text, with its hash and count (nulls if no words)."""
    words = regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0)
    terms = sort_array(transform(words, lambda word: xxhash64(word)))
    run_ends = "transform(terms, (term, i) -> if(term = get(terms, i + 1), 0, i + 1))"
    return (
        df.select(*key, xxhash64("text").alias("text_hash"), terms.alias("terms"))
        .withColumn("ends", array_remove(expr(run_ends), 0))
        .selectExpr("*", "posexplode_outer(ends) AS (run, end)")
        .selectExpr(
            *key,
            "text_hash",
            "get(terms, end - 1) AS term",
            "double(end - coalesce(get(ends, run - 1), 0)) AS weight",
            f"{_PRUNING_THRESHOLD}D / greatest(array_size(terms), 1) AS hopeless",
        )
    )


def _weighted_minhash_value(sample_index: int) -> Column:
    """Return a weighted term's value ``a`` for one sample. The term with the minimum is selected.

    The method draws r and c from Gamma(2, 1) and a uniform b, and sets t = floor(ln(w) / r + b)
    and a = c / exp(r (t - b + 1)). With four uniform draws, r = -ln(u1 u2), c = -ln(u3 u4) and
    b = -ln(u1) / r have exactly those distributions and are independent. Then a = c u2 (u1 u2)^t,
    and t is zero whenever w u2 < 1. Terms whose lower bound reaches the pruning threshold are
    skipped without evaluating any logarithms.
    """
    u2, u3, u1, u4 = (
        f"(((xxhash64(stream ^ {2 * sample_index + draw}L) >> {shift} & {2**32 - 1}L) + 0.5D)"
        f" * {2.0**-32}D)"
        for draw in (0, 1)
        for shift in (0, 32)
    )
    lower_bound = f"(1 - {u3}) * {u2} * if(weight * {u2} < 1, 1D, {u1} / weight)"
    scale_factor = f"exp(ln({u1} * {u2}) * floor(ln({u1} / weight) / ln({u1} * {u2})))"
    value = f"-ln({u3} * {u4}) * {u2} * if(weight * {u2} < 1, 1D, {scale_factor})"
    return expr(f"CASE WHEN {lower_bound} < hopeless THEN {value} END")
