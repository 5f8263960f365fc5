"""Hot key detection and salted joins for skewed data.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle.
Here the lookup side is usually an aggregation, so hot keys are detected and salted explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# A key with up to this many rows is never split.
MIN_CHUNK_ROWS_SETTING = "spark.platerun.minPieceRows"
_DEFAULT_MIN_CHUNK_ROWS = 10_000
_CHUNKS_PER_PARTITION = 4
_SAMPLES_PER_CHUNK = 32

_SALT_COLUMN = "_salt"


class ChunkSample(NamedTuple):
    """A sample in which ``per_piece`` rows represent one *chunk*, the target maximum per task."""

    rows: DataFrame
    per_piece: int


def sample_chunks(df: DataFrame) -> ChunkSample | None:
    """Count and sample ``df``, returning None if it fits in a single chunk.

    The sample size scales with the number of shuffle partitions, not the row count. The sample is
    used only for load balancing; no result is computed from it.
    """
    min_chunk_rows = df.sparkSession.conf.get(
        MIN_CHUNK_ROWS_SETTING, str(_DEFAULT_MIN_CHUNK_ROWS)
    )
    row_count = df.count()
    chunk_rows = max(
        row_count // (_CHUNKS_PER_PARTITION * _get_shuffle_partitions(df)),
        int(min_chunk_rows),
    )
    if row_count <= chunk_rows:
        return None
    samples_per_chunk = min(_SAMPLES_PER_CHUNK, chunk_rows)
    return ChunkSample(
        df.sample(samples_per_chunk / chunk_rows, seed=0), samples_per_chunk
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Compute ``df.join(lookup_df, key, how)``, salting hot keys to handle skew in ``df``.

    A hot key's rows are salted with a hash of their columns and partition ID. This distributes
    even exact duplicates and is deterministic across task retries. ``lookup_df`` must have few
    rows per key, as its hot key rows are replicated for every salt. If Spark already estimates
    ``lookup_df`` to be small enough to broadcast, skew is harmless and ``df`` isn't sampled.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        skewed_like: a DataFrame to sample for hot keys instead, if ``df`` is expensive to scan.
    """
    if _will_be_broadcast(lookup_df):
        return df.join(lookup_df, list(key), how)
    key_hash = xxhash64(*[col(name).try_cast(df.schema[name].dataType) for name in key])
    hot_key_hashes = _find_hot_key_hashes(
        df if skewed_like is None else skewed_like, key_hash
    )
    if not hot_key_hashes:
        return df.join(lookup_df, list(key), how)
    num_salts = when(
        key_hash.isin(hot_key_hashes), _get_shuffle_partitions(df)
    ).otherwise(1)
    salted_df = df.withColumn(
        _SALT_COLUMN, pmod(F.hash(spark_partition_id(), *df.columns), num_salts)
    )
    replicated_df = lookup_df.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*key, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def _will_be_broadcast(lookup_df: DataFrame) -> bool:
    """Check the estimated size against the session's broadcast threshold, as the planner does."""
    estimated_bytes = (
        lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    sql_conf = lookup_df.sparkSession._jsparkSession.sessionState().conf()
    return int(str(estimated_bytes)) <= sql_conf.autoBroadcastJoinThreshold()


def _find_hot_key_hashes(df: DataFrame, key_hash: Column) -> list[int]:
    """Return the hashes of keys that fill a chunk. There are at most a few per shuffle partition."""
    sample = sample_chunks(df)
    if sample is None:
        return []
    counts_df = sample.rows.groupBy(key_hash.alias("key_hash")).count()
    return [
        row.key_hash
        for row in counts_df.filter(col("count") >= sample.per_piece).collect()
    ]


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
