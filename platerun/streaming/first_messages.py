"""Stateful deduplication and date tracking per key, at a per-batch cost independent of history size.

``dropDuplicates`` would keep an arbitrary row of a batch, and send a whole retry storm to one
task. An aggregation keeps the earliest row, and each task pre-aggregates before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    current_timestamp,
    lit,
    struct,
    timestamp_seconds,
    to_date,
)

from platerun.schemas import ARRIVAL_COLUMNS


def get_first_messages(
    stream: DataFrame,
    key_columns: Sequence[str],
    seeds: DataFrame | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Return the earliest message per key, emitted in update mode by the batch that contains it.

    Partitions are consumed at different rates, so a later batch can contain an even earlier
    message. That message is also emitted, with the added ``overtakes`` column set to true.

    Args:
        seeds: messages that are treated as already seen and are never emitted.
        extra_aggs: additional aggregates over all of a key's messages.
    """
    value_columns = [
        name for name in stream.columns if name not in (*key_columns, *ARRIVAL_COLUMNS)
    ]
    return (
        _with_batch_timestamp(stream, seeds)
        .groupBy(*key_columns)
        .agg(
            F.min(struct(*ARRIVAL_COLUMNS, "batch", *value_columns)).alias("first"),
            (F.min("batch") != F.max("batch")).alias("overtakes"),
            *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
        )
        .filter(col("first.batch") == _current_batch_timestamp())
        .select(*key_columns, "first.*", "overtakes", *extra_aggs)
        .drop("batch")
    )


def get_dates_for_seen_keys(
    stream: DataFrame, key_columns: Sequence[str], date_column: str, seeds: DataFrame
) -> DataFrame:
    """Return all ``dates`` for each key in the current batch that was previously seen or seeded."""
    return (
        _with_batch_timestamp(stream.select(*key_columns, date_column), seeds)
        .groupBy(*key_columns)
        .agg(
            collect_set(to_date(date_column)).alias("dates"),
            F.min("batch").alias("first_batch"),
            F.max("batch").alias("last_batch"),
        )
        .filter(
            (col("last_batch") == _current_batch_timestamp())
            & (col("first_batch") != _current_batch_timestamp())
        )
        .select("dates")
    )


def _with_batch_timestamp(stream: DataFrame, seeds: DataFrame | None) -> DataFrame:
    stream = stream.withColumn("batch", _current_batch_timestamp())
    if seeds is None:
        return stream
    return stream.unionByName(seeds.withColumn("batch", timestamp_seconds(lit(0))))


def _current_batch_timestamp() -> Column:
    """Return the batch's start time in a streaming query, which is stable across retries."""
    return current_timestamp()
