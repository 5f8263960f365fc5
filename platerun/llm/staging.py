"""Helpers for sizing partitions and materializing intermediate results."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from platerun.operators.ordered_groups import GroupFunction, OrderedGroups
from platerun.session import changed_settings
from platerun.workspace import materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` to shared storage and let Spark clean up the upstream shuffle files."""
    with changed_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, purpose)


def estimate_num_partitions(
    spark: SparkSession, total_size: int, partition_size: int
) -> int:
    """Return the number of partitions needed to stay within ``partition_size``.

    The result is at least the configured shuffle partition count and the default parallelism.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        math.ceil(total_size / partition_size),
        shuffle_partitions,
        spark.sparkContext.defaultParallelism,
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's columns."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def estimate_corpus_bytes(docs: DataFrame) -> int:
    """Estimate the in-memory size of the ids and texts in bytes."""
    return docs.selectExpr(
        "coalesce(sum(coalesce(octet_length(text), 0) + 16L), 0)"
    ).first()[0]


def apply_global_window(
    df: DataFrame, order_by: Sequence[str], **functions: GroupFunction
) -> DataFrame:
    """Apply window functions over a global ordering, distributing large tables across tasks."""
    # Materialize first, since Spark would plan a join on a constant as a nested loop join.
    df = stage(df.withColumn("everything", lit(0)), "ordered")
    global_group = OrderedGroups(df, ["everything"], order_by)
    return global_group.with_columns(df, **functions).drop("everything")
