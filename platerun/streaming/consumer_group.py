"""Offset tracking for a named consumer group, stored in a table so that no broker is required."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit

from platerun.operators.skew import salted_join
from platerun.outputs import Outputs
from platerun.schemas import LONG, TEXT, TableSpec, build_schema
from platerun.sinks.parquet_table import DELETED_COLUMN
from platerun.streaming.consumer import MicroBatch
from platerun.workspace import materialize

CONSUMER_OFFSETS = TableSpec(
    "consumer_offsets",
    build_schema(group_id=TEXT, msg_partition=LONG, committed_offset=LONG),
    key=("group_id", "msg_partition"),
)


def read_committed_offsets(outputs: Outputs, before: str | None = None) -> DataFrame:
    """Read the configured group's next offset for each partition it has consumed from."""
    offsets = outputs.parquet_table(CONSUMER_OFFSETS).read(before)
    return offsets.filter(col("group_id") == outputs.config.consumer_group).drop(
        "group_id"
    )


def commit_offsets(outputs: Outputs, batch: MicroBatch) -> None:
    """Commit a batch's offsets. A checkpoint's first batch discards the group's previous offsets."""
    batch_offsets = batch.messages.selectExpr(
        "msg_partition", "msg_offset + 1 AS committed_offset"
    )
    previous_offsets = read_committed_offsets(outputs, before=batch.tag)
    if batch.number == 0:
        previous_offsets = previous_offsets.withColumn("committed_offset", lit(None))
    offsets = (
        batch_offsets.unionByName(previous_offsets)
        .groupBy(lit(outputs.config.consumer_group).alias("group_id"), "msg_partition")
        .agg(F.max("committed_offset").alias("committed_offset"))
        .withColumn(DELETED_COLUMN, isnull("committed_offset"))
    )
    outputs.parquet_table(CONSUMER_OFFSETS).upsert(offsets, batch.tag)


def compute_group_lag(outputs: Outputs, messages: DataFrame) -> DataFrame:
    """Compute the configured group's consumer lag per partition, relative to ``messages``.

    ``offset_lag`` is measured in offsets, which can have gaps; ``pending_count`` counts messages.
    """
    committed_offsets = materialize(read_committed_offsets(outputs), "offsets")
    positions = messages.select("msg_partition", "msg_offset", "msg_time")
    is_pending = "committed_offset IS NULL OR msg_offset >= committed_offset"
    agg_exprs = (
        "max(committed_offset) AS committed_offset",
        "max(msg_offset) + 1 AS end_offset",
        "max(msg_offset) + 1 - coalesce(max(committed_offset), min(msg_offset)) AS offset_lag",
        f"count_if({is_pending}) AS pending_count",
        f"min(msg_time) FILTER (WHERE {is_pending}) AS oldest_pending_time",
    )
    return (
        salted_join(positions, committed_offsets, ["msg_partition"], "left")
        .groupBy("msg_partition", lit(outputs.config.consumer_group).alias("group_id"))
        .agg(*map(expr, agg_exprs))
    )
