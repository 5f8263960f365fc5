"""Merge orders recovered from quarantine into the main job's outputs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from platerun.config import JobConfig
from platerun.jobs.backfill import get_counted_amounts
from platerun.jobs.quarantine import RECOVERED_ORDERS, replay_quarantined
from platerun.operators import totals
from platerun.operators.decode import decode_accepted_orders
from platerun.outputs import Outputs
from platerun.schemas import (
    ARRIVAL_SCHEMA,
    DELIVERY_INFORMATION,
    ORDER_OUTPUTS,
    POSITION_COLUMNS,
    TOTALS_TABLES,
    TableSpec,
)
from platerun.streaming.order_stream import OrderStream
from platerun.workspace import materialize

# Tracks the recovered messages that have been written to every output.
APPLIED_MESSAGES = TableSpec("applied_messages", ARRIVAL_SCHEMA, POSITION_COLUMNS)


def apply_recovered(spark: SparkSession, config: JobConfig) -> Outputs:
    """Repair quarantined messages and add their orders to the order table, totals and index.

    Recovered orders retain their original arrival metadata, so they never overwrite a newer
    version, and only new ids create index documents. Their amounts are stored in
    ``recovered_totals``, which the stream adds to the totals it publishes, even after a restart or
    checkpoint loss. All writes use absolute values, so reruns are idempotent. The stream must be
    stopped while this job runs.
    """
    stream = OrderStream(spark, config)
    outputs = stream.outputs
    outputs.create(ORDER_OUTPUTS)
    replay_quarantined(outputs)
    recovered_table, applied_table = map(
        outputs.parquet_table, (RECOVERED_ORDERS, APPLIED_MESSAGES)
    )
    pending_df = recovered_table.read().join(
        applied_table.read(), list(POSITION_COLUMNS), "left_anti"
    )
    pending_df = materialize(pending_df, "recovered")
    if pending_df.isEmpty():
        return outputs

    recovered_totals_table = outputs.parquet_table(totals.RECOVERED_TOTALS)
    recovered_totals_table.replace(
        totals.sum_by_key(totals.to_keyed_amounts(recovered_table.read()))
    )
    combined_totals = totals.add_amounts(
        recovered_totals_table.read(), _get_stream_totals(stream)
    )
    tag = f"recovered.{recovered_table.write_count()}"
    tables = [DELIVERY_INFORMATION, *TOTALS_TABLES]
    writes = outputs.order_writes(
        tables, pending_df, materialize(combined_totals, "totals"), tag
    )
    outputs.write(
        [*writes, partial(outputs.index().add, pending_df, tag, may_overtake=False)]
    )
    outputs.write([partial(applied_table.upsert, pending_df, tag)])
    return outputs


def _get_stream_totals(stream: OrderStream) -> DataFrame:
    """Return the stream's running totals.

    If the stream has never run, the outputs came from a backfill, so recompute from the topic.
    """
    totals_table = stream.running_totals.counted
    config = stream.config
    if not totals_table.is_unwritten():
        return totals_table.read()
    orders = decode_accepted_orders(config.topic.read(stream.spark), config.zone)
    return totals.sum_by_key(get_counted_amounts(orders, config))
