"""Batch jobs that merge topic messages into an existing order table or index."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, when

from platerun.jobs.intake import take_in
from platerun.operators.versions import compare_with_existing, to_order_table_rows
from platerun.outputs import Outputs
from platerun.schemas import (
    DELIVERY_INFORMATION,
    ORDER_DETAIL_COLUMNS,
    TEXT,
    TableSpec,
    build_schema,
)
from platerun.sinks.parquet_table import Days
from platerun.workspace import cached

MERGE_LOG = TableSpec(
    "merge_log", build_schema(delivery_id=TEXT, merge_action=TEXT), ("delivery_id",)
)


def compare_with_order_table(
    outputs: Outputs,
    orders: DataFrame,
    batch_tag: str | None = None,
    days: Days | None = None,
) -> DataFrame:
    """Compare the latest order per ID with the order table as it was before ``batch_tag``.

    See ``compare_with_existing`` for the result. If given, ``days`` limits the scan and must
    include every date that the IDs have had in the table.
    """
    table = outputs.parquet_table(DELIVERY_INFORMATION)
    existing_rows = table.read_keys(
        orders.select("delivery_id"), before=batch_tag, days=days
    )
    return compare_with_existing(
        to_order_table_rows(orders), existing_rows, DELIVERY_INFORMATION
    )


def upsert_messages(outputs: Outputs, messages: DataFrame) -> None:
    """Upsert the latest accepted message per ID without reading the existing rows."""
    orders, quarantine_writes, batch_tag = take_in(outputs, messages)
    outputs.write(
        [
            *outputs.order_writes([DELIVERY_INFORMATION], orders, None, batch_tag),
            *quarantine_writes,
        ]
    )


def merge_messages(outputs: Outputs, messages: DataFrame) -> None:
    """Upsert the latest accepted message per ID and log it as inserted, updated or unchanged.

    Only the merged rows are written; existing data isn't rewritten. Messages that were already
    applied are skipped, so the merge is idempotent for both the table and the log.
    """
    orders, quarantine_writes, _ = take_in(outputs, messages)
    is_unchanged_sql = " AND ".join(
        f"{name} <=> held.{name}" for name in ORDER_DETAIL_COLUMNS
    )
    action = (
        when(isnull("held"), "inserted")
        .when(expr(is_unchanged_sql), "unchanged")
        .otherwise("updated")
    )
    rows_to_upsert = compare_with_order_table(outputs, orders).filter("wins")
    with cached(
        rows_to_upsert.withColumn("merge_action", action).drop("held")
    ) as merged_rows:
        # Write the log first: once the table has the rows, a rerun would find nothing to log.
        outputs.write(
            [
                partial(outputs.parquet_table(MERGE_LOG).upsert, merged_rows),
                *quarantine_writes,
            ]
        )
        outputs.write(
            [partial(outputs.parquet_table(DELIVERY_INFORMATION).upsert, merged_rows)]
        )


def orders_with_merge_action(outputs: Outputs) -> DataFrame:
    """Return the order table with each row's latest merge action, defaulting to ``kept``."""
    orders_with_log = outputs.read(DELIVERY_INFORMATION).join(
        outputs.read(MERGE_LOG), "delivery_id", "left"
    )
    action_sql = "coalesce(merge_action, 'kept') AS merge_action"
    return orders_with_log.selectExpr("delivery_id", *ORDER_DETAIL_COLUMNS, action_sql)


def index_messages(outputs: Outputs, messages: DataFrame) -> None:
    """Create documents for new IDs only, recording every other accepted message as a conflict."""
    orders, quarantine_writes, batch_tag = take_in(outputs, messages)
    index = outputs.index()
    index.create()
    outputs.write([partial(index.add, orders, batch_tag), *quarantine_writes])
