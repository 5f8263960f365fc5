"""Batch jobs that rebuild outputs from the retained topic or the order table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from platerun.config import JobConfig
from platerun.jobs.intake import take_in
from platerun.operators import totals
from platerun.operators.changelog import build_order_versions
from platerun.operators.documents import to_documents
from platerun.outputs import Outputs
from platerun.schemas import (
    DECODED_DETAILS_SCHEMA,
    DELIVERY_INDEX,
    DELIVERY_INFORMATION,
    INT,
    LONG,
    ORDER_OUTPUTS,
    REJECTS,
    STORED_ORDER_SCHEMA,
    TEXT,
    TOTALS_TABLES,
    TIMESTAMP_NTZ,
    TableSpec,
    build_schema,
)
from platerun.sinks.writes import RetryPolicy, run_writes
from platerun.sources.tables import stored_deliveries
from platerun.workspace import cached, materialize

UNDATED_ORDERS = TableSpec("undated_orders", STORED_ORDER_SCHEMA, key=("delivery_id",))
ORDER_HISTORY = TableSpec(
    "order_history",
    build_schema(
        build_schema(delivery_id=TEXT, version_no=INT),
        build_schema(
            valid_from=TIMESTAMP_NTZ, valid_to=TIMESTAMP_NTZ, message_count=LONG
        ),
        DECODED_DETAILS_SCHEMA,
    ),
    key=("delivery_id", "version_no"),
)


def backfill_from_topic(spark: SparkSession, config: JobConfig) -> Outputs:
    """Idempotently backfill all the streaming job's outputs from the whole topic.

    As in the stream, the totals include recovered orders and, on a warm start, stored orders.
    """
    outputs = Outputs(spark, config)
    outputs.create([*ORDER_OUTPUTS, REJECTS])
    orders, quarantine_writes, batch_tag = take_in(outputs, config.topic.read(spark))
    amounts = get_counted_amounts(orders, config)
    recovered_table = outputs.parquet_table(totals.RECOVERED_TOTALS)
    if not recovered_table.is_unwritten():
        amounts = amounts.unionByName(recovered_table.read())

    def write_totals() -> None:
        with cached(totals.sum_by_key(amounts)) as totals_by_key:
            (checksum,) = totals_by_key.selectExpr("hex(bit_xor(xxhash64(*)))").first()
            writes = outputs.order_writes(
                TOTALS_TABLES, orders, totals_by_key, f"totals.{checksum or 0}"
            )
            run_writes(spark, writes, RetryPolicy(retries=0))

    order_writes = outputs.order_writes(
        [DELIVERY_INFORMATION, DELIVERY_INDEX], orders, None, batch_tag
    )
    outputs.write([write_totals, *order_writes, *quarantine_writes])
    return outputs


def get_counted_amounts(orders: DataFrame, config: JobConfig) -> DataFrame:
    """Return the keyed amounts a stream counts: ``orders``, plus stored orders on a warm start."""
    amounts = totals.to_keyed_amounts(orders)
    if not config.warm_start:
        return amounts
    stored_orders = stored_deliveries(orders.sparkSession, config.require_input_dir())
    return amounts.unionByName(totals.to_keyed_amounts(stored_orders))


def rebuild_totals(outputs: Outputs, stored_orders: DataFrame) -> None:
    """Recompute and overwrite the three Parquet totals tables with one scan of an order table."""
    totals_by_key = materialize(
        totals.sum_by_key(totals.to_keyed_amounts(stored_orders)), "totals"
    )
    outputs.write(
        partial(
            outputs.parquet_table(spec).replace,
            totals.select_table_rows(spec, totals_by_key),
        )
        for spec in TOTALS_TABLES
    )


def rebuild_history(outputs: Outputs, orders: DataFrame) -> None:
    """Rebuild the history table, which keeps the versions that the order table overwrites."""
    outputs.parquet_table(ORDER_HISTORY).replace(build_order_versions(orders))


def backfill_index(outputs: Outputs, stored_orders: DataFrame) -> DataFrame:
    """Insert the documents missing from the Parquet index and return them.

    Documents require a date, so orders without one are written to ``undated_orders`` instead.
    """
    index = outputs.parquet_table(DELIVERY_INDEX)
    indexed_ids = index.read(columns=["doc_id"]).toDF("delivery_id")
    dated_orders = stored_orders.filter("delivery_date IS NOT NULL")
    outputs.upsert_few(UNDATED_ORDERS, stored_orders.filter("delivery_date IS NULL"))
    return index.upsert(
        to_documents(dated_orders.join(indexed_ids, "delivery_id", "left_anti"))
    )
