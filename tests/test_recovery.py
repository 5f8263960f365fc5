"""Tests for order recovery, consumer group offsets and output freshness over historical data."""

from __future__ import annotations

import json
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from platerun.jobs.backfill import backfill_from_topic
from platerun.jobs.recovery import APPLIED_MESSAGES, apply_recovered
from platerun.operators import totals
from platerun.operators.decode import decode_accepted_orders
from platerun.plans import cross_checks, recovery
from platerun.schemas import (
    DELIVERY_INDEX,
    DELIVERY_INFORMATION,
    INDEX_CONFLICTS,
    MESSAGE_SCHEMA,
    PAY_PER_CATEGORY,
)
from platerun.sinks.parquet_table import ParquetTable
from platerun.streaming.consumer_group import read_committed_offsets
from platerun.streaming.order_stream import OrderStream
from platerun.workspace import materialize
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.metering import work_done
from tests.samples import (
    publish_messages,
    create_dataframe,
    make_messages,
    make_order_json,
)


def inject_upsert_failure(patch, spec):
    original_upsert = ParquetTable.upsert

    def failing_upsert(table, rows, tag=None):
        if table.spec == spec:
            raise ConnectionError("crashed")
        return original_upsert(table, rows, tag)

    patch.setattr(ParquetTable, "upsert", failing_upsert)


def test_recovered_orders_persist_after_crash_restart_and_checkpoint_loss(
    spark, config, outputs, monkeypatch, tmp_path
):
    def get_total_food_price():
        return (
            outputs.read(PAY_PER_CATEGORY).select(F.sum("total_food_price")).first()[0]
        )

    payloads = [make_order_json(foodPrice=1, tip=1), make_order_json(foodPrice=2)]
    payloads += [make_order_json(deliveryId="B", foodPrice=4, tip=1)]
    *initial_messages, last_message = make_messages(
        [*payloads, make_order_json(deliveryId="B", foodPrice=8)]
    )
    publish_messages(config, initial_messages)
    OrderStream(spark, config).drain()
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        inject_upsert_failure(patch, APPLIED_MESSAGES)
        apply_recovered(spark, config)
    publish_messages(config, [last_message])
    OrderStream(spark, config).drain()
    assert get_total_food_price() == 15
    apply_recovered(spark, config)
    paths_before_rerun = sorted(Path(outputs.table(PAY_PER_CATEGORY).path).rglob("*"))
    apply_recovered(spark, config)
    assert (
        sorted(Path(outputs.table(PAY_PER_CATEGORY).path).rglob("*"))
        == paths_before_rerun
    )
    assert get_total_food_price() == 15
    assert_same_rows(
        outputs.read(DELIVERY_INFORMATION).select("food_price"), [(2,), (8,)]
    )
    documents = outputs.read(DELIVERY_INDEX).orderBy("doc_id").collect()
    assert [json.loads(row.doc)["foodPrice"] for row in documents] == [2, 4]

    cold_start_config = replace(config, checkpoint_dir=str(tmp_path / "fresh"))
    OrderStream(spark, cold_start_config, [PAY_PER_CATEGORY]).drain()
    assert get_total_food_price() == 15
    backfill_from_topic(spark, config)
    assert get_total_food_price() == 15


def test_recovered_orders_are_added_to_backfilled_totals(spark, config):
    publish_messages(
        config,
        make_messages(
            [make_order_json(foodPrice=1, tip=1), make_order_json(foodPrice=2)]
        ),
    )
    backfill_from_topic(spark, config)
    totals_df = apply_recovered(spark, config).read(PAY_PER_CATEGORY)
    assert_same_rows(totals_df.select("total_food_price"), [(3,)])


def test_add_amounts_scans_each_input_once_and_matches_null_keys(spark):
    def materialize_totals(*category_totals):
        rows = [
            {"food_category": category, "total_food_price": price}
            for category, price in category_totals
        ]
        return materialize(
            create_dataframe(spark, totals.RECOVERED_TOTALS.schema, rows), "totals"
        )

    one, two = Decimal(1), Decimal(2)
    totals_df = materialize_totals(
        (None, one), ("", one), ("both", one), ("unpriced", None)
    )
    increments_df = materialize_totals(
        (None, two), ("both", two), ("both", two), ("unwanted", two)
    )
    with work_done(spark) as metrics:
        updated_rows = totals.add_amounts(totals_df, increments_df).collect()
    assert len(updated_rows) == 4 and metrics.rows_read == 8
    prices = {row.food_category: row.total_food_price for row in updated_rows}
    assert prices == {None: 3, "": 1, "both": 5, "unpriced": None}
    assert totals.add_amounts(totals_df.limit(0), increments_df).isEmpty()


def test_index_without_overwrite_keeps_existing_documents_and_excludes_self_conflicts(
    spark, outputs
):
    messages = make_messages(
        make_order_json(deliveryId=delivery_id) for delivery_id in "AABB"
    )
    orders_df = materialize(
        decode_accepted_orders(create_dataframe(spark, MESSAGE_SCHEMA, messages)),
        "orders",
    )
    outputs.index().add(orders_df.filter("msg_offset = 1"), "streamed")
    outputs.index().add(orders_df, "recovered", may_overtake=False)
    indexed_df = outputs.read(DELIVERY_INDEX).select("doc_id", "msg_offset")
    assert_same_rows(indexed_df, [("A", 1), ("B", 2)])
    assert_same_rows(outputs.read(INDEX_CONFLICTS).select("msg_offset"), [(0,), (3,)])


def test_consumer_group_offsets_commit_only_after_write_and_persist_across_restarts(
    spark, config, monkeypatch
):
    job = OrderStream(
        spark, replace(config, consumer_group="it's mine"), [PAY_PER_CATEGORY]
    )
    publish_messages(config, make_messages([make_order_json(), "{"]))
    job.drain()
    publish_messages(config, make_messages([make_order_json()], partition=3))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        inject_upsert_failure(patch, PAY_PER_CATEGORY)
        job.drain()
    assert_same_rows(read_committed_offsets(job.outputs), [(0, 2)])
    assert_same_rows(read_committed_offsets(job.drain()), [(0, 2), (3, 1)])


def test_every_feed_is_visible_in_all_outputs_while_streaming(
    spark, config, awkward_tables
):
    result_df = recovery.stream_output_freshness(spark, str(awkward_tables))
    expected_sql = cross_checks.prepend_views("SELECT * FROM feed_summaries")
    assert_matches_sql(result_df.drop("visible_after_ms"), expected_sql, awkward_tables)
    latencies_ms = [row.visible_after_ms for row in result_df.collect()]
    assert min(latencies_ms) >= 0 and max(latencies_ms) > 0
    assert OrderStream(spark, config).trigger_ms == 200
