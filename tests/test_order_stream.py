"""Tests for the outputs and failure recovery of the main streaming job."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from platerun.outputs import PoisonMessageError
from platerun.schemas import (
    CHARGE_PER_DAY,
    DELIVERY_INDEX,
    DELIVERY_INFORMATION,
    INDEX_CONFLICTS,
    PAY_PER_CATEGORY,
    PAY_PER_DESTINATION,
    REJECTS,
    STORED_ORDER_SCHEMA,
)
from platerun.sinks.parquet_table import ParquetTable
from platerun.streaming.order_stream import OrderStream
from tests.comparing import assert_same_rows
from tests.samples import (
    publish_messages,
    make_messages,
    make_order_json,
    make_stored_order,
    write_rows,
)

WORKED_EXAMPLE = [
    (
        "A",
        "2024-01-05T12:00:00.000000+0900",
        "국수",
        12000,
        "한빛시 동구 느티로",
        3450.0,
    ),
    (
        "B",
        "2024-01-05T23:59:59.999999+0900",
        "국수",
        8000,
        "한빛시 동구 버들로",
        2000.0,
    ),
    ("C", "2024-01-05T15:30:00.000000+0000", "만두", 20000, "한빛시 서구 솔길", 4000.0),
    (
        "A",
        "2024-01-05T12:00:00.000000+0900",
        "국수",
        13000,
        "한빛시 동구 느티로",
        3450.0,
    ),
    (
        "D",
        "2025-01-03T09:00:00.000000+0900",
        "김밥",
        5000,
        "  한빛시   서구 솔길",
        1100.0,
    ),
]


def make_messages_with_prices(*prices):
    """Build one message per price for the same order; a price of "bad" makes the message invalid."""
    return make_messages(make_order_json(foodPrice=price) for price in prices)


def get_total_food_price(outputs):
    return outputs.read(PAY_PER_CATEGORY).select(F.sum("total_food_price")).first()[0]


def list_files_recursively(directory):
    return sorted(Path(directory).rglob("*"))


def test_worked_example_produces_expected_outputs(spark, config):
    field_names = "deliveryId deliveryDate foodCategory foodPrice deliveryDestination deliveryCharge"
    orders = [
        make_order_json(**dict(zip(field_names.split(), values)))
        for values in WORKED_EXAMPLE
    ]
    publish_messages(config, make_messages([*orders, "{"]))
    read_output = OrderStream(spark, config).drain().read

    friday = date(2024, 1, 5)
    saturday = date(2024, 1, 6)
    next_year = date(2025, 1, 3)
    assert_same_rows(
        read_output(PAY_PER_DESTINATION),
        [
            (friday, "한빛시 동구", 33000, 8900),
            (saturday, "한빛시 서구", 20000, 4000),
            (next_year, "한빛시 서구", 5000, 1100),
        ],
    )
    assert_same_rows(
        read_output(CHARGE_PER_DAY), [(1, "friday", 10000), (1, "saturday", 4000)]
    )
    assert_same_rows(
        read_output(PAY_PER_CATEGORY),
        [(friday, "국수", 33000), (saturday, "만두", 20000), (next_year, "김밥", 5000)],
    )
    prices_df = read_output(DELIVERY_INFORMATION).select("delivery_id", "food_price")
    assert_same_rows(prices_df, [("A", 13000), ("B", 8000), ("C", 20000), ("D", 5000)])
    documents = {
        row.doc_id: json.loads(row.doc) for row in read_output(DELIVERY_INDEX).collect()
    }
    assert documents["A"]["foodPrice"] == 12000
    assert documents["B"]["deliveryDate"] == "2024-01-05 23:59:59.999"
    assert documents["C"]["deliveryDate"] == "2024-01-06 00:30:00.0"
    assert_same_rows(
        read_output(INDEX_CONFLICTS).select("msg_offset", "doc_id"), [(3, "A")]
    )
    assert_same_rows(
        read_output(REJECTS).select("msg_offset", "reject_reason"), [(5, "malformed")]
    )


def test_backlog_is_processed_exactly_once_in_rate_limited_batches(spark, config):
    messages = make_messages_with_prices(1, 2, "bad", 4)
    for batch in (messages[:1], messages[1:]):
        publish_messages(config, batch)
    job = OrderStream(
        spark, replace(config, topic=replace(config.topic, max_bytes_per_batch=1))
    )
    query = job.start(drain=True)
    query.awaitTermination()
    assert sorted(progress.numInputRows for progress in query.recentProgress) == [1, 3]
    assert get_total_food_price(job.outputs) == 7


def test_running_query_processes_new_messages(spark, config):
    job = OrderStream(spark, replace(config, trigger_seconds=0), [PAY_PER_CATEGORY])
    query = job.start()
    try:
        for message, expected_total in zip(make_messages_with_prices(1, 2), (1, 3)):
            publish_messages(config, [message])
            query.processAllAvailable()
            assert get_total_food_price(job.outputs) == expected_total
    finally:
        query.stop()


def test_failing_write_is_attempted_six_times_and_batch_is_not_skipped(
    spark, config, monkeypatch
):
    attempts = []
    original_upsert = ParquetTable.upsert

    def upsert_then_fail(table, rows, tag=None):
        attempts.append(original_upsert(table, rows, tag))
        raise ConnectionError("no answer")

    job = OrderStream(spark, config, [PAY_PER_CATEGORY])
    first, second, third = make_messages_with_prices(1, 2, 4)
    publish_messages(config, [first])
    job.drain()
    publish_messages(config, [second])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ParquetTable, "upsert", upsert_then_fail)
        job.drain()
    assert len(attempts) == 6
    publish_messages(config, [third])
    assert get_total_food_price(job.drain()) == 7


def test_executor_loss_does_not_double_count(spark, config):
    class ExecutorLossStream(OrderStream):
        def writes(self, batch):
            spark_env = spark._jsc.sc().env()
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            spark.catalog.clearCache()
            return super().writes(batch)

    for message in make_messages_with_prices(1, 2):
        publish_messages(config, [message])
        outputs = ExecutorLossStream(
            spark, config, [PAY_PER_CATEGORY, CHARGE_PER_DAY]
        ).drain()
    assert get_total_food_price(outputs) == 3
    assert_same_rows(outputs.read(CHARGE_PER_DAY), [(10, "saturday", 6900)])


def test_strict_mode_never_skips_poison_message(spark, config):
    publish_messages(config, make_messages_with_prices(1, "bad", 2))
    strict_job = OrderStream(spark, replace(config, strict=True), [PAY_PER_CATEGORY])
    for _ in range(2):
        with pytest.raises(
            PoisonMessageError, match="partition 0, offset 1: bad_number"
        ):
            strict_job.drain()
    assert not list(Path(config.output_dir).rglob("*.parquet"))

    outputs = OrderStream(spark, config, [PAY_PER_CATEGORY]).drain()
    assert (get_total_food_price(outputs), outputs.read(REJECTS).count()) == (3, 1)


def test_warm_start_loads_historical_orders_once(spark, config):
    historical_orders = [
        make_stored_order("A", food_price=100.0),
        make_stored_order("B", delivery_date=None),
    ]
    write_rows(
        Path(config.input_dir, "stored_deliveries.parquet"),
        STORED_ORDER_SCHEMA,
        historical_orders,
    )
    job = OrderStream(spark, replace(config, warm_start=True), [PAY_PER_CATEGORY])
    assert get_total_food_price(job.drain()) == 100
    for message, expected_total in zip(make_messages_with_prices(1, 2), (101, 103)):
        publish_messages(config, [message])
        assert get_total_food_price(job.drain()) == expected_total
