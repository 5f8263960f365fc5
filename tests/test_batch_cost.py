"""Tests that per-batch read and shuffle volume scales with batch size, not history size."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from platerun.config import JobConfig
from platerun.jobs import restate
from platerun.outputs import Outputs
from platerun.plans import maps
from platerun.schemas import CHARGE_PER_DAY, MESSAGE_SCHEMA, REJECTS
from platerun.streaming.changelog import TotalsChangelog
from platerun.streaming.corrected_totals import CorrectedTotals
from platerun.streaming.drills import run_rejection_drill
from platerun.streaming.live_map import LiveMap
from platerun.streaming.order_stream import OrderStream
from platerun.streaming.sessions import CustomerSessions
from tests.comparing import assert_same_rows
from tests.metering import work_done
from tests.samples import (
    publish_messages,
    create_dataframe,
    make_messages,
    make_order_json,
    read_rows,
)

LAST_DAY = datetime(2024, 10, 31, 3)
ORDERS_PER_DAY = 500


def make_message(days_ago, index, delay_seconds=0):
    """Build an order message, shifted by ``delay_seconds`` from the order's original arrival."""
    order_time = LAST_DAY - timedelta(days=days_ago, seconds=index)
    order_id = f"{days_ago}-{index}"
    payload = make_order_json(
        deliveryId=order_id, userId=order_id, deliveryDate=order_time.isoformat()
    )
    metadata = {
        "msg_time": order_time + timedelta(seconds=delay_seconds),
        "msg_partition": delay_seconds,
    }
    return (
        make_messages([payload])[0]
        | metadata
        | {"msg_offset": days_ago * ORDERS_PER_DAY + index}
    )


def make_stream_runner(job_class):
    def run(spark, config, messages):
        publish_messages(config, messages)
        job_class(spark, config).drain()

    return run


def restated(spark, config, messages):
    restate.apply_increment(
        Outputs(spark, config), create_dataframe(spark, MESSAGE_SCHEMA, messages)
    )


JOBS = {
    job.__name__: make_stream_runner(job)
    for job in (
        OrderStream,
        CorrectedTotals,
        CustomerSessions,
        LiveMap,
        TotalsChangelog,
    )
} | {"restating": restated}


@pytest.mark.parametrize("name", JOBS)
def test_incremental_batch_does_not_rescan_history(spark, config, tmp_path, name):
    run, rows_read = JOBS[name], []
    # New orders, duplicates, and out-of-order duplicates timestamped before the original message.
    batch = [
        make_message(day, n, delay)
        for day, delay in ((-1, 0), (0, 9), (0, -9))
        for n in (0, 1)
    ]
    for days in (3, 60):
        topic = replace(config.topic, path=str(Path(config.topic.path, str(days))))
        run_config = JobConfig(
            topic, str(tmp_path / f"outputs-{days}"), str(tmp_path / f"state-{days}")
        )
        run(
            spark,
            run_config,
            [
                make_message(day, n)
                for day in range(days)
                for n in range(ORDERS_PER_DAY)
            ],
        )
        if run is restated:
            run(spark, run_config, [])
        with work_done(spark) as metrics:
            run(spark, run_config, batch)
        rows_read.append(metrics.rows_read)
    short_history_reads, long_history_reads = rows_read
    assert (
        long_history_reads - short_history_reads < 0.2 * 57 * ORDERS_PER_DAY
    ), rows_read


def test_totals_stream_shuffles_only_partial_sums_and_rejects(spark, config):
    publish_messages(
        config,
        [*(make_message(0, n) for n in range(ORDERS_PER_DAY)), *make_messages("{}", 7)],
    )
    with work_done(spark) as metrics:
        outputs = OrderStream(spark, config, [CHARGE_PER_DAY]).drain()
    assert outputs.read(REJECTS).count() == 2 and metrics.rows_shuffled < 10


def test_index_write_does_not_reshuffle_batch(spark, config, as_if_large):
    # Synthetic cases: invalid messages, an ID that is rejected before it is created, a retry
    # storm, and one message that is stored twice.
    invalid_payloads = [None, "", "{", make_order_json(deliveryId=None)]
    edge_cases = make_messages(
        [
            make_order_json(destinationLat="91"),
            *[make_order_json()] * 100,
            *invalid_payloads,
        ],
        7,
    )
    valid_messages = [make_message(0, n) for n in range(ORDERS_PER_DAY)]
    publish_messages(config, [*valid_messages, *edge_cases, edge_cases[1]])
    with work_done(spark) as metrics:
        outcomes = run_rejection_drill(spark, config.topic)
    expected = [(0, n, f"0-{n}", "created") for n in range(ORDERS_PER_DAY)]
    expected += [(7, 0, "A", "refused"), *[(7, 1, "A", "created")] * 2]
    assert_same_rows(
        outcomes, [*expected, *[(7, n, "A", "conflict") for n in range(2, 101)]]
    )
    assert metrics.rows_read < 1.5 * len(valid_messages + edge_cases)
    assert metrics.rows_shuffled < 3 * len(valid_messages + edge_cases)


@pytest.mark.parametrize("job", [OrderStream, CorrectedTotals, TotalsChangelog])
def test_stream_reads_topic_once_for_state_and_output(spark, config, job):
    publish_messages(config, [make_message(0, n) for n in range(10)])
    query = job(spark, config).start(drain=True)
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 10


def test_map_misplaced_orders_scans_table_at_most_twice(
    spark, awkward_tables, tmp_path
):
    orders = spark.read.parquet(str(awkward_tables / "stored_deliveries.parquet"))
    replicated_orders = orders.selectExpr("*", "explode(sequence(1, 30))")
    replicated_orders.write.parquet(str(tmp_path / "stored_deliveries.parquet"))
    with work_done(spark) as metrics:
        maps.map_misplaced_orders(spark, str(tmp_path)).collect()
    assert metrics.rows_read < 2.5 * 30 * len(
        read_rows(awkward_tables, "stored_deliveries")
    )
