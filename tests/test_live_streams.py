"""Tests for the dashboard and alert streams across micro-batches, restarts and crashes."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from platerun.plans.cross_checks import load_sql
from platerun.schemas import ARRIVAL_COLUMNS, TOTALS_TABLES
from platerun.sinks.parquet_table import ParquetTable
from platerun.sinks.writes import RetryPolicy
from platerun.streaming.changelog import TotalsChangelog, changelog_of
from platerun.streaming.corrected_totals import CORRECTED_TOTALS, CorrectedTotals
from platerun.streaming.day_close import ADJUSTMENTS, DAY_CLOSE_TOTALS, DayClose
from platerun.streaming.ingest_health import INGEST_HEALTH, IngestHealth
from platerun.streaming.live_map import LIVE_MAP, LiveMap
from platerun.streaming.sessions import CUSTOMER_SESSIONS, CustomerSessions
from platerun.streaming.sliding_demand import DISTRICT_DEMAND, SlidingDemand
from platerun.streaming.surge_alerts import SURGE_ALERTS, SurgeAlerts
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.samples import (
    publish_messages,
    make_messages,
    make_order_json,
    read_rows,
    make_shuffled_batches,
)

STREAMS = {
    "stream_corrected_totals": (CorrectedTotals, CORRECTED_TOTALS),
    "stream_live_map": (LiveMap, LIVE_MAP),
    "stream_ingest_health": (IngestHealth, INGEST_HEALTH),
    "stream_day_close_totals": (DayClose, DAY_CLOSE_TOTALS),
    "stream_sliding_district_demand": (SlidingDemand, DISTRICT_DEMAND),
    "stream_surge_alerts": (SurgeAlerts, SURGE_ALERTS),
    "stream_customer_sessions": (CustomerSessions, CUSTOMER_SESSIONS),
}


def make_order_json_at(day, time, **overrides):
    return make_order_json(deliveryDate=f"2024-10-{day:02d}T{time}+0900", **overrides)


def process_messages(job, messages):
    publish_messages(job.config, messages)
    return job.drain()


@pytest.mark.parametrize("name", STREAMS)
def test_stream_tolerates_out_of_order_data_crash_and_checkpoint_loss(
    spark, config, awkward_tables, monkeypatch, tmp_path, name
):
    job_class, output_spec = STREAMS[name]
    original_upsert = ParquetTable.upsert

    def upsert_then_crash(table, rows, tag=None):
        written_df = original_upsert(table, rows, tag)
        if table.spec == output_spec:
            raise ConnectionError("crashed")
        return written_df

    first_batch, second_batch = make_shuffled_batches(
        read_rows(awkward_tables, "order_messages"), 2
    )
    process_messages(job_class(spark, config), first_batch)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ParquetTable, "upsert", upsert_then_crash)
        process_messages(
            job_class(spark, replace(config, retry=RetryPolicy(retries=0))),
            second_batch,
        )
    for checkpoint_dir in (config.checkpoint_dir, str(tmp_path / "fresh")):
        outputs = job_class(
            spark, replace(config, checkpoint_dir=checkpoint_dir)
        ).drain()
        assert_matches_sql(outputs.read(output_spec), load_sql(name), awkward_tables)


def test_changelog_follows_arrival_order_regardless_of_batching(
    spark, config, awkward_tables, as_if_large
):
    messages = read_rows(awkward_tables, "order_messages")
    messages.sort(key=lambda message: [message[name] for name in ARRIVAL_COLUMNS])
    for batch in (messages[:150], *make_shuffled_batches(messages[150:], 3)):
        outputs = process_messages(TotalsChangelog(spark, config), batch)
    for changelog_spec in map(changelog_of, TOTALS_TABLES):
        assert_matches_sql(
            outputs.read(changelog_spec).drop("msg_time"),
            load_sql(changelog_spec.name),
            awkward_tables,
        )


def test_total_is_deleted_when_its_only_order_changes_date(spark, config):
    job = CorrectedTotals(spark, config)
    original, correction = make_messages(
        [
            make_order_json_at(5, "12:00:00"),
            make_order_json_at(6, "12:00:00", foodPrice=7),
        ]
    )
    process_messages(job, [original])
    totals_df = process_messages(job, [correction]).read(CORRECTED_TOTALS)
    assert_same_rows(totals_df, [(date(2024, 10, 6), "한빛시 동구", 1, 7, 3450)])


def test_live_map_removes_order_when_earliest_message_lacks_coordinates(spark, config):
    job = LiveMap(spark, config)
    first, second, third = make_messages(
        [make_order_json(destinationLat=0), make_order_json(), make_order_json()]
    )
    tile_counts = [
        process_messages(job, [message]).read(LIVE_MAP).count()
        for message in (second, first, third)
    ]
    assert tile_counts == [1, 0, 0]


def test_tile_falls_back_to_previous_order_of_any_age_when_latest_is_removed(
    spark, config
):
    job = LiveMap(spark, config)
    old_order = make_order_json(
        deliveryId="old", deliveryDate="2021-01-01", foodPrice=7
    )
    first_message, *later_messages = make_messages(
        [make_order_json(destinationLat=0), make_order_json(), old_order]
    )
    process_messages(job, later_messages)
    tiles_df = process_messages(job, [first_message]).read(LIVE_MAP)
    assert_same_rows(
        tiles_df.drop("tile_x", "tile_y"), [(1, 7, datetime(2021, 1, 1, 9), "old")]
    )


def test_multi_day_session_extends_at_both_ends(spark, config):
    job = CustomerSessions(spark, config)
    start = datetime(2024, 10, 5)
    event_times = [start + timedelta(minutes=30 * step) for step in range(150)]
    messages = make_messages(
        make_order_json(deliveryDate=f"{time.isoformat()}+0900") for time in event_times
    )
    for batch in (messages[1:9], messages[9:-1], messages[-1:], messages[:1]):
        sessions_df = process_messages(job, batch).read(CUSTOMER_SESSIONS)
    assert_same_rows(
        sessions_df.drop("user_id", "total_food_price"), [(start, event_times[-1], 150)]
    )


def test_day_close_cutoff_is_exactly_2am_local_time(spark, config):
    on_time, late = make_messages(
        [make_order_json(foodPrice=1), make_order_json(foodPrice=2)]
    )
    on_time["msg_time"] = datetime(2024, 10, 5, 16, 59, 59, 999000)
    late["msg_time"] = datetime(2024, 10, 5, 17)
    outputs = process_messages(DayClose(spark, config), [on_time, late])
    assert_same_rows(
        outputs.read(DAY_CLOSE_TOTALS), [(date(2024, 10, 5), "국수", 1, 1, 1, 2)]
    )
    assert_same_rows(
        outputs.read(ADJUSTMENTS).select("msg_offset", "food_price"), [(1, 2)]
    )


def test_surge_alerts_ignore_duplicates_and_are_retracted_by_late_orders(spark, config):
    job = SurgeAlerts(spark, config)
    current_orders = [
        make_order_json_at(9, "19:30:00", deliveryId=delivery_id)
        for delivery_id in "ABCDABE"
    ]
    prior_week_orders = [
        make_order_json_at(2, "19:00:00", deliveryId=f"late-{n}") for n in range(12)
    ]
    messages = make_messages(current_orders + prior_week_orders)

    def process_and_collect_alerts(batch):
        alerts = process_messages(job, batch).read(SURGE_ALERTS).collect()
        return sorted((alert.hour_start.day, *alert[2:]) for alert in alerts)

    assert process_and_collect_alerts(messages[:5]) == []
    assert process_and_collect_alerts(messages[5:7]) == [(9, 5, 0)]
    assert process_and_collect_alerts(messages[7:18]) == [(2, 11, 0), (9, 5, 11)]
    assert process_and_collect_alerts(messages[18:]) == [(2, 12, 0)]


def test_late_order_merges_sessions_at_exact_thirty_minute_gap(spark, config):
    job = CustomerSessions(spark, config)
    event_times = ("12:00:00", "13:00:00", "13:30:00.001", "12:30:00")
    *initial_messages, late_message = make_messages(
        make_order_json_at(5, time) for time in event_times
    )
    assert process_messages(job, initial_messages).read(CUSTOMER_SESSIONS).count() == 3
    sessions_df = (
        process_messages(job, [late_message])
        .read(CUSTOMER_SESSIONS)
        .drop("user_id", "total_food_price")
    )
    next_session_time = datetime(2024, 10, 5, 13, 30, 0, 1000)
    merged_session = (datetime(2024, 10, 5, 12), datetime(2024, 10, 5, 13), 3)
    assert_same_rows(
        sessions_df, [merged_session, (next_session_time, next_session_time, 1)]
    )
