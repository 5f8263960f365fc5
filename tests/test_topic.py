"""Tests for the file-backed order topic, its archive and Kafka record conversion."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import pytest

from platerun.operators.decode import decode_accepted_orders
from platerun.schemas import (
    GEOCODE_LOOKUP_SCHEMA,
    MESSAGE_SCHEMA,
    ORDER_REQUEST_SCHEMA,
    POSITION_COLUMNS,
)
from platerun.sources import topic as topic_module
from platerun.sources.topic import (
    FileTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
)
from platerun.streaming.archive import TopicArchiver
from platerun.streaming.publisher import RequestPublisher
from tests.comparing import assert_same_rows
from tests.metering import work_done
from tests.odd_rows import EDGE_CASE_TEXTS
from tests.samples import (
    publish_messages,
    create_dataframe,
    make_geocode_lookup,
    make_messages,
    make_order_request,
    make_shuffled_batches,
    write_rows,
)


def test_archive_round_trips_every_message_exactly_once(spark, config):
    messages = make_messages([*EDGE_CASE_TEXTS, "\r\n", "\x00 "])
    messages[0].update(
        msg_key="", msg_time=datetime(2024, 3, 10, 2, 30, 0, 1), msg_offset=2**40
    )
    job = TopicArchiver(spark, config)
    for batch in (messages[:5], messages[5:], []):
        publish_messages(config, batch)
        job.drain()
    archived_df = job.archive.read(spark).select(*MESSAGE_SCHEMA.names)
    assert_same_rows(archived_df, [message.values() for message in messages])
    partition_dirs = {
        path.parent.name for path in Path(job.archive.path).glob("*/*.json")
    }
    assert partition_dirs == {"archive_date=2024-03-10", "archive_date=2024-10-05"}


@pytest.mark.parametrize("splits", [1, 16])
def test_archive_file_count_per_date_is_bounded_regardless_of_input_splits(
    spark, config, splits
):
    messages = make_messages("x" * 480)
    for i, message in enumerate(messages):
        message["msg_time"] = datetime(2024, 10, 1 + i % 5)
    for batch in make_shuffled_batches(messages, splits):
        publish_messages(config, batch)
    job = TopicArchiver(spark, config)
    job.drain()
    file_counts = Counter(
        path.parent for path in Path(job.archive.path).glob("*/*.json")
    )
    assert (
        len(file_counts) == 5
        and max(file_counts.values()) <= config.archive_files_per_date
    )


def test_publish_scans_topic_only_after_external_writes(spark, config):
    records_df = create_dataframe(spark, MESSAGE_SCHEMA, make_messages("ab"))
    config.topic.publish(records_df)
    with work_done(spark) as metrics:
        config.topic.publish(records_df)
    assert metrics.rows_read == 0
    publish_messages(config, [make_messages("c")[0] | {"msg_offset": 2**50}])
    config.topic.publish(records_df)
    assert config.topic.read(spark).filter(f"msg_offset > {2**50}").count() == 2


def test_archive_read_ignores_uncommitted_files(spark, config):
    publish_messages(config, make_messages(["a"]))
    job = TopicArchiver(spark, config)
    job.drain()
    (committed_file,) = Path(job.archive.path).glob("*/*.json")
    committed_file.with_name("part-abandoned.json").write_bytes(
        committed_file.read_bytes()
    )
    assert job.archive.read(spark).count() == 1


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_publish_partitions_by_key_and_assigns_increasing_offsets(
    spark, tmp_path, file_format
):
    topic = FileTopic(str(tmp_path / "topic"), file_format, partitions=3)
    for value in ("first", "second"):
        records_df = spark.range(40).selectExpr(
            "string(id % 20) AS msg_key",
            f"'{value}' AS msg_value",
            "localtimestamp() AS msg_time",
        )
        topic.publish(records_df)
    rows = topic.read(spark).orderBy("msg_offset").collect()
    assert [row.msg_value for row in rows] == ["first"] * 40 + ["second"] * 40
    assert len({tuple(row[name] for name in POSITION_COLUMNS) for row in rows}) == 80
    assert len({(row.msg_key, row.msg_partition) for row in rows}) == 20
    assert {row.msg_partition for row in rows} == {0, 1, 2}


def test_restarted_publisher_sends_only_new_requests_and_reloads_lookups(spark, config):
    input_dir = Path(config.input_dir)
    for n, address in enumerate(["한빛시 동구", "누리시 서구"]):
        request = make_order_request(str(n), delivery_destination=address)
        lookup = make_geocode_lookup(n, address, [("37", "127")])
        write_rows(
            input_dir / f"order_requests.parquet/{n}.parquet",
            ORDER_REQUEST_SCHEMA,
            [request],
        )
        write_rows(
            input_dir / f"geocode_lookups.parquet/{n}.parquet",
            GEOCODE_LOOKUP_SCHEMA,
            [lookup],
        )
        RequestPublisher(spark, config).drain()
    orders_df = decode_accepted_orders(config.topic.read(spark)).select(
        "delivery_id", "food_price"
    )
    assert_same_rows(orders_df, [("0", 12000), ("1", 12000)])


def test_single_file_is_repartitioned_to_default_parallelism(
    spark, config, monkeypatch
):
    monkeypatch.setattr(topic_module, "_WORTH_SPREADING_BYTES", 0)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 6)
    publish_messages(config, make_messages("abc"))
    assert config.topic.read(spark).rdd.getNumPartitions() == 6


def test_messages_round_trip_through_kafka_records(spark):
    messages = make_messages(EDGE_CASE_TEXTS)
    for message in messages:
        message.update(
            msg_key=message["msg_value"], msg_time=datetime(2024, 11, 3, 6, 30, 0, 7000)
        )
    producer_records = to_kafka_records(
        create_dataframe(spark, MESSAGE_SCHEMA, messages)
    ).collect()
    consumer_records = [
        (
            *record,
            0,
            message["msg_offset"],
            message["msg_time"].replace(tzinfo=timezone.utc),
        )
        for record, message in zip(producer_records, messages, strict=True)
    ]
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    received_df = from_kafka_records(create_dataframe(spark, schema, consumer_records))
    assert received_df.dtypes == create_dataframe(spark, MESSAGE_SCHEMA, []).dtypes
    assert_same_rows(received_df, [message.values() for message in messages])


def test_kafka_reader_starts_from_earliest_offset():
    topic = KafkaTopic(
        "broker.example:9092", "orders", options={"kafka.security.protocol": "SSL"}
    )
    common_options = {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.security.protocol": "SSL",
    }
    expected_reader_options = {
        **common_options,
        "subscribe": "orders",
        "startingOffsets": "earliest",
    }
    assert expected_reader_options.items() <= topic.reader_options().items()
    assert topic.writer_options() == {**common_options, "topic": "orders"}
    assert topic.reader_options("order-stream")["kafka.group.id"] == "order-stream"
