"""Tests for incremental output summaries."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import col, expr

from platerun.plans import recovery
from platerun.schemas import (
    ARRIVAL_SCHEMA,
    DELIVERY_INDEX,
    DELIVERY_INFORMATION,
    DOCUMENT_SCHEMA,
    INT,
    MESSAGE_SCHEMA,
    STORED_ORDER_SCHEMA,
    TEXT,
    DedupPolicy,
    TableSpec,
    build_schema,
)
from platerun.sinks import parquet_table
from platerun.sinks.parquet_table import DELETED_COLUMN, ParquetTable
from platerun.streaming.order_stream import OrderStream
from platerun.streaming.watched_outputs import IncrementalSummaryOutputs
from tests.comparing import assert_same_rows
from tests.metering import work_done
from tests.samples import (
    publish_messages,
    create_dataframe,
    make_messages,
    make_order_json,
    make_stored_order,
    write_rows,
)


def make_key_value_df(spark, row_count):
    return spark.range(0, row_count, 1, 1).selectExpr(
        "string(id) AS key", "id AS value"
    )


@pytest.mark.parametrize("keep", DedupPolicy)
def test_applying_changes_to_previous_snapshot_yields_current_rows(
    spark, tmp_path, keep
):
    schema = build_schema(build_schema(key=TEXT, value=INT), ARRIVAL_SCHEMA)
    table = ParquetTable(
        spark, str(tmp_path), TableSpec("versions", schema, ("key",), keep)
    )
    rng, columns = random.Random(5), ["key", "value"]
    table.upsert(make_key_value_df(spark, 3000))
    snapshot = Counter(table.read(columns=columns).collect())
    for write_no, second in enumerate((2, 3, 1), start=1):
        arrival = (0, second, datetime(2024, 1, 1, second=second))
        keys = [None, "twice", "twice", *map(str, rng.sample(range(2970, 3030), 40))]
        updates_df = create_dataframe(
            spark, schema, [(key, second, *arrival) for key in keys]
        ).coalesce(1)
        table.upsert(
            updates_df.withColumn(DELETED_COLUMN, expr(f"right(key, 1) <=> '{second}'"))
        )
        for key, value, sign in table.changes_since(write_no, columns).collect():
            snapshot[key, value] += sign
        assert snapshot == Counter(table.read(columns=columns).collect())


def test_changes_since_returns_none_for_large_or_compacted_writes(
    spark, tmp_path, monkeypatch
):
    spec = TableSpec("things", build_schema(key=TEXT, value=INT), ("key",))
    table = ParquetTable(spark, str(tmp_path), spec)
    for row_count in (3000, 1):
        table.upsert(make_key_value_df(spark, row_count))
    assert [
        table.changes_since(write_no, ["value"]).count() for write_no in (1, 2)
    ] == [2, 0]
    with monkeypatch.context() as patch:
        patch.setattr(parquet_table, "_FEW_CHANGES_BYTES", 100)
        assert table.changes_since(1, ["value"]) is None
    table.compact()
    assert table.changes_since(1, ["value"]) is None


def test_incremental_summary_matches_full_recompute(spark, config, outputs):
    # Synthetic history with null prices, a malformed document, and null and duplicate IDs.
    ids = [None, "0", *map(str, range(8000))]
    specs = [DELIVERY_INFORMATION, DELIVERY_INDEX]
    stored_orders = [make_stored_order(id_, food_price=None) for id_ in ids]
    outputs.table(DELIVERY_INFORMATION).replace(
        create_dataframe(spark, STORED_ORDER_SCHEMA, stored_orders)
    )
    documents = [(id_, "{" if id_ == "1" else None) for id_ in ids]
    outputs.table(DELIVERY_INDEX).replace(
        create_dataframe(spark, DOCUMENT_SCHEMA, documents)
    )
    payloads = [
        make_order_json(deliveryId=id_, foodPrice=2**n + 5e-5)
        for n, id_ in enumerate("AA0A")
    ]
    out_of_order_msg, new_id_msg, existing_id_msg, latest_msg, invalid_msg = (
        make_messages([*payloads, None])
    )
    incremental_outputs = IncrementalSummaryOutputs(spark, config)
    for batch in (
        [invalid_msg],
        [new_id_msg, new_id_msg, existing_id_msg],
        [out_of_order_msg, latest_msg],
    ):
        publish_messages(config, batch)
        OrderStream(spark, config, specs).drain()
        assert_same_rows(
            incremental_outputs.summary(specs), outputs.summary(specs).collect()
        )
    with work_done(spark) as metrics:
        unchanged_summary_df = incremental_outputs.summary(specs)
    assert metrics.rows_read < 10
    assert_same_rows(unchanged_summary_df, outputs.summary(specs).collect())


def test_subsequent_feed_scans_large_history_only_once(
    spark, config, tmp_path, monkeypatch
):
    monkeypatch.setattr(parquet_table, "_LARGE_BASE_BYTES", 0)
    history = [make_stored_order(str(i)) for i in range(20_000)]
    messages = make_messages(make_order_json(deliveryId=id_) for id_ in "1A2")
    messages = [
        row | {"msg_time": datetime(2025, 1, day)}
        for day, row in enumerate(messages, 1)
    ]
    write_rows(tmp_path / "stored_deliveries.parquet", STORED_ORDER_SCHEMA, history)
    write_rows(tmp_path / "stored_documents.parquet", DOCUMENT_SCHEMA, [])
    write_rows(tmp_path / "order_messages.parquet", MESSAGE_SCHEMA, messages)
    with work_done(spark) as metrics:
        freshness_df = recovery.stream_output_freshness(
            spark, str(tmp_path), ["2025-01-02", "2025-01-03"]
        )
    order_summary_df = freshness_df.filter(
        col("output_name") == DELIVERY_INFORMATION.name
    )
    assert_same_rows(
        order_summary_df.select("feed_no", "row_count"),
        [(0, 20_000), (1, 20_001), (2, 20_001)],
    )
    # Setup and the first summary each scan the history twice.
    assert metrics.rows_read < 6.5 * len(history)
