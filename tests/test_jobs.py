"""Tests for the outputs and idempotency of the batch jobs."""

from __future__ import annotations

import json
import math
from dataclasses import replace
from datetime import date, timedelta

from platerun.jobs import backfill, merge, publish
from platerun.plans import producer
from platerun.schemas import (
    DOCUMENT_SCHEMA,
    GEOCODE_LOOKUP_SCHEMA,
    INDEX_CONFLICTS,
    JSON_FIELD_BY_COLUMN,
    MESSAGE_SCHEMA,
    ORDER_OUTPUTS,
    ORDER_REQUEST_SCHEMA,
    PAY_PER_CATEGORY,
    STORED_ORDER_SCHEMA,
)
from platerun.streaming.order_stream import OrderStream
from tests.comparing import (
    assert_same_rows,
)
from tests.samples import (
    ADDRESS,
    publish_messages,
    create_dataframe,
    make_geocode_lookup,
    make_order_request,
    read_rows,
    make_stored_order,
    write_rows,
)


def assert_previews_show_their_documents(previews_df):
    for preview in previews_df.collect():
        doc = json.loads(preview.doc)
        preview_fields = (
            "deliveryDate",
            "userId",
            "foodPrice",
            "deliveryDestination",
            "deliveryCharge",
        )
        assert preview[2:] == (*map(doc.get, preview_fields), *doc["location"].values())


def test_warm_start_backfill_preserves_stream_outputs(spark, config, awkward_tables):
    config = replace(config, warm_start=True, input_dir=str(awkward_tables))
    publish_messages(config, read_rows(awkward_tables, "order_messages"))
    outputs = OrderStream(spark, config).drain()
    stream_rows_by_spec = {
        spec: outputs.read(spec).collect() for spec in (*ORDER_OUTPUTS, INDEX_CONFLICTS)
    }
    backfill.backfill_from_topic(spark, config)
    for spec, rows in stream_rows_by_spec.items():
        assert_same_rows(outputs.read(spec), rows)


def test_rebuild_totals_overwrites_existing_totals(spark, outputs):
    for category in ("old", "new", "new"):
        orders_df = create_dataframe(
            spark, STORED_ORDER_SCHEMA, [make_stored_order("A", food_category=category)]
        )
        backfill.rebuild_totals(outputs, orders_df)
    assert_same_rows(
        outputs.read(PAY_PER_CATEGORY), [(date(2024, 10, 5), "new", 12000)]
    )


def test_index_backfill_is_idempotent(spark, outputs):
    orders_df = create_dataframe(
        spark,
        STORED_ORDER_SCHEMA,
        [make_stored_order("A"), make_stored_order("B", delivery_date=None)],
    )
    assert [backfill.backfill_index(outputs, orders_df).count() for _ in range(2)] == [
        1,
        0,
    ]
    assert_same_rows(
        outputs.read(backfill.UNDATED_ORDERS).select("delivery_id"), [("B",)]
    )


def test_published_messages_preserve_request_fields(spark, awkward_tables):
    geocoded_rows = producer.geocode_enrich(spark, str(awkward_tables)).collect()
    lookups_by_id = {
        row["lookup_id"]: row for row in read_rows(awkward_tables, "geocode_lookups")
    }
    points_by_address = {
        row.delivery_destination: lookups_by_id[row.lookup_id]["candidates"][0]
        for row in geocoded_rows
    }
    expected = []
    for request in read_rows(awkward_tables, "order_requests"):
        pricing_columns = ("unit_price", "quantity", "base_charge", "delivery_distance")
        unit_price, quantity, base_charge, distance_km = pricing_inputs = [
            request[name] for name in pricing_columns
        ]
        point = points_by_address.get(request["delivery_destination"])
        if point and None not in pricing_inputs and math.isfinite(500 * distance_km):
            local_time = request["requested_at"] + timedelta(hours=9)
            derived_fields = {
                "delivery_date": f"{local_time:%Y-%m-%dT%H:%M:%S.%f}+0900",
                "food_price": round(unit_price * quantity, -1),
                "destination_lat": point["y"],
                "destination_lon": point["x"],
                "delivery_charge": round(base_charge + 500 * distance_km, -1),
            }
            payload = {
                name: (request | derived_fields)[column]
                for column, name in JSON_FIELD_BY_COLUMN.items()
            }
            expected.append(
                (request["delivery_id"], json.dumps(payload), *derived_fields.values())
            )
    messages = producer.publish_orders_job(spark, str(awkward_tables)).collect()
    normalized_messages = [
        (m.msg_key, json.dumps(json.loads(m.msg_value)), *m[2:]) for m in messages
    ]
    assert_same_rows(normalized_messages, expected)


def test_unpublishable_requests_are_quarantined(spark, config, tmp_path):
    requests = [
        make_order_request("fine"),
        make_order_request("no_address", delivery_destination=None),
        make_order_request("never_asked", delivery_destination=ADDRESS + " "),
        make_order_request("no_food_price", quantity=None),
        make_order_request("no_charge", delivery_distance=math.inf),
    ]
    lookups = [make_geocode_lookup(1, ADDRESS, [("37.50", "127")])]
    write_rows(
        tmp_path / "inputs/order_requests.parquet", ORDER_REQUEST_SCHEMA, requests
    )
    write_rows(
        tmp_path / "inputs/geocode_lookups.parquet", GEOCODE_LOOKUP_SCHEMA, lookups
    )
    publish.publish_orders(spark, config)
    held_requests = publish.read_held_requests(spark, config).collect()
    assert len(held_requests) == 4 and all(
        row.hold_reason == row.delivery_id for row in held_requests
    )
    (message,) = config.topic.read(spark).collect()
    assert message.msg_key == "fine" and ADDRESS in message.msg_value
