"""Producer job that geocodes and prices order requests and publishes them to the order topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, from_json, isnull, struct, to_json

from platerun.config import JobConfig
from platerun.functions import clock, pricing
from platerun.functions.logic import first_matching_label
from platerun.operators.geocode import geocode
from platerun.schemas import (
    JSON_FIELD_BY_COLUMN,
    ORDER_REQUEST_SCHEMA,
    TEXT,
    build_schema,
)
from platerun.sources import tables
from platerun.workspace import materialize

_HELD_REQUEST_SCHEMA = build_schema(ORDER_REQUEST_SCHEMA, hold_reason=TEXT)


def publish_orders(spark: SparkSession, config: JobConfig) -> None:
    """Publish one message per request that can be geocoded and priced, and hold the rest.

    This job is append-only and not idempotent: running it twice publishes every order twice.
    """
    input_dir = config.require_input_dir()
    requests = tables.order_requests(spark, input_dir)
    prepared_df = prepare_orders(requests, tables.geocode_lookups(spark, input_dir))
    publish_prepared(materialize(prepared_df, "prepared"), config)


def publish_prepared(prepared_df: DataFrame, config: JobConfig) -> None:
    """Publish or hold each row returned by ``prepare_orders``. The input is scanned twice."""
    held_df = prepared_df.filter("hold_reason IS NOT NULL").selectExpr(
        *_HELD_REQUEST_SCHEMA.fieldNames()
    )
    held_df.write.parquet(_held_requests_path(config), mode="append")
    config.topic.publish(
        encode_orders(prepared_df.filter("hold_reason IS NULL"), config.zone)
    )


def read_held_requests(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Read the requests that could not be published, each with its ``hold_reason``."""
    return spark.read.schema(_HELD_REQUEST_SCHEMA).parquet(_held_requests_path(config))


def _held_requests_path(config: JobConfig) -> str:
    return f"{config.output_dir}/held_requests"


def price_requests(requests: DataFrame) -> DataFrame:
    """Add ``food_price`` and ``delivery_charge``; each is null if any of its inputs is null."""
    price = pricing.food_price(col("unit_price"), col("quantity"))
    charge = pricing.delivery_charge(col("base_charge"), col("delivery_distance"))
    return requests.withColumns({"food_price": price, "delivery_charge": charge})


def prepare_orders(requests: DataFrame, lookups: DataFrame) -> DataFrame:
    """Geocode and price every request, setting ``hold_reason`` on those that can't be published."""
    pricing_hold_reason = first_matching_label(
        {"no_food_price": isnull("food_price"), "no_charge": isnull("delivery_charge")}
    )
    prepared_df = price_requests(geocode(requests, lookups))
    return prepared_df.withColumn(
        "hold_reason", coalesce("miss_reason", pricing_hold_reason)
    )


def encode_orders(
    prepared_df: DataFrame, zone: str = clock.BUSINESS_TIMEZONE
) -> DataFrame:
    """Serialize prepared orders into ``msg_key``, ``msg_value`` and ``msg_time``.

    Messages are keyed by order id so that all versions of an order go to the same partition.
    Coordinates are kept as the raw strings returned by the geocoder.
    """
    column_exprs = {column: col(column) for column in JSON_FIELD_BY_COLUMN} | {
        "delivery_date": clock.format_message_time(col("requested_at"), zone),
        "destination_lat": col("lat_text"),
        "destination_lon": col("lon_text"),
    }
    payload = struct(
        *[
            column_exprs[column].alias(name)
            for column, name in JSON_FIELD_BY_COLUMN.items()
        ]
    )
    return prepared_df.select(
        col("delivery_id").alias("msg_key"),
        to_json(payload, {"ignoreNullFields": "false"}).alias("msg_value"),
        col("requested_at").alias("msg_time"),
    )


def preview_messages(messages: DataFrame) -> DataFrame:
    """Return published messages with the producer's derived fields parsed from the JSON payload."""
    payload_schema = (
        "deliveryDate string, foodPrice bigint, destinationLat string, destinationLon string, "
        "deliveryCharge double"
    )
    return messages.withColumn(
        "body", from_json("msg_value", payload_schema)
    ).selectExpr(
        "msg_key",
        "msg_value",
        "body.deliveryDate AS date_text",
        "body.foodPrice AS food_price",
        "body.destinationLat AS lat_text",
        "body.destinationLon AS lon_text",
        "body.deliveryCharge AS delivery_charge",
    )
