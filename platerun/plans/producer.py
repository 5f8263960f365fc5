"""Producer pipelines that geocode, price and publish raw order requests to the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platerun.config import JobConfig
from platerun.jobs import publish
from platerun.operators import geocode
from platerun.sources import tables
from platerun.streaming.order_stream import OrderStream


def geocode_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successfully geocoded requests with their coordinates and lookup ID."""
    request_columns = ("delivery_id", "requested_at", "delivery_destination")
    requests = tables.order_requests(spark, data_dir).select(*request_columns)
    geocoded = geocode.with_position(requests, tables.geocode_lookups(spark, data_dir))
    return geocoded.selectExpr(
        *request_columns,
        "double(lat_text) AS destination_lat",
        "double(lon_text) AS destination_lon",
        "lookup_id",
    )


def geocode_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses whose orders are dropped because geocoding failed, with the reason."""
    requests = tables.order_requests(spark, data_dir)
    return geocode.unmatched_addresses(
        requests, tables.geocode_lookups(spark, data_dir)
    )


def price_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's food price and delivery charge, along with the pricing inputs."""
    return publish.price_requests(tables.order_requests(spark, data_dir)).select(
        "delivery_id",
        "unit_price",
        "quantity",
        "base_charge",
        "delivery_distance",
        "food_price",
        "delivery_charge",
    )


def publish_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode, price and publish the requests to a new topic directory; return its messages."""
    return publish.preview_messages(
        _publish_requests(spark, data_dir).topic.read(spark)
    )


def requests_to_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer, then the streaming job on its output; return the three totals tables."""
    return (
        OrderStream(spark, _publish_requests(spark, data_dir)).drain().totals_listing()
    )


def _publish_requests(spark: SparkSession, data_dir: str) -> JobConfig:
    config = JobConfig.in_new_workspace(spark, "producer", input_dir=data_dir)
    publish.publish_orders(spark, config)
    return config
