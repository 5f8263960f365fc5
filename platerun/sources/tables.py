"""Readers for the six input tables, each stored as ``<name>.parquet`` (file or directory) in one directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platerun import schemas
from platerun.filesystem import as_stream_path
from platerun.operators.decode import decode_accepted_orders
from platerun.sources.topic import READ_ALL_FILES_OPTIONS, FileTopic

INPUT_SCHEMAS = {
    "order_messages": schemas.MESSAGE_SCHEMA,
    "stored_deliveries": schemas.STORED_ORDER_SCHEMA,
    "stored_documents": schemas.DOCUMENT_SCHEMA,
    "order_requests": schemas.ORDER_REQUEST_SCHEMA,
    "geocode_lookups": schemas.GEOCODE_LOOKUP_SCHEMA,
    "service_addresses": schemas.SERVICE_ADDRESS_SCHEMA,
}


def _path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def _read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        _path(data_dir, table_name)
    )


def get_order_topic(data_dir: str) -> FileTopic:
    """Return the retained order topic, which supports streaming and batch reads."""
    return FileTopic(_path(data_dir, "order_messages"))


def order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all retained messages from the order topic."""
    return get_order_topic(data_dir).read(spark)


def read_topic_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic's accepted messages as decoded orders with their arrival columns."""
    return decode_accepted_orders(order_messages(spark, data_dir))


def stored_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order table snapshot from before the topic's first message. Timestamps are in local time."""
    return _read_input(spark, data_dir, "stored_deliveries")


def stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document index snapshot from before the topic's first message."""
    return _read_input(spark, data_dir, "stored_documents")


def order_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read new orders that have not yet been geocoded, priced or published."""
    return _read_input(spark, data_dir, "order_requests")


def read_order_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order requests, picking up new files as they are added to the directory."""
    path = as_stream_path(spark, _path(data_dir, "order_requests"))
    return (
        spark.readStream.schema(schemas.ORDER_REQUEST_SCHEMA)
        .options(**READ_ALL_FILES_OPTIONS)
        .parquet(path)
    )


def geocode_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cached responses from the geocoding service."""
    return _read_input(spark, data_dir, "geocode_lookups")


def service_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained list of roads in the service area."""
    return _read_input(spark, data_dir, "service_addresses")
