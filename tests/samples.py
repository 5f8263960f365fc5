"""Builders for small test datasets. All orders, accounts and addresses are synthetic."""

from __future__ import annotations

import json
import random
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platerun import schemas
from platerun.config import JobConfig

ABSENT = object()
TOPIC_START = datetime(2024, 10, 5, 3, 40)
ADDRESS = "한빛시 동구 느티로 12"

DEFAULT_ORDER_FIELDS = {
    "deliveryId": "A",
    "deliveryDate": "2024-10-05T12:34:56.123456+0900",
    "userId": "mina",
    "foodCategory": "국수",
    "foodPrice": 12000,
    "paymentMethod": "card",
    "deliveryDistance": 1.5,
    "deliveryDestination": ADDRESS,
    "destinationLat": "37.5",
    "destinationLon": "127.25",
    "deliveryCharge": 3450.0,
}

Row = dict[str, Any]


class RawJson(str):
    """A JSON fragment inserted into a payload verbatim."""


def make_order_json(**overrides: Any) -> str:
    """Build an order payload from defaults and overrides. Fields set to ``ABSENT`` are omitted."""
    fields = [
        f'"{name}": {value if isinstance(value, RawJson) else json.dumps(value, ensure_ascii=False)}'
        for name, value in {**DEFAULT_ORDER_FIELDS, **overrides}.items()
        if value is not ABSENT
    ]
    return "{" + ", ".join(fields) + "}"


def make_messages(payloads: Iterable[str | None], partition: int = 0) -> list[Row]:
    """Build messages with offsets starting at 0 and timestamps one second apart."""
    return [
        {
            "msg_key": None,
            "msg_value": payload,
            "msg_partition": partition,
            "msg_offset": offset,
            "msg_time": TOPIC_START + timedelta(seconds=offset),
        }
        for offset, payload in enumerate(payloads)
    ]


def make_stored_order(
    delivery_id: str, lat: Any = "37.5", lon: Any = "127.25", **overrides: Any
) -> Row:
    """Build an order table row whose defaults match ``make_order_json``."""
    return {
        "delivery_id": delivery_id,
        "delivery_date": datetime(2024, 10, 5, 12, 34, 56, 123000),
        "user_id": "mina",
        "food_category": "국수",
        "food_price": 12000.0,
        "payment_method": "card",
        "delivery_distance": 1.5,
        "delivery_destination": ADDRESS,
        "destination_lat": round(Decimal(lat), 14),
        "destination_lon": round(Decimal(lon), 14),
        "delivery_charge": 3450,
        **overrides,
    }


def make_order_request(delivery_id: str, **overrides: Any) -> Row:
    return {
        "delivery_id": delivery_id,
        "requested_at": datetime(2025, 2, 3, 3, 34, 56, 120000),
        "user_id": "mina",
        "food_category": "국수",
        "unit_price": 6001,
        "quantity": 2,
        "payment_method": "card",
        "delivery_distance": 1.5,
        "delivery_destination": ADDRESS,
        "base_charge": 2703,
        **overrides,
    }


def make_geocode_lookup(
    lookup_id: int, address: str, points: Sequence[tuple] | None, day: int = 1
) -> Row:
    """Build a geocode lookup row from (lat, lon) ``points``. None represents a failed lookup."""
    candidates = points and [
        {"address_name": address, "x": x, "y": y} for y, x in points
    ]
    return {
        "lookup_id": lookup_id,
        "query_address": address,
        "fetched_at": datetime(2025, 1, day),
        "candidates": candidates,
    }


def create_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable
) -> DataFrame:
    """Create a DataFrame from dicts or tuples, using Arrow to avoid Python in the query plan."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_rows(path: Path, schema: StructType, rows: Iterable) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def read_rows(directory: Path, table: str) -> list[Row]:
    return pq.read_table(directory / f"{table}.parquet").to_pylist()


def publish_messages(config: JobConfig, messages: Iterable[Row]) -> None:
    """Atomically add a message file to the topic directory so jobs never read a partial file."""
    path = Path(config.topic.path, f"{uuid.uuid4().hex}.parquet")
    temp_path = path.with_name(f".{path.name}")
    write_rows(temp_path, schemas.MESSAGE_SCHEMA, messages)
    temp_path.rename(path)


def make_shuffled_batches(messages: Sequence[Row], num_batches: int) -> list[list[Row]]:
    """Split messages into batches at random, ignoring arrival order."""
    shuffled = random.Random(0).sample(messages, len(messages))
    return [shuffled[start::num_batches] for start in range(num_batches)]


def _to_arrow_table(schema: StructType, rows: Iterable) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
