"""Input schemas and specifications of the keyed output tables."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(28, 4)
DEGREES = DecimalType(17, 14)


def build_schema(*schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``schemas`` followed by the named ``columns``."""
    fields = [field for schema in schemas for field in schema]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# Messages are identified by partition and offset, and ordered by the broker's append time.
POSITION_COLUMNS = ("msg_partition", "msg_offset")
ARRIVAL_COLUMNS = ("msg_time", *POSITION_COLUMNS)
ARRIVAL_SCHEMA = build_schema(
    msg_partition=LONG, msg_offset=LONG, msg_time=TIMESTAMP_NTZ
)

MESSAGE_SCHEMA = build_schema(
    build_schema(msg_key=TEXT, msg_value=TEXT), ARRIVAL_SCHEMA
)

# Maps the eleven order columns to their JSON field names, in payload order.
JSON_FIELD_BY_COLUMN = {
    "delivery_id": "deliveryId",
    "delivery_date": "deliveryDate",
    "user_id": "userId",
    "food_category": "foodCategory",
    "food_price": "foodPrice",
    "payment_method": "paymentMethod",
    "delivery_distance": "deliveryDistance",
    "delivery_destination": "deliveryDestination",
    "destination_lat": "destinationLat",
    "destination_lon": "destinationLon",
    "delivery_charge": "deliveryCharge",
}
ORDER_COLUMNS = tuple(JSON_FIELD_BY_COLUMN)
ORDER_DETAIL_COLUMNS = ORDER_COLUMNS[1:]

# Shared account for orders placed without signing in.
GUEST_ACCOUNT = "guest"

# Maximum lengths of the order table's text columns, in code points.
TEXT_LIMITS = {
    "delivery_id": 255,
    "user_id": 255,
    "food_category": 100,
    "payment_method": 100,
    "delivery_destination": 255,
}

STORED_ORDER_SCHEMA = build_schema(
    delivery_id=TEXT,
    delivery_date=TIMESTAMP_NTZ,
    user_id=TEXT,
    food_category=TEXT,
    food_price=DOUBLE,
    payment_method=TEXT,
    delivery_distance=DOUBLE,
    delivery_destination=TEXT,
    destination_lat=DEGREES,
    destination_lon=DEGREES,
    delivery_charge=INT,
)

# Decoded order columns, excluding the ID. Coordinates are still doubles at this stage.
DECODED_DETAILS_SCHEMA = build_schema(
    **{
        f.name: DOUBLE if f.dataType == DEGREES else f.dataType
        for f in STORED_ORDER_SCHEMA[1:]
    }
)

DOCUMENT_SCHEMA = build_schema(doc_id=TEXT, doc=TEXT)

ORDER_REQUEST_SCHEMA = build_schema(
    delivery_id=TEXT,
    requested_at=TIMESTAMP_NTZ,
    user_id=TEXT,
    food_category=TEXT,
    unit_price=INT,
    quantity=INT,
    payment_method=TEXT,
    delivery_distance=DOUBLE,
    delivery_destination=TEXT,
    base_charge=INT,
)

GEOCODE_LOOKUP_SCHEMA = build_schema(
    lookup_id=LONG,
    query_address=TEXT,
    fetched_at=TIMESTAMP_NTZ,
    candidates=ArrayType(build_schema(address_name=TEXT, x=TEXT, y=TEXT)),
)

SERVICE_ADDRESS_SCHEMA = build_schema(road_address=TEXT)


class DedupPolicy(Enum):
    """Determines which row a keyed table keeps when a key is written more than once.

    The two arrival policies compare ``ARRIVAL_COLUMNS``, so the result doesn't depend on how
    messages were batched. Rows without arrival metadata are historical data predating the topic.
    """

    LAST_WRITE = "last write"
    LAST_ARRIVAL = "last arrival"
    FIRST_ARRIVAL = "first arrival"


@dataclass(frozen=True)
class TableSpec:
    """Storage-independent specification of an output table.

    Attributes:
        dated_by: SQL expression for each row's date, used to filter reads by date.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    keep: DedupPolicy = DedupPolicy.LAST_WRITE
    dated_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def values(self) -> list[str]:
        """The non-key column names."""
        return [name for name in self.columns if name not in self.key]


DELIVERY_INFORMATION = TableSpec(
    "delivery_information",
    build_schema(STORED_ORDER_SCHEMA, ARRIVAL_SCHEMA),
    key=("delivery_id",),
    keep=DedupPolicy.LAST_ARRIVAL,
    dated_by="delivery_date",
)
PAY_PER_DESTINATION = TableSpec(
    "pay_per_destination",
    build_schema(
        delivery_date=DATE,
        delivery_destination=TEXT,
        total_food_price=MONEY,
        total_delivery_charge=MONEY,
    ),
    key=("delivery_date", "delivery_destination"),
)
CHARGE_PER_DAY = TableSpec(
    "charge_per_day",
    build_schema(month=INT, day=TEXT, total_delivery_charge=MONEY),
    key=("month", "day"),
)
PAY_PER_CATEGORY = TableSpec(
    "pay_per_category",
    build_schema(delivery_date=DATE, food_category=TEXT, total_food_price=MONEY),
    key=("delivery_date", "food_category"),
)
DELIVERY_INDEX = TableSpec(
    "delivery_index",
    build_schema(DOCUMENT_SCHEMA, ARRIVAL_SCHEMA),
    key=("doc_id",),
    keep=DedupPolicy.FIRST_ARRIVAL,
    dated_by="msg_time",
)
INDEX_CONFLICTS = TableSpec(
    "index_conflicts", build_schema(ARRIVAL_SCHEMA, doc_id=TEXT), key=POSITION_COLUMNS
)
REJECTS = TableSpec(
    "rejects",
    build_schema(ARRIVAL_SCHEMA, msg_value=TEXT, reject_reason=TEXT),
    key=POSITION_COLUMNS,
)

TOTALS_TABLES = (PAY_PER_DESTINATION, CHARGE_PER_DAY, PAY_PER_CATEGORY)
RELATIONAL_TABLES = (DELIVERY_INFORMATION, *TOTALS_TABLES)
ORDER_OUTPUTS = (*RELATIONAL_TABLES, DELIVERY_INDEX)


def build_quarantine_spec(output: TableSpec) -> TableSpec:
    """Build the quarantine table spec for valid messages that ``output`` permanently rejects."""
    schema = build_schema(ARRIVAL_SCHEMA, delivery_id=TEXT, refusal_reason=TEXT)
    return TableSpec(f"{output.name}_refusals", schema, POSITION_COLUMNS)
