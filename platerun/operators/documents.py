"""Serialization of orders to and from JSON documents for mapping tools."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, struct, to_json

from platerun.functions import clock
from platerun.functions.json_tokens import STRICT_JSON_OPTIONS
from platerun.functions.logic import finite_or_null, projection_barrier
from platerun.schemas import JSON_FIELD_BY_COLUMN, TEXT, build_schema

# Coordinates are nested under ``location``, the geo-point format that mapping tools expect.
_LOCATION_MEMBER_BY_COLUMN = {"destination_lat": "lat", "destination_lon": "lon"}
_TOP_LEVEL_MEMBER_BY_COLUMN = {
    column: name
    for column, name in JSON_FIELD_BY_COLUMN.items()
    if column not in _LOCATION_MEMBER_BY_COLUMN
}
_NUMERIC_COLUMNS = (
    "food_price",
    "delivery_distance",
    "delivery_charge",
    *_LOCATION_MEMBER_BY_COLUMN,
)

# Leaf fields are read as strings and cast afterwards, so one invalid value can't affect the others.
DOCUMENT_BODY_SCHEMA = build_schema(
    **dict.fromkeys(_TOP_LEVEL_MEMBER_BY_COLUMN.values(), TEXT),
    location=build_schema(**dict.fromkeys(_LOCATION_MEMBER_BY_COLUMN.values(), TEXT)),
)


def to_documents(orders: DataFrame) -> DataFrame:
    """Replace the eleven order columns with ``doc_id`` and ``doc``, preserving other columns."""
    document_columns = {"doc_id": col("delivery_id"), "doc": document_text()}
    return orders.withColumns(document_columns).drop(*JSON_FIELD_BY_COLUMN)


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse ``doc`` and add the order columns plus ``date_text``, the raw date string.

    All numeric columns are doubles. Missing or unparseable members become null.
    """
    parse_expr = projection_barrier(
        body=from_json("doc", DOCUMENT_BODY_SCHEMA, STRICT_JSON_OPTIONS)
    )
    return (
        documents.select("*", parse_expr)
        .withColumns(_extract_body_columns())
        .drop("body")
    )


def preview_documents(documents: DataFrame) -> DataFrame:
    """Return each document with the fields shown on a map pin, parsed from its JSON."""
    return parse_documents(documents).selectExpr(
        "doc_id",
        "doc",
        "date_text",
        "user_id",
        "food_price",
        "delivery_destination",
        "try_cast(delivery_charge AS INT) AS delivery_charge",
        "destination_lat AS lat",
        "destination_lon AS lon",
    )


@cache
def document_text() -> Column:
    """Serialize the eleven order columns as a JSON document."""
    members = {
        name: col(column) for column, name in _TOP_LEVEL_MEMBER_BY_COLUMN.items()
    }
    members["deliveryDate"] = clock.format_document_time(members["deliveryDate"])
    members["location"] = struct(
        *[
            col(column).cast("double").alias(name)
            for column, name in _LOCATION_MEMBER_BY_COLUMN.items()
        ]
    )
    body = struct(*[value.alias(name) for name, value in members.items()])
    return to_json(body, {"ignoreNullFields": "false"})


@cache
def _extract_body_columns() -> dict[str, Column]:
    columns = {
        column: col(f"body.{name}")
        for column, name in _TOP_LEVEL_MEMBER_BY_COLUMN.items()
    }
    for column, name in _LOCATION_MEMBER_BY_COLUMN.items():
        columns[column] = col(f"body.location.{name}")
    for column in _NUMERIC_COLUMNS:
        columns[column] = finite_or_null(columns[column].try_cast("double"))
    columns["date_text"] = columns["delivery_date"]
    columns["delivery_date"] = clock.parse_document_time(columns["date_text"])
    return columns
