"""Pure-Python reference implementation of the message rules, to verify the Spark expressions."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable
from datetime import datetime, timedelta
from typing import Any

from platerun.schemas import ARRIVAL_COLUMNS, JSON_FIELD_BY_COLUMN
from tests.samples import Row

_INTEGER = r"-?(0|[1-9][0-9]*)"
_NUMBER = _INTEGER + r"(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_ISO_TIME = re.compile(
    r"(\d{4})-(\d\d)-(\d\d)"
    r"(?:T(\d\d):(\d\d):(\d\d)(?:\.(?P<fraction>\d{1,9}))?(?P<zone>Z|[+-]\d\d:?[0-5]\d)?)?",
    re.ASCII,
)
_SPACED_TIME = re.compile(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,9})?", re.ASCII)
_MAX_LENGTHS = {
    "deliveryId": 255,
    "userId": 255,
    "deliveryDestination": 255,
    "foodCategory": 100,
    "paymentMethod": 100,
}
_EXCLUSIVE_BOUNDS = {
    "foodPrice": (-1e14, 1e14),
    "deliveryDistance": (-1e14, 1e14),
    "destinationLat": (-1000, 1000),
    "destinationLon": (-1000, 1000),
    "deliveryCharge": (-(2**31) - 1, 2**31),
}

JsonFields = list[tuple[str, Any]]


class _NumberLiteral(str):
    """The original text of an unquoted JSON number."""


class _ValidationError(Exception):
    pass


def parse_json_fields(text: str | None) -> JsonFields | None:
    """Return the top-level JSON fields in source order, or None if the text is malformed."""
    decoder = json.JSONDecoder(
        object_pairs_hook=list,
        parse_int=_NumberLiteral,
        parse_float=_NumberLiteral,
        parse_constant=int,
    )
    text = (text or "").lstrip(" \t\r\n")
    try:
        return decoder.raw_decode(text)[0] if text.startswith("{") else None
    except ValueError:
        return None


def repair_fields(fields: JsonFields | None) -> JsonFields | None:
    """Apply the same three repairs as a quarantine replay."""
    if fields is None:
        return None
    canonical_names = {
        name.encode().lower(): name for name in JSON_FIELD_BY_COLUMN.values()
    }
    repaired = {
        canonical_names.get(name.encode().lower()): value for name, value in fields
    }
    repaired.pop(None, None)
    delivery_date = repaired.get("deliveryDate")
    if isinstance(delivery_date, str) and _SPACED_TIME.fullmatch(delivery_date):
        repaired["deliveryDate"] = delivery_date.replace(" ", "T") + "+0900"
    return list(repaired.items())


def validate_order(fields: JsonFields | None) -> tuple[str | None, Row | None]:
    """Return ``(None, order)`` if the fields are valid, otherwise ``(reject_reason, None)``."""
    try:
        return None, _order(fields)
    except _ValidationError as error:
        return str(error), None


def parse_order_time(value: Any) -> tuple[str, datetime | None]:
    """Return the format of a ``deliveryDate`` value and its timestamp in UTC+9."""
    if value is None or value == "":
        return "missing", None
    try:
        date_format, local_time = _parse_local_time(value)
    except (TypeError, ValueError, OverflowError):
        return "bad", None
    return (date_format, local_time) if local_time.year >= 1900 else ("bad", None)


def decode_accepted_orders(messages: Iterable[Row]) -> list[Row]:
    sorted_messages = sorted(
        messages, key=lambda message: [message[name] for name in ARRIVAL_COLUMNS]
    )
    orders = (
        validate_order(parse_json_fields(message["msg_value"]))[1]
        for message in sorted_messages
    )
    return [order for order in orders if order]


def extract_district(address: str | None) -> str | None:
    words = [word for word in (address or "").split(" ") if word]
    return " ".join(words[:2]) if len(words) >= 2 else None


def build_document_fields(order: Row) -> JsonFields:
    """Return the expected fields of an order's index document, in serialization order."""
    fields = {name: order[column] for column, name in JSON_FIELD_BY_COLUMN.items()}
    delivery_date = fields["deliveryDate"]
    fraction = f"{delivery_date.microsecond // 1000:03d}".rstrip("0") or "0"
    fields["deliveryDate"] = f"{delivery_date:%Y-%m-%d %H:%M:%S}.{fraction}"
    lat = float(fields.pop("destinationLat"))
    lon = float(fields.pop("destinationLon"))
    return [*fields.items(), ("location", [("lat", lat), ("lon", lon)])]


def _parse_local_time(value: Any) -> tuple[str, datetime]:
    if re.fullmatch(r"-?[0-9]+", value):
        return "epoch", datetime(1970, 1, 1, 9) + timedelta(milliseconds=int(value))
    parts = _ISO_TIME.fullmatch(value)
    millis = int((parts["fraction"] or "").ljust(3, "0")[:3])
    naive_time = datetime(
        *(int(part or 0) for part in parts.groups()[:6]), millis * 1000
    )
    offset = datetime.strptime(parts["zone"] or "Z", "%z").utcoffset()
    if abs(offset) > timedelta(hours=18):
        raise ValueError(offset)
    date_format = "offset" if parts["zone"] else "utc" if parts[4] else "date"
    return date_format, naive_time + (timedelta(hours=9) - offset)


def _order(fields: JsonFields | None) -> Row:
    _reject_if(fields is None, "malformed")
    payload = dict(fields)
    _reject_if(payload.keys() - JSON_FIELD_BY_COLUMN.values(), "unknown_field")
    _reject_if(any(isinstance(value, list) for value in payload.values()), "bad_type")
    numbers = {
        name: _parse_number(name, payload.get(name)) for name in _EXCLUSIVE_BOUNDS
    }
    date_format, delivery_date = parse_order_time(payload.get("deliveryDate"))
    _reject_if(delivery_date is None, f"{date_format}_date")
    strings = {name: _coerce_text(payload.get(name)) for name in _MAX_LENGTHS}
    _reject_if(
        strings["deliveryId"] is None or strings["foodCategory"] is None, "null_key"
    )
    _reject_if(
        extract_district(strings["deliveryDestination"]) is None, "short_address"
    )
    _reject_if(
        any(len(strings[name] or "") > limit for name, limit in _MAX_LENGTHS.items()),
        "too_long",
    )
    in_range = (
        low < numbers[name] < high for name, (low, high) in _EXCLUSIVE_BOUNDS.items()
    )
    _reject_if(not all(in_range), "out_of_range")
    numbers["deliveryCharge"] = math.trunc(numbers["deliveryCharge"])
    values = {**strings, **numbers, "deliveryDate": delivery_date}
    return {column: values[name] for column, name in JSON_FIELD_BY_COLUMN.items()}


def _parse_number(name: str, value: Any) -> float:
    if value is None or value == "":
        return 0.0
    requires_integer = name == "deliveryCharge" and not isinstance(
        value, _NumberLiteral
    )
    _reject_if(
        not re.fullmatch(_INTEGER if requires_integer else _NUMBER, str(value)),
        "bad_number",
    )
    return float(value)


def _coerce_text(value: Any) -> str | None:
    return json.dumps(value) if isinstance(value, bool) else value and str(value)


def _reject_if(condition: object, reason: str) -> None:
    if condition:
        raise _ValidationError(reason)
