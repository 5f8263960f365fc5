"""Order message decoding and validation, shared by batch and streaming jobs.

Each message is parsed once, using only built-in expressions. Invalid messages never raise an
exception; the failure is recorded in ``reject_reason``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    get,
    isnull,
    length,
    lit,
    map_keys,
    map_values,
    reverse,
    size,
    when,
)

from platerun.functions import addresses, clock, json_tokens
from platerun.functions.logic import any_of, first_matching_label, projection_barrier
from platerun.schemas import (
    ARRIVAL_COLUMNS,
    JSON_FIELD_BY_COLUMN,
    ORDER_COLUMNS,
    REJECTS,
    TEXT_LIMITS,
)

NUMERIC_COLUMNS = (
    "food_price",
    "delivery_distance",
    "destination_lat",
    "destination_lon",
    "delivery_charge",
)

# Absolute values at or above these limits overflow the order table's columns or the money type.
MAGNITUDE_LIMITS = {
    "food_price": 1e14,
    "delivery_distance": 1e14,
    "destination_lat": 1e3,
    "destination_lon": 1e3,
}

REJECT_REASONS = (
    "malformed",
    "unknown_field",
    "bad_type",
    "bad_number",
    "bad_date",
    "missing_date",
    "null_key",
    "short_address",
    "too_long",
    "out_of_range",
)

KNOWN_MEMBER_TOKENS = [
    json_tokens.string_token(name) for name in JSON_FIELD_BY_COLUMN.values()
]


def decode_messages(
    messages: DataFrame, zone: str = clock.BUSINESS_TIMEZONE
) -> DataFrame:
    """Add the eleven order columns, ``date_form`` and ``reject_reason`` to every message.

    ``reject_reason`` is null for an accepted message, and otherwise the first of
    ``REJECT_REASONS`` that applies. ``delivery_date`` is wall-clock time in ``zone``.
    """
    return decode_members(parse_members(messages), zone)


def filter_accepted(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that passed validation."""
    return decoded.filter("reject_reason IS NULL")


def filter_rejected(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that failed validation, in the quarantine table's schema."""
    return decoded.filter("reject_reason IS NOT NULL").select(*REJECTS.columns)


def prune_columns(
    decoded: DataFrame, columns: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Select arrival metadata, ``reject_reason``, ``columns`` and, for rejects only, the payload."""
    rejected_payload_sql = "if(reject_reason IS NULL, NULL, msg_value) AS msg_value"
    return decoded.selectExpr(
        *ARRIVAL_COLUMNS, "reject_reason", rejected_payload_sql, *columns
    )


def decode_accepted_orders(
    messages: DataFrame, zone: str = clock.BUSINESS_TIMEZONE
) -> DataFrame:
    """Return the arrival and order columns of accepted messages, without deduplicating by ID."""
    return filter_accepted(decode_messages(messages, zone)).select(
        *ARRIVAL_COLUMNS, *ORDER_COLUMNS
    )


def parse_members(messages: DataFrame) -> DataFrame:
    """Add ``member_names`` and ``member_values``, two arrays of JSON tokens.

    Members are stored in reverse order, so looking up a duplicate key returns its last
    occurrence. Both arrays are null for a malformed message.
    """
    parse_expr, split_expr = _parsing_steps()
    return messages.select("*", parse_expr).select("*", split_expr).drop("members")


def get_member_token(name: str) -> Column:
    """Return a member's token from a parsed message, or null if it is missing or JSON null."""
    position = array_position("member_names", json_tokens.string_token(name))
    return get("member_values", position.cast("int") - 1)


def decode_members(parsed: DataFrame, zone: str = clock.BUSINESS_TIMEZONE) -> DataFrame:
    """Decode and validate the output of ``parse_members``, which may have been repaired first."""
    passthrough_columns = [
        name for name in parsed.columns if name not in ("member_names", "member_values")
    ]
    for step in _decoding_steps(zone):
        parsed = parsed.select("*", step)
    return parsed.selectExpr(
        *passthrough_columns, *ORDER_COLUMNS, "date_form", "reject_reason"
    )


@cache
def _parsing_steps() -> tuple[Column, Column]:
    return (
        json_tokens.parse_object(col("msg_value")).alias("members"),
        projection_barrier(
            member_names=reverse(map_keys("members")),
            member_values=reverse(map_values("members")),
        ),
    )


@cache
def _decoding_steps(zone: str) -> tuple[Column, ...]:
    """Build the projections that extract member tokens, cast them and validate the results."""
    tokens = {column: col(name) for column, name in JSON_FIELD_BY_COLUMN.items()}
    numeric_exprs = {
        name: _number_or_zero(tokens[name], name) for name in NUMERIC_COLUMNS
    }
    numeric_exprs["exact_charge"] = numeric_exprs.pop("delivery_charge")
    timestamp_text = col("time_text")
    timestamp_format = col("time_form")
    is_supported = clock.is_in_supported_range(col("local_time"))
    return (
        projection_barrier(
            **{name: get_member_token(name) for name in JSON_FIELD_BY_COLUMN.values()}
        ),
        projection_barrier(
            time_text=json_tokens.to_text(tokens["delivery_date"]),
            **{name: json_tokens.to_text(tokens[name]) for name in TEXT_LIMITS},
            **numeric_exprs,
        ),
        clock.detect_timestamp_format(timestamp_text).alias("time_form"),
        clock.to_local(clock.parse_utc(timestamp_text, timestamp_format), zone).alias(
            "local_time"
        ),
        projection_barrier(
            delivery_charge=col("exact_charge").try_cast("int"),
            delivery_date=when(is_supported, col("local_time")),
            date_form=when(is_supported, timestamp_format)
            .when(json_tokens.is_blank(tokens["delivery_date"]), "missing")
            .otherwise("bad"),
        ),
        projection_barrier(
            reject_reason=_reject_reason(list(tokens.values()), list(numeric_exprs))
        ),
    )


def _number_or_zero(token: Column, column: str) -> Column:
    number = json_tokens.to_number(token, quoted_fractions=column != "delivery_charge")
    return when(json_tokens.is_blank(token), 0.0).otherwise(number)


def _has_unknown_member() -> Column:
    """Check for members that are not in the schema.

    Most messages match the producer's member list exactly, so a much cheaper equality check runs first.
    """
    names = col("member_names")
    expected_names = lit(KNOWN_MEMBER_TOKENS[::-1])
    return (names != expected_names) & (size(array_except(names, expected_names)) > 0)


def _reject_reason(tokens: list[Column], numeric_columns: list[str]) -> Column:
    address = col("delivery_destination")
    overflow_checks = [F.abs(name) >= limit for name, limit in MAGNITUDE_LIMITS.items()]
    reject_conditions = {
        "malformed": isnull("member_names"),
        "unknown_field": _has_unknown_member(),
        "bad_type": any_of(json_tokens.is_nested(token) for token in tokens),
        "bad_number": any_of(isnull(name) for name in numeric_columns),
        "bad_date": col("date_form") == "bad",
        "missing_date": col("date_form") == "missing",
        "null_key": isnull("delivery_id") | isnull("food_category"),
        "short_address": address.isNull()
        | ~addresses.has_min_words(address, addresses.DISTRICT_WORDS),
        "too_long": any_of(length(name) > limit for name, limit in TEXT_LIMITS.items()),
        "out_of_range": any_of(overflow_checks) | isnull("delivery_charge"),
    }
    return first_matching_label(
        {reason: reject_conditions[reason] for reason in REJECT_REASONS}
    )
