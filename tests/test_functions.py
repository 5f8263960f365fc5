"""Tests for scalar column functions: addresses, money, pricing and timestamps."""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col

from platerun.functions import addresses, clock, pricing
from platerun.functions.money import money, sum_money
from tests.samples import create_dataframe


def evaluate(spark, column_fn, types, inputs):
    """Apply a column function to each input (a tuple or scalar) and return results by input."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in zip("abcd", types.split())
    )
    df = create_dataframe(
        spark, schema, [row if isinstance(row, tuple) else (row,) for row in inputs]
    )
    results = df.select(column_fn(*map(col, df.columns))).collect()
    return {value: result[0] for value, result in zip(inputs, results, strict=True)}


@pytest.mark.parametrize(
    ("area", "count"), [(addresses.district, 2), (addresses.road, 3)]
)
def test_addresses_split_only_on_ascii_space(spark, area, count):
    texts = ["".join(chars) for n in range(8) for chars in product("가\t ", repeat=n)]
    for text, actual in evaluate(spark, area, "string", [None, *texts]).items():
        words = [word for word in (text or "").split(" ") if word]
        assert actual == (
            " ".join(words[:count]) if len(words) >= count else None
        ), repr(text)


def test_money_rounds_shortest_decimal_representation_half_up(spark):
    expected = {
        0.1: "0.1",
        1.00005: "1.0001",
        -1.00005: "-1.0001",
        2.00004: "2",
        1e15: "1e15",
    }
    actual = evaluate(spark, money, "double", expected)
    assert actual == {amount: Decimal(text) for amount, text in expected.items()}


def test_money_sums_are_exact(spark):
    amounts = create_dataframe(spark, "a double", [(1e15,), *[(0.1,)] * 10, (-1e15,)])
    assert amounts.select(sum_money(amounts.a)).first()[0] == 1


def test_food_price_rounds_half_even_to_nearest_ten(spark):
    inputs = list(
        product([0, 1004, 1005, 1015, -1005, 2**31 - 1], [1, 3, -2, 2**31 - 1])
    )
    actual = evaluate(spark, pricing.food_price, "int int", inputs)
    assert actual == {
        (price, quantity): round(price * quantity, -1) for price, quantity in inputs
    }


def test_delivery_charge_rounds_like_python(spark):
    inputs = list(
        product(range(1000, 1021), [tenths / 10 for tenths in range(-3, 31)] + [0.01])
    )
    actual = evaluate(spark, pricing.delivery_charge, "int double", inputs)
    assert actual == {(base, km): round(base + 500 * km, -1) for base, km in inputs}


def test_delivery_charge_is_null_when_missing_or_non_finite(spark):
    inputs = [(None, 1.0), (1, None), (1, math.nan), (1, -math.inf), (1, 1e308)]
    actual = evaluate(spark, pricing.delivery_charge, "int double", inputs)
    assert set(actual.values()) == {None}


def test_document_timestamps_drop_trailing_zeros_and_round_trip(spark):
    expected = {
        datetime(2024, 1, 6, 0, 30): "2024-01-06 00:30:00.0",
        datetime(2024, 3, 10, 2, 30, 10, 100000): "2024-03-10 02:30:10.1",
        datetime(2024, 1, 5, 12, 0, 0, 120000): "2024-01-05 12:00:00.12",
        datetime(9999, 12, 31, 23, 59, 59, 7000): "9999-12-31 23:59:59.007",
    }
    assert (
        evaluate(spark, clock.format_document_time, "timestamp_ntz", expected)
        == expected
    )
    parsed = evaluate(spark, clock.parse_document_time, "string", expected.values())
    assert list(parsed.values()) == list(expected)


@pytest.mark.parametrize(
    ("zone", "expected"),
    [
        ("+09:00", "2025-02-03T12:34:56.120000+0900"),
        ("UTC", "2025-02-03T03:34:56.120000+0000"),
        ("America/St_Johns", "2025-02-03T00:04:56.120000-0330"),
    ],
)
def test_message_timestamps_include_utc_offset_and_round_trip(spark, zone, expected):
    utc = datetime(2025, 2, 3, 3, 34, 56, 120000)
    formatted = clock.format_message_time(clock.wall_clock(str(utc)), zone)
    result = spark.range(1).select(
        formatted, clock.parse_utc(formatted, clock.detect_timestamp_format(formatted))
    )
    assert tuple(result.first()) == (expected, utc)


def test_weekdays_and_hours_ignore_session_dst_transition(spark):
    timestamps = [datetime(2024, 3, 7, 2, 59) + timedelta(days=n) for n in range(7)]
    weekdays = evaluate(spark, clock.weekday_name, "timestamp_ntz", timestamps)
    assert weekdays == {ts: f"{ts:%A}".lower() for ts in timestamps}
    hours = evaluate(spark, clock.start_of_hour, "timestamp_ntz", timestamps)
    assert hours == {ts: ts.replace(minute=0) for ts in timestamps}


def test_durations_ignore_session_dst_transition(spark):
    before = datetime(2024, 3, 10, 1)
    after = datetime(2024, 3, 10, 4, 0, 0, 1999)
    expected = {(before, after): 10_800_001, (after, before): -10_800_001}
    types = "timestamp_ntz timestamp_ntz"
    assert evaluate(spark, clock.millis_between, types, expected) == expected
