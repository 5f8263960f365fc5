"""Tests for message decoding and validation."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platerun.operators.decode import REJECT_REASONS, decode_messages
from platerun.schemas import MESSAGE_SCHEMA, ORDER_COLUMNS
from tests import brute_force
from tests.odd_rows import generate_edge_case_payloads
from tests.samples import (
    ABSENT,
    ADDRESS,
    RawJson,
    create_dataframe,
    make_messages,
    make_order_json,
)

# Synthetic messages, most of them deliberately corrupted.
REJECTED_CASES = {
    "no value": (None, "malformed"),
    "cut off": (make_order_json()[:-1], "malformed"),
    "single quotes": (make_order_json().replace('"', "'"), "malformed"),
    "an array of orders": (f"[{make_order_json()}]", "malformed"),
    "bare NaN": (make_order_json(foodPrice=RawJson("NaN")), "malformed"),
    "an extra member": (make_order_json(coupon=None), "unknown_field"),
    "a name in another case": (
        make_order_json(userId=ABSENT, UserId="mina"),
        "unknown_field",
    ),
    "an object as user": (make_order_json(userId={"name": "mina"}), "bad_type"),
    "a word as price": (make_order_json(foodPrice="abc"), "bad_number"),
    "a quoted fraction as charge": (
        make_order_json(deliveryCharge="3450.0"),
        "bad_number",
    ),
    "a space for the T": (
        make_order_json(deliveryDate="2024-10-05 12:34:56"),
        "bad_date",
    ),
    "an impossible date": (make_order_json(deliveryDate="2023-02-29"), "bad_date"),
    "an empty date": (make_order_json(deliveryDate=""), "missing_date"),
    "an empty object": ("{}", "missing_date"),
    "no id": (make_order_json(deliveryId=ABSENT), "null_key"),
    "a null category": (make_order_json(foodCategory=None), "null_key"),
    "words parted by a tab": (
        make_order_json(deliveryDestination="한빛시\t동구 "),
        "short_address",
    ),
    "a long category": (make_order_json(foodCategory="x" * 101), "too_long"),
    "a latitude of 1000": (make_order_json(destinationLat="-1000"), "out_of_range"),
    "a charge beyond 32 bits": (make_order_json(deliveryCharge=2**31), "out_of_range"),
    "a price of 1,200 digits": (make_order_json(foodPrice=10**1199), "out_of_range"),
    "an id of 1,200 digits": (make_order_json(deliveryId=-(10**1199)), "too_long"),
    "1,200 digits in an array": (make_order_json(userId=[10**1199]), "bad_type"),
    "1,200 digits after a zero": (
        make_order_json(foodPrice=RawJson("0" + "1" * 1199)),
        "malformed",
    ),
    "two faults": (make_order_json(deliveryId=None, foodPrice="x"), "bad_number"),
}
ACCEPTED_CASES = {
    "a quoted price": (make_order_json(foodPrice="1.5e3"), "food_price", 1500.0),
    "an empty price": (make_order_json(foodPrice=""), "food_price", 0.0),
    "a null latitude": (make_order_json(destinationLat=None), "destination_lat", 0.0),
    "no charge": (make_order_json(deliveryCharge=ABSENT), "delivery_charge", 0),
    "a fractional charge": (
        make_order_json(deliveryCharge=-3450.9),
        "delivery_charge",
        -3450,
    ),
    "a numeric user": (make_order_json(userId=42), "user_id", "42"),
    "a bare minus zero": (
        make_order_json(deliveryId=RawJson("-0"), userId=RawJson("-0 ")),
        "user_id",
        "-0",
    ),
    "minus zero inside text": (
        make_order_json(userId='": -0, \\'),
        "user_id",
        '": -0, \\',
    ),
    "minus zero as exponent": (
        make_order_json(foodPrice=RawJson("7e-0")),
        "food_price",
        7.0,
    ),
    "1,200 decimals": (
        make_order_json(foodPrice=RawJson("2.5" + "0" * 1200)),
        "food_price",
        2.5,
    ),
    "text that looks nested": (make_order_json(userId="[vip]"), "user_id", "[vip]"),
    "quotes and backslashes": (make_order_json(userId=' "a" \\'), "user_id", ' "a" \\'),
    "100 emoji": (
        make_order_json(foodCategory="🍜" * 100),
        "food_category",
        "🍜" * 100,
    ),
    "a repeated member": ('{"userId": [], ' + make_order_json()[1:], "user_id", "mina"),
    "text after the object": (make_order_json() + "}x", "delivery_id", "A"),
    "a date alone": (
        make_order_json(deliveryDate="2024-10-05"),
        "delivery_date",
        datetime(2024, 10, 5, 9),
    ),
    "epoch milliseconds": (
        make_order_json(deliveryDate=1704425696123),
        "delivery_date",
        datetime(2024, 1, 5, 12, 34, 56, 123000),
    ),
    "a time without offset": (
        make_order_json(deliveryDate="2024-11-03T06:30:00.9999"),
        "delivery_date",
        datetime(2024, 11, 3, 15, 30, 0, 999000),
    ),
}


def decode_payloads(spark, payloads, **options):
    rows = decode_messages(
        create_dataframe(spark, MESSAGE_SCHEMA, make_messages(payloads)), **options
    ).collect()
    return {row.msg_value: row for row in rows}


@pytest.fixture(scope="module")
def decoded(spark):
    return decode_payloads(
        spark,
        [case[0] for case in (*REJECTED_CASES.values(), *ACCEPTED_CASES.values())],
    )


def test_valid_message_decodes_all_fields(spark):
    (row,) = decode_payloads(spark, [make_order_json()]).values()
    order_time = datetime(2024, 10, 5, 12, 34, 56, 123000)
    expected = [
        "A",
        order_time,
        "mina",
        "국수",
        12000.0,
        "card",
        1.5,
        ADDRESS,
        37.5,
        127.25,
        3450,
    ]
    assert [row[name] for name in ORDER_COLUMNS] == expected


@pytest.mark.parametrize("case", REJECTED_CASES)
def test_invalid_message_gets_first_matching_reject_reason(decoded, case):
    payload, reason = REJECTED_CASES[case]
    assert decoded[payload].reject_reason == reason


@pytest.mark.parametrize("case", ACCEPTED_CASES)
def test_valid_edge_case_message_is_accepted(decoded, case):
    payload, column, expected = ACCEPTED_CASES[case]
    assert (decoded[payload].reject_reason, decoded[payload][column]) == (
        None,
        expected,
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_edge_case_decoding_matches_python_reference(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    decoded = decode_payloads(spark, generate_edge_case_payloads(4000))
    for payload, row in decoded.items():
        fields = brute_force.parse_json_fields(payload)
        order = (
            None if row.reject_reason else {name: row[name] for name in ORDER_COLUMNS}
        )
        assert (row.reject_reason, order) == brute_force.validate_order(fields), payload
        if fields is not None:
            expected = brute_force.parse_order_time(dict(fields).get("deliveryDate"))
            assert (row.date_form, row.delivery_date) == expected, payload
    assert {row.reject_reason for row in decoded.values()} == {None, *REJECT_REASONS}


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(st.sampled_from('"\\ {[u') | st.characters(codec="utf-8")), min_size=40
    )
)
def test_strings_round_trip_regardless_of_escaping(spark, users):
    user_by_payload = {
        make_order_json(userId=RawJson(json.dumps(user, ensure_ascii=escaped))): user
        for user in users
        for escaped in (True, False)
    }
    assert {
        payload: row.user_id
        for payload, row in decode_payloads(spark, user_by_payload).items()
    } == user_by_payload


def test_decoding_supports_time_zone_with_dst(spark):
    payloads = [
        make_order_json(deliveryDate=f"2024-{month}-15T23:30:00Z")
        for month in ("01", "07")
    ]
    decoded = decode_payloads(spark, payloads, zone="Europe/London")
    timestamps = [decoded[payload].delivery_date for payload in payloads]
    assert timestamps == [datetime(2024, 1, 15, 23, 30), datetime(2024, 7, 16, 0, 30)]
