"""Synthetic edge-case rows for every input table. Some are deliberately malformed."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from tests.samples import (
    ABSENT,
    ADDRESS,
    DEFAULT_ORDER_FIELDS,
    RawJson,
    Row,
    make_geocode_lookup,
    make_messages,
    make_order_json,
    make_order_request,
    make_stored_order,
)

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "Guest",
        "국수 ",
        "\u1100\u116e\u11a8\u1109\u116e",
        "🍜",
        "\uff5e",
    ),
    *('say "hi"', "back\\", '\\" ', "[a]", "{b}", "null", "two\nlines", "12"),
    *("🍜" * 100, "x" * 101, "x" * 255, "x" * 256),
]
EDGE_CASE_ADDRESSES = [
    *(
        None,
        "",
        "   ",
        "한빛시",
        "한빛시 ",
        "한빛시\t동구",
        "한빛시\u3000동구",
        "한빛시 동구",
    ),
    *(
        "  한빛시   동구  느티로 ",
        "한빛시 동구\t느티로 3",
        "한빛시 \n",
        "누리시 동구 느티로 12",
    ),
    *("a " + "🍜" * 253, "a " + "🍜" * 254),
]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        0,
        -7,
        "12",
        "-0.5",
        "1e3",
        "1E+2",
        3450.9,
        -3450.9,
        "3450.0",
        0.00005,
        999.9999,
    ),
    *(
        " 1",
        "1 ",
        "+1",
        "01",
        ".5",
        "5.",
        "1f",
        "0x10",
        "1,000",
        "١٢",
        "NaN",
        "Infinity",
        "1\n",
    ),
    *(
        True,
        1000,
        -1000,
        2147483647,
        2147483647.9,
        2147483648,
        -2147483648.9,
        -2147483649,
    ),
    *(
        99999999999999.9,
        1e14,
        10**40,
        RawJson("1e999"),
        "-1e999",
        RawJson("2.5E1"),
        RawJson("1e-999"),
    ),
]
EDGE_CASE_TIMES = [
    *(
        None,
        "",
        1728099296123,
        "1728099296123",
        -1,
        0,
        10**18,
        10**30,
        1728099296123.0,
        True,
    ),
    *(
        "2024-10-05",
        "2024-02-30",
        "2024-1-5",
        "20241005",
        "2024-10-05T12:34",
        "2024-10-05Z",
    ),
    *(
        "2024-10-05T14:59:59.999999999",
        "2024-10-05T15:00:00",
        "2024-10-05T15:00:00.1234567890",
    ),
    *("2024-10-05T12:34:56Z", "2024-10-05T12:34:56z", "2024-10-05T12:34:56-03:30"),
    *(
        "2024-10-05T12:34:56+1800",
        "2024-10-05T12:34:56+1801",
        "2024-10-05T12:34:56+0960",
    ),
    *(
        "2024-10-05T12:34:56+09",
        "2024-10-05T24:00:00",
        "2024-10-05T23:59:60",
        "2024-10-05\n",
    ),
    *(
        "2024-10-05 12:34:56",
        "2024-10-05 00:00:00.9999",
        "2024-10-05T12:34:56.",
        " 2024-10-05",
    ),
    *("2024-03-10T02:30:00+0900", "2024-03-10T02:30:00", "2024-11-03T06:30:00Z"),
    *("1899-12-31T14:59:59.999", "1899-12-31T15:00:00", "1969-12-31T23:59:59.9999"),
    *(
        "9999-12-31T14:59:59.9999",
        "9999-12-31T15:00:00",
        "0000-01-01",
        "1988-07-01T00:00:00",
    ),
]
_WRONG_TYPE_VALUES = [ABSENT, ABSENT, 7, False, [], {"a": {"deliveryId": 1}}]
_EDGE_CASES_BY_FIELD = {
    **dict.fromkeys(DEFAULT_ORDER_FIELDS, EDGE_CASE_NUMBERS),
    **dict.fromkeys(
        ["deliveryId", "userId", "foodCategory", "paymentMethod"], EDGE_CASE_TEXTS
    ),
    "deliveryDate": EDGE_CASE_TIMES,
    "deliveryDestination": EDGE_CASE_ADDRESSES,
}
_TEXT_MUTATIONS = [
    lambda text: f" \n\t{text} and more",
    lambda text: text + text,
    lambda text: text[:-9],
    lambda text: f"[{text}]",
    lambda text: "\ufeff" + text,
    lambda text: text.replace('"', "'"),
    lambda text: text.replace(", ", ",\n  "),
    lambda text: text.replace("국", "\\uad6d").replace("userId", "\\u0075serId"),
    lambda text: text.replace("card", "ca\trd"),
    lambda text: text.replace("card", "\\x"),
    lambda text: text.replace("12000", "NaN"),
    lambda text: text.replace("12000", "012000"),
    lambda text: text.replace("foodPrice", "FOODPRICE"),
    lambda text: text.replace("userId", "uſerId"),
    lambda text: text[:-1] + ",}",
    lambda text: text[:-1] + ', "coupon": {"a": [1]}}',
    lambda text: text[:-1] + ', "foodPrice": null, "userId": "last"}',
    lambda text: text[:-1] + ', "DeliveryCharge": "10.0"}',
    lambda text: '{"foodPrice": [], "deliveryDate": "soon", ' + text[1:],
]
NON_ORDER_PAYLOADS = [
    None,
    "",
    "   ",
    "null",
    "42",
    '"text"',
    "[]",
    "{}",
    "{",
    '{"": 1}',
    "/**/{}",
]


def generate_edge_case_payloads(random_count: int) -> list[str | None]:
    """Generate one payload per edge case, plus ``random_count`` random combinations."""
    rng = random.Random(1)

    def make_payload(**overrides: object) -> str:
        return make_order_json(
            **{"deliveryId": f"odd-{rng.randrange(150)}", **overrides}
        )

    choices = {
        name: values + _WRONG_TYPE_VALUES
        for name, values in _EDGE_CASES_BY_FIELD.items()
    }
    payloads = [
        make_payload(**{name: value})
        for name, values in choices.items()
        for value in values
    ]
    payloads += [mutate(make_payload()) for mutate in _TEXT_MUTATIONS]
    for _ in range(random_count):
        field_names = rng.sample(list(choices), rng.randrange(4))
        payload = make_payload(
            **{name: rng.choice(choices[name]) for name in field_names}
        )
        payloads.append(
            rng.choice(_TEXT_MUTATIONS)(payload) if rng.random() < 0.4 else payload
        )
    return payloads + NON_ORDER_PAYLOADS


def build_edge_case_tables() -> dict[str, list[Row]]:
    """Build rows to append to each input table, with keys not used in the sample tables."""
    return {
        "order_messages": make_messages(generate_edge_case_payloads(100), partition=99),
        "stored_deliveries": _build_stored_deliveries(),
        "stored_documents": _build_stored_documents(),
        "order_requests": _build_order_requests(),
        "geocode_lookups": _build_geocode_lookups(),
        "service_addresses": [
            {"road_address": a} for a in EDGE_CASE_ADDRESSES * 2 if a is not None
        ],
    }


def _build_stored_deliveries() -> list[Row]:
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    offsets_ms = (0, 0, 120_000, 240_001)
    cases = [
        {"delivery_date": None},
        *(
            {"delivery_date": dst_gap_time + timedelta(milliseconds=ms)}
            for ms in offsets_ms
        ),
        *({"delivery_destination": address} for address in EDGE_CASE_ADDRESSES),
        *({"user_id": text, "payment_method": text} for text in EDGE_CASE_TEXTS * 2),
        *({"food_category": text} for text in EDGE_CASE_TEXTS),
        *(
            {"food_price": price}
            for price in (0.0, -0.0, -5.00005, 1e15, 4990.0, 48000.0)
        ),
        *({"delivery_distance": km} for km in (0.0, -1.0, 0.5, 3.0, 1e300)),
        *({"delivery_charge": charge} for charge in (0, -10, 2**31 - 1, 1745)),
        *(
            {"lat": lat, "lon": lon}
            for lat, lon in [(0, 0), (0, 127), (127, 37), (85, 180)]
        ),
        *(
            {"lat": lat, "lon": lon}
            for lat, lon in [(-85, "-179.999"), ("-0.001", "0.001")]
        ),
    ]
    defaults = {"delivery_date": datetime(2024, 8, 31, 23, 59, 59, 999000)}
    return [
        make_stored_order(f"odd-{n}", **{**defaults, **case})
        for n, case in enumerate(cases)
    ]


def _build_stored_documents() -> list[Row]:
    base_doc = {"deliveryDate": "2024-09-01 00:00:00.0"}
    documents = [
        {},
        {
            **base_doc,
            "foodPrice": "dear",
            "deliveryCharge": 10,
            "location": {"lat": 37, "lon": 127},
        },
        {**base_doc, "foodPrice": 1.00005, "location": None},
        {**base_doc, "location": "here", "foodPrice": 5},
        {
            "deliveryDate": "yesterday",
            "foodPrice": 7,
            "location": {"lat": -33.9, "lon": -70.7},
        },
        {"deliveryDate": "2024-09-01 00:00:00", "location": {"lat": 37}},
    ]
    payloads = [*map(json.dumps, documents), "", "not json", "[]", str(base_doc)]
    return [
        {"doc_id": f"odd-{20 * n}", "doc": payload}
        for n, payload in enumerate(payloads)
    ]


def _build_order_requests() -> list[Row]:
    cases = [
        {},
        *({"delivery_destination": address} for address in EDGE_CASE_ADDRESSES),
        *({"food_category": text, "user_id": text} for text in EDGE_CASE_TEXTS),
        *(
            {"unit_price": price, "quantity": 1}
            for price in (None, 1005, 1015, -1005, 0)
        ),
        {"unit_price": 2**31 - 1, "quantity": 2**31 - 1},
        *(
            {"delivery_distance": km}
            for km in (None, float("nan"), float("inf"), 1e308, 1e9, -0.1)
        ),
        *({"base_charge": base} for base in (None, 255, 265)),
        {"requested_at": datetime(2025, 3, 9, 2, 30)},
    ]
    return [make_order_request(f"odd-{n}", **case) for n, case in enumerate(cases)] * 2


def _build_geocode_lookups() -> list[Row]:
    lookups = [
        (ADDRESS, [("1", "2")], 1),
        (ADDRESS, [("3", "4")], 2),
        (ADDRESS, [("37.500000000000005", "127.250"), ("5", "6")], 2),
        (ADDRESS, [], 3),
        (ADDRESS, None, 4),
        ("", None, 1),
        ("   ", [], 1),
        ("   ", None, 2),
        ("한빛시", [("-37", "127")], 1),
        ("한빛시 ", [("37.5", "127")], 1),
        ("한빛시 ", [("3e1", "127"), ("37.5", "127")], 2),
        ("한빛시 동구", [(None, "127")], 1),
        ("한빛시\t동구", [("37\n", "127")], 1),
    ]
    return [
        make_geocode_lookup(10**12 + n, *lookup) for n, lookup in enumerate(lookups)
    ]
