"""Report tests using hand-written rows for edge cases the sample tables don't cover."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import accumulate

from platerun.reports import customers, maps, sales
from platerun.schemas import MESSAGE_SCHEMA, STORED_ORDER_SCHEMA
from tests.comparing import assert_same_rows
from tests.samples import create_dataframe, make_stored_order


def orders(spark, row_overrides):
    rows = [
        make_stored_order(f"{n:03d}", **overrides)
        for n, overrides in enumerate(row_overrides)
    ]
    return create_dataframe(spark, STORED_ORDER_SCHEMA, rows)


def test_hourly_histogram_fills_gaps_across_multiple_years(spark):
    first_ts = datetime(2021, 3, 14, 2, 59)
    last_ts = datetime(2024, 3, 10, 2)
    orders_df = orders(
        spark, [{"delivery_date": ts} for ts in (first_ts, None, last_ts, last_ts)]
    )
    rows = sorted(sales.build_hourly_histogram(orders_df).collect())
    start = first_ts.replace(minute=0)
    assert [row.hour_start for row in rows] == [
        start + timedelta(hours=n) for n in range(26209)
    ]
    assert [row.order_count for row in rows] == [1, *[0] * 26207, 2]


def test_hotspot_cells_merge_diagonally_and_across_the_equator(spark):
    connected_cells = [(-1, 1), (0, 0), (0, -1)]
    isolated_cell = (2, -1)
    sparse_cell = (1, -1)
    points = [
        {"lat": (y + Decimal("0.5")) / 200, "lon": (x + Decimal("0.5")) / 200}
        for y, x in [*connected_cells, isolated_cell] * 2 + [sparse_cell]
    ]
    expected = [(*cell, 2, -1, 1, 3, 6) for cell in connected_cells] + [
        (*isolated_cell, 2, *isolated_cell, 1, 2)
    ]
    assert_same_rows(maps.find_hotspot_regions(orders(spark, points)), expected)


def test_account_linking_is_transitive_and_ignores_guests_and_single_orders(spark):
    repeat_orders = [
        ("c", 1),
        ("b", 1),
        ("b", 2),
        ("a", 2),
        ("guest", 2),
        ("guest", 3),
        ("d", 3),
    ]
    row_overrides = [
        {"user_id": user, "delivery_destination": f"한빛시 동구 느티로 {number}"}
        for user, number in [*repeat_orders, *repeat_orders, ("d", 1), ("e", 1)]
    ]
    expected = [(user, "a", 3, 2) for user in "abc"] + [("d", "d", 1, 1)]
    assert_same_rows(
        customers.group_linked_accounts(orders(spark, row_overrides)), expected
    )
