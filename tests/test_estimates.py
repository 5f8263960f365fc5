"""Tests for the error bounds of approximate reports, on data large enough to exercise sketches."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from platerun.reports.customers import estimate_active_customers
from platerun.reports.sales import estimate_top_destinations
from tests.brute_force import extract_district


def assert_customers_within_bounds(estimates, orders):
    users = defaultdict(list)
    for order in orders:
        district = extract_district(order["delivery_destination"])
        if district and order["delivery_date"] and order["user_id"] is not None:
            users[district, order["delivery_date"].date()].append(order["user_id"])
    rows = estimates.collect()
    assert {row[:2]: row.order_count for row in rows} == {
        k: len(v) for k, v in users.items()
    }
    for district, day, _, *estimated_counts in rows:
        for estimate, window_days in zip(estimated_counts, (1, 28), strict=True):
            daily_users = (
                users.get((district, day - timedelta(n)), ())
                for n in range(window_days)
            )
            exact_count = len(set().union(*daily_users))
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def assert_destinations_within_bounds(estimates, orders):
    counts = Counter(order["delivery_destination"] for order in orders)
    del counts[None]
    total, rows = counts.total(), estimates.collect()
    assert {address for address, n in counts.items() if n >= 0.0002 * total} <= {
        r[0] for r in rows
    }
    for address, estimate, total_orders in rows:
        assert total_orders == total and counts[address] >= 0.0001 * total
        assert abs(estimate - counts[address]) <= 0.00005 * total


def assert_delays_within_bounds(estimates, orders):
    delays_by_date = defaultdict(list)
    for order in orders:
        delay = order["msg_time"] - (order["delivery_date"] - timedelta(hours=9))
        delays_by_date[order["msg_time"].date()].append(
            delay // timedelta(milliseconds=1)
        )
    rows = estimates.collect()
    assert len(rows) == len(delays_by_date)
    for day, count, min_delay, max_delay, *quantiles in rows:
        delays = sorted(delays_by_date[day])
        assert (count, min_delay, max_delay) == (len(delays), delays[0], delays[-1])
        assert quantiles == sorted(quantiles)
        for delay, q in zip(quantiles, (0.5, 0.95, 0.99), strict=True):
            ranks = range(
                bisect_left(delays, delay) + 1, bisect_right(delays, delay) + 1
            )
            assert any(abs(rank - q * count) <= 0.002 * count + 1 for rank in ranks)


def test_active_customer_estimates_are_within_five_percent(spark):
    orders = spark.range(150_000).selectExpr(
        "if(id % 3 = 0, 'guest', string(xxhash64(id) % 40000)) AS user_id",
        "timestampadd(DAY, id % 31, timestamp_ntz'2024-01-01') AS delivery_date",
        "concat('city district', id % 2) AS delivery_destination",
    )
    assert_customers_within_bounds(
        estimate_active_customers(orders), orders.toArrow().to_pylist()
    )


def test_top_destinations_is_empty_when_all_addresses_are_null(spark):
    orders = spark.range(3).selectExpr(
        "nullif(string(id), string(id)) AS delivery_destination"
    )
    assert estimate_top_destinations(orders).isEmpty()


def test_finds_top_destinations_when_cardinality_exceeds_sketch_capacity(
    spark, setting
):
    setting("spark.sql.adaptive.enabled", False)
    address_expr = "if(id % 4 = 0, floor(1e6 / (1 + pmod(xxhash64(id), 1000000))), -id)"
    orders = spark.range(0, 600_000, 1, 3).selectExpr(
        f"string({address_expr}) AS delivery_destination"
    )
    assert_destinations_within_bounds(
        estimate_top_destinations(orders), orders.toArrow().to_pylist()
    )
