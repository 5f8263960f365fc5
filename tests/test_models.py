"""Tests for model accuracy on held-out orders, data leakage and edge-case input."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from statistics import fmean, pvariance

import pytest

from platerun.models.anomalies import score_orders
from platerun.models.forecast import forecast_demand
from platerun.models.hubs import place_hubs
from platerun.models.recommend import recommend
from platerun.models.retention import predict_return
from platerun.plans import customers, maps, sales
from platerun.schemas import STORED_ORDER_SCHEMA
from platerun.sources.tables import stored_deliveries
from tests.brute_force import extract_district
from tests.comparing import assert_same_rows
from tests.samples import create_dataframe, read_rows, make_stored_order

SEPTEMBER = datetime(2024, 9, 1)


@pytest.fixture(scope="module")
def history(sample_tables):
    return sample_tables / "sf0.01"


def read_non_null_orders(input_dir, *required_columns):
    orders = read_rows(input_dir, "stored_deliveries")
    return [
        order
        for order in orders
        if all(order[name] is not None for name in required_columns)
    ]


def test_forecast_outperforms_seasonal_naive_baseline(spark, history):
    rows = sales.forecast_district_demand(spark, str(history)).collect()
    orders = read_non_null_orders(history, "delivery_date")
    daily_counts = Counter(
        (extract_district(order["delivery_destination"]), order["delivery_date"].date())
        for order in orders
    )
    forecast_start = date(2024, 9, 3)
    expected = [
        (
            district,
            day,
            daily_counts[district, day],
            daily_counts[district, forecast_start + timedelta(n % 7 - 7)],
        )
        for district in {
            district
            for district, day in daily_counts
            if district and day < forecast_start
        }
        for n, day in enumerate(forecast_start + timedelta(days) for days in range(28))
    ]
    assert_same_rows([row[:2] + row[3:] for row in rows], expected)
    _, _, predicted, actual, baseline = zip(*rows)
    assert min(predicted) >= 0
    assert math.dist(predicted, actual) <= 0.9 * math.dist(baseline, actual)


@pytest.mark.parametrize("weekly_growth", [0, 1])
def test_forecast_captures_weekly_seasonality_and_trend(spark, weekly_growth):
    monday = datetime(2024, 9, 2)
    orders = [
        make_stored_order(
            "A", delivery_date=monday + timedelta(weeks=week - 8, days=day)
        )
        for week in range(8)
        for day in range(7)
        for _ in range(1 + day + weekly_growth * week)
    ]
    rows = sorted(
        forecast_demand(
            create_dataframe(spark, STORED_ORDER_SCHEMA, orders), monday.date()
        ).collect()
    )
    predicted = [row.predicted_orders for row in rows]
    if weekly_growth:
        assert len(orders) / 8 < sum(predicted[:7]) < sum(predicted[-7:])
    else:
        assert predicted == pytest.approx([1, 2, 3, 4, 5, 6, 7] * 4)


def test_recommendations_outperform_top_three_popularity_baseline(spark, history):
    rows = customers.recommend_categories(spark, str(history)).collect()
    orders = read_non_null_orders(history, "user_id", "food_category", "delivery_date")
    train_orders = [order for order in orders if order["delivery_date"] < SEPTEMBER]
    train_counts = Counter(order["user_id"] for order in train_orders)
    test_counts = Counter(
        (order["user_id"], order["food_category"])
        for order in orders
        if order["delivery_date"] >= SEPTEMBER and order["user_id"] in train_counts
    )
    assert sorted(row[:2] for row in rows) == sorted(
        (user_id, rank) for user_id in train_counts for rank in (1, 2, 3)
    )
    assert len({(row.user_id, row.food_category) for row in rows}) == len(rows)
    for row in rows:
        assert row.train_orders == train_counts[row.user_id]
        assert row.hit_count == test_counts[row.user_id, row.food_category]
    assert sum(row.test_orders for row in rows) == 3 * test_counts.total()
    top_categories = dict(
        Counter(order["food_category"] for order in train_orders).most_common(3)
    )
    baseline_hits = sum(
        count
        for (_, category), count in test_counts.items()
        if category in top_categories
    )
    assert (
        sum(row.hit_count for row in rows) - baseline_hits >= 0.08 * test_counts.total()
    )


def test_return_probabilities_outperform_best_constant_baseline(spark, history):
    rows = customers.predict_customer_return(spark, str(history)).collect()
    day_offsets_by_user = defaultdict(list)
    for order in read_non_null_orders(history, "user_id", "delivery_date"):
        day_offsets_by_user[order["user_id"]].append(
            (order["delivery_date"] - SEPTEMBER).days
        )
    expected = [
        (
            user_id,
            len(train_offsets),
            -max(train_offsets),
            any(0 <= offset < 30 for offset in day_offsets_by_user[user_id]),
        )
        for user_id in day_offsets_by_user
        if (
            train_offsets := [
                offset for offset in day_offsets_by_user[user_id] if offset < 0
            ]
        )
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    brier_score = fmean((row.return_probability - row.returned) ** 2 for row in rows)
    assert brier_score <= 0.8 * pvariance([float(row.returned) for row in rows])


@pytest.mark.parametrize(
    ("model", "predictions"),
    [
        (forecast_demand, ("district", "forecast_date", "predicted_orders")),
        (recommend, ("user_id", "choice_no", "food_category")),
        (predict_return, ("user_id", "return_probability")),
    ],
)
def test_predictions_are_independent_of_holdout_data_and_row_order(
    spark, awkward_tables, model, predictions
):
    orders_df = stored_deliveries(spark, str(awkward_tables))
    train_df = orders_df.filter(
        "delivery_date < timestamp_ntz'2024-09-01'"
    ).repartition(5)
    with_holdout, without_holdout = (
        sorted(model(input_df, SEPTEMBER.date()).select(*predictions).collect())
        for input_df in (orders_df, train_df)
    )
    assert with_holdout and with_holdout == without_holdout


def squared_km(a, b):
    return ((a[0] - b[0]) * 111) ** 2 + ((a[1] - b[1]) * 90) ** 2


def compute_centroid(points):
    return tuple(map(fmean, zip(*points)))


def test_hubs_are_near_cluster_centroids_and_outperform_district_baseline(
    spark, awkward_tables
):
    rows = sorted(maps.delivery_hub_placement(spark, str(awkward_tables)).collect())
    hubs = [(row.hub_lat, row.hub_lon) for row in rows]
    assert [row.hub_no for row in rows] == list(range(1, 26)) and hubs == sorted(hubs)

    points_by_hub = defaultdict(list)
    points_by_district = defaultdict(list)
    for order in read_non_null_orders(awkward_tables):
        lat, lon = point = float(order["destination_lat"]), float(
            order["destination_lon"]
        )
        if 0 < abs(lat) <= 85 and 0 < abs(lon) < 180:
            points_by_hub[min(hubs, key=lambda hub: squared_km(hub, point))].append(
                point
            )
            points_by_district[extract_district(order["delivery_destination"])].append(
                point
            )
    for row, hub in zip(rows, hubs):
        assert row.order_count == len(points_by_hub[hub])
        assert row.squared_km == pytest.approx(
            sum(squared_km(hub, p) for p in points_by_hub[hub])
        )
        assert squared_km(hub, compute_centroid(points_by_hub[hub])) <= 0.05**2

    top_districts = sorted(
        filter(None, points_by_district),
        key=lambda name: (-len(points_by_district[name]), name),
    )[:25]
    baseline_hubs = [
        compute_centroid(points_by_district[name]) for name in top_districts
    ]
    points = [point for cluster in points_by_hub.values() for point in cluster]
    baseline_cost = sum(
        min(squared_km(hub, point) for hub in baseline_hubs) for point in points
    )
    assert sum(row.squared_km for row in rows) <= baseline_cost


def test_places_one_hub_per_location_when_locations_are_few(spark):
    orders = [
        make_stored_order(str(n), lat=lat) for n, lat in enumerate([36, 38, 36, 0])
    ]
    hubs_df = place_hubs(create_dataframe(spark, STORED_ORDER_SCHEMA, orders))
    assert_same_rows(hubs_df, [(1, 36.0, 127.25, 2, 0.0), (2, 38.0, 127.25, 1, 0.0)])


def test_anomaly_scores_are_relative_to_each_user(spark, as_if_large):
    rng = random.Random(5)
    profiles = {
        "modest": {
            "price": 8000,
            "charge": 1500,
            "distance": 0.5,
            "hour": 12,
            "place": 37.5,
        },
        "lavish": {
            "price": 40000,
            "charge": 4500,
            "distance": 2.5,
            "hour": 23,
            "place": 37.6,
        },
    }

    def make_order(delivery_id, user_id, profile):
        means = profile["price"], profile["charge"], profile["distance"]
        price, base_charge, distance_km = (mean * rng.gauss(1, 0.05) for mean in means)
        return make_stored_order(
            delivery_id,
            lat=rng.gauss(profile["place"], 0.001),
            user_id=user_id,
            food_price=price,
            delivery_distance=distance_km,
            delivery_charge=round(base_charge + 500 * distance_km),
            delivery_date=SEPTEMBER + timedelta(hours=rng.gauss(profile["hour"], 0.7)),
        )

    user_profiles = {
        f"{segment}-{feature}": profile
        for segment, profile in profiles.items()
        for feature in profile
    }
    orders = [
        make_order(f"{user_id}-{n}", user_id, profile)
        for user_id, profile in user_profiles.items()
        for n in range(20)
    ]
    for feature, value in profiles["lavish"].items():
        orders.append(
            make_order(
                feature, f"modest-{feature}", profiles["modest"] | {feature: value}
            )
        )
    top_anomalies_df = score_orders(
        create_dataframe(spark, STORED_ORDER_SCHEMA, orders)
    ).filter("unusual_rank <= 5")
    assert_same_rows(
        top_anomalies_df.select("delivery_id", "main_reason"),
        [(name, name) for name in profiles["lavish"]],
    )


def test_every_order_has_finite_anomaly_score_and_unique_rank(spark, awkward_tables):
    rows = customers.score_unusual_orders(spark, str(awkward_tables)).collect()
    assert all(math.isfinite(row.unusual_score) for row in rows)
    rows.sort(key=lambda row: (-row.unusual_score, row.delivery_id))
    assert [row.unusual_rank - 1 for row in rows] == list(
        range(len(read_non_null_orders(awkward_tables)))
    )
